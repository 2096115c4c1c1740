"""Tests for reading tables, text files and the rating feed. All lines and titles are synthetic."""

from collections import Counter

import pytest

from reelrate.operators.frames import SchemaError, small_table
from reelrate.plans.importing import import_stored_ratings
from reelrate.queries.rows import (
    load_packaged_ratings,
    read_movie_lines,
    read_rating_lines,
)
from reelrate.sources.feed import iter_pending_batches
from reelrate.sources.tables import RATING_FEED
from reelrate.sources.text_export import RATING_FILES, build_movie_catalogue
from tests.odd_tables import write_tables


def test_rating_files_are_read_in_place(spark, tmp_path):
    (tmp_path / "ratings.dat").write_bytes(b"1::2::4.50::10\r\n\r\n1::2::6::10\r\n")
    (tmp_path / "ratings 2+.dat").write_bytes(b"1::2::NA::10\n1::2::3")
    assert Counter(read_rating_lines(spark, str(tmp_path)).collect()) == Counter(
        [
            ("1::2::4.50::10", "ok", 1, 2, 4.5, 10),
            ("", "field_count", None, None, None, None),
            ("1::2::6::10", "off_scale", 1, 2, 6.0, 10),
            ("1::2::NA::10", "bad_number", None, None, None, None),
            ("1::2::3", "field_count", None, None, None, None),
        ]
    )
    lines_per_file = Counter(
        row.file_name for row in RATING_FILES.read(spark, str(tmp_path)).collect()
    )
    assert lines_per_file == {"ratings.dat": 3, "ratings 2+.dat": 2}


def test_movie_parsing_preserves_titles(spark, tmp_path):
    lines = [
        '1::"Grand" Tour: Part 2 (1998)::Drama',
        "3::a::b::c",
        "4::a",
        "x::y::z",
        "04::é::g",
    ]
    (tmp_path / "movies.dat").write_text("\n".join(lines), encoding="utf-8")
    parsed_df = read_movie_lines(spark, str(tmp_path))
    assert [tuple(row)[1:] for row in parsed_df.collect()] == [
        (1, '"Grand" Tour: Part 2 (1998)', "Drama"),
        (3, "a", "b::c"),
        (4, "a", ""),
        (None, "y", "z"),
        (4, "é", "g"),
    ]
    assert build_movie_catalogue(parsed_df).filter("movie_id = 4").collect() == [
        (4, "é", "g")
    ]


def test_schema_error_reports_all_mismatches(spark, tmp_path):
    schema = (
        "user_id BIGINT, movie_id STRING, rating DOUBLE, rated_at BIGINT, title STRING"
    )
    small_table(spark, [], schema).write.parquet(
        str(tmp_path / "packaged_ratings.parquet")
    )
    with pytest.raises(
        SchemaError,
        match="packaged_ratings: movie_id is string instead of bigint; genres is missing",
    ):
        load_packaged_ratings(spark, str(tmp_path))


@pytest.mark.parametrize("start", ["\ufeff", "\x1b", "\x1b\ufeff"])
def test_archived_line_is_preserved_regardless_of_position_in_file(
    spark, tmp_path, start
):
    line = f"{start}1::2::4::10"
    data_dir = write_tables(tmp_path, rating_lines=[("a.dat", line)] * 2)
    assert [row[:2] for row in read_rating_lines(spark, data_dir).collect()] == [
        (line, "bad_number")
    ] * 2


def test_import_renames_casts_and_validates_source_columns(spark, tmp_path):
    rows = [
        (4, 1, 2.0, 3.5, "Old"),
        (9, 1, 2.0, None, "New"),
        (None, 5, 3.0, 1.0, None),
    ]
    rows += [
        (4, None, 2.0, 1.0, "A"),
        *((99, 1, movie_id, 1.0, "A") for movie_id in (2.5, float("nan"), 2.0**63)),
    ]
    source_df = small_table(
        spark,
        rows,
        "timestamp INT, `user.id` SMALLINT, movieId DOUBLE, rating FLOAT, title STRING",
    )
    source_df.selectExpr(
        "*", "'Drama' AS genres", "'surplus' AS user_id"
    ).write.parquet(str(tmp_path / "stored"))
    column_mapping = {
        "user_id": "user.id",
        "movie_id": "movieId",
        "rated_at": "timestamp",
    }

    imported_df = import_stored_ratings(
        spark,
        str(tmp_path),
        str(tmp_path / "out"),
        table="stored",
        columns=column_mapping,
    )
    assert Counter(imported_df.collect()) == Counter(
        [
            (1, 2, 3.5, 4, "New", "Drama"),
            (1, 2, None, 9, "New", "Drama"),
            (5, 3, 1.0, None, None, "Drama"),
        ]
    )
    quarantined_rows = spark.read.parquet(str(tmp_path / "out/quarantine")).collect()
    assert Counter(row.reason for row in quarantined_rows) == {
        "null_user_id": 1,
        "inexact_movie_id": 3,
    }
    with pytest.raises(
        SchemaError,
        match="user_id is string, which can't become bigint; movie_id is missing",
    ):
        import_stored_ratings(spark, str(tmp_path), table="stored")


def test_batches_cover_feed_exactly_once_and_unfinished_batch_is_replayed(
    spark, odd_dir, tmp_path
):
    feed_df = RATING_FEED.read(spark, odd_dir)

    def iter_batches(dir_name, n_applied, n_batches, data_dir=odd_dir):
        return iter_pending_batches(
            spark,
            RATING_FEED.path(data_dir),
            str(tmp_path / dir_name),
            n_applied,
            n_batches,
        )

    def get_batch_sizes(*args):
        return {
            batch_id: batch_df.count() for batch_id, batch_df in iter_batches(*args)
        }

    full_run_sizes = get_batch_sizes("whole", 0, 4)
    # A third of the rows were logged in the same second and cannot be split, so two batch boundaries coincide.
    assert (
        list(full_run_sizes) == [1, 2, 3]
        and sum(full_run_sizes.values()) == feed_df.count()
    )
    assert not get_batch_sizes("whole", 3, 3)

    next(iter_batches("stopped", 0, 4))
    assert get_batch_sizes("stopped", 0, 3) == full_run_sizes
    assert not get_batch_sizes(
        "empty", 0, 3, write_tables(tmp_path / "data", rating_feed=[])
    )
