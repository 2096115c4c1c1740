"""Tests that streaming jobs process rows exactly once, regardless of restarts and late-arriving data."""

from datetime import date

import pytest

from reelrate.sources.feed import stream_feed
from reelrate.streaming.live_table import STATE_SETTINGS, StreamingAggregate
from reelrate.streaming.loading import RatingFileLoader, stream_load_rating_lines
from reelrate.streaming.scoring import (
    ErrorMonitor,
    stream_error_monitor,
    stream_predict_ratings,
)
from reelrate.streaming.votes import (
    UserStats,
    WeeklyStats,
    stream_current_ratings,
    stream_movie_effects,
    stream_weekly_ratings,
)
from tests.compare import assert_same_table, run_sql, get_reference_sql
from tests.odd_tables import write_tables
from tests.stops import stopped_at
from tests.work import measured

YEAR_SECONDS = 365 * 86_400


@pytest.mark.parametrize(
    ("job", "output"),
    [
        (stream_movie_effects, "movies/changes"),
        (stream_weekly_ratings, "weeks/changes"),
        (stream_current_ratings, "users/changes"),
        (stream_predict_ratings, "predictions"),
        (stream_load_rating_lines, "quarantine"),
    ],
)
def test_recovers_from_mid_batch_failure(at_scale, odd_dir, tmp_path, job, output):
    with stopped_at(output, 2):
        job(at_scale, odd_dir, str(tmp_path))
    assert_same_table(
        job(at_scale, odd_dir, str(tmp_path)).toArrow(),
        run_sql(get_reference_sql(job), odd_dir),
    )
    assert len(list((tmp_path / "checkpoint/commits").glob("[0-9]*"))) > 1


@pytest.mark.parametrize(
    ("job", "table"),
    [
        (stream_error_monitor, ErrorMonitor),
        (stream_movie_effects, StreamingAggregate),
        (stream_current_ratings, StreamingAggregate),
    ],
)
def test_recovers_from_failure_between_sink_commit_and_checkpoint(
    spark, odd_dir, tmp_path, monkeypatch, job, table
):
    original_commit = table.commit

    def commit_then_fail(self, batch, version):
        original_commit(self, batch, version)
        if version == 1:
            raise InterruptedError("stopped by the test")

    with monkeypatch.context() as patch, pytest.raises(
        Exception, match="stopped by the test"
    ):
        patch.setattr(table, "commit", commit_then_fail)
        job(spark, odd_dir, str(tmp_path))
    result_df = job(spark, odd_dir, str(tmp_path))
    assert_same_table(result_df.toArrow(), run_sql(get_reference_sql(job), odd_dir))


def deliver(spark, aggregate, landing_dir, batch_name, events):
    """Write ``(event, user, movie, rating, rated_at, logged_at)`` rows to a new feed file and return the updated aggregates."""
    landing_dir.mkdir(exist_ok=True)
    write_tables(landing_dir / batch_name, rating_feed=events)
    return sorted(aggregate.catch_up(stream_feed(spark, str(landing_dir), 1)).collect())


def test_late_ratings_update_weekly_stats_and_late_duplicates_are_ignored(
    at_scale, tmp_path
):
    weekly_stats = WeeklyStats(at_scale, str(tmp_path / "out"))
    landing_dir = tmp_path / "in"
    first_event = (1, 1, 5, 4.0, 0, 0)
    recent_event = (2, 1, 5, 1.0, 9 * YEAR_SECONDS, 9 * YEAR_SECONDS)
    recent_week = (date(1978, 12, 31), 1, 1, 1.0, 0)
    assert deliver(
        at_scale, weekly_stats, landing_dir, "a", [first_event, recent_event]
    ) == [(date(1970, 1, 4), 1, 1, 4.0, 0), recent_week]
    late_event = (3, 1, 6, 3.0, 10, 9 * YEAR_SECONDS)
    assert deliver(
        at_scale, weekly_stats, landing_dir, "b", [first_event, late_event]
    ) == [(date(1970, 1, 4), 2, 1, 3.5, 1), recent_week]
    assert all(at_scale.conf.get(name, None) is None for name in STATE_SETTINGS)


def test_tombstone_supersedes_older_rating_in_running_stream(at_scale, tmp_path):
    user_stats = UserStats(at_scale, str(tmp_path / "out"))
    landing_dir = tmp_path / "in"
    assert deliver(
        at_scale,
        user_stats,
        landing_dir,
        "a",
        [(1, 1, 5, None, 50, 50), (2, 1, 6, 2.0, 50, 50)],
    ) == [(1, 1, 1, 2.0)]
    write_tables(
        landing_dir / "b",
        rating_feed=[
            (3, 1, 5, 5.0, 40, 60),
            (4, 1, 6, 3.0, 50, 60),
            (5, 1, 6, 1.0, None, 60),
        ],
    )
    query = user_stats.start(
        stream_feed(at_scale, str(landing_dir), 1), every="100 milliseconds"
    )
    try:
        query.processAllAvailable()
        assert user_stats.read().collect() == [(1, 1, 1, 3.0)]
    finally:
        query.stop()


def test_update_batch_reads_only_its_own_events(at_scale, tmp_path):
    user_stats = UserStats(at_scale, str(tmp_path / "out"))
    landing_dir = tmp_path / "in"
    # Consecutive event IDs this large are indistinguishable when cast to double.
    deliver(
        at_scale,
        user_stats,
        landing_dir,
        "a",
        [(2**62 + 2 * n, n % 50, n, 2.0, None, 50) for n in range(500)],
    )
    updates = [
        (2**62 + 1, 0, 0, 4.0, None, 60),
        (2**62 + 3, 1, 1, None, None, 60),
        (2**62 - 1, 2, 2, 5.0, None, 60),
    ]
    write_tables(landing_dir / "b", rating_feed=updates)
    with measured(at_scale, tmp_path / "log") as metrics:
        user_stats.start(stream_feed(at_scale, str(landing_dir), 1)).awaitTermination()
    assert metrics.rows_read == 3
    assert sorted(user_stats.read().collect())[:3] == [
        (0, 10, 0, 2.2),
        (1, 9, 1, 2.0),
        (2, 10, 0, 2.0),
    ]


def test_state_store_has_one_key_per_shard_regardless_of_pair_count(at_scale, tmp_path):
    user_stats = UserStats(at_scale, str(tmp_path / "out"), shards=3)
    landing_dir = tmp_path / "in"
    deliver(
        at_scale,
        user_stats,
        landing_dir,
        "a",
        [(n, n % 2, n, 2.0, 50, 50) for n in range(36_000)],
    )
    write_tables(
        landing_dir / "b",
        rating_feed=[
            (-1 - n, n % 2, n, None, 40 + 20 * (n % 2), 60) for n in range(1000)
        ],
    )
    query = user_stats.start(stream_feed(at_scale, str(landing_dir), 1))
    query.awaitTermination()
    assert (
        max(
            operator["numRowsUpdated"]
            for operator in query.lastProgress["stateOperators"]
        )
        == 3
    )
    assert sorted(user_stats.read().collect()) == [
        (0, 18_000, 0, 2.0),
        (1, 17_500, 500, 2.0),
    ]


def test_second_run_loads_only_new_files(spark, tmp_path):
    export_dir = tmp_path / "export"
    output_dir = str(tmp_path / "out")
    export_dir.mkdir()
    # These lines are synthetic test data.
    (export_dir / "movies.dat").write_text("2::Kite (1990)::Drama\n2::Zebra::\n")
    (export_dir / "ratings-1.dat").write_text("1::2::4::10\n1::3::2::10\n\n")
    assert stream_load_rating_lines(spark, str(export_dir), output_dir).collect() == [
        ("ratings-1.dat", 2, 1, 1, 3.0)
    ]
    (export_dir / "ratings-2.dat").write_text("junk\n")
    assert sorted(
        stream_load_rating_lines(spark, str(export_dir), output_dir).collect()
    ) == [
        ("ratings-1.dat", 2, 1, 1, 3.0),
        ("ratings-2.dat", 0, 1, 0, None),
    ]
    joined_df = (
        RatingFileLoader(spark, output_dir, None)
        .joined.read()
        .select("movie_id", "title", "genres")
    )
    assert sorted(joined_df.collect()) == [(2, "Kite (1990)", "Drama"), (3, None, None)]
