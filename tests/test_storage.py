"""Tests that outputs are written atomically and never overwritten."""

from pathlib import Path
from types import SimpleNamespace

import pandas as pd
import pytest

from reelrate.models.converged import fit_converged
from reelrate.models.factors import FactorSettings, fit_factors
from reelrate.operators.frames import small_table
from reelrate.operators.support import bipartite_k_core
from reelrate.sources.tables import RATINGS
from reelrate.storage import files
from reelrate.storage.job_folder import JobFolder
from reelrate.storage.scratch import (
    ScratchSpace,
    materialize,
    materialized,
    shared_folder,
)
from reelrate.storage.versioned import KeyedTable, SortedTable
from tests.work import measured


def test_intermediate_tables_are_written_to_shared_folder(spark):
    path, *_ = materialize(spark.range(5)).inputFiles()
    assert shared_folder(spark).removeprefix("file:") in path


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(SimpleNamespace(sparkContext=context, conf={}))


def test_temporary_table_is_deleted_on_context_exit(spark):
    with materialized(spark.range(5), spark) as df:
        path, *_ = df.inputFiles()
        assert df.count() == 5
    assert not files.exists(spark, path)


def test_scratch_cleanup_skips_unowned_and_retained_tables(spark):
    unowned_df = materialize(spark.range(1))
    with ScratchSpace(spark) as scratch:
        tables = [
            unowned_df,
            scratch.keep(scratch.store(spark.range(2))),
            scratch.store(spark.range(3)),
        ]
        paths = [table.inputFiles()[0] for table in tables]
        scratch.release(unowned_df)
    assert [files.exists(spark, path) for path in paths] == [True, True, False]


@pytest.mark.parametrize(
    "loop",
    [
        lambda ratings_df: fit_factors(
            ratings_df, FactorSettings(rank=1, iterations=4)
        ),
        fit_converged,
        lambda ratings_df: bipartite_k_core(
            ratings_df.sparkSession.range(14).selectExpr(
                "id DIV 2 AS a", "(id + 1) DIV 2 AS b"
            ),
            "a",
            "b",
            2,
        ),
    ],
)
def test_scratch_table_count_stays_bounded_across_iterations(
    at_scale, odd_dir, tmp_path, monkeypatch, loop
):
    original_store = ScratchSpace.store
    table_counts = []

    def store_and_count_tables(self, rows):
        stored_df = original_store(self, rows)
        table_counts.append(len(list(tmp_path.glob("*/*"))))
        return stored_df

    monkeypatch.setattr(
        "reelrate.storage.scratch.shared_folder", lambda spark: str(tmp_path)
    )
    monkeypatch.setattr(ScratchSpace, "store", store_and_count_tables)
    loop(RATINGS.read(at_scale, odd_dir))
    assert len(table_counts) >= 10 and max(table_counts) <= 6


def test_failed_write_leaves_no_partial_output(spark, tmp_path):
    with pytest.raises(InterruptedError), files.publishing(
        spark, str(tmp_path / "table")
    ) as staging_path:
        spark.range(3).write.parquet(staging_path)
        raise InterruptedError
    assert not list(tmp_path.iterdir())


def test_publishing_rejects_existing_path(spark, tmp_path):
    with pytest.raises(FileExistsError), files.publishing(spark, str(tmp_path)):
        pytest.fail("the block must not run")


def test_completed_step_is_skipped_on_rerun(spark, tmp_path):
    JobFolder(spark, "job", str(tmp_path)).table("numbers", lambda: spark.range(3))
    assert (
        JobFolder(spark, "job", str(tmp_path)).table("numbers", pytest.fail).count()
        == 3
    )


def test_empty_partitioned_table_preserves_schema(spark, tmp_path):
    empty_df = small_table(spark, [], "part STRING, n INT")
    stored_df = JobFolder(spark, "job", str(tmp_path)).table(
        "empty", lambda: empty_df, partition_by="part"
    )
    assert (stored_df.dtypes, stored_df.count()) == (empty_df.dtypes, 0)


def test_job_folder_rejects_different_job_settings_or_input(spark, tmp_path):
    input_path = tmp_path / "input.txt"
    output_dir = str(tmp_path / "output")
    input_path.write_text("1")
    JobFolder(spark, "job", output_dir, [str(input_path)], k=1)
    for job, k, content in [("other", 1, "1"), ("job", 2, "1"), ("job", 1, "12")]:
        input_path.write_text(content)
        with pytest.raises(ValueError, match="use a new folder"):
            JobFolder(spark, job, output_dir, [str(input_path)], k=k)


@pytest.mark.parametrize("pattern", ["input/a.dat", "input/*.dat", "input"])
def test_job_folder_rejects_modified_input_of_same_size(spark, tmp_path, pattern):
    (tmp_path / "input").mkdir()
    for name in ("a.dat", "b.dat"):
        (tmp_path / "input" / name).write_text("1::2::4::10")
    for _ in range(2):
        JobFolder(spark, "job", str(tmp_path / "output"), [f"{tmp_path}/{pattern}"])
    (tmp_path / "input/a.dat").write_text("1::2::1::10")
    with pytest.raises(ValueError, match="use a new folder"):
        JobFolder(spark, "job", str(tmp_path / "output"), [f"{tmp_path}/{pattern}"])


def test_single_key_lookup_reads_only_matching_bucket(spark, tmp_path):
    table = SortedTable(spark, str(tmp_path), "k BIGINT, v BIGINT", ["k"])
    table.write_snapshot(0, spark.range(200).selectExpr("id AS k", "-id AS v"))
    table.upsert(1, small_table(spark, [(8, 8)], "k INT, v INT"))
    other_bucket_files = [
        path
        for path in tmp_path.glob("snapshots/*/*/*.parquet")
        if 7 not in set(pd.read_parquet(path).k)
    ]
    assert len(other_bucket_files) == 7
    for path in other_bucket_files:
        path.write_text("damaged on purpose, so that reading it would fail")
    assert table.lookup(
        small_table(spark, [(7,)], "k INT"), ScratchSpace(spark)
    ).collect() == [(7, -7)]


def test_lookup_rows_read_do_not_scale_with_table_size(spark, tmp_path):
    rows_read = []
    for size in (400_000, 2_000_000):
        table = SortedTable(
            spark, str(tmp_path / str(size)), "k BIGINT, v BIGINT", ["k"]
        )
        table.write_snapshot(0, spark.range(size).selectExpr("id AS k", "id AS v"))
        table.upsert(1, spark.range(0, size, 2).selectExpr("id AS k", "-id AS v"))
        with measured(spark, tmp_path / f"log{size}") as metrics, ScratchSpace(
            spark
        ) as scratch:
            actual = table.lookup(spark.range(-1, 150).toDF("k"), scratch).collect()
        assert sorted(actual) == [(k, k if k % 2 else -k) for k in range(150)]
        rows_read.append(metrics.rows_read)
    assert rows_read[1] < 1.25 * rows_read[0] < 200_000


def test_lookup_handles_no_keys_and_too_many_keys_for_pushdown(at_scale, tmp_path):
    table = SortedTable(at_scale, str(tmp_path), "k BIGINT, v BIGINT", ["k"])
    assert (
        table.lookup(at_scale.range(3).toDF("k"), ScratchSpace(at_scale)).collect()
        == []
    )
    table.write_snapshot(0, at_scale.range(20_000).selectExpr("id AS k", "id AS v"))
    for n_keys in (0, 10_000):
        matched_df = table.lookup(
            at_scale.range(n_keys).toDF("k"), ScratchSpace(at_scale)
        )
        assert sorted(matched_df.collect()) == [(k, k) for k in range(n_keys)]


def test_small_upserts_do_not_rewrite_large_table(spark, tmp_path):
    table = KeyedTable(
        spark, str(tmp_path), "k BIGINT, v BIGINT", ["k"], snapshot_every=2
    )
    table.write_snapshot(0, spark.range(100_000).selectExpr("id AS k", "id AS v"))
    for version, n_rows in enumerate([1, 1, 1, 50_000], 1):
        table.upsert(version, spark.range(n_rows).selectExpr("id AS k", "-id AS v"))
    assert table.snapshot_versions() == [0, 4]


@pytest.mark.parametrize("kind", [KeyedTable, SortedTable])
def test_upserts_match_dict_updates_across_snapshots(spark, tmp_path, kind):
    table = kind(spark, str(tmp_path), "k INT, v INT", ["k"], snapshot_every=2)
    assert table.read().collect() == []
    expected = {}
    for version, changes in enumerate(
        [{1: 1, 2: 1}, {2: None, 3: 2}, {1: 3}, {}, {3: 5, 4: 5}]
    ):
        table.upsert(version, small_table(spark, list(changes.items()), "k INT, v INT"))
        table.upsert(version, small_table(spark, [(1, -1)], "k INT, v INT"))
        expected |= changes
        assert sorted(table.read().collect()) == sorted(expected.items())
        if kind is SortedTable:
            matched_df = table.lookup(
                small_table(spark, [(1,), (9,)], "k INT"), ScratchSpace(spark)
            )
            assert matched_df.collect() == [(1, expected[1])]
    assert table.snapshot_versions() == [1, 3]

    # A staging directory left by a killed writer must not count as a committed version.
    (Path(table.changes.folder) / "_draft-0").mkdir()
    assert table.latest_version() == 4
