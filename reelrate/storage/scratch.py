"""Intermediate tables materialized to the cluster's shared storage, where they survive executor loss."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Collection, Iterator, Mapping
from contextlib import contextmanager
from typing import NamedTuple, Self

from pyspark.sql import DataFrame, SparkSession

from reelrate.session import is_local, unless_set
from reelrate.storage import files

# Once a step is written, nothing reads its shuffle files again. Spark would keep them until a garbage collection.
_SHUFFLE_CLEANUP_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}
# Concurrent file writers let a task skip sorting its rows by bucket.
_UNSORTED_WRITE_SETTINGS = {"spark.sql.maxConcurrentOutputFileWriters": "4"}


def shared_folder(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may go without the setting."""
    context = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not is_local(spark):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors can reach"
        )
    context.setCheckpointDir(tempfile.mkdtemp(prefix="reelrate-"))
    return context.getCheckpointDir()


def create_scratch_folder(spark: SparkSession) -> str:
    """Create an empty, uniquely named folder that is deleted when the application ends."""
    folder = f"{shared_folder(spark)}/reelrate-scratch/{uuid.uuid4().hex}"
    file_system, hadoop_path = files.resolve_path(spark, folder)
    file_system.mkdirs(hadoop_path)
    file_system.deleteOnExit(hadoop_path)
    return folder


def materialize(rows: DataFrame, options: Mapping[str, str] | None = None) -> DataFrame:
    """Compute ``rows`` once and return a scan of the result, written with the given Parquet ``options``.

    This truncates the lineage and gives the planner accurate size statistics for later joins.
    """
    return _materialize(
        rows, create_scratch_folder(rows.sparkSession), rows.sparkSession, options
    )


class BucketSpec(NamedTuple):
    """Rows to store bucketed by ``key``, so the planner knows their partitioning. A task should write few buckets."""

    rows: DataFrame
    buckets: int
    key: str
    options: Mapping[str, str] | None = None


class ScratchSpace:
    """Tracks a computation's intermediate tables and deletes those not kept when its ``with`` block exits."""

    def __init__(self, spark: SparkSession) -> None:
        self.spark = spark
        self._folders: dict[DataFrame, str] = {}

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *_: object) -> None:
        self.release_all()

    def store(self, rows: DataFrame | BucketSpec) -> DataFrame:
        """Like :func:`materialize`, but the table and its shuffle files are cleaned up early."""
        folder = create_scratch_folder(self.spark)
        if isinstance(rows, BucketSpec):
            table = _materialize_bucketed(*rows, folder)
        else:
            with unless_set(rows.sparkSession, _SHUFFLE_CLEANUP_SETTINGS):
                table = _materialize(rows, folder, self.spark)
        self._folders[table] = folder
        return table

    def keep(self, table: DataFrame) -> DataFrame:
        """Materialize ``table`` if needed, and retain it until the application ends."""
        table = table if table in self._folders else self.store(table)
        del self._folders[table]
        return table

    def release_all(self, but: Collection[DataFrame] = ()) -> None:
        """Delete all tables except those retained with :meth:`keep` or listed in ``but``."""
        self.release(*self._folders.keys() - set(but))

    def release(self, *tables: DataFrame) -> None:
        """Delete the given tables, ignoring any that this scratch space doesn't track."""
        for table in tables:
            if (folder := self._folders.pop(table, None)) is not None:
                file_system, hadoop_path = files.resolve_path(self.spark, folder)
                file_system.delete(hadoop_path, True)
                file_system.cancelDeleteOnExit(hadoop_path)


@contextmanager
def materialized(rows: DataFrame, spark: SparkSession) -> Iterator[DataFrame]:
    """Like :func:`materialize`, but the table is read through ``spark`` and deleted when the block exits."""
    with ScratchSpace(spark) as scratch:
        yield scratch.store(rows)


def _materialize(
    rows: DataFrame,
    folder: str,
    spark: SparkSession,
    options: Mapping[str, str] | None = None,
) -> DataFrame:
    rows.write.mode("append").options(**options or {}).parquet(folder)
    return spark.read.schema(rows.schema).parquet(folder)


def _materialize_bucketed(
    rows: DataFrame,
    n_buckets: int,
    bucket_key: str,
    options: Mapping[str, str] | None,
    folder: str,
) -> DataFrame:
    """Materialize via a catalog table, as bucketing requires. The files and bucketed scan survive dropping it."""
    spark = rows.sparkSession
    table_name = f"reelrate_{uuid.uuid4().hex}"
    with unless_set(spark, _SHUFFLE_CLEANUP_SETTINGS | _UNSORTED_WRITE_SETTINGS):
        writer = rows.write.option("compression", "zstd").options(**options or {})
        writer.bucketBy(n_buckets, bucket_key).saveAsTable(
            table_name, format="parquet", path=folder
        )
    try:
        return spark.table(table_name)
    finally:
        spark.sql(f"DROP TABLE {table_name}")
