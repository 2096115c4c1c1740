"""Versioned Parquet tables for incremental jobs.

Each batch is an immutable directory that is published atomically. Readers therefore always see a
complete version, and writing the same batch again is a no-op.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from reelrate.operators.frames import shuffle_partitions, small_table
from reelrate.operators.lookup import Dimension
from reelrate.session import unless_set
from reelrate.storage import files
from reelrate.storage.scratch import ScratchSpace

# A lookup reads one page per column for each key, plus the page index and dictionaries of its row group.
_SMALL_PAGE_OPTIONS = {
    "parquet.page.row.count.limit": 500,
    "parquet.block.size": 8 << 20,
    "parquet.dictionary.page.size": 2048,
}
_MAX_PUSHDOWN_KEYS = 8192
# Parquet can skip pages by individual values, but a long IN list is reduced to a min/max range. These settings
# make Spark push down lists up to this length value by value, without inlining each value in generated code.
_KEYS_PER_IN_LIST = 64
_KEY_PUSHDOWN_SETTINGS = {
    "spark.sql.parquet.pushdown.inFilterThreshold": str(_KEYS_PER_IN_LIST),
    "spark.sql.optimizer.inSetSwitchThreshold": "0",
}


def version_path(folder: str, version: int) -> str:
    """Return the directory path of a version."""
    return f"{folder}/{version:012d}"


def list_versions(spark: SparkSession, folder: str) -> list[int]:
    """List the committed versions in a directory, oldest first."""
    return sorted(
        int(name) for name in files.list_names(spark, folder) if name.isdigit()
    )


class BatchLog:
    """An append-only table of versioned batches."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        schema: str,
        options: Mapping[str, int] | None = None,
    ) -> None:
        self.spark = spark
        self.folder = folder
        self.schema = schema
        self._options = options or {}

    def versions(self) -> list[int]:
        """List the committed batch versions, oldest first."""
        return list_versions(self.spark, self.folder)

    def append(self, version: int, df: DataFrame) -> None:
        """Write a batch, unless this version already exists."""
        path = version_path(self.folder, version)
        if not files.exists(self.spark, path):
            with files.publishing(self.spark, path) as staging_path:
                df.to(StructType.fromDDL(self.schema)).write.options(
                    **self._options
                ).parquet(staging_path)

    def read(self, versions: Sequence[int] | None = None) -> DataFrame:
        """Read the given batch versions, or all batches by default."""
        paths = [
            version_path(self.folder, version)
            for version in (self.versions() if versions is None else versions)
        ]
        if not paths:
            return small_table(self.spark, [], self.schema)
        return self.spark.read.schema(self.schema).parquet(*paths)


class KeyedTable:
    """A merge-on-read table with one row per non-null key, updated by upserts.

    Each batch writes only a delta, which readers merge with the latest snapshot. Deltas are compacted into a new
    snapshot after ``snapshot_every`` batches, or later if their cumulative read cost is still below that of a rewrite.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        schema: str,
        keys: Sequence[str],
        snapshot_every: int = 24,
    ) -> None:
        self.spark = spark
        self.keys = list(keys)
        self.changes = BatchLog(spark, f"{folder}/changes", f"{schema}, version BIGINT")
        self._schema = StructType.fromDDL(schema)
        self._snapshots = f"{folder}/snapshots"
        self._snapshot_every = snapshot_every

    def snapshot_versions(self) -> list[int]:
        """List the versions that have a full snapshot, oldest first."""
        return list_versions(self.spark, self._snapshots)

    def latest_version(self) -> int | None:
        """Return the latest committed version, or None if there is none."""
        return max(self.snapshot_versions() + self.changes.versions(), default=None)

    def has_reached(self, version: int) -> bool:
        """Return whether this version or a later one has been committed."""
        return (latest := self.latest_version()) is not None and version <= latest

    def write_snapshot(self, version: int, df: DataFrame) -> None:
        """Write ``df`` as the full snapshot for this version, unless it already exists."""
        path = version_path(self._snapshots, version)
        if not files.exists(self.spark, path):
            with files.publishing(self.spark, path) as staging_path:
                self._write_whole(df.to(self._schema), staging_path)

    def upsert(self, version: int, df: DataFrame) -> None:
        """Upsert ``df``, which must have unique keys, unless the table has already reached this version."""
        if self.has_reached(version):
            return
        self.changes.append(version, df.withColumn("version", F.lit(version)))
        if self._snapshot_is_due():
            self.write_snapshot(version, self.read())

    def read(self) -> DataFrame:
        """Read the latest committed version."""
        snapshot, versions = self._layers()
        base_df = None if snapshot is None else files.read_table(self.spark, snapshot)
        return self._merged(base_df, self.changes.read(versions) if versions else None)

    def _write_whole(self, df: DataFrame, path: str) -> None:
        files.write_table(df, path)

    def _merged(
        self, base_df: DataFrame | None, delta_df: DataFrame | None
    ) -> DataFrame:
        columns = self._schema.names
        if delta_df is None:
            return (self.changes.read([]) if base_df is None else base_df).select(
                *columns
            )
        row_number = F.row_number().over(
            Window.partitionBy(*self.keys).orderBy(F.desc("version"))
        )
        latest_df = (
            delta_df.withColumn("_age", row_number).filter("_age = 1").select(*columns)
        )
        if base_df is None:
            return latest_df
        upserted_keys = Dimension(delta_df.select(*self.keys).distinct(), *self.keys)
        return latest_df.unionByName(
            upserted_keys.sieve(base_df.select(*columns), "left_anti")
        )

    def _snapshot_is_due(self) -> bool:
        snapshot, versions = self._layers()
        if len(versions) < self._snapshot_every:
            return False
        delta_size = sum(
            files.size(self.spark, version_path(self.changes.folder, version))
            for version in versions
        )
        return snapshot is None or len(versions) * delta_size >= files.size(
            self.spark, snapshot
        )

    def _layers(self) -> tuple[str | None, list[int]]:
        """Return the latest snapshot path, if any, and the delta versions written after it."""
        if (latest := max(self.snapshot_versions(), default=None)) is None:
            return None, self.changes.versions()
        return version_path(self._snapshots, latest), [
            v for v in self.changes.versions() if v > latest
        ]


class SortedTable(KeyedTable):
    """A keyed table whose files are sorted by key hash for efficient point lookups.

    Snapshots are range-partitioned by that hash, with one bucket per shuffle partition.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        schema: str,
        keys: Sequence[str],
        snapshot_every: int = 24,
    ) -> None:
        super().__init__(spark, folder, schema, keys, snapshot_every)
        self.changes = BatchLog(
            spark,
            self.changes.folder,
            f"{self.changes.schema}, key_hash INT",
            _SMALL_PAGE_OPTIONS,
        )

    def upsert(self, version: int, df: DataFrame) -> None:
        bucketed_df = self._hashed(df).repartition(
            _bucket_id(shuffle_partitions(self.spark))
        )
        super().upsert(version, bucketed_df.sortWithinPartitions("key_hash"))

    def write_reduced(
        self,
        version: int,
        df: DataFrame,
        reduce: Callable[[DataFrame, list[str]], DataFrame],
    ) -> None:
        """Like :meth:`write_snapshot`, but aggregate rows with duplicate keys, reusing the snapshot's single shuffle.

        ``reduce`` must return one row per key. It must also group by, and retain, the columns passed to it.
        """
        path = version_path(self._snapshots, version)
        layout_cols = ["bucket", "key_hash"]
        if not files.exists(self.spark, path):
            columns = (F.col(field.name).cast(field.dataType) for field in self._schema)
            with files.publishing(self.spark, path) as staging_path:
                self._write_dealt(
                    reduce(self._dealt(df), layout_cols).select(*columns, *layout_cols),
                    staging_path,
                )

    def lookup(self, wanted: DataFrame, scratch: ScratchSpace) -> DataFrame:
        """Return the current rows for the keys in ``wanted``, which must have unique keys and is read several times.

        Only the buckets containing those keys are scanned. Up to ``_MAX_PUSHDOWN_KEYS`` keys are also pushed down
        to the Parquet reader, which then skips all non-matching pages regardless of table size.
        """
        (snapshot, versions), wanted = self._layers(), self._hashed(
            wanted.select(*self.keys)
        )
        hashes = sorted(
            value for (value,) in wanted.select("key_hash").take(_MAX_PUSHDOWN_KEYS + 1)
        )
        # The single IN check rejects most rows of a page before they reach the chunked checks used for page skipping.
        predicate = (
            _key_hash_in(hashes) & _key_hash_in_chunks(hashes)
            if 0 < len(hashes) <= _MAX_PUSHDOWN_KEYS
            else F.lit(True)
        )
        lookup_keys = Dimension(wanted.drop("key_hash"), *self.keys)

        def filter_by_keys(df: DataFrame) -> DataFrame:
            with unless_set(self.spark, _KEY_PUSHDOWN_SETTINGS):
                return scratch.store(
                    lookup_keys.sieve(
                        df.filter(predicate).drop("key_hash"), "left_semi"
                    )
                )

        base_df = None
        if snapshot is not None:
            buckets_df = wanted.select(
                _bucket_id(files.read_json(self.spark, f"{snapshot}/_buckets.json"))
            ).distinct()
            bucket_ids = [bucket for (bucket,) in buckets_df.collect()]
            base_df = filter_by_keys(
                files.read_table(self.spark, snapshot).filter(
                    F.col("bucket").isin(bucket_ids)
                )
            )
        return self._merged(
            base_df, filter_by_keys(self.changes.read(versions)) if versions else None
        )

    def _write_whole(self, df: DataFrame, path: str) -> None:
        self._write_dealt(self._dealt(df), path)

    def _dealt(self, df: DataFrame) -> DataFrame:
        """Repartition by bucket. The key hash doesn't compress, so it is dropped for the shuffle and recomputed."""
        n_buckets = shuffle_partitions(self.spark)
        bucketed_df = (
            self._hashed(df)
            .withColumn("bucket", _bucket_id(n_buckets))
            .drop("key_hash")
        )
        return self._hashed(bucketed_df.repartitionById(n_buckets, "bucket"))

    def _write_dealt(self, bucketed_df: DataFrame, path: str) -> None:
        files.write_table(
            bucketed_df.sortWithinPartitions("bucket", "key_hash"),
            path,
            "bucket",
            _SMALL_PAGE_OPTIONS,
        )
        files.write_json(
            self.spark, f"{path}/_buckets.json", shuffle_partitions(self.spark)
        )

    def _hashed(self, df: DataFrame) -> DataFrame:
        return df.withColumn(
            "key_hash",
            F.hash(*(F.col(key).cast(self._schema[key].dataType) for key in self.keys)),
        )


def _bucket_id(n_buckets: int) -> Column:
    return F.expr(f"int(shiftright((key_hash + {2**31}L) * {n_buckets}, 32))")


def _key_hash_in(hashes: Sequence[int]) -> Column:
    return F.expr(f"key_hash IN ({', '.join(map(str, hashes))})")


def _key_hash_in_chunks(hashes: Sequence[int]) -> Column:
    mid = len(hashes) // 2
    if len(hashes) <= _KEYS_PER_IN_LIST:
        return _key_hash_in(hashes)
    return _key_hash_in_chunks(hashes[:mid]) | _key_hash_in_chunks(hashes[mid:])
