"""Ratings bucketed by user into blocks that are written once and joined repeatedly without a reshuffle.

Joining a dimension that is too large to broadcast normally shuffles the ratings, along with every column added
so far. Here only the dimension is shuffled: each row is replicated once to every block that contains its key.
Per-user aggregates are complete within a block, so they can be computed and used locally. Only skewed users,
large enough to overload a block, are salted across all blocks and need a shuffle to aggregate.
"""

from __future__ import annotations

import threading
from collections import Counter
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import ExitStack, contextmanager
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

from reelrate.operators.lookup import Dimension, null_safe_join
from reelrate.session import unless_set
from reelrate.sources.tables import IDS
from reelrate.storage.scratch import BucketSpec, ScratchSpace

ROWS_PER_BLOCK = 2_000_000

_VALUES_PER_ID = (
    128  # values per ID that fit in a task's memory at the default block size
)
_ROWS_PER_FILE = 4_000_000
_AGGREGATED_ROWS_PER_FILE = 1_000_000  # a task holds all of these rows in a hash table
_SAMPLE_ROWS_PER_BLOCK = (
    400  # sample size for detecting users that would fill half a block or half a part
)
_PARTS_PER_BLOCK = (
    8  # this many packed parts use about as much memory as one unpacked part
)

# Lets Spark join two tables without a shuffle when they are co-partitioned on only one of the join keys.
_COPARTITION_CONF = {"spark.sql.requireAllClusterKeysForCoPartition": "false"}
_lock = threading.Lock()
_ref_counts: Counter[SparkSession] = Counter()
_conf_overrides: dict[SparkSession, ExitStack] = {}

# Aggregates a DataFrame by the given columns, optionally with additional grouping keys.
type PerUser = Callable[[DataFrame, list[str]], DataFrame]


def block_size(values_per_id: int) -> int:
    """Return the rows per block at which a task can hold ``values_per_id`` numbers for each user or movie."""
    return ROWS_PER_BLOCK * _VALUES_PER_ID // max(values_per_id, _VALUES_PER_ID // 2)


@contextmanager
def in_place(spark: SparkSession) -> Iterator[None]:
    """Enable co-partitioned joins on blocks. Actions run outside give the same rows but shuffle. Thread-safe."""
    with _lock:
        _conf_overrides.setdefault(spark, ExitStack()).enter_context(
            unless_set(spark, _COPARTITION_CONF)
        )
        _ref_counts[spark] += 1
    try:
        yield
    finally:
        with _lock:
            _ref_counts[spark] -= 1
            if not _ref_counts[spark]:
                del _ref_counts[spark]
                _conf_overrides.pop(spark).close()


@dataclass(frozen=True)
class _BucketLayout:
    """One label per block, each of which Spark hashes to a distinct bucket, and the hashes of skewed users."""

    labels: list[int]
    shared_users: list[int]
    user_type: DataType

    @classmethod
    def of(
        cls, rows: DataFrame, n_rows: int, n_blocks: int, parts_per_block: int = 1
    ) -> _BucketLayout:
        candidates = rows.sparkSession.range(64 * n_blocks, numPartitions=1).selectExpr(
            "int(id) AS label"
        )
        labels = (
            candidates.groupBy(F.pmod(F.hash("label"), F.lit(n_blocks)))
            .agg(F.min("label"))
            .collect()
        )
        layout = cls(
            sorted(label for _, label in labels), [], rows.schema["user_id"].dataType
        )
        # Sampling only affects partitioning, never the results.
        fraction = min(
            1.0, _SAMPLE_ROWS_PER_BLOCK * n_blocks * parts_per_block / max(n_rows, 1)
        )
        counts = (
            rows.select("user_id")
            .sample(fraction, seed=0)
            .groupBy(layout.position())
            .count()
        )
        skewed_users = counts.filter(
            F.col("count") > _SAMPLE_ROWS_PER_BLOCK / 2
        ).collect()
        layout.shared_users.extend(sorted(user_hash for user_hash, _ in skewed_users))
        return layout

    def position(self) -> Column:
        return F.shiftright(F.xxhash64(F.col("user_id").try_cast(self.user_type)), 1)

    def is_shared(self) -> Column:
        return self.position().isin(self.shared_users)

    def label(self, position: Column) -> Column:
        return F.coalesce(
            F.lit(self.labels)[F.pmod(position, F.lit(len(self.labels)))], F.lit(0)
        )


class UserBlocks:
    """Materialized ``rows`` bucketed by ``user_id``. Derived DataFrames must keep the ``_block`` column.

    With ``in_parts``, users are sub-partitioned by ``_part`` and rows are not materialized: read them once and pack.
    """

    def __init__(
        self,
        rows: DataFrame,
        scratch: ScratchSpace,
        layout: _BucketLayout,
        files_per_block: int = 1,
        summed: Sequence[str] = (),
        in_parts: bool = False,
    ) -> None:
        self._scratch = scratch
        self._layout = layout
        self._routes: dict[str, DataFrame] = {}
        self._routing = threading.Lock()
        keys = rows.drop(*summed).columns
        sum_exprs = [F.sum(name).alias(name) for name in summed]
        if summed:
            skewed_df = rows.filter(layout.is_shared()).groupBy(*keys).agg(*sum_exprs)
            rows = rows.filter(~layout.is_shared()).unionByName(skewed_df)
        # Salt skewed users by IDs and timestamps, and duplicates by partition ID; both are stable across task retries.
        bigint_cols = [name for name, dtype in rows.dtypes if dtype == "bigint"]
        salt = F.hash(F.lit(0), *bigint_cols).cast("long") + (
            0 if summed else F.spark_partition_id()
        )
        self.n_files = n_files = len(layout.labels) * files_per_block
        file_id = F.pmod(
            layout.position() + F.when(layout.is_shared(), salt).otherwise(0),
            F.lit(n_files),
        )
        partitioned = rows.withColumn("_file", file_id.cast("int")).repartitionById(
            n_files, "_file"
        )
        if summed:
            partitioned = partitioned.groupBy("_file", *keys).agg(*sum_exprs)
        bucketed = partitioned.select(
            *rows.columns, layout.label(F.col("_file")).alias("_block"), "_file"
        )
        self.rows = (
            bucketed.withColumnRenamed("_file", "_part")
            if in_parts
            else self.store(bucketed.drop("_file"))
        )

    @classmethod
    def of(
        cls,
        rows: DataFrame,
        scratch: ScratchSpace,
        rows_per_block: int = ROWS_PER_BLOCK,
        summed: Sequence[str] = (),
    ) -> UserBlocks:
        """Partition ``rows`` into blocks of about ``rows_per_block`` rows, with at least one block per core.

        ``rows`` is scanned several times. Any ``summed`` columns are summed, grouping by all other columns.
        """
        n_rows = rows.count()
        n_blocks = max(
            rows.sparkSession.sparkContext.defaultParallelism,
            -(-n_rows // rows_per_block),
        )
        layout = _BucketLayout.of(rows, n_rows, n_blocks)
        rows_per_file = _AGGREGATED_ROWS_PER_FILE if summed else _ROWS_PER_FILE
        return cls(
            rows, scratch, layout, n_rows // n_blocks // rows_per_file + 1, summed
        )

    @classmethod
    def in_parts(
        cls, rows: DataFrame, scratch: ScratchSpace, n_rows: int, rows_per_part: int
    ) -> UserBlocks:
        """Partition the ``n_rows`` rows into blocks, each split into parts of up to roughly ``rows_per_part`` rows.

        A block's parts share one copy of the data replicated to it, so larger inputs add parts before adding blocks.
        """
        n_parts = max(1, -(-n_rows // rows_per_part))
        n_cores = rows.sparkSession.sparkContext.defaultParallelism
        n_blocks = n_cores * -(-n_parts // (n_cores * _PARTS_PER_BLOCK))
        parts_per_block = -(-n_parts // n_blocks)
        return cls(
            rows,
            scratch,
            _BucketLayout.of(rows, n_rows, n_blocks, parts_per_block),
            parts_per_block,
            in_parts=True,
        )

    @property
    def shares_users(self) -> bool:
        """Whether any skewed user is salted across the blocks."""
        return bool(self._layout.shared_users)

    def is_shared(self) -> Column:
        """Return a predicate that is true for the rows of skewed users."""
        return self._layout.is_shared()

    def alongside(self, rows: DataFrame) -> UserBlocks:
        """Co-partition another DataFrame with these blocks."""
        return UserBlocks(rows, self._scratch, self._layout)

    def replace(self, rows: DataFrame) -> None:
        """Replace the stored data with ``rows``, which must be the same rows with only non-key values changed."""
        previous_df, self.rows = self.rows, self.store(rows)
        self._scratch.release(previous_df)

    def attach(
        self, *dimensions: Dimension, how: str = "left", onto: DataFrame | None = None
    ) -> DataFrame:
        """Join single-key dimensions to the rows, or to the derived DataFrame ``onto``, as ``FactTable`` does."""
        joined = rows = self.rows if onto is None else onto
        for dimension in dimensions:
            (key,) = dimension.keys
            if key not in IDS and dimension.broadcast_side is not None:
                joined = null_safe_join(
                    joined,
                    F.broadcast(dimension.rows),
                    [key],
                    how,
                    dimension.never_null,
                )
            else:
                dim_df = self.deliver(
                    self.routed(dimension, rows)
                    .withColumn("_block", F.explode("_to"))
                    .drop("_to")
                )
                never_null = ["_block", *dimension.never_null]
                joined = null_safe_join(
                    joined,
                    dim_df.hint("shuffle_hash"),
                    ["_block", key],
                    how,
                    never_null,
                )
        return joined

    def per_user(self, rows: DataFrame, agg_fn: PerUser) -> DataFrame:
        """Aggregate ``rows`` per user with ``agg_fn``. ``rows`` must be derived from these blocks."""
        regular_df, skewed_df = self._summaries(rows, agg_fn)
        return (
            regular_df.drop("_block")
            if skewed_df is None
            else regular_df.drop("_block").unionByName(skewed_df)
        )

    def with_per_user(
        self, onto: DataFrame, rows: DataFrame, agg_fn: PerUser, *keys: str
    ) -> DataFrame:
        """Left join ``onto`` with :meth:`per_user` on user and ``keys``, without materializing or shuffling either."""
        regular_df, skewed_df = self._summaries(rows, agg_fn)
        keys = ["_block", "user_id", *keys]
        joined = null_safe_join(
            onto, regular_df.hint("shuffle_hash"), keys, "left", keys
        )
        if skewed_df is None:
            return joined
        aliases = {name: f"_shared{name}" for name in skewed_df.drop(*keys).columns}
        joined = null_safe_join(
            joined,
            F.broadcast(skewed_df.withColumnsRenamed(aliases)),
            keys[1:],
            "left",
            keys,
        )
        return joined.withColumns(
            {name: F.coalesce(name, aliases[name]) for name in aliases}
        ).drop(*aliases.values())

    def store(
        self, rows: DataFrame, options: Mapping[str, str] | None = None
    ) -> DataFrame:
        """Write rows already partitioned by ``_block`` as a bucketed table, so later reads keep the partitioning."""
        return self._scratch.store(
            BucketSpec(rows, len(self._layout.labels), "_block", options)
        )

    def deliver(self, rows: DataFrame) -> DataFrame:
        """Repartition rows by ``_block`` to match the bucket layout."""
        return rows.repartition(len(self._layout.labels), "_block")

    def routed(self, dimension: Dimension, rows: DataFrame | None = None) -> DataFrame:
        """Add ``_to`` to the dimension: the blocks whose stored rows, or the derived ``rows``, contain each key."""
        (key,), layout = dimension.keys, self._layout
        if key == "user_id":
            target = F.array(layout.label(layout.position()))
            return dimension.rows.withColumn(
                "_to",
                F.when(layout.is_shared(), F.lit(layout.labels)).otherwise(target),
            )
        routes = (
            self._blocks_by(key)
            if key in self.rows.columns
            else self._find_blocks(rows, key)
        )
        return null_safe_join(
            dimension.rows, routes, [key], "inner", dimension.never_null
        )

    def _summaries(
        self, rows: DataFrame, agg_fn: PerUser
    ) -> tuple[DataFrame, DataFrame | None]:
        is_skewed = self._layout.is_shared()
        regular_df = agg_fn(rows.filter(~is_skewed), ["_block", "user_id"])
        return regular_df, (
            agg_fn(rows.filter(is_skewed), ["user_id"])
            if self._layout.shared_users
            else None
        )

    def _blocks_by(self, key: str) -> DataFrame:
        with self._routing:
            if key not in self._routes:
                self._routes[key] = self._find_blocks(self.rows, key)
            return self._routes[key]

    def _find_blocks(self, rows: DataFrame, key: str) -> DataFrame:
        block_keys = rows.select("_block", key).distinct().repartition(key)
        return self._scratch.store(
            block_keys.groupBy(key).agg(F.collect_list("_block").alias("_to"))
        )
