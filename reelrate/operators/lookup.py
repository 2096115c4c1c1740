"""Skew-aware many-to-one joins.

The catalogue and the effect tables grow with the data, so a table is broadcast only after a size
check. Larger tables use a shuffle join in which hot keys are salted across several tasks and only
the dimension rows for those keys are replicated.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Collection, Sequence
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelrate.operators.frames import shuffle_partitions, small_table
from reelrate.storage.scratch import materialize

BROADCAST_BYTES_SETTING = "spark.reelrate.maxBroadcastBytes"
DEFAULT_BROADCAST_BYTES = 64 * 1024 * 1024

_SAMPLE_FRACTION = 0.01  # fraction of rows sampled to detect hot keys
_MIN_SAMPLED_ROWS = 10  # minimum for a key to count as hot; fewer rows give no reliable frequency estimate
_SALT_BUCKETS_PER_TASK = (
    4  # each salt bucket of a hot key holds a quarter of an average task's rows
)
_COUNTED_PER_TASK = (
    500_000  # rows that a task holds in hash tables while counting duplicates
)
_FILTER_WORDS = (
    1 << 21
)  # 64-bit words in the Bloom filter used for a table too large to broadcast

_EXPLODE_SALTS_SQL = "explode(sequence(0, coalesce(_pieces, 1) - 1))"


class Dimension:
    """A lookup table with at most one row per join key. Keys are matched with null-safe equality.

    ``rows`` may be evaluated more than once, so it should be cheap; use :meth:`stored` otherwise.
    Keys listed in ``never_null`` use plain equality, which Spark joins faster.
    ``most_bytes`` lowers the broadcast threshold, for a table that is large relative to the shuffle it would avoid.
    """

    def __init__(
        self,
        rows: DataFrame,
        *keys: str,
        never_null: Collection[str] = (),
        most_bytes: float = math.inf,
    ) -> None:
        self.rows = rows
        self.keys = keys
        self.never_null = never_null
        self._most_bytes = most_bytes

    @classmethod
    def stored(
        cls, rows: DataFrame, *keys: str, never_null: Collection[str] = ()
    ) -> Dimension:
        """Materialize ``rows`` eagerly and return a dimension backed by the result."""
        return cls(materialize(rows), *keys, never_null=never_null)

    @cached_property
    def broadcast_side(self) -> DataFrame | None:
        """The table as the broadcast side of a join, or None if it is too large or broadcasting is disabled."""
        spark = self.rows.sparkSession
        auto_threshold = (
            spark._jsparkSession.sessionState().conf().autoBroadcastJoinThreshold()
        )
        if auto_threshold < 0:
            return None
        if (
            self.rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
            <= auto_threshold
        ):
            return self.rows  # the planner broadcasts it without a hint
        limit = int(
            spark.conf.get(BROADCAST_BYTES_SETTING, str(DEFAULT_BROADCAST_BYTES))
        )
        return (
            F.broadcast(self.rows)
            if measure_bytes(self.rows) <= min(limit, self._most_bytes)
            else None
        )

    @property
    def join_side(self) -> DataFrame:
        """The table for an unsalted join with rows that have no hot keys, broadcast if it is small enough."""
        return self.rows if self.broadcast_side is None else self.broadcast_side

    def sieve(self, rows: DataFrame, how: str) -> DataFrame:
        """Apply a "left_semi" or "left_anti" join. ``rows`` must have no hot or null keys and be cheap to scan twice.

        If the table is too large, a single-hash Bloom filter of its keys is broadcast instead, and only candidate
        matches are shuffled for the exact join. A saturated filter gives more false positives but no false negatives.
        """
        keys = list(self.keys)
        if self.broadcast_side is not None:
            return rows.join(self.broadcast_side, keys, how)
        key_hash = F.xxhash64(
            *(F.col(key).try_cast(rows.schema[key].dataType) for key in keys)
        )
        word = F.pmod(F.shiftright(key_hash, 6), F.lit(_FILTER_WORDS))
        bit = key_hash.bitwiseAND(63).cast("int")
        bit_positions = self.rows.select(word.alias("_word"), bit.alias("_bit"))
        bitmap = bit_positions.groupBy("_word").agg(
            F.expr("bit_or(shiftleft(1L, _bit)) AS _bits")
        )
        probed = rows.withColumn("_word", word).join(
            F.broadcast(bitmap), "_word", "left"
        )
        might_match = F.bit_get(F.coalesce("_bits", F.lit(0)), bit) == 1
        joined = (
            probed.filter(might_match).select(*rows.columns).join(self.rows, keys, how)
        )
        return (
            joined
            if how == "left_semi"
            else joined.unionByName(probed.filter(~might_match).select(*rows.columns))
        )


def measure_bytes(rows: DataFrame) -> int:
    """Estimate the in-memory size in bytes of a DataFrame of numbers, strings, arrays of either, and vectors."""
    size_exprs = [f"{8 * (len(rows.columns) + 2)}L"]
    for name, dtype in rows.dtypes:
        if dtype in ("string", "binary"):
            size_exprs.append(f"coalesce(octet_length(`{name}`), 0)")
        elif dtype in ("array<string>", "array<binary>"):
            size_exprs.append(
                f"coalesce(aggregate(`{name}`, 16L, (n, text) -> n + 16 + nvl(octet_length(text), 0)), 0)"
            )
        elif dtype.startswith("array"):
            size_exprs.append(f"coalesce(16 + 8L * array_size(`{name}`), 0)")
        elif dtype == "vector":
            rows = rows.withColumn(name, F.unwrap_udt(name))
            size_exprs.append(f"coalesce(64 + 12L * array_size(`{name}`.values), 0)")
    return rows.selectExpr(f"sum({' + '.join(size_exprs)})").first()[0] or 0


class FactTable:
    """The large side of dimension joins. Reuse an instance across joins, since it caches the detected hot keys."""

    def __init__(self, rows: DataFrame) -> None:
        self.rows = rows
        self._hot_keys: dict[tuple[str, ...], DataFrame | None] = {}

    def attach(
        self, *dimensions: Dimension, how: str = "left", onto: DataFrame | None = None
    ) -> DataFrame:
        """Join each dimension on its keys; ``how`` is "left", "inner", "left_semi" or "left_anti".

        Pass ``onto`` to join to a DataFrame derived from the rows, without evaluating it to detect hot keys.
        """
        joined = self.rows if onto is None else onto
        for dimension in dimensions:
            if dimension.broadcast_side is not None:
                joined = null_safe_join(
                    joined,
                    dimension.broadcast_side,
                    dimension.keys,
                    how,
                    dimension.never_null,
                )
            elif (hot_keys := self._hot(dimension.keys)) is not None:
                joined = _salted_join(
                    _salt_fact_rows(joined, dimension.keys, hot_keys),
                    dimension,
                    hot_keys,
                    how,
                ).drop("_salt")
            else:
                joined = null_safe_join(
                    joined, dimension.rows, dimension.keys, how, dimension.never_null
                )
        return joined

    def gather(self, joined: DataFrame, *keys: str) -> DataFrame:
        """Repartition a result of :meth:`attach` by ``keys``, salting hot keys.

        Use this before an aggregation with dozens of sums and few rows per key. If those rows are spread
        across partitions, partial aggregation would shuffle all the sums for nearly every row.
        """
        if (hot_keys := self._hot(keys)) is None:
            return joined.repartition(*keys)
        return (
            _salt_fact_rows(joined, keys, hot_keys)
            .repartition(*keys, "_salt")
            .drop("_salt")
        )

    def thinned(
        self, reduce_fn: Callable[[DataFrame], DataFrame], *keys: str
    ) -> DataFrame:
        """Apply ``reduce_fn`` to the rows of hot keys, leaving all other rows unchanged."""
        if (hot_keys := self._hot(keys)) is None:
            return self.rows
        flagged = _add_salt(self.rows, keys, hot_keys, "_pieces")
        skewed_df, regular_df = (
            flagged.filter(cond).drop("_salt")
            for cond in ("_salt IS NOT NULL", "_salt IS NULL")
        )
        return regular_df.unionByName(reduce_fn(skewed_df))

    def count_copies(
        self, count_col: str, dimension: Dimension | None = None
    ) -> DataFrame:
        """Deduplicate the rows, count their occurrences and left join ``dimension``, in a single shuffle.

        Duplicates share a join key, so any shuffle that the join needs also co-locates them. Only the few
        rows with enough duplicates to cause skew are pre-aggregated before it.
        """
        if dimension is None or dimension.broadcast_side is not None:
            counts = self._count_in_bounded_tasks(count_col)
            return counts if dimension is None else self.attach(dimension, onto=counts)

        columns = self.rows.columns
        rows = self._count_crowds(count_col, self._hot(tuple(columns)))
        if (hot_keys := self._hot(dimension.keys)) is None:
            joined = null_safe_join(
                rows, dimension.rows, dimension.keys, "left", dimension.never_null
            )
        else:
            joined = _salted_join(
                _add_salt(rows, dimension.keys, hot_keys, _hash_salt_sql(columns)),
                dimension,
                hot_keys,
                "left",
            )
        return _sum_by_other_columns(joined, count_col).drop("_salt")

    def _count_in_bounded_tasks(self, count_col: str) -> DataFrame:
        """Count duplicates. Most rows are unique, so a large table is repartitioned first to bound the rows per task.

        Partitioning by the first column co-locates rows that share it, keeping compression consistent at any scale.
        """
        spark = self.rows.sparkSession
        columns = self.rows.columns
        n_rows = self.rows.count()
        if n_rows <= _COUNTED_PER_TASK:
            return _sum_by_other_columns(self._count_crowds(count_col, None), count_col)
        min_tasks = min(
            shuffle_partitions(spark), spark.sparkContext.defaultParallelism
        )
        n_tasks = max(min_tasks, -(-n_rows // _COUNTED_PER_TASK))
        keys = columns[:1]
        if (hot_keys := _find_hot_keys(self.rows, keys, n_tasks)) is None:
            return _sum_by_other_columns(
                self._count_crowds(count_col, None).repartition(n_tasks, *keys),
                count_col,
            )
        rows = self._count_crowds(
            count_col, _find_hot_keys(self.rows, columns, n_tasks)
        )
        partitioned = _add_salt(
            rows, keys, hot_keys, _hash_salt_sql(columns)
        ).repartition(n_tasks, *keys, "_salt")
        return _sum_by_other_columns(partitioned, count_col).drop("_salt")

    def _count_crowds(
        self, count_col: str, hot_row_hashes: DataFrame | None
    ) -> DataFrame:
        """Add a count of 1 to each row, then pre-aggregate the heavily duplicated rows in ``hot_row_hashes``."""
        rows = self.rows.withColumn(count_col, F.lit(1).cast("long"))
        if hot_row_hashes is None:
            return rows
        flagged = _add_salt(rows, self.rows.columns, hot_row_hashes, "_pieces")
        skewed_df, regular_df = (
            flagged.filter(cond).drop("_salt")
            for cond in ("_salt IS NOT NULL", "_salt IS NULL")
        )
        return regular_df.unionByName(_sum_by_other_columns(skewed_df, count_col))

    def _hot(self, keys: tuple[str, ...]) -> DataFrame | None:
        if keys not in self._hot_keys:
            self._hot_keys[keys] = (
                None if self.rows.isStreaming else _find_hot_keys(self.rows, keys)
            )
        return self._hot_keys[keys]


def attach(rows: DataFrame, *dimensions: Dimension, how: str = "left") -> DataFrame:
    """Enrich ``rows`` with the columns of each dimension. The joins are many-to-one, so rows never fan out."""
    return FactTable(rows).attach(*dimensions, how=how)


def skew_aware_join(rows: DataFrame, right: DataFrame, *keys: str) -> DataFrame:
    """Inner join with a table that may have several rows per key, handling skew as :func:`attach` does."""
    return FactTable(rows).attach(Dimension(right, *keys, never_null=keys), how="inner")


def null_safe_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: str,
    never_null: Collection[str] = (),
) -> DataFrame:
    """Join on ``keys`` with null-safe equality, keeping the key columns from ``left``."""
    aliases = {key: f"_right_{index}" for index, key in enumerate(keys)}
    conditions = (
        f"`{key}` {'=' if key in never_null else '<=>'} {alias}"
        for key, alias in aliases.items()
    )
    return left.join(
        right.withColumnsRenamed(aliases), F.expr(" AND ".join(conditions)), how
    ).drop(*aliases.values())


def _sum_by_other_columns(rows: DataFrame, sum_col: str) -> DataFrame:
    return rows.groupBy(*rows.drop(sum_col).columns).agg(F.sum(sum_col).alias(sum_col))


def _hash_salt_sql(columns: Sequence[str]) -> str:
    """Build a SQL expression that assigns the same salt to rows with equal values in ``columns``."""
    return f"pmod(hash({', '.join(f'`{column}`' for column in columns)}), coalesce(_pieces, 1))"


def _find_hot_keys(
    rows: DataFrame, keys: Sequence[str], n_tasks: int | None = None
) -> DataFrame | None:
    """Return each hot key's hash and number of salt buckets, or None if there are no hot keys.

    Sampling only affects partitioning, never the result of a join.
    """
    spark = rows.sparkSession
    total_buckets = _SALT_BUCKETS_PER_TASK * (n_tasks or shuffle_partitions(spark))
    sample = rows.select(F.xxhash64(*keys).alias("_key_hash")).sample(
        _SAMPLE_FRACTION, seed=0
    )
    counts = sample.groupBy("_key_hash").count()
    n_salts = F.ceil(
        F.col("count") * total_buckets / counts.agg(F.sum("count")).scalar()
    )
    # Fewer than `total_buckets` keys can need multiple buckets. Collect them so both join sides use the same list.
    hot_keys = (
        counts.filter((F.col("count") >= _MIN_SAMPLED_ROWS) & (n_salts > 1))
        .select("_key_hash", n_salts)
        .collect()
    )
    return (
        small_table(spark, hot_keys, "_key_hash BIGINT, _pieces INT")
        if hot_keys
        else None
    )


def _add_salt(
    rows: DataFrame, keys: Sequence[Column | str], hot_keys: DataFrame, salt_sql: str
) -> DataFrame:
    flagged = rows.join(
        F.broadcast(hot_keys), F.xxhash64(*keys) == F.col("_key_hash"), "left"
    )
    return flagged.withColumn("_salt", F.expr(salt_sql)).drop("_key_hash", "_pieces")


def _salt_fact_rows(
    rows: DataFrame, keys: Sequence[str], hot_keys: DataFrame
) -> DataFrame:
    """Salt the rows of hot keys by their IDs and timestamps, and exact duplicates by partition ID.

    Unlike rand() or a computed floating-point value, both are stable across task retries.
    """
    hash_args = "".join(
        f", `{name}`"
        for name, dtype in rows.dtypes
        if dtype == "bigint" and name not in keys
    )
    return _add_salt(
        rows,
        keys,
        hot_keys,
        f"int(pmod(bigint(hash(0{hash_args})) + spark_partition_id(), coalesce(_pieces, 1)))",
    )


def _salted_join(
    salted_df: DataFrame, dimension: Dimension, hot_keys: DataFrame, how: str
) -> DataFrame:
    # Both sides must agree on which keys are hot, and equal numbers of different types hash differently.
    cast_keys = [
        F.col(key).try_cast(salted_df.schema[key].dataType) for key in dimension.keys
    ]
    replicated_df = _add_salt(dimension.rows, cast_keys, hot_keys, _EXPLODE_SALTS_SQL)
    keys = [*dimension.keys, "_salt"]
    never_null = [*dimension.never_null, "_salt"]
    return null_safe_join(salted_df, replicated_df, keys, how, never_null)
