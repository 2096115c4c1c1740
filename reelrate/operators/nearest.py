"""Nearest-key joins for numeric keys that may have no exact match in the lookup table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelrate.operators.blocks import UserBlocks
from reelrate.operators.lookup import Dimension, attach
from reelrate.operators.ordering import CHUNK, range_partition

MAX_INLINED_KEYS = 1_000


def with_nearest(
    df: DataFrame,
    lookup_df: DataFrame,
    key: str,
    output_col: str,
    max_inlined: int = MAX_INLINED_KEYS,
) -> DataFrame:
    """Add ``output_col`` with the value of ``key`` in ``lookup_df`` that is nearest to the row's key.

    Ties resolve to the smaller value. The result is null if the key is null or there are no lookup values.
    Up to ``max_inlined`` lookup values, such as movie ages, are inlined as literals so ``df`` is not
    shuffled; larger sets are range-partitioned together with the distinct keys of ``df``.
    """
    lookup_keys = lookup_df.select(key).filter(F.col(key).isNotNull()).distinct()
    values = sorted(value for (value,) in lookup_keys.take(max_inlined + 1))
    if len(values) <= max_inlined:
        return df.withColumn(
            output_col, _nearest_by_literals(key, values, dict(lookup_keys.dtypes)[key])
        )
    return attach(
        df, Dimension.stored(_nearest_by_range(df, lookup_keys, key, output_col), key)
    )


def attach_nearest(
    df: DataFrame,
    dimensions: Sequence[Dimension],
    nearest_keys: Sequence[str],
    how: str = "left",
    blocks: UserBlocks | None = None,
) -> DataFrame:
    """Join single-key dimensions, matching ``nearest_keys`` by distance and all other keys exactly.

    If ``df`` is derived from ``blocks``, its block partitioning is preserved.
    """
    lookups, match_cols = [], []
    for index, dimension in enumerate(dimensions):
        (key,) = dimension.keys
        if key in nearest_keys:
            match_col = f"_nearest_{index}"
            df = with_nearest(df, dimension.rows, key, match_col)
            lookups.append(
                Dimension(dimension.rows.withColumnRenamed(key, match_col), match_col)
            )
            match_cols.append(match_col)
        else:
            lookups.append(dimension)
    joined = (
        attach(df, *lookups, how=how)
        if blocks is None
        else blocks.attach(*lookups, how=how, onto=df)
    )
    return joined.drop(*match_cols)


def _nearest_by_literals(key: str, values: list, dtype: str) -> Column:
    if not values:
        return F.lit(None).cast(dtype)
    literals = ", ".join(f"CAST('{value}' AS {dtype})" for value in values)
    nearest = f"array_min(transform(array({literals}), v -> struct(abs(v - `{key}`) AS distance, v AS value))).value"
    return F.expr(
        f"CASE WHEN `{key}` IS NULL OR `{key}` IN ({literals}) THEN `{key}` ELSE {nearest} END"
    )


def _nearest_by_range(
    df: DataFrame, lookup_keys: DataFrame, key: str, output_col: str
) -> DataFrame:
    points = (
        lookup_keys.selectExpr(f"`{key}` AS point", f"`{key}` AS known")
        .unionByName(
            df.selectExpr(f"`{key}` AS point").filter("point IS NOT NULL"),
            allowMissingColumns=True,
        )
        .groupBy("point")
        .agg(F.max("known").alias("known"))
    )
    chunks = range_partition(points, "point")
    # One row per chunk, with the nearest lookup values in the preceding and following chunks.
    preceding = Window.orderBy(CHUNK).rowsBetween(Window.unboundedPreceding, -1)
    following = Window.orderBy(F.desc(CHUNK)).rowsBetween(Window.unboundedPreceding, -1)
    boundaries = (
        chunks.groupBy(CHUNK)
        .agg(F.min("known").alias("lowest"), F.max("known").alias("highest"))
        .select(
            CHUNK,
            F.max("highest").over(preceding).alias("before"),
            F.min("lowest").over(following).alias("after"),
        )
    )
    chunk_window = Window.partitionBy(CHUNK)
    return (
        chunks.join(boundaries, CHUNK)
        .select(
            "point",
            F.greatest(
                F.max("known").over(chunk_window.orderBy("point")), "before"
            ).alias("below"),
            F.least(
                F.min("known").over(chunk_window.orderBy(F.desc("point"))), "after"
            ).alias("above"),
        )
        .selectExpr(
            f"point AS `{key}`",
            f"if(above IS NULL OR point - below <= above - point, below, above) AS `{output_col}`",
        )
    )
