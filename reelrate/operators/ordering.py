"""Running totals, rankings and top-k queries that avoid sorting a whole table or group in a single task."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelrate.operators.lookup import Dimension, attach, null_safe_join
from reelrate.storage.scratch import materialize

CHUNK = "_chunk"

_PRECEDING_FRAME = (Window.unboundedPreceding, -1)
_CUMULATIVE_FRAME = (Window.unboundedPreceding, Window.currentRow)
_UNBOUNDED_FRAME = (Window.unboundedPreceding, Window.unboundedFollowing)


def range_partition(df: DataFrame, *order_by: Column | str) -> DataFrame:
    """Range-partition ``df`` on ``order_by`` and add the ascending partition ID as the ``CHUNK`` column.

    The result is materialized because Spark resamples the range boundaries for every action.
    """
    return materialize(
        df.repartitionByRange(*order_by).withColumn(CHUNK, F.spark_partition_id())
    )


def with_running_totals(
    df: DataFrame,
    order_by: Sequence[Column | str],
    sums: Mapping[str, Column | str],
    by: Sequence[str] = (),
) -> DataFrame:
    """Add a running total and a group total for each entry of ``sums``, within the groups of ``by``.

    ``name`` is the cumulative sum including the current row, and ``name_total`` is the group total. The
    values must not be null.

    Each range partition is summed in its own task and then offset by the totals of the preceding ones, so
    the only window over a whole group processes one row per partition.
    """
    chunks = range_partition(df, *by, *order_by)
    window = Window.partitionBy(*by, CHUNK).orderBy(*order_by)
    local_sums = {
        name: F.sum(col).over(window.rowsBetween(*_CUMULATIVE_FRAME))
        for name, col in sums.items()
    }
    if len(chunks.inputFiles()) <= 1:
        totals = {
            f"{name}_total": F.sum(col).over(window.rowsBetween(*_UNBOUNDED_FRAME))
            for name, col in sums.items()
        }
        return chunks.withColumns(local_sums | totals).drop(CHUNK)

    group_window = Window.partitionBy(*by).orderBy(CHUNK)
    offsets = (
        chunks.groupBy(*by, CHUNK)
        .agg(*(F.sum(col).alias(name) for name, col in sums.items()))
        .select(
            *by,
            CHUNK,
            *(
                F.coalesce(
                    F.sum(name).over(group_window.rowsBetween(*_PRECEDING_FRAME)),
                    F.lit(0),
                ).alias(name)
                for name in sums
            ),
            *(
                F.sum(name)
                .over(group_window.rowsBetween(*_UNBOUNDED_FRAME))
                .alias(f"{name}_total")
                for name in sums
            ),
        )
    )
    global_sums = {
        name: F.col(name) + local_sum for name, local_sum in local_sums.items()
    }
    keys = [*by, CHUNK]
    return (
        null_safe_join(chunks, Dimension(offsets, *keys).join_side, keys, "left")
        .withColumns(global_sums)
        .drop(CHUNK)
    )


def with_row_numbers(
    df: DataFrame, order_by: Sequence[Column | str], name: str, by: Sequence[str] = ()
) -> DataFrame:
    """Add a 1-based row number within each ``by`` group, sorting on ``order_by`` and then on all columns."""
    # The source partition ID is the final tiebreaker, so a large set of duplicates can span several range partitions.
    with_origin = df.withColumn("_origin", F.spark_partition_id())
    numbered = with_running_totals(
        with_origin, [*order_by, *with_origin.columns], {name: F.lit(1)}, by
    )
    return numbered.select(*df.columns, name)


def top_k_rows(
    df: DataFrame, k: int, *order_by: Column | str, place: str = "place"
) -> DataFrame:
    """Return the top ``k`` rows sorted on ``order_by``, numbered from 1. Each task emits only its local top ``k``."""
    return (
        df.orderBy(*order_by)
        .limit(k)
        .withColumn(place, F.row_number().over(Window.orderBy(*order_by)))
    )


def with_count_rank(
    counts: DataFrame, count_col: str, place: str = "place"
) -> DataFrame:
    """Add a rank equal to 1 plus the number of rows with a larger ``count_col``, so ties share a rank.

    Only the distinct counts are ranked. Counts that sum to N have fewer than sqrt(2N) distinct
    values, a few million for trillions of ratings. ``counts`` is scanned twice.
    """
    preceding = Window.orderBy(F.desc(count_col)).rowsBetween(*_PRECEDING_FRAME)
    ranks = (
        counts.groupBy(count_col)
        .agg(F.count("*").alias("_ties"))
        .select(
            count_col,
            (F.coalesce(F.sum("_ties").over(preceding), F.lit(0)) + 1).alias(place),
        )
    )
    return attach(counts, Dimension(ranks, count_col))


def top_with_ties(counts: DataFrame, k: int, count_col: str) -> DataFrame:
    """Return the top ``k`` rows by ``count_col``, including ties at the cutoff, with their rank in ``place``."""
    # Spark pushes the rank limit down to each task before the shuffle.
    ranked = counts.withColumn(
        "place", F.rank().over(Window.orderBy(F.desc(count_col)))
    )
    return ranked.filter(F.col("place") <= k).withColumn(
        "place", F.col("place").cast("long")
    )
