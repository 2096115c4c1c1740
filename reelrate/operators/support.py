"""Minimum-support filters that keep the users, movies or other groups with enough ratings."""

from __future__ import annotations

from itertools import cycle

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelrate.operators.lookup import Dimension, attach
from reelrate.storage.scratch import ScratchSpace, materialize

# Materialize the edges periodically to keep the chain of filters in the query plan short.
_PASSES_PER_REWRITE = 8


def group_means(
    ratings: DataFrame, key: str, min_ratings: int = 1, min_groups: int = 0
) -> DataFrame:
    """Return the count and mean of non-null ratings for each group with at least ``min_ratings`` of them.

    If ``min_groups`` is set, the result is empty unless at least that many groups qualify.
    """
    groups = (
        ratings.groupBy(key)
        .agg(F.count("rating").alias("n_ratings"), F.avg("rating").alias("mean_rating"))
        .filter(F.col("n_ratings") >= min_ratings)
    )
    if not min_groups:
        return groups
    groups = materialize(groups)
    return groups.filter(groups.agg(F.count("*")).scalar() >= min_groups)


def bipartite_k_core(
    df: DataFrame, left_col: str, right_col: str, min_degree: int
) -> dict[str, DataFrame]:
    """Find the largest ID sets in which each ID has at least ``min_degree`` retained neighbors in the other column.

    Returns ``(id, n_partners)`` for each of the two columns. Low-degree IDs are pruned from each side in turn
    until one side has none. After the first passes they are few enough to filter out without a shuffle.
    """
    is_low_degree = F.col("n_partners") < min_degree
    degrees: dict[str, DataFrame] = {}
    with ScratchSpace(df.sparkSession) as scratch:
        edges = scratch.store(df.select(left_col, right_col).distinct())
        for iteration, side in enumerate(cycle([left_col, right_col]), 1):
            degrees[side] = scratch.store(
                edges.groupBy(side).agg(F.count("*").alias("n_partners"))
            )
            low_degree_ids = Dimension(
                degrees[side].filter(is_low_degree).select(side), side
            )
            if iteration > 1 and low_degree_ids.rows.isEmpty():
                break
            edges = attach(edges, low_degree_ids, how="left_anti")
            if (
                low_degree_ids.broadcast_side is None
                or iteration % _PASSES_PER_REWRITE == 0
            ):
                edges = scratch.store(edges)
                scratch.release_all(but=[edges, degrees[side]])
        return {
            side: scratch.keep(table).filter(~is_low_degree)
            for side, table in degrees.items()
        }
