"""Approximate aggregations using fixed-size sketches, for cases where exact results would shuffle every id.

Each task builds sketches from its own rows. These are merged in two stages, first per salt bucket and
then across buckets, so that no single task has to merge the sketches of all the others.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelrate.functions.genres import genre_set
from reelrate.functions.numbers import to_sql_double_array
from reelrate.functions.times import rating_year
from reelrate.operators.lookup import Dimension, attach
from reelrate.sources.tables import IDS

# With a million tasks, each merge in either stage combines about a thousand sketches.
_NUM_SALT_BUCKETS = 1024
# Tracking this multiple of the maximum heavy-hitter count keeps the sketch error below a quarter of the threshold.
_TRACKED_ITEMS_FACTOR = 12
# 2^14 registers give a standard error of 0.8%, so 5% is six standard errors.
_HLL_LG_CONFIG_K = 14
# By default Spark falls back to sort-based aggregation at 128 groups per task; 2,048 groups use at most 32 MB.
SKETCH_SETTINGS = {"spark.sql.objectHashAggregate.sortBased.fallbackThreshold": "2048"}


def build_audience_sketches(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Compute the row count and HyperLogLog sketches of users and movies per genre and rating year."""
    catalogue = Dimension(
        movies.select("movie_id", genre_set().alias("names")),
        "movie_id",
        never_null=IDS,
    )
    dated_ratings = ratings.filter("rated_at IS NOT NULL").withColumn(
        "rating_year", rating_year()
    )
    return (
        _with_salt(attach(dated_ratings, catalogue, how="inner"))
        .withColumn("genre", F.explode("names"))
        .groupBy("genre", "rating_year", "_team")
        .agg(
            F.count("*").alias("n_rows"),
            F.hll_sketch_agg("user_id", _HLL_LG_CONFIG_K).alias("users"),
            F.hll_sketch_agg("movie_id", _HLL_LG_CONFIG_K).alias("movies"),
        )
        .groupBy("genre", "rating_year")
        .agg(
            F.sum("n_rows").alias("n_rows"),
            *(F.hll_union_agg(name).alias(name) for name in ("users", "movies")),
        )
    )


def estimate_audience(sketches: DataFrame, *by: str) -> DataFrame:
    """Estimate distinct users and movies per ``by``. Filter :func:`build_audience_sketches` first to select years or genres."""
    return sketches.groupBy(*by).agg(
        F.sum("n_rows").alias("n_rows"),
        F.hll_sketch_estimate(F.hll_union_agg("users")).alias("approx_users"),
        F.hll_sketch_estimate(F.hll_union_agg("movies")).alias("approx_movies"),
    )


def find_heavy_hitters(ratings: DataFrame, one_in: int = 1000) -> DataFrame:
    """Return ``(kind, entity_id, approx_rows)`` for movies and users with at least ``1 / one_in`` of all rows.

    A frequent-items sketch yields up to ``2 * one_in`` candidates per kind with no false negatives. A second
    pass counts only those candidates to eliminate false positives.
    """
    kinds = ("movie", "user")
    max_items_tracked = _TRACKED_ITEMS_FACTOR * one_in
    frequent_items = (
        _with_salt(
            ratings.unpivot(
                [],
                [F.col(f"{kind}_id").alias(kind) for kind in kinds],
                "kind",
                "entity_id",
            )
        )
        .groupBy("kind", "_team")
        .agg(
            F.expr(
                f"approx_top_k_accumulate(entity_id, {max_items_tracked}) AS summary"
            )
        )
        .groupBy("kind")
        .agg(
            F.expr(
                f"approx_top_k_estimate(approx_top_k_combine(summary, {max_items_tracked}), {2 * one_in}).item"
            )
        )
    )
    candidates = dict(frequent_items.collect())
    # Map non-candidate ids to null so that they still count towards the total.
    candidate_cols = [
        F.expr(
            f"if({kind}_id IN ({', '.join(['NULL', *map(str, ids)])}), {kind}_id, NULL) AS {kind}"
        )
        for kind, ids in (dict.fromkeys(kinds, ()) | candidates).items()
    ]
    return (
        ratings.unpivot([], candidate_cols, "kind", "entity_id")
        .groupBy("kind", "entity_id")
        .agg(F.count("*").alias("approx_rows"))
        .withColumn("n_rows", F.expr("sum(approx_rows) OVER (PARTITION BY kind)"))
        .filter(f"entity_id IS NOT NULL AND approx_rows * {one_in} >= n_rows")
        .drop("n_rows")
    )


def approximate_quantiles(
    df: DataFrame, value: Column, probabilities: Sequence[float], k: int = 20_000
) -> DataFrame:
    """Estimate ``(probability, n_values, value)`` with KLL sketches. Rank error is below ``3 / k`` with 99% confidence."""
    probabilities_sql = to_sql_double_array(probabilities)
    return (
        _with_salt(df)
        .groupBy("_team")
        .agg(
            F.count(value).alias("n_values"),
            F.kll_sketch_agg_double(value, k).alias("sketch"),
        )
        .agg(
            F.expr("coalesce(sum(n_values), 0) AS n_values"),
            F.kll_merge_agg_double("sketch", k).alias("sketch"),
        )
        .withColumn(
            "found",
            F.expr(
                f"if(n_values > 0, kll_sketch_get_quantile_double(sketch, {probabilities_sql}), NULL)"
            ),
        )
        .selectExpr(
            "n_values",
            "found",
            f"posexplode({probabilities_sql}) AS (position, probability)",
        )
        .selectExpr("probability", "n_values", "found[position] AS value")
    )


def _with_salt(df: DataFrame) -> DataFrame:
    return df.withColumn("_team", F.spark_partition_id() % _NUM_SALT_BUCKETS)
