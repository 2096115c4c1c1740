"""Histogram tables for the distribution charts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelrate.analysis.profile import compute_means_by_age, count_ratings
from reelrate.functions.numbers import RATING_STEP, sql_double
from reelrate.operators.frames import union_all
from reelrate.operators.histogram import Bins, histogram, histograms
from reelrate.storage.scratch import materialize

# Users and movies with fewer ratings are excluded from the mean-rating charts.
MIN_RATINGS_FOR_MEAN = 100

EXPLORATION_CHARTS = {
    "rating": Bins(width=RATING_STEP),
    "age": Bins(width=5),
    "release_year": Bins(),
    "user_count": Bins(),
    "movie_count": Bins(),
    "age_mean": Bins(),
    "user_mean": Bins(),
    "movie_mean": Bins(),
}


def compute_rating_moments(counts: DataFrame) -> DataFrame:
    """Compute ``(n_ratings, mean_rating, sd_rating)`` from ``(rating, n_ratings)`` counts. Scans the input twice."""
    mean = counts.selectExpr(
        "try_divide(sum(rating * n_ratings), sum(n_ratings))"
    ).scalar()
    stddev_sql = (
        "sqrt(try_divide(sum(n_ratings * pow(rating - mean, 2)), sum(n_ratings) - 1))"
    )
    return counts.withColumn("mean", mean).selectExpr(
        "coalesce(sum(n_ratings), 0) AS n_ratings",
        "max(mean) AS mean_rating",
        f"{stddev_sql} * int(min(rating) < max(rating)) AS sd_rating",
    )


def compare_density_to_normal(
    ratings: DataFrame, width: float = RATING_STEP
) -> DataFrame:
    """Return the rating density per bin alongside a normal density with the same mean and standard deviation."""
    counts = materialize(count_ratings(ratings))
    total, mean, stddev = map(sql_double, compute_rating_moments(counts).first())
    safe_stddev = f"nullif({stddev}, 0)"
    return (
        histogram(counts, "rating", Bins(width=width), weight="n_ratings")
        .withColumn("centre", F.col("bin") * float(width))
        .selectExpr(
            "bin",
            "centre",
            "n",
            f"n / ({total} * {sql_double(width)}) AS density",
            f"exp(-pow((centre - {mean}) / {safe_stddev}, 2) / 2) / ({safe_stddev} * sqrt(2 * pi())) AS normal_density",
        )
    )


def compute_activity_histogram(ratings: DataFrame, n_bins: int = 30) -> DataFrame:
    """Compute histograms of log10 row counts per user and per movie, distinguished by the ``kind`` column."""
    kinds = ("user", "movie")
    points = (
        _aggregate_chart_points(
            ratings.groupBy(f"{kind}_id").count(), {kind: F.log10("count")}
        )
        for kind in kinds
    )
    return histograms(
        union_all(points), dict.fromkeys(kinds, Bins(count=n_bins))
    ).withColumnRenamed("chart", "kind")


def build_exploration_charts(movie_aggs: DataFrame, user_stats: DataFrame) -> DataFrame:
    """Build all ``EXPLORATION_CHARTS`` from movie aggregates by rating and year, and per-user counts and means."""
    movie_stats = movie_aggs.groupBy("movie_id").agg(
        F.sum("n_ratings").alias("n_ratings"),
        F.expr("sum(stars) / sum(n_ratings) AS mean_rating"),
    )
    supported_mean = F.when(
        F.col("n_ratings") >= MIN_RATINGS_FOR_MEAN, F.col("mean_rating")
    )
    points = [
        _aggregate_chart_points(
            movie_aggs,
            {name: F.col(name) for name in ("rating", "age", "release_year")},
            F.col("n_ratings"),
        ),
        _aggregate_chart_points(
            user_stats,
            {"user_count": F.log10("n_ratings"), "user_mean": supported_mean},
        ),
        _aggregate_chart_points(
            movie_stats,
            {"movie_count": F.log10("n_ratings"), "movie_mean": supported_mean},
        ),
        _aggregate_chart_points(
            compute_means_by_age(movie_aggs), {"age_mean": F.col("mean_rating")}
        ),
    ]
    return histograms(union_all(points), EXPLORATION_CHARTS)


def _aggregate_chart_points(
    df: DataFrame, charts: dict[str, Column], weight: Column | None = None
) -> DataFrame:
    """Sum the weights for each distinct value of each chart, returning ``(chart, x, n)``."""
    value_cols = [value.cast("double").alias(name) for name, value in charts.items()]
    weighted = df.unpivot(
        (F.lit(1) if weight is None else weight).alias("n"), value_cols, "chart", "x"
    )
    return weighted.groupBy("chart", "x").agg(F.sum("n").alias("n"))
