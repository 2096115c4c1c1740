"""Data profiling for ratings tables: row counts, value ranges and data quality checks."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelrate.features import aggregate_by_movie, with_features
from reelrate.functions.genres import clean_genres, split_genres
from reelrate.functions.numbers import (
    MAX_RATING,
    MIN_RATING,
    RATING_STEP,
    is_whole_star,
)
from reelrate.operators.frames import union_all
from reelrate.operators.ordering import with_running_totals
from reelrate.operators.quantiles import summarize, value_counts
from reelrate.sources.tables import filter_rated

RANGE_MEASURES = ("rating", "release_year", "rating_year")

# Expected range of release years and rating years.
FIRST_YEAR = 1915
LAST_YEAR = 2009

# Failure condition for each check. A null value fails only its dedicated null check.
RANGE_CHECKS = {
    "null_rating": "rating IS NULL",
    "off_scale": f"rating NOT BETWEEN {MIN_RATING} AND {MAX_RATING}",
    "off_step": f"rating % {RATING_STEP} != 0",
    "null_time": "rating_year IS NULL",
    "rating_year_range": f"rating_year NOT BETWEEN {FIRST_YEAR} AND {LAST_YEAR}",
    "unlisted_movie": "listed IS NULL",
    "no_release_year": "listed AND release_year IS NULL",
    "release_year_range": f"release_year NOT BETWEEN {FIRST_YEAR} AND {LAST_YEAR}",
    "negative_age": "rating_year < release_year",
}


def profile_tables(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return one row per table column: ``(table_name, position, column_name, data_type, n_rows, n_missing)``."""

    def profile_table(name: str, df: DataFrame) -> DataFrame:
        column_stats = [
            F.struct(
                F.lit(position).alias("position"),
                F.lit(column).alias("column_name"),
                F.lit(dtype).alias("data_type"),
                F.count("*").alias("n_rows"),
                F.count_if(F.isnull(column)).alias("n_missing"),
            )
            for position, (column, dtype) in enumerate(df.dtypes, 1)
        ]
        stats = df.agg(F.array(*column_stats).alias("columns"))
        return stats.select(F.lit(name).alias("table_name"), F.inline("columns"))

    return union_all(profile_table(name, df) for name, df in tables.items())


def compute_overview(ratings: DataFrame, movie_aggs: DataFrame) -> DataFrame:
    """Return one row with exact counts of rows, users, movies and genres, plus rating summary statistics.

    ``movie_aggs`` holds the ratings aggregated per movie and must include ``genres``.
    """
    catalogue_size = compute_catalogue_size(movie_aggs)
    return (
        ratings.agg(
            F.count("*").alias("n_rows"),
            F.count_distinct("user_id").alias("n_users"),
            F.avg("rating").alias("mean_rating"),
            F.stddev_samp("rating").alias("sd_rating"),
            F.avg(is_whole_star().cast("int")).alias("whole_star_share"),
        )
        .withColumn("catalogue", catalogue_size.select(F.struct("*")).scalar())
        .select(
            "n_rows",
            "n_users",
            "catalogue.*",
            "mean_rating",
            "sd_rating",
            "whole_star_share",
        )
    )


def compute_catalogue_size(movies: DataFrame) -> DataFrame:
    """Compute ``(n_movies, n_genres)`` from one row per movie. "No genres" counts as a single genre."""
    exploded = (
        movies.groupBy("genres")
        .count()
        .select("count", F.posexplode_outer(split_genres(clean_genres())))
    )
    # Count each movie under its first genre only, to avoid double counting.
    per_genre = exploded.groupBy("col").agg(
        F.expr("sum(if(pos > 0, 0, count)) AS n_movies")
    )
    return per_genre.selectExpr(
        "coalesce(sum(n_movies), 0) AS n_movies", "count(*) AS n_genres"
    )


def summarize_ranges(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Compute the min, max, exact quartiles and mean of the rating, release year and rating year."""
    rating_counts = value_counts(
        with_features(ratings, None, ["rating_year"]), ["rating", "rating_year"]
    )
    release_year_counts = value_counts(
        aggregate_by_movie(ratings, movies, ["release_year"]),
        ["release_year"],
        "n_rows",
    )
    return summarize(rating_counts.unionByName(release_year_counts), RANGE_MEASURES)


def count_ratings(ratings: DataFrame) -> DataFrame:
    """Return ``(rating, n_ratings)`` for each distinct non-null rating."""
    return filter_rated(ratings).groupBy("rating").agg(F.count("*").alias("n_ratings"))


def compute_rating_distribution(ratings: DataFrame) -> DataFrame:
    """Compute the count, share, cumulative share and whole-star flag for each rating value."""
    return with_running_totals(
        count_ratings(ratings), ["rating"], {"up_to": "n_ratings"}
    ).select(
        "rating",
        "n_ratings",
        F.expr("n_ratings / up_to_total AS share"),
        F.expr("up_to / up_to_total AS cumulative_share"),
        is_whole_star().alias("whole_star"),
    )


def compute_means_by_age(movie_aggs: DataFrame) -> DataFrame:
    """Compute ``(age, n_ratings, mean_rating)`` from :func:`~reelrate.features.aggregate_by_movie` of rated rows."""
    return movie_aggs.groupBy("age").agg(
        F.sum("n_ratings").alias("n_ratings"),
        F.expr("sum(stars) / sum(n_ratings) AS mean_rating"),
    )


def failing_rows(df: DataFrame, checks: Mapping[str, str]) -> DataFrame:
    """Return the rows that fail at least one check, with the check names in ``failed_checks``."""
    failed_names_sql = ", ".join(
        f"if({condition}, '{name}', NULL)" for name, condition in checks.items()
    )
    any_failed = " OR ".join(f"({condition})" for condition in checks.values())
    return df.filter(any_failed).withColumn(
        "failed_checks", F.expr(f"array_compact(array({failed_names_sql}))")
    )


def count_check_failures(df: DataFrame, checks: Mapping[str, str]) -> DataFrame:
    """Count failing rows per check as ``(check_name, n_rows)``, including checks with zero failures."""
    counts = df.selectExpr(
        *(f"count_if({condition}) AS {name}" for name, condition in checks.items())
    )
    return counts.unpivot([], list(checks), "check_name", "n_rows")
