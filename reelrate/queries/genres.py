"""Queries for rating statistics by genre."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reelrate.analysis.genres import (
    get_top_combinations,
    compute_combination_stats,
    compute_genre_counts,
    sum_genre_indicators,
    compute_yearly_trends,
)
from reelrate.features import aggregate_by_movie
from reelrate.sources.tables import MOVIES, RATINGS, filter_rated


def genre_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count ratings, distinct movies and distinct users for each individual genre."""
    return compute_genre_counts(
        RATINGS.read(spark, data_dir), MOVIES.read(spark, data_dir)
    )


def genre_flag_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the ratings of dramas, comedies, romances and thrillers."""
    return sum_genre_indicators(
        aggregate_by_movie(
            RATINGS.read(spark, data_dir), MOVIES.read(spark, data_dir), ["genres"]
        )
    )


def genre_rating_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rating count, mean and exact median for each genre combination."""
    ratings = RATINGS.read(spark, data_dir)
    movies = MOVIES.read(spark, data_dir)
    return compute_combination_stats(
        aggregate_by_movie(filter_rated(ratings), movies, ["genres"], by=["rating"])
    )


def top_genres_by_mean(spark: SparkSession, data_dir: str, *, k: int = 10) -> DataFrame:
    """Return the top ``k`` genre combinations by mean rating, with counts to show the sample size."""
    return get_top_combinations(genre_rating_stats(spark, data_dir), k)


def genre_trends_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each genre's share of ratings, mean rating and whole-star share per rating year."""
    return compute_yearly_trends(
        RATINGS.read(spark, data_dir), MOVIES.read(spark, data_dir)
    )
