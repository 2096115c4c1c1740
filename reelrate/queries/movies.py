"""Queries for movie lists and rankings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reelrate.analysis.rankings import (
    get_top_per_genre,
    get_top_effects,
    get_most_rated,
    rank_by_popularity,
    count_movie_titles,
)
from reelrate.defaults import MOVIE_PENALTY
from reelrate.models.bias import movie_effects
from reelrate.sources.tables import MOVIES, PACKAGED_RATINGS, RATINGS


def distinct_movie_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct (movie, title) pairs in the packaged ratings, with the number of titles per movie."""
    return count_movie_titles(PACKAGED_RATINGS.read(spark, data_dir))


def movie_popularity_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank movies by rating count, with their mean rating and the cumulative share of ratings."""
    return rank_by_popularity(
        RATINGS.read(spark, data_dir), MOVIES.read(spark, data_dir)
    )


def most_rated_movies(spark: SparkSession, data_dir: str, *, k: int = 10) -> DataFrame:
    """Return the top ``k`` movies by rating count."""
    counts = (
        RATINGS.read(spark, data_dir)
        .groupBy("movie_id")
        .count()
        .withColumnRenamed("count", "n_rows")
    )
    return get_most_rated(counts, MOVIES.read(spark, data_dir), k)


def top_movie_effects(
    spark: SparkSession, data_dir: str, *, k: int = 10, penalty: float = 0
) -> DataFrame:
    """Return the ``k`` largest movie effects. Without a penalty, these may be based on only one or two ratings."""
    return get_top_effects(
        movie_effects(RATINGS.read(spark, data_dir), penalty),
        MOVIES.read(spark, data_dir),
        k,
    )


def best_movies_per_genre(
    spark: SparkSession, data_dir: str, *, k: int = 10, penalty: float = MOVIE_PENALTY
) -> DataFrame:
    """Return the top movies per genre by regularized effect, so movies with few ratings don't dominate."""
    return get_top_per_genre(
        movie_effects(RATINGS.read(spark, data_dir), penalty),
        MOVIES.read(spark, data_dir),
        k,
    )
