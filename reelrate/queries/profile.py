"""Data profiling queries: row counts, summary statistics and rating distributions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reelrate.analysis.distributions import (
    MIN_RATINGS_FOR_MEAN,
    compute_activity_histogram,
    compare_density_to_normal,
)
from reelrate.analysis.profile import (
    compute_means_by_age,
    compute_overview,
    summarize_ranges,
    count_ratings,
    compute_rating_distribution,
    profile_tables,
)
from reelrate.analysis.sketches import find_heavy_hitters
from reelrate.features import aggregate_by_movie
from reelrate.operators.ordering import top_with_ties
from reelrate.operators.support import group_means
from reelrate.sources.tables import (
    MOVIES,
    PACKAGED_RATINGS,
    PROBE_RATINGS,
    RATING_FEED,
    RATINGS,
    filter_rated,
)


def table_shape(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the data type, row count and missing value count for each column of the source tables."""
    tables = (RATINGS, MOVIES, PROBE_RATINGS, RATING_FEED, PACKAGED_RATINGS)
    return profile_tables({table.name: table.read(spark, data_dir) for table in tables})


def dataset_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row with row, user, movie and genre counts, rating mean and stddev, and whole-star share."""
    ratings = RATINGS.read(spark, data_dir)
    return compute_overview(
        ratings, aggregate_by_movie(ratings, MOVIES.read(spark, data_dir), ["genres"])
    )


def numeric_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the min, max, exact quartiles and mean of rating, release year and rating year, to spot outliers."""
    return summarize_ranges(RATINGS.read(spark, data_dir), MOVIES.read(spark, data_dir))


def rating_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count, share and whole-star flag for each rating value."""
    return compute_rating_distribution(RATINGS.read(spark, data_dir))


def top_rating_values(spark: SparkSession, data_dir: str, *, k: int = 5) -> DataFrame:
    """Return the ``k`` most frequent rating values, including ties."""
    return top_with_ties(count_ratings(RATINGS.read(spark, data_dir)), k, "n_ratings")


def active_user_means(
    spark: SparkSession, data_dir: str, *, min_ratings: int = MIN_RATINGS_FOR_MEAN
) -> DataFrame:
    """Return the mean rating of each user with at least ``min_ratings`` ratings."""
    return group_means(RATINGS.read(spark, data_dir), "user_id", min_ratings)


def supported_movie_means(
    spark: SparkSession,
    data_dir: str,
    *,
    min_ratings: int = MIN_RATINGS_FOR_MEAN,
    min_movies: int = 0,
) -> DataFrame:
    """Return the mean rating of each movie with at least ``min_ratings`` ratings.

    The result is empty if fewer than ``min_movies`` movies qualify.
    """
    return group_means(
        RATINGS.read(spark, data_dir), "movie_id", min_ratings, min_movies
    )


def mean_rating_by_age(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rating count and mean, grouped by the movie's age at rating time."""
    ratings = RATINGS.read(spark, data_dir)
    movies = MOVIES.read(spark, data_dir)
    return compute_means_by_age(
        aggregate_by_movie(filter_rated(ratings), movies, ["age"], by=["rating_year"])
    )


def rating_density_vs_normal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the rating density to a normal distribution with the same mean and standard deviation."""
    return compare_density_to_normal(RATINGS.read(spark, data_dir))


def activity_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return histograms of rows per user and per movie in the packaged ratings, using 30 logarithmic bins."""
    return compute_activity_histogram(PACKAGED_RATINGS.read(spark, data_dir))


def approx_heavy_hitters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the movies and users that each account for at least 0.1% of all rows."""
    return find_heavy_hitters(RATINGS.read(spark, data_dir))
