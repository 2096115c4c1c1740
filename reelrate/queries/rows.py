"""Row-level queries: parsed export lines, enriched ratings and derived columns."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelrate.features import build_modelling_table, with_features
from reelrate.functions.genres import genre_indicators, split_genres
from reelrate.functions.numbers import is_whole_star
from reelrate.functions.times import rating_time, rating_week, rating_year
from reelrate.functions.titles import movie_name, release_year
from reelrate.operators.ordering import top_k_rows
from reelrate.sources.tables import MOVIES, PACKAGED_RATINGS, RATINGS, VOTE_COLUMNS
from reelrate.sources.text_export import (
    MOVIE_FILES,
    RATING_FILES,
    parse_movie_lines,
    parse_rating_lines,
)


def read_rating_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each line of the exported rating files into typed fields and a validation status."""
    return parse_rating_lines(RATING_FILES.read(spark, data_dir).select("raw_line"))


def read_movie_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each line of the exported movie files into id, title and genres."""
    return parse_movie_lines(MOVIE_FILES.read(spark, data_dir).select("raw_line"))


def load_packaged_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read and validate the packaged (pre-joined) ratings, adding each rating's timestamp, year and week."""
    time_columns = {
        "rated_time": rating_time(),
        "rating_year": rating_year(),
        "rating_week": rating_week(),
    }
    return PACKAGED_RATINGS.read(spark, data_dir).withColumns(time_columns)


def enrich_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the movie title and genres to each rating; both are null if there is no matching movie."""
    return with_features(
        RATINGS.read(spark, data_dir), MOVIES.read(spark, data_dir), ["title", "genres"]
    )


def title_release_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each movie title into name and release year."""
    return MOVIES.read(spark, data_dir).select(
        "movie_id",
        movie_name().alias("movie_name"),
        release_year().alias("release_year"),
    )


def prepare_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the modelling table: each rating with release year, rating year, movie age and cleaned genres."""
    return build_modelling_table(
        RATINGS.read(spark, data_dir), MOVIES.read(spark, data_dir)
    )


def explode_genres(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode the packaged ratings into one row per genre token; a rating without genres keeps one row."""
    return PACKAGED_RATINGS.read(spark, data_dir).select(
        *VOTE_COLUMNS, F.explode_outer(split_genres()).alias("genre")
    )


def genre_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the packaged ratings with 0/1 indicators for drama, comedy, romance, thriller and whole stars."""
    flags = {**genre_indicators(), "whole_star": is_whole_star().cast("int")}
    return (
        PACKAGED_RATINGS.read(spark, data_dir)
        .withColumns(flags)
        .select(*VOTE_COLUMNS, *flags)
    )


def movie_lookup(
    spark: SparkSession, data_dir: str, *, movie_id: int = 296
) -> DataFrame:
    """Return all ratings of one movie with its title. The ``movie_id`` filter is pushed down to both scans."""
    movie_filter = F.col("movie_id") == movie_id
    title = MOVIES.read(spark, data_dir).filter(movie_filter).select("title").scalar()
    ratings = RATINGS.read(spark, data_dir).filter(movie_filter)
    return ratings.select(
        "movie_id", title.alias("title"), "user_id", "rating", "rated_at"
    )


def ratings_preview(spark: SparkSession, data_dir: str, *, k: int = 6) -> DataFrame:
    """Return the first ``k`` ratings ordered by user, movie, timestamp and rating, with title and genres."""
    sort_columns = map(F.asc_nulls_last, ("user_id", "movie_id", "rated_at", "rating"))
    first_rows = top_k_rows(
        RATINGS.read(spark, data_dir), k, *sort_columns, place="row_no"
    )
    enriched = first_rows.join(MOVIES.read(spark, data_dir), "movie_id", "left")
    return enriched.select("row_no", *VOTE_COLUMNS, "title", "genres")
