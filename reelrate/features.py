"""Feature engineering: derive analysis and model columns from ratings and the movie catalogue."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelrate.functions.genres import clean_genres
from reelrate.functions.times import rating_week, rating_year
from reelrate.functions.titles import release_year
from reelrate.operators.lookup import Dimension, attach
from reelrate.sources.tables import IDS, filter_rated
from reelrate.storage.scratch import materialize

MODELLING_COLUMNS = (
    "user_id",
    "movie_id",
    "rating",
    "release_year",
    "genres",
    "rating_year",
    "age",
)

_CATALOGUE_FEATURES = {
    "title": lambda: F.col("title"),
    "genres": lambda: F.col("genres"),
    "release_year": release_year,
    "listed": lambda: F.lit(True),
}
_ROW_FEATURES = {
    "rating_year": rating_year,
    "rating_week": rating_week,
    "age": lambda: F.col("rating_year") - F.col("release_year"),
}


def with_features(
    ratings: DataFrame, movies: DataFrame | None, features: Sequence[str]
) -> DataFrame:
    """Add the requested feature columns that are missing from ``ratings``.

    ``title``, ``genres``, ``release_year`` and ``listed`` come from ``movies`` and are null for movies
    not in the catalogue; titles are parsed once per movie and only the requested columns are joined.
    ``rating_year`` and ``rating_week`` are derived from ``rated_at``. ``age`` is the rating year minus the
    release year, and requesting it also adds both of those columns.
    """
    missing = _get_missing_features(ratings, features)
    if missing & _CATALOGUE_FEATURES.keys():
        ratings = attach(ratings, _build_catalogue_dimension(movies, missing))
    for name, build_column in _ROW_FEATURES.items():
        if name in missing:
            ratings = ratings.withColumn(name, build_column())
    return ratings


def build_training_table(
    ratings: DataFrame, movies: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Select ``keys`` and ``rating`` from the rated rows, for a model fit that scans them once per key.

    If the catalogue is too large to broadcast, the join result is materialized to avoid repeating the shuffle.
    """
    catalogue = get_catalogue_for_features(ratings, movies, keys)
    train = with_features(attach(filter_rated(ratings), catalogue), None, keys).select(
        *keys, "rating"
    )
    return materialize(train) if catalogue.broadcast_side is None else train


def build_modelling_table(
    ratings: DataFrame, movies: DataFrame, keep: Sequence[str] = ()
) -> DataFrame:
    """Return the ``keep`` columns and ``MODELLING_COLUMNS``, replacing the no-genres placeholder with null."""
    enriched = with_features(ratings, movies, MODELLING_COLUMNS)
    return enriched.withColumn("genres", clean_genres()).select(
        *keep, *MODELLING_COLUMNS
    )


def aggregate_by_movie(
    ratings: DataFrame,
    movies: DataFrame,
    features: Sequence[str],
    by: Sequence[str] = (),
) -> DataFrame:
    """Aggregate ``n_rows``, ``n_ratings`` and ``stars`` per movie and ``by``, then add the requested features.

    Pre-aggregating means the catalogue is joined to a few rows per movie instead of to every rating.
    """
    totals = (
        with_features(ratings, None, by)
        .groupBy("movie_id", *by)
        .agg(
            F.count("*").alias("n_rows"),
            F.count("rating").alias("n_ratings"),
            F.sum("rating").alias("stars"),
        )
    )
    enriched = totals.join(
        get_catalogue_for_features(totals, movies, features).rows, "movie_id", "left"
    )
    return with_features(enriched, None, features)


def get_catalogue_for_features(
    ratings: DataFrame, movies: DataFrame, features: Sequence[str]
) -> Dimension:
    """Return the catalogue pruned to the columns that the requested features need and ``ratings`` lacks."""
    return _build_catalogue_dimension(movies, _get_missing_features(ratings, features))


def _get_missing_features(df: DataFrame, features: Sequence[str]) -> set[str]:
    missing = {
        *features,
        *(("rating_year", "release_year") if "age" in features else ()),
    } - set(df.columns)
    if unknown := missing - _CATALOGUE_FEATURES.keys() - _ROW_FEATURES.keys():
        raise ValueError(f"no such features: {', '.join(sorted(unknown))}")
    return missing


def _build_catalogue_dimension(movies: DataFrame | None, wanted: set[str]) -> Dimension:
    if movies is None:
        raise ValueError("these features need the catalogue")
    columns = [
        build_column().alias(name)
        for name, build_column in _CATALOGUE_FEATURES.items()
        if name in wanted
    ]
    return Dimension(movies.select("movie_id", *columns), "movie_id", never_null=IDS)
