"""Queries for holdout splits and the training set's coverage of held-out rows."""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession

from reelrate.defaults import (
    MOVIE_USER,
    MOVIE_USER_WEEK,
    VALIDATION_SEED,
    VALIDATION_FRACTION,
)
from reelrate.features import aggregate_by_movie, with_features
from reelrate.operators.coverage import flag_unseen, keep_known, keep_unseen
from reelrate.operators.nearest import with_nearest
from reelrate.operators.sampling import assign_stratified_folds, stratified_sample
from reelrate.sources.tables import MOVIES, PROBE_RATINGS, RATINGS, filter_rated


def stratified_split(
    spark: SparkSession,
    data_dir: str,
    *,
    seed: int = VALIDATION_SEED,
    share: Fraction | float = VALIDATION_FRACTION,
) -> DataFrame:
    """Return each rated row with its rating stratum and a holdout flag; 10% are held out by default."""
    split = stratified_sample(
        filter_rated(RATINGS.read(spark, data_dir)), "rating", share, seed
    )
    return split.withColumnRenamed("drawn", "held_out")


def stratified_folds(
    spark: SparkSession, data_dir: str, *, n_folds: int = 5, seed: int = VALIDATION_SEED
) -> DataFrame:
    """Assign each rated row a rating stratum and one of ``n_folds`` random folds, equally sized per stratum."""
    return assign_stratified_folds(
        filter_rated(RATINGS.read(spark, data_dir)), "rating", n_folds, seed
    )


def keep_known_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the probe rows the four-effect model can score: their movie, user, week and genres appear in training."""
    scorable = keep_known(*_load_probe_and_train(spark, data_dir), MOVIE_USER_WEEK)
    scorable = with_features(scorable, MOVIES.read(spark, data_dir), ["genres"])
    return scorable.select(
        "probe_id", "user_id", "movie_id", "rating", "rating_week", "genres"
    )


def removed_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the probe rows excluded by :func:`keep_known_keys`, which a split would move back to training."""
    return keep_unseen(*_load_probe_and_train(spark, data_dir), MOVIE_USER_WEEK).select(
        *PROBE_RATINGS.schema.names
    )


def cold_start_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the probe rows whose user or movie has no rating in the training set."""
    probe = PROBE_RATINGS.read(spark, data_dir)
    return (
        flag_unseen(probe, filter_rated(RATINGS.read(spark, data_dir)), MOVIE_USER)
        .selectExpr(
            *probe.columns, "unseen_user_id AS new_user", "unseen_movie_id AS new_movie"
        )
        .filter("new_user OR new_movie")
    )


def nearest_age_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each probe row's movie age to the nearest age in the training set."""
    movies = MOVIES.read(spark, data_dir)
    train_ages = aggregate_by_movie(
        filter_rated(RATINGS.read(spark, data_dir)), movies, ["age"], by=["rating_year"]
    )
    probe = with_features(PROBE_RATINGS.read(spark, data_dir), movies, ["age"])
    return with_nearest(probe, train_ages, "age", "matched_age").select(
        "probe_id", "age", "matched_age"
    )


def _load_probe_and_train(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    tables = PROBE_RATINGS.read(spark, data_dir), filter_rated(
        RATINGS.read(spark, data_dir)
    )
    return [with_features(ratings, None, MOVIE_USER_WEEK) for ratings in tables]
