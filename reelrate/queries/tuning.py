"""Model tuning queries: RMSE by regularization penalty, effect fitting order and training period."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import permutations

from pyspark.sql import DataFrame, SparkSession

from reelrate.defaults import (
    FINE_PENALTY_GRID,
    MOVIE_USER,
    MOVIE_USER_AGE,
    MOVIE_USER_WEEK,
    MOVIE_USER_WEEK_GENRES,
    PENALTY,
    PENALTY_GRID,
    VALIDATION_SEED,
    get_model_name,
)
from reelrate.features import build_training_table
from reelrate.models.confidence import cross_validate_stratified, sweep_with_confidence
from reelrate.models.family import ModelSpec
from reelrate.models.lineup import (
    UNREGULARIZED_MODELS,
    REGULARIZED_MOVIE,
    leaderboard,
    score_lineup,
    tuned,
)
from reelrate.models.metrics import mark_best
from reelrate.models.tuning import backtest, cross_validate, penalty_sweep
from reelrate.operators.coverage import keep_known
from reelrate.sources.tables import MOVIES, PROBE_RATINGS, RATINGS


def model_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare all nine standard models on the probe rows whose movie, user and week appear in training."""
    train, probe = _load_train_and_probe(
        spark, data_dir, (*MOVIE_USER_WEEK_GENRES, "age")
    )
    model_specs = (
        UNREGULARIZED_MODELS
        | REGULARIZED_MOVIE
        | tuned(MOVIE_USER, MOVIE_USER_AGE, MOVIE_USER_WEEK_GENRES)
    )
    return leaderboard(
        score_lineup(train, keep_known(probe, train, MOVIE_USER_WEEK), model_specs)
    )


def penalty_sweep_movie_user(
    spark: SparkSession, data_dir: str, *, grid: Sequence[float] = PENALTY_GRID
) -> DataFrame:
    """Return the probe RMSE per penalty for the movie and user model, flagging the best penalty."""
    return penalty_sweep(
        RATINGS.read(spark, data_dir),
        PROBE_RATINGS.read(spark, data_dir),
        MOVIE_USER,
        grid,
    )


def penalty_sweep_age(
    spark: SparkSession, data_dir: str, *, grid: Sequence[float] = PENALTY_GRID
) -> DataFrame:
    """Return the probe RMSE per penalty for the movie, user and age model, flagging the best penalty."""
    return _sweep_with_movies(spark, data_dir, MOVIE_USER_AGE, grid)


def penalty_sweep_week_genre(
    spark: SparkSession, data_dir: str, *, grid: Sequence[float] = PENALTY_GRID
) -> DataFrame:
    """Return the probe RMSE per penalty for the movie, user, week and genres model, flagging the best penalty."""
    return _sweep_with_movies(spark, data_dir, MOVIE_USER_WEEK_GENRES, grid)


def fine_penalty_sweep(
    spark: SparkSession, data_dir: str, *, grid: Sequence[float] = FINE_PENALTY_GRID
) -> DataFrame:
    """Sweep penalties for the two-, three- and four-effect models in one shared fit, in steps of 0.05 by default."""
    model_specs = tuned(MOVIE_USER, MOVIE_USER_AGE, MOVIE_USER_WEEK_GENRES, grid=grid)
    scores = score_lineup(
        *_load_train_and_probe(spark, data_dir, (*MOVIE_USER_WEEK_GENRES, "age")),
        model_specs,
    )
    return mark_best(
        scores.select("model", "penalty", "n_scored", "rmse"), by=["model"]
    )


def cross_validated_penalty(
    spark: SparkSession,
    data_dir: str,
    *,
    n_folds: int = 5,
    grid: Sequence[float] = PENALTY_GRID,
) -> DataFrame:
    """Return the cross-validated RMSE per penalty for the movie and user model, without using the probe set."""
    return cross_validate(RATINGS.read(spark, data_dir), n_folds, grid)


def penalty_confidence(
    spark: SparkSession,
    data_dir: str,
    *,
    keys: Sequence[str] = MOVIE_USER_AGE,
    grid: Sequence[float] = PENALTY_GRID,
) -> DataFrame:
    """Return the probe RMSE and standard error per penalty, flagging penalties that are plausibly optimal.

    Uses the movie, user and age model by default.
    """
    ratings, probe, movies = (
        table.read(spark, data_dir) for table in (RATINGS, PROBE_RATINGS, MOVIES)
    )
    return sweep_with_confidence(ratings, probe, keys, grid, movies)


def stratified_cross_validation(
    spark: SparkSession,
    data_dir: str,
    *,
    n_folds: int = 5,
    seed: int = VALIDATION_SEED,
    grid: Sequence[float] = PENALTY_GRID,
) -> DataFrame:
    """Return the movie and user model's RMSE and standard error per penalty across stratified random folds."""
    return cross_validate_stratified(RATINGS.read(spark, data_dir), n_folds, grid, seed)


def effect_order_comparison(
    spark: SparkSession, data_dir: str, *, penalty: float = PENALTY
) -> DataFrame:
    """Return the probe RMSE for each of the six fitting orders of the movie, user and genres effects."""
    keys = (*MOVIE_USER, "genres")
    model_specs = {
        get_model_name(order): [ModelSpec(order, penalty)]
        for order in permutations(keys)
    }
    scores = score_lineup(*_load_train_and_probe(spark, data_dir, keys), model_specs)
    return scores.selectExpr("model AS fit_order", "n_scored", "rmse")


def yearly_backtest(
    spark: SparkSession, data_dir: str, *, first_year: int = 1996, last_year: int = 2009
) -> DataFrame:
    """Return each year's RMSE for the movie and user model trained on all earlier years (expanding window)."""
    return backtest(RATINGS.read(spark, data_dir), first_year, last_year)


def _load_train_and_probe(
    spark: SparkSession, data_dir: str, keys: tuple[str, ...]
) -> tuple[DataFrame, DataFrame]:
    movies = MOVIES.read(spark, data_dir)
    ratings = RATINGS.read(spark, data_dir)
    probe = PROBE_RATINGS.read(spark, data_dir)
    return build_training_table(ratings, movies, keys), build_training_table(
        probe, movies, keys
    )


def _sweep_with_movies(
    spark: SparkSession, data_dir: str, keys: Sequence[str], grid: Sequence[float]
) -> DataFrame:
    ratings, probe, movies = (
        table.read(spark, data_dir) for table in (RATINGS, PROBE_RATINGS, MOVIES)
    )
    return penalty_sweep(ratings, probe, keys, grid, movies)
