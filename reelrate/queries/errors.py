"""Error analysis queries for the movie and user model."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelrate.analysis.sketches import approximate_quantiles
from reelrate.defaults import MOVIE_USER, PENALTY
from reelrate.models.bias import BiasModel, BiasRegressor
from reelrate.models.diagnostics import (
    errors_by_genre,
    errors_by_cold_start_segment,
    errors_by_support,
    worst_predictions,
)
from reelrate.sources.tables import MOVIES, PROBE_RATINGS, RATINGS, filter_rated

RESIDUAL_PROBABILITIES = (0.01, 0.05, 0.25, 0.5, 0.75, 0.95, 0.99)


def error_by_movie_support(
    spark: SparkSession, data_dir: str, *, penalty: float = PENALTY
) -> DataFrame:
    """Return the probe RMSE with and without regularization, bucketed by the movie's training rating count."""
    return errors_by_support(
        RATINGS.read(spark, data_dir), PROBE_RATINGS.read(spark, data_dir), penalty
    )


def error_by_genre(
    spark: SparkSession, data_dir: str, *, penalty: float = PENALTY
) -> DataFrame:
    """Return the probe RMSE per genre for the model and the global mean baseline."""
    return errors_by_genre(
        *_fit_model_and_read_probe(spark, data_dir, penalty),
        MOVIES.read(spark, data_dir),
    )


def largest_errors(
    spark: SparkSession, data_dir: str, *, k: int = 100, penalty: float = PENALTY
) -> DataFrame:
    """Return the ``k`` probe rows with the largest absolute error, with titles and training counts."""
    return worst_predictions(
        *_fit_model_and_read_probe(spark, data_dir, penalty),
        MOVIES.read(spark, data_dir),
        k,
    )


def cold_start_error(
    spark: SparkSession, data_dir: str, *, penalty: float = PENALTY
) -> DataFrame:
    """Return the probe RMSE, segmented by whether the user and the movie appear in training."""
    return errors_by_cold_start_segment(
        *_fit_model_and_read_probe(spark, data_dir, penalty)
    )


def approx_residual_quantiles(
    spark: SparkSession, data_dir: str, *, penalty: float = PENALTY
) -> DataFrame:
    """Return approximate quantiles of the training residuals."""
    ratings = filter_rated(RATINGS.read(spark, data_dir))
    predictions = BiasRegressor(MOVIE_USER, penalty).fit(ratings).transform(ratings)
    quantiles = approximate_quantiles(
        predictions, F.expr("rating - prediction"), RESIDUAL_PROBABILITIES
    )
    return quantiles.toDF("probability", "n_ratings", "approx_residual")


def _fit_model_and_read_probe(
    spark: SparkSession, data_dir: str, penalty: float
) -> tuple[BiasModel, DataFrame]:
    return BiasRegressor(MOVIE_USER, penalty).fit(
        RATINGS.read(spark, data_dir)
    ), PROBE_RATINGS.read(spark, data_dir)
