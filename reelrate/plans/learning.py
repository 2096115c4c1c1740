"""Jobs that train a matrix factorization or tree ensemble model and score every probe row.

Each job saves its ``model``, reloads it to write ``predictions``, and writes an ``error`` table
comparing its RMSE with the training-mean baseline and the target.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelrate.defaults import TARGET_RMSE
from reelrate.models.ensembles import EnsembleSettings
from reelrate.models.factors import FactorModel, FactorSettings, fit_factors
from reelrate.models.metrics import rmse
from reelrate.models.trees import TreeModel, boosted_trees, fit_trees, random_forest
from reelrate.sources.tables import MOVIES, PROBE_RATINGS, RATINGS, get_table_paths
from reelrate.storage.job_folder import JobFolder


def matrix_factorization_ratings(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, **settings: float
) -> DataFrame:
    """Predict the probe ratings from user and movie factors; ``settings`` are passed to ``FactorSettings``."""
    input_paths = get_table_paths(data_dir, RATINGS, PROBE_RATINGS)
    job = JobFolder(
        spark, "matrix_factorization_ratings", output_dir, input_paths, **settings
    )
    model = job.model(
        FactorModel,
        lambda: fit_factors(RATINGS.read(spark, data_dir), FactorSettings(**settings)),
    )
    return _predict_probe(job, data_dir, model.transform, model.bias.mean)


def boosted_trees_ratings(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, **settings: float
) -> DataFrame:
    """Predict the probe ratings with gradient-boosted trees; ``settings`` are passed to ``boosted_trees``."""
    input_paths = get_table_paths(data_dir, RATINGS, MOVIES, PROBE_RATINGS)
    job = JobFolder(spark, "boosted_trees_ratings", output_dir, input_paths, **settings)
    return _predict_with_trees(job, data_dir, boosted_trees(**settings))


def random_forest_ratings(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, **settings: float
) -> DataFrame:
    """Predict the probe ratings with a random forest; ``settings`` are passed to ``random_forest``."""
    input_paths = get_table_paths(data_dir, RATINGS, MOVIES, PROBE_RATINGS)
    job = JobFolder(spark, "random_forest_ratings", output_dir, input_paths, **settings)
    return _predict_with_trees(job, data_dir, random_forest(**settings))


def _predict_with_trees(
    job: JobFolder, data_dir: str, settings: EnsembleSettings
) -> DataFrame:
    movies = MOVIES.read(job.spark, data_dir)
    model = job.model(
        TreeModel,
        lambda: fit_trees(RATINGS.read(job.spark, data_dir), movies, settings),
    )
    return _predict_probe(
        job, data_dir, lambda probe: model.transform(probe, movies), model.bias.mean
    )


def _predict_probe(
    job: JobFolder,
    data_dir: str,
    predict: Callable[[DataFrame], DataFrame],
    training_mean: float | None,
) -> DataFrame:
    probe = PROBE_RATINGS.read(job.spark, data_dir)
    predictions = job.table(
        "predictions", lambda: predict(probe).select("probe_id", "rating", "prediction")
    )
    job.table(
        "error",
        lambda: predictions.agg(
            F.count("rating").alias("n_scored"),
            rmse("prediction").alias("rmse"),
            rmse(training_mean).alias("mean_rmse"),
            F.lit(TARGET_RMSE).alias("target_rmse"),
            (rmse("prediction") < TARGET_RMSE).alias("meets_target"),
        ),
    )
    return predictions
