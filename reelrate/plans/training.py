"""Jobs that fit an additive model on the stored ratings, save it as ``model``, and use the saved copy.

If ``model_dir`` (the output directory of an earlier fit) is given, prediction jobs load that model instead of fitting.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelrate.defaults import (
    MOVIE_USER,
    MOVIE_USER_AGE,
    MOVIE_USER_WEEK_GENRES,
    PENALTY,
    get_model_name,
    term_name,
)
from reelrate.features import with_features
from reelrate.models.bias import BiasModel, BiasRegressor
from reelrate.models.converged import fit_converged
from reelrate.models.metrics import best_candidate_order, rmse
from reelrate.models.tuning import sweep_penalty_pairs, penalty_sweep
from reelrate.operators.frames import small_table
from reelrate.sources.feed import deduplicate_events
from reelrate.sources.tables import (
    MOVIES,
    PROBE_RATINGS,
    RATING_FEED,
    RATINGS,
    get_table_paths,
    filter_rated,
)
from reelrate.storage import files
from reelrate.storage.job_folder import JobFolder


def load_or_fit_model(
    job: JobFolder,
    data_dir: str,
    keys: tuple[str, ...],
    penalty: float,
    model_dir: str | None = None,
) -> BiasModel:
    """Load the model with effects ``keys`` from ``model_dir`` if given; otherwise fit, save and reload it."""
    if model_dir is not None:
        model = load_model(job.spark, model_dir)
        if tuple(model.effects) != keys:
            raise ValueError(
                f"{model_dir} holds the model {get_model_name(tuple(model.effects))}, not {get_model_name(keys)}"
            )
        return model

    def fit() -> BiasModel:
        ratings = RATINGS.read(job.spark, data_dir)
        movies = (
            None
            if set(keys) <= set(ratings.columns)
            else MOVIES.read(job.spark, data_dir)
        )
        return BiasRegressor(keys, penalty, movies=movies).fit(ratings)

    return job.model(BiasModel, fit)


def load_model(spark: SparkSession, model_dir: str) -> BiasModel:
    """Load an additive model from ``model_dir``, either a job's output directory or the model directory itself."""
    for path in (f"{model_dir}/model", model_dir):
        if files.exists(spark, f"{path}/model.json"):
            return BiasModel.load(spark, path)
    raise FileNotFoundError(f"{model_dir} holds no finished model")


def fit_age_model(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    penalty: float = PENALTY,
) -> DataFrame:
    """Fit and save the movie, user and age model, and return its terms."""
    job = JobFolder(
        spark,
        "fit_age_model",
        output_dir,
        get_table_paths(data_dir, RATINGS, MOVIES),
        penalty=penalty,
    )
    return load_or_fit_model(job, data_dir, MOVIE_USER_AGE, penalty).terms()


def fit_week_genre_model(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    penalty: float = PENALTY,
) -> DataFrame:
    """Fit and save the movie, user, week and genres model, and return its terms."""
    job = JobFolder(
        spark,
        "fit_week_genre_model",
        output_dir,
        get_table_paths(data_dir, RATINGS, MOVIES),
        penalty=penalty,
    )
    return load_or_fit_model(job, data_dir, MOVIE_USER_WEEK_GENRES, penalty).terms(
        "level_text", "string"
    )


def predict_age_model(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    penalty: float = PENALTY,
    model_dir: str | None = None,
) -> DataFrame:
    """Write probe ``predictions`` from the movie, user and age model. Unseen ages use the nearest known age."""
    input_paths = [
        model_dir or RATINGS.path(data_dir),
        *get_table_paths(data_dir, MOVIES, PROBE_RATINGS),
    ]
    job = JobFolder(
        spark, "predict_age_model", output_dir, input_paths, penalty=penalty
    )
    model = load_or_fit_model(job, data_dir, MOVIE_USER_AGE, penalty, model_dir)
    return job.table(
        "predictions",
        lambda: _decompose_probe_predictions(model, data_dir).select(
            "probe_id", "prediction"
        ),
    )


def predict_week_genre_model(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    penalty: float = PENALTY,
    model_dir: str | None = None,
) -> DataFrame:
    """Write probe ``predictions`` from the movie, user, week and genres model, with each effect's contribution."""
    input_paths = [
        model_dir or RATINGS.path(data_dir),
        *get_table_paths(data_dir, MOVIES, PROBE_RATINGS),
    ]
    job = JobFolder(
        spark, "predict_week_genre_model", output_dir, input_paths, penalty=penalty
    )
    model = load_or_fit_model(job, data_dir, MOVIE_USER_WEEK_GENRES, penalty, model_dir)
    columns = [
        "probe_id",
        *(f"{term_name(key)}_effect" for key in model.effects),
        "prediction",
    ]
    return job.table(
        "predictions",
        lambda: _decompose_probe_predictions(model, data_dir).select(*columns),
    )


def tune_then_test(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Tune the penalty on the probe set, refit on the training and probe ratings, and evaluate on the later feed.

    The feed is held out from tuning, so its RMSE avoids the optimistic bias of the ``tuning_curve``.
    """
    job = JobFolder(
        spark,
        "tune_then_test",
        output_dir,
        get_table_paths(data_dir, RATINGS, PROBE_RATINGS),
    )
    ratings = RATINGS.read(spark, data_dir)
    probe = PROBE_RATINGS.read(spark, data_dir).drop("probe_id")
    tuning_curve = job.table(
        "tuning_curve", lambda: penalty_sweep(ratings, probe, MOVIE_USER)
    )
    best = tuning_curve.orderBy(*best_candidate_order("penalty")).first()
    model = job.model(
        BiasModel,
        lambda: BiasRegressor(MOVIE_USER, best["penalty"]).fit(
            ratings.unionByName(probe)
        ),
    )
    return model.transform(
        deduplicate_events(filter_rated(RATING_FEED.read(spark, data_dir)))
    ).agg(
        F.lit(best["penalty"]).alias("penalty"),
        F.lit(best["rmse"]).cast("double").alias("tuning_rmse"),
        F.count("prediction").alias("test_rows"),
        rmse("prediction").alias("test_rmse"),
    )


def search_separate_penalties(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return the best movie and user penalties on the probe set, and write all evaluated ``pairs``."""
    job = JobFolder(
        spark,
        "search_separate_penalties",
        output_dir,
        get_table_paths(data_dir, RATINGS, PROBE_RATINGS),
    )
    ratings = RATINGS.read(spark, data_dir)
    probe = PROBE_RATINGS.read(spark, data_dir)
    penalty_pairs = job.table("pairs", lambda: sweep_penalty_pairs(ratings, probe))
    return penalty_pairs.orderBy(
        *best_candidate_order("movie_penalty", "user_penalty")
    ).limit(1)


def converged_bias_model(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    penalty: float = PENALTY,
) -> DataFrame:
    """Fit movie and user effects jointly, so that their order doesn't matter, and write ``convergence`` stats."""
    job = JobFolder(
        spark,
        "converged_bias_model",
        output_dir,
        get_table_paths(data_dir, RATINGS),
        penalty=penalty,
    )
    model = job.model(
        BiasModel, lambda: fit_converged(RATINGS.read(spark, data_dir), penalty)
    )
    convergence_stats = [
        model.details[name] for name in ("iterations", "error_bound", "converged")
    ]
    schema = "iterations INT, error_bound DOUBLE, converged BOOLEAN"
    job.table("convergence", lambda: small_table(spark, [convergence_stats], schema))
    return (
        model.terms()
        .filter("term != 'mean'")
        .withColumn("adjusted_mean", F.col("effect") + F.lit(model.mean))
    )


def _decompose_probe_predictions(model: BiasModel, data_dir: str) -> DataFrame:
    probe = PROBE_RATINGS.read(model.spark, data_dir)
    movies = MOVIES.read(model.spark, data_dir)
    return model.decompose(with_features(probe, movies, list(model.effects)))
