"""Jobs that score ratings with previously saved models and compare the models' coverage and RMSE."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial
from itertools import product

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelrate.defaults import get_model_name
from reelrate.features import get_catalogue_for_features, with_features
from reelrate.models.metrics import rmse
from reelrate.operators.blocks import UserBlocks, in_place
from reelrate.operators.frames import run_concurrently, small_table
from reelrate.plans.training import fit_age_model, fit_week_genre_model, load_model
from reelrate.sources.feed import deduplicate_events
from reelrate.sources.tables import (
    MOVIES,
    PROBE_RATINGS,
    RATING_FEED,
    VOTE_COLUMNS,
    get_table_paths,
    filter_rated,
)
from reelrate.storage.job_folder import JobFolder
from reelrate.storage.scratch import ScratchSpace


def score_saved_models(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    model_dirs: Sequence[str] = (),
) -> DataFrame:
    """Compare the coverage and RMSE of saved models on the probe set and the rating feed.

    Delegates to :func:`compare_models`. If ``model_dirs`` is empty, fits the two standard models first.
    """
    if not model_dirs:
        job = JobFolder(spark, "score_saved_models", output_dir)
        fit_jobs = {
            job.path_of("age_model"): fit_age_model,
            job.path_of("week_genre_model"): fit_week_genre_model,
        }
        run_concurrently(
            spark,
            [
                partial(fit, spark, data_dir, model_dir)
                for model_dir, fit in fit_jobs.items()
            ],
        )
        model_dirs = list(fit_jobs)
        output_dir = job.path_of("scores")
    return compare_models(spark, model_dirs, data_dir, output_dir)


def compare_models(
    spark: SparkSession,
    model_dirs: Sequence[str],
    data_dir: str,
    output_dir: str | None = None,
) -> DataFrame:
    """Write each model's ``predictions`` for the labelled probe rows and events, and return the ``comparison``.

    Does not fit models, read training ratings or modify the model directories. Each model is named after its
    effects, or its directory if that name is not unique. ``n_shared`` and ``shared_rmse`` cover the rows
    scored by every model, since errors are only comparable on those rows.
    """
    models = [load_model(spark, model_dir) for model_dir in model_dirs]
    default_names = [get_model_name(tuple(model.effects)) for model in models]
    model_names = [
        name if default_names.count(name) == 1 else model_dir
        for name, model_dir in zip(default_names, model_dirs, strict=True)
    ]
    input_paths = [
        *model_dirs,
        *get_table_paths(data_dir, MOVIES, PROBE_RATINGS, RATING_FEED),
    ]
    job = JobFolder(spark, "compare_models", output_dir, input_paths)

    def build_predictions() -> DataFrame:
        keys = [key for model in models for key in model.effects]
        blocks = UserBlocks.of(
            _read_labelled_ratings(spark, data_dir, scratch), scratch
        )
        catalogue = get_catalogue_for_features(
            blocks.rows, MOVIES.read(spark, data_dir), keys
        )
        ratings = with_features(blocks.attach(catalogue), None, keys)
        prediction_columns = [f"prediction_{index}" for index in range(len(models))]
        for model, column in zip(models, prediction_columns, strict=True):
            ratings = model.transform_within(blocks, ratings).withColumnRenamed(
                model.getPredictionCol(), column
            )
        scored_by_all = F.size(F.array_compact(F.array(*prediction_columns))) == len(
            models
        )
        exploded_predictions = F.explode(
            F.map_from_arrays(F.lit(model_names), F.array(*prediction_columns))
        ).alias("model", "prediction")
        return ratings.select(
            "source_table",
            "row_id",
            "rating",
            scored_by_all.alias("shared"),
            exploded_predictions,
        )

    def build_comparison() -> DataFrame:
        metrics = (
            job.table("predictions", build_predictions)
            .withColumn(
                "shared_prediction", F.when(F.col("shared"), F.col("prediction"))
            )
            .groupBy("model", "source_table")
            .agg(
                F.count("prediction").alias("n_scored"),
                F.count_if(F.isnull("prediction")).alias("n_unscored"),
                rmse("prediction").alias("rmse"),
                F.count_if("shared").alias("n_shared"),
                rmse("shared_prediction").alias("shared_rmse"),
            )
        )
        sources = PROBE_RATINGS.name, RATING_FEED.name
        pairs = small_table(
            spark,
            list(product(model_names, sources)),
            "model STRING, source_table STRING",
        )
        return pairs.join(metrics, pairs.columns, "left").fillna(
            0, ["n_scored", "n_unscored", "n_shared"]
        )

    with ScratchSpace(spark) as scratch, in_place(spark):
        return job.table("comparison", build_comparison)


def _read_labelled_ratings(
    spark: SparkSession, data_dir: str, scratch: ScratchSpace
) -> DataFrame:
    """Return the probe rows and deduplicated events that have a rating, tagged with source table and row id."""
    probe = PROBE_RATINGS.read(spark, data_dir)
    events = scratch.store(
        deduplicate_events(RATING_FEED.read(spark, data_dir)).drop("logged_at")
    )
    ratings = probe.select(F.lit(PROBE_RATINGS.name), "probe_id", *VOTE_COLUMNS).union(
        events.select(F.lit(RATING_FEED.name), "event_id", *VOTE_COLUMNS)
    )
    return filter_rated(ratings.toDF("source_table", "row_id", *VOTE_COLUMNS))
