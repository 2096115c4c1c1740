"""Score streaming ratings with a static model: per-event predictions and weekly error metrics.

The model is joined per micro-batch rather than in the streaming query, so its tables are broadcast
only when they are small, and a batch's hot keys are spread across partitions otherwise. Each job fits its
model first, unless ``model_dir`` points to a saved one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelrate.defaults import MOVIE_USER, MOVIE_USER_AGE, PENALTY, TARGET_RMSE
from reelrate.features import with_features
from reelrate.functions.times import rating_week
from reelrate.models.bias import BiasModel
from reelrate.plans.training import load_or_fit_model
from reelrate.sources.feed import DEFAULT_BATCHES
from reelrate.sources.tables import (
    MOVIES,
    RATING_FEED,
    RATINGS,
    VOTE_COLUMNS,
    get_table_paths,
    filter_rated,
)
from reelrate.storage.job_folder import JobFolder
from reelrate.storage.versioned import BatchLog
from reelrate.streaming.live_table import (
    StreamingTable,
    deduplicate_stream,
    replay_feed,
)


class PredictionLog(StreamingTable):
    """An append-only log of each event's actual and predicted rating."""

    output_mode = "append"

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        model: BiasModel,
        movies: DataFrame | None = None,
    ) -> None:
        super().__init__(spark, folder)
        self.model = model
        self.movies = movies
        self.log = BatchLog(
            spark,
            f"{folder}/predictions",
            "event_id BIGINT, rating DOUBLE, prediction DOUBLE",
        )

    def updates(self, stream: DataFrame) -> DataFrame:
        return deduplicate_stream(
            stream.select("event_id", *VOTE_COLUMNS), ["event_id"]
        )

    def commit(self, batch_df: DataFrame, version: int) -> None:
        self.log.append(version, _score_ratings(batch_df, self.model, self.movies))

    def read(self) -> DataFrame:
        return self.log.read()


class ErrorMonitor(StreamingTable):
    """Weekly RMSE and prediction coverage. There are few weeks, so each version is a full snapshot."""

    output_mode = "append"

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        model: BiasModel,
        movies: DataFrame | None = None,
    ) -> None:
        super().__init__(spark, folder)
        self.model = model
        self.movies = movies
        schema = "rating_week DATE, n_scored BIGINT, n_unscored BIGINT, squared_error DOUBLE, rmse DOUBLE"
        self.weeks = BatchLog(spark, f"{folder}/weeks", schema)

    def updates(self, stream: DataFrame) -> DataFrame:
        timestamped_df = filter_rated(stream).filter("rated_at IS NOT NULL")
        return deduplicate_stream(
            timestamped_df.select("event_id", *VOTE_COLUMNS), ["event_id"]
        )

    def commit(self, batch_df: DataFrame, version: int) -> None:
        errors_df = _score_ratings(batch_df, self.model, self.movies).select(
            rating_week().alias("rating_week"),
            F.expr("bigint(prediction IS NOT NULL) AS n_scored"),
            F.expr("bigint(prediction IS NULL) AS n_unscored"),
            F.expr("pow(prediction - rating, 2) AS squared_error"),
        )
        weekly_metrics_df = (
            errors_df.unionByName(self._latest().drop("rmse"))
            .groupBy("rating_week")
            .agg(
                *(
                    F.sum(name).alias(name)
                    for name in ("n_scored", "n_unscored", "squared_error")
                )
            )
            .withColumn("rmse", F.expr("sqrt(try_divide(squared_error, n_scored))"))
        )
        self.weeks.append(version, weekly_metrics_df)

    def read(self) -> DataFrame:
        return (
            self._latest()
            .drop("squared_error")
            .withColumn("meets_target", F.col("rmse") < TARGET_RMSE)
        )

    def _latest(self) -> DataFrame:
        return self.weeks.read(self.weeks.versions()[-1:])


def _score_ratings(
    ratings: DataFrame, model: BiasModel, movies: DataFrame | None
) -> DataFrame:
    return model.transform(with_features(ratings, movies, list(model.effects)))


def stream_predict_ratings(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    n_batches: int = DEFAULT_BATCHES,
    model_dir: str | None = None,
) -> DataFrame:
    """Replay the stored feed and score each event once with the saved movie, user and age model."""
    inputs = [
        model_dir or RATINGS.path(data_dir),
        *get_table_paths(data_dir, MOVIES, RATING_FEED),
    ]
    job = JobFolder(spark, "stream_predict_ratings", output_dir, inputs)
    model = load_or_fit_model(job, data_dir, MOVIE_USER_AGE, PENALTY, model_dir)
    predictions = PredictionLog(spark, job.path, model, MOVIES.read(spark, data_dir))
    return predictions.catch_up(replay_feed(job, data_dir, n_batches))


def stream_error_monitor(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    n_batches: int = DEFAULT_BATCHES,
    model_dir: str | None = None,
) -> DataFrame:
    """Replay the stored feed and compare the weekly RMSE of the saved movie and user model with the target."""
    inputs = [model_dir or RATINGS.path(data_dir), RATING_FEED.path(data_dir)]
    job = JobFolder(spark, "stream_error_monitor", output_dir, inputs)
    model = load_or_fit_model(job, data_dir, MOVIE_USER, PENALTY, model_dir)
    return ErrorMonitor(spark, job.path, model).catch_up(
        replay_feed(job, data_dir, n_batches)
    )
