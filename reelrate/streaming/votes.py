"""Streaming aggregations of the rating feed by movie, week and user.

No watermarks are used: events are accepted however late they arrive, and update the corresponding aggregates.
Running totals are held in Spark's state store, and each micro-batch writes only the rows it changed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelrate.defaults import MOVIE_PENALTY
from reelrate.functions.times import DAY_SECONDS, rating_week
from reelrate.sources.feed import DEFAULT_BATCHES
from reelrate.sources.tables import RATING_FEED, get_table_paths, filter_rated
from reelrate.storage.job_folder import JobFolder
from reelrate.storage.versioned import KeyedTable
from reelrate.streaming.live_table import (
    StreamingAggregate,
    deduplicate_stream,
    replay_feed,
)
from reelrate.streaming.revisions import STATE_SHARDS, build_rating_changelog

# A rating is late if it is logged more than this many seconds after its event time.
LATE_THRESHOLD_SECONDS = DAY_SECONDS


class MovieStats(StreamingAggregate):
    """Rating count, mean rating and regularized effect per movie.

    Every effect depends on the global mean, so effects are derived from the stored totals at read time.
    """

    def __init__(
        self, spark: SparkSession, folder: str, penalty: float = MOVIE_PENALTY
    ) -> None:
        super().__init__(spark, folder)
        self.penalty = penalty
        schema = "movie_id BIGINT, n_ratings BIGINT, mean_rating DOUBLE, stars DOUBLE"
        self.table = KeyedTable(spark, f"{folder}/movies", schema, ["movie_id"])

    def updates(self, stream: DataFrame) -> DataFrame:
        events_df = deduplicate_stream(
            filter_rated(stream).select("event_id", "movie_id", "rating"), ["event_id"]
        )
        return events_df.groupBy("movie_id").agg(
            F.count("*").alias("n_ratings"),
            F.avg("rating").alias("mean_rating"),
            F.sum("rating").alias("stars"),
        )

    def read(self) -> DataFrame:
        totals_df = self.table.read()
        global_mean = totals_df.selectExpr(
            "try_divide(sum(stars), sum(n_ratings))"
        ).scalar()
        effect = (F.col("stars") - F.col("n_ratings") * global_mean) / (
            F.col("n_ratings") + self.penalty
        )
        return totals_df.select(
            "movie_id", "n_ratings", "mean_rating", effect.alias("effect")
        )


class WeeklyStats(StreamingAggregate):
    """Rating count, exact distinct user count, mean rating and late event count per week."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        schema = "rating_week DATE, n_ratings BIGINT, n_users BIGINT, mean_rating DOUBLE, n_late BIGINT"
        self.table = KeyedTable(spark, f"{folder}/weeks", schema, ["rating_week"])

    def updates(self, stream: DataFrame) -> DataFrame:
        # Streaming has no exact distinct count, so emit a rating row and a user row per event and deduplicate both.
        stack_expr = f"""stack(
            2,
            false, event_id, rating, logged_at - rated_at > {LATE_THRESHOLD_SECONDS},
            true, user_id, NULL, NULL
        ) AS (is_user, id, rating, late)"""
        timestamped_df = (
            filter_rated(stream)
            .filter("rated_at IS NOT NULL")
            .withColumn("rating_week", rating_week())
        )
        return (
            deduplicate_stream(
                timestamped_df.selectExpr("rating_week", stack_expr),
                ["rating_week", "is_user", "id"],
            )
            .groupBy("rating_week")
            .agg(
                F.count("rating").alias("n_ratings"),
                F.count_if("is_user").alias("n_users"),
                F.avg("rating").alias("mean_rating"),
                F.count_if("late").alias("n_late"),
            )
        )


class UserStats(StreamingAggregate):
    """Active and withdrawn rating counts and the mean active rating per user.

    State is sharded by user and movie, so a shared account with millions of ratings doesn't cause skew. A user's
    totals are updated by the difference between the old and new rating of each pair in a micro-batch. Both come
    from Spark's state store, so no stored table is read. Always open a given ``folder`` with the same ``shards``.
    """

    def __init__(
        self, spark: SparkSession, folder: str, shards: int = STATE_SHARDS
    ) -> None:
        super().__init__(spark, folder)
        self.shards = shards
        schema = (
            "user_id BIGINT, n_standing BIGINT, n_withdrawn BIGINT, mean_rating DOUBLE"
        )
        self.table = KeyedTable(spark, f"{folder}/users", schema, ["user_id"])

    def updates(self, stream: DataFrame) -> DataFrame:
        active_count_expr = "sum(if(rating IS NULL, 0, sign))"
        return (
            build_rating_changelog(stream, self.shards)
            .groupBy("user_id")
            .agg(
                F.expr(active_count_expr).alias("n_standing"),
                F.expr("sum(if(rating IS NULL, sign, 0))").alias("n_withdrawn"),
                F.expr(f"try_divide(sum(sign * rating), {active_count_expr})").alias(
                    "mean_rating"
                ),
            )
        )


def stream_movie_effects(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    n_batches: int = DEFAULT_BATCHES,
) -> DataFrame:
    """Replay the stored feed and compute each movie's rating count, mean rating and regularized effect."""
    job = JobFolder(
        spark,
        "stream_movie_effects",
        output_dir,
        get_table_paths(data_dir, RATING_FEED),
    )
    return MovieStats(spark, job.path).catch_up(replay_feed(job, data_dir, n_batches))


def stream_weekly_ratings(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    n_batches: int = DEFAULT_BATCHES,
) -> DataFrame:
    """Replay the stored feed and compute weekly statistics, assigning late ratings to their event-time week."""
    job = JobFolder(
        spark,
        "stream_weekly_ratings",
        output_dir,
        get_table_paths(data_dir, RATING_FEED),
    )
    return WeeklyStats(spark, job.path).catch_up(replay_feed(job, data_dir, n_batches))


def stream_current_ratings(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    n_batches: int = DEFAULT_BATCHES,
    shards: int = STATE_SHARDS,
) -> DataFrame:
    """Replay the stored feed and aggregate each user's current ratings, applying inserts, updates and withdrawals."""
    job = JobFolder(
        spark,
        "stream_current_ratings",
        output_dir,
        get_table_paths(data_dir, RATING_FEED),
        shards=shards,
    )
    return UserStats(spark, job.path, shards).catch_up(
        replay_feed(job, data_dir, n_batches)
    )
