"""Streaming ingestion of rating files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelrate.features import with_features
from reelrate.sources.feed import DEFAULT_BATCHES
from reelrate.sources.tables import RATING_LINES
from reelrate.sources.text_export import (
    MOVIE_FILES,
    RATING_FILES,
    build_movie_catalogue,
    parse_movie_lines,
    parse_rating_lines,
    read_lines,
    read_unpacked,
    unpack_lines,
)
from reelrate.storage.job_folder import JobFolder
from reelrate.storage.versioned import BatchLog
from reelrate.streaming.live_table import StreamingTable, compute_files_per_batch

_JOINED_SCHEMA = (
    "file_name STRING, user_id BIGINT, movie_id BIGINT, rating DOUBLE, rated_at BIGINT,"
    " title STRING, genres STRING, listed BOOLEAN"
)
_LEDGER_SCHEMA = "file_name STRING, n_accepted BIGINT, n_rejected BIGINT, n_unlisted BIGINT, stars DOUBLE"


class RatingFileLoader(StreamingTable):
    """Appends valid lines to ``joined_ratings``, rejected lines to ``quarantine`` and audit counts to ``ledger``.

    The audit counts are computed from the written output, so they account for every line of every file.
    """

    output_mode = "append"

    def __init__(self, spark: SparkSession, folder: str, movies: DataFrame) -> None:
        super().__init__(spark, folder)
        self.movies = movies
        self.joined = BatchLog(spark, f"{folder}/joined_ratings", _JOINED_SCHEMA)
        self.quarantine = BatchLog(
            spark,
            f"{folder}/quarantine",
            "file_name STRING, raw_line STRING, reason STRING",
        )
        self.ledger = BatchLog(spark, f"{folder}/ledger", _LEDGER_SCHEMA)

    def updates(self, stream: DataFrame) -> DataFrame:
        return parse_rating_lines(stream).withColumn(
            "raw_line", F.expr("if(status = 'ok', NULL, raw_line)")
        )

    def commit(self, batch_df: DataFrame, version: int) -> None:
        valid_df = batch_df.filter("status = 'ok'")
        self.joined.append(
            version, with_features(valid_df, self.movies, ["title", "genres", "listed"])
        )
        self.quarantine.append(
            version,
            batch_df.filter("status != 'ok'").withColumnRenamed("status", "reason"),
        )
        written_df = self.joined.read([version]).unionByName(
            self.quarantine.read([version]), allowMissingColumns=True
        )
        audit_df = written_df.groupBy("file_name").agg(
            F.count("rating").alias("n_accepted"),
            F.count("reason").alias("n_rejected"),
            F.expr("count(rating) - count(listed) AS n_unlisted"),
            F.sum("rating").alias("stars"),
        )
        self.ledger.append(version, audit_df)

    def read(self) -> DataFrame:
        counts = (
            F.sum(name).alias(name)
            for name in ("n_accepted", "n_rejected", "n_unlisted")
        )
        mean_rating = F.expr("try_divide(sum(stars), sum(n_accepted)) AS mean_rating")
        return self.ledger.read().groupBy("file_name").agg(*counts, mean_rating)


def stream_load_rating_lines(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    n_batches: int = DEFAULT_BATCHES,
) -> DataFrame:
    """Ingest an export's rating files as a stream and return per-file load statistics.

    Rerunning with the same directories loads only the text files that have arrived since the last run.
    """
    inputs = [RATING_LINES.path(data_dir), MOVIE_FILES.path(spark, data_dir)]
    job = JobFolder(spark, "stream_load_rating_lines", output_dir, inputs)
    movies = job.table(
        "catalogue",
        lambda: build_movie_catalogue(
            parse_movie_lines(MOVIE_FILES.read(spark, data_dir))
        ),
    )
    landing_path = RATING_FILES.path(spark, data_dir)
    read_fn = read_lines
    if landing_path == RATING_LINES.path(data_dir):
        landing_path = job.step(
            "landing",
            lambda folder: unpack_lines(RATING_LINES.read(spark, data_dir), folder),
        )
        read_fn = read_unpacked
    reader = spark.readStream.option(
        "maxFilesPerTrigger", compute_files_per_batch(spark, landing_path, n_batches)
    )
    return RatingFileLoader(spark, job.path, movies).catch_up(
        read_fn(reader, landing_path)
    )
