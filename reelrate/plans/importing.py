"""Import a denormalized ratings table with a custom schema into the standard tables that other jobs read."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelrate.features import with_features
from reelrate.sources.foreign import conform_to_schema
from reelrate.sources.tables import IDS, MOVIES, PACKAGED_RATINGS, RATINGS, VOTE_COLUMNS
from reelrate.storage.job_folder import JobFolder


def import_stored_ratings(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    table: str = f"{PACKAGED_RATINGS.name}.parquet",
    columns: Mapping[str, str] | None = None,
) -> DataFrame:
    """Import a denormalized table into a data directory with ``ratings`` and ``movies``, and return their join.

    ``table`` is a Parquet file or directory in ``data_dir``. ``columns`` maps standard column names to source
    names where they differ, e.g. ``{"user_id": "userId", "rated_at": "timestamp"}``. Any numeric type is
    accepted. Rows with a null id or a value that can't be cast losslessly are written to ``quarantine``.
    """
    path = f"{data_dir}/{table}"
    column_mapping = dict(columns or {})
    conformed = conform_to_schema(
        spark.read.parquet(path), PACKAGED_RATINGS.schema, column_mapping, IDS, table
    )
    valid_rows = conformed.filter("reason IS NULL")
    job = JobFolder(
        spark, "import_stored_ratings", output_dir, [path], columns=column_mapping
    )
    table_builders = {
        f"{RATINGS.name}.parquet": lambda: valid_rows.select(*VOTE_COLUMNS),
        f"{MOVIES.name}.parquet": lambda: latest_movie_metadata(valid_rows),
        "quarantine": lambda: conformed.filter("reason IS NOT NULL").select(
            "reason", "stored"
        ),
    }
    job.tables(**table_builders)
    return with_features(
        RATINGS.read(spark, job.path), MOVIES.read(spark, job.path), ["title", "genres"]
    )


def latest_movie_metadata(ratings: DataFrame) -> DataFrame:
    """Return the title and genres from each movie's latest row. Ties break on title, then genres, nulls last."""
    candidates = ratings.groupBy("movie_id", "title", "genres").agg(
        F.max("rated_at").alias("latest")
    )
    # Bitwise NOT reverses the timestamp order and, unlike negation, can't overflow.
    sort_key = (
        "struct(latest IS NULL, ~latest, title IS NULL, title, genres IS NULL, genres)"
    )
    latest = candidates.groupBy("movie_id").agg(F.expr(f"min({sort_key}) AS chosen"))
    return latest.select("movie_id", "chosen.title", "chosen.genres")
