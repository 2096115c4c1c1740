"""The source Parquet tables and their required schemas."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    DataType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
)

from reelrate.operators.frames import require_columns


@dataclass(frozen=True)
class Table:
    """A table stored in a data folder as ``<name>.parquet``, either a single file or a folder of files."""

    name: str
    schema: StructType

    def path(self, data_dir: str) -> str:
        """Return the table's path under ``data_dir``."""
        return f"{data_dir}/{self.name}.parquet"

    def read(self, spark: SparkSession, data_dir: str) -> DataFrame:
        """Read the table's required columns, validating their names and types."""
        return require_columns(
            spark.read.parquet(self.path(data_dir)), self.schema, self.name
        )


def _table(name: str, **columns: DataType) -> Table:
    return Table(
        name,
        StructType(
            [StructField(column, data_type) for column, data_type in columns.items()]
        ),
    )


_VOTE = {
    "user_id": LongType(),
    "movie_id": LongType(),
    "rating": DoubleType(),
    "rated_at": LongType(),
}
_MOVIE_TEXT = {"title": StringType(), "genres": StringType()}
_LINE = {"file_name": StringType(), "raw_line": StringType()}

VOTE_COLUMNS = tuple(_VOTE)
# These columns are never null in stored ratings, catalogue rows or fitted effects.
IDS = ("user_id", "movie_id")

RATINGS = _table("ratings", **_VOTE)
MOVIES = _table("movies", movie_id=LongType(), **_MOVIE_TEXT)
PROBE_RATINGS = _table("probe_ratings", probe_id=LongType(), **_VOTE)
RATING_FEED = _table("rating_feed", event_id=LongType(), **_VOTE, logged_at=LongType())
PACKAGED_RATINGS = _table("packaged_ratings", **_VOTE, **_MOVIE_TEXT)
RATING_LINES = _table("rating_lines", **_LINE)
MOVIE_LINES = _table("movie_lines", **_LINE)


def get_table_paths(data_dir: str, *tables: Table) -> list[str]:
    """Return the paths of the given tables under ``data_dir``."""
    return [table.path(data_dir) for table in tables]


def filter_rated(ratings: DataFrame) -> DataFrame:
    """Return the rows with a non-null rating."""
    return ratings.filter("rating IS NOT NULL")
