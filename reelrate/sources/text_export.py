"""The site's text export: headerless UTF-8 files delimited by ``::``.

An export folder contains ``ratings*.dat`` and ``movies*.dat``, or the archived form of either: a table
of ``(file_name, raw_line)``, which is unpacked into text files first. The files are read as plain
lines, since the CSV reader would drop empty lines and treat quotes in titles as CSV quoting.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from reelrate.functions.numbers import MAX_RATING
from reelrate.sources.tables import MOVIE_LINES, RATING_LINES, RATINGS, Table
from reelrate.storage import files
from reelrate.storage.scratch import create_scratch_folder

SEPARATOR = "::"
_ID_PATTERN = "[0-9]{1,18}"
_RATING_LINE_PATTERN = SEPARATOR.join(
    [_ID_PATTERN, _ID_PATTERN, r"[0-9]++(?:\.[0-9]++)?", "[0-9]{1,10}"]
)
# The text reader drops a byte order mark at the start of a file, so it is escaped during unpacking.
_BYTE_ORDER_MARK, _ESCAPE = "\ufeff", "\x1b"


@dataclass(frozen=True)
class ExportFiles:
    """The rating files or the movie files of an export."""

    pattern: str
    archive: Table

    def path(self, spark: SparkSession, export_dir: str) -> str:
        """Return the archive path if it exists, otherwise the glob pattern for the text files."""
        archive_path = self.archive.path(export_dir)
        return (
            archive_path
            if files.exists(spark, archive_path)
            else f"{export_dir}/{self.pattern}"
        )

    def read(self, spark: SparkSession, export_dir: str) -> DataFrame:
        """Read every line as ``(file_name, raw_line)``."""
        path = self.path(spark, export_dir)
        if path != self.archive.path(export_dir):
            return read_lines(spark.read, path)
        folder = create_scratch_folder(spark)
        unpack_lines(self.archive.read(spark, export_dir), folder)
        return read_unpacked(spark.read, folder)


RATING_FILES = ExportFiles("ratings*.dat", RATING_LINES)
MOVIE_FILES = ExportFiles("movies*.dat", MOVIE_LINES)


def unpack_lines(archive: DataFrame, folder: str) -> None:
    """Write archived lines as text part files partitioned by ``file_name``, so no task must handle a whole file."""
    line = F.col("raw_line")
    escaped = F.when(
        line.startswith(_BYTE_ORDER_MARK) | line.startswith(_ESCAPE),
        F.concat(F.lit(_ESCAPE), line),
    )
    archive.select("file_name", F.coalesce(escaped, line)).write.mode(
        "append"
    ).partitionBy("file_name").text(folder)


def read_unpacked(reader: DataFrameReader | DataStreamReader, folder: str) -> DataFrame:
    """Read the output of :func:`unpack_lines` as ``(file_name, raw_line)`` with a batch or streaming ``reader``."""
    line = F.when(
        F.col("value").startswith(_ESCAPE), F.substr("value", F.lit(2))
    ).otherwise(F.col("value"))
    lines = reader.schema("value STRING, file_name STRING").text(folder)
    return lines.select(
        F.expr("coalesce(file_name, '') AS file_name"), line.alias("raw_line")
    )


def read_lines(reader: DataFrameReader | DataStreamReader, path: str) -> DataFrame:
    """Read text files as ``(file_name, raw_line)`` with a batch or streaming ``reader``."""
    # Spark URL-encodes file names but leaves plus signs literal, so escape them before decoding.
    file_name_expr = "url_decode(replace(_metadata.file_name, '+', '%2B')) AS file_name"
    return (
        reader.schema("value STRING")
        .text(path)
        .selectExpr(file_name_expr, "value AS raw_line")
    )


def parse_rating_lines(lines: DataFrame) -> DataFrame:
    """Add a ``status`` and the four typed fields of ``user::movie::rating::seconds`` to every line.

    The status is "field_count" without exactly four fields, "bad_number" if one isn't a plain
    number, "off_scale" above five stars, and otherwise "ok". The first two leave all fields null.
    """
    # Splitting on a single character avoids the regex engine; the fields are then at the even indexes.
    tokens = F.when(
        F.col("raw_line").rlike(rf"\A{_RATING_LINE_PATTERN}\z"),
        F.split("raw_line", ":"),
    )
    fields = {
        field.name: F.get("_pieces", 2 * index).cast(field.dataType)
        for index, field in enumerate(RATINGS.schema)
    }
    status = (
        F.when(F.col("rating") <= MAX_RATING, "ok")
        .when(F.col("rating").isNotNull(), "off_scale")
        .when(F.size(F.split("raw_line", SEPARATOR)) == len(fields), "bad_number")
        .otherwise("field_count")
    )
    parsed = lines.withColumn("_pieces", tokens).withColumns(fields)
    return parsed.select(*lines.columns, status.alias("status"), *fields)


def parse_movie_lines(lines: DataFrame) -> DataFrame:
    """Add the fields of ``movie::title::genres`` to every line, exactly as written.

    Only the first two separators count, a missing field is empty, and a bad id gives a null one.
    """
    raw_id = F.get("_fields", 0)
    return lines.withColumn("_fields", F.split("raw_line", SEPARATOR, 3)).select(
        *lines.columns,
        F.when(raw_id.rlike(rf"\A{_ID_PATTERN}\z"), raw_id.try_cast("long")).alias(
            "movie_id"
        ),
        F.coalesce(F.get("_fields", 1), F.lit("")).alias("title"),
        F.coalesce(F.get("_fields", 2), F.lit("")).alias("genres"),
    )


def build_movie_catalogue(movie_lines: DataFrame) -> DataFrame:
    """Deduplicate parsed lines to one row per movie, keeping the line that sorts first by code point."""
    return (
        movie_lines.filter("movie_id IS NOT NULL")
        .groupBy("movie_id")
        .agg(F.min_by(F.struct("title", "genres"), "raw_line").alias("chosen"))
        .select("movie_id", "chosen.*")
    )
