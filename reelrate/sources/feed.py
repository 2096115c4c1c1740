"""The rating event feed. Delivery is at least once, and rows with the same ``event_id`` are duplicates."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import pairwise

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelrate.operators.frames import require_columns, small_table
from reelrate.sources.tables import RATING_FEED
from reelrate.storage import files
from reelrate.storage.versioned import BatchLog

DEFAULT_BATCHES = 3

USER_MOVIE_KEY = ["user_id", "movie_id"]
LATEST_RATING_SCHEMA = (
    "user_id BIGINT, movie_id BIGINT, rating DOUBLE, rated_at BIGINT, event_id BIGINT"
)

_FILE_IDENTITY_COLUMNS = ["path", "length", "modified"]
_MANIFEST_SCHEMA = "path STRING, length BIGINT, modified BIGINT, ends ARRAY<BIGINT>"


def deduplicate_events(feed: DataFrame) -> DataFrame:
    """Deduplicate a stored feed by ``event_id``."""
    return feed.dropDuplicates(["event_id"])


def rating_precedence() -> Column:
    """Return a sort key whose maximum is the latest rating. A null ``rated_at`` or ``event_id`` sorts lowest."""
    return F.struct("rated_at", "event_id", "rating")


def latest_votes(votes: DataFrame, within: Sequence[str] = ()) -> DataFrame:
    """Return the latest rating for each user and movie, which may be a withdrawal.

    If the input is partitioned by a column derived from that key, pass the column in ``within`` to avoid a shuffle.
    """
    latest = votes.groupBy(*within, *USER_MOVIE_KEY).agg(
        F.max(rating_precedence()).alias("winner")
    )
    return latest.select(
        *within, *USER_MOVIE_KEY, "winner.rating", "winner.rated_at", "winner.event_id"
    )


def compute_batch_boundaries(feed: DataFrame, n_batches: int) -> list[int]:
    """Return ascending, exclusive upper bounds on ``logged_at`` that split the feed into roughly equal batches."""
    fractions = [i / n_batches for i in range(1, n_batches + 1)]
    quantiles, max_logged_at = feed.agg(
        F.percentile_approx("logged_at", fractions, 1000), F.max("logged_at")
    ).first()
    return (
        []
        if max_logged_at is None
        else sorted({timestamp + 1 for timestamp in [*quantiles[:-1], max_logged_at]})
    )


def iter_pending_batches(
    spark: SparkSession,
    feed_path: str,
    manifest_dir: str,
    last_applied_id: int,
    n_batches: int,
) -> Iterator[tuple[int, DataFrame]]:
    """Yield ``(batch_id, events)`` for each batch of the feed after ``last_applied_id``.

    New files, identified by path, length and modification time, are split into batches by ``logged_at``.
    All of their rows are included, even late-arriving ones, and no other file is read for those batches.
    A manifest of the files is written to ``manifest_dir`` under the first batch ID before that batch is
    yielded, so an unfinished batch is replayed with the same rows. A rewritten file counts as new, so
    the consumer must ignore events it has already applied.
    """
    manifests = BatchLog(spark, manifest_dir, _MANIFEST_SCHEMA)
    next_batch_id = 1
    feed_files = (
        files.listing(spark, feed_path)
        .withColumn("modified", F.unix_millis("modificationTime"))
        .select(_FILE_IDENTITY_COLUMNS)
    )
    if versions := manifests.versions():
        last_manifest = manifests.read(versions[-1:])
        boundaries = last_manifest.first().ends
        if (next_batch_id := versions[-1] + len(boundaries)) > last_applied_id + 1:
            events = _read_files(
                feed_files.join(last_manifest, _FILE_IDENTITY_COLUMNS, "left_semi")
            )
            yield from (
                batch
                for batch in _split_into_batches(events, versions[-1], boundaries)
                if batch[0] > last_applied_id
            )
        feed_files = feed_files.join(
            manifests.read(), _FILE_IDENTITY_COLUMNS, "left_anti"
        )

    events = _read_files(feed_files)
    if boundaries := compute_batch_boundaries(events, n_batches):
        manifests.append(
            next_batch_id, feed_files.withColumn("ends", F.lit(boundaries))
        )
        yield from _split_into_batches(events, next_batch_id, boundaries)


def _read_files(feed_files: DataFrame) -> DataFrame:
    spark = feed_files.sparkSession
    paths = [files.escape_glob(path) for (path,) in feed_files.select("path").collect()]
    if not paths:
        return small_table(spark, [], RATING_FEED.schema.toDDL())
    return require_columns(
        spark.read.parquet(*paths), RATING_FEED.schema, RATING_FEED.name
    )


def _split_into_batches(
    events: DataFrame, first_id: int, boundaries: Sequence[int]
) -> Iterator[tuple[int, DataFrame]]:
    for batch_id, (start, end) in enumerate(
        pairwise([-(2**63), *boundaries]), first_id
    ):
        yield batch_id, events.filter(F.col("logged_at").between(start, end - 1))


def write_in_batches(feed: DataFrame, folder: str, n_batches: int) -> None:
    """Write a stored feed partitioned into batches by ``logged_at``, to be read with :func:`stream_feed`."""
    boundary_flags = (
        f"int(logged_at >= {end})" for end in compute_batch_boundaries(feed, n_batches)
    )
    feed.withColumn(
        "batch", F.expr(" + ".join(["0", *boundary_flags]))
    ).write.partitionBy("batch").parquet(folder)


def stream_feed(spark: SparkSession, folder: str, files_per_batch: int) -> DataFrame:
    """Stream rating events from the Parquet files that land in ``folder`` or its subfolders."""
    reader = spark.readStream.schema(RATING_FEED.schema).option(
        "maxFilesPerTrigger", files_per_batch
    )
    return reader.parquet(folder, recursiveFileLookup=True)
