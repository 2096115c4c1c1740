"""Shared streaming utilities: exactly-once commits, deduplication and replay of stored data."""

from __future__ import annotations

import math
from abc import ABC, abstractmethod
from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from reelrate.session import is_local, unless_set
from reelrate.sources.feed import stream_feed, write_in_batches
from reelrate.sources.tables import RATING_FEED
from reelrate.storage import files
from reelrate.storage.job_folder import JobFolder
from reelrate.storage.scratch import materialized
from reelrate.storage.versioned import KeyedTable

# Arbitrarily late events are accepted, so state is never evicted and must be kept on disk rather than on the heap.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


class StreamingTable(ABC):
    """Base class for tables stored in ``folder`` and maintained by a streaming query.

    On restart, Spark replays the unfinished micro-batch with the same batch ID and rows. Each table uses that
    ID as its version and skips versions it already has, so no row is lost or counted twice.
    """

    output_mode = "update"

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.folder = folder

    @abstractmethod
    def updates(self, stream: DataFrame) -> DataFrame:
        """Build the streaming DataFrame whose micro-batches are passed to :meth:`commit`."""

    @abstractmethod
    def commit(self, batch_df: DataFrame, version: int) -> None:
        """Write one micro-batch. Must be idempotent for a given version."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Read the results as of the last committed micro-batch."""

    def start(self, stream: DataFrame, every: str | None = None) -> StreamingQuery:
        """Start the query with trigger interval ``every`` (e.g. "1 minute"), or with ``availableNow`` if omitted."""
        writer = (
            self.updates(stream)
            .writeStream.outputMode(self.output_mode)
            .option("checkpointLocation", f"{self.folder}/checkpoint")
            .foreachBatch(self._take)
        )
        # A query retains the configuration it was started with.
        with unless_set(
            stream.sparkSession, STATE_SETTINGS | _local_settings(stream.sparkSession)
        ):
            return (
                writer.trigger(processingTime=every)
                if every
                else writer.trigger(availableNow=True)
            ).start()

    def catch_up(self, stream: DataFrame) -> DataFrame:
        """Process all available data and return the results."""
        self.start(stream).awaitTermination()
        return self.read()

    def _take(self, batch_df: DataFrame, version: int) -> None:
        # Spark commits its state only if the batch is fully evaluated, even if its output was already written.
        with materialized(batch_df, self.spark) as materialized_df:
            self.commit(materialized_df, version)


class StreamingAggregate(StreamingTable):
    """Running aggregates held in Spark's state store. Updated rows are upserted directly into ``table``."""

    table: KeyedTable

    def commit(self, batch_df: DataFrame, version: int) -> None:
        self.table.upsert(version, batch_df)

    def read(self) -> DataFrame:
        return self.table.read()

    def _take(self, batch_df: DataFrame, version: int) -> None:
        if self.table.has_reached(version):
            batch_df.write.format("noop").mode("append").save()
        else:
            self.commit(batch_df, version)


def deduplicate_stream(stream: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Deduplicate a stream by ``keys``, without a watermark. Rows with the same key must be identical.

    Streaming deduplication shuffles all duplicates of a row to one task, so rows are first deduplicated
    map-side to avoid skew from bursts of redeliveries.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from pa.table(batch).group_by(
                batch.schema.names, use_threads=False
            ).aggregate([]).to_batches()

    return stream.mapInArrow(deduplicate_batches, stream.schema).dropDuplicates(
        list(keys)
    )


def replay_feed(job: JobFolder, data_dir: str, n_batches: int) -> DataFrame:
    """Replay the stored feed as about ``n_batches`` micro-batches, staged in the job's ``landing`` directory."""
    feed = RATING_FEED.read(job.spark, data_dir)
    landing_dir = job.step(
        "landing", lambda folder: write_in_batches(feed, folder, n_batches)
    )
    return stream_feed(
        job.spark,
        landing_dir,
        compute_files_per_batch(job.spark, landing_dir, n_batches),
    )


def compute_files_per_batch(spark: SparkSession, path: str, n_batches: int) -> int:
    """Return the number of files per micro-batch needed to read all of ``path`` within ``n_batches``."""
    return max(1, math.ceil(files.listing(spark, path).count() / n_batches))


def _local_settings(spark: SparkSession) -> dict[str, str]:
    """Return the shuffle partition override for local mode.

    Streaming queries never coalesce small partitions, and the default of 200 state stores overloads one machine.
    """
    sc = spark.sparkContext
    return (
        {"spark.sql.shuffle.partitions": str(sc.defaultParallelism)}
        if is_local(spark)
        else {}
    )
