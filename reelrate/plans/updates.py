"""Jobs that ingest the rating feed incrementally, in batches.

Each batch produces one version, and the ``deliveries`` directory records which feed files it came from.
When rerun on the same directory, a job resumes any unfinished work and then ingests new or modified files,
regardless of when their events were logged. The result always matches that of a fresh run.
"""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelrate.defaults import MOVIE_USER, PENALTY
from reelrate.models.bias import BiasModel, BiasRegressor
from reelrate.models.updates import refresh_model
from reelrate.operators.lookup import Dimension, FactTable
from reelrate.sources.feed import (
    DEFAULT_BATCHES,
    LATEST_RATING_SCHEMA,
    USER_MOVIE_KEY,
    deduplicate_events,
    latest_votes,
    iter_pending_batches,
    rating_precedence,
)
from reelrate.sources.tables import (
    RATING_FEED,
    RATINGS,
    VOTE_COLUMNS,
    get_table_paths,
    filter_rated,
)
from reelrate.storage import files
from reelrate.storage.job_folder import JobFolder
from reelrate.storage.scratch import ScratchSpace
from reelrate.storage.versioned import (
    BatchLog,
    SortedTable,
    list_versions,
    version_path,
)

_CHANGE_TYPE_SQL = "CASE WHEN rating IS NULL THEN 'delete' WHEN held.rating IS NULL THEN 'insert' ELSE 'update' END"


class CurrentRatings:
    """A versioned table of the current rating for each user and movie.

    Each batch writes only the rows that it inserts, updates or deletes. A deleted pair is kept as a
    tombstone with a null rating, so that a late-arriving older rating can't restore it.
    """

    def __init__(self, spark: SparkSession, table_dir: str) -> None:
        self.table = SortedTable(
            spark, table_dir, f"{LATEST_RATING_SCHEMA}, change STRING", USER_MOVIE_KEY
        )

    def create(self, ratings: DataFrame) -> None:
        """Write version 0 if it does not already exist."""
        if 0 in self.table.snapshot_versions():
            return

        def build_inserts(df: DataFrame, within: list[str]) -> DataFrame:
            return latest_votes(df, within).withColumn("change", F.lit("insert"))

        initial_ratings = filter_rated(ratings).select(
            *VOTE_COLUMNS, F.lit(None).cast("long").alias("event_id")
        )
        self.table.write_reduced(
            0,
            FactTable(initial_ratings).thinned(latest_votes, *USER_MOVIE_KEY),
            build_inserts,
        )

    def apply(self, version: int, events: DataFrame) -> None:
        """Merge a batch of events, ignoring any that are stale or already applied."""
        with ScratchSpace(events.sparkSession) as scratch:
            incoming = scratch.store(latest_votes(events))
            existing = self.table.lookup(incoming, scratch)
            changes = (
                incoming.join(
                    existing.select(*USER_MOVIE_KEY, rating_precedence().alias("held")),
                    USER_MOVIE_KEY,
                    "left",
                )
                .filter(F.col("held").isNull() | (rating_precedence() > F.col("held")))
                .withColumn("change", F.expr(_CHANGE_TYPE_SQL))
            )
            self.table.upsert(version, changes)

    def read(self) -> DataFrame:
        """Return the ratings in the latest complete version, excluding tombstones."""
        return self.table.read().filter("change != 'delete'").drop("change")


class ModelHistory:
    """The saved versions of a movie and user model, with a log of the events each version added to ``ratings``."""

    def __init__(self, base_dir: str, ratings: DataFrame) -> None:
        self.spark = ratings.sparkSession
        self._ratings = ratings
        self._models = f"{base_dir}/models"
        schema = "event_id BIGINT, user_id BIGINT, movie_id BIGINT, rating DOUBLE"
        self._events = BatchLog(self.spark, f"{base_dir}/events", schema)

    def versions(self) -> list[int]:
        """Return the saved versions, oldest first."""
        return list_versions(self.spark, self._models)

    def latest(self) -> BiasModel:
        """Load the latest saved model."""
        return BiasModel.load(
            self.spark, version_path(self._models, self.versions()[-1])
        )

    def create(self, penalty: float = PENALTY) -> None:
        """Fit and save version 0 if it does not already exist."""
        if not self.versions():
            self._save(0, BiasRegressor(MOVIE_USER, penalty).fit(self._ratings))

    def apply(self, version: int, events: DataFrame) -> None:
        """Update the model with ``events`` and save it as ``version``, skipping events already applied."""
        saved_versions = self.versions()
        if version <= saved_versions[-1]:
            return
        applied_events = self._events.read(saved_versions[1:])
        incoming = deduplicate_events(filter_rated(events))
        # Semi-join against the batch first to avoid shuffling the applied events when the batch is small.
        duplicates = applied_events.join(
            Dimension(incoming.select("event_id"), "event_id").join_side,
            "event_id",
            "left_semi",
        )
        self._events.append(version, incoming.join(duplicates, "event_id", "left_anti"))
        history = self._ratings.unionByName(applied_events, allowMissingColumns=True)
        self._save(
            version, refresh_model(self.latest(), history, self._events.read([version]))
        )

    def _save(self, version: int, model: BiasModel) -> None:
        with files.publishing(
            self.spark, version_path(self._models, version)
        ) as staging_path:
            model.save(staging_path)


def merge_rating_feed(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    n_batches: int = DEFAULT_BATCHES,
) -> DataFrame:
    """Merge the feed's inserts, updates and deletes into the ``current_ratings`` table, and return it."""
    job = JobFolder(
        spark, "merge_rating_feed", output_dir, get_table_paths(data_dir, RATINGS)
    )
    current_ratings = CurrentRatings(spark, job.path_of("current_ratings"))
    current_ratings.create(RATINGS.read(spark, data_dir))
    for version, events in _read_pending_batches(
        job, data_dir, current_ratings.table.latest_version(), n_batches
    ):
        current_ratings.apply(version, events)
    return current_ratings.read()


def refresh_movie_user_model(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    penalty: float = PENALTY,
    n_batches: int = DEFAULT_BATCHES,
) -> DataFrame:
    """Save a new version of the movie and user model per feed batch, and return the latest version's terms."""
    job = JobFolder(
        spark,
        "refresh_movie_user_model",
        output_dir,
        get_table_paths(data_dir, RATINGS),
        penalty=penalty,
    )
    history = ModelHistory(job.path, RATINGS.read(spark, data_dir))
    history.create(penalty)
    for version, events in _read_pending_batches(
        job, data_dir, history.versions()[-1], n_batches
    ):
        history.apply(version, events)
    return history.latest().terms()


def _read_pending_batches(
    job: JobFolder, data_dir: str, last_applied_version: int, n_batches: int
) -> Iterator[tuple[int, DataFrame]]:
    return iter_pending_batches(
        job.spark,
        RATING_FEED.path(data_dir),
        job.path_of("deliveries"),
        last_applied_version,
        n_batches,
    )
