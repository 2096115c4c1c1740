"""A job's output folder, which also serves as a checkpoint of its completed steps."""

from __future__ import annotations

import json
import logging
from collections.abc import Callable, Sequence
from functools import partial
from typing import Any, Protocol, Self

from pyspark.sql import DataFrame, SparkSession

from reelrate.operators.frames import run_concurrently
from reelrate.storage import files
from reelrate.storage.scratch import create_scratch_folder

_log = logging.getLogger(__name__)


class Saveable(Protocol):
    """A model that can be saved to and loaded from a folder."""

    def save(self, path: str) -> None: ...

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self: ...


class JobFolder:
    """Runs each named step of a job at most once.

    Each step's output is published atomically, so a job restarted on the same folder reuses completed
    steps and computes the rest. A manifest records the job name, its settings and a fingerprint of its
    input files (paths, sizes and modification times). A run that differs in any of these is rejected.
    Without ``path``, the job uses a scratch folder that is deleted when the application ends.
    """

    def __init__(
        self,
        spark: SparkSession,
        job: str,
        path: str | None,
        inputs: Sequence[str] = (),
        **settings: Any,
    ) -> None:
        self.spark = spark
        self.path = path or create_scratch_folder(spark)
        fingerprints = [files.fingerprint(spark, pattern) for pattern in inputs]
        self._claim({"job": job, "inputs": fingerprints, "settings": settings})

    def _claim(self, manifest: dict[str, Any]) -> None:
        manifest = json.loads(json.dumps(manifest, default=str))
        manifest_path = self.path_of("_job.json")
        if not files.exists(self.spark, manifest_path):
            with files.publishing(self.spark, manifest_path) as staging_path:
                files.write_json(self.spark, staging_path, manifest)
        elif (
            existing_manifest := files.read_json(self.spark, manifest_path)
        ) != manifest:
            raise ValueError(
                f"{self.path} holds the output of {existing_manifest}, not {manifest}; use a new folder"
            )

    def path_of(self, name: str) -> str:
        """Return the path of the named output."""
        return f"{self.path}/{name}"

    def step(self, name: str, write: Callable[[str], None]) -> str:
        """Call ``write`` to create the output ``name`` unless it already exists, and return its path."""
        path = self.path_of(name)
        if files.exists(self.spark, path):
            _log.info("kept %s", path)
        else:
            with files.publishing(self.spark, path) as staging_path:
                write(staging_path)
            _log.info("wrote %s", path)
        return path

    def table(
        self, name: str, build: Callable[[], DataFrame], partition_by: str | None = None
    ) -> DataFrame:
        """Read the Parquet table ``name``, first writing it from ``build()`` if it doesn't exist."""
        path = self.step(
            name, lambda folder: files.write_table(build(), folder, partition_by)
        )
        return files.read_table(self.spark, path)

    def tables(self, **builders: Callable[[], DataFrame]) -> list[DataFrame]:
        """Run :meth:`table` concurrently for several independent tables."""
        return run_concurrently(
            self.spark,
            [partial(self.table, name, build) for name, build in builders.items()],
        )

    def model[M: Saveable](
        self, model_class: type[M], fit: Callable[[], M], name: str = "model"
    ) -> M:
        """Load the saved model, first calling ``fit()`` and saving the result if it doesn't exist."""
        return model_class.load(
            self.spark, self.step(name, lambda folder: fit().save(folder))
        )
