"""File utilities for any file system supported by Spark's Hadoop client."""

from __future__ import annotations

import json
import re
import uuid
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from typing import Any

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def resolve_path(spark: SparkSession, path: str) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` and ``Path`` for a path."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists."""
    file_system, hadoop_path = resolve_path(spark, path)
    return file_system.exists(hadoop_path)


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names in a folder, or an empty list if the folder is missing."""
    file_system, hadoop_path = resolve_path(spark, folder)
    if not file_system.exists(hadoop_path):
        return []
    return sorted(
        status.getPath().getName() for status in file_system.listStatus(hadoop_path)
    )


def size(spark: SparkSession, path: str) -> int:
    """Return the total size in bytes of all files at or below a path."""
    file_system, hadoop_path = resolve_path(spark, path)
    return file_system.getContentSummary(hadoop_path).getLength()


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so the path is matched literally."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


def listing(spark: SparkSession, pattern: str) -> DataFrame:
    """List ``(path, length, modificationTime)`` for every data file at or below a path or glob pattern."""
    return spark.read.load(pattern, "binaryFile", recursiveFileLookup=True).drop(
        "content"
    )


def fingerprint(spark: SparkSession, pattern: str) -> str | None:
    """Return a string that changes with the path, length or modification time of any file in :func:`listing`."""
    file_system, hadoop_path = resolve_path(spark, pattern)
    if not (matches := file_system.globStatus(hadoop_path)):
        return None
    if len(matches) == 1 and (status := matches[0]).isFile():
        return f"{status.getPath().toString()}, {status.getLen()} bytes, written {status.getModificationTime()}"
    count, digest = (
        listing(spark, pattern).agg(F.count("*"), F.bit_xor(F.xxhash64("*"))).first()
    )
    return f"{count} files, digest {digest}"


@contextmanager
def publishing(spark: SparkSession, path: str) -> Iterator[str]:
    """Yield a staging path to write to, and rename it to ``path`` once the block has succeeded.

    Readers never see partial output, and nothing is ever overwritten. Like Spark's own
    streaming checkpoints, this relies on the file system supporting atomic renames.
    """
    file_system, target = resolve_path(spark, path)
    if file_system.exists(target):
        raise FileExistsError(f"{path} already exists")
    staging_path = f"{file_system.makeQualified(target).getParent().toString()}/_draft-{uuid.uuid4().hex}"
    _, staging_hadoop_path = resolve_path(spark, staging_path)
    try:
        yield staging_path
        if file_system.exists(target) or not file_system.rename(
            staging_hadoop_path, target
        ):
            raise OSError(
                f"could not publish {path}; is another job writing to the same folder?"
            )
    except BaseException:
        file_system.delete(staging_hadoop_path, True)
        raise


def write_json(spark: SparkSession, path: str, content: Any) -> None:
    """Write a small JSON file, failing if it already exists."""
    file_system, hadoop_path = resolve_path(spark, path)
    stream = file_system.create(hadoop_path, False)
    try:
        stream.write(json.dumps(content, indent=2).encode())
    finally:
        stream.close()


def read_json(spark: SparkSession, path: str) -> Any:
    """Read a small JSON file."""
    file_system, hadoop_path = resolve_path(spark, path)
    stream = file_system.open(hadoop_path)
    try:
        return json.loads(bytes(stream.readAllBytes()))
    finally:
        stream.close()


def write_table(
    rows: DataFrame,
    path: str,
    partition_by: str | None = None,
    options: Mapping[str, int] | None = None,
) -> None:
    """Write a new Parquet table and a schema file, since an empty partitioned table has no schema to infer."""
    rows.write.options(**options or {}).parquet(path, partitionBy=partition_by)
    write_json(rows.sparkSession, f"{path}/_schema.json", rows.schema.jsonValue())


def read_table(spark: SparkSession, path: str) -> DataFrame:
    """Read a table written by :func:`write_table`."""
    schema = StructType.fromJson(read_json(spark, f"{path}/_schema.json"))
    return spark.read.schema(schema).parquet(path).select(*schema.names)
