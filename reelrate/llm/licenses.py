"""Resolve each file's license from its own notice (by TF-IDF cosine) or the nearest ancestor license file."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelrate.llm.batches import split_batches_by_bytes
from reelrate.llm.license_matching import UNRECOGNIZED, LicenseMatcher
from reelrate.operators.lookup import Dimension, attach
from reelrate.storage.scratch import materialize

_LICENSE_FILE = r"(?i)^((un)?licen[cs]e|copying)([-_][^.]*(\.[0-9]+)?)?(\.(lesser|markdown|md|rst|txt))?$"


def scan_licenses(
    files: DataFrame, key: str = "doc_id", matcher: LicenseMatcher | None = None
) -> DataFrame:
    """Return ``key, path, license, score, inherited_from`` for every input row of ``key, path, text``.

    A license detected in the file itself takes precedence; see :class:`LicenseMatcher`. Otherwise the file
    inherits from the nearest license file (LICENSE, COPYING, etc.) in its own or an ancestor folder, and
    ``inherited_from`` holds that file's path. A license file that matches no template still applies to its
    folder, as ``NOASSERTION``. If a folder has several, the highest score wins, with ties broken by path.
    If no license applies, the last three columns are null.

    A null text has no notice, and a file with a null path neither inherits nor propagates a license.
    All rows are preserved, including duplicates and rows with a null key. Other columns are ignored.
    """
    path_parts = F.filter(F.split("path", "/"), lambda part: ~part.isin("", "."))
    is_license_file = F.try_element_at(path_parts, F.lit(-1)).rlike(_LICENSE_FILE)
    detected = detect_license("text", is_license_file, matcher)
    scanned = materialize(
        files.select(
            key,
            "path",
            F.slice(path_parts, 1, F.greatest(F.size(path_parts) - 1, F.lit(0))).alias(
                "folders"
            ),
            is_license_file.alias("governs"),
            F.coalesce(
                detected["license"], F.when(is_license_file, UNRECOGNIZED)
            ).alias("license"),
            detected["score"].alias("score"),
        )
    ).withColumn("folder", F.array_join("folders", "/"))

    inherited = F.when(F.col("license").isNull(), F.col("grant"))
    return attach(scanned, _find_nearest_license_files(scanned)).select(
        key,
        "path",
        F.coalesce("license", inherited["license"]).alias("license"),
        F.coalesce("score", inherited["score"]).alias("score"),
        inherited["path"].alias("inherited_from"),
    )


def _find_nearest_license_files(scanned: DataFrame) -> Dimension:
    """Map each folder to its nearest license file. Folders are deduplicated before the join to their ancestors."""
    sort_key = F.struct(-F.coalesce("score", F.lit(0.0)), "path", "license", "score")
    best_per_folder = (
        scanned.filter("governs").groupBy("folder").agg(F.min(sort_key).alias("grant"))
    )
    lookup = Dimension.stored(best_per_folder, "folder")
    paths = F.expr(
        "transform(sequence(0, size(folders)), depth -> array_join(slice(folders, 1, depth), '/'))"
    )
    folders = scanned.filter("folders IS NOT NULL").select("folders").distinct()
    ancestors = folders.select(
        F.array_join("folders", "/").alias("own"),
        F.posexplode(paths).alias("depth", "folder"),
    )
    nearest = (
        attach(ancestors, lookup, how="inner")
        .groupBy("own")
        .agg(F.max_by("grant", "depth").alias("grant"))
    )
    return Dimension.stored(nearest.withColumnRenamed("own", "folder"), "folder")


def detect_license(
    text: Column | str,
    is_license_file: Column | bool = False,
    matcher: LicenseMatcher | None = None,
) -> Column:
    """Return a ``license, score`` struct for the license declared in ``text``; both are null if none is detected."""
    matcher = matcher or LicenseMatcher()

    @F.arrow_udf("license STRING, score DOUBLE")
    def match(texts: pa.Array, flags: pa.Array) -> pa.Array:
        batches = split_batches_by_bytes(
            [pa.record_batch({"text": texts, "flag": flags})], "text"
        )
        return pa.concat_arrays(
            [
                matcher.match(batch["text"], batch["flag"].to_pylist())
                for batch in batches
            ]
        )

    return match(F.make_valid_utf8(text), F.lit(is_license_file))
