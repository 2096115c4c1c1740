"""Count how many of each document's hashes also occur in another document.

One row per hash would make the shuffle several times larger, so hashes are packed into one row per sender and
bucket. Each sender's fan-out is capped, which keeps the packed rows large at any scale. If there are more
buckets, hashes are routed through several shuffle levels, each using more key bits. At every stage, duplicate
hashes are credited to their documents and only one marker is forwarded, so hot keys do not skew bucket sizes.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelrate.llm.batches import (
    TextBuffer,
    split_batches_by_bytes,
    find_run_offsets,
    mix64,
    stream_groups,
)
from reelrate.operators.frames import shuffle_partitions

_HASHES_PER_BUCKET = 1 << 19
_FAN_OUT_BITS = 12
_SPARE_BITS = 7  # key bits beyond those needed to index all hashes

# An entry's lowest two bits encode its type. Credits are routed by document ID to balance the load.
_OPEN, _MARKER, _CREDIT = range(3)
_PACKED_SCHEMA = "group BIGINT, entries BINARY"


@dataclass(frozen=True)
class _ShuffleRouter:
    """Routes ``key_bits``-bit keys to the bucket given by their leading ``bucket_bits``, in ``levels`` shuffles.

    Every level has the same number of groups. Bucket bits that are not resolved yet are filled from a salt.
    """

    key_bits: int
    bucket_bits: int

    @property
    def levels(self) -> int:
        return -(-self.bucket_bits // _FAN_OUT_BITS)

    def sent(
        self, entries: np.ndarray, doc_ids: np.ndarray, salt: int, level: int
    ) -> pa.RecordBatch:
        unresolved_bits = self.key_bits - self.bucket_bits * (level - 1) // self.levels
        credit_keys = (
            mix64(doc_ids.view(np.uint64)) >> 64 - unresolved_bits << 2
        ).view(np.int64)
        entries = np.where(
            entries & 3 == _CREDIT,
            entries & -4 << unresolved_bits | credit_keys | _CREDIT,
            entries,
        )
        n_salts = 1 << self.bucket_bits - self.bucket_bits * level // self.levels
        pairs = np.stack([entries, doc_ids], axis=1)[np.argsort(entries)]
        groups = (
            pairs[:, 0] >> self.key_bits + 2 - self.bucket_bits
        ) // n_salts * n_salts + salt % n_salts
        offsets = find_run_offsets(groups)
        # Transpose the bytes (byte stream split) so that most adjacent bytes are equal and compress well.
        packed = [
            chunk.view(np.uint8).T.tobytes()
            for chunk in np.split(pairs, offsets[1:])[:-1]
        ]
        return pa.record_batch(
            {"group": groups[offsets[:-1]], "entries": pa.array(packed, pa.binary())}
        )


def count_shared_hashes(df: DataFrame, total_hashes: int) -> DataFrame:
    """Return ``doc_id, shared`` for rows of ``doc_id`` and ``hashes``, a byte-packed set of random 64-bit values.

    ``total_hashes`` is the approximate number of hashes in ``df``. Hashes are truncated, so the false positive
    rate is under 1%, with no false negatives. Documents with no shared hashes are omitted.
    """
    num_partitions = shuffle_partitions(df.sparkSession)
    bucket_bits = max(total_hashes // _HASHES_PER_BUCKET, num_partitions).bit_length()
    routing = _ShuffleRouter(
        min(max(total_hashes.bit_length(), bucket_bits) + _SPARE_BITS, 56), bucket_bits
    )
    packed_df = df.select("doc_id", "hashes").mapInArrow(
        partial(_route_document_hashes, routing=routing), _PACKED_SCHEMA
    )
    for level in range(1, routing.levels + 1):
        packed_df = packed_df.repartitionById(
            num_partitions, (F.col("group") % num_partitions).cast("int")
        )
        packed_df = packed_df.sortWithinPartitions("group")
        if level < routing.levels:
            packed_df = packed_df.mapInArrow(
                partial(_forward_entries, routing=routing, level=level + 1),
                _PACKED_SCHEMA,
            )
    return (
        packed_df.mapInArrow(_emit_shared_doc_ids, "doc_id BIGINT")
        .groupBy("doc_id")
        .agg(F.count("*").alias("shared"))
    )


def _resolve_duplicate_keys(
    entries: np.ndarray, doc_ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Convert the open entries of each duplicate key to credits, and keep a single marker for that key."""
    order = np.argsort(entries)
    entries, doc_ids = entries[order], doc_ids[order]
    non_credit_idx = np.flatnonzero(entries & 3 != _CREDIT)
    offsets = find_run_offsets(entries[non_credit_idx] >> 2)
    key_counts = np.diff(offsets)
    markers = entries[non_credit_idx[offsets[:-1][key_counts > 1]]] | _MARKER
    duplicate_idx = non_credit_idx[np.repeat(key_counts > 1, key_counts)]
    stale_marker_idx = duplicate_idx[entries[duplicate_idx] & 3 == _MARKER]
    entries[duplicate_idx] |= _CREDIT
    return np.append(np.delete(entries, stale_marker_idx), markers), np.append(
        np.delete(doc_ids, stale_marker_idx), np.zeros_like(markers)
    )


def _unpack_groups(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    for group_batches in map(list, stream_groups(batches, "group")):
        byte_planes = (
            np.frombuffer(payload, np.uint8).reshape(16, -1)
            for batch in group_batches
            for payload in batch["entries"].to_pylist()
        )
        pairs = np.ascontiguousarray(np.concatenate(list(byte_planes), axis=1).T).view(
            np.int64
        )
        yield group_batches[0]["group"][0].as_py(), *_resolve_duplicate_keys(*pairs.T)


def _route_document_hashes(
    batches: Iterator[pa.RecordBatch], routing: _ShuffleRouter
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches_by_bytes(batches, "hashes", 8 * _HASHES_PER_BUCKET):
        hashes = TextBuffer.of(batch["hashes"])
        doc_ids = batch["doc_id"].to_numpy()
        entries = (
            hashes.bytes.view(np.int64) & (1 << routing.key_bits) - 1
        ) << 2 | _OPEN
        salt = int(mix64(doc_ids[:1].view(np.uint64))[0])
        yield routing.sent(
            *_resolve_duplicate_keys(
                entries, np.repeat(doc_ids, np.diff(hashes.offsets) // 8)
            ),
            salt,
            1,
        )


def _forward_entries(
    batches: Iterator[pa.RecordBatch], routing: _ShuffleRouter, level: int
) -> Iterator[pa.RecordBatch]:
    for group, entries, doc_ids in _unpack_groups(batches):
        yield routing.sent(entries, doc_ids, group, level)


def _emit_shared_doc_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for _, entries, doc_ids in _unpack_groups(batches):
        yield pa.record_batch({"doc_id": doc_ids[entries & 3 == _CREDIT]})
