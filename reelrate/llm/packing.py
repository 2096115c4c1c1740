"""Pack tokenized documents into fixed-length training sequences, minimizing padding on a best-effort basis."""

from __future__ import annotations

import zlib
from collections import defaultdict
from collections.abc import Iterator
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelrate.llm.batches import (
    BATCH_BYTES,
    split_batches_by_bytes,
    to_list_array,
    counts_to_offsets,
    expand_counts,
)
from reelrate.llm.bin_completion import pack_with_bin_completion
from reelrate.llm.tokens import Encoder
from reelrate.storage.scratch import ScratchSpace

_PIECE_SCHEMA = (
    "doc_id BIGINT, piece INT, start BIGINT, length BIGINT, ids_crc32 BIGINT"
)
_PIECE_COLUMNS = ["doc_id", "piece", "start", "length", "ids_crc32"]
_SEQUENCE_BITS = 30  # low bits of a sequence id hold its index in the shard; high bits encode the shard and pass


def tokenize_into_pieces(
    docs: DataFrame,
    tokenizer_path: str,
    capacity: int = 2048,
    end_id: int = 0,
    with_ids: bool = False,
) -> DataFrame:
    """Tokenize every ``text``, append ``end_id``, and split the result into pieces of at most ``capacity`` tokens.

    Returns ``doc_id, piece, start, length, ids_crc32``, plus ``ids`` if ``with_ids`` is set. The checksum
    is over little-endian 32-bit ids. A null or empty text yields one piece containing only ``end_id``. All
    rows are processed, including duplicates and rows with a null ``doc_id``. Other columns are ignored.
    """
    # Workers retain broadcast values between tasks, so the encoder's word cache is reused too.
    shared = docs.sparkSession.sparkContext.broadcast(
        {"definition": Path(tokenizer_path).read_text("utf-8")}
    )
    map_fn = partial(
        _pieces, shared=shared, capacity=capacity, end_id=end_id, with_ids=with_ids
    )
    schema = f"{_PIECE_SCHEMA}, ids ARRAY<INT>" if with_ids else _PIECE_SCHEMA
    return docs.select(
        F.col("doc_id").cast("long"), F.make_valid_utf8("text").alias("text")
    ).mapInArrow(map_fn, schema)


def pack_pieces(
    pieces: DataFrame,
    capacity: int = 2048,
    shard_pieces: int = 4000,
    patience: int = 2000,
) -> DataFrame:
    """Assign each row of :func:`tokenize_into_pieces` a ``sequence_id`` and a contiguous ``offset`` within it.

    Pieces are hash-partitioned into shards of about ``shard_pieces`` rows, and each shard is packed by bin
    completion with the given ``patience``. Partially filled sequences are then pooled across shards and
    repacked in a second pass. Pieces of equal length are placed in id order.
    """
    with ScratchSpace(pieces.sparkSession) as scratch:
        # Materialize immediately so the generated ids, which also distinguish duplicate rows, stay stable.
        indexed = scratch.store(
            pieces.select(
                *_PIECE_COLUMNS, F.monotonically_increasing_id().alias("sequence_id")
            )
        )
        first_pass = scratch.keep(_repack(indexed, 0, capacity, shard_pieces, patience))
    second_pass = _repack(
        first_pass.filter("NOT full"), 1, capacity, shard_pieces, patience
    )
    return first_pass.filter("full").unionByName(second_pass).drop("full")


def assemble_sequences(placed: DataFrame, pieces: DataFrame) -> DataFrame:
    """Build ``sequence_id, ids, doc_ids, offsets`` by joining :func:`pack_pieces` output to the pieces' ``ids``."""

    def join_key() -> Column:
        return F.struct(*_PIECE_COLUMNS).alias("key")

    token_ids = pieces.select(join_key(), "ids").dropDuplicates(["key"])
    parts = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids")))
    return (
        placed.select(join_key(), "doc_id", "sequence_id", "offset")
        .join(token_ids, "key")
        .groupBy("sequence_id")
        .agg(
            F.flatten(parts["ids"]).alias("ids"),
            parts["doc_id"].alias("doc_ids"),
            parts["offset"].alias("offsets"),
        )
    )


def _pieces(
    batches: Iterator[pa.RecordBatch],
    shared: Broadcast,
    capacity: int,
    end_id: int,
    with_ids: bool,
) -> Iterator[pa.RecordBatch]:
    state = shared.value
    for batch in split_batches_by_bytes(batches, "text", 2 * BATCH_BYTES):
        if "encoder" not in state:
            state["encoder"] = Encoder(state["definition"])
        ids, offsets = state["encoder"].encode(batch["text"])
        ids = np.insert(ids, offsets[1:], end_id).astype("<u4", copy=False)
        doc_lengths = np.diff(offsets) + 1
        doc_index, piece_index = expand_counts(-(-doc_lengths // capacity))
        lengths = np.minimum(doc_lengths[doc_index] - piece_index * capacity, capacity)
        bounds = counts_to_offsets(lengths)
        columns = {
            "doc_id": batch["doc_id"].take(doc_index),
            "piece": piece_index.astype(np.int32),
            "start": piece_index * capacity,
            "length": lengths,
            "ids_crc32": pa.array(
                map(zlib.crc32, np.split(ids, bounds[1:-1])), pa.int64()
            ),
        }
        yield pa.record_batch(
            columns | {"ids": to_list_array(bounds, ids.view(np.int32))}
            if with_ids
            else columns
        )


def _repack(
    pieces: DataFrame, pass_index: int, capacity: int, shard_pieces: int, patience: int
) -> DataFrame:
    """Hash-partition pieces by ``sequence_id`` and repack each shard without increasing its sequence count."""
    num_shards = pieces.count() // shard_pieces + 1
    sharded = pieces.withColumn(
        "shard", 2 * F.pmod(F.xxhash64("sequence_id"), F.lit(num_shards)) + pass_index
    )
    schema = f"{_PIECE_SCHEMA}, sequence_id BIGINT, offset BIGINT, full BOOLEAN"
    return sharded.groupBy("shard").applyInArrow(
        lambda shard: _pack_shard(shard, capacity, patience), schema
    )


def _pack_shard(shard: pa.Table, capacity: int, patience: int) -> pa.Table:
    shard = shard.sort_by(
        [(name, "ascending") for name in ("length", "doc_id", "piece", "ids_crc32")]
    )
    lengths = shard["length"].to_numpy().tolist()
    if lengths[-1] > capacity:
        raise ValueError(
            f"a piece of {lengths[-1]} tokens doesn't fit into sequences of {capacity}"
        )
    initial_bins = defaultdict(list)
    for sequence, length in zip(shard["sequence_id"].to_numpy().tolist(), lengths):
        initial_bins[sequence].append(length)
    bins = pack_with_bin_completion(
        lengths, capacity, patience, list(initial_bins.values())
    )

    sequence, _ = expand_counts(list(map(len, bins)))
    packed_lengths = np.concatenate(bins)
    bin_loads = np.array(list(map(sum, bins)))
    offsets = (
        counts_to_offsets(packed_lengths)[:-1] - counts_to_offsets(bin_loads)[sequence]
    )
    length_order = np.argsort(packed_lengths, kind="stable")
    assignments = {
        "sequence_id": shard["shard"][0].as_py() << _SEQUENCE_BITS
        | sequence[length_order],
        "offset": offsets[length_order],
        "full": bin_loads[sequence[length_order]] == capacity,
    }
    return pa.table({name: shard[name] for name in _PIECE_COLUMNS} | assignments)
