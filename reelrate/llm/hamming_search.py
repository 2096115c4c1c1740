"""Exact k-nearest-neighbour search over binary codes using multi-index hashing.

Based on Norouzi, Punjani and Fleet, "Fast Exact Search in Hamming Space with Multi-Index Hashing". Codes
are split into m segments of about log2(rows) bits. A code that differs from the query by more than r bits
in every segment has a Hamming distance of at least m (r + 1). Each pass therefore looks up the segment values
exactly r bits from the query's, and a query is finished once its k-th verified distance is below that bound.

The index is partitioned into cells by the leading bits of each segment, and a query probes only the cells
within its radius. The remaining bits are looked up inside the cell. Codes are indexed only up to the median
code length. Any further bytes form the tail, which can only increase a distance, so the bound still holds.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import count, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelrate.llm.batches import (
    TextBuffer,
    counts_to_offsets,
    find_run_offsets,
    stream_groups,
    expand_counts,
)
from reelrate.llm.inputs import deduplicate_by_id
from reelrate.operators.frames import union_all
from reelrate.operators.lookup import Dimension, attach
from reelrate.storage.scratch import ScratchSpace

_LONGEST_SEGMENT, _SHORTEST_SEGMENT = 32, 4
_FEWEST_CELL_BITS, _MOST_CELL_BITS = 3, 16
_LOOKUP_BATCH_SIZE = 1 << 18
_MAX_INDEXED_BYTES = 128
_UNBOUNDED_DISTANCE = 2**31 - 1


def sign_code(embedding: str) -> Column:
    """Binarize an embedding to one bit per component, set where the component is positive.

    Returns null if the vector is null, empty or contains a null or non-finite value.
    """
    byte_expr = " + ".join(
        f"if(get(`{embedding}`, at + {bit}) > 0, {128 >> bit}, 0)" for bit in range(8)
    )
    hex_digits = f"transform(sequence(0, size(`{embedding}`) - 1, 8), at -> lpad(hex({byte_expr}), 2, '0'))"
    is_valid = f"size(`{embedding}`) > 0 AND forall(`{embedding}`, x -> x IS NOT NULL AND abs(x) < double('inf'))"
    return F.expr(f"CASE WHEN {is_valid} THEN unhex(array_join({hex_digits}, '')) END")


@dataclass(frozen=True)
class _IndexLayout:
    """Splits ``bits``-bit codes into ``segments`` segments, whose leading ``cell_bits`` bits identify a cell."""

    bits: int
    segments: int
    cell_bits: int

    @classmethod
    def choose(cls, n_rows: int, code_bytes: int, cell_rows: int) -> _IndexLayout:
        bits = 8 * code_bytes
        segment_bits = max(math.log2(n_rows + 1), _SHORTEST_SEGMENT)
        segments = max(round(bits / segment_bits), math.ceil(bits / _LONGEST_SEGMENT))
        target_cell_bits = max((n_rows // cell_rows).bit_length(), _FEWEST_CELL_BITS)
        return cls(
            bits, segments, min(target_cell_bits, _MOST_CELL_BITS, bits // segments)
        )

    @property
    def bounds(self) -> list[tuple[int, int]]:
        return list(
            pairwise(
                self.bits * index // self.segments for index in range(self.segments + 1)
            )
        )

    @property
    def inner_bits(self) -> list[int]:
        return [end - start - self.cell_bits for start, end in self.bounds]

    def split(self, code: str) -> list[Column]:
        """Split a code column into its segments (``parts``) and its unindexed bytes (``tail``)."""
        padded = F.rpad(code, self.bits // 8, F.lit(b"\0"))
        segments = []
        for start, end in self.bounds:
            segment_bytes = F.substring(
                padded, start // 8 + 1, (end + 7) // 8 - start // 8
            )
            segments.append(
                F.shiftright(
                    F.conv(F.hex(segment_bytes), 16, 10).cast("long"), -end % 8
                )
                % (1 << end - start)
            )
        return [
            F.array(*segments).alias("parts"),
            F.substr(code, F.lit(self.bits // 8 + 1)).alias("tail"),
        ]

    def cells(self) -> Column:
        """Return one cell id per segment, packing the segment's index and leading bits into an integer."""
        prefixes = (
            F.shiftright(F.col("parts")[index], shift)
            for index, shift in enumerate(self.inner_bits)
        )
        return F.array(
            *(
                prefix + (index << self.cell_bits)
                for index, prefix in enumerate(prefixes)
            )
        )


def find_nearest_codes(
    rows: DataFrame, queries: DataFrame, k: int = 10, cell_rows: int = 65_536
) -> DataFrame:
    """Return ``query_id, rank, vec_id, distance`` for the ``k`` rows nearest to each query.

    Both inputs have the columns ``vec_id, code``. Ties are broken by the smaller id, a query never matches
    itself, and all rows are returned if there are fewer than ``k``. Shorter codes are treated as zero-padded,
    but a very long code does not cause the others to be padded to its length. Rows and queries with a null id
    or code are dropped, both are deduplicated by id, and other columns are ignored. Each task holds about
    ``cell_rows`` rows.
    """
    rows, queries = (
        deduplicate_by_id(
            df.select(F.col("vec_id").cast("long"), "code"), "vec_id"
        ).filter("code IS NOT NULL")
        for df in (rows, queries)
    )
    with ScratchSpace(rows.sparkSession) as scratch:
        # Only the first k rows per code can be returned, plus one more in case the query itself is among them.
        duplicate_rank = F.row_number().over(
            Window.partitionBy("code").orderBy("vec_id")
        )
        eligible = scratch.store(
            rows.withColumn("copy", duplicate_rank)
            .filter(F.col("copy") <= k + 1)
            .drop("copy")
        )
        n_rows, median_bytes = eligible.agg(
            F.count("*"), F.percentile_approx(F.length("code"), 0.5)
        ).first()
        layout = _IndexLayout.choose(
            n_rows, min(median_bytes or 1, _MAX_INDEXED_BYTES), cell_rows
        )
        index, shard_counts = _build_index(eligible, layout, cell_rows, scratch)

        empty_top_k = (
            F.array().cast("array<struct<distance: int, vec_id: bigint>>").alias("best")
        )
        pending = queries.select(
            F.col("vec_id").alias("query_id"), *layout.split("code"), empty_top_k
        )
        kth_distance = F.coalesce(
            F.get("best", k - 1)["distance"], F.lit(_UNBOUNDED_DISTANCE)
        )
        finished = []
        for radius in count():
            probes = _build_probes(
                pending.withColumn("bound", kth_distance), shard_counts, layout, radius
            )
            candidates = (
                union_all([index, probes])
                .repartition("shard")
                .sortWithinPartitions("shard", "flips")
                .mapInArrow(
                    partial(_search_shards, layout=layout, k=k),
                    "query_id BIGINT, distance INT, vec_id BIGINT",
                )
                .groupBy("query_id")
                .agg(F.collect_set(F.struct("distance", "vec_id")).alias("found"))
            )
            top_k = F.slice(
                F.sort_array(F.array_union("best", F.coalesce("found", "best"))), 1, k
            ).alias("best")
            state = scratch.store(
                pending.join(candidates, "query_id", "left").select(
                    "query_id", "parts", "tail", top_k
                )
            )
            is_finished = F.least(
                kth_distance, F.lit(layout.bits)
            ) < layout.segments * (radius + 1)
            finished.append(state.filter(is_finished))
            if (pending := state.filter(~is_finished)).isEmpty():
                break
        ranked = union_all(finished).select("query_id", F.posexplode("best"))
        return scratch.keep(
            ranked.selectExpr(
                "query_id", "pos + 1 AS rank", "col.vec_id", "col.distance"
            )
        )


def _build_index(
    rows: DataFrame, layout: _IndexLayout, cell_rows: int, scratch: ScratchSpace
) -> tuple[DataFrame, Dimension]:
    """Return the index, with one entry per row and segment, and the shard count of each non-empty cell."""
    entries = rows.select("vec_id", *layout.split("code")).withColumn(
        "cell", F.explode(layout.cells())
    )
    num_shards = F.ceil(F.count("*") / (2 * cell_rows)).alias("shards")
    shard_counts = Dimension(
        scratch.store(entries.groupBy("cell").agg(num_shards)), "cell"
    )
    shard = _shard_key(F.pmod(F.xxhash64("vec_id"), "shards"))
    return (
        scratch.store(
            attach(entries, shard_counts).select(shard, "vec_id", "parts", "tail")
        ),
        shard_counts,
    )


def _shard_key(shard_number: Column) -> Column:
    return (F.shiftleft("cell", 32) + shard_number).alias("shard")


def _build_probes(
    pending: DataFrame, shard_counts: Dimension, layout: _IndexLayout, radius: int
) -> DataFrame:
    """Build one probe per query and shard within ``radius``. ``flips`` is the radius remaining for the inner bits."""
    masks = [
        mask for mask in range(1 << layout.cell_bits) if mask.bit_count() <= radius
    ]
    cell_probes = (
        pending.select(
            "query_id",
            "parts",
            "tail",
            "bound",
            F.posexplode(layout.cells()).alias("segment", "home"),
        )
        # Prune by lower bound: a code first found in this segment differs by more than `radius` in every earlier one.
        .filter(F.col("segment") + layout.segments * radius <= F.col("bound"))
        .withColumn("mask", F.explode(F.from_json(F.lit(str(masks)), "array<bigint>")))
        .withColumns(
            {"cell": F.expr("home ^ mask"), "flips": radius - F.bit_count("mask")}
        )
    )
    return (
        attach(cell_probes, shard_counts, how="inner")
        .withColumn("number", F.expr("explode(sequence(0, shards - 1))"))
        .select(
            _shard_key(F.col("number")),
            F.col("query_id").alias("vec_id"),
            "parts",
            "tail",
            "flips",
            "bound",
        )
    )


def _search_shards(
    batches: Iterator[pa.RecordBatch], layout: _IndexLayout, k: int
) -> Iterator[pa.RecordBatch]:
    """Buffer each shard's index entries (null ``flips``, sorted first), then stream its probes against them."""
    for group in stream_groups(batches, "shard"):
        entries, hash_table = [], None
        for batch in group:
            n_entries = batch["flips"].null_count
            if n_entries:
                entries.append(batch[:n_entries])
            probes = batch[n_entries:]
            for start, end in pairwise(find_run_offsets(probes["flips"].to_numpy())):
                hash_table = hash_table or _HashTable(
                    pa.concat_batches(entries), layout
                )
                yield from hash_table.nearest(probes[start:end], k)


def _to_segment_matrix(batch: pa.RecordBatch) -> np.ndarray:
    """Convert ``parts`` to a matrix with one row per segment and one column per code."""
    return np.ascontiguousarray(
        batch["parts"].flatten().to_numpy().reshape(len(batch), -1).T, np.uint32
    )


def _popcount(tails: pa.Array) -> np.ndarray:
    buffer = TextBuffer.of(tails)
    return np.diff(
        counts_to_offsets(np.bitwise_count(buffer.bytes))[buffer.offsets]
    ).astype(np.int32)


def _count_common_bits(left: pa.Scalar, right: pa.Scalar) -> int:
    return (
        int.from_bytes(left.as_py(), "little") & int.from_bytes(right.as_py(), "little")
    ).bit_count()


class _HashTable:
    """The index entries of one shard, bucketed by the inner bits of their segment."""

    def __init__(self, entries: pa.RecordBatch, layout: _IndexLayout) -> None:
        self.segment = entries["shard"][0].as_py() >> 32 + layout.cell_bits
        self.size = 1 << layout.inner_bits[self.segment]
        segments = _to_segment_matrix(entries)
        buckets = segments[self.segment] % self.size
        order = np.argsort(buckets)
        self.parts = segments[:, order]
        self.ids = entries["vec_id"].to_numpy()[order]
        self.tails = entries["tail"].take(order)
        self.tail_ones = _popcount(self.tails)
        self.counts = np.bincount(buckets, minlength=self.size)
        self.starts = counts_to_offsets(self.counts)

    def nearest(self, probes: pa.RecordBatch, k: int) -> Iterator[pa.RecordBatch]:
        """Yield each probe's ``k`` nearest entries from the buckets exactly ``flips`` bits away.

        All probes must have the same ``flips`` value.
        """
        masks = np.flatnonzero(
            np.bitwise_count(np.arange(self.size)) == probes["flips"][0].as_py()
        )
        max_candidates = min(len(self.ids), len(masks) * self.counts.max())
        chunk_size = _LOOKUP_BATCH_SIZE // max(len(masks), max_candidates, 1) + 1
        for chunk in (
            probes.slice(start, chunk_size)
            for start in range(0, len(probes), chunk_size)
        ):
            segments = _to_segment_matrix(chunk)
            query_ids = chunk["vec_id"].to_numpy()
            buckets = (segments[self.segment, :, None] % self.size ^ masks).ravel()
            lookup_idx, position = expand_counts(self.counts[buckets])
            query_idx = lookup_idx // max(len(masks), 1)
            entry_idx = self.starts[buckets[lookup_idx]] + position
            distance = np.bitwise_count(
                segments.take(query_idx, 1) ^ self.parts.take(entry_idx, 1)
            ).sum(axis=0, dtype=np.int32)
            query_tail_ones = _popcount(chunk["tail"])[query_idx]
            entry_tail_ones = self.tail_ones[entry_idx]
            distance += query_tail_ones + entry_tail_ones
            for pair_idx in np.flatnonzero(
                (query_tail_ones > 0) & (entry_tail_ones > 0)
            ):
                distance[pair_idx] -= 2 * _count_common_bits(
                    chunk["tail"][query_idx[pair_idx]], self.tails[entry_idx[pair_idx]]
                )

            candidates = np.flatnonzero(
                distance <= chunk["bound"].to_numpy()[query_idx]
            )
            candidates = candidates[
                query_ids[query_idx[candidates]] != self.ids[entry_idx[candidates]]
            ]
            candidates = candidates[
                np.lexsort(
                    (
                        self.ids[entry_idx[candidates]],
                        distance[candidates],
                        query_idx[candidates],
                    )
                )
            ]
            top_k = candidates[
                expand_counts(np.diff(find_run_offsets(query_idx[candidates])))[1] < k
            ]
            yield pa.record_batch(
                {
                    "query_id": query_ids[query_idx[top_k]],
                    "distance": distance[top_k],
                    "vec_id": self.ids[entry_idx[top_k]],
                }
            )
