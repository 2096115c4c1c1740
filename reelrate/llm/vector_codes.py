"""Product quantization of vectors to one byte per subvector, in exact integer arithmetic.

Codebooks are trained with Lloyd's algorithm (k-means) over all rows. Each subvector's assigned centroid and
distance are stored between iterations. If that centroid is unchanged, only centroids that moved can have become
closer, so only those are compared (Kaukoranta, Fränti and Nevalainen, "A Fast Exact GLA Based on Code
Vector Activity Detection"). Training never shuffles the vectors: each task emits only partial sums per centroid.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelrate.llm.batches import TextBuffer, to_list_array
from reelrate.llm.inputs import deduplicate_by_id
from reelrate.storage.scratch import ScratchSpace

_NUMBERS_AT_ONCE = 1 << 16
_EXACT_IN_DOUBLE = 2**53
_USABLE = "embedding IS NOT NULL AND forall(embedding, x -> x IS NOT NULL AND abs(x) < double('inf'))"


@dataclass(frozen=True)
class Codebooks:
    """Product quantization codebooks. ``entries[subvector, index]`` is an integer centroid in units of 1 / ``scale``."""

    entries: np.ndarray
    dimension: int
    scale: int

    def encode(self, vectors: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
        """Encode new rows as :func:`compress_vectors` does, without updating the codebooks."""
        rows = _filter_valid_rows(vectors, keep)
        is_encodable = _is_encodable(self.dimension, self.scale)
        return _build_encoded_output(
            _assign_codes(
                _quantize_embeddings(rows.filter(is_encodable), self.scale), self, None
            ),
            rows.filter(~is_encodable),
        )

    def decode(self, code: Column | str) -> Column:
        """Reconstruct a vector from its code, using the midpoint of each quantization step. A null code returns null."""
        centroids = (self.entries + 0.5) / self.scale
        dimension = self.dimension

        @F.arrow_udf("ARRAY<DOUBLE>")
        def decoded(codes: pa.Array) -> pa.Array:
            indices = TextBuffer.of(codes).bytes.reshape(-1, len(centroids))
            padded_dim = len(centroids) * centroids.shape[2]
            values = centroids[np.arange(len(centroids)), indices].reshape(
                len(indices), padded_dim
            )[:, :dimension]
            offsets = pa.array(
                TextBuffer.of(codes).offsets // len(centroids) * dimension, pa.int32()
            )
            return pa.ListArray.from_arrays(
                offsets, values.ravel(), mask=codes.is_null()
            )

        return decoded(code)


def compress_vectors(
    vectors: DataFrame,
    n_subvectors: int = 4,
    size: int = 256,
    rounds: int = 4,
    scale: int = 1024,
    keep: Sequence[str] = (),
) -> tuple[DataFrame, Codebooks]:
    """Train codebooks on ``vec_id, embedding`` rows and return ``vec_id, *keep, code, error`` rows and the codebooks.

    Each component x is quantized to floor(``scale`` * x), and each vector is split into ``n_subvectors`` equal
    subvectors, zero-padded if needed. Each codebook is initialized from the ``size`` vectors with the smallest ids,
    or from all if there are fewer. Each iteration assigns every subvector to its nearest centroid, breaking ties by
    lowest index, and updates each non-empty centroid to the floor of its subvectors' mean. A final assignment
    produces ``code``, with one byte per subvector, and ``error``, the sum of their squared distances.

    Rows with a null ``vec_id``, a null vector, or a null or non-finite component are dropped. Rows are
    deduplicated by id, so equal vectors with different ids each count. Extra columns not in ``keep`` are ignored.
    The dimension is the most common positive vector length, preferring the shorter on ties. A vector of any other
    length, or with a component so large that its error could overflow 64 bits, is excluded from training and
    gets a null code and error. Empty input returns no rows and empty codebooks.
    """
    if not 1 <= size <= 256 or n_subvectors < 1 or scale < 1 or rounds < 0:
        raise ValueError(
            "a codebook has 1 to 256 entries; parts and scale must be positive, rounds not negative"
        )
    rows = _filter_valid_rows(vectors, keep)
    length_counts = (
        rows.groupBy(F.size("embedding").alias("length")).count().filter("length > 0")
    )
    dimension = next(
        (
            row.length
            for row in length_counts.orderBy(F.desc("count"), "length").take(1)
        ),
        n_subvectors,
    )
    is_encodable = _is_encodable(dimension, scale)
    state = _quantize_embeddings(rows.filter(is_encodable), scale)
    seed_vectors = (
        state.orderBy("row.vec_id")
        .limit(size)
        .select("integers")
        .toArrow()["integers"]
        .combine_chunks()
    )
    codebooks = Codebooks(
        _split_subvectors(seed_vectors, n_subvectors, dimension), dimension, scale
    )
    moved = None

    with ScratchSpace(vectors.sparkSession) as scratch:
        for _ in range(rounds):
            state = scratch.store(_assign_codes(state, codebooks, moved))
            scratch.release_all(but=[state])
            updated = _update_centroids(state, codebooks)
            codebooks, moved = updated, (updated.entries != codebooks.entries).any(
                axis=2
            )
            if not moved.any():
                break
        return (
            scratch.keep(
                _build_encoded_output(
                    _assign_codes(state, codebooks, moved), rows.filter(~is_encodable)
                )
            ),
            codebooks,
        )


def nearest_entries(
    points: np.ndarray, entries: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each point's nearest centroid index (lowest on ties) and the exact squared distance to it."""
    max_abs = max(int(np.abs(matrix).max(initial=0)) for matrix in (points, entries))
    # Matrix multiplication is much faster in float64, and is exact for these integers unless they are very large.
    dtype = (
        np.float64 if 3 * points.shape[1] * max_abs**2 < _EXACT_IN_DOUBLE else np.int64
    )
    scores = points.astype(dtype) @ (-2 * entries.T).astype(dtype)
    scores += (entries**2).sum(axis=1)
    index = scores.argmin(axis=1)
    return index, ((points - entries[index]) ** 2).sum(axis=1)


def reassigned(
    points: np.ndarray,
    entries: np.ndarray,
    moved: np.ndarray,
    index: np.ndarray,
    distance: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Incrementally update a previous :func:`nearest_entries` result after the centroids flagged in ``moved`` changed."""
    index = index.astype(np.int64)
    distance = distance.copy()
    stale_rows = np.flatnonzero(moved[index])
    stable_rows = np.flatnonzero(~moved[index])
    moved_centroids = np.flatnonzero(moved)
    index[stale_rows], distance[stale_rows] = nearest_entries(
        points[stale_rows], entries
    )
    if len(moved_centroids):
        nearest, new_distance = nearest_entries(
            points[stable_rows], entries[moved_centroids]
        )
        is_better = (new_distance < distance[stable_rows]) | (
            (new_distance == distance[stable_rows])
            & (moved_centroids[nearest] < index[stable_rows])
        )
        index[stable_rows[is_better]], distance[stable_rows[is_better]] = (
            moved_centroids[nearest[is_better]],
            new_distance[is_better],
        )
    return index, distance


def _filter_valid_rows(vectors: DataFrame, keep: Sequence[str]) -> DataFrame:
    vec_id = F.col("vec_id").cast("long").alias("vec_id")
    rows = vectors.select(
        vec_id,
        F.struct(vec_id, *keep).alias("row"),
        F.col("embedding").cast("array<double>"),
    )
    return deduplicate_by_id(rows, "vec_id").filter(_USABLE).drop("vec_id")


def _is_encodable(dimension: int, scale: int) -> Column:
    """Check that a vector has length ``dimension`` and components small enough to keep squared distances below 2^63."""
    limit = (math.isqrt(2**61 // dimension) - 2) / scale
    is_in_range = (
        F.greatest(F.array_max("embedding"), -F.array_min("embedding")) <= limit
    )
    return (F.size("embedding") == dimension) & is_in_range


def _quantize_embeddings(rows: DataFrame, scale: int) -> DataFrame:
    return rows.select(
        "row",
        F.transform("embedding", lambda x: F.floor(x * scale).cast("int")).alias(
            "integers"
        ),
    )


def _build_encoded_output(state: DataFrame, unencodable_rows: DataFrame) -> DataFrame:
    error = F.aggregate(
        "distances", F.lit(0).cast("long"), lambda acc, distance: acc + distance
    )
    encoded_rows = state.select("row", "code", error.alias("error"))
    return encoded_rows.unionByName(
        unencodable_rows.select("row"), allowMissingColumns=True
    ).select("row.*", "code", "error")


def _assign_codes(
    state: DataFrame, codebooks: Codebooks, moved: np.ndarray | None
) -> DataFrame:
    """Compute each row's ``code`` and ``distances``: from scratch if ``moved`` is None, otherwise incrementally."""
    broadcast = state.sparkSession.sparkContext.broadcast((codebooks.entries, moved))
    added_columns = (
        "CAST(NULL AS BINARY) AS code",
        "CAST(NULL AS ARRAY<BIGINT>) AS distances",
    )
    schema = state.selectExpr("row", "integers", *added_columns).schema
    return state.mapInArrow(
        partial(_assign_code_batches, shared=broadcast, dimension=codebooks.dimension),
        schema,
    )


def _update_centroids(state: DataFrame, codebooks: Codebooks) -> Codebooks:
    """Set each non-empty centroid to the floor of its subvectors' mean. Collects one value per centroid component."""
    compute_partial_sums = partial(
        _sum_by_centroid, shape=codebooks.entries.shape, dimension=codebooks.dimension
    )
    means = (
        state.select("integers", "code")
        .mapInArrow(compute_partial_sums, "place BIGINT, total BIGINT, n BIGINT")
        .groupBy("place")
        .agg(
            F.sum(F.col("total").cast("decimal(28, 0)")).alias("total"),
            F.sum("n").alias("n"),
        )
        .selectExpr("place", "(total - pmod(total, n)) div n AS mean")
        .toArrow()
    )
    entries = codebooks.entries.copy()
    entries.flat[means["place"].to_numpy()] = means["mean"].to_numpy()
    return replace(codebooks, entries=entries)


def _split_subvectors(
    integers: pa.Array, n_subvectors: int, dimension: int
) -> np.ndarray:
    """Zero-pad and reshape the vectors into an array indexed by ``[subvector, row, component]``."""
    subvector_dim = -(-dimension // n_subvectors)
    padded = np.zeros((len(integers), n_subvectors * subvector_dim), np.int64)
    padded[:, :dimension] = integers.flatten().to_numpy().reshape(-1, dimension)
    return np.ascontiguousarray(
        padded.reshape(-1, n_subvectors, subvector_dim).swapaxes(0, 1)
    )


def _blocks(
    batches: Iterator[pa.RecordBatch], dimension: int
) -> Iterator[pa.RecordBatch]:
    rows_per_block = _NUMBERS_AT_ONCE // max(dimension, 64) + 1
    return (
        batch.slice(start, rows_per_block)
        for batch in batches
        for start in range(0, len(batch), rows_per_block)
    )


def _indexes(block: pa.RecordBatch) -> np.ndarray:
    return TextBuffer.of(block["code"]).bytes.reshape(len(block), -1).T


def _assign_code_batches(
    batches: Iterator[pa.RecordBatch], shared: Broadcast, dimension: int
) -> Iterator[pa.RecordBatch]:
    entries, moved = shared.value
    for block in _blocks(batches, dimension):
        points = _split_subvectors(block["integers"], len(entries), dimension)
        if moved is None:
            assignments = map(nearest_entries, points, entries)
        else:
            previous_distances = (
                block["distances"].flatten().to_numpy().reshape(len(block), -1).T
            )
            assignments = map(
                reassigned, points, entries, moved, _indexes(block), previous_distances
            )
        indices, distances = (
            np.stack(values, axis=1).ravel() for values in zip(*assignments)
        )
        offsets = np.arange(len(block) + 1) * len(entries)
        code = TextBuffer(indices.astype(np.uint8), offsets).strings().cast(pa.binary())
        columns = {"row": block["row"], "integers": block["integers"], "code": code}
        yield pa.record_batch(
            columns | {"distances": to_list_array(offsets, distances)}
        )


def _sum_by_centroid(
    batches: Iterator[pa.RecordBatch], shape: tuple[int, ...], dimension: int
) -> Iterator[pa.RecordBatch]:
    n_subvectors, n_centroids, subvector_dim = shape
    totals = np.zeros(math.prod(shape), np.int64)
    counts = np.zeros(n_subvectors * n_centroids, np.int64)
    for block in _blocks(batches, dimension):
        centroid_indices = (
            np.arange(n_subvectors)[:, None] * n_centroids + _indexes(block)
        ).ravel()
        counts += np.bincount(centroid_indices, minlength=len(counts))
        component_indices = (
            centroid_indices[:, None] * subvector_dim + np.arange(subvector_dim)
        ).ravel()
        np.add.at(
            totals,
            component_indices,
            _split_subvectors(block["integers"], n_subvectors, dimension).ravel(),
        )
    counts = np.repeat(counts, subvector_dim)
    yield pa.record_batch(
        {"place": np.arange(len(totals)), "total": totals, "n": counts}
    ).filter(counts > 0)
