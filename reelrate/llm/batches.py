"""Helpers for vectorized text processing: size-bounded Arrow batches and NumPy views of their bytes."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from functools import cached_property
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

BATCH_BYTES = 1 << 20

# Entry n (0 to 8) selects the first n bytes of a big-endian 64-bit integer.
_PREFIX_BYTE_MASKS = np.array(
    [(1 << 64) - (1 << (64 - 8 * n)) for n in range(9)], np.uint64
)
# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN, _MIX_A, _MIX_B = np.array(
    [0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB], np.uint64
)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijection on uint64 in which every input bit affects every output bit."""
    values = (values ^ (values >> 30)) * _MIX_A
    values ^= values >> 27
    values *= _MIX_B
    values ^= values >> 31
    return values


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Convert group sizes to start offsets, followed by the end offset of the last group."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def expand_counts(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Expand group sizes into each element's group index and its index within that group."""
    group_indices = np.repeat(np.arange(len(counts)), counts)
    return (
        group_indices,
        np.arange(len(group_indices)) - counts_to_offsets(counts)[group_indices],
    )


def find_run_offsets(values: np.ndarray) -> np.ndarray:
    """Return the start offset of each run of equal values, followed by the end offset of the last run."""
    is_boundary = np.ones(len(values) + 1, bool)
    is_boundary[1:-1] = values[1:] != values[:-1]
    return np.flatnonzero(is_boundary)


def to_list_array(offsets: np.ndarray, values: np.ndarray | pa.Array) -> pa.ListArray:
    """Build a list array by splitting ``values`` at ``offsets``."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def to_struct_array(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    """Build a struct array from equal-length field arrays."""
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


class TextBuffer:
    """Texts concatenated into one byte buffer; text ``i`` spans ``offsets[i]`` to ``offsets[i + 1]``."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray) -> None:
        self.bytes = data
        self.offsets = offsets

    @classmethod
    def of(cls, values: pa.Array) -> TextBuffer:
        """Build a buffer from the UTF-8 bytes of a string or binary array, treating nulls as empty."""
        values = values.cast(pa.large_binary()).fill_null(b"")
        _, offsets, data = values.buffers()
        offsets = np.frombuffer(offsets, np.int64, len(values) + 1, 8 * values.offset)
        return cls(
            np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
            offsets - offsets[0],
        )

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def strings(self) -> pa.Array:
        """Return the texts as a zero-copy Arrow string array."""
        buffers = [None, pa.py_buffer(self.offsets), pa.py_buffer(self.bytes)]
        return pa.Array.from_buffers(pa.large_string(), len(self), buffers)

    @cached_property
    def eights(self) -> np.ndarray:
        """The 8-byte window at each position, read as a big-endian uint64 to preserve lexicographic order."""
        padded = np.concatenate([self.bytes, np.zeros(8, np.uint8)])
        return np.ndarray(len(self.bytes) + 1, ">u8", padded, strides=(1,)).astype(
            np.uint64
        )

    def leading(self, starts: np.ndarray, lengths: np.ndarray | int) -> np.ndarray:
        """Return :attr:`eights` at ``starts``, with the bytes beyond ``lengths`` masked to zero."""
        return self.eights[starts] & _PREFIX_BYTE_MASKS[np.minimum(lengths, 8)]

    def runs(self, mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the start and end offsets of the byte runs where ``mask`` is true, split at text boundaries."""
        mask_before = np.concatenate([[False], mask])
        mask_after = np.concatenate([mask, [False]])
        is_boundary = mask_before != mask_after
        is_boundary[self.offsets] = True
        return np.flatnonzero(is_boundary & mask_after), np.flatnonzero(
            is_boundary & mask_before
        )

    def counts(self, positions: np.ndarray) -> np.ndarray:
        """Count the ``positions`` in each text. ``positions`` must be sorted ascending."""
        return np.diff(np.searchsorted(positions, self.offsets))

    def owners(self, positions: np.ndarray) -> np.ndarray:
        """Return the index of the text containing each position. ``positions`` must be sorted ascending."""
        return np.repeat(np.arange(len(self)), self.counts(positions))

    def hashes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Compute a 64-bit hash over all bytes of each slice."""
        lengths = ends - starts
        result = mix64(
            self.leading(starts, lengths) + lengths.astype(np.uint64) * GOLDEN
        )
        long_indices = np.flatnonzero(lengths > 8)
        extra_block_counts = (lengths[long_indices] - 1) // 8
        slice_index, block_index = expand_counts(extra_block_counts)
        block_starts = starts[long_indices][slice_index] + 8 * (block_index + 1)
        block_hashes = mix64(
            self.leading(block_starts, ends[long_indices][slice_index] - block_starts)
            + (block_index + 1).astype(np.uint64) * _MIX_A
        )
        result[long_indices] += np.add.reduceat(
            block_hashes, counts_to_offsets(extra_block_counts)[:-1]
        )
        return result

    def slices(self, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
        """Copy the given byte ranges into a binary array."""
        data = self.bytes.tobytes()
        return pa.array(
            [data[start:end] for start, end in zip(starts.tolist(), ends.tolist())],
            pa.binary(),
        )


def _iter_slice_bounds(values: pa.Array, max_bytes: int) -> Iterator[tuple[int, int]]:
    sizes = pc.binary_length(values).fill_null(0).to_numpy()
    yield from pairwise(find_run_offsets(counts_to_offsets(sizes)[:-1] // max_bytes))
    # Workers are reused across tasks, so Arrow would otherwise retain its peak memory through all later stages.
    pa.default_memory_pool().release_unused()


def split_batches_by_bytes(
    batches: Iterable[pa.RecordBatch], column: str, max_bytes: int = BATCH_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches at row boundaries so that each holds at most ``max_bytes`` of ``column`` plus one value."""
    for batch in batches:
        for start, end in _iter_slice_bounds(batch[column], max_bytes):
            yield batch[start:end]


def make_text_udf(
    batch_fn: Callable[[pa.Array], pa.Array], return_type: str
) -> Callable[[Column | str], Column]:
    """Wrap ``batch_fn`` in an Arrow UDF that passes it size-bounded batches of whole texts, with invalid UTF-8 replaced."""

    def apply(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                batch_fn(texts[start:end])
                for start, end in _iter_slice_bounds(texts, BATCH_BYTES)
            ]
        )

    return lambda column: F.arrow_udf(apply, return_type)(F.make_valid_utf8(column))


def stream_groups(
    batches: Iterable[pa.RecordBatch], key_col: str
) -> Iterator[Iterator[pa.RecordBatch]]:
    """Return one batch iterator per key. The input must be sorted by the numeric ``key_col``."""
    chunks = (
        batch[start:end]
        for batch in batches
        for start, end in pairwise(find_run_offsets(batch[key_col].to_numpy()))
    )
    return (
        group for _, group in groupby(chunks, lambda chunk: chunk[key_col][0].as_py())
    )


def rebatch_by_key(
    batches: Iterable[pa.RecordBatch], key_col: str, target_rows: int
) -> Iterator[pa.RecordBatch]:
    """Rebatch input sorted by the numeric ``key_col`` to about ``target_rows`` rows each, never splitting a key."""
    pending = None
    for batch in batches:
        batch = batch if pending is None else pa.concat_batches([pending, batch])
        key_starts = find_run_offsets(batch[key_col].to_numpy())[:-1]
        split_points = key_starts[find_run_offsets(key_starts // target_rows)[:-1]]
        for start, end in pairwise(split_points):
            yield batch[start:end]
        pending = batch[split_points[-1] :] if len(split_points) else None
    if pending is not None:
        yield pending
