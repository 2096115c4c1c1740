"""Cosine similarity search over tiles of vectors, pruning in stages of a few principal axes each.

The remaining axes can add at most the product of the two suffix norms to a dot product (Cauchy-Schwarz). Vectors, and
then whole tiles, are pruned once this upper bound falls below the threshold. Bounds are computed in single precision
with a tolerance; every remaining candidate pair is verified by its cosine similarity in double precision.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np

from reelrate.llm.batches import counts_to_offsets

_MAX_AXES = 128
_STAGE_ENDS = (16, 32, 64, _MAX_AXES)
_BOX_AXES, _CURVE_BITS = 6, 10
_TOLERANCE = 1e-4  # well above the accumulated float32 rounding error, so that no true match is pruned


def principal_axes(sample: np.ndarray) -> np.ndarray:
    """Return the principal axes as orthonormal columns, by descending singular value; at most one per sample row."""
    return np.ascontiguousarray(
        np.linalg.svd(_l2_normalize(sample), full_matrices=False).Vh[:_MAX_AXES].T
    )


def leading(matrix: np.ndarray, axes: np.ndarray | None) -> np.ndarray:
    """Project the normalized vectors onto the leading axes, which are used for Z-ordering and bounding boxes."""
    return _project_onto_axes(_l2_normalize(matrix), axes, _BOX_AXES)


def z_order_keys(points: np.ndarray) -> np.ndarray:
    """Return Z-order keys for :func:`leading` coordinates, so that contiguous key ranges have small bounding boxes."""
    cells = np.clip(
        (points + 1) * (1 << _CURVE_BITS - 1), 0, (1 << _CURVE_BITS) - 1
    ).astype(np.int64)
    keys = np.zeros(len(points), np.int64)
    for bit in reversed(range(_CURVE_BITS)):
        for column in cells.T:
            keys = keys << 1 | column >> bit & 1
    return keys


def cosine_to_max_distance(threshold: float) -> float:
    """Return an upper bound on the Euclidean distance between unit vectors with cosine similarity at least ``threshold``."""
    return math.sqrt(max(2 - 2 * threshold, 0) + _TOLERANCE)


class Tile:
    """A group of vectors with their ids and duplicate counts, preprocessed for similarity search."""

    def __init__(
        self,
        ids: np.ndarray,
        copies: np.ndarray,
        matrix: np.ndarray,
        axes: np.ndarray | None,
    ) -> None:
        self.ids = ids
        self.copies = copies
        self.matrix = matrix
        projected = _project_onto_axes(_l2_normalize(matrix), axes, _MAX_AXES)
        self.low = projected[:, :_BOX_AXES].min(axis=0)
        self.high = projected[:, :_BOX_AXES].max(axis=0)
        suffix_norms = np.sqrt(np.maximum(1 - np.cumsum(projected**2, axis=1), 0))
        # Each stage holds the coordinates on its axes, its suffix norm, and the previous stage's suffix norm.
        self.stages = []
        start = 0
        previous_norms = np.zeros(len(ids))
        for end in sorted({min(end, projected.shape[1]) for end in _STAGE_ENDS}):
            stage = np.column_stack(
                [projected[:, start:end], suffix_norms[:, end - 1], previous_norms]
            )
            self.stages.append(stage.astype(np.float32))
            start = end
            previous_norms = suffix_norms[:, end - 1]


def find_similar_pairs(
    left: Tile, right: Tile, threshold: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return the row indices of the ``left`` and ``right`` pairs with cosine similarity at least ``threshold``."""
    rows = np.arange(len(left.ids))
    columns = np.arange(len(right.ids))
    bounds = None
    for left_stage, right_stage in zip(left.stages, right.stages):
        # Negate the previous suffix norm so that one matmul both adds this stage's axes and replaces the old suffix bound.
        right_stage = right_stage[columns]
        right_stage[:, -1] *= -1
        delta = left_stage[rows] @ right_stage.T
        bounds = delta if bounds is None else np.add(delta, bounds, out=delta)
        if not (is_candidate := bounds.max(axis=1) >= threshold - _TOLERANCE).any():
            return rows[:0], columns[:0]
        if not is_candidate.all():
            rows = rows[is_candidate]
            bounds = bounds[is_candidate]
            is_candidate = bounds.max(axis=0) >= threshold - _TOLERANCE
            columns = columns[is_candidate]
            bounds = bounds.compress(is_candidate, axis=1)
    left_matches, right_matches = np.nonzero(
        _l2_normalize(left.matrix[rows]) @ _l2_normalize(right.matrix[columns]).T
        >= threshold
    )
    return rows[left_matches], columns[right_matches]


def link_tiles(
    blocks: Sequence[Sequence[Tile]], threshold: float
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Match vectors within one block or between two. Return the ids, their match counts and their component root ids."""
    tiles = [tile for block in blocks for tile in block]
    ids = np.concatenate([tile.ids for tile in tiles])
    copies = np.concatenate([tile.copies for tile in tiles])
    low = np.stack([tile.low for tile in tiles])
    high = np.stack([tile.high for tile in tiles])
    offsets = counts_to_offsets([len(tile.ids) for tile in tiles])
    match_counts = np.zeros(len(ids), np.int64)
    roots = np.arange(len(ids))
    for index, tile in enumerate(blocks[0]):
        is_candidate = np.linalg.norm(
            np.maximum(low - tile.high, tile.low - high).clip(0), axis=1
        ) <= cosine_to_max_distance(threshold)
        is_candidate[: index if len(blocks) == 1 else len(blocks[0])] = False
        for other_index in np.flatnonzero(is_candidate):
            src, dst = find_similar_pairs(tile, tiles[other_index], threshold)
            src = src + offsets[index]
            dst = dst + offsets[other_index]
            src, dst = src[src < dst], dst[src < dst]
            np.add.at(match_counts, src, copies[dst])
            np.add.at(match_counts, dst, copies[src])
            roots = _union_roots(roots, src, dst)
    return ids, match_counts, ids[roots]


def _l2_normalize(matrix: np.ndarray) -> np.ndarray:
    # Scaling by a power of two is exact, and prevents overflow and underflow when squaring extreme components.
    scaled = np.ldexp(
        matrix.astype(np.float64),
        -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1],
    )
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)


def _project_onto_axes(
    unit_vectors: np.ndarray, axes: np.ndarray | None, n_axes: int
) -> np.ndarray:
    return unit_vectors[:, :n_axes] if axes is None else unit_vectors @ axes[:, :n_axes]


def _union_roots(roots: np.ndarray, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Union each ``src``, ``dst`` pair in a fully path-compressed union-find forest and return the updated roots."""
    while (is_disjoint := roots[src] != roots[dst]).any():
        src = roots[src[is_disjoint]]
        dst = roots[dst[is_disjoint]]
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while (roots[roots] != roots).any():
            roots = roots[roots]
    return roots
