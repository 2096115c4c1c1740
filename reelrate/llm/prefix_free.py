"""Prefix-free parsing, and suffix sorting based on the resulting dictionary and parse.

Follows Boucher et al., "Prefix-free parsing for building big BWTs". Whether a byte window is a *trigger*
depends only on its content. A *phrase* runs from the start of one trigger to the end of the next, so no
phrase suffix longer than a window is a prefix of another. Two suffixes of the text can therefore be
ordered by their phrase suffixes, with ties broken by the phrases that follow.

A window is a trigger when its minimum rolling hash is at either end. Unlike testing for a hash that is
0 modulo p, this bounds the phrase length on any input, including periodic text.
"""

from __future__ import annotations

import numpy as np

from reelrate.llm.batches import (
    GOLDEN,
    TextBuffer,
    counts_to_offsets,
    find_run_offsets,
    expand_counts,
)

HASHED_BYTES = 8


def get_window_size(max_phrase_length: int) -> int:
    """Return the largest trigger window size for which no phrase exceeds ``max_phrase_length``."""
    return (max_phrase_length + HASHED_BYTES) // 2


def parse_phrases(
    texts: TextBuffer, window: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the text index, start and end of every phrase. Text boundaries act as the first and last triggers."""
    is_phrase_start = np.zeros(len(texts.bytes) + 1, bool)
    last_hash_offset = window - HASHED_BYTES
    rolling_hashes = ((texts.eights * GOLDEN) >> 32).astype(np.uint32)
    min_hashes, covered = rolling_hashes, 0
    while covered < last_hash_offset:
        step = min(covered + 1, last_hash_offset - covered)
        min_hashes = np.minimum(min_hashes[:-step], min_hashes[step:])
        covered = covered + step
    is_phrase_start[: len(min_hashes)] = (
        min_hashes == rolling_hashes[: len(min_hashes)]
    ) | (min_hashes == rolling_hashes[last_hash_offset:])
    is_phrase_start[texts.offsets] = True

    starts = np.flatnonzero(is_phrase_start[:-1])
    text_idx = texts.owners(starts)
    in_bounds = (starts + window <= texts.offsets[text_idx + 1]) | (
        starts == texts.offsets[text_idx]
    )
    starts = starts[in_bounds]
    text_idx = text_idx[in_bounds]
    next_starts = np.append(starts, len(texts.bytes))[1:]
    return (
        text_idx,
        starts,
        np.minimum(next_starts + window, texts.offsets[text_idx + 1]),
    )


def rank_slices(texts: TextBuffer, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Rank each slice by the number of slices that sort before it. Each pass reads a few more bytes to break ties."""
    rank = np.zeros(len(starts), np.int64)
    # Each sort key packs the current rank, `step` bytes, and three length bits so that shorter slices sort first.
    step = min(6, (61 - len(starts).bit_length()) // 8)
    tied, depth = np.arange(len(starts)), 0
    while len(tied):
        positions = starts[tied] + depth
        remaining = np.minimum(ends[tied] - positions, step + 1)
        keys = texts.leading(positions, np.minimum(remaining, step)) >> (61 - 8 * step)
        keys |= (rank[tied].astype(np.uint64) << (8 * step + 3)) | remaining.astype(
            np.uint64
        )
        order = np.argsort(keys)
        tied, keys = tied[order], keys[order]
        old_offsets = find_run_offsets(rank[tied])
        new_offsets = find_run_offsets(keys)
        run_lengths = np.diff(new_offsets)
        rank[tied] += np.repeat(new_offsets[:-1], run_lengths) - np.repeat(
            old_offsets[:-1], np.diff(old_offsets)
        )
        tied = tied[np.repeat(run_lengths > 1, run_lengths) & (remaining[order] > step)]
        depth = depth + step
    return rank


def sort_suffixes(
    texts: TextBuffer, counts: np.ndarray, window: int
) -> tuple[np.ndarray, np.ndarray]:
    """Sort the first ``counts[i]`` suffixes of every text, which must all start before its first trigger.

    Returns the suffix positions in sorted order and the dictionary rank of each one's phrase suffix.
    """
    _, starts, ends = parse_phrases(texts, window)
    phrase_ranks = rank_slices(texts, starts, ends)
    phrase_offsets = counts_to_offsets(texts.counts(starts))
    first_phrase = phrase_offsets[:-1]

    # Build the suffix array of the dictionary. Phrases are deduplicated, so each is sorted only once.
    _, unique_idx, text_to_entry = np.unique(
        phrase_ranks[first_phrase], return_index=True, return_inverse=True
    )
    entry_starts = starts[first_phrase[unique_idx]]
    entry_ends = ends[first_phrase[unique_idx]]
    suffix_counts = entry_ends - entry_starts - window
    entry_idx, suffix_offsets = expand_counts(suffix_counts)
    dictionary_rank = rank_slices(
        texts, entry_starts[entry_idx] + suffix_offsets, entry_ends[entry_idx]
    )

    # Build the suffix array of the parse, using the ranks of whole phrases as symbols.
    parse = TextBuffer(phrase_ranks.astype(">u4").view(np.uint8), 4 * phrase_offsets)
    parse_rank = rank_slices(parse, parse.offsets[:-1] + 4, parse.offsets[1:])

    text_idx, suffix_offsets = expand_counts(counts)
    phrase_suffix_ranks = dictionary_rank[
        counts_to_offsets(suffix_counts)[text_to_entry][text_idx] + suffix_offsets
    ]
    order = np.argsort(phrase_suffix_ranks * len(texts) + parse_rank[text_idx])
    return (texts.offsets[text_idx] + suffix_offsets)[order], phrase_suffix_ranks[order]


def mark_repeated_suffixes(
    texts: TextBuffer, counts: np.ndarray, length: int
) -> np.ndarray:
    """Mark the suffixes that share a ``length``-byte prefix with a neighbour in :func:`sort_suffixes` order."""
    window = get_window_size(length)
    positions, phrase_suffix_ranks = sort_suffixes(texts, counts, window)
    candidates = np.flatnonzero(phrase_suffix_ranks[1:] == phrase_suffix_ranks[:-1])
    left = positions[candidates]
    right = positions[candidates + 1]
    for depth in range(window, length, 8):
        is_match = texts.leading(left + depth, length - depth) == texts.leading(
            right + depth, length - depth
        )
        left, right = left[is_match], right[is_match]
    is_repeated = np.zeros(len(texts.bytes), bool)
    is_repeated[left] = is_repeated[right] = True
    return is_repeated
