"""Word shingle sets for each document, ordered by ascending document frequency.

A shingle is a 56-bit hash. A *token* is a shingle with its log document frequency packed into the high
bits, so sorting tokens puts rare shingles first. Most shingles are never shuffled: exact duplicates
contribute none, and a short prefix of each remaining set is enough to rule out any match for most sets.
Equal shingles are partially aggregated, so frequent shingles do not cause task skew.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from fractions import Fraction
from functools import partial
from hashlib import blake2b

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelrate.llm.batches import (
    GOLDEN,
    TextBuffer,
    split_batches_by_bytes,
    to_list_array,
    counts_to_offsets,
    find_run_offsets,
    mix64,
)
from reelrate.llm.shared_hashes import count_shared_hashes
from reelrate.operators.lookup import Dimension, attach
from reelrate.storage.scratch import ScratchSpace

_HASH_BITS = 56
_BROADCAST_BYTES = 8 << 20
_PREFILTER_MARGIN = Fraction(
    1, 10
)  # minimum overlap of a prefix with other prefixes, as a fraction of the set size


def shingle_sets(texts: pa.Array, n: int) -> list[np.ndarray]:
    """Return each text's sorted, distinct ``n``-word shingles. A text with fewer words yields one shingle.

    Words are split on ASCII whitespace, and only A to Z are lowercased.
    """
    buffer = TextBuffer.of(pc.ascii_lower(texts))
    starts, ends = buffer.runs(
        (buffer.bytes != 0x20) & ((buffer.bytes < 0x09) | (buffer.bytes > 0x0D))
    )
    word_counts = buffer.counts(starts)
    # Zero-pad each text so that shingles never span two texts and a short text still fills one shingle.
    offsets = counts_to_offsets(word_counts + n)
    word_hashes = np.zeros(offsets[-1] + n, np.uint64)
    word_hashes[np.arange(len(starts)) + n * buffer.owners(starts)] = buffer.hashes(
        starts, ends
    )
    ngram_hashes = word_hashes[:-n].copy()
    for shift in range(1, n):
        ngram_hashes *= GOLDEN
        ngram_hashes += word_hashes[shift : shift - n]
    shingles = (mix64(ngram_hashes) >> (64 - _HASH_BITS)).view(np.int64)
    sizes = np.maximum(word_counts - n + 1, word_counts > 0)
    sorted_shingles = (
        np.sort(shingles[start : start + size])
        for start, size in zip(offsets.tolist(), sizes.tolist())
    )
    return [values[find_run_offsets(values)[:-1]] for values in sorted_shingles]


def build_rare_first_sets(
    texts: DataFrame, n: int, threshold: Fraction, scratch: ScratchSpace
) -> tuple[DataFrame, DataFrame]:
    """Materialize the membership and token set tables for ``(doc_id, text)`` rows with unique ids.

    The first has ``doc_id, n_shingles, representative`` for every document; the representative is the
    smallest id with the same non-empty set. The second has ``doc_id, n_shingles, tokens`` for the candidates:
    representatives whose similarity to another may reach ``threshold``. Document frequencies are counted over
    the candidates only. Shingles unique to one candidate would sort first and cannot match, so ``tokens`` omits them.
    """
    prefix_fraction = min(1 - threshold + _PREFILTER_MARGIN, 1)
    schema = "doc_id BIGINT, n_shingles BIGINT, fingerprint BINARY, hashes BINARY"
    summaries = scratch.store(
        texts.mapInArrow(partial(_summaries, n=n, share=prefix_fraction), schema)
    )
    duplicate_groups = scratch.store(
        summaries.filter("n_shingles > 0")
        .groupBy("fingerprint")
        .agg(F.min("doc_id").alias("representative"), F.count("*").alias("copies"))
        .filter("copies > 1")
    )
    columns = (
        "doc_id",
        "n_shingles",
        F.coalesce("representative", "doc_id").alias("representative"),
    )
    members = scratch.store(
        summaries.join(duplicate_groups, "fingerprint", "left").select(*columns)
    )
    candidate_ids = scratch.store(
        _prefilter_candidates(summaries, members, prefix_fraction, threshold, scratch)
    )
    scratch.release(summaries, duplicate_groups)

    candidate_texts = texts.join(
        Dimension(candidate_ids, "doc_id").join_side, "doc_id", "left_semi"
    )
    full_sets = scratch.store(
        candidate_texts.mapInArrow(
            partial(_compute_shingle_sets, n=n), "doc_id BIGINT, shingles ARRAY<BIGINT>"
        )
    )
    postings = full_sets.selectExpr(
        "doc_id", "bigint(size(shingles)) AS n_shingles", "explode(shingles) AS shingle"
    )
    log_frequency = F.least(F.floor(3 * F.log2("count")), F.lit(127)).alias("rarity")
    shared_shingles = scratch.store(
        postings.groupBy("shingle")
        .count()
        .filter("count > 1")
        .select("shingle", log_frequency)
    )
    token_sets = scratch.store(
        attach(
            postings,
            Dimension(
                shared_shingles,
                "shingle",
                never_null=["shingle"],
                most_bytes=_BROADCAST_BYTES,
            ),
            how="inner",
        )
        .groupBy("doc_id", "n_shingles")
        .agg(
            F.sort_array(
                F.collect_list(F.shiftleft("rarity", _HASH_BITS) + F.col("shingle"))
            ).alias("tokens")
        )
        .filter(
            F.size("tokens").cast("long") * threshold.denominator
            >= F.col("n_shingles") * threshold.numerator
        )
    )
    scratch.release(candidate_ids, full_sets, shared_shingles)
    return members, token_sets


def _prefilter_candidates(
    summaries: DataFrame,
    members: DataFrame,
    prefix_fraction: Fraction,
    threshold: Fraction,
    scratch: ScratchSpace,
) -> DataFrame:
    """Return the ids of the representatives that pass a prefix filter on their lowest ``prefix_fraction`` of shingles.

    At most 1 - ``threshold`` of a set is missing from a similar set, and the lowest shingles that the two share
    fall in both prefixes. The remainder of a candidate's prefix must therefore occur in other prefixes.
    """
    duplicate_ids = Dimension(
        scratch.store(members.filter("doc_id != representative").select("doc_id")),
        "doc_id",
    )
    prefixes = summaries.select("doc_id", "hashes").join(
        duplicate_ids.join_side, "doc_id", "left_anti"
    )
    total_shingles = (
        members.filter("doc_id = representative").agg(F.sum("n_shingles")).first()[0]
        or 0
    )
    min_overlap = prefix_fraction - (1 - threshold)
    has_min_overlap = (
        F.col("shared") * min_overlap.denominator
        >= F.col("n_shingles") * min_overlap.numerator
    )
    return (
        members.join(
            count_shared_hashes(prefixes, int(total_shingles * prefix_fraction)),
            "doc_id",
        )
        .filter(has_min_overlap)
        .select("doc_id")
    )


def _summaries(
    batches: Iterator[pa.RecordBatch], n: int, share: Fraction
) -> Iterator[pa.RecordBatch]:
    """Yield the size, fingerprint and prefix (the lowest ``share`` of hashes) of each text's shingle set."""
    for batch in split_batches_by_bytes(batches, "text"):
        sets = shingle_sets(batch["text"], n)
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_shingles": pa.array(map(len, sets), pa.int64()),
                "fingerprint": pa.array(
                    [blake2b(shingles, digest_size=16).digest() for shingles in sets]
                ),
                "hashes": pa.array(
                    [
                        shingles[: math.ceil(len(shingles) * share)].tobytes()
                        for shingles in sets
                    ]
                ),
            }
        )


def _compute_shingle_sets(
    batches: Iterator[pa.RecordBatch], n: int
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches_by_bytes(batches, "text"):
        sets = shingle_sets(batch["text"], n)
        shingles = to_list_array(
            counts_to_offsets(list(map(len, sets))), np.concatenate(sets)
        )
        yield pa.record_batch({"doc_id": batch["doc_id"], "shingles": shingles})
