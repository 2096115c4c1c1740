"""A size-bounded Bloom filter for pre-filtering rows before a join, built with Spark and probed with NumPy."""

from __future__ import annotations

import numpy as np
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_MOST_WORDS = (
    1 << 22
)  # 32 MB; having more hashes than words only raises the false positive rate
_WORDS_PER_HASH = 8
# A hash's low bits select a 64-bit word, and the six bits at each of these shifts select a bit in that word.
_SHIFTS = (34, 40, 46, 52)


def build_bloom_filter(df: DataFrame, hash_col: str) -> Broadcast:
    """Build and broadcast a filter over well-mixed 64-bit hashes for :func:`probe_bloom_filter`. Scans ``df`` twice."""
    n_words = min(1 << (_WORDS_PER_HASH * df.count()).bit_length(), _MOST_WORDS)
    bitmask_sql = " | ".join(
        f"shiftleft(1L, int(shiftright(`{hash_col}`, {shift}) & 63))"
        for shift in _SHIFTS
    )
    word_index = F.col(hash_col).bitwiseAND(n_words - 1).alias("place")
    nonzero_words = (
        df.groupBy(word_index)
        .agg(F.bit_or(F.expr(bitmask_sql)).alias("bits"))
        .toArrow()
    )
    words = np.zeros(n_words, np.int64)
    words[nonzero_words["place"].to_numpy()] = nonzero_words["bits"].to_numpy()
    return df.sparkSession.sparkContext.broadcast(words)


def probe_bloom_filter(words: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Return the indices of the ``hashes`` that may be in the filter, with false positives but no false negatives."""
    probed_words = words[hashes & len(words) - 1]
    indices = np.flatnonzero(probed_words)
    for shift in _SHIFTS:
        indices = indices[
            probed_words[indices] >> (hashes[indices] >> shift & 63) & 1 == 1
        ]
    return indices
