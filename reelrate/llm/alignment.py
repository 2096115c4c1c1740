"""Align the tokens of two tokenizers on the same texts, e.g. for cross-tokenizer distillation.

Each token is a byte interval. The intervals of both tokenizers are sorted by start offset and merged
into groups: a group ends when the next start reaches the running maximum end, i.e. at a token boundary
shared by both tokenizers. Within a group, every token of tokenizer A is linked to every token of B.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import cached_property, partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelrate.llm.batches import (
    TextBuffer,
    split_batches_by_bytes,
    to_list_array,
    counts_to_offsets,
    to_struct_array,
    find_run_offsets,
    expand_counts,
)
from reelrate.llm.byte_tokens import ByteTokenizer, load_tokenizer, read_tokenizer
from reelrate.llm.inputs import deduplicate_by_id
from reelrate.storage.scratch import ScratchSpace

ID_BITS = 20

# Optional output columns of align_tokens and their types. Token and group counts are always returned.
OUTPUTS = {
    "a_ids": "ARRAY<INT>",
    "b_ids": "ARRAY<INT>",
    "groups": "ARRAY<STRUCT<byte_end: INT, a_end: INT, b_end: INT>>",
    "notation": "STRING",
    "links": "ARRAY<STRUCT<pair: BIGINT, n_links: BIGINT>>",
}
_SEPARATORS = (",", "|", ";", "")
_COMMON_PAIRS = 1 << 20
_BATCH_BYTES = (
    1 << 18
)  # a batch's intervals and links use about 100x its text size in memory


def align_tokens(
    docs_df: DataFrame,
    a_path: str,
    b_path: str,
    outputs: Sequence[str] = tuple(OUTPUTS),
) -> DataFrame:
    """Align each space-prefixed ``text`` and return ``doc_id, n_a, n_b, n_groups`` plus the requested ``outputs``.

    The paths point to byte-level ``.json`` tokenizers or SentencePiece models. ``groups`` holds each group's
    end offset in bytes and tokens, and ``notation`` formats the groups' ids as ``a1,a2|b1;a3|b2,b3``. ``links``
    holds each distinct linked id pair, packed as ``a_id << ID_BITS | b_id``, with its link count.

    A text has no tokens if it is null, empty or invalid UTF-8, or if it doesn't round-trip through both
    tokenizers; its counts are then 0 and its outputs empty. Texts are never truncated, and the cost of a long
    group depends only on its distinct pairs. Rows with a null ``doc_id`` are dropped, the rest are deduplicated
    by ``doc_id``, and other columns are ignored. The texts are not shuffled.
    """
    # Workers reuse broadcast values across tasks, which also preserves the tokenizers' word caches.
    shared = docs_df.sparkSession.sparkContext.broadcast(
        {"files": [read_tokenizer(a_path), read_tokenizer(b_path)]}
    )
    prefixed_text = F.expr(
        "if(text != '' AND is_valid_utf8(text), concat(' ', text), '') AS text"
    )
    texts_df = deduplicate_by_id(
        docs_df.select(F.col("doc_id").cast("long"), "text"), "doc_id"
    ).select("doc_id", prefixed_text)
    base_fields = [f"{name} BIGINT" for name in ("doc_id", "n_a", "n_b", "n_groups")]
    schema = ", ".join([*base_fields, *(f"{name} {OUTPUTS[name]}" for name in outputs)])
    return texts_df.mapInArrow(
        partial(_align_batches, shared=shared, outputs=list(outputs)), schema
    )


def count_token_pairs(aligned_df: DataFrame) -> DataFrame:
    """Return the vocabulary mapping: ``a_id, b_id, n_documents, n_links, is_best`` for each linked pair.

    ``is_best`` marks the pairs with the highest document count for their ``a_id``, including ties.
    """
    agg_exprs = F.count("*").alias("n_documents"), F.sum("n_links").alias("n_links")
    id_cols = F.shiftright("pair", ID_BITS).cast("int"), (
        F.col("pair") % (1 << ID_BITS)
    ).cast("int")
    with ScratchSpace(aligned_df.sparkSession) as scratch:
        counts_df = aligned_df.select(F.inline("links")).groupBy("pair").agg(*agg_exprs)
        pairs_df = scratch.store(
            counts_df.select(
                id_cols[0].alias("a_id"),
                id_cols[1].alias("b_id"),
                "n_documents",
                "n_links",
            )
        )
        max_counts_df = pairs_df.groupBy("a_id").agg(
            F.max("n_documents").alias("highest")
        )
        # Safe to broadcast: there is at most one row per vocabulary id.
        flagged_df = pairs_df.join(F.broadcast(max_counts_df), "a_id").withColumn(
            "is_best", F.expr("n_documents = highest")
        )
        return scratch.keep(flagged_df.drop("highest"))


def with_link_scores(aligned_df: DataFrame) -> DataFrame:
    """Replace the ``links`` column of :func:`align_tokens` with corpus frequency scores from :func:`count_token_pairs`.

    ``n_links`` counts a document's links, ``n_best`` counts those of a best pair, and ``count_sum`` sums the
    pair's document count over all links. All are 0 for a document without tokens. The input is materialized,
    so drop large columns first.
    """
    with ScratchSpace(aligned_df.sparkSession) as scratch:
        materialized_df = scratch.store(
            aligned_df.drop("n_links", "n_best", "count_sum")
        )
        pair_key = (
            F.shiftleft(F.col("a_id").cast("long"), ID_BITS) + F.col("b_id")
        ).alias("pair")
        counts_df = count_token_pairs(materialized_df).select(
            pair_key, "n_documents", "is_best"
        )
        scores_df = (
            _with_pair_counts(
                materialized_df.select("doc_id", F.inline("links")), counts_df
            )
            .groupBy("doc_id")
            .agg(
                F.sum("n_links").alias("n_links"),
                F.expr("sum(if(is_best, n_links, 0)) AS n_best"),
                F.expr("sum(n_links * n_documents) AS count_sum"),
            )
        )
        return scratch.keep(
            materialized_df.drop("links")
            .join(scores_df, "doc_id", "left")
            .fillna(0, scores_df.columns[1:])
        )


def coalesce(starts: np.ndarray, ends: np.ndarray, sides: np.ndarray) -> np.ndarray:
    """Merge overlapping intervals and return each interval's group index, numbered from 0 in start order."""
    order = np.lexsort((sides, starts))
    is_group_start = np.ones(len(order), bool)
    is_group_start[1:] = starts[order[1:]] >= np.maximum.accumulate(ends[order[:-1]])
    groups = np.empty(len(order), np.int64)
    groups[order] = np.cumsum(is_group_start) - 1
    return groups


def _with_pair_counts(links_df: DataFrame, counts_df: DataFrame) -> DataFrame:
    """Join each link to its pair's counts, handling skew: pairs grow with the corpus, but a few cover most links.

    At most ``_COMMON_PAIRS`` pairs can each exceed ``1 / _COMMON_PAIRS`` of the rows, so they can be broadcast
    at any corpus size. Only the links of the remaining pairs are shuffled, and none of those is a hot key.
    """
    total = counts_df.agg(F.sum("n_documents")).first()[0] or 0
    is_common = F.col("n_documents") > total // _COMMON_PAIRS
    common_counts_df = F.broadcast(counts_df.filter(is_common))
    rare_links_df = links_df.join(common_counts_df, "pair", "left_anti").join(
        counts_df.filter(~is_common).hint("merge"), "pair"
    )
    return links_df.join(common_counts_df, "pair").unionByName(rare_links_df)


class _TokenizedBatch:
    """One tokenizer's token ids for a batch of texts, with their byte ranges in the concatenated texts."""

    def __init__(
        self, tokenizer: ByteTokenizer, encoded: pa.ListArray, is_valid: np.ndarray
    ) -> None:
        token_counts = np.diff(encoded.offsets.to_numpy())
        self.ids = encoded.values.to_numpy()[np.repeat(is_valid, token_counts)].astype(
            np.int64
        )
        self.offsets = counts_to_offsets(token_counts * is_valid)
        self.bounds = counts_to_offsets(tokenizer.lengths[self.ids])


class _Alignment:
    """Alignment groups for a batch of texts. Each column in ``OUTPUTS`` is built by the method of the same name."""

    def __init__(self, aligner: _Aligner, texts: TextBuffer) -> None:
        self._aligner = aligner
        encoded = [
            (tokenizer, tokenizer.encode(texts)) for tokenizer in aligner.tokenizers
        ]
        is_valid = np.logical_and(
            *(tokenizer.spells(ids, texts) for tokenizer, ids in encoded)
        )
        self.a, self.b = a, b = [
            _TokenizedBatch(tokenizer, ids, is_valid) for tokenizer, ids in encoded
        ]
        starts = np.append(a.bounds[:-1], b.bounds[:-1])
        ends = np.append(a.bounds[1:], b.bounds[1:])
        groups = coalesce(starts, ends, np.arange(len(starts)) >= len(a.ids))
        self._a_groups, self._b_groups = np.split(groups, [len(a.ids)])
        self._a_firsts, self._b_firsts = find_run_offsets(
            self._a_groups
        ), find_run_offsets(self._b_groups)
        self.offsets = self._a_firsts.searchsorted(a.offsets)

    def a_ids(self) -> pa.Array:
        return to_list_array(self.a.offsets, self.a.ids.astype(np.int32))

    def b_ids(self) -> pa.Array:
        return to_list_array(self.b.offsets, self.b.ids.astype(np.int32))

    def groups(self) -> pa.Array:
        a_ends = self._a_firsts[1:]
        a_doc_starts = self.a.offsets[self._owners]
        ends = {
            "byte_end": self.a.bounds[a_ends] - self.a.bounds[a_doc_starts],
            "a_end": a_ends - a_doc_starts,
            "b_end": self._b_firsts[1:] - self.b.offsets[self._owners],
        }
        return to_list_array(
            self.offsets,
            to_struct_array(
                **{name: values.astype(np.int32) for name, values in ends.items()}
            ),
        )

    def notation(self) -> pa.Array:
        symbol_indices = np.empty(len(self.a.ids) + len(self.b.ids), np.int64)
        symbol_indices[np.arange(len(self.a.ids)) + self._b_firsts[self._a_groups]] = (
            self.a.ids
        )
        symbol_indices[
            np.arange(len(self.b.ids)) + self._a_firsts[self._b_groups + 1]
        ] = self.b.ids
        symbol_indices *= len(_SEPARATORS)
        doc_offsets = self.a.offsets + self.b.offsets
        symbol_indices[
            self._a_firsts[1:] + self._b_firsts[:-1] - 1
        ] += _SEPARATORS.index("|")
        symbol_indices[
            self._a_firsts[1:] + self._b_firsts[1:] - 1
        ] += _SEPARATORS.index(";")
        symbol_indices[np.unique(doc_offsets)[1:] - 1] += _SEPARATORS.index(
            ""
        ) - _SEPARATORS.index(";")
        formatted = TextBuffer.of(self._aligner.symbols.take(symbol_indices))
        return (
            TextBuffer(formatted.bytes, formatted.offsets[doc_offsets])
            .strings()
            .cast(pa.string())
        )

    def links(self) -> pa.Array:
        (a_group, a_id, a_count), (b_group, b_id, b_count) = (
            _count_distinct_ids(groups, side.ids)
            for groups, side in ((self._a_groups, self.a), (self._b_groups, self.b))
        )
        b_group_offsets = find_run_offsets(b_group)
        a_index, index_in_group = expand_counts(np.diff(b_group_offsets)[a_group])
        b_index = b_group_offsets[a_group][a_index] + index_in_group
        keys = (self._owners[a_group] << 2 * ID_BITS | a_id << ID_BITS)[a_index] | b_id[
            b_index
        ]
        # Sorting only the keys is several times faster. The few repeats within a group are added afterwards.
        unique_keys, link_counts = np.unique(keys, return_counts=True)
        extra_links = a_count[a_index] * b_count[b_index] - 1
        np.add.at(
            link_counts,
            unique_keys.searchsorted(keys[extra_links > 0]),
            extra_links[extra_links > 0],
        )
        offsets = unique_keys.searchsorted(np.arange(len(self.offsets)) << 2 * ID_BITS)
        return to_list_array(
            offsets,
            to_struct_array(
                pair=unique_keys & (1 << 2 * ID_BITS) - 1, n_links=link_counts
            ),
        )

    @cached_property
    def _owners(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.offsets) - 1), np.diff(self.offsets))


class _Aligner:
    """Both tokenizers, plus a lookup table of every id as a decimal string followed by each separator."""

    def __init__(self, files: Sequence[tuple[bool, bytes]]) -> None:
        self.tokenizers = [load_tokenizer(*file) for file in files]
        vocab_size = max(len(tokenizer.spellings) for tokenizer in self.tokenizers)
        if vocab_size > 1 << ID_BITS:
            raise ValueError(
                f"a vocabulary may have {1 << ID_BITS} ids, not {vocab_size}"
            )
        self.symbols = pa.array(
            (
                f"{token_id}{sep}"
                for token_id in range(vocab_size)
                for sep in _SEPARATORS
            ),
            pa.large_string(),
        )


def _count_distinct_ids(
    groups: np.ndarray, ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the group, token id and occurrence count of each distinct ``(group, id)`` pair."""
    keys, counts = np.unique(groups << ID_BITS | ids, return_counts=True)
    return keys >> ID_BITS, keys & (1 << ID_BITS) - 1, counts


def _align_batches(
    batches: Iterator[pa.RecordBatch], shared: Broadcast, outputs: list[str]
) -> Iterator[pa.RecordBatch]:
    state = shared.value
    for batch in split_batches_by_bytes(batches, "text", _BATCH_BYTES):
        if "aligner" not in state:
            state["aligner"] = _Aligner(state["files"])
        alignment = _Alignment(state["aligner"], TextBuffer.of(batch["text"]))
        offsets = {
            "n_a": alignment.a.offsets,
            "n_b": alignment.b.offsets,
            "n_groups": alignment.offsets,
        }
        columns = {"doc_id": batch["doc_id"]} | {
            name: np.diff(values) for name, values in offsets.items()
        }
        yield pa.record_batch(
            columns | {name: getattr(alignment, name)() for name in outputs}
        )
