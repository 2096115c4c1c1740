"""Benchmark contamination detection using a prefix-filtered set similarity join.

Each window of a benchmark item is a set of word shingles, ordered by ascending corpus frequency. A document
that contains the window contains all of its shingles, so the rarest one (the prefix) is a sufficient join key.
Length and position filters then leave one candidate range per match, which is verified against the window
word by word. Hashes are only used for candidate generation, so the result is exact.

The benchmark can be of any size. It is broadcast only as a Bloom filter, and the only corpus text shuffled is
the context around each prefix occurrence. The joins handle skew both from passages that many documents quote
and from items that share a phrase or a whole window, such as those generated from one template.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelrate.llm.batches import (
    GOLDEN,
    TextBuffer,
    split_batches_by_bytes,
    to_list_array,
    counts_to_offsets,
    to_struct_array,
    mix64,
    expand_counts,
)
from reelrate.llm.bloom import build_bloom_filter, probe_bloom_filter
from reelrate.llm.inputs import deduplicate_by_id
from reelrate.operators.lookup import Dimension, attach, skew_aware_join
from reelrate.storage.scratch import ScratchSpace

_SHINGLE_WORDS = 3
_ITEMS_PER_PIECE = 512
_IS_WORD_BYTE = np.array([byte >= 0x80 or chr(byte).isalnum() for byte in range(256)])

_WINDOW = "words ARRAY<BINARY>, shingles ARRAY<BIGINT>"
_SIGHTINGS = "ARRAY<STRUCT<shingle: BIGINT, position: BIGINT, before: BIGINT, context: ARRAY<BINARY>>>"


def find_contamination(
    docs: DataFrame, items: DataFrame, window: int = 10
) -> DataFrame:
    """Match documents against benchmark items (``item_id, text``) and return ``doc_id, n_words, n_hit, spans, item_ids``.

    A word is a run of ASCII letters, digits and non-ASCII characters; only A to Z are lowercased. A window is
    any ``window`` consecutive words of an item, or the whole item if it is shorter. ``n_hit`` is the number of
    document words covered by a matching window. ``spans`` holds the covered ranges as zero-based, end-exclusive
    word indices, and ``item_ids`` holds the sorted, distinct ids of the matching items.

    Null, empty and wordless texts match nothing, and a match never crosses a text boundary. Long texts are
    not truncated. Items with a null id contribute to the spans but are not listed, and items that share an
    id are treated as one. Documents with a null id are dropped, the rest are deduplicated by id, and other
    columns are ignored. If there are no items, every document is returned with no matches.
    """
    if window < 1:
        raise ValueError(f"a window has at least one word, not {window}")
    texts = deduplicate_by_id(
        docs.select(F.col("doc_id").cast("long"), "text"), "doc_id"
    )
    id_type = items.schema["item_id"].dataType.simpleString()
    with ScratchSpace(docs.sparkSession) as scratch:
        generate_windows = partial(_generate_windows, window=window)
        windows = scratch.store(
            items.select("item_id", "text").mapInArrow(
                generate_windows, f"item_id {id_type}, {_WINDOW}"
            )
        )
        sizes = [
            size
            for (size,) in windows.selectExpr(f"least(size(words), {_SHINGLE_WORDS})")
            .distinct()
            .collect()
        ]
        prefixes = scratch.store(
            _select_rarest_shingles(windows, texts, sizes, scratch)
        )
        find_candidates = partial(
            _find_candidate_matches,
            wanted=build_bloom_filter(prefixes, "shingle"),
            sizes=sizes,
            window=window,
        )
        candidates = scratch.store(
            texts.mapInArrow(
                find_candidates,
                f"doc_id BIGINT, n_words BIGINT, sightings {_SIGHTINGS}",
            )
        )
        matches = scratch.store(
            _verified(
                candidates.select("doc_id", "n_words", F.inline("sightings")), prefixes
            )
        )

        matched_items = _collect_matched_items(
            matches,
            attach(windows, _as_dimension("words", prefixes), how="left_semi"),
            scratch,
        )
        result = (
            candidates.drop("sightings")
            .join(_merge_spans(matches), "doc_id", "left")
            .join(matched_items, "doc_id", "left")
        )
        fill_null_exprs = (
            "nvl(n_hit, 0) AS n_hit",
            "nvl(spans, array()) AS spans",
            "nvl(item_ids, array()) AS item_ids",
        )
        return scratch.keep(result.selectExpr("doc_id", "n_words", *fill_null_exprs))


def remove_spans(text: Column | str, spans: Column | str) -> Column:
    """Remove each span found by :func:`find_contamination`, from its first word to its last. Null text stays null."""

    @F.arrow_udf("BINARY")
    def remove_spans_udf(texts: pa.Array, span_lists: pa.Array) -> pa.Array:
        batches = split_batches_by_bytes(
            [pa.record_batch({"text": texts, "spans": span_lists})], "text"
        )
        return pa.concat_arrays(
            [_remove_spans_batch(batch["text"], batch["spans"]) for batch in batches]
        )

    text = F.col(text) if isinstance(text, str) else text
    return F.when(text.isNotNull(), remove_spans_udf(text, spans).cast("string"))


def _as_dimension(key: str, table: DataFrame) -> Dimension:
    return Dimension(table, key, never_null=[key])


def _select_rarest_shingles(
    windows: DataFrame, texts: DataFrame, sizes: Sequence[int], scratch: ScratchSpace
) -> DataFrame:
    """Return ``words, shingle, offset`` for the rarest shingle of each distinct window.

    Windows with a shingle that is absent from the corpus cannot match and are dropped.
    """
    exploded_shingles = F.posexplode("shingles").alias("offset", "shingle")
    shingles = scratch.store(
        windows.select("words", "shingles")
        .distinct()
        .select("words", exploded_shingles)
    )
    count_shingles = partial(
        _count_shingles, wanted=build_bloom_filter(shingles, "shingle"), sizes=sizes
    )
    partial_counts = texts.select("text").mapInArrow(
        count_shingles, "shingle BIGINT, n BIGINT"
    )
    frequencies = scratch.store(
        partial_counts.groupBy("shingle").agg(F.sum("n").alias("n"))
    )
    rarest = F.min(
        F.struct(F.coalesce("n", F.lit(0)).alias("n"), "shingle", "offset")
    ).alias("rarest")
    rarest_per_window = (
        attach(shingles, _as_dimension("shingle", frequencies))
        .groupBy("words")
        .agg(rarest)
    )
    return rarest_per_window.filter("rarest.n > 0").select(
        "words", "rarest.shingle", "rarest.offset"
    )


def _verified(sightings: DataFrame, prefixes: DataFrame) -> DataFrame:
    """Verify the candidate matches and return ``doc_id, start, end, words`` for each occurrence of a window."""
    return (
        skew_aware_join(sightings, prefixes, "shingle")
        .filter("size(words) <= n_words")
        .filter("offset <= position AND size(words) - offset <= n_words - position")
        .filter(
            "if(offset <= before, slice(context, int(before - offset) + 1, size(words)) = words, false)"
        )
        .selectExpr(
            "doc_id",
            "position - offset AS start",
            "position - offset + size(words) AS end",
            "words",
        )
    )


def _collect_matched_items(
    matches: DataFrame, windows: DataFrame, scratch: ScratchSpace
) -> DataFrame:
    """Collect the ``item_ids`` of the windows that occur in each document.

    Windows shared by very many items are salted: their items are split into buckets (``piece``), and each
    matching document is joined to every bucket separately.
    """
    window_items = scratch.store(
        windows.select("words", "item_id").filter("item_id IS NOT NULL").distinct()
    )
    num_buckets = F.ceil(F.count("*") / _ITEMS_PER_PIECE).alias("pieces")
    skewed_windows = _as_dimension(
        "words",
        scratch.store(
            window_items.groupBy("words").agg(num_buckets).filter("pieces > 1")
        ),
    )
    doc_windows = matches.select("doc_id", "words")
    join_keys = ["words"]
    if not skewed_windows.rows.isEmpty():
        item_salt = "pmod(xxhash64(item_id), nvl(pieces, 1))"
        all_salts = "explode(sequence(0, nvl(pieces, 1) - 1))"
        window_items = scratch.store(
            attach(window_items, skewed_windows).selectExpr(
                "words", "item_id", f"{item_salt} AS piece"
            )
        )
        doc_windows = scratch.store(
            attach(doc_windows.distinct(), skewed_windows).selectExpr(
                "doc_id", "words", f"{all_salts} AS piece"
            )
        )
        join_keys.append("piece")
    item_ids = F.sort_array(F.collect_set("item_id")).alias("item_ids")
    return (
        skew_aware_join(doc_windows, window_items, *join_keys)
        .groupBy("doc_id")
        .agg(item_ids)
    )


def _merge_spans(matches: DataFrame) -> DataFrame:
    """Merge each document's overlapping or adjacent matches into spans."""
    doc_window = Window.partitionBy("doc_id").orderBy("start", "end")
    prev_max_end = F.max("end").over(
        doc_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        matches.withColumn(
            "opens", F.coalesce(F.col("start") > prev_max_end, F.lit(True))
        )
        .withColumn("span", F.count_if("opens").over(doc_window))
        .groupBy("doc_id", "span")
        .agg(F.min("start").alias("start"), F.max("end").alias("end"))
        .groupBy("doc_id")
        .agg(
            F.expr("sum(end - start) AS n_hit"),
            F.expr("sort_array(collect_list(struct(start, end))) AS spans"),
        )
    )


class _WordBatch:
    """A batch of texts tokenized into words. The words of text ``i`` run from ``offsets[i]`` to ``offsets[i + 1]``."""

    def __init__(self, values: pa.Array) -> None:
        self.texts = TextBuffer.of(pc.ascii_lower(values))
        self.starts, self.ends = self.texts.runs(_IS_WORD_BYTE[self.texts.bytes])
        self.counts = self.texts.counts(self.starts)
        self.offsets = counts_to_offsets(self.counts)
        self._hashes = np.append(
            self.texts.hashes(self.starts, self.ends),
            np.zeros(_SHINGLE_WORDS, np.uint64),
        )

    def shingles(self, size: int) -> np.ndarray:
        """Hash the ``size``-word shingle starting at each word, including shingles that cross a text boundary."""
        combined = self._hashes[: len(self.starts)] + np.uint64(size)
        for shift in range(1, size):
            combined *= GOLDEN
            combined += self._hashes[shift : shift + len(self.starts)]
        return mix64(combined).view(np.int64)

    def find(self, wanted: np.ndarray, sizes: Sequence[int]) -> tuple[np.ndarray, ...]:
        """Return the text index, first word, size and hash of each shingle passing the Bloom filter, in word order."""
        candidates = [np.empty((3, 0), np.int64)]
        for size in sizes:
            shingles = self.shingles(size)
            first_word = probe_bloom_filter(wanted, shingles)
            candidates.append(
                np.stack(
                    [first_word, np.full(len(first_word), size), shingles[first_word]]
                )
            )
        first_word, size, shingle = np.concatenate(candidates, axis=1)
        text_idx = self.offsets.searchsorted(first_word, "right") - 1
        valid_idx = np.flatnonzero(first_word + size <= self.offsets[text_idx + 1])
        valid_idx = valid_idx[np.argsort(first_word[valid_idx], kind="stable")]
        return (
            text_idx[valid_idx],
            first_word[valid_idx],
            size[valid_idx],
            shingle[valid_idx],
        )

    def spelled(self, first_word: np.ndarray, counts: np.ndarray) -> pa.Array:
        """Return a list array whose entry ``i`` holds the ``counts[i]`` words starting at ``first_word[i]``."""
        list_idx, position = expand_counts(counts)
        word_idx, inverse = np.unique(
            first_word[list_idx] + position, return_inverse=True
        )
        return to_list_array(
            counts_to_offsets(counts),
            self.texts.slices(self.starts[word_idx], self.ends[word_idx]).take(inverse),
        )


def _generate_windows(
    batches: Iterator[pa.RecordBatch], window: int
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches_by_bytes(batches, "text"):
        words = _WordBatch(batch["text"])
        item_idx, position = expand_counts(
            np.maximum(words.counts - window + 1, words.counts > 0)
        )
        first_word = words.offsets[item_idx] + position
        length = np.minimum(words.counts[item_idx], window)
        size = np.minimum(length, _SHINGLE_WORDS)
        window_idx, offset = expand_counts(length - size + 1)
        hashes_by_size = np.stack(
            [words.shingles(count) for count in range(1, _SHINGLE_WORDS + 1)]
        )
        shingles = to_list_array(
            counts_to_offsets(length - size + 1),
            hashes_by_size[size[window_idx] - 1, first_word[window_idx] + offset],
        )
        ids = batch["item_id"].take(item_idx)
        yield pa.record_batch(
            {
                "item_id": ids,
                "words": words.spelled(first_word, length),
                "shingles": shingles,
            }
        )


def _count_shingles(
    batches: Iterator[pa.RecordBatch], wanted: Broadcast, sizes: Sequence[int]
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches_by_bytes(batches, "text"):
        *_, hashes = _WordBatch(batch["text"]).find(wanted.value, sizes)
        shingles, counts = np.unique(hashes, return_counts=True)
        yield pa.record_batch({"shingle": shingles, "n": counts})


def _find_candidate_matches(
    batches: Iterator[pa.RecordBatch],
    wanted: Broadcast,
    sizes: Sequence[int],
    window: int,
) -> Iterator[pa.RecordBatch]:
    """Yield each document's candidate prefixes, with enough context on both sides to verify a full window."""
    for batch in split_batches_by_bytes(batches, "text"):
        words = _WordBatch(batch["text"])
        text_idx, first_word, size, shingle = words.find(wanted.value, sizes)
        margin = np.where(size == _SHINGLE_WORDS, window - size, 0)
        start = np.maximum(first_word - margin, words.offsets[text_idx])
        context = words.spelled(
            start,
            np.minimum(first_word + size + margin, words.offsets[text_idx + 1]) - start,
        )
        candidates = to_struct_array(
            shingle=shingle,
            position=first_word - words.offsets[text_idx],
            before=first_word - start,
            context=context,
        )
        candidates_per_doc = to_list_array(
            first_word.searchsorted(words.offsets), candidates
        )
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_words": words.counts,
                "sightings": candidates_per_doc,
            }
        )


def _remove_spans_batch(values: pa.Array, spans: pa.Array) -> pa.Array:
    words = _WordBatch(values)
    texts = TextBuffer.of(values)
    base_offsets = np.repeat(
        words.offsets[:-1], pc.list_value_length(spans).fill_null(0).to_numpy()
    )
    span_starts, span_ends = (
        base_offsets + bound.to_numpy() for bound in spans.flatten().flatten()
    )
    coverage_delta = np.zeros(len(texts.bytes) + 1, np.int64)
    np.add.at(coverage_delta, words.starts[span_starts], 1)
    np.add.at(coverage_delta, words.ends[span_ends - 1], -1)
    keep_mask = np.cumsum(coverage_delta)[:-1] == 0
    return (
        TextBuffer(texts.bytes[keep_mask], counts_to_offsets(keep_mask)[texts.offsets])
        .strings()
        .cast(pa.binary())
    )
