"""Exact substring deduplication across a corpus, using a suffix array built by prefix-free parsing.

Suffixes that share a ``min_length``-byte prefix reach the same trigger at the same offset, so the suffix
array can be partitioned into one independent block per trigger:

1. Parse all texts and count the triggers. Skip those that occur once, as their blocks have nothing to compare.
2. Shuffle each remaining phrase to its block, with the trailing bytes its suffixes need. Merge duplicates.
3. Split skewed blocks by a longer shared substring to bound the number of rows per task.
4. Sort each block's suffixes using its dictionary and parse, and compare adjacent suffixes byte by byte.

Hashes are only used for partitioning, so the result is exact. Blocks emit the *unique* suffixes because each
has a single location, whereas a repeated suffix might have to be joined back to a third of the corpus.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelrate.llm.batches import (
    TextBuffer,
    split_batches_by_bytes,
    counts_to_offsets,
    find_run_offsets,
    expand_counts,
    rebatch_by_key,
)
from reelrate.llm.inputs import deduplicate_by_id
from reelrate.llm.prefix_free import (
    HASHED_BYTES,
    parse_phrases,
    mark_repeated_suffixes,
    get_window_size,
)
from reelrate.operators.frames import union_all
from reelrate.operators.lookup import Dimension, FactTable
from reelrate.storage.scratch import ScratchSpace

# An excerpt represents the suffixes starting in its first `suffixes` bytes; its trigger starts at byte `trigger_at`.
_EXCERPT_SCHEMA = "block BIGINT, excerpt BINARY, suffixes INT, trigger_at INT, copies BIGINT, doc_id BIGINT, start INT"
_SPANS_TYPE = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))
_EXCERPTS_SORTED_AT_ONCE = 2048
_EXCERPTS_COPIED_AT_ONCE = 32_768
_SUFFIXES_PER_SPLIT = (16, 1)


def remove_repeats(
    docs: DataFrame, min_length: int = 200, block_rows: int = 8192
) -> DataFrame:
    """Remove from ``text`` every byte covered by a ``min_length``-byte substring that occurs more than once.

    Texts are compared as UTF-8 bytes. Matches may be in the same document and may overlap, but never span
    documents. All occurrences are removed. ``block_rows`` limits task memory and does not affect the result.

    Adds ``removed`` (maximal byte ranges, end-exclusive), ``kept_bytes`` and ``kept_text``, which also drops
    partially removed characters. Existing columns with these names are replaced; others pass through. Null
    text is treated as empty, and long texts are never truncated. Rows with a null ``doc_id`` are dropped,
    and the rest are deduplicated by ``doc_id``.
    """
    if min_length < 2 * HASHED_BYTES:
        raise ValueError(f"min_length must be at least {2 * HASHED_BYTES}")
    docs = deduplicate_by_id(docs, "doc_id")
    spans_df = _find_repeated_spans(
        docs.select(F.col("doc_id").cast("long"), "text"), min_length, block_rows
    )
    passthrough_df = docs.drop("removed", "kept_bytes", "kept_text").select(
        "doc_id", F.struct("*").alias("passed")
    )
    # Use a generator so the bytes are copied once; a downstream filter would inline a plain column for every span.
    data_expr = "explode(array(binary(coalesce(passed.text, '')))) AS data"
    return (
        passthrough_df.join(spans_df, "doc_id", "left")
        .selectExpr("passed", data_expr, "coalesce(removed, array()) AS removed")
        .select(
            "passed.*",
            "removed",
            _strip_removed_ranges(0).cast("binary").alias("kept_bytes"),
            _strip_removed_ranges(3).alias("kept_text"),
        )
    )


def _strip_removed_ranges(margin: int) -> Column:
    """Strip the ``removed`` ranges from ``data``, extending each end up to ``margin`` bytes to a character boundary."""

    def align_to_char_boundary(offset: Column, step: int, max_steps: int) -> Column:
        is_continuation_byte = F.substring("data", offset + 1, 1).between(
            b"\x80", b"\xbf"
        )
        return (
            F.when(
                is_continuation_byte,
                align_to_char_boundary(offset + step, step, max_steps - 1),
            ).otherwise(offset)
            if max_steps
            else offset
        )

    starts = F.array_prepend(
        F.transform(
            "removed.end", lambda offset: align_to_char_boundary(offset, 1, margin)
        ),
        0,
    )
    ends = F.array_append(
        F.transform(
            "removed.start", lambda offset: align_to_char_boundary(offset, -1, margin)
        ),
        F.length("data"),
    )
    segments = F.zip_with(
        starts,
        ends,
        lambda start, end: F.substring("data", start + 1, end - start).cast("string"),
    )
    return F.array_join(segments, "")


def _find_repeated_spans(
    texts_df: DataFrame, length: int, block_rows: int
) -> DataFrame:
    """Return ``doc_id, removed`` for the documents that contain a repeated trigger."""

    @F.arrow_udf("ARRAY<STRUCT<start: INT, end: INT>>")
    def endpoints_to_spans(endpoint_lists: pa.Array) -> pa.Array:
        return pa.array(
            [
                _repeated_byte_ranges(endpoints.values.to_numpy(), length)
                for endpoints in endpoint_lists
            ],
            _SPANS_TYPE,
        )

    with ScratchSpace(texts_df.sparkSession) as scratch:
        singletons_df = (
            texts_df.mapInArrow(
                partial(_extract_triggers, length=length),
                "block BIGINT, doc_id BIGINT, phrase INT",
            )
            .groupBy("block")
            .agg(
                F.count("*").alias("copies"),
                F.min("doc_id").alias("doc_id"),
                F.min("phrase").alias("phrase"),
            )
            .filter("copies = 1")
            .repartition("doc_id")
            .groupBy("doc_id")
            .agg(F.collect_list("phrase").alias("lone"))
        )
        joined_df = texts_df.join(singletons_df, "doc_id", "left")
        shared_df = scratch.store(
            joined_df.mapInArrow(
                partial(_extract_shared_phrases, length=length), _EXCERPT_SCHEMA
            )
        )
        excerpts_df = shared_df.filter("block IS NOT NULL")
        unique_ranges_df = (
            _merged(
                _split_skewed_blocks(
                    excerpts_df, length, block_rows, scratch
                ).repartition("block")
            )
            .sortWithinPartitions("block")
            .mapInArrow(
                partial(_find_unique_suffixes, length=length),
                "doc_id BIGINT, start INT, suffixes INT",
            )
        )
        ranges_df = (
            shared_df.filter("block IS NULL")
            .select(*unique_ranges_df.columns)
            .unionByName(unique_ranges_df)
        )
        endpoints = F.flatten(
            F.collect_list(F.array("start", F.col("start") + F.col("suffixes")))
        )
        return scratch.keep(
            ranges_df.groupBy("doc_id").agg(
                endpoints_to_spans(endpoints).alias("removed")
            )
        )


def _split_skewed_blocks(
    excerpts_df: DataFrame, length: int, block_rows: int, scratch: ScratchSpace
) -> DataFrame:
    """Iteratively split the excerpts of skewed blocks. At one suffix per excerpt, a block merges into one row."""
    unskewed_dfs = []
    for split_size in _SUFFIXES_PER_SPLIT:
        block_sizes_df = excerpts_df.groupBy("block").count()
        skewed_blocks = Dimension(
            scratch.store(
                block_sizes_df.filter(F.col("count") > block_rows).select("block")
            ),
            "block",
        )
        if skewed_blocks.rows.isEmpty():
            break
        facts = FactTable(excerpts_df)
        unskewed_dfs.append(facts.attach(skewed_blocks, how="left_anti"))
        excerpts_df = scratch.store(
            _merged(
                _split_excerpts(
                    _merged(facts.attach(skewed_blocks, how="left_semi")),
                    split_size,
                    length,
                )
            )
        )
    return union_all([*unskewed_dfs, excerpts_df])


def _merged(excerpts_df: DataFrame) -> DataFrame:
    """Deduplicate excerpts and sum their ``copies``. ``doc_id`` and ``start`` only matter when ``copies`` is 1."""
    return excerpts_df.groupBy("block", "excerpt", "suffixes", "trigger_at").agg(
        F.sum("copies").alias("copies"),
        F.min("doc_id").alias("doc_id"),
        F.min("start").alias("start"),
    )


def _split_excerpts(excerpts_df: DataFrame, split_size: int, length: int) -> DataFrame:
    """Split excerpts into runs of ``split_size`` suffixes, counted back from the trigger and keyed by shared bytes."""
    run_idx = F.expr(
        f"explode(sequence(int((trigger_at - suffixes) div {split_size}), int((trigger_at - 1) div {split_size})))"
    )
    anchor = F.col("trigger_at") - 1 - F.col("run") * split_size
    first = F.greatest(anchor - split_size + 1, F.lit(0))
    last = F.least(anchor, F.col("suffixes") - 1)
    return excerpts_df.withColumn("run", run_idx).select(
        F.xxhash64(
            "run", F.substring("excerpt", anchor + 1, length - split_size + 1)
        ).alias("block"),
        F.substring("excerpt", first + 1, last - first + length).alias("excerpt"),
        (last - first + 1).alias("suffixes"),
        (F.col("trigger_at") - first).alias("trigger_at"),
        "copies",
        "doc_id",
        (F.col("start") + first).alias("start"),
    )


def _extract_phrases(texts: TextBuffer, length: int) -> tuple[np.ndarray, ...]:
    """Return each phrase's text index, start, closing trigger start and suffix count.

    Only suffixes of at least ``length`` bytes are counted, and phrases with none are dropped.
    """
    window = get_window_size(length)
    text_idx, starts, ends = parse_phrases(texts, window)
    suffix_counts = (
        np.minimum(ends - window, texts.offsets[text_idx + 1] - length + 1) - starts
    )
    return tuple(
        values[suffix_counts > 0]
        for values in (text_idx, starts, ends - window, suffix_counts)
    )


def _extract_triggers(
    batches: Iterator[pa.RecordBatch], length: int
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches_by_bytes(batches, "text"):
        texts = TextBuffer.of(batch["text"])
        text_idx, starts, trigger_starts, _ = _extract_phrases(texts, length)
        yield pa.record_batch(
            {
                "block": texts.hashes(
                    trigger_starts, trigger_starts + get_window_size(length)
                ).view(np.int64),
                "doc_id": batch["doc_id"].take(text_idx),
                "phrase": expand_counts(texts.counts(starts))[1].astype(np.int32),
            }
        )


def _extract_shared_phrases(
    batches: Iterator[pa.RecordBatch], length: int
) -> Iterator[pa.RecordBatch]:
    """Yield excerpts for the phrases not listed in ``lone``, plus their contiguous ranges as rows with a null block."""
    for batch in split_batches_by_bytes(batches, "text"):
        texts = TextBuffer.of(batch["text"])
        phrases = _extract_phrases(texts, length)
        first_phrase = counts_to_offsets(texts.counts(phrases[1]))[:-1]
        singleton_counts = pc.list_value_length(batch["lone"]).fill_null(0).to_numpy()
        singleton_idx = (
            np.repeat(first_phrase, singleton_counts)
            + batch["lone"].flatten().to_numpy()
        )
        shared_phrases = np.delete(phrases, singleton_idx, axis=1)
        for chunk_start in range(0, shared_phrases.shape[1], _EXCERPTS_COPIED_AT_ONCE):
            text_idx, starts, trigger_starts, suffix_counts = shared_phrases[
                :, chunk_start : chunk_start + _EXCERPTS_COPIED_AT_ONCE
            ]
            key_columns = {
                "block": texts.hashes(
                    trigger_starts, trigger_starts + get_window_size(length)
                ).view(np.int64),
                "excerpt": texts.slices(starts, starts + suffix_counts + length - 1),
                "suffixes": suffix_counts.astype(np.int32),
                "trigger_at": (trigger_starts - starts).astype(np.int32),
            }
            location_columns = {
                "doc_id": batch["doc_id"].take(text_idx),
                "start": (starts - texts.offsets[text_idx]).astype(np.int32),
            }
            # Pre-aggregate: periodic text has a trigger in every period, and nearly all of its excerpts are duplicates.
            excerpts = (
                pa.table(key_columns | location_columns)
                .group_by(list(key_columns), use_threads=False)
                .aggregate([([], "count_all"), ("doc_id", "min"), ("start", "min")])
                .rename_columns([*key_columns, "copies", *location_columns])
            )
            suffix_offsets = counts_to_offsets(suffix_counts)
            run_offsets = find_run_offsets(starts - suffix_offsets[:-1])
            range_lengths = pa.array(np.diff(suffix_offsets[run_offsets]), pa.int32())
            candidate_ranges = (
                pa.table(location_columns)
                .take(run_offsets[:-1])
                .append_column("suffixes", range_lengths)
            )
            yield from pa.concat_tables(
                [excerpts, candidate_ranges], promote_options="default"
            ).to_batches()


def _find_unique_suffixes(
    batches: Iterator[pa.RecordBatch], length: int
) -> Iterator[pa.RecordBatch]:
    for batch in rebatch_by_key(batches, "block", _EXCERPTS_SORTED_AT_ONCE):
        texts = TextBuffer.of(batch["excerpt"])
        suffix_counts = batch["suffixes"].to_numpy()
        is_single_copy = np.zeros(len(texts.bytes), bool)
        excerpt_idx, suffix_offsets = expand_counts(
            suffix_counts * (batch["copies"].to_numpy() == 1)
        )
        is_single_copy[texts.offsets[excerpt_idx] + suffix_offsets] = True
        starts, ends = texts.runs(
            is_single_copy & ~mark_repeated_suffixes(texts, suffix_counts, length)
        )
        text_idx = texts.owners(starts)
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"].take(text_idx),
                "start": (
                    batch["start"].to_numpy()[text_idx]
                    + starts
                    - texts.offsets[text_idx]
                ).astype(np.int32),
                "suffixes": (ends - starts).astype(np.int32),
            }
        )


def _repeated_byte_ranges(endpoints: np.ndarray, length: int) -> list[tuple[int, int]]:
    """Return the maximal byte ranges covered by the first ``length`` bytes of the repeated suffixes.

    ``endpoints`` are the boundaries of the candidate ranges and of the unique ranges within them, so a suffix
    is repeated if an odd number of endpoints lie at or before it.
    """
    values, counts = np.unique(endpoints, return_counts=True)
    spans: list[tuple[int, int]] = []
    for start, end in values[counts % 2 == 1].reshape(-1, 2).tolist():
        if spans and start <= spans[-1][1]:
            start = spans.pop()[0]
        spans.append((start, end + length - 1))
    return spans
