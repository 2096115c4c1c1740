"""Test splitting and hashing of text batches."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from reelrate.llm.batches import (
    TextBuffer,
    split_batches_by_bytes,
    stream_groups,
    rebatch_by_key,
)
from reelrate.llm.words import Words


@settings(deadline=None, database=None)
@given(
    st.lists(
        st.lists(
            st.sampled_from([b"\0", b"a", b"12345678", b"abcdefgh"]), max_size=5
        ).map(b"".join)
    )
)
def test_hashes_are_equal_iff_bytes_are_equal(values):
    texts = TextBuffer.of(pa.array([b"skipped", *values], pa.binary())[1:])
    hashes = texts.hashes(texts.offsets[:-1], texts.offsets[1:]).tolist()
    assert len(set(hashes)) == len(set(values)) == len(set(zip(hashes, values)))


def test_splitting_by_bytes_preserves_all_rows_and_keeps_texts_intact():
    texts = ["aaaa", None, "bbbb", "c" * 50, "", "dd"]
    batches = [
        batch["text"].to_pylist()
        for batch in split_batches_by_bytes(
            [pa.record_batch({"text": texts})], "text", 8
        )
    ]
    assert batches == [["aaaa", None, "bbbb"], ["c" * 50], ["", "dd"]]


def test_groups_are_merged_across_batch_boundaries():
    batches = pa.table({"key": [1, 1, 2, 3, 3, 3, 3, 3, 4, 5]}).to_batches(3)
    assert [
        batch["key"].to_pylist() for batch in rebatch_by_key(batches, "key", 3)
    ] == [[1, 1, 2], [3] * 5, [4, 5]]
    assert [sum(map(len, group)) for group in stream_groups(batches, "key")] == [
        2,
        1,
        5,
        1,
        1,
    ]


def test_words_split_on_unicode_punctuation_and_map_to_character_offsets():
    texts = ["“İyi” Ärger—it's «2.0»", None, "end", "中文。ok"]
    words = Words(pa.array(texts))
    starts, ends = words.in_characters(
        np.stack([words.starts, words.ends]), words.owners
    )
    actual = [
        texts[text_index][start:end]
        for text_index, start, end in zip(words.owners, starts, ends)
    ]
    assert actual == ["İyi", "Ärger", "it", "s", "2", "0", "end", "中文", "ok"]
