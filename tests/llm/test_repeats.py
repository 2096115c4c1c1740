"""Check prefix-free parsing and repeated substring removal against brute-force suffix sorting and counting."""

from __future__ import annotations

import hashlib
import random
from collections import Counter
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from reelrate.llm.batches import TextBuffer
from reelrate.llm.prefix_free import (
    sort_suffixes,
    parse_phrases,
    rank_slices,
    get_window_size,
)
from reelrate.llm.queries import repeat_removal
from reelrate.llm.repeats import remove_repeats
from reelrate.operators.frames import small_table
from tests.llm.corpus import index_by_id, documents, random_text, read_texts

REPETITIVE_TEXTS = st.lists(
    st.lists(
        st.sampled_from([b"a", b"ab", b"\0", b"\xff", b"abcde" * 3]), max_size=60
    ).map(b"".join)
)


def brute_force_repeats(
    texts: dict[int, str | None], length: int
) -> dict[int, tuple[list[tuple[int, int]], bytes]]:
    encoded = {doc_id: (text or "").encode() for doc_id, text in texts.items()}
    counts = Counter(
        hash(text[i : i + length])
        for text in encoded.values()
        for i in range(len(text) - length + 1)
    )
    result = {}
    for doc_id, text in encoded.items():
        is_repeated = np.zeros(len(text), bool)
        for i in range(len(text) - length + 1):
            if counts[hash(text[i : i + length])] > 1:
                is_repeated[i : i + length] = True
        bounds = np.flatnonzero(
            np.diff(is_repeated, prepend=False, append=False)
        ).tolist()
        result[doc_id] = (
            list(zip(bounds[::2], bounds[1::2])),
            np.frombuffer(text, np.uint8)[~is_repeated].tobytes(),
        )
    return result


def assert_matches_brute_force(spark, texts, length, **options):
    result = index_by_id(
        remove_repeats(documents(spark, texts).repartition(3), length, **options)
    )
    actual = {
        doc_id: ([tuple(span) for span in row.removed], bytes(row.kept_bytes))
        for doc_id, row in result.items()
    }
    assert actual == brute_force_repeats(dict(enumerate(texts)), length)
    return result


@settings(deadline=None, database=None)
@given(REPETITIVE_TEXTS)
def test_rank_equals_number_of_smaller_slices(values):
    texts = TextBuffer.of(pa.array(values, pa.binary()))
    expected = [sum(other < value for other in values) for value in values]
    assert (
        rank_slices(texts, texts.offsets[:-1], texts.offsets[1:]).tolist() == expected
    )


@settings(deadline=None, database=None)
@given(REPETITIVE_TEXTS, st.integers(16, 45))
def test_phrases_are_bounded_prefix_free_and_reconstruct_text(values, max_length):
    texts = TextBuffer.of(pa.array(values, pa.binary()))
    window = get_window_size(max_length)
    doc_indices, starts, ends = parse_phrases(texts, window)
    suffixes = set()
    for doc_index, group in groupby(
        zip(doc_indices, texts.slices(starts, ends).to_pylist()), lambda pair: pair[0]
    ):
        phrases = [phrase for _, phrase in group]
        assert (
            phrases[0] + b"".join(phrase[window:] for phrase in phrases[1:])
            == values[doc_index]
        )
        assert max(map(len, phrases)) <= max_length
        suffixes |= {
            phrase[i:] for phrase in phrases[:-1] for i in range(len(phrase) - window)
        }
    assert not any(
        current.startswith(previous) for previous, current in pairwise(sorted(suffixes))
    )


@settings(deadline=None, database=None)
@given(REPETITIVE_TEXTS)
def test_sort_suffixes_returns_lexicographic_order(values):
    texts = TextBuffer.of(pa.array(values, pa.binary()))
    window = 14
    doc_indices, starts, _ = parse_phrases(texts, window)
    non_final = np.flatnonzero(doc_indices[1:] == doc_indices[:-1])
    tails = TextBuffer.of(
        texts.slices(starts[non_final], texts.offsets[doc_indices[non_final] + 1])
    )
    positions, _ = sort_suffixes(
        tails, starts[non_final + 1] - starts[non_final], window
    )
    suffixes = tails.slices(
        positions, tails.offsets[np.searchsorted(tails.offsets, positions, "right")]
    ).to_pylist()
    assert suffixes == sorted(suffixes)


def test_removes_only_repeats_of_at_least_minimum_length(spark):
    rng = random.Random(1)
    texts = []
    for size in [199, 200, 201, 230] * 25:
        passage = random_text(rng, 80, "abcdefgh")[:size]
        texts += [
            sep.join(
                [
                    random_text(rng, rng.randrange(30)),
                    passage,
                    random_text(rng, rng.randrange(30)),
                ]
            )
            for sep in "<>"
        ]
    result = assert_matches_brute_force(spark, texts, 200)
    assert [
        sum(span.end - span.start for span in result[doc_id].removed)
        for doc_id in (0, 2, 4)
    ] == [0, 200, 201]


def test_handles_null_empty_periodic_and_very_long_texts(spark):
    rng = random.Random(2)
    passage = random_text(rng, 60)
    long_text = random_text(rng, 160_000)
    texts = [
        None,
        "",
        "short",
        "short",
        "a" * 200,
        "b" * 201,
        "xy" * 5000,
        f"{passage} | {passage}",
        long_text,
        long_text[-300:],
    ]
    result = assert_matches_brute_force(spark, texts, 200)
    assert [result[doc_id].kept_text for doc_id in range(7)] == [
        "",
        "",
        "short",
        "short",
        "a" * 200,
        "",
        "",
    ]


def test_splitting_oversized_blocks_does_not_change_result(at_scale):
    rng = random.Random(3)
    lines = [random_text(rng, 20)[:size] for size in (36, 44, 49, 70)]
    texts = [
        random_text(rng, 4, "ab") + rng.choice(lines) + random_text(rng, 4, "ab")
        for _ in range(300)
    ] + [lines[3]] * 150
    assert_matches_brute_force(at_scale, texts, 60, block_rows=3)


def test_partially_removed_utf8_character_is_dropped_from_text(spark):
    passage = random_text(random.Random(4), 10, "abc")
    result = assert_matches_brute_force(spark, [f"1{passage}é1", f"2{passage}è2"], 30)
    assert (bytes(result[0].kept_bytes), result[0].kept_text) == (b"1\xa91", "11")


def test_handles_null_and_duplicate_ids_column_collisions_and_empty_input(spark):
    text = random_text(random.Random(5), 90)
    rows = [
        (1, text, "x", "y"),
        (1, text, "x", "y"),
        (None, text, "x", "y"),
        (2, None, None, None),
    ]
    docs = small_table(
        spark, rows, "doc_id BIGINT, text STRING, points STRING, removed STRING"
    )
    result = index_by_id(
        remove_repeats(docs.selectExpr("*", "map(1, 2) AS `odd.name`"))
    )
    assert {
        doc_id: (row.points, row.removed, row.kept_text)
        for doc_id, row in result.items()
    } == {
        1: ("x", [], text),
        2: (None, [], ""),
    }
    assert remove_repeats(docs.limit(0)).collect() == []


def test_query_matches_brute_force(spark, small_dir):
    texts = read_texts(small_dir)
    expected = {
        doc_id: (
            doc_id,
            n_bytes,
            n_bytes - len(kept_bytes),
            len(spans),
            hashlib.sha256(kept_bytes).hexdigest(),
        )
        for doc_id, (spans, kept_bytes) in brute_force_repeats(texts, 200).items()
        for n_bytes in [len(texts[doc_id].encode())]
    }
    assert {
        doc_id: tuple(row)
        for doc_id, row in index_by_id(repeat_removal(spark, small_dir)).items()
    } == expected
