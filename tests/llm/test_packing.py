"""Encoding against the reference tokenizer, bin completion against exhaustive search, and the packing round trip."""

from __future__ import annotations

import random
import zlib
from collections import defaultdict
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from reelrate.llm.bin_completion import (
    best_fit_decreasing,
    pack_with_bin_completion,
    bin_count_lower_bound,
)
from reelrate.llm.packing import assemble_sequences, pack_pieces, tokenize_into_pieces
from reelrate.llm.queries import get_default_tokenizer_path, sequence_packing
from reelrate.llm.tokens import Encoder
from reelrate.operators.frames import small_table
from tests.llm.corpus import random_text, read_texts

EDGE_CASE_FRAGMENTS = [
    *"aZ9 \n\t.,!' ́̌JΣİß中😀\0",
    "'s",
    "'ll",
    "word",
    "<|endoftext|>",
    "<|ENDOFTEXT|>",
    "w" * 50,
]


def optimal_bin_count(
    sizes: list[int], capacity: int, loads: tuple[int, ...] = ()
) -> int:
    if not sizes:
        return len(loads)
    feasible_bins = {
        load: i for i, load in enumerate((*loads, 0)) if load + sizes[0] <= capacity
    }
    candidates = (
        (*loads[:i], load + sizes[0], *loads[i + 1 :])
        for load, i in feasible_bins.items()
    )
    return min(
        optimal_bin_count(sizes[1:], capacity, next_loads) for next_loads in candidates
    )


def expected_pieces(docs, capacity):
    tokenizer = Tokenizer.from_file(get_default_tokenizer_path())
    for doc_id, text in docs:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        for piece_index, start in enumerate(range(0, len(ids), capacity)):
            chunk = ids[start : start + capacity]
            yield (
                doc_id,
                piece_index,
                start,
                len(chunk),
                zlib.crc32(np.array(chunk, "<u4")),
            ), chunk


def count_gapless_sequences(rows, capacity) -> int:
    sequence_lengths = defaultdict(int)
    for row in sorted(rows, key=lambda row: row.offset):
        assert row.offset == sequence_lengths[row.sequence_id]
        sequence_lengths[row.sequence_id] += row.length
    assert max(sequence_lengths.values()) <= capacity
    return len(sequence_lengths)


@pytest.mark.parametrize(
    ("name", "wordwise"), [("word_bpe_49k.json", True), ("byte_bpe_50k.json", False)]
)
def test_encoder_matches_reference_tokenizer(name, wordwise):
    path = Path(get_default_tokenizer_path()).with_name(name)
    rng = random.Random(1)
    encoder = Encoder(path.read_text())
    tokenizer = Tokenizer.from_file(str(path))
    assert encoder.wordwise == wordwise
    for size in (0, 2000, 2000):
        texts = [
            None,
            "",
            *(
                "".join(rng.choices(EDGE_CASE_FRAGMENTS, k=rng.randrange(30)))
                for _ in range(size)
            ),
        ]
        ids, offsets = encoder.encode(pa.array(texts, pa.string()))
        expected = [
            tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
        ]
        assert [ids[start:end].tolist() for start, end in pairwise(offsets)] == expected


def test_batch_encoding_preserves_per_word_token_ids():
    path = Path(get_default_tokenizer_path())
    rng = random.Random(2)
    characters = [chr(code) for code in range(0x41, 0x132)]
    words = [
        rng.choice(["", " ", "\n"])
        + "".join(rng.choices(characters, k=rng.randint(1, 4)))
        for _ in range(9000)
    ]
    ids, offsets = Encoder(path.read_text()).encode(pa.array(words))
    expected = Tokenizer.from_file(str(path)).encode_batch(
        words, add_special_tokens=False
    )
    assert [ids[start:end].tolist() for start, end in pairwise(offsets)] == [
        encoding.ids for encoding in expected
    ]


@settings(deadline=None, database=None, max_examples=300)
@given(st.lists(st.integers(1, 30) | st.integers(6, 14), min_size=1, max_size=8))
def test_bin_completion_is_optimal_with_large_search_budget(sizes):
    bins = pack_with_bin_completion(sizes, 30, patience=10**6)
    assert sorted(size for bin_items in bins for size in bin_items) == sorted(sizes)
    assert max(map(sum, bins)) <= 30
    assert bin_count_lower_bound(sizes, 30) <= len(bins) == optimal_bin_count(sizes, 30)


def test_bin_completion_finds_optimal_packings_that_best_fit_misses():
    rng, n_suboptimal = random.Random(2), 0
    for _ in range(50):
        pairs = [(rng.randint(22, 40), rng.randint(22, 38)) for _ in range(7)]
        sizes = [
            size
            for first, second in pairs
            for size in (first, second, 100 - first - second - rng.randrange(2))
        ]
        n_suboptimal += len(best_fit_decreasing(sizes, 100)) > 7
        assert len(pack_with_bin_completion(sizes, 100, patience=10**6)) == 7
        assert pack_with_bin_completion(sizes, 100, patience=0) == best_fit_decreasing(
            sizes, 100
        )
    assert n_suboptimal > 25


def test_sharded_packing_uses_fewer_sequences_than_global_best_fit(at_scale):
    lengths = random.Random(3).choices(range(20, 90), k=3000)
    rows = [(doc_id, 0, 0, length, 0) for doc_id, length in enumerate(lengths)]
    pieces = small_table(
        at_scale,
        rows,
        "doc_id BIGINT, piece INT, start BIGINT, length BIGINT, ids_crc32 BIGINT",
    )
    packed = pack_pieces(pieces, capacity=200, shard_pieces=300).collect()
    assert sorted(tuple(row)[:5] for row in packed) == rows
    assert count_gapless_sequences(packed, 200) < len(best_fit_decreasing(lengths, 200))


def test_packing_round_trips_null_empty_duplicate_and_very_long_rows(spark):
    rng = random.Random(4)
    rows = [
        (1, None),
        (2, ""),
        (3, "a " * 63),
        (4, "a " * 64),
        (5, "twice"),
        (5, "twice"),
        (None, "no id"),
    ]
    rows += [
        (6, random_text(rng, 20_000)),
        *((doc_id, random_text(rng, rng.randrange(20))) for doc_id in range(7, 60)),
    ]
    docs = small_table(
        spark,
        [(*row, 1, 1) for row in rows],
        "doc_id INT, text STRING, length INT, sequence_id INT",
    )
    pieces = tokenize_into_pieces(
        docs, get_default_tokenizer_path(), capacity=64, with_ids=True
    )
    unpacked = [
        (doc_id, sequence.ids[start:end])
        for sequence in assemble_sequences(
            pack_pieces(pieces, capacity=64), pieces
        ).collect()
        for doc_id, (start, end) in zip(
            sequence.doc_ids, pairwise([*sequence.offsets, 64])
        )
    ]
    expected = [(piece[0], ids) for piece, ids in expected_pieces(rows, 64)]
    assert sorted(unpacked, key=str) == sorted(expected, key=str)
    assert (
        pack_pieces(
            tokenize_into_pieces(docs.limit(0), get_default_tokenizer_path())
        ).collect()
        == []
    )


def test_query_packs_every_piece_in_no_more_sequences_than_best_fit(spark, small_dir):
    packed = sequence_packing(spark, small_dir).collect()
    expected = [
        piece for piece, _ in expected_pieces(read_texts(small_dir).items(), 2048)
    ]
    assert sorted(tuple(row)[:5] for row in packed) == sorted(expected)
    assert count_gapless_sequences(packed, 2048) <= len(
        best_fit_decreasing([row.length for row in packed], 2048)
    )
