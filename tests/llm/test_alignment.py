"""Test token alignment against a reference that encodes whole texts and compares token end offsets."""

from __future__ import annotations

import json
import os
import random
from bisect import bisect_left
from collections import Counter
from functools import cache
from hashlib import sha256
from itertools import accumulate
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer, pre_tokenizers

from reelrate.llm.alignment import (
    ID_BITS,
    align_tokens,
    count_token_pairs,
    with_link_scores,
)
from reelrate.llm.batches import TextBuffer
from reelrate.llm.byte_tokens import byte_level_alphabet, load_tokenizer, read_tokenizer
from reelrate.llm.queries import ALIGNED_FILES, tokenizer_alignment, vocabulary_map
from reelrate.operators.frames import small_table
from tests.llm.corpus import index_by_id, documents, random_text, read_texts
from tests.work import measured

TOKENIZER_PATHS = [
    os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ALIGNED_FILES
]
UNICODE_SPACES = [
    chr(code_point) for code_point in (0x85, 0xA0, 0x1680, 0x2003, 0x205F, 0x3000)
]
FRAGMENTS = [
    *" \n\t\r\0\x1f.,'1é中😀▁",
    *UNICODE_SPACES,
    "  ",
    " ",
    "'s",
    "the",
    "<s>",
    "<|endoftext|>",
]


@cache
def libraries():
    hf_tokenizer = Tokenizer.from_file(TOKENIZER_PATHS[0])
    hf_tokenizer.encode_special_tokens = True
    return (
        hf_tokenizer,
        SentencePieceProcessor(model_file=TOKENIZER_PATHS[1]),
        byte_level_alphabet(),
    )


@cache
def tokenizer(path):
    return load_tokenizer(*read_tokenizer(path))


def plain_groups(text):
    """Return the expected ``(end, a_ids, b_ids)`` for each alignment group."""
    hf_tokenizer, sp_tokenizer, char_to_byte = libraries()
    a_ids = hf_tokenizer.encode(f" {text or ''}", add_special_tokens=False).ids
    b_ids = sp_tokenizer.encode(text or "")
    a_bytes = [
        bytes(char_to_byte[char] for char in hf_tokenizer.id_to_token(token_id))
        for token_id in a_ids
    ]
    b_bytes = [
        (
            bytes([int(piece[1:-1], 16)])
            if sp_tokenizer.is_byte(token_id)
            else piece.replace("▁", " ").encode()
        )
        for token_id, piece in zip(b_ids, map(sp_tokenizer.id_to_piece, b_ids))
    ]
    if not text or not b"".join(a_bytes) == b"".join(b_bytes) == f" {text}".encode():
        return []
    a_ends, b_ends = (
        list(accumulate(map(len, tokens))) for tokens in (a_bytes, b_bytes)
    )
    boundaries = sorted(set(a_ends) & set(b_ends))
    groups = [(boundary, [], []) for boundary in boundaries]
    for side, (ids, ends) in enumerate([(a_ids, a_ends), (b_ids, b_ends)], 1):
        for token_id, end in zip(ids, ends):
            groups[bisect_left(boundaries, end)][side].append(token_id)
    return groups


def notation(groups):
    return ";".join(
        f"{','.join(map(str, a_ids))}|{','.join(map(str, b_ids))}"
        for _, a_ids, b_ids in groups
    )


def reference_links(groups):
    links = Counter()
    for _, a_ids, b_ids in groups:
        links.update(
            {
                (a_id, b_id): m * n
                for a_id, m in Counter(a_ids).items()
                for b_id, n in Counter(b_ids).items()
            }
        )
    return links


def reference_alignment(texts):
    """Return the expected per-document alignment rows and vocabulary map rows."""
    groups = {doc_id: plain_groups(text) for doc_id, text in texts.items()}
    links = {
        doc_id: reference_links(doc_groups) for doc_id, doc_groups in groups.items()
    }
    doc_counts = Counter()
    link_counts = Counter()
    max_doc_counts = Counter()
    for doc_links in links.values():
        doc_counts.update(doc_links.keys())
        link_counts.update(doc_links)
    for (a_id, _), count in doc_counts.items():
        max_doc_counts[a_id] = max(max_doc_counts[a_id], count)
    rows = [
        (
            doc_id,
            *(sum(len(group[side]) for group in groups[doc_id]) for side in (1, 2)),
            len(groups[doc_id]),
            doc_links.total(),
            sum(
                n
                for pair, n in doc_links.items()
                if doc_counts[pair] == max_doc_counts[pair[0]]
            ),
            sum(n * doc_counts[pair] for pair, n in doc_links.items()),
            sha256(notation(groups[doc_id]).encode()).hexdigest() if doc_links else "",
        )
        for doc_id, doc_links in sorted(links.items())
    ]
    return rows, sorted(
        (*pair, count, link_counts[pair], count == max_doc_counts[pair[0]])
        for pair, count in doc_counts.items()
    )


def test_byte_level_alphabet_matches_tokenizers_library():
    text = "".join(map(chr, [*range(0x800), 0x4E2D, 0x1F600]))
    ((encoded, _),) = pre_tokenizers.ByteLevel(
        add_prefix_space=False, use_regex=False
    ).pre_tokenize_str(text)
    assert bytes(map(byte_level_alphabet().get, encoded)) == text.encode()


@pytest.mark.parametrize("path", TOKENIZER_PATHS)
@settings(deadline=None, database=None, max_examples=300)
@given(
    st.lists(
        st.lists(
            st.sampled_from(FRAGMENTS) | st.characters(codec="utf-8"), max_size=12
        ).map("".join)
    )
)
def test_per_word_encoding_matches_whole_text_encoding(path, texts):
    prefixed_texts = [text and f" {text}" for text in texts]
    assert tokenizer(path).wordwise
    actual = tokenizer(path).encode(
        TextBuffer.of(pa.array(prefixed_texts, pa.string()))
    )
    assert actual.to_pylist() == [
        tokenizer(path).encode_plainly([text])[0] for text in prefixed_texts
    ]


def test_normalizing_tokenizer_encodes_whole_texts_and_aligns_only_lossless_encodings(
    spark, tmp_path
):
    lowercase_path = tmp_path / "lowering.json"
    lowercase_path.write_text(
        json.dumps(
            json.loads(Path(TOKENIZER_PATHS[0]).read_text())
            | {"normalizer": {"type": "Lowercase"}}
        )
    )
    assert not tokenizer(str(lowercase_path)).wordwise
    aligned = align_tokens(
        documents(spark, ["quiet words", "LOUD words"]),
        str(lowercase_path),
        TOKENIZER_PATHS[1],
        ["notation"],
    )
    assert [row.notation for row in sorted(aligned.collect())] == [
        notation(plain_groups("quiet words")),
        "",
    ]


def test_all_outputs_match_reference_for_null_empty_lossy_and_very_long_texts(spark):
    rng = random.Random(1)
    texts = [
        None,
        "",
        " ",
        "a ▁ b",
        "<s> <|endoftext|>",
        "naïve 中文 😀\r\n",
        "",
        random_text(rng, 170_000),
        "ab" * 40_000,
    ]
    texts += ["".join(rng.choices(FRAGMENTS, k=12)) for _ in range(60)]
    actual = index_by_id(
        align_tokens(documents(spark, texts).coalesce(1), *TOKENIZER_PATHS)
    )
    assert [actual[doc_id].n_groups for doc_id in range(4)] == [0, 0, 1, 0]
    for doc_id, groups in enumerate(map(plain_groups, texts)):
        a_ids, b_ids = (
            [token_id for group in groups for token_id in group[side]]
            for side in (1, 2)
        )
        a_ends, b_ends = (
            accumulate([len(group[side]) for group in groups]) for side in (1, 2)
        )
        ends = list(zip((group[0] for group in groups), a_ends, b_ends))
        links = sorted(
            (a_id << ID_BITS | b_id, n)
            for (a_id, b_id), n in reference_links(groups).items()
        )
        assert actual[doc_id] == (
            doc_id,
            len(a_ids),
            len(b_ids),
            len(groups),
            a_ids,
            b_ids,
            ends,
            notation(groups),
            links,
        )


def test_unbounded_group_is_counted_without_materializing_links(spark):
    texts = [
        f"{prefix}{pattern * 60_000}"
        for pattern in ("bn", "-", "a")
        for prefix in ("", "x")
    ]
    expected = [row[:-1] for row in reference_alignment(dict(enumerate(texts)))[0]]
    assert max(row[4] for row in expected) > 10**7
    assert (
        sorted(
            with_link_scores(
                align_tokens(documents(spark, texts), *TOKENIZER_PATHS, ["links"])
            ).collect()
        )
        == expected
    )


@pytest.mark.parametrize(("common_pairs", "crowd_travels"), [(1, True), (200, False)])
def test_scoring_handles_ties_and_skew_without_shuffling_common_pairs(
    at_scale, monkeypatch, tmp_path, common_pairs, crowd_travels
):
    monkeypatch.setattr("reelrate.llm.alignment._COMMON_PAIRS", common_pairs)
    rng = random.Random(2)
    texts = [
        None,
        *(random_text(rng, 15) for _ in range(100)),
        *["the " * 30 + "a b c d e f g h i j unbelievably"] * 1500,
    ]
    aligned = align_tokens(documents(at_scale, texts), *TOKENIZER_PATHS, ["links"])
    expected_rows, expected_pairs = reference_alignment(dict(enumerate(texts)))
    assert (
        max(Counter(a_id for a_id, *_, is_best in expected_pairs if is_best).values())
        > 1
    )
    with measured(at_scale, tmp_path / "log") as metrics:
        assert sorted(with_link_scores(aligned).collect()) == [
            row[:-1] for row in expected_rows
        ]
    assert (max(metrics.shuffled.values()) > 10 * 1500) == crowd_travels
    assert sorted(count_token_pairs(aligned).collect()) == expected_pairs


def test_handles_invalid_utf8_null_and_duplicate_ids_column_collisions_and_empty_input(
    spark,
):
    # The third text is intentionally invalid UTF-8.
    rows = [(1, b"the"), (1, b"the"), (2, b"the \xff"), (None, b"the")]
    docs = small_table(spark, rows, "doc_id INT, raw BINARY").selectExpr(
        "*", "string(raw) AS text", "0 AS links"
    )
    scored = with_link_scores(
        align_tokens(docs, *TOKENIZER_PATHS, ["links"]).selectExpr(
            "*", "'clash' AS n_best"
        )
    )
    assert sorted(scored.collect()) == [(1, 1, 1, 1, 1, 1, 1), (2, 0, 0, 0, 0, 0, 0)]
    assert (
        with_link_scores(align_tokens(docs.limit(0), *TOKENIZER_PATHS)).collect() == []
    )


def test_queries_match_reference_alignment(spark, small_dir):
    expected_rows, expected_pairs = reference_alignment(read_texts(small_dir))
    assert sorted(tokenizer_alignment(spark, small_dir).collect()) == expected_rows
    assert sorted(vocabulary_map(spark, small_dir).collect()) == expected_pairs
