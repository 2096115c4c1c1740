"""Test contamination detection against a brute-force sliding-window search. Benchmark items are synthetic."""

from __future__ import annotations

import random
import re
from collections import defaultdict
from hashlib import sha256

import numpy as np
import pandas as pd
import pytest

from reelrate.llm import contamination
from reelrate.llm.bloom import build_bloom_filter, probe_bloom_filter
from reelrate.llm.contamination import find_contamination, remove_spans
from reelrate.llm.queries import benchmark_contamination
from reelrate.operators.frames import small_table
from tests.llm.corpus import documents, random_text, read_texts
from tests.work import measured

ITEM_SCHEMA = "item_id BIGINT, text STRING"


def split_words(text):
    return re.findall(
        rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower()
    )


def brute_force_contamination(texts, items, window=10):
    items_by_ngram = defaultdict(set)
    for item_id, words in ((item_id, split_words(text)) for item_id, text in items):
        for start in range(max(len(words) - window + 1, bool(words))):
            items_by_ngram[tuple(words[start : start + window])].add(item_id)
    rows = []
    for doc_id, words in ((doc_id, split_words(text)) for doc_id, text in texts):
        hit_positions, matched_ids = set(), set()
        for size in set(map(len, items_by_ngram)):
            for start in range(len(words) - size + 1):
                if (ngram := tuple(words[start : start + size])) in items_by_ngram:
                    hit_positions.update(range(start, start + size))
                    matched_ids |= items_by_ngram[ngram]
        spans = zip(
            sorted(pos for pos in hit_positions if pos - 1 not in hit_positions),
            sorted(pos + 1 for pos in hit_positions if pos + 1 not in hit_positions),
        )
        rows.append(
            (
                doc_id,
                len(words),
                len(hit_positions),
                list(spans),
                sorted(matched_ids - {None}),
            )
        )
    return sorted(rows)


def found(spark, texts, items, **options):
    return sorted(
        find_contamination(
            documents(spark, texts), small_table(spark, items, ITEM_SCHEMA), **options
        ).collect()
    )


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    hashes = np.random.default_rng(1).integers(-(2**63), 2**63, 50_000)
    bloom_filter = build_bloom_filter(
        small_table(spark, list(zip(hashes[:1000].tolist())), "h BIGINT"), "h"
    ).value
    hit_indices = probe_bloom_filter(bloom_filter, hashes)
    assert list(hit_indices[:1000]) == list(range(1000)) and len(hit_indices) < 1010


@pytest.mark.parametrize(
    ("window", "filter_words"), [(10, 1 << 20), (4, 1), (2, 1 << 20)]
)
def test_small_vocabulary_matches_brute_force_even_with_saturated_bloom_filter(
    at_scale, monkeypatch, window, filter_words
):
    monkeypatch.setattr("reelrate.llm.bloom._MOST_WORDS", filter_words)
    rng = random.Random(window)

    def make_text(n_words, vocabulary):
        return "".join(
            rng.choice(vocabulary) + rng.choice([" ", "_", ".\n"])
            for _ in range(n_words)
        )

    items = [
        (item_id, make_text(rng.randrange(6, 30), ["a", "B", "b"]))
        for item_id in range(25)
    ]
    items += [
        (30, "x"),
        (31, "y É"),
        (32, "y y é"),
        *((40 + i, random_text(rng, 12)) for i in range(9)),
    ]
    texts = [
        make_text(rng.randrange(50), ["A", "a", "b"] * 9 + ["x", "y", "É", "é"])
        for _ in range(200)
    ]
    texts += [f"{random_text(rng, 3)} {passage}" for _, passage in items]
    assert found(at_scale, texts, items, window=window) == brute_force_contamination(
        enumerate(texts), items, window
    )


def test_handles_null_empty_short_split_and_very_long_texts_and_edge_case_items(spark):
    rng = random.Random(2)
    passage = random_text(rng, 14).split()
    long_text = random_text(rng, 200_000)
    items = [
        (2, " ".join(passage)),
        (10, " ".join(passage[4:])),
        (10, "second text"),
        (10, "second text"),
    ]
    items += [(None, "no id"), (3, None), (4, ""), (5, "?!"), (6, long_text[-30_000:])]
    texts = [
        None,
        "",
        "...",
        " ".join(passage[:9]),
        " ".join(passage[9:]),
        "No, ID! second",
        "text",
    ]
    texts += [
        "-".join(passage[:10]),
        f"{long_text} {' '.join(passage)}",
        f"{' '.join(passage)} second text",
    ]
    rows = found(spark, texts, items)
    assert rows == brute_force_contamination(enumerate(texts), items)
    assert [row.item_ids for row in rows if row.n_hit] == [[], [2], [2, 6, 10], [2, 10]]


def test_phrase_shared_by_all_items_and_documents_is_not_a_join_key(
    at_scale, monkeypatch
):
    candidate_counts = []
    original_verified = contamination._verified

    def spy_verified(occurrences, prefixes):
        candidate_counts.append(occurrences.join(prefixes, "shingle").count())
        return original_verified(occurrences, prefixes)

    monkeypatch.setattr(contamination, "_verified", spy_verified)
    shared_prefix = "which one of the following statements is true of"
    items = [(item_id, f"{shared_prefix} n{item_id}") for item_id in range(200)]
    texts = [f"{shared_prefix} n{doc_id}" for doc_id in range(600)]
    assert found(at_scale, texts, items) == brute_force_contamination(
        enumerate(texts), items
    )
    assert candidate_counts == [200]


def test_passage_in_half_the_documents_does_not_cause_task_skew(at_scale, tmp_path):
    at_scale.conf.set("spark.sql.shuffle.partitions", "16")
    docs = at_scale.range(20_000).selectExpr(
        "id AS doc_id", "concat(id, if(id % 2 = 0, ' a b c d', '')) AS text"
    )
    items = small_table(
        at_scale, [(1, "a b c d"), (2, "A, B, C, D"), (3, "b c e")], ITEM_SCHEMA
    )
    with measured(at_scale, tmp_path / "log") as metrics:
        rows = sorted(find_contamination(docs, items).collect())
    assert rows == [
        (doc_id, 1, 0, [], []) if doc_id % 2 else (doc_id, 5, 4, [(1, 5)], [1, 2])
        for doc_id in range(20_000)
    ]
    assert max(map(max, metrics.received.values())) < 5000


def test_hot_phrase_and_window_in_benchmark_do_not_cause_task_skew(at_scale, tmp_path):
    at_scale.conf.set("spark.sql.shuffle.partitions", "16")
    items = at_scale.range(24_000).selectExpr(
        "id AS item_id", "concat('a b c ', if(id % 2 = 0, 0, id)) AS text"
    )
    docs = documents(at_scale, ["a b c 0 " * 300, "a b c 7", "a b c"])
    with measured(at_scale, tmp_path / "log") as metrics:
        rows = sorted(
            find_contamination(docs, items)
            .select("doc_id", "n_hit", "item_ids")
            .collect()
        )
    assert rows == [(0, 1200, list(range(0, 24_000, 2))), (1, 4, [7]), (2, 0, [])]
    assert max(map(max, metrics.received.values())) < 6000


def test_handles_invalid_utf8_null_and_duplicate_ids_column_collisions_and_empty_inputs(
    spark,
):
    # Both distinct texts are intentionally invalid UTF-8.
    rows = [(1, b"a \xff b"), (1, b"a \xff b"), (2, b"a \xfe b"), (None, b"a \xff b")]
    docs = small_table(spark, rows, "doc_id INT, raw BINARY").selectExpr(
        "*", "string(raw) AS text", "0 AS n_hit"
    )
    items = docs.where("doc_id = 1").selectExpr(
        "'q1' AS item_id", "text", "0 AS words", "doc_id"
    )
    assert sorted(find_contamination(docs, items).collect()) == [
        (1, 3, 3, [(0, 3)], ["q1"]),
        (2, 3, 0, [], []),
    ]
    assert sorted(find_contamination(docs, items.limit(0)).collect()) == [
        (1, 3, 0, [], []),
        (2, 3, 0, [], []),
    ]
    assert find_contamination(docs.limit(0), items).collect() == []


def test_remove_spans_preserves_surrounding_text(spark):
    docs = documents(
        spark, ["Ça va. ONE, two! Fine: one two", "one two", "one Two.", None, "Clean."]
    )
    docs_with_spans = docs.join(
        find_contamination(docs, small_table(spark, [(1, "one two")], ITEM_SCHEMA)),
        "doc_id",
    )
    cleaned_rows = docs_with_spans.select(
        "doc_id", remove_spans("text", "spans")
    ).collect()
    assert [text for _, text in sorted(cleaned_rows)] == [
        "Ça va. ! Fine: ",
        "",
        ".",
        None,
        "Clean.",
    ]


def test_query_matches_brute_force(spark, medium_dir):
    items = pd.read_parquet(f"{medium_dir}/benchmark.parquet")[
        ["item_id", "text"]
    ].itertuples(index=False)
    expected = [
        (
            doc_id,
            n_words,
            n_hit,
            len(ids),
            sha256(",".join(sorted(map(str, ids))).encode()).hexdigest(),
            n_hit > 0,
        )
        for doc_id, n_words, n_hit, _, ids in brute_force_contamination(
            read_texts(medium_dir).items(), items
        )
    ]
    assert (
        any(row[-1] for row in expected)
        and sorted(benchmark_contamination(spark, medium_dir).collect()) == expected
    )
