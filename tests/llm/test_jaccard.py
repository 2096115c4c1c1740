"""Test the Jaccard similarity join and connected components against a brute-force all-pairs comparison."""

from __future__ import annotations

import random
import re
from collections import Counter
from fractions import Fraction
from itertools import combinations, pairwise

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from reelrate.llm import jaccard as join
from reelrate.llm.components import connected_components
from reelrate.llm.jaccard import (
    group_near_duplicates,
    overlap_bound,
    find_similar_pairs,
)
from reelrate.llm.queries import text_near_duplicates
from reelrate.llm.shared_hashes import count_shared_hashes
from reelrate.llm.shingles import build_rare_first_sets, shingle_sets
from reelrate.operators.frames import small_table
from reelrate.storage.scratch import ScratchSpace
from tests.llm.corpus import (
    index_by_id,
    documents,
    random_text,
    smallest_reachable,
    read_texts,
)
from tests.work import measured


def shingles(text: str | None, n: int) -> set[tuple[bytes, ...]]:
    words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
    return {
        tuple(words[start : start + n])
        for start in range(max(len(words) - n + 1, bool(words)))
    }


def brute_force_clusters(
    texts: dict[int, str | None], n: int = 5, threshold_percent: int = 80
):
    sets = {doc_id: shingles(text, n) for doc_id, text in texts.items()}
    edges = {}
    for (left_id, x), (right_id, y) in combinations(sorted(sets.items()), 2):
        if (overlap := len(x & y)) and 100 * overlap >= threshold_percent * (
            len(x) + len(y) - overlap
        ):
            edges[left_id, right_id] = overlap / (len(x) + len(y) - overlap)
    components = smallest_reachable(sets, edges)
    return {
        doc_id: (
            doc_id,
            len(sets[doc_id]),
            components[doc_id],
            components[doc_id] == doc_id,
        )
        for doc_id in sets
    }, edges


def collect_rows_by_id(df):
    return {doc_id: tuple(row) for doc_id, row in index_by_id(df).items()}


def make_near_duplicate_texts(seed: int) -> list[str]:
    """Generate texts by applying a few edits to earlier ones, so many pairs are near the similarity threshold."""
    rng = random.Random(seed)
    footer = random_text(rng, 25)
    texts = [f"{random_text(rng, size)} {footer}" for size in (2, 5, 30, 60, 120)]
    while len(texts) < 400:
        words = rng.choice(texts).split()
        for _ in range(rng.randrange(4)):
            start = rng.randrange(len(words))
            words[start : start + rng.randrange(3)] = random_text(
                rng, rng.randrange(3)
            ).split()
        texts.append(" ".join(words))
    rng.shuffle(texts)
    return texts


def make_dense_clusters(cluster_size: int) -> tuple[list[str], list[str]]:
    """Return six passages and a near-duplicate cluster per combination of five, with no cross-cluster matches."""
    rng = random.Random(4)
    passages = [random_text(rng, 60) for _ in range(6)]
    base_texts = [" ".join(subset) for subset in combinations(passages, 5)]
    return passages, [
        f"{text} {random_text(rng, 1 + i % 3)} n{i}"
        for text in base_texts
        for i in range(cluster_size)
    ]


@settings(deadline=None, database=None)
@given(st.sets(st.integers(0, 40)), st.sets(st.integers(0, 40)))
def test_suffix_filter_never_underestimates_overlap_and_tightens_with_depth(
    left, right
):
    bounds = [
        overlap_bound(np.array(sorted(left)), np.array(sorted(right)), depth)
        for depth in range(8)
    ]
    assert bounds == sorted(bounds, reverse=True)
    assert bounds[-1] == len(left & right)


def test_connected_components_of_long_chain_star_and_cycles(spark):
    chain = random.Random(1).sample(range(-100, 200), 300)
    edges = [
        *pairwise(chain),
        *((1500, leaf) for leaf in range(1000, 2000)),
        (7000, 7000),
        (8001, 8000),
        (8000, 8001),
    ]
    expected = smallest_reachable({node for edge in edges for node in edge}, edges)
    actual = connected_components(
        small_table(spark, edges, "a BIGINT, b BIGINT")
    ).collect()
    assert sorted(map(tuple, actual)) == sorted(
        (node, root) for node, root in expected.items() if node != root
    )


def test_groups_match_brute_force_with_hot_shingles_and_no_broadcasts(at_scale):
    texts = make_near_duplicate_texts(1)
    actual = group_near_duplicates(documents(at_scale, texts).repartition(3))
    assert collect_rows_by_id(actual) == brute_force_clusters(dict(enumerate(texts)))[0]


@pytest.mark.parametrize("percent", [5, 50, 80])
def test_finds_all_pairs_when_unshared_shingles_have_lowest_hashes(spark, percent):
    rng, texts = random.Random(percent), []
    for pair_id in range(150):
        words = [f"p{pair_id}w{i}" for i in range(rng.randint(1, 60))]
        words = [
            words[index]
            for index in np.argsort(np.concatenate(shingle_sets(pa.array(words), 1)))
        ]
        n_unshared = len(words) * (100 - percent) // 100
        n_left_only = rng.randint(0, n_unshared)
        texts += [
            " ".join(words[:n_left_only] + words[n_unshared:]),
            " ".join(words[n_left_only:]),
        ]
    actual = group_near_duplicates(
        documents(spark, texts), n=1, threshold=percent / 100
    )
    assert [row[2] for _, row in sorted(collect_rows_by_id(actual).items())] == [
        doc_id - doc_id % 2 for doc_id in range(300)
    ]


def measure_shuffles(docs, log_dir):
    with measured(docs.sparkSession, log_dir) as metrics, ScratchSpace(
        docs.sparkSession
    ) as scratch:
        n_sets = build_rare_first_sets(docs, 1, Fraction(4, 5), scratch)[1].count()
    return metrics, n_sets


def test_shuffles_no_shingles_for_exact_duplicates_and_only_a_subset_for_unrelated_texts(
    spark, tmp_path
):
    texts = [" ".join(f"t{text_id}w{i}" for i in range(20_000)) for text_id in range(5)]
    metrics, n_sets = measure_shuffles(documents(spark, texts * 10), tmp_path / "log")
    assert n_sets == 0 and metrics.bytes_shuffled < 0.3 * 8 * 5 * 20_000


@pytest.mark.parametrize("fan_out_bits", [12, 4, 2])
def test_finds_all_shared_hashes_with_bounded_shuffle_records_at_any_fan_out(
    at_scale, monkeypatch, tmp_path, fan_out_bits
):
    monkeypatch.setattr("reelrate.llm.shared_hashes._FAN_OUT_BITS", fan_out_bits)
    monkeypatch.setattr("reelrate.llm.shared_hashes._HASHES_PER_BUCKET", 400)
    rng = np.random.default_rng(5)
    hash_pool = rng.integers(0, 2**56, 60_000)
    sets = {
        doc_id: np.unique(
            [*hash_pool[: doc_id % 3], *rng.choice(hash_pool, doc_id % 50)]
        ).astype(int)
        for doc_id in range(-900, 900)
    }
    doc_counts = Counter(np.concatenate(list(sets.values())))
    doc_hashes = small_table(
        at_scale,
        [(doc_id, hashes.tobytes()) for doc_id, hashes in sets.items()],
        "doc_id BIGINT, hashes BINARY",
    )
    with measured(at_scale, tmp_path / "log") as metrics:
        actual = Counter(
            dict(count_shared_hashes(doc_hashes, doc_counts.total()).collect())
        )
    expected = Counter(
        doc_id
        for doc_id, hashes in sets.items()
        for value in hashes
        if doc_counts[value] > 1
    )
    assert actual >= expected and (actual - expected).total() < doc_counts.total() / 100
    *records_per_level, _ = (
        records for _, records in sorted(metrics.shuffled.items()) if records
    )
    assert (
        len(records_per_level) == -(-7 // fan_out_bits)
        and max(records_per_level) <= 2**7 * 2**fan_out_bits
    )


def test_shingle_shared_by_all_documents_does_not_cause_task_skew(at_scale, tmp_path):
    at_scale.conf.set("spark.sql.shuffle.partitions", "32")
    at_scale.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "2")
    text_expr = "concat_ws(' ', 'common', id, transform(sequence(1, 8), n -> concat(id div 2, '.', n))) AS text"
    metrics, n_sets = measure_shuffles(
        at_scale.range(8000).selectExpr("id AS doc_id", text_expr), tmp_path / "log"
    )
    assert n_sets == 8000 and max(map(max, metrics.received.values())) < 8000


def test_separates_dense_clusters_just_below_threshold_with_linear_comparisons(
    at_scale, monkeypatch
):
    pair_counts = []
    original_with_overlap = join._with_overlap

    def spy_with_overlap(pairs, *args):
        pair_counts.append(pairs.count())
        return original_with_overlap(pairs, *args)

    monkeypatch.setattr(join, "_with_overlap", spy_with_overlap)
    _, texts = make_dense_clusters(150)
    actual = collect_rows_by_id(group_near_duplicates(documents(at_scale, texts)))
    assert all(
        component == doc_id - doc_id % 150
        for doc_id, _, component, _ in actual.values()
    )
    assert sum(pair_counts) < 10 * len(texts)


def test_dense_clusters_merge_through_non_hub_members(at_scale):
    def make_text(*ranges: range) -> str:
        return " ".join(f"w{word_id}" for word_ids in ranges for word_id in word_ids)

    left, right = range(100), range(16, 116)
    texts = [
        f"{make_text(word_ids)} own{word_ids.start}x{i}"
        for word_ids in (left, right)
        for i in range(20)
    ]
    texts += [f"{make_text(range(7, 100), range(200, 207))} left{i}" for i in range(2)]
    texts += [
        f"{make_text(range(16, 109), range(200, 207))} right{i}" for i in range(2)
    ]
    # Add each word shared by the clusters as its own document, so that word's hub matches no other document.
    texts += make_text(range(16, 100), range(200, 207)).split()
    expected = brute_force_clusters(dict(enumerate(texts)), n=1)[0]
    assert expected[39][2] == 0
    assert (
        collect_rows_by_id(group_near_duplicates(documents(at_scale, texts), n=1))
        == expected
    )


def test_returns_each_similar_pair_of_distinct_sets_exactly_once(spark):
    texts = make_near_duplicate_texts(2)
    pairs, members = find_similar_pairs(documents(spark, texts), n=3, threshold=0.65)
    edges = brute_force_clusters(dict(enumerate(texts)), 3, 65)[1]
    representatives = smallest_reachable(
        range(len(texts)), [pair for pair, jaccard in edges.items() if jaccard == 1]
    )
    assert {
        doc_id: row.representative for doc_id, row in index_by_id(members).items()
    } == representatives
    expected = [
        (*pair, jaccard)
        for pair, jaccard in edges.items()
        if all(representatives[doc_id] == doc_id for doc_id in pair)
    ]
    assert sorted(map(tuple, pairs.collect())) == sorted(expected)


def test_handles_null_blank_short_at_threshold_and_very_long_texts(spark):
    words = [f"w{i}" for i in range(20)]
    long_text = random_text(random.Random(3), 300_000)
    at_threshold = " ".join(words[:8])
    below_threshold = " ".join(words[10:17])
    texts = [
        None,
        None,
        "",
        " \t\n",
        "One two",
        "oNE\x0b two ",
        "É",
        "é",
        "a b",
        "a b",
        "x " * 50,
        "x " * 5,
    ]
    texts += [
        at_threshold,
        f"{at_threshold} end",
        below_threshold,
        f"{below_threshold} end",
        long_text,
        f"{long_text} end",
    ]
    actual = collect_rows_by_id(group_near_duplicates(documents(spark, texts)))
    assert actual == brute_force_clusters(dict(enumerate(texts)))[0]
    assert [doc_id for doc_id, row in sorted(actual.items()) if not row[3]] == [
        5,
        11,
        13,
        17,
    ]


def test_handles_null_and_duplicate_ids_column_collisions_and_empty_input(spark):
    rows = [
        (4, "a b", 1, 1),
        (4, "a b", 1, 1),
        (None, "a b", 1, 1),
        (9, "a b", None, None),
    ]
    docs = small_table(
        spark, rows, "doc_id INT, text STRING, component_id INT, tokens INT"
    )
    assert collect_rows_by_id(group_near_duplicates(docs)) == {
        4: (4, 1, 4, True),
        9: (9, 1, 4, False),
    }
    assert group_near_duplicates(docs.limit(0)).collect() == []


def test_query_matches_brute_force(spark, small_dir):
    assert (
        collect_rows_by_id(text_near_duplicates(spark, small_dir))
        == brute_force_clusters(read_texts(small_dir))[0]
    )
