"""Tests for embedding deduplication and Hamming search against brute-force pairwise comparison."""

from __future__ import annotations

import math
import random

import numpy as np
import pandas as pd
import pytest

from reelrate.llm import embedding_dedup
from reelrate.llm.embedding_dedup import group_similar_embeddings
from reelrate.llm.hamming_search import find_nearest_codes, sign_code
from reelrate.llm.queries import embedding_near_duplicates, nearest_sign_codes
from reelrate.operators.frames import small_table
from tests.llm.corpus import smallest_reachable
from tests.work import measured

VECTOR_SCHEMA = "vec_id BIGINT, embedding ARRAY<DOUBLE>, label INT"
CODE_SCHEMA = "vec_id BIGINT, code BINARY"


def brute_force_groups(ids, matrix, labels, threshold):
    normalized = matrix / np.linalg.norm(matrix, axis=1, keepdims=True)
    linked = (
        (normalized @ normalized.T >= threshold)
        & (labels[:, None] == labels)
        & ~np.eye(len(ids), dtype=bool)
    )
    roots = smallest_reachable(
        ids, ((ids[src], ids[dst]) for src, dst in np.argwhere(linked))
    )
    return sorted(
        (vec_id, n, roots[vec_id], roots[vec_id] == vec_id)
        for vec_id, n in zip(ids, linked.sum(axis=1))
    )


def brute_force_neighbours(rows, queries, k):
    neighbours = []
    for query_id, code in queries:
        distances = (
            (int.from_bytes(code) ^ int.from_bytes(other)).bit_count()
            for _, other in rows
        )
        nearest = sorted(
            (distance, vec_id)
            for distance, (vec_id, _) in zip(distances, rows)
            if vec_id != query_id
        )
        neighbours += [
            (query_id, rank, vec_id, distance)
            for rank, (distance, vec_id) in enumerate(nearest[:k], 1)
        ]
    return sorted(neighbours)


@pytest.mark.parametrize(
    ("tile_rows", "block_tiles", "sample_rows"),
    [(270, 64, 100), (50, 3, 100), (100, 1, 2)],
)
def test_groups_match_brute_force_across_tiles_with_many_duplicates(
    at_scale, tile_rows, block_tiles, sample_rows
):
    rng = np.random.default_rng(1)
    centres = rng.normal(size=(150, 24)) * 0.85 ** np.arange(24)
    matrix = centres[rng.integers(0, 150, 1800)] + rng.normal(0, 0.1, (1800, 24))
    matrix[:300], matrix[300:600] = matrix[-1], matrix[-2] + rng.normal(
        0, 0.01, (300, 24)
    )
    ids = rng.permutation(1800).tolist()
    labels = rng.integers(0, 4, 1800) // 3
    df = small_table(
        at_scale, list(zip(ids, matrix.tolist(), labels.tolist())), VECTOR_SCHEMA
    )
    actual = group_similar_embeddings(
        df, tile_rows=tile_rows, block_tiles=block_tiles, sample_rows=sample_rows
    )
    assert sorted(actual.collect()) == brute_force_groups(ids, matrix, labels, 0.93)


def test_heavily_duplicated_vector_does_not_skew_tasks(at_scale, tmp_path):
    at_scale.conf.set("spark.sql.shuffle.partitions", "8")
    df = at_scale.range(30_000, numPartitions=4).selectExpr(
        "id AS vec_id",
        "CASE WHEN id = 0 THEN array(1D, 0.1D) WHEN id < 3 THEN array(0D, 1D) WHEN id = 3 THEN array(-1D, 0D)"
        " ELSE array(1D, double(if(id % 2 = 0, '0', '-0'))) END AS embedding",
        "0 AS label",
    )
    with measured(at_scale, tmp_path / "log") as metrics:
        actual = sorted(group_similar_embeddings(df).collect())
    assert actual[:4] == [
        (0, 29_996, 0, True),
        (1, 1, 1, True),
        (2, 1, 1, False),
        (3, 0, 3, True),
    ]
    assert actual[4:] == [(vec_id, 29_996, 0, False) for vec_id in range(4, 30_000)]
    assert max(map(max, metrics.received.values())) < 12_000


def test_cosine_similarity_near_threshold_uses_double_precision(spark):
    rng, rows = np.random.default_rng(2), []
    for pair in range(200):
        (first, orthogonal), cosine = (
            np.linalg.qr(rng.normal(size=(200, 2))).Q.T,
            0.93 + (-1) ** pair * 1e-12,
        )
        second = cosine * first + math.sqrt(1 - cosine**2) * orthogonal
        rows += [(2 * pair, first.tolist(), 0), (2 * pair + 1, second.tolist(), 0)]
    actual = sorted(
        group_similar_embeddings(
            small_table(spark, rows, VECTOR_SCHEMA), tile_rows=64
        ).collect()
    )
    assert [row.n_links for row in actual] == [1, 1, 0, 0] * 100


def test_oversized_vectors_do_not_affect_other_rows_or_tile_width(spark, tmp_path):
    rng = np.random.default_rng(3)
    matrix = rng.normal(size=(300, 3))
    oversized = rng.normal(size=60_000)
    rows = [(vec_id, vector, 1) for vec_id, vector in enumerate(matrix.tolist())]
    rows += [
        (300, oversized.tolist(), 1),
        (301, oversized.tolist(), 2),
        (302, (oversized + 0.1).tolist(), 2),
    ]
    with measured(spark, tmp_path / "log") as metrics:
        actual = sorted(
            group_similar_embeddings(small_table(spark, rows, VECTOR_SCHEMA)).collect()
        )
    assert actual[:300] == brute_force_groups(
        list(range(300)), matrix, np.ones(300), 0.93
    )
    assert actual[300:] == [
        (300, 0, 300, True),
        (301, 1, 301, True),
        (302, 1, 301, False),
    ]
    assert metrics.bytes_shuffled < 5 * 3 * oversized.nbytes


def test_blocking_and_bounding_boxes_reduce_shuffled_tiles(at_scale, monkeypatch):
    replication = []
    original_meetings = embedding_dedup._meetings

    def meetings_spy(tiles, reach):
        replication.append(
            original_meetings(tiles, reach).join(tiles, "block").count() / tiles.count()
        )
        return original_meetings(tiles, reach)

    monkeypatch.setattr(embedding_dedup, "_meetings", meetings_spy)
    rng = np.random.default_rng(4)
    for width, block_tiles in [(64, 1), (64, 8), (3, 1)]:
        matrix = rng.normal(size=(3000, width))
        df = small_table(
            at_scale,
            [(i, vector, 0) for i, vector in enumerate(matrix.tolist())],
            VECTOR_SCHEMA,
        )
        actual = group_similar_embeddings(
            df, 0.9999, tile_rows=50, block_tiles=block_tiles
        )
        assert sorted(actual.collect()) == brute_force_groups(
            list(range(3000)), matrix, np.zeros(3000), 0.9999
        )
    assert replication[1] < replication[0] / 5 and replication[2] < replication[0] / 4


def test_grouping_handles_invalid_and_isolated_vectors_and_tie_at_threshold(spark):
    invalid = [None, [], [0.0, 0.0], [1.0, None], [1.0, math.nan], [1.0, math.inf]]
    rows = [(vec_id, embedding, 1) for vec_id, embedding in enumerate(invalid * 2)]
    rows += [
        (20, [1.0, 2.0], None),
        (21, [1.0, 2.0], None),
        (22, [1.0, 0.0], 1),
        (23, [1.0, 0.0], 2),
    ]
    linked = [(30, [1e200, 0.0, 0.0, 0.0], 1), (31, [1e-200] * 4, 1)]
    df = small_table(
        spark, [*rows, *linked, linked[0], (None, [1.0] * 4, 1)], VECTOR_SCHEMA
    )
    df = df.selectExpr("*", "'clash' AS n_links", "0 AS copies")
    expected = [(vec_id, 0, vec_id, True) for vec_id, _, _ in rows] + [
        (30, 1, 30, True),
        (31, 1, 30, False),
    ]
    assert sorted(group_similar_embeddings(df, threshold=0.5).collect()) == expected
    assert group_similar_embeddings(df.limit(0)).collect() == []


@pytest.mark.parametrize(("width", "cell_rows"), [(3, 20), (17, 1000)])
def test_neighbours_match_brute_force_with_ties_and_many_duplicates(
    at_scale, width, cell_rows
):
    rng = random.Random(width)
    hot_code = rng.getrandbits(8 * width)
    codes = [rng.randbytes(width) for _ in range(600)] + [
        hot_code.to_bytes(width)
    ] * 150
    codes += [
        (hot_code ^ 1 << rng.randrange(8 * width)).to_bytes(width) for _ in range(150)
    ]
    rows = list(zip(rng.sample(range(-2000, 2000), len(codes)), codes))
    queries = [*rows[::15], (5000, rng.randbytes(width))]
    actual = find_nearest_codes(
        small_table(at_scale, rows, CODE_SCHEMA),
        small_table(at_scale, queries, CODE_SCHEMA),
        5,
        cell_rows,
    )
    assert sorted(actual.collect()) == brute_force_neighbours(rows, queries, 5)


def test_oversized_codes_are_searched_exactly_without_padding_other_codes(
    spark, tmp_path
):
    rng = random.Random(5)
    rows, oversized = [
        (i, rng.randbytes(rng.choice([2, 2, 2, 3, 1]))) for i in range(300)
    ], rng.randbytes(7500)
    rows += [
        (300, oversized),
        (301, oversized[:-1]),
        (302, rows[0][1].ljust(7000, b"\0") + b"\1"),
    ]
    df = small_table(spark, rows, CODE_SCHEMA)
    padded = [(vec_id, code.ljust(7500, b"\0")) for vec_id, code in rows]
    with measured(spark, tmp_path / "log") as metrics:
        actual = sorted(
            find_nearest_codes(df, df.where("vec_id % 20 = 0"), 3).collect()
        )
    assert actual == brute_force_neighbours(padded, padded[::20], 3)
    assert metrics.bytes_shuffled < len(rows) * len(oversized)


def test_search_handles_fewer_than_k_rows_nulls_short_codes_duplicates_and_empty_input(
    spark,
):
    rows = [
        (1, b"\0\0"),
        (1, b"\0\0"),
        (2, b"\xff\xff"),
        (3, b"\x80"),
        (4, None),
        (None, b"\0\0"),
    ]
    df = small_table(spark, rows, CODE_SCHEMA).selectExpr(
        "*", "'clash' AS distance", "0 AS parts"
    )
    assert sorted(find_nearest_codes(df, df.where("vec_id IN (1, 4)")).collect()) == [
        (1, 1, 3, 1),
        (1, 2, 2, 16),
    ]
    assert find_nearest_codes(df.limit(0), df.limit(0)).collect() == []


def test_sign_codes(spark):
    embeddings = [
        [1.0, -1.0, 0.0, 2.0, 0.0, 0.0, 0.0, 0.0, 3.0],
        None,
        [],
        [1.0, None],
        [math.nan],
    ]
    df = small_table(
        spark, [(0, embedding, 0) for embedding in embeddings], VECTOR_SCHEMA
    )
    assert [code for (code,) in df.select(sign_code("embedding")).collect()] == [
        b"\x90\x80",
        None,
        None,
        None,
        None,
    ]


def test_queries_match_brute_force(spark, small_dir):
    embeddings = pd.read_parquet(f"{small_dir}/embeddings.parquet")
    ids = embeddings.vec_id.tolist()
    matrix = np.stack(embeddings.embedding).astype(float)
    expected = brute_force_groups(ids, matrix, embeddings.label.to_numpy(), 0.93)
    assert sorted(embedding_near_duplicates(spark, small_dir).collect()) == expected
    rows = list(zip(ids, map(bytes, np.packbits(matrix > 0, axis=1))))
    expected = brute_force_neighbours(
        rows, [row for row in rows if row[0] % 20 == 0], 10
    )
    assert sorted(nearest_sign_codes(spark, small_dir).collect()) == expected
