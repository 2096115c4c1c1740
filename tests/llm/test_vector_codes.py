"""Tests for product quantization against a brute-force, pure-integer implementation of Lloyd's algorithm."""

from __future__ import annotations

import math
import random
from hashlib import sha256

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from reelrate.llm import vector_codes
from reelrate.llm.queries import vector_compression
from reelrate.llm.vector_codes import compress_vectors, nearest_entries, reassigned
from reelrate.operators.frames import small_table

VECTOR_SCHEMA = "vec_id BIGINT, embedding ARRAY<DOUBLE>"


def nearest(point, codebook):
    return min(
        (sum((x - y) ** 2 for x, y in zip(point, centroid)), index)
        for index, centroid in enumerate(codebook)
    )


def reference_kmeans(rows, n_subspaces=4, size=256, rounds=4):
    ids, vectors = zip(*sorted(rows))
    width = -(-len(vectors[0]) // n_subspaces)
    quantized = [
        [math.floor(1024 * x) for x in vector] + [0] * n_subspaces * width
        for vector in vectors
    ]
    codebooks, matches = [], []
    for subspace in range(n_subspaces):
        points = [
            vector[subspace * width : (subspace + 1) * width] for vector in quantized
        ]
        codebook = points[:size]
        for _ in range(rounds):
            assignments = [nearest(point, codebook)[1] for point in points]
            for index in set(assignments):
                members = [
                    point
                    for point, cluster in zip(points, assignments)
                    if cluster == index
                ]
                codebook[index] = [
                    sum(values) // len(members) for values in zip(*members)
                ]
        codebooks.append(codebook)
        matches.append([nearest(point, codebook) for point in points])
    encoded = [
        (vec_id, bytes(i for _, i in row), sum(d for d, _ in row))
        for vec_id, row in zip(ids, zip(*matches))
    ]
    return encoded, codebooks


@settings(deadline=None, database=None)
@given(st.integers(0, 10_000), st.floats(0, 1))
def test_incremental_reassignment_matches_full_scan_with_ties(seed, moved_fraction):
    rng = np.random.default_rng(seed)
    points = rng.integers(-2, 3, (60, 2))
    before = rng.integers(-2, 3, (9, 2))
    updates = rng.integers(-2, 3, (9, 2))
    after = np.where(rng.random((9, 1)) < moved_fraction, updates, before)
    index, distance = reassigned(
        points, after, (after != before).any(axis=1), *nearest_entries(points, before)
    )
    assert list(zip(distance, index)) == [nearest(point, after) for point in points]


def test_points_with_unchanged_centroid_are_compared_only_to_moved_centroids(
    monkeypatch,
):
    comparison_counts = []
    points = np.arange(0, 100, 10)[:, None]
    centroids = np.arange(0, 100, 10)[:, None]
    previous_matches = nearest_entries(points, centroids)

    def nearest_entries_spy(queries, candidates):
        comparison_counts.append(len(queries) * len(candidates))
        return nearest_entries(queries, candidates)

    monkeypatch.setattr(vector_codes, "nearest_entries", nearest_entries_spy)
    reassigned(
        points, centroids + (centroids == 30), centroids[:, 0] == 30, *previous_matches
    )
    assert comparison_counts == [1 * 10, 9 * 1]


@pytest.mark.parametrize(
    ("dimension", "spread"), [(8, 0.003), (7, 1.0), (4, 600_000.0)]
)
def test_codes_match_reference_kmeans_with_ties_duplicates_padding_and_large_values(
    at_scale, dimension, spread
):
    rng = random.Random(dimension)
    vectors = [
        [rng.uniform(-spread, spread) for _ in range(dimension)] for _ in range(200)
    ]
    rows = list(zip(rng.sample(range(-500, 500), 300), vectors + [vectors[0]] * 100))
    encoded, codebooks = compress_vectors(
        small_table(at_scale, rows, VECTOR_SCHEMA).repartition(3), size=12, rounds=6
    )
    assert (sorted(encoded.collect()), codebooks.entries.tolist()) == reference_kmeans(
        rows, size=12, rounds=6
    )


def test_compression_handles_invalid_rows_duplicates_column_collisions_and_empty_input(
    spark,
):
    valid = [(1, [0.5, -0.0001, 0.25, 1.0]), (2, [0.0] * 4), (3, [0.0] * 4)]
    invalid = [
        (4, None),
        (5, [1.0, None, 0.0, 0.0]),
        (6, [math.nan] * 4),
        (7, [-math.inf] * 4),
        (None, [1.0] * 4),
    ]
    unencodable = [(-3, []), (-2, [1.0] * 60_000), (-1, [1e30] * 4)]
    df = small_table(spark, [*valid, valid[0], *invalid, *unencodable], VECTOR_SCHEMA)
    df = df.selectExpr(
        "*", "'clash' AS code", "0 AS error", "0 AS row", "7 AS integers"
    )
    encoded, codebooks = compress_vectors(df, keep=["integers"])
    expected = [(vec_id, None, None) for vec_id, _ in unencodable] + reference_kmeans(
        valid
    )[0]
    assert sorted(encoded.collect()) == [
        (vec_id, 7, *rest) for vec_id, *rest in expected
    ]
    assert codebooks.entries[:, 0, 0].tolist() == [512, -1, 256, 1024]
    encoded, codebooks = compress_vectors(df.limit(0))
    assert (encoded.collect(), codebooks.entries.size) == ([], 0)


def test_fitted_codebooks_encode_and_decode_with_reported_error(spark):
    rows = list(enumerate(np.random.default_rng(1).normal(size=(120, 6)).tolist()))
    df = small_table(spark, [*rows, (120, [1.0])], VECTOR_SCHEMA)
    encoded, codebooks = compress_vectors(df, size=16)
    assert sorted(codebooks.encode(df).collect()) == sorted(encoded.collect())
    *decoded, unencodable = sorted(
        encoded.select("vec_id", "error", codebooks.decode("code")).collect()
    )
    assert unencodable == (120, None, None)
    for (_, vector), (_, error, restored) in zip(rows, decoded):
        assert (
            sum(
                (math.floor(1024 * x) - math.floor(1024 * y)) ** 2
                for x, y in zip(vector, restored)
            )
            == error
        )


def test_query_sums_null_labels_as_one_group_and_hashes_codebooks(spark, tmp_path):
    vectors = np.random.default_rng(2).normal(size=(300, 4)).astype(np.float32).tolist()
    labels = [[None, 1, 2][vec_id % 3] for vec_id in range(300)]
    df = small_table(
        spark,
        list(zip(range(300), vectors, labels)),
        "vec_id LONG, embedding ARRAY<FLOAT>, label INT",
    )
    df.write.parquet(str(tmp_path / "embeddings.parquet"))
    encoded, codebooks = reference_kmeans(list(enumerate(vectors)))
    totals = [sum(error for _, _, error in encoded[start::3]) for start in range(3)]
    digest = sha256(
        ",".join(
            str(x) for codebook in codebooks for entry in codebook for x in entry
        ).encode()
    ).hexdigest()
    expected = [
        (vec_id, code.hex(), error, totals[vec_id % 3], digest)
        for vec_id, code, error in encoded
    ]
    assert sorted(vector_compression(spark, str(tmp_path)).collect()) == expected
