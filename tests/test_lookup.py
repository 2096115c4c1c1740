"""Tests that lookups return the same rows for every join strategy and spread hot keys across partitions."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from reelrate.operators.frames import small_table
from reelrate.operators.lookup import (
    BROADCAST_BYTES_SETTING,
    Dimension,
    attach,
    skew_aware_join,
    measure_bytes,
)

N_ROWS = 30_000


def make_skewed_df(session):
    """Return a skewed DataFrame (a third duplicates of key 7, a third null keys), a lookup dict and its dimension."""
    df = session.range(N_ROWS, numPartitions=12).selectExpr(
        "CASE id % 3 WHEN 0 THEN 7 WHEN 1 THEN id % 50 END AS k"
    )
    names = {key: f"name {key}" for key in [None, *range(40)]}
    return (
        df,
        names,
        Dimension(small_table(session, list(names.items()), "k INT, name STRING"), "k"),
    )


@pytest.mark.parametrize("session", ["spark", "at_scale"])
@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_each_join_type_matches_dict_lookup(request, session, how):
    df, names, dimension = make_skewed_df(request.getfixturevalue(session))
    keys = [key for (key,) in df.collect()]
    expected = {
        "left": [(key, names.get(key)) for key in keys],
        "inner": [(key, names[key]) for key in keys if key in names],
        "left_semi": [(key,) for key in keys if key in names],
        "left_anti": [(key,) for key in keys if key not in names],
    }
    assert Counter(attach(df, dimension, how=how).collect()) == Counter(expected[how])


def test_duplicate_hot_key_rows_are_spread_across_partitions(at_scale):
    at_scale.conf.set("spark.sql.shuffle.partitions", "32")
    df, _, dimension = make_skewed_df(at_scale)
    partition_sizes = (
        attach(df, dimension)
        .select(F.spark_partition_id().alias("task"), "name")
        .toPandas()
        .task.value_counts()
    )
    assert partition_sizes.max() < N_ROWS / 5


def test_hot_key_from_single_input_partition_is_spread_across_partitions(at_scale):
    at_scale.conf.set("spark.sql.shuffle.partitions", "32")
    df = at_scale.range(N_ROWS, numPartitions=3).selectExpr(
        f"if(id < {N_ROWS // 3}, 7, id) AS k", "id"
    )
    partition_sizes = (
        attach(df, make_skewed_df(at_scale)[2])
        .withColumn("task", F.spark_partition_id())
        .toPandas()
        .task.value_counts()
    )
    assert partition_sizes.max() < N_ROWS / 10


def test_dimension_is_broadcast_only_within_size_threshold(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "1")
    df = session.range(100).selectExpr(
        "id", "repeat('x', 1000) AS text", "array_repeat(1D, 100) AS numbers"
    )
    size_bytes = measure_bytes(df)
    assert 180_000 < size_bytes < 200_000
    session.conf.set(BROADCAST_BYTES_SETTING, size_bytes)
    assert Dimension(df, "id").broadcast_side is not None
    session.conf.set(BROADCAST_BYTES_SETTING, size_bytes - 1)
    assert Dimension(df, "id").broadcast_side is None


def test_measure_bytes_includes_strings_in_arrays(spark):
    df = small_table(
        spark, [(["x" * 5000, None, "y" * 5000],), (None,)], "words ARRAY<STRING>"
    )
    assert 10_000 < measure_bytes(df) < 10_200


def test_skew_aware_join_emits_each_match_once_and_drops_null_keys(at_scale):
    df, names, dimension = make_skewed_df(at_scale)
    duplicate_keys_df = dimension.rows.union(
        dimension.rows.withColumn("name", F.upper("name"))
    )
    keys = [key for (key,) in df.collect() if key is not None and key in names]
    expected = Counter(
        (key, name) for key in keys for name in (names[key], names[key].upper())
    )
    assert Counter(skew_aware_join(df, duplicate_keys_df, "k").collect()) == expected


@pytest.mark.parametrize(
    ("how", "matched"), [("left_semi", True), ("left_anti", False)]
)
def test_semi_and_anti_joins_are_exact_despite_bitmap_collisions(
    at_scale, monkeypatch, how, matched
):
    monkeypatch.setattr("reelrate.operators.lookup._FILTER_WORDS", 4)
    multiples_of_three = Dimension(
        at_scale.range(0, 900, 3).selectExpr("int(id) AS id"), "id"
    )
    actual = multiples_of_three.sieve(at_scale.range(900), how)
    assert sorted(actual.collect()) == [
        (n,) for n in range(900) if (n % 3 == 0) == matched
    ]


def test_empty_join_inputs(at_scale):
    df, _, dimension = make_skewed_df(at_scale)
    assert attach(df.where("k < 0"), dimension).count() == 0
    assert (
        attach(df, Dimension(dimension.rows.where("k < 0"), "k"))
        .where("name IS NULL")
        .count()
        == N_ROWS
    )
