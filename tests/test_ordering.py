"""Test running totals, ranks, quantiles, bins and nearest keys against brute force across range partitions."""

import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from reelrate.operators.frames import small_table
from reelrate.operators.histogram import Bins, histogram
from reelrate.operators.nearest import with_nearest
from reelrate.operators.ordering import (
    CHUNK,
    range_partition,
    top_with_ties,
    with_running_totals,
)
from reelrate.operators.quantiles import summarize, value_counts


def column(session, values, schema="x DOUBLE"):
    return small_table(session, [(value,) for value in values], schema)


def test_running_totals_continue_across_range_partitions(at_scale):
    rng = random.Random(1)
    rows = [
        (rng.choice(["hot", "hot", "hot", "cold", None]), position, rng.randrange(9))
        for position in range(400)
    ]
    df = small_table(at_scale, rows, "g STRING, position INT, n INT")
    assert (
        range_partition(df, "g", "position")
        .filter("g = 'hot'")
        .select(CHUNK)
        .distinct()
        .count()
        > 1
    )

    result = with_running_totals(
        df, [F.desc("position")], {"so_far": "n"}, by=["g"]
    ).collect()
    assert len(result) == len(rows)
    for row in result:
        group = [(position, n) for g, position, n in rows if g == row.g]
        assert row.so_far == sum(n for position, n in group if position >= row.position)
        assert row.so_far_total == sum(n for _, n in group)


def test_top_k_includes_ties(spark):
    assert sorted(
        top_with_ties(column(spark, [9, 7, 7, 1], "n BIGINT"), 2, "n").collect()
    ) == [(7, 2), (7, 2), (9, 1)]


@pytest.mark.parametrize(
    "values",
    [[1, 2, 3, 4], [2.5], [*np.random.default_rng(1).normal(size=501), *[0.25] * 250]],
)
def test_quartiles_are_exact(at_scale, values):
    summary = summarize(
        value_counts(column(at_scale, [*values, None, None]), ["x"]), ["x"]
    ).first()
    assert (summary.n_values, summary.n_missing) == (len(values), 2)
    actual = [
        summary.min_value,
        summary.q1,
        summary.q2,
        summary.q3,
        summary.max_value,
        summary.mean_value,
    ]
    assert actual == pytest.approx(
        [*np.quantile(values, [0, 0.25, 0.5, 0.75, 1]), np.mean(values)], abs=1e-12
    )


def test_summarize_returns_row_for_empty_measure(spark):
    assert summarize(value_counts(column(spark, []), ["x"]), ["x"]).collect() == [
        ("x", 0, 0, *[None] * 6)
    ]


@pytest.mark.parametrize(
    ("values", "bins", "expected"),
    [
        ([0, 2.5, 2.6, 17, None], Bins(width=5), {0: 2, 1: 1, 2: 0, 3: 1}),
        ([2.5, 2.6], Bins(width=5), {1: 2}),
        ([0, 0.1 + 0.2], Bins(width=0.2), {0: 1, 1: 1}),
        ([-4, 0, 4], Bins(count=5), {-2: 1, -1: 0, 0: 1, 1: 0, 2: 1}),
        ([3, 3], Bins(), {3: 2}),
        ([None], Bins(), {}),
    ],
)
def test_bins_are_right_closed_and_include_lowest_edge(spark, values, bins, expected):
    assert (
        dict(histogram(column(spark, values), "x", bins).select("bin", "n").collect())
        == expected
    )


def test_histogram_fills_empty_bins_up_to_extreme_outlier(spark):
    histogram_df = histogram(column(spark, [0, 250_000]), "x", Bins(width=1))
    assert histogram_df.selectExpr(
        "count(*)", "count(DISTINCT bin)", "sum(n)"
    ).first() == (250_001, 250_001, 2)


@pytest.mark.parametrize("most_inlined", [0, 1000])
@pytest.mark.parametrize(
    "known",
    [[1, 3, 3, 10, None], random.Random(2).sample(range(-100, 300), 25), [None]],
)
def test_nearest_key(at_scale, known, most_inlined):
    query_keys = [None, 2, 2, *range(-150, 350)]
    candidate_keys = [key for key in known if key is not None]

    def find_nearest(query_key):
        return (
            None
            if query_key is None
            else min(
                candidate_keys,
                key=lambda key: (abs(key - query_key), key),
                default=None,
            )
        )

    actual = with_nearest(
        column(at_scale, query_keys, "k INT"),
        column(at_scale, known, "k INT"),
        "k",
        "m",
        most_inlined,
    )
    assert Counter(actual.collect()) == Counter(
        (query_key, find_nearest(query_key)) for query_key in query_keys
    )
