"""Tests for stratified sampling, cold-start handling and minimum support filters."""

import hashlib
import math
import random
from collections import Counter
from fractions import Fraction

import duckdb
import numpy as np
import pandas as pd
import pytest

from reelrate.operators.coverage import keep_known, rows_not_in
from reelrate.operators.frames import small_table
from reelrate.operators.lookup import Dimension, FactTable
from reelrate.operators.sampling import (
    deal_at_random,
    assign_stratified_folds,
    stratified_sample,
    stratified_sample_by_md5,
)
from reelrate.operators.support import group_means
from reelrate.plans.holdouts import (
    holdout_drop_cold,
    holdout_return_cold,
    holdout_three_way,
    mutual_support_filter,
)
from reelrate.queries.splits import stratified_folds, stratified_split
from reelrate.sources.tables import RATINGS, VOTE_COLUMNS, filter_rated
from reelrate.sql_tickets import with_sampling_hash
from tests.compare import assert_same_table, run_sql, get_reference_sql
from tests.odd_tables import read_rated, write_tables
from tests.work import measured

KEYS = ["movie_id", "user_id", "rating_week", "genres"]


def assign_strata(ratings: pd.Series) -> np.ndarray:
    boundaries = np.unique(ratings.quantile([0, 0.25, 0.5, 0.75, 1]))
    return np.maximum(np.searchsorted(boundaries, ratings), 1)


def assert_exact_stratified_sample(
    result: pd.DataFrame, is_sampled: pd.Series, source: pd.DataFrame, denominator: int
) -> None:
    columns = list(VOTE_COLUMNS)
    actual, expected = (
        pdf[columns].sort_values(columns, ignore_index=True) for pdf in (result, source)
    )
    pd.testing.assert_frame_equal(actual, expected)
    for _, flags in is_sampled.groupby(assign_strata(result.rating)):
        assert flags.sum() == math.ceil(len(flags) / denominator)


def has_known_keys(result: pd.DataFrame, is_sampled: pd.Series) -> pd.Series:
    key_values = result[KEYS].map(repr)
    return pd.concat(
        [key_values[key].isin(key_values[key][~is_sampled]) for key in KEYS], axis=1
    ).all(axis=1)


def test_stratified_split_is_exact_unbiased_and_independent_of_partitioning(
    spark, at_scale, odd_dir
):
    split_df = stratified_split(spark, odd_dir)
    result = split_df.toPandas()
    assert_exact_stratified_sample(result, result.held_out, read_rated(odd_dir), 10)
    assert (result.stratum == assign_strata(result.rating)).all()
    for mask in (
        result.rated_at == 978_307_199,
        result.user_id != 41,
        result.movie_id != 296,
    ):
        assert result.held_out[mask].mean() == pytest.approx(0.1, abs=0.025)

    repartitioned_df = filter_rated(RATINGS.read(at_scale, odd_dir)).repartition(
        5, "rated_at"
    )
    assert Counter(
        stratified_sample(repartitioned_df, "rating", Fraction(1, 10), 1).collect()
    ) == Counter(split_df.collect())
    assert Counter(stratified_split(spark, odd_dir, seed=2).collect()) != Counter(
        split_df.collect()
    )


@pytest.mark.parametrize(
    ("query", "in_all"),
    [
        (stratified_split, 1.1),
        (stratified_folds, 1.1),
        (holdout_return_cold, 1.6),
        (holdout_drop_cold, 2.2),
        (holdout_three_way, 2.2),
    ],
)
def test_rows_are_shuffled_once_without_broadcast_joins(
    at_scale, data_root, tmp_path, query, in_all
):
    with measured(at_scale, tmp_path / "log") as metrics:
        n_rows = query(at_scale, f"{data_root}/sf0.1").toArrow().num_rows
    (_, largest), (_, second_largest) = metrics.shuffled.most_common(2)
    # The remaining shuffles carry counts, distinct key values and, once per key, the sampled fraction of the rows.
    assert (
        largest <= n_rows
        and second_largest < 0.3 * n_rows
        and metrics.shuffled.total() < in_all * n_rows
    )


@pytest.mark.parametrize(
    "query", [stratified_split, holdout_return_cold, holdout_drop_cold]
)
def test_custom_sample_fraction_matches_reference_sql(spark, odd_dir, query):
    statement = (
        get_reference_sql(query)
        .replace("/ 10) AS drawn", "/ 4) AS drawn")
        .replace("/ 5) AS drawn", "/ 4) AS drawn")
    )
    assert_same_table(
        query(spark, odd_dir, share=0.25).toArrow(), run_sql(statement, odd_dir)
    )


def test_sql_sampling_hash_matches_spark_across_string_lengths(spark):
    rows = [
        (-size << 50, size / 7, "aé|中Zq"[size % 5 :] * (size // 5))
        for size in range(70)
    ] + [(None, None, None)]
    df = small_table(spark, rows, "n BIGINT, x DOUBLE, text STRING")
    statement = (
        f"SELECT ticket FROM {with_sampling_hash('given', -7, ['n', 'x'], ['text'])}"
    )
    actual = duckdb.connect().register("given", df.toArrow()).sql(statement).fetchall()
    expected = df.selectExpr("xxhash64(-7, n, x, text, 1L)").collect()
    assert sorted(actual) == sorted(expected)


def test_duplicates_are_counted_and_joined_in_one_shuffle_without_skew(
    at_scale, tmp_path
):
    at_scale.conf.set("spark.sql.shuffle.partitions", "12")
    # A third of the rows are duplicates of one row, another third share its join key, and all others occur twice.
    skewed_df = at_scale.range(90_000, numPartitions=6).selectExpr(
        "if(id % 3 = 2, nullif(id % 45000 % 1000, 5), 7) AS k",
        "if(id % 3 = 0, -1, id % 45000) AS v",
    )
    name_dim = Dimension(
        at_scale.range(900).selectExpr("nullif(id, 5) AS k", "string(id) AS name"), "k"
    )
    with measured(at_scale, tmp_path / "log") as metrics:
        actual = (
            FactTable(skewed_df.dropna())
            .count_copies("n", Dimension(name_dim.rows, "k", never_null=["k"]))
            .collect()
        )
    assert (
        metrics.shuffled.total() < 65_000
        and max(map(max, metrics.received.values())) < 15_000
    )
    name_by_key = dict(name_dim.rows.collect())
    expected = [
        (k, v, name_by_key.get(k), n)
        for (k, v), n in Counter(skewed_df.collect()).items()
    ]
    assert Counter(actual) == Counter(row for row in expected if row[0] is not None)
    assert Counter(
        FactTable(skewed_df).count_copies("n", name_dim).collect()
    ) == Counter(expected)


def test_sample_is_unchanged_when_duplicates_are_exploded_in_chunks(
    spark, odd_dir, monkeypatch
):
    monkeypatch.setattr("reelrate.operators.sampling._COPIES_PER_PIECE", 37)
    assert_same_table(
        stratified_split(spark, odd_dir).toArrow(),
        run_sql(get_reference_sql(stratified_split), odd_dir),
    )


def test_identical_rows_form_single_stratum(at_scale):
    df = at_scale.range(25_000, numPartitions=4).selectExpr(
        "1L AS user_id", "4D AS rating"
    )
    fraction = Fraction(7, 100)
    for sample_df in (
        stratified_sample(df, "rating", fraction, 1),
        stratified_sample_by_md5(df, "rating", fraction, 1, ["user_id"]),
    ):
        assert sorted(sample_df.groupBy("stratum", "drawn").count().collect()) == [
            (1, False, 23_250),
            (1, True, 1_750),
        ]


def test_strata_are_unchanged_for_high_cardinality_labels(spark, monkeypatch):
    df = spark.range(402).selectExpr("id", "sqrt(id % 150) AS rating")
    baseline = sorted(
        stratified_sample_by_md5(df, "rating", Fraction(1, 3), 1, ["id"]).collect()
    )
    assert [row.stratum for row in baseline] == list(
        assign_strata(pd.Series([row.rating for row in baseline]))
    )
    monkeypatch.setattr("reelrate.operators.sampling._MOST_LISTED_COUNTS", 10)
    assert (
        sorted(
            stratified_sample_by_md5(df, "rating", Fraction(1, 3), 1, ["id"]).collect()
        )
        == baseline
    )


def test_md5_sample_selects_lowest_digests(at_scale):
    rng = random.Random(3)
    pdf = pd.DataFrame(
        [(rng.randrange(2000), rng.gauss(3, 1)) for _ in range(3000)],
        columns=["user_id", "rating"],
    )
    pdf["digest"] = [
        hashlib.md5(f"9|{user_id}".encode()).hexdigest() for user_id in pdf.user_id
    ]
    expected = pd.concat(
        stratum.sort_values(["digest", "rating"]).head(math.ceil(len(stratum) / 5))
        for _, stratum in pdf.groupby(assign_strata(pdf.rating))
    )
    df = small_table(
        at_scale, list(pdf.itertuples(index=False)), "user_id BIGINT, rating DOUBLE"
    )
    sample_df = stratified_sample_by_md5(
        df, "rating", Fraction(1, 5), 9, ["user_id"], ["rating"]
    )
    assert sorted(row.rating for row in sample_df.where("drawn").collect()) == sorted(
        expected.rating
    )


def test_cold_start_rows_are_returned_to_training_set(at_scale, odd_dir, tmp_path):
    result = holdout_return_cold(at_scale, odd_dir, str(tmp_path)).toPandas()
    assert_exact_stratified_sample(result, result.drawn, read_rated(odd_dir), 10)
    is_held_out = result.drawn & has_known_keys(result, result.drawn)
    assert (result.split_name == np.where(is_held_out, "validation", "train")).all()
    assert 0 < is_held_out.sum() < result.drawn.sum()
    assert (
        len(pd.read_parquet(tmp_path / "split/split_name=validation"))
        == is_held_out.sum()
    )
    assert (
        len(pd.read_parquet(tmp_path / "split/split_name=train"))
        == (~is_held_out).sum()
    )


def test_splits_are_contiguous_hash_ranges_when_boundaries_share_a_hash_byte(at_scale):
    df = at_scale.range(3000, numPartitions=3).selectExpr(
        "id", "double(id % 7 div 2) AS rating"
    )
    fractions = [
        Fraction(1, 3),
        Fraction(1, 5000),
        Fraction(1, 1000),
        Fraction(1, 1000),
        Fraction(1, 2),
    ]
    split_df = deal_at_random(df, "rating", fractions, 4).selectExpr(
        "*", "xxhash64(4, id, rating, 1L) AS ticket"
    )
    result = split_df.toPandas().sort_values("ticket")
    assert (
        sorted(result.id) == list(range(3000))
        and (result.stratum == assign_strata(result.rating)).all()
    )
    for _, split_ids in result.groupby("stratum").part:
        end_offsets = [
            math.ceil(len(split_ids) * bound) for bound in np.cumsum(fractions)
        ]
        assert list(split_ids) == list(
            np.searchsorted(end_offsets, np.arange(len(split_ids)), "right")
        )


@pytest.mark.parametrize(
    ("n_rows", "sizes"),
    [(0, []), (3, [1, 1, 1]), (20_003, [4000, 4000, 4001, 4001, 4001])],
)
def test_duplicate_rows_are_distributed_evenly_across_folds(spark, n_rows, sizes):
    folds_df = assign_stratified_folds(
        spark.range(n_rows).selectExpr("4D AS rating"), "rating", 5, 1
    )
    assert (
        sorted(size for _, size in folds_df.groupBy("fold").count().collect()) == sizes
    )


@pytest.mark.parametrize("shares", [[], [0.5, 0], [0.7, 0.4], [-0.1]])
def test_rejects_invalid_split_fractions(spark, shares):
    with pytest.raises(ValueError, match="share"):
        deal_at_random(spark.range(1), "id", shares, 1)


def test_tuning_split_does_not_change_test_sample(spark, odd_dir, tmp_path):
    result = holdout_three_way(
        spark, odd_dir, str(tmp_path), tuning_share=0.15, drop_cold=True
    ).toPandas()
    is_sampled = result.drawn_for != "train"
    assert_exact_stratified_sample(result, is_sampled, read_rated(odd_dir), 4)
    assert (
        result.split_name
        == result.drawn_for.where(has_known_keys(result, is_sampled), "dropped")
    ).all()
    assert set(result.split_name) == {"train", "tuning", "test", "dropped"}
    assert (
        len(pd.read_parquet(tmp_path / "split/split_name=tuning"))
        == (result.split_name == "tuning").sum()
    )

    two_way_split = run_sql(get_reference_sql(holdout_return_cold), odd_dir).to_pandas()
    columns = list(VOTE_COLUMNS)
    test_sets = result[result.drawn_for == "test"], two_way_split[two_way_split.drawn]
    pd.testing.assert_frame_equal(
        *(pdf[columns].sort_values(columns, ignore_index=True) for pdf in test_sets)
    )


def test_cold_start_rows_are_dropped(spark, odd_dir):
    result = holdout_drop_cold(spark, odd_dir).toPandas()
    is_sampled = result.split_name != "train"
    assert_exact_stratified_sample(
        result, is_sampled, read_rated(odd_dir, "packaged_ratings"), 5
    )
    assert (
        (result.split_name == "test")
        == (is_sampled & has_known_keys(result, is_sampled))
    ).all()
    assert set(result.split_name) == {"train", "test", "dropped"}


def test_keep_known_checks_keys_independently_and_is_null_safe(spark):
    train_df = small_table(spark, [(1, "a"), (2, None), (2, None)], "k INT, g STRING")
    df = small_table(
        spark, [(1, None), (2, "a"), (2, "a"), (1, "A"), (3, "a")], "k INT, g STRING"
    )
    assert Counter(keep_known(df, train_df, ["k", "g"]).collect()) == {
        (1, None): 1,
        (2, "a"): 2,
    }


def test_rows_not_in_compares_shared_columns_and_preserves_duplicates(spark):
    left_df = small_table(
        spark,
        [(1, None, "x"), (2, "a", "y"), (2, "a", "y")],
        "k INT, g STRING, own STRING",
    )
    right_df = small_table(
        spark, [(1, None, 0), (2, "b", 0)], "k INT, g STRING, other INT"
    )
    assert rows_not_in(left_df, right_df).collect() == [(2, "a", "y")] * 2


def test_rows_not_in_is_null_safe_regardless_of_column_name(spark):
    df = small_table(spark, [(1, None), (None, 2)], "movie_id BIGINT, event_id BIGINT")
    assert rows_not_in(df, df).collect() == []


def test_group_means_enforces_min_ratings_and_min_groups(spark):
    ratings_df = spark.range(99 * 200).selectExpr(
        "id % 99 AS user_id", "if(id = 0, NULL, 3D) AS rating"
    )
    assert group_means(ratings_df, "user_id", min_ratings=200).count() == 98
    assert group_means(ratings_df, "user_id", min_groups=99).count() == 99
    assert group_means(ratings_df, "user_id", min_groups=100).count() == 0


@pytest.mark.parametrize(
    ("session", "minimum"), [("spark", 2), ("at_scale", 2), ("at_scale", 4)]
)
def test_mutual_support_filter_cascades_removals(request, tmp_path, session, minimum):
    core_edges = [(user_id, movie_id) for user_id in range(3) for movie_id in range(3)]
    chain_edges = [(3, 2), (3, 3), (4, 3), (4, 4), (5, 4), (5, 4), (5, 4)]
    ratings = [
        (user_id, movie_id, 3.0, None)
        for user_id, movie_id in core_edges + core_edges[:2] + chain_edges
    ] + [(5, 0, None, 1)]
    data_dir = write_tables(tmp_path / "data", ratings=ratings)
    members_df = mutual_support_filter(
        request.getfixturevalue(session),
        data_dir,
        str(tmp_path / "out"),
        minimum=minimum,
    )
    has_core = minimum <= 3
    assert sorted(members_df.collect()) == [
        (kind, id_, 3) for kind in ("movie", "user") for id_ in range(3) if has_core
    ]
    assert len(pd.read_parquet(tmp_path / "out/ratings")) == (11 if has_core else 0)


def test_mutual_support_filter_matches_iterative_k_core_pruning(spark, small_dir):
    pairs = read_rated(small_dir)[["user_id", "movie_id"]].drop_duplicates()
    while (
        has_low_support := np.minimum(
            *(pairs.groupby(key)[key].transform("size") for key in pairs)
        )
        < 20
    ).any():
        pairs = pairs[~has_low_support]
    expected = {
        (kind, *item)
        for kind in ("user", "movie")
        for item in pairs[f"{kind}_id"].value_counts().items()
    }
    assert (
        expected and set(mutual_support_filter(spark, small_dir).collect()) == expected
    )
