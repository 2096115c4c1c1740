"""Tests that approximate aggregates stay within their error bounds of the exact results."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from reelrate import sql_fragments as sql
from reelrate.analysis.sketches import (
    approximate_quantiles,
    estimate_audience,
    find_heavy_hitters,
)
from reelrate.plans.reports import approx_audience_by_genre
from reelrate.queries.errors import RESIDUAL_PROBABILITIES, approx_residual_quantiles
from tests.compare import run_sql

GENRE_RATINGS = f"(SELECT *, unnest({sql.GENRE_SET}) AS genre FROM {sql.with_features('ratings')} WHERE rated_at IS NOT NULL)"
EXACT_COUNTS_SQL = "count(*) AS n, count(DISTINCT user_id) AS users, count(DISTINCT movie_id) AS movies"


def assert_close_counts(estimates_df, exact_counts):
    expected = {tuple(row.values())[:-3]: row for row in exact_counts.to_pylist()}
    actual = {tuple(row)[:-3]: row for row in estimates_df.collect()}
    assert actual.keys() == expected.keys()
    for key, row in expected.items():
        assert actual[key].n_rows == row["n"]
        assert actual[key].approx_users == pytest.approx(row["users"], rel=0.05, abs=2)
        assert actual[key].approx_movies == pytest.approx(
            row["movies"], rel=0.05, abs=2
        )


@pytest.mark.parametrize("tables", ["odd_dir", "medium_dir"])
def test_audience_estimates_are_accurate_per_year_overall_and_for_year_range(
    request, spark, tmp_path, tables
):
    data_dir = request.getfixturevalue(tables)
    exact_sql = f"SELECT genre, rating_year, {EXACT_COUNTS_SQL} FROM {GENRE_RATINGS} GROUP BY genre, ROLLUP (rating_year)"
    assert_close_counts(
        approx_audience_by_genre(spark, data_dir, str(tmp_path)),
        run_sql(exact_sql, data_dir),
    )

    year_filter = "rating_year BETWEEN 1999 AND 2003"
    exact_sql = f"SELECT genre, {EXACT_COUNTS_SQL} FROM {GENRE_RATINGS} WHERE {year_filter} GROUP BY genre"
    sketches_df = spark.read.parquet(str(tmp_path / "sketches"))
    assert_close_counts(
        estimate_audience(sketches_df.filter(year_filter), "genre"),
        run_sql(exact_sql, data_dir),
    )


@pytest.mark.parametrize("tables", ["odd_dir", "medium_dir"])
def test_residual_quantiles_are_within_rank_error_bound(request, spark, tables):
    data_dir = request.getfixturevalue(tables)
    scored_sql = f"WITH {sql.fit_effects_ctes(sql.TRAIN, sql.MOVIE_USER)} FROM {sql.score_rows(sql.TRAIN, sql.MOVIE_USER)}"
    residuals = np.sort(
        run_sql(
            f"SELECT rating - prediction AS residual FROM ({scored_sql})", data_dir
        )["residual"]
    )
    quantiles = sorted(approx_residual_quantiles(spark, data_dir).collect())
    assert [row.probability for row in quantiles] == list(RESIDUAL_PROBABILITIES)
    for probability, n, value in quantiles:
        assert n == len(residuals)
        min_rank = max(math.floor((probability - 0.001) * n), 1)
        max_rank = min(math.ceil((probability + 0.001) * n) + 1, n)
        assert residuals[min_rank - 1] - 1e-9 <= value <= residuals[max_rank - 1] + 1e-9


def test_finds_heavy_hitters_at_exact_threshold_in_long_tail(spark):
    ratings_df = spark.range(100_000, numPartitions=7).selectExpr(
        "CASE WHEN id % 1000 = 0 THEN -1 WHEN id % 1000 = 1 AND id > 1 THEN -2 ELSE id END AS movie_id",
        "id AS user_id",
    )
    assert find_heavy_hitters(ratings_df).collect() == [("movie", -1, 100)]
    assert find_heavy_hitters(ratings_df.limit(0)).collect() == []


def test_quantile_error_bound_holds_after_merging_many_full_sketches(spark):
    df = spark.range(3_000_000, numPartitions=12)
    value_col = F.col("id").cast("double")
    quantiles = approximate_quantiles(df, value_col, [0.01, 0.5, 0.99]).collect()
    assert [row.value / row.n_values for row in quantiles] == pytest.approx(
        [0.01, 0.5, 0.99], abs=0.001
    )
    assert approximate_quantiles(df.limit(0), value_col, [0.5]).collect() == [
        (0.5, 0, None)
    ]
