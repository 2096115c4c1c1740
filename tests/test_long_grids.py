"""Tests for penalty grids that exceed the field limit of a single aggregation."""

import numpy as np
import pytest

from reelrate.defaults import FINE_PENALTY_GRID, MOVIE_USER
from reelrate.models.bias import BiasRegressor
from reelrate.models.metrics import error_table, rmse
from reelrate.models.tuning import cross_validate, penalty_sweep
from reelrate.operators.sums import MAX_SUMS, aggregate_sums
from reelrate.sources.tables import PROBE_RATINGS, RATINGS, filter_rated
from tests.work import measured, operators

KEYS = (*MOVIE_USER, "slot")


def votes(spark, data_dir):
    rating_dfs = (
        filter_rated(table.read(spark, data_dir)) for table in (RATINGS, PROBE_RATINGS)
    )
    return [
        df.selectExpr("*", "coalesce(rated_at % 7, 7) AS slot") for df in rating_dfs
    ]


def reference_rmse(train, test, penalty):
    residuals = train.rating - train.rating.mean()
    predictions = train.rating.mean()
    for key in KEYS:
        effects = residuals.groupby(train[key]).sum() / (
            train[key].value_counts() + penalty
        )
        residuals = residuals - train[key].map(effects)
        predictions = predictions + test[key].map(effects)
    return np.sqrt(((predictions - test.rating) ** 2).mean())


def assert_aggregates_use_codegen(metrics):
    codegen_flags = [
        uses_codegen
        for plan in metrics.plans
        for description, uses_codegen in operators(plan)
        if "partial_sum(" in description
    ]
    assert len(codegen_flags) >= 3 and all(codegen_flags)


@pytest.mark.parametrize("count", [1, MAX_SUMS, MAX_SUMS + 1, 500])
def test_aggregate_sums_preserves_order_of_mixed_expressions(spark, count):
    expr_builders = [
        lambda n: ("id * ", n),
        lambda n: ("id + ", n / 2),
        lambda n: (f"nullif({n}, id)",),
    ]
    reference_fns = [
        lambda n, x: x * n,
        lambda n, x: x + n / 2,
        lambda n, x: n * (n != x),
    ]
    kinds = np.random.default_rng(count).integers(0, 3, count)
    summands = [expr_builders[kind](n) for n, kind in enumerate(kinds)]
    divisors = [("count(*) + ", n) for n in range(count)]
    df = spark.range(10, numPartitions=3).selectExpr("id", "nullif(id % 2, 0) AS odd")
    actual = (
        aggregate_sums(df, ["odd"], "sums", summands, divisors, also={"low": "min(id)"})
        .orderBy("low")
        .collect()
    )
    assert [row[:2] for row in actual] == [(None, 0), (1, 1)]
    for _, min_id, sums in actual:
        expected = [
            sum(reference_fns[kind](n, x) for x in range(min_id, 10, 2)) / (5 + n)
            for n, kind in enumerate(kinds)
        ]
        assert sums == pytest.approx(expected)


def test_fine_grid_uses_codegen_and_matches_individual_fits(
    at_scale, odd_dir, tmp_path
):
    at_scale.conf.set("spark.sql.codegen.fallback", "false")
    train, test = votes(at_scale, odd_dir)
    with measured(at_scale, tmp_path / "fine") as fine_metrics:
        curve = (
            penalty_sweep(train, test, KEYS, FINE_PENALTY_GRID)
            .toPandas()
            .sort_values("penalty")
        )
    assert_aggregates_use_codegen(fine_metrics)
    pandas_dfs = train.toPandas(), test.toPandas()
    expected = [reference_rmse(*pandas_dfs, penalty) for penalty in FINE_PENALTY_GRID]
    assert list(curve.penalty) == list(FINE_PENALTY_GRID) and list(
        curve.rmse
    ) == pytest.approx(expected, abs=1e-12)
    assert list(np.flatnonzero(curve.is_best)) == [np.argmin(expected)]
    single_fit_predictions = (
        BiasRegressor(KEYS, FINE_PENALTY_GRID[150]).fit(train).transform(test)
    )
    assert single_fit_predictions.agg(rmse("prediction")).first()[0] == pytest.approx(
        expected[150], abs=1e-12
    )

    with measured(at_scale, tmp_path / "coarse") as coarse_metrics:
        penalty_sweep(train, test, KEYS).collect()
    assert fine_metrics.rows_read == coarse_metrics.rows_read


def test_cross_validation_on_large_grid_matches_subgrids(spark, odd_dir, tmp_path):
    ratings = RATINGS.read(spark, odd_dir)
    grid = FINE_PENALTY_GRID[:110]
    with measured(spark, tmp_path / "log") as metrics:
        full_grid_rmse = dict(
            cross_validate(ratings, 3, grid).select("penalty", "rmse").collect()
        )
    assert_aggregates_use_codegen(metrics)
    subgrid_results = (
        cross_validate(ratings, 3, grid[start::2]).select("penalty", "rmse").collect()
        for start in (0, 1)
    )
    assert full_grid_rmse == pytest.approx(
        dict(row for result in subgrid_results for row in result), abs=1e-12
    )


def test_error_table_for_many_models_has_one_row_per_model_on_empty_input(spark):
    predictions = [("rating + ", float(n)) for n in range(150)]
    errors = error_table(
        spark.range(0).selectExpr("0D AS rating"), predictions, ["true"] * 150
    )
    assert sorted(errors.collect()) == [(n, 0, 0, None) for n in range(150)]
