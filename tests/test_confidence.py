"""Tests for standard errors of tuning curves against a reference jackknife over user groups."""

import numpy as np
import pandas as pd
import pytest

from reelrate.defaults import MOVIE_USER
from reelrate.models.confidence import jackknifed_curve, sweep_with_confidence
from reelrate.operators.frames import small_table
from reelrate.sources.tables import PROBE_RATINGS, RATINGS
from tests.odd_tables import read_rated

GROUP_ERRORS_SCHEMA = "fold INT, penalty DOUBLE, n_scored BIGINT, rmse DOUBLE"


def squared_errors(train, test, penalty):
    residuals = train.rating - train.rating.mean()
    predicted = train.rating.mean()
    for key in MOVIE_USER:
        effects = residuals.groupby(train[key]).sum() / (
            train[key].value_counts() + penalty
        )
        residuals = residuals - train[key].map(effects)
        predicted = predicted + test[key].map(effects)
    return ((predicted - test.rating) ** 2).dropna()


def collect_jackknife_curve(spark, rows):
    return sorted(
        jackknifed_curve(
            small_table(spark, rows, GROUP_ERRORS_SCHEMA), "fold", [0, 1]
        ).collect()
    )


def test_standard_errors_match_reference_jackknife_and_shrink_when_paired(
    spark, small_dir
):
    grid = [0, 2, 4, 6, 5000]
    train = read_rated(small_dir)
    test = read_rated(small_dir, "probe_ratings")
    tables = RATINGS.read(spark, small_dir), PROBE_RATINGS.read(spark, small_dir)
    curve = (
        sweep_with_confidence(*tables, MOVIE_USER, [*grid, 2], n_groups=13)
        .toPandas()
        .sort_values("penalty")
    )

    sq_errors = pd.DataFrame(
        {penalty: squared_errors(train, test, penalty) for penalty in grid}
    )
    groups = test.user_id[sq_errors.index] % 13
    rmse = sq_errors.mean() ** 0.5
    replicates = pd.DataFrame(
        [sq_errors[groups != group].mean() ** 0.5 for group in set(groups)]
    )
    paired_diffs = replicates.sub(replicates[rmse.idxmin()], axis=0)
    expected = {"rmse": rmse, "excess": rmse - rmse.min()}
    for name, values in {
        "standard_error": replicates,
        "excess_error": paired_diffs,
    }.items():
        expected[name] = np.sqrt(
            ((values - values.mean()) ** 2).sum() * (len(values) - 1) / len(values)
        )
    for name, values in expected.items():
        assert list(curve[name]) == pytest.approx(list(values), abs=1e-10), name
    assert list(curve.is_plausible) == list(
        expected["excess"] <= 2 * expected["excess_error"]
    )
    assert (
        list(curve.penalty[curve.is_best]) == [rmse.idxmin()]
        and not curve.is_plausible.iloc[-1]
    )
    assert (curve.excess_error < curve.standard_error / 3).iloc[1:4].all()


def test_tied_penalties_are_all_plausible_and_unscored_groups_are_ignored(spark):
    groups = [(0, 4, 1.0), (1, 4, 3.0), (2, 0, None)]
    rows = [
        (fold, penalty, n, rmse) for fold, n, rmse in groups for penalty in (0.0, 1.0)
    ]
    assert collect_jackknife_curve(spark, rows) == [
        (penalty, 8, 5**0.5, 1, 0, 0, penalty == 0, True) for penalty in (0, 1)
    ]


def test_single_group_has_null_standard_error_and_empty_input_has_null_rmse(spark):
    expected = [
        (0, 5, 2, None, 1, None, False, None),
        (1, 5, 1, None, 0, None, True, None),
    ]
    assert (
        collect_jackknife_curve(spark, [(7, 0.0, 5, 2.0), (7, 1.0, 5, 1.0)]) == expected
    )
    assert collect_jackknife_curve(spark, []) == [
        (penalty, 0, None, None, None, None, False, None) for penalty in (0, 1)
    ]
