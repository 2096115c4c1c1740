"""Tests that cross-validation matches separate fits without hash-aggregating user effects per fold and penalty."""

import numpy as np
import pytest

from reelrate.models.confidence import cross_validate_stratified
from reelrate.models.tuning import cross_validate
from reelrate.operators.sampling import assign_stratified_folds
from tests.wide_votes import out_of_fold_residuals, make_wide_ratings, max_sums_per_key
from tests.work import measured

PENALTY_GRID = [0.0, 0.5, 4.0]


def reference_curve(ratings, folds):
    residuals = {
        penalty: out_of_fold_residuals(ratings, folds, penalty)
        for penalty in PENALTY_GRID
    }
    return [
        (penalty, r.count(), pytest.approx(np.sqrt((r**2).mean()), 1e-12))
        for penalty, r in residuals.items()
    ]


def test_stratified_folds_avoid_wide_hash_aggregate_by_user(spark, tmp_path):
    df = make_wide_ratings(spark)[0].drop("slot")
    with measured(spark, tmp_path / "log") as metrics:
        curve = (
            cross_validate_stratified(df, 3, PENALTY_GRID, seed=2)
            .select("penalty", "n_scored", "rmse")
            .collect()
        )
    folds_pdf = assign_stratified_folds(df, "rating", 3, 2).toPandas()
    assert sorted(curve) == reference_curve(folds_pdf, folds_pdf.fold)
    assert max_sums_per_key(metrics, "user_id") <= 1


def test_id_based_folds_avoid_hash_aggregate_by_user(at_scale, tmp_path, monkeypatch):
    monkeypatch.setattr("reelrate.operators.packs._ROWS_PER_RUN", 50)
    df, pdf = make_wide_ratings(at_scale)
    with measured(at_scale, tmp_path / "log") as metrics:
        curve = (
            cross_validate(df, 5, PENALTY_GRID)
            .select("penalty", "n_scored", "rmse")
            .collect()
        )
    assert sorted(curve) == reference_curve(pdf, (pdf.user_id + pdf.movie_id) % 5)
    assert max_sums_per_key(metrics, "user_id") == 0
