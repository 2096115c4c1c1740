"""Tests that a model family with a grid of user effects matches separate fits without hash-aggregating the grid."""

import numpy as np
import pytest

from reelrate.models.family import ModelFamily, ModelSpec
from tests.wide_votes import residuals, make_wide_ratings, max_sums_per_key
from tests.work import measured


def test_user_effect_grid_avoids_hash_aggregation_by_user(
    at_scale, tmp_path, monkeypatch
):
    monkeypatch.setattr("reelrate.operators.packs._ROWS_PER_RUN", 50)
    (train_df, train_pdf), (test_df, test_pdf) = make_wide_ratings(
        at_scale
    ), make_wide_ratings(at_scale, seed=1, n_rows=500)
    keys = ("movie_id", "user_id", "slot")
    specs = [
        ModelSpec(keys[:n_keys], penalty) for n_keys in range(4) for penalty in range(9)
    ]
    with measured(at_scale, tmp_path / "log") as metrics:
        actual = ModelFamily(train_df, specs).errors(test_df, by=["slot"]).collect()
    assert len(actual) == 3 * len(specs)
    for slot, spec_index, n_rows, n_scored, rmse, penalty in actual:
        errors = residuals(
            train_pdf, test_pdf[test_pdf.slot == slot], specs[spec_index].keys, penalty
        )
        assert (n_rows, n_scored, rmse) == (
            len(errors),
            errors.count(),
            pytest.approx(np.sqrt((errors**2).mean()), 1e-12),
        )
    assert max_sums_per_key(metrics, "user_id") == 0
