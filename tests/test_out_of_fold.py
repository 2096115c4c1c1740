"""Tests that out-of-fold effects and trees match reference results, with no per-block hash table of user effects."""

import numpy as np
import pytest

from reelrate.models.ensembles import EnsembleSettings, fit_ensemble
from reelrate.models.slots import SlotModels, kfold_training_slots
from reelrate.operators.lookup import Dimension
from tests.wide_votes import out_of_fold_residuals, make_wide_ratings, max_sums_per_key
from tests.work import measured


def test_out_of_fold_effects_match_reference_without_user_hash_table(
    at_scale, tmp_path, monkeypatch
):
    monkeypatch.setattr("reelrate.operators.packs._ROWS_PER_RUN", 50)
    ratings_df, ratings_pdf = make_wide_ratings(at_scale)
    catalogue = Dimension(
        at_scale.range(500).selectExpr("id AS movie_id", "-id AS negated"), "movie_id"
    )
    with measured(at_scale, tmp_path / "log") as metrics:
        actual = (
            SlotModels(ratings_df, kfold_training_slots(3), [0.0, 2.0])
            .decomposed(2.0, catalogue)
            .toPandas()
        )
    residuals = (
        actual.rating - actual["mean"] - actual.movie_effect - actual.user_effect
    )
    assert sorted(actual[ratings_pdf.columns].values.tolist()) == sorted(
        ratings_pdf.values.tolist()
    )
    assert list(residuals) == pytest.approx(
        list(out_of_fold_residuals(actual, actual.slot, 2.0)), abs=1e-12, nan_ok=True
    )
    assert actual.negated.equals((-actual.movie_id).where(actual.movie_id < 500))
    assert max_sums_per_key(metrics, "user_id") == 0


def test_leaves_on_both_sides_of_split_predict_mean_label(spark):
    columns = (
        "id % 11 AS size",
        "slice(array(0, 2, 1), 1, int(id % 4)) AS flags",
        "xxhash64(id) AS draw",
    )
    df = spark.range(5000).selectExpr(
        *columns, "(id % 11) * (id % 4) + id % 7 AS label"
    )
    model = fit_ensemble(
        df, ["size"], "flags", 3, EnsembleSettings(n_trees=1, depth=4, seed=1, step=1.0)
    )
    leaf_means = (
        df.select("label", model.predict(["size"], "flags").alias("leaf"))
        .toPandas()
        .groupby("leaf")
        .mean()
    )
    assert len(leaf_means) > 8 and np.allclose(
        leaf_means.index, leaf_means.label, atol=1e-9
    )
