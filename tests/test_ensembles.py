"""Tests for tree ensembles on data with known optimal splits."""

import pytest

from reelrate.models.ensembles import Ensemble, EnsembleSettings, fit_ensemble

NUMERIC_FEATURES = ["size", "noise"]


def make_examples(spark, n_partitions):
    """Generate examples whose label increases by 4 when size exceeds 6 and by 1 when flag 2 is set."""
    return spark.range(4200, numPartitions=n_partitions).selectExpr(
        "id % 10 AS size",
        "id % 7 AS noise",
        "array(int(id % 3)) AS flags",
        "4 * int(id % 10 > 6) + int(id % 3 = 2) AS label",
        "xxhash64(id) AS draw",
    )


def test_each_boosted_tree_selects_best_split_on_residuals(spark):
    df = make_examples(spark, 3)
    fitted = fit_ensemble(
        df,
        NUMERIC_FEATURES,
        "flags",
        3,
        EnsembleSettings(n_trees=2, depth=1, seed=1, step=1.0),
    )
    assert [(tree[0].feature, tree[0].cut) for tree in fitted.trees] == [(0, 6), (4, 0)]
    loaded = Ensemble.from_json(fitted.as_json())
    labels, predictions = zip(
        *df.select("label", loaded.predict(NUMERIC_FEATURES, "flags")).collect(),
        strict=True
    )
    assert predictions == pytest.approx(labels, abs=1e-9)


def test_forest_trees_are_distinct_and_independent_of_partitioning(spark):
    settings = EnsembleSettings(n_trees=4, depth=2, seed=1)
    first, second = (
        fit_ensemble(
            make_examples(spark, count), NUMERIC_FEATURES, "flags", 3, settings
        )
        for count in (1, 5)
    )
    assert first == second
    assert len({tree[0].value for tree in first.trees}) == 4
