"""Tests for additive models against hand-computed values and NumPy reference implementations."""

from functools import partial

import numpy as np
import pandas as pd
import pytest
from pyspark.ml import Pipeline

from reelrate.defaults import MOVIE, MOVIE_USER, PENALTY, USER
from reelrate.models import converged
from reelrate.models.bias import BiasModel, BiasRegressor
from reelrate.models.family import ModelSpec
from reelrate.models.lineup import leaderboard, unregularized_lineup, score_lineup
from reelrate.models.metrics import rmse
from reelrate.models.tuning import penalty_sweep
from reelrate.operators.frames import small_table
from reelrate.plans.training import converged_bias_model, search_separate_penalties
from tests.odd_tables import read_rated

SCHEMA = "user_id BIGINT, movie_id BIGINT, rating DOUBLE"
TRAIN = [
    (1, 10, 5.0),
    (1, 20, 3.0),
    (2, 10, 4.0),
    (2, 30, 2.0),
    (3, 20, 4.0),
    (3, 30, 3.0),
    (4, 40, None),
]
TEST = [(1, 30, 2.0), (2, 20, 2.5), (3, 10, 5.0)]


def predictions(model, df):
    return [row.prediction for row in model.transform(df).orderBy(df.columns).collect()]


@pytest.mark.parametrize(
    ("keys", "penalty", "expected", "error"),
    [
        ((), 0, [3.5, 3.5, 3.5], 1.354006),
        (MOVIE, 0, [2.5, 3.5, 4.5], 0.707107),
        (USER, 0, [4, 3, 3.5], 1.471960),
        (MOVIE_USER, 0, [2.5, 3, 5], 0.408248),
        (MOVIE_USER, 2, [3.125, 3.25, 4.125], 0.929830),
    ],
)
def test_models_match_hand_computed_values(spark, keys, penalty, expected, error):
    model = BiasRegressor(keys, penalty).fit(small_table(spark, TRAIN, SCHEMA))
    test = small_table(spark, TEST, SCHEMA)
    assert predictions(model, test) == pytest.approx(expected)
    assert model.transform(test).agg(rmse("prediction")).first()[0] == pytest.approx(
        error, abs=1e-6
    )


def test_unseen_levels_predict_null_or_fall_back_to_average(spark):
    train = small_table(spark, TRAIN, SCHEMA)
    cold_start = small_table(spark, [(4, 10, 1.0), (9, 40, 1.0)], SCHEMA)
    regressor = BiasRegressor(MOVIE_USER, 0)
    assert predictions(Pipeline(stages=[regressor]).fit(train), cold_start) == [
        None,
        None,
    ]
    assert predictions(
        regressor.fit(train, {regressor.unseenAsAverage: True}), cold_start
    ) == [4.5, 3.5]


def test_save_and_load_preserves_params_null_levels_and_nearest_match(spark, tmp_path):
    train = small_table(
        spark, [(1, 1), (3, 2), (10, 4), (None, 5)], "size INT, stars INT"
    )
    BiasRegressor(["size"], 1, nearestCols=["size"], labelCol="stars").fit(train).save(
        str(tmp_path / "model")
    )
    loaded = BiasModel.load(spark, str(tmp_path / "model"))
    assert (
        loaded.mean,
        loaded.n_ratings,
        loaded.getPenalty(),
        loaded.getLabelCol(),
    ) == (3, 4, 1, "stars")
    assert predictions(
        loaded, small_table(spark, [(None,), (2,), (3,), (7,)], "size INT")
    ) == [4, 2, 2.5, 3.5]


def test_leaderboard_rmse_is_null_for_model_with_missing_predictions(spark):
    test = small_table(spark, [*TEST, (9, 10, 4.5)], SCHEMA)
    actual = leaderboard(
        score_lineup(
            small_table(spark, TRAIN, SCHEMA), test, unregularized_lineup(MOVIE, USER)
        )
    )
    assert actual.select("model", "rmse").collect() == [
        ("movie", pytest.approx(0.375**0.5)),
        ("user", None),
    ]


def test_sweep_selects_smallest_penalty_on_tie_and_none_when_unscored(spark):
    constant_ratings = small_table(spark, [(1, 10, 3.0), (2, 20, 3.0)], SCHEMA)
    tied = penalty_sweep(
        constant_ratings,
        small_table(spark, [(1, 20, 4.0)], SCHEMA),
        MOVIE_USER,
        [2, 1, 3],
    )
    assert sorted(tied.collect()) == [
        (1, 1, 1, True),
        (2, 1, 1, False),
        (3, 1, 1, False),
    ]
    unscored = penalty_sweep(
        constant_ratings, small_table(spark, [(7, 20, 4.0)], SCHEMA), MOVIE_USER, [1]
    )
    assert unscored.collect() == [(1, 0, None, False)]


@pytest.mark.parametrize(
    ("keys", "penalty"), [(MOVIE, -1), (MOVIE, float("nan")), (MOVIE + MOVIE, 0)]
)
def test_invalid_model_specs_are_rejected(keys, penalty):
    with pytest.raises(ValueError):
        ModelSpec(keys, penalty)


def test_grid_search_rmse_matches_separate_fit_for_each_penalty_pair(
    at_scale, odd_dir, tmp_path
):
    train, probe = read_rated(odd_dir), read_rated(odd_dir, "probe_ratings")
    probe = probe[
        probe.user_id.isin(train.user_id) & probe.movie_id.isin(train.movie_id)
    ]
    (users, u), (movies, m) = (
        np.unique(train[key], return_inverse=True) for key in ("user_id", "movie_id")
    )
    mean = train.rating.mean()
    centred = train.rating.to_numpy() - mean

    def compute_reference_rmse(movie_penalty, user_penalty):
        movie = np.bincount(m, centred) / (np.bincount(m) + movie_penalty)
        user = np.bincount(u, centred - movie[m]) / (np.bincount(u) + user_penalty)
        predicted = (
            mean
            + movie[np.searchsorted(movies, probe.movie_id)]
            + user[np.searchsorted(users, probe.user_id)]
        )
        return np.sqrt(np.mean((predicted - probe.rating.to_numpy()) ** 2))

    (best,) = search_separate_penalties(at_scale, odd_dir, str(tmp_path)).collect()
    pairs = pd.read_parquet(tmp_path / "pairs")
    assert len(pairs) == 41 * 41
    np.testing.assert_allclose(
        pairs.rmse,
        list(map(compute_reference_rmse, pairs.movie_penalty, pairs.user_penalty)),
        atol=1e-10,
    )
    assert (best.n_scored, best.rmse) == (len(probe), pairs.rmse.min())


def test_converged_model_is_within_error_bound_of_exact_optimum(
    spark, odd_dir, tmp_path
):
    train = read_rated(odd_dir)
    design = pd.get_dummies(
        train[["movie_id", "user_id"]], columns=["movie_id", "user_id"]
    ).to_numpy(float)
    centred = train.rating.to_numpy() - train.rating.mean()
    optimum = np.linalg.solve(
        design.T @ design + PENALTY * np.eye(design.shape[1]), design.T @ centred
    )

    actual = (
        converged_bias_model(spark, odd_dir, str(tmp_path))
        .orderBy("term", "level_id")
        .toPandas()
    )
    report = pd.read_parquet(tmp_path / "convergence").iloc[0]
    assert report.converged and report.iterations < 15
    assert np.abs(actual.effect - optimum).max() <= report.error_bound <= 0.001
    assert (actual.n_ratings == design.sum(axis=0)).all()
    np.testing.assert_allclose(
        actual.adjusted_mean - actual.effect, train.rating.mean()
    )


def test_stalled_fit_raises_and_writes_no_model(spark, odd_dir, tmp_path, monkeypatch):
    original_residual_size = converged._residual_size
    monkeypatch.setattr(
        converged,
        "_residual_size",
        lambda state: (original_residual_size(state)[0], 0.5),
    )
    monkeypatch.setattr(
        "reelrate.plans.training.fit_converged",
        partial(converged.fit_converged, patience=2),
    )
    with pytest.raises(
        RuntimeError, match="stalled with effects that may be off by 0.5"
    ):
        converged_bias_model(spark, odd_dir, str(tmp_path))
    assert not (tmp_path / "model").exists()
