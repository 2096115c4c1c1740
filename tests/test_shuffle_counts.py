"""Tests that jobs shuffle the ratings a fixed number of times regardless of pass count, even without broadcasts."""

from itertools import product

import pytest

from reelrate.commands import find_commands
from tests.odd_tables import write_tables
from tests.work import measured

N_USERS, N_MOVIES = 200, 100


@pytest.fixture(scope="module")
def dense_dir(tmp_path_factory) -> str:
    """Write synthetic ratings, titles and genres, with every user-movie pair rated except the last."""
    pairs = product(range(N_USERS), range(N_MOVIES))
    ratings = [
        (user, movie, 1.0 + user * movie % 5, 10**9 + (user + movie) % 9 * 10**7)
        for user, movie in pairs
    ]
    return write_tables(
        tmp_path_factory.mktemp("dense"),
        ratings=ratings[:-1],
        movies=[
            (n, f"Film {n} ({1990 + n % 7})", f"g{n % 30}|h{n % 11}")
            for n in range(N_MOVIES)
        ],
        probe_ratings=[(n, *row) for n, row in enumerate(ratings[::97])],
        rating_feed=[(n, *row, row[-1]) for n, row in enumerate(ratings[::89])],
    )


@pytest.fixture
def full_shuffles(at_scale, dense_dir, tmp_path):
    """Return a function that runs a query and counts shuffles exceeding half the ratings row count."""

    def count_full_shuffles(name: str, **settings) -> int:
        with measured(at_scale, tmp_path / "log") as metrics:
            assert find_commands()[name](at_scale, dense_dir, **settings).collect()
        return sum(
            n_records > N_USERS * N_MOVIES / 2
            for n_records in metrics.shuffled.values()
        )

    return count_full_shuffles


def test_backtest_shuffles_once_for_all_years(full_shuffles):
    assert full_shuffles("yearly_backtest") == 1


def test_cross_validation_shuffles_once_for_all_folds(full_shuffles):
    assert full_shuffles("cross_validated_penalty", grid=[1, 2]) == 1


def test_stratified_fold_assignment_adds_one_shuffle(full_shuffles):
    assert full_shuffles("stratified_cross_validation", grid=[1, 2]) == 2


def test_six_effect_orders_share_one_shuffle_after_catalogue_join(full_shuffles):
    assert full_shuffles("effect_order_comparison") == 2


def test_three_model_sweep_shuffles_once_after_catalogue_join(full_shuffles):
    assert full_shuffles("fine_penalty_sweep", grid=range(9)) == 2


def test_leaderboard_shuffles_once_after_catalogue_join(full_shuffles):
    assert full_shuffles("model_leaderboard") == 2


def test_boosted_trees_shuffle_training_data_once(full_shuffles, monkeypatch):
    monkeypatch.setattr("reelrate.models.ensembles._QUANTILE_ROWS", 1000)
    assert full_shuffles("boosted_trees_ratings", n_trees=2, depth=2) == 1


def test_random_forest_shuffles_training_data_once(full_shuffles, monkeypatch):
    monkeypatch.setattr("reelrate.models.ensembles._QUANTILE_ROWS", 1000)
    assert full_shuffles("random_forest_ratings", n_trees=2, depth=2) == 1


def test_als_iterations_do_not_reshuffle_ratings(full_shuffles):
    assert full_shuffles("matrix_factorization_ratings", iterations=2) == 1


def test_excluding_rated_movies_adds_no_full_shuffle(full_shuffles):
    assert full_shuffles("factor_recommendations", iterations=1) == 1


def test_similar_movies_shuffles_ratings_once(full_shuffles):
    assert full_shuffles("similar_movies", iterations=1) == 1


def test_two_saved_models_shuffle_once_each(full_shuffles):
    assert full_shuffles("score_saved_models") == 2


def test_merge_batches_do_not_reshuffle_stored_ratings(full_shuffles):
    assert full_shuffles("merge_rating_feed") == 1


def test_bias_model_iterations_do_not_reshuffle_ratings(full_shuffles):
    assert full_shuffles("converged_bias_model") == 1


def test_genre_counts_reuse_user_partitioning(full_shuffles):
    assert full_shuffles("genre_counts") == 1
