"""Tests for the holdout accuracy of factor and tree models, and for top-k results against brute force."""

import numpy as np
import pandas as pd
import pytest

from reelrate.models.bias import BiasModel
from reelrate.models.factors import FactorModel
from reelrate.models.recommend import (
    SIMILARITY_DAMPING,
    find_similar_movies,
    recommend_by_effects,
    recommend_by_factors,
)
from reelrate.operators import vector_search
from reelrate.operators.frames import small_table
from reelrate.plans.learning import (
    boosted_trees_ratings,
    matrix_factorization_ratings,
    random_forest_ratings,
)
from reelrate.plans.recommendations import factor_recommendations, similar_movies
from tests.odd_tables import read_rated, write_tables

LARGE_ID_OFFSET = 2**40
LATER_TIMESTAMP = 1_100_000_000


@pytest.fixture(scope="module")
def taste_dir(tmp_path_factory) -> str:
    """Write tables where users prefer movies with the same ID parity and all ratings shift upward over time."""
    rng = np.random.default_rng(5)
    user_bias = rng.normal(0, 0.5, 150)

    def make_rating(user, movie):
        rated_at = int(rng.integers(LATER_TIMESTAMP - 10**8, LATER_TIMESTAMP + 10**8))
        rating = (
            3
            + user_bias[user]
            + 0.6 * (-1) ** (user + movie)
            + 0.8 * (rated_at > LATER_TIMESTAMP)
            + rng.normal(0, 0.2)
        )
        return (
            LARGE_ID_OFFSET + user,
            LARGE_ID_OFFSET + movie,
            round(rating * 2) / 2,
            rated_at,
        )

    ratings = [
        make_rating(int(user), int(movie))
        for user, movie in rng.integers(0, [150, 60], (5000, 2))
    ]
    edge_case_rows = [
        (LARGE_ID_OFFSET, LARGE_ID_OFFSET, None, 0),
        (LARGE_ID_OFFSET + 1, LARGE_ID_OFFSET + 1, 10.0, None),
        *[ratings[0]] * 50,
    ]
    cold_start_rows = [
        (-1, LARGE_ID_OFFSET, 3.0, None),
        (LARGE_ID_OFFSET, -1, 3.0, 0),
        (-1, -1, None, None),
        (*ratings[-1][:2], None, ratings[-1][3]),
    ]
    # The titles are synthetic.
    movies = [
        (LARGE_ID_OFFSET + n, f"Film {n} ({1950 + n})" if n % 9 else None, "AB"[n % 2])
        for n in range(55)
    ]
    probe = [
        (probe_id, *row)
        for probe_id, row in enumerate(ratings[4400:] + cold_start_rows)
    ]
    data_dir = tmp_path_factory.mktemp("taste")
    return write_tables(
        data_dir,
        ratings=ratings[:4400] + edge_case_rows,
        probe_ratings=probe,
        movies=movies,
    )


def shrunk_mean(residuals: pd.Series) -> float:
    return residuals.sum() / (len(residuals) + 5.5)


def held_out_errors(predictions, data_dir) -> dict[str, float]:
    """Check that every probe row is predicted, then return model and baseline RMSEs for known users and movies."""
    train = read_rated(data_dir)
    probe = pd.read_parquet(f"{data_dir}/probe_ratings.parquet")
    scored = probe.merge(
        predictions.toPandas(), on=["probe_id", "rating"], validate="1:1"
    )
    assert len(scored) == len(probe) and np.isfinite(scored.prediction).all()
    assert (
        scored.groupby(["user_id", "movie_id", "rated_at"]).prediction.nunique() == 1
    ).all()

    global_mean = train.rating.mean()
    movie_effects = (
        (train.rating - global_mean).groupby(train.movie_id).agg(shrunk_mean)
    )
    user_effects = (
        (train.rating - global_mean - train.movie_id.map(movie_effects))
        .groupby(train.user_id)
        .agg(shrunk_mean)
    )
    scored["additive"] = (
        global_mean
        + scored.movie_id.map(movie_effects)
        + scored.user_id.map(user_effects)
    )
    scored["movie_mean"] = scored.movie_id.map(train.groupby("movie_id").rating.mean())
    eval_df = scored.dropna(subset=["rating", "additive"])
    prediction_cols = ("prediction", "additive", "movie_mean")
    return {
        name: np.sqrt(np.mean((eval_df[name] - eval_df.rating) ** 2))
        for name in prediction_cols
    }


@pytest.mark.parametrize(("tables", "gain"), [("taste_dir", 0.8), ("small_dir", 0.97)])
def test_factor_model_outperforms_additive_baseline(
    request, spark, tmp_path, tables, gain
):
    data_dir = request.getfixturevalue(tables)
    errors = held_out_errors(
        matrix_factorization_ratings(spark, data_dir, str(tmp_path)), data_dir
    )
    assert errors["prediction"] < gain * errors["additive"]
    report = pd.read_parquet(tmp_path / "error").iloc[0]
    assert report.rmse < report.mean_rmse and report.meets_target == (
        report.rmse < 0.87
    )


@pytest.mark.parametrize("job", [boosted_trees_ratings, random_forest_ratings])
def test_tree_models_outperform_additive_baseline_under_temporal_drift(
    spark, taste_dir, job
):
    errors = held_out_errors(job(spark, taste_dir), taste_dir)
    assert (
        errors["prediction"] < 0.95 * errors["additive"] < 0.95 * errors["movie_mean"]
    )


@pytest.mark.parametrize("job", [boosted_trees_ratings, random_forest_ratings])
def test_tree_models_learn_from_rarest_of_seventy_genres(spark, tmp_path, job):
    rng = np.random.default_rng(6)
    genre_lists = [
        [f"g{genre_id}" for genre_id in rng.choice(69, 6, replace=False)]
        for _ in range(3000)
    ]
    movies = [
        (movie, None, "|".join(genres + ["Rare"] * (movie % 25 == 0)))
        for movie, genres in enumerate(genre_lists)
    ]
    ratings = [
        (movie, movie, 5.0 if movie % 25 == 0 else 2.0, LATER_TIMESTAMP)
        for movie in range(3000)
    ]
    probe = [(row[0], *row) for row in ratings[2800:]]
    data_dir = write_tables(
        tmp_path, ratings=ratings[:2800], probe_ratings=probe, movies=movies
    )
    mean_predictions = (
        job(spark, data_dir).toPandas().groupby("rating").prediction.mean()
    )
    assert mean_predictions[5.0] - mean_predictions[2.0] > 1.5


@pytest.mark.parametrize("job", [boosted_trees_ratings, random_forest_ratings])
def test_tree_models_outperform_movie_mean_baseline_by_two_percent(
    spark, medium_dir, job
):
    errors = held_out_errors(job(spark, medium_dir), medium_dir)
    assert errors["prediction"] < 0.98 * errors["movie_mean"]


def brute_force_top_k(scores: pd.DataFrame, excluded_pairs, k: int) -> list[tuple]:
    """Return the top k movies per query from a query-by-movie score matrix, skipping excluded pairs."""
    excluded, top_k = set(excluded_pairs), []
    for query, row in scores.iterrows():
        ranked = sorted(
            (-round(score, 10), movie)
            for movie, score in row.items()
            if (query, movie) not in excluded
        )
        for rank, (score, movie) in enumerate(ranked[:k], 1):
            top_k.append((query, rank, movie, pytest.approx(-score, abs=1e-9)))
    return top_k


@pytest.fixture
def random_model(at_scale, monkeypatch):
    """Build a factor model with duplicate movie vectors and zero vectors, using tiny search shards and batches."""
    monkeypatch.setattr(vector_search, "_SHARD_SIZE", 40)
    monkeypatch.setattr(vector_search, "_SLAB_SIZE", 25)
    rng = np.random.default_rng(8)
    user_factors, movie_factors = (
        rng.normal(size=(count, 3)) * rng.exponential(0.4, (count, 1))
        for count in (60, 300)
    )
    user_effects = rng.normal(0, 0.3, 60)
    movie_effects = rng.normal(0, 0.3, 300)
    movie_factors[100:130], movie_effects[100:130] = [1, 0.5, -0.25], 0.5
    user_factors[5] = movie_factors[7] = 0

    def make_indexed_df(key, column_ddl, values):
        return small_table(
            at_scale, list(enumerate(values.tolist())), f"{key} BIGINT, {column_ddl}"
        )

    # Users 0, 1 and 2 have rated every movie, all but three, and the top two thirds by effect, respectively.
    ranked_movies = np.argsort(-movie_effects).tolist()
    rated_pairs = [
        (user, movie)
        for user, count in enumerate([300, 297, 200])
        for movie in ranked_movies[:count]
    ]
    rated_pairs += [
        (user, int(movie))
        for user in range(3, 60)
        for movie in rng.integers(0, 300, 20)
    ]
    ratings = small_table(
        at_scale,
        [(*pair, 3.0) for pair in rated_pairs],
        "user_id BIGINT, movie_id BIGINT, rating DOUBLE",
    )
    effects = {
        key: ratings.groupBy(key)
        .count()
        .toDF(key, "n_ratings")
        .join(make_indexed_df(key, "effect DOUBLE", values), key)
        for key, values in (("movie_id", movie_effects), ("user_id", user_effects))
    }
    factor_dfs = make_indexed_df(
        "user_id", "factors ARRAY<DOUBLE>", user_factors
    ), make_indexed_df("movie_id", "factors ARRAY<DOUBLE>", movie_factors)
    model = FactorModel(
        BiasModel(at_scale, len(rated_pairs), 3.0, effects, 0), *factor_dfs
    )
    return (
        model,
        ratings,
        rated_pairs,
        user_factors,
        movie_factors,
        3 + user_effects[:, None] + movie_effects,
    )


def test_additive_recommendations_match_brute_force(random_model):
    model, ratings, rated_pairs, _, _, additive_scores = random_model
    actual = recommend_by_effects(model.bias, ratings, 10)
    assert sorted(actual.collect()) == brute_force_top_k(
        pd.DataFrame(additive_scores), rated_pairs, 10
    )


def test_factor_recommendations_match_brute_force(random_model):
    model, ratings, rated_pairs, user_factors, movie_factors, additive_scores = (
        random_model
    )
    actual = recommend_by_factors(model, ratings, 10, cell_size=16)
    assert sorted(actual.collect()) == brute_force_top_k(
        pd.DataFrame(additive_scores + user_factors @ movie_factors.T), rated_pairs, 10
    )


def test_factor_recommendations_match_brute_force_beyond_leading_tiers(
    random_model, monkeypatch
):
    monkeypatch.setattr(vector_search, "_MOST_LEADERS", 48)
    model, ratings, rated_pairs, user_factors, movie_factors, additive_scores = (
        random_model
    )
    actual = recommend_by_factors(model, ratings, 10, cell_size=16)
    assert sorted(actual.collect()) == brute_force_top_k(
        pd.DataFrame(additive_scores + user_factors @ movie_factors.T), rated_pairs, 10
    )


def test_similar_movies_match_brute_force(random_model):
    model, _, _, _, movie_factors, _ = random_model
    norms = np.linalg.norm(movie_factors, axis=1)
    scores = (
        pd.DataFrame(
            movie_factors @ movie_factors.T / np.hypot(norms, SIMILARITY_DAMPING)
        )
        .div(norms, axis=0)
        .fillna(0)
    )
    actual = find_similar_movies(model, 5, cell_size=20)
    assert sorted(actual.collect()) == brute_force_top_k(
        scores, [(movie, movie) for movie in range(300)], 5
    )


def test_recommendations_match_saved_model(spark, taste_dir, tmp_path):
    actual = factor_recommendations(
        spark, taste_dir, str(tmp_path), k=3, rank=2, iterations=3
    )

    def read_model_column(name, key, column):
        return (
            pd.read_parquet(tmp_path / "model" / name)
            .set_index(key)
            .sort_index()[column]
        )

    user_effects, movie_effects = (
        read_model_column(f"bias/effects/{key}", key, "effect")
        for key in ("user_id", "movie_id")
    )
    user_factors, movie_factors = (
        np.stack(read_model_column(f"{entity}_factors", f"{entity}_id", "factors"))
        for entity in ("user", "movie")
    )
    train = read_rated(taste_dir)
    scores = (
        pd.DataFrame(
            train.rating.mean() + user_factors @ movie_factors.T,
            user_effects.index,
            movie_effects.index,
        ).add(user_effects, axis=0)
        + movie_effects
    )
    assert sorted(actual.collect()) == brute_force_top_k(
        scores, zip(train.user_id, train.movie_id, strict=True), 3
    )


def test_similar_movies_belong_to_same_preference_group(spark, taste_dir):
    actual = similar_movies(spark, taste_dir, k=5, rank=2, iterations=3).toPandas()
    assert len(actual) == 60 * 5
    assert ((actual.movie_id - actual.similar_movie_id) % 2 == 0).all()
    assert set(
        actual[actual.similar_movie_id == LARGE_ID_OFFSET + 1].similar_title
    ) <= {"Film 1 (1951)"}
    assert set(actual[actual.movie_id == LARGE_ID_OFFSET + 2].title) == {
        "Film 2 (1952)"
    }
