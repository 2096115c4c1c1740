"""Tests that factors and neighbours match references without wide hash aggregates or high query fan-out to cells."""

import numpy as np
import pytest

from reelrate.defaults import PENALTY
from reelrate.models.factors import FactorModel, FactorSettings, fit_factors
from reelrate.models.recommend import SIMILARITY_DAMPING, find_similar_movies
from reelrate.operators.frames import small_table
from tests.wide_votes import residuals, make_wide_ratings, max_sums_per_key
from tests.work import measured


def test_factors_match_reference_als_with_skewed_user(at_scale, tmp_path):
    df, pdf = make_wide_ratings(at_scale)
    with measured(at_scale, tmp_path / "log") as metrics:
        model = fit_factors(df, FactorSettings(rank=3, penalty=1.0, iterations=2))
    keys = ["movie_id", "user_id"]
    pairs = (
        pdf.assign(left=residuals(pdf, pdf, keys, PENALTY))
        .groupby(keys, as_index=False)
        .left.mean()
    )

    def solve_factors(key, fixed_key, factors):
        problems = (
            (id_, np.array([factors[i] for i in group[fixed_key]]), group.left)
            for id_, group in pairs.groupby(key)
        )
        return {
            id_: np.linalg.solve(x.T @ x + np.eye(3), x.T @ y) for id_, x, y in problems
        }

    init_sql = ", ".join(f"xxhash64(1, {axis}, id) / pow(2, 64)" for axis in range(3))
    movies = dict(at_scale.range(900).selectExpr("id", f"array({init_sql})").collect())
    for _ in range(2):
        users = solve_factors("user_id", "movie_id", movies)
        movies = solve_factors("movie_id", "user_id", users)
    for actual, expected in ((model.users, users), (model.movies, movies)):
        ids, factors = zip(*sorted(actual.collect()), strict=True)
        assert list(ids) == list(expected) and np.allclose(
            factors, list(expected.values()), rtol=0, atol=1e-10
        )
    assert max(max_sums_per_key(metrics, key) for key in keys) <= 2


@pytest.mark.parametrize("most_leaders", [1 << 18, 700, 30])
def test_search_on_low_norm_factors_is_exact_with_bounded_shuffle(
    at_scale, tmp_path, monkeypatch, most_leaders
):
    monkeypatch.setattr("reelrate.operators.vector_search._MOST_LEADERS", most_leaders)
    rng = np.random.default_rng(3)
    factors = rng.normal(size=(2000, 4)) * rng.exponential(0.04, (2000, 1))
    movies = small_table(
        at_scale,
        list(enumerate(factors.tolist())),
        "movie_id BIGINT, factors ARRAY<DOUBLE>",
    )
    with measured(at_scale, tmp_path / "log") as metrics:
        actual = sorted(
            find_similar_movies(
                FactorModel(None, None, movies), 3, cell_size=20
            ).collect()
        )
    scores = (
        factors
        @ factors.T
        / np.hypot(np.linalg.norm(factors, axis=1), SIMILARITY_DAMPING)
    )
    np.fill_diagonal(scores, -np.inf)
    assert [row.similar_movie_id for row in actual] == np.argsort(-scores)[
        :, :3
    ].ravel().tolist()
    assert max(metrics.shuffled.values()) <= len(factors) * (
        1 if most_leaders > 100 else 20
    )
