"""Tests for the physical plan properties that determine performance on large tables."""

import re

import pytest

from reelrate.models.metrics import error_table
from reelrate.queries.genres import genre_flag_totals
from reelrate.queries.movies import best_movies_per_genre, most_rated_movies
from reelrate.queries.profile import mean_rating_by_age
from reelrate.queries.rows import (
    enrich_ratings,
    movie_lookup,
    prepare_features,
    read_rating_lines,
)


@pytest.fixture
def plan_of(capsys, odd_dir):
    def explain_query(query, session) -> str:
        query(session, odd_dir).explain()
        return capsys.readouterr().out

    return explain_query


def test_movie_lookup_pushes_filter_down_to_both_scans(spark, plan_of):
    assert (
        len(
            re.findall(
                r"PushedFilters: \[[^]]*EqualTo\(movie_id,296\)",
                plan_of(movie_lookup, spark),
            )
        )
        == 2
    )


def test_most_rated_movies_prunes_columns_and_avoids_full_sort(spark, plan_of):
    plan = plan_of(most_rated_movies, spark)
    assert (
        "ReadSchema: struct<movie_id:bigint>" in plan
        and "TakeOrderedAndProject" in plan
    )


@pytest.mark.parametrize("query", [enrich_ratings, prepare_features, read_rating_lines])
def test_row_level_queries_avoid_shuffles_and_python_udfs(spark, plan_of, query):
    assert not re.search("Exchange (hash|range|Single)|Python", plan_of(query, spark))


def test_large_catalogue_uses_salted_join(at_scale, plan_of):
    assert re.search(
        r"SortMergeJoin \[movie_id#\d+L, _salt", plan_of(enrich_ratings, at_scale)
    )


@pytest.mark.parametrize("query", [genre_flag_totals, mean_rating_by_age])
def test_ratings_are_aggregated_before_catalogue_join(at_scale, plan_of, query):
    join_subplan = plan_of(query, at_scale).split("SortMergeJoin")[1]
    assert re.search(r"HashAggregate\(keys=\[movie_id.*partial_", join_subplan)


def test_per_genre_limit_is_applied_before_shuffle(at_scale, plan_of):
    assert re.search(
        r"WindowGroupLimit \[genre.*Partial", plan_of(best_movies_per_genre, at_scale)
    )


def test_error_table_for_many_models_uses_codegen(at_scale, capsys):
    at_scale.conf.set("spark.sql.adaptive.enabled", "false")
    errors = error_table(
        at_scale.range(5).selectExpr("0D AS rating"),
        [f"{n}D" for n in range(129)],
        ["true"] * 129,
    )
    errors.explain()
    plan = capsys.readouterr().out
    assert (
        len(re.findall(r"\*\(\d+\) HashAggregate", plan))
        == plan.count("HashAggregate")
        > 0
    )
    assert sorted(errors.select("position", "rmse").collect()) == [
        (n, n) for n in range(129)
    ]
