"""Tests for column expressions and features against hand-computed values. All titles are synthetic."""

from datetime import date

import pytest
from pyspark.sql import functions as F

from reelrate.features import build_modelling_table, with_features
from reelrate.functions.genres import genre_indicators, split_genres, genre_set
from reelrate.functions.numbers import is_whole_star, sql_double
from reelrate.functions.times import rating_week, rating_year
from reelrate.functions.titles import movie_name, release_year
from reelrate.operators.frames import small_table


def evaluate(spark, schema, values, *columns):
    rows = (
        small_table(spark, [(value,) for value in values], schema)
        .select("*", *columns)
        .collect()
    )
    return {row[0]: row[1] if len(columns) == 1 else tuple(row[1:]) for row in rows}


def test_titles_split_into_name_and_year(spark):
    expected = {
        "Harbour, The (1995)": ("Harbour, The", 1995),
        "A (B) (1932)": ("A (B)", 1932),
        "A (2007-2013)": ("A", 2007),
        "A (2007-)": ("A", 2007),
        "A ( 12 - 3)": ("A", 12),
        "A  (1999)": ("A ", 1999),
        "\t\u3000A (1999)\u00a0\u0085": ("A", 1999),
        "Two\nLines (1999)": ("Two\nLines", 1999),
        "A ()": ("A", None),
        "A (-1999)": ("A", None),
        "A (19 99)": ("A", None),
        "A (19999)": ("A", None),
        "A(1999)": ("A(1999)", None),
        " (1999)": ("(1999)", None),
        "A (c. 1950)": ("A (c. 1950)", None),
        "A (2001–2003)": ("A (2001–2003)", None),
        "A (\u0661\u0669)": ("A (\u0661\u0669)", None),
        "A (1999)\u200b": ("A (1999)\u200b", None),
        "  ": ("", None),
        None: (None, None),
    }
    assert (
        evaluate(spark, "title STRING", expected, movie_name(), release_year())
        == expected
    )


def test_very_long_title_is_parsed_without_truncation(spark):
    name = "A" + " " * 300_000 + "B"
    parsed = evaluate(
        spark, "title STRING", [f"{name} (1990) "], movie_name(), release_year()
    )
    assert list(parsed.values()) == [(name, 1990)]


def test_week_boundary_is_wednesday_noon(spark):
    expected = {
        838_814_399: date(1996, 7, 28),
        838_814_400: date(1996, 8, 4),
        0: date(1970, 1, 4),
        -43_201: date(1969, 12, 28),
        9_999_999_999: date(2286, 11, 21),
        None: None,
    }
    assert evaluate(spark, "rated_at BIGINT", expected, rating_week()) == expected


def test_year_boundary_is_midnight_utc(spark):
    expected = {978_307_199: 2000, 978_307_200: 2001, 0: 1970, None: None}
    assert evaluate(spark, "rated_at BIGINT", expected, rating_year()) == expected


def test_split_genres_keeps_tokens_that_genre_set_drops(spark):
    expected = {
        "A|A|": (["A", "A", ""], ["A"]),
        "a|A |A": (["a", "A ", "A"], ["a", "A ", "A"]),
        "": ([""], []),
        "(no genres listed)": (["(no genres listed)"], None),
        None: (None, None),
    }
    assert (
        evaluate(spark, "genres STRING", expected, split_genres(), genre_set())
        == expected
    )


def test_genre_indicators_use_case_sensitive_substring_match(spark):
    expected = {
        "Dark Comedy|Docudrama": (0, 1, 0, 0),
        "Thriller|Drama": (1, 0, 0, 1),
        None: (0, 0, 0, 0),
    }
    assert (
        evaluate(spark, "genres STRING", expected, *genre_indicators().values())
        == expected
    )


def test_whole_stars(spark):
    expected = {4.0: True, 0.0: True, -1.0: True, 3.5: False, -0.5: False, None: None}
    assert evaluate(spark, "rating DOUBLE", expected, is_whole_star()) == expected


def test_sql_literals_preserve_full_precision(spark):
    values = [0.1 + 0.2, -3.5, 1e-300, 1e22, 0, None]
    assert (
        list(
            spark.range(1)
            .select(*(F.expr(f"0 -{sql_double(value)} * -1") for value in values))
            .first()
        )
        == values
    )


def test_modelling_table(spark):
    ratings = [
        (1, 10, 5.0, 838_985_046),
        (1, 11, None, 0),
        (2, 12, 3.0, None),
        (2, 99, 1.0, 838_985_046),
    ]
    movies = [
        (10, "Kite (1992)", "Comedy|Romance"),
        (11, "Late (1995)", "(no genres listed)"),
        (12, "B (1990)", ""),
    ]
    actual = build_modelling_table(
        small_table(
            spark,
            ratings,
            "user_id BIGINT, movie_id BIGINT, rating DOUBLE, rated_at BIGINT",
        ),
        small_table(spark, movies, "movie_id BIGINT, title STRING, genres STRING"),
    )
    assert actual.orderBy("movie_id").collect() == [
        (1, 10, 5.0, 1992, "Comedy|Romance", 1996, 4),
        (1, 11, None, 1995, None, 1970, -25),
        (2, 12, 3.0, 1990, "", None, None),
        (2, 99, 1.0, None, None, 1996, None),
    ]


@pytest.mark.parametrize(
    ("name", "complaint"), [("mood", "no such features: mood"), ("age", "catalogue")]
)
def test_unknown_or_unavailable_features_are_rejected(spark, name, complaint):
    with pytest.raises(ValueError, match=complaint):
        with_features(
            small_table(spark, [], "movie_id BIGINT, rated_at BIGINT"), None, [name]
        )
