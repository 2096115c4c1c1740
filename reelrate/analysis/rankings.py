"""Movie rankings by popularity and by rating effect."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelrate.functions.genres import genre_set
from reelrate.functions.numbers import round_for_comparison
from reelrate.operators.lookup import Dimension, attach
from reelrate.operators.ordering import top_k_rows, with_running_totals
from reelrate.operators.support import group_means
from reelrate.storage.scratch import materialize


def count_movie_titles(joined: DataFrame) -> DataFrame:
    """Count rows per ``(movie_id, title)`` pair in a joined table, and add each movie's number of distinct titles."""
    pairs = materialize(
        joined.groupBy("movie_id", "title").agg(F.count("*").alias("n_rows"))
    )
    return attach(
        pairs,
        Dimension(
            pairs.groupBy("movie_id").agg(F.count("*").alias("n_titles")), "movie_id"
        ),
    )


def rank_by_popularity(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Rank all rated movies by rating count, with the cumulative share of ratings at each rank."""
    ranked = with_running_totals(
        group_means(ratings, "movie_id"),
        [F.desc("n_ratings"), "movie_id"],
        {"place": F.lit(1), "up_to": "n_ratings"},
    )
    return _with_titles(ranked, movies).selectExpr(
        "movie_id",
        "title",
        "n_ratings",
        "mean_rating",
        "place",
        "up_to / up_to_total AS cumulative_share",
    )


def get_most_rated(counts: DataFrame, movies: DataFrame, k: int) -> DataFrame:
    """Return the top ``k`` movies by ``n_rows`` in ``counts``, with their titles."""
    top = top_k_rows(counts, k, F.desc("n_rows"), "movie_id")
    return _with_titles(top, movies).select("place", "movie_id", "title", "n_rows")


def get_top_effects(effects: DataFrame, movies: DataFrame, k: int) -> DataFrame:
    """Return the top ``k`` movies by effect, with their rating counts."""
    top = top_k_rows(effects, k, round_for_comparison("effect").desc(), "movie_id")
    return _with_titles(top, movies).select(
        "place", "movie_id", "title", "effect", "n_ratings"
    )


def get_top_per_genre(effects: DataFrame, movies: DataFrame, k: int) -> DataFrame:
    """Return the movies ranked in the top ``k`` of each genre by effect. Ties share a rank.

    Spark also applies the rank limit before the shuffle, so no task sorts an entire genre.
    """
    return (
        effects.join(movies, "movie_id")
        .withColumn("score", round_for_comparison("effect"))
        .withColumn("genre", F.explode(genre_set()))
        .withColumn(
            "place", F.rank().over(Window.partitionBy("genre").orderBy(F.desc("score")))
        )
        .filter(F.col("place") <= k)
        .select("genre", "movie_id", "place", "title", "effect", "n_ratings")
    )


def _with_titles(ranked: DataFrame, movies: DataFrame) -> DataFrame:
    """Add movie titles. A plain join is sufficient because both sides have at most one row per movie."""
    return ranked.join(movies.select("movie_id", "title"), "movie_id", "left")
