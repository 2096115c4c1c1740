"""Rating statistics by individual genre and by genre combination.

Unless distinct users are counted, ratings are pre-aggregated per movie, so only the aggregates are
joined to the catalogue and exploded by genre.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelrate.features import aggregate_by_movie
from reelrate.functions.genres import (
    FLAGGED_GENRES,
    clean_genres,
    genre_indicators,
    split_genres,
    genre_set,
)
from reelrate.functions.numbers import round_for_comparison, is_whole_star
from reelrate.operators.blocks import UserBlocks, in_place
from reelrate.operators.lookup import Dimension, null_safe_join
from reelrate.operators.ordering import top_k_rows
from reelrate.operators.quantiles import quantile, with_positions
from reelrate.sources.tables import IDS, filter_rated
from reelrate.storage.scratch import ScratchSpace


def compute_genre_counts(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Compute exact row, movie and user counts per genre token. A null genre means the movie has no genres.

    Ratings are partitioned into user blocks, so each task holds the distinct genres of only one block's users.
    """
    spark = ratings.sparkSession
    genre_tokens = split_genres(clean_genres())
    with ScratchSpace(spark) as scratch, in_place(spark):
        blocks = UserBlocks.of(ratings.select(*IDS, "rating"), scratch)
        genre_counts = (
            aggregate_by_movie(blocks.rows, movies, ["genres"])
            .select("movie_id", "n_rows", F.explode_outer(genre_tokens).alias("genre"))
            .groupBy("genre")
            .agg(
                F.sum("n_rows").alias("n_rows"),
                F.count_distinct("movie_id").alias("n_movies"),
            )
        )
        enriched = blocks.attach(
            Dimension(movies.select("movie_id", "genres"), "movie_id", never_null=IDS)
        )
        exploded = enriched.withColumn(
            "genre", F.explode_outer(F.array_distinct(genre_tokens))
        )
        distinct_user_genres = blocks.per_user(
            exploded, lambda df, keys: df.select(*keys, "genre").distinct()
        )
        user_counts = distinct_user_genres.groupBy("genre").agg(
            F.count("user_id").alias("n_users")
        )
        return scratch.keep(
            null_safe_join(genre_counts, user_counts, ["genre"], "inner")
        )


def sum_genre_indicators(
    movie_aggs: DataFrame, genre_names: Sequence[str] = FLAGGED_GENRES
) -> DataFrame:
    """Return one row with the total ``n_rows`` and, per genre name, the count of rows whose genre string contains it."""
    weights = {"n_rows": F.lit(1), **genre_indicators(genre_names)}
    return movie_aggs.agg(
        *(
            F.sum(F.col("n_rows") * weight).alias(name)
            for name, weight in weights.items()
        )
    ).fillna(0)


def compute_combination_stats(movie_aggs: DataFrame) -> DataFrame:
    """Compute count, mean and exact median per genre combination from movie aggregates by non-null ``rating``."""
    counts = movie_aggs.groupBy(clean_genres().alias("genres"), "rating").agg(
        F.sum("n_ratings").alias("n")
    )
    return (
        with_positions(counts, "rating", by=["genres"])
        .groupBy("genres")
        .agg(
            F.sum("n").alias("n_ratings"),
            F.expr("sum(rating * n) / sum(n) AS mean_rating"),
            quantile("rating", 0.5).alias("median_rating"),
        )
    )


def get_top_combinations(stats: DataFrame, k: int) -> DataFrame:
    """Return the top ``k`` rows of :func:`compute_combination_stats` by mean, with no minimum rating count."""
    top = top_k_rows(
        stats, k, round_for_comparison("mean_rating").desc(), F.asc_nulls_last("genres")
    )
    return top.select("place", "genres", "mean_rating", "median_rating", "n_ratings")


def compute_yearly_trends(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Compute count, mean, whole-star share and share of the year's ratings per rating year and genre."""
    dated_ratings = (
        filter_rated(ratings)
        .filter("rated_at IS NOT NULL")
        .withColumn("whole", is_whole_star())
    )
    # Append a null genre as a rollup key for the yearly total, which includes movies without genres.
    genres_with_rollup = F.array_append(
        F.coalesce(genre_set(), F.array()), F.lit(None).cast("string")
    )
    return (
        aggregate_by_movie(
            dated_ratings, movies, ["genres"], by=["rating_year", "whole"]
        )
        .groupBy("rating_year", "genres")
        .agg(
            F.sum("n_ratings").alias("n"),
            F.sum("stars").alias("stars"),
            F.expr("sum(if(whole, n_ratings, 0)) AS whole"),
        )
        .withColumn("genre", F.explode(genres_with_rollup))
        .groupBy("rating_year", "genre")
        .agg(
            F.sum("n").alias("n_ratings"),
            F.expr("sum(stars) / sum(n) AS mean_rating"),
            F.expr("sum(whole) / sum(n) AS whole_star_share"),
        )
        .withColumn(
            "year_share",
            F.col("n_ratings")
            / F.max("n_ratings").over(Window.partitionBy("rating_year")),
        )
        .filter("genre IS NOT NULL")
    )
