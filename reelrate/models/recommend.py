"""Exact top-k recommendations from fitted models, computed without a user-movie cross join."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelrate.functions.numbers import round_for_comparison, sql_double
from reelrate.functions.vectors import length, l2_normalize
from reelrate.models.bias import BiasModel
from reelrate.models.factors import FactorModel
from reelrate.operators.frames import shuffle_partitions
from reelrate.operators.lookup import Dimension, attach
from reelrate.operators.ordering import with_running_totals
from reelrate.operators.vector_search import (
    CELL_SIZE,
    UpperBoundTierIndex,
    SphericalCellIndex,
    sort_matches,
    top_matches,
)
from reelrate.sources.tables import IDS, filter_rated
from reelrate.storage.scratch import materialize

_BITS = 64
_BLOCKS_PER_ROW = 1024
# The factor norm at which a neighbour's squared similarity is halved; movies with few ratings have small norms.
SIMILARITY_DAMPING = 0.25


def recommend_by_effects(model: BiasModel, ratings: DataFrame, k: int) -> DataFrame:
    """Return each user's top ``k`` unrated movies under a bias model: ``(user_id, place, movie_id, prediction)``."""
    movies = model.effects["movie_id"].selectExpr("movie_id", "effect AS movie_effect")
    users = model.effects["user_id"].select("user_id", "effect")
    top_k = top_unrated_movies(
        movies,
        [round_for_comparison("movie_effect").desc()],
        users,
        filter_rated(ratings),
        k,
    )
    prediction = f"{sql_double(model.mean)} + movie_effect + effect AS prediction"
    return top_k.selectExpr("user_id", "place", "movie_id", prediction)


def top_unrated_movies(
    movies: DataFrame,
    order: Sequence[Column],
    users: DataFrame,
    ratings: DataFrame,
    k: int,
) -> DataFrame:
    """Return each user's first ``k`` unrated movies in ``order``, with ``place`` and all user and movie columns.

    All users share one global ranking, with ties broken by the smaller id, so the task is to find each user's first
    ``k`` unrated ranks. A single bitmask over the top 64 ranks is enough for nearly all users. For the few who have
    rated most of those, the search extends to their number of distinct rated movies plus ``k``, which always suffices.
    """
    ranked = with_running_totals(movies, [*order, "movie_id"], {"rank": F.lit(1)})
    ranked = materialize(ranked.selectExpr(*movies.columns, "rank - 1 AS rank"))
    n_movies = ranked.count()
    top_movies = ranked.filter(F.col("rank") < _BITS)
    ratings = ratings.select(*IDS)

    def join_ranks(df: DataFrame, ranking: DataFrame) -> DataFrame:
        return attach(
            df,
            Dimension(ranking.select("movie_id", "rank"), "movie_id", never_null=IDS),
            how="inner",
        )

    def join_movies(user_ranks: DataFrame, ranking: DataFrame) -> DataFrame:
        joined = attach(user_ranks, Dimension(ranking, "rank", never_null=["rank"]))
        return joined.select(*users.columns, "place", *movies.columns)

    first_block = materialize(
        _unseen_ranks(
            users.withColumn("block", F.lit(0)),
            join_ranks(ratings, top_movies),
            n_movies,
            k,
        )
    )
    fast_path_ranks = (
        first_block.filter(F.size("gaps") == k)
        .selectExpr(*users.columns, "posexplode(gaps) AS (position, rank)")
        .withColumn("place", F.col("position") + 1)
    )

    heavy_users = first_block.filter(F.size("gaps") < k).drop("gaps")
    heavy_ratings = attach(
        ratings,
        Dimension(heavy_users.select("user_id"), "user_id", never_null=IDS),
        how="left_semi",
    )
    heavy_pairs = materialize(heavy_ratings.distinct())
    # A shared account may have rated most of the catalogue, so explode its blocks across many tasks to avoid skew.
    blocks = (
        heavy_users.join(
            heavy_pairs.groupBy("user_id").agg(F.count("*").alias("_seen")),
            "user_id",
            "left",
        )
        .selectExpr(
            "user_id",
            f"(least(coalesce(_seen, 0) + {k}, {n_movies}) - 1) DIV {_BITS} AS last",
        )
        .selectExpr("*", f"explode(sequence(0, last, {_BLOCKS_PER_ROW})) AS start")
        .repartition(shuffle_partitions(users.sparkSession), "user_id", "start")
        .selectExpr(
            "user_id",
            f"explode(sequence(start, least(last, start + {_BLOCKS_PER_ROW - 1}))) AS block",
        )
    )
    fallback_ranks = (
        _unseen_ranks(blocks, join_ranks(heavy_pairs, ranked), n_movies, k)
        .select("user_id", F.explode("gaps").alias("rank"))
        .withColumn(
            "place", F.row_number().over(Window.partitionBy("user_id").orderBy("rank"))
        )
        .filter(F.col("place") <= k)
        .join(heavy_users, "user_id")
    )
    return join_movies(fast_path_ranks, top_movies).unionByName(
        join_movies(fallback_ranks, ranked)
    )


def _unseen_ranks(
    blocks: DataFrame, seen: DataFrame, n_movies: int, k: int
) -> DataFrame:
    """Return the first ``k`` ranks not in ``seen`` per user and 64-rank ``block``, keeping the user's other columns."""
    masks = seen.selectExpr(
        "user_id",
        f"rank DIV {_BITS} AS block",
        f"shiftleft(1L, int(rank % {_BITS})) AS mask",
    )
    ranks = f"sequence(block * {_BITS}, (block + 1) * {_BITS} - 1)"
    is_unseen = f"r < {n_movies} AND bit_get(coalesce(mask, 0), int(r % {_BITS})) = 0"
    blocks = blocks.withColumn("_asked", F.lit(True))
    passthrough_cols = (
        F.max(name).alias(name) for name in blocks.drop("user_id", "block").columns
    )
    return (
        blocks.unionByName(masks, allowMissingColumns=True)
        .groupBy("user_id", "block")
        .agg(F.bit_or("mask").alias("mask"), *passthrough_cols)
        .filter("_asked")
        .withColumn("gaps", F.expr(f"slice(filter({ranks}, r -> {is_unseen}), 1, {k})"))
        .drop("block", "mask", "_asked")
    )


def recommend_by_factors(
    model: FactorModel, ratings: DataFrame, k: int, cell_size: int = CELL_SIZE
) -> DataFrame:
    """Return each user's top ``k`` unrated movies under a factor model: ``(user_id, place, movie_id, prediction)``."""
    users = model.users.selectExpr(
        "user_id AS query_id", "array_append(factors, 1D) AS vector"
    )
    movies = model.movies.join(model.bias.effects["movie_id"], "movie_id").selectExpr(
        "movie_id AS item_id", "array_append(factors, effect) AS vector"
    )
    already_rated = filter_rated(ratings).selectExpr(
        "user_id AS query_id", "movie_id AS item_id"
    )
    effects = model.bias.effects["user_id"].selectExpr("user_id AS query_id", "effect")
    top_k = top_matches(
        users.join(effects, "query_id"),
        UpperBoundTierIndex(movies, users, cell_size),
        k,
        already_rated,
    )
    # Scores that differ only in the last bit can round to equal predictions, so re-sort by prediction.
    predictions = sort_matches(
        "matches", F.expr(f"{sql_double(model.bias.mean)} + effect")
    )
    return _listed(top_k, predictions).toDF(
        "user_id", "place", "movie_id", "prediction"
    )


def _listed(df: DataFrame, matches: Column) -> DataFrame:
    """Explode ``matches`` into one ``(query_id, place, item_id, score)`` row per match."""
    return df.select("query_id", F.posexplode(matches)).selectExpr(
        "query_id", "pos + 1 AS place", "col.*"
    )


def find_similar_movies(
    model: FactorModel, k: int, cell_size: int = CELL_SIZE
) -> DataFrame:
    """Return each movie's ``k`` nearest neighbours: ``(movie_id, place, similar_movie_id, similarity)``.

    The score is the cosine similarity of the factor vectors times l / sqrt(l^2 + ``SIMILARITY_DAMPING``^2),
    where l is the neighbour's factor norm. The damping stops a rarely rated movie from ranking first by
    chance. Appending one dimension turns the score into the inner product of two unit vectors.
    A movie with all-zero factors has similarity 0 to every movie, so its neighbours are the smallest ids.
    """
    queries = model.movies.filter(length("factors") > 0).select(
        F.col("movie_id").alias("query_id"),
        F.array_append(l2_normalize("factors"), 0.0).alias("vector"),
    )
    augmented = F.transform(
        l2_normalize(F.array_append("factors", SIMILARITY_DAMPING)),
        lambda x: F.round(x, 12),
    )
    # Ties are broken by the smaller id, so only the first k + 1 movies with identical vectors can appear in a result.
    items = (
        model.movies.select(
            F.col("movie_id").alias("item_id"), augmented.alias("vector")
        )
        .withColumn(
            "copy", F.row_number().over(Window.partitionBy("vector").orderBy("item_id"))
        )
        .filter(F.col("copy") <= k + 1)
        .drop("copy")
    )
    neighbours = top_matches(queries, SphericalCellIndex(items, cell_size), k + 1)
    matches = _listed(
        neighbours,
        F.slice(
            F.filter("matches", lambda match: match.item_id != F.col("query_id")), 1, k
        ),
    )
    smallest_ids = [
        movie_id
        for (movie_id,) in model.movies.select("movie_id")
        .orderBy("movie_id")
        .take(k + 1)
    ]
    fallback_ids = F.slice(
        F.array_remove(F.lit(smallest_ids).cast("array<bigint>"), F.col("movie_id")),
        1,
        k,
    )
    zero_vector_matches = model.movies.filter(length("factors") == 0).select(
        "movie_id", F.posexplode(fallback_ids)
    )
    matches = matches.union(
        zero_vector_matches.selectExpr("movie_id", "pos + 1", "col", "0D")
    )
    return matches.toDF("movie_id", "place", "similar_movie_id", "similarity")
