"""Ranking quality evaluation for recommendation lists."""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelrate.defaults import PENALTY
from reelrate.functions.numbers import round_for_comparison
from reelrate.models.bias import movie_effects
from reelrate.models.list_quality import liked_movies, ranking_metrics
from reelrate.models.recommend import top_unrated_movies
from reelrate.operators.frames import run_concurrently, union_all
from reelrate.sources.tables import PROBE_RATINGS, RATINGS, filter_rated
from reelrate.storage.scratch import materialize


def recommendation_quality(
    spark: SparkSession, data_dir: str, *, k: int = 10, penalty: float = PENALTY
) -> DataFrame:
    """Evaluate recommendations ranked by regularized effect and by popularity against users' liked probe movies."""
    train = filter_rated(RATINGS.read(spark, data_dir))
    movies = movie_effects(train, penalty)
    liked = materialize(liked_movies(train, PROBE_RATINGS.read(spark, data_dir)))
    users = liked.groupBy("user_id").agg(F.count("*").alias("n_liked"))
    n_users = users.count()

    def evaluate_method(method: str, score: Column) -> DataFrame:
        recommendations = top_unrated_movies(movies, [score.desc()], users, train, k)
        return ranking_metrics(recommendations, liked, n_users, k).select(
            F.lit(method).alias("method"), "*"
        )

    score_by_method = {
        "effect": round_for_comparison("effect"),
        "popularity": F.col("n_ratings"),
    }
    return union_all(
        run_concurrently(
            spark, [partial(evaluate_method, *item) for item in score_by_method.items()]
        )
    )
