"""Jobs that write a top-k list for every user or movie."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reelrate.models.bias import BiasRegressor
from reelrate.models.factors import FactorModel, FactorSettings, fit_factors
from reelrate.models.recommend import (
    find_similar_movies,
    recommend_by_effects,
    recommend_by_factors,
)
from reelrate.operators.lookup import Dimension, attach
from reelrate.sources.tables import MOVIES, RATINGS, get_table_paths
from reelrate.storage.job_folder import JobFolder


def recommend_top_movies(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, *, k: int = 10
) -> DataFrame:
    """Write ``recommendations``: each user's top-k unrated movies, ranked by the movie and user bias model."""
    job = JobFolder(
        spark,
        "recommend_top_movies",
        output_dir,
        get_table_paths(data_dir, RATINGS),
        k=k,
    )
    ratings = RATINGS.read(spark, data_dir)
    return job.table(
        "recommendations",
        lambda: recommend_by_effects(BiasRegressor().fit(ratings), ratings, k),
    )


def factor_recommendations(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    k: int = 10,
    **settings: float,
) -> DataFrame:
    """Fit and save a factor ``model``, and use it to write personalized ``recommendations`` for every user."""
    job = JobFolder(
        spark,
        "factor_recommendations",
        output_dir,
        get_table_paths(data_dir, RATINGS),
        k=k,
        **settings,
    )
    ratings = RATINGS.read(spark, data_dir)
    model = job.model(
        FactorModel, lambda: fit_factors(ratings, FactorSettings(**settings))
    )
    return job.table("recommendations", lambda: recommend_by_factors(model, ratings, k))


def similar_movies(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    k: int = 10,
    **settings: float,
) -> DataFrame:
    """Fit and save a factor ``model``, and write each movie's k nearest ``neighbours`` with their titles."""
    job = JobFolder(
        spark,
        "similar_movies",
        output_dir,
        get_table_paths(data_dir, RATINGS, MOVIES),
        k=k,
        **settings,
    )
    model = job.model(
        FactorModel,
        lambda: fit_factors(RATINGS.read(spark, data_dir), FactorSettings(**settings)),
    )
    pairs = job.table("pairs", lambda: find_similar_movies(model, k))

    def join_titles() -> DataFrame:
        titles = MOVIES.read(spark, data_dir).select("movie_id", "title")
        movie_dim = Dimension(titles, "movie_id")
        # Few movies appear as neighbours, so their titles can be broadcast even when the full catalogue is too large.
        neighbour_ids = pairs.select("similar_movie_id").distinct()
        neighbour_titles = titles.toDF("similar_movie_id", "similar_title").join(
            neighbour_ids, "similar_movie_id"
        )
        neighbour_dim = Dimension.stored(neighbour_titles, "similar_movie_id")
        return attach(pairs, movie_dim, neighbour_dim).select(
            "movie_id",
            "title",
            "place",
            "similar_movie_id",
            "similar_title",
            "similarity",
        )

    return job.table("neighbours", join_titles)
