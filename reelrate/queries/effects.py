"""Queries for fitted movie and user effects and their distributions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelrate.defaults import MOVIE, MOVIE_PENALTY, PENALTY, USER
from reelrate.functions.numbers import snap_to_zero
from reelrate.models.bias import BiasRegressor, movie_effects
from reelrate.models.updates import fold_in
from reelrate.operators.coverage import flag_unseen
from reelrate.operators.histogram import Bins, histogram
from reelrate.sources.feed import deduplicate_events
from reelrate.sources.tables import RATING_FEED, RATINGS, filter_rated


def fit_movie_effects(
    spark: SparkSession, data_dir: str, *, penalty: float = MOVIE_PENALTY
) -> DataFrame:
    """Return the unregularized and regularized effect of each movie."""
    effect = F.col("effect")
    n_ratings = F.col("n_ratings")
    return movie_effects(RATINGS.read(spark, data_dir), 0).select(
        "movie_id",
        "n_ratings",
        snap_to_zero(effect).alias("plain_effect"),
        snap_to_zero(effect * (n_ratings / (n_ratings + penalty))).alias(
            "shrunk_effect"
        ),
    )


def fit_user_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's unregularized effect, before and after adjusting for movie effects."""
    ratings = filter_rated(RATINGS.read(spark, data_dir))
    model = BiasRegressor(MOVIE, 0).fit(ratings)
    return (
        model.transform(ratings)
        .groupBy("user_id")
        .agg(
            F.count("*").alias("n_ratings"),
            snap_to_zero(F.avg("rating") - F.lit(model.mean)).alias("alone_effect"),
            snap_to_zero(F.expr("avg(rating - prediction)")).alias(
                "after_movie_effect"
            ),
        )
    )


def movie_effect_histogram(
    spark: SparkSession, data_dir: str, *, n_bins: int = 10
) -> DataFrame:
    """Return a histogram of the unregularized movie effects."""
    return histogram(
        movie_effects(RATINGS.read(spark, data_dir), 0), "effect", Bins(count=n_bins)
    )


def fold_in_new_users(
    spark: SparkSession, data_dir: str, *, penalty: float = PENALTY
) -> DataFrame:
    """Estimate an effect for each new user in the feed without refitting the movie effects."""
    ratings = filter_rated(RATINGS.read(spark, data_dir))
    new_user_events = flag_unseen(
        filter_rated(RATING_FEED.read(spark, data_dir)), ratings, USER
    ).filter("unseen_user_id")
    return fold_in(
        BiasRegressor(MOVIE, penalty).fit(ratings), deduplicate_events(new_user_events)
    )
