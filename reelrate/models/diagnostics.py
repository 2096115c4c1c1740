"""Error analysis for the movie and user model."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelrate.defaults import MOVIE, MOVIE_USER
from reelrate.functions.genres import genre_set
from reelrate.functions.numbers import round_for_comparison, sql_double
from reelrate.models.bias import BiasModel
from reelrate.models.family import ModelFamily, ModelSpec
from reelrate.models.metrics import rmse
from reelrate.operators.ordering import top_k_rows
from reelrate.sources.tables import filter_rated

# SQL predicate for each segment, based on whether the model has an effect for the row's user and movie.
COLD_START_SEGMENTS = {
    "known": "user_effect IS NOT NULL AND movie_effect IS NOT NULL",
    "new_user": "user_effect IS NULL AND movie_effect IS NOT NULL",
    "new_movie": "user_effect IS NOT NULL AND movie_effect IS NULL",
    "new_both": "user_effect IS NULL AND movie_effect IS NULL",
    "all": "true",
}


def errors_by_support(train: DataFrame, test: DataFrame, penalty: float) -> DataFrame:
    """Compute RMSE with and without regularization, in power-of-two buckets of the movie's training count."""
    unregularized = ModelSpec(MOVIE_USER)
    regularized = ModelSpec(MOVIE_USER, penalty)
    family = ModelFamily(train, [unregularized, regularized])
    return (
        family.attach(filter_rated(test), how="inner")
        .groupBy(
            F.expr(
                f"shiftleft(1L, length(bin({family.support(ModelSpec(MOVIE))})) - 1) AS support_from"
            )
        )
        .agg(
            F.count("*").alias("n_scored"),
            rmse(F.expr(family.prediction(unregularized))).alias("plain_rmse"),
            rmse(F.expr(family.prediction(regularized))).alias("shrunk_rmse"),
        )
    )


def errors_by_genre(model: BiasModel, test: DataFrame, movies: DataFrame) -> DataFrame:
    """Compute RMSE per genre, along with the baseline RMSE of predicting the training mean for the same rows."""
    return (
        model.transform(filter_rated(test))
        .filter("prediction IS NOT NULL")
        .groupBy("movie_id")
        .agg(
            F.count("*").alias("n"),
            F.expr("sum(pow(prediction - rating, 2)) AS squared"),
            F.expr(f"sum(pow({sql_double(model.mean)} - rating, 2)) AS baseline"),
        )
        .join(movies.select("movie_id", "genres"), "movie_id")
        .withColumn("genre", F.explode(genre_set()))
        .groupBy("genre")
        .agg(
            F.sum("n").alias("n_scored"),
            F.expr("sqrt(sum(squared) / sum(n)) AS rmse"),
            F.expr("sqrt(sum(baseline) / sum(n)) AS baseline_rmse"),
        )
    )


def worst_predictions(
    model: BiasModel, probe: DataFrame, movies: DataFrame, k: int
) -> DataFrame:
    """Return the ``k`` rows with the largest absolute error, with the movie title and training counts for context."""
    scored_df = model.decompose(filter_rated(probe)).filter("prediction IS NOT NULL")
    errors_df = scored_df.withColumn(
        "miss", round_for_comparison(F.expr("abs(prediction - rating)"))
    )
    worst_df = top_k_rows(errors_df, k, F.desc("miss"), "probe_id")
    return worst_df.join(movies.select("movie_id", "title"), "movie_id", "left").select(
        "place",
        "probe_id",
        "title",
        "rating",
        "prediction",
        "movie_ratings",
        "user_ratings",
    )


def errors_by_cold_start_segment(model: BiasModel, test: DataFrame) -> DataFrame:
    """Compute RMSE for each of ``COLD_START_SEGMENTS``, using a zero effect for unseen users and movies."""
    scored_df = model.copy({model.unseenAsAverage: True}).decompose(filter_rated(test))
    segments_sql = ", ".join(f"""struct(
            '{name}' AS segment,
            count_if({condition}) AS n_scored,
            sqrt(avg(pow(prediction - rating, 2)) FILTER (WHERE {condition})) AS rmse,
            sqrt(avg(pow({sql_double(model.mean)} - rating, 2)) FILTER (WHERE {condition})) AS baseline_rmse
        )""" for name, condition in COLD_START_SEGMENTS.items())
    return scored_df.selectExpr(f"array({segments_sql}) AS segments").select(
        F.inline("segments")
    )
