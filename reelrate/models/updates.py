"""Incremental updates of a fitted movie and user bias model with new ratings."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelrate.functions.numbers import sql_double
from reelrate.models.bias import BiasModel
from reelrate.operators.lookup import Dimension, attach
from reelrate.sources.tables import IDS, filter_rated
from reelrate.storage.scratch import materialize


def fold_in(model: BiasModel, ratings: DataFrame) -> DataFrame:
    """Compute user effects with the model's mean and movie effects held fixed: ``(user_id, n_votes, n_used, effect)``.

    Only ratings of movies seen in training are used; a user with no such ratings gets an effect of 0.
    """
    movie_effects = model.effects["movie_id"].selectExpr(
        "movie_id", "effect AS movie_effect"
    )
    movie_dim = Dimension(movie_effects, "movie_id", never_null=IDS)
    residual_sum = f"sum(rating - {sql_double(model.mean)} - movie_effect)"
    regularized_count = f"count(movie_effect) + {sql_double(model.getPenalty())}"
    return (
        attach(filter_rated(ratings), movie_dim)
        .groupBy("user_id")
        .agg(
            F.count("*").alias("n_votes"),
            F.count("movie_effect").alias("n_used"),
            F.expr(
                f"coalesce(try_divide({residual_sum}, {regularized_count}), 0) AS effect"
            ),
        )
    )


def refresh_model(
    model: BiasModel, history: DataFrame, new_ratings: DataFrame
) -> BiasModel:
    """Return an updated model equivalent to a full refit on ``history`` plus ``new_ratings``.

    ``model`` must have been fitted on ``history``. The mean and movie effects are updated from the model's
    totals and the new ratings. Every user effect depends on those, so recomputing the user effects
    requires one pass over ``history``.
    """
    penalty = sql_double(model.getPenalty())
    rating_sum = (
        f"effect * (n_ratings + {penalty}) + n_ratings * {sql_double(model.mean)}"
    )
    totals = materialize(
        model.effects["movie_id"]
        .selectExpr("movie_id", "n_ratings", f"{rating_sum} AS stars")
        .unionByName(
            filter_rated(new_ratings).selectExpr(
                "movie_id", "1L AS n_ratings", "rating AS stars"
            )
        )
        .groupBy("movie_id")
        .agg(F.sum("n_ratings").alias("n_ratings"), F.sum("stars").alias("stars"))
    )
    n_ratings, mean = totals.selectExpr(
        "coalesce(sum(n_ratings), 0)", "try_divide(sum(stars), sum(n_ratings))"
    ).first()
    movies = totals.selectExpr(
        "movie_id",
        "n_ratings",
        f"(stars - n_ratings * {sql_double(mean)}) / (n_ratings + {penalty}) AS effect",
    )
    movie_model = BiasModel(
        model.spark, n_ratings, mean, {"movie_id": movies}, model.getPenalty()
    )

    columns = ["user_id", "movie_id", "rating"]
    users = fold_in(
        movie_model, history.select(*columns).unionByName(new_ratings.select(*columns))
    )
    effects = {
        "movie_id": movies,
        "user_id": users.selectExpr("user_id", "n_votes AS n_ratings", "effect"),
    }
    return BiasModel(model.spark, n_ratings, mean, effects, model.getPenalty())
