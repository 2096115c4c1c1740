"""Grid search, cross-validation and backtesting for regularization penalties."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelrate.defaults import MOVIE, MOVIE_USER, NEAREST_KEYS, PENALTY, PENALTY_GRID
from reelrate.features import with_features
from reelrate.functions.numbers import sql_double, to_sql_double_array
from reelrate.functions.times import rating_year
from reelrate.models.family import ModelFamily, ModelSpec
from reelrate.models.metrics import mark_best
from reelrate.models.slots import SlotModels, kfold_training_slots
from reelrate.operators.frames import small_table
from reelrate.sources.tables import filter_rated


def penalty_grid(
    keys: Sequence[str], penalties: Sequence[float] = PENALTY_GRID
) -> list[ModelSpec]:
    """Return one model spec over ``keys`` for each distinct penalty."""
    if not penalties:
        raise ValueError("the grid needs at least one penalty")
    return [ModelSpec(tuple(keys), penalty) for penalty in dict.fromkeys(penalties)]


def penalty_sweep(
    train: DataFrame,
    test: DataFrame,
    keys: Sequence[str],
    penalties: Sequence[float] = PENALTY_GRID,
    movies: DataFrame | None = None,
) -> DataFrame:
    """Return the tuning curve ``(penalty, n_scored, rmse, is_best)`` over the test rows with no unseen levels.

    The best RMSE is optimistic, since the same rows are used to select and evaluate the penalty. If the
    ``movies`` catalogue is given, missing key columns are derived.
    """
    family = ModelFamily(
        train, penalty_grid(keys, penalties), nearest=NEAREST_KEYS, movies=movies
    )
    return mark_best(
        family.errors(with_features(test, movies, keys)).select(
            "penalty", "n_scored", "rmse"
        )
    )


def cross_validate(
    ratings: DataFrame, n_folds: int = 5, penalties: Sequence[float] = PENALTY_GRID
) -> DataFrame:
    """Cross-validate the movie and user bias model, returning its tuning curve pooled over all folds.

    The fold is (user_id + movie_id) modulo ``n_folds``, so repeat ratings of the same pair can't leak across folds.
    """
    fold = F.expr(
        f"int(pmod(pmod(user_id, {n_folds}) + pmod(movie_id, {n_folds}), {n_folds}))"
    )
    distinct_penalties = [spec.penalty for spec in penalty_grid(MOVIE_USER, penalties)]
    rows = filter_rated(ratings).select(*MOVIE_USER, "rating", fold.alias("slot"))
    models = SlotModels(
        rows, kfold_training_slots(n_folds), distinct_penalties, errors_only=True
    )
    return mark_best(models.errors().drop("n_rows"))


def backtest(
    ratings: DataFrame, first_year: int, last_year: int, penalty: float = PENALTY
) -> DataFrame:
    """Score each year with a model trained on all earlier years: ``(test_year, n_train, n_test, n_scored, rmse)``."""
    # Slot 0 holds all ratings from before the first test year.
    base_year = first_year - 1
    slots = range(last_year - base_year + 1)
    year = rating_year()
    rows = (
        filter_rated(ratings)
        .filter(year <= last_year)
        .withColumn("slot", F.greatest(year - base_year, F.lit(0)))
    )
    train_slots = [range(slot) for slot in slots]
    models = SlotModels(
        rows.select(*MOVIE_USER, "rating", "slot"),
        train_slots,
        [penalty],
        errors_only=True,
    )
    train_counts = small_table(
        ratings.sparkSession,
        [(slot, models.n_ratings[slot]) for slot in slots[1:]],
        "slot INT, n_train BIGINT",
    )
    return train_counts.join(models.errors(by=["slot"]), "slot", "left").selectExpr(
        f"slot + {base_year} AS test_year",
        "n_train",
        "coalesce(n_rows, 0) AS n_test",
        "coalesce(n_scored, 0) AS n_scored",
        "rmse",
    )


def sweep_penalty_pairs(
    train: DataFrame, test: DataFrame, penalties: Sequence[float] = PENALTY_GRID
) -> DataFrame:
    """Compute the exact RMSE for every pair of penalties: ``(movie_penalty, user_penalty, n_scored, rmse)``.

    For a given movie penalty, a row's error is e - t / (n + user penalty), where e is the residual after the
    movie effect, and t and n are the user's training residual sum and count. The sums of e^2, e * t
    and t^2, grouped by n, therefore give the RMSE for any user penalty at the cost of a single sweep.
    """
    family = ModelFamily(train, penalty_grid(MOVIE_USER, penalties))
    movie_spec = ModelSpec(MOVIE, penalties[0])
    moments = (
        family.attach(filter_rated(test), how="inner")
        .selectExpr(
            f"rating - {sql_double(family.mean)} AS centred",
            f"{family.support(movie_spec)} AS movie_count",
            f"{family.effect(movie_spec)} * (movie_count + {sql_double(movie_spec.penalty)}) AS movie_total",
            f"{family.support(family.specs[0])} AS n",
            f"array({', '.join(map(family.effect, family.specs))}) AS user_effects",
        )
        .selectExpr("*", "posexplode(user_effects) AS (position, user_effect)")
        .selectExpr(
            "n",
            f"{to_sql_double_array(penalties)}[position] AS movie_penalty",
            "centred - movie_total / (movie_count + movie_penalty) AS e",
            "user_effect * (n + movie_penalty) AS t",
        )
        .groupBy("movie_penalty", "n")
        .agg(
            *map(
                F.expr,
                [
                    "count(*) AS n_scored",
                    "sum(e * e) AS ee",
                    "sum(e * t) AS et",
                    "sum(t * t) AS tt",
                ],
            )
        )
    )
    zero_counts = small_table(
        train.sparkSession,
        [(float(penalty), 0) for penalty in penalties],
        "movie_penalty DOUBLE, n_scored BIGINT",
    )
    sse = "sum(greatest(ee - 2 * et / (n + user_penalty) + tt / pow(n + user_penalty, 2), 0))"
    return (
        moments.unionByName(zero_counts, allowMissingColumns=True)
        .withColumn(
            "user_penalty", F.expr(f"explode({to_sql_double_array(penalties)})")
        )
        .groupBy("movie_penalty", "user_penalty")
        .agg(
            F.sum("n_scored").alias("n_scored"),
            F.expr(f"sqrt(try_divide({sse}, sum(n_scored))) AS rmse"),
        )
    )
