"""Model leaderboards. A lineup maps model names, in display order, to their candidate specs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelrate.defaults import (
    MOVIE,
    MOVIE_PENALTY,
    MOVIE_USER,
    MOVIE_USER_AGE,
    NEAREST_KEYS,
    PENALTY_GRID,
    USER,
    get_model_name,
)
from reelrate.models.family import ModelFamily, ModelSpec
from reelrate.models.metrics import (
    best_candidate_order,
    mark_best,
    mask_incomplete_errors,
)
from reelrate.models.tuning import penalty_grid

type Lineup = dict[str, list[ModelSpec]]


def unregularized_lineup(*model_keys: tuple[str, ...]) -> Lineup:
    """Build a lineup with one unregularized model per tuple of keys."""
    return {get_model_name(keys): [ModelSpec(keys)] for keys in model_keys}


def tuned(*model_keys: tuple[str, ...], grid: Sequence[float] = PENALTY_GRID) -> Lineup:
    """Build a lineup with one model per tuple of keys, each with a candidate for every penalty in ``grid``."""
    return {
        f"tuned:{get_model_name(keys)}": penalty_grid(keys, grid) for keys in model_keys
    }


UNREGULARIZED_MODELS = unregularized_lineup((), MOVIE, USER, MOVIE_USER, MOVIE_USER_AGE)
REGULARIZED_MOVIE: Lineup = {"regularized:movie": [ModelSpec(MOVIE, MOVIE_PENALTY)]}


def fit_lineup(train: DataFrame, lineup: Lineup) -> ModelFamily:
    """Fit all candidates together."""
    return ModelFamily(
        train,
        [spec for specs in lineup.values() for spec in specs],
        nearest=NEAREST_KEYS,
    )


def score_lineup(train: DataFrame, test: DataFrame, lineup: Lineup) -> DataFrame:
    """Fit all candidates and return their :func:`lineup_scores`."""
    return lineup_scores(fit_lineup(train, lineup), test, lineup)


def lineup_scores(family: ModelFamily, test: DataFrame, lineup: Lineup) -> DataFrame:
    """Return ``(run_order, model, penalty, n_rows, n_scored, rmse)`` for every candidate of a fitted lineup."""
    run_orders = ", ".join(
        str(order) for order, specs in enumerate(lineup.values(), 1) for _ in specs
    )
    return (
        family.errors(test)
        .withColumn("run_order", F.expr(f"array({run_orders})[position]"))
        .withColumn("model", F.element_at(F.lit(list(lineup)), F.col("run_order")))
        .select("run_order", "model", "penalty", "n_rows", "n_scored", "rmse")
    )


def leaderboard(scores: DataFrame) -> DataFrame:
    """Return each model's best candidate as ``(run_order, model, penalty, test_rows, rmse)``.

    ``rmse`` is null if any test rows could not be scored.
    """
    rank = F.row_number().over(
        Window.partitionBy("run_order").orderBy(*best_candidate_order("penalty"))
    )
    best = mask_incomplete_errors(scores).withColumn("place", rank).filter("place = 1")
    return best.selectExpr(
        "run_order", "model", "penalty", "n_rows AS test_rows", "rmse"
    ).orderBy("run_order")


def tuning_curve(scores: DataFrame, *label_columns: str) -> DataFrame:
    """Return ``(*label_columns, model, penalty, rmse, is_best)`` from the scores of a lineup with one tuned model."""
    return mark_best(
        mask_incomplete_errors(scores)
        .filter("model LIKE 'tuned:%'")
        .select(*label_columns, "model", "penalty", "rmse")
    )
