"""Standard errors for tuning curves, and which penalties are statistically indistinguishable from the best.

Errors are correlated within a user, so rows are not independent samples. Scored rows are grouped either by
user or by fold, and the curve is recomputed leaving out one group at a time (Kott, "The Delete-a-Group
Jackknife"). This needs only a sum and a count per group and penalty, so rows are scored once, just as for
the curve alone. Each penalty is compared with the best on the same rows. This paired comparison cancels their
shared error and detects differences far smaller than either penalty's own standard error.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelrate.defaults import MOVIE_USER, NEAREST_KEYS, PENALTY_GRID, VALIDATION_SEED
from reelrate.features import with_features
from reelrate.models.family import ModelFamily
from reelrate.models.metrics import ERROR_DECIMALS, best_candidate_order, mark_best
from reelrate.models.slots import SlotModels, kfold_training_slots
from reelrate.models.tuning import penalty_grid
from reelrate.operators.frames import small_table
from reelrate.operators.sampling import assign_stratified_folds
from reelrate.sources.tables import filter_rated

_USER_GROUPS = 101  # Prime, so that evenly spaced user IDs still cover all groups
_MAX_STANDARD_ERRORS = 2


def sweep_with_confidence(
    train: DataFrame,
    test: DataFrame,
    keys: Sequence[str],
    penalties: Sequence[float] = PENALTY_GRID,
    movies: DataFrame | None = None,
    n_groups: int = _USER_GROUPS,
) -> DataFrame:
    """Return the ``penalty_sweep`` curve as a :func:`jackknifed_curve`, grouping by ``user_id`` modulo ``n_groups``.

    The standard errors reflect only the sampling of test users; the training set is treated as fixed.
    """
    if n_groups < 2:
        raise ValueError(f"there must be at least two groups, not {n_groups}")
    family = ModelFamily(
        train, penalty_grid(keys, penalties), nearest=NEAREST_KEYS, movies=movies
    )
    grouped_df = with_features(test, movies, keys).withColumn(
        "_group", F.pmod("user_id", F.lit(n_groups))
    )
    return jackknifed_curve(
        family.errors(grouped_df, by=["_group"]), "_group", penalties
    )


def cross_validate_stratified(
    ratings: DataFrame,
    n_folds: int = 5,
    penalties: Sequence[float] = PENALTY_GRID,
    seed: int = VALIDATION_SEED,
) -> DataFrame:
    """Return the movie and user model's :func:`jackknifed_curve` over random folds stratified by rating.

    Each rating is scored once by a model trained on the other folds, provided that model has seen its movie and
    user. As in a random holdout, repeated ratings may leak between training and test folds. The fold models share
    most of their training rows, so the standard errors tend to be underestimated.
    """
    unique_penalties = [spec.penalty for spec in penalty_grid(MOVIE_USER, penalties)]
    folds_df = assign_stratified_folds(
        filter_rated(ratings), "rating", n_folds, seed
    ).selectExpr(*MOVIE_USER, "rating", "fold AS slot")
    models = SlotModels(
        folds_df, kfold_training_slots(n_folds), unique_penalties, errors_only=True
    )
    return jackknifed_curve(models.errors(by=["slot"]), "slot", unique_penalties)


def jackknifed_curve(
    errors_df: DataFrame, group_col: str, penalties: Sequence[float]
) -> DataFrame:
    """Aggregate ``(group_col, penalty, n_scored, rmse)`` to one row per penalty, with jackknife standard errors.

    All penalties must have been scored on the same rows. In the output, ``rmse`` covers all ``n_scored`` rows
    and ``standard_error`` is its standard error. ``excess`` is the RMSE minus that of the ``is_best`` penalty,
    and ``excess_error`` is its standard error. ``is_plausible`` is true if ``excess`` is at most twice
    ``excess_error``.

    Groups with no scored rows are ignored. With a single group, the standard errors and ``is_plausible`` are
    null; with no groups, ``rmse`` and ``excess`` are null too. The input has at most one row per group and
    penalty, regardless of the dataset size.
    """
    penalty_window = Window.partitionBy("penalty")
    group_sse = F.col("n_scored") * F.col("rmse") ** 2
    n_total = F.sum("n_scored").over(penalty_window)
    total_sse = F.sum(group_sse).over(penalty_window)
    replicates_df = errors_df.filter("n_scored > 0").select(
        group_col,
        "penalty",
        "n_scored",
        F.sqrt(total_sse / n_total).alias("rmse"),
        F.sqrt(F.try_divide(total_sse - group_sse, n_total - F.col("n_scored"))).alias(
            "rmse_without"
        ),
    )
    rank_window = Window.partitionBy(group_col).orderBy(
        *best_candidate_order("penalty")
    )
    paired_df = replicates_df.withColumns(
        {
            f"excess{suffix}": F.col(f"rmse{suffix}")
            - F.first(f"rmse{suffix}").over(rank_window)
            for suffix in ("", "_without")
        }
    )
    grid_df = small_table(
        errors_df.sparkSession,
        [(float(value), 0) for value in penalties],
        "penalty DOUBLE, n_scored LONG",
    )
    pooled_df = (
        paired_df.unionByName(grid_df, allowMissingColumns=True)
        .groupBy("penalty")
        .agg(
            F.sum("n_scored").alias("n_scored"),
            F.max("rmse").alias("rmse"),
            _jackknife_error("rmse_without").alias("standard_error"),
            F.max("excess").alias("excess"),
            _jackknife_error("excess_without").alias("excess_error"),
        )
    )
    lower_bound = F.round(
        F.col("excess") - _MAX_STANDARD_ERRORS * F.col("excess_error"), ERROR_DECIMALS
    )
    return mark_best(pooled_df).withColumn("is_plausible", lower_bound <= 0)


def _jackknife_error(replicate_col: str) -> Column:
    return F.sqrt((F.count(replicate_col) - 1) * F.var_pop(replicate_col))
