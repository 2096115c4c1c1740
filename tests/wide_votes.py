"""Synthetic test ratings with many users and one hot user ID that skews any block it falls in."""

import numpy as np
import pandas as pd
import pyarrow as pa

from tests.work import TaskMetrics, operators


def make_wide_ratings(spark, seed: int = 0, n_rows: int = 3000):
    """Generate skewed ratings and return them as both a Spark and a pandas DataFrame."""
    rng = np.random.default_rng(seed)
    ratings_pdf = pd.DataFrame(
        {
            "user_id": np.where(
                rng.random(n_rows) < 0.6, 7, rng.integers(0, 400, n_rows)
            ),
            "movie_id": rng.integers(0, 900, n_rows) // rng.choice([1, 100], n_rows),
            "rating": rng.integers(1, 11, n_rows) / 2,
            "slot": rng.integers(0, 3, n_rows).astype("int32"),
        }
    )
    return spark.createDataFrame(pa.table(ratings_pdf)), ratings_pdf


def residuals(
    train_pdf: pd.DataFrame, test_pdf: pd.DataFrame, keys, penalty: float
) -> pd.Series:
    """Fit a reference additive model and return its test residuals, with NaN for key values unseen in training."""
    train_residuals = train_pdf.rating - train_pdf.rating.mean()
    test_residuals = test_pdf.rating - train_pdf.rating.mean()
    for key in keys:
        effects = train_residuals.groupby(train_pdf[key]).sum() / (
            train_pdf[key].value_counts() + penalty
        )
        train_residuals = train_residuals - train_pdf[key].map(effects)
        test_residuals = test_residuals - test_pdf[key].map(effects)
    return test_residuals


def out_of_fold_residuals(
    ratings_pdf: pd.DataFrame, folds: pd.Series, penalty: float
) -> pd.Series:
    """Return each row's residual from a movie and user effects model fitted on the other folds."""
    splits = (
        (ratings_pdf[folds != fold], ratings_pdf[folds == fold]) for fold in set(folds)
    )
    return pd.concat(
        residuals(*split, ["movie_id", "user_id"], penalty) for split in splits
    ).sort_index()


def max_sums_per_key(metrics: TaskMetrics, key: str) -> int:
    """Return the maximum number of sum expressions in any recorded HashAggregate that groups by ``key``."""
    hash_aggregates = (
        text
        for plan in metrics.plans
        for text, _ in operators(plan)
        if text.startswith("HashAggregate")
    )
    return max(
        (
            text.count("sum(")
            for text in hash_aggregates
            if f"{key}#" in text.partition("functions=")[0]
        ),
        default=0,
    )
