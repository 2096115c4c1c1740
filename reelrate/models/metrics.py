"""Root mean squared error (RMSE) for one or more prediction expressions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelrate.operators.sums import Term, aggregate_sums

# RMSE values that agree to this many decimals differ only by floating-point summation order.
ERROR_DECIMALS = 12


def rmse(prediction: Column | str | float | None, label: str = "rating") -> Column:
    """Return an aggregate for the RMSE of a column or constant, ignoring rows with a null prediction or label."""
    prediction_col = (
        F.col(prediction) if isinstance(prediction, str) else F.lit(prediction)
    )
    return F.sqrt(F.avg(F.pow(prediction_col - F.col(label), 2)))


def error_table(
    scored: DataFrame,
    predictions: Sequence[Term | str],
    not_null_conditions: Sequence[str],
    label: str = "rating",
    by: Sequence[str] = (),
) -> DataFrame:
    """Compute the RMSE of several predictions at once, returning ``(*by, position, n_rows, n_scored, rmse)``.

    ``predictions`` are SQL expressions, and ``position`` is their zero-based index. ``not_null_conditions`` holds
    one cheap SQL predicate per prediction, true exactly where it is non-null. Rows with a null label are excluded.
    """
    terms = (
        (prediction,) if isinstance(prediction, str) else prediction
        for prediction in predictions
    )
    squared_errors = [("pow(", *term, f" - `{label}`, 2)") for term in terms]
    conditions = list(dict.fromkeys(not_null_conditions))
    counts = {
        "n_rows": "count(*)",
        "counts": f"array({', '.join(f'count_if({cond})' for cond in conditions)})",
    }
    condition_indices = ", ".join(
        str(conditions.index(cond)) for cond in not_null_conditions
    )
    return (
        aggregate_sums(
            scored.filter(f"`{label}` IS NOT NULL"),
            by,
            "squared",
            squared_errors,
            also=counts,
        )
        .selectExpr(
            "*", f"posexplode(array({condition_indices})) AS (position, condition)"
        )
        .withColumns(
            {
                "n_rows": F.expr("coalesce(n_rows, 0)"),
                "n_scored": F.expr("coalesce(counts[condition], 0)"),
            }
        )
        .selectExpr(
            *by,
            "position",
            "n_rows",
            "n_scored",
            "sqrt(try_divide(get(squared, position), n_scored)) AS rmse",
        )
    )


def mask_incomplete_errors(errors: DataFrame) -> DataFrame:
    """Set ``rmse`` to null for models that left rows unscored, as it isn't comparable with the others."""
    return errors.withColumn("rmse", F.expr("if(n_scored = n_rows, rmse, NULL)"))


def best_candidate_order(*penalty_cols: str) -> list[Column]:
    """Return sort keys that order candidates by ascending RMSE, breaking ties by the smallest penalties."""
    return [F.round("rmse", ERROR_DECIMALS).asc_nulls_last(), *map(F.col, penalty_cols)]


def mark_best(curve: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Add an ``is_best`` flag to a tuning curve of ``penalty`` and ``rmse``, evaluated within each ``by`` group."""
    is_first = (
        F.row_number().over(
            Window.partitionBy(*by).orderBy(*best_candidate_order("penalty"))
        )
        == 1
    )
    return curve.withColumn("is_best", is_first & F.col("rmse").isNotNull())
