"""Exact quantiles from value counts.

Spark's ``percentile`` collects all distinct values of a group in one task. Here they stay distributed
across the cluster, so the same code handles both half-star ratings and continuous measures.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelrate.operators.frames import small_table
from reelrate.operators.ordering import with_running_totals


def with_positions(
    counts: DataFrame, value_col: str, by: Sequence[str] = ()
) -> DataFrame:
    """Add the running totals that :func:`quantile` needs to the counts ``n`` of non-null values, per ``by`` group."""
    return with_running_totals(counts, [value_col], {"position": "n"}, by)


def quantile(value_col: str, probability: float) -> Column:
    """Build an aggregate over :func:`with_positions` for the linearly interpolated value at rank 1 + p(n - 1)."""
    index = f"(position_total - 1) * {probability}D"
    lower = f"min(`{value_col}`) FILTER (WHERE position > floor({index}))"
    upper = f"min(`{value_col}`) FILTER (WHERE position > ceil({index}))"
    return F.expr(f"{lower} + max({index} % 1) * ({upper} - {lower})")


def value_counts(
    df: DataFrame, columns: Sequence[str], weight_col: str | None = None
) -> DataFrame:
    """Count the values of several numeric columns in one scan, returning ``(measure, x, n)`` rows."""
    combinations = df.groupBy(*columns).agg(F.sum(weight_col or F.lit(1)).alias("n"))
    values = [F.col(name).cast("double").alias(name) for name in columns]
    return (
        combinations.unpivot("n", values, "measure", "x")
        .groupBy("measure", "x")
        .agg(F.sum("n").alias("n"))
    )


def summarize(counts: DataFrame, measures: Sequence[str]) -> DataFrame:
    """Aggregate :func:`value_counts` output into one row per measure: counts, min, max, quartiles and mean."""
    placeholders = small_table(
        counts.sparkSession,
        [(name, None, 0) for name in measures],
        "measure STRING, x DOUBLE, n BIGINT",
    )
    counts_with_missing = counts.unionByName(placeholders).selectExpr(
        "measure", "x", "if(x IS NULL, n, 0) AS n_missing", "if(x IS NULL, 0, n) AS n"
    )
    return (
        with_positions(counts_with_missing, "x", by=["measure"])
        .groupBy("measure")
        .agg(
            F.sum("n").alias("n_values"),
            F.sum("n_missing").alias("n_missing"),
            F.min("x").alias("min_value"),
            quantile("x", 0.25).alias("q1"),
            quantile("x", 0.5).alias("q2"),
            F.expr("try_divide(sum(x * n), sum(n)) AS mean_value"),
            quantile("x", 0.75).alias("q3"),
            F.max("x").alias("max_value"),
        )
    )
