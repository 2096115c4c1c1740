"""Histogram binning for distribution charts.

Bins are centred on multiples of their width and closed on the right; the lowest is closed on both
sides. Empty bins between non-empty ones are kept.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelrate.functions.numbers import round_for_comparison
from reelrate.storage.scratch import materialize

_BINS_PER_ROW = 100_000


@dataclass(frozen=True)
class Bins:
    """Bin specification: a fixed ``width`` if given, otherwise ``count`` bins across the value range."""

    width: float | None = None
    count: int = 30

    def __post_init__(self) -> None:
        if self.count < 2 or (self.width is not None and self.width <= 0):
            raise ValueError("bins need a positive width, or a count of at least two")

    def width_for(self, span: Column) -> Column:
        """Return the fixed bin width, or derive one from the value range ``span`` (1 if all values are equal)."""
        if self.width is not None:
            return F.lit(float(self.width))
        return F.when(span > 0, span / (self.count - 1)).otherwise(1.0)


def histograms(values: DataFrame, charts: Mapping[str, Bins]) -> DataFrame:
    """Bin weighted values ``(chart, x, n)`` for all ``charts`` at once, skipping null values.

    Returns ``(chart, bin, lower_edge, upper_edge, n)``.
    """
    values = materialize(values.filter("x IS NOT NULL").select("chart", "x", "n"))
    grids = _build_bin_grids(values, charts)
    # Safe to broadcast: there is only one grid row per requested chart.
    binned = values.join(F.broadcast(grids), "chart").select(
        "chart", "width", _bin_index("x").alias("bin"), "n"
    )
    return (
        binned.unionByName(_empty_bins(grids))
        .groupBy("chart", "width", "bin")
        .agg(F.sum("n").alias("n"))
        .selectExpr(
            "chart",
            "bin",
            "(bin - 0.5D) * width AS lower_edge",
            "(bin + 0.5D) * width AS upper_edge",
            "n",
        )
    )


def histogram(
    df: DataFrame, column: Column | str, bins: Bins, weight: str | None = None
) -> DataFrame:
    """Compute the histogram of one column as ``(bin, lower_edge, upper_edge, n)``."""
    x = (F.col(column) if isinstance(column, str) else column).cast("double").alias("x")
    values = (
        df.groupBy(x)
        .agg(F.sum(weight or F.lit(1)).alias("n"))
        .withColumn("chart", F.lit("only"))
    )
    return histograms(values, {"only": bins}).drop("chart")


def _bin_index(value_col: str) -> Column:
    return F.greatest(
        F.ceil(round_for_comparison(F.col(value_col) / F.col("width")) - 0.5),
        F.col("first_bin"),
    )


def _build_bin_grids(values: DataFrame, charts: Mapping[str, Bins]) -> DataFrame:
    span = F.col("high") - F.col("low")
    width = F.coalesce(
        *(
            F.when(F.col("chart") == name, bins.width_for(span))
            for name, bins in charts.items()
        )
    )
    return (
        values.filter(F.col("chart").isin(*charts))
        .groupBy("chart")
        .agg(F.min("x").alias("low"), F.max("x").alias("high"))
        .withColumn("width", width)
        .withColumn(
            "first_bin",
            F.floor(round_for_comparison(F.col("low") / F.col("width")) + 0.5),
        )
        .select("chart", "width", "first_bin", _bin_index("high").alias("last_bin"))
    )


def _empty_bins(grids: DataFrame) -> DataFrame:
    """Generate every bin of each grid with a zero count, in chunks because one outlier can create a huge range."""
    return (
        grids.selectExpr(
            "*", f"explode(sequence(first_bin, last_bin, {_BINS_PER_ROW})) AS start"
        )
        .repartition("chart", "start")
        .selectExpr(
            "chart",
            "width",
            f"explode(sequence(start, least(last_bin, start + {_BINS_PER_ROW - 1}))) AS bin",
            "0L AS n",
        )
    )
