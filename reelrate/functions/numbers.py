"""Rating scale constants and helpers for handling floating-point error."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

MIN_RATING = 0.0
MAX_RATING = 5.0
RATING_STEP = 0.5

# Floating-point sums depend on summation order, so digits beyond this precision are treated as noise.
ROUNDING_DECIMALS = 9


def is_whole_star(rating: str = "rating") -> Column:
    """Return whether the rating is a whole number, or null for a null rating."""
    return F.col(rating) % 1 == 0


def round_for_comparison(value: Column | str) -> Column:
    """Round off floating-point error so that mathematically equal values compare as equal."""
    return F.round(value, ROUNDING_DECIMALS)


def snap_to_zero(value: Column) -> Column:
    """Replace values within floating-point tolerance of zero with exactly zero."""
    return F.when(F.abs(value) < 10.0**-ROUNDING_DECIMALS, 0.0).otherwise(value)


def sql_double(value: float | None) -> str:
    """Format a number as a lossless Spark SQL double literal; a bare ``0.25`` would be parsed as a decimal."""
    return "CAST(NULL AS DOUBLE)" if value is None else f"({float(value)!r}D)"


def to_sql_double_array(values: Iterable[float | None]) -> str:
    """Format numbers as a Spark SQL array of doubles."""
    return f"array({', '.join(map(sql_double, values))})"
