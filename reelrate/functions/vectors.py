"""Vector operations on ``array<double>`` columns."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def dot(left: Column | str, right: Column | str) -> Column:
    """Compute the dot product. Returns null if either vector is null."""
    return F.aggregate(
        F.zip_with(left, right, lambda x, y: x * y), F.lit(0.0), lambda acc, x: acc + x
    )


def length(vector: Column | str) -> Column:
    """Compute the Euclidean (L2) norm."""
    return F.sqrt(F.aggregate(vector, F.lit(0.0), lambda acc, x: acc + x * x))


def l2_normalize(vector: Column | str) -> Column:
    """Scale the vector to unit length. The vector must be non-zero."""
    norm = length(vector)
    return F.transform(vector, lambda x: x / norm)
