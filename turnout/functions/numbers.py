"""Numeric expressions."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def is_finite(column: str) -> Column:
    """Return false for null, NaN and both infinities. Spark sorts NaN above infinity, so the bounds exclude it."""
    return F.expr(
        f"{column} IS NOT NULL AND {column} > double('-inf') AND {column} < double('inf')"
    )


def finite_or_null(column: str) -> Column:
    """Return the value if it is finite, otherwise null."""
    return F.when(is_finite(column), F.expr(column))


def lift(observed_col: str, expected_col: str) -> Column:
    """Return the ratio of observed to expected attendance, or null if expected attendance is below 1e-6."""
    return F.expr(f"IF({expected_col} >= 1e-6, {observed_col} / {expected_col}, NULL)")
