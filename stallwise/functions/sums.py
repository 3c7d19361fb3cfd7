"""Totals and means stored as a sum and a count, so that partial aggregates can be added and subtracted."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def sum_and_count(column: str, data_type: str = "double") -> list[Column]:
    """Aggregate a column's non-null values into ``<column>_sum``, of the given type, and ``<column>_count``."""
    return [
        F.expr(f"sum(CAST({column} AS {data_type})) AS {column}_sum"),
        F.expr(f"count({column}) AS {column}_count"),
    ]


def total_from_sums(column: str) -> Column:
    """Return the total from :func:`sum_and_count` columns; null if there are no values or all were retracted."""
    return F.expr(f"IF({column}_count > 0, {column}_sum, NULL)")


def mean_from_sums(column: str) -> Column:
    """Return the mean from :func:`sum_and_count` columns as a double; null if there are no values."""
    return F.expr(f"try_divide(double({column}_sum), {column}_count)")
