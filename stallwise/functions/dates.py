"""Date expressions. Timestamps are timezone-naive UTC values, so the session time zone has no effect."""

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F


def month_start(day: Column | str) -> Column:
    """Return the first day of the date's month."""
    return F.trunc(day, "month")


def week_start(day: Column | str) -> Column:
    """Return the Monday on or before the date."""
    return F.trunc(day, "week")


def weeks_between(start: Column | str, end: Column | str) -> Column:
    """Return the number of whole weeks from one Monday to another."""
    return (F.datediff(end, start) / 7).cast("int")


def add_weeks(day: Column | str, weeks: Column) -> Column:
    """Add ``weeks`` weeks to the date."""
    return F.date_add(day, weeks * 7)


def explode_date_range(start: date, end: date) -> Column:
    """Generate one row per day from ``start`` to ``end``, inclusive."""
    return F.explode(F.sequence(F.lit(start), F.lit(end)))
