"""Numeric expressions. Money is summed as an exact decimal; ratios and distances are doubles."""

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY = "decimal(38,9)"
EARTH_RADIUS_KM = 6371.0


def _to_column(value: Column | str) -> Column:
    return F.col(value) if isinstance(value, str) else value


def safe_divide(numerator: Column | str, denominator: Column | str) -> Column:
    """Return the quotient as a double; null if the denominator is 0."""
    return F.try_divide(
        _to_column(numerator).cast("double"), _to_column(denominator).cast("double")
    )


def snap_to_zero(value: Column, tolerance: float = 1e-9) -> Column:
    """Replace values within ``tolerance`` of zero with 0 to remove floating-point noise."""
    return F.when(F.abs(value) < tolerance, 0.0).otherwise(value)


def relative_difference(value: Column | str, base: Column | str) -> Column:
    """Return ``(value - base) / base``; null if the base is 0."""
    # Amounts can be as small as 1e-9 and their means smaller still, so use a tolerance that only covers rounding error.
    base = snap_to_zero(_to_column(base).cast("double"), 1e-12)
    return snap_to_zero(F.try_divide(_to_column(value).cast("double") - base, base))


def money_or_zero(amount: Column | str) -> Column:
    """Return the amount, or 0 if it is null."""
    return F.coalesce(amount, F.lit(0).cast(MONEY))


def add_money(left: Column | str, right: Column | str) -> Column:
    """Add two amounts without losing decimal places.

    At precision 38, Spark drops the ninth decimal place to leave room for a carry. Casting the operands
    to precision 37 preserves the scale, as long as neither needs the 29th integer digit.
    """
    left, right = _to_column(left), _to_column(right)
    return F.coalesce(
        left.try_cast("decimal(37,9)") + right.try_cast("decimal(37,9)"),
        (left + right).cast(MONEY),
    )


def multiply_money(amount: Column | str, count: Column | str) -> Column:
    """Multiply an amount by an integer. Spark's plain multiplication would keep only six decimal places."""
    whole = F.floor(amount) * _to_column(count)
    fraction = F.pmod(amount, F.lit(1)) * _to_column(count)
    return add_money(whole.cast(MONEY), fraction)


def great_circle_km(lat_a: str, lng_a: str, lat_b: str, lng_b: str) -> Column:
    """Return the haversine distance between two points given in degrees; null if any coordinate is null."""

    def haversine(start: str, end: str) -> Column:
        return F.pow(F.sin(F.radians(F.col(end) - F.col(start)) / 2), 2)

    hav_angle = haversine(lat_a, lat_b) + F.cos(F.radians(lat_a)) * F.cos(
        F.radians(lat_b)
    ) * haversine(lng_a, lng_b)
    return (
        2
        * EARTH_RADIUS_KM
        * F.asin(F.sqrt(F.when(hav_angle > 1, 1.0).otherwise(hav_angle)))
    )
