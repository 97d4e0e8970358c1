"""Exact arithmetic helpers that keep rounded results independent of partitioning and data size."""

from decimal import Decimal

from pyspark.sql import Column, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import call_function, expr, nullifzero, try_divide

_FLOAT_NOISE_SCALE = 10


def to_cents(amount_col: str) -> Column:
    """Convert a money column to integer cents, which sum exactly and faster than decimals."""
    return expr(f"CAST({amount_col} * 100 AS BIGINT)")


def from_cents(amount_in_cents: Column) -> Column:
    return (amount_in_cents / 100).cast("double")


def to_decimal_count(count_expr: str) -> Column:
    """Cast a row count to decimal to avoid overflow when multiplying counts."""
    return expr(f"CAST({count_expr} AS DECIMAL(19, 0))")


def safe_divide(
    numerator: Column, denominator: Column, places: int | None = None
) -> Column:
    """Return ``numerator / denominator`` as a double, or null if the denominator is zero.

    If ``places`` is set, both operands must be integers or decimals, and the exact quotient is
    rounded half away from zero. Decimal division could cause a double-rounding error near a tie,
    so integer division is used to truncate the quotient at one extra decimal place instead.
    """
    if places is None:
        return try_divide(numerator.cast("double"), denominator.cast("double"))
    scale = 10 ** (places + 1)
    truncated = call_function(
        "div", numerator * Decimal(scale), nullifzero(denominator)
    )
    return F.round(truncated, -1) / scale


def percent(part: Column, total: Column, places: int | None = None) -> Column:
    """Return ``part`` as a percentage of ``total``, rounded like :func:`safe_divide`."""
    return safe_divide(part * Decimal(100), total, places)


def grand_total(value: Column) -> Column:
    """Sum over an unpartitioned window. Use only on small rollups, e.g. by month or state."""
    return F.sum(value).over(Window.partitionBy())


def percent_of_total(value: Column, places: int | None = None) -> Column:
    """Return each row's percentage of the :func:`grand_total`."""
    return percent(value, grand_total(value), places)


def round_float_noise(value: Column) -> Column:
    """Round away floating-point summation error in a mean so that exact ties are preserved."""
    return F.round(value, _FLOAT_NOISE_SCALE)
