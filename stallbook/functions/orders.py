"""Column expressions for order status filters, dates and durations.

Timestamps are timezone-naive, so nothing here depends on the session time zone.
"""

from pyspark.sql import Column
from pyspark.sql.functions import col, expr, trunc

PURCHASED = "order_purchase_timestamp"
APPROVED = "order_approved_at"
SHIPPED = "order_delivered_carrier_date"
DELIVERED = "order_delivered_customer_date"
ESTIMATED = "order_estimated_delivery_date"

SECONDS_PER_DAY = 86_400
VERY_LATE_DAYS = 7

# Statuses of orders that never became a sale.
VOID_STATUSES = ("canceled", "unavailable")


def is_valid() -> Column:
    """Check that the order status is neither null nor in ``VOID_STATUSES``."""
    return ~col("order_status").isin(*VOID_STATUSES)


def is_delivered() -> Column:
    return col("order_status") == "delivered"


def all_not_null(*columns: str) -> Column:
    """Check that all the given columns are non-null."""
    return expr(" AND ".join(f"{column} IS NOT NULL" for column in columns))


def has_delivery_outcome() -> Column:
    """Check that the order was delivered and has both actual and estimated delivery dates."""
    return is_delivered() & all_not_null(DELIVERED, ESTIMATED)


def is_on_time() -> Column:
    """Check that delivery was at or before the estimate; null if either is missing."""
    return col(DELIVERED) <= col(ESTIMATED)


def is_late(days: float = 0) -> Column:
    """Check that delivery was more than ``days`` after the estimate; null if either is missing."""
    return seconds_between(ESTIMATED, DELIVERED) > days * SECONDS_PER_DAY


def seconds_between(start: str, end: str) -> Column:
    """Return the exact seconds from ``start`` to ``end`` as a decimal."""
    return expr(f"CAST({end} - {start} AS DECIMAL(18, 6))")


def days_between(start: str, end: str) -> Column:
    """Return the fractional days from ``start`` to ``end``."""
    return seconds_between(start, end).cast("double") / SECONDS_PER_DAY


def purchase_date() -> Column:
    return col(PURCHASED).cast("date")


def order_month() -> Column:
    """Return the first day of the purchase month."""
    return trunc(purchase_date(), "month").alias("order_month")
