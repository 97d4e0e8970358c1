"""Measures that can be summed and averaged across several levels of aggregation.

A measure is stored as two columns: its sum and its non-null count. Both are additive, so a table
can be pre-aggregated per order before a join and re-aggregated by month, state or seller after it.
When a metric counts a row once per matching row in another table, the merge uses the match count
as a weight, which avoids join fan-out.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from stallbook.functions.arithmetic import to_cents, safe_divide, round_float_noise
from stallbook.functions.orders import (
    DELIVERED,
    ESTIMATED,
    PURCHASED,
    SECONDS_PER_DAY,
    seconds_between,
)


@dataclass(frozen=True)
class Measure:
    """A named per-row ``value``, divided by ``unit`` to convert it to the reporting unit.

    Values are integers or decimals if ``exact`` is set, and doubles otherwise.
    """

    name: str
    value: Callable[[], Column]
    unit: int = 1
    exact: bool = True

    @property
    def columns(self) -> tuple[str, str]:
        return f"{self.name}_sum", f"{self.name}_count"

    @property
    def sum(self) -> Column:
        return col(self.columns[0])

    @property
    def count(self) -> Column:
        return col(self.columns[1])

    def tally(self, weight: Column | None = None) -> list[Column]:
        """Return sum and count aggregates over source rows, optionally weighted."""
        value = self.value()
        if weight is None:
            return self._named(F.sum(value), F.count(value))
        return self._named(
            F.sum(value * weight), F.sum(when(value.isNotNull(), weight))
        )

    def merge(self, weight: Column | None = None) -> list[Column]:
        """Return aggregates that merge partial sums and counts, optionally weighted."""
        if weight is None:
            return self._named(F.sum(self.sum), F.sum(self.count))
        return self._named(F.sum(self.sum * weight), F.sum(self.count * weight))

    def total(self, places: int | None = None) -> Column:
        """Return the sum in reporting units, or null if there are no values."""
        if places is None:
            return (self.sum / self.unit).cast("double")
        return safe_divide(self.sum, lit(self.unit), places)

    def mean(self, places: int | None = None) -> Column:
        """Return the mean in reporting units, or null if there are no values."""
        divisor = self.count * self.unit
        if self.exact or places is None:
            return safe_divide(self.sum, divisor, places)
        return F.round(round_float_noise(safe_divide(self.sum, divisor)), places)

    def _named(self, *aggregates: Column) -> list[Column]:
        return [
            aggregate.alias(name) for aggregate, name in zip(aggregates, self.columns)
        ]


PAYMENT = Measure("payment", lambda: to_cents("payment_value"), unit=100)
PRICE = Measure("price", lambda: to_cents("price"), unit=100)
FREIGHT = Measure("freight", lambda: to_cents("freight_value"), unit=100)
SCORE = Measure("score", lambda: col("review_score"))

DELAY = Measure("delay", lambda: seconds_between(ESTIMATED, DELIVERED), SECONDS_PER_DAY)
DELIVERY = Measure(
    "delivery", lambda: seconds_between(PURCHASED, DELIVERED), SECONDS_PER_DAY
)

LATITUDE = Measure("lat", lambda: col("geolocation_lat").cast("double"), exact=False)
LONGITUDE = Measure("lng", lambda: col("geolocation_lng").cast("double"), exact=False)

# Freight as a percentage of the item's price; null for free items.
BURDEN = Measure(
    "burden",
    lambda: safe_divide(to_cents("freight_value") * 100, to_cents("price")),
    exact=False,
)

# Order-level measures, derived from each order's payment and review aggregates.
ORDER_VALUE = Measure("order_value", lambda: PAYMENT.sum, unit=100)
ORDER_SCORE = Measure("order_score", SCORE.mean, exact=False)
