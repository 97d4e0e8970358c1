"""Delivery time and on-time performance by state, route and month.

Delay is the actual minus the estimated delivery time in fractional days, negative when early.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    count,
    desc,
    lit,
    percentile_approx,
)

from stallbook.functions.arithmetic import percent, safe_divide
from stallbook.functions.copies import get_row_weight, weighted_count
from stallbook.functions.measures import DELAY, DELIVERY
from stallbook.functions.orders import (
    DELIVERED,
    ESTIMATED,
    PURCHASED,
    VERY_LATE_DAYS,
    days_between,
    all_not_null,
    is_delivered,
    is_late,
    is_on_time,
    order_month,
)
from stallbook.operators.facts import (
    order_facts,
    order_aggregates,
    aggregated_on_time_count,
    aggregated_order_count,
)
from stallbook.sources.tables import Source, Tables, open_tables

# Heatmap column name for customers with a null state.
UNKNOWN_STATE = "unknown"


def _get_delivered_orders(tables: Tables, *date_columns: str) -> DataFrame:
    """Return delivered orders with non-null ``date_columns``, joined to their customers.

    Filters are applied first because predicates are not pushed down through a salted join.
    """
    condition = (
        is_delivered() & all_not_null(*date_columns) if date_columns else is_delivered()
    )
    return order_facts(tables, condition, customer="inner")


def _get_delivered_items(tables: Tables, *date_columns: str) -> DataFrame:
    items = tables.with_sellers(tables.order_items)
    return tables.with_orders(items, _get_delivered_orders(tables, *date_columns))


def _aggregate_delivery_by_state(
    deliveries: DataFrame, severe_days: float = VERY_LATE_DAYS
) -> DataFrame:
    delay = DELAY.value()
    weight = get_row_weight(deliveries)
    on_time_count = weighted_count(is_on_time(), weight)
    late_count = weighted_count(is_late(), weight)
    delay_metrics = {
        "on_time_rate_pct": percent(on_time_count, on_time_count + late_count, 1),
        "late_orders": late_count,
        "early_orders": weighted_count(delay < 0, weight),
        "severely_late_orders": weighted_count(is_late(severe_days), weight),
        "worst_delay_days": safe_divide(F.max(delay), lit(DELAY.unit), 0),
    }
    return (
        deliveries.groupBy("customer_state")
        .agg(
            *DELIVERY.tally(weight),
            *DELAY.tally(weight),
            *(metric.alias(name) for name, metric in delay_metrics.items()),
        )
        .select(
            "customer_state",
            DELAY.count.cast("long").alias("total_delivered"),
            DELIVERY.mean(1).alias("avg_delivery_days"),
            DELAY.mean(1).alias("avg_delay_days"),
            *delay_metrics,
        )
        .orderBy(desc("avg_delay_days"), "customer_state")
    )


def delivery_by_state(
    spark: SparkSession, source: Source, *, severe_days: float = VERY_LATE_DAYS
) -> DataFrame:
    """Return item-weighted delivery metrics per customer state, highest mean delay first.

    All counts are of items with a known seller, even in the ``*_orders`` columns.
    """
    items = _get_delivered_items(open_tables(spark, source), DELIVERED, ESTIMATED)
    return _aggregate_delivery_by_state(items, severe_days)


def report_delivery_by_state(spark: SparkSession, source: Source) -> DataFrame:
    """Return order-weighted delivery metrics per customer state, highest mean delay first."""
    orders = _get_delivered_orders(open_tables(spark, source), DELIVERED, ESTIMATED)
    return _aggregate_delivery_by_state(orders).select(
        "customer_state",
        "total_delivered",
        "avg_delivery_days",
        "avg_delay_days",
        "on_time_rate_pct",
    )


def on_time_rate_by_state(
    spark: SparkSession, source: Source, *, target: float = 90
) -> DataFrame:
    """Compare each customer state's on-time rate with a ``target`` percentage, lowest rate first.

    A delivered order with a null actual or estimated delivery date counts as late.
    """
    delivered_count = aggregated_order_count()
    on_time_count = aggregated_on_time_count()
    return (
        order_aggregates(open_tables(spark, source), is_delivered(), customer="inner")
        .groupBy("customer_state")
        .agg(
            delivered_count.alias("delivered_orders"),
            on_time_count.alias("on_time_orders"),
            percent(on_time_count, delivered_count).alias("on_time_rate_pct"),
            (on_time_count * 100 < delivered_count * target).alias("below_target"),
        )
        .orderBy("on_time_rate_pct", "customer_state")
    )


def delivery_trend(spark: SparkSession, source: Source) -> DataFrame:
    """Return the on-time rate and mean delay of delivered orders per purchase month."""
    return (
        order_aggregates(open_tables(spark, source), all_not_null(PURCHASED))
        .where("is_measurable")
        .groupBy(order_month())
        .agg(aggregated_on_time_count().alias("on_time_orders"), *DELAY.merge())
        .select(
            "order_month",
            DELAY.count.alias("delivered_orders"),
            percent(col("on_time_orders"), DELAY.count).alias("on_time_rate_pct"),
            DELAY.mean().alias("avg_delay_days"),
        )
    )


def route_delay_matrix(spark: SparkSession, source: Source) -> DataFrame:
    """Return the mean delay of delivered items per route (seller state to customer state)."""
    return (
        _get_delivered_items(open_tables(spark, source), DELIVERED)
        .groupBy("seller_state", "customer_state")
        .agg(*DELAY.tally())
        .select("seller_state", "customer_state", DELAY.mean(1).alias("avg_delay_days"))
    )


def route_delay_heatmap(
    spark: SparkSession, source: Source, *, states: Sequence[str] | None = None
) -> DataFrame:
    """Pivot route delays to one row per seller state and one column per customer state.

    ``states`` sets the pivot columns. It defaults to every state with a customer, so the schema
    does not depend on which routes were served. Routes without deliveries are null.
    """
    tables = open_tables(spark, source)
    customers = tables.customers.fillna({"customer_state": UNKNOWN_STATE})
    if states is None:
        # A pivot without explicit values reads the distinct states from a single column and
        # enforces spark.sql.pivotMaxValues.
        states = customers.groupBy().pivot("customer_state").count().columns
    return (
        route_delay_matrix(spark, tables.replace(customers=customers))
        .groupBy("seller_state")
        .pivot("customer_state", list(states))
        .max("avg_delay_days")
        .orderBy(asc_nulls_last("seller_state"))
    )


def approx_delivery_percentiles(
    spark: SparkSession, source: Source, *, accuracy: int = 2_000
) -> DataFrame:
    """Return approximate p50, p90 and p99 delivery days per customer state.

    Each task builds a quantile sketch of its own rows, which avoids sorting a large state in a
    single partition. The rank error is at most ``1 / accuracy`` of the state's order count.
    """
    quantiles = {"p50_days": 0.5, "p90_days": 0.9, "p99_days": 0.99}
    delivery_days = days_between(PURCHASED, DELIVERED)
    percentiles = percentile_approx(delivery_days, list(quantiles.values()), accuracy)
    return (
        _get_delivered_orders(open_tables(spark, source))
        .where(all_not_null(PURCHASED, DELIVERED))
        .groupBy("customer_state")
        .agg(
            count("*").alias("order_count"),
            *(percentiles[index].alias(name) for index, name in enumerate(quantiles)),
        )
    )
