"""Customer retention, repeat purchase and lifetime value metrics.

Customers are identified by ``customer_unique_id``. Only valid orders of known customers are used.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    first,
    grouping,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    months_between,
    zeroifnull,
)

from stallbook.functions.arithmetic import (
    from_cents,
    percent,
    safe_divide,
    percent_of_total,
)
from stallbook.functions.labels import case_when
from stallbook.functions.measures import PAYMENT
from stallbook.functions.orders import PURCHASED, all_not_null, is_valid, order_month
from stallbook.operators.facts import order_facts
from stallbook.sources.tables import Source, Tables, open_tables

# HyperLogLog sketches use 2^14 registers, giving a standard error of about 0.8% in at most 16 KB.
SKETCH_PRECISION = 14


def _count_orders_per_buyer(tables: Tables) -> DataFrame:
    return (
        order_facts(tables, is_valid(), customer="inner")
        .groupBy("customer_unique_id")
        .agg(tables.count_orders().alias("order_count"))
    )


def repeat_purchase_rate(spark: SparkSession, source: Source) -> DataFrame:
    """Return a single-row summary of one-time and repeat buyers.

    If there are no buyers, every column except the total is null.
    """
    buyer_count = count("*")
    order_count = col("order_count")
    repeat_buyer_count = F.sum((order_count > 1).cast("long"))
    return _count_orders_per_buyer(open_tables(spark, source)).agg(
        buyer_count.alias("total_unique_customers"),
        F.sum((order_count == 1).cast("long")).alias("one_time_buyers"),
        repeat_buyer_count.alias("repeat_buyers"),
        percent(repeat_buyer_count, buyer_count, 2).alias("repeat_purchase_rate_pct"),
        safe_divide(F.sum(order_count), buyer_count, 3).alias(
            "avg_orders_per_customer"
        ),
        F.max(order_count).alias("max_orders_single_customer"),
    )


def report_customer_retention(spark: SparkSession, source: Source) -> DataFrame:
    """Return the single-row retention report of one-time and repeat buyers."""
    return repeat_purchase_rate(spark, source).select(
        col("total_unique_customers").alias("total_customers"),
        "one_time_buyers",
        "repeat_buyers",
        col("repeat_purchase_rate_pct").alias("repeat_rate_pct"),
        "avg_orders_per_customer",
    )


def order_frequency_distribution(spark: SparkSession, source: Source) -> DataFrame:
    """Return the distribution of customers by number of orders placed."""
    return (
        _count_orders_per_buyer(open_tables(spark, source))
        .groupBy("order_count")
        .agg(count("*").alias("customers_with_n_orders"))
        .withColumn("pct", percent_of_total(col("customers_with_n_orders"), 2))
        .orderBy("order_count")
    )


def cohort_lifetime_value(spark: SparkSession, source: Source) -> DataFrame:
    """Compute monthly retention and cumulative value per customer by first-purchase cohort."""
    tables = open_tables(spark, source)
    # Pre-aggregate by customer and month to keep window partitions small, even for resellers.
    monthly_activity = (
        order_facts(
            tables,
            is_valid() & all_not_null(PURCHASED),
            payments="left",
            customer="inner",
        )
        .groupBy("customer_unique_id", order_month())
        .agg(zeroifnull(F.sum(PAYMENT.sum)).alias("spent"))
        .withColumn(
            "cohort_month",
            F.min("order_month").over(Window.partitionBy("customer_unique_id")),
        )
    )
    months_since = months_between("order_month", "cohort_month").cast("int")
    cohort_window = Window.partitionBy("cohort_month").orderBy("months_since")
    cohort_size = first("active_customers").over(cohort_window)
    return (
        monthly_activity.groupBy("cohort_month", months_since.alias("months_since"))
        .agg(count("*").alias("active_customers"), F.sum("spent").alias("spent"))
        .select(
            "cohort_month",
            "months_since",
            cohort_size.alias("cohort_size"),
            "active_customers",
            percent(col("active_customers"), cohort_size).alias("retention_pct"),
            from_cents(col("spent")).alias("revenue"),
            (from_cents(F.sum("spent").over(cohort_window)) / cohort_size).alias(
                "value_per_customer"
            ),
        )
    )


def buyer_sketches(spark: SparkSession, source: Source) -> DataFrame:
    """Return the order count and a HyperLogLog sketch of buyers per state and month.

    The rows can be persisted and later merged with those of other periods by
    :func:`estimate_buyers`, without rescanning the orders.
    """
    return (
        order_facts(
            open_tables(spark, source),
            is_valid() & all_not_null(PURCHASED),
            customer="inner",
        )
        .groupBy("customer_state", order_month())
        .agg(
            count("*").alias("total_orders"),
            hll_sketch_agg("customer_unique_id", SKETCH_PRECISION).alias("buyers"),
        )
    )


def estimate_buyers(sketches: DataFrame) -> DataFrame:
    """Merge :func:`buyer_sketches` rows per state and month, per state, per month and overall."""
    by_state = grouping("customer_state") == 0
    by_month = grouping("order_month") == 0
    scope = case_when(
        [
            (by_state & by_month, "state_month"),
            (by_state, "state"),
            (by_month, "month"),
        ],
        "all",
    )
    return (
        sketches.cube("customer_state", "order_month")
        .agg(
            scope.alias("scope"),
            F.sum("total_orders").alias("total_orders"),
            hll_sketch_estimate(hll_union_agg("buyers")).alias("approx_buyers"),
        )
        .select(
            "scope", "customer_state", "order_month", "total_orders", "approx_buyers"
        )
    )


def approx_unique_buyers(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate distinct buyers per state and month, with totals, using mergeable sketches."""
    return estimate_buyers(buyer_sketches(spark, source))
