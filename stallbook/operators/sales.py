"""Sales trends and reconciliation of reported sales against payments.

Gross merchandise value (GMV) is reported over the join of an order's payments and items, so each
payment is counted once per item. :func:`gmv_reconciliation` quantifies this join fan-out, and
``fanout=False`` removes it.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    count,
    count_distinct,
    greatest,
    isnull,
    lag,
    lit,
    when,
    zeroifnull,
)

from stallbook.functions.arithmetic import (
    from_cents,
    percent,
    safe_divide,
    to_decimal_count,
)
from stallbook.functions.copies import get_row_weight
from stallbook.functions.labels import case_when
from stallbook.functions.measures import FREIGHT, PAYMENT, PRICE
from stallbook.functions.orders import PURCHASED, all_not_null, is_valid, order_month
from stallbook.operators.facts import order_facts, order_aggregates
from stallbook.sources.tables import Source, Tables, open_tables


def _aggregate_monthly_totals(tables: Tables, fanout: bool) -> DataFrame:
    orders = order_facts(
        tables, is_valid() & all_not_null(PURCHASED), payments="inner", items="inner"
    )
    return orders.groupBy(order_month()).agg(
        tables.count_orders().alias("total_orders"),
        count_distinct("customer_id").alias("unique_customers"),
        *PAYMENT.merge(
            get_row_weight(orders, to_decimal_count("item_rows") if fanout else None)
        ),
        *FREIGHT.merge(
            get_row_weight(orders, to_decimal_count("payment_rows") if fanout else None)
        ),
    )


def monthly_gmv_trend(
    spark: SparkSession, source: Source, *, fanout: bool = True
) -> DataFrame:
    """Return monthly GMV of valid orders with freight share, growth and a 3-month rolling mean.

    Growth and the rolling mean skip months without orders. ``avg_order_value`` is a mean
    per payment, and ``unique_customers`` counts ``customer_id``, not ``customer_unique_id``.
    """
    month_window = Window.orderBy("order_month")
    rolling_window = month_window.rowsBetween(-2, Window.currentRow)
    gmv = PAYMENT.sum
    previous_gmv = lag(gmv).over(month_window)
    rolling_mean = safe_divide(
        F.sum(gmv).over(rolling_window),
        count(gmv).over(rolling_window) * PAYMENT.unit,
        2,
    )
    return (
        _aggregate_monthly_totals(open_tables(spark, source), fanout)
        .select(
            "order_month",
            "total_orders",
            "unique_customers",
            PAYMENT.total().alias("gmv"),
            PAYMENT.mean(2).alias("avg_order_value"),
            # Round twice to match the published metric: 12.449 becomes 12.45, then 12.5.
            F.round(percent(FREIGHT.sum, gmv, 2), 1).alias("freight_pct"),
            percent(gmv - previous_gmv, previous_gmv, 1).alias("mom_growth_pct"),
            rolling_mean.alias("rolling_3m_avg_gmv"),
        )
        .orderBy("order_month")
    )


def monthly_gmv_trend_corrected(spark: SparkSession, source: Source) -> DataFrame:
    """Return the monthly GMV trend without join fan-out, counting each payment and item once.

    Paid orders without items are still excluded, so ``gmv`` equals ``paid_gmv`` minus
    ``omitted_gmv`` from :func:`gmv_reconciliation`.
    """
    return monthly_gmv_trend(spark, source, fanout=False)


def report_monthly_gmv(
    spark: SparkSession, source: Source, *, fanout: bool = True
) -> DataFrame:
    """Report monthly order count, GMV and freight for valid orders with payments and items."""
    return build_monthly_report(
        _aggregate_monthly_totals(open_tables(spark, source), fanout)
    )


def build_monthly_report(monthly_totals: DataFrame) -> DataFrame:
    """Build the GMV report from monthly order counts and payment and freight aggregates."""
    return monthly_totals.select(
        "order_month",
        "total_orders",
        PAYMENT.total().alias("gmv"),
        PAYMENT.mean(2).alias("avg_order_value"),
        FREIGHT.total().alias("total_freight"),
    ).orderBy("order_month")


def monthly_gmv_vs_average(spark: SparkSession, source: Source) -> DataFrame:
    """Return known customers' monthly payments and the monthly mean, across all order statuses."""
    tables = open_tables(spark, source)
    return (
        order_aggregates(
            tables, all_not_null(PURCHASED), payments="left", customer="inner"
        )
        .groupBy(order_month())
        .agg(from_cents(F.sum(PAYMENT.sum)).alias("gmv"))
        .withColumn("average_gmv", avg("gmv").over(Window.partitionBy()))
        .orderBy("order_month")
    )


def gmv_reconciliation(spark: SparkSession, source: Source) -> DataFrame:
    """Reconcile payments for valid orders with reported GMV, per month.

    reported = paid - omitted (orders without items) + double counted (second and later items).
    """
    paid_cents = zeroifnull(PAYMENT.sum)
    item_count = zeroifnull(to_decimal_count("item_rows"))
    tables = open_tables(spark, source)
    return (
        order_facts(
            tables, is_valid() & all_not_null(PURCHASED), payments="left", items="left"
        )
        .groupBy(order_month())
        .agg(
            count("*").alias("total_orders"),
            from_cents(F.sum(paid_cents)).alias("paid_gmv"),
            from_cents(F.sum(paid_cents * item_count)).alias("reported_gmv"),
            from_cents(F.sum(when(item_count == 0, paid_cents).otherwise(0))).alias(
                "omitted_gmv"
            ),
            from_cents(F.sum(paid_cents * greatest(item_count - 1, lit(0)))).alias(
                "double_counted_gmv"
            ),
        )
    )


def payment_reconciliation(spark: SparkSession, source: Source) -> DataFrame:
    """Return valid orders whose payments differ from price plus freight by at least one cent."""
    due_cents = zeroifnull(PRICE.sum) + zeroifnull(FREIGHT.sum)
    paid_cents = zeroifnull(PAYMENT.sum)
    mismatch_type = case_when(
        [
            (isnull("payment_rows"), "no_payment"),
            (isnull("item_rows"), "no_items"),
            (paid_cents > due_cents, "overpaid"),
        ],
        otherwise="underpaid",
    )
    return (
        order_facts(
            open_tables(spark, source), is_valid(), payments="left", items="left"
        )
        .where(paid_cents != due_cents)
        .select(
            "order_id",
            from_cents(due_cents).alias("amount_due"),
            from_cents(paid_cents).alias("amount_paid"),
            from_cents(paid_cents - due_cents).alias("difference"),
            mismatch_type.alias("finding"),
        )
    )
