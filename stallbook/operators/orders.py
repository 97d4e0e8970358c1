"""Order-level master view and executive KPIs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, dayofweek, hour, month, trunc, when, year

from stallbook.functions.arithmetic import percent
from stallbook.functions.labels import case_when
from stallbook.functions.measures import FREIGHT, ORDER_SCORE, PAYMENT, PRICE, SCORE
from stallbook.functions.orders import (
    DELIVERED,
    ESTIMATED,
    PURCHASED,
    days_between,
    is_on_time,
    order_month,
    purchase_date,
)
from stallbook.operators.facts import (
    order_facts,
    order_aggregates,
    aggregated_on_time_count,
    aggregated_order_count,
)
from stallbook.sources.tables import Source, open_tables

# Satisfaction label for each integer review score.
REVIEW_LABELS = {
    5: "Very Satisfied",
    4: "Satisfied",
    3: "Neutral",
    2: "Dissatisfied",
    1: "Very Dissatisfied",
}


def orders_full(spark: SparkSession, source: Source) -> DataFrame:
    """Return one denormalized row per order with a known customer, regardless of status.

    Payment, item and review columns are null when the order has no matching rows. Undelivered
    orders are marked 'Late', and a non-integer mean score such as 4.5 has no label.
    """
    tables = open_tables(spark, source)
    order_date = purchase_date()
    avg_score = SCORE.mean()
    review_label = case_when(
        (avg_score == score, label) for score, label in REVIEW_LABELS.items()
    )
    orders = order_facts(
        tables, payments="left", items="left", reviews="left", customer="inner"
    )
    return orders.select(
        "order_id",
        "order_status",
        PURCHASED,
        order_month(),
        trunc(order_date, "week").alias("order_week"),
        year(order_date).alias("order_year"),
        month(order_date).alias("order_month_num"),
        (dayofweek(order_date) - 1).alias("order_day_of_week"),
        hour(PURCHASED).alias("order_hour"),
        "customer_id",
        "customer_unique_id",
        "customer_city",
        "customer_state",
        "customer_zip_code_prefix",
        PAYMENT.total().alias("total_payment"),
        "payment_installments",
        "payment_type",
        col("item_rows").alias("item_count"),
        PRICE.total().alias("total_price"),
        FREIGHT.total().alias("total_freight"),
        percent(FREIGHT.sum, PRICE.sum, 2).alias("freight_pct"),
        ESTIMATED,
        DELIVERED,
        days_between(PURCHASED, DELIVERED).alias("actual_delivery_days"),
        days_between(PURCHASED, ESTIMATED).alias("promised_delivery_days"),
        days_between(ESTIMATED, DELIVERED).alias("delay_days"),
        when(is_on_time(), "On Time").otherwise("Late").alias("delivery_status"),
        avg_score.alias("review_score"),
        review_label.alias("review_label"),
    )


def executive_kpis(spark: SparkSession, source: Source) -> DataFrame:
    """Return GMV, order count, mean review score and on-time rate as a single row.

    Covers all orders with a known customer. Scored orders are weighted equally, and undelivered
    orders count as late.
    """
    tables = open_tables(spark, source)
    total_orders = (
        aggregated_order_count() if tables.unique_keys else tables.count_orders()
    )
    return (
        order_aggregates(tables, payments="left", reviews="left", customer="inner")
        .agg(
            *PAYMENT.merge(),
            *ORDER_SCORE.merge(),
            total_orders.alias("total_orders"),
            percent(aggregated_on_time_count(), aggregated_order_count()).alias(
                "on_time_rate_pct"
            ),
        )
        .select(
            PAYMENT.total().alias("total_gmv"),
            "total_orders",
            ORDER_SCORE.mean(1).alias("avg_review_score"),
            "on_time_rate_pct",
        )
    )
