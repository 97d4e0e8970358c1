"""Freight cost metrics for items in valid orders.

Freight burden is the mean of the per-item freight-to-price ratios, not the ratio of the sums.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, col, count, desc_nulls_first, floor

from stallbook.functions.arithmetic import round_float_noise
from stallbook.functions.copies import get_row_weight
from stallbook.functions.geo import great_circle_km
from stallbook.functions.labels import case_when
from stallbook.functions.measures import BURDEN, FREIGHT, PRICE
from stallbook.functions.orders import is_valid
from stallbook.operators.facts import order_facts
from stallbook.operators.geography import with_position, zip_positions
from stallbook.sources.tables import Source, open_tables


def freight_burden_by_state(
    spark: SparkSession, source: Source, *, bands: tuple[float, float] = (0.15, 0.25)
) -> DataFrame:
    """Return freight as a share of price and its band per customer state, highest share first.

    ``bands`` holds the thresholds above which the burden is classified as moderate and high.
    """
    tables = open_tables(spark, source)
    moderate_threshold, high_threshold = bands
    freight_ratio = round_float_noise(BURDEN.mean() / 100)
    band = case_when(
        [
            (
                freight_ratio > high_threshold,
                f"High freight burden (>{high_threshold:.0%} of price)",
            ),
            (freight_ratio > moderate_threshold, "Moderate freight burden"),
        ],
        otherwise=f"Efficient freight (<{moderate_threshold:.0%} of price)",
    )
    orders = order_facts(tables, is_valid(), items="inner", customer="inner")
    weight = get_row_weight(orders)
    return (
        orders.groupBy("customer_state")
        .agg(
            tables.count_orders().alias("total_orders"),
            *PRICE.merge(weight),
            *FREIGHT.merge(weight),
            *BURDEN.merge(weight),
        )
        .select(
            "customer_state",
            "total_orders",
            PRICE.mean(2).alias("avg_item_price"),
            FREIGHT.mean(2).alias("avg_freight"),
            BURDEN.mean(1).alias("freight_pct_of_price"),
            FREIGHT.total().alias("total_freight_revenue"),
            band.alias("freight_efficiency"),
        )
        .orderBy(desc_nulls_first("freight_pct_of_price"), "customer_state")
    )


def report_freight_by_state(spark: SparkSession, source: Source) -> DataFrame:
    """Return item price and freight metrics per customer state, highest freight burden first."""
    freight_by_state = freight_burden_by_state(spark, source)
    return freight_by_state.drop("total_freight_revenue", "freight_efficiency")


def freight_by_distance(
    spark: SparkSession, source: Source, *, band_km: int = 500
) -> DataFrame:
    """Return freight burden per seller-to-customer distance band (a null band if unknown)."""
    tables = open_tables(spark, source)
    positions = zip_positions(tables)
    orders = order_facts(tables, is_valid(), customer="inner")
    distance = great_circle_km(col("seller_position"), col("customer_position"))
    band_start = floor(col("distance") / band_km) * band_km
    return (
        tables.with_orders(tables.with_sellers(tables.order_items), orders)
        .transform(with_position, positions, "seller")
        .transform(with_position, positions, "customer")
        .withColumn("distance", distance)
        .groupBy(band_start.cast("int").alias("band_start_km"))
        .agg(
            count("*").alias("item_count"),
            avg("distance").alias("avg_distance_km"),
            *FREIGHT.tally(),
            *BURDEN.tally(),
        )
        .select(
            "band_start_km",
            "item_count",
            "avg_distance_km",
            FREIGHT.mean().alias("avg_freight"),
            BURDEN.mean().alias("freight_pct_of_price"),
        )
    )
