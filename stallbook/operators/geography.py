"""Sales by customer state and geolocation lookups for customers and sellers."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    broadcast,
    coalesce,
    col,
    count,
    count_distinct,
    desc,
    lit,
    rank,
    struct,
)

from stallbook.functions.arithmetic import (
    round_float_noise,
    percent_of_total,
    to_decimal_count,
)
from stallbook.functions.measures import (
    DELAY,
    LATITUDE,
    LONGITUDE,
    ORDER_SCORE,
    ORDER_VALUE,
    PAYMENT,
    SCORE,
    Measure,
)
from stallbook.functions.orders import all_not_null, is_valid
from stallbook.functions.skew import is_small, look_up
from stallbook.operators.facts import order_facts
from stallbook.operators.rollups import aggregate_geolocation_by_zip, review_weight
from stallbook.sources.tables import Source, Tables, open_tables
from stallbook.sources.workspace import materialize

_ZIP_LATITUDE = Measure("zip_lat", LATITUDE.mean, exact=False)
_ZIP_LONGITUDE = Measure("zip_lng", LONGITUDE.mean, exact=False)


def _aggregate_paid_orders_by_zip(tables: Tables, *aggregates: Column) -> DataFrame:
    """Aggregate valid, paid orders by state and zip prefix, and join the geolocation aggregates.

    Both sides are pre-aggregated, so a zip with many rows does not cause join fan-out.
    """
    orders = order_facts(
        tables, is_valid(), payments="inner", reviews="left", customer="inner"
    )
    total_orders = tables.count_orders().alias("total_orders")
    orders_by_zip = orders.groupBy(
        "customer_state", col("customer_zip_code_prefix").alias("zip")
    )
    if tables.unique_keys:
        totals = orders_by_zip.agg(total_orders, *aggregates)
    else:
        # A duplicated order can span several zips, so count orders in a separate state-level row.
        state_counts = orders.groupBy("customer_state").agg(total_orders)
        totals = orders_by_zip.agg(*aggregates).unionByName(
            state_counts, allowMissingColumns=True
        )
    return totals.join(aggregate_geolocation_by_zip(tables.geolocation), "zip", "left")


def geo_orders(spark: SparkSession, source: Source) -> DataFrame:
    """Return the map view: sales, review score, delay and mean coordinates per customer state.

    Metrics reflect the fan-out of each order across its payments, its reviews and the geolocation
    points of its zip prefix, which greatly inflates ``total_gmv``. Use
    :func:`geo_orders_corrected` to count each order once.
    """
    payment_fanout = to_decimal_count("payment_rows")
    review_fanout = review_weight()
    point_fanout = coalesce(to_decimal_count("point_rows"), lit(1))
    combination_count = col("combinations")
    return (
        _aggregate_paid_orders_by_zip(
            open_tables(spark, source),
            F.sum(payment_fanout * review_fanout).alias("combinations"),
            *PAYMENT.merge(review_fanout),
            *SCORE.merge(payment_fanout),
            *DELAY.tally(payment_fanout * review_fanout),
        )
        .groupBy("customer_state")
        .agg(
            F.sum("total_orders").alias("total_orders"),
            *PAYMENT.merge(point_fanout),
            *SCORE.merge(point_fanout),
            *DELAY.merge(point_fanout),
            *LATITUDE.merge(combination_count),
            *LONGITUDE.merge(combination_count),
        )
        .select(_map_view_columns(PAYMENT, SCORE, LATITUDE, LONGITUDE))
    )


def geo_orders_corrected(spark: SparkSession, source: Source) -> DataFrame:
    """Return the map view with each order counted once and located at its zip prefix centroid."""
    order_count = col("order_rows")
    return (
        _aggregate_paid_orders_by_zip(
            open_tables(spark, source),
            count("*").alias("order_rows"),
            *ORDER_VALUE.tally(),
            *ORDER_SCORE.tally(),
            *DELAY.tally(),
        )
        .groupBy("customer_state")
        .agg(
            F.sum("total_orders").alias("total_orders"),
            *ORDER_VALUE.merge(),
            *ORDER_SCORE.merge(),
            *DELAY.merge(),
            *_ZIP_LATITUDE.tally(order_count),
            *_ZIP_LONGITUDE.tally(order_count),
        )
        .select(
            _map_view_columns(ORDER_VALUE, ORDER_SCORE, _ZIP_LATITUDE, _ZIP_LONGITUDE)
        )
    )


def _map_view_columns(
    value: Measure, score: Measure, lat: Measure, lng: Measure
) -> list[Column | str]:
    return [
        "customer_state",
        "total_orders",
        value.total().alias("total_gmv"),
        value.mean(2).alias("avg_order_value"),
        score.mean(3).alias("avg_review_score"),
        DELAY.mean(1).alias("avg_delay_days"),
        lat.mean().alias("state_lat"),
        lng.mean().alias("state_lng"),
    ]


def state_map_points(spark: SparkSession, source: Source) -> DataFrame:
    """Return one marker per customer state with the map view's coordinates, GMV and order count."""
    return geo_orders(spark, source).select(
        "customer_state", "state_lat", "state_lng", "total_gmv", "total_orders"
    )


def top_states(spark: SparkSession, source: Source, *, top: int = 10) -> DataFrame:
    """Return the ``top`` customer states by number of valid, paid orders.

    ``avg_order_value`` is averaged over payments rather than orders.
    """
    tables = open_tables(spark, source)
    return (
        order_facts(tables, is_valid(), payments="inner", customer="inner")
        .groupBy("customer_state")
        .agg(
            tables.count_orders().alias("total_orders"),
            count_distinct("customer_unique_id").alias("unique_customers"),
            *PAYMENT.merge(),
        )
        .select(
            "customer_state",
            "total_orders",
            "unique_customers",
            PAYMENT.total(0).alias("total_gmv"),
            PAYMENT.mean(2).alias("avg_order_value"),
        )
        .orderBy(desc("total_orders"), asc_nulls_last("customer_state"))
        .limit(top)
    )


def state_gmv_concentration(spark: SparkSession, source: Source) -> DataFrame:
    """Return each state's share of valid-order GMV and its delay rank (1 is the highest delay)."""
    tables = open_tables(spark, source)
    delay_window = Window.orderBy(round_float_noise(DELAY.mean()).desc_nulls_last())
    return (
        order_facts(tables, is_valid(), payments="left", customer="inner")
        .groupBy("customer_state")
        .agg(
            tables.count_orders().alias("total_orders"),
            *PAYMENT.merge(),
            *DELAY.tally(),
        )
        .select(
            "customer_state",
            "total_orders",
            PAYMENT.total().alias("gmv"),
            percent_of_total(PAYMENT.sum).alias("gmv_share_pct"),
            DELAY.mean().alias("avg_delay_days"),
            rank().over(delay_window).cast("long").alias("delay_rank"),
        )
    )


def zip_positions(tables: Tables) -> DataFrame:
    """Return the centroid of each zip prefix, ignoring points with a null coordinate.

    The result is materialized so that the large geolocation table is scanned only once and the
    result's actual size is known.
    """
    points = tables.geolocation.where(
        all_not_null("geolocation_lat", "geolocation_lng")
    )
    centroid = struct(LATITUDE.mean().alias("lat"), LONGITUDE.mean().alias("lng"))
    return materialize(
        aggregate_geolocation_by_zip(points).select("zip", centroid.alias("at")),
        "positions",
    )


def with_position(rows: DataFrame, positions: DataFrame, party: str) -> DataFrame:
    """Add ``customer_position`` or ``seller_position`` based on ``party``; null if unmatched."""
    zip_column = f"{party}_zip_code_prefix"
    lookup = positions.toDF(zip_column, f"{party}_position")
    if is_small(positions):
        return rows.join(broadcast(lookup), zip_column, "left")
    return look_up(rows, lookup, zip_column, "left", spread_by=["order_id"])
