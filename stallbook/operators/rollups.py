"""Pre-aggregation of child tables to one row per order or zip prefix.

Queries join these aggregates instead of the raw tables. Partial aggregation runs before the
shuffle, so even an order with a million payments does not skew the join. Spark prunes the
aggregates that a query does not use.
"""

from collections.abc import Sequence
from itertools import chain

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    collect_set,
    count,
    count_distinct,
    count_if,
    lit,
    row_number,
    sort_array,
    when,
    zeroifnull,
)

from stallbook.functions.arithmetic import to_decimal_count
from stallbook.functions.copies import get_row_weight, weighted_count
from stallbook.functions.measures import (
    BURDEN,
    FREIGHT,
    LATITUDE,
    LONGITUDE,
    PAYMENT,
    PRICE,
    SCORE,
    Measure,
)
from stallbook.schema import TABLES
from stallbook.sources.tables import Tables

PAYMENT_METHOD_COLUMNS = ("payment_installments", "payment_type")


def aggregate_payments_by_order(payments: DataFrame) -> DataFrame:
    payment_types = array_join(sort_array(collect_set("payment_type")), ", ")
    return payments.groupBy("order_id").agg(
        count("*").alias("payment_rows"),
        *PAYMENT.tally(),
        F.max("payment_installments").alias("payment_installments"),
        when(count("payment_type") > 0, payment_types).alias("payment_type"),
    )


def aggregate_items_by_order(items: DataFrame) -> DataFrame:
    return items.groupBy("order_id").agg(
        count("*").alias("item_rows"), *PRICE.tally(), *FREIGHT.tally(), *BURDEN.tally()
    )


def aggregate_reviews_by_order(reviews: DataFrame) -> DataFrame:
    return reviews.groupBy("order_id").agg(
        count("*").alias("review_rows"),
        *SCORE.tally(),
        count_if(col("review_score") == 1).alias("one_star_rows"),
        count_if(col("review_score") == 5).alias("five_star_rows"),
    )


def aggregate_geolocation_by_zip(geolocation: DataFrame) -> DataFrame:
    return geolocation.groupBy(col("geolocation_zip_code_prefix").alias("zip")).agg(
        count("*").alias("point_rows"), *LATITUDE.tally(), *LONGITUDE.tally()
    )


def review_weight() -> Column:
    """Return the number of rows per order that a left join to reviews would produce."""
    return to_decimal_count("coalesce(review_rows, 1)")


def aggregate_sales(
    tables: Tables,
    items: DataFrame,
    group_keys: Sequence[str],
    *,
    fanout: bool,
    distinct: str | None = None,
    order_measures: Sequence[Measure] = (),
) -> DataFrame:
    """Aggregate items, already joined to orders and their review aggregates, by ``group_keys``.

    With ``fanout``, an item is counted once per review of its order. ``order_measures`` are extra
    order-level measures to aggregate, and ``distinct`` names a column whose distinct count is
    returned as ``distinct_values``.

    Items are pre-aggregated per order, reusing the partitioning from the join to orders.
    Each task then shuffles only one row per key and distinct value.
    """
    order_keys = [*group_keys, "order_id", "review_rows", *SCORE.columns]
    order_keys += [measure.name for measure in order_measures] + (
        [distinct] if distinct else []
    )
    weight = get_row_weight(items)
    item_rows = weighted_count(lit(1), weight).alias("item_rows")
    order_totals = items.groupBy(order_keys).agg(
        item_rows, *PRICE.tally(weight), *FREIGHT.tally(weight)
    )

    if tables.unique_keys and distinct not in TABLES["order_items"].columns:
        order_count = count("*")
    else:
        # An order can span several rows, so count only its first. A second distinct count would
        # make Spark duplicate every row.
        order_window = Window.partitionBy("order_id", *group_keys).orderBy(
            distinct or "item_rows"
        )
        order_totals = order_totals.withColumn(
            "opens_order", row_number().over(order_window) == 1
        )
        order_count = count_if("opens_order")

    fanout_factor = review_weight() if fanout else lit(1)
    item_count = to_decimal_count("item_rows")
    return order_totals.groupBy(*group_keys).agg(
        order_count.alias("total_orders"),
        (count_distinct(distinct) if distinct else lit(0)).alias("distinct_values"),
        F.sum(item_count * zeroifnull("review_rows")).alias("review_count"),
        *PRICE.merge(fanout_factor),
        *FREIGHT.merge(fanout_factor),
        *SCORE.merge(item_count),
        *chain(
            *(measure.tally(item_count * fanout_factor) for measure in order_measures)
        ),
    )
