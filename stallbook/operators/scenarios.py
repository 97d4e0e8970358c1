"""What-if scenarios for improved on-time delivery and freight subsidies."""

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    desc,
    floor,
    greatest,
    lit,
    when,
)

from stallbook.functions.arithmetic import from_cents, percent, safe_divide
from stallbook.functions.measures import FREIGHT, PRICE, SCORE
from stallbook.functions.orders import (
    all_not_null,
    has_delivery_outcome,
    is_on_time,
    is_valid,
)
from stallbook.operators.facts import order_facts
from stallbook.sources.tables import Source, open_tables


def on_time_score_uplift(
    spark: SparkSession, source: Source, *, rescued_share: float = 0.5
) -> DataFrame:
    """Estimate the review score uplift per customer state if some late orders arrived on time.

    ``rescued_share`` is the fraction of late orders affected. They are assumed to score like the
    state's on-time orders, so the uplift is an upper estimate. Scored orders are weighted equally.
    """
    tables = open_tables(spark, source)
    score, is_late = SCORE.mean(), ~is_on_time()
    on_time_score = avg(when(~is_late, score))
    late_score = avg(when(is_late, score))
    affected_share = safe_divide(count_if(is_late), count("*")) * rescued_share
    uplift = when(
        affected_share > 0, affected_share * (on_time_score - late_score)
    ).otherwise(0.0)
    return (
        order_facts(tables, has_delivery_outcome(), reviews="inner", customer="inner")
        .where(SCORE.count > 0)
        .groupBy("customer_state")
        .agg(
            count("*").alias("scored_orders"),
            count_if(is_late).alias("late_orders"),
            avg(score).alias("avg_review_score"),
            on_time_score.alias("on_time_score"),
            late_score.alias("late_score"),
            uplift.alias("score_uplift"),
        )
    )


def freight_subsidy_by_state(
    spark: SparkSession, source: Source, *, max_share: float = 0.25
) -> DataFrame:
    """Compute the cost per customer state of subsidizing freight above ``max_share`` of item price.

    Only positively priced items in valid orders are included. Sorted by subsidy, descending.
    """
    tables = open_tables(spark, source)
    freight_cap = floor(PRICE.value() * Decimal(str(max_share)))
    excess_freight = greatest(FREIGHT.value() - freight_cap, lit(0))
    subsidies = (
        tables.order_items.where((col("price") > 0) & all_not_null("freight_value"))
        .groupBy("order_id")
        .agg(
            count("*").alias("priced_items"),
            count_if(excess_freight > 0).alias("subsidized_rows"),
            F.sum(excess_freight).alias("excess"),
            F.sum(PRICE.value()).alias("revenue"),
        )
    )
    return (
        order_facts(tables, is_valid(), customer="inner")
        .join(subsidies, "order_id")
        .groupBy("customer_state")
        .agg(
            F.sum("priced_items").alias("item_count"),
            F.sum("subsidized_rows").alias("subsidized_items"),
            from_cents(F.sum("excess")).alias("subsidy"),
            percent(F.sum("excess"), F.sum("revenue"), 2).alias(
                "subsidy_pct_of_revenue"
            ),
        )
        .orderBy(desc("subsidy"), "customer_state")
    )
