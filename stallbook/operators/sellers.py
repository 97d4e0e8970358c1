"""Seller performance, rankings and segments.

Sales metrics cover known sellers' items in delivered orders. Join fan-out counts an item once per
review of its order, so two reviews double its revenue; ``fanout=False`` counts each item once.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, struct, zeroifnull

from stallbook.functions.arithmetic import (
    grand_total,
    from_cents,
    percent,
    safe_divide,
    percent_of_total,
)
from stallbook.functions.labels import case_when
from stallbook.functions.measures import PRICE, SCORE, Measure
from stallbook.functions.orders import (
    PURCHASED,
    SECONDS_PER_DAY,
    SHIPPED,
    all_not_null,
    is_delivered,
    is_late,
    is_valid,
    seconds_between,
)
from stallbook.operators.facts import order_facts
from stallbook.operators.rollups import aggregate_sales
from stallbook.operators.tiles import desc_sort_key, string_sort_key, with_ntiles
from stallbook.sources.tables import Source, Tables, open_tables
from stallbook.sources.workspace import materialize

# Minimum delivered orders for a seller to appear in the rankings and the dashboard, respectively.
RANKED_MIN_ORDERS = 10
ESTABLISHED_MIN_ORDERS = 5

_SELLER_COLUMNS = ["seller_id", "seller_state", "seller_city"]
_METRIC_COLUMNS = [
    "total_orders",
    "unique_customers",
    "gross_revenue",
    "avg_item_price",
    "avg_review_score",
    "avg_fulfillment_days",
]
_FULFILLMENT = Measure("fulfillment", lambda: col("fulfillment"), SECONDS_PER_DAY)


def aggregate_seller_totals(
    tables: Tables,
    min_orders: int,
    *,
    known_customers: bool,
    buyer: str | None = None,
    fanout: bool = True,
) -> DataFrame:
    """Compute totals and rounded metrics per seller with at least ``min_orders`` delivered orders.

    With ``known_customers``, orders without a matching customer are excluded. ``unique_customers``
    is the distinct count of the ``buyer`` column, if given. ``review_count`` counts a review once
    per item, so ``review_rate_pct`` can exceed 100.
    """
    # Join customers first so that the orders end up partitioned for the join to items.
    customer_join = {"customer": "inner"} if known_customers else {}
    orders = order_facts(tables, is_delivered(), **customer_join, reviews="left")
    orders = orders.withColumn(_FULFILLMENT.name, seconds_between(PURCHASED, SHIPPED))
    items = tables.with_orders(tables.order_items, orders)

    def aggregate_by(df: DataFrame, group_keys: list[str]) -> DataFrame:
        return aggregate_sales(
            tables,
            df,
            group_keys,
            fanout=fanout,
            distinct=buyer,
            order_measures=[_FULFILLMENT],
        )

    # Joining sellers after aggregation avoids a shuffle of the items, but duplicate seller rows
    # must be joined first so that each one contributes to the totals.
    if tables.unique_keys:
        totals = aggregate_by(items, ["seller_id"]).join(tables.sellers, "seller_id")
    else:
        totals = aggregate_by(tables.with_sellers(items), _SELLER_COLUMNS)
    return totals.where(col("total_orders") >= min_orders).withColumns(
        {
            "unique_customers": col("distinct_values"),
            "gross_revenue": PRICE.total(),
            "avg_item_price": PRICE.mean(2),
            "avg_review_score": SCORE.mean(3),
            "avg_fulfillment_days": _FULFILLMENT.mean(1),
            "review_rate_pct": percent(col("review_count"), col("total_orders"), 1),
        }
    )


def _get_established_sellers(tables: Tables, min_orders: int) -> DataFrame:
    """Return the metrics used by the dashboard's seller charts."""
    return aggregate_seller_totals(tables, min_orders, known_customers=True).select(
        *_SELLER_COLUMNS,
        PRICE.sum,
        "gross_revenue",
        "avg_review_score",
        "avg_fulfillment_days",
    )


def _with_quartiles(totals: DataFrame, score: Column) -> DataFrame:
    """Add revenue and quality quartiles. Quartile 1 is the best, and nulls sort first."""
    sort_keys = {
        "revenue_quartile": desc_sort_key(PRICE.sum),
        "quality_quartile": desc_sort_key(score),
    }
    return with_ntiles(
        totals, 4, sort_keys, tie_break=string_sort_key(*_SELLER_COLUMNS)
    )


def _get_top_sellers_by_revenue(totals: DataFrame, top: int) -> DataFrame:
    return totals.orderBy(PRICE.sum.desc_nulls_first(), *_SELLER_COLUMNS).limit(top)


def seller_ranking(
    spark: SparkSession,
    source: Source,
    *,
    min_orders: int = RANKED_MIN_ORDERS,
    top: int = 50,
    fanout: bool = True,
) -> DataFrame:
    """Rank the ``top`` sellers by revenue, with service metrics and a revenue-quality segment.

    Segments are based on quartiles of revenue and rounded score across all eligible sellers.
    """
    tables = open_tables(spark, source)
    totals = aggregate_seller_totals(
        tables, min_orders, known_customers=False, buyer="customer_id", fanout=fanout
    )
    top_n_sellers = _get_top_sellers_by_revenue(
        _with_quartiles(totals, col("avg_review_score")), top
    )
    revenue = col("revenue_quartile")
    quality = col("quality_quartile")
    segment = case_when(
        [
            ((revenue == 1) & (quality == 1), "Champion"),
            ((revenue == 1) & (quality >= 3), "High Revenue Low Quality"),
            ((revenue >= 3) & (quality == 1), "Rising Star"),
            ((revenue >= 3) & (quality >= 3), "At Risk"),
        ],
        otherwise="Average",
    )
    # Ranking after the limit still gives the global rank, as no higher-revenue seller is dropped.
    rank = F.rank().over(Window.orderBy(PRICE.sum.desc_nulls_first()))
    return top_n_sellers.select(
        rank.cast("long").alias("revenue_rank"),
        "seller_id",
        "seller_state",
        *_METRIC_COLUMNS,
        segment.alias("seller_segment"),
    ).orderBy("revenue_rank", "seller_id")


def seller_metrics(
    spark: SparkSession,
    source: Source,
    *,
    min_orders: int = ESTABLISHED_MIN_ORDERS,
    fanout: bool = True,
) -> DataFrame:
    """Return sales and service metrics per established seller, with revenue and quality quartiles.

    Quartile 1 is the best; sellers without reviews rank first on quality.
    """
    tables = open_tables(spark, source)
    totals = aggregate_seller_totals(
        tables,
        min_orders,
        known_customers=True,
        buyer="customer_unique_id",
        fanout=fanout,
    )
    return _with_quartiles(totals, SCORE.mean()).select(
        *_SELLER_COLUMNS, *_METRIC_COLUMNS, "revenue_quartile", "quality_quartile"
    )


def seller_metrics_corrected(spark: SparkSession, source: Source) -> DataFrame:
    """Return seller metrics without review fan-out, counting each item's revenue once."""
    return seller_metrics(spark, source, fanout=False)


def report_seller_performance(
    spark: SparkSession,
    source: Source,
    *,
    min_orders: int = RANKED_MIN_ORDERS,
    top: int = 50,
    fanout: bool = True,
) -> DataFrame:
    """Report sales and service metrics for the ``top`` sellers by revenue."""
    tables = open_tables(spark, source)
    totals = aggregate_seller_totals(
        tables, min_orders, known_customers=False, fanout=fanout
    )
    top_n_sellers = _get_top_sellers_by_revenue(totals, top)
    return top_n_sellers.select("seller_id", "seller_state", *_METRIC_COLUMNS).drop(
        "unique_customers"
    )


def top_sellers(
    spark: SparkSession,
    source: Source,
    *,
    min_orders: int = ESTABLISHED_MIN_ORDERS,
    top: int = 20,
) -> DataFrame:
    """Return the ``top`` established sellers by revenue for the dashboard."""
    return (
        open_tables(spark, source)
        .shared(_get_established_sellers, min_orders)
        .orderBy(PRICE.sum.desc_nulls_last(), *_SELLER_COLUMNS)
        .limit(top)
        .select(
            "seller_id",
            "seller_state",
            "gross_revenue",
            "avg_review_score",
            "avg_fulfillment_days",
        )
    )


def seller_quadrants(
    spark: SparkSession, source: Source, *, min_orders: int = ESTABLISHED_MIN_ORDERS
) -> DataFrame:
    """Assign established sellers to quadrants relative to their overall mean revenue and score.

    High revenue is strictly above the mean; a high score is at or above the mean.
    """
    totals = open_tables(spark, source).shared(_get_established_sellers, min_orders)
    metrics = totals.select("seller_id", PRICE.sum, "gross_revenue", "avg_review_score")
    sellers = materialize(metrics, "sellers")
    revenue = PRICE.sum
    score = col("avg_review_score").cast("decimal(8,3)")
    global_totals = sellers.agg(
        struct(
            F.sum(revenue).alias("revenue"),
            count(revenue).alias("with_revenue"),
            F.sum(score).alias("score"),
            count(score).alias("with_score"),
        )
    )
    # Compare value * count with the sum to avoid rounding error in the mean.
    total = col("everyone")
    has_high_revenue = revenue * total.with_revenue > total.revenue
    has_high_score = score * total.with_score >= total.score
    quadrant = case_when(
        [
            (has_high_revenue & has_high_score, "Champion"),
            (has_high_revenue, "High Revenue, Low Quality"),
            (has_high_score, "Rising Star"),
        ],
        otherwise="At Risk",
    )
    return sellers.withColumn("everyone", global_totals.scalar()).select(
        "seller_id",
        "gross_revenue",
        "avg_review_score",
        safe_divide(total.revenue, total.with_revenue * PRICE.unit).alias(
            "mean_revenue"
        ),
        safe_divide(total.score, total.with_score).alias("mean_score"),
        quadrant.alias("quadrant"),
    )


def seller_state_distribution(
    spark: SparkSession, source: Source, *, min_orders: int = ESTABLISHED_MIN_ORDERS
) -> DataFrame:
    """Return the count and total revenue of established sellers per seller state."""
    return (
        open_tables(spark, source)
        .shared(_get_established_sellers, min_orders)
        .groupBy("seller_state")
        .agg(
            count("*").alias("seller_count"),
            from_cents(F.sum(PRICE.sum)).alias("gross_revenue"),
        )
    )


def seller_revenue_concentration(
    spark: SparkSession, source: Source, *, tiles: int = 10
) -> DataFrame:
    """Return the revenue share per seller quantile (deciles by default), highest revenue first.

    Includes every seller with an item in a valid order, even if missing from the sellers table.
    Each item is counted once.
    """
    tables = open_tables(spark, source)
    revenue_by_seller = (
        tables.with_orders(
            tables.order_items, tables.order_headers.where(is_valid()), "left_semi"
        )
        .groupBy("seller_id")
        .agg(zeroifnull(F.sum(PRICE.value())).alias("revenue"))
    )
    revenue = col("revenue")
    ranked_sellers = with_ntiles(
        revenue_by_seller,
        tiles,
        {"decile": desc_sort_key(revenue)},
        tie_break=string_sort_key("seller_id"),
    )
    running_revenue = F.sum(revenue).over(Window.orderBy("decile"))
    return (
        ranked_sellers.groupBy("decile")
        .agg(count("*").alias("seller_count"), F.sum(revenue).alias("revenue"))
        .select(
            "decile",
            "seller_count",
            from_cents(revenue).alias("gross_revenue"),
            percent_of_total(revenue).alias("revenue_share_pct"),
            percent(running_revenue, grand_total(revenue)).alias(
                "cumulative_share_pct"
            ),
        )
        .orderBy("decile")
    )


def seller_shipping_sla(spark: SparkSession, source: Source) -> DataFrame:
    """Count shipping SLA breaches per seller, with associated late deliveries and one-star reviews.

    A seller's deadline in a delivered order is the earliest ``shipping_limit_date`` of their items.
    """
    tables = open_tables(spark, source)
    orders = order_facts(
        tables, is_delivered() & all_not_null(SHIPPED), reviews="left"
    ).select(
        "order_id",
        SHIPPED,
        is_late().alias("is_late"),
        (col("one_star_rows") > 0).alias("has_one_star"),
    )
    missed_deadline = col(SHIPPED) > col("deadline")
    return (
        tables.with_orders(
            tables.order_items.where(all_not_null("shipping_limit_date")), orders
        )
        .groupBy("seller_id", *orders.columns)
        .agg(F.min("shipping_limit_date").alias("deadline"))
        .groupBy("seller_id")
        .agg(
            count("*").alias("total_orders"),
            count_if(missed_deadline).alias("missed_orders"),
            percent(count_if(missed_deadline), count("*")).alias("missed_pct"),
            count_if(missed_deadline & col("is_late")).alias("missed_and_late"),
            count_if(missed_deadline & col("has_one_star")).alias(
                "missed_and_one_star"
            ),
        )
    )
