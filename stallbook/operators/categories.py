"""Revenue and satisfaction metrics by product category.

Metrics cover items of known products in valid orders. By default, items fan out to one row per
review of their order, so two reviews double an item's revenue. Pass ``fanout=False`` to count each
item once.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    asc_nulls_last,
    avg,
    coalesce,
    col,
    desc,
    desc_nulls_first,
    desc_nulls_last,
    lit,
    rank,
)

from stallbook.functions.arithmetic import percent_of_total
from stallbook.functions.labels import case_when
from stallbook.functions.measures import FREIGHT, PRICE, SCORE
from stallbook.functions.orders import is_valid
from stallbook.functions.skew import broadcast_if_small
from stallbook.operators.facts import order_facts
from stallbook.operators.rollups import review_weight, aggregate_sales
from stallbook.sources.tables import Source, Tables, open_tables

ENGLISH_NAME = "category_english"
SOURCE_NAME = "category_portuguese"


def _get_sold_items(tables: Tables) -> DataFrame:
    english_name = coalesce(
        "product_category_name_english", "product_category_name", lit("Unknown")
    )
    translations = broadcast_if_small(tables.category_translation)
    categories = tables.products.join(
        translations, "product_category_name", "left"
    ).withColumns(
        {ENGLISH_NAME: english_name, SOURCE_NAME: col("product_category_name")}
    )
    items = tables.look_up(tables.order_items, categories, "order_items", "product_id")
    return tables.with_orders(items, order_facts(tables, is_valid(), reviews="left"))


def _aggregate_by_category(
    tables: Tables, names: list[str], *, fanout: bool, count_sellers: bool = False
) -> DataFrame:
    distinct_column = "seller_id" if count_sellers else None
    totals = aggregate_sales(
        tables, _get_sold_items(tables), names, fanout=fanout, distinct=distinct_column
    )
    return totals.withColumnRenamed("distinct_values", "unique_sellers")


def _aggregate_by_source_category(tables: Tables) -> DataFrame:
    """Compute the aggregates shared by the dashboard's category charts."""
    totals = _aggregate_by_category(tables, [ENGLISH_NAME, SOURCE_NAME], fanout=True)
    return totals.select(ENGLISH_NAME, "total_orders", *PRICE.columns, *SCORE.columns)


def category_revenue_ranking(
    spark: SparkSession,
    source: Source,
    *,
    top: int = 30,
    rank_cut: int = 10,
    fanout: bool = True
) -> DataFrame:
    """Return the ``top`` categories by revenue, with revenue share, volume rank and segment.

    Ranks and shares are computed over all categories. The segment indicates whether a category
    ranks in the top ``rank_cut`` by revenue, volume, both or neither.
    """
    totals = _aggregate_by_category(
        open_tables(spark, source), [ENGLISH_NAME], fanout=fanout, count_sellers=True
    )
    is_high_revenue = col("revenue_rank") <= rank_cut
    is_high_volume = col("volume_rank") <= rank_cut
    segment = case_when(
        [
            (is_high_revenue & is_high_volume, "Star (high revenue + high volume)"),
            (is_high_revenue, "Premium (high revenue, lower volume)"),
            (is_high_volume, "Mass (high volume, lower revenue)"),
        ],
        otherwise="Long tail",
    )
    revenue_window = Window.orderBy(PRICE.sum.desc_nulls_first())
    volume_window = Window.orderBy(desc("total_orders"))
    return (
        totals.select(
            rank().over(revenue_window).cast("long").alias("revenue_rank"),
            col(ENGLISH_NAME).alias("category"),
            "total_orders",
            "unique_sellers",
            PRICE.total().alias("gross_revenue"),
            percent_of_total(PRICE.sum, 2).alias("revenue_share_pct"),
            PRICE.mean(2).alias("avg_item_price"),
            SCORE.mean(2).alias("avg_review_score"),
            rank().over(volume_window).cast("long").alias("volume_rank"),
        )
        .withColumn("category_segment", segment)
        .orderBy("revenue_rank", "category")
        .limit(top)
    )


def category_performance(
    spark: SparkSession, source: Source, *, fanout: bool = True
) -> DataFrame:
    """Return revenue, freight and review metrics per source category, highest revenue first."""
    group_columns = [ENGLISH_NAME, SOURCE_NAME]
    return (
        _aggregate_by_category(
            open_tables(spark, source), group_columns, fanout=fanout, count_sellers=True
        )
        .select(
            *group_columns,
            "total_orders",
            "unique_sellers",
            PRICE.total().alias("gross_revenue"),
            PRICE.mean(2).alias("avg_item_price"),
            FREIGHT.mean(2).alias("avg_freight"),
            SCORE.mean(3).alias("avg_review_score"),
            percent_of_total(PRICE.sum, 2).alias("revenue_share_pct"),
        )
        .orderBy(desc_nulls_first("gross_revenue"), *group_columns)
    )


def category_performance_corrected(spark: SparkSession, source: Source) -> DataFrame:
    """Return category performance without review fan-out, counting each item's revenue once."""
    return category_performance(spark, source, fanout=False)


def report_category_revenue(
    spark: SparkSession, source: Source, *, top: int = 30, fanout: bool = True
) -> DataFrame:
    """Return the ``top`` categories by revenue, with order count, mean price and mean score."""
    return (
        _aggregate_by_category(
            open_tables(spark, source), [ENGLISH_NAME], fanout=fanout
        )
        .select(
            col(ENGLISH_NAME).alias("category"),
            "total_orders",
            PRICE.total().alias("gross_revenue"),
            PRICE.mean(2).alias("avg_price"),
            SCORE.mean(2).alias("avg_review_score"),
        )
        .orderBy(desc_nulls_first("gross_revenue"), "category")
        .limit(top)
    )


def top_categories(
    spark: SparkSession, source: Source, *, top: int = 10, fanout: bool = True
) -> DataFrame:
    """Return the name and revenue of the ``top`` categories, for a bar chart."""
    tables = open_tables(spark, source)
    # The shared aggregate also counts orders, which only pays off if another query reuses it.
    if tables.shares_steps and fanout:
        sales = tables.shared(_aggregate_by_source_category)
        revenue_aggs = PRICE.merge()
    else:
        sales = _get_sold_items(tables)
        revenue_aggs = PRICE.tally(review_weight() if fanout else None)
    return (
        sales.groupBy(ENGLISH_NAME)
        .agg(*revenue_aggs)
        .select(ENGLISH_NAME, PRICE.total().alias("gross_revenue"))
        .orderBy(desc_nulls_last("gross_revenue"), ENGLISH_NAME)
        .limit(top)
    )


def category_review_scores(
    spark: SparkSession, source: Source, *, min_orders: int = 500
) -> DataFrame:
    """Return mean review scores of categories with more than ``min_orders`` orders, lowest first.

    The threshold applies per source category. Source categories that share an English name are
    averaged with equal weight.
    """
    return (
        open_tables(spark, source)
        .shared(_aggregate_by_source_category)
        .where(col("total_orders") > min_orders)
        .groupBy(ENGLISH_NAME)
        .agg(avg(SCORE.mean(3)).alias("avg_review_score"))
        .orderBy(asc_nulls_last("avg_review_score"), ENGLISH_NAME)
    )
