"""Review score metrics and their relationship to delivery delay.

Scores outside 1 to 5 are used as is. Null scores are included in counts but excluded from means.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    covar_pop,
    desc_nulls_first,
    grouping,
    regr_intercept,
    regr_r2,
    regr_slope,
    stddev_pop,
    try_divide,
    when,
    zeroifnull,
)

from stallbook.functions.arithmetic import (
    grand_total,
    percent,
    safe_divide,
    round_float_noise,
    to_decimal_count,
)
from stallbook.functions.copies import get_row_weight, weighted_count
from stallbook.functions.labels import case_when
from stallbook.functions.measures import DELAY, ORDER_SCORE, SCORE
from stallbook.functions.orders import (
    DELIVERED,
    ESTIMATED,
    VERY_LATE_DAYS,
    days_between,
    all_not_null,
    is_delivered,
    is_late,
    has_delivery_outcome,
    is_on_time,
)
from stallbook.operators.facts import (
    order_facts,
    order_aggregates,
    aggregated_order_count,
)
from stallbook.sources.tables import Source, Tables, open_tables

# Inclusive upper bound, in days, of each delay bucket except the last.
BUCKET_EDGES = (0, 3, VERY_LATE_DAYS)

# Bucket labels for the analysis, the full report and the daily report (which uses en dashes).
BUCKET_LABELS = (
    "On time or early",
    "Slightly late (1-3 days)",
    "Late (4-7 days)",
    "Very late (>7 days)",
)
NUMBERED_LABELS = tuple(
    f"{number}. {label}" for number, label in enumerate(BUCKET_LABELS, 1)
)
DAILY_LABELS = (
    "On time or early",
    "Slightly late (1–3 days)",
    "Late (4–7 days)",
    "Very late (>7 days)",
)


def _aggregate_scores_by_bucket(
    orders: DataFrame, labels: Sequence[str], edges: Sequence[float] = BUCKET_EDGES
) -> DataFrame:
    bucket_conditions = [~is_late(days) for days in edges]
    bucket = case_when(
        zip(bucket_conditions, labels[:-1], strict=True), otherwise=labels[-1]
    )
    review_count = col("order_count")
    weight = get_row_weight(orders)
    # Subtract the two means over a common denominator so that only the result is rounded.
    score_count = to_decimal_count(SCORE.columns[1])
    total_count = grand_total(score_count)
    mean_diff = safe_divide(
        SCORE.sum * total_count - grand_total(SCORE.sum) * score_count,
        score_count * total_count,
        3,
    )
    return (
        orders.groupBy(bucket.alias("delivery_bucket"))
        .agg(
            weighted_count(col("review_rows"), weight).alias("order_count"),
            weighted_count(col("one_star_rows"), weight).alias("one_star_rows"),
            weighted_count(col("five_star_rows"), weight).alias("five_star_rows"),
            *SCORE.merge(weight),
        )
        .select(
            "delivery_bucket",
            "order_count",
            SCORE.mean(3).alias("avg_review_score"),
            mean_diff.alias("score_vs_overall_avg"),
            percent(col("one_star_rows"), review_count, 1).alias("pct_1_star"),
            percent(col("five_star_rows"), review_count, 1).alias("pct_5_star"),
        )
    )


def review_by_delay(
    spark: SparkSession,
    source: Source,
    *,
    edges: Sequence[float] = BUCKET_EDGES,
    labels: Sequence[str] = BUCKET_LABELS,
) -> DataFrame:
    """Compare each delay bucket's mean review score with the overall mean, highest score first.

    ``order_count`` counts reviews. ``labels`` must have one more element than ``edges``.
    """
    orders = order_facts(
        open_tables(spark, source), has_delivery_outcome(), reviews="inner"
    )
    return _aggregate_scores_by_bucket(orders, labels, edges).orderBy(
        desc_nulls_first("avg_review_score"), "delivery_bucket"
    )


def _build_review_report(tables: Tables, labels: Sequence[str]) -> DataFrame:
    orders = order_facts(
        tables, is_delivered() & all_not_null(DELIVERED), reviews="inner"
    )
    return _aggregate_scores_by_bucket(orders, labels).drop("score_vs_overall_avg")


def report_review_by_delay(spark: SparkSession, source: Source) -> DataFrame:
    """Report review scores per numbered delay bucket.

    Orders without an estimated delivery date are classified as very late.
    """
    return _build_review_report(open_tables(spark, source), NUMBERED_LABELS).orderBy(
        "delivery_bucket"
    )


def report_review_by_delay_ranked(spark: SparkSession, source: Source) -> DataFrame:
    """Return review scores per delay bucket for the daily report, highest score first."""
    return _build_review_report(open_tables(spark, source), DAILY_LABELS).orderBy(
        desc_nulls_first("avg_review_score"), "delivery_bucket"
    )


def late_one_star_lift(
    spark: SparkSession, source: Source, *, late_days: float = VERY_LATE_DAYS
) -> DataFrame:
    """Return the one-star rates of very late and on-time orders, and their ratio, in one row."""

    def count_reviews(condition: Column) -> Column:
        return zeroifnull(F.sum(when(condition, col("review_rows"))))

    def one_star_pct(condition: Column) -> Column:
        return percent(
            F.sum(when(condition, col("one_star_rows"))), count_reviews(condition)
        )

    on_time = is_on_time()
    very_late = is_late(late_days)
    return (
        order_facts(open_tables(spark, source), has_delivery_outcome(), reviews="inner")
        .agg(
            count_reviews(on_time).alias("on_time_reviews"),
            count_reviews(very_late).alias("very_late_reviews"),
            one_star_pct(on_time).alias("on_time_one_star_pct"),
            one_star_pct(very_late).alias("very_late_one_star_pct"),
        )
        .withColumn(
            "lift", try_divide("very_late_one_star_pct", "on_time_one_star_pct")
        )
    )


def review_score_histogram(spark: SparkSession, source: Source) -> DataFrame:
    """Count known customers' orders by mean review score, including fractional and null scores."""
    return (
        order_aggregates(open_tables(spark, source), reviews="left", customer="inner")
        .groupBy(SCORE.mean(6).alias("review_score"))
        .agg(aggregated_order_count().alias("order_count"))
    )


def _compute_state_means(tables: Tables) -> DataFrame:
    return (
        order_aggregates(tables, reviews="left", customer="inner")
        .groupBy("customer_state")
        .agg(*DELAY.merge(), *ORDER_SCORE.merge())
        .select(
            "customer_state",
            DELAY.mean().alias("avg_delay_days"),
            ORDER_SCORE.mean().alias("avg_review_score"),
        )
    )


def delay_vs_review_by_state(spark: SparkSession, source: Source) -> DataFrame:
    """Return mean delay and mean order score per customer state, ignoring nulls in each metric."""
    return open_tables(spark, source).shared(_compute_state_means)


def _has_variance(value: Column) -> Column:
    return round_float_noise(F.max(value) - F.min(value)) > 0


def delay_review_trend(spark: SparkSession, source: Source) -> DataFrame:
    """Fit a least-squares regression of score on delay to the state means, returning one row."""
    delay = col("avg_delay_days")
    score = col("avg_review_score")
    regression_stats = {
        "slope": regr_slope(score, delay),
        "intercept": regr_intercept(score, delay),
        "r_squared": when(_has_variance(score), regr_r2(score, delay)).otherwise(1.0),
    }
    return (
        delay_vs_review_by_state(spark, source)
        .where(all_not_null("avg_delay_days", "avg_review_score"))
        .agg(
            count("*").alias("point_count"),
            *(
                when(_has_variance(delay), stat).alias(name)
                for name, stat in regression_stats.items()
            ),
        )
    )


def delay_review_correlation(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the Pearson correlation of delay and review score, per customer state and overall.

    The correlation is null if either variable has zero variance. The overall row is always
    returned, even when there are no reviews.
    """
    tables = open_tables(spark, source)
    orders = order_facts(tables, has_delivery_outcome(), customer="inner")
    scored_reviews = tables.order_reviews.where(all_not_null("review_score"))
    observations = tables.look_up(
        scored_reviews, orders, "order_reviews", "order_id"
    ).select(
        "customer_state",
        days_between(ESTIMATED, DELIVERED).alias("delay"),
        col("review_score").alias("score"),
    )
    # A rollup of empty input has no grand total, so add an all-null row that aggregates ignore.
    null_row = spark.range(1, numPartitions=1).select()
    is_total = grouping("customer_state") == 1
    # Avoid F.corr, which raises in ANSI mode when a variance is zero.
    stddev_product = stddev_pop("delay") * stddev_pop("score")
    correlation = when(
        _has_variance(col("delay")) & _has_variance(col("score")),
        try_divide(covar_pop("delay", "score"), stddev_product),
    )
    return (
        observations.unionByName(null_row, allowMissingColumns=True)
        .rollup("customer_state")
        .agg(
            when(is_total, "all").otherwise("state").alias("scope"),
            count("score").alias("review_count"),
            correlation.alias("correlation"),
        )
        .where("scope = 'all' OR review_count > 0")
        .select("scope", "customer_state", "review_count", "correlation")
    )
