"""Recency, frequency and monetary (RFM) scoring and segmentation of buyers.

A buyer is a customer (``customer_unique_id``) with a valid order that has a payment. The segment
names assume that 5 is the best score, but the existing analysis and reports assign 1 to the best
quintile of some metrics. That remains the default; ``high_is_best=True`` makes 5 the best on all.
"""

from collections.abc import Mapping
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    datediff,
    desc,
    desc_nulls_first,
    expr,
    greatest,
    least,
    lit,
    percentile_approx,
    struct,
    zeroifnull,
)

from stallbook.functions.arithmetic import from_cents, safe_divide
from stallbook.functions.copies import get_row_weight, weighted_sum
from stallbook.functions.labels import case_when
from stallbook.functions.measures import PAYMENT
from stallbook.functions.orders import (
    PURCHASED,
    all_not_null,
    is_valid,
    seconds_between,
)
from stallbook.operators.facts import order_facts
from stallbook.operators.tiles import (
    asc_sort_key,
    desc_sort_key,
    string_sort_key,
    with_ntiles,
)
from stallbook.sources.tables import Source, Tables, open_tables
from stallbook.sources.workspace import materialize

# Default reference date for recency: the end of the 2016-2018 dataset.
AS_OF = date(2018, 10, 17)

BUYER_KEY = "customer_unique_id"
_QUINTILES = 5


def _aggregate_buyers(tables: Tables, as_of: date, order_filter: Column) -> DataFrame:
    """Aggregate orders matching ``order_filter`` to one row per buyer. ``spent`` is in cents."""
    last_purchase = F.max(PURCHASED)
    orders = order_facts(tables, order_filter, payments="inner", customer="inner")
    return orders.groupBy(BUYER_KEY).agg(
        last_purchase.alias("last_purchase"),
        datediff(lit(as_of), last_purchase.cast("date")).alias("recency_days"),
        tables.count_orders().alias("frequency"),
        weighted_sum(PAYMENT.sum, get_row_weight(orders)).alias("spent"),
    )


def dated_buyers(tables: Tables, as_of: date = AS_OF) -> DataFrame:
    """Return non-null RFM metrics per buyer, ignoring undated orders and null amounts."""
    return _aggregate_buyers(
        tables, as_of, is_valid() & all_not_null(PURCHASED)
    ).select(
        BUYER_KEY,
        "recency_days",
        "frequency",
        from_cents(zeroifnull("spent")).alias("monetary"),
    )


def _last_purchase() -> Column:
    """Return the latest purchase timestamp as epoch seconds."""
    return seconds_between("TIMESTAMP_NTZ '1970-01-01'", "last_purchase")


def _ascending_sort_keys() -> dict[str, Column]:
    return {
        "r_score": asc_sort_key(_last_purchase()),
        "f_score": asc_sort_key(col("frequency")),
        "m_score": asc_sort_key(col("spent")),
    }


def _descending_sort_keys() -> dict[str, Column]:
    return {
        "r_score": desc_sort_key(_last_purchase()),
        "f_score": desc_sort_key(col("frequency")),
        "m_score": desc_sort_key(col("spent")),
    }


def _segment_buyers(
    tables: Tables, as_of: date, sort_keys: Mapping[str, Column]
) -> DataFrame:
    r = col("r_score")
    f = col("f_score")
    m = col("m_score")
    segment = case_when(
        [
            (least(r, f, m) >= 4, "Champions"),
            (least(r, f) >= 3, "Loyal Customers"),
            ((r >= 4) & (f <= 2), "Recent Customers"),
            ((r <= 2) & (least(f, m) >= 3), "At Risk"),
            (greatest(r, f) <= 2, "Churned"),
        ],
        otherwise="Potential Loyalists",
    )
    buyers = _aggregate_buyers(tables, as_of, is_valid())
    scored_buyers = with_ntiles(
        buyers, _QUINTILES, sort_keys, tie_break=string_sort_key(BUYER_KEY)
    )
    return scored_buyers.withColumn("rfm_segment", segment)


def _select_rfm_scores(buyers: DataFrame) -> DataFrame:
    return buyers.select(
        BUYER_KEY,
        "recency_days",
        "frequency",
        from_cents(col("spent")).alias("monetary"),
        "r_score",
        "f_score",
        "m_score",
        expr("round((r_score + f_score + m_score) / 3, 2) AS rfm_avg"),
        "rfm_segment",
    )


def rfm_scores(
    spark: SparkSession,
    source: Source,
    *,
    as_of: date = AS_OF,
    high_is_best: bool = False,
) -> DataFrame:
    """Compute exact quintile scores and a segment for each buyer, highest mean score first.

    By default the most recent buyers have an ``r_score`` of 1. Ties are broken by ``BUYER_KEY``.
    """
    sort_keys = _ascending_sort_keys()
    if not high_is_best:
        sort_keys["r_score"] = desc_sort_key(_last_purchase())
        sort_keys["m_score"] = asc_sort_key(col("spent"), nulls_first=False)
    buyers = _segment_buyers(open_tables(spark, source), as_of, sort_keys)
    return _select_rfm_scores(buyers).orderBy(desc("rfm_avg"), BUYER_KEY)


def rfm_scores_high_is_best(
    spark: SparkSession, source: Source, *, as_of: date = AS_OF
) -> DataFrame:
    """Compute exact quintile scores and a segment for each buyer, with 5 best on every metric."""
    buyers = _segment_buyers(open_tables(spark, source), as_of, _ascending_sort_keys())
    return _select_rfm_scores(buyers).drop("rfm_avg")


def _summarize_segments(buyers: DataFrame) -> DataFrame:
    def mean(column: str, scale: int, unit: int = 1) -> Column:
        return safe_divide(F.sum(column), count(column) * unit, scale)

    return (
        buyers.groupBy("rfm_segment")
        .agg(
            count("*").alias("customer_count"),
            mean("recency_days", 0).alias("avg_recency_days"),
            mean("frequency", 2).alias("avg_frequency"),
            mean("spent", 2, PAYMENT.unit).alias("avg_monetary"),
        )
        .orderBy(desc_nulls_first("avg_monetary"), "rfm_segment")
    )


def report_rfm_segments(
    spark: SparkSession,
    source: Source,
    *,
    as_of: date = AS_OF,
    high_is_best: bool = False,
) -> DataFrame:
    """Report the size and mean RFM metrics of each segment, highest mean spend first.

    By default the best buyers score 1 on all three metrics, so 'Champions' are the worst.
    """
    sort_keys = _ascending_sort_keys() if high_is_best else _descending_sort_keys()
    return _summarize_segments(
        _segment_buyers(open_tables(spark, source), as_of, sort_keys)
    )


def report_rfm_segments_by_day(
    spark: SparkSession,
    source: Source,
    *,
    as_of: date = AS_OF,
    high_is_best: bool = False,
) -> DataFrame:
    """Summarize segments for the daily report, ranking recency at day granularity."""
    recency_days = col("recency_days")
    if high_is_best:
        sort_keys = _ascending_sort_keys() | {"r_score": desc_sort_key(recency_days)}
    else:
        sort_keys = _descending_sort_keys() | {
            "r_score": asc_sort_key(recency_days, nulls_first=False)
        }
    return _summarize_segments(
        _segment_buyers(open_tables(spark, source), as_of, sort_keys)
    )


def approx_rfm_scores(
    spark: SparkSession, source: Source, *, as_of: date = AS_OF, accuracy: int = 1_000
) -> DataFrame:
    """Compute RFM scores from approximate quintile boundaries, with 5 as the best score.

    Equal values get the same score. A boundary's relative rank error is at most ``1 / accuracy``.
    """
    buyers = materialize(dated_buyers(open_tables(spark, source), as_of), "buyers")
    metrics = {
        "r_score": -col("recency_days"),
        "f_score": col("frequency"),
        "m_score": col("monetary"),
    }
    percentiles = [i / _QUINTILES for i in range(1, _QUINTILES)]
    boundaries = [
        percentile_approx(metric, percentiles, accuracy).alias(name)
        for name, metric in metrics.items()
    ]

    def compute_score(name: str) -> Column:
        exceeds_boundary = (
            metrics[name] > col("limits")[name][i] for i in range(len(percentiles))
        )
        return sum((flag.cast("int") for flag in exceeds_boundary), lit(1))

    return (
        buyers.withColumn("limits", buyers.agg(struct(*boundaries)).scalar())
        .withColumns({name: compute_score(name) for name in metrics})
        .drop("limits")
    )
