"""Customer satisfaction metrics and alerts from a stream of reviews.

A duplicate review or a matching order can arrive arbitrarily late. These jobs therefore have no
watermark, and keep a few narrow columns per review in state indefinitely. On a cluster, use the
RocksDB state store, as ``build_session`` does.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, lit, pmod

from stallbook.functions.arithmetic import safe_divide
from stallbook.functions.orders import (
    DELIVERED,
    ESTIMATED,
    VERY_LATE_DAYS,
    days_between,
    all_not_null,
    is_delivered,
    is_late,
)
from stallbook.schema import ORDER_HEADERS, ORDER_REVIEWS
from stallbook.sources.tables import table_path
from stallbook.streaming.runner import StreamRun
from stallbook.streaming.totals import RunningTotals

# Salts that spread an order's reviews over state partitions. Must not change for a checkpoint.
ALERT_SALTS = 8

# Per-review SQL expressions that are summed into the daily totals.
_DAILY_SUMS = {
    "review_count": "1",
    "one_star_count": "review_score <=> 1",
    "score_sum": "review_score",
    "score_count": "review_score IS NOT NULL",
}


def stream_daily_reviews(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    every: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Maintain daily review counts and average scores from incoming ``order_reviews``.

    Reviews are deduplicated on review ID, order ID, score and creation time.
    """
    run = StreamRun(spark, source, output, every, files_per_batch)
    reviews = (
        run.read(ORDER_REVIEWS.name, ORDER_REVIEWS.ddl)
        .where(all_not_null("review_creation_date"))
        .select("review_id", "order_id", "review_score", "review_creation_date")
        .dropDuplicates()
    )
    daily_totals = RunningTotals(
        spark, f"{run.output}/daily_reviews", "review_day date", [*_DAILY_SUMS]
    )

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        metric_exprs = (
            f"bigint({expr}) AS {name}" for name, expr in _DAILY_SUMS.items()
        )
        day_expr = "date(review_creation_date) AS review_day"
        daily_totals.add(batch.selectExpr(day_expr, *metric_exprs), batch_id)

    run.execute(reviews.writeStream.foreachBatch(process_batch))
    mean_score = safe_divide(col("score_sum"), col("score_count")).alias(
        "avg_review_score"
    )
    return daily_totals.read().select(
        "review_day", "review_count", "one_star_count", mean_score
    )


def stream_late_one_star_alerts(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    late_days: float = VERY_LATE_DAYS,
    every: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Append an alert for each one-star review of a very late order, and return all alerts.

    Uses a stream-stream join, so either the order or the review may arrive first. Both are filtered
    before the join, so its state holds only very late orders and one-star reviews.
    """
    run = StreamRun(spark, source, output, every, files_per_batch)
    late_orders = (
        run.read(ORDER_HEADERS.name, ORDER_HEADERS.ddl)
        .where(is_delivered() & is_late(late_days))
        .select(
            "order_id",
            "customer_id",
            days_between(ESTIMATED, DELIVERED).alias("delay_days"),
            explode(lit(list(range(ALERT_SALTS)))).alias("salt"),
        )
    )
    one_star_reviews = (
        run.read(ORDER_REVIEWS.name, ORDER_REVIEWS.ddl)
        .where(col("review_score") == 1)
        .select("order_id", "review_id")
        .dropDuplicates()
        .withColumn("salt", pmod(F.hash("review_id"), ALERT_SALTS))
    )
    alerts = one_star_reviews.join(late_orders, ["order_id", "salt"]).drop("salt")
    path = table_path(run.output, "alerts")
    run.execute(alerts.writeStream.format("parquet").option("path", path))
    return spark.read.schema(alerts.schema).parquet(path)
