"""Maintain order states and sales totals from streams of order updates and payments."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from stallbook.functions.arithmetic import from_cents
from stallbook.functions.measures import PAYMENT
from stallbook.functions.orders import PURCHASED, all_not_null, is_valid, order_month
from stallbook.operators.facts import order_facts
from stallbook.operators.rollups import aggregate_payments_by_order
from stallbook.plans.incremental import OrderStore
from stallbook.schema import ORDER_HEADERS, ORDER_PAYMENTS, ORDER_UPDATES
from stallbook.sources.tables import Tables
from stallbook.sources.workspace import temporary_lookup
from stallbook.streaming.runner import StreamRun
from stallbook.streaming.totals import RunningTotals


def stream_order_state(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    every: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Upsert incoming ``order_updates`` and return the latest state of each order.

    The stored table is the only state and the merge is idempotent, so updates can arrive
    arbitrarily late.
    """
    run = StreamRun(spark, source, output, every, files_per_batch)
    order_store = OrderStore(spark, f"{run.output}/orders")
    updates = run.read(ORDER_UPDATES.name, ORDER_UPDATES.ddl)
    run.execute(
        updates.writeStream.foreachBatch(lambda batch, _: order_store.merge(batch))
    )
    return order_store.read().select(*ORDER_HEADERS.columns, "update_id", "updated_at")


def stream_monthly_gmv(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    every: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Maintain monthly GMV per customer state from incoming ``order_payments``.

    A payment counts once if its order is valid and has a purchase date and a known customer. Orders
    and customers are read once per run into a narrow lookup table, bucketed to avoid shuffling it.
    """
    run = StreamRun(spark, source, output, every, files_per_batch)
    key_ddl = "order_month date, customer_state string"
    monthly_totals = RunningTotals(
        spark, f"{run.output}/monthly_sales", key_ddl, ["payment_rows", "cents"]
    )
    tables = Tables.from_folder(spark, source)
    orders = order_facts(tables, is_valid() & all_not_null(PURCHASED), customer="inner")
    order_dimensions = orders.select("order_id", order_month(), "customer_state")
    with temporary_lookup(order_dimensions, "order_id") as lookup_df:

        def process_batch(batch: DataFrame, batch_id: int) -> None:
            payments_by_order = aggregate_payments_by_order(batch).withColumn(
                "cents", PAYMENT.sum
            )
            monthly_totals.add(payments_by_order.join(lookup_df, "order_id"), batch_id)

        run.execute(
            run.read(ORDER_PAYMENTS.name, ORDER_PAYMENTS.ddl).writeStream.foreachBatch(
                process_batch
            )
        )
    return monthly_totals.read().select(
        "order_month",
        "customer_state",
        col("payment_rows").alias("payment_count"),
        from_cents(col("cents")).alias("gmv"),
    )
