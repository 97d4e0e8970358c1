"""Data profiling queries for newly loaded tables."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    desc,
    desc_nulls_first,
    lit,
    trunc,
)

from stallbook.functions.arithmetic import percent_of_total
from stallbook.functions.frames import aggregate_summaries, union_all
from stallbook.functions.measures import PAYMENT, Measure
from stallbook.functions.orders import PURCHASED, all_not_null, purchase_date
from stallbook.functions.sql import quote_identifier, literal
from stallbook.schema import TABLES
from stallbook.sources.tables import Source, open_tables

_INSTALLMENTS = Measure("installments", lambda: col("payment_installments"))


def profile_nulls(df: DataFrame) -> DataFrame:
    """Count the nulls in each column of a DataFrame in a single scan.

    ``null_pct`` is rounded half-even to two decimal places and is 0 for an empty table.
    """

    def build_column_summary(
        position: int, name: str, data_type: str
    ) -> dict[str, object]:
        return {
            "column_name": literal(name),
            "position": position,
            "data_type": literal(data_type),
            "null_count": f"count(*) - count({quote_identifier(name)})",
            "total_rows": "count(*)",
        }

    summaries = (
        build_column_summary(position, *column)
        for position, column in enumerate(df.dtypes, 1)
    )
    return aggregate_summaries(df, summaries).selectExpr(
        "* EXCEPT (total_rows)",
        "double(zeroifnull(bround(try_divide(null_count * 100BD, total_rows), 2))) AS null_pct",
        "total_rows",
    )


def null_profile(spark: SparkSession, source: Source) -> DataFrame:
    """Return the null count and percentage for every column of the nine tables."""
    tables = open_tables(spark, source)
    return union_all(
        profile_nulls(tables[name]).select(lit(name).alias("table_name"), "*")
        for name in TABLES
    )


def order_status_distribution(spark: SparkSession, source: Source) -> DataFrame:
    """Count orders by status, most frequent first. Null and misspelt statuses get separate rows."""
    return (
        open_tables(spark, source)
        .order_headers.groupBy("order_status")
        .count()
        .withColumn("pct", percent_of_total(col("count"), 2))
        .orderBy(desc("count"), "order_status")
    )


def date_coverage(
    spark: SparkSession, source: Source, *, years: Sequence[int] = (2016, 2017, 2018)
) -> DataFrame:
    """Return the purchase date range and the order count for each of ``years`` as a single row.

    Orders with a null purchase timestamp are excluded.
    """
    order_date = purchase_date()
    return (
        open_tables(spark, source)
        .order_headers.where(all_not_null(PURCHASED))
        .agg(
            F.min(order_date).alias("earliest_order"),
            F.max(order_date).alias("latest_order"),
            count_distinct(trunc(order_date, "month")).alias("months_covered"),
            count("*").alias("total_orders"),
            *(
                count_if(F.year(order_date) == year).alias(f"orders_{year}")
                for year in years
            ),
        )
    )


def customer_identity_audit(spark: SparkSession, source: Source) -> DataFrame:
    """Compare the counts of per-order customer IDs and unique customers in a single row."""
    id_count = count("customer_id")
    unique_customer_count = count_distinct("customer_unique_id")
    return open_tables(spark, source).customers.agg(
        id_count.alias("total_customer_id_rows"),
        count_distinct("customer_id").alias("distinct_customer_ids"),
        unique_customer_count.alias("distinct_unique_customers"),
        (id_count - unique_customer_count).alias("extra_ids_due_to_repeat_buyers"),
    )


def payment_mix(spark: SparkSession, source: Source) -> DataFrame:
    """Return the volume, value and instalments of all payments by type, highest value first."""
    return (
        open_tables(spark, source)
        .order_payments.groupBy("payment_type")
        .agg(
            count("*").alias("transaction_count"),
            *PAYMENT.tally(),
            *_INSTALLMENTS.tally(),
        )
        .select(
            "payment_type",
            "transaction_count",
            PAYMENT.total().alias("total_value"),
            PAYMENT.mean(2).alias("avg_value"),
            _INSTALLMENTS.mean(1).alias("avg_installments"),
            percent_of_total(col("transaction_count"), 1).alias("pct_of_transactions"),
        )
        .orderBy(desc_nulls_first("total_value"), "payment_type")
    )
