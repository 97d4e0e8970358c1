"""Register the tables and reporting views for use in Spark SQL."""

import math
import re
import uuid
from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession

from stallbook.functions.frames import create_literal_df, union_all
from stallbook.functions.skew import stored_bytes
from stallbook.functions.sql import quote_identifier, literal
from stallbook.plans.concurrency import run_concurrently
from stallbook.plans.views import VIEWS
from stallbook.schema import TABLES
from stallbook.sources import files
from stallbook.sources.tables import Source, Tables, open_tables, stage_rows
from stallbook.sources.workspace import temporary_folder_in

DATABASE = "marketplace"

# The most frequently used join key of each table.
BUCKET_KEYS = dict.fromkeys(TABLES, "order_id") | {
    "customers": "customer_id",
    "sellers": "seller_id",
    "products": "product_id",
    "category_translation": "product_category_name",
    "geolocation": "geolocation_zip_code_prefix",
}

# Target on-disk size of one bucket, summed over all nine tables. The data is several times larger
# once sorted and hashed.
_BUCKET_BYTES = 32 * 2**20
_MIN_BUCKETS = 4

# Per view, the expressions summed to get its order count and total amount.
_CHECK_METRICS = {
    "v_orders_full": ("1", "total_payment"),
    "v_seller_metrics": ("total_orders", "gross_revenue"),
    "v_category_performance": ("total_orders", "gross_revenue"),
    "v_geo_orders": ("total_orders", "total_gmv"),
}

ORDERS_BY_WEEKDAY_AND_HOUR = """
    SELECT dayofweek(order_purchase_timestamp) - 1 AS order_day_of_week,
           hour(order_purchase_timestamp) AS order_hour,
           count(*) AS total_orders,
           double(sum(paid)) AS total_payment
    FROM order_headers
    LEFT JOIN (SELECT order_id, sum(payment_value) AS paid FROM order_payments GROUP BY order_id)
        USING (order_id)
    WHERE order_status NOT IN ('canceled', 'unavailable') AND order_purchase_timestamp IS NOT NULL
    GROUP BY ALL
"""


def _words(statement: str) -> set[str]:
    return set(re.findall(r"\w+", statement.lower()))


def _register_temp_views(
    spark: SparkSession, tables: Tables, names: Collection[str]
) -> None:
    """Register the named tables and views as SQL temp views, which Spark re-resolves per query."""
    views = {name: statement for name, statement in VIEWS.items() if name in names}
    for name in TABLES.keys() & set(names).union(*map(_words, views.values())):
        if name in tables.sql_names:
            select_sql = f"SELECT {', '.join(TABLES[name].columns)} FROM {tables.sql_names[name]}"
            spark.sql(f"CREATE OR REPLACE TEMPORARY VIEW {name} AS {select_sql}")
        else:
            tables[name].createOrReplaceTempView(name)
    for name, statement in views.items():
        spark.sql(f"CREATE OR REPLACE TEMPORARY VIEW {name} AS {statement}")


def define_views(spark: SparkSession, tables: Tables) -> list[str]:
    """Register all tables and views as temp views, and list the reporting views that now exist."""
    _register_temp_views(spark, tables, [*TABLES, *VIEWS])
    return [
        view.viewName
        for view in spark.sql(f"SHOW VIEWS LIKE '{'|'.join(VIEWS)}'").collect()
    ]


def register_views(spark: SparkSession, source: Source) -> DataFrame:
    """Register the nine tables and four reporting views, and return each view's row count.

    The views are not materialized, so they reflect table reloads. They are session-scoped; see
    :func:`save_views_to_catalog` for persistent views.
    """
    return union_all(
        spark.sql(
            f"SELECT {literal(name)} AS view_name, count(*) AS row_count FROM {name}"
        )
        for name in define_views(spark, open_tables(spark, source))
    )


def sql_query(
    spark: SparkSession, source: Source, *, statement: str = ORDERS_BY_WEEKDAY_AND_HOUR
) -> DataFrame:
    """Run a Spark SQL statement over the tables and views; by default, sales by weekday and hour.

    Only the tables and views that the statement references are opened.
    """
    _register_temp_views(spark, open_tables(spark, source), _words(statement))
    return spark.sql(statement)


def replace_catalog_table(
    df: DataFrame, database: str, name: str, buckets: int
) -> None:
    """Overwrite one of the nine tables, bucketed by its join key. ``df`` may read the old table.

    An existing table is not modified until all new rows have been staged. The staged files are
    then moved into place, or rewritten by the executors if a move would require a copy.
    """
    spark = df.sparkSession
    bucket_key = BUCKET_KEYS[name]
    table = f"{quote_identifier(database)}.{name}"
    # An explicit path lets the write also overwrite orphaned files the catalog no longer tracks.
    database_uri = spark.catalog.getDatabase(quote_identifier(database)).locationUri
    path = f"{database_uri}/{name}"

    def write_bucketed(
        source_df: DataFrame, target_table: str, target_path: str
    ) -> None:
        # One partition per bucket yields one file for most buckets; skewed keys get several writers.
        writer = (
            source_df.hint("rebalance", buckets, bucket_key)
            .write.bucketBy(buckets, bucket_key)
            .sortBy(bucket_key)
        )
        writer.saveAsTable(
            target_table, format="parquet", mode="overwrite", path=target_path
        )

    table_exists = spark.catalog.tableExists(table)
    if not (table_exists and files.moves_without_copying(spark, path)):
        with stage_rows(df, is_needed=table_exists) as staged_df:
            write_bucketed(staged_df, table, path)
        return

    # Spark only supports bucketed writes to tables, so use a short-lived staging table.
    staging_table = f"{table}_{uuid.uuid4().hex}"
    with temporary_folder_in(spark, database_uri, "replacement") as staging_path:
        try:
            write_bucketed(df, staging_table, staging_path)
            write_bucketed(spark.table(staging_table).limit(0), table, path)
            files.move_data_files(spark, staging_path, path)
        finally:
            spark.sql(f"DROP TABLE IF EXISTS {staging_table}")
    spark.catalog.refreshTable(table)
    if spark.conf.get("spark.sql.statistics.size.autoUpdate.enabled").lower() == "true":
        # The size statistics are stale: they were recorded while the table was empty.
        spark.sql(f"ANALYZE TABLE {table} COMPUTE STATISTICS NOSCAN")


def _estimate_bucket_count(spark: SparkSession, tables: Tables) -> int:
    """Estimate a bucket count that keeps each task's join input bounded as the tables grow.

    A task reads the same bucket of several tables, so their sizes add up. Small tables need as many
    buckets as large ones, since rows that are joined to a table are shuffled into its buckets.
    """
    total_bytes = sum(stored_bytes(tables[name]) for name in tables.sql_names)
    buckets = max(_MIN_BUCKETS, math.ceil(total_bytes / _BUCKET_BYTES))
    if TABLES.keys() - tables.sql_names.keys():
        # A table that is not stored has no known size, so use at least the shuffle partition count.
        buckets = max(buckets, int(spark.conf.get("spark.sql.shuffle.partitions")))
    return min(buckets, int(spark.conf.get("spark.sql.sources.bucketing.maxBuckets")))


def save_to_catalog(
    spark: SparkSession,
    source: Source,
    *,
    database: str = DATABASE,
    buckets: int | None = None,
) -> DataFrame:
    """Overwrite the nine tables in a catalog database, bucketed by join key, and return their stats.

    Queries over ``Tables.from_catalog`` then aggregate and join on ``order_id`` without a shuffle.
    The default is one bucket per 32 MiB of combined table size. Each bucket is read by one task, so
    data that is heavily skewed towards one order is better left in unbucketed folders.
    """
    tables = open_tables(spark, source)
    if buckets is None:
        buckets = _estimate_bucket_count(spark, tables)
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {quote_identifier(database)}")

    def save_table(name: str) -> DataFrame:
        replace_catalog_table(tables[name], database, name, buckets)
        null_count_sql = " + ".join(
            f"count(*) - count({column})" for column in TABLES[name].columns
        )
        return spark.table(f"{quote_identifier(database)}.{name}").selectExpr(
            f"{literal(name)} AS table_name",
            f"{literal(BUCKET_KEYS[name])} AS join_key",
            "count(*) AS row_count",
            f"{null_count_sql} AS null_cells",
            f"count(DISTINCT {BUCKET_KEYS[name]}) AS distinct_keys",
        )

    return union_all(run_concurrently(spark, save_table, TABLES))


def save_views_to_catalog(
    spark: SparkSession,
    source: Source,
    *,
    database: str = DATABASE,
    buckets: int | None = None,
) -> DataFrame:
    """Save the tables and the four reporting views to a catalog database, and return view stats.

    The views are not materialized, persist across sessions and reflect later table overwrites.
    """
    save_to_catalog(spark, source, database=database, buckets=buckets)
    session = _create_database_session(spark, database)
    for name, statement in VIEWS.items():
        session.sql(f"CREATE OR REPLACE VIEW {name} AS {statement}")
    if missing := VIEWS.keys() - {
        view.viewName for view in session.sql("SHOW VIEWS").collect()
    }:
        raise RuntimeError(f"The catalog does not list {', '.join(sorted(missing))}.")
    return compute_view_stats(spark, database)


def compute_view_stats(spark: SparkSession, database: str) -> DataFrame:
    """Eagerly compute each catalog view's row count, order count and amount in a new session."""
    session = _create_database_session(spark, database)
    stats_df = union_all(
        session.table(name).selectExpr(
            f"{literal(name)} AS view_name",
            "count(*) AS row_count",
            f"zeroifnull(sum({orders_expr})) AS order_count",
            f"double(zeroifnull(sum(CAST({amount_expr} AS DECIMAL(38, 2))))) AS amount",
        )
        for name, (orders_expr, amount_expr) in _CHECK_METRICS.items()
    )
    ddl = "view_name string, row_count bigint, order_count bigint, amount double"
    return create_literal_df(spark, stats_df.collect(), ddl)


def _create_database_session(spark: SparkSession, database: str) -> SparkSession:
    """Create a session where unqualified names resolve to ``database``, not existing temp views."""
    session = spark.newSession()
    session.conf.set(
        "spark.sql.shuffle.partitions", spark.conf.get("spark.sql.shuffle.partitions")
    )
    session.sql(f"USE {quote_identifier(database)}")
    return session
