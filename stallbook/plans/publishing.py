"""Jobs that run a set of queries together and fully overwrite each result table."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from stallbook.functions.frames import union_all
from stallbook.functions.sql import literal
from stallbook.operators import (
    categories,
    delivery,
    freight,
    geography,
    orders,
    profiling,
    retention,
    reviews,
    rfm,
    sales,
    sellers,
)
from stallbook.operators.facts import materialize_order_facts
from stallbook.plans.concurrency import run_concurrently
from stallbook.schema import TABLES
from stallbook.sources import files
from stallbook.sources.tables import (
    Query,
    SharedTables,
    Source,
    Tables,
    open_tables,
    replace_table,
    table_path,
)
from stallbook.sources.workspace import new_temp_path

CORE_ANALYSES: dict[str, Query] = {
    "monthly_gmv_trend": sales.monthly_gmv_trend,
    "category_revenue_ranking": categories.category_revenue_ranking,
    "delivery_by_state": delivery.delivery_by_state,
    "review_by_delay": reviews.review_by_delay,
    "seller_ranking": sellers.seller_ranking,
    "rfm_scores": rfm.rfm_scores,
    "repeat_purchase_rate": retention.repeat_purchase_rate,
    "freight_burden_by_state": freight.freight_burden_by_state,
}

# Each profile's query, and the column summed to get its population size.
PROFILES: dict[str, tuple[Query, str]] = {
    "order_status_distribution": (profiling.order_status_distribution, "count"),
    "date_coverage": (profiling.date_coverage, "total_orders"),
    "customer_identity_audit": (
        profiling.customer_identity_audit,
        "total_customer_id_rows",
    ),
    "order_frequency_distribution": (
        retention.order_frequency_distribution,
        "customers_with_n_orders",
    ),
    "payment_mix": (profiling.payment_mix, "transaction_count"),
    "top_states": (geography.top_states, "total_orders"),
}

DASHBOARD_SOURCES: dict[str, Query] = {
    "orders_full": orders.orders_full,
    "seller_metrics": sellers.seller_metrics,
    "category_performance": categories.category_performance,
    "geo_orders": geography.geo_orders,
    "route_delay_matrix": delivery.route_delay_matrix,
}

# Each chart's query, and the column summed to get its control total.
CHARTS: dict[str, tuple[Query, str]] = {
    "executive_kpis": (orders.executive_kpis, "total_gmv"),
    "monthly_gmv_vs_average": (sales.monthly_gmv_vs_average, "gmv"),
    "state_map_points": (geography.state_map_points, "total_gmv"),
    "top_categories": (categories.top_categories, "gross_revenue"),
    "on_time_rate_by_state": (delivery.on_time_rate_by_state, "on_time_orders"),
    "route_delay_matrix": (delivery.route_delay_matrix, "avg_delay_days"),
    "delivery_trend": (delivery.delivery_trend, "on_time_rate_pct"),
    "review_score_histogram": (reviews.review_score_histogram, "order_count"),
    "delay_vs_review_by_state": (reviews.delay_vs_review_by_state, "avg_review_score"),
    "delay_review_trend": (reviews.delay_review_trend, "slope"),
    "category_review_scores": (categories.category_review_scores, "avg_review_score"),
    "seller_quadrants": (sellers.seller_quadrants, "gross_revenue"),
    "top_sellers": (sellers.top_sellers, "gross_revenue"),
    "seller_state_distribution": (sellers.seller_state_distribution, "seller_count"),
    "report_rfm_segments": (rfm.report_rfm_segments, "avg_monetary"),
    "report_customer_retention": (retention.report_customer_retention, "repeat_buyers"),
}

_SNAPSHOT_FOLDERS = ("snapshot_a", "snapshot_b")
_SNAPSHOT_COMMIT_FILE = "_snapshot.json"


def _write_query_results(
    spark: SparkSession, tables: Tables, queries: Mapping[str, Query], output: str
) -> dict[str, DataFrame]:
    """Overwrite one table in ``output`` per query, and return the written tables by name."""

    def write_result(name: str) -> DataFrame:
        return replace_table(queries[name](spark, tables), table_path(output, name))

    return dict(zip(queries, run_concurrently(spark, write_result, queries)))


def _count_rows(results: Mapping[str, DataFrame], name_column: str) -> DataFrame:
    return union_all(
        df.selectExpr(f"{literal(name)} AS {name_column}", "count(*) AS row_count")
        for name, df in results.items()
    )


def run_core_analyses(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Run the eight core analyses, overwrite their results in ``output``, and return row counts."""
    tables = materialize_order_facts(open_tables(spark, source))
    results = _write_query_results(
        spark, tables, CORE_ANALYSES, output or new_temp_path(spark, "analyses")
    )
    return _count_rows(results, "analysis")


def profile_dataset(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Write the six profiles to ``output``, and return the row count and population of each."""
    queries = {name: query for name, (query, _) in PROFILES.items()}
    tables = open_tables(spark, source)
    results = _write_query_results(
        spark, tables, queries, output or new_temp_path(spark, "profiles")
    )
    return union_all(
        results[name].selectExpr(
            f"{literal(name)} AS profile",
            "count(*) AS row_count",
            f"zeroifnull(sum({population_column})) AS population",
        )
        for name, (_, population_column) in PROFILES.items()
    )


def refresh_dashboard(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Overwrite the sixteen chart tables in ``output``, and return row counts and control totals.

    Each source table's files are listed once up front, so all charts read the same data.
    Aggregates shared by several charts are computed once.
    """
    tables = open_tables(spark, source)
    pinned_tables = tables.replace(**{name: tables[name] for name in TABLES})
    tables = SharedTables(materialize_order_facts(pinned_tables, items=False))
    queries = {name: query for name, (query, _) in CHARTS.items()}
    results = _write_query_results(
        spark, tables, queries, output or new_temp_path(spark, "dashboard")
    )
    return union_all(
        results[name].selectExpr(
            f"{literal(name)} AS chart",
            "count(*) AS row_count",
            f"double(sum({column})) AS total",
        )
        for name, (_, column) in CHARTS.items()
    )


def _list_snapshots(spark: SparkSession, output: str) -> list[tuple[int, str]]:
    """Return (version, path) for both snapshot folders, oldest first. Version 0 is unpublished."""
    paths = [f"{output}/{folder}" for folder in _SNAPSHOT_FOLDERS]
    commits = [
        files.read_json(spark, f"{path}/{_SNAPSHOT_COMMIT_FILE}") or {"edition": 0}
        for path in paths
    ]
    return sorted((commit["edition"], path) for commit, path in zip(commits, paths))


def publish_dashboard_extract(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Publish a static snapshot of the dashboard's five data sources, and return their row counts.

    Snapshots alternate between two folders under ``output``. A new snapshot is committed only once
    it is complete, so a failed run never leaves the dashboard with a mix of old and new data.
    """
    output = output or new_temp_path(spark, "extract")
    (_, inactive_path), (latest_version, _) = _list_snapshots(spark, output)
    tables = materialize_order_facts(open_tables(spark, source), payment_methods=True)
    results = _write_query_results(spark, tables, DASHBOARD_SOURCES, inactive_path)
    files.write_json(
        spark,
        f"{inactive_path}/{_SNAPSHOT_COMMIT_FILE}",
        {"edition": latest_version + 1},
    )
    return _count_rows(results, "dataset")


def read_dashboard_extract(spark: SparkSession, output: str) -> dict[str, DataFrame]:
    """Read the five datasets from the latest snapshot published to ``output``."""
    latest_version, path = _list_snapshots(spark, output)[-1]
    if not latest_version:
        raise FileNotFoundError(f"No snapshot has been published to {output}.")
    return {
        name: spark.read.parquet(table_path(path, name)) for name in DASHBOARD_SOURCES
    }
