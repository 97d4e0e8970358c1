import csv
from collections import Counter
from datetime import datetime
from pathlib import Path

import pytest
from pyspark.sql import DataFrameWriter

from stallbook import Tables
from stallbook.functions import skew
from stallbook.operators.facts import materialize_order_facts
from stallbook.operators.orders import orders_full
from stallbook.plain_sql import load_reference_queries
from stallbook.plans import catalog, exports, publishing
from stallbook.plans.concurrency import run_concurrently
from stallbook.plans.refresh import full_refresh
from stallbook.schema import TABLES
from stallbook.sources import tables as stored_tables
from tests.compare import (
    assert_matches_sql,
    assert_same_rows,
    collect_single_row,
    run_query,
    read_stored_rows,
)
from tests.market import DAY, generate_dirty_marketplace

REFERENCE_QUERIES = load_reference_queries()
NOON = datetime(2020, 5, 17, 12, 34)


def assert_output_matches_query(spark, path, query_name, data_dir):
    """Assert that the dataset at ``path`` matches the reference query and return its row count."""
    stored_df = spark.read.parquet(str(path))
    assert_matches_sql(
        stored_df, REFERENCE_QUERIES[query_name], data_dir, check_order=False
    )
    return len(run_query(data_dir, REFERENCE_QUERIES[query_name]))


def failing_query(spark, source):
    return spark.range(1).selectExpr("raise_error('made-up failure') || 'x' AS value")


def test_profile_dataset_writes_profiles_and_reports_population_sizes(
    spark, market, output
):
    market.order("paid twice", person="ann", payments=(1, 2))
    market.order("unpaid", person="ann", payments=(), purchased=None)
    market.order("void", status="canceled")
    data_dir = market.write()

    summary = publishing.profile_dataset(spark, data_dir, output).collect()

    assert [row[1:] for row in summary] == [
        (2, 3),
        (1, 2),
        (1, 3),
        (1, 1),
        (1, 3),
        (1, 1),
    ]
    for name, row_count, _ in summary:
        assert row_count == assert_output_matches_query(
            spark, f"{output}/{name}.parquet", name, data_dir
        )


def test_snapshot_is_replaced_atomically(
    spark, messy_data, market, output, monkeypatch
):
    with pytest.raises(FileNotFoundError):
        publishing.read_dashboard_extract(spark, output)
    row_counts = dict(
        publishing.publish_dashboard_extract(spark, messy_data, output).collect()
    )
    market.order("o")
    with monkeypatch.context() as patch, pytest.raises(
        Exception, match="made-up failure"
    ):
        patch.setitem(publishing.DASHBOARD_SOURCES, "geo_orders", failing_query)
        publishing.publish_dashboard_extract(spark, market.write(), output)

    for name, df in publishing.read_dashboard_extract(spark, output).items():
        assert_matches_sql(df, REFERENCE_QUERIES[name], messy_data, check_order=False)
        assert row_counts[name] == df.count()

    publishing.publish_dashboard_extract(spark, market.folder, output)
    market.order("placed after publishing")
    market.write()
    snapshot = publishing.read_dashboard_extract(spark, output)
    assert [df.count() for df in snapshot.values()] == [1, 0, 1, 1, 1]


def test_failed_report_is_recorded_and_leaves_no_stale_data(
    spark, market, output, monkeypatch
):
    market.order("o", delay=2 * DAY, scores=(2,))
    options = {"file_format": "csv", "now": NOON}
    exports.export_reports_short(spark, market.write(), output, **options)
    monkeypatch.setitem(
        exports.DAILY_REPORT_SET.reports, "2_Category_Revenue", failing_query
    )

    options["now"] = NOON.replace(hour=18)
    summary = exports.export_reports_short(
        spark, market.folder, output, **options
    ).collect()

    def read_report(report_name):
        [path] = Path(output).glob(f"*/{report_name}/*.csv")
        with path.open(encoding="utf-8") as file:
            return list(csv.reader(file))

    assert [row.row_count for row in summary] == [1, None, 1, 1, 0, 1]
    assert [row.status for row in summary] == ["ok", "failed", "ok", "ok", "ok", "ok"]
    assert read_report("2_Category_Revenue")[0] == ["error"]
    assert read_report("4_Review_vs_Delay")[1][:3] == [
        "Slightly late (1–3 days)",
        "1",
        "2.0",
    ]


def test_missing_table_fails_only_dependent_reports(spark, market, output):
    market.order("o")
    del market.rows["order_reviews"]
    summary = exports.export_reports(spark, market.write(), output).collect()
    assert [row.report_name[0] for row in summary if row.status == "failed"] == [
        "2",
        "4",
        "5",
    ]


def test_export_continues_after_report_write_failure(spark, empty_data, output):
    report = exports.DAILY_REPORT_SET.reports[exports.MONTHLY_REPORT]
    report_set = exports.ReportSet(
        {"too long a name" * 30: report, "fine": report}, "%Y", "Queries"
    )
    export = exports.export_report_set(spark, empty_data, report_set, output)
    assert [outcome.status for outcome in export.outcomes] == ["failed", "ok"]
    assert exports.METADATA in export.datasets


def test_charts_reuse_item_aggregates_and_hot_key_samples(
    spark, messy_data, output, monkeypatch
):
    writes_from_items, sampled_keys = [], []
    original_write = DataFrameWriter.parquet

    def spy_write(writer, path, **options):
        if any("order_items" in file for file in writer._df.inputFiles()):
            writes_from_items.append(path)
        original_write(writer, path, **options)

    def spy_hot_keys(df, key):
        sampled_keys.append(key)
        return skew.hot_keys(df, key)

    monkeypatch.setattr(skew, "SMALL_TABLE_BYTES", 0)
    monkeypatch.setattr(DataFrameWriter, "parquet", spy_write)
    monkeypatch.setattr(stored_tables, "hot_keys", spy_hot_keys)

    publishing.refresh_dashboard(spark, messy_data, output)

    # One write each for sellers, categories and routes.
    assert len(writes_from_items) == 3
    assert Counter(sampled_keys) == {
        "customer_id": 1,
        "order_id": 1,
        "product_id": 1,
        "seller_id": 1,
    }


def test_month_state_and_score_charts_share_one_order_scan(
    spark, messy_data, output, monkeypatch
):
    writes_from_facts = []
    original_write = DataFrameWriter.parquet

    def spy_write(writer, path, **options):
        if any("order-facts" in file for file in writer._df.inputFiles()):
            writes_from_facts.append(path)
        original_write(writer, path, **options)

    monkeypatch.setattr(DataFrameWriter, "parquet", spy_write)

    publishing.refresh_dashboard(spark, messy_data, output)

    # One write each for the summary, map, sellers, categories, routes, segments and retention.
    assert len(writes_from_facts) == 7


@pytest.mark.parametrize("unique_keys", [True, False])
def test_shared_aggregates_preserve_chart_results_with_duplicate_or_null_keys(
    spark, tmp_path, output, unique_keys
):
    market = generate_dirty_marketplace(tmp_path / "market", seed=3)
    for i in range(501):
        market.order(f"toy-{i}", scores=[i % 5])
    for rows in market.rows.values():
        rows += rows[::5] + [(None, *row[1:]) for row in rows[::7]]
    tables = Tables.from_folder(spark, market.write(), unique_keys)
    tables_with_facts = materialize_order_facts(tables)

    publishing.refresh_dashboard(spark, tables, output)

    def assert_matches_standalone_query(name):
        standalone_query, _ = publishing.CHARTS[name]
        stored_rows = spark.read.parquet(f"{output}/{name}.parquet").collect()
        assert stored_rows
        assert_same_rows(
            stored_rows, standalone_query(spark, tables_with_facts).collect()
        )

    run_concurrently(spark, assert_matches_standalone_query, publishing.CHARTS)


def test_manifest_records_report_outcomes(spark, empty_data):
    fields = dict(
        exports.export_manifest(spark, empty_data, author="Data team").collect()
    )
    assert (fields["Author"], fields["7_Customer_Retention"]) == (
        "Data team",
        "ok, 1 rows",
    )


def test_views_match_reference_sql_and_can_be_reregistered(
    spark, messy_data, empty_data
):
    for data_dir in (empty_data, messy_data):
        row_counts = dict(catalog.register_views(spark, data_dir).collect())
        assert row_counts == {
            view: len(run_query(data_dir, REFERENCE_QUERIES[view[2:]]))
            for view in catalog.VIEWS
        }
    for view in catalog.VIEWS:
        assert_matches_sql(spark.table(view), REFERENCE_QUERIES[view[2:]], messy_data)
    assert all(spark.catalog.tableExists(name) for name in TABLES)


def test_sql_query_resolves_tables_and_views_by_name(spark, messy_data):
    custom_sql = "SELECT count(*), (SELECT count(*) FROM Sellers) FROM v_geo_orders"
    assert collect_single_row(
        catalog.sql_query(spark, messy_data, statement=custom_sql)
    ) == (6, 40)


def test_bucketed_tables_join_on_order_id_without_shuffle(spark, settings, messy_data):
    catalog.save_to_catalog(spark, messy_data, database="market", buckets=4)
    tables = Tables.from_catalog(spark, "market")
    with settings({"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        orders_df = orders_full(spark, tables)
        assert_matches_sql(orders_df, REFERENCE_QUERIES["orders_full"], messy_data)
    plan = orders_df._jdf.queryExecution().executedPlan().toString()
    assert (
        "hashpartitioning(customer_id" in plan
        and "hashpartitioning(order_id" not in plan
    )


def test_full_refresh_counts_duplicate_records_without_join_explosion(
    spark, market, output
):
    market.order("o", scores=(5,))
    market.folder.mkdir()
    for name, spec in TABLES.items():
        rows = [
            (*row, *[None] * (len(spec.fields) - len(row))) for row in market.rows[name]
        ]
        with (market.folder / f"{name}.csv").open("w", newline="") as file:
            csv.writer(file).writerows([spec.columns, *rows * 1000])

    assert collect_single_row(full_refresh(spark, market.folder, output))[1:3] == (
        1,
        11 * 1000**3,
    )
    [state_row] = read_stored_rows(f"{output}/analyses", "delivery_by_state")
    assert state_row[:3] == ("AA", 1000**4, 9)
