"""Tests for catalog tables and views: cross-session access, reloads and duplicate keys."""

import re
from collections import Counter

import pytest
from pyspark.sql import DataFrameWriter

from stallbook import Tables
from stallbook.functions.skew import stored_bytes
from stallbook.operators.retention import repeat_purchase_rate
from stallbook.plain_sql import load_reference_queries
from stallbook.plans import catalog
from stallbook.plans.concurrency import run_concurrently
from stallbook.plans.loading import load_dataset
from stallbook.schema import TABLES
from tests.compare import (
    assert_matches_sql,
    collect_by_key,
    get_executed_plan,
    collect_single_row,
)
from tests.market import generate_dirty_marketplace


def get_bucket_counts(spark, database):
    metadata_dfs = (
        spark.sql(f"DESCRIBE EXTENDED {database}.{name}") for name in TABLES
    )
    return {
        int(collect_single_row(df.where("col_name = 'Num Buckets'")).data_type)
        for df in metadata_dfs
    }


def test_saved_tables_preserve_duplicate_keys_without_double_counting(spark, market):
    market.order("o")
    market.rows["customers"] *= 2
    market.add("customers", None, "nobody")

    summary = collect_by_key(
        catalog.save_to_catalog(spark, market.write()), "table_name"
    )

    assert summary["customers"][1:] == ("customer_id", 3, 4, 1)
    assert summary["geolocation"][1:] == ("geolocation_zip_code_prefix", 0, 0, 0)
    new_session = spark.newSession()
    buyers = collect_single_row(
        repeat_purchase_rate(
            new_session, Tables.from_catalog(new_session, "marketplace")
        )
    )
    assert (buyers.one_time_buyers, buyers.repeat_buyers) == (1, 0)


@pytest.mark.parametrize("mib_per_table, buckets", [(32, 9), (96, 27), (2**20, 30)])
def test_bucket_count_scales_with_total_size_up_to_max_buckets(
    spark, settings, market, monkeypatch, mib_per_table, buckets
):
    market.order("o")
    monkeypatch.setattr(catalog, "stored_bytes", lambda df: mib_per_table * 2**20)

    with settings({"spark.sql.sources.bucketing.maxBuckets": "30"}):
        catalog.save_to_catalog(spark, market.write(), database=f"sized_{buckets}")
        assert get_bucket_counts(spark, f"sized_{buckets}") == {buckets}


def test_bucket_count_defaults_to_shuffle_partitions_when_size_is_unknown(
    spark, settings, market
):
    market.order("o")
    stored_tables = Tables.from_folder(spark, market.write())
    tables = stored_tables.replace(order_items=stored_tables.order_items.distinct())

    with settings({"spark.sql.shuffle.partitions": "11"}):
        catalog.save_to_catalog(spark, tables, database="unsized")

    assert get_bucket_counts(spark, "unsized") == {11}


def test_uses_one_write_task_per_bucket_when_buckets_exceed_shuffle_partitions(
    spark, settings
):
    spark.sql("CREATE DATABASE spread")
    orders_df = spark.range(1_000).selectExpr("string(id) AS order_id")

    with settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        catalog.replace_catalog_table(orders_df, "spread", "order_headers", buckets=20)

    files = spark.table("spread.order_headers").inputFiles()
    task_ids = {re.search(r"/part-(\d+)-", file)[1] for file in files}
    assert len(files) == len(task_ids) == 20


@pytest.mark.parametrize("can_move", [True, False])
def test_replace_table_copies_only_when_files_cannot_be_moved(
    spark, settings, tmp_path, monkeypatch, can_move
):
    database = f"moved_{can_move}"
    location = tmp_path / "tables"
    table = f"{database}.order_headers"
    spark.sql(f"CREATE DATABASE {database} LOCATION '{location}'")
    orders_df = spark.range(30).selectExpr("string(nullif(id % 10, 0)) AS order_id")
    catalog.replace_catalog_table(orders_df, database, "order_headers", buckets=2)
    written_paths = []
    original_parquet = DataFrameWriter.parquet

    def parquet_spy(writer, path):
        written_paths.append(path)
        original_parquet(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", parquet_spy)
    if not can_move:
        monkeypatch.setattr(
            catalog.files, "moves_without_copying", lambda spark, path: False
        )

    with settings({"spark.sql.statistics.size.autoUpdate.enabled": "true"}):
        filtered_df = spark.table(table).where("order_id IS NULL OR order_id < '3'")
        catalog.replace_catalog_table(filtered_df, database, "order_headers", buckets=5)

    stored_df = spark.table(table)
    assert len(written_paths) == (0 if can_move else 1)
    assert Counter(row.order_id for row in stored_df.collect()) == {
        None: 3,
        "1": 3,
        "2": 3,
    }
    assert stored_df.where("order_id = '2'").count() == 3
    assert "Exchange" not in get_executed_plan(stored_df.groupBy("order_id").count())
    assert stored_bytes(stored_df) > 0
    assert [folder.name for folder in location.iterdir()] == ["order_headers"]


def test_replace_table_preserves_data_on_failure_and_truncates_on_empty_input(
    spark, tmp_path
):
    spark.sql(f"CREATE DATABASE kept LOCATION '{tmp_path}'")
    orders_df = spark.range(10).selectExpr("string(id) AS order_id")
    failing_df = orders_df.selectExpr(
        "if(order_id = '7', raise_error('torn'), order_id) AS order_id"
    )
    catalog.replace_catalog_table(orders_df, "kept", "order_headers", buckets=2)

    with pytest.raises(Exception, match="torn"):
        catalog.replace_catalog_table(failing_df, "kept", "order_headers", buckets=2)
    assert spark.table("kept.order_headers").count() == 10

    catalog.replace_catalog_table(
        orders_df.limit(0), "kept", "order_headers", buckets=2
    )
    assert spark.table("kept.order_headers").count() == 0
    assert spark.sql("SHOW TABLES IN kept").where("NOT isTemporary").count() == 1
    assert [folder.name for folder in tmp_path.iterdir()] == ["order_headers"]


def test_saved_views_persist_across_sessions_and_reflect_replaced_table(
    spark, tmp_path
):
    market = generate_dirty_marketplace(tmp_path, seed=7)
    for rows in market.rows.values():
        rows += rows[::5]
    catalog.save_views_to_catalog(spark, market.write(), database="lasting")

    def assert_view_matches_reference(view):
        view_df = spark.newSession().table(f"lasting.{view}")
        assert_matches_sql(
            view_df, load_reference_queries()[view.removeprefix("v_")], market.folder
        )

    run_concurrently(spark, assert_view_matches_reference, catalog.VIEWS)
    canceled_df = spark.table("lasting.order_headers").where(
        "order_status = 'canceled'"
    )
    catalog.replace_catalog_table(canceled_df, "lasting", "order_headers", buckets=4)
    statuses_df = spark.newSession().sql(
        "SELECT DISTINCT order_status FROM lasting.v_orders_full"
    )
    assert collect_single_row(statuses_df) == ("canceled",)


@pytest.mark.parametrize("broadcast_bytes", ["-1", "10m"])
def test_seller_view_scans_items_once_for_metrics_and_once_for_quartiles(
    spark, settings, messy_data, broadcast_bytes
):
    catalog.save_views_to_catalog(spark, messy_data, database="scanned")

    def count_item_scans(*columns):
        plan = get_executed_plan(
            spark.table("scanned.v_seller_metrics").select(*columns)
        )
        return len(re.findall(r"FileScan parquet \S*order_items", plan))

    with settings({"spark.sql.autoBroadcastJoinThreshold": broadcast_bytes}):
        assert count_item_scans("total_orders", "gross_revenue") == 1
        assert count_item_scans("*") <= 2


def test_seller_view_ranking_handles_ties_duplicates_and_null_locations(spark, market):
    for seller in ("s1", "s2", "s3", "", None):
        for i in range(5):
            price = None if seller == "s3" else 10
            market.order(f"{seller}-{i}", seller=seller, items=[(price, 1)])
    market.rows["sellers"] += [
        ("s1", None, None, None),
        ("s1", None, "", ""),
        ("s2",),
        ("s2",),
    ]

    catalog.register_views(spark, market.write())

    sellers_df = spark.table("v_seller_metrics")
    assert_matches_sql(
        sellers_df, load_reference_queries()["seller_metrics"], market.folder
    )
    assert (
        sellers_df.dropna(subset=["revenue_quartile", "quality_quartile"]).count() == 7
    )


def test_temp_views_reflect_reloaded_data(spark, market, tmp_path):
    market.order("o")
    catalog.register_views(spark, market.write())
    (tmp_path / "orders.csv").write_text("order_id,customer_id\nnew,c-o\n")

    load_dataset(spark, tmp_path, market.folder, only=["order_headers"])

    assert collect_single_row(spark.table("v_orders_full")).order_id == "new"
