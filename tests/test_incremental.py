import random
from datetime import date, datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from stallbook import Tables
from stallbook.plain_sql import load_reference_queries
from stallbook.plans import incremental
from stallbook.plans.incremental import (
    MonthlyReportStore,
    OrderStore,
    incremental_monthly_gmv,
    upsert_orders,
)
from stallbook.schema import ORDER_UPDATES
from stallbook.sources import files
from stallbook.sources.versioned import VersionedTable
from tests.compare import assert_matches_sql, collect_by_key, get_file_mtimes
from tests.market import PURCHASE, generate_dirty_marketplace, make_order_row


def test_results_are_independent_of_update_order_and_batching(spark, tmp_path, output):
    market = generate_dirty_marketplace(tmp_path / "market", seed=4, orders=150)
    updates = market.rows["order_updates"]
    random.Random(0).shuffle(updates)
    for batch in (updates[::2], updates[1::2] + updates[:20]):
        market.rows["order_updates"] = batch
        incremental_monthly_gmv(spark, market.write(), output)
    mtimes_after_merge = get_file_mtimes(output)

    market.rows["order_updates"] = updates
    for job in (upsert_orders, incremental_monthly_gmv):
        result_df = job(spark, market.write(), output)
        assert_matches_sql(
            result_df, load_reference_queries()[job.__name__], market.folder
        )
    assert get_file_mtimes(output) == mtimes_after_merge


def make_updates_df(spark, *rows, first_id=1):
    updates = [
        (update_id, PURCHASE, *row) for update_id, row in enumerate(rows, first_id)
    ]
    return spark.createDataFrame(updates, ORDER_UPDATES.ddl).coalesce(1)


def count_rows_on_disk(table_dir):
    return sum(
        pq.read_metadata(path).num_rows for path in Path(table_dir).rglob("part-*")
    )


def test_refresh_processes_only_changed_orders_and_drops_empty_months(
    spark, market, output
):
    for month in (1, 2, 3, 4):
        market.order(f"o{month}", purchased=datetime(2018, month, 5))
    market.order("unpriced", purchased=datetime(2018, 4, 5), payments=(None,))
    tables = Tables.from_folder(spark, market.write())
    order_store = OrderStore(spark, f"{output}/o")
    report_store = MonthlyReportStore(spark, f"{output}/r")
    order_store.start(tables.order_headers)
    report_store.refresh(order_store, tables)
    redated_order = make_order_row("o1", purchased=datetime(2018, 6, 5))

    order_store.merge(
        make_updates_df(
            spark,
            redated_order,
            make_order_row("o2", "canceled"),
            make_order_row("o4", None),
        )
    )

    assert count_rows_on_disk(f"{output}/o") == 5 + 3
    missing_tables = Tables.from_folder(spark, f"{output}/nowhere")
    assert report_store.refresh(order_store, missing_tables) == {
        f"2018-0{month}-01" for month in (1, 2, 4, 6)
    }
    gmv = {
        month: row.gmv
        for month, row in collect_by_key(report_store.report(), "order_month").items()
    }
    assert gmv == {date(2018, 3, 1): 11, date(2018, 4, 1): None, date(2018, 6, 1): 11}
    assert report_store.refresh(order_store, missing_tables) == set()


def test_small_merges_are_compacted_and_old_versions_expire(spark, output, monkeypatch):
    monkeypatch.setattr(incremental, "PARTS_PER_COMPACTION", 2)
    order_store = OrderStore(spark, output)
    for update_id in (1, 5, 2, 4, 3):
        order_store.merge(
            make_updates_df(
                spark, make_order_row("o", f"state {update_id}"), first_id=update_id
            )
        )

    assert order_store.read().select("order_status", "origin").collect() == [
        ("state 5", "inserted")
    ]
    assert len(order_store.manifest().parts) == count_rows_on_disk(output) == 2
    assert order_store.unused_folders() == []


def test_compaction_merges_all_updates_into_one_part(spark, output):
    order_store = OrderStore(spark, output)
    for update_id in range(16):
        row = make_order_row(f"o{update_id % 10}", f"state {update_id}")
        order_store.merge(make_updates_df(spark, row, first_id=update_id))

    assert len(order_store.manifest().parts) == 1
    stored_df = order_store.read_folders(order_store.manifest().parts.values())
    latest_statuses = sorted(
        (f"o{update_id % 10}", f"state {update_id}") for update_id in range(6, 16)
    )
    assert (
        sorted(stored_df.select("order_id", "order_status").collect())
        == latest_statuses
    )


def test_merge_can_be_retried_after_interrupted_commit(
    spark, market, output, monkeypatch
):
    market.order("o")
    upsert_orders(spark, market.write(), output)
    market.add("order_updates", 1, PURCHASE, *make_order_row("o", "canceled"))
    order_store = OrderStore(spark, f"{output}/orders")

    def fail_after_partial_write(spark, path, document):
        Path(path).write_text('{"version": ')
        raise ConnectionError("made-up loss of the cluster")

    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(files, "write_json", fail_after_partial_write)
        upsert_orders(spark, market.write(), output)

    assert order_store.read().select("order_status", "origin").collect() == [
        ("delivered", "kept")
    ]
    result_df = upsert_orders(spark, market.folder, output)
    assert result_df.select("order_status", "origin").collect() == [
        ("canceled", "updated")
    ]
    assert len(order_store.unused_folders()) == 1


def test_commit_is_rejected_on_concurrent_write_conflict(spark, output, monkeypatch):
    slow_writer, fast_writer = (
        VersionedTable(spark, output, "id bigint") for _ in range(2)
    )
    original_write = slow_writer._write

    def write_with_concurrent_commit(df, folder):
        fast_writer.commit(spark.range(2))
        return original_write(df, folder)

    monkeypatch.setattr(slow_writer, "_write", write_with_concurrent_commit)
    with pytest.raises(RuntimeError, match="Another writer"):
        slow_writer.commit(spark.range(5))
    assert slow_writer.read().count() == 2
