"""Streaming results match batch results across arrival orders, restarts and replayed batches."""

import os
import random
import time
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest

from stallbook import Tables
from stallbook.plain_sql import load_reference_queries
from stallbook.plans.incremental import OrderStore
from stallbook.schema import TABLES
from stallbook.streaming.load_stream import stream_csv_load
from stallbook.streaming.order_streams import stream_monthly_gmv, stream_order_state
from stallbook.streaming.review_streams import (
    stream_daily_reviews,
    stream_late_one_star_alerts,
)
from stallbook.streaming.totals import RunningTotals
from tests import csv_model
from tests.compare import assert_matches_sql, assert_same_rows, read_stored_rows
from tests.market import DAY, PURCHASE, make_order_row, write_table_rows


def delete_last_commit(output):
    """Delete the latest checkpoint commit to simulate a crash right after writing a batch."""
    [commits_dir] = Path(output).rglob("commits")
    last_batch_id = max(int(path.name) for path in commits_dir.glob("[0-9]*"))
    (commits_dir / str(last_batch_id)).unlink()
    (commits_dir / f".{last_batch_id}.crc").unlink(missing_ok=True)


def run_with_simulated_crash(
    spark, job, data_dir, streamed_tables, static_tables, tmp_path
):
    """Run the job on a third of the shuffled rows, simulate a crash, then restart with the rest.

    The files added after the crash have very old modification times.
    """
    input_dir = tmp_path / "inbox"
    output = str(tmp_path / "output")
    for table in static_tables:
        write_table_rows(
            input_dir / f"{table}.parquet", table, read_stored_rows(data_dir, table)
        )

    def write_part(part_index):
        for table in streamed_tables:
            rows = read_stored_rows(data_dir, table)
            random.Random(table).shuffle(rows)
            path = input_dir / f"{table}.parquet" / f"part-{part_index}.parquet"
            write_table_rows(path, table, rows[part_index::3])
            if part_index:
                os.utime(path, (part_index, part_index))

    write_part(0)
    job(spark, input_dir, output)
    delete_last_commit(output)
    write_part(1)
    write_part(2)
    return job(spark, input_dir, output, files_per_batch=1)


@pytest.mark.parametrize(
    ("job", "streamed", "static"),
    [
        (stream_order_state, ["order_updates"], []),
        (stream_monthly_gmv, ["order_payments"], ["order_headers", "customers"]),
        (stream_daily_reviews, ["order_reviews"], []),
        (stream_late_one_star_alerts, ["order_headers", "order_reviews"], []),
    ],
)
def test_streams_process_rows_exactly_once(
    spark, messy_data, tmp_path, job, streamed, static
):
    result = run_with_simulated_crash(
        spark, job, messy_data, streamed, static, tmp_path
    )
    assert result.count() > 5
    assert_matches_sql(result, load_reference_queries()[job.__name__], messy_data)


def test_streaming_csv_load_matches_batch_load(spark, dirty_delivery, tmp_path, output):
    streamed = ["csv_records"]
    summary = run_with_simulated_crash(
        spark, stream_csv_load, dirty_delivery, streamed, [], tmp_path
    )

    records = csv_model.read_records(dirty_delivery)
    tables = Tables.from_folder(spark, output)
    stats = [
        (name, *csv_model.expected_table_stats(records, spec))
        for name, spec in TABLES.items()
    ]
    assert_same_rows(summary.collect(), [row for row in stats if row[1] or row[3]])
    for name, spec in TABLES.items():
        assert_same_rows(
            tables[name].collect(), csv_model.expected_table_rows(records, spec)
        )
    assert not tables.unique_keys


def test_csv_files_are_loaded_once_as_they_arrive(spark, tmp_path, output):
    input_dir = tmp_path / "new files"
    (input_dir / "sellers").mkdir(parents=True)
    (input_dir / "sellers" / "monday.csv").write_text("seller_id\ns1\ns2,surplus\n")
    stream_csv_load(spark, input_dir, output)
    delete_last_commit(output)
    (input_dir / "sellers" / "tuesday.csv").write_text(
        "SELLER_STATE,SELLER_ID\nAA,s3\n"
    )
    (input_dir / "orders.csv").write_text("order_id\no1\n")
    (input_dir / "sellers.md").write_text("not\ndata\n")

    summary = stream_csv_load(spark, input_dir, output)

    assert_same_rows(
        summary.collect(), [("sellers", 2, 5, 1), ("order_headers", 1, 7, 0)]
    )
    expected_sellers = [("s1", None, None, None), ("s3", None, None, "AA")]
    assert_same_rows(read_stored_rows(output, "sellers"), expected_sellers)


def test_payment_batches_do_not_scan_raw_orders_or_customers(
    spark, messy_data, monkeypatch
):
    original_add, paths = RunningTotals.add, []

    def record_input_files(totals, batch_df, batch_id):
        paths.extend(batch_df.inputFiles())
        original_add(totals, batch_df, batch_id)

    monkeypatch.setattr(RunningTotals, "add", record_input_files)
    stream_monthly_gmv(spark, messy_data)
    assert paths and not any(
        "order_headers" in path or "customers" in path for path in paths
    )


def test_empty_stream_returns_empty_summary(spark, empty_data):
    assert stream_csv_load(spark, empty_data).collect() == []


def test_long_running_stream_picks_up_new_files(spark, tmp_path, output):
    input_dir = tmp_path / "order_updates.parquet"
    input_dir.mkdir()
    store = OrderStore(spark, f"{output}/orders")
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(
            stream_order_state, spark, tmp_path, output, every="1 second"
        )
        try:
            for update_id, status in enumerate(("created", "shipped"), 1):
                update = (update_id, PURCHASE, *make_order_row("o", status))
                write_table_rows(input_dir / "_incoming", "order_updates", [update])
                (input_dir / "_incoming").rename(
                    input_dir / f"part-{update_id}.parquet"
                )
                deadline = time.monotonic() + 120
                while store.manifest().version < update_id and not future.done():
                    assert time.monotonic() < deadline
                    time.sleep(0.2)
            spark.streams.active[0].processAllAvailable()
        finally:
            for query in spark.streams.active:
                query.stop()
    assert future.result().select("order_status", "update_id").collect() == [
        ("shipped", 2)
    ]


@pytest.mark.parametrize(
    ("stream", "stateful_steps"),
    [(stream_daily_reviews, 1), (stream_late_one_star_alerts, 2)],
)
def test_deduplicates_reviews_with_one_state_store(
    spark, tmp_path, output, stream, stateful_steps
):
    late_order = make_order_row("o", delay=9 * DAY)
    write_table_rows(
        tmp_path / "order_headers.parquet" / "0.parquet", "order_headers", [late_order]
    )
    review = ("r", "o", 1, None, None, PURCHASE)
    for name in ("0.parquet", "1.parquet"):
        write_table_rows(
            tmp_path / "order_reviews.parquet" / name, "order_reviews", [review] * 2
        )

    [row] = stream(spark, tmp_path, output, files_per_batch=1).collect()

    assert row.asDict().get("review_count", 1) == 1
    [state_dir] = Path(output).rglob("state")
    assert len(list(state_dir.glob("[0-9]*"))) == stateful_steps
