import gzip
from datetime import date, datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from stallbook import Tables
from stallbook.functions import skew
from stallbook.operators.retention import repeat_purchase_rate
from stallbook.plans import loading
from stallbook.plans.quarantine import load_with_quarantine
from stallbook.schema import EXPECTED_ROWS, ORDER_HEADERS, TABLES
from stallbook.streaming.load_stream import stream_csv_load
from tests import csv_model
from tests.compare import (
    assert_same_rows,
    collect_by_key,
    get_file_mtimes,
    collect_single_row,
    read_stored_rows,
)
from tests.market import make_order_row


def assert_tables_match_records(output, records):
    for spec in TABLES.values():
        assert_same_rows(
            read_stored_rows(output, spec.name),
            csv_model.expected_table_rows(records, spec),
        )


@pytest.fixture
def csv_folder(tmp_path):
    input_dir = tmp_path / "delivery"
    input_dir.mkdir()
    (input_dir / "customers.csv").write_text(
        "customer_id,customer_unique_id,customer_zip_code_prefix,customer_state\n"
        "c1,u1,01037,AA\nc1,u2,01037,BB\ncut off\n"
    )
    (input_dir / "sellers.csv").write_text("seller_id\ns1\n")
    (input_dir / "orders.csv").write_text(
        "order_id,customer_id,order_status\no1,c1,new\no2,c9,new\n"
    )
    (input_dir / "order_payments.csv").write_text("order_id,payment_value\no1,9.999\n")
    return input_dir


def test_load_overwrites_tables_and_returns_summary(
    spark, sample_data, dirty_delivery, output
):
    for input_dir in (sample_data, dirty_delivery):
        records = csv_model.read_records(input_dir)
        summary_df = loading.load_dataset(spark, input_dir, output)

        assert_tables_match_records(output, records)
        expected = []
        for name, spec in TABLES.items():
            status = "skipped" if name == "category_translation" else "loaded"
            stats = csv_model.expected_table_stats(records, spec)
            expected.append((name, status, *stats, EXPECTED_ROWS[name], False))
        assert_same_rows(summary_df.collect(), expected)


def test_load_skips_missing_files_and_validates_row_counts(spark, csv_folder, output):
    expected_counts = {"customers": 2, "sellers": 5, "products": 0}
    summary = collect_by_key(
        loading.load_dataset(spark, csv_folder, output, expected=expected_counts),
        "table_name",
    )

    assert summary["customers"][1:] == ("loaded", 2, 2, 1, 2, True)
    assert summary["sellers"][1:] == ("loaded", 1, 3, 0, 5, False)
    assert summary["products"][1:] == ("skipped", 0, 0, 0, 0, True)
    assert (
        pq.read_table(f"{output}/products.parquet").column_names
        == TABLES["products"].columns
    )
    assert not Tables.from_folder(spark, output).unique_keys


def test_resume_completes_partially_failed_load(
    spark, dirty_delivery, output, monkeypatch
):
    original_write = loading.write_records

    def fail_on_child_tables(records, spec, path):
        if any(field.parent == ORDER_HEADERS.name for field in spec.fields):
            original_write(records.limit(5), spec, path)
            raise ConnectionError("made-up loss of the cluster")
        return original_write(records, spec, path)

    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(loading, "write_records", fail_on_child_tables)
        loading.load_dataset(spark, dirty_delivery, output)
    mtimes_before_resume = get_file_mtimes(f"{output}/order_headers.parquet")

    summary_df = loading.load_resume(spark, dirty_delivery, output)

    records = csv_model.read_records(dirty_delivery)
    actions = ["kept"] * 3 + ["skipped"] + ["kept"] * 2 + ["loaded"] * 3
    expected = [
        (spec.name, action, *csv_model.expected_table_stats(records, spec)[:2])
        for spec, action in zip(TABLES.values(), actions)
    ]
    assert_same_rows(summary_df.collect(), expected)
    assert_tables_match_records(output, records)
    assert get_file_mtimes(f"{output}/order_headers.parquet") == mtimes_before_resume


def test_resume_reloads_changed_and_corrupted_tables(spark, csv_folder, output):
    loading.load_dataset(spark, csv_folder, output)
    (csv_folder / "sellers.csv").write_text("seller_id\ns1\ns2\n")
    for part_file in Path(output, "order_headers.parquet").glob("part-*"):
        part_file.unlink()

    summary = collect_by_key(
        loading.load_resume(spark, csv_folder, output), "table_name"
    )

    assert summary["customers"][1:3] == ("kept", 2)
    assert summary["sellers"][1:3] == ("loaded", 2)
    assert summary["order_headers"][1:3] == ("loaded", 2)


def test_each_record_is_either_loaded_or_quarantined(
    spark, sample_data, dirty_delivery, output
):
    for input_dir in (sample_data, dirty_delivery):
        records = [
            record
            for record in csv_model.read_records(input_dir)
            if record[1] in TABLES
        ]
        outcomes = csv_model.outcomes(records)

        result_df = load_with_quarantine(spark, input_dir, output)

        assert_same_rows(
            result_df.collect(), [(*row[:2], outcomes[row[0]]) for row in records]
        )
        assert_tables_match_records(
            output, [row for row in records if outcomes[row[0]] == "accepted"]
        )
        rejected = [
            (*row, outcomes[row[0]])
            for row in records
            if outcomes[row[0]] != "accepted"
        ]
        assert_same_rows(read_stored_rows(output, "quarantine"), rejected)
    assert len(set(outcomes.values())) == 7


def test_quarantine_detects_same_orphans_with_salted_keys(
    spark, dirty_delivery, monkeypatch
):
    monkeypatch.setattr(skew, "HOT_KEY_ROWS", 4)
    monkeypatch.setattr(skew, "SMALL_TABLE_BYTES", 0)
    outcomes = (
        load_with_quarantine(spark, dirty_delivery).drop("source_table").collect()
    )
    assert dict(outcomes) == csv_model.outcomes(csv_model.read_records(dirty_delivery))


def test_quarantine_from_files_keeps_first_record_per_duplicate_key(
    spark, csv_folder, output
):
    loading.load_dataset(spark, csv_folder, output)
    result = (
        load_with_quarantine(spark, csv_folder, output).orderBy("record_id").collect()
    )

    assert [row[1:] for row in result] == [
        ("customers", "accepted"),
        ("customers", "duplicate_key"),
        ("customers", "malformed"),
        ("order_payments", "missing_value"),
        ("order_headers", "accepted"),
        ("order_headers", "orphan"),
        ("sellers", "accepted"),
    ]
    assert read_stored_rows(output, "customers") == [("c1", "u1", "01037", None, "AA")]
    assert Tables.from_folder(spark, output).unique_keys


def test_table_overwrite_drops_stale_month_partitions(spark, settings, output):
    old_rows = [
        make_order_row("old", purchased=datetime(2016, 3, 5)),
        make_order_row("old-too"),
    ]
    new_rows = [make_order_row("dated"), make_order_row("undated", purchased=None)]
    with settings({"spark.sql.sources.partitionOverwriteMode": "dynamic"}):
        for rows, months in (
            (old_rows, [date(2016, 3, 1), date(2018, 1, 1)]),
            (new_rows, [date(2018, 1, 1), None]),
            (new_rows[1:], [None]),
            ([], []),
        ):
            orders_df = spark.createDataFrame(rows, ORDER_HEADERS.ddl)
            stored_df = loading.replace_orders_by_month(orders_df, output)
            assert stored_df.dtypes[-1] == ("order_month", "date")
            assert_same_rows(
                stored_df.collect(), [(*row, month) for row, month in zip(rows, months)]
            )


@pytest.mark.parametrize("load", [loading.load_dataset, stream_csv_load])
def test_each_input_file_is_loaded_once_or_logged_as_skipped(
    spark, tmp_path, output, caplog, load
):
    input_dir = tmp_path / "orders inbox"
    loaded_files = ["SELLERS.CSV", "sellers/2018/01/a.csv", "monday/shop_sellers.txt"]
    skipped_files = ["sellers.csv.bak", "sellers/b.csv.tmp", "notes.csv"]
    for name in loaded_files + skipped_files:
        (input_dir / name).parent.mkdir(parents=True, exist_ok=True)
        (input_dir / name).write_text(f"seller_id\n{name}\n")

    load(spark, input_dir, output)

    assert sorted(row[0] for row in read_stored_rows(output, "sellers")) == sorted(
        loaded_files
    )
    assert [
        name for name in loaded_files + skipped_files if name in caplog.text
    ] == skipped_files


def test_partial_load_preserves_tables_with_missing_or_unreadable_input(
    spark, market, csv_folder
):
    market.order("old", scores=(5,))
    (csv_folder / "products.csv").write_text("product_id\n")
    # Deliberately truncate the gzip file near its end, so the read fails well past the first records.
    compressed_reviews = gzip.compress(
        "".join(f"r{i}\n" for i in range(200_000)).encode()
    )
    (csv_folder / "order_reviews.csv.gz").write_bytes(compressed_reviews[:-100])

    summary = collect_by_key(
        loading.load_partial_delivery(spark, csv_folder, market.write()), "table_name"
    )

    assert summary["customers"][1:] == ("replaced", 1, 2, 2, 1)
    assert summary["order_items"][1:4] == summary["products"][1:4] == ("kept", 1, 1)
    assert summary["order_reviews"][1:4] == ("failed", 1, 1)
    assert len(read_stored_rows(market.folder, "validation")) == 9


def test_duplicate_key_in_reloaded_table_does_not_inflate_repeat_buyers(
    spark, market, tmp_path
):
    market.order("o")
    (tmp_path / "customers.csv").write_text(
        "customer_id,customer_unique_id\nc-o,u\nc-o,u\n"
    )
    loading.load_dataset(spark, tmp_path, market.write(), only=["customers"])
    assert (
        collect_single_row(repeat_purchase_rate(spark, market.folder)).repeat_buyers
        == 0
    )
