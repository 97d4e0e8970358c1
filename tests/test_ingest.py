from datetime import datetime

import pytest

from stallbook.operators.quality import check_types
from stallbook.schema import GEOLOCATION, ORDER_HEADERS, ORDER_REVIEWS, TABLES
from stallbook.sources import ingest
from tests import csv_model
from tests.compare import assert_same_rows, collect_single_row


@pytest.mark.parametrize("table", TABLES)
def test_csv_ingest_matches_reference_parser(spark, dirty_delivery, table):
    df = ingest.csv_ingest(spark, dirty_delivery, table=table)
    assert df.dtypes == [(field.name, field.type) for field in TABLES[table].fields]
    expected = csv_model.expected_table_rows(
        csv_model.read_records(dirty_delivery), TABLES[table]
    )
    assert_same_rows(df.collect(), expected)


@pytest.mark.parametrize("data", ["sample_data", "dirty_delivery"])
@pytest.mark.parametrize(
    ("read", "spec"),
    [
        (ingest.csv_ingest_reviews, ORDER_REVIEWS),
        (ingest.csv_ingest_geolocation, GEOLOCATION),
        (ingest.coerce_timestamps, ORDER_HEADERS),
    ],
)
def test_single_table_readers_match_reference_parser(spark, request, data, read, spec):
    data_dir = request.getfixturevalue(data)
    expected = csv_model.expected_table_rows(csv_model.read_records(data_dir), spec)
    assert_same_rows(read(spark, data_dir).collect(), expected)


@pytest.mark.parametrize("data", ["sample_data", "dirty_delivery"])
def test_check_types_counts_type_and_length_violations(spark, request, data):
    data_dir = request.getfixturevalue(data)
    records = csv_model.read_records(data_dir)
    expected = []
    for spec in TABLES.values():
        rows = list(filter(None, csv_model.parse_table_records(records, spec)))
        for field in spec.fields:
            raw_values = [
                row[field.name] for row in rows if row[field.name] is not None
            ]
            violation_count = sum(
                csv_model.violates_type(field, value) for value in raw_values
            )
            expected.append((spec.name, field.name, len(raw_values), violation_count))

    assert len(expected) == 52 and any(row[3] for row in expected)
    assert_same_rows(check_types(spark, data_dir).collect(), expected)


def test_long_review_comment_is_not_truncated(spark, market):
    comment = 'é "a", \\\n' * 50_000
    record = 'r,o,5,,"{}",2018-01-01,'.format(comment.replace('"', '""'))
    header = ",".join(ORDER_REVIEWS.columns)
    market.add("csv_records", 1, "order_reviews", header, record.encode("latin-1"))
    assert (
        collect_single_row(
            ingest.csv_ingest_reviews(spark, market.write())
        ).review_comment_message
        == comment
    )


def test_normalizes_column_names_and_parses_timestamps(spark):
    raw_df = spark.createDataFrame(
        [("2018-05-06", "soon", "x")], [" Sent AT ", "DUE\t", "Note"]
    )
    cleaned_df = ingest.with_timestamps(
        ingest.with_normalized_names(raw_df), ["sent at", "due", "absent"]
    )
    assert collect_single_row(cleaned_df).asDict() == {
        "sent at": datetime(2018, 5, 6),
        "due": None,
        "note": "x",
    }
