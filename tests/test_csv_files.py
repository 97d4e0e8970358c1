import gzip
import random

import pytest

from stallbook.schema import ORDER_REVIEWS, SELLERS, TABLES
from stallbook.sources import csv_files
from stallbook.sources.deliveries import CsvFolder, open_delivery
from stallbook.sources.ingest import csv_ingest, normalize_columns
from tests import csv_model
from tests.compare import assert_same_rows


@pytest.fixture(params=["whole", "in blocks"])
def any_file_size(request, monkeypatch, settings):
    """Run the test once with unsplit files and once with 500-byte splits and 40-line chunks."""
    if request.param == "whole":
        yield
    else:
        monkeypatch.setattr(csv_files, "CHUNK_LINES", 40)
        with settings({"spark.sql.files.maxPartitionBytes": "500"}):
            yield


def read_record_texts(spark, folder, spec):
    records = CsvFolder(spark, folder).records(spec).orderBy("record_id").collect()
    return [row.record_bytes.decode("latin-1") for row in records]


def test_record_boundaries_match_reference_model_with_random_quotes(
    spark, tmp_path, any_file_size
):
    # Synthetic lines covering every kind of valid and malformed quoting.
    rng = random.Random(5)
    expected = []
    for i in range(3):
        lines = ["".join(rng.choices('"",,aé', k=rng.randrange(6))) for _ in range(700)]
        text = "\n".join(["review_id,order_id", *lines, ""])
        (tmp_path / f"order_reviews_{i}.csv").write_bytes(text.encode("latin-1"))
        expected += csv_model.assemble_records(lines)

    assert any(record.count("\n") > 3 for record in expected)
    assert read_record_texts(spark, tmp_path, ORDER_REVIEWS) == expected


def test_reads_multiline_records_with_ambiguous_quotes(spark, tmp_path, any_file_size):
    # Opening and closing quotes can only be distinguished by counting from the start of the file.
    records = [f'r{i},"\nlooks,like,a,record\n",end' for i in range(150)]
    (tmp_path / "order_reviews.csv").write_text("\n".join(["a,b,c", *records]))
    assert read_record_texts(spark, tmp_path, ORDER_REVIEWS) == records


def test_unclosed_quote_affects_only_its_line(spark, tmp_path, any_file_size):
    records = ['r0,"cut off', *(f"r{i},plain" for i in range(1, 400))]
    (tmp_path / "order_reviews.csv").write_text("\n".join(["a,b", *records]))
    assert read_record_texts(spark, tmp_path, ORDER_REVIEWS) == records


def test_record_spanning_splits_or_matching_header_is_one_row(
    spark, tmp_path, any_file_size
):
    records = [
        "a,b",
        'r1,"' + "a long comment\n" * 200 + 'with ""quotes""\n"',
        "a,b",
        'r2,"\n"',
    ]
    content = "\n".join(["a,b", *records]).encode()
    (tmp_path / "order_reviews.csv").write_bytes(content)
    (tmp_path / "ORDER_REVIEWS.CSV.GZ").write_bytes(gzip.compress(content))
    assert read_record_texts(spark, tmp_path, ORDER_REVIEWS) == records * 2


def test_headers_and_line_endings_are_handled_per_file(spark, tmp_path, any_file_size):
    folder = tmp_path / "new [1] 100%"
    (folder / "sellers").mkdir(parents=True)
    (folder / "2018_Sellers_export.csv").write_bytes(
        b'\xef\xbb\xbf"seller_id","seller_city"\r\ns1,"two\r\nlines"\r\ns2,port\r\n'
    )
    (folder / "sellers" / "a.csv").write_bytes(
        b" SELLER_STATE ,Seller_Id\nAA,s3\n SELLER_STATE ,Seller_Id\nBB,s4\n\xff,undecodable\n"
    )
    (folder / "sellers" / "b.csv.gz").write_bytes(
        gzip.compress(b"seller_id,seller_zip_code_prefix\ns5,00123")
    )
    (folder / "sellers" / "header_only.csv").write_text("seller_id")
    (folder / "sellers" / "empty.csv").write_text("")
    (folder / "sellers" / "_partial.csv").write_text("seller_id\nhidden")

    assert_same_rows(
        csv_ingest(spark, folder, table="sellers").collect(),
        [
            ("s1", None, "two\r\nlines", None),
            ("s2", None, "port", None),
            ("s3", None, None, "AA"),
            ("Seller_Id", None, None, " SELLER_STATE "),
            ("s4", None, None, "BB"),
            ("s5", "00123", None, None),
        ],
    )


def test_files_are_matched_to_tables_by_name(spark, tmp_path):
    filenames_by_table = {
        "order_headers": "shop_orders_2018.csv",
        "order_items": "shop_order_items_2018.csv",
        "products": "products.csv",
        "category_translation": "product_category_name_translation.csv",
        "sellers": "vendors.csv",
    }
    for filename in (*filenames_by_table.values(), "resellers.csv", "customers.md"):
        (tmp_path / filename).write_text("A\n1\n")
    source = CsvFolder(spark, tmp_path, names={SELLERS.name: "vendors"})

    matched_files = [
        (table, file.path.rpartition("/")[2])
        for table, spec in TABLES.items()
        for file in source.files(spec)
    ]
    assert_same_rows(matched_files, filenames_by_table.items())
    headers = normalize_columns(spark, source).collect()
    assert_same_rows(
        headers, [(table, "A", 1, "A", "a", 1) for table in filenames_by_table]
    )


@pytest.mark.parametrize("folder", ["misspelt", "."])
def test_missing_or_empty_source_folder_raises(spark, tmp_path, folder):
    with pytest.raises(FileNotFoundError):
        open_delivery(spark, tmp_path / folder)


def test_filename_matching_two_tables_raises(spark, tmp_path):
    (tmp_path / "orders_of_new_customers.csv").write_text("order_id\n")
    with pytest.raises(ValueError, match="customers or order_headers"):
        open_delivery(spark, tmp_path)
