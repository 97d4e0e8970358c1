import base64
import gzip
import hashlib
import zlib
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from stallbook.llm import queries, warc, warc_records
from tests.compare import assert_same_rows
from tests.llm.corpus import make_arrow_table

PAGES_SCHEMA = pa.schema(
    {
        "page_id": pa.int64(),
        "url": pa.string(),
        "html": pa.string(),
        "payload": pa.string(),
    }
)
# Synthetic pages; one body mimics a WARC record, and one URL attempts header injection.
FAKE_WARC_HEADER = "é\0\r\n\r\nWARC/1.1\r\nContent-Length: 1\r\n\r\n"
ROWS = [
    (5, "http://example.org/a", "<p>same</p>", "a clashing column"),
    (2, "http://example.org/b\r\nWARC-Type: revisit", "<p>same</p>"),
    (None, "http://example.org/c", "<p>same</p>"),
    (7, None, None),
    (8, "http://example.org/d", ""),
    (9, "http://example.org/e", FAKE_WARC_HEADER),
    (9, "http://example.org/e", FAKE_WARC_HEADER),
]


def write_page_archives(spark, rows, folder, **options):
    pages_df = spark.createDataFrame(make_arrow_table(rows, PAGES_SCHEMA))
    warc.write_archives(warc.pages_to_captures(pages_df), str(folder), **options)


def expected_record(page_id, html, refers_to=None):
    digest = base64.b32encode(hashlib.sha1(html.encode()).digest()).decode()
    return (
        page_id,
        len(html.encode()),
        digest,
        "revisit" if refers_to else "response",
        refers_to,
    )


def test_pages_round_trip_as_responses_and_revisits(spark, tmp_path):
    large_html = "x" * 2**24
    pq.write_table(
        make_arrow_table([*ROWS, (1, "u", large_html)], PAGES_SCHEMA),
        tmp_path / "pages.parquet",
    )
    assert_same_rows(
        queries.warc_revisits(spark, tmp_path).collect(),
        [
            expected_record(5, "<p>same</p>", 2),
            expected_record(2, "<p>same</p>"),
            expected_record(None, "<p>same</p>", 2),
            expected_record(7, ""),
            expected_record(8, "", 7),
            *[expected_record(9, FAKE_WARC_HEADER)] * 2,
            expected_record(1, large_html),
        ],
    )


def test_empty_input_returns_no_records(spark, tmp_path):
    pq.write_table(make_arrow_table([], PAGES_SCHEMA), tmp_path / "pages.parquet")
    assert queries.warc_revisits(spark, tmp_path).collect() == []


def test_each_record_is_one_gzip_member_and_small_payloads_are_not_deduplicated(
    spark, output
):
    write_page_archives(spark, ROWS, output, min_bytes=1)

    remaining = b"".join(path.read_bytes() for path in Path(output).glob("part-*"))
    members = []
    while remaining:
        decompressor = zlib.decompressobj(wbits=31)
        members.append(decompressor.decompress(remaining))
        remaining = decompressor.unused_data
    assert len(members) == len(ROWS)
    assert (
        sum(
            member.startswith(b"WARC/1.1\r\nWARC-Type: revisit\r\n")
            for member in members
        )
        == 2
    )
    assert sum(b"<p>same</p>" in member for member in members) == 1


def test_cross_crawl_deduplication_preserves_payloads(spark, tmp_path, output):
    write_page_archives(
        spark,
        [(3, "c", "same"), (4, "d", "same"), (5, "e", "own")],
        tmp_path / "in" / "old",
    )
    write_page_archives(spark, [(1, "a", "same")], tmp_path / "in" / "new")

    warc.deduplicate_archives(spark, str(tmp_path / "in"), output)

    records_df = warc.resolve_revisits(warc.read_archives(spark, output))
    assert sorted(
        records_df.select("page_id", "url", "payload", "refers_to").collect()
    ) == [
        (1, "a", b"same", None),
        (3, "c", b"same", 1),
        (4, "d", b"same", 1),
        (5, "e", b"own", None),
    ]


def test_deduplication_raises_on_orphaned_revisit(spark, tmp_path, output):
    record = b"WARC/1.0\r\nWARC-Type: revisit\r\nWARC-Record-ID: <r1>\r\nContent-Length: 0\r\n\r\n"
    (tmp_path / "crawl.warc").write_bytes(record)
    with pytest.raises(ValueError, match="<r1>"):
        warc.deduplicate_archives(spark, str(tmp_path), output)


def test_parses_third_party_records_and_rejects_corrupt_archives():
    warcinfo = b"WARC/1.0\r\nWARC-Type: warcinfo\r\nContent-Length: 2\r\n\r\nhi\r\n\r\n"
    response = (
        b"WARC/1.0\r\nwarc-type:\r\n response\r\ncontent-length: 4\r\n\r\nbody\r\n\r\n"
    )
    for content in (warcinfo + response, gzip.compress(warcinfo + response)):
        assert [record.payload for record in warc_records.parse(content)] == [b"body"]
    # Deliberately corrupted archives.
    for corrupted in (response[:-6], response[:20], b"junk\r\n" + response):
        with pytest.raises(ValueError):
            list(warc_records.parse(corrupted))
