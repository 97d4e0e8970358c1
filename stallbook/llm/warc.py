"""Read and write deduplicated WARC archives, which store duplicate payloads as revisit records.

A *capture* has a ``page_id``, a ``url``, a ``captured_at`` timestamp, an ``http_head`` and a
``payload``. Duplicates are identified from record headers alone (capture key and payload digest).
"""

import gzip
from collections.abc import Iterator
from datetime import UTC, datetime

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    length,
    lit,
    sha1,
    struct,
    unhex,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from stallbook.functions.skew import hot_keys, select_hot_keys, salted_join
from stallbook.llm import warc_records
from stallbook.llm.storage import scratch_tables, stored
from stallbook.llm.workers import CHUNK_BYTES, split_into_chunks, ship_package

_CAPTURE_KEY_COLUMNS = ["page_id", "captured_at", "url"]
_FIELD_TYPES = {"page_id": pa.int64(), "http_head": pa.binary(), "payload": pa.binary()}
_RECORD_SCHEMA = pa.schema(
    {name: _FIELD_TYPES.get(name, pa.string()) for name in warc_records.Record._fields}
)

# A gzip member ends with the most significant byte of its uncompressed size, which is zero up to
# this limit. Spark's text writer supplies that byte as its line separator, so the output is
# standard .warc.gz content, committed atomically on any file system.
_MAX_MEMBER_BYTES = 2**24 - 1


def pages_to_captures(
    pages: DataFrame, captured_at: datetime | None = None
) -> DataFrame:
    """Convert pages (page_id, url, html) to captures with one timestamp, which defaults to now.

    Null html becomes an empty payload.
    """
    timestamp = (captured_at or datetime.now(UTC)).astimezone(UTC)
    return pages.select(
        col("page_id").cast("long"),
        "url",
        lit(f"{timestamp:%Y-%m-%dT%H:%M:%SZ}").alias("captured_at"),
        lit(None).cast("binary").alias("http_head"),
        coalesce("html", lit("")).cast("binary").alias("payload"),
    )


def write_archives(
    captures: DataFrame,
    output_dir: str,
    min_bytes: int = 0,
    records_per_file: int = 5_000,
) -> None:
    """Write one individually gzipped WARC record per capture to a new directory.

    Among identical payloads of at least ``min_bytes``, the capture with the smallest page_id is
    written as the response and the rest as revisits. Null ids sort last, and timestamp and URL
    break ties. Duplicate rows produce identical records, so duplicates of the original row are
    responses too. Payloads are never truncated, and empty input writes no records. Output files
    keep Spark's ``part-*`` names.
    """
    ship_package(captures.sparkSession)
    # SHA-1 alone has known collisions, which must not turn different payloads into revisits.
    digest = concat(unhex(sha1("payload")), unhex(F.hex(xxhash64("payload"))))
    captures = captures.select(
        *_CAPTURE_KEY_COLUMNS, "http_head", "payload", digest.alias("digest")
    )
    capture_key = struct(
        col("page_id").isNull().alias("unnumbered"), *_CAPTURE_KEY_COLUMNS
    )
    with scratch_tables() as store:
        eligible = captures.where(length("payload") >= min_bytes)
        headers = store(
            eligible.select("digest", capture_key.alias("name")), "capture-headers"
        )
        digest_groups = headers.groupBy("digest").agg(
            F.min("name").alias("original"), count("*").alias("captures")
        )
        originals = store(digest_groups.where("captures > 1"), "originals")
        skewed_keys = select_hot_keys(originals, "digest", "captures")
        duplicates = salted_join(
            headers, originals, "digest", skewed_keys, spread_by=["name"]
        )
        revisits = stored(duplicates.where("name != original").distinct(), "revisits")
    joined = captures.withColumn("name", capture_key).join(
        revisits, ["digest", "name"], "left"
    )
    records = joined.select(*_CAPTURE_KEY_COLUMNS, "http_head", "payload", "original")
    gzipped = records.mapInArrow(_compress_records, "value binary").select(
        col("value").cast("string")
    )
    gzipped.write.option("maxRecordsPerFile", records_per_file).text(
        output_dir, "none", lineSep="\0"
    )


def read_archives(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read responses and revisits recursively from a directory. A task loads one file at a time."""
    ship_package(spark)
    files = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", True)
        .load(input_dir)
    )
    records = files.select("content").mapInArrow(
        _parse_archives, from_arrow_schema(_RECORD_SCHEMA)
    )
    return records.withColumn("payload_bytes", length("payload").cast("long"))


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Populate each revisit with its response's ``payload_bytes`` and page_id (as ``refers_to``).

    ``payload`` is restored too, unless the caller dropped that column to avoid shuffling it.
    Revisits are matched by referenced record ID, falling back to payload digest, and the smallest
    page_id breaks ties. Unmatched revisits keep nulls. Each input row, including duplicates, yields
    exactly one output row.
    """
    records = stored(records, "archive-records")
    payload_columns = [
        name for name in ("payload_bytes", "payload") if name in records.columns
    ]
    is_revisit = col("record_type") == "revisit"
    responses = records.where(~is_revisit)
    revisits = records.where(is_revisit)
    content = struct(
        col("page_id").isNull().alias("unnumbered"), "page_id", *payload_columns
    )
    join_keys = {"original_record_id": "record_id", "payload_digest": "payload_digest"}
    matched = revisits
    for join_key, response_key in join_keys.items():
        candidates = responses.select(
            col(response_key).alias(join_key), content.alias("content")
        )
        referenced = candidates.join(
            revisits.select(join_key).distinct(), join_key, "left_semi"
        )
        originals = referenced.groupBy(join_key).agg(
            F.min("content").alias(f"by_{response_key}")
        )
        originals = stored(originals, "originals")
        skewed_keys = hot_keys(revisits, join_key)
        matched = salted_join(
            matched, originals, join_key, skewed_keys, "left", spread_by=["record_id"]
        )
    original = coalesce(*(f"by_{response_key}" for response_key in join_keys.values()))
    restored = {
        "refers_to": original["page_id"],
        **{name: original[name] for name in payload_columns},
    }
    resolved = matched.withColumns(restored).select(*records.columns, "refers_to")
    return responses.withColumn("refers_to", lit(None).cast("long")).unionByName(
        resolved
    )


def deduplicate_archives(
    spark: SparkSession, input_dir: str, output_dir: str, min_bytes: int = 0
) -> None:
    """Rewrite the archives in ``input_dir``, deduplicating payloads across all of them.

    Raises ValueError before writing if a revisit's response is missing from the archives.
    """
    captures = resolve_revisits(read_archives(spark, input_dir))
    if (
        orphan := captures.where(col("payload_bytes").isNull())
        .select("record_id")
        .first()
    ):
        raise ValueError(f"The response of revisit {orphan.record_id} is missing.")
    write_archives(captures, output_dir, min_bytes)


def _compress_records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def gzip_record(record: bytes) -> bytes:
        starts = range(0, len(record), _MAX_MEMBER_BYTES)
        parts = (record[start : start + _MAX_MEMBER_BYTES] for start in starts)
        return b"".join(gzip.compress(part, 6, mtime=0) for part in parts)[:-1]

    for batch in batches:
        for chunk in map(batch.take, split_into_chunks(batch["payload"])):
            values = [
                gzip_record(warc_records.render(capture))
                for capture in chunk.to_pylist()
            ]
            yield pa.record_batch({"value": pa.array(values, pa.binary())})


def _parse_archives(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    records, buffered_bytes = [], 0
    for archive in (content for batch in batches for content in batch["content"]):
        for record in warc_records.parse(archive.as_py()):
            records.append(record)
            buffered_bytes += len(record.http_head) + len(record.payload or b"") + 1
            if buffered_bytes >= CHUNK_BYTES:
                yield pa.RecordBatch.from_struct_array(
                    pa.array(records, pa.struct(_RECORD_SCHEMA))
                )
                records, buffered_bytes = [], 0
    yield pa.RecordBatch.from_struct_array(pa.array(records, pa.struct(_RECORD_SCHEMA)))
