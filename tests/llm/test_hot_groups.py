"""Skew tests without broadcasts: one source, payload or duplicate group has a third of the rows."""

from collections import Counter

import pyarrow as pa
import pytest
from pyspark.sql.functions import lit, spark_partition_id

from stallbook.functions import skew
from stallbook.llm import warc
from stallbook.llm.components import find_connected_components
from stallbook.llm.line_dedup import remove_repeated_lines
from stallbook.llm.mixing import assign_cyclic_weights, plan_mix
from stallbook.llm.simhash import group_near_duplicates
from stallbook.llm.storage import stored
from tests.llm.corpus import make_documents_df, generate_text

IDS = range(600)


@pytest.fixture
def crowded(settings, monkeypatch):
    """Force small test tables to use the same query plans as large tables."""
    monkeypatch.setattr(skew, "HOT_KEY_ROWS", 25)
    monkeypatch.setattr(skew, "SMALL_TABLE_BYTES", 0)
    spark_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with settings(spark_conf):
        yield


def get_original_id(row_id):
    return row_id if row_id % 3 else 0


def test_mixing_spreads_hot_source_across_partitions(spark, crowded):
    rows = [(n, "two words", None, f"site {n % 50}" if n % 3 else None) for n in IDS]
    docs = make_documents_df(spark, rows).coalesce(1).withColumn("_salt", lit("mine"))

    mix_plan = plan_mix(docs, assign_cyclic_weights(docs, [1]))

    rows = mix_plan.withColumn("task", spark_partition_id()).collect()
    hot_rows = [row for row in rows if row.source is None]
    assert sorted(row.doc_id for row in rows) == list(IDS)
    assert {row["_salt"] for row in rows} == {"mine"}
    assert abs(sum(row.taken for row in hot_rows) - hot_rows[0].target) <= 1
    assert max(Counter(row.task for row in hot_rows).values()) < 0.6 * len(hot_rows)


def test_cyclic_weights_continue_across_source_ranges(spark, crowded):
    sources = [*sorted(f"site {n}" for n in range(200)), "é", None]
    docs = make_documents_df(
        spark, [(n, "", None, source) for n, source in enumerate(sources * 2)]
    )
    expected = {source: (3, 1, 2)[i % 3] for i, source in enumerate(sources)}
    assert dict(assign_cyclic_weights(docs, (3, 1, 2)).collect()) == expected


def test_duplicates_of_hot_text_share_component_id(spark, crowded):
    docs = make_documents_df(
        spark, [(n, generate_text(get_original_id(n), 30)) for n in IDS]
    )
    components = group_near_duplicates(docs).select("doc_id", "component_id")
    assert sorted(components.collect()) == [(n, get_original_id(n)) for n in IDS]


def test_neighbours_of_high_degree_node_map_to_smallest_node(spark, crowded):
    edges = spark.range(300).selectExpr("id AS one", "300L AS other")
    assert sorted(find_connected_components(edges, stored).collect()) == [
        (n, 0) for n in range(1, 301)
    ]


def test_revisits_of_hot_payload_refer_to_first_capture(spark, crowded, output):
    html = [f"<p>{get_original_id(n)}</p>" for n in IDS]
    urls = [f"https://example.org/{n}" for n in IDS]
    pages = spark.createDataFrame(
        pa.table({"page_id": list(IDS), "url": urls, "html": html})
    )

    warc.write_archives(warc.pages_to_captures(pages), output)

    records = warc.resolve_revisits(warc.read_archives(spark, output))
    assert sorted(records.select("page_id", "refers_to", "payload").collect()) == [
        (n, None if get_original_id(n) == n else 0, html[n].encode()) for n in IDS
    ]


def test_removes_all_near_duplicates_of_hot_line(spark, crowded):
    lines = [
        generate_text(n, 9) if n % 3 else f"All rights reserved {chr(0x4E00 + n)}"
        for n in IDS
    ]
    cleaned = remove_repeated_lines(make_documents_df(spark, enumerate(lines)))
    affected_ids = sorted(row.doc_id for row in cleaned.collect() if row.n_removed)
    assert affected_ids == list(IDS[3::3])
