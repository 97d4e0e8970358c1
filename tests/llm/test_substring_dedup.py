import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import encode, spark_partition_id

from stallbook.llm import count_min, queries, substring_dedup
from stallbook.llm.count_min import CountMinSketch, find_candidate_duplicates
from stallbook.llm.substring_dedup import remove_repeated_passages
from stallbook.llm.workers import map_slabs
from tests.compare import assert_matches_sql, get_executed_plan
from tests.llm.corpus import make_documents_df, generate_text, words_of


def brute_force_substring_dedup(texts, window_words):
    first_seen = {}
    for doc_id, words in enumerate(map(words_of, texts)):
        removed_positions = set()
        for start in range(len(words) - window_words + 1):
            if (
                first_seen.setdefault(
                    tuple(words[start : start + window_words]), doc_id
                )
                < doc_id
            ):
                removed_positions.update(range(start, start + window_words))
        kept_text = " ".join(
            word for pos, word in enumerate(words) if pos not in removed_positions
        )
        yield doc_id, len(words), len(removed_positions), kept_text


@pytest.mark.parametrize(("window_words", "width_bits"), [(4, 11), (13, 24)])
def test_dedup_matches_brute_force(spark, window_words, width_bits):
    rng = random.Random(window_words)
    shared_passages = [generate_text(seed, 11 + seed) for seed in range(6)] + [
        "la " * 30,
        "La la\0 é " * 9,
    ]
    texts = [
        separator.join(
            rng.choice([*shared_passages, generate_text(rng.random(), 9)])
            for _ in range(i % 5)
        )
        for i, separator in enumerate(rng.choices(" \t\n\v", k=60))
    ]

    result = remove_repeated_passages(
        make_documents_df(spark, enumerate(texts)), window_words, width_bits
    )

    rows = result.select("doc_id", "n_words", "n_removed", "kept_text").collect()
    assert sorted(rows) == list(brute_force_substring_dedup(texts, window_words))


def test_query_matches_reference_sql(spark, sample_data):
    result = queries.substring_dedup(spark, sample_data)
    assert_matches_sql(result, queries.UNREPEATED_WORDS_SQL, sample_data)


@pytest.mark.parametrize("width_bits", [4, 10, 20])
def test_sketch_never_underestimates(width_bits):
    keys = np.random.default_rng(0).integers(3_000, size=2_000)
    sketch = CountMinSketch(width_bits)
    for batch in np.split(keys, 4):
        sketch.add(batch, 1)
    counts = Counter(keys)
    assert (sketch.estimate(keys) >= [min(counts[key], 2) for key in keys]).all()


def test_sketch_filters_out_most_unique_windows(spark):
    rows = [
        (doc_id, f"{generate_text(doc_id, 500)} {generate_text('shared', 13)}")
        for doc_id in range(40)
    ]
    texts_df = make_documents_df(spark, rows).select("doc_id", encode("text", "utf-8"))

    candidates = find_candidate_duplicates(
        texts_df.toDF("handle", "text"), 13, width_bits=15
    ).collect()

    assert len(candidates) == 40 and all(500 in row.starts for row in candidates)
    assert sum(len(row.starts) for row in candidates) < 40 + 100


def test_adjacent_windows_share_keys_and_shards_are_balanced():
    texts = [generate_text(seed, 1_012).encode() for seed in range(20)]
    batch = pa.record_batch({"handle": range(20), "text": texts})

    [sharded_batch] = count_min._sketch_batch(batch, window_words=13, shards=4)

    key_counts = sharded_batch["once"].value_lengths().to_numpy()
    assert key_counts.sum() < 20_000 / 2
    assert len(key_counts) == 4 and key_counts.max() < 1.2 * key_counts.min()


def test_long_passage_is_joined_to_document_as_single_span(spark, monkeypatch):
    passage = generate_text("shared", 300)
    docs_df = make_documents_df(
        spark, [(1, passage), (2, f"{generate_text(2, 20)} {passage}")] * 2
    )
    monkeypatch.setattr(
        substring_dedup, "attach", lambda docs, findings, result: findings
    )

    [spans] = remove_repeated_passages(docs_df).collect()

    assert (spans.doc, spans.firsts, spans.lasts) == (2, [20], [307])


@pytest.fixture
def apart(settings):
    """Disable auto-broadcast and partition coalescing so small tables get large-table plans."""
    overrides = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with settings(overrides):
        yield


@pytest.fixture
def sent_windows(monkeypatch):
    """Capture the rows shuffled for grouping by digest, tagged with their source partition ID."""
    captured_rows = []

    def map_slabs_spy(texts, compute, schema, **options):
        df = map_slabs(texts, compute, schema, **options)
        if "digest_high" in df.columns:
            captured_rows.extend(df.withColumn("task", spark_partition_id()).collect())
        return df

    monkeypatch.setattr(substring_dedup, "map_slabs", map_slabs_spy)
    return captured_rows


def test_duplicate_passages_are_colocated_before_window_shuffle(
    spark, apart, sent_windows
):
    texts = [
        f"{generate_text(i, 20 + i)} {generate_text('shared', 212)}" for i in range(40)
    ]

    result = remove_repeated_passages(make_documents_df(spark, enumerate(texts)))

    rows = result.select("doc_id", "n_words", "n_removed", "kept_text").collect()
    assert sorted(rows) == list(brute_force_substring_dedup(texts, 13))
    # Without colocation, all 8 partitions emit the 200 windows. A few copies may hash differently.
    assert 200 <= len(sent_windows) < 8 * 200 / 2


def test_passage_shared_by_all_documents_is_split_across_tasks(
    spark, settings, apart, sent_windows
):
    texts = [generate_text("shared", 40)] * 400

    with settings({"spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k"}):
        result = remove_repeated_passages(make_documents_df(spark, enumerate(texts)))
        rows = result.select("doc_id", "n_words", "n_removed", "kept_text").collect()

    assert sorted(rows) == list(brute_force_substring_dedup(texts, 13))
    assert (
        max(Counter(row.task for row in sent_windows if row.beaten).values()) < 400 / 2
    )


@pytest.mark.parametrize(("broadcast_bytes", "shuffles"), [("-1", 1), ("10m", 0)])
def test_documents_are_shuffled_at_most_once(
    spark, settings, sample_data, broadcast_bytes, shuffles
):
    with settings({"spark.sql.autoBroadcastJoinThreshold": broadcast_bytes}):
        plan = get_executed_plan(queries.substring_dedup(spark, sample_data))

    assert len(re.findall(r"FileScan parquet \[doc_id", plan)) == 1
    assert len(re.findall(r"ReusedExchange \[doc_id", plan)) == shuffles
    assert plan.count("SortMergeJoin") == 2 * shuffles


@pytest.mark.parametrize(
    ("window_words", "broadcast_bytes"),
    [*((n, "10m") for n in (1, 2, 5, 13, 600)), (13, "-1")],
)
def test_handles_nulls_duplicate_ids_and_texts_near_window_size(
    spark, settings, window_words, broadcast_bytes
):
    rng = random.Random(window_words)
    words = [
        *generate_text(0, 2 * window_words + 9).split(),
        *["la"] * (window_words + 3),
    ]
    rows = [(0, None), (None, None), (1, ""), (2, " \n")]
    for _ in range(80):
        start = rng.randrange(len(words) - window_words + 1)
        excerpt = words[start : start + window_words + rng.randint(-1, 4)]
        text = " ".join(
            [*excerpt, *generate_text(rng.random(), rng.randint(0, 1)).split()] * 2
        )
        rows.append(
            (rng.choice([None, *range(30)]), rng.choice([text, " ".join(excerpt)]))
        )
    rows += rows[::3]

    def get_windows(text):
        tokens = words_of(text)
        return [
            tuple(tokens[i : i + window_words])
            for i in range(len(tokens) - window_words + 1)
        ]

    first_seen = {}
    for doc_id, text in sorted(rows, key=lambda row: (row[0] is None, row[0] or 0)):
        first_seen = dict.fromkeys(get_windows(text), doc_id) | first_seen

    def build_expected_row(doc_id, text):
        starts = [
            i
            for i, window in enumerate(get_windows(text))
            if first_seen[window] != doc_id
        ]
        removed_positions = {
            pos for start in starts for pos in range(start, start + window_words)
        }
        kept_words = [
            word
            for pos, word in enumerate(words_of(text))
            if pos not in removed_positions
        ]
        return doc_id, text, len(removed_positions), " ".join(kept_words)

    with settings({"spark.sql.autoBroadcastJoinThreshold": broadcast_bytes}):
        result = remove_repeated_passages(make_documents_df(spark, rows), window_words)
        actual = result.select("doc_id", "text", "n_removed", "kept_text").collect()

    assert Counter(map(tuple, actual)) == Counter(
        build_expected_row(*row) for row in rows
    )
