"""Queries that run each operator with production settings on a directory of Parquet tables."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_max,
    coalesce,
    col,
    concat_ws,
    crc32,
    lit,
    sha2,
    size,
    transform,
)

from stallbook.llm import warc
from stallbook.llm.decontamination import find_contamination
from stallbook.llm.language_id import identify_languages, train_language_model
from stallbook.llm.line_dedup import remove_repeated_lines
from stallbook.llm.mixing import assign_cyclic_weights, plan_mix
from stallbook.llm.personal_data import find_personal_data
from stallbook.llm.quality_classifier import score_quality, train_quality_model
from stallbook.llm.quality_rules import judge_by_rules
from stallbook.llm.simhash import group_near_duplicates
from stallbook.llm.substring_dedup import remove_repeated_passages
from stallbook.sources.workspace import new_temp_path

SOURCE_WEIGHTS = (3, 1, 2)

# PII types that can be detected by format alone, without a keyword.
_BASE_PII_TYPES = ("email", "ip", "card", "phone")

# Reference implementation of substring_dedup in plain DuckDB SQL, without a sketch or window hashes.
UNREPEATED_WORDS_SQL = r"""
    WITH texts AS (
        SELECT doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
        FROM documents
    ), words AS (
        SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts
    ), windows AS (
        SELECT *, string_agg(word, ' ') OVER ahead AS passage, count(*) OVER ahead AS size
        FROM words
        WINDOW ahead AS (
            PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 12 FOLLOWING
        )
    ), judged AS (
        SELECT *, size = 13 AND doc_id > min(doc_id) OVER (PARTITION BY passage) AS repeats
        FROM windows
    ), covered AS (
        SELECT *, bool_or(repeats) OVER behind AS gone
        FROM judged
        WINDOW behind AS (PARTITION BY doc_id ORDER BY place ROWS 12 PRECEDING)
    )
    SELECT doc_id, count(word) AS n_words, count(*) FILTER (gone) AS n_removed,
           sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT gone), ''))
               AS kept_sha256
    FROM documents LEFT JOIN covered USING (doc_id)
    GROUP BY doc_id
"""


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def held_out() -> Column:
    """Flag a deterministic 25% of IDs as held out from training. Null IDs are never held out."""
    return (crc32(col("doc_id").cast("string")) % 4).eqNullSafe(2).alias("held_out")


def quality_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a quality model on labels outside the holdout set and score every document."""
    docs = read_table(spark, data_dir, "documents")
    model = train_quality_model(
        docs, read_table(spark, data_dir, "labels").where(~held_out())
    )
    return score_quality(docs, model).select("doc_id", held_out(), "score", "predicted")


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on documents outside the holdout set and predict every document's language."""
    docs = read_table(spark, data_dir, "documents")
    predictions = identify_languages(
        docs, train_language_model(docs.where(~held_out()))
    )
    return predictions.select("doc_id", held_out(), "lang_pred", "score", "lang_spans")


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines that duplicate an earlier line, allowing 0-2 edits depending on length."""
    deduplicated = remove_repeated_lines(read_table(spark, data_dir, "documents"))
    return deduplicated.select("doc_id", "n_lines", "n_removed", "text")


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each document's PII spans as kind:start:end, with counts and a digest for base types."""

    def filter_spans(*pii_types: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*pii_types))

    def format_spans(spans: Column) -> Column:
        formatted = transform(
            spans, lambda span: concat_ws(":", span["kind"], span["start"], span["end"])
        )
        return array_join(formatted, ",")

    return find_personal_data(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        *(
            size(filter_spans(pii_type)).cast("long").alias(f"n_{pii_type}")
            for pii_type in _BASE_PII_TYPES
        ),
        sha2(format_spans(filter_spans(*_BASE_PII_TYPES)), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plan per-document sampling for a mix of 150% of the corpus, capped at two epochs."""
    docs = read_table(spark, data_dir, "documents")
    planned_docs = plan_mix(docs, assign_cyclic_weights(docs, SOURCE_WEIGHTS))
    return planned_docs.select(
        "doc_id", "size", "source_size", "target", "taken", "copies", "source"
    )


def decontamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's matching benchmark items and highest match score."""
    docs, benchmark = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    score = coalesce(array_max("matches.score"), lit(0.0)).alias("score")
    return find_contamination(docs, benchmark).select(
        "doc_id", "contaminated", score, "matches"
    )


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words in 13-grams seen in earlier documents, and hash the rest."""
    deduplicated = remove_repeated_passages(read_table(spark, data_dir, "documents"))
    digest = sha2("kept_text", 256).alias("kept_sha256")
    return deduplicated.select("doc_id", "n_words", "n_removed", digest)


def warc_revisits(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write all pages to WARC with deduplicated payloads, then read back the record metadata."""
    archive_dir = output or new_temp_path(spark, "archives")
    warc.write_archives(
        warc.pages_to_captures(read_table(spark, data_dir, "pages")), archive_dir
    )
    headers = warc.read_archives(spark, archive_dir).drop("payload", "http_head")
    return warc.resolve_revisits(headers).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def simhash_near_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and near-duplicate cluster ID."""
    grouped = group_near_duplicates(read_table(spark, data_dir, "documents"))
    return grouped.select("doc_id", "fingerprint", "component_id")


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text metrics and the combined result of the quality rules."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return judge_by_rules(docs).drop("text")
