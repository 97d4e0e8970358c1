"""Five-stage pipeline that turns raw documents into a training data mix.

Each stage consumes the previous stage's output, and all but the last preserve the input columns.
Extra columns pass through unchanged, whatever their names. Empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, explode, length, struct, when

from stallbook.llm.decontamination import find_contamination
from stallbook.llm.documents import WORD_PATTERN
from stallbook.llm.line_dedup import remove_repeated_lines
from stallbook.llm.mixing import assign_cyclic_weights, plan_mix, repeat_documents
from stallbook.llm.quality_classifier import score_quality, train_quality_model
from stallbook.llm.queries import SOURCE_WEIGHTS, held_out, read_table
from stallbook.llm.simhash import drop_near_duplicates
from stallbook.llm.storage import scratch_tables, stored


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train the quality classifier on the ``labels`` table and drop the documents it rejects.

    Null text is scored as empty text, and duplicate rows get the same prediction. If there are no
    usable labels, every document is rejected.
    """
    model = train_quality_model(
        docs, read_table(spark, sf_dir, "labels").where(~held_out())
    )
    return score_quality(_pack_row(docs), model).where("predicted = 1").select("row.*")


def deduplicate_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove duplicate lines and drop documents left with no words as a result.

    Null, empty and blank texts have no lines to remove and are kept. Duplicate rows get the same
    text. The ``n_chars`` column is recomputed if present.
    """
    cleaned_df = remove_repeated_lines(_pack_row(docs))
    should_keep = (col("n_removed") == 0) | col("text").rlike(WORD_PATTERN)
    # Use a generator instead of a filter: predicate pushdown would recompute each cleaned text.
    filtered_df = cleaned_df.select(
        "row", explode(when(should_keep, array("text"))).alias("text")
    )
    updated_cols = {"text": col("text"), "n_chars": length("text").cast("long")}
    return filtered_df.select(
        [updated_cols.get(name, col("row")[name]).alias(name) for name in docs.columns]
    )


def deduplicate_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row per near-duplicate cluster; null and empty texts form a single cluster."""
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows that copy an item in the ``benchmark`` table; null and empty texts are kept."""
    flagged_df = find_contamination(
        _pack_row(docs), read_table(spark, sf_dir, "benchmark")
    )
    return flagged_df.where(~col("contaminated")).select("row.*")


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents by source weight, numbering each row's copies in an ``epoch`` column.

    Null is treated as a separate source, null texts have zero weight, and duplicate rows all count.
    """
    plan_df = plan_mix(
        _pack_row(docs, "source"), assign_cyclic_weights(docs, SOURCE_WEIGHTS)
    )
    row_with_epoch = col("row").withField("epoch", col("epoch")).alias("row")
    return repeat_documents(plan_df).select(row_with_epoch).select("row.*")


STAGES = [
    ("quality_classifier", filter_by_quality),
    ("line_dedup", deduplicate_lines),
    ("simhash_near_dedup", deduplicate_documents),
    ("decontamination", decontaminate),
    ("source_mix", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing each stage's output to storage."""
    docs = read_table(spark, sf_dir, "documents")
    *intermediate_stages, (last_name, last_stage) = STAGES
    with scratch_tables() as store:
        for name, stage in intermediate_stages:
            docs = store(stage(spark, docs, sf_dir), name)
        return stored(last_stage(spark, docs, sf_dir), last_name)


def _pack_row(docs: DataFrame, *extra_cols: str) -> DataFrame:
    """Select an operator's inputs, nesting the full row in ``row`` to avoid name collisions."""
    return docs.select("doc_id", "text", *extra_cols, struct("*").alias("row"))
