import pyarrow as pa
import pyarrow.parquet as pq

import corpus_pipeline
from stallbook.llm.storage import stored
from tests.llm.corpus import (
    make_documents_df,
    generate_low_quality_text,
    generate_text,
    make_arrow_table,
)

LABELS_SCHEMA = pa.schema({"doc_id": pa.int64(), "quality": pa.int32()})
BENCHMARK_SCHEMA = pa.schema({"item_id": pa.int64(), "text": pa.string()})
CONFLICTING_COLUMNS = [
    "score",
    "row",
    "n_removed",
    "contaminated",
    "copies",
    "fingerprint",
]
FOOTER = "all rights are reserved by the authors"


def write_corpus(data_dir, rows, labels, benchmark_items):
    docs = make_arrow_table(rows)
    for name in CONFLICTING_COLUMNS:
        docs = docs.append_column(name, pa.repeat("mine", len(docs)))
    pq.write_table(docs, data_dir / "documents.parquet")
    pq.write_table(make_arrow_table(labels, LABELS_SCHEMA), data_dir / "labels.parquet")
    pq.write_table(
        make_arrow_table(benchmark_items, BENCHMARK_SCHEMA),
        data_dir / "benchmark.parquet",
    )
    return str(data_dir)


def test_each_stage_drops_exactly_the_expected_documents(spark, tmp_path):
    item = generate_text("item", 25)
    texts = {doc_id: f"{generate_text(doc_id, 90)}\n{FOOTER}" for doc_id in range(100)}
    texts |= {
        doc_id: generate_low_quality_text(doc_id, 90) for doc_id in range(100, 160)
    }
    labels = [(doc_id, int(doc_id < 100)) for doc_id in texts]
    texts |= {
        200: texts[1],
        201: f"{generate_text(2, 90).replace(' ', '  ', 3)}\n{FOOTER}",
        202: f"{generate_text(202, 65)} {item}\n{FOOTER}",
    }
    rows = [(n, text, None, ["web", "books", None][n % 3]) for n, text in texts.items()]
    data_dir = write_corpus(tmp_path, [*rows, rows[5]], labels, [(0, item)])

    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    input_dtypes = docs.dtypes
    ids = set(texts)
    dropped_ids = []
    for name, stage in corpus_pipeline.STAGES:
        assert docs.dtypes == input_dtypes
        docs = stored(stage(spark, docs, data_dir), name)
        previous_ids = ids
        ids = {row.doc_id for row in docs.collect()}
        dropped_ids.append(previous_ids - ids)

    assert dropped_ids == [set(range(100, 160)), {200}, {201}, {202}, dropped_ids[-1]]
    mix_rows = docs.collect()
    assert abs(len(mix_rows) - 150) <= 2 and len(
        {(row.doc_id, row.epoch) for row in mix_rows}
    ) == len(mix_rows)
    assert {row.doc_id for row in mix_rows if FOOTER in row.text} <= {0}
    assert {row[name] for row in mix_rows for name in CONFLICTING_COLUMNS} == {"mine"}


def test_drops_document_only_if_line_dedup_removes_all_its_words(spark):
    shopping_list = "two eggs\nsome flour\nmilk"
    texts = [
        FOOTER,
        f"{shopping_list}\n{FOOTER}",
        f" \n{FOOTER}\n",
        f"milk\n{FOOTER}",
        " \n",
        "",
        None,
    ]

    result = corpus_pipeline.deduplicate_lines(
        spark, make_documents_df(spark, enumerate(texts)), ""
    )

    texts_by_id = {row.doc_id: row.text for row in result.collect()}
    assert texts_by_id == {0: FOOTER, 1: shopping_list, 4: " \n", 5: "", 6: None}


def test_pipeline_handles_null_empty_and_long_texts(spark, tmp_path):
    rows = [(1, None), (2, ""), (None, None), (3, generate_text(3, 30_000))]
    rows += [(n, "") for n in range(4, 20)]
    data_dir = write_corpus(tmp_path, rows, [(n, 1) for n in range(20)], [(None, None)])
    assert {row.doc_id for row in corpus_pipeline.run(spark, data_dir).collect()} == {
        1,
        3,
    }


def test_empty_tables_produce_empty_mix(spark, tmp_path):
    assert (
        corpus_pipeline.run(spark, write_corpus(tmp_path, [], [], [])).collect() == []
    )


def test_decontamination_evaluates_udf_once_without_shuffle(spark, settings, tmp_path):
    item = generate_text("item", 25)
    rows = [(1, generate_text(1, 40)), (2, f"{generate_text(2, 40)} {item}"), (3, None)]
    data_dir = write_corpus(tmp_path, rows, [], [(0, item)])
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")

    with settings({"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        result = corpus_pipeline.decontaminate(spark, docs, data_dir)
        plan = result._jdf.queryExecution().executedPlan().toString()

    assert "Exchange" not in plan and plan.count("ArrowEvalPython") == 1
    assert result.dtypes == docs.dtypes
    assert sorted(row.doc_id for row in result.collect()) == [1, 3]
