"""Test each operator on nulls, empty and long texts, duplicates, column conflicts and empty input."""

from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.sql.functions import lit, try_mod

from stallbook.llm.decontamination import find_contamination
from stallbook.llm.language_id import identify_languages, train_language_model
from stallbook.llm.line_dedup import remove_repeated_lines
from stallbook.llm.mixing import assign_cyclic_weights, plan_mix
from stallbook.llm.personal_data import find_personal_data
from stallbook.llm.quality_classifier import score_quality, train_quality_model
from stallbook.llm.quality_rules import judge_by_rules
from stallbook.llm.simhash import group_near_duplicates
from stallbook.llm.substring_dedup import remove_repeated_passages
from tests.llm.corpus import make_documents_df, generate_text

TEXT = generate_text(1, 60)
ENDING = generate_text(2, 30)
ROWS = [
    (1, TEXT, "aa", "web"),
    (1, TEXT, "aa", "web"),
    (2, TEXT, None, None),
    (3, None, "aa", "web"),
    (4, "", "aa", "web"),
    (5, ENDING, "aa", "web"),
    # The email address is synthetic test data.
    (
        6,
        f"{generate_text(3, 40_000)} {'x' * 50_000} ann@example.com\n{ENDING}",
        "aa",
        "books",
    ),
    (None, TEXT, "aa", "web"),
    (None, None, None, None),
]
# Names of the operators' intermediate columns, plus names that are awkward to reference.
EXTRA_COLUMNS = [
    "doc",
    "Version",
    "finding",
    "fields",
    "identity_doc",
    "plan",
    "line",
    "words",
    "a.b c",
]


def classify(docs):
    labels = docs.select("doc_id", try_mod("doc_id", lit(2)).alias("quality"))
    return score_quality(docs, train_quality_model(docs, labels))


def decontaminate(docs):
    items = make_documents_df(
        docs.sparkSession, [(7, ENDING), (7, ENDING), (8, None), (None, "")]
    )
    return find_contamination(docs, items.withColumnRenamed("doc_id", "item_id"))


# Operator name -> (operator, output column to check, expected values for selected doc IDs).
OPERATORS = {
    "quality_classifier": (classify, "predicted", {3: 0, 4: 0}),
    "language_id": (
        lambda docs: identify_languages(docs, train_language_model(docs)),
        "lang_pred",
        {2: "aa", 3: "und", 4: "und", 6: "aa"},
    ),
    "line_dedup": (
        remove_repeated_lines,
        "n_removed",
        {1: 0, 2: 1, 3: 0, 4: 0, 6: 1, None: 1},
    ),
    "personal_data": (find_personal_data, "spans", {1: [], 3: [], 4: []}),
    "mixing": (
        lambda docs: plan_mix(docs, assign_cyclic_weights(docs, (3, 1, 2))),
        "size",
        {1: 60, 3: 0, 4: 0, 6: 40_032},
    ),
    "decontamination": (
        decontaminate,
        "contaminated",
        {1: False, 3: False, 4: False, 6: True},
    ),
    "substring_dedup": (
        remove_repeated_passages,
        "n_removed",
        {1: 0, 2: 60, 3: 0, 6: 30, None: 60},
    ),
    "simhash": (
        group_near_duplicates,
        "component_id",
        {1: 1, 2: 1, 3: 3, 4: 3, 6: 6, None: 1},
    ),
    "quality_rules": (
        judge_by_rules,
        "kept",
        {1: True, 3: False, 4: False, 6: True, None: True},
    ),
}


@pytest.fixture(scope="module")
def outcomes(spark):
    """Run all operators concurrently and return futures so each test reports its own result."""

    def run_operator(name, rows):
        operator, column, _ = OPERATORS[name]
        extra_columns = {
            column_name: lit("mine") for column_name in [*EXTRA_COLUMNS, column]
        }
        result = operator(make_documents_df(spark, rows).withColumns(extra_columns))
        return result.dtypes, result.collect()

    with ThreadPoolExecutor(6) as pool:
        return {
            name: [pool.submit(run_operator, name, rows) for rows in (ROWS, [])]
            for name in OPERATORS
        }


@pytest.mark.parametrize("name", OPERATORS)
def test_operator_preserves_rows_and_returns_expected_values(outcomes, name):
    _, column, expected = OPERATORS[name]
    dtypes, rows = outcomes[name][0].result()

    assert sorted(str(row.doc_id) for row in rows) == sorted(
        str(row[0]) for row in ROWS
    )
    assert len(dict(dtypes)) == len(dtypes)
    assert {row[extra_column] for row in rows for extra_column in EXTRA_COLUMNS} == {
        "mine"
    }
    values = {row.doc_id: row[column] for row in rows if row.doc_id or row.lang}
    assert {doc_id: values[doc_id] for doc_id in expected} == expected
    first, duplicate = (row for row in rows if row.doc_id == 1)
    assert first == duplicate


@pytest.mark.parametrize("name", OPERATORS)
def test_empty_input_returns_empty_output_with_same_schema(outcomes, name):
    populated_result, empty_result = (future.result() for future in outcomes[name])
    assert empty_result == (populated_result[0], [])
