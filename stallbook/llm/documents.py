"""Shared schema conventions and helpers for document operators.

An operator requires ``doc_id`` (an integer) and ``text``. It returns every input row with its
output columns added. These overwrite input columns of the same name; all others are unchanged.

Documents are ordered by ``doc_id``, with null ids last. Rows with the same id and text are
treated as the same document and get the same result.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    lit,
    regexp_count,
    transform,
    xxhash64,
)

from stallbook.functions.frames import unique_column_name

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
DOC_KEY_COLUMNS = ["doc", "version"]

_MAX_DOC_ID = 2**63 - 1


def text_or_empty() -> Column:
    return coalesce("text", lit(""))


def word_count() -> Column:
    return regexp_count(text_or_empty(), lit(WORD_PATTERN)).cast("long")


def document_key() -> list[Column]:
    """Return the two non-null columns of the document key: a sortable id and a text hash."""
    sort_id = coalesce(col("doc_id").cast("long"), lit(_MAX_DOC_ID))
    return [sort_id.alias("doc"), xxhash64("text").alias("version")]


def bind(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once even if it is used inside a lambda."""
    return transform(array(value), lambda x: func(x))[0]


def with_struct_fields(docs: DataFrame, struct: Column) -> DataFrame:
    """Add each field of ``struct`` as a column."""
    temp_col = unique_column_name(docs, "fields")
    with_struct = docs.withColumn(temp_col, struct)
    fields = with_struct.schema[temp_col].dataType.names
    return with_struct.withColumns(
        {field: col(temp_col)[field] for field in fields}
    ).drop(temp_col)


def attach(
    docs: DataFrame, annotations: DataFrame, build_result: Callable[[Column], Column]
) -> DataFrame:
    """Left join ``annotations`` to ``docs`` and add the fields of ``build_result(annotation)``.

    ``annotations`` must have at most one row per document key. Unmatched documents get a null
    annotation.
    """
    temp_col = unique_column_name(docs, "finding")
    keyed, keys = _with_document_key(docs)
    lookup = annotations.select(*DOC_KEY_COLUMNS, F.struct("*")).toDF(*keys, temp_col)
    return with_struct_fields(
        keyed.join(lookup, keys, "left"), build_result(col(temp_col))
    ).drop(*keys, temp_col)


def select_documents(docs: DataFrame, doc_keys: DataFrame) -> DataFrame:
    """Return one row for each document whose key is in ``doc_keys``."""
    keyed, keys = _with_document_key(docs)
    matched = keyed.join(
        doc_keys.select(*DOC_KEY_COLUMNS).toDF(*keys), keys, "left_semi"
    )
    return matched.dropDuplicates(keys).drop(*keys)


def _with_document_key(docs: DataFrame) -> tuple[DataFrame, list[str]]:
    keys = [unique_column_name(docs, f"identity_{name}") for name in DOC_KEY_COLUMNS]
    return docs.withColumns(dict(zip(keys, document_key()))), keys
