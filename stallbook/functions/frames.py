"""Generic helpers for combining and building DataFrames."""

import json
from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import from_json, lit
from pyspark.sql.types import StructType


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    return reduce(lambda left, right: left.unionByName(right), dfs)


def create_literal_df(
    spark: SparkSession, rows: Iterable[Sequence], ddl: str
) -> DataFrame:
    """Like ``createDataFrame``, but embed the rows in the plan to avoid starting Python workers."""
    column_names = StructType.fromDDL(ddl).fieldNames()
    rows_json = json.dumps([dict(zip(column_names, row, strict=True)) for row in rows])
    return spark.tvf.inline(from_json(lit(rows_json), f"array<struct<{ddl}>>"))


def aggregate_summaries(
    df: DataFrame, summaries: Iterable[Mapping[str, object]]
) -> DataFrame:
    """Compute one row per summary in a single scan. Each summary maps column names to SQL."""
    structs = (
        "struct(" + ", ".join(f"{sql} AS {name}" for name, sql in summary.items()) + ")"
        for summary in summaries
    )
    return df.selectExpr(f"inline(array({', '.join(structs)}))")


def unique_column_name(df: DataFrame, name: str) -> str:
    """Append underscores to ``name``, which must be lowercase, until it is unique in ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name
