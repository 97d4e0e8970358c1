"""Helpers for comparing Spark results with DuckDB results and plain Python rows."""

import math
import re
from decimal import Decimal
from pathlib import Path

import duckdb
import pyarrow.parquet as pq

DUCKDB_TYPES = {
    "VARCHAR": "string",
    "BIGINT": "bigint",
    "INTEGER": "int",
    "DOUBLE": "double",
    "BOOLEAN": "boolean",
    "DATE": "date",
    "TIMESTAMP": "timestamp_ntz",
}


def connect(folder):
    """Open a DuckDB connection with a view for each table in the folder."""
    conn = duckdb.connect()
    for path in Path(folder).glob("*.parquet"):
        file_pattern = f"{path}/**/*.parquet" if path.is_dir() else str(path)
        conn.read_parquet(file_pattern, hive_partitioning=False).create_view(path.stem)
    return conn


def run_query(folder, query):
    with connect(folder) as conn:
        return conn.sql(query).fetchall()


def _sort_key(row):
    other_values = [
        repr(value) for value in row if not isinstance(value, float | Decimal)
    ]
    null_flags = [value is None for value in row]
    return (
        other_values,
        null_flags,
        [value for value in row if isinstance(value, float | Decimal)],
    )


def _values_match(left, right):
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-12, abs_tol=1e-9)
    return left == right


def assert_same_rows(actual, expected, ordered=False):
    actual, expected = ([tuple(row) for row in rows] for rows in (actual, expected))
    if not ordered:
        actual, expected = sorted(actual, key=_sort_key), sorted(
            expected, key=_sort_key
        )
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"


def assert_matches_sql(df, query, folder, check_order=True):
    """Assert that the schema and rows match the query's, in order if it ends with ORDER BY."""
    with connect(folder) as conn:
        expected = conn.sql(query)
        expected_types = [DUCKDB_TYPES[str(name)] for name in expected.types]
        assert df.dtypes == list(zip(expected.columns, expected_types))
        ordered = check_order and re.search("^ORDER BY", query, re.MULTILINE)
        assert_same_rows(df.collect(), expected.fetchall(), ordered)


def collect_by_key(df, *key_columns):
    """Collect rows into a dict by key, asserting that the keys are unique."""
    rows = df.collect()
    rows_by_key = {
        (
            row[key_columns[0]]
            if len(key_columns) == 1
            else tuple(row[k] for k in key_columns)
        ): row
        for row in rows
    }
    assert len(rows_by_key) == len(rows)
    return rows_by_key


def collect_single_row(df):
    """Return the DataFrame's only row."""
    [row] = df.collect()
    return row


def get_executed_plan(df):
    """Execute the DataFrame and return the final physical plan from adaptive query execution."""
    df.collect()
    return df._jdf.queryExecution().executedPlan().executedPlan().toString()


def read_stored_rows(folder, table):
    rows = pq.read_table(f"{folder}/{table}.parquet", partitioning=None).to_pylist()
    return [tuple(row.values()) for row in rows]


def get_file_mtimes(folder):
    """Return the modification time of every file under a folder."""
    return {
        path: path.stat().st_mtime_ns
        for path in Path(folder).rglob("*")
        if path.is_file()
    }
