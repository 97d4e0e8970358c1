"""Reference implementations of the queries in DuckDB SQL, kept in each package's ``sql/`` folder.

The statements use row-level joins and whole-table windows, without the pre-aggregation, weighting
or selection algorithms that make the Spark versions scale. They serve as a readable definition of
each metric and as an independent check of the Spark results.
"""

from pathlib import Path


def load_reference_queries() -> dict[str, str]:
    """Return all reference SQL statements, keyed by query name."""
    paths = sorted(Path(__file__).parent.glob("*/sql/*.sql"))
    return {path.stem: path.read_text(encoding="utf-8") for path in paths}


def load_exact_sql(name: str) -> str:
    """Return the ``sql/exact/`` statement that computes ground truth for an estimate or model."""
    [path] = Path(__file__).parent.glob(f"*/sql/exact/{name}.sql")
    return path.read_text(encoding="utf-8")
