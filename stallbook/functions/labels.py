"""Helpers for mapping conditions to labels."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import when


def case_when(
    cases: Iterable[tuple[Column, str]], otherwise: str | None = None
) -> Column:
    """Return the label of the first true condition. Null conditions are treated as false."""
    (condition, label), *rest = cases
    case_expr = when(condition, label)
    for condition, label in rest:
        case_expr = case_expr.when(condition, label)
    return case_expr.otherwise(otherwise)
