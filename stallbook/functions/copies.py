"""Represent duplicate rows as a single row weighted by its count.

Joins on duplicate keys fan out: thirty copies each of an order, its customer and its seller
produce 27,000 rows per item. Deduplicated tables join once and multiply the counts instead.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, zeroifnull

from stallbook.functions.arithmetic import to_decimal_count

_WEIGHT_SUFFIX = "_copies"


def deduplicate_with_counts(df: DataFrame, table_name: str) -> DataFrame:
    """Return the distinct rows with their occurrence counts in a ``<table_name>_copies`` column."""
    return df.groupBy(df.columns).agg(count("*").alias(table_name + _WEIGHT_SUFFIX))


def get_row_weight(df: DataFrame, multiplier: Column | None = None) -> Column | None:
    """Return the product of the duplicate counts and any ``multiplier``, or None if unweighted."""
    # Counts are null for unmatched rows of an outer join, so default them to 1.
    factors = [
        to_decimal_count(f"coalesce({name}, 1)")
        for name in df.columns
        if name.endswith(_WEIGHT_SUFFIX)
    ]
    if multiplier is not None:
        factors.append(multiplier)
    return math.prod(factors[1:], start=factors[0]) if factors else None


def weighted_sum(value: Column, weight: Column | None) -> Column:
    return F.sum(value if weight is None else value * weight)


def weighted_count(count_or_condition: Column, weight: Column | None) -> Column:
    """Return the weighted sum of a row count or boolean condition."""
    return zeroifnull(weighted_sum(count_or_condition.cast("long"), weight)).cast(
        "long"
    )
