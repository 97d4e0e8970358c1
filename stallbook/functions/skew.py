"""Helpers for joins on skewed keys.

Adaptive query execution (AQE) is not enough here. It cannot split a join against an aggregate, and
it detects skew by compressed size, so it misses hot keys whose rows compress well. Hot keys are
therefore detected by sampling and then salted.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    broadcast,
    col,
    desc,
    explode,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    when,
    xxhash64,
)

from stallbook.functions.frames import unique_column_name

# Approximate row count at which a key is hot. One task can still join this many rows in seconds.
HOT_KEY_ROWS = 250_000

# Any key ranked below this limit holds under 0.1% of the rows and is joined without salting.
MAX_HOT_KEYS = 1_000

# A table below this size can be broadcast, and is not worth sampling.
SMALL_TABLE_BYTES = 10 * 2**20

_HOT_KEY_SAMPLE_ROWS = 25


def stored_bytes(df: DataFrame) -> int:
    """Estimate a table's size from file-based plan statistics, without scanning the data."""
    return df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()


def is_small(df: DataFrame) -> bool:
    return stored_bytes(df) < SMALL_TABLE_BYTES


def is_auto_broadcast(table: DataFrame) -> bool:
    """Return whether a stored table is within the session's auto-broadcast join threshold."""
    return stored_bytes(table) <= table.sparkSession._jconf.autoBroadcastJoinThreshold()


def broadcast_if_small(table: DataFrame) -> DataFrame:
    """Add a broadcast hint to a stored lookup table with a low-cardinality key, if it is small."""
    return broadcast(table) if is_small(table) else table


def hot_keys(df: DataFrame, key: str) -> list:
    """Estimate the hot values of ``key`` from a small sample of that column.

    The estimate only affects the query plan, never the result.
    """
    if is_small(df):
        return []
    fraction = min(1.0, _HOT_KEY_SAMPLE_ROWS / HOT_KEY_ROWS)
    counts_df = df.select(key).dropna().sample(fraction, seed=0).groupBy(key).count()
    return select_hot_keys(counts_df, key, "count", fraction)


def select_hot_keys(
    counts_df: DataFrame, key: str, size: str, fraction: float = 1.0
) -> list:
    """Return the hot ``key`` values, given row counts in ``size`` and the sampling ``fraction``."""
    hot_keys_df = counts_df.where(col(size) >= fraction * HOT_KEY_ROWS).orderBy(
        desc(size)
    )
    return [row[key] for row in hot_keys_df.select(key).take(MAX_HOT_KEYS)]


def salted_join(
    fact_df: DataFrame,
    lookup_df: DataFrame,
    key: str,
    hot: Sequence,
    how: str = "inner",
    *,
    spread_by: Sequence[str],
) -> DataFrame:
    """Join with salting to distribute fact rows with ``hot`` keys across all shuffle partitions.

    The salt combines a hash of the ``spread_by`` columns, which distributes co-located rows, with
    the input partition ID, which distributes identical rows. Both are stable across task retries.
    Only lookup rows with hot keys are replicated. Without hot keys this is a plain join, which can
    share its partitioning with upstream and downstream operations.
    """
    if not hot:
        return fact_df.join(lookup_df, key, how)
    num_salts = int(fact_df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    salts_per_key = when(col(key).isin(*hot), num_salts).otherwise(1)
    salt_col = unique_column_name(fact_df, "_salt")
    offset = pmod(xxhash64(*spread_by), num_salts)
    salted_df = fact_df.withColumn(
        salt_col, ((offset + spark_partition_id()) % salts_per_key).cast("int")
    )
    replicated_df = lookup_df.withColumn(
        salt_col, explode(sequence(lit(0), salts_per_key - 1))
    )
    return salted_df.join(replicated_df, [key, salt_col], how).drop(salt_col)


def look_up(
    fact_df: DataFrame,
    lookup_df: DataFrame,
    key: str,
    how: str = "inner",
    *,
    spread_by: Sequence[str],
) -> DataFrame:
    """Run a :func:`salted_join` with hot keys sampled from ``fact_df``, costing one extra scan."""
    return salted_join(
        fact_df, lookup_df, key, hot_keys(fact_df, key), how, spread_by=spread_by
    )
