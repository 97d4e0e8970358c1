"""Exact quantile groups (SQL's ``ntile``) over any number of rows, without a global sort.

Spark's built-in ``ntile`` sorts all rows in one task. However, a row's tile depends only on how it
compares with the tile boundaries (the first row of each tile after the first), which can be found
with a selection algorithm (Floyd and Rivest, 1975). Each scan counts the rows below a bracket
around the target rank and samples the rows inside it, which yields a much narrower bracket. Once
the bracket is small enough to collect in full, the boundary is exact. Only counts and bounded
samples are shuffled, and the whole search is one lazy plan.
"""

import math
from collections.abc import Iterator, Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    collect_list,
    concat_ws,
    count_if,
    explode,
    lit,
    pmod,
    posexplode,
    raise_error,
    sequence,
    sort_array,
    struct,
    when,
    xxhash64,
)

from stallbook.sources.workspace import materialize

# Rows sampled per bracket and scan. Must be well above the square of _BRACKET_SIGMAS.
SAMPLE_ROWS = 100_000

# Bracket half-width in standard deviations around the expected position. The probability of
# missing the target row is below 1 in 10^13, and a miss always fails the query.
_BRACKET_SIGMAS = 8


def asc_sort_key(column: Column, *, nulls_first: bool = True) -> Column:
    """Return an ascending sort key for :func:`with_ntiles`: a non-null double, cheap to compare."""
    return coalesce(column.cast("double"), lit(-math.inf if nulls_first else math.inf))


def desc_sort_key(column: Column, *, nulls_first: bool = True) -> Column:
    return asc_sort_key(-column, nulls_first=nulls_first)


def string_sort_key(*columns: str) -> Column:
    """Return a tie-breaker that sorts by the given string columns in order, with nulls first."""
    return concat_ws("\0", *(coalesce(column, lit("")) for column in columns))


def with_ntiles(
    df: DataFrame,
    num_tiles: int,
    sort_keys: Mapping[str, Column],
    *,
    tie_break: Column,
    max_rows: int | None = None,
) -> DataFrame:
    """Add one ntile column per sort key, numbering equal-sized groups from 1 to ``num_tiles``.

    Sizes differ by at most one, larger groups first. ``tie_break`` must be unique and not null.
    ``max_rows`` is an optional upper bound on the row count; it sets the number of scans and does
    not affect the result. The input is materialized first because it is read more than once.
    """
    df = materialize(df, "ranking")
    if max_rows is None:
        max_rows = df.count()
    keyed_df = df.withColumns({**sort_keys, "_tie": tie_break})
    keys_df = keyed_df.select(
        posexplode(array(*sort_keys)).alias("ordering", "value"), "_tie"
    )
    boundaries_df = (
        _find_tile_boundaries(keys_df, num_tiles, max_rows)
        .groupBy()
        .pivot("ordering", list(range(len(sort_keys))))
        .agg(collect_list("start"))
        .toDF(*sort_keys)
    )

    def build_ntile_column(name: str) -> Column:
        precedes_exprs = (
            _precedes_sql(name, f"get(_starts.{name}, {i})")
            for i in range(num_tiles - 1)
        )
        return F.expr(
            " + ".join(["1", *(f"if(NOT {expr}, 1, 0)" for expr in precedes_exprs)])
        )

    return (
        keyed_df.withColumn("_starts", boundaries_df.select(struct("*")).scalar())
        .withColumns({name: build_ntile_column(name) for name in sort_keys})
        .drop("_starts", "_tie")
    )


def _precedes_sql(value: str, key: str, *, or_equals: bool = False) -> str:
    """Build a SQL predicate for ``value`` sorting before a sampled key; null if the key is null."""
    tie_operator = "<=" if or_equals else "<"
    return f"({value} < {key}.value OR ({value} = {key}.value AND _tie {tie_operator} {key}._tie))"


def _sampling_intervals(max_rows: int) -> Iterator[int]:
    """Yield each scan's sampling interval N (one in N rows is sampled). The last is always 1."""
    bracket_rows = max_rows
    while bracket_rows > SAMPLE_ROWS:
        interval = math.ceil(bracket_rows / SAMPLE_ROWS)
        yield interval
        bracket_rows = _BRACKET_SIGMAS * math.sqrt(bracket_rows * interval)
    yield 1


def _find_tile_boundaries(
    keys_df: DataFrame, num_tiles: int, max_rows: int
) -> DataFrame:
    """Return the starting key of every non-empty tile after the first, for each ordering."""
    first_interval, *remaining_intervals = _sampling_intervals(max_rows)
    rank_sql = f"tiles_before * (inside DIV {num_tiles}) + least(tiles_before, inside % {num_tiles})"
    brackets_df = (
        keys_df.groupBy("ordering")
        .agg(*_bracket_aggregates(lit(True), first_interval))
        .withColumn("tiles_before", explode(sequence(lit(1), lit(num_tiles))))
        .withColumn("rank", F.expr(rank_sql))
        .where("rank < inside")
    )
    for interval in remaining_intervals:
        # Safe to broadcast: there is one bracket per ordering and tile, regardless of row count.
        brackets_df = (
            keys_df.join(broadcast(_narrow_brackets(brackets_df)), "ordering")
            .where(f"high IS NULL OR {_precedes_sql('value', 'high', or_equals=True)}")
            .withColumn(
                "is_inside",
                F.expr(f"low IS NULL OR NOT {_precedes_sql('value', 'low')}"),
            )
            .groupBy("ordering", "rank")
            .agg(*_bracket_aggregates(col("is_inside"), interval))
        )
    boundary = F.expr("get(sample, try_cast(rank - below AS INT))")
    not_found_error = raise_error("The search for tile limits missed a row.")
    return brackets_df.select(
        "ordering", coalesce(boundary, not_found_error).alias("start")
    )


def _bracket_aggregates(is_inside: Column, interval: int) -> list[Column]:
    """Build the below/inside counts and a sorted sample for keys up to a bracket's upper bound."""
    is_sampled = pmod(xxhash64("_tie", lit(interval)), interval) == 0
    sample = collect_list(when(is_inside & is_sampled, struct("value", "_tie")))
    return [
        count_if(~is_inside).alias("below"),
        count_if(is_inside).alias("inside"),
        sort_array(sample).alias("sample"),
    ]


def _narrow_brackets(brackets_df: DataFrame) -> DataFrame:
    """Pick sampled keys that safely bound each target rank. A bound is null if no key qualifies."""
    expected_position = "try_divide(rank - below, inside) * size(sample)"
    margin = f"({_BRACKET_SIGMAS} * sqrt(size(sample)) / 2 + 2)"
    return brackets_df.selectExpr(
        "ordering",
        "rank",
        f"get(sample, int(floor({expected_position} - {margin}))) AS low",
        f"get(sample, int(ceil({expected_position} + {margin}))) AS high",
    )
