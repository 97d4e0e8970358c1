"""Banded bit-parallel edit distance as a column expression."""

from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    ceil,
    get,
    getbit,
    least,
    lit,
    log2,
    reverse,
    sequence,
    shiftleft,
    shiftright,
    size,
    split,
    substr,
    substring,
    transform,
    when,
)

from stallbook.llm.documents import bind

# The band of 2 * max_edits + 1 diagonals has to fit in one 64-bit integer.
MAX_EDITS = 31


def common_prefix_length(left: Column, right: Column) -> Column:
    """Return the length of the longest common prefix of two strings, using binary search."""
    min_length = least(F.length(left), F.length(right))
    exponents = sequence(ceil(log2(min_length + 1)), lit(0), lit(-1))
    steps = transform(exponents, lambda exponent: F.pow(2, exponent).cast("int"))

    def extend_prefix(length: Column, step: Column) -> Column:
        is_match = substring(left, length + 1, step) == substring(
            right, length + 1, step
        )
        return when(is_match, length + step).otherwise(length)

    return least(aggregate(steps, lit(0), extend_prefix), min_length)


def within_edits(
    left: Column, right: Column, max_edits: int, threshold: Column | None = None
) -> Column:
    """Check whether the Levenshtein distance between two strings is at most ``max_edits``.

    ``threshold`` sets an optional per-row limit, from 0 to ``max_edits``.
    Common prefixes and suffixes do not affect the distance and are stripped first.
    """
    if not 0 <= max_edits <= MAX_EDITS:
        raise ValueError(f"max_edits must be between 0 and {MAX_EDITS}.")
    stripped = bind(
        bind(array(left, right), _strip_prefix_and_reverse), _strip_prefix_and_reverse
    )
    characters = transform(
        stripped, lambda text: F.slice(split(text, ""), 1, F.length(text))
    )
    threshold = lit(max_edits) if threshold is None else threshold
    is_match = bind(
        characters, lambda pair: _within_band(pair[0], pair[1], max_edits, threshold)
    )
    return when(
        F.abs(F.length(left) - F.length(right)) <= threshold, is_match
    ).otherwise(False)


def _strip_prefix_and_reverse(pair: Column) -> Column:
    return bind(
        common_prefix_length(pair[0], pair[1]),
        lambda length: transform(pair, lambda text: reverse(substr(text, length + 1))),
    )


def _within_band(
    left: Column, right: Column, max_edits: int, threshold: Column
) -> Column:
    """Run the Levenshtein automaton for ``left`` over ``right``, with all diagonals in parallel.

    The state holds one bit vector per edit count. After reading j characters of ``right``, bit d
    is set if that many edits can produce them from the first j + d - max_edits characters of
    ``left``.
    """

    def bitwise_or(*vectors: Column) -> Column:
        return reduce(lambda acc, x: acc.bitwiseOR(x), vectors)

    def advance_state(state: Column, match_mask: Column) -> Column:
        vectors = [state[0].bitwiseAND(match_mask)]
        for edits in range(1, max_edits + 1):
            matched = state[edits].bitwiseAND(match_mask)
            substituted = state[edits - 1]
            inserted = shiftright(substituted, 1)
            deleted = shiftleft(vectors[-1], 1)
            vectors.append(bitwise_or(matched, substituted, inserted, deleted))
        return array(*vectors)

    def consume_character(state: Column, position: Column) -> Column:
        character = right[position]
        bits = (
            when(
                get(left, position + bit - max_edits) == character, 1 << bit
            ).otherwise(0)
            for bit in range(2 * max_edits + 1)
        )
        next_state = bind(
            bitwise_or(*bits).cast("long"), lambda mask: advance_state(state, mask)
        )
        return when(state[max_edits] == 0, state).otherwise(next_state)

    initial_state = [((2 << edits) - 1) << max_edits for edits in range(max_edits + 1)]
    positions = transform(right, lambda _, position: position)
    state = aggregate(
        positions, lit(initial_state).cast("array<long>"), consume_character
    )
    return getbit(state[threshold], size(left) - size(right) + max_edits) == 1
