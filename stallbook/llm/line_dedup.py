"""Removing lines that repeat an earlier line exactly or nearly, in built-in expressions only."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_size,
    coalesce,
    col,
    collect_list,
    concat,
    lit,
    monotonically_increasing_id,
    posexplode_outer,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
)

from stallbook.llm.documents import (
    DOC_KEY_COLUMNS,
    WORD_PATTERN,
    attach,
    bind,
    document_key,
)
from stallbook.llm.edit_join import find_near_duplicate_lines
from stallbook.llm.storage import scratch_tables, stored


def remove_repeated_lines(
    docs: DataFrame,
    max_edits: int = 2,
    chars_per_edit: int = 10,
    bucket_lines: int = 128,
) -> DataFrame:
    """Remove from ``text`` each line that equals any earlier line, or nearly does.

    Two lines may differ by one edit per ``chars_per_edit`` characters of the longer one, up to
    ``max_edits``. So the shortest lines must be equal, and "no" is not taken for a copy of "go".

    Lines end at line feeds, and are ordered by document and then by position. They are judged on
    the input, so an earlier line counts even if it goes itself. Blank lines are left alone.
    ``n_lines`` counts all other lines and ``n_removed`` those that went.

    A null text stays null and an empty one empty, both with counts of 0. Repeated rows are one
    document and get the same text. Different texts under one id are ordered by their hash. Lines of
    any length are compared whole. No rows give no rows. ``bucket_lines`` affects only the plan.
    """
    if max_edits < 0 or chars_per_edit < 1:
        raise ValueError("max_edits must be at least 0, and chars_per_edit at least 1.")

    def is_compared(line: Column) -> Column:
        return line.rlike(WORD_PATTERN)

    occurrences = docs.select(
        *document_key(), split("text", "\n").alias("lines")
    ).select(*DOC_KEY_COLUMNS, posexplode_outer("lines").alias("number", "line"))
    firsts = (
        occurrences.where(is_compared(col("line")))
        .groupBy("line")
        .agg(F.min(struct(*DOC_KEY_COLUMNS, "number")).alias("place"))
        .withColumn("line_id", monotonically_increasing_id())
    )
    with scratch_tables() as store:
        lines = store(firsts, "distinct-lines")
        later = find_near_duplicate_lines(
            lines, max_edits, bucket_lines, store, chars_per_edit
        )
        repeats = store(later.select("place.*").distinct(), "near-repeats")
        originals = lines.select("place.*").join(repeats, repeats.columns, "left_anti")
        numbers = originals.groupBy(*DOC_KEY_COLUMNS).agg(
            collect_list("number").alias("numbers")
        )
        kept = stored(numbers, "kept-lines")

    def rebuild(lines: Column, originals: Column) -> Column:
        def with_exempt(exempt: Column) -> Column:
            remaining = transform(
                sort_array(concat(originals, exempt)), lambda at: lines[at]
            )
            compared = coalesce(array_size(lines) - array_size(exempt), lit(0)).cast(
                "long"
            )
            return struct(
                array_join(remaining, "\n").alias("text"),
                compared.alias("n_lines"),
                (compared - size(originals)).alias("n_removed"),
            )

        exempt = transform(lines, lambda line, number: when(~is_compared(line), number))
        return bind(F.filter(exempt, lambda number: number.isNotNull()), with_exempt)

    def result(found: Column) -> Column:
        originals = coalesce(found["numbers"], array())
        return bind(split("text", "\n"), lambda lines: rebuild(lines, originals))

    return attach(docs, kept, result)
