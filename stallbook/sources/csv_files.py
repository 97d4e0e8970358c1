"""Read CSV files with headers into raw records.

A file's first line is its header, which also determines whether lines end in CRLF. A record ends at
a line feed outside a quoted field. A quote that is never properly closed corrupts only its own
line. Records can have any length and do not depend on how the files are split.

Spark's ``multiLine`` option would read each file in a single task, so files are read as lines
instead. One scan computes quote-state markers per line, and those markers alone, without the text,
identify the lines that belong to multi-line records. Only those lines are regrouped.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_join,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    concat,
    count_if,
    decode,
    desc,
    element_at,
    encode,
    explode,
    expr,
    inline,
    lag,
    last,
    lit,
    max_by,
    min_by,
    monotonically_increasing_id,
    regexp_replace,
    sequence,
    sort_array,
    struct,
    try_validate_utf8,
    when,
)

from stallbook.functions.frames import create_literal_df
from stallbook.schema import TableSpec
from stallbook.sources.files import FileInfo, escape_glob
from stallbook.sources.records import QUOTED_TEXT, RECORD_DDL
from stallbook.sources.workspace import materialize

# Quote state is tracked in chunks of at most this many lines, even in a non-splittable file.
CHUNK_LINES = 100_000

_CHUNK_KEYS = ["file", "block", "part"]
_RECORD_DDL = RECORD_DDL.replace(
    "bigint", "struct<file string, block bigint, line bigint>"
)

# Record splitting decodes one character per byte, preserving invalid bytes for the parser to reject.
_BYTE_ENCODING = "iso-8859-1"
_BYTE_ORDER_MARK = r"\A\xEF\xBB\xBF"

_FIELD_PATTERN = rf'(?:"{QUOTED_TEXT}"|(?!")[^,]*+)'
_ENDS_OUTSIDE_QUOTES = rf"\A{_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+\r?\z"
_ENDS_INSIDE_QUOTES = rf'\A(?:{_FIELD_PATTERN},)*+"{QUOTED_TEXT}\z'


def read_csv_records(
    spark: SparkSession, files: Sequence[FileInfo], spec: TableSpec
) -> DataFrame:
    """Read the raw records from one table's files.

    ``record_id`` is a struct that identifies the file and sorts in delivery order.
    """
    if not files:
        return create_literal_df(spark, [], _RECORD_DDL)
    lines = _read_numbered_lines(spark, files)
    chunks = materialize(_summarize_chunks(lines), "csv-chunks")
    headers = _extract_headers(chunks)
    records = lines
    if not chunks.where(array_contains("marks.opens", True)).isEmpty():
        line_map = materialize(
            _map_lines_to_records(chunks, _find_record_boundaries(chunks, headers)),
            "csv-pieces",
        )
        single_line_records = lines.join(line_map, "line", "left_anti")
        records = single_line_records.unionByName(
            _assemble_multiline_records(lines.join(line_map, "line"))
        )

    text = when(col("has_crlf"), regexp_replace("text", r"\r\z", "")).otherwise(
        col("text")
    )
    return (
        records.join(headers, "file")
        .where("line != header_at")
        .select(
            struct("file", "block", "line").alias("record_id"),
            lit(spec.name).alias("source_table"),
            "header_line",
            encode(text, _BYTE_ENCODING).alias("record_bytes"),
        )
    )


def _read_numbered_lines(spark: SparkSession, files: Sequence[FileInfo]) -> DataFrame:
    """Read all lines and assign unique ``line`` numbers that increase within each block."""
    scan = spark.read.text(
        [escape_glob(file.path) for file in files], lineSep="\n"
    ).select(
        col("_metadata.file_path").alias("file"),
        col("_metadata.file_block_start").alias("block"),
        monotonically_increasing_id().alias("line"),
        col("value").cast("binary").alias("text"),
    )
    # Each new plan could split the files differently. Reusing one RDD keeps line numbers stable.
    rdd_backed_jdf = spark._jsparkSession.createDataFrame(
        scan._jdf.rdd(), scan._jdf.schema()
    )
    return DataFrame(rdd_backed_jdf, spark).withColumn(
        "text", decode("text", _BYTE_ENCODING)
    )


def _summarize_chunks(lines: DataFrame) -> DataFrame:
    """Return each chunk's first and last line numbers and a marker per line containing a quote.

    A marker records whether the line ``opens`` a quoted field without closing it, and whether it
    ``continues`` or ``closes`` a record that an earlier line left open.
    """
    as_continuation = concat(lit('"'), "text")
    marker = struct(
        "line",
        col("text").rlike(_ENDS_INSIDE_QUOTES).alias("opens"),
        as_continuation.rlike(_ENDS_INSIDE_QUOTES).alias("continues"),
        as_continuation.rlike(_ENDS_OUTSIDE_QUOTES).alias("closes"),
    )
    return lines.groupBy(
        "file", "block", expr(f"line DIV {CHUNK_LINES}").alias("part")
    ).agg(
        F.min("line").alias("first"),
        F.max("line").alias("last"),
        min_by("text", when(col("block") == 0, col("line"))).alias("first_text"),
        collect_list(when(col("text").contains('"'), marker)).alias("marks"),
    )


def _extract_headers(chunks: DataFrame) -> DataFrame:
    """Return each file's header, stripped of its byte order mark, line ending and quotes."""
    raw_header = min_by("first_text", "first")
    header = regexp_replace(raw_header, rf'{_BYTE_ORDER_MARK}|"|\r\z', "")
    as_utf8 = try_validate_utf8(encode(header, _BYTE_ENCODING).cast("string"))
    return (
        chunks.where("block = 0")
        .groupBy("file")
        .agg(
            F.min("first").alias("header_at"),
            coalesce(as_utf8, header).alias("header_line"),
            raw_header.endswith("\r").alias("has_crlf"),
        )
    )


def _file_chunk_window() -> WindowSpec:
    return Window.partitionBy("file").orderBy("block", "part")


def _find_record_boundaries(chunks: DataFrame, headers: DataFrame) -> DataFrame:
    """Return each chunk's ``edges``: the lines that open or close a multi-line record.

    Quote state is computed within each chunk for both possible initial states. A pass over one row
    per chunk then resolves the actual initial state. An open record is abandoned when a line is not
    a valid continuation of it.
    """
    chunk_window = Window.partitionBy(_CHUNK_KEYS).orderBy("line")
    file_window = _file_chunk_window()
    transitions = {
        "open_after_closed": col("opens"),
        "open_after_open": expr("continues OR (opens AND NOT closes)"),
    }
    markers = chunks.join(headers, "file").select(
        *_CHUNK_KEYS, "header_at", inline("marks")
    )
    markers = _propagate_quote_state(
        markers.where("line != header_at").withColumns(transitions), chunk_window
    )
    end_states = markers.groupBy(_CHUNK_KEYS).agg(
        *(max_by(name, "line").alias(name) for name in transitions)
    )
    start_states = _propagate_quote_state(end_states, file_window).select(
        *_CHUNK_KEYS,
        lag("open_after_closed", default=False).over(file_window).alias("begins_open"),
    )
    is_open = expr("if(begins_open, open_after_open, open_after_closed)")
    return (
        markers.join(start_states, _CHUNK_KEYS)
        .withColumn(
            "was_open", coalesce(lag(is_open).over(chunk_window), "begins_open")
        )
        .withColumn("ends", expr("was_open AND closes"))
        .where("ends OR (opens AND NOT (was_open AND continues))")
        .groupBy(_CHUNK_KEYS)
        .agg(sort_array(collect_list(struct("line", "ends"))).alias("edges"))
    )


def _propagate_quote_state(transitions: DataFrame, window: WindowSpec) -> DataFrame:
    """Compose per-row quote-state transitions into cumulative transitions over ``window``.

    A transition keeps, flips or sets the state. The current state is therefore the one last set, or
    else the initial one, with all subsequent flips applied.
    """
    after_closed = col("open_after_closed")
    after_open = col("open_after_open")
    flip_parity = count_if(after_closed & ~after_open).over(window) % 2 == 1
    assigned_state = when(after_closed == after_open, after_closed != col("flipped"))
    last_assigned_state = last(assigned_state, ignorenulls=True).over(window)

    def resolve_state(begins_open: bool) -> Column:
        return coalesce(last_assigned_state, lit(begins_open)) != col("flipped")

    return (
        transitions.withColumn("flipped", flip_parity)
        .withColumns(
            {
                "open_after_closed": resolve_state(False),
                "open_after_open": resolve_state(True),
            }
        )
        .drop("flipped")
    )


def _map_lines_to_records(chunks: DataFrame, edges: DataFrame) -> DataFrame:
    """Map each ``line`` of a multi-line record to the line where its ``record`` starts.

    A record runs from one edge to the next if that is a closing edge, across any number of chunks.
    """
    reverse_window = Window.partitionBy("file").orderBy(desc("block"), desc("part"))

    def find_nearest_edge(window: WindowSpec, position: int) -> Column:
        preceding = window.rowsBetween(Window.unboundedPreceding, -1)
        return array(
            last(element_at("edges", position), ignorenulls=True).over(preceding)
        )

    def clamp_to_chunk(edge: str, fallback: str) -> Column:
        return expr(f"if({edge}.line BETWEEN first AND last, {edge}.line, {fallback})")

    chunk_edges = coalesce("edges", array())
    span_bounds = {
        "head": concat(find_nearest_edge(_file_chunk_window(), -1), chunk_edges),
        "tail": concat(chunk_edges, find_nearest_edge(reverse_window, 1)),
    }
    lines = sequence(clamp_to_chunk("head", "first"), clamp_to_chunk("tail", "last"))
    return (
        chunks.join(edges, _CHUNK_KEYS, "left")
        .withColumns(span_bounds)
        .select("first", "last", inline(arrays_zip(*span_bounds)))
        .where("tail.ends")
        .select(explode(lines).alias("line"), col("head.line").alias("record"))
    )


def _assemble_multiline_records(lines: DataFrame) -> DataFrame:
    sorted_lines = sort_array(collect_list(struct("block", "line", "text")))
    return lines.groupBy("file", col("record").alias("line")).agg(
        F.min("block").alias("block"),
        array_join(sorted_lines["text"], "\n").alias("text"),
    )
