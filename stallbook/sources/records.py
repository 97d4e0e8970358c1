"""Parse raw CSV records into typed rows.

A raw record is the bytes of one CSV row plus its file's header, as defined in ``RECORD_DDL``. The
format is stricter than Spark's CSV reader can be configured to enforce:

* Commas separate fields. A double-quoted field may contain commas, line feeds and doubled quotes.
  Backslashes, and quotes inside an unquoted field, are literal characters. Nothing is trimmed.
* Header names are trimmed, lowercased and used to map fields to columns. Missing columns are null,
  unknown names are ignored, and duplicate names resolve to the first occurrence.
* A record is malformed if it cannot be decoded, a quoted field is not closed properly, or its field
  count differs from its header's.
* A field that matches one of ``NULL_TOKENS`` is null, whether or not it is quoted.
* A number or timestamp that is invalid for its column type becomes null. Strings are not truncated.

Parsing uses only built-in row-level expressions, so it needs no shuffle and no Python worker.
"""

from pyspark.sql import DataFrame

from stallbook.functions.sql import literal
from stallbook.schema import TIMESTAMP, Field, TableSpec

RECORD_DDL = (
    "record_id bigint, source_table string, header_line string, record_bytes binary"
)
RECORD_COLUMNS = ["record_id", "source_table", "header_line", "record_bytes"]

NULL_TOKENS = ("", "NA", "N/A", "NULL", "null", "NaN")

# Use possessive quantifiers throughout to match in linear time and avoid deep recursion.
QUOTED_TEXT = r'(?:[^"]++|"")*+'
_FIELD_PATTERN = rf'(?:"{QUOTED_TEXT}"|(?!")[^,]*+)'
_WELL_QUOTED_PATTERN = rf"\A{_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+\z"

_PADDING_PATTERN = r"(?U)(?<![^,])\s++|\s++(?![^,])"
_TIMESTAMP_PATTERN = r"\A(?!0000)\d{4}-\d\d-\d\d( \d\d:\d\d:\d\d)?\z"
_DECIMAL_PATTERN = r"\A-?\d+(\.\d+)?\z"
_INTEGER_PATTERN = r"\A-?\d+(\.0+)?\z"


def normalize_names_sql(header: str) -> str:
    """Build SQL that trims and lowercases one or more comma-separated names."""
    return f"lower(regexp_replace({header}, {literal(_PADDING_PATTERN)}, ''))"


def cast_field_sql(field: Field) -> str:
    """Build SQL that casts a string column to its declared type; invalid values become null."""
    column = field.name
    if field.type == "string":
        return column
    if field.type == TIMESTAMP:
        pattern, cast_input = _TIMESTAMP_PATTERN, column
    elif field.type.startswith("decimal"):
        pattern, cast_input = _DECIMAL_PATTERN, column
    else:
        pattern = _INTEGER_PATTERN
        cast_input = f"substring_index({column}, '.', 1)"
    return f"CASE WHEN {column} RLIKE {literal(pattern)} THEN try_cast({cast_input} AS {field.type}) END"


def breaks_type(field: Field) -> str:
    """Build a SQL predicate for string values that violate the field's type or maximum length."""
    if field.max_length:
        return f"length({field.name}) > {field.max_length}"
    if field.type == "string":
        return "false"
    return f"({field.name} IS NOT NULL AND {cast_field_sql(field)} IS NULL)"


def parse_records(records: DataFrame, spec: TableSpec) -> DataFrame:
    """Parse raw records, adding a ``well_formed`` flag and one string column per table column."""
    decode_expr = (
        "try_validate_utf8(string(record_bytes))"
        if spec.encoding == "utf-8"
        else f"decode(record_bytes, {literal(spec.encoding)})"
    )
    fields_expr = f"""CASE WHEN NOT contains(text, '"') THEN split(text, ',')
                      WHEN text RLIKE {literal(_WELL_QUOTED_PATTERN)}
                      THEN regexp_extract_all(',' || text, {literal(f",({_FIELD_PATTERN})")}) END"""
    expected_header = literal(",".join(spec.columns))
    names_expr = f"if(header_line = {expected_header}, NULL, {normalize_names_sql('header_line')})"
    field_count_expr = f"coalesce(array_size(split(names, ',')), {len(spec.columns)})"
    extract_exprs = (
        f"get(fields, coalesce(find_in_set('{name}', names) - 1, {position})) AS {name}"
        for position, name in enumerate(spec.columns)
    )
    unquote_exprs = (
        f"""if(startswith({name}, '"'),
               replace(substr({name}, 2, length({name}) - 2), '""', '"'), {name}) AS {name}"""
        for name in spec.columns
    )
    null_tokens = ", ".join(map(literal, NULL_TOKENS))
    nullify_exprs = (
        f"if({name} IN ({null_tokens}), NULL, {name}) AS {name}"
        for name in spec.columns
    )
    return (
        records.selectExpr("*", f"{decode_expr} AS text")
        # The stack generator blocks predicate pushdown, which would split each record again.
        .selectExpr(
            *RECORD_COLUMNS, f"stack(1, {fields_expr}, {names_expr}) AS (fields, names)"
        )
        .selectExpr(
            *RECORD_COLUMNS,
            f"array_size(fields) <=> {field_count_expr} AS well_formed",
            *extract_exprs,
        )
        .selectExpr(*RECORD_COLUMNS, "well_formed", *unquote_exprs)
        .selectExpr(*RECORD_COLUMNS, "well_formed", *nullify_exprs)
    )


def build_cast_exprs(spec: TableSpec) -> list[str]:
    return [f"{cast_field_sql(field)} AS {field.name}" for field in spec.fields]


def cast_records(parsed_df: DataFrame, spec: TableSpec) -> DataFrame:
    """Cast the well-formed records from :func:`parse_records` to the table's schema."""
    return parsed_df.where("well_formed").selectExpr(*build_cast_exprs(spec))
