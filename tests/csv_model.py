"""Pure Python, character-by-character reference implementation for testing the Spark CSV parser."""

import re
from datetime import datetime
from decimal import ROUND_HALF_UP, Context, Decimal

import pyarrow.parquet as pq

from stallbook.schema import TABLES, TIMESTAMP

NULL_TOKENS = {"", "NA", "N/A", "NULL", "null", "NaN"}


def split(text):
    """Split a CSV record into fields, or return None if its quoting is invalid."""
    fields, state = [""], "start"
    for char in text:
        if state == "quoted":
            if char == '"':
                state = "after quote"
            else:
                fields[-1] += char
        elif char == ",":
            fields.append("")
            state = "start"
        elif state == "after quote":
            if char != '"':
                return None
            fields[-1] += char
            state = "quoted"
        elif state == "start" and char == '"':
            state = "quoted"
        else:
            fields[-1] += char
            state = "plain"
    return None if state == "quoted" else fields


def assemble_records(lines):
    """Group lines into CSV records. A line that starts no valid record becomes its own record."""
    records, start = [], 0
    while start < len(lines):
        ends = range(start + 1, len(lines) + 1)
        end = next(
            (end for end in ends if split("\n".join(lines[start:end]))), start + 1
        )
        records.append("\n".join(lines[start:end]))
        start = end
    return records


def parse_record(spec, header, data):
    """Parse a record into raw strings keyed by column, or return None if it is malformed."""
    try:
        fields = split(data.decode(spec.encoding))
    except UnicodeDecodeError:
        return None
    names = [name.strip().lower() for name in header.split(",")]
    if fields is None or len(fields) != len(names):
        return None
    raw_values = {
        name: fields[names.index(name)] if name in names else ""
        for name in spec.columns
    }
    return {
        name: None if text in NULL_TOKENS else text for name, text in raw_values.items()
    }


def value(field, text):
    if text is None or field.type == "string":
        return text
    if field.type == TIMESTAMP:
        if not re.fullmatch(
            r"\d{4}-\d\d-\d\d( ([01]\d|2[0-3]):\d\d:\d\d)?", text, re.ASCII
        ):
            return None
        try:
            return datetime.fromisoformat(text)
        except ValueError:
            return None
    if not re.fullmatch(r"-?\d+(\.\d+)?", text, re.ASCII):
        return None
    number = Decimal(text)
    if field.type.startswith("decimal"):
        precision, scale = map(int, re.findall(r"\d+", field.type))
        number = number.quantize(
            Decimal(10) ** -scale, ROUND_HALF_UP, Context(prec=500)
        )
        return number if abs(number) < 10 ** (precision - scale) else None
    limit = 2**15 if field.type == "smallint" else 2**31
    return int(number) if number == int(number) and -limit <= number < limit else None


def violates_type(field, text):
    if text is None:
        return False
    return value(field, text) is None or len(text) > (field.max_length or len(text))


def read_records(data_dir):
    rows = pq.read_table(f"{data_dir}/csv_records.parquet").to_pylist()
    return [tuple(row.values()) for row in rows]


def parse_table_records(records, spec):
    """Parse the table's records into raw strings keyed by column, with None for malformed ones."""
    return [
        parse_record(spec, header, data)
        for _, table, header, data in records
        if table == spec.name
    ]


def cast_row(spec, row):
    return tuple(value(field, row[field.name]) for field in spec.fields)


def expected_table_rows(records, spec):
    return [cast_row(spec, row) for row in parse_table_records(records, spec) if row]


def expected_table_stats(records, spec):
    """Return a table's expected counts of rows, null cells and malformed records."""
    rows = expected_table_rows(records, spec)
    return (
        len(rows),
        sum(row.count(None) for row in rows),
        parse_table_records(records, spec).count(None),
    )


def outcomes(records):
    """Validate records sequentially and return the quarantine outcome for each record ID."""
    result = {}
    accepted_keys = {name: set() for name in TABLES}
    for spec in TABLES.values():
        seen_keys = set()
        for record_id, _, header, data in sorted(
            r for r in records if r[1] == spec.name
        ):
            result[record_id] = _classify_record(
                spec, parse_record(spec, header, data), seen_keys, accepted_keys
            )
    return result


def _classify_record(spec, row, seen_keys, accepted_keys):
    if row is None:
        return "malformed"
    if any(violates_type(field, row[field.name]) for field in spec.fields):
        return "bad_type"
    values = dict(zip(spec.columns, cast_row(spec, row)))
    if any(field.required and values[field.name] is None for field in spec.fields):
        return "missing_value"
    if not 1 <= values.get("review_score", 1) <= 5:
        return "bad_score"
    key = tuple(values[column] for column in spec.key)
    if key and key in seen_keys:
        return "duplicate_key"
    seen_keys.add(key)
    if any(
        (values[field.name],) not in accepted_keys[field.parent]
        for field in spec.foreign_keys
    ):
        return "orphan"
    accepted_keys[spec.name].add(key)
    return "accepted"
