"""Load a CSV delivery and quarantine every record that violates a schema constraint.

A record's outcome is the first of these that applies:

* ``malformed``: it cannot be split into the fields listed in its header.
* ``bad_type``: a field is invalid for its type or exceeds its maximum length.
* ``missing_value``: a NOT NULL column is null.
* ``bad_score``: the review score is out of range.
* ``duplicate_key``: an earlier record that passed the checks above has the same primary key.
* ``orphan``: a foreign key matches no accepted record, so rejections cascade to child tables.
* ``accepted``.

Records are parsed once. Key checks then run on narrow rows and the rejections are materialized,
so the full records are shuffled only if there are too many rejections to broadcast.
"""

from collections.abc import Iterator, Mapping, Sequence
from graphlib import TopologicalSorter

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, isnull, lit

from stallbook.functions.frames import union_all
from stallbook.functions.labels import case_when
from stallbook.functions.skew import hot_keys, salted_join
from stallbook.operators.quality import value_rules
from stallbook.plans.concurrency import run_concurrently
from stallbook.schema import TABLES, TableSpec
from stallbook.sources.deliveries import DeliverySource, open_delivery
from stallbook.sources.records import (
    RECORD_COLUMNS,
    breaks_type,
    parse_records,
    build_cast_exprs,
)
from stallbook.sources.tables import replace_table, table_path
from stallbook.sources.workspace import materialize, new_temp_path

QUARANTINE_TABLE = "quarantine"


def _validate_records(records: DataFrame, spec: TableSpec) -> DataFrame:
    """Parse records into typed columns and set ``flaw`` to the first row-level error, if any."""

    def violation_sql(rule: str) -> str:
        conditions = (value_rules(field).get(rule) for field in spec.fields)
        return " OR ".join(filter(None, conditions)) or "false"

    string_fields = [field for field in spec.fields if field.type == "string"]
    cast_columns = [field.name for field in spec.fields if field.type != "string"]
    # A failed cast yields null, so comparing non-null counts detects it without parsing twice.
    non_null_count = " + ".join(
        ["0", *(f"int({name} IS NOT NULL)" for name in cast_columns)]
    )
    too_long = " OR ".join(map(breaks_type, string_fields))
    error_sql = f"""CASE WHEN NOT well_formed THEN 'malformed'
                    WHEN too_long OR {non_null_count} < given THEN 'bad_type'
                    WHEN {violation_sql("not_null")} THEN 'missing_value'
                    WHEN {violation_sql("range")} THEN 'bad_score' END"""
    pre_cast_checks = [
        "well_formed",
        f"{too_long} AS too_long",
        f"{non_null_count} AS given",
    ]
    return (
        parse_records(records, spec)
        .selectExpr(*RECORD_COLUMNS, *pre_cast_checks, *build_cast_exprs(spec))
        .selectExpr(*RECORD_COLUMNS, *spec.columns, f"{error_sql} AS flaw")
    )


def _flag_matches(
    df: DataFrame, lookup_df: DataFrame, key: str, flag_column: str, hot: Sequence = ()
) -> DataFrame:
    """Add a flag: true if ``lookup_df`` (unique on ``key``) has the row's key, otherwise null."""
    flags = lookup_df.select(key, lit(True).alias(flag_column))
    return salted_join(df, flags, key, hot, "left", spread_by=["record_id"])


class _DeliveryValidator:
    """Check primary and foreign keys after row-level validation and track rejections per table."""

    def __init__(self, validated_records: Mapping[str, DataFrame]):
        self._screened = validated_records
        self._rejections: dict[str, DataFrame] = {}

    def accepted(self, table: str) -> DataFrame:
        """Return the records that have passed every check so far."""
        valid_df = self._screened[table].where("flaw IS NULL")
        if table not in self._rejections:
            return valid_df
        return valid_df.join(self._rejections[table], "record_id", "left_anti")

    def check_keys(self, spec: TableSpec) -> None:
        """Find a table's duplicate keys and orphans. Its parent tables must be checked first."""
        candidates = self.accepted(spec.name)
        # Join first occurrences back on record_id so a heavily duplicated key cannot skew the join.
        first_records = candidates.groupBy(*spec.key).agg(
            F.min("record_id").alias("record_id")
        )
        df = _flag_matches(candidates, first_records, "record_id", "is_first")
        error_cases = [(isnull("is_first"), "duplicate_key")]
        for field in spec.foreign_keys:
            flag_column = f"in_{field.parent}"
            hot = hot_keys(self._screened[spec.name], field.name)
            df = _flag_matches(
                df, self.accepted(field.parent), field.name, flag_column, hot
            )
            error_cases.append((isnull(flag_column), "orphan"))
        rejections = df.select(
            "record_id", case_when(error_cases).alias("key_flaw")
        ).dropna()
        self._rejections[spec.name] = materialize(rejections, "rejections")

    def outcomes(self) -> DataFrame:
        """Return every raw record with its outcome."""
        validated_dfs = self._screened.values()
        records = union_all(df.select(*RECORD_COLUMNS, "flaw") for df in validated_dfs)
        outcome = coalesce("flaw", "key_flaw", lit("accepted")).alias("outcome")
        joined_df = records.join(
            union_all(self._rejections.values()), "record_id", "left"
        )
        return joined_df.select(*RECORD_COLUMNS, outcome)


def _group_tables_by_dependency_level() -> Iterator[list[TableSpec]]:
    """Yield groups of tables in topological order, each depending only on earlier groups."""
    sorter = TopologicalSorter(
        {
            name: {field.parent for field in spec.foreign_keys}
            for name, spec in TABLES.items()
        }
    )
    sorter.prepare()
    while ready := sorter.get_ready():
        yield [TABLES[name] for name in ready]
        sorter.done(*ready)


def load_with_quarantine(
    spark: SparkSession, source: DeliverySource, output: str | None = None
) -> DataFrame:
    """Load valid records, quarantine the rest, and return the outcome of each record.

    Writes the nine tables to ``output``, along with ``quarantine.parquet``, which holds the
    unmodified rejected records and their outcomes. A rerun overwrites all ten.
    """
    delivery = open_delivery(spark, source)
    output = output or new_temp_path(spark, "tables")

    def validate_table(spec: TableSpec) -> tuple[str, DataFrame]:
        return spec.name, materialize(
            _validate_records(delivery.records(spec), spec), "screened"
        )

    validator = _DeliveryValidator(
        dict(run_concurrently(spark, validate_table, TABLES.values()))
    )
    for level in _group_tables_by_dependency_level():
        run_concurrently(
            spark, validator.check_keys, [spec for spec in level if spec.key]
        )

    outcomes = validator.outcomes()
    results = {
        name: validator.accepted(name).select(TABLES[name].columns) for name in TABLES
    }
    results[QUARANTINE_TABLE] = outcomes.where("outcome != 'accepted'")
    run_concurrently(
        spark,
        lambda name: replace_table(results[name], table_path(output, name)),
        results,
    )
    return outcomes.select("record_id", "source_table", "outcome")
