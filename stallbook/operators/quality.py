"""Data quality checks for the types, keys and constraints declared in the schema.

Each check returns one row per rule, with zero violations if it passes. Violations never fail a job.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, isnotnull

from stallbook.functions.frames import aggregate_summaries, union_all
from stallbook.functions.orders import (
    APPROVED,
    DELIVERED,
    ESTIMATED,
    PURCHASED,
    SHIPPED,
)
from stallbook.functions.sql import literal
from stallbook.schema import EXPECTED_ROWS, TABLES, Field, TableSpec
from stallbook.sources.deliveries import DeliverySource, open_delivery
from stallbook.sources.records import breaks_type, parse_records
from stallbook.sources.tables import Source, Tables, open_tables

# Pairs of order timestamp columns where the first must not be later than the second.
ORDERED_TIMESTAMP_PAIRS = (
    (PURCHASED, APPROVED),
    (APPROVED, SHIPPED),
    (SHIPPED, DELIVERED),
    (PURCHASED, DELIVERED),
    (PURCHASED, ESTIMATED),
)


def value_rules(field: Field) -> dict[str, str]:
    """Map each of a column's rule names to a SQL predicate that is true for a violation."""
    rules = {}
    if field.required:
        rules["not_null"] = f"{field.name} IS NULL"
    if field.bounds:
        lower_bound, upper_bound = field.bounds
        rules["range"] = f"{field.name} NOT BETWEEN {lower_bound} AND {upper_bound}"
    return rules


def check_types(spark: SparkSession, source: DeliverySource) -> DataFrame:
    """Count the raw input values that violate each column's type, precision or length."""
    delivery = open_delivery(spark, source)

    def check_table(spec: TableSpec) -> DataFrame:
        return aggregate_summaries(
            parse_records(delivery.records(spec), spec).where("well_formed"),
            (
                {
                    "table_name": literal(spec.name),
                    "column_name": literal(field.name),
                    "checked_values": f"count({field.name})",
                    "violations": f"count_if({breaks_type(field)})",
                }
                for field in spec.fields
            ),
        )

    return union_all(map(check_table, TABLES.values()))


def check_values(spark: SparkSession, source: Source) -> DataFrame:
    """Count violations of each NOT NULL constraint and of the review score range."""
    tables = open_tables(spark, source)

    def check_table(spec: TableSpec) -> DataFrame:
        return aggregate_summaries(
            tables[spec.name],
            (
                {
                    "table_name": literal(spec.name),
                    "column_name": literal(field.name),
                    "rule": literal(rule),
                    "violations": f"count_if({violation_predicate})",
                }
                for field in spec.fields
                for rule, violation_predicate in value_rules(field).items()
            ),
        )

    return union_all(map(check_table, TABLES.values()))


def check_order_timeline(spark: SparkSession, source: Source) -> DataFrame:
    """Count orders with out-of-sequence timestamps, which cause negative durations downstream."""
    return aggregate_summaries(
        open_tables(spark, source).order_headers,
        (
            {
                "earlier_column": literal(earlier),
                "later_column": literal(later),
                "checked_orders": f"count({earlier}, {later})",
                "violations": f"count_if({later} < {earlier})",
            }
            for earlier, later in ORDERED_TIMESTAMP_PAIRS
        ),
    )


def check_primary_keys(spark: SparkSession, source: Source) -> DataFrame:
    """Count null-key rows, duplicate keys and excess duplicate rows for each primary key."""
    tables = open_tables(spark, source)

    def check_table(spec: TableSpec) -> DataFrame:
        has_null_key = (
            "(" + " OR ".join(f"{column} IS NULL" for column in spec.key) + ")"
        )
        return (
            tables[spec.name]
            .groupBy(*spec.key)
            .agg(count("*").alias("copies"))
            .selectExpr(
                f"{literal(spec.name)} AS table_name",
                f"{literal(','.join(spec.key))} AS key_columns",
                f"zeroifnull(sum(if({has_null_key}, copies, 0))) AS null_key_rows",
                f"count_if(NOT {has_null_key} AND copies > 1) AS duplicate_keys",
                f"zeroifnull(sum(if({has_null_key}, 0, copies - 1))) AS surplus_rows",
            )
        )

    return union_all(check_table(spec) for spec in TABLES.values() if spec.key)


def _check_foreign_key(tables: Tables, spec: TableSpec, field: Field) -> DataFrame:
    """Count the orphan rows and keys for one foreign key.

    Rows are aggregated by key before the anti join, so a skewed key is looked up only once.
    """
    return (
        tables[spec.name]
        .where(isnotnull(field.name))
        .groupBy(field.name)
        .agg(count("*").alias("uses"))
        .join(tables[field.parent], field.name, "left_anti")
        .selectExpr(
            f"{literal(spec.name)} AS table_name",
            f"{literal(field.name)} AS column_name",
            f"{literal(field.parent)} AS parent_table",
            "zeroifnull(sum(uses)) AS orphan_rows",
            "count(*) AS orphan_keys",
        )
    )


def check_foreign_keys(spark: SparkSession, source: Source) -> DataFrame:
    """Count the rows and distinct values of each foreign key that have no matching parent row."""
    tables = open_tables(spark, source)
    return union_all(
        _check_foreign_key(tables, spec, field)
        for spec in TABLES.values()
        for field in spec.foreign_keys
    )


def validate_row_counts(
    spark: SparkSession, source: Source, *, expected: Mapping[str, int] = EXPECTED_ROWS
) -> DataFrame:
    """Compare each table's row count with its ``expected`` count."""
    tables = open_tables(spark, source)
    return union_all(
        tables[name].selectExpr(
            f"{literal(name)} AS table_name",
            f"{expected_count:d}L AS expected_rows",
            "count(*) AS actual_rows",
            f"count(*) = {expected_count:d}L AS count_ok",
        )
        for name, expected_count in expected.items()
    )
