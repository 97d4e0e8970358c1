"""Load a CSV delivery into the nine typed tables.

No constraints are enforced: every well-formed record becomes a row. Each loaded table gets a
manifest with a fingerprint of its source files, so an interrupted load can be resumed.
"""

import logging
from collections.abc import Collection, Mapping

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import col, count, count_if, lit

from stallbook.functions.frames import union_all
from stallbook.functions.orders import order_month
from stallbook.functions.sql import literal
from stallbook.operators.quality import validate_row_counts
from stallbook.plans.concurrency import run_concurrently
from stallbook.schema import EXPECTED_ROWS, ORDER_HEADERS, TABLES, TableSpec
from stallbook.sources import files
from stallbook.sources.deliveries import Delivery, DeliverySource, open_delivery
from stallbook.sources.records import parse_records, cast_records
from stallbook.sources.tables import (
    read_table,
    manifest_path,
    replace_table,
    table_path,
)
from stallbook.sources.workspace import new_temp_path, temporary_work

logger = logging.getLogger(__name__)


def write_records(records: DataFrame, spec: TableSpec, path: str) -> dict[str, int]:
    """Overwrite the table at ``path`` with typed records, and return total and malformed counts."""
    observation = Observation()
    parsed_df = parse_records(records, spec).observe(
        observation,
        count("*").alias("records"),
        count_if(~col("well_formed")).alias("malformed_records"),
    )
    replace_table(cast_records(parsed_df, spec), path)
    return observation.get


def compute_table_stats(spark: SparkSession, folder: str, spec: TableSpec) -> DataFrame:
    """Return a single row with a stored table's row count and null cell count."""
    null_count_sql = " + ".join(
        f"count(*) - count({column})" for column in spec.columns
    )
    return read_table(spark, folder, spec).selectExpr(
        f"{literal(spec.name)} AS table_name",
        "count(*) AS loaded_rows",
        f"{null_count_sql} AS null_cells",
    )


def load_table(
    spark: SparkSession, delivery: Delivery, spec: TableSpec, output: str
) -> dict:
    """Overwrite one table from the delivery, then write and return its manifest."""
    fingerprint = delivery.fingerprint(spec)
    with temporary_work(spark):
        counts = write_records(
            delivery.records(spec), spec, table_path(output, spec.name)
        )
    manifest = {"fingerprint": fingerprint, **counts}
    files.write_json(spark, manifest_path(output, spec.name), manifest)
    return manifest


def load_dataset(
    spark: SparkSession,
    source: DeliverySource,
    output: str | None = None,
    *,
    only: Collection[str] = tuple(TABLES),
    expected: Mapping[str, int] = EXPECTED_ROWS,
) -> DataFrame:
    """Overwrite the tables in ``output`` from a delivery, and validate their row counts.

    A table without records is created empty and reported as skipped. A row count that differs from
    ``expected`` is reported but does not fail the job.
    """
    delivery = open_delivery(spark, source)
    output = output or new_temp_path(spark, "tables")

    def load_and_summarize(name: str) -> DataFrame:
        manifest = load_table(spark, delivery, TABLES[name], output)
        status = "loaded" if manifest["records"] else "skipped"
        return compute_table_stats(spark, output, TABLES[name]).select(
            "table_name",
            lit(status).alias("status"),
            "loaded_rows",
            "null_cells",
            lit(manifest["malformed_records"]).cast("long").alias("malformed_records"),
            lit(expected.get(name)).cast("long").alias("expected_rows"),
        )

    summary_df = union_all(run_concurrently(spark, load_and_summarize, only))
    return summary_df.withColumn("count_ok", col("loaded_rows") == col("expected_rows"))


def load_partial_delivery(
    spark: SparkSession,
    source: DeliverySource,
    output: str,
    *,
    expected: Mapping[str, int] = EXPECTED_ROWS,
) -> DataFrame:
    """Overwrite only the tables in ``output`` that have records in the delivery.

    A table whose source files cannot be read is left unchanged and reported as failed. All nine row
    counts are validated against ``expected``, with the results written to ``validation.parquet``.
    """
    delivery = open_delivery(spark, source)

    def try_load_table(spec: TableSpec) -> tuple[str, int]:
        try:
            if delivery.has_records(spec):
                return (
                    "replaced",
                    load_table(spark, delivery, spec, output)["malformed_records"],
                )
        except Exception:
            logger.exception("The files of %s could not be loaded.", spec.name)
            return "failed", 0
        logger.warning("The delivery has no records for %s, which is kept.", spec.name)
        return "kept", 0

    def load_and_summarize(spec: TableSpec) -> DataFrame:
        rows_before = read_table(spark, output, spec).count()
        status, malformed_count = try_load_table(spec)
        return compute_table_stats(spark, output, spec).select(
            "table_name",
            lit(status).alias("status"),
            lit(rows_before).cast("long").alias("rows_before"),
            col("loaded_rows").alias("rows_after"),
            "null_cells",
            lit(malformed_count).cast("long").alias("malformed_records"),
        )

    summary_df = union_all(run_concurrently(spark, load_and_summarize, TABLES.values()))
    validation_df = validate_row_counts(spark, output, expected=expected)
    replace_table(validation_df, table_path(output, "validation"))
    return summary_df


def _get_manifest_if_complete(
    spark: SparkSession, delivery: Delivery, spec: TableSpec, output: str
) -> dict | None:
    """Return a table's manifest if it matches this delivery and the stored row count, else None."""
    manifest = files.read_json(spark, manifest_path(output, spec.name))
    if not manifest or manifest.get("fingerprint") != delivery.fingerprint(spec):
        return None
    expected_rows = manifest["records"] - manifest["malformed_records"]
    return (
        manifest if read_table(spark, output, spec).count() == expected_rows else None
    )


def load_resume(spark: SparkSession, source: DeliverySource, output: str) -> DataFrame:
    """Resume an interrupted load by reloading only the incomplete tables in ``output``.

    A table also counts as incomplete if it was loaded from different files or has since lost rows.
    """
    delivery = open_delivery(spark, source)

    def load_if_incomplete(spec: TableSpec) -> DataFrame:
        existing_manifest = _get_manifest_if_complete(spark, delivery, spec, output)
        manifest = existing_manifest or load_table(spark, delivery, spec, output)
        if not existing_manifest and not _get_manifest_if_complete(
            spark, delivery, spec, output
        ):
            raise RuntimeError(
                f"{spec.name} does not hold the rows that were written to it."
            )
        action = "kept" if existing_manifest else "loaded"
        return compute_table_stats(spark, output, spec).select(
            "table_name",
            lit(action if manifest["records"] else "skipped").alias("action"),
            col("loaded_rows").alias("final_rows"),
            "null_cells",
        )

    return union_all(run_concurrently(spark, load_if_incomplete, TABLES.values()))


def replace_orders_by_month(orders: DataFrame, path: str) -> DataFrame:
    """Overwrite the whole order table at ``path``, partitioned by purchase month, and return it."""
    orders_with_month_df = orders.select(*ORDER_HEADERS.columns, order_month())
    return replace_table(orders_with_month_df, path, partition_by=["order_month"])
