"""End-to-end refresh job, from a CSV delivery to exported reports."""

from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from stallbook.functions.copies import deduplicate_with_counts
from stallbook.operators.facts import materialize_order_facts
from stallbook.plans.catalog import define_views
from stallbook.plans.concurrency import run_steps_concurrently
from stallbook.plans.exports import FULL_REPORT_SET, MONTHLY_REPORT, export_report_set
from stallbook.plans.loading import load_dataset
from stallbook.plans.publishing import run_core_analyses
from stallbook.schema import EXPECTED_ROWS
from stallbook.sources.deliveries import DeliverySource
from stallbook.sources.tables import KEYED_TABLES, Tables, replace_table, table_path
from stallbook.sources.workspace import new_temp_path


def with_duplicates_collapsed(tables: Tables) -> Tables:
    """Unchecked tables with their identical rows held once, so that joins cannot multiply them.

    The core analyses and the reports weigh such rows by their number. Other queries do not.
    """
    return tables.replace(
        **{name: deduplicate_with_counts(tables[name], name) for name in KEYED_TABLES}
    )


def full_refresh(
    spark: SparkSession,
    source: DeliverySource,
    output: str | None = None,
    *,
    expected: Mapping[str, int] = EXPECTED_ROWS,
    file_format: str = "parquet",
    now: datetime | None = None,
) -> DataFrame:
    """Load a delivery, validate it, run the analyses, define the views and export the reports.

    Writes ``tables/``, ``validation.parquet``, ``analyses/`` and ``reports/`` under ``output``. A
    row count that differs from ``expected`` does not fail the job. Returns the exported monthly
    report.
    """
    output = output or new_temp_path(spark, "refresh")
    validation = load_dataset(spark, source, f"{output}/tables", expected=expected)
    tables = Tables.from_folder(spark, f"{output}/tables", unique_keys=False)
    tables_with_facts, _, _ = run_steps_concurrently(
        spark,
        lambda: materialize_order_facts(with_duplicates_collapsed(tables)),
        lambda: replace_table(validation, table_path(output, "validation")),
        lambda: define_views(spark, tables),
    )
    reports_dir = f"{output}/reports"
    export, _ = run_steps_concurrently(
        spark,
        lambda: export_report_set(
            spark, tables_with_facts, FULL_REPORT_SET, reports_dir, file_format, now=now
        ),
        lambda: run_core_analyses(spark, tables_with_facts, f"{output}/analyses"),
    )
    if MONTHLY_REPORT not in export.datasets:
        raise RuntimeError(
            f"The monthly report failed; see {export.folder}/{MONTHLY_REPORT}."
        )
    return export.datasets[MONTHLY_REPORT]
