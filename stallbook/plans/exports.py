"""Export the full and daily sets of business reports.

An export is a timestamped folder with one dataset per report and a field/value ``README``
dataset of run metadata. A failed report is recorded and does not stop the others.
"""

import logging
from collections.abc import Mapping
from dataclasses import dataclass
from datetime import datetime
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from stallbook.functions.frames import create_literal_df
from stallbook.operators import (
    categories,
    delivery,
    freight,
    retention,
    reviews,
    rfm,
    sales,
    sellers,
)
from stallbook.operators.facts import materialize_order_facts
from stallbook.plans.concurrency import run_concurrently
from stallbook.sources.tables import Query, Source, open_tables
from stallbook.sources.workspace import new_temp_path

logger = logging.getLogger(__name__)

PROJECT = "Marketplace analytics"
DATASET = "Marketplace orders"
METADATA = "README"
MONTHLY_REPORT = "1_Monthly_GMV"

# Spreadsheet-compatible CSV options that preserve text exactly.
_FORMAT_OPTIONS = {
    "csv": {
        "header": True,
        "escape": '"',
        "multiLine": True,
        "ignoreLeadingWhiteSpace": False,
        "ignoreTrailingWhiteSpace": False,
    }
}


@dataclass(frozen=True)
class ReportSet:
    """A set of named reports. Runs with the same formatted ``stamp`` overwrite each other."""

    reports: Mapping[str, Query]
    stamp: str
    count_field: str


FULL_REPORT_SET = ReportSet(
    {
        MONTHLY_REPORT: sales.report_monthly_gmv,
        "2_Category_Revenue": categories.report_category_revenue,
        "3_Delivery_By_State": delivery.report_delivery_by_state,
        "4_Review_vs_Delay": reviews.report_review_by_delay,
        "5_Seller_Performance": sellers.report_seller_performance,
        "6_RFM_Segments": rfm.report_rfm_segments,
        "7_Customer_Retention": retention.report_customer_retention,
        "8_Freight_By_State": freight.report_freight_by_state,
    },
    stamp="%Y%m%d_%H%M",
    count_field="Queries",
)

DAILY_REPORT_SET = ReportSet(
    {
        MONTHLY_REPORT: sales.report_monthly_gmv,
        "2_Category_Revenue": categories.report_category_revenue,
        "3_Delivery_By_State": delivery.report_delivery_by_state,
        "4_Review_vs_Delay": reviews.report_review_by_delay_ranked,
        "5_Seller_Performance": sellers.report_seller_performance,
        "6_RFM_Segments": rfm.report_rfm_segments_by_day,
    },
    stamp="%Y%m%d",
    count_field="Total Queries",
)


class ReportResult(NamedTuple):
    report_name: str
    status: str
    row_count: int | None


@dataclass(frozen=True)
class ExportResult:
    """A completed export. ``datasets`` holds the metadata and each successful report, as written."""

    folder: str
    outcomes: list[ReportResult]
    datasets: dict[str, DataFrame]

    def summary(self, spark: SparkSession) -> DataFrame:
        ddl = "report_name string, status string, row_count bigint"
        return create_literal_df(spark, self.outcomes, ddl)


def export_report_set(
    spark: SparkSession,
    source: Source,
    edition: ReportSet,
    output: str | None = None,
    file_format: str = "parquet",
    author: str | None = None,
    now: datetime | None = None,
) -> ExportResult:
    """Write a report set and its metadata to a folder in ``output`` timestamped with ``now``."""
    tables = open_tables(spark, source)
    try:
        tables = materialize_order_facts(tables)
    except Exception:
        logger.exception(
            "The orders could not be joined ahead; each report tries on its own."
        )
    now = now or datetime.now()
    folder = f"{output or new_temp_path(spark, 'reports')}/analytics_{now.strftime(edition.stamp)}"
    options = _FORMAT_OPTIONS.get(file_format, {})
    datasets = {}

    def write_dataset(name: str, df: DataFrame) -> DataFrame:
        df.write.save(f"{folder}/{name}", file_format, "overwrite", **options)
        return spark.read.load(f"{folder}/{name}", file_format, df.schema, **options)

    def record_failure(name: str, error: Exception) -> None:
        """Overwrite the report with the error, so no stale results from an earlier run remain."""
        try:
            write_dataset(
                name, create_literal_df(spark, [(repr(error),)], "error string")
            )
        except Exception:
            logger.exception("The error of report %s could not be stored either.", name)

    def export_report(name: str) -> ReportResult:
        try:
            datasets[name] = write_dataset(name, edition.reports[name](spark, tables))
            return ReportResult(name, "ok", datasets[name].count())
        except Exception as error:
            logger.exception("Report %s failed.", name)
            record_failure(name, error)
            return ReportResult(name, "failed", None)

    outcomes = run_concurrently(spark, export_report, edition.reports)
    fields = {
        "Project": PROJECT,
        "Dataset": DATASET,
        "Generated": f"{now:%Y-%m-%d %H:%M}",
        edition.count_field: str(len(outcomes)),
    }
    if author:
        fields["Author"] = author
    for name, status, row_count in outcomes:
        fields[name] = status if row_count is None else f"{status}, {row_count} rows"
    metadata_df = create_literal_df(spark, fields.items(), "field string, value string")
    datasets[METADATA] = write_dataset(METADATA, metadata_df)
    return ExportResult(folder, outcomes, datasets)


def export_reports(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    *,
    file_format: str = "parquet",
    author: str | None = None,
    now: datetime | None = None,
) -> DataFrame:
    """Export the eight business reports, and return the status and row count of each."""
    result = export_report_set(
        spark, source, FULL_REPORT_SET, output, file_format, author, now
    )
    return result.summary(spark)


def export_reports_short(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    *,
    file_format: str = "parquet",
    author: str | None = None,
    now: datetime | None = None,
) -> DataFrame:
    """Export the six daily reports, overwriting any same-day export, and return their status.

    ``author`` defaults to the current Spark user.
    """
    author = author or spark.sparkContext.sparkUser()
    result = export_report_set(
        spark, source, DAILY_REPORT_SET, output, file_format, author, now
    )
    return result.summary(spark)


def export_manifest(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    *,
    author: str | None = None,
) -> DataFrame:
    """Export the eight business reports, and return the field/value metadata written with them."""
    return export_report_set(
        spark, source, FULL_REPORT_SET, output, author=author
    ).datasets[METADATA]
