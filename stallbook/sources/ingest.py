"""Read individual tables and headers from a CSV delivery without persisting anything."""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, expr, posexplode, split

from stallbook.functions.sql import quote_identifier
from stallbook.schema import (
    GEOLOCATION,
    ORDER_HEADERS,
    ORDER_REVIEWS,
    TABLES,
    TIMESTAMP,
    Field,
)
from stallbook.sources.deliveries import DeliverySource, open_delivery
from stallbook.sources.records import (
    normalize_names_sql,
    parse_records,
    cast_records,
    cast_field_sql,
)


def csv_ingest(spark: SparkSession, source: DeliverySource, *, table: str) -> DataFrame:
    """Return one table's well-formed records as typed rows; invalid values become null."""
    spec = TABLES[table]
    return cast_records(
        parse_records(open_delivery(spark, source).records(spec), spec), spec
    )


def csv_ingest_reviews(spark: SparkSession, source: DeliverySource) -> DataFrame:
    """Read the delivery's reviews as Latin-1, preserving multi-line comments."""
    return csv_ingest(spark, source, table=ORDER_REVIEWS.name)


def csv_ingest_geolocation(spark: SparkSession, source: DeliverySource) -> DataFrame:
    """Read the delivery's geolocation rows, preserving leading zeros and eight decimal places."""
    return csv_ingest(spark, source, table=GEOLOCATION.name)


def with_timestamps(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Parse string columns as timestamps without a time zone, ignoring missing columns.

    Anything other than a valid ``yyyy-MM-dd HH:mm:ss`` or ``yyyy-MM-dd`` becomes null.
    """
    existing_columns = [name for name in columns if name in df.columns]
    return df.withColumns(
        {
            name: expr(cast_field_sql(Field(quote_identifier(name), TIMESTAMP)))
            for name in existing_columns
        }
    )


def coerce_timestamps(spark: SparkSession, source: DeliverySource) -> DataFrame:
    """Read orders and parse their five timestamp columns; invalid timestamps become null."""
    spec = ORDER_HEADERS
    orders = parse_records(open_delivery(spark, source).records(spec), spec)
    timestamp_columns = [field.name for field in spec.fields if field.type == TIMESTAMP]
    return with_timestamps(
        orders.where("well_formed").select(spec.columns), timestamp_columns
    )


def with_normalized_names(df: DataFrame) -> DataFrame:
    """Trim and lowercase all column names."""
    return df.toDF(*(name.strip().lower() for name in df.columns))


def normalize_columns(spark: SparkSession, source: DeliverySource) -> DataFrame:
    """Return every header variant in a delivery, with the normalized name at each position."""
    return (
        open_delivery(spark, source)
        .all_records()
        .groupBy("source_table", "header_line")
        .agg(count("*").alias("record_count"))
        .select("*", posexplode(split("header_line", ",")).alias("index", "raw_name"))
        .selectExpr(
            "source_table",
            "header_line",
            "index + 1 AS position",
            "raw_name",
            f"{normalize_names_sql('raw_name')} AS column_name",
            "record_count",
        )
    )
