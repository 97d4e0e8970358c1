"""Stream a CSV delivery into the typed tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from stallbook.functions.frames import create_literal_df, union_all
from stallbook.plans.concurrency import run_concurrently
from stallbook.plans.loading import compute_table_stats, write_records
from stallbook.schema import TABLES
from stallbook.sources import files
from stallbook.sources.deliveries import RECORD_TABLE, CsvFolder, Delivery, RecordTable
from stallbook.sources.records import RECORD_DDL
from stallbook.sources.tables import manifest_path, table_path
from stallbook.sources.workspace import temporary_work
from stallbook.streaming.runner import StreamRun

_SUMMARY_DDL = (
    "table_name string, loaded_rows bigint, null_cells bigint, malformed_records bigint"
)


def _malformed_counts_path(output: str, batch_id: int) -> str:
    """Return the path of a batch's cumulative malformed record counts for tables seen so far."""
    return f"{output}/_tallies/{batch_id:010d}.json"


def _append_batch(
    spark: SparkSession, batch: Delivery, batch_id: int, output: str
) -> None:
    """Append a micro-batch to the tables. Per-batch partitions make replays idempotent."""

    def append_table(name: str) -> dict[str, int]:
        spec = TABLES[name]
        path = f"{table_path(output, name)}/batch={batch_id}"
        with temporary_work(spark):
            counts = write_records(batch.records(spec), spec, path)
        files.write_json(spark, manifest_path(output, name), {"batch": batch_id})
        return counts

    # The first batch creates every table, including those it has no records for.
    table_names = list(TABLES) if batch_id == 0 else batch.delivered_tables()
    malformed_counts = (
        files.read_json(spark, _malformed_counts_path(output, batch_id - 1)) or {}
    )
    for name, counts in zip(
        table_names, run_concurrently(spark, append_table, table_names)
    ):
        if counts["records"]:
            malformed_counts[name] = (
                malformed_counts.get(name, 0) + counts["malformed_records"]
            )
    files.write_json(spark, _malformed_counts_path(output, batch_id), malformed_counts)


def _build_load_summary(spark: SparkSession, output: str) -> DataFrame:
    count_files = files.list_names(
        spark, f"{files.escape_glob(output)}/_tallies/*.json"
    )
    malformed_counts = (
        files.read_json(spark, f"{output}/_tallies/{count_files[-1]}")
        if count_files
        else {}
    )
    table_stats = (
        compute_table_stats(spark, output, TABLES[name]).withColumn(
            "malformed_records", lit(count)
        )
        for name, count in malformed_counts.items()
    )
    return union_all([create_literal_df(spark, [], _SUMMARY_DDL), *table_stats])


def stream_csv_load(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    every: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Append incoming CSV records to the nine tables in ``output``, exactly once.

    Reads the ``csv_records`` table if ``source`` has one, otherwise its CSV files.
    Returns row, null cell and malformed record counts for each table that has received records.
    """
    run = StreamRun(spark, source, output, every, files_per_batch)
    has_record_table = files.exists(spark, table_path(source, RECORD_TABLE))

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        if has_record_table:
            delivery = RecordTable(batch)
        else:
            delivery = CsvFolder(spark, source, listing=files.collect_file_infos(batch))
        _append_batch(spark, delivery, batch_id, run.output)

    input_stream = (
        run.read(RECORD_TABLE, RECORD_DDL) if has_record_table else run.listing()
    )
    run.execute(input_stream.writeStream.foreachBatch(process_batch))
    return _build_load_summary(spark, run.output)
