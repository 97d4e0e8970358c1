"""Intermediate results, kept in the shared folder that ``spark.checkpoint.dir`` names.

Each application has a subfolder of its own there, which can be expired once it has ended.
"""

import atexit
import shutil
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import cache

from pyspark.sql import DataFrame, SparkSession

from stallbook.session import is_local
from stallbook.sources.files import resolve_hadoop_path

_temporary_folders: ContextVar[list[str]] = ContextVar("temporary_folders")


def new_temp_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique temporary path accessible to all executors."""
    app_id = spark.sparkContext.applicationId
    return f"{_shared_root(spark)}/stallbook-{app_id}/{purpose}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame, purpose: str) -> DataFrame:
    """Compute ``rows`` once by writing them to Parquet and reading them back.

    Unlike a cache, the table survives executor loss. Spark also gets accurate size statistics, so
    it broadcasts the table when it is small and shuffles it otherwise.
    """
    folder = new_temp_path(rows.sparkSession, purpose)
    _temporary_folders.get([]).append(folder)
    return _write_and_read(rows, folder)


@contextmanager
def temporary_work(spark: SparkSession) -> Iterator[None]:
    """On exit, delete the tables that this thread materialized within the block."""
    folders = []
    token = _temporary_folders.set(folders)
    try:
        yield
    finally:
        _temporary_folders.reset(token)
        for folder in folders:
            _delete_folder(spark, folder)


@contextmanager
def temporary_table(rows: DataFrame, purpose: str) -> Iterator[DataFrame]:
    """Like :func:`materialize`, but delete the table on exit. Do not read it after the block."""
    folder = new_temp_path(rows.sparkSession, purpose)
    try:
        yield _write_and_read(rows, folder)
    finally:
        _delete_folder(rows.sparkSession, folder)


@contextmanager
def temporary_lookup(rows: DataFrame, key: str) -> Iterator[DataFrame]:
    """Yield a temporary table, bucketed and sorted by ``key`` to avoid shuffling it in joins."""
    spark = rows.sparkSession
    folder = new_temp_path(spark, "lookup")
    table_name = f"stallbook_lookup_{uuid.uuid4().hex}"
    num_buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    writer = (
        rows.repartition(num_buckets, key).write.bucketBy(num_buckets, key).sortBy(key)
    )
    try:
        writer.saveAsTable(table_name, format="parquet", path=folder)
        yield spark.table(table_name)
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")
        _delete_folder(spark, folder)


@contextmanager
def temporary_folder_in(
    spark: SparkSession, parent: str, purpose: str
) -> Iterator[str]:
    """Yield a unique temporary path for files that must be on the file system of ``parent``."""
    folder = f"{parent}/{purpose}-{uuid.uuid4().hex}"
    try:
        yield folder
    finally:
        _delete_folder(spark, folder)


def _delete_folder(spark: SparkSession, temp_folder: str) -> None:
    file_system, hadoop_path = resolve_hadoop_path(spark, temp_folder)
    file_system.delete(hadoop_path, True)


def _write_and_read(rows: DataFrame, folder: str) -> DataFrame:
    rows.write.parquet(folder)
    return rows.sparkSession.read.schema(rows.schema).parquet(folder)


def _shared_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not is_local(spark):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors share."
        )
    return _local_root()


@cache
def _local_root() -> str:
    """Return the local-mode fallback for the shared folder, deleted when the process exits."""
    folder = tempfile.mkdtemp(prefix="stallbook-")
    atexit.register(shutil.rmtree, folder, ignore_errors=True)
    return folder
