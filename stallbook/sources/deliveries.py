"""A delivery: one batch of raw CSV data for the nine tables, as files or as a table of records."""

import hashlib
import logging
import re
import uuid
from abc import ABC, abstractmethod
from collections.abc import Iterable, Mapping
from functools import cached_property
from os import PathLike
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from stallbook.functions.frames import union_all
from stallbook.schema import TABLES, TableSpec
from stallbook.sources.csv_files import read_csv_records
from stallbook.sources.files import (
    FileInfo,
    escape_glob,
    exists,
    list_files,
    qualify_path,
)
from stallbook.sources.records import RECORD_DDL
from stallbook.sources.tables import table_path

logger = logging.getLogger(__name__)

RECORD_TABLE = "csv_records"
CSV_SUFFIX = re.compile(
    r"\.(csv|txt)(\.(gz|bz2|deflate|lz4|snappy|zst))?\Z", re.IGNORECASE
)

# Maps each table to the regular expression that identifies its files by name.
FILE_NAME_PATTERNS = {name: name for name in TABLES} | {
    "order_headers": "order_headers|orders",
    "category_translation": "category_translation|category_name_translation",
}


class Delivery(ABC):
    """The raw records received for each table."""

    @abstractmethod
    def records(self, spec: TableSpec) -> DataFrame:
        """Return one table's raw records, or an empty DataFrame if it was not delivered."""

    @abstractmethod
    def all_records(self) -> DataFrame:
        """Return all raw records."""

    @abstractmethod
    def delivered_tables(self) -> list[str]:
        """Return the names of the tables present in the delivery."""

    @abstractmethod
    def fingerprint(self, spec: TableSpec) -> str:
        """Return a value that changes when a file of the table is added, removed or rewritten."""

    def has_records(self, spec: TableSpec) -> bool:
        return not self.records(spec).isEmpty()


def _fingerprint_files(files: Iterable[FileInfo]) -> str:
    return hashlib.sha256(repr(sorted(files)).encode()).hexdigest()


class CsvFolder(Delivery):
    """CSV files with headers, optionally compressed, at any depth under a folder.

    A file is assigned to a table by its outermost matching folder name, or else its file name. So
    ``CUSTOMERS.CSV``, ``2018_customers_export.csv.gz`` and ``customers/2018/07.csv`` all map to
    customers. Files that match no table or have another suffix, such as ``.csv.bak``, are logged
    and listed in ``unmatched``. ``names`` overrides entries of ``FILE_NAME_PATTERNS``. ``listing``
    restricts the delivery to the given files in the folder.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str | PathLike,
        names: Mapping[str, str] | None = None,
        listing: Iterable[FileInfo] | None = None,
    ):
        self._spark = spark
        self._names = {**FILE_NAME_PATTERNS, **(names or {})}
        self._files: dict[str, list[FileInfo]] = {}
        self.unmatched: list[str] = []
        root = qualify_path(spark, str(folder))
        if listing is None:
            listing = list_files(spark, [root]) if exists(spark, root) else []
        for file in listing:
            tables = map(self._table_of, file.path.removeprefix(root).split("/"))
            if table := CSV_SUFFIX.search(file.path) and next(
                filter(None, tables), None
            ):
                self._files.setdefault(table, []).append(file)
            else:
                logger.warning(
                    "%s is not a CSV file of any table, and is left out.", file.path
                )
                self.unmatched.append(file.path)

    def files(self, spec: TableSpec) -> list[FileInfo]:
        return self._files.get(spec.name, [])

    def records(self, spec: TableSpec) -> DataFrame:
        return read_csv_records(self._spark, self.files(spec), spec)

    def all_records(self) -> DataFrame:
        return union_all(map(self.records, TABLES.values()))

    def delivered_tables(self) -> list[str]:
        return list(self._files)

    def fingerprint(self, spec: TableSpec) -> str:
        return _fingerprint_files(self.files(spec))

    def has_records(self, spec: TableSpec) -> bool:
        """Return whether any file has a line beyond its header, without a full scan."""
        paths = [escape_glob(file.path) for file in self.files(spec)]
        if not paths:
            return False
        lines = self._spark.read.text(paths, lineSep="\n").select("_metadata.file_path")
        sample = lines.take(len(paths) + 1)
        return len(sample) > len(set(sample))

    def _table_of(self, path_segment: str) -> str | None:
        matches = [
            table
            for table, pattern in self._names.items()
            if re.search(
                rf"(?<![a-z])(?:{pattern})(?![a-z])", path_segment, re.IGNORECASE
            )
        ]
        if len(matches) > 1:
            raise ValueError(
                f"{path_segment} could hold {' or '.join(matches)}; give it a clear name."
            )
        return matches[0] if matches else None


class RecordTable(Delivery):
    """Raw records in a single DataFrame, where ``source_table`` identifies each record's table."""

    def __init__(self, records: DataFrame):
        self._records = records
        self._instance = uuid.uuid4().hex

    def records(self, spec: TableSpec) -> DataFrame:
        return self._records.where(col("source_table") == spec.name)

    def all_records(self) -> DataFrame:
        return self._records

    def delivered_tables(self) -> list[str]:
        known_tables = self._records.select("source_table").where(
            col("source_table").isin(*TABLES)
        )
        return [row.source_table for row in known_tables.distinct().collect()]

    def fingerprint(self, spec: TableSpec) -> str:
        return self._fingerprint

    @cached_property
    def _fingerprint(self) -> str:
        """Fingerprint the input files, falling back to a per-instance id if there are none."""
        paths = [unquote(url) for url in self._records.inputFiles()]
        return (
            _fingerprint_files(list_files(self._records.sparkSession, paths))
            if paths
            else self._instance
        )


DeliverySource = str | PathLike | Delivery


def open_delivery(spark: SparkSession, source: DeliverySource) -> Delivery:
    """The delivery in a folder: its ``csv_records.parquet`` if it has one, else its CSV files.

    A folder with neither is an error, so that a mistyped path cannot empty the tables.
    """
    if isinstance(source, Delivery):
        return source
    path = table_path(source, RECORD_TABLE)
    if exists(spark, path):
        return RecordTable(spark.read.schema(RECORD_DDL).parquet(path))
    folder = CsvFolder(spark, source)
    if not folder.delivered_tables():
        raise FileNotFoundError(f"There is no CSV file for any table in {source}.")
    return folder
