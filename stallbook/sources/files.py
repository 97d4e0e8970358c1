"""List and move files, and read and write small JSON documents, on any Hadoop file system."""

import json
import re
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession


class FileInfo(NamedTuple):
    path: str
    size: int
    modified: int


def resolve_hadoop_path(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for ``path``."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    return file_system.exists(hadoop_path)


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that ``path`` is matched literally."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


def _glob(spark: SparkSession, pattern: str):
    file_system, hadoop_path = resolve_hadoop_path(spark, pattern)
    return file_system.globStatus(hadoop_path) or ()


def list_files(spark: SparkSession, paths: Sequence[str]) -> list[FileInfo]:
    """Recursively list the files at or under ``paths`` with Spark, skipping empty and hidden ones."""
    reader = spark.read.format("binaryFile").option("recursiveFileLookup", True)
    return collect_file_infos(reader.load([escape_glob(path) for path in paths]))


def collect_file_infos(listing: DataFrame) -> list[FileInfo]:
    """Collect file metadata from a ``binaryFile`` source, sorted by path. No content is read."""
    rows = listing.selectExpr(
        "path", "length", "unix_millis(modificationTime)"
    ).collect()
    return sorted(FileInfo(*row) for row in rows)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the absolute path with its scheme, as it appears in file listings."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    return file_system.makeQualified(hadoop_path).toString()


def list_names(spark: SparkSession, pattern: str) -> list[str]:
    """Return the sorted names of the files and folders that match a glob pattern."""
    return sorted(status.getPath().getName() for status in _glob(spark, pattern))


def moves_without_copying(spark: SparkSession, path: str) -> bool:
    """Return whether a move at ``path`` is known to be a rename. Object stores copy instead."""
    file_system, _ = resolve_hadoop_path(spark, path)
    return file_system.getUri().getScheme() in ("file", "hdfs")


def move_data_files(spark: SparkSession, source: str, target: str) -> None:
    """Move files between folders on the same file system, skipping hidden and metadata files."""
    file_system, source_dir = resolve_hadoop_path(spark, source)
    for status in file_system.listStatus(source_dir):
        name = status.getPath().getName()
        if not name.startswith(("_", ".")):
            _, destination = resolve_hadoop_path(spark, f"{target}/{name}")
            if not file_system.rename(status.getPath(), destination):
                raise OSError(f"Could not move {name} from {source} to {target}.")


def write_json(spark: SparkSession, path: str, document: dict) -> None:
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    stream = file_system.create(hadoop_path, True)
    try:
        stream.write(json.dumps(document, indent=1).encode())
    finally:
        stream.close()


def read_json(spark: SparkSession, path: str) -> dict | None:
    """Read the JSON document at ``path``, or return None if it is missing or partially written."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    if not file_system.exists(hadoop_path):
        return None
    stream = file_system.open(hadoop_path)
    try:
        return json.loads(stream.readAllBytes())
    except json.JSONDecodeError:
        return None
    finally:
        stream.close()
