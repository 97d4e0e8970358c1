"""Run Python functions over text on the executors in chunks of bounded size."""

import io
import zipfile
from collections.abc import Callable, Iterator, Sequence
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import from_arrow_schema, to_arrow_type
from pyspark.sql.types import DataType

from stallbook.llm.documents import text_or_empty
from stallbook.sources.files import resolve_hadoop_path
from stallbook.sources.workspace import new_temp_path

# NumPy processing uses tens of bytes per character, so Arrow batches are chunked to this size.
CHUNK_BYTES = 2**18

# Bytes of text whose windows a task pre-aggregates before the shuffle.
_BATCH_BYTES = 4 * 2**20

_PACKAGE_DIR = Path(__file__).resolve().parents[1]
_shipped_app_ids: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable on the executors, once per application.

    No-op if the package was imported from a ``--py-files`` archive, as executors already have it.
    """
    sc = spark.sparkContext
    if sc.applicationId in _shipped_app_ids or not _PACKAGE_DIR.is_dir():
        return
    zip_buffer = io.BytesIO()
    with zipfile.ZipFile(zip_buffer, "w") as archive:
        for module in _PACKAGE_DIR.rglob("*.py"):
            archive.writestr(
                module.relative_to(_PACKAGE_DIR.parent).as_posix(), module.read_bytes()
            )
    file_system, zip_path = resolve_hadoop_path(
        spark, f"{new_temp_path(spark, 'code')}.zip"
    )
    stream = file_system.create(zip_path, False)
    try:
        stream.write(zip_buffer.getvalue())
    finally:
        stream.close()
    sc.addPyFile(file_system.makeQualified(zip_path).toString())
    _shipped_app_ids.add(sc.applicationId)


def text_bytes() -> Column:
    return text_or_empty().cast("binary")


def decode_texts(texts: Sequence[bytes]) -> list[str]:
    return [text.decode(errors="replace") for text in texts]


def split_into_chunks(
    texts: pa.Array, max_bytes: int = CHUNK_BYTES
) -> list[np.ndarray]:
    """Split row indices, sorted by text size, into chunks of up to ``max_bytes`` plus one text."""
    sizes = pc.binary_length(texts).to_numpy().astype(np.int64) + 1
    order = np.argsort(sizes, kind="stable")
    chunk_ids = np.cumsum(sizes[order]) // max_bytes
    return np.split(order, np.flatnonzero(np.diff(chunk_ids)) + 1) if len(order) else []


def map_texts(
    spark: SparkSession,
    func: Callable[[list[bytes]], Sequence],
    result_type: str,
    chunk_bytes: int = CHUNK_BYTES,
) -> Column:
    """Return a column with the ``func`` result for each UTF-8 ``text``. Null is passed as empty."""
    ship_package(spark)
    spark_type = DataType.fromDDL(result_type)
    arrow_type = to_arrow_type(spark_type)

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            results = [None] * len(texts)
            for indices in split_into_chunks(texts, chunk_bytes):
                for index, result in zip(
                    indices.tolist(), func(texts.take(indices).to_pylist())
                ):
                    results[index] = result
            yield pa.array(results, arrow_type)

    return arrow_udf(process_batches, spark_type)(text_bytes())


def map_slabs(
    texts: DataFrame,
    func: Callable[[pa.RecordBatch], Iterator[pa.RecordBatch]],
    schema: pa.Schema,
    order: Sequence[str] = ("handle",),
) -> DataFrame:
    """Apply ``func`` to record batches (slabs) that hold a few megabytes of binary ``text`` each.

    Each partition is first sorted by the ``order`` columns, which must uniquely order distinct rows
    so that a retried task produces the same batches. Row-wise functions need no ordering.
    """
    ship_package(texts.sparkSession)

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for indices in split_into_chunks(batch["text"], _BATCH_BYTES):
                yield from func(batch.take(indices))

    sorted_texts = texts.sortWithinPartitions(*order) if order else texts
    return sorted_texts.mapInArrow(process_batches, from_arrow_schema(schema))
