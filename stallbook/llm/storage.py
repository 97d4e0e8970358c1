"""Materialize intermediate results to shared storage so they survive executor loss."""

from collections.abc import Callable, Iterator
from contextlib import ExitStack, contextmanager

from pyspark.sql import DataFrame, SparkSession

from stallbook.sources.workspace import materialize, temporary_table

Store = Callable[[DataFrame, str], DataFrame]

_SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def stored(rows: DataFrame, purpose: str) -> DataFrame:
    """Write ``rows``, clean up the upstream shuffle files and read the result back."""
    with _enable_shuffle_cleanup(rows.sparkSession):
        return materialize(rows, purpose)


@contextmanager
def scratch_tables() -> Iterator[Store]:
    """Yield a function like :func:`stored` whose tables are deleted when the context exits."""
    with ExitStack() as stack:

        def store(rows: DataFrame, purpose: str) -> DataFrame:
            with _enable_shuffle_cleanup(rows.sparkSession):
                return stack.enter_context(temporary_table(rows, purpose))

        yield store


@contextmanager
def _enable_shuffle_cleanup(spark: SparkSession) -> Iterator[None]:
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_KEY)
    spark.conf.set(_SHUFFLE_CLEANUP_KEY, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_KEY, previous_value)
