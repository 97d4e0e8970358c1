"""Persistent running totals, updated exactly once per micro-batch."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stallbook.sources.versioned import VersionedTable


class RunningTotals(VersionedTable):
    """Integer totals of ``sum_columns``, grouped by the keys declared in ``key_ddl``.

    The table is rewritten for every batch, so keys must have low cardinality, like days or states.
    """

    def __init__(
        self, spark: SparkSession, path: str, key_ddl: str, sum_columns: Sequence[str]
    ):
        super().__init__(
            spark,
            path,
            ", ".join([key_ddl, *(f"{name} bigint" for name in sum_columns)]),
        )
        self._sums = sum_columns

    def add(self, batch: DataFrame, batch_id: int) -> None:
        """Add a batch. Its ID is committed with the totals, so replays are idempotent."""
        if batch_id <= self.manifest().notes.get("batch_id", -1):
            # A replayed batch must still be consumed, or the query's state store would miss it.
            batch.write.format("noop").mode("overwrite").save()
            return
        self.expire()
        current_totals = self.read()
        updated_totals = (
            current_totals.union(batch.select(current_totals.columns))
            .groupBy(current_totals.drop(*self._sums).columns)
            .agg(*(F.sum(name).alias(name) for name in self._sums))
        )
        self.commit(updated_totals, batch_id=batch_id)
