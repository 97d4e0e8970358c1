"""Apply order updates to stored tables incrementally, without a full reload."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, max_by, struct, when

from stallbook.functions.arithmetic import to_decimal_count
from stallbook.functions.measures import FREIGHT, PAYMENT
from stallbook.functions.orders import PURCHASED, all_not_null, is_valid, order_month
from stallbook.operators.rollups import (
    aggregate_items_by_order,
    aggregate_payments_by_order,
)
from stallbook.operators.sales import build_monthly_report
from stallbook.schema import ORDER_HEADERS, ORDER_UPDATES
from stallbook.sources.tables import Tables, read_table
from stallbook.sources.versioned import VersionedTable
from stallbook.sources.workspace import new_temp_path, temporary_table

# Compact all updates into one part after this many deltas, to limit the parts a reader opens.
PARTS_PER_COMPACTION = 8

_START = "start"
_COMPACTED = "compacted"
_SUM_TYPE = "decimal(38,0)"
_SUM_COLUMNS = [*PAYMENT.columns, *FREIGHT.columns]
_SUMS_DDL = ", ".join(f"{name} {_SUM_TYPE}" for name in _SUM_COLUMNS)


def get_latest_updates(updates_df: DataFrame) -> DataFrame:
    """Return the latest update for each order by ``updated_at``, breaking ties by ``update_id``."""
    latest_state = max_by(
        struct(*ORDER_UPDATES.columns), struct("updated_at", "update_id")
    )
    return (
        updates_df.groupBy("order_id")
        .agg(latest_state.alias("state"))
        .select("state.*")
    )


class OrderStore(VersionedTable):
    """A merge-on-read table of current order state: a base snapshot plus appended deltas.

    The base snapshot is never rewritten. Each order's latest row is resolved at read time, so
    updates can be late, duplicated or out of order.
    """

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path, ORDER_UPDATES.ddl)

    def start(self, orders: DataFrame) -> None:
        """Write ``orders`` as the base snapshot, which any update overrides. No-op if initialized."""
        if not self.manifest().version:
            self.commit(
                self.read_folders([]).unionByName(orders, allowMissingColumns=True),
                _START,
            )

    def merge(self, updates_df: DataFrame) -> None:
        """Append each order's latest update in the batch, without reading the base snapshot."""
        if updates_df.isEmpty():
            return
        self.expire()
        self.commit(
            get_latest_updates(updates_df), f"delta-{self.manifest().version + 1}"
        )
        parts = self.manifest().parts
        deltas = parts.keys() - {_START, _COMPACTED}
        if len(deltas) >= PARTS_PER_COMPACTION:
            self.commit(get_latest_updates(self._updates(parts)), _COMPACTED, deltas)

    def merge_feed(self, feed_df: DataFrame) -> None:
        """Merge a cumulative change feed, skipping updates already applied or superseded."""
        applied_df = self._updates(self.manifest().parts).alias("known")
        is_stale = expr(
            "feed.order_id = known.order_id"
            " AND (feed.updated_at, feed.update_id) <= (known.updated_at, known.update_id)"
        )
        new_updates_df = (
            get_latest_updates(feed_df)
            .alias("feed")
            .join(applied_df, is_stale, "left_anti")
        )
        with temporary_table(new_updates_df, "order-changes") as staged_df:
            self.merge(staged_df)

    def read(self) -> DataFrame:
        return self.states(self.manifest().parts)

    def states(
        self, parts: Mapping[str, str], ids: DataFrame | None = None
    ) -> DataFrame:
        """Return one row per order in a version's ``parts``, optionally filtered to ``ids``.

        ``origin`` is 'kept' or 'updated' for orders in the base snapshot, and 'inserted' otherwise.
        """
        base_df = self.read_folders(parts[name] for name in parts if name == _START)
        updates_df = self._updates(parts)
        if ids is not None:
            base_df, updates_df = (
                df.join(ids, "order_id", "semi") for df in (base_df, updates_df)
            )
        latest_df = get_latest_updates(updates_df)
        # A semi join lets Spark broadcast a small update set; an outer join would shuffle all rows.
        matched_ids_df = (
            base_df.join(latest_df, "order_id", "semi").select("order_id").distinct()
        )
        updated_df = matched_ids_df.withColumn("origin", lit("updated"))
        upserted_df = latest_df.join(updated_df, "order_id", "left").fillna(
            {"origin": "inserted"}
        )
        unchanged_df = base_df.join(latest_df, "order_id", "anti").withColumn(
            "origin", lit("kept")
        )
        return unchanged_df.unionByName(upserted_df)

    def _updates(self, parts: Mapping[str, str]) -> DataFrame:
        return self.read_folders(parts[name] for name in parts if name != _START)


class MonthlyReportStore(VersionedTable):
    """Aggregates for the monthly sales report, with a checkpoint of the orders they reflect.

    Each order's contribution to its month is computed once, from its payments and items.
    """

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(
            spark, path, f"order_month date, total_orders bigint, {_SUMS_DDL}"
        )
        self._tallies = VersionedTable(
            spark, f"{path}/tallies", f"order_id string, {_SUMS_DDL}"
        )

    def refresh(
        self, orders: OrderStore, tables: Tables, retally: bool = False
    ) -> set[str]:
        """Apply order changes to the monthly aggregates, and return the affected months.

        Each changed order is retracted from its old month and added to its new one. Months left
        without sales are removed. ``tables`` is read only on the first run, or when ``retally`` is
        set to re-aggregate payments and items that have changed.
        """
        if retally or not self._tallies.manifest().version:
            self._tallies.commit(_aggregate_by_order(tables))
        checkpoint = {
            "orders": orders.manifest().parts,
            "tallies": self._tallies.manifest().version,
        }
        last_checkpoint = self.manifest().notes
        if last_checkpoint == checkpoint:
            return set()
        current_parts = checkpoint["orders"]
        previous_parts = last_checkpoint.get("orders", {})
        if last_checkpoint.get("tallies") == checkpoint[
            "tallies"
        ] and orders.has_folders(previous_parts.values()):
            changed_ids_df = orders.read_folders(
                {*current_parts.values()} - {*previous_parts.values()}
            ).select("order_id")
            retractions_df = orders.states(previous_parts, changed_ids_df).withColumn(
                "sign", lit(-1)
            )
            changes_df = retractions_df.unionByName(
                orders.states(current_parts, changed_ids_df).withColumn("sign", lit(1))
            )
            monthly_df = self.read()
        else:
            monthly_df = self.read_folders([])
            changes_df = orders.read().withColumn("sign", lit(1))

        with temporary_table(
            self._corrections(changes_df), "month-corrections"
        ) as corrections_df:
            self.commit(
                _aggregate_by_month(monthly_df.union(corrections_df)).where(
                    "total_orders > 0"
                ),
                **checkpoint,
            )
            return {
                str(row.order_month)
                for row in corrections_df.select("order_month").collect()
            }

    def _corrections(self, changes_df: DataFrame) -> DataFrame:
        sales_df = changes_df.where(is_valid() & all_not_null(PURCHASED)).join(
            self._tallies.read(), "order_id"
        )
        signed_sums = ((col("sign") * col(name)).alias(name) for name in _SUM_COLUMNS)
        return _aggregate_by_month(
            sales_df.select(
                order_month(), col("sign").alias("total_orders"), *signed_sums
            )
        )

    def report(self) -> DataFrame:
        """Build the report from stored aggregates. A sum is null if all its values were retracted."""
        sums = {
            measure.columns[0]: when(measure.count > 0, measure.sum)
            for measure in (PAYMENT, FREIGHT)
        }
        return build_monthly_report(self.read().withColumns(sums))


def _aggregate_by_order(tables: Tables) -> DataFrame:
    """Compute each order's sums over the cross product of its payments and items."""
    weights = dict.fromkeys(PAYMENT.columns, "item_rows")
    weights |= dict.fromkeys(FREIGHT.columns, "payment_rows")
    sums = (
        (col(name) * to_decimal_count(weights[name])).cast(_SUM_TYPE).alias(name)
        for name in _SUM_COLUMNS
    )
    payments_df = aggregate_payments_by_order(tables.order_payments)
    items_df = aggregate_items_by_order(tables.order_items)
    return payments_df.join(items_df, "order_id").select("order_id", *sums)


def _aggregate_by_month(df: DataFrame) -> DataFrame:
    sums = (F.sum(name).alias(name) for name in ("total_orders", *_SUM_COLUMNS))
    return df.groupBy("order_month").agg(*sums)


def upsert_orders(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Upsert ``order_updates`` into the stored order table, and return that table.

    The first run initializes the table from ``order_headers``. An interrupted run is safe to retry.
    """
    order_store = OrderStore(spark, f"{output or new_temp_path(spark, 'store')}/orders")
    order_store.start(read_table(spark, source, ORDER_HEADERS))
    order_store.merge_feed(read_table(spark, source, ORDER_UPDATES))
    return order_store.read().select(*ORDER_HEADERS.columns, "origin")


def incremental_monthly_gmv(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    retally: bool = False,
) -> DataFrame:
    """Incrementally refresh the stored monthly sales report from ``order_updates``, and return it.

    The first run builds the report from ``order_headers``. After that, only changed orders are
    reprocessed; pass ``retally`` if payments or items have changed too. ``output`` can be shared
    with :func:`upsert_orders`.
    """
    output = output or new_temp_path(spark, "store")
    tables = Tables.from_folder(spark, source)
    order_store = OrderStore(spark, f"{output}/orders")
    report_store = MonthlyReportStore(spark, f"{output}/monthly_gmv")
    order_store.start(tables.order_headers)
    report_store.refresh(order_store, tables, retally)
    order_store.merge_feed(read_table(spark, source, ORDER_UPDATES))
    report_store.refresh(order_store, tables)
    return report_store.report()
