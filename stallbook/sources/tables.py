"""Read the typed tables from a folder or catalog, and overwrite them."""

from collections.abc import Callable, Hashable, Mapping, Sequence
from contextlib import AbstractContextManager, nullcontext
from functools import cache
from os import PathLike
from threading import Lock

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import count, count_distinct

from stallbook.functions.skew import hot_keys, salted_join
from stallbook.functions.sql import quote_identifier
from stallbook.schema import TABLES, TableSpec
from stallbook.sources import files
from stallbook.sources.workspace import materialize, temporary_table

# Tables used as the lookup side of joins.
KEYED_TABLES = (
    "customers",
    "sellers",
    "products",
    "category_translation",
    "order_headers",
)

# Written inside each table by loaders that allow duplicate keys. Overwriting the table removes it.
LOAD_MANIFEST = "_load_receipt.json"


def table_path(folder: str | PathLike, name: str) -> str:
    return f"{folder}/{name}.parquet"


def manifest_path(folder: str | PathLike, name: str) -> str:
    return f"{table_path(folder, name)}/{LOAD_MANIFEST}"


def read_table(
    spark: SparkSession, folder: str | PathLike, spec: TableSpec
) -> DataFrame:
    """Read a table with exactly its declared columns, regardless of its partition layout."""
    df = spark.read.schema(spec.ddl).parquet(table_path(folder, spec.name))
    return df.selectExpr(*spec.columns)


def replace_table(
    df: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Overwrite the table at ``path`` with ``df`` and return the stored table.

    An existing table is not modified until all new rows have been computed and staged.
    Partitions absent from ``df`` are deleted, regardless of the session's overwrite mode. Rows are
    rebalanced first, so that small partitions get one file and large ones get several writers.
    """
    spark = df.sparkSession
    with stage_rows(df, is_needed=files.exists(spark, path)) as staged_df:
        output_df = (
            staged_df.hint("rebalance", *partition_by) if partition_by else staged_df
        )
        writer = output_df.write.mode("overwrite").option(
            "partitionOverwriteMode", "static"
        )
        writer.parquet(path, partitionBy=list(partition_by))
    return spark.read.schema(df.schema).parquet(path).select(df.columns)


def stage_rows(df: DataFrame, is_needed: bool) -> AbstractContextManager[DataFrame]:
    """Stage ``df`` in a temporary table if needed, so a failed query cannot lose existing data."""
    return temporary_table(df, "replacement") if is_needed else nullcontext(df)


class Tables:
    """Expose the nine tables as lazily loaded attributes.

    ``unique_keys`` indicates whether orders, customers, sellers, products and translations have one
    row per key. If so, queries count joined rows where they would otherwise need a distinct
    count. Items, payments and reviews may have duplicates either way. ``sql_names`` maps each
    stored table to its SQL identifier.
    """

    shares_steps = False

    def __init__(
        self,
        read: Callable[[str], DataFrame],
        unique_keys: bool = True,
        sql_names: Mapping[str, str] | None = None,
    ):
        self._read = cache(read)
        self._hot_keys = cache(lambda table, key: hot_keys(self[table], key))
        self.unique_keys = unique_keys
        self.sql_names = sql_names or {}

    @classmethod
    def from_folder(
        cls,
        spark: SparkSession,
        folder: str | PathLike,
        unique_keys: bool | None = None,
    ) -> "Tables":
        """Open tables stored as ``<folder>/<name>.parquet``.

        By default keys are assumed unique, unless any keyed table was loaded without key checks.
        """
        if unique_keys is None:
            manifest_paths = (manifest_path(folder, name) for name in KEYED_TABLES)
            unique_keys = not any(files.exists(spark, path) for path in manifest_paths)
        sql_names = {
            name: f"parquet.{quote_identifier(table_path(folder, name))}"
            for name in TABLES
        }
        return cls(
            lambda name: read_table(spark, folder, TABLES[name]), unique_keys, sql_names
        )

    @classmethod
    def from_catalog(
        cls, spark: SparkSession, database: str, unique_keys: bool = False
    ) -> "Tables":
        """Open catalog tables. They may have other writers, so keys are not assumed unique."""
        sql_names = {name: f"{quote_identifier(database)}.{name}" for name in TABLES}
        return cls(lambda name: spark.table(sql_names[name]), unique_keys, sql_names)

    def replace(self, **overrides: DataFrame) -> "Tables":
        """Return a copy with the named tables replaced by the given DataFrames."""
        return Tables(
            lambda name: overrides[name] if name in overrides else self[name],
            self.unique_keys,
            {
                name: sql
                for name, sql in self.sql_names.items()
                if name not in overrides
            },
        )

    def count_orders(self) -> Column:
        """Count distinct orders in rows joined on unique keys and per-order rollups."""
        return count("*") if self.unique_keys else count_distinct("order_id")

    def look_up(
        self,
        df: DataFrame,
        lookup_df: DataFrame,
        table: str,
        key: str,
        how: str = "inner",
    ) -> DataFrame:
        """Join ``df`` to ``lookup_df`` on ``key``, salting hot keys of its source ``table``."""
        skewed_keys = self._hot_keys(table, key)
        salt_columns = [column for column in TABLES[table].key if column in df.columns]
        return salted_join(
            df, lookup_df, key, skewed_keys, how, spread_by=salt_columns or [key]
        )

    def with_sellers(self, items: DataFrame, how: str = "inner") -> DataFrame:
        return self.look_up(items, self.sellers, "order_items", "seller_id", how)

    def with_orders(
        self, items: DataFrame, orders: DataFrame, how: str = "inner"
    ) -> DataFrame:
        return self.look_up(items, orders, "order_items", "order_id", how)

    def shared(self, step: Callable[..., DataFrame], *args: Hashable) -> DataFrame:
        """Return ``step(self, *args)``; :class:`SharedTables` computes it once for all queries."""
        return step(self, *args)

    def __getitem__(self, name: str) -> DataFrame:
        return self._read(name)

    def __getattr__(self, name: str) -> DataFrame:
        if name not in TABLES:
            raise AttributeError(name)
        return self[name]


class SharedTables(Tables):
    """Tables for a job whose concurrent queries share intermediate results.

    The first query to need a shared step materializes it, and the first to need a table's hot
    keys samples them. Other queries wait for the result instead of recomputing it.
    """

    shares_steps = True

    def __init__(self, tables: Tables):
        super().__init__(tables.__getitem__, tables.unique_keys, tables.sql_names)
        self._hot_keys = _thread_safe_cache(self._hot_keys)
        self._stored = _thread_safe_cache(
            lambda step, *args: materialize(step(self, *args), "shared")
        )

    def shared(self, step: Callable[..., DataFrame], *args: Hashable) -> DataFrame:
        return self._stored(step, *args)


def _thread_safe_cache(func: Callable) -> Callable:
    """Memoize with per-key locks, since ``cache`` alone lets concurrent calls duplicate work."""
    cached_func, locks = cache(func), {}

    def wrapper(*args: Hashable):
        with locks.setdefault(args, Lock()):
            return cached_func(*args)

    return wrapper


Source = str | PathLike | Tables
Query = Callable[[SparkSession, Source], DataFrame]


def open_tables(spark: SparkSession, source: Source) -> Tables:
    return source if isinstance(source, Tables) else Tables.from_folder(spark, source)
