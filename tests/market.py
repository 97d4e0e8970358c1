"""Small synthetic marketplace datasets for tests, written as Parquet without Spark."""

import random
from datetime import datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from stallbook.schema import AMOUNT, COORDINATE, ORDER_UPDATES, TABLES, TIMESTAMP

DAY = timedelta(days=1)
SECOND = timedelta(seconds=1)
PURCHASE = datetime(2018, 1, 10, 12)

_ARROW_TYPES = {
    "string": pa.string(),
    "smallint": pa.int16(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    TIMESTAMP: pa.timestamp("us"),
    AMOUNT: pa.decimal128(10, 2),
    COORDINATE: pa.decimal128(15, 8),
}
SCHEMAS = {
    spec.name: pa.schema(
        [(field.name, _ARROW_TYPES[field.type]) for field in spec.fields]
    )
    for spec in (*TABLES.values(), ORDER_UPDATES)
}
SCHEMAS["csv_records"] = pa.schema(
    {
        "record_id": pa.int64(),
        "source_table": pa.string(),
        "header_line": pa.string(),
        "record_bytes": pa.binary(),
    }
)


def write_table_rows(path, table, rows):
    """Write tuples in the table's column order to Parquet, padding short tuples with nulls."""
    schema = SCHEMAS[table]

    def coerce_value(field, value):
        is_decimal = pa.types.is_decimal(field.type) and value is not None
        return Decimal(str(value)) if is_decimal else value

    records = [
        {f.name: coerce_value(f, value) for f, value in zip(schema, row)}
        for row in rows
    ]
    Path(path).parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(records, schema), path)


def make_order_row(
    order_id, status="delivered", purchased=PURCHASE, delay=-DAY, customer_id=None
):
    """Build an order header row with shipment after two days and estimated delivery after ten."""
    base_time = purchased or PURCHASE
    estimated = base_time + 10 * DAY
    delivered = None if delay is None else estimated + delay
    customer_id = customer_id or f"c-{order_id}"
    return (
        order_id,
        customer_id,
        status,
        purchased,
        base_time,
        base_time + 2 * DAY,
        delivered,
        estimated,
    )


class MarketplaceBuilder:
    def __init__(self, folder):
        self.folder = Path(folder)
        self.rows = {table: [] for table in SCHEMAS}

    def add(self, table, *values):
        self.rows[table].append(values)

    def order(
        self,
        order_id,
        *,
        person=None,
        state="AA",
        zip_prefix="01000",
        items=((10, 1),),
        payments=(11,),
        scores=(),
        seller="s1",
        category="toys",
        **header,
    ):
        """Add an order with its customer and child rows. ``items`` holds (price, freight) pairs."""
        self.add("order_headers", *make_order_row(order_id, **header))
        self.add(
            "customers",
            f"c-{order_id}",
            person or f"u-{order_id}",
            zip_prefix,
            "town",
            state,
        )
        product_id = f"p-{category}"
        self._add_once("sellers", seller, "02000", "port", "BB")
        self._add_once("products", product_id, category)
        for item_id, (price, freight) in enumerate(items, 1):
            deadline = PURCHASE + 3 * DAY
            self.add(
                "order_items",
                order_id,
                item_id,
                product_id,
                seller,
                deadline,
                price,
                freight,
            )
        for i, amount in enumerate(payments, 1):
            self.add("order_payments", order_id, i, "credit_card", 1, amount)
        for i, score in enumerate(scores):
            self.add("order_reviews", f"r-{order_id}-{i}", order_id, score)

    def write(self):
        for table, rows in self.rows.items():
            write_table_rows(self.folder / f"{table}.parquet", table, rows)
        return str(self.folder)

    def _add_once(self, table, key, *values):
        if all(row[0] != key for row in self.rows[table]):
            self.add(table, key, *values)


def generate_dirty_marketplace(folder, seed, orders=900):
    """Generate data with nulls, ties, duplicates, orphans and boundary values for every rule."""
    rng = random.Random(seed)
    market = MarketplaceBuilder(folder)

    def pick_or_null(*values):
        return None if rng.random() < 0.08 else rng.choice(values)

    def add_random_rows(table, row_counts, make_row):
        for _ in range(rng.choice(row_counts)):
            market.rows[table] += [make_row()] * rng.choice((1, 1, 1, 2))

    states = ("AA", "BB", "aa", "ÇÇ", "")
    zips = ("00100", "00200", "100", "00300")
    amounts = (0, 0.01, 0.05, 1.5, 2.5, 10, 10, 33.33, -4, 999.99)
    delays = [
        days * DAY + offset * SECOND
        for days in (-5, 0, 3, 7, 20)
        for offset in (-1, 0, 0.5)
    ]
    # The second timestamp falls in a DST gap in the test session's time zone.
    timestamps = [
        datetime(2016, 12, 31, 23, 59),
        datetime(2017, 10, 15, 0, 30),
        datetime(2019, 1, 1),
    ]
    timestamps += [
        datetime(2018, month, day) for month in (1, 2, 4, 7) for day in (1, 14, 28)
    ]

    def make_random_header(order_id):
        status = pick_or_null(
            *["delivered"] * 12, "shipped", "canceled", "unavailable", "Delivered "
        )
        customer_id = f"c{rng.randrange(orders)}"
        row = make_order_row(
            order_id,
            status,
            pick_or_null(*timestamps),
            pick_or_null(*delays),
            customer_id,
        )
        return (*row[:4], *map(pick_or_null, row[4:]))

    for i in range(40):
        market.add("products", f"p{i}", pick_or_null(f"cat{i % 38}"))
        market.add(
            "sellers",
            f"s{i}",
            pick_or_null(*zips),
            pick_or_null("port", "Port "),
            pick_or_null(*states),
        )
    for i, english_name in enumerate(("shared", "shared", "Unknown", "cat9", "élan")):
        market.add("category_translation", f"cat{i}", english_name)
    for _ in range(12):
        point = pick_or_null(-23.5, -3.25, 0), pick_or_null(-46.125, 46.125, 0)
        market.add(
            "geolocation",
            rng.choice(zips[:3]),
            *point,
            pick_or_null("town"),
            pick_or_null(*states),
        )
    for i in range(orders):
        order_id = f"o{i}"
        if i % 17:
            unique_id = f"u{rng.randrange(orders // 3)}"
            market.add(
                "customers",
                f"c{i}",
                unique_id,
                pick_or_null(*zips),
                pick_or_null("town"),
                pick_or_null(*states),
            )
        if i % 23:
            market.add("order_headers", *make_random_header(order_id))
        seller_id = f"s{rng.randrange(43)}"
        add_random_rows(
            "order_items",
            (0, 1, 1, 2, 3),
            lambda: (
                *(order_id, rng.randint(1, 2), f"p{rng.randrange(42)}"),
                *(rng.choice((seller_id, seller_id, "s0")), pick_or_null(*timestamps)),
                *(
                    None if seller_id == "s1" else pick_or_null(*amounts),
                    pick_or_null(*amounts),
                ),
            ),
        )
        add_random_rows(
            "order_payments",
            (0, 1, 1, 1, 3),
            lambda: (
                order_id,
                1,
                pick_or_null("voucher", "Voucher", ""),
                pick_or_null(0, 1, 6),
                pick_or_null(*amounts),
            ),
        )
        add_random_rows(
            "order_reviews",
            (0,) if seller_id == "s2" else (0, 1, 1, 1, 3),
            lambda: (
                *(
                    f"r{rng.randrange(orders)}",
                    order_id,
                    pick_or_null(0, 1, 1, 2, 3, 4, 5, 5, 6),
                ),
                *(None, pick_or_null("", "ok"), pick_or_null(*timestamps)),
            ),
        )
        add_random_rows(
            "order_updates",
            (0, 0, 1, 4),
            lambda: (
                rng.getrandbits(60),
                rng.choice(timestamps[:3]),
                *make_random_header(order_id),
            ),
        )
    for i, header_line in enumerate((" Seller_ID ,\u00a0CITY\t,,a b", "x", "x", "")):
        market.add("csv_records", i, "sellers", header_line, b"a")
    return market
