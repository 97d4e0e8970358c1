"""The marketplace data model: nine tables with their types, keys and constraints.

Readers take their schemas from here and never infer one. Spark does not enforce keys or NOT NULL,
so the constraints are tested by the quality checks and enforced by the quarantine load.
"""

from dataclasses import dataclass

TIMESTAMP = "timestamp_ntz"
AMOUNT = "decimal(10,2)"
COORDINATE = "decimal(15,8)"


@dataclass(frozen=True)
class Field:
    """A column and its constraints. ``parent`` is the table that a foreign key references."""

    name: str
    type: str = "string"
    required: bool = False
    max_length: int | None = None
    bounds: tuple[int, int] | None = None
    parent: str | None = None


@dataclass(frozen=True)
class TableSpec:
    """A table's columns, its primary key and the encoding of its CSV files."""

    name: str
    fields: tuple[Field, ...]
    key: tuple[str, ...] = ()
    encoding: str = "utf-8"

    @property
    def columns(self) -> list[str]:
        return [field.name for field in self.fields]

    @property
    def foreign_keys(self) -> list[Field]:
        return [field for field in self.fields if field.parent]

    @property
    def ddl(self) -> str:
        return ", ".join(f"{field.name} {field.type}" for field in self.fields)


def _id(name: str, parent: str | None = None) -> Field:
    return Field(name, required=True, max_length=50, parent=parent)


# A customer_id is issued per order; customer_unique_id identifies the person.
CUSTOMERS = TableSpec(
    "customers",
    (
        _id("customer_id"),
        _id("customer_unique_id"),
        Field("customer_zip_code_prefix", required=True, max_length=10),
        Field("customer_city", max_length=100),
        Field("customer_state", required=True, max_length=2),
    ),
    key=("customer_id",),
)

SELLERS = TableSpec(
    "sellers",
    (
        _id("seller_id"),
        Field("seller_zip_code_prefix", max_length=10),
        Field("seller_city", max_length=100),
        Field("seller_state", max_length=2),
    ),
    key=("seller_id",),
)

# The "lenght" misspelling in two column names matches the source data.
PRODUCTS = TableSpec(
    "products",
    (
        _id("product_id"),
        Field("product_category_name", max_length=100),
        Field("product_name_lenght", "int"),
        Field("product_description_lenght", "int"),
        Field("product_photos_qty", "int"),
        Field("product_weight_g", AMOUNT),
        Field("product_length_cm", AMOUNT),
        Field("product_height_cm", AMOUNT),
        Field("product_width_cm", AMOUNT),
    ),
    key=("product_id",),
)

CATEGORY_TRANSLATION = TableSpec(
    "category_translation",
    (
        Field("product_category_name", required=True, max_length=100),
        Field("product_category_name_english", required=True, max_length=100),
    ),
    key=("product_category_name",),
)

GEOLOCATION = TableSpec(
    "geolocation",
    (
        Field("geolocation_zip_code_prefix", required=True, max_length=10),
        Field("geolocation_lat", COORDINATE, required=True),
        Field("geolocation_lng", COORDINATE, required=True),
        Field("geolocation_city", max_length=100),
        Field("geolocation_state", required=True, max_length=2),
    ),
)

ORDER_HEADERS = TableSpec(
    "order_headers",
    (
        _id("order_id"),
        _id("customer_id", parent="customers"),
        Field("order_status", required=True, max_length=20),
        Field("order_purchase_timestamp", TIMESTAMP),
        Field("order_approved_at", TIMESTAMP),
        Field("order_delivered_carrier_date", TIMESTAMP),
        Field("order_delivered_customer_date", TIMESTAMP),
        Field("order_estimated_delivery_date", TIMESTAMP),
    ),
    key=("order_id",),
)

ORDER_ITEMS = TableSpec(
    "order_items",
    (
        _id("order_id", parent="order_headers"),
        Field("order_item_id", "int", required=True),
        _id("product_id", parent="products"),
        _id("seller_id", parent="sellers"),
        Field("shipping_limit_date", TIMESTAMP),
        Field("price", AMOUNT, required=True),
        Field("freight_value", AMOUNT, required=True),
    ),
    key=("order_id", "order_item_id"),
)

ORDER_PAYMENTS = TableSpec(
    "order_payments",
    (
        _id("order_id", parent="order_headers"),
        Field("payment_sequential", "int", required=True),
        Field("payment_type", required=True, max_length=30),
        Field("payment_installments", "int"),
        Field("payment_value", AMOUNT, required=True),
    ),
    key=("order_id", "payment_sequential"),
)

ORDER_REVIEWS = TableSpec(
    "order_reviews",
    (
        _id("review_id"),
        _id("order_id", parent="order_headers"),
        Field("review_score", "smallint", required=True, bounds=(1, 5)),
        Field("review_comment_title"),
        Field("review_comment_message"),
        Field("review_creation_date", TIMESTAMP),
        Field("review_answer_timestamp", TIMESTAMP),
    ),
    key=("review_id",),
    encoding="iso-8859-1",
)

# In load order: every table comes after the tables it references.
TABLES = {
    spec.name: spec
    for spec in (
        CUSTOMERS,
        SELLERS,
        PRODUCTS,
        CATEGORY_TRANSLATION,
        GEOLOCATION,
        ORDER_HEADERS,
        ORDER_ITEMS,
        ORDER_PAYMENTS,
        ORDER_REVIEWS,
    )
}

# Order change feed: each row holds the full state of one order after an update.
ORDER_UPDATES = TableSpec(
    "order_updates",
    (
        Field("update_id", "bigint", required=True),
        Field("updated_at", TIMESTAMP, required=True),
        *ORDER_HEADERS.fields,
    ),
    key=("update_id",),
)

# Rows per table in a complete 2016-2018 delivery, the default for row-count validation.
EXPECTED_ROWS = {
    "customers": 99_441,
    "sellers": 3_095,
    "products": 32_951,
    "category_translation": 71,
    "geolocation": 1_000_163,
    "order_headers": 99_441,
    "order_items": 112_650,
    "order_payments": 103_886,
    "order_reviews": 104_719,
}
