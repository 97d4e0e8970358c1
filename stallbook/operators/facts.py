"""Order facts: orders joined to customers and per-order rollups, the base of most queries."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count_if, lit, when, zeroifnull

from stallbook.functions.measures import DELAY, ORDER_SCORE, PAYMENT, SCORE
from stallbook.functions.orders import (
    PURCHASED,
    all_not_null,
    has_delivery_outcome,
    is_on_time,
    order_month,
)
from stallbook.operators.rollups import (
    PAYMENT_METHOD_COLUMNS,
    aggregate_items_by_order,
    aggregate_payments_by_order,
    aggregate_reviews_by_order,
)
from stallbook.sources.tables import Tables
from stallbook.sources.workspace import materialize

_ROLLUPS = {
    "payments": lambda tables: aggregate_payments_by_order(tables.order_payments),
    "items": lambda tables: aggregate_items_by_order(tables.order_items),
    "reviews": lambda tables: aggregate_reviews_by_order(tables.order_reviews),
}

# For each relation, a column that is null if and only if the order has no match in it.
_MARKER_COLUMNS = {
    "payments": "payment_rows",
    "items": "item_rows",
    "reviews": "review_rows",
    "customer": "has_customer",
}

_SUMMARIZED_PARTS = ("payments", "reviews", "customer")


def order_facts(
    tables: Tables, condition: Column | None = None, **joins: str
) -> DataFrame:
    """Filter orders by ``condition`` and join the requested relations in argument order.

    ``joins`` maps a relation (``payments``, ``items``, ``reviews`` or ``customer``) to its join
    type: "inner" to keep only matching orders, or "left" to keep all.
    """
    orders = (
        tables.order_headers
        if condition is None
        else tables.order_headers.where(condition)
    )
    for relation, join_type in joins.items():
        marker = _MARKER_COLUMNS[relation]
        if marker in tables.order_headers.columns:
            orders = (
                orders.where(all_not_null(marker)) if join_type == "inner" else orders
            )
        elif relation == "customer":
            customers = tables.customers.withColumn(marker, lit(True))
            orders = tables.look_up(
                orders, customers, "order_headers", "customer_id", join_type
            )
        else:
            orders = orders.join(_ROLLUPS[relation](tables), "order_id", join_type)
    return orders


def order_aggregates(
    tables: Tables, condition: Column | None = None, **joins: str
) -> DataFrame:
    """Return partial aggregates for metrics by status, month, customer state or review score.

    Takes the same arguments as :func:`order_facts`. Each row represents ``order_rows`` orders with
    the same values for these dimensions and ``is_measurable``. It holds their ``on_time_rows`` and
    the sums and counts of their payments, delays and order scores. Queries that share intermediate
    results all read one small summary table; other queries get one row per order.
    """
    markers = {_MARKER_COLUMNS[relation] for relation in _SUMMARIZED_PARTS}
    if (
        tables.shares_steps
        and tables.unique_keys
        and markers <= set(tables.order_headers.columns)
    ):
        # The summary does not grow with order volume, and a single partition avoids more shuffles.
        summary = tables.shared(_build_order_summary).coalesce(1)
        return order_facts(tables.replace(order_headers=summary), condition, **joins)
    metric_columns = {
        "is_measurable": has_delivery_outcome(),
        "order_rows": lit(1),
        "on_time_rows": is_on_time().cast("int"),
    }
    for measure in (DELAY, ORDER_SCORE) if "reviews" in joins else (DELAY,):
        value = measure.value()
        metric_columns.update(
            zip(measure.columns, (value, value.isNotNull().cast("int")))
        )
    return order_facts(tables, condition, **joins).withColumns(metric_columns)


def aggregated_order_count() -> Column:
    """Count the orders represented by rows of :func:`order_aggregates`."""
    return zeroifnull(F.sum("order_rows"))


def aggregated_on_time_count() -> Column:
    """Count the on-time orders represented by rows of :func:`order_aggregates`."""
    return zeroifnull(F.sum("on_time_rows"))


def _build_order_summary(tables: Tables) -> DataFrame:
    markers = [_MARKER_COLUMNS[relation] for relation in _SUMMARIZED_PARTS]
    return tables.order_headers.groupBy(
        "order_status",
        order_month().cast("timestamp_ntz").alias(PURCHASED),
        "customer_state",
        *SCORE.columns,
        has_delivery_outcome().alias("is_measurable"),
        *(when(all_not_null(marker), True).alias(marker) for marker in markers),
    ).agg(
        tables.count_orders().alias("order_rows"),
        count_if(is_on_time()).alias("on_time_rows"),
        *PAYMENT.merge(),
        *DELAY.tally(),
        *ORDER_SCORE.tally(),
    )


def materialize_order_facts(
    tables: Tables, *, payment_methods: bool = False, items: bool = True
) -> Tables:
    """Return ``tables`` with the orders pre-joined and materialized, for multi-query jobs.

    :func:`order_facts` then reuses the joined columns, so each table is shuffled by order once per
    job instead of once per query. The ``payment_methods`` columns are expensive to compute and
    only the master view needs them. Pass ``items=False`` if no query uses per-order item totals.
    """
    # Duplicate customer keys would fan out orders, even for queries that do not use customers.
    relations = list(_MARKER_COLUMNS if tables.unique_keys else _ROLLUPS)
    if not items:
        relations.remove("items")
    if all(
        _MARKER_COLUMNS[relation] in tables.order_headers.columns
        for relation in relations
    ):
        return tables
    facts = order_facts(tables, **dict.fromkeys(relations, "left"))
    if not payment_methods:
        facts = facts.drop(*PAYMENT_METHOD_COLUMNS)
    return tables.replace(order_headers=materialize(facts, "order-facts"))
