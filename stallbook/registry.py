"""Registry of all queries and jobs by name, for the CLI and schedulers."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from stallbook.models import clusters, delivery_days, one_star
from stallbook.operators import (
    categories,
    delivery,
    freight,
    geography,
    orders,
    profiling,
    quality,
    retention,
    reviews,
    rfm,
    sales,
    scenarios,
    sellers,
)
from stallbook.plans import (
    catalog,
    exports,
    incremental,
    loading,
    publishing,
    quarantine,
    refresh,
)
from stallbook.sources import ingest
from stallbook.streaming import load_stream, order_streams, review_streams

COMMAND_GROUPS = {
    "Loading": (loading, quarantine, ingest),
    "Checking": (quality, profiling),
    "Publishing": (refresh, publishing, exports, catalog),
    "Sales": (sales, orders, categories, geography),
    "Delivery": (delivery, freight),
    "Reviews": (reviews,),
    "Sellers": (sellers,),
    "Customers": (rfm, retention),
    "Keeping current": (incremental, load_stream, order_streams, review_streams),
    "Scenarios": (scenarios,),
    "Models": (clusters, one_star, delivery_days),
}

Command = Callable[..., DataFrame]


def _is_command(function: Callable) -> bool:
    signature = inspect.signature(function)
    takes_source = list(signature.parameters)[:2] == ["spark", "source"]
    return takes_source and signature.return_annotation is DataFrame


def get_group_commands(group: str) -> dict[str, Command]:
    """Return a group's public functions with the signature ``(spark, source, ...) -> DataFrame``."""
    return {
        name: function
        for module in COMMAND_GROUPS[group]
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
        and _is_command(function)
    }


def get_all_commands() -> dict[str, Command]:
    return {
        name: command
        for group in COMMAND_GROUPS
        for name, command in get_group_commands(group).items()
    }
