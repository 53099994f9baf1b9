"""Registry of predefined queries, keyed by name."""

from collections.abc import Callable
from inspect import isfunction

from pyspark.sql import DataFrame

from orderwake.plans import (
    changes,
    ingest,
    lake,
    models,
    orders,
    quality,
    sales,
    streams,
    tables,
)

QUERIES: dict[str, Callable[..., DataFrame]] = {
    name: query
    for module in (
        ingest,
        lake,
        changes,
        tables,
        quality,
        sales,
        orders,
        streams,
        models,
    )
    for name, query in vars(module).items()
    if isfunction(query)
    and query.__module__ == module.__name__
    and not name.startswith("_")
}
