"""Catalog of predefined queries."""

import inspect
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame

QUERY_DOMAINS = (
    "feeds",
    "history",
    "indicators",
    "quotes",
    "news",
    "forecasts",
    "reports",
    "streams",
)


def get_all_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return all query functions keyed by name. Each query's docstring describes its result."""
    modules = [
        import_module(f"tickerloom.plans.{domain}.queries") for domain in QUERY_DOMAINS
    ]
    return {
        name: member
        for module in modules
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and name[0] != "_"
    }
