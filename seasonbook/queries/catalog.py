"""Catalog of all predefined queries, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from seasonbook.queries import (
    comparison,
    history,
    ingestion,
    learned,
    live,
    review,
    sessions,
)

QUERY_MODULES = (review, comparison, sessions, ingestion, history, live, learned)


def all_queries() -> dict[str, Callable[..., DataFrame]]:
    return {
        name: member
        for module in QUERY_MODULES
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }
