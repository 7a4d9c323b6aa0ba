"""Registry of the predefined queries by name, used by the CLI."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from quayside.queries import (
    commodities,
    duty,
    estimates,
    lines,
    models,
    prices,
    quality,
    reports,
    streams,
    suppliers,
    trends,
    upkeep,
)

TOPIC_MODULES = (
    lines,
    trends,
    commodities,
    models,
    suppliers,
    duty,
    prices,
    quality,
    reports,
    upkeep,
    streams,
    estimates,
)


def get_all_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions defined in the topic modules, keyed by name and ordered by module."""
    return {
        name: member
        for module in TOPIC_MODULES
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }
