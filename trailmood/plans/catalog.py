"""Registry of the predefined queries, keyed by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from trailmood.plans import (
    audits,
    estimates,
    exports,
    files,
    learning,
    people,
    places,
    publishing,
    sentiment,
    sessions,
    stores,
    streams,
    travel,
    words,
)

Query = Callable[[SparkSession, str], DataFrame]

TOPICS = (
    files,
    exports,
    stores,
    publishing,
    sessions,
    places,
    people,
    travel,
    audits,
    sentiment,
    words,
    streams,
    estimates,
    learning,
)


def all_queries() -> dict[str, Query]:
    """Return all public functions defined in the topic modules, keyed by name."""
    return {
        name: member
        for module in TOPICS
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and name[0] != "_"
    }
