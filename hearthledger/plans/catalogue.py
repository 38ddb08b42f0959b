"""Registry of predefined queries for the CLI."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from hearthledger.plans import (
    browsing,
    cleaning,
    importing,
    insights,
    learning,
    publishing,
    replays,
    reporting,
)

QUERY_MODULES = (
    importing,
    cleaning,
    reporting,
    browsing,
    publishing,
    insights,
    learning,
    replays,
)


def discover_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions defined in ``QUERY_MODULES``, keyed by name."""
    return {
        name: member
        for module in QUERY_MODULES
        for name, member in vars(module).items()
        if inspect.isfunction(member) and member.__module__ == module.__name__
        if not name.startswith("_")
    }
