"""Look up built-in queries by name for the CLI."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from lodgeline.queries import (
    audits,
    costs,
    estimates,
    ingestion,
    marts,
    projects,
    publishing,
    quality,
    staging,
    streams,
    timelines,
    updates,
    volumes,
)

TOPICS = (
    ingestion,
    staging,
    marts,
    quality,
    publishing,
    audits,
    timelines,
    volumes,
    updates,
    streams,
    projects,
    costs,
    estimates,
)


def all_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions defined in the query modules, keyed by name."""
    return {
        name: member
        for module in TOPICS
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }
