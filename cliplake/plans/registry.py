"""Registry of built-in queries, keyed by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from cliplake.plans import (
    collection,
    comments,
    digest,
    discussion,
    hits,
    images,
    keywords,
    lake,
    metadata,
    models,
    search,
    videos,
)

_MODULES = (
    search,
    hits,
    metadata,
    comments,
    images,
    collection,
    digest,
    lake,
    keywords,
    videos,
    discussion,
    models,
)

QUERIES: dict[str, Callable[..., DataFrame]] = {
    name: member
    for module in _MODULES
    for name, member in vars(module).items()
    if inspect.isfunction(member)
    and member.__module__ == module.__name__
    and name[0] != "_"
}
