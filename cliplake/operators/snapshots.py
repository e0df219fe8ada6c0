"""Deduplicate a snapshot history to one row per key.

Rows are selected with ``max`` or ``min`` over a struct that starts with the ordering columns.
Partial aggregation runs before the shuffle, so a hot key shuffles only one row per task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import struct

from cliplake.operators.combine import union_by_name

RECENCY_COLUMNS = ("_timestamp", "created_at", "id")


def newest(
    df: DataFrame,
    keys: Sequence[str],
    columns: Sequence[str] = (),
    order: Sequence[str] = RECENCY_COLUMNS,
) -> DataFrame:
    """Return ``order`` and ``columns`` of each key's latest row by ``order``; nulls sort first."""
    latest_row = F.max(struct(*order, *columns)).alias("_row")
    return df.groupBy(*keys).agg(latest_row).select(*keys, "_row.*")


def oldest(
    df: DataFrame,
    keys: Sequence[str],
    columns: Sequence[str] = (),
    order: Sequence[str] = RECENCY_COLUMNS,
) -> DataFrame:
    """Return ``order`` and ``columns`` of each key's earliest row by ``order``."""
    earliest_row = F.min(struct(*order, *columns)).alias("_row")
    return df.groupBy(*keys).agg(earliest_row).select(*keys, "_row.*")


def pack_struct(
    df: DataFrame,
    keys: Sequence[str],
    name: str,
    columns: Sequence[str],
    order: Sequence[str] = RECENCY_COLUMNS,
) -> DataFrame:
    """Select the keys and a struct ``name`` of ``order`` and ``columns``, for :func:`max_per_key`."""
    return df.select(*keys, struct(*order, *columns).alias(name))


def max_per_key(keys: Sequence[str], *dfs: DataFrame) -> DataFrame:
    """Union the DataFrames and return the maximum of every non-key column per key.

    On :func:`pack_struct` outputs, this is a full outer join of each table's latest rows in a
    single shuffle. The result can be passed back in with new rows for incremental updates.
    """
    combined = union_by_name(dfs)
    value_columns = [name for name in combined.columns if name not in keys]
    return combined.groupBy(*keys).agg(
        *[F.max(name).alias(name) for name in value_columns]
    )
