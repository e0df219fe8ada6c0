"""Gap-based sessionization over events pre-aggregated into time slots.

Events in the same slot always belong to the same session. Each key therefore needs at most one row
per slot, regardless of its event count, and aggregates from separate batches can be unioned.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, floor, lag


def aggregate_time_slots(
    events: DataFrame, keys: Sequence[str], max_gap: int
) -> DataFrame:
    """Return the ``first`` and ``last`` event time and the ``events`` count per key and slot."""
    intervals = events.selectExpr(
        *keys, "second AS first", "second AS last", "1 AS events"
    )
    return _merged(intervals, keys, _slot_index(max_gap))


def sessionize(slot_totals: DataFrame, keys: Sequence[str], max_gap: int) -> DataFrame:
    """Merge :func:`aggregate_time_slots` rows into sessions, split at gaps over ``max_gap`` seconds."""
    time_window = Window.partitionBy(*keys).orderBy("first")
    is_new_session = col("first") - lag("last").over(time_window) > max_gap
    slots = _merged(slot_totals, keys, _slot_index(max_gap))
    return _merged(slots, keys, count_if(is_new_session).over(time_window))


def _slot_index(max_gap: int) -> Column:
    return floor(col("first") / (max_gap + 1))


def _merged(intervals: DataFrame, keys: Sequence[str], group_id: Column) -> DataFrame:
    return (
        intervals.withColumn("_group", group_id)
        .groupBy(*keys, "_group")
        .agg(
            F.min("first").alias("first"),
            F.max("last").alias("last"),
            F.sum("events").alias("events"),
        )
        .drop("_group")
    )
