"""SparkSession creation and recommended configuration for the jobs."""

from __future__ import annotations

import threading
from collections import Counter
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

RECOMMENDED_CONF = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    "spark.sql.variant.allowDuplicateKeys": "true",
    # Share the codegen cache across all micro-batches and jobs in an application.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
    # Recording a Python call site for every column makes wide plans several times slower to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

_CONF_OVERRIDE_LOCK = threading.Lock()
_CONF_OVERRIDE_REFCOUNTS: Counter[tuple[SparkSession, str]] = Counter()
_ORIGINAL_CONF_VALUES: dict[tuple[SparkSession, str], str | None] = {}


def build_session(
    app_name: str = "cliplake",
    master: str | None = None,
    overrides: Mapping[str, str] | None = None,
) -> SparkSession:
    """Get or create a SparkSession. ``master`` defaults to the value passed to spark-submit."""
    builder = SparkSession.builder.appName(app_name).config(
        map={**RECOMMENDED_CONF, **(overrides or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


@contextmanager
def switched_on(spark: SparkSession, setting: str) -> Iterator[None]:
    """Temporarily enable a session config. The last thread to exit restores the original value."""
    override_key = (spark, setting)
    with _CONF_OVERRIDE_LOCK:
        if not _CONF_OVERRIDE_REFCOUNTS[override_key]:
            _ORIGINAL_CONF_VALUES[override_key] = spark.conf.get(setting, None)
            spark.conf.set(setting, "true")
        _CONF_OVERRIDE_REFCOUNTS[override_key] += 1
    try:
        yield
    finally:
        with _CONF_OVERRIDE_LOCK:
            _CONF_OVERRIDE_REFCOUNTS[override_key] -= 1
            if not _CONF_OVERRIDE_REFCOUNTS[override_key]:
                del _CONF_OVERRIDE_REFCOUNTS[override_key]
                spark.conf.unset(setting)
                if (
                    original_value := _ORIGINAL_CONF_VALUES.pop(override_key)
                ) is not None:
                    spark.conf.set(setting, original_value)
