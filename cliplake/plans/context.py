"""Shared defaults and helpers for the predefined queries."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from cliplake.collection.hits import extract_valid_hits
from cliplake.sources.catalog import Catalog
from cliplake.storage import new_scratch_path

# Queries default to a fixed report date so that their results are reproducible.
# The underlying jobs default to today.
REPORT_DATE = date(2024, 1, 31)


def resolve_output_folder(spark: SparkSession, out: str | None, label: str) -> str:
    """``out`` if the caller named one, else a new folder below ``spark.checkpoint.dir``."""
    return out or new_scratch_path(spark, label)


def load_hits(catalog: Catalog, *fields: str) -> DataFrame:
    """Load valid, deduplicated hits from the catalog's ``hit_events`` table."""
    return extract_valid_hits(catalog["hit_events"], fields)
