"""Shared API response parsing. A page is valid if it has no error and a JSON ``items`` array."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, when

from cliplake.functions import documents
from cliplake.functions.evaluation import with_column_evaluated_once


def parse_pages(pages: DataFrame, keep_spelling: bool = True) -> DataFrame:
    """Parse the body into the VARIANT column ``page`` and add ``item_count`` and ``next_token``.

    All three are null for invalid pages. Already parsed input is returned unchanged.
    """
    if get_parsed_columns(pages):
        return pages
    parsed = documents.parse_object(pages, "body", "page", keep_spelling)
    item_count = when(col("error").isNull(), documents.size("page", "items"))
    return (
        with_column_evaluated_once(parsed, "item_count", item_count)
        .withColumn("page", expr("if(item_count IS NULL, NULL, page)"))
        .withColumn("next_token", documents.text("page", "nextPageToken"))
    )


def get_parsed_columns(pages: DataFrame) -> list[str]:
    """Return the columns added by :func:`parse_pages`, or an empty list for unparsed pages."""
    return ["page", "item_count", "next_token"] if "page" in pages.columns else []


def with_item_count(pages: DataFrame) -> DataFrame:
    """Add only ``item_count`` and ``next_token``, using the faster parsing mode."""
    return parse_pages(pages, keep_spelling=False).drop("page")


def is_quota_error(error: Column) -> Column:
    """Check whether the error message contains "quota" (case-insensitive)."""
    return error.rlike("(?i)quota")
