"""Prevent Spark from re-evaluating an expensive expression at every reference."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, explode, transform


def with_column_evaluated_once(df: DataFrame, name: str, expr: Column) -> DataFrame:
    """Add a column whose expression Spark cannot inline into downstream filters and projections."""
    return df.select("*", explode(array(expr)).alias(name))


def let(expr: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(expr)``, evaluating ``expr`` once no matter how often it is referenced."""
    return transform(array(expr), func)[0]
