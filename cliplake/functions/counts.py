"""Three parsers for string-encoded counts, and the engagement score computed from them."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    concat,
    length,
    lit,
    ltrim,
    regexp_extract,
    rpad,
    when,
)

from cliplake.settings import Weights

_LONG_MAX = 2**63 - 1
_DECIMAL_PATTERN = r"\A *+([-+]?)(?=\.?\d)(\d*+)\.?(\d*+)(?:[eE]([-+]?\d++))? *+\z"


def plain_count(text: Column) -> Column:
    """Parse a string of 1 to 15 ASCII digits; otherwise return null. Used for metrics."""
    return when(text.rlike(r"\A\d{1,15}\z"), text.try_cast("bigint"))


def strict_count(text: Column) -> Column:
    """Parse a signed 64-bit integer, optionally space-padded; null if invalid. Used for validation."""
    return when(text.rlike(r"\A *[-+]?\d+ *\z"), text.try_cast("bigint"))


def lenient_count(text: Column) -> Column:
    """Parse and truncate any decimal number; 0 on null, invalid text or overflow. Used for ranking."""
    sign, integer, fraction, exponent = (
        regexp_extract(text, _DECIMAL_PATTERN, n) for n in range(1, 5)
    )
    # Truncating the digit string, unlike a cast, never rounds up. The range check bounds its length.
    digits = ltrim(concat(integer, fraction), lit("0"))
    integer_length = (
        length(digits) - length(fraction) + coalesce(exponent.try_cast("int"), lit(0))
    )
    in_range = text.rlike(_DECIMAL_PATTERN) & F.abs(text.try_cast("double")).between(
        1, 1e19
    )
    truncated = when(
        in_range, concat(sign, rpad(digits, integer_length, "0")).try_cast("bigint")
    )
    return coalesce(plain_count(text), truncated, lit(0))


def engagement_score(
    views: Column, likes: Column, comments: Column, weights: Weights
) -> Column:
    """Return the weighted sum of the counts, clamped to bigint so an outlier cannot fail a job."""
    total = (
        views.cast("decimal(19,0)") * weights.views
        + likes.cast("decimal(19,0)") * weights.likes
        + comments.cast("decimal(19,0)") * weights.comments
    )
    bound = when(total > 0, _LONG_MAX).otherwise(-_LONG_MAX - 1)
    return coalesce(total.try_cast("bigint"), bound)
