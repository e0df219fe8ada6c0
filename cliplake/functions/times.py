"""Timestamp, date and duration helpers. Dates are in UTC unless stated otherwise."""

from __future__ import annotations

from functools import reduce
from operator import add

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    date_from_unix_date,
    expr,
    floor,
    lit,
    pmod,
    regexp_extract,
    replace,
    timestamp_add,
    timestamp_micros,
    translate,
    unix_micros,
    unix_millis,
    unix_seconds,
    when,
)

HOUR_SECONDS = 3600
DAY_SECONDS = 86_400
HOUR_MS = HOUR_SECONDS * 1000
DAY_MS = DAY_SECONDS * 1000

# The platform resets its quota at midnight at the fixed offset UTC-7.
QUOTA_RESET_SECONDS = 7 * HOUR_SECONDS

_DATE_AND_TIME = r"\A(?!0000)\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d"
_RFC_3339 = rf"(?i){_DATE_AND_TIME}(?:\.\d+)?(?:Z|[-+](?:[01]\d|2[0-3]):[0-5]\d)\z"

_AMOUNT = r"(\d+(?:[.,]\d+)?)"
_DURATION = (
    rf"\AP(?=T?\d)(?:{_AMOUNT}W)?(?:{_AMOUNT}D)?"
    rf"(?:T(?:{_AMOUNT}H)?(?:{_AMOUNT}M)?(?:{_AMOUNT}S)?)?\z"
)
_UNIT_SECONDS = (7 * DAY_SECONDS, DAY_SECONDS, HOUR_SECONDS, 60, 1)


def epoch_ms_to_date(epoch_ms: Column) -> Column:
    """Convert epoch milliseconds to a date."""
    return date_from_unix_date(floor(epoch_ms / DAY_MS))


def ingest_date_column() -> Column:
    """Derive the ``ingest_date`` column from a lake row's ``_timestamp``."""
    return epoch_ms_to_date(col("_timestamp")).alias("ingest_date")


def is_in_last_second_of_day(epoch_ms: Column) -> Column:
    """Check whether the time is after 23:59:59.000, the end of the digest window."""
    return pmod(epoch_ms, lit(DAY_MS)) > DAY_MS - 1000


def utc_date(instant: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return epoch_ms_to_date(unix_millis(instant))


def quota_date(instant: Column | str) -> Column:
    """Return the quota date that a request at this timestamp counts against."""
    return epoch_ms_to_date(unix_millis(instant) - QUOTA_RESET_SECONDS * 1000)


def format_stamp(instant: Column | str) -> Column:
    """Format a timestamp as ``yyyy-MM-ddTHH:mm:ssZ``, the format used in collected rows."""
    timestamp_ntz = timestamp_add(
        "SECOND", unix_seconds(instant), expr("TIMESTAMP_NTZ '1970-01-01'")
    )
    return concat(replace(timestamp_ntz.cast("string"), lit(" "), lit("T")), lit("Z"))


def parse_timestamp(text: Column) -> Column:
    """Parse a ``yyyy-MM-ddTHH:mm:ssZ`` string as a timestamp; return null if invalid."""
    return when(text.rlike(rf"{_DATE_AND_TIME}Z\z"), text.try_cast("timestamp"))


def parse_epoch_seconds(text: Column) -> Column:
    """Parse a string with :func:`parse_timestamp` and return epoch seconds."""
    return unix_seconds(parse_timestamp(text))


def parse_rfc3339(text: Column) -> Column:
    """Parse an RFC 3339 timestamp, including fractional seconds and offset; null if invalid."""
    # Apply the offset manually: Spark supports up to 18 hours, but RFC 3339 allows 23:59.
    local_datetime = translate(
        regexp_extract(text, r"\A(.{19}(?:\.\d{1,6})?)", 1), "t", "T"
    )
    offset = coalesce(
        regexp_extract(text, r"([-+]\d\d:\d\d)\z", 1).try_cast(
            "interval hour to minute"
        ),
        expr("INTERVAL '0:0' HOUR TO MINUTE"),
    )
    parsed_as_utc = concat(local_datetime, lit("Z")).try_cast("timestamp")
    return when(text.rlike(_RFC_3339), parsed_as_utc - offset)


def is_duration(text: Column) -> Column:
    """Check whether the text is an ISO 8601 duration such as ``PT1H2M3S``; never returns null.

    At least one unit is required. Years and months are rejected because they have no fixed length.
    """
    return coalesce(text.rlike(_DURATION), lit(False))


def duration_seconds(text: Column) -> Column:
    """Convert a duration to seconds; return null if :func:`is_duration` rejects it."""

    def parse_component(group: int) -> Column:
        digits = translate(regexp_extract(text, _DURATION, group), ",", ".")
        return concat(lit("0"), digits).cast("double")

    components = [
        parse_component(group) * seconds
        for group, seconds in enumerate(_UNIT_SECONDS, start=1)
    ]
    return when(is_duration(text), reduce(add, components))


def quota_day(instant: Column | str) -> Column:
    """Return the quota date that a request at this timestamp counts against."""
    return epoch_ms_to_date(unix_millis(instant) - QUOTA_RESET_SECONDS * 1000)


def next_quota_reset(instant: Column | str) -> Column:
    """Return the first quota reset at or after this timestamp."""
    micros = unix_micros(instant)
    micros_to_reset = pmod(
        QUOTA_RESET_SECONDS * 1_000_000 - micros, lit(DAY_SECONDS * 1_000_000)
    )
    return timestamp_micros(micros + micros_to_reset)
