"""Date ranges for jobs that support partial backfills."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from cliplake.functions.times import DAY_MS


@dataclass(frozen=True)
class DayRange:
    """An inclusive date range from ``first`` to ``last``. ``None`` leaves that end unbounded."""

    first: date | None = None
    last: date | None = None

    @property
    def is_one_day(self) -> bool:
        """Whether the range spans exactly one day."""
        return self.first is not None and self.first == self.last

    def covers(self, day: date) -> bool:
        """Check whether ``day`` is in the range."""
        return (self.first or date.min) <= day <= (self.last or date.max)

    def shifted(self, days: int) -> DayRange:
        """Return the range shifted by the given number of days."""
        return DayRange(
            *[
                bound and bound + timedelta(days=days)
                for bound in (self.first, self.last)
            ]
        )

    def landed(self, df: DataFrame) -> DataFrame:
        """Filter to rows ingested in this range, using predicates that push down to the scan."""
        if self.first:
            df = df.filter(col("_timestamp") >= _midnight_ms(self.first))
        if self.last:
            df = df.filter(col("_timestamp") < _midnight_ms(self.last) + DAY_MS)
        if "ingest_date" in df.columns:
            ingest_date = col("ingest_date")
            df = df.filter(ingest_date >= self.first) if self.first else df
            df = df.filter(ingest_date <= self.last) if self.last else df
        return df


ALL_DAYS = DayRange()


def _midnight_ms(day: date) -> int:
    return (day - date(1970, 1, 1)).days * DAY_MS
