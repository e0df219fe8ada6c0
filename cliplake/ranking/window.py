"""The previous-day time window for a ranking run."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import UTC, date, datetime, time, timedelta
from zoneinfo import ZoneInfo

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit


@dataclass(frozen=True)
class PreviousDayWindow:
    """Ingestion-time window for the day before ``run_date``, 00:00:00 to 23:59:59.000 inclusive.

    Attributes:
        time_zone: Time zone that defines the day boundaries.
        full_day: Whether to include the last 999 milliseconds of the day.
        as_of: Whether to ignore rows ingested after the window. If false, a video ingested again
            later drops out of the window, so backfilling a past date returns fewer videos.
    """

    run_date: date
    time_zone: str = "UTC"
    full_day: bool = False
    as_of: bool = False

    @classmethod
    def of(
        cls, run_date: date | None = None, time_zone: str = "UTC", **options: bool
    ) -> PreviousDayWindow:
        """Create the window for ``run_date``, which defaults to today in ``time_zone``."""
        return cls(
            run_date or datetime.now(ZoneInfo(time_zone)).date(), time_zone, **options
        )

    @property
    def start_ms(self) -> int:
        """Inclusive start of the window, in epoch milliseconds."""
        return self._midnight_ms(self.run_date - timedelta(days=1))

    @property
    def end_ms(self) -> int:
        """Inclusive end of the window, in epoch milliseconds."""
        return self._midnight_ms(self.run_date) - (1 if self.full_day else 1000)

    def holds(self, timestamp_col: str) -> Column:
        """Return whether ``timestamp_col`` falls within the window, or false if it is null."""
        return coalesce(
            col(timestamp_col).between(self.start_ms, self.end_ms), lit(False)
        )

    def prune(self, df: DataFrame) -> DataFrame:
        """Filter to the rows needed to tell whether a video's latest record is in the window.

        Earlier rows cannot affect the result, so the scan skips them. Later rows must be kept
        unless ``as_of`` is set.
        """
        df = df.filter(col("_timestamp") >= self.start_ms)
        if self.as_of:
            df = df.filter(col("_timestamp") <= self.end_ms)
        if "ingest_date" in df.columns:
            end_date = _utc_date(self.end_ms) if self.as_of else date.max
            df = df.filter(
                col("ingest_date").between(_utc_date(self.start_ms), end_date)
            )
        return df

    def _midnight_ms(self, day: date) -> int:
        return (
            int(datetime.combine(day, time(), ZoneInfo(self.time_zone)).timestamp())
            * 1000
        )


def _utc_date(epoch_ms: int) -> date:
    return datetime.fromtimestamp(epoch_ms // 1000, UTC).date()
