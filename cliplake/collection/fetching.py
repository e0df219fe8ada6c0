"""Call the platform API within its daily quota, without sending duplicate requests.

Every response is first written to raw tables, and downstream steps read only from those. Quota
usage is computed from the same tables, so it persists across restarts.
"""

from __future__ import annotations

import sys
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import UTC, datetime
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_and, bool_or, col, count, lit, posexplode, when

from cliplake.collection.ingest import (
    RESUMABLE_OUTCOMES,
    PageLog,
    aggregate_daily_requests,
    with_daily_request,
)
from cliplake.collection.responses import is_quota_error, parse_pages
from cliplake.functions.identifiers import message_key
from cliplake.functions.times import (
    DAY_SECONDS,
    QUOTA_RESET_SECONDS,
    quota_date,
    utc_date,
)
from cliplake.operators.combine import fan_out_join, lookup_join, union_by_name
from cliplake.sinks.tables import AppendTable, new_write_tag
from cliplake.sources.pages import utc_now, allocate_quota
from cliplake.sources.platform import DOWNLOAD_COLUMNS, ENDPOINTS, Platform

HitPageSource = Callable[[DataFrame, int], DataFrame]
"""A page source that also takes the maximum number of API calls it may make.

Each request has an ``endpoint`` and the hit's ``hit_id`` and ``video_id``. Requests are prioritized
by ``msg_no``, then ``turn``.
"""

_DOWNLOAD_KEY = ["image_url", "run_date"]
_HIT_ENDPOINTS = ["detail", "comments"]


@dataclass(frozen=True)
class Quota:
    """The daily quota in units and the cost per page of each endpoint.

    Searches stop at ``search_share`` of the units, so that their hits can still be enriched.
    """

    units: int = 10_000
    search: int = 100
    detail: int = 1
    comments: int = 1
    search_share: float = 0.5


def get_last_quota_reset(now: datetime) -> datetime:
    """Return the time of the most recent quota reset."""
    seconds = int(now.timestamp())
    return datetime.fromtimestamp(
        seconds - (seconds - QUOTA_RESET_SECONDS) % DAY_SECONDS, UTC
    )


class Fetcher:
    """Fetches pages and images into raw tables under ``raw_dir``.

    Without a ``quota``, requests are unlimited until the platform returns a quota error.
    """

    def __init__(
        self,
        spark: SparkSession,
        raw_dir: str,
        platform: Platform,
        quota: Quota | None = None,
        clock: Callable[[], datetime] = utc_now,
    ) -> None:
        self.logs = {
            endpoint: PageLog(spark, f"{raw_dir}/{endpoint}") for endpoint in ENDPOINTS
        }
        self.clock = clock
        self._downloads = AppendTable(
            spark, f"{raw_dir}/images", DOWNLOAD_COLUMNS, key="image_url"
        )
        self._platform = platform
        self._quota = quota or Quota(units=sys.maxsize // 2)

    def collect(
        self, endpoint: str, requests: DataFrame, order: Sequence[Column | str]
    ) -> None:
        """Start or resume the requests within the remaining quota.

        Calls are allocated round-robin: every pending request gets one page before any gets a
        second. If there are too few calls, requests are prioritized by ``order``.
        """
        self.logs[endpoint].collect_in_rounds(
            requests,
            lambda pending, max_calls: self._platform.pages(
                endpoint, allocate_quota(pending, max_calls, order)
            ),
            partial(self.calls_left, endpoint),
        )

    def calls_left(self, endpoint: str) -> int:
        """Return the endpoint's remaining calls for today, or 0 after a quota error."""
        last_reset = get_last_quota_reset(self.clock())
        calls = union_by_name(
            log.calls_since(last_reset).withColumn(
                "units", lit(getattr(self._quota, name))
            )
            for name, log in self.logs.items()
        )
        units_used, has_quota_error = calls.agg(
            F.sum("units"), bool_or(is_quota_error(calls.error))
        ).first()
        limit = int(
            self._quota.units
            * (self._quota.search_share if endpoint == "search" else 1)
        )
        return (
            0
            if has_quota_error
            else max(limit - (units_used or 0), 0) // getattr(self._quota, endpoint)
        )

    def images(self, requests: DataFrame) -> DataFrame:
        """Download each URL once per day and join the result to every hit that requested it."""
        dated_requests = requests.select(
            "hit_id", "image_url", utc_date("received_at").alias("run_date")
        )
        download_keys = dated_requests.select(*_DOWNLOAD_KEY).distinct()
        new_keys = download_keys.join(
            self._downloads.read_keys(dated_requests), _DOWNLOAD_KEY, "anti"
        )
        self._downloads.append(self._platform.images(new_keys), new_write_tag())
        return lookup_join(
            dated_requests, self._downloads.read_keys(dated_requests), _DOWNLOAD_KEY
        )


@dataclass(frozen=True)
class DailyVideoRequester:
    """Sends an endpoint one request per video and arrival date, shared by all matching hits."""

    fetcher: Fetcher
    endpoint: str

    def calls_left(self) -> int:
        """Return the number of calls remaining in today's quota."""
        return self.fetcher.calls_left(self.endpoint)

    def settle(self, hits: DataFrame) -> DataFrame:
        """Fetch within the remaining quota and flag hits with a finished request as ``settled``."""
        keyed_hits = with_daily_request(hits, "received_at")
        requests = aggregate_daily_requests(keyed_hits)
        # Request ids are prefixed with their date, so the oldest are fetched first.
        self.fetcher.collect(self.endpoint, requests, order=[])
        is_settled = (~col("ending").isin(*RESUMABLE_OUTCOMES)).alias("settled")
        progress = self.fetcher.logs[self.endpoint].progress(requests)
        return lookup_join(
            keyed_hits, progress.select("request_id", is_settled), "request_id"
        )

    def pages(self, hits: DataFrame) -> DataFrame:
        """Return the response pages for each ``hit_id``, parsing shared pages only once."""
        keyed_hits = with_daily_request(hits, "received_at").select(
            "hit_id", "request_id"
        )
        logged_pages = self.fetcher.logs[self.endpoint].pages(keyed_hits)
        return fan_out_join(
            keyed_hits,
            parse_pages(logged_pages.drop("item_count", "next_token")),
            "request_id",
        )


@dataclass(frozen=True)
class LiveHitPageSource:
    """Fetches pages for hits concurrently, so a request with many pages does not block others."""

    platform: Platform

    def __call__(self, requests: DataFrame, max_calls: int) -> DataFrame:
        allocated = allocate_quota(requests, max_calls, ["msg_no", "turn"])
        return union_by_name(
            self.platform.pages(endpoint, allocated.filter(col("endpoint") == endpoint))
            for endpoint in _HIT_ENDPOINTS
        )


class HitRequester:
    """Requests metadata and then comments for each hit, in ``msg_no`` order.

    Makes at most ``max_daily_calls`` calls per quota day, including failed ones. No hit is processed
    before the day on which it or any preceding hit arrived. With ``retry_quota_errors``, a quota
    error stops calls for the day and its request is retried later; no other failed request is
    ever retried.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        source: HitPageSource,
        max_daily_calls: int,
        clock: Callable[[], datetime] = utc_now,
        retry_quota_errors: bool = True,
    ) -> None:
        self._log = PageLog(spark, path)
        self._source = source
        self._daily_calls = max_daily_calls
        self._clock = clock
        self._resumed = RESUMABLE_OUTCOMES if retry_quota_errors else ("unanswered",)

    def calls_left(self) -> int:
        """Return the number of calls remaining in today's quota."""
        calls = self._log.calls_since(get_last_quota_reset(self._clock()))
        calls_used, has_quota_error = calls.agg(
            count("*"), bool_or(is_quota_error(calls.error))
        ).first()
        return (
            0
            if has_quota_error and "quota" in self._resumed
            else max(self._daily_calls - calls_used, 0)
        )

    def last_call_at(self) -> datetime | None:
        """Return the time of the latest call, or ``None`` if no call has been made."""
        (latest,) = self._log.attempts().agg(F.max("fetched_at")).first()
        return latest and latest.astimezone(UTC)

    def settle(self, hits: DataFrame) -> DataFrame:
        """Fetch pages for deduplicated hits within the quota; flag finished hits as ``settled``."""
        is_future = quota_date("received_at") > quota_date(lit(self._clock()))
        msg_no = col("msg_no")
        first_msg_no, first_future_msg_no = hits.agg(
            F.min(msg_no), F.min(when(is_future, msg_no))
        ).first()
        if first_future_msg_no is not None and first_future_msg_no == first_msg_no:
            return hits.withColumn("settled", lit(False))
        is_due = (
            lit(True) if first_future_msg_no is None else msg_no < first_future_msg_no
        )
        requests = _build_hit_requests(hits.filter(is_due))
        if self._log.collect_in_rounds(
            requests, self._source, self.calls_left, self._resumed
        ):
            return hits.withColumn("settled", is_due).fillna({"settled": False})
        progress = self._log.progress(requests).groupBy(col("hit_id").alias("id"))
        hit_status = progress.agg(
            bool_and(~col("ending").isin(*self._resumed)).alias("settled")
        )
        return hits.join(hit_status, "id", "left").fillna({"settled": False})

    def pages(self, endpoint: str, hits: DataFrame) -> DataFrame:
        """Return the endpoint's response pages for each ``hit_id``."""
        keyed_hits = hits.select(
            "hit_id", message_key(lit(endpoint), "hit_id").alias("request_id")
        )
        return lookup_join(self._log.pages(keyed_hits), keyed_hits, "request_id")

    def usage(self, hits: DataFrame) -> DataFrame:
        """Return the ``requests`` count, ``first_day`` and ``last_day`` for each hit ``id``."""
        attempts = lookup_join(
            self._log.attempts(), _build_hit_requests(hits), "request_id"
        )
        return attempts.groupBy(col("hit_id").alias("id")).agg(
            F.min(quota_date("fetched_at")).alias("first_day"),
            F.max(quota_date("fetched_at")).alias("last_day"),
            count("*").alias("requests"),
        )


def _build_hit_requests(hits: DataFrame) -> DataFrame:
    exploded_endpoints = posexplode(lit(_HIT_ENDPOINTS)).alias("turn", "endpoint")
    requests = hits.select(
        col("id").alias("hit_id"), "video_id", "msg_no", exploded_endpoints
    )
    return requests.withColumn("request_id", message_key("endpoint", "hit_id"))
