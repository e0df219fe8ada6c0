"""Store each raw response once, unmodified, and track which requests are still pending."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit, struct, when

from cliplake.collection.responses import is_quota_error, with_item_count
from cliplake.functions.identifiers import message_key
from cliplake.functions.times import utc_date
from cliplake.operators.combine import lookup_join, prefilter_if_large
from cliplake.operators.snapshots import newest, oldest
from cliplake.sinks.tables import AppendTable, new_write_tag
from cliplake.sources.pages import PAGE_COLUMNS, PageSource
from cliplake.storage import materialize, staged

# Other failures, such as disabled comments, are not retried: they would use quota on every run.
RESUMABLE_OUTCOMES = ("quota", "unanswered")


class PageLog:
    """Raw page table for one endpoint, with one row per response or error."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.table = AppendTable(spark, path, PAGE_COLUMNS, key="request_id")

    def collect(
        self,
        requests: DataFrame,
        source: PageSource,
        resumable_outcomes: Sequence[str] = RESUMABLE_OUTCOMES,
    ) -> DataFrame:
        """Fetch new requests and resume those whose ``ending`` is in ``resumable_outcomes``.

        ``requests`` has one row per ``request_id``, with any parameters that ``source`` needs. The
        source also receives ``served_at``, the time of each request's last attempt. Returns the
        appended rows.
        """
        if not self.table.version():
            initial_state = [
                "string(NULL) AS page_token",
                "1 AS step",
                "timestamp(NULL) AS served_at",
            ]
            return self.table.append(
                source(requests.selectExpr("*", *initial_state)), new_write_tag()
            )
        unfinished = self.progress(requests, times=True).filter(
            col("ending").isin(*resumable_outcomes)
        )
        next_requests = unfinished.selectExpr(
            *requests.columns,
            "resume_token AS page_token",
            "int(pages + 1) AS step",
            "served_at",
        )
        observation = Observation()
        started_count = expr("count_if(step > 1 OR served_at IS NOT NULL) AS begun")
        observed = next_requests.observe(
            observation, count("*").alias("open"), started_count
        )
        with staged(observed, "requests") as pending:
            if not observation.get["open"]:
                return self.table.read([])
            # Only resumed requests can return pages that are already logged.
            if not observation.get["begun"]:
                return self.table.append(source(pending), new_write_tag())
            with staged(source(pending), "pages") as fetched_pages:
                return self.table.append(
                    self._without_repeats(fetched_pages), new_write_tag()
                )

    def collect_in_rounds(
        self,
        requests: DataFrame,
        source: Callable[[DataFrame, int], DataFrame],
        get_remaining_calls: Callable[[], int],
        resumable_outcomes: Sequence[str] = RESUMABLE_OUTCOMES,
    ) -> bool:
        """Collect until no requests are pending or the quota is exhausted.

        ``source`` receives the number of remaining calls. Page counts are not known in advance, so
        each round reallocates the calls left unused by the previous one. Returns ``True`` if a round
        found no pending requests; otherwise, use :meth:`progress` to check whether any remain.
        """
        while remaining_calls := get_remaining_calls():
            previous_tag = self.table.last_tag()
            logged_pages = self.collect(
                requests,
                lambda pending: source(pending, remaining_calls),
                resumable_outcomes,
            )
            if self.table.last_tag() == previous_tag:
                return True
            if logged_pages.filter("next_token != ''").isEmpty():
                break
        return False

    def calls_since(self, start: datetime) -> DataFrame:
        """Return the ``error`` (null if none) of every call made at or after ``start``."""
        return self.table.read().filter(col("fetched_at") >= start).select("error")

    def attempts(self) -> DataFrame:
        """Return all logged attempts, including failures that were later retried successfully."""
        return self.table.read().filter("request_id IS NOT NULL")

    def pages(self, requests: DataFrame | None = None) -> DataFrame:
        """Return the latest attempt for each request and step.

        ``requests`` is only a prefilter hint, so the result may include other requests too.
        """
        if self.table.version() <= 1:
            return self.attempts()
        key_columns = ["request_id", "step"]
        order_columns = ["item_count", "fetched_at"]
        value_columns = [
            name for name in PAGE_COLUMNS if name not in (*key_columns, *order_columns)
        ]
        return newest(
            self._attempts_at(requests), key_columns, value_columns, order_columns
        )

    def progress(self, requests: DataFrame, times: bool = False) -> DataFrame:
        """Add each request's counts of valid ``pages`` and ``items``, and its status as ``ending``.

        ``ending`` is ``complete``, or the reason pagination stopped at ``resume_token``: ``quota``,
        ``failed``, ``unanswered`` or ``loop``. With ``times``, also adds ``served_at``, the time of
        the last attempt.
        """
        attempts = self._attempts_at(requests).withColumn(
            "quota", is_quota_error(col("error"))
        )
        attempt_struct = struct(
            "step", "item_count", "fetched_at", "quota", "page_token", "next_token"
        )
        pagination_state = attempts.groupBy("request_id").agg(
            count("item_count").alias("pages"),
            F.sum("item_count").alias("items"),
            F.max(attempt_struct).alias("last"),
        )
        seen_tokens = _get_successful_page_tokens(attempts).selectExpr(
            "request_id", "page_token AS wanted", "true AS loop"
        )
        pagination_state = pagination_state.withColumn(
            "wanted", expr("nullif(last.next_token, '')")
        )
        pagination_state = pagination_state.join(
            seen_tokens, ["request_id", "wanted"], "left"
        )
        return requests.join(pagination_state, "request_id", "left").selectExpr(
            *requests.columns,
            "coalesce(pages, 0) AS pages",
            "coalesce(items, 0) AS items",
            """CASE WHEN last IS NULL THEN 'unanswered'
                    WHEN last.quota THEN 'quota'
                    WHEN last.item_count IS NULL THEN 'failed'
                    WHEN wanted IS NULL THEN 'complete'
                    WHEN loop THEN 'loop'
                    ELSE 'unanswered' END AS ending""",
            "if(last.item_count IS NULL, last.page_token, wanted) AS resume_token",
            *(["last.fetched_at AS served_at"] if times else []),
        )

    def _attempts_at(self, requests: DataFrame | None) -> DataFrame:
        if requests is None or self.table.version() <= 1:
            return self.attempts()
        return prefilter_if_large(self.attempts(), requests, "request_id")

    def _without_repeats(self, fetched_pages: DataFrame) -> DataFrame:
        """Truncate each resumed request at the first page token already fetched by an earlier run.

        Calls from that point on still count against the quota, so their rows are kept with a null
        ``request_id`` and ``body``.
        """
        previous_attempts = self._attempts_at(fetched_pages)
        first_duplicates = (
            fetched_pages.join(
                _get_successful_page_tokens(previous_attempts),
                ["request_id", "page_token"],
                "semi",
            )
            .groupBy("request_id")
            .agg(F.min("step").alias("repeats_at"))
        )
        new_attempts = fetched_pages.join(
            previous_attempts, ["request_id", "step", "fetched_at"], "anti"
        )
        is_new_page = expr("repeats_at IS NULL OR step < repeats_at")
        return lookup_join(
            new_attempts, first_duplicates, "request_id", "left"
        ).withColumns(
            {name: when(is_new_page, col(name)) for name in ("request_id", "body")}
        )


def _get_successful_page_tokens(attempts: DataFrame) -> DataFrame:
    return attempts.filter("item_count IS NOT NULL").select("request_id", "page_token")


def with_daily_request(df: DataFrame, time_column: str) -> DataFrame:
    """Add ``run_date`` and a ``request_id`` shared by all rows with the same video and date."""
    dated_df = df.withColumn("run_date", utc_date(time_column))
    return dated_df.withColumn(
        "request_id", message_key(col("run_date").cast("string"), "video_id")
    )


def aggregate_daily_requests(hits: DataFrame) -> DataFrame:
    """Return one request per video and day, with its hit count in ``shared_by``.

    ``hits`` must already have the ``request_id`` added by :func:`with_daily_request`.
    """
    return hits.groupBy("request_id", "video_id").agg(count("*").alias("shared_by"))


@dataclass(frozen=True)
class RecordedDetailSource:
    """A page source that replays the day's earliest ``detail_pages`` row for each daily request."""

    pages: DataFrame

    def __call__(self, requests: DataFrame) -> DataFrame:
        responses = oldest(
            with_daily_request(self.pages, "fetched_at"),
            ["request_id"],
            ["body", "error"],
            order=["fetched_at", "hit_id"],
        )
        matched = requests.filter("step = 1").join(responses, "request_id")
        return with_item_count(matched.withColumn("page_no", lit(1))).select(
            *PAGE_COLUMNS
        )


def fetch_details(hits: DataFrame, source: PageSource, log: PageLog) -> DataFrame:
    """Fetch each video's metadata once per day and add the request's ``outcome`` to every hit."""
    hits = materialize(with_daily_request(hits, "received_at"), "hits")
    requests = aggregate_daily_requests(hits)
    log.collect(requests, source)
    responses = (
        log.pages().filter("step = 1").select("request_id", "fetched_at", "item_count")
    )
    request_results = requests.drop("video_id").join(responses, "request_id", "left")
    outcome = expr("""CASE WHEN fetched_at IS NULL THEN 'unanswered'
                WHEN item_count IS NULL THEN 'failed'
                WHEN item_count = 0 THEN 'gone'
                ELSE 'ok' END""")
    return lookup_join(hits, request_results, "request_id").withColumn(
        "outcome", outcome
    )
