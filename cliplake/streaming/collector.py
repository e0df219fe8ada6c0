"""End-to-end collection against the live platform API, from keywords to enriched hits."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, unix_millis

from cliplake.collection import search
from cliplake.collection.fetching import Fetcher, DailyVideoRequester
from cliplake.collection.ingest import RESUMABLE_OUTCOMES
from cliplake.concurrency import run_concurrently
from cliplake.operators.combine import lookup_join
from cliplake.ranking.digest import DigestTables
from cliplake.settings import DEFAULTS, Settings
from cliplake.sinks.delivery import Sender
from cliplake.sinks.image_store import ImageStore
from cliplake.sinks.tables import AppendTable, new_write_tag
from cliplake.sinks.topics import Outbox
from cliplake.sources.catalog import outbox_to_hit_events
from cliplake.sources.schemas import TABLES, string_columns
from cliplake.storage import scratch_scope
from cliplake.streaming.carryover import PendingHitJob
from cliplake.streaming.enrichment import CommentJob, MetadataJob, ThumbnailJob
from cliplake.streaming.intake import ForwardingJob, LandingJob

_SEARCH_REQUEST_COLUMNS = {
    **TABLES["search_keywords"],
    **string_columns("request_id", "sort_order", "result_type"),
    "requested_at": "timestamp",
}


class Collector:
    """Runs the collection pipeline, storing topics and lake tables for all runs in one ``folder``.

    Work that exceeds the quota is deferred to a later run: unstarted searches, the remaining pages
    of interrupted searches, and hits with missing responses. Searches and hits are always published
    to ``<folder>/outbox``; enriched rows are published only to ``outbox``, if provided. If ``sender``
    is provided, hits for ``forwarded_keyword`` are forwarded to it.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        fetcher: Fetcher,
        sizes: Sequence[str] = (),
        *,
        outbox: Outbox | None = None,
        settings: Settings = DEFAULTS,
        sender: Sender | None = None,
        api_key: str | None = None,
        forwarded_keyword: str = "1",
    ) -> None:
        self._spark = spark
        self._folder = folder
        self._fetcher = fetcher
        self._settings = settings
        self._searches = AppendTable(
            spark, f"{folder}/searches", _SEARCH_REQUEST_COLUMNS
        )
        self._events = AppendTable(
            spark, f"{folder}/events", TABLES["hit_events"], key="msg_key"
        )
        self._fed: str | None = None

        job_kwargs = {"outbox": outbox, "settings": settings}
        detail_requester, comment_requester = (
            DailyVideoRequester(fetcher, name) for name in ("detail", "comments")
        )
        self.store = ImageStore(spark, f"{folder}/images", settings=settings)
        self.landing = LandingJob(spark, f"{folder}/landing")
        self.metadata = MetadataJob(
            spark, f"{folder}/metadata", detail_requester.pages, **job_kwargs
        )
        self.comments = CommentJob(
            spark, f"{folder}/comments", comment_requester.pages, **job_kwargs
        )
        self.thumbnails = ThumbnailJob(
            spark,
            f"{folder}/thumbnails",
            fetcher.images,
            self.store,
            sizes,
            **job_kwargs,
        )
        self._free_jobs = [self.landing, self.thumbnails]
        if sender:
            self._free_jobs.append(
                ForwardingJob(
                    spark, f"{folder}/forwarding", sender, api_key, forwarded_keyword
                )
            )
        # Metadata gets quota priority because the digest depends on it.
        self._quota_jobs = [
            PendingHitJob(spark, f"{job.folder}/waiting", requester, [job])
            for job, requester in (
                (self.metadata, detail_requester),
                (self.comments, comment_requester),
            )
        ]

    def run(self, keywords: DataFrame, keyword_id: int | None = None) -> None:
        """Queue a search for each keyword without an open search, then call :meth:`resume`."""
        now = self._fetcher.clock()
        planned_searches = search.requests(keywords, now, keyword_id, self._settings)
        new_searches = (
            planned_searches.withColumns(
                {"request_id": col("id"), "requested_at": lit(now)}
            )
            .join(self.open_searches(), "keyword_id", "anti")
            .join(self._searches.read(), "request_id", "anti")
        )
        self._searches.append(new_searches, new_write_tag())
        self.resume(keywords)

    def resume(self, keywords: DataFrame) -> None:
        """Resume open searches and pending hits up to the quota limit.

        Pages are fetched round-robin, starting with the longest-waiting search, so that long
        searches cannot starve other keywords.
        """
        priority_order = [coalesce("served_at", "requested_at"), "step"]
        with scratch_scope(self._spark):
            self._feed_last_events()
            self._fetcher.collect("search", self._searches.read(), priority_order)
            self._publish_new_pages(keywords)
            if not self._feed_last_events():
                for job in self._quota_jobs:
                    job.catch_up()

    def open_searches(self) -> DataFrame:
        """Return searches that have not started or were interrupted by the quota limit."""
        progress = self._fetcher.logs["search"].progress(self._searches.read())
        return progress.filter(col("ending").isin(*RESUMABLE_OUTCOMES))

    def is_finished(self) -> bool:
        """Return True if there are no open searches or pending hits."""
        pending_dfs = [
            self.open_searches(),
            *[job.waiting() for job in self._quota_jobs],
        ]
        return all(df.isEmpty() for df in pending_dfs)

    def digest_tables(self, ignored: DataFrame) -> DigestTables:
        """Return the data collected so far as input tables for digest ranking."""
        parts = [
            self.metadata.table(name)
            for name in ("video_statistics", "video_topic_details")
        ]
        return DigestTables(self.landing.landed(), *parts, ignored)

    def _publish_new_pages(self, keywords: DataFrame) -> None:
        """Publish searches that have new pages and store their new hits as one batch of events.

        The batch reuses the write tag of the latest pages it includes.
        """
        log = self._fetcher.logs["search"]
        last_published_tag = self._events.last_tag()
        if log.table.last_tag() == last_published_tag:
            return
        updated_df = self._searches.read().join(
            log.table.read_after(last_published_tag), "request_id", "semi"
        )
        pages = lookup_join(
            log.pages(updated_df),
            updated_df.select("request_id", "keyword_id"),
            "request_id",
        )
        pages = pages.withColumnRenamed("request_id", "search_id").select(
            *TABLES["search_pages"]
        )
        outbox = search.publish_searches(
            keywords, pages, self._folder, settings=self._settings
        )

        (start_ms,) = updated_df.agg(unix_millis(F.min("requested_at"))).first()
        hits = outbox.messages().filter(
            (col("topic") == "videos") & (col("timestamp") >= start_ms)
        )
        events = outbox_to_hit_events(hits).withColumn(
            "received_at", lit(self._fetcher.clock())
        )
        new_events = events.join(self._events.read_keys(events), "msg_key", "anti")
        self._events.append(new_events, log.table.last_tag())

    def _feed_last_events(self) -> bool:
        """Dispatch the latest, possibly interrupted, batch to every job. Return False if already done."""
        tag = self._events.last_tag()
        if tag == self._fed:
            return False
        events = self._events.read([tag])

        def run_quota_jobs() -> None:
            for job in self._quota_jobs:
                job.process(events, tag)

        run_concurrently(
            self._spark,
            run_quota_jobs,
            *[partial(j.process, events, tag) for j in self._free_jobs],
        )
        self._fed = tag
        return True
