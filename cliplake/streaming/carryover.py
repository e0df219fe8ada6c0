"""Streaming hit enrichment that carries pending hits over when the daily quota is exhausted."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from cliplake.collection.fetching import HitRequester
from cliplake.collection.hits import HIT_ID_COLUMNS
from cliplake.concurrency import run_concurrently
from cliplake.functions.times import quota_date
from cliplake.operators.combine import union_by_name
from cliplake.operators.snapshots import oldest
from cliplake.settings import DEFAULTS, Settings
from cliplake.sinks.tables import AppendTable, new_write_tag
from cliplake.sinks.topics import Outbox
from cliplake.sources.schemas import string_columns
from cliplake.storage import cached
from cliplake.streaming.enrichment import CommentJob, EnrichmentJob, MetadataJob
from cliplake.streaming.hit_job import HitJob

_HIT = {
    **string_columns(*HIT_ID_COLUMNS),
    "received_at": "timestamp",
    "msg_no": "bigint",
}


class RequestTracker(Protocol):
    """Fetches responses for hits within a quota and tracks the progress of each request."""

    def calls_left(self) -> int:
        """Return the number of API calls remaining in today's quota."""

    def settle(self, hits: DataFrame) -> DataFrame:
        """Fetch responses up to the quota limit and mark completed hits as ``settled``."""


class PendingHitJob(HitJob):
    """Buffers each hit until all its responses are fetched, then dispatches it to ``jobs``.

    A *round* requests responses for all pending hits and records which ones completed. Pending hits
    are the last round's incomplete hits plus any newer arrivals, which avoids scanning the history.
    While the quota is exhausted, the stream keeps running and batches are only recorded.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        tracker: RequestTracker,
        jobs: Sequence[EnrichmentJob],
    ) -> None:
        super().__init__(spark, folder)
        self._requests = tracker
        self._jobs = jobs
        self._rounds = AppendTable(
            spark, f"{folder}/rounds", _HIT | {"settled": "boolean"}
        )
        self._handed_over: str | None = None

    def enrich(self, hits: DataFrame, tag: str) -> None:
        """Process the backlog of pending hits, followed by the new hits."""
        self.catch_up()

    def catch_up(self) -> None:
        """Finish any interrupted round, then start another if quota remains."""
        self._hand_over()
        last_arrival_tag = self.ledger.table.last_tag()
        if last_arrival_tag is None or not self._requests.calls_left():
            return
        with cached(self.waiting()) as pending_hits:
            if (
                last_arrival_tag != self._last_arrival_served()
                or not pending_hits.isEmpty()
            ):
                self._rounds.append(
                    self._requests.settle(pending_hits),
                    f"{last_arrival_tag}.{new_write_tag()}",
                )
        self._hand_over()

    def waiting(self) -> DataFrame:
        """Return the hits that still have outstanding responses."""
        last_round_tag = self._rounds.last_tag()
        incomplete_hits = self._rounds.read(
            [last_round_tag] if last_round_tag else []
        ).filter("NOT settled")
        value_columns = [name for name in _HIT if name not in ("id", "msg_no")]
        last_processed_tag = self._last_arrival_served()
        # Hits are unique within a round, so only new arrivals can introduce duplicates.
        if last_processed_tag == self.ledger.table.last_tag():
            return incomplete_hits.select("id", "msg_no", *value_columns)
        new_hits = self.ledger.table.read_after(last_processed_tag)
        return oldest(
            union_by_name([incomplete_hits, new_hits]),
            ["id"],
            value_columns,
            order=["msg_no"],
        )

    def _last_arrival_served(self) -> str | None:
        last_round_tag = self._rounds.last_tag()
        return last_round_tag and last_round_tag.rpartition(".")[0]

    def _hand_over(self) -> None:
        tag = self._rounds.last_tag()
        if tag != self._handed_over:
            with cached(
                self._rounds.read([tag]).filter("settled").select(*_HIT)
            ) as completed_hits:
                # count() materializes the cache before the jobs read it concurrently.
                if completed_hits.count():
                    run_concurrently(
                        self.spark,
                        *[partial(job.take, completed_hits, tag) for job in self._jobs],
                    )
            self._handed_over = tag


class CarryoverJob(PendingHitJob):
    """Enriches each hit with ``metadata`` and ``comments`` using a shared daily quota."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        requester: HitRequester,
        *,
        outbox: Outbox | None = None,
        settings: Settings = DEFAULTS,
    ) -> None:
        job_kwargs = {"outbox": outbox, "settings": settings}
        detail_pages, comment_pages = (
            partial(requester.pages, name) for name in ("detail", "comments")
        )
        self.metadata = MetadataJob(
            spark, f"{folder}/metadata", detail_pages, **job_kwargs
        )
        self.comments = CommentJob(
            spark, f"{folder}/comments", comment_pages, **job_kwargs
        )
        super().__init__(spark, folder, requester, [self.metadata, self.comments])
        self._usage = requester.usage

    def report(self) -> DataFrame:
        """Report when each hit arrived and was processed, with its request and output row counts."""
        hits = self.ledger.read()
        parts = union_by_name(
            map(self.metadata.table, self.metadata.tables)
        ).selectExpr("id", "true part")
        comments = self.comments.table("video_comments").selectExpr(
            "content_id id", "false part"
        )
        output_df = union_by_name([parts, comments])
        counts = output_df.groupBy("id").agg(
            expr("count_if(part) AS parts"), expr("count_if(NOT part) AS comments")
        )
        return (
            hits.select(
                "id", "video_id", quota_date("received_at").alias("arrival_day")
            )
            .join(self._usage(hits), "id", "left")
            .join(counts, "id", "left")
            .fillna(0, ["requests", "parts", "comments"])
        )
