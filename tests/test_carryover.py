"""Tests that hits deferred by quota limits are processed without redundant scans or shuffles."""

from __future__ import annotations

import json
from datetime import timedelta
from unittest.mock import Mock

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from cliplake.collection.fetching import HitRequester
from cliplake.sources.catalog import Catalog
from cliplake.sources.recorded import RecordedHitPageSource
from cliplake.streaming.carryover import PendingHitJob
from tests.support import NOON, make_df, get_physical_plan, normalize_rows, write_tables

DAY = timedelta(days=1)


def hits(spark, *rows: tuple) -> DataFrame:
    schema = "id string, msg_no bigint, received_at timestamp, search_id string, video_id string"
    return make_df(spark, schema, rows)


def test_request_log_is_read_only_when_needed(spark, tmp_path):
    def make_page(page_no: int, token: str | None, next_token: str | None) -> dict:
        body = json.dumps({"items": [], "nextPageToken": next_token})
        return {
            "hit_id": "paged",
            "page_no": page_no,
            "page_token": token,
            "body": body,
        }

    pages = [make_page(1, None, "a"), make_page(2, "a", None)] * 2
    catalog = Catalog(spark, write_tables(tmp_path, comment_pages=pages))
    now = NOON - DAY
    recorded_source = RecordedHitPageSource(
        catalog["detail_pages"], catalog["comment_pages"], lambda: now
    )
    source = Mock(wraps=recorded_source)
    requester = HitRequester(spark, f"{tmp_path}/raw", source, 10, lambda: now)
    log = requester._log
    log.progress, log._without_repeats = Mock(wraps=log.progress), Mock(
        wraps=log._without_repeats
    )
    pending_df = hits(
        spark, ("paged", 1, NOON), ("undated", 2, None), ("later", 3, NOON + DAY)
    )

    def settle_pending() -> list[bool]:
        return [
            row.settled
            for row in requester.settle(pending_df).orderBy("msg_no").collect()
        ]

    assert (settle_pending(), source.call_count) == ([False, False, False], 0)
    now = NOON
    assert (settle_pending(), log.progress.call_count) == ([True, True, False], 1)
    now = NOON + DAY
    assert (settle_pending(), log._without_repeats.call_count) == (
        [True, True, True],
        0,
    )
    assert requester.settle(hits(spark)).isEmpty()
    request_counts = normalize_rows(
        requester.usage(pending_df).select("id", "requests")
    )
    assert request_counts == [("later", 2), ("paged", 3), ("undated", 2)]


def test_pending_hits_are_cached_and_shuffled_only_after_new_input(spark, tmp_path):
    plans, emitted_rows = [], []

    def fake_settle(pending_df: DataFrame) -> DataFrame:
        plans.append(get_physical_plan(pending_df.select("id")))
        return pending_df.withColumn("settled", col("id") == "served")

    def record_batch(settled_df: DataFrame, tag: str) -> None:
        plans.append(get_physical_plan(settled_df.select("id")))
        emitted_rows.extend(normalize_rows(settled_df.select("id")))

    requester = Mock(calls_left=lambda: 1, settle=fake_settle)
    job = PendingHitJob(spark, str(tmp_path), requester, [Mock(take=record_batch)])
    assert job.waiting().isEmpty()
    job.take(
        hits(spark, ("served", 4, NOON), ("repeated", 5, NOON), ("undated", 6, None)),
        "first",
    )
    job.take(hits(spark, ("repeated", 2, NOON)), "second")

    assert emitted_rows == [("served",)]
    assert normalize_rows(job.waiting().select("id", "msg_no")) == [
        ("repeated", 2),
        ("undated", 6),
    ]
    assert "Exchange" not in get_physical_plan(job.waiting())
    assert all("InMemoryTableScan" in plan for plan in plans)
