"""End-to-end collection pipelines: quota limits, multi-day carryover and catalog table output."""

from __future__ import annotations

import hashlib
import math
from datetime import UTC, date, datetime, time, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from cliplake.collection.fetching import (
    Fetcher,
    HitRequester,
    Quota,
    get_last_quota_reset,
)
from cliplake.operators.combine import union_by_name
from cliplake.plans.context import REPORT_DATE, resolve_output_folder
from cliplake.ranking.digest import DIGEST_FIELDS
from cliplake.ranking.publishing import publish_digest
from cliplake.ranking.window import PreviousDayWindow
from cliplake.sinks.delivery import DryRunSender
from cliplake.sources.catalog import Catalog
from cliplake.sources.recorded import RecordedHitPageSource, RecordedPlatform
from cliplake.storage import scratch_scope
from cliplake.streaming.carryover import CarryoverJob
from cliplake.streaming.catalog_lake import CatalogLake
from cliplake.streaming.collector import Collector

_DAY = timedelta(days=1)
_UNITS_PER_KEYWORD = 1000


def live_collection(
    spark: SparkSession,
    data_dir: str,
    out: str | None = None,
    run_date: date = REPORT_DATE,
    quota: Quota | None = None,
) -> DataFrame:
    """Collect from the recorded platform under a daily quota and return each day's digest.

    Searches start at noon UTC on the day before ``run_date``, and collection resumes daily until
    no work is pending. The default quota is 1,000 units per keyword.
    """
    catalog = Catalog(spark, data_dir)
    output_dir = resolve_output_folder(spark, out, "collection")
    keywords = catalog["platform_keywords"]
    quota = quota or Quota(units=_UNITS_PER_KEYWORD * max(keywords.count(), 1))
    if quota.units * quota.search_share < max(
        quota.search, quota.detail, quota.comments
    ):
        raise ValueError(f"This quota would never finish a collection: {quota}")

    now = datetime.combine(run_date - _DAY, time(12), UTC)
    platform = RecordedPlatform(
        catalog["platform_pages"], catalog["platform_images"], lambda: now
    )
    fetcher = Fetcher(spark, f"{output_dir}/raw", platform, quota, lambda: now)
    collector = Collector(spark, output_dir, fetcher, sender=DryRunSender())
    collector.run(keywords)
    digests = []
    while True:
        now += _DAY
        tables = collector.digest_tables(catalog["ignored_topics"])
        ranking = publish_digest(
            tables, f"{output_dir}/digest", PreviousDayWindow(now.date())
        ).ranking
        digests.append(ranking.withColumn("run_date", lit(now.date())))
        if collector.is_finished():
            return union_by_name(digests).select(
                "run_date", "place", "score", *DIGEST_FIELDS
            )
        collector.resume(keywords)


def stream_quota_carryover(
    spark: SparkSession,
    data_dir: str,
    out: str | None = None,
    daily_calls: int | None = None,
) -> DataFrame:
    """Enrich the hit stream under a daily quota and return request dates and row counts per hit.

    Ingests the stream, then replays subsequent days against the recorded responses until no hits
    are pending. The default quota is one call for every two messages.
    """
    catalog = Catalog(spark, data_dir)
    output_dir = resolve_output_folder(spark, out, "carryover")
    daily_calls = daily_calls or math.ceil(catalog["hit_events"].count() / 2)
    now = datetime(1970, 1, 2, tzinfo=UTC)
    source = RecordedHitPageSource(
        catalog["detail_pages"], catalog["comment_pages"], lambda: now
    )
    # Recorded quota errors do not apply to the replay's own quota.
    requester = HitRequester(
        spark, f"{output_dir}/raw", source, daily_calls, lambda: now, False
    )
    job = CarryoverJob(spark, output_dir, requester).run(catalog.stream("hit_events"))
    now = requester.last_call_at() or now
    while next_hit := job.waiting().orderBy("msg_no").first():
        day_start = get_last_quota_reset(max(now, next_hit.received_at.astimezone(UTC)))
        now = day_start + _DAY - timedelta(seconds=1)
        with scratch_scope(spark):
            job.catch_up()
        now += _DAY
    return job.report()


def lake_catalog_tables(
    spark: SparkSession,
    data_dir: str,
    out: str | None = None,
    namespace: str | None = None,
) -> DataFrame:
    """Collect into eleven catalog tables and return daily row counts from the tables and files."""
    location = resolve_output_folder(spark, out, "lake")
    namespace = (
        namespace or f"lake_{hashlib.sha256(location.encode()).hexdigest()[:12]}"
    )
    lake = CatalogLake(Catalog(spark, data_dir), namespace, location)
    lake.run()
    return lake.inventory()
