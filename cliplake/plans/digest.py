"""Queries for the daily digest, its intermediate stages and its variants."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import get_json_object

from cliplake.lake.days import DayRange
from cliplake.operators.combine import union_by_name
from cliplake.plans.context import REPORT_DATE, resolve_output_folder
from cliplake.ranking import diagnostics, digest, engagement, relevance
from cliplake.ranking.digest import (
    DIGEST_FIELDS,
    DIGEST_SIZE,
    RANKED_TABLES,
    DigestTables,
)
from cliplake.ranking.publishing import backfill_digests, publish_digest
from cliplake.ranking.window import PreviousDayWindow
from cliplake.settings import DEFAULTS, Weights
from cliplake.sinks.delivery import DryRunSender, Sender
from cliplake.sources.catalog import Catalog
from cliplake.streaming.backlog import process_backlog_and_publish_digest
from cliplake.streaming.lake_views import LiveDigestJob


def _load_digest_tables(spark: SparkSession, data_dir: str) -> DigestTables:
    return DigestTables.of(Catalog(spark, data_dir))


def daily_digest(
    spark: SparkSession,
    data_dir: str,
    out: str | None = None,
    run_date: date = REPORT_DATE,
    top_n: int = DIGEST_SIZE,
    sender: Sender | None = None,
    api_key: str | None = None,
) -> DataFrame:
    """Publish and deliver the most engaging relevant videos of the day before ``run_date``.

    Without a ``sender``, delivery is a dry run that still writes receipts.
    """
    run = publish_digest(
        _load_digest_tables(spark, data_dir),
        resolve_output_folder(spark, out, "digest"),
        PreviousDayWindow(run_date),
        top_n,
        sender=sender or DryRunSender(),
        api_key=api_key,
    )
    return run.ranking.sortWithinPartitions("place").select(*DIGEST_FIELDS)


def digest_delivery(
    spark: SparkSession,
    data_dir: str,
    out: str | None = None,
    run_date: date = REPORT_DATE,
    sender: Sender | None = None,
    api_key: str | None = None,
) -> DataFrame:
    """Send the digest to its topic and HTTP endpoint, and return each payload's delivery status.

    Without a ``sender``, a dry run simulates an endpoint that requires ``relevance_language``.
    """
    run = publish_digest(
        _load_digest_tables(spark, data_dir),
        resolve_output_folder(spark, out, "digest"),
        PreviousDayWindow(run_date),
        sender=sender or DryRunSender(required=("relevance_language",)),
        api_key=api_key,
    )
    deliveries = [
        run.messages.selectExpr(
            "'topic' target", "key message_key", "value payload", "true delivered"
        ),
        run.receipts.selectExpr(
            "'http' target", "message_key", "document payload", "delivered"
        ),
    ]
    return union_by_name(deliveries).select(
        get_json_object("payload", "$.video_id").alias("video_id"),
        "target",
        "message_key",
        get_json_object("payload", "$.id").alias("payload_id"),
        "payload",
        "delivered",
    )


def digest_funnel(
    spark: SparkSession,
    data_dir: str,
    run_date: date = REPORT_DATE,
    top_n: int = DIGEST_SIZE,
) -> DataFrame:
    """Count the videos remaining after each stage of the digest."""
    return digest.funnel(
        _load_digest_tables(spark, data_dir), PreviousDayWindow(run_date), top_n
    )


def digest_exclusions(
    spark: SparkSession,
    data_dir: str,
    run_date: date = REPORT_DATE,
    top_n: int = DIGEST_SIZE,
) -> DataFrame:
    """Return the exclusion reason for each of the previous day's videos not in the digest."""
    return diagnostics.explain_exclusions(
        _load_digest_tables(spark, data_dir), PreviousDayWindow(run_date), top_n
    )


def digest_streaks(
    spark: SparkSession, data_dir: str, top_n: int = DIGEST_SIZE
) -> DataFrame:
    """Count each video's consecutive days in each historical digest, to measure turnover."""
    return diagnostics.compute_streaks(
        digest.build_historical_digests(
            _load_digest_tables(spark, data_dir), top_n=top_n
        )
    )


def digest_by_topic_language(
    spark: SparkSession, data_dir: str, run_date: date = REPORT_DATE, top_n: int = 10
) -> DataFrame:
    """Build a short digest per topic and language, so that low-volume languages are represented."""
    return digest.build_audience_digests(
        _load_digest_tables(spark, data_dir), PreviousDayWindow(run_date), top_n
    )


def digest_backfill(
    spark: SparkSession,
    data_dir: str,
    out: str | None = None,
    first: date | None = None,
    last: date | None = None,
) -> DataFrame:
    """Backfill point-in-time digests for a range of run dates (all dates by default)."""
    path = f"{resolve_output_folder(spark, out, 'backfill')}/digests"
    return backfill_digests(
        _load_digest_tables(spark, data_dir), path, DayRange(first, last)
    )


def stream_daily_digest(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Incrementally update each ingest date's digest from three streams and return the digests."""
    catalog = Catalog(spark, data_dir)
    job = LiveDigestJob(
        spark, resolve_output_folder(spark, out, "digests"), catalog["ignored_topics"]
    )
    return job.run(job.changes(*map(catalog.stream, RANKED_TABLES))).table.read()


def backlog_to_digest(
    spark: SparkSession,
    data_dir: str,
    out: str | None = None,
    run_date: date = REPORT_DATE,
) -> DataFrame:
    """Ingest and enrich the hit backlog, then publish the digest from the updated lake."""
    output_dir = resolve_output_folder(spark, out, "backlog")
    run = process_backlog_and_publish_digest(
        Catalog(spark, data_dir), output_dir, PreviousDayWindow(run_date)
    )
    return run.ranking.select(
        "video_id", "place", "id", "search_id", "title", "score", "from_backlog"
    )


def relevant_videos(
    spark: SparkSession,
    data_dir: str,
    run_date: date = REPORT_DATE,
    ignored: DataFrame | None = None,
) -> DataFrame:
    """Return the previous day's videos with at least one category not in ``ignored``.

    ``ignored`` defaults to the catalog's ``ignored_topics`` table.
    """
    catalog = Catalog(spark, data_dir)
    ignored = catalog["ignored_topics"] if ignored is None else ignored
    return relevance.relevant_videos(
        catalog["video_topic_details"], ignored, PreviousDayWindow(run_date)
    )


def category_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each category's effect on digest eligibility, to help tune the ignore list."""
    catalog = Catalog(spark, data_dir)
    return relevance.compute_category_impact(
        catalog["video_topic_details"], catalog["ignored_topics"]
    )


def engagement_scores(
    spark: SparkSession, data_dir: str, weights: Weights = DEFAULTS.weights
) -> DataFrame:
    """Score and rank every video using its latest statistics."""
    return engagement.rank_videos(Catalog(spark, data_dir)["video_statistics"], weights)
