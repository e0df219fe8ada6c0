"""Queries for the lake's current state, maintenance and health checks."""

from __future__ import annotations

from datetime import UTC, date, datetime, time, timedelta

from pyspark.sql import DataFrame, SparkSession

from cliplake.lake import current, health, upkeep
from cliplake.lake.days import DayRange
from cliplake.operators.combine import union_by_name
from cliplake.plans.context import REPORT_DATE, resolve_output_folder
from cliplake.ranking.digest import RANKED_TABLES
from cliplake.ranking.window import PreviousDayWindow
from cliplake.sinks.topics import Outbox
from cliplake.sources.catalog import Catalog
from cliplake.sources.schemas import LAKE_TABLES, TABLES
from cliplake.streaming.lake_views import CommentDeduplicationJob, EnrichmentMonitorJob

_A_WEEK_BEFORE = datetime.combine(REPORT_DATE - timedelta(days=7), time(), UTC)


def latest_snapshots(
    spark: SparkSession, data_dir: str, run_date: date = REPORT_DATE
) -> DataFrame:
    """Return each video's latest rows in the three ranked tables, including ties."""
    catalog = Catalog(spark, data_dir)
    return current.get_latest_snapshots(
        {name: catalog[name] for name in RANKED_TABLES}, PreviousDayWindow(run_date)
    )


def newest_hits(
    spark: SparkSession,
    data_dir: str,
    run_date: date = REPORT_DATE,
    time_zone: str = "Europe/Paris",
) -> DataFrame:
    """Return the latest hit for each video last seen on the local day before ``run_date``."""
    return current.get_videos_last_seen_in(
        Catalog(spark, data_dir)["videos"], PreviousDayWindow(run_date, time_zone)
    )


def current_video_upsert(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Upsert each video's hit, statistics and categories into a current-state table, day by day."""
    catalog = Catalog(spark, data_dir)
    table = current.CurrentVideosTable(
        spark, f"{resolve_output_folder(spark, out, 'current')}/videos"
    )
    table.merge_days(*[catalog[name] for name in RANKED_TABLES])
    return table.read()


def current_comment_upsert(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Upsert the comment stream into a table with one row per comment, flagging edits."""
    job = CommentDeduplicationJob(spark, resolve_output_folder(spark, out, "current"))
    return job.run(Catalog(spark, data_dir).stream("video_comments")).comments()


def stream_hit_statistics_join(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Left join streamed hits to the statistics ingested within an hour of each hit."""
    catalog = Catalog(spark, data_dir)
    job = EnrichmentMonitorJob(spark, resolve_output_folder(spark, out, "pairs"))
    changes = job.changes(catalog.stream("videos"), catalog.stream("video_statistics"))
    return job.run(changes).table.read()


def lake_compaction(
    spark: SparkSession,
    data_dir: str,
    out: str | None = None,
    first: date | None = None,
    last: date | None = None,
) -> DataFrame:
    """Compact and deduplicate the lake by ingest date; return daily row counts before and after."""
    folder = resolve_output_folder(spark, out, "compacted")
    return upkeep.compact(
        Catalog(spark, data_dir).lake(), folder, DayRange(first, last)
    )


def snapshot_retention(
    spark: SparkSession,
    data_dir: str,
    out: str | None = None,
    cutoff: datetime = _A_WEEK_BEFORE,
) -> DataFrame:
    """Rewrite statistics with one row per video and day before ``cutoff``; return retained rows."""
    path = f"{resolve_output_folder(spark, out, 'retained')}/video_statistics.parquet"
    retained_df = upkeep.downsample_snapshots(
        Catalog(spark, data_dir).whole("video_statistics"), cutoff, path
    )
    count_columns = ["view_count", "like_count", "comment_count"]
    return retained_df.select(
        "id", "created_at", "_timestamp", "video_id", *count_columns, "tier"
    )


def removed_video_purge(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Rewrite the lake without videos removed from the platform; return daily deletion counts."""
    catalog = Catalog(spark, data_dir)
    removed_videos_df = upkeep.gone_videos(catalog["detail_pages"])
    return upkeep.purge(
        catalog.lake(), removed_videos_df, resolve_output_folder(spark, out, "purged")
    )


def lake_topic_replay(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Republish hits and statistics as keyed JSON messages, then read back and deserialize them."""
    catalog = Catalog(spark, data_dir)
    outbox = Outbox(spark, f"{resolve_output_folder(spark, out, 'replay')}/outbox")
    topics = ("videos", "video_statistics")
    upkeep.replay({name: catalog[name] for name in topics}, outbox)

    def read_topic(topic: str) -> DataFrame:
        column_types = {
            name: dtype for name, dtype in TABLES[topic].items() if name != "_timestamp"
        }
        non_null_count_sql = " + ".join(
            f"int(fields.{name} IS NOT NULL)" for name in column_types
        )
        return outbox.decoded(topic, column_types).selectExpr(
            "topic AS topic_name",
            "fields.id",
            "fields.created_at",
            "timestamp AS _timestamp",
            "key AS message_key",
            "fields.video_id",
            "size(json_object_keys(value)) AS field_count",
            f"field_count - ({non_null_count_sql}) AS null_fields",
            "value AS message_value",
        )

    return union_by_name(map(read_topic, topics))


def enrichment_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hits whose statistics or topic details are missing from the lake."""
    catalog = Catalog(spark, data_dir)
    return health.find_missing_enrichment(*[catalog[name] for name in RANKED_TABLES])


def ingest_lag_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report daily ingest latency and count rows in a later digest window or outside any window."""
    catalog = Catalog(spark, data_dir)
    return health.compute_ingest_latency({name: catalog[name] for name in LAKE_TABLES})
