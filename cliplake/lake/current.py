"""Derive the current state of videos and comments from their snapshot history."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, struct, to_json, xxhash64

from cliplake.functions.text import normalize_topic
from cliplake.functions.times import ingest_date_column, parse_rfc3339
from cliplake.lake.days import ALL_DAYS, DayRange
from cliplake.operators.combine import lookup_join, union_by_name
from cliplake.operators.snapshots import RECENCY_COLUMNS, newest, pack_struct
from cliplake.ranking.window import PreviousDayWindow
from cliplake.sinks.tables import UpsertTable
from cliplake.sources.schemas import snapshot_struct_type, string_columns
from cliplake.storage import staged

COMMENT_ORDER_COLUMNS = ("_timestamp", "id")


def get_latest_comments(comments_df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Deduplicate comments by ``comment_id``, keeping ``columns`` from the latest row."""
    return newest(comments_df, ["comment_id"], columns, COMMENT_ORDER_COLUMNS).select(
        "comment_id", *columns
    )


def get_latest_snapshots(
    tables: Mapping[str, DataFrame], window: PreviousDayWindow
) -> DataFrame:
    """Return the last ingested rows per table and video, ties included, with a snapshot count."""
    snapshots_df = union_by_name(
        df.select(lit(name).alias("table_name"), "video_id", *RECENCY_COLUMNS)
        for name, df in tables.items()
    ).distinct()
    latest_df = snapshots_df.groupBy("table_name", "video_id").agg(
        F.max("_timestamp").alias("_timestamp"), count("*").alias("snapshots")
    )
    return lookup_join(
        snapshots_df, latest_df, ["table_name", "video_id", "_timestamp"]
    ).select(
        "table_name",
        "id",
        "created_at",
        "_timestamp",
        "video_id",
        "snapshots",
        window.holds("_timestamp").alias("in_window"),
    )


def get_videos_last_seen_in(
    videos_df: DataFrame, window: PreviousDayWindow
) -> DataFrame:
    """Return the latest search hit for each video that was last seen in the window."""
    columns = [
        "search_id",
        "keyword_id",
        "topic",
        "title",
        "published_at",
        "publish_time",
    ]
    hits_df = newest(window.prune(videos_df), ["video_id"], columns).filter(
        window.holds("_timestamp")
    )
    return hits_df.select(
        "video_id",
        "id",
        "search_id",
        "keyword_id",
        normalize_topic("topic").alias("topic"),
        "title",
        parse_rfc3339(col("published_at")).alias("published_ts"),
        "publish_time",
        "_timestamp",
    )


class CurrentVideosTable:
    """A materialized table of each video's latest search hit, statistics and categories."""

    _HIT = string_columns("title", "channel_id")
    _COUNTS = string_columns("view_count", "like_count", "comment_count")
    _TOPICS = {"topic_categories": "array<string>"}

    def __init__(self, spark: SparkSession, path: str) -> None:
        schema = {
            "video_id": "string",
            "hit": snapshot_struct_type(self._HIT),
            "counts": snapshot_struct_type(self._COUNTS),
            "topics": snapshot_struct_type(self._TOPICS),
            "first_timestamp": "bigint",
        }
        self._spark = spark
        self._table = UpsertTable(
            spark, path, schema, partial(_fold, keys=["video_id"])
        )

    def merge_days(
        self,
        videos_df: DataFrame,
        statistics_df: DataFrame,
        topics_df: DataFrame,
        days: DayRange = ALL_DAYS,
    ) -> None:
        """Upsert the rows in ``days`` as one batch per ingest date, skipping committed batches.

        A batch is identified by its date and a hash of its rows, so a changed day is reprocessed.
        Batches may arrive in any order. The sources are aggregated once for all pending days.
        """
        sources = {
            "hit": (videos_df, self._HIT),
            "counts": (statistics_df, self._COUNTS),
            "topics": (topics_df, self._TOPICS),
        }
        top_level_columns = ["video_id", "ingest_date", "first_timestamp"]
        ingest_columns = {
            "ingest_date": ingest_date_column(),
            "first_timestamp": col("_timestamp"),
        }
        updates_df = union_by_name(
            pack_struct(
                days.landed(df).withColumns(ingest_columns),
                top_level_columns,
                name,
                list(fields),
            )
            for name, (df, fields) in sources.items()
        )
        committed_tags = set(self._table.tags())
        checksum_expr = F.sum(xxhash64(to_json(struct("*"))).cast("decimal(38)"))
        # Collects only one row per day to the driver.
        checksums = sorted(
            updates_df.groupBy("ingest_date").agg(checksum_expr).collect()
        )
        pending_batches = {
            day: tag
            for day, checksum in checksums
            if (tag := f"{day}.{checksum}") not in committed_tags
        }
        if not pending_batches:
            return
        pending_df = updates_df.filter(col("ingest_date").isin(*pending_batches))
        with staged(
            _fold(pending_df, ["ingest_date", "video_id"]), "days", "ingest_date"
        ) as daily_df:
            for day, tag in pending_batches.items():
                self._table.upsert(daily_df.filter(col("ingest_date") == day), tag)

    def read(self) -> DataFrame:
        """Return one flattened row per video, with nulls for sources that lack the video."""
        return self._table.read().selectExpr(
            "video_id",
            "hit.id AS hit_id",
            "hit.title",
            "hit.channel_id",
            "hit._timestamp AS hit_timestamp",
            *[f"counts.{name}" for name in self._COUNTS],
            "counts._timestamp AS statistics_timestamp",
            "array_join(topics.topic_categories, ' ') AS categories",
            "topics._timestamp AS topics_timestamp",
            "first_timestamp",
        )


def _fold(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    latest_exprs = [F.max(name).alias(name) for name in ("hit", "counts", "topics")]
    return rows.groupBy(*keys).agg(
        *latest_exprs, F.min("first_timestamp").alias("first_timestamp")
    )
