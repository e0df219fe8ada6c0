"""Streaming alert jobs for new videos, view milestones, comment bursts and keyword volume."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    countDistinct,
    count_if,
    explode,
    isnull,
    lit,
    pmod,
    struct,
    timestamp_seconds,
)

from cliplake.collection.hits import decode
from cliplake.functions.counts import plain_count
from cliplake.functions.times import HOUR_SECONDS, parse_epoch_seconds, utc_date
from cliplake.operators.combine import (
    find_existing_keys,
    lookup_join,
    prefilter_if_large,
)
from cliplake.operators.sessions import sessionize, aggregate_time_slots
from cliplake.operators.snapshots import RECENCY_COLUMNS, max_per_key, oldest
from cliplake.sinks.tables import AppendTable, UpsertTable
from cliplake.sources.schemas import string_columns
from cliplake.storage import cached
from cliplake.streaming.job import StreamJob

MILESTONES = (1_000, 10_000, 100_000, 1_000_000)


class _EarliestPerKey(StreamJob):
    """Maintains the earliest alert candidate per key, upserting only when it changes."""

    keys: Sequence[str]
    order: Sequence[str]
    columns: dict[str, str]

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        self.table = UpsertTable(
            spark, f"{folder}/alerts", self.columns, self._earliest, key=self.keys[0]
        )

    def _worth_telling(self, candidates: DataFrame) -> DataFrame:
        return candidates

    def process(self, batch: DataFrame, tag: str) -> None:
        """Upsert the candidates that have a new key or precede the stored alert."""
        keys = list(self.keys)
        sort_key = struct(*self.order)
        with cached(self._earliest(batch)) as candidates:
            existing = self.table.read_keys(candidates.select(keys)).select(
                *keys, sort_key.alias("told")
            )
            joined = self._worth_telling(candidates).join(existing, keys, "left")
            self.table.upsert(
                joined.filter(isnull("told") | (sort_key < col("told"))), tag
            )

    def _earliest(self, df: DataFrame) -> DataFrame:
        value_columns = [
            name for name in self.columns if name not in (*self.keys, *self.order)
        ]
        return oldest(df, self.keys, value_columns, self.order)


class NewVideoAlertJob(_EarliestPerKey):
    """Emits one alert per video in ``hit_events`` that is not already in ``known_videos``."""

    keys = ("video_id",)
    order = ("msg_no",)
    columns = {
        "video_id": "string",
        "msg_no": "bigint",
        "received_at": "timestamp",
        **string_columns("id", "search_id", "keyword", "title"),
    }

    def __init__(
        self, spark: SparkSession, folder: str, known_videos: DataFrame
    ) -> None:
        super().__init__(spark, folder)
        self._known = known_videos

    def prepare(self, stream: DataFrame) -> DataFrame:
        """Decode the stream and return every valid message as an alert candidate."""
        return (
            decode(stream, ["keyword", "title"])
            .filter("fault IS NULL")
            .select(*self.columns)
        )

    def _worth_telling(self, candidates: DataFrame) -> DataFrame:
        known_ids = find_existing_keys(
            prefilter_if_large(self._known, candidates, "video_id"),
            candidates,
            "video_id",
        )
        return candidates.join(known_ids, "video_id", "anti")


class MilestoneJob(_EarliestPerKey):
    """Emits one alert per video and milestone, from the earliest statistics row to reach it."""

    keys = ("video_id", "milestone")
    order = RECENCY_COLUMNS
    columns = {
        **string_columns("video_id", "created_at", "id"),
        **dict.fromkeys(("milestone", "_timestamp", "views"), "bigint"),
    }

    def __init__(
        self, spark: SparkSession, folder: str, milestones: Sequence[int] = MILESTONES
    ) -> None:
        super().__init__(spark, folder)
        self._milestones = list(milestones)

    def prepare(self, stream: DataFrame) -> DataFrame:
        """Explode each ``video_statistics`` row into one candidate per milestone reached."""
        with_views = stream.withColumn("views", plain_count(col("view_count")))
        milestone = explode(lit(self._milestones).cast("array<bigint>"))
        candidates = with_views.withColumn("milestone", milestone).filter(
            "views >= milestone"
        )
        return candidates.select(*self.columns)


class KeywordWindowJob(StreamJob):
    """Counts messages, hits, videos and late arrivals per keyword in hourly search-time windows.

    Distinct counts are not additive, so each batch recomputes the windows it affects. Messages are
    partitioned by day, and only the affected partitions are read.
    """

    _KEYS = ["keyword", "window_start"]

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        key_schema = {"keyword": "string", "window_start": "timestamp"}
        message_schema = {
            "msg_no": "bigint",
            **string_columns("id", "video_id"),
            "late": "boolean",
            "day": "date",
        }
        count_schema = dict.fromkeys(
            ("messages", "hits", "video_count", "late_messages"), "bigint"
        )
        self._messages = AppendTable(
            spark, f"{folder}/messages", key_schema | message_schema, ["day"]
        )
        # Counts never decrease, so the maximum row per key is the latest.
        self.table = UpsertTable(
            spark,
            f"{folder}/windows",
            key_schema | count_schema,
            lambda df: max_per_key(self._KEYS, df),
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        """Assign each valid ``hit_events`` message to its hourly window."""
        created = col("created")
        return (
            decode(stream, ["keyword", "created_at"])
            .withColumn("created", parse_epoch_seconds(col("created_at")))
            .filter("fault IS NULL AND keyword IS NOT NULL AND created IS NOT NULL")
            .withColumns(
                {
                    "window_start": timestamp_seconds(
                        created - pmod(created, HOUR_SECONDS)
                    ),
                    "late": col("received_at")
                    > timestamp_seconds(created + HOUR_SECONDS),
                    "day": utc_date(timestamp_seconds(created)),
                }
            )
            .select(*self._messages.columns)
        )

    def process(self, batch: DataFrame, tag: str) -> None:
        """Append the messages and recompute the counts of the affected windows."""
        affected_windows = (
            self._messages.append(batch, tag).select(*self._KEYS).distinct()
        )
        same_day_messages = self._messages.read().filter(
            col("day").isin(self._messages.days(tag))
        )
        counts = (
            lookup_join(same_day_messages, affected_windows, self._KEYS, "semi")
            .distinct()
            .groupBy(*self._KEYS)
            .agg(
                count("*").alias("messages"),
                countDistinct("id").alias("hits"),
                countDistinct("video_id").alias("video_count"),
                count_if("late").alias("late_messages"),
            )
        )
        self.table.upsert(counts, tag)


class CommentBurstJob(StreamJob):
    """Tracks bursts per video: sessions of comments published at most ``max_gap_seconds`` apart.

    A comment arriving years late can extend or merge bursts, so each batch recomputes the affected
    videos' bursts from stored aggregates. A video's latest ``version`` supersedes earlier ones.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        max_gap_seconds: int = 600,
        min_postings: int = 3,
    ) -> None:
        super().__init__(spark, folder)
        self._max_gap = max_gap_seconds
        self._min_postings = min_postings
        posting_schema = {
            **string_columns("video_id", "comment_id"),
            "second": "bigint",
        }
        slot_schema = {
            "video_id": "string",
            **dict.fromkeys(("first", "last", "events"), "bigint"),
        }
        burst_schema = {
            "video_id": "string",
            **dict.fromkeys(("burst_start", "burst_end"), "timestamp"),
            "postings": "bigint",
            "version": "int",
        }
        self._postings = AppendTable(
            spark, f"{folder}/postings", posting_schema, key="comment_id"
        )
        self._slots = AppendTable(spark, f"{folder}/slots", slot_schema, key="video_id")
        self.table = UpsertTable(
            spark, f"{folder}/bursts", burst_schema, _filter_latest_versions
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        """Select the ``video_comments`` rows with non-null IDs and a valid publish time."""
        published_seconds = parse_epoch_seconds(col("published_at")).alias("second")
        return stream.select("video_id", "comment_id", published_seconds).dropna()

    def process(self, batch: DataFrame, tag: str) -> None:
        """Aggregate new comments into time slots and recompute the affected videos' bursts."""
        deduped, keys = batch.distinct(), ["video_id"]
        if self._postings.version():
            existing = self._postings.read_keys(batch)
            deduped = deduped.join(existing, existing.columns, "anti")
        new_postings = self._postings.append(deduped, tag)
        slots = self._slots.append(
            aggregate_time_slots(new_postings, keys, self._max_gap), tag
        )
        version = self._slots.version()
        if version > 1:
            affected_videos = slots.select(keys).distinct()
            slots = lookup_join(
                self._slots.read_keys(affected_videos), affected_videos, keys, "semi"
            )
        sessions = sessionize(slots, keys, self._max_gap).selectExpr(
            "video_id",
            "timestamp_seconds(first) AS burst_start",
            "timestamp_seconds(last) AS burst_end",
            "events AS postings",
            f"{version} AS version",
        )
        self.table.upsert(sessions.filter(col("postings") >= self._min_postings), tag)


def _filter_latest_versions(bursts: DataFrame) -> DataFrame:
    latest_versions = bursts.groupBy("video_id").agg(F.max("version").alias("version"))
    return lookup_join(bursts, latest_versions, ["video_id", "version"], "semi")
