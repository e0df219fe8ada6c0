"""Jobs that incrementally update derived tables as rows stream into the lake."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, struct

from cliplake.concurrency import run_concurrently
from cliplake.functions.times import HOUR_MS, ingest_date_column
from cliplake.lake.current import COMMENT_ORDER_COLUMNS
from cliplake.operators.combine import lookup_join, union_by_name
from cliplake.operators.snapshots import max_per_key
from cliplake.ranking.digest import (
    DIGEST_SIZE,
    DigestTables,
    rank_videos_per_day,
    get_state_changes,
)
from cliplake.settings import DEFAULTS, Settings
from cliplake.sinks.tables import AppendTable, DailyTable, UpsertTable
from cliplake.sources.schemas import (
    COUNT_FIELDS,
    to_ddl,
    snapshot_struct_type,
    string_columns,
)
from cliplake.streaming.job import StreamJob


class CommentDeduplicationJob(StreamJob):
    """Deduplicates comment snapshots, keeping the earliest and latest version of each comment."""

    _NEWEST = {
        **string_columns(
            "video_id", "thread_id", "parent_id", "author_display_name", "text_display"
        ),
        "like_count": "bigint",
    }

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        order_columns = {"_timestamp": "bigint", "id": "string"}
        columns = {
            "comment_id": "string",
            "oldest": f"struct<{to_ddl(order_columns | string_columns('text_display'))}>",
            "newest": f"struct<{to_ddl(order_columns | self._NEWEST)}>",
        }
        self._table = UpsertTable(spark, f"{folder}/comments", columns, self._fold)

    def prepare(self, stream: DataFrame) -> DataFrame:
        """Initialize both the ``oldest`` and ``newest`` structs from each ``video_comments`` row."""
        return stream.select(
            "comment_id",
            struct(*COMMENT_ORDER_COLUMNS, "text_display").alias("oldest"),
            struct(*COMMENT_ORDER_COLUMNS, *self._NEWEST).alias("newest"),
        )

    def process(self, batch: DataFrame, tag: str) -> None:
        """Deduplicate the batch and upsert it into the table."""
        self._table.upsert(self._fold(batch), tag)

    def comments(self) -> DataFrame:
        """Return each comment's latest version, flagged ``edited`` if its text differs from the first."""
        return self._table.read().selectExpr(
            "comment_id",
            *[f"newest.{name}" for name in self._NEWEST],
            "oldest._timestamp AS first_timestamp",
            "newest._timestamp AS last_timestamp",
            "NOT oldest.text_display <=> newest.text_display AS edited",
        )

    @staticmethod
    def _fold(versions: DataFrame) -> DataFrame:
        return versions.groupBy("comment_id").agg(
            F.min("oldest").alias("oldest"), F.max("newest").alias("newest")
        )


class EnrichmentMonitorJob(StreamJob):
    """Joins each ingested hit to its statistics ingested up to one hour before or after it.

    Each batch joins new hits to all statistics and new statistics to earlier hits, reading only the
    affected and adjacent date partitions. A hit counts as not enriched until a match is stored.
    """

    _HIT = {
        **string_columns("id", "video_id"),
        "_timestamp": "bigint",
        "ingest_date": "date",
    }
    _COUNTS = {
        **string_columns("id", "created_at", "view_count"),
        "_timestamp": "bigint",
        "ingest_date": "date",
    }
    _PAIR = {
        **string_columns("id", "video_id"),
        "hit_timestamp": "bigint",
        "enriched": "boolean",
        "statistics_timestamp": "bigint",
        **string_columns("statistics_created_at", "view_count"),
    }

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        self._hits = AppendTable(spark, f"{folder}/hits", self._HIT, ["ingest_date"])
        self._counts = AppendTable(
            spark, f"{folder}/statistics", self._COUNTS, ["ingest_date"]
        )
        self.table = UpsertTable(spark, f"{folder}/pairs", self._PAIR, self._settled)

    def changes(self, videos: DataFrame, statistics: DataFrame) -> DataFrame:
        """Union the video and statistics streams into the job's input stream."""
        combined_df = union_by_name(
            [videos.withColumn("is_hit", lit(True)), statistics]
        )
        dated_df = combined_df.withColumn("ingest_date", ingest_date_column())
        return dated_df.select("is_hit", *(self._HIT | self._COUNTS))

    def process(self, batch: DataFrame, tag: str) -> None:
        """Append previously unseen rows and upsert their join results."""
        new_hits, new_statistics = run_concurrently(
            self.spark,
            lambda: self._add_unseen(self._hits, batch.filter("is_hit"), tag),
            lambda: self._add_unseen(self._counts, batch.filter("is_hit IS NULL"), tag),
        )
        affected_dates = {*self._hits.days(tag), *self._counts.days(tag)}
        date_filter = col("ingest_date").isin(
            {day + timedelta(n) for day in affected_dates for n in (-1, 0, 1)}
        )
        existing_hits = self._hits.read_besides(tag)
        changes = [
            self._pairs(new_hits, self._counts.read().filter(date_filter), "left"),
            self._pairs(existing_hits.filter(date_filter), new_statistics, "inner"),
        ]
        self.table.upsert(union_by_name(changes), tag)

    @staticmethod
    def _add_unseen(table: AppendTable, df: DataFrame, tag: str) -> DataFrame:
        df = df.select(*table.columns).distinct()
        if table.version():
            affected_dates = [
                day for (day,) in df.select("ingest_date").distinct().collect()
            ]
            existing_df = table.read().filter(col("ingest_date").isin(affected_dates))
            df = lookup_join(df, existing_df, list(table.columns), "anti")
        return table.append(df, tag)

    @staticmethod
    def _pairs(hits: DataFrame, statistics: DataFrame, how: str) -> DataFrame:
        """Range join hits to statistics, using two-hour bins to limit comparisons for hot keys."""

        def time_bin_expr(offset_ms: int) -> str:
            return f"floor((_timestamp + {offset_ms}) / {2 * HOUR_MS})"

        left = hits.selectExpr(
            "id",
            "video_id",
            "_timestamp AS hit_timestamp",
            f"{time_bin_expr(0)} AS slot",
        )
        right = statistics.selectExpr(
            "id AS statistics_id",
            "_timestamp AS statistics_timestamp",
            "created_at AS statistics_created_at",
            "view_count",
            f"explode(array({time_bin_expr(-HOUR_MS)}, {time_bin_expr(HOUR_MS)})) AS near_slot",
        )
        range_condition = f"abs(statistics_timestamp - hit_timestamp) <= {HOUR_MS}"
        joined_df = left.join(
            right,
            expr(f"id = statistics_id AND slot = near_slot AND {range_condition}"),
            how,
        )
        return joined_df.withColumn("enriched", col("statistics_id").isNotNull())

    @staticmethod
    def _settled(df: DataFrame) -> DataFrame:
        matched_df = df.filter("enriched")
        matched_keys = matched_df.select("id", "hit_timestamp").distinct()
        return union_by_name(
            [
                matched_df,
                df.filter("NOT enriched").join(
                    matched_keys, matched_keys.columns, "anti"
                ),
            ]
        )


class LiveDigestJob(StreamJob):
    """Maintains a full-day digest per ingest date, re-ranking only the dates each batch affects."""

    _KEYS = ["ingest_date", "video_id"]

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        ignored: DataFrame,
        top_n: int = DIGEST_SIZE,
        settings: Settings = DEFAULTS,
    ) -> None:
        super().__init__(spark, folder)
        self._ignored = ignored
        self._top_n = top_n
        self._settings = settings
        key_columns = {"ingest_date": "date", "video_id": "string"}
        state_columns = {
            "hit": snapshot_struct_type({}),
            "counts": snapshot_struct_type(string_columns(*COUNT_FIELDS)),
            "topics": "struct<_timestamp bigint, relevant boolean>",
        }
        self._states = UpsertTable(
            spark,
            f"{folder}/states",
            key_columns | state_columns,
            lambda df: max_per_key(self._KEYS, df),
            ["ingest_date"],
        )
        rank_columns = {"place": "int", "id": "string", "score": "bigint"}
        self.table = DailyTable(
            spark, f"{folder}/digests", key_columns | rank_columns, "ingest_date"
        )

    def changes(
        self, videos: DataFrame, statistics: DataFrame, topics: DataFrame
    ) -> DataFrame:
        """Combine the three streams into one input stream of state changes per video and ingest date."""
        tables = DigestTables(videos, statistics, topics, self._ignored)
        dated_tables = tables.each(
            lambda df: df.withColumn("ingest_date", ingest_date_column())
        )
        return get_state_changes(dated_tables, (), self._KEYS, self._settings)

    def process(self, batch: DataFrame, tag: str) -> None:
        """Upsert the state changes and recompute the digests for the affected dates."""
        self._states.upsert(max_per_key(self._KEYS, batch), tag)
        affected_dates = self._states.days(tag)
        states = self._states.read().filter(col("ingest_date").isin(affected_dates))
        digests = rank_videos_per_day(
            states, "ingest_date", self._top_n, self._settings
        )
        self.table.replace(digests, lambda day: day in affected_dates)
