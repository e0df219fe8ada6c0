"""Maintenance jobs that rewrite lake tables with all columns, partitioned by ``ingest_date``.

The jobs never modify their source, and rerunning them into the same directory is idempotent.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from datetime import datetime
from functools import partial
from urllib.parse import unquote, urlsplit

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, countDistinct, expr, lit, unix_millis

from cliplake.collection.responses import with_item_count
from cliplake.concurrency import run_concurrently
from cliplake.functions.identifiers import message_key
from cliplake.functions.times import ingest_date_column, utc_date
from cliplake.lake.days import ALL_DAYS, DayRange
from cliplake.operators.combine import lookup_join, union_by_name
from cliplake.operators.snapshots import RECENCY_COLUMNS, newest
from cliplake.sinks.tables import DailyTable
from cliplake.sinks.topics import Outbox, table_to_messages
from cliplake.storage import qualify_path

_TABLE_DAY_KEY = ["table_name", "ingest_date"]


def _union_ingest_times(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Union the video IDs and ingest times of all tables, labeled by table name."""
    return union_by_name(
        df.select(
            lit(name).alias("table_name"),
            ingest_date_column(),
            "video_id",
            "_timestamp",
        )
        for name, df in tables.items()
    )


def _rewrite_tables(
    tables: Mapping[str, DataFrame], rewrite_fn: Callable[[str, DataFrame], DataFrame]
) -> dict[str, DataFrame]:
    spark = next(iter(tables.values())).sparkSession
    rewritten_dfs = run_concurrently(
        spark, *[partial(rewrite_fn, name, df) for name, df in tables.items()]
    )
    return dict(zip(tables, rewritten_dfs, strict=True))


def _overwrite_date_partitions(
    df: DataFrame, path: str, days: DayRange = ALL_DAYS
) -> DataFrame:
    """Overwrite the ``days`` partitions at ``path`` with ``df``, which needs an ``ingest_date``."""
    target = urlsplit(qualify_path(df.sparkSession, path))
    for source in map(urlsplit, df.inputFiles()):
        if source.netloc == target.netloc and unquote(source.path).startswith(
            f"{target.path}/"
        ):
            raise ValueError(f"{path} is a source of this job and cannot be its output")
    if not days.is_one_day:
        # Rebalance to avoid every task writing a small file to every date partition.
        df = df.hint("rebalance", "ingest_date")
    table = DailyTable(df.sparkSession, path, dict(df.dtypes), "ingest_date")
    table.replace(df, days.covers)
    return table.read()


def compact(
    tables: Mapping[str, DataFrame], output_dir: str, days: DayRange = ALL_DAYS
) -> DataFrame:
    """Write each table's distinct rows for ``days`` to ``output_dir`` and return daily metrics.

    The output is partitioned by ``ingest_date``. Partitions outside ``days`` are left unchanged.
    """
    filtered_tables = {name: days.landed(df) for name, df in tables.items()}

    def compact_table(name: str, df: DataFrame) -> DataFrame:
        deduplicated_df = df.distinct().withColumn("ingest_date", ingest_date_column())
        return days.landed(
            _overwrite_date_partitions(
                deduplicated_df, f"{output_dir}/{name}.parquet", days
            )
        )

    before_df = (
        _union_ingest_times(filtered_tables)
        .groupBy(*_TABLE_DAY_KEY)
        .agg(count("*").alias("rows_before"))
    )
    after_df = (
        _union_ingest_times(_rewrite_tables(filtered_tables, compact_table))
        .groupBy(*_TABLE_DAY_KEY)
        .agg(
            count("*").alias("rows_after"),
            countDistinct("video_id").alias("video_count"),
            F.min("_timestamp").alias("min_timestamp"),
            F.max("_timestamp").alias("max_timestamp"),
        )
    )
    return before_df.join(after_df, _TABLE_DAY_KEY)


def downsample_snapshots(
    snapshots_df: DataFrame, cutoff: datetime, path: str
) -> DataFrame:
    """Write a new table, downsampling rows before ``cutoff`` to the latest per video and day.

    ``tier`` is ``daily`` for those rows and ``recent`` for later ones, which are only deduplicated.
    """
    is_recent = col("_timestamp") >= unix_millis(lit(cutoff))
    dated_df = snapshots_df.withColumn("ingest_date", ingest_date_column())
    keys = ["video_id", "ingest_date"]
    value_columns = [
        name for name in dated_df.columns if name not in (*keys, *RECENCY_COLUMNS)
    ]
    recent_df = dated_df.filter(is_recent).distinct().withColumn("tier", lit("recent"))
    daily_df = newest(dated_df.filter(~is_recent), keys, value_columns).withColumn(
        "tier", lit("daily")
    )
    return _overwrite_date_partitions(union_by_name([recent_df, daily_df]), path)


def gone_videos(detail_pages_df: DataFrame) -> DataFrame:
    """Return videos whose latest valid metadata response was empty, with its ``fetched_at``."""
    valid_df = with_item_count(detail_pages_df).filter("item_count IS NOT NULL")
    latest_df = newest(
        valid_df, ["video_id"], ["item_count"], order=["fetched_at", "hit_id"]
    )
    return latest_df.filter("item_count = 0").select("video_id", "fetched_at")


def purge(
    tables: Mapping[str, DataFrame], deleted_videos_df: DataFrame, output_dir: str
) -> DataFrame:
    """Write the list of deleted videos and each table without them, and return daily metrics."""
    dated_df = deleted_videos_df.withColumn("ingest_date", utc_date("fetched_at"))
    deleted_videos_df = _overwrite_date_partitions(
        dated_df, f"{output_dir}/gone_videos.parquet"
    ).select("video_id")

    def purge_table(name: str, df: DataFrame) -> DataFrame:
        remaining_df = lookup_join(
            df, deleted_videos_df, "video_id", "anti"
        ).withColumn("ingest_date", ingest_date_column())
        return _overwrite_date_partitions(remaining_df, f"{output_dir}/{name}.parquet")

    remaining_counts_df = (
        _union_ingest_times(_rewrite_tables(tables, purge_table))
        .groupBy(*_TABLE_DAY_KEY)
        .count()
    )
    per_video_df = (
        _union_ingest_times(tables)
        .groupBy(*_TABLE_DAY_KEY, "video_id")
        .agg(count("*").alias("rows"))
    )
    deleted_counts_df = (
        lookup_join(
            per_video_df,
            deleted_videos_df.withColumn("gone", lit(True)),
            "video_id",
            "left",
        )
        .groupBy(*_TABLE_DAY_KEY)
        .agg(
            expr("sum(if(gone, rows, 0)) AS rows_deleted"),
            count("gone").alias("videos_deleted"),
        )
    )
    return deleted_counts_df.join(
        remaining_counts_df, _TABLE_DAY_KEY, "left"
    ).selectExpr(*deleted_counts_df.columns, "coalesce(count, 0) AS rows_left")


def replay(tables: Mapping[str, DataFrame], outbox: Outbox) -> None:
    """Publish each distinct row to the topic named after its table, keyed by ``search_id|id``."""
    key = message_key("search_id", "id")
    keyed_tables = {
        name: df.distinct().withColumn("message_key", key)
        for name, df in tables.items()
    }
    outbox.publish(
        union_by_name(table_to_messages(df, name) for name, df in keyed_tables.items())
    )
