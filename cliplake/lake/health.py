"""Completeness and ingest latency checks for lake tables."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_if, expr, lit

from cliplake.functions.times import (
    epoch_ms_to_date,
    is_in_last_second_of_day,
    ingest_date_column,
    parse_epoch_seconds,
)
from cliplake.operators.combine import lookup_join, union_by_name
from cliplake.operators.sequences import compute_order_statistics
from cliplake.operators.snapshots import RECENCY_COLUMNS, max_per_key, pack_struct


def find_missing_enrichment(
    videos_df: DataFrame, statistics_df: DataFrame, topics_df: DataFrame
) -> DataFrame:
    """Find search hits missing statistics or topics, flagging videos that lack either entirely."""

    def build_presence_flags(key: str) -> list[DataFrame]:
        return [
            statistics_df.select(key, lit(True).alias(f"statistics_by_{key}")),
            topics_df.select(key, lit(True).alias(f"topics_by_{key}")),
        ]

    hits_df = pack_struct(
        videos_df, ["id"], "hit", ["search_id", "video_id"], order=["_timestamp"]
    )
    incomplete_df = (
        max_per_key(["id"], hits_df, *build_presence_flags("id"))
        .filter("hit IS NOT NULL")
        .selectExpr(
            "id",
            "hit.search_id",
            "hit.video_id",
            "statistics_by_id IS NULL AS lacks_statistics",
            "topics_by_id IS NULL AS lacks_topics",
        )
        .filter("lacks_statistics OR lacks_topics")
    )
    video_flags_df = max_per_key(["video_id"], *build_presence_flags("video_id"))
    return lookup_join(incomplete_df, video_flags_df, "video_id", "left").selectExpr(
        *incomplete_df.columns,
        "statistics_by_video_id IS NULL OR topics_by_video_id IS NULL AS blocks_digest",
    )


def compute_ingest_latency(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Compute exact quantiles of collection-to-ingest latency per table and ingest date."""
    group_keys = ["table_name", "ingest_date"]
    snapshots_df = union_by_name(
        df.select(lit(name).alias("table_name"), *RECENCY_COLUMNS)
        for name, df in tables.items()
    ).distinct()
    ingested_ms = col("_timestamp")
    created_ms = col("created_ms")
    histogram_df = (
        snapshots_df.withColumn(
            "created_ms", parse_epoch_seconds(col("created_at")) * 1000
        )
        .groupBy(
            "table_name",
            ingest_date_column(),
            (ingested_ms - created_ms).alias("value"),
        )
        .agg(
            count("created_ms").alias("frequency"),
            count("*").alias("row_count"),
            count_if(
                epoch_ms_to_date(created_ms) < epoch_ms_to_date(ingested_ms)
            ).alias("from_earlier_day"),
            count_if(is_in_last_second_of_day(ingested_ms)).alias("in_no_window"),
        )
    )
    quantile_ranks = {
        "p50_lag_ms": expr("(n + 1) div 2"),
        "p95_lag_ms": expr("(95 * n + 99) div 100"),
        "max_lag_ms": col("n"),
    }
    sum_columns = ["row_count", "from_earlier_day", "in_no_window"]
    return compute_order_statistics(
        histogram_df, group_keys, quantile_ranks, sum_columns
    ).select(
        *group_keys, "row_count", *quantile_ranks, "from_earlier_day", "in_no_window"
    )
