"""Reports on view growth over time and view distribution by channel, topic and keyword."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    bit_count,
    coalesce,
    col,
    count,
    countDistinct,
    date_sub,
    desc,
    expr,
    grouping_id,
    inline,
    lag,
    lead,
    lit,
    lower,
    percentile_approx,
    struct,
    try_divide,
)

from cliplake.functions.counts import plain_count
from cliplake.functions.text import fill_null_label
from cliplake.functions.times import HOUR_SECONDS, epoch_ms_to_date, parse_epoch_seconds
from cliplake.operators.combine import lookup_join
from cliplake.operators.sequences import OrderedGroups, top_rows
from cliplake.operators.snapshots import max_per_key, newest, pack_struct
from cliplake.storage import materialize

PERCENTILES = (25, 50, 75, 90, 99)


def parse_view_counts(statistics: DataFrame) -> DataFrame:
    """Parse statistics into ``video_id, second, views``, dropping invalid counts and timestamps.

    A timestamp may occur more than once, in which case callers should use the highest count.
    """
    return statistics.select(
        "video_id",
        parse_epoch_seconds(col("created_at")).alias("second"),
        plain_count(col("view_count")).alias("views"),
    ).dropna()


def get_latest_view_count(
    df: DataFrame, keys: Sequence[str], output_col: str
) -> DataFrame:
    """Return the latest ``second`` and ``views`` per key as a struct named ``output_col``."""
    return df.groupBy(*keys).agg(F.max(struct("second", "views")).alias(output_col))


def find_fastest_growing_videos(
    statistics: DataFrame, videos: DataFrame, top_n: int
) -> DataFrame:
    """Return the ``top_n`` videos by views gained per hour.

    Each video's latest snapshot is compared with the most recent one at least an hour older.
    """
    history = parse_view_counts(statistics)
    latest_views = get_latest_view_count(history, ["video_id"], "last")
    earlier_views = lookup_join(history, latest_views, "video_id").filter(
        f"second <= last.second - {HOUR_SECONDS}"
    )
    growth = get_latest_view_count(
        earlier_views, ["video_id", "last"], "before"
    ).selectExpr(
        "video_id",
        "last.views",
        "last.views - before.views AS views_gained",
        "last.second - before.second AS seconds",
        f"{HOUR_SECONDS} * views_gained / seconds AS views_per_hour",
    )
    top_videos = top_rows(
        growth.filter("views_gained > 0"), [desc("views_per_hour"), "video_id"], top_n
    )
    top_videos = materialize(top_videos, "growing")
    metadata = newest(
        lookup_join(videos, top_videos, "video_id", "semi"),
        ["video_id"],
        ["title", "topic"],
    )
    return top_videos.join(metadata, "video_id", "left").select(
        "video_id",
        "place",
        "title",
        "topic",
        "views",
        "views_gained",
        "seconds",
        "views_per_hour",
    )


def build_daily_view_series(statistics: DataFrame) -> DataFrame:
    """Return each video's end-of-day views, forward-filled between its first and last snapshots."""
    history = parse_view_counts(statistics).withColumn(
        "day", epoch_ms_to_date(col("second") * 1000)
    )
    # The window runs over one row per video and day, so the number of days bounds partition size.
    date_window = Window.partitionBy("video_id").orderBy("day")
    daily_views = get_latest_view_count(history, ["video_id", "day"], "last").select(
        "video_id",
        "day",
        "last.views",
        (col("last.views") - lag("last.views").over(date_window)).alias("gained"),
        coalesce(date_sub(lead("day").over(date_window), 1), "day").alias("until"),
    )
    forward_filled = daily_views.withColumn(
        "offset", expr("explode(sequence(0, datediff(until, day)))")
    )
    return forward_filled.selectExpr(
        "video_id",
        "date_add(day, offset) AS series_date",
        "views",
        "offset = 0 AS observed",
        "if(offset = 0, gained, 0) AS views_gained",
    )


def _get_latest_video_stats(
    videos: DataFrame,
    statistics: DataFrame,
    video_cols: Sequence[str],
    count_cols: Sequence[str],
) -> DataFrame:
    keys = ["video_id"]
    return max_per_key(
        keys,
        pack_struct(videos, keys, "hit", video_cols),
        pack_struct(statistics, keys, "counts", count_cols),
    )


def _count(name: str) -> Column:
    return coalesce(plain_count(col(f"counts.{name}")), lit(0))


def rank_channels(videos: DataFrame, statistics: DataFrame) -> DataFrame:
    """Rank channels by views within each topic, with the cumulative share of views at each rank."""
    channels = (
        _get_latest_video_stats(
            videos, statistics, ["topic", "channel_id"], ["view_count"]
        )
        .filter("hit.channel_id IS NOT NULL")
        .withColumn("video_views", _count("view_count"))
        .groupBy(fill_null_label("hit.topic").alias("topic"), "hit.channel_id")
        .agg(
            count("*").alias("video_count"),
            F.sum("video_views").alias("views"),
            expr("min_by(video_id, struct(-video_views, video_id)) AS top_video_id"),
        )
    )
    ordered_channels = OrderedGroups.by(
        channels, ["topic"], [desc("views"), "channel_id"]
    )
    topic_totals = ordered_channels.rows.groupBy("topic").agg(
        F.sum("views").alias("total")
    )
    ranked_channels = ordered_channels.running_sums(
        place=lit(1), so_far=col("views")
    ).rows
    return lookup_join(ranked_channels, topic_totals, "topic").select(
        *channels.columns,
        "place",
        try_divide("so_far", "total").alias("cumulative_share"),
    )


def aggregate_by_audience(videos: DataFrame, statistics: DataFrame) -> DataFrame:
    """Roll up videos, channels and engagement by topic, language and region, with subtotals."""
    dimensions = ["topic", "relevance_language", "region_code"]
    metrics = {
        "views": "view_count",
        "likes": "like_count",
        "comments": "comment_count",
    }
    channels = (
        _get_latest_video_stats(
            videos, statistics, [*dimensions, "channel_id"], list(metrics.values())
        )
        .filter("hit IS NOT NULL AND counts IS NOT NULL")
        .groupBy(
            fill_null_label("hit.topic").alias("topic"),
            fill_null_label(lower("hit.relevance_language")).alias(
                "relevance_language"
            ),
            fill_null_label("hit.region_code").alias("region_code"),
            "hit.channel_id",
        )
        .agg(
            count("*").alias("videos"),
            *[F.sum(_count(source)).alias(name) for name, source in metrics.items()],
        )
    )
    rollup = channels.rollup(*dimensions).agg(
        (len(dimensions) - bit_count(grouping_id())).alias("depth"),
        F.sum("videos").alias("video_count"),
        countDistinct("channel_id").alias("channel_count"),
        *[F.sum(name).alias(name) for name in metrics],
    )
    like_rate = try_divide("likes", "views").alias("like_rate")
    return rollup.fillna("(all)", dimensions).select(
        "depth", *dimensions, "video_count", "channel_count", *metrics, like_rate
    )


def compute_view_percentiles_by_keyword(
    videos: DataFrame, statistics: DataFrame, percentiles: Sequence[int] = PERCENTILES
) -> DataFrame:
    """Compute approximate view count percentiles per keyword, with at most 0.01% rank error."""
    latest_stats = newest(statistics, ["video_id"], ["view_count"])
    views = latest_stats.select(
        "video_id", plain_count(col("view_count")).alias("views")
    ).dropna()
    estimates = (
        lookup_join(
            videos.select("keyword_id", "video_id").distinct(), views, "video_id"
        )
        .groupBy("keyword_id")
        .agg(
            count("*").alias("video_count"),
            percentile_approx("views", [p / 100 for p in percentiles], 10_000).alias(
                "views"
            ),
        )
        .withColumn("percent", lit(list(percentiles)))
    )
    exploded = estimates.select(
        "keyword_id", "video_count", inline(arrays_zip("percent", "views"))
    )
    return exploded.select("keyword_id", "percent", "video_count", "views")
