"""Queries for video views, trends and re-upload detection."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cliplake.analytics import copies, trends, views
from cliplake.plans.context import resolve_output_folder
from cliplake.sources.catalog import Catalog
from cliplake.streaming.alerts import MilestoneJob


def trending_videos(spark: SparkSession, data_dir: str, top_n: int = 100) -> DataFrame:
    """Return the videos with the fastest view growth."""
    catalog = Catalog(spark, data_dir)
    return views.find_fastest_growing_videos(
        catalog["video_statistics"], catalog["videos"], top_n
    )


def daily_view_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a forward-filled daily time series of views for each video."""
    return views.build_daily_view_series(Catalog(spark, data_dir)["video_statistics"])


def stream_view_milestones(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Stream video statistics and return an alert for each view milestone a video reaches."""
    job = MilestoneJob(spark, resolve_output_folder(spark, out, "milestones"))
    alerts_df = job.run(
        Catalog(spark, data_dir).stream("video_statistics")
    ).table.read()
    return alerts_df.selectExpr(
        "video_id", "milestone", "_timestamp AS reached_timestamp", "views"
    )


def channel_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank channels by views within each topic, with their cumulative share of views."""
    catalog = Catalog(spark, data_dir)
    return views.rank_channels(catalog["videos"], catalog["video_statistics"])


def engagement_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up video, channel and engagement counts by topic, language and region."""
    catalog = Catalog(spark, data_dir)
    return views.aggregate_by_audience(catalog["videos"], catalog["video_statistics"])


def approx_view_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate view count percentiles per keyword, for setting alert thresholds."""
    catalog = Catalog(spark, data_dir)
    return views.compute_view_percentiles_by_keyword(
        catalog["videos"], catalog["video_statistics"]
    )


def topic_daily_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily, rolling 7-day and new video counts for each topic."""
    return trends.compute_topic_volumes(Catalog(spark, data_dir)["videos"])


def hashtag_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily hashtag counts for newly discovered videos."""
    return trends.compute_hashtag_volumes(Catalog(spark, data_dir)["videos"])


def cross_language_spread(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how videos first found in one language spread to searches in other languages."""
    return trends.compute_language_spread(Catalog(spark, data_dir)["videos"])


def video_title_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each video's title history with validity intervals (SCD Type 2)."""
    return copies.build_title_history(Catalog(spark, data_dir)["videos"])


def reupload_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster likely re-uploads of the same clip by shared titles and thumbnails."""
    catalog = Catalog(spark, data_dir)
    return copies.find_reupload_clusters(catalog["videos"], catalog["image_fetches"])
