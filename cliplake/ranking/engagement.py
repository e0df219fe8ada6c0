"""Score videos by their views, likes and comments."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import asc, col, desc

from cliplake.functions.counts import engagement_score, lenient_count
from cliplake.operators.sequences import OrderedGroups
from cliplake.operators.snapshots import max_per_key, pack_struct
from cliplake.settings import DEFAULTS, Weights
from cliplake.sources.schemas import COUNT_FIELDS


def ranking_order() -> list[Column]:
    """Return the sort order for all rankings: ``score`` descending, then ``video_id``."""
    return [desc("score"), asc("video_id")]


def with_score(df: DataFrame, weights: Weights) -> DataFrame:
    """Parse the four strings in the ``counts`` struct into numeric columns and add ``score``."""
    parsed_df = df.withColumns(
        {name: lenient_count(col(f"counts.{name}")) for name in COUNT_FIELDS}
    )
    views = col("view_count")
    likes = col("like_count")
    comments = col("comment_count")
    return parsed_df.withColumn(
        "score", engagement_score(views, likes, comments, weights)
    )


def rank_videos(
    statistics_df: DataFrame, weights: Weights = DEFAULTS.weights
) -> DataFrame:
    """Return every video's ``score`` and ``place`` based on its latest statistics."""
    latest_df = max_per_key(
        ["video_id"], pack_struct(statistics_df, ["video_id"], "counts", COUNT_FIELDS)
    )
    scored_df = with_score(latest_df, weights).select(
        "video_id", *COUNT_FIELDS, "score", "counts._timestamp"
    )
    ranked_df = OrderedGroups.by(scored_df, [], ranking_order()).numbered("place").rows
    return ranked_df.select("video_id", *COUNT_FIELDS, "score", "place", "_timestamp")
