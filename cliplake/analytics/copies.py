"""Video title history and re-upload detection."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, expr, lit, struct, when

from cliplake.analytics.images import get_image_digests
from cliplake.functions.text import plain_text
from cliplake.operators.combine import lookup_join, union_by_name
from cliplake.operators.graphs import connected_components
from cliplake.operators.sequences import OrderedGroups

MAX_VIDEOS_PER_MATCH_KEY = 10


def build_title_history(videos: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each video's title, in collection order.

    Consecutive observations with the same title collapse into one version.
    """
    order_cols = ["created_at", "_timestamp", "id"]
    is_new_version = expr("previous IS NULL OR NOT previous.title <=> title")
    observations = (
        OrderedGroups.by(
            videos.select("video_id", *order_cols, "title").distinct(),
            ["video_id"],
            order_cols,
        )
        .last_before("previous", struct("title"))
        .running_sums(version_no=is_new_version.cast("int"))
        .rows
    )
    # A version's first observation also supplies valid_to for the previous version.
    version_offsets = when(
        is_new_version & (col("version_no") > 1), lit([0, 1])
    ).otherwise(lit([0]))
    return (
        observations.withColumn("closes", explode(version_offsets))
        .groupBy("video_id", expr("int(version_no - closes) AS version_no"))
        .agg(
            expr("min(title) FILTER (WHERE closes = 0) AS title"),
            F.min("created_at").alias("valid_from"),
            expr("min(created_at) FILTER (WHERE closes = 1) AS valid_to"),
            expr("count_if(closes = 0) AS sightings"),
        )
        .withColumn("is_current", col("valid_to").isNull())
    )


def find_reupload_clusters(
    videos: DataFrame,
    fetches: DataFrame,
    max_videos_per_key: int = MAX_VIDEOS_PER_MATCH_KEY,
) -> DataFrame:
    """Cluster videos that share a title or a thumbnail, directly or transitively.

    Titles and images shared by more than ``max_videos_per_key`` videos, such as placeholders,
    are too generic to indicate a re-upload and are ignored.
    """
    titles = videos.select(
        "video_id", lit("title").alias("kind"), plain_text("title").alias("mark")
    )
    images = get_image_digests(fetches).selectExpr(
        "video_id", "'image' AS kind", "digest AS mark"
    )
    match_keys = union_by_name([titles, images]).distinct()
    shared_keys = (
        match_keys.groupBy("kind", "mark")
        .agg(count("*").alias("holders"), F.min("video_id").alias("first"))
        .filter(col("holders").between(2, max_videos_per_key))
    )
    # Link each video to its key's lowest video_id to connect them without generating all pairs.
    edges = lookup_join(match_keys, shared_keys, ["kind", "mark"]).filter("mark != ''")
    return connected_components(
        edges.selectExpr("video_id AS a", "first AS b")
    ).selectExpr("node AS video_id", "component AS cluster_id", "size AS cluster_size")
