"""A video is relevant if at least one of its categories is not on the ignore list."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_join,
    col,
    collect_list,
    count,
    count_if,
    explode_outer,
    expr,
    inline,
    lit,
    struct,
)

from cliplake.functions.text import extract_category_names, category_url
from cliplake.operators.combine import lookup_join
from cliplake.operators.snapshots import newest
from cliplake.ranking.window import PreviousDayWindow
from cliplake.settings import DEFAULTS, Settings


def label_category_relevance(
    topics_df: DataFrame, ignored_df: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Explode topic rows to one row per ``category`` and add a ``relevant`` flag.

    Rows without categories are kept with nulls. Since null < false < true in sort order, the
    maximum ``relevant`` of a group gives its overall relevance. Categories are matched exactly.
    """
    ignored_categories_df = ignored_df.select(
        category_url(col("entry"), settings.category_url).alias("category"),
        lit(True).alias("_listed"),
    ).distinct()
    categories_df = topics_df.withColumn("category", explode_outer("topic_categories"))
    is_relevant = expr("if(category IS NULL, NULL, _listed IS NULL)")
    joined_df = lookup_join(categories_df, ignored_categories_df, "category", "left")
    return joined_df.withColumn("relevant", is_relevant).drop("_listed")


def get_current_relevance(
    topics_df: DataFrame, ignored_df: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return ``video_id, relevant`` from each video's latest topic row; null if uncategorized."""
    labeled_df = label_category_relevance(topics_df, ignored_df, settings)
    return newest(labeled_df, ["video_id"], ["relevant"]).select("video_id", "relevant")


def relevant_videos(
    topics_df: DataFrame,
    ignored_df: DataFrame,
    window: PreviousDayWindow,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Return videos whose latest topic row is in the window and relevant, with category names."""
    latest_df = newest(
        label_category_relevance(window.prune(topics_df), ignored_df, settings),
        ["video_id"],
        ["topic_categories"],
        order=["_timestamp", "relevant", "created_at", "id"],
    )
    category_names = array_join(extract_category_names("topic_categories"), ",")
    return latest_df.filter(col("relevant") & window.holds("_timestamp")).select(
        "video_id", "id", "created_at", category_names.alias("topics")
    )


def compute_category_impact(
    topics_df: DataFrame, ignored_df: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count, per category, the relevant videos gained by unignoring it or lost by ignoring it."""
    latest_df = newest(topics_df, ["video_id"], ["topic_categories"]).selectExpr(
        "video_id", "array_distinct(topic_categories) AS topic_categories"
    )
    # collect_list is bounded: it only reassembles a single row's category array.
    video_categories_df = (
        label_category_relevance(latest_df, ignored_df, settings)
        .filter("category IS NOT NULL")
        .groupBy("video_id")
        .agg(
            collect_list(struct("category", "relevant")).alias("categories"),
            count_if("relevant").alias("reasons"),
        )
    )
    return (
        video_categories_df.select("reasons", inline("categories"))
        .groupBy("category", (~col("relevant")).alias("ignored"))
        .agg(
            count("*").alias("video_count"),
            expr("count_if(reasons = 0) AS kept_out"),
            expr("count_if(relevant AND reasons = 1) AS sole_reason"),
        )
    )
