"""Reports on search keyword performance relative to quota usage."""

from __future__ import annotations

from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    countDistinct,
    count_if,
    expr,
    lit,
    posexplode,
    sort_array,
    struct,
    try_divide,
)

from cliplake.operators.combine import lookup_join
from cliplake.operators.cover import greedy_set_cover
from cliplake.operators.sequences import OrderedGroups
from cliplake.operators.snapshots import max_per_key, newest
from cliplake.storage import materialize


def compare_topic_labels(videos: DataFrame, keywords: DataFrame) -> DataFrame:
    """Compare each hit's stored topic with the topic its keyword text currently maps to."""
    topic_lookup = keywords.groupBy("keyword").agg(F.min("topic").alias("mapped_topic"))
    hits = newest(
        videos, ["id"], ["video_id", "keyword", "topic"], order=["_timestamp"]
    )
    return lookup_join(hits, topic_lookup, "keyword", "left").selectExpr(
        "id",
        "video_id",
        "keyword",
        "topic AS stored_topic",
        "mapped_topic",
        """CASE WHEN mapped_topic IS NULL THEN 'unmapped'
                WHEN topic IS NULL THEN 'filled'
                WHEN topic = mapped_topic THEN 'same'
                ELSE 'changed' END AS verdict""",
    )


def compute_keyword_yield(
    keywords: DataFrame, videos: DataFrame, relevance: DataFrame
) -> DataFrame:
    """Count each keyword's searches and hits, and its total, exclusive and relevant videos.

    ``relevance`` has one row per labelled video, with ``video_id`` and ``relevant``.
    """
    relevance_labels = relevance.selectExpr("video_id", "relevant <=> true AS relevant")
    video_counts = (
        _collect_keyword_sets(videos)
        .join(relevance_labels, "video_id", "left")
        .selectExpr(
            "explode(sets) AS keyword_id", "size(sets) = 1 AS exclusive", "relevant"
        )
        .groupBy("keyword_id")
        .agg(
            F.count("*").alias("video_count"),
            count_if("exclusive").alias("exclusive_videos"),
            F.count("relevant").alias("judged_videos"),
            count_if("relevant").alias("relevant_videos"),
        )
    )
    search_counts = videos.groupBy("keyword_id").agg(
        countDistinct("search_id").alias("searches"), countDistinct("id").alias("hits")
    )
    configured_keywords = keywords.select("keyword_id", lit(True).alias("configured"))
    report = (
        max_per_key(["keyword_id"], configured_keywords, search_counts, video_counts)
        .fillna(False)
        .fillna(0)
    )
    return report.withColumn(
        "relevant_share", try_divide("relevant_videos", "judged_videos")
    )


def _collect_keyword_sets(videos: DataFrame) -> DataFrame:
    """Collect each video's distinct keyword IDs into the sorted array ``sets``.

    The array size is bounded by the number of configured keywords.
    """
    pairs = videos.select("video_id", "keyword_id").distinct()
    return pairs.groupBy("video_id").agg(
        sort_array(collect_list("keyword_id")).alias("sets")
    )


def _count_videos_by_keyword_set(videos: DataFrame) -> DataFrame:
    """Return one row per distinct keyword set, with its video count as ``weight``."""
    return (
        _collect_keyword_sets(videos).groupBy("sets").agg(F.count("*").alias("weight"))
    )


def compute_keyword_overlap(videos: DataFrame) -> DataFrame:
    """Compute Jaccard similarity and containment for each pair of keywords that share videos.

    To avoid a self-join on hits or videos, each distinct keyword set adds its video count to a
    co-occurrence matrix, whose size is bounded by the configured keywords.
    """
    cooccurrences = (
        _count_videos_by_keyword_set(videos)
        .select("*", posexplode("sets").alias("place", "keyword_a"))
        .selectExpr(
            "keyword_a",
            "explode(slice(sets, place + 1, size(sets))) AS keyword_b",
            "weight",
        )
        .groupBy("keyword_a", "keyword_b")
        .agg(F.sum("weight").alias("shared_videos"))
    )
    diagonal_count = F.max(expr("if(keyword_a = keyword_b, shared_videos, NULL)"))
    video_count_cols = {
        f"videos_{side}": diagonal_count.over(Window.partitionBy(f"keyword_{side}"))
        for side in "ab"
    }
    return (
        cooccurrences.withColumns(video_count_cols)
        .filter("keyword_a < keyword_b")
        .selectExpr(
            "keyword_a",
            "keyword_b",
            "videos_a",
            "videos_b",
            "shared_videos",
            "shared_videos / (videos_a + videos_b - shared_videos) AS jaccard",
            "shared_videos / least(videos_a, videos_b) AS containment",
        )
    )


def rank_by_marginal_coverage(videos: DataFrame) -> DataFrame:
    """Rank keywords by marginal gain using greedy set cover, until all videos are covered."""
    selected_keywords = greedy_set_cover(_count_videos_by_keyword_set(videos))
    marginal_gains = [gain for _, gain in selected_keywords]
    cumulative_counts = list(accumulate(marginal_gains))
    columns = {
        "step": pa.array(range(1, len(selected_keywords) + 1), pa.int32()),
        "keyword_id": pa.array(
            [keyword_id for keyword_id, _ in selected_keywords], pa.string()
        ),
        "new_videos": pa.array(marginal_gains, pa.int64()),
        "covered_videos": pa.array(cumulative_counts, pa.int64()),
        "covered_share": pa.array(
            [count / cumulative_counts[-1] for count in cumulative_counts], pa.float64()
        ),
    }
    return videos.sparkSession.createDataFrame(pa.table(columns))


def compute_result_churn(videos: DataFrame) -> DataFrame:
    """Count each search's new, retained and dropped videos since the keyword's previous search."""
    search_keys = ["keyword_id", "search_id"]
    results = videos.groupBy(*search_keys, "video_id").agg(
        F.min("created_at").alias("searched_at")
    )
    results = materialize(results, "results")
    searches = results.groupBy(*search_keys).agg(
        F.min("searched_at").alias("searched_at"), F.count("*").alias("result_count")
    )
    searches_with_previous = (
        OrderedGroups.by(searches, ["keyword_id"], ["searched_at", "search_id"])
        .last_before("previous", struct("search_id", "result_count"))
        .rows
    )
    current_results = lookup_join(
        results.drop("searched_at"),
        searches_with_previous.select(*search_keys, "previous"),
        search_keys,
    )
    previous_results = results.selectExpr(
        "keyword_id", "search_id AS previous_id", "video_id"
    )
    retained_counts = (
        current_results.withColumn("previous_id", col("previous.search_id"))
        .join(previous_results, previous_results.columns, "semi")
        .groupBy(*search_keys)
        .agg(F.count("*").alias("stayed"))
    )
    return (
        searches_with_previous.join(retained_counts, search_keys, "left")
        .fillna({"stayed": 0})
        .selectExpr(
            *search_keys,
            "searched_at",
            "previous.search_id AS previous_search_id",
            "result_count",
            "result_count - stayed AS entered",
            "stayed",
            "coalesce(previous.result_count, 0) - stayed AS dropped",
        )
    )
