"""Reports on comment activity, content and collection coverage."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    countDistinct,
    desc,
    explode,
    expr,
    length,
    sha2,
    struct,
    unhex,
    when,
)

from cliplake.functions.counts import plain_count
from cliplake.functions.evaluation import with_column_evaluated_once
from cliplake.functions.text import link_hosts, fill_null_label, plain_text, words
from cliplake.functions.times import parse_epoch_seconds
from cliplake.lake.current import get_latest_comments
from cliplake.operators.combine import lookup_join, prefilter_if_large, union_by_name
from cliplake.operators.sequences import OrderedGroups
from cliplake.operators.snapshots import newest
from cliplake.storage import materialize


def summarize_comment_activity(comments: DataFrame) -> DataFrame:
    """Return each video's comment totals, most liked comment and most active author's share."""
    columns = [
        "video_id",
        "thread_id",
        "parent_id",
        "author_display_name",
        "like_count",
    ]
    latest_comments = get_latest_comments(comments, columns).fillna({"like_count": 0})
    # Aggregate by author and by thread in one pass, which also reduces skew from popular videos.
    author_keys = ["video_id", "author_display_name"]
    thread_keys = ["video_id", "thread_id"]
    subtotals = latest_comments.groupingSets(
        [author_keys, thread_keys], *author_keys, "thread_id"
    ).agg(
        count("*").alias("comments"),
        count("parent_id").alias("replies"),
        F.sum("like_count").alias("likes"),
        expr("min(struct(~like_count, comment_id)) AS most_liked"),
    )
    thread_filter = "FILTER (WHERE thread_id IS NOT NULL)"
    return (
        subtotals.groupBy("video_id")
        .agg(
            expr(f"sum(comments) {thread_filter} AS comment_count"),
            expr(f"sum(replies) {thread_filter} AS replies"),
            count("thread_id").alias("threads"),
            count("author_display_name").alias("authors"),
            expr(f"sum(likes) {thread_filter} AS likes"),
            expr("min(most_liked).comment_id AS top_comment_id"),
            expr(
                "max(comments) FILTER (WHERE author_display_name IS NOT NULL) AS busiest"
            ),
        )
        .withColumn("top_author_share", col("busiest") / col("comment_count"))
        .drop("busiest")
    )


def coverage(comments: DataFrame, statistics: DataFrame) -> DataFrame:
    """Compare each collection's comment count with the count the platform had last reported.

    This is an as-of join: reports and collections are unioned into one timeline per video, so
    each collection matches at most one report.
    """
    collections = comments.groupBy("video_id", "content_id").agg(
        countDistinct("comment_id").alias("collected"),
        F.max("_timestamp").alias("_timestamp"),
    )
    parsed_stats = statistics.withColumn("reported", plain_count(col("comment_count")))
    reports = newest(
        parsed_stats.filter("reported IS NOT NULL"),
        ["video_id", "_timestamp"],
        ["reported"],
        order=["created_at", "id"],
    ).selectExpr("video_id", "_timestamp", "struct(reported, _timestamp) AS report")
    # Reports have a null content_id, so they sort before a collection with the same timestamp.
    timeline = OrderedGroups.by(
        union_by_name([collections, reports]),
        ["video_id"],
        ["_timestamp", "content_id"],
    )
    return (
        timeline.last_before("known", col("report"))
        .rows.filter("report IS NULL")
        .selectExpr(
            "content_id",
            "video_id",
            "collected",
            "_timestamp AS collected_timestamp",
            "known.reported",
            "known._timestamp AS reported_timestamp",
            "try_divide(collected, known.reported) AS coverage",
        )
    )


def find_missing_comments(comments: DataFrame) -> DataFrame:
    """Find previously collected comments that are missing from their video's latest collection.

    Comments are fetched newest first and a fetch can stop early. ``within_reach`` indicates whether
    the first collection after a comment was last seen went back far enough to include its thread.
    """
    observations = comments.select(
        "video_id",
        "comment_id",
        "thread_id",
        "parent_id",
        "created_at",
        "content_id",
        parse_epoch_seconds(col("published_at")).alias("published"),
    )
    collection_keys = ["created_at", "content_id"]
    collections = observations.groupBy("video_id", *collection_keys).agg(
        expr("min(published) FILTER (WHERE parent_id IS NULL) AS reach")
    )
    collections_with_next = (
        OrderedGroups.by(
            collections, ["video_id"], [desc(name) for name in collection_keys]
        )
        .last_before("next", struct("created_at", "reach"))
        .rows.filter("next IS NOT NULL")
    )
    last_seen = (
        observations.groupBy("video_id", "comment_id")
        .agg(
            F.max(struct(*collection_keys)).alias("last"),
            countDistinct(*collection_keys).alias("collections"),
            F.min("thread_id").alias("thread_id"),
        )
        .select("*", "last.*")
    )
    threads = observations.groupBy("video_id", "thread_id").agg(
        F.min("published").alias("started")
    )
    missing_comments = lookup_join(
        last_seen, collections_with_next, ["video_id", *collection_keys]
    )
    return lookup_join(missing_comments, threads, ["video_id", "thread_id"]).selectExpr(
        "video_id",
        "comment_id",
        "thread_id",
        "created_at AS last_seen_at",
        "next.created_at AS missing_since",
        "collections",
        "coalesce(next.reach < started, false) AS within_reach",
    )


def find_duplicate_texts(
    comments: DataFrame, min_length: int = 20, min_authors: int = 3, min_videos: int = 2
) -> DataFrame:
    """Find texts posted by multiple authors on multiple videos, ignoring case and spacing.

    Texts are grouped by their SHA-256 digest, and only the few that qualify are read again.
    """
    normalized_comments = with_column_evaluated_once(
        comments, "plain_text", plain_text("text_display")
    )
    digest = when(length("plain_text") >= min_length, unhex(sha2("plain_text", 256)))
    hashed_comments = normalized_comments.withColumn("digest", digest)
    duplicates = (
        get_latest_comments(
            hashed_comments, ["video_id", "author_display_name", "digest"]
        )
        .filter("digest IS NOT NULL")
        .groupBy("digest")
        .agg(
            countDistinct("author_display_name").alias("authors"),
            countDistinct("video_id").alias("video_count"),
            count("*").alias("comment_count"),
            F.min("comment_id").alias("first_comment_id"),
        )
        .filter((col("authors") >= min_authors) & (col("video_count") >= min_videos))
    )
    duplicates = materialize(duplicates, "copies")
    examples = prefilter_if_large(
        hashed_comments,
        duplicates.selectExpr("first_comment_id AS comment_id"),
        "comment_id",
    )
    texts = examples.select("digest", "plain_text").distinct()
    return texts.join(duplicates, "digest").drop("digest")


def rank_linked_hosts(comments: DataFrame) -> DataFrame:
    """Rank hosts by the number of comments that link to them."""
    with_link_text = comments.withColumn(
        "text", when(col("text_display").contains("://"), col("text_display"))
    )
    latest_comments = get_latest_comments(
        with_link_text, ["video_id", "author_display_name", "text"]
    )
    hosts = (
        latest_comments.select("*", explode(link_hosts("text")).alias("host"))
        .groupBy("host")
        .agg(
            count("*").alias("links"),
            countDistinct("comment_id").alias("comment_count"),
            countDistinct("video_id").alias("video_count"),
            countDistinct("author_display_name").alias("authors"),
        )
    )
    return (
        OrderedGroups.by(hosts, [], [desc("comment_count"), "host"])
        .numbered("place")
        .rows
    )


def with_topic(df: DataFrame, videos: DataFrame) -> DataFrame:
    """Add ``topic`` from each video's latest search hit, defaulting to ``(none)``."""
    topics = newest(videos, ["video_id"], ["topic"]).select("video_id", "topic")
    return lookup_join(df, topics, "video_id", "left").withColumn(
        "topic", fill_null_label("topic")
    )


def find_frequent_terms(
    comments: DataFrame,
    videos: DataFrame,
    min_share: float = 0.0015,
    min_length: int = 5,
) -> DataFrame:
    """Find terms with a relative frequency of at least ``min_share`` in each topic's comments.

    Map-side aggregation before the shuffle makes exact counts cheap enough.
    """
    texts = with_topic(
        get_latest_comments(comments, ["video_id", "text_display"]), videos
    )
    term_counts = (
        texts.select("topic", explode(words("text_display", min_length)).alias("term"))
        .groupBy("topic", "term")
        .agg(count("*").alias("occurrences"))
    )
    topic_totals = term_counts.groupBy("topic").agg(
        F.sum("occurrences").alias("total_terms")
    )
    return lookup_join(term_counts, topic_totals, "topic").filter(
        col("occurrences") >= col("total_terms") * min_share
    )
