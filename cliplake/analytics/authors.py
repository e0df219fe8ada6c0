"""Reports on comment authors: audience reach, coordinated activity and influence."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    col,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    unix_date,
    xxhash64,
)

from cliplake.analytics.discussion import with_topic
from cliplake.analytics.trends import WEEK_DAYS
from cliplake.functions.times import ingest_date_column, parse_epoch_seconds
from cliplake.lake.current import get_latest_comments
from cliplake.lake.days import ALL_DAYS, DayRange
from cliplake.operators.combine import lookup_join
from cliplake.operators.graphs import connected_components, page_rank
from cliplake.operators.meetings import find_repeated_cooccurrences
from cliplake.sinks.tables import DailyTable
from cliplake.storage import materialize

# 2^15 registers: at most 32 KB per sketch, with a standard error of 0.6%.
_HLL_LG_CONFIG_K = 15
_SKETCH_COLUMNS = {"topic": "string", "ingest_date": "date", "authors": "binary"}


def find_coordinated_author_pairs(
    comments: DataFrame, max_gap_seconds: int = 60
) -> DataFrame:
    """Find author pairs who commented at most ``max_gap_seconds`` apart on two or more videos."""
    events = get_latest_comments(
        comments, ["video_id", "author_display_name", "published_at"]
    ).select(
        col("video_id").alias("place"),
        col("author_display_name").alias("actor"),
        parse_epoch_seconds(col("published_at")).alias("second"),
    )
    return find_repeated_cooccurrences(events.dropna(), max_gap_seconds).selectExpr(
        "actor_a AS author_a",
        "actor_b AS author_b",
        "places AS video_count",
        "closest AS closest_seconds",
    )


def cluster_coordinated_authors(pairs: DataFrame, min_size: int = 3) -> DataFrame:
    """Group authors into connected components with at least ``min_size`` members.

    ``pairs`` is the output of :func:`find_coordinated_author_pairs`.
    """
    edges = materialize(pairs.selectExpr("author_a AS a", "author_b AS b"), "links")
    degrees = edges.selectExpr("explode(array(a, b)) AS node").groupBy("node").count()
    members = connected_components(edges).filter(col("size") >= min_size)
    return members.join(degrees, "node").selectExpr(
        "node AS author", "component AS ring_id", "size AS ring_size", "count AS links"
    )


def influence(comments: DataFrame, iterations: int = 20) -> DataFrame:
    """Compute author PageRank, with edges from reply authors to parent comment authors."""
    latest_comments = get_latest_comments(
        comments, ["parent_id", "author_display_name"]
    )
    replies = latest_comments.selectExpr(
        "parent_id", "author_display_name AS source"
    ).dropna()
    parents = latest_comments.selectExpr(
        "comment_id AS parent_id", "author_display_name AS target"
    )
    edges = (
        lookup_join(replies, parents, "parent_id")
        .filter("source != target")
        .groupBy("source", "target")
        .agg(count("*").alias("weight"))
    )
    return page_rank(edges, iterations).selectExpr(
        "node AS author",
        "incoming AS replies_received",
        "outgoing AS replies_sent",
        "rank AS influence",
    )


def store_audience_sketches(
    comments: DataFrame, videos: DataFrame, path: str, days: DayRange = ALL_DAYS
) -> DataFrame:
    """Store a HyperLogLog sketch of each topic's authors for ``days``; return all sketches."""
    authored_comments = days.landed(comments).filter("author_display_name IS NOT NULL")
    # Hash first to reduce shuffle size and to count empty names, which a sketch would skip.
    hashed_authors = authored_comments.select(
        "video_id",
        ingest_date_column(),
        xxhash64("author_display_name").alias("author"),
    )
    sketches = (
        with_topic(hashed_authors, videos)
        .groupBy("topic", "ingest_date")
        .agg(hll_sketch_agg("author", _HLL_LG_CONFIG_K).alias("authors"))
    )
    table = DailyTable(comments.sparkSession, path, _SKETCH_COLUMNS, "ingest_date")
    table.replace(sketches, days.covers)
    return table.read()


def estimate_audience_reach(sketches: DataFrame) -> DataFrame:
    """Estimate daily, rolling 7-day and cumulative distinct authors per topic."""
    date_window = Window.partitionBy("topic").orderBy(unix_date("ingest_date"))
    frame_starts = {
        "authors_day": 0,
        "authors_7d": 1 - WEEK_DAYS,
        "authors_total": Window.unboundedPreceding,
    }
    estimates = [
        hll_sketch_estimate(
            hll_union_agg("authors").over(date_window.rangeBetween(start, 0))
        ).alias(name)
        for name, start in frame_starts.items()
    ]
    return sketches.select("topic", "ingest_date", *estimates)
