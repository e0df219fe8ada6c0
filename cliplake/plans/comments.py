"""The comment streaming job and queries over raw comment responses."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cliplake.collection import comments
from cliplake.plans.context import load_hits, resolve_output_folder
from cliplake.sources.catalog import Catalog
from cliplake.sources.recorded import RecordedResponses
from cliplake.storage import write_table
from cliplake.streaming.enrichment import CommentJob


def stream_comments(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Expand the hit stream into threads and comments, and return the stored comments."""
    catalog = Catalog(spark, data_dir)
    output_dir = resolve_output_folder(spark, out, "comments")
    job = CommentJob(
        spark, output_dir, RecordedResponses(catalog, "comment_pages", output_dir)
    )
    job.run(catalog.stream("hit_events"))
    return job.table("video_comments").select(
        "content_id",
        "page_no",
        "item_no",
        "reply_no",
        "id",
        "search_id",
        "video_id",
        "thread_id",
        "comment_id",
        "etag",
        "parent_id",
        "author_display_name",
        "text_display",
        "like_count",
        "published_at",
    )


def comment_threads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild each hit's comment threads from recorded responses."""
    catalog = Catalog(spark, data_dir)
    pages = comments.get_comment_pages_for_hits(
        load_hits(catalog), catalog["comment_pages"]
    )
    return comments.threads(comments.explode_threads(pages)).select(
        "content_id",
        "page_no",
        "item_no",
        "search_id",
        "video_id",
        "thread_id",
        "etag",
        "message_key",
        "created_at",
        "can_reply",
        "total_reply_count",
        "is_public",
        "embedded_replies",
    )


def comment_rejects(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Quarantine invalid threads and comments, and return them with dropped comment counts."""
    thread_items = comments.explode_threads(Catalog(spark, data_dir)["comment_pages"])
    rejects = comments.rejects(thread_items).select(*comments.REJECT_COLUMNS).distinct()
    return write_table(
        rejects, f"{resolve_output_folder(spark, out, 'comments')}/quarantine"
    ).drop("raw")


def comment_fetch_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count successful comment fetches and the pages and threads fetched per video."""
    return comments.summarize_fetches(Catalog(spark, data_dir)["comment_pages"])


def comment_page_scrub(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Write the raw comment pages with author channel IDs redacted and return one row per page."""
    redacted = comments.redact_pages(Catalog(spark, data_dir)["comment_pages"])
    written = write_table(
        redacted,
        f"{resolve_output_folder(spark, out, 'scrubbed')}/comment_pages.parquet",
    )
    return written.selectExpr(
        "hit_id", "page_no", "outcome", "removed", "body AS clean_body"
    )
