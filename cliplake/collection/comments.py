"""Flatten comment responses into threads and comments, redacting author channel ids."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_and,
    coalesce,
    col,
    concat,
    count,
    count_if,
    expr,
    lit,
    posexplode,
    unix_millis,
    when,
)

from cliplake.collection.responses import (
    parse_pages,
    get_parsed_columns,
    with_item_count,
)
from cliplake.functions import documents
from cliplake.functions.evaluation import with_column_evaluated_once
from cliplake.functions.identifiers import message_key, row_id
from cliplake.functions.redaction import count_members, remove_member
from cliplake.functions.text import snake_name
from cliplake.functions.times import format_stamp, utc_date
from cliplake.operators.combine import lookup_join
from cliplake.settings import DEFAULTS, Settings
from cliplake.sources.schemas import string_columns

REDACTED_KEY = "authorChannelId"

_THREAD_SNIPPET = {
    "canReply": "boolean",
    "totalReplyCount": "bigint",
    "isPublic": "boolean",
}
_COMMENT_SNIPPET = {
    **string_columns("parentId", "authorDisplayName", "textDisplay"),
    "likeCount": "bigint",
    **string_columns("publishedAt", "updatedAt"),
}
_SHARED_COLUMNS = {
    **string_columns(
        "id", "search_id", "content_id", "video_id", "data_owner", "created_at"
    ),
    **string_columns("etag", "thread_id", "message_key", "extra"),
    "page_no": "int",
    "item_no": "int",
    "msg_no": "bigint",
    "_timestamp": "bigint",
    "ingest_date": "date",
}
THREAD_COLUMNS = {
    **_SHARED_COLUMNS,
    **{snake_name(key): data_type for key, data_type in _THREAD_SNIPPET.items()},
    "embedded_replies": "int",
}
COMMENT_COLUMNS = {
    **_SHARED_COLUMNS,
    "comment_id": "string",
    "reply_no": "int",
    **{snake_name(key): data_type for key, data_type in _COMMENT_SNIPPET.items()},
}
REJECT_COLUMNS = {
    "hit_id": "string",
    **dict.fromkeys(("page_no", "item_no", "reply_no"), "int"),
    **string_columns("thread_id", "reason"),
    "comments_lost": "int",
    "raw": "string",
}


def get_comment_pages_for_hits(
    hits: DataFrame, pages: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the deduplicated ``comment_pages`` for the hits, with lineage columns.

    ``created_at`` is the time of the hit's first fetch, while ``_timestamp`` and ``ingest_date``
    come from each page's own fetch time.
    """
    start_times = pages.groupBy("hit_id").agg(F.min("fetched_at").alias("started_at"))
    lineage = hits.selectExpr("id AS hit_id", "search_id", "video_id", "msg_no")
    content_columns = get_parsed_columns(pages) or ["body", "error"]
    successful_pages = pages.filter("error IS NULL").select(
        "hit_id", "page_no", "fetched_at", *content_columns
    )
    return (
        lookup_join(successful_pages, lineage.join(start_times, "hit_id"), "hit_id")
        .dropDuplicates(["hit_id", "page_no"])
        .withColumns(
            {
                "content_id": col("hit_id"),
                "data_owner": lit(settings.owner),
                "created_at": format_stamp("started_at"),
                "_timestamp": unix_millis("fetched_at"),
                "ingest_date": utc_date("fetched_at"),
            }
        )
    )


def _get_reject_reason(column: str) -> Column:
    return (
        when(documents.is_missing(column, "snippet"), "no_snippet")
        .when(documents.is_missing(column, "etag"), "no_etag")
        .when(documents.is_missing(column, "id"), "no_id")
    )


def explode_threads(pages: DataFrame) -> DataFrame:
    """Explode valid pages into one row per item, with a VARIANT ``thread`` and ``thread_fault``."""
    exploded_items = posexplode(documents.get_array("page", "items")).alias(
        "item_no", "thread"
    )
    lineage_columns = pages.drop("body", "error", *get_parsed_columns(pages)).columns
    items = parse_pages(pages).select(*lineage_columns, exploded_items)
    return items.withColumns(
        {
            "thread_id": documents.text("thread", "id"),
            "thread_fault": _get_reject_reason("thread"),
        }
    )


def _get_thread_comments() -> Column:
    """Return an array of the top-level comment (or null) followed by the embedded replies."""
    top_level = array(documents.get_variant("thread", "snippet.topLevelComment"))
    replies = documents.get_array("thread", "replies.comments")
    return concat(top_level, coalesce(replies, expr("CAST(array() AS array<variant>)")))


def _flatten_snippet(
    df: DataFrame, column: str, snippet_schema: dict[str, str]
) -> DataFrame:
    """Add the ``etag`` and snippet fields of a thread or comment as columns.

    The snippet's ``videoId``, if present, overrides ``video_id``.
    """
    snippet_video_id = documents.get_variant(column, "snippet.videoId")
    video_id = when(snippet_video_id.isNull(), col("video_id")).otherwise(
        documents.text(snippet_video_id)
    )
    excluded_keys = [
        *snippet_schema,
        "videoId",
        "topLevelComment",
        REDACTED_KEY,
        "comment_id",
        *_SHARED_COLUMNS,
    ]
    extra = documents.extra_fields_to_json(column, excluded_keys, ["snippet"])
    return df.withColumn("video_id", video_id).select(
        "*",
        documents.text(column, "etag").alias("etag"),
        *documents.fields(column, snippet_schema, "snippet"),
        remove_member(extra, REDACTED_KEY).alias("extra"),
    )


def threads(items: DataFrame) -> DataFrame:
    """Return one row per valid thread.

    ``items`` is :func:`explode_threads` applied to the output of :func:`get_comment_pages_for_hits`.
    """
    valid_threads = _flatten_snippet(
        items.filter("thread_fault IS NULL"), "thread", _THREAD_SNIPPET
    )
    return valid_threads.withColumns(
        {
            "id": row_id("thread", "content_id", "page_no", "item_no"),
            "message_key": message_key("search_id", "content_id", "thread_id"),
            "embedded_replies": documents.length("thread", "replies.comments"),
        }
    ).select(*THREAD_COLUMNS)


def comments(items: DataFrame) -> DataFrame:
    """Return one row per valid comment in valid threads; top-level comments have ``reply_no`` 0."""
    exploded = items.filter("thread_fault IS NULL").select(
        "*", posexplode(_get_thread_comments()).alias("reply_no", "comment")
    )
    valid_comments = _flatten_snippet(
        exploded.filter(_get_reject_reason("comment").isNull()),
        "comment",
        _COMMENT_SNIPPET,
    )
    comments_with_ids = valid_comments.withColumns(
        {
            "id": row_id("comment", "content_id", "page_no", "item_no", "reply_no"),
            "comment_id": documents.text("comment", "id"),
        }
    )
    key = message_key("search_id", "content_id", "id")
    return comments_with_ids.withColumn("message_key", key).select(*COMMENT_COLUMNS)


def rejects(items: DataFrame) -> DataFrame:
    """Return the rejected threads (``reply_no`` -1) and comments from :func:`explode_threads`.

    Adds the ``reason``, the number of comments lost, and the ``raw`` JSON with channel ids redacted.
    """
    is_invalid_thread = col("thread_fault").isNotNull()
    candidates = when(is_invalid_thread, array("thread")).otherwise(
        _get_thread_comments()
    )
    exploded = items.select("*", posexplode(candidates).alias("reply_no", "value"))
    is_missing_top_level = (
        ~is_invalid_thread & (col("reply_no") == 0) & documents.is_missing("value")
    )
    top_level_count = (~documents.is_missing("value", "snippet.topLevelComment")).cast(
        "int"
    )
    comment_count = documents.length("value", "replies.comments") + top_level_count
    return (
        exploded.filter(~is_missing_top_level & _get_reject_reason("value").isNotNull())
        .withColumns(
            {
                "reply_no": when(is_invalid_thread, -1).otherwise(col("reply_no")),
                "reason": _get_reject_reason("value"),
                "comments_lost": when(is_invalid_thread, comment_count).otherwise(1),
                "raw": remove_member(documents.to_json_text("value"), REDACTED_KEY),
            }
        )
        .drop("thread", "thread_fault", "value")
    )


def redact_pages(pages: DataFrame) -> DataFrame:
    """Deduplicate pages and redact channel ids from ``body``, counting them in ``removed``.

    A body that is not one complete JSON object cannot be redacted safely and is set to null.
    """
    deduplicated = pages.dropDuplicates(["hit_id", "page_no"])
    parsed = documents.parse_object(deduplicated, "body", "page", keep_spelling=False)
    redacted_body = when(
        col("page").isNotNull(), remove_member(col("body"), REDACTED_KEY)
    )
    has_valid_body = col("clean").isNotNull()
    outcome = (
        when(has_valid_body, "kept")
        .when(col("body").isNull(), "no_body")
        .otherwise("unreadable")
    )
    return (
        with_column_evaluated_once(parsed, "clean", redacted_body)
        .withColumns(
            {
                "outcome": outcome,
                "removed": when(
                    has_valid_body, count_members(col("body"), REDACTED_KEY)
                ).otherwise(0),
                "body": col("clean"),
            }
        )
        .drop("page", "clean")
    )


def summarize_fetches(pages: DataFrame) -> DataFrame:
    """Count fetches, pages and threads per video. A fetch is ok if all its pages are valid."""
    item_counts = with_item_count(pages).select(
        "video_id", "hit_id", "page_no", "item_count"
    )
    fetches = (
        item_counts.distinct()
        .groupBy("video_id", "hit_id")
        .agg(
            expr("count(item_count) = count(*) AS ok"),
            count("item_count").alias("pages"),
            expr("coalesce(sum(item_count), 0) AS threads"),
        )
    )
    return fetches.groupBy("video_id").agg(
        count("*").alias("fetches"),
        count_if("ok").alias("ok_fetches"),
        bool_and("ok").alias("all_ok"),
        F.sum("pages").alias("pages"),
        F.sum("threads").alias("threads"),
        F.max("pages").alias("most_pages"),
    )
