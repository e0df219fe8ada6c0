"""Declared schemas of the input tables."""

from __future__ import annotations

HIT_FIELDS = (
    "id",
    "search_id",
    "video_id",
    "data_owner",
    "created_at",
    "keyword",
    "keyword_id",
    "topic",
    "relevance_language",
    "region_code",
    "channel_id",
    "channel_title",
    "title",
    "description",
    "published_at",
    "publish_time",
    "image_url",
    "video_url",
)
COUNT_FIELDS = ("view_count", "like_count", "comment_count", "favorite_count")
LINEAGE_FIELDS = ("id", "search_id", "video_id", "data_owner", "created_at")
LAKE_TABLES = ("videos", "video_statistics", "video_topic_details", "video_comments")


def string_columns(*names: str) -> dict[str, str]:
    """Map each column name to the ``string`` type."""
    return dict.fromkeys(names, "string")


def to_ddl(columns: dict[str, str]) -> str:
    """Format column names and types as a Spark DDL schema string."""
    return ", ".join(f"`{name}` {data_type}" for name, data_type in columns.items())


def snapshot_struct_type(columns: dict[str, str]) -> str:
    """Return the struct type for selecting the latest lake row: recency fields, then ``columns``."""
    return f"struct<{to_ddl({'_timestamp': 'bigint', **string_columns('created_at', 'id'), **columns})}>"


_SEARCH_CONFIG_COLUMNS = {
    **string_columns("keyword_id", "keyword", "relevance_language", "region_code"),
    "max_results": "bigint",
    **string_columns("safe_search", "topic"),
}
_DOWNLOAD_COLUMNS = {"status": "int", "content_type": "string", "content": "binary"}
_RESPONSE_COLUMNS = {"fetched_at": "timestamp", **string_columns("body", "error")}
_PAGE_COLUMNS = {"page_no": "int", "page_token": "string", **_RESPONSE_COLUMNS}
_INGESTION_COLUMNS = {"_timestamp": "bigint"}

TABLES: dict[str, dict[str, str]] = {
    "search_keywords": _SEARCH_CONFIG_COLUMNS,
    "ignored_topics": string_columns("entry"),
    "search_pages": {**string_columns("search_id", "keyword_id"), **_PAGE_COLUMNS},
    "hit_events": {
        "msg_no": "bigint",
        **string_columns("msg_key", "payload"),
        "received_at": "timestamp",
    },
    "detail_pages": {**string_columns("hit_id", "video_id"), **_RESPONSE_COLUMNS},
    "comment_pages": {**string_columns("hit_id", "video_id"), **_PAGE_COLUMNS},
    "image_fetches": {
        **string_columns("hit_id", "video_id", "image_url"),
        "fetched_at": "timestamp",
        **_DOWNLOAD_COLUMNS,
    },
    "stored_images": {
        **string_columns("object_key", "content_type", "checksum"),
        "content": "binary",
        "stored_at": "timestamp",
    },
    "videos": {**string_columns(*HIT_FIELDS), **_INGESTION_COLUMNS},
    "video_statistics": {
        **string_columns(*LINEAGE_FIELDS, *COUNT_FIELDS),
        **_INGESTION_COLUMNS,
    },
    "video_topic_details": {
        **string_columns(*LINEAGE_FIELDS),
        "topic_categories": "array<string>",
        **_INGESTION_COLUMNS,
    },
    "video_comments": {
        **string_columns(
            "id",
            "search_id",
            "content_id",
            "video_id",
            "data_owner",
            "created_at",
            "etag",
        ),
        **string_columns(
            "comment_id",
            "thread_id",
            "parent_id",
            "author_display_name",
            "text_display",
        ),
        "like_count": "bigint",
        **string_columns("published_at", "updated_at"),
        **_INGESTION_COLUMNS,
    },
    "platform_keywords": _SEARCH_CONFIG_COLUMNS,
    "platform_pages": string_columns(
        "endpoint", "subject", "page_token", "body", "error"
    ),
    "platform_images": {"image_url": "string", **_DOWNLOAD_COLUMNS},
}
