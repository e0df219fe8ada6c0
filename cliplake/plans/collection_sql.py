"""DuckDB reference SQL for the queries in :mod:`cliplake.plans.collection`."""

from cliplake.plans.comments_sql import COMMENT_THREADS, STREAM_COMMENTS
from cliplake.plans.hits_sql import STREAM_LAKE_APPEND
from cliplake.plans.images_sql import STREAM_THUMBNAILS
from cliplake.plans.metadata_sql import STREAM_METADATA
from cliplake.plans.search_sql import (
    COMMENT_PAGE_INGEST,
    SEARCH_COLLECTION,
    SEARCH_SUMMARIES,
    build_pagination_cte,
)
from cliplake.plans.shared_sql import (
    HITS,
    INGEST_DATE,
    union_tables,
    seconds,
    utc_timestamp,
)
from cliplake.sources.schemas import LAKE_TABLES

# Calls are numbered globally across days, so a call's day is its index divided by the daily quota.
STREAM_QUOTA_CARRYOVER = f"""
WITH hits AS (
    SELECT id, h.video_id, msg_no, ({utc_timestamp("received_at")} - INTERVAL 7 HOUR)::DATE AS arrival_day,
        2 + coalesce(pages - (ending IN ('complete', 'loop'))::INT, 0) AS requests,
        (SELECT (count(*) + 1) // 2 FROM hit_events) AS quota
    FROM {HITS} h LEFT JOIN ({COMMENT_PAGE_INGEST}) c ON id = hit_id),
in_line AS (SELECT *, sum(requests) OVER (ORDER BY msg_no) - requests AS ahead FROM hits),
served AS (
    SELECT *, ahead + max((arrival_day - DATE '1970-01-01') * quota - ahead) OVER (ORDER BY msg_no)
        AS first_call
    FROM in_line),
parts AS (SELECT id, count(*) AS parts FROM ({STREAM_METADATA}) GROUP BY id),
reached AS ({build_pagination_cte("comment_pages", "hit_id")} SELECT hit_id, page_no FROM followed),
comments AS (
    SELECT hit_id AS id, count(*) AS comments
    FROM ({STREAM_COMMENTS}) c JOIN reached r ON content_id = hit_id AND c.page_no = r.page_no
    GROUP BY hit_id)
SELECT id, video_id, arrival_day, DATE '1970-01-01' + (first_call // quota)::INT AS first_day,
    DATE '1970-01-01' + ((first_call + requests - 1) // quota)::INT AS last_day, requests,
    coalesce(parts.parts, 0) AS parts, coalesce(comments.comments, 0) AS comments
FROM served LEFT JOIN parts USING (id) LEFT JOIN comments USING (id)
"""


def _join_response_times(
    table_name: str, query: str, response_table: str, *keys: str
) -> str:
    """Build SQL joining a job's rows to their fetch timestamps. A key may be ``left=right``."""
    left_keys, right_keys = ([key.split("=")[side] for key in keys] for side in (0, -1))
    return f"""
    SELECT {table_name}, video_id, epoch_us(fetched_at) // 1000
    FROM ({query})
    JOIN (SELECT DISTINCT {", ".join(right_keys)}, fetched_at FROM {response_table}) r({", ".join(left_keys)})
        USING ({", ".join(left_keys)})"""


_COMMENT_PAGE_JOIN = ("comment_pages", "content_id=hit_id", "page_no")
_IMAGE_FETCH_JOIN = ("image_fetches", "content_id=hit_id", "image_url")
_STORED_ROWS = " UNION ALL ".join(
    [
        f"SELECT * FROM {union_tables(LAKE_TABLES, 'video_id, _timestamp', 'DISTINCT')}",
        f"SELECT 'searches', NULL, 1000 * {seconds('created_at')} FROM ({SEARCH_SUMMARIES})",
        f"SELECT 'videos', video_id, _timestamp FROM ({STREAM_LAKE_APPEND})",
        _join_response_times(
            "'videos'", SEARCH_COLLECTION, "search_pages", "search_id", "page_no"
        ),
        _join_response_times(
            "table_name", STREAM_METADATA, "detail_pages", "id=hit_id"
        ),
        _join_response_times(
            "'video_comment_threads'", COMMENT_THREADS, *_COMMENT_PAGE_JOIN
        ),
        _join_response_times("'video_comments'", STREAM_COMMENTS, *_COMMENT_PAGE_JOIN),
        _join_response_times(
            "'video_thumbnails'", STREAM_THUMBNAILS, *_IMAGE_FETCH_JOIN
        ),
    ]
)

LAKE_CATALOG_TABLES = f"""
SELECT table_name, {INGEST_DATE} AS ingest_date, count(*) AS row_count,
    count(DISTINCT video_id) AS video_count, max(_timestamp) AS max_timestamp, count(*) AS file_rows
FROM ({_STORED_ROWS}) GROUP BY ALL
"""
