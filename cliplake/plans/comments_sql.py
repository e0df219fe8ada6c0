"""DuckDB reference SQL for the queries in :mod:`cliplake.plans.comments`."""

from cliplake.plans.shared_sql import HITS, pages, row_id, stamp, extract_typed_value


def _reject_reason(json_column: str) -> str:
    return f"""CASE WHEN ({json_column}->>'$.snippet') IS NULL THEN 'no_snippet'
        WHEN ({json_column}->>'$.etag') IS NULL THEN 'no_etag'
        WHEN ({json_column}->>'$.id') IS NULL THEN 'no_id' END"""


def _video_id(json_column: str) -> str:
    path = "'$.snippet.videoId'"
    return f"if(json_exists({json_column}, {path}), {json_column}->>{path}, h.video_id)"


_THREADS = f"""(
    SELECT *, thread->>'$.id' AS thread_id, {_reject_reason("thread")} AS thread_fault,
        json_extract(thread, '$.replies.comments[*]') AS replies
    FROM (SELECT hit_id, page_no, unnest(items) AS thread,
              generate_subscripts(items, 1)::INT - 1 AS item_no
          FROM {pages("comment_pages")}))"""
_COMMENTS = f"""(
    SELECT *, 0 AS reply_no, thread->'$.snippet.topLevelComment' AS posted FROM {_THREADS}
    WHERE thread_fault IS NULL AND (thread->>'$.snippet.topLevelComment') IS NOT NULL
    UNION ALL
    SELECT *, generate_subscripts(replies, 1)::INT, unnest(replies) FROM {_THREADS}
    WHERE thread_fault IS NULL)"""

STREAM_COMMENTS = f"""
SELECT hit_id AS content_id, page_no, item_no, reply_no,
    {row_id("comment", "hit_id", "page_no", "item_no", "reply_no")} AS id, search_id,
    {_video_id("posted")} AS video_id, thread_id, posted->>'$.id' AS comment_id,
    posted->>'$.etag' AS etag, posted->>'$.snippet.parentId' AS parent_id,
    posted->>'$.snippet.authorDisplayName' AS author_display_name,
    posted->>'$.snippet.textDisplay' AS text_display,
    {extract_typed_value("posted", "$.snippet.likeCount", "BIGINT")} AS like_count,
    posted->>'$.snippet.publishedAt' AS published_at
FROM {_COMMENTS} JOIN {HITS} h ON h.id = hit_id
WHERE {_reject_reason("posted")} IS NULL
"""

COMMENT_THREADS = f"""
SELECT hit_id AS content_id, page_no, item_no, search_id, {_video_id("thread")} AS video_id,
    thread_id, thread->>'$.etag' AS etag,
    search_id || '|' || hit_id || '|' || thread_id AS message_key, {stamp("started")} AS created_at,
    {extract_typed_value("thread", "$.snippet.canReply", "BOOLEAN")} AS can_reply,
    {extract_typed_value("thread", "$.snippet.totalReplyCount", "BIGINT")} AS total_reply_count,
    {extract_typed_value("thread", "$.snippet.isPublic", "BOOLEAN")} AS is_public,
    len(replies)::INT AS embedded_replies
FROM {_THREADS}
JOIN (SELECT hit_id, min(fetched_at) AS started FROM comment_pages GROUP BY ALL) USING (hit_id)
JOIN {HITS} h ON h.id = hit_id
WHERE thread_fault IS NULL
"""

COMMENT_REJECTS = f"""
SELECT * FROM (
    SELECT hit_id, page_no, item_no, -1 AS reply_no, thread_id, thread_fault AS reason,
        coalesce(len(replies), 0)::INT + ((thread->>'$.snippet.topLevelComment') IS NOT NULL)::INT
            AS comments_lost
    FROM {_THREADS}
    UNION ALL
    SELECT hit_id, page_no, item_no, reply_no, thread_id, {_reject_reason("posted")}, 1 FROM {_COMMENTS})
WHERE reason IS NOT NULL
"""

COMMENT_FETCH_SUMMARY = f"""
SELECT video_id, count(*) AS fetches, count(*) FILTER (ok) AS ok_fetches, bool_and(ok) AS all_ok,
    sum(good)::BIGINT AS pages, coalesce(sum(found), 0)::BIGINT AS threads, max(good) AS most_pages
FROM (
    SELECT video_id, hit_id, bool_and(items IS NOT NULL) AS ok, count(items) AS good,
        sum(len(items)) AS found
    FROM {pages("comment_pages")} GROUP BY ALL)
GROUP BY ALL
"""
