"""DuckDB reference SQL for the queries in :mod:`cliplake.plans.search`."""

from cliplake.plans.shared_sql import HITS, pages, row_id, stamp, utc_timestamp

SEARCH_REQUESTS = f"""
SELECT invocation, keyword_id,
    {row_id("search", "epoch_us(TIMESTAMP '2024-01-31 06:00:00')", "argument", "keyword_id")} AS id,
    keyword, relevance_language, region_code, max_results, safe_search, topic,
    'viewCount' AS sort_order, 'video' AS result_type, 'collector' AS data_owner,
    '2024-01-31T06:00:00Z' AS created_at
FROM search_keywords
JOIN (VALUES ('none', 'None'), ('0', '0'), ('-1', '-1'), ('3', '3')) AS runs(invocation, argument)
    ON invocation != '3' OR keyword_id = '3'
"""

_SEARCH_PAGES = f"""(
    SELECT *, {stamp("min(fetched_at) OVER (PARTITION BY search_id)")} AS created_at
    FROM {pages("search_pages")})"""
_RESULTS = f"""(
    SELECT *, unnest(items) AS item, generate_subscripts(items, 1)::INT - 1 AS item_no
    FROM {_SEARCH_PAGES} JOIN search_keywords USING (keyword_id))"""


def _item_value_or_default(key: str, column: str) -> str:
    json_path = f"'$.snippet.{key}'"
    return (
        f"if(json_exists(item, {json_path}), item->>{json_path}, {column}) AS {column}"
    )


SEARCH_COLLECTION = f"""
SELECT search_id, page_no, item_no, {row_id("hit", "search_id", "page_no", "item_no")} AS id,
    item->>'$.id.videoId' AS video_id, 'collector' AS data_owner, created_at,
    {_item_value_or_default("keyword", "keyword")}, keyword_id, {_item_value_or_default("topic", "topic")},
    {_item_value_or_default("relevanceLanguage", "relevance_language")}, {_item_value_or_default("regionCode", "region_code")},
    item->>'$.snippet.channelId' AS channel_id, item->>'$.snippet.channelTitle' AS channel_title,
    item->>'$.snippet.title' AS title, item->>'$.snippet.description' AS description,
    item->>'$.snippet.publishedAt' AS published_at, item->>'$.snippet.publishTime' AS publish_time,
    item->>'$.snippet.thumbnails.high.url' AS image_url,
    'https://video.example/watch?v=' || video_id AS video_url
FROM {_RESULTS}
WHERE video_id IS NOT NULL AND (item->>'$.snippet.thumbnails') IS NOT NULL
"""

SEARCH_SUMMARIES = f"""
SELECT search_id AS id, keyword_id, search_id || '|' || keyword_id AS message_key,
    'collector' AS data_owner, created_at, keyword, topic, max_results, safe_search,
    relevance_language, region_code, 'viewCount' AS sort_order, 'video' AS result_type,
    count(items) AS pages, sum(len(items))::BIGINT AS responses
FROM {_SEARCH_PAGES} JOIN search_keywords USING (keyword_id)
GROUP BY ALL HAVING responses > 0
"""

SEARCH_ITEM_REJECTS = f"""
SELECT * FROM (
    SELECT search_id, page_no, -1 AS item_no, keyword_id, NULL::VARCHAR AS video_id,
        CASE WHEN keyword_id NOT IN (SELECT keyword_id FROM search_keywords) THEN 'unknown_keyword'
             WHEN error IS NOT NULL THEN 'fetch_error'
             WHEN items IS NULL THEN 'bad_body' END AS reason
    FROM {_SEARCH_PAGES}
    UNION ALL
    SELECT search_id, page_no, item_no, keyword_id, item->>'$.id.videoId' AS video_id,
        CASE WHEN video_id IS NULL THEN 'no_video_id'
             WHEN (item->>'$.snippet') IS NULL THEN 'no_snippet'
             WHEN (item->>'$.snippet.thumbnails') IS NULL THEN 'no_thumbnails' END
    FROM {_RESULTS})
WHERE reason IS NOT NULL
"""


def build_pagination_cte(table: str, request_id_col: str) -> str:
    """Build the recursive CTE ``followed`` of pages reachable through each request's tokens."""
    return f"""
    WITH RECURSIVE answers AS (
        SELECT {request_id_col}, page_no, page_token, error, len(items)::INT AS item_count,
            CASE WHEN items IS NOT NULL THEN doc->>'$.nextPageToken' END AS next_token
        FROM {pages(table)}
        QUALIFY row_number() OVER (PARTITION BY {request_id_col}, page_token ORDER BY page_no) = 1),
    followed AS (
        SELECT *, 1 AS step, []::VARCHAR[] AS asked FROM answers WHERE page_token IS NULL
        UNION ALL
        SELECT a.*, step + 1, list_append(asked, a.page_token)
        FROM followed f JOIN answers a ON a.{request_id_col} = f.{request_id_col} AND a.page_token = f.next_token
        WHERE f.next_token != '' AND NOT list_contains(asked, f.next_token))"""


SEARCH_PAGE_INGEST = f"""
{build_pagination_cte("search_pages", "search_id")}
SELECT search_id, step, page_no, page_token, error, item_count IS NOT NULL AS good, item_count,
    next_token
FROM followed
"""

COMMENT_PAGE_INGEST = f"""
{build_pagination_cte("comment_pages", "hit_id")},
ends AS (
    SELECT *, count(item_count) OVER chain AS pages, sum(item_count) OVER chain AS threads
    FROM followed WINDOW chain AS (PARTITION BY hit_id) QUALIFY step = max(step) OVER chain)
SELECT hit_id, coalesce(pages, 0) AS pages, coalesce(threads, 0)::BIGINT AS threads,
    CASE WHEN step IS NULL THEN 'unanswered'
         WHEN error ILIKE '%quota%' THEN 'quota'
         WHEN item_count IS NULL THEN 'failed'
         WHEN coalesce(next_token, '') = '' THEN 'complete'
         WHEN list_contains(asked, next_token) THEN 'loop'
         ELSE 'unanswered' END AS ending,
    CASE WHEN ending IN ('quota', 'failed') THEN page_token
         WHEN ending != 'complete' THEN next_token END AS resume_token
FROM (SELECT DISTINCT hit_id FROM comment_pages) LEFT JOIN ends USING (hit_id)
"""

VIDEO_DETAIL_INGEST = f"""
WITH answers AS (
    SELECT video_id, {utc_timestamp("fetched_at")}::DATE AS run_date, fetched_at, items
    FROM {pages("detail_pages")}
    QUALIFY row_number() OVER (PARTITION BY video_id, run_date ORDER BY fetched_at, hit_id) = 1)
SELECT id, search_id, video_id, run_date,
    count(*) OVER (PARTITION BY video_id, run_date) AS shared_by, {utc_timestamp("fetched_at")} AS fetched_at,
    CASE WHEN fetched_at IS NULL THEN 'unanswered' WHEN items IS NULL THEN 'failed'
         WHEN len(items) = 0 THEN 'gone' ELSE 'ok' END AS outcome
FROM (SELECT *, {utc_timestamp("received_at")}::DATE AS run_date FROM {HITS})
LEFT JOIN answers USING (video_id, run_date)
"""

_REQUESTS = f"""(
    SELECT 'search' AS endpoint, search_id AS request_id, page_no,
        {utc_timestamp("fetched_at")} AS fetched_at, error, items FROM {pages("search_pages")}
    UNION ALL
    SELECT 'detail', hit_id, 1, {utc_timestamp("fetched_at")}, error, items FROM {pages("detail_pages")}
    UNION ALL
    SELECT 'comments', hit_id, page_no, {utc_timestamp("fetched_at")}, error, items
    FROM {pages("comment_pages")})"""

QUOTA_DEFERRALS = f"""
SELECT endpoint, request_id, page_no, fetched_at, error ILIKE '%quota%' AS is_quota,
    CASE WHEN NOT is_quota THEN NULL
         WHEN fetched_at::TIME <= TIME '07:00' THEN fetched_at::DATE + INTERVAL 7 HOUR
         ELSE fetched_at::DATE + INTERVAL 31 HOUR END AS retry_at
FROM {_REQUESTS} WHERE error IS NOT NULL
"""

API_USAGE_DAILY = f"""
SELECT endpoint, (fetched_at - INTERVAL 7 HOUR)::DATE AS quota_day, count(*) AS requests,
    count(items) AS good_pages, count(*) FILTER (error IS NULL AND items IS NULL) AS bad_bodies,
    count(*) FILTER (error ILIKE '%quota%') AS quota_errors,
    count(*) FILTER (error NOT ILIKE '%quota%') AS other_errors,
    coalesce(sum(len(items)), 0)::BIGINT AS item_count,
    min(fetched_at) FILTER (error ILIKE '%quota%') AS first_quota_error
FROM {_REQUESTS} GROUP BY ALL
"""

RESPONSE_SCHEMA_DRIFT = f"""
WITH inspected AS (
    SELECT endpoint, fetched_at, unnest(if(endpoint = 'search', items, items[:1])) AS item
    FROM {_REQUESTS} WHERE endpoint != 'comments'),
objects AS (
    SELECT *, unnest(if(endpoint = 'search', ['id', 'snippet'],
        ['snippet', 'contentDetails', 'statistics', 'status', 'topicDetails'])) AS object_name
    FROM inspected)
SELECT endpoint, object_name, member.key AS field_name,
    CASE WHEN member.type = 'VARCHAR' THEN 'string'
         WHEN member.type IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
         ELSE lower(member.type) END AS json_type,
    count(*) AS occurrences, min(fetched_at) AS first_seen, max(fetched_at) AS last_seen
FROM objects, json_each(json_extract(item, '$.' || object_name)) AS member
WHERE json_type(item, '$.' || object_name) = 'OBJECT'
GROUP BY ALL
"""
