"""DuckDB reference SQL for the queries in :mod:`cliplake.plans.hits`."""

from cliplake.plans.shared_sql import (
    HITS,
    MESSAGES,
    USABLE_MESSAGES,
    seconds,
    utc_timestamp,
)


def _extract_fields(field_names: str) -> str:
    return ", ".join(f"doc->>'$.{name}' AS {name}" for name in field_names.split())


HIT_EVENT_VALIDATION = f"""
SELECT msg_no,
    CASE WHEN payload IS NULL THEN 'no_payload'
         WHEN json_type(doc) IS DISTINCT FROM 'OBJECT' THEN 'bad_json'
         WHEN search_id IS NULL THEN 'no_search_id'
         WHEN id IS NULL THEN 'no_id'
         WHEN video_id IS NULL THEN 'no_video_id'
         WHEN msg_no IN (SELECT msg_no FROM {HITS}) THEN 'ok'
         ELSE 'repeat' END AS verdict,
    id, search_id, video_id
FROM {MESSAGES}
"""

STREAM_LAKE_APPEND = f"""
SELECT id, search_id, video_id,
    {_extract_fields("data_owner created_at keyword keyword_id topic relevance_language region_code")},
    {_extract_fields("channel_id channel_title title description published_at publish_time")},
    {_extract_fields("image_url video_url")},
    epoch_us(received_at) // 1000 AS _timestamp, {utc_timestamp("received_at")}::DATE AS ingest_date
FROM {HITS} WHERE id NOT IN (SELECT id FROM videos)
"""

STREAM_FORWARD = f"""
SELECT msg_no, search_id || '|' || m.id AS id, video_id,
    {_extract_fields("data_owner relevance_language title description image_url video_url")},
    {_extract_fields("publish_time keyword keyword_id")}
FROM {MESSAGES} m WHERE m.id IS NOT NULL AND search_id IS NOT NULL AND keyword_id = '1'
"""

STREAM_FIRST_SIGHTINGS = f"""
SELECT video_id, msg_no, {utc_timestamp("received_at")} AS received_at, id, search_id,
    {_extract_fields("keyword title")}
FROM {USABLE_MESSAGES} WHERE video_id NOT IN (SELECT video_id FROM videos)
QUALIFY row_number() OVER (PARTITION BY video_id ORDER BY msg_no) = 1
"""

STREAM_KEYWORD_WINDOWS = f"""
WITH timed AS (
    SELECT *, make_timestamp(1000000 * {seconds("created_at")}) AS created
    FROM (SELECT *, {_extract_fields("keyword created_at")} FROM {USABLE_MESSAGES}))
SELECT keyword, date_trunc('hour', created) AS window_start, count(*) AS messages,
    count(DISTINCT id) AS hits, count(DISTINCT video_id) AS video_count,
    count(*) FILTER ({utc_timestamp("received_at")} > created + INTERVAL 1 HOUR) AS late_messages
FROM timed WHERE keyword IS NOT NULL AND created IS NOT NULL GROUP BY ALL
"""
