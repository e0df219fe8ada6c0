"""DuckDB reference SQL for the queries in :mod:`cliplake.plans.lake`."""

from cliplake.plans.shared_sql import (
    CURRENT_COMMENTS,
    IN_WINDOW,
    INGEST_DATE,
    newest,
    union_tables,
    pages,
    seconds,
    utc_timestamp,
)

_RANKED_TABLES = ("videos", "video_statistics", "video_topic_details")
_LAKE_TABLES = (*_RANKED_TABLES, "video_comments")

LATEST_SNAPSHOTS = f"""
SELECT table_name, id, created_at, _timestamp, video_id, count(*) OVER video AS snapshots,
    {IN_WINDOW} AS in_window
FROM {union_tables(_RANKED_TABLES, "id, created_at, _timestamp, video_id", "DISTINCT")}
WINDOW video AS (PARTITION BY table_name, video_id)
QUALIFY _timestamp = max(_timestamp) OVER video
"""

_RFC_3339 = r"(?i)\d{4}-\d\d-\d\dT([01]\d|2[0-3]):\d\d:\d\d(\.\d+)?(Z|[-+]([01]\d|2[0-3]):[0-5]\d)"
NEWEST_HITS = f"""
SELECT video_id, id, search_id, keyword_id, replace(topic, ' ', '_') AS topic, title,
    CASE WHEN regexp_full_match(published_at, '{_RFC_3339}')
         THEN {utc_timestamp("try_cast(upper(published_at) AS TIMESTAMPTZ)")} END AS published_ts,
    publish_time, _timestamp
FROM {newest("videos")}
WHERE epoch_ms(_timestamp) BETWEEN '2024-01-29 23:00:00' AND '2024-01-30 22:59:59'
"""

CURRENT_VIDEO_UPSERT = f"""
SELECT video_id, v.id AS hit_id, title, channel_id, v._timestamp AS hit_timestamp, view_count,
    like_count, comment_count, s._timestamp AS statistics_timestamp,
    CASE WHEN topic_categories IS NOT NULL
         THEN coalesce(array_to_string(topic_categories, ' '), '') END AS categories,
    t._timestamp AS topics_timestamp, first_timestamp
FROM (SELECT video_id, min(_timestamp) AS first_timestamp
      FROM {union_tables(_RANKED_TABLES, "video_id, _timestamp")} GROUP BY video_id)
LEFT JOIN {newest("videos")} v USING (video_id)
LEFT JOIN {newest("video_statistics")} s USING (video_id)
LEFT JOIN {newest("video_topic_details")} t USING (video_id)
"""

CURRENT_COMMENT_UPSERT = f"""
SELECT comment_id, n.video_id, n.thread_id, n.parent_id, n.author_display_name, n.text_display,
    n.like_count, o._timestamp AS first_timestamp, n._timestamp AS last_timestamp,
    n.text_display IS DISTINCT FROM o.text_display AS edited
FROM {CURRENT_COMMENTS} n
JOIN (SELECT * FROM video_comments
      QUALIFY row_number() OVER (PARTITION BY comment_id ORDER BY _timestamp, id) = 1) o
    USING (comment_id)
"""

STREAM_HIT_STATISTICS_JOIN = """
SELECT v.id, v.video_id, v._timestamp AS hit_timestamp, s.id IS NOT NULL AS enriched,
    s._timestamp AS statistics_timestamp, s.created_at AS statistics_created_at, view_count
FROM (SELECT DISTINCT * FROM videos) v
LEFT JOIN (SELECT DISTINCT * FROM video_statistics) s
    ON s.id = v.id AND abs(s._timestamp - v._timestamp) <= 3600000
"""

_INGEST_COLUMNS = f"video_id, created_at, _timestamp, {INGEST_DATE} AS ingest_date"

LAKE_COMPACTION = f"""
SELECT * FROM (
    SELECT table_name, ingest_date, count(*) AS rows_before
    FROM {union_tables(_LAKE_TABLES, _INGEST_COLUMNS)} GROUP BY ALL)
JOIN (
    SELECT table_name, ingest_date, count(*) AS rows_after, count(DISTINCT video_id) AS video_count,
        min(_timestamp) AS min_timestamp, max(_timestamp) AS max_timestamp
    FROM {union_tables(_LAKE_TABLES, _INGEST_COLUMNS, "DISTINCT")} GROUP BY ALL) USING (table_name, ingest_date)
"""

SNAPSHOT_RETENTION = f"""
SELECT id, created_at, _timestamp, video_id, view_count, like_count, comment_count,
    if({INGEST_DATE} >= '2024-01-24', 'recent', 'daily') AS tier
FROM (SELECT DISTINCT * FROM video_statistics)
QUALIFY tier = 'recent' OR row_number() OVER (
    PARTITION BY video_id, {INGEST_DATE} ORDER BY _timestamp DESC, created_at DESC, id DESC) = 1
"""

REMOVED_VIDEO_PURGE = f"""
WITH gone AS (
    SELECT video_id AS gone_id FROM {pages("detail_pages")} WHERE items IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY video_id ORDER BY fetched_at DESC, hit_id DESC) = 1
        AND len(items) = 0)
SELECT table_name, ingest_date, count(gone_id) AS rows_deleted,
    count(DISTINCT gone_id) AS videos_deleted, count(*) - count(gone_id) AS rows_left
FROM {union_tables(_LAKE_TABLES, _INGEST_COLUMNS)} LEFT JOIN gone ON gone_id = video_id GROUP BY ALL
"""


def _messages(table: str) -> str:
    return f"""
        SELECT '{table}' AS topic_name, id, created_at, _timestamp,
            search_id || '|' || id AS message_key, video_id,
            to_json(struct_pack(*COLUMNS(* EXCLUDE (_timestamp)))) AS doc
        FROM (SELECT DISTINCT * FROM {table})"""


LAKE_TOPIC_REPLAY = f"""
SELECT * EXCLUDE (doc), len(json_keys(doc))::INT AS field_count,
    (field_count - list_count(doc->>'$.*'))::INT AS null_fields, doc::VARCHAR AS message_value
FROM ({_messages("videos")} UNION ALL {_messages("video_statistics")})
"""

ENRICHMENT_GAPS = """
SELECT * FROM (
    SELECT id, search_id, video_id,
        id NOT IN (SELECT id FROM video_statistics) AS lacks_statistics,
        id NOT IN (SELECT id FROM video_topic_details) AS lacks_topics,
        video_id NOT IN (SELECT video_id FROM video_statistics)
            OR video_id NOT IN (SELECT video_id FROM video_topic_details) AS blocks_digest
    FROM videos QUALIFY row_number() OVER (PARTITION BY id ORDER BY _timestamp DESC) = 1)
WHERE lacks_statistics OR lacks_topics
"""

INGEST_LAG_DAILY = f"""
WITH days AS (
    SELECT table_name, ingest_date, count(*) AS row_count, count(created) AS n,
        list_sort(list(_timestamp - created) FILTER (created IS NOT NULL)) AS lags,
        count(*) FILTER (epoch_ms(created)::DATE < ingest_date) AS from_earlier_day,
        count(*) FILTER (epoch_ms(_timestamp)::TIME > TIME '23:59:59') AS in_no_window
    FROM (SELECT *, 1000 * {seconds("created_at")} AS created
          FROM {union_tables(_LAKE_TABLES, _INGEST_COLUMNS, "DISTINCT")})
    GROUP BY ALL)
SELECT table_name, ingest_date, row_count, lags[ceil(n / 2)::INT] AS p50_lag_ms,
    lags[ceil(95 * n / 100)::INT] AS p95_lag_ms, lags[n] AS max_lag_ms, from_earlier_day,
        in_no_window
FROM days
"""
