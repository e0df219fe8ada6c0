"""DuckDB reference SQL for the queries in :mod:`cliplake.plans.digest`."""

from cliplake.plans.hits_sql import STREAM_LAKE_APPEND
from cliplake.plans.metadata_sql import VALIDATED_PARTS
from cliplake.plans.shared_sql import (
    IGNORE_LIST,
    IN_WINDOW,
    IS_RELEVANT,
    INGEST_DATE,
    LANGUAGE,
    parse_count_lenient,
    newest,
    union_tables,
)

_PARSED_COUNTS = f"""{parse_count_lenient("view_count")} AS views, {parse_count_lenient("like_count")} AS likes,
    {parse_count_lenient("comment_count")} AS comments, {parse_count_lenient("favorite_count")} AS favorites,
    views + likes + comments AS score"""


def _latest_rows_in_window(table: str) -> str:
    return f"""(
        SELECT *, {INGEST_DATE} AS day FROM {table}
        JOIN (SELECT video_id, max(_timestamp) AS _timestamp FROM {table} GROUP BY video_id)
            USING (video_id, _timestamp)
        WHERE {IN_WINDOW})"""


def _latest_rows_per_day(table: str, condition: str) -> str:
    return f"""(
        SELECT *, {INGEST_DATE} AS day FROM {table} WHERE {condition}
        QUALIFY _timestamp = max(_timestamp) OVER (PARTITION BY {INGEST_DATE}, video_id))"""


def _build_ranking_query(videos: str, statistics: str, topics: str) -> str:
    dedup_clause = """QUALIFY row_number() OVER (
        PARTITION BY day, video_id ORDER BY created_at DESC NULLS LAST, id DESC) = 1"""
    return f"""(
        SELECT *, row_number() OVER (PARTITION BY day ORDER BY score DESC, video_id)::INT AS place
        FROM (SELECT * FROM {videos} {dedup_clause})
        JOIN (SELECT day, video_id, {_PARSED_COUNTS} FROM {statistics} {dedup_clause}) USING (day, video_id)
        JOIN (SELECT DISTINCT day, video_id FROM {topics} WHERE {IS_RELEVANT})
            USING (day, video_id))"""


_TABLES = ("videos", "video_statistics", "video_topic_details")
_RANKING = _build_ranking_query(*map(_latest_rows_in_window, _TABLES))

DAILY_DIGEST = f"""
SELECT video_id, id, search_id, {LANGUAGE} AS relevance_language, data_owner, title, description,
    image_url, video_url, publish_time, created_at, keyword, keyword_id,
    replace(topic, ' ', '_') AS topic, comments AS comment_count, likes AS like_count,
    views AS view_count, favorites AS favorite_count
FROM {_RANKING} WHERE place <= 100
"""

DIGEST_DELIVERY = f"""
WITH plain AS ({DAILY_DIGEST}),
addressed AS (SELECT * REPLACE (search_id || '|' || id AS id) FROM plain)
SELECT video_id, 'topic' AS target, search_id || '|' || id AS message_key, id AS payload_id,
    to_json(plain)::VARCHAR AS payload, true AS delivered
FROM plain
UNION ALL
SELECT video_id, 'http', id, id, to_json(addressed)::VARCHAR, relevance_language IS NOT NULL
FROM addressed
"""

DIGEST_FUNNEL = f"""
WITH categorized AS {_latest_rows_in_window("video_topic_details")},
relevant AS (SELECT * FROM categorized WHERE {IS_RELEVANT})
SELECT 'categorized' AS stage, count(DISTINCT video_id) AS video_count FROM categorized
UNION ALL SELECT 'relevant', count(DISTINCT video_id) FROM relevant
UNION ALL SELECT 'with_statistics', count(DISTINCT video_id)
    FROM relevant JOIN {_latest_rows_in_window("video_statistics")} USING (video_id)
UNION ALL SELECT 'fetched', count(DISTINCT video_id) FROM {_latest_rows_in_window("videos")}
UNION ALL SELECT 'joined', count(*) FROM {_RANKING}
UNION ALL SELECT 'sent', count(*) FROM {_RANKING} WHERE place <= 100
"""

DIGEST_BY_TOPIC_LANGUAGE = f"""
SELECT video_id, topic, relevance_language,
    row_number() OVER (PARTITION BY topic, relevance_language ORDER BY score DESC, video_id)::INT
        AS place,
    score
FROM (SELECT video_id, replace(topic, ' ', '_') AS topic, {LANGUAGE} AS relevance_language, score
      FROM {_RANKING})
QUALIFY place <= 10
"""

_BEFORE_LAST_SECOND = "epoch_ms(_timestamp)::TIME <= TIME '23:59:59'"
DIGEST_BACKFILL = f"""
SELECT day + 1 AS run_date, video_id, place, id, search_id, title, score
FROM {_build_ranking_query(*[_latest_rows_per_day(table, _BEFORE_LAST_SECOND) for table in _TABLES])}
WHERE place <= 100
"""

STREAM_DAILY_DIGEST = f"""
SELECT day AS ingest_date, video_id, place, id, score
FROM {_build_ranking_query(*[_latest_rows_per_day(table, "true") for table in _TABLES])}
WHERE place <= 100
"""

BACKLOG_TO_DIGEST = f"""
WITH parts AS (
    SELECT *, epoch_us(fetched_at) // 1000 AS _timestamp FROM {VALIDATED_PARTS} WHERE reason IS NULL),
grown_videos AS (
    SELECT *, false AS from_backlog FROM videos
    UNION ALL BY NAME SELECT *, true AS from_backlog FROM ({STREAM_LAKE_APPEND})),
grown_video_statistics AS (
    SELECT * FROM video_statistics
    UNION ALL BY NAME
    SELECT id, video_id, created_at, _timestamp, part->>'$.viewCount' AS view_count,
        part->>'$.likeCount' AS like_count, part->>'$.commentCount' AS comment_count
    FROM parts WHERE part_name = 'statistics'),
grown_video_topic_details AS (
    SELECT * FROM video_topic_details
    UNION ALL BY NAME
    SELECT id, video_id, created_at, _timestamp, part->>'$.topicCategories[*]' AS topic_categories
    FROM parts WHERE part_name = 'topicDetails')
SELECT video_id, place, id, search_id, title, score, from_backlog
FROM {_build_ranking_query(*[_latest_rows_in_window(f"grown_{table}") for table in _TABLES])}
WHERE place <= 100
"""

RELEVANT_VIDEOS = f"""
SELECT video_id, id, created_at,
    array_to_string([split(rtrim(url, '/'), '/')[-1] FOR url IN topic_categories], ',') AS topics
FROM {_latest_rows_in_window("video_topic_details")} WHERE {IS_RELEVANT}
QUALIFY row_number() OVER (PARTITION BY video_id ORDER BY created_at DESC, id DESC) = 1
"""

CATEGORY_REPORT = f"""
WITH held AS (
    SELECT *, category IN {IGNORE_LIST} AS ignored
    FROM (SELECT DISTINCT video_id, unnest(topic_categories) AS category
          FROM {newest("video_topic_details")})
    WHERE category IS NOT NULL)
SELECT category, ignored, count(*) AS video_count, count(*) FILTER (reasons = 0) AS kept_out,
    count(*) FILTER (reasons = 1 AND NOT ignored) AS sole_reason
FROM (SELECT *, count(*) FILTER (NOT ignored) OVER (PARTITION BY video_id) AS reasons FROM held)
GROUP BY ALL
"""

ENGAGEMENT_SCORES = f"""
SELECT video_id, views AS view_count, likes AS like_count, comments AS comment_count,
    favorites AS favorite_count, score, row_number() OVER (ORDER BY score DESC, video_id) AS place,
    _timestamp
FROM (SELECT video_id, _timestamp, {_PARSED_COUNTS} FROM {newest("video_statistics")})
"""

DIGEST_EXCLUSIONS = f"""
WITH categorized AS {_latest_rows_in_window("video_topic_details")},
scores AS (
    SELECT video_id, {_PARSED_COUNTS} FROM {newest("video_statistics")}
    WHERE {INGEST_DATE} >= '2024-01-30')
SELECT video_id,
    CASE WHEN video_id IN (SELECT video_id FROM {union_tables(_TABLES, "video_id, _timestamp")}
                           WHERE epoch_ms(_timestamp) > '2024-01-30 23:59:59') THEN 'seen_again'
         WHEN video_id NOT IN (SELECT video_id FROM categorized
                               WHERE list_count(topic_categories) > 0) THEN 'no_categories'
         WHEN video_id NOT IN (SELECT video_id FROM categorized WHERE {IS_RELEVANT}) THEN 'ignored'
         WHEN score IS NULL THEN 'no_statistics'
         ELSE 'outranked' END AS reason,
    score
FROM (SELECT video_id FROM videos WHERE {IN_WINDOW} EXCEPT SELECT video_id FROM ({DAILY_DIGEST}))
LEFT JOIN scores USING (video_id)
"""

DIGEST_STREAKS = f"""
WITH RECURSIVE entries AS (
    SELECT d.run_date, d.video_id, d.place, p.place AS previous_place
    FROM ({DIGEST_BACKFILL}) d
    LEFT JOIN ({DIGEST_BACKFILL}) p ON p.video_id = d.video_id AND p.run_date = d.run_date - 1),
counted AS (
    SELECT *, 1 AS days_in_a_row FROM entries WHERE previous_place IS NULL
    UNION ALL
    SELECT e.*, days_in_a_row + 1
    FROM counted c JOIN entries e ON e.video_id = c.video_id AND e.run_date = c.run_date + 1)
SELECT * FROM counted
"""
