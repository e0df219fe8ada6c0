"""DuckDB reference SQL for the queries in :mod:`cliplake.plans.keywords`."""

from cliplake.plans.shared_sql import IS_RELEVANT, newest

KEYWORD_TOPIC_LABELS = """
SELECT id, video_id, keyword, topic AS stored_topic, mapped_topic,
    CASE WHEN mapped_topic IS NULL THEN 'unmapped' WHEN topic IS NULL THEN 'filled'
         WHEN topic = mapped_topic THEN 'same' ELSE 'changed' END AS verdict
FROM videos
LEFT JOIN (SELECT keyword, min(topic) AS mapped_topic FROM search_keywords GROUP BY keyword)
    USING (keyword)
QUALIFY row_number() OVER (PARTITION BY id ORDER BY _timestamp DESC) = 1
"""

KEYWORD_YIELD = f"""
SELECT keyword_id, keyword_id IN (SELECT keyword_id FROM search_keywords) AS configured,
    count(DISTINCT search_id) AS searches, count(DISTINCT id) AS hits,
    count(DISTINCT video_id) AS video_count,
    count(DISTINCT video_id) FILTER (finders = 1) AS exclusive_videos,
    count(DISTINCT video_id) FILTER (relevant IS NOT NULL) AS judged_videos,
    count(DISTINCT video_id) FILTER (relevant) AS relevant_videos,
    relevant_videos / nullif(judged_videos, 0) AS relevant_share
FROM (SELECT keyword_id FROM search_keywords UNION SELECT keyword_id FROM videos)
LEFT JOIN (SELECT *, count(DISTINCT keyword_id) OVER (PARTITION BY video_id) AS finders FROM videos)
    USING (keyword_id)
LEFT JOIN (SELECT video_id, {IS_RELEVANT} AS relevant FROM {newest("video_topic_details")})
    USING (video_id)
GROUP BY keyword_id
"""

KEYWORD_OVERLAP = """
WITH found AS (
    SELECT *, count(*) OVER (PARTITION BY keyword_id) AS size
    FROM (SELECT DISTINCT keyword_id, video_id FROM videos))
SELECT a.keyword_id AS keyword_a, b.keyword_id AS keyword_b, a.size AS videos_a, b.size AS videos_b,
    count(*) AS shared_videos, count(*) / (a.size + b.size - count(*)) AS jaccard,
    count(*) / least(a.size, b.size) AS containment
FROM found a JOIN found b ON a.video_id = b.video_id AND a.keyword_id < b.keyword_id
GROUP BY a.keyword_id, b.keyword_id, a.size, b.size
"""

SEARCH_RESULT_CHURN = """
WITH linked AS (
    SELECT *, lag(search_id) OVER in_order AS previous_search_id,
        coalesce(lag(results) OVER in_order, []) AS previous
    FROM (SELECT keyword_id, search_id, min(created_at) AS searched_at,
              list(DISTINCT video_id) AS results
          FROM videos GROUP BY ALL)
    WINDOW in_order AS (PARTITION BY keyword_id ORDER BY searched_at, search_id))
SELECT keyword_id, search_id, searched_at, previous_search_id, len(results) AS result_count,
    len(results) - stayed AS entered, stayed, len(previous) - stayed AS dropped
FROM (SELECT *, len(list_intersect(results, previous)) AS stayed FROM linked)
"""
