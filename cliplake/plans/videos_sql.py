"""DuckDB reference SQL for the queries in :mod:`cliplake.plans.videos`."""

from cliplake.plans.shared_sql import (
    INGEST_DATE,
    LANGUAGE,
    parse_count_strict,
    lower,
    newest,
    plain,
    seconds,
)

READINGS = f"""(
    SELECT video_id, {seconds("created_at")} AS read_at, max({parse_count_strict("view_count")}) AS views
    FROM video_statistics GROUP BY ALL HAVING read_at IS NOT NULL AND views IS NOT NULL)"""

TRENDING_VIDEOS = f"""
WITH growth AS (
    SELECT l.video_id, l.views, l.views - e.views AS views_gained, l.read_at - e.read_at AS seconds,
        3600 * views_gained / seconds AS views_per_hour
    FROM (SELECT * FROM {READINGS} QUALIFY read_at = max(read_at) OVER (PARTITION BY video_id)) l
    ASOF JOIN {READINGS} e ON l.video_id = e.video_id AND l.read_at - 3600 >= e.read_at)
SELECT video_id, row_number() OVER (ORDER BY views_per_hour DESC, video_id)::INT AS place, title,
    topic, views, views_gained, seconds, views_per_hour
FROM growth LEFT JOIN {newest("videos")} USING (video_id)
WHERE views_per_hour > 0 QUALIFY place <= 100
"""

DAILY_VIEW_SERIES = f"""
WITH observed AS (
    SELECT video_id, epoch_ms(1000 * read_at)::DATE AS day, arg_max(views, read_at) AS views
    FROM {READINGS} GROUP BY ALL),
calendar AS (
    SELECT video_id,
        unnest(generate_series(min(day), max(day), INTERVAL 1 DAY))::DATE AS series_date
    FROM observed GROUP BY video_id)
SELECT c.video_id, series_date, views, day = series_date AS observed,
    views - lag(views) OVER (PARTITION BY c.video_id ORDER BY series_date) AS views_gained
FROM calendar c ASOF JOIN observed o ON c.video_id = o.video_id AND series_date >= day
"""

STREAM_VIEW_MILESTONES = f"""
SELECT video_id, milestone::BIGINT AS milestone, _timestamp AS reached_timestamp, views
FROM (SELECT *, {parse_count_strict("view_count")} AS views FROM video_statistics)
JOIN unnest([1000, 10000, 100000, 1000000]) AS marks(milestone) ON views >= milestone
QUALIFY row_number() OVER (PARTITION BY video_id, milestone ORDER BY _timestamp, created_at, id) = 1
"""

CHANNEL_LEADERBOARD = f"""
WITH channels AS (
    SELECT coalesce(topic, '(none)') AS topic, channel_id, count(*) AS video_count,
        sum(own)::BIGINT AS views, first(video_id ORDER BY own DESC, video_id) AS top_video_id
    FROM (SELECT video_id, topic, channel_id, coalesce({parse_count_strict("view_count")}, 0) AS own
          FROM {newest("videos")} LEFT JOIN {newest("video_statistics")} USING (video_id))
    WHERE channel_id IS NOT NULL GROUP BY ALL)
SELECT *, row_number() OVER best AS place,
    sum(views) OVER best / nullif(sum(views) OVER (PARTITION BY topic), 0) AS cumulative_share
FROM channels WINDOW best AS (PARTITION BY topic ORDER BY views DESC, channel_id)
"""

ENGAGEMENT_ROLLUP = f"""
SELECT (3 - bit_count(grouping(t, l, r)))::INT AS depth, coalesce(t, '(all)') AS topic,
    coalesce(l, '(all)') AS relevance_language, coalesce(r, '(all)') AS region_code,
    count(*) AS video_count, count(DISTINCT channel_id) AS channel_count,
    coalesce(sum({parse_count_strict("view_count")}), 0)::BIGINT AS views,
    coalesce(sum({parse_count_strict("like_count")}), 0)::BIGINT AS likes,
    coalesce(sum({parse_count_strict("comment_count")}), 0)::BIGINT AS comments,
    likes / nullif(views, 0) AS like_rate
FROM (
    SELECT coalesce(topic, '(none)') AS t, coalesce(lower(relevance_language), '(none)') AS l,
        coalesce(region_code, '(none)') AS r, channel_id, view_count, like_count, comment_count
    FROM {newest("videos")} JOIN {newest("video_statistics")} USING (video_id))
GROUP BY ROLLUP (t, l, r)
"""

TOPIC_DAILY_TRENDS = f"""
WITH seen AS (
    SELECT coalesce(topic, '(none)') AS topic, {INGEST_DATE} AS day, id, video_id FROM videos),
days AS (
    SELECT topic, day, count(DISTINCT id) AS hits, count(DISTINCT video_id) AS video_count,
        count(DISTINCT video_id) FILTER (day = first_day) AS new_videos
    FROM (SELECT *, min(day) OVER (PARTITION BY topic, video_id) AS first_day FROM seen)
    GROUP BY ALL)
SELECT topic, day AS ingest_date, hits, video_count, new_videos,
    (SELECT count(DISTINCT video_id) FROM seen
     WHERE seen.topic = days.topic AND seen.day BETWEEN days.day - 6 AND days.day) AS videos_7d,
    video_count / (SELECT count(DISTINCT video_id) FROM seen WHERE seen.day = days.day) AS day_share
FROM days
"""

_HASHTAG_PATTERN = r"'#([\p{L}\p{Nd}_]+)'"
HASHTAG_TRENDS = f"""
WITH tagged AS (
    SELECT video_id, channel_id, {INGEST_DATE} AS ingest_date, unnest(list_concat(
        regexp_extract_all(title, {_HASHTAG_PATTERN}, 1),
            regexp_extract_all(description, {_HASHTAG_PATTERN}, 1))) AS tag
    FROM videos QUALIFY row_number() OVER (PARTITION BY video_id ORDER BY _timestamp, id) = 1),
days AS (
    SELECT {lower("tag")} AS hashtag, ingest_date, count(DISTINCT video_id) AS video_count,
        count(DISTINCT channel_id) AS channel_count
    FROM tagged GROUP BY ALL)
SELECT *, (
    SELECT coalesce(sum(video_count), 0)::BIGINT FROM days earlier
    WHERE earlier.hashtag = days.hashtag AND days.ingest_date - earlier.ingest_date BETWEEN 1 AND 7
) AS previous_week
FROM days
"""

CROSS_LANGUAGE_SPREAD = f"""
WITH arrivals AS (
    SELECT video_id, code, min({seconds("created_at")}) AS arrived
    FROM (SELECT *, {LANGUAGE} AS code FROM videos) WHERE code IS NOT NULL
    GROUP BY video_id, code HAVING arrived IS NOT NULL),
origins AS (
    SELECT *, count(*) OVER (PARTITION BY code) AS of_origin
    FROM (SELECT * FROM arrivals
          QUALIFY row_number() OVER (PARTITION BY video_id ORDER BY arrived, code) = 1))
SELECT o.code AS origin_language, a.code AS later_language, count(*) AS video_count,
    count(*) / min(of_origin) AS share, median(a.arrived - o.arrived) AS median_lag_seconds
FROM origins o JOIN arrivals a ON a.video_id = o.video_id AND a.code != o.code GROUP BY ALL
"""

VIDEO_TITLE_HISTORY = """
WITH runs AS (
    SELECT video_id, title, min(nth) AS began, min(created_at) AS valid_from, count(*) AS sightings
    FROM (
        SELECT *, row_number() OVER (PARTITION BY video_id ORDER BY created_at, _timestamp, id)
            AS nth,
            row_number() OVER (PARTITION BY video_id, title ORDER BY created_at, _timestamp, id)
                AS own
        FROM (SELECT DISTINCT * FROM videos))
    GROUP BY video_id, title, nth - own)
SELECT video_id, row_number() OVER in_order::INT AS version_no, title, valid_from,
    lead(valid_from) OVER in_order AS valid_to, sightings, valid_to IS NULL AS is_current
FROM runs WINDOW in_order AS (PARTITION BY video_id ORDER BY began)
"""

REUPLOAD_CLUSTERS = f"""
WITH RECURSIVE marks AS (
    SELECT * FROM (
        SELECT video_id, 'title' AS kind, encode({plain("title")}) AS mark FROM videos
        UNION SELECT video_id, 'image', content FROM image_fetches WHERE status = 200)
    WHERE octet_length(mark) > 0 QUALIFY count(*) OVER (PARTITION BY kind, mark) <= 10),
links AS (SELECT a.video_id AS a, b.video_id AS b FROM marks a JOIN marks b USING (kind, mark)),
reach AS (SELECT a, b FROM links UNION SELECT r.a, l.b FROM reach r JOIN links l ON l.a = r.b)
SELECT a AS video_id, min(b) AS cluster_id, count(*) AS cluster_size
FROM reach GROUP BY a HAVING cluster_size >= 2
"""
