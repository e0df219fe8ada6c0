"""DuckDB reference SQL for the queries in :mod:`cliplake.plans.discussion`."""

from cliplake.plans.shared_sql import (
    CURRENT_COMMENTS,
    parse_count_strict,
    lower,
    newest,
    plain,
    seconds,
)

VIDEO_COMMENT_ACTIVITY = f"""
SELECT video_id, count(*) AS comment_count, count(parent_id) AS replies,
    count(DISTINCT thread_id) AS threads, count(DISTINCT author_display_name) AS authors,
    coalesce(sum(like_count), 0)::BIGINT AS likes,
    first(comment_id ORDER BY coalesce(like_count, 0) DESC, comment_id) AS top_comment_id,
    nullif(max(by_author), 0) / count(*) AS top_author_share
FROM (
    SELECT *,
        count(author_display_name) OVER (PARTITION BY video_id, author_display_name) AS by_author
    FROM {CURRENT_COMMENTS})
GROUP BY video_id
"""

COMMENT_COVERAGE = f"""
SELECT content_id, c.video_id, collected, collected_timestamp, reported,
    _timestamp AS reported_timestamp, collected / nullif(reported, 0) AS coverage
FROM (
    SELECT content_id, video_id, count(DISTINCT comment_id) AS collected,
        max(_timestamp) AS collected_timestamp
    FROM video_comments GROUP BY ALL) c
LEFT JOIN (SELECT *, {parse_count_strict("comment_count")} AS reported FROM video_statistics) s
    ON s.video_id = c.video_id AND reported IS NOT NULL AND _timestamp <= collected_timestamp
QUALIFY row_number() OVER (
    PARTITION BY content_id, c.video_id ORDER BY _timestamp DESC, created_at DESC, id DESC) = 1
"""

VANISHED_COMMENTS = f"""
WITH numbered AS (
    SELECT *, {seconds("published_at")} AS published,
        dense_rank() OVER (PARTITION BY video_id ORDER BY created_at, content_id) AS nth
    FROM video_comments),
held AS (
    SELECT video_id, comment_id, min(thread_id) AS thread_id, max(created_at) AS last_seen_at,
        max(nth) + 1 AS nth, count(DISTINCT nth) AS collections
    FROM numbered GROUP BY ALL),
collections AS (
    SELECT video_id, nth, created_at, min(published) FILTER (parent_id IS NULL) AS reach
    FROM numbered GROUP BY ALL)
SELECT video_id, comment_id, thread_id, last_seen_at, created_at AS missing_since, collections,
    coalesce(reach < started, false) AS within_reach
FROM held JOIN collections USING (video_id, nth)
JOIN (SELECT video_id, thread_id, min(published) AS started FROM numbered GROUP BY ALL)
    USING (video_id, thread_id)
"""

COPIED_COMMENTS = f"""
SELECT {plain("text_display")} AS plain_text, count(DISTINCT author_display_name) AS authors,
    count(DISTINCT video_id) AS video_count, count(*) AS comment_count,
    min(comment_id) AS first_comment_id
FROM {CURRENT_COMMENTS} WHERE length(plain_text) >= 20
GROUP BY ALL HAVING authors >= 3 AND video_count >= 2
"""

COMMENT_LINK_HOSTS = rf"""
WITH links AS (
    SELECT *,
        regexp_replace(rtrim(lower(regexp_extract(rest, '^[A-Za-z0-9.-]*')), '.'), '^www\.', '')
        AS host
    FROM (SELECT *, unnest(split(regexp_replace(text_display, '(https?://)', '\1' || chr(1), 'gi'),
              chr(1))[2:]) AS rest
          FROM {CURRENT_COMMENTS}))
SELECT host, count(*) AS links, count(DISTINCT comment_id) AS comment_count,
    count(DISTINCT video_id) AS video_count, count(DISTINCT author_display_name) AS authors,
    row_number() OVER (ORDER BY comment_count DESC, host) AS place
FROM links WHERE host != '' GROUP BY host
"""

APPROX_COMMENT_TERMS = rf"""
SELECT topic, {lower("word")} AS term, count(*) AS occurrences,
    sum(count(*)) OVER (PARTITION BY topic)::BIGINT AS total_terms
FROM (
    SELECT coalesce(topic, '(none)') AS topic,
        unnest(regexp_extract_all(text_display, '\pL{{5,}}')) AS word
    FROM {CURRENT_COMMENTS} LEFT JOIN {newest("videos")} USING (video_id))
GROUP BY topic, term QUALIFY occurrences >= 0.0015::DOUBLE * total_terms
"""

STREAM_COMMENT_BURSTS = f"""
WITH postings AS (
    SELECT DISTINCT video_id, comment_id, {seconds("published_at")} AS posted
    FROM video_comments WHERE posted IS NOT NULL),
numbered AS (
    SELECT *, count(*) FILTER (gap > 600) OVER (PARTITION BY video_id ORDER BY posted) AS burst
    FROM (SELECT *, posted - lag(posted) OVER (PARTITION BY video_id ORDER BY posted) AS gap
          FROM postings))
SELECT video_id, epoch_ms(1000 * min(posted)) AS burst_start,
    epoch_ms(1000 * max(posted)) AS burst_end, count(*) AS postings
FROM numbered GROUP BY video_id, burst HAVING count(*) >= 3
"""

CO_COMMENTER_PAIRS = f"""
WITH posts AS (
    SELECT video_id, author_display_name AS author, {seconds("published_at")} AS posted
    FROM {CURRENT_COMMENTS})
SELECT a.author AS author_a, b.author AS author_b, count(DISTINCT a.video_id) AS video_count,
    min(abs(a.posted - b.posted)) AS closest_seconds
FROM posts a JOIN posts b
    ON a.video_id = b.video_id AND a.author < b.author AND abs(a.posted - b.posted) <= 60
GROUP BY ALL HAVING video_count >= 2
"""

COMMENTER_RINGS = f"""
WITH RECURSIVE pairs AS ({CO_COMMENTER_PAIRS}),
edges AS (SELECT author_a AS a, author_b AS b FROM pairs
    UNION SELECT author_b, author_a FROM pairs),
reach AS (SELECT a, b FROM edges UNION SELECT r.a, e.b FROM reach r JOIN edges e ON e.a = r.b)
SELECT a AS author, min(b) AS ring_id, count(*) AS ring_size,
    (SELECT count(*) FROM edges WHERE edges.a = reach.a) AS links
FROM reach GROUP BY a HAVING ring_size >= 3
"""
