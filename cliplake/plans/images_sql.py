"""DuckDB reference SQL for the queries in :mod:`cliplake.plans.images`."""

from cliplake.plans.shared_sql import HITS, row_id, stamp, utc_timestamp

_OBJECT_KEY = "concat_ws('/', 'artifacts/thumbnails', digest[1:4], digest[5:8], digest[9:12], digest)"
_CHECKSUM = "to_base64(unhex(digest))"
_DOWNLOADS = """(
    SELECT DISTINCT *, sha256(content) AS digest, octet_length(content) AS size_bytes
    FROM image_fetches WHERE status = 200 AND content IS NOT NULL)"""

_PRIMARY_CANDIDATES = f"""(
    SELECT id AS hit_id, search_id, video_id,
        if((doc->>'$.image_url') != '', 'own', 'fallback') AS origin,
        if(origin = 'own', coalesce(doc->>'$.image_type', 'snippethq'), 'default') AS image_type,
        if(origin = 'own', doc->>'$.image_url',
            'https://img.video.example/vi/' || video_id || '/default.jpg') AS image_url
    FROM {HITS})"""

STREAM_THUMBNAILS = f"""
SELECT hit_id AS content_id, {row_id("thumbnail", "hit_id", "origin", "image_type")} AS id,
    search_id, w.video_id, {stamp("fetched_at")} AS created_at, image_type, image_url,
    's3://example-bucket/' || {_OBJECT_KEY} AS image_path, 'sha256:' || digest AS image_hash,
    {_OBJECT_KEY} IN (SELECT object_key FROM stored_images) AS stored_before
FROM {_PRIMARY_CANDIDATES} w JOIN {_DOWNLOADS} USING (hit_id, image_url)
"""

THUMBNAIL_CANDIDATES = f"""
WITH wanted AS (
    SELECT * FROM {_PRIMARY_CANDIDATES}
    UNION ALL
    SELECT id, search_id, video_id, 'size', 'mqdefault',
        'https://img.video.example/vi/' || video_id || '/mqdefault.jpg'
    FROM {HITS})
SELECT hit_id AS content_id, origin, image_type, wanted.video_id, image_url, status,
    coalesce(status = 200 AND content IS NOT NULL, false) AS fetched
FROM wanted LEFT JOIN (SELECT DISTINCT * FROM image_fetches) USING (hit_id, image_url)
"""

IMAGE_STORE_MERGE = f"""
SELECT object_key, content_type, checksum, octet_length(content) AS size_bytes,
    {utc_timestamp("stored_at")} AS stored_at, false AS added
FROM stored_images
UNION ALL
SELECT {_OBJECT_KEY}, content_type, {_CHECKSUM}, size_bytes, {utc_timestamp("fetched_at")}, true
FROM {_DOWNLOADS} WHERE {_OBJECT_KEY} NOT IN (SELECT object_key FROM stored_images)
QUALIFY row_number() OVER (PARTITION BY digest ORDER BY fetched_at, image_url, hit_id) = 1
"""

IMAGE_FOLDER_ROUND_TRIP = f"""
SELECT DISTINCT {_OBJECT_KEY} AS relative_path, size_bytes, 'sha256:' || digest AS image_hash,
    {_CHECKSUM} AS checksum
FROM {_DOWNLOADS} WHERE size_bytes > 0
"""

IMAGE_STORE_AUDIT = f"""
SELECT object_key, digest AS actual_hash,
    CASE WHEN claimed != digest THEN 'damaged' WHEN object_key != {_OBJECT_KEY} THEN 'misplaced'
         WHEN checksum IS NULL THEN 'no_checksum' WHEN checksum != {_CHECKSUM} THEN 'bad_checksum'
         ELSE 'ok' END AS verdict,
    claimed != digest AND claimed IN (SELECT digest FROM {_DOWNLOADS}) AS restorable
FROM (SELECT *, sha256(content) AS digest, split(object_key, '/')[-1] AS claimed FROM stored_images)
"""

REUSED_THUMBNAILS = f"""
SELECT 'sha256:' || digest AS image_hash, size_bytes, count(DISTINCT video_id) AS video_count,
    count(DISTINCT image_url) AS url_count, count(*) AS downloads,
    size_bytes * (count(*) - 1) AS bytes_saved,
    first(video_id ORDER BY fetched_at, video_id) AS first_video_id
FROM {_DOWNLOADS} WHERE size_bytes > 0 GROUP BY digest, size_bytes HAVING video_count >= 2
"""

THUMBNAIL_CHANGES = f"""
WITH history AS (
    SELECT *,
        lag(digest) OVER (PARTITION BY video_id, image_url ORDER BY fetched_at, hit_id) AS previous,
        row_number() OVER (PARTITION BY video_id, image_url, digest ORDER BY fetched_at, hit_id)
            AS nth
    FROM {_DOWNLOADS} WHERE size_bytes > 0)
SELECT video_id, image_url,
    row_number() OVER (PARTITION BY video_id, image_url ORDER BY fetched_at, hit_id)::INT
        AS change_no,
    {utc_timestamp("fetched_at")} AS changed_at, 'sha256:' || previous AS old_hash,
    'sha256:' || digest AS new_hash, nth > 1 AS seen_before
FROM history WHERE previous != digest
"""
