"""DuckDB equivalents of the corpus queries that can be fully expressed in SQL."""

REPEATED_PASSAGES = r"""
WITH docs AS (
    SELECT doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
    FROM documents
), words AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place, len(words) AS n
    FROM docs
), windows AS (
    SELECT doc_id, place, string_agg(word, ' ') OVER (
        PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 12 FOLLOWING
    ) AS passage
    FROM words QUALIFY place + 12 <= n
), repeated AS (
    SELECT doc_id, place FROM windows QUALIFY min(doc_id) OVER (PARTITION BY passage) < doc_id
), removed AS (
    SELECT DISTINCT doc_id, unnest(range(place, place + 13)) AS place FROM repeated
), kept AS (
    SELECT doc_id, count(*) AS n_kept, string_agg(word, ' ' ORDER BY place) AS kept_text
    FROM words ANTI JOIN removed USING (doc_id, place) GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, len(words) - coalesce(n_kept, 0) AS n_removed,
    sha256(coalesce(kept_text, '')) AS kept_sha256
FROM docs LEFT JOIN kept USING (doc_id)
"""

ARCHIVED_PAGES = """
WITH payloads AS (
    SELECT page_id, strlen(coalesce(html, '')) AS payload_bytes,
        sha1(coalesce(html, '')) AS payload_digest,
        max(page_id) OVER (PARTITION BY html) AS original
    FROM pages
)
SELECT page_id, payload_bytes, payload_digest,
    if(payload_bytes >= 1000 AND page_id < original, 'revisit', 'response') AS record_type,
    if(record_type = 'revisit', original, NULL) AS refers_to, true AS intact
FROM payloads
"""
