"""Shared fragments of the DuckDB reference SQL that tests compare query results against.

The reference SQL defines expected results as simply as possible and is not designed to scale.
"""

from __future__ import annotations


def utc_timestamp(column: str) -> str:
    """Convert a timestamp to a timezone-naive UTC timestamp."""
    return f"make_timestamp(epoch_us({column}))"


def stamp(column: str) -> str:
    """Format a timestamp as the ISO 8601 UTC string used in collected rows."""
    return f"strftime({utc_timestamp(column)}, '%Y-%m-%dT%H:%M:%SZ')"


def seconds(column: str) -> str:
    """Parse a ``YYYY-MM-DDTHH:MM:SSZ`` string to epoch seconds; null if invalid."""
    return rf"""CASE WHEN regexp_full_match({column}, '\d{{4}}-\d\d-\d\dT\d\d:\d\d:\d\dZ')
        THEN epoch(try_strptime({column}, '%Y-%m-%dT%H:%M:%SZ'))::BIGINT END"""


def parse_count_strict(column: str) -> str:
    """Parse a count of 1 to 15 digits as BIGINT; null if invalid."""
    return f"CASE WHEN regexp_full_match({column}, '[0-9]{{1,15}}') THEN {column}::BIGINT END"


def parse_count_lenient(column: str) -> str:
    """Parse any decimal number and truncate it to BIGINT; 0 if invalid."""
    return rf"""coalesce(CASE
        WHEN regexp_full_match({column}, ' *[-+]?\d+ *') THEN try_cast({column} AS BIGINT)
        WHEN regexp_full_match({column}, ' *[-+]?(\d+\.?\d*|\.\d+)([eE][-+]?\d+)? *')
        THEN try_cast(trunc(try_cast({column} AS DOUBLE)) AS BIGINT) END, 0)"""


def plain(column: str) -> str:
    """Normalize text by lowercasing, collapsing whitespace and trimming."""
    return rf"trim(regexp_replace({lower(column)}, '[ \t\n\v\f\r]+', ' ', 'g'), ' ')"


def lower(column: str) -> str:
    """Lowercase Unicode text, mapping a capital sigma at the end of a word to final sigma."""
    return rf"lower(regexp_replace({column}, '(\pL)Σ(\PL|$)', '\1ς\2', 'g'))"


def try_parse_json(column: str) -> str:
    """Parse a string as JSON; null if invalid."""
    return f"CASE WHEN json_valid({column}) THEN {column}::JSON END"


def extract_typed_value(document: str, path: str, sql_type: str) -> str:
    """Extract a JSON value as BIGINT or BOOLEAN; null on a type mismatch."""
    return f"""CASE WHEN json_type({document}, '{path}') IN ('{sql_type}', 'U{sql_type}')
        THEN try_cast(({document}->>'{path}') AS {sql_type}) END"""


def row_id(record_type: str, *key_exprs: str) -> str:
    """Derive a deterministic row ID by hashing the record type and key values."""
    keys_sql = ", ".join(f"{expr}::VARCHAR" for expr in key_exprs)
    return f"left(sha256('{record_type}' || to_json([{keys_sql}])), 32)::UUID::VARCHAR"


def newest(table: str) -> str:
    """Select the latest row for each video from a lake table."""
    return f"""(SELECT * FROM {table} QUALIFY row_number() OVER (
        PARTITION BY video_id ORDER BY _timestamp DESC, created_at DESC, id DESC) = 1)"""


def pages(table: str) -> str:
    """Deduplicate a page table and extract ``items`` from valid responses."""
    return f"""(
        SELECT *, CASE WHEN error IS NULL AND json_type(doc, '$.items') = 'ARRAY'
                       THEN json_extract(doc, '$.items[*]') END AS items
        FROM (SELECT *, {try_parse_json("body")} AS doc FROM (SELECT DISTINCT * FROM {table})))"""


def union_tables(tables: tuple[str, ...], columns: str, quantifier: str = "") -> str:
    """Union the given columns across tables, tagging each row with its ``table_name``."""
    selects = [
        f"SELECT '{table}' AS table_name, {columns} FROM (SELECT {quantifier} * FROM {table})"
        for table in tables
    ]
    return f"({' UNION ALL '.join(selects)})"


INGEST_DATE = "epoch_ms(_timestamp)::DATE"
IN_WINDOW = """_timestamp BETWEEN epoch_ms(TIMESTAMP '2024-01-30 00:00:00')
    AND epoch_ms(TIMESTAMP '2024-01-30 23:59:59')"""

MESSAGES = f"""(
    SELECT *, doc->>'$.id' AS id, doc->>'$.search_id' AS search_id, doc->>'$.video_id' AS video_id
    FROM (SELECT *, {try_parse_json("payload")} AS doc FROM hit_events))"""
USABLE_MESSAGES = f"""(
    SELECT * FROM {MESSAGES}
    WHERE id IS NOT NULL AND search_id IS NOT NULL AND video_id IS NOT NULL)"""
HITS = f"""(
    SELECT * FROM {USABLE_MESSAGES}
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY msg_no) = 1)"""

CURRENT_COMMENTS = """(SELECT * FROM video_comments QUALIFY row_number() OVER (
    PARTITION BY comment_id ORDER BY _timestamp DESC, id DESC) = 1)"""

IGNORE_LIST = """(
    SELECT if(starts_with(entry, 'https://'), entry, 'https://wiki.example/wiki/' || entry)
    FROM ignored_topics)"""
IS_RELEVANT = f"""EXISTS (
    SELECT 1 FROM unnest(topic_categories) AS listed(category)
    WHERE category IS NOT NULL AND category NOT IN {IGNORE_LIST})"""

LANGUAGE = """CASE
    WHEN lower(relevance_language) IN ('en', 'fr', 'es', 'de', 'el', 'it', 'pl', 'ro')
    THEN upper(relevance_language) END"""
