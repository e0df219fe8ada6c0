"""DuckDB reference SQL for the queries in :mod:`cliplake.plans.metadata`."""

from cliplake.plans.shared_sql import HITS, pages, stamp, extract_typed_value

_LINEAGE_COLUMNS = "id, search_id, video_id, data_owner, created_at"
_COUNTS = ("view", "like", "comment", "favorite")

_NUMBER_PATTERN = r"(\d+(?:[.,]\d+)?)"
_DURATION_PATTERN = rf"^P(?:{_NUMBER_PATTERN}W)?(?:{_NUMBER_PATTERN}D)?(?:T(?:{_NUMBER_PATTERN}H)?(?:{_NUMBER_PATTERN}M)?(?:{_NUMBER_PATTERN}S)?)?$"
_DURATION_SECONDS = " + ".join(
    f"""{unit} * coalesce(try_cast(replace(
        regexp_extract(part->>'$.duration', '{_DURATION_PATTERN}', {group}), ',', '.') AS DOUBLE), 0)"""
    for group, unit in enumerate((604800, 86400, 3600, 60, 1), start=1)
)


def _parse_integer(metric: str) -> str:
    count_sql = f"(part->>'$.{metric}Count')"
    return rf"if(regexp_full_match({count_sql}, ' *[-+]?\d+ *'), try_cast({count_sql} AS BIGINT), NULL)"


def _to_snake_case(name: str) -> str:
    return rf"""translate(left({name}, 1) || regexp_replace({name}[2:], '([A-Z])', '_\1', 'g'),
        'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"""


_RESPONSES = f"""(
    SELECT h.id, search_id, h.video_id, 'collector' AS data_owner,
        {stamp("fetched_at")} AS created_at, fetched_at, error, items
    FROM {HITS} h LEFT JOIN {pages("detail_pages")} p ON hit_id = h.id)"""

_ANY_COUNT_MISSING = " OR ".join(
    f"NOT json_exists(part, '$.{metric}Count')" for metric in _COUNTS
)
_ANY_COUNT_INVALID = " OR ".join(
    f"(part->>'$.{metric}Count') IS NOT NULL AND {_parse_integer(metric)} IS NULL"
    for metric in _COUNTS
)
VALIDATED_PARTS = rf"""(
    SELECT *, CASE
        WHEN json_type(part) IS DISTINCT FROM 'OBJECT' THEN 'no_part'
        WHEN part_name = 'contentDetails' AND (regexp_matches(part->>'$.duration', '{_DURATION_PATTERN}')
            AND regexp_matches(part->>'$.duration', '\d')) IS NOT TRUE THEN 'bad_duration'
        WHEN part_name = 'statistics' AND ({_ANY_COUNT_MISSING}) THEN 'absent_count'
        WHEN part_name = 'statistics' AND ({_ANY_COUNT_INVALID}) THEN 'bad_count' END AS reason
    FROM (
        SELECT *, json_extract(items[1], '$.' || part_name) AS part
        FROM (SELECT *, unnest(['contentDetails', 'localizations', 'snippet', 'statistics',
                                'status', 'topicDetails']) AS part_name
              FROM {_RESPONSES} WHERE len(items) > 0)))"""


def _select_valid_parts(part: str) -> str:
    return f"(SELECT * FROM {VALIDATED_PARTS} WHERE part_name = '{part}' AND reason IS NULL)"


STREAM_METADATA = f"""
SELECT 'video_' || {_to_snake_case("part_name")} AS table_name, id, search_id, video_id,
    search_id || '|' || id AS message_key, created_at,
    CASE WHEN part_name = 'contentDetails' THEN {_DURATION_SECONDS} END AS duration_s,
    CASE WHEN part_name = 'statistics' THEN {_parse_integer("view")} END AS view_count_num
FROM {VALIDATED_PARTS} WHERE reason IS NULL
"""

METADATA_CONTENT_DETAILS = f"""
SELECT {_LINEAGE_COLUMNS}, part->>'$.duration' AS duration, {_DURATION_SECONDS} AS duration_s,
    part->>'$.definition' AS definition, part->>'$.caption' AS caption,
    {extract_typed_value("part", "$.licensedContent", "BOOLEAN")} AS licensed_content
FROM {_select_valid_parts("contentDetails")}
"""

METADATA_STATISTICS = f"""
SELECT {_LINEAGE_COLUMNS},
    {", ".join(f"part->>'$.{metric}Count' AS {metric}_count" for metric in _COUNTS)},
    {", ".join(f"{_parse_integer(metric)} AS {metric}_count_num" for metric in _COUNTS)}
FROM {_select_valid_parts("statistics")}
"""

METADATA_TOPIC_DETAILS = f"""
WITH lists AS (SELECT *, part->>'$.topicCategories[*]' AS urls FROM {_select_valid_parts("topicDetails")})
SELECT id, generate_subscripts(urls, 1)::INT - 1 AS category_no, search_id, video_id, data_owner,
    created_at, unnest(urls) AS category
FROM lists
UNION ALL
SELECT id, -1, search_id, video_id, data_owner, created_at, NULL FROM lists WHERE len(urls) = 0
"""

METADATA_SNIPPETS = f"""
SELECT {_LINEAGE_COLUMNS}, part->>'$.publishedAt' AS published_at, part->>'$.channelId' AS channel_id,
    part->>'$.channelTitle' AS channel_title, part->>'$.title' AS title,
    part->>'$.description' AS description, part->>'$.categoryId' AS category_id,
    part->>'$.defaultLanguage' AS default_language,
    part->>'$.liveBroadcastContent' AS live_broadcast_content,
    CASE WHEN json_type(part, '$.tags') = 'ARRAY'
         THEN coalesce(array_to_string(part->>'$.tags[*]', '|'), '') END AS tags,
    part->>'$.thumbnails.default.url' AS default_thumbnail_url
FROM {_select_valid_parts("snippet")}
"""

METADATA_STATUS = f"""
SELECT {_LINEAGE_COLUMNS}, part->>'$.uploadStatus' AS upload_status,
    part->>'$.privacyStatus' AS privacy_status, part->>'$.license' AS license,
    {extract_typed_value("part", "$.embeddable", "BOOLEAN")} AS embeddable,
    {extract_typed_value("part", "$.madeForKids", "BOOLEAN")} AS made_for_kids
FROM {_select_valid_parts("status")}
"""

METADATA_LOCALIZATIONS = f"""
SELECT p.id, member.key AS language_tag, search_id, video_id, data_owner, created_at,
    member.value->>'$.title' AS title, member.value->>'$.description' AS description
FROM {_select_valid_parts("localizations")} p, json_each(part) AS member
"""

METADATA_REJECTS = f"""
SELECT * FROM (
    SELECT id, part_name, video_id, reason FROM {VALIDATED_PARTS}
    UNION ALL
    SELECT id, 'all', video_id,
        CASE WHEN fetched_at IS NULL THEN 'no_response' WHEN error IS NOT NULL THEN 'fetch_error'
             WHEN items IS NULL THEN 'bad_body' WHEN len(items) = 0 THEN 'no_item' END
    FROM {_RESPONSES})
WHERE reason IS NOT NULL
"""

METADATA_OPEN_FIELDS = f"""
WITH members AS (
    SELECT p.id, {_to_snake_case("part_name")} AS part_name, {_to_snake_case("member.key")} AS field_name,
        member.id AS place, member.value, member.type IN ('ARRAY', 'OBJECT') AS nested
    FROM {VALIDATED_PARTS} p, json_each(part) AS member
    WHERE json_type(part) = 'OBJECT' AND part_name != 'localizations')
SELECT id, part_name, field_name, CASE WHEN NOT nested THEN value->>'$' END AS scalar_value,
    CASE WHEN nested THEN value::VARCHAR END AS nested_json
FROM members
WHERE field_name NOT IN ('id', 'search_id', 'video_id', 'data_owner', 'created_at')
    AND NOT (part_name = 'content_details'
        AND field_name IN ('region_restriction', 'content_rating'))
QUALIFY row_number() OVER (PARTITION BY id, part_name, field_name ORDER BY place DESC) = 1
"""

METADATA_PART_RULES = f"""
SELECT id, part_name, derived_name,
    coalesce(json_array_length(part, list_path), 0)::BIGINT AS derived_value,
    coalesce(array_to_string(list_sort(list_distinct(list_filter(
        list_transform(json_keys(part), lambda key: {_to_snake_case("key")}),
        lambda name: NOT list_contains(skipped, name)))), ','), '') AS kept_fields
FROM {VALIDATED_PARTS}
JOIN (VALUES
    ('contentDetails', 'blocked_regions', '$.regionRestriction.blocked',
        ['region_restriction', 'content_rating']),
    ('snippet', 'tag_count', '$.tags', ['tags', 'thumbnails'])
) AS rules(part_name, derived_name, list_path, skipped) USING (part_name)
WHERE json_type(part) = 'OBJECT'
"""
