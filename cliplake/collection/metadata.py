"""Split a video's metadata response into six parts, each validated independently."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass, field
from functools import partial, reduce
from operator import or_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_contains,
    array_except,
    array_join,
    array_remove,
    coalesce,
    col,
    explode,
    expr,
    get,
    inline,
    inline_outer,
    lit,
    map_filter,
    posexplode_outer,
    sort_array,
    struct,
    transform,
    unix_millis,
    when,
)

from cliplake.collection.responses import parse_pages, get_parsed_columns
from cliplake.functions import documents
from cliplake.functions.counts import strict_count
from cliplake.functions.evaluation import with_column_evaluated_once
from cliplake.functions.identifiers import message_key
from cliplake.functions.text import snake_case, snake_name, string_array
from cliplake.functions.times import (
    duration_seconds,
    format_stamp,
    is_duration,
    ingest_date_column,
)
from cliplake.settings import DEFAULTS, Settings
from cliplake.sources.schemas import LINEAGE_FIELDS, string_columns

_COUNT_KEYS = ("viewCount", "likeCount", "commentCount", "favoriteCount")

# The keys of each part that get a typed column. All others are kept in ``extra``.
PARTS: dict[str, dict[str, str]] = {
    "contentDetails": string_columns("duration", "definition", "caption")
    | {"licensedContent": "boolean"},
    "localizations": {},
    "snippet": {
        **string_columns(
            "publishedAt", "channelId", "channelTitle", "title", "description"
        ),
        **string_columns("categoryId", "defaultLanguage", "liveBroadcastContent"),
        "tags": "array<string>",
    },
    "statistics": string_columns(*_COUNT_KEYS),
    "status": {
        **string_columns("uploadStatus", "privacyStatus", "license"),
        "embeddable": "boolean",
        "madeForKids": "boolean",
    },
    "topicDetails": {"topicCategories": "array<string>"},
}

# The keys of ``localizations`` are language tags, so they are data and are not snake-cased.
FIELD_PARTS = tuple(part for part in PARTS if part != "localizations")

REJECT_COLUMNS = {
    "msg_no": "bigint",
    **string_columns("id", "part_name", "video_id", "reason", "raw"),
}


class DerivedColumn(NamedTuple):
    """A column derived from a part. ``compute`` receives the entire part as a VARIANT."""

    data_type: str
    compute: Callable[[Column], Column]


@dataclass(frozen=True)
class PartRule:
    """Transformation and validation rules for converting a part to a row.

    Attributes:
        derive: columns to add. They may read fields listed in ``skip``.
        skip: snake-cased names of fields to exclude.
        fault: returns the rejection reason, or null if the part is valid.
    """

    derive: Mapping[str, DerivedColumn] = field(default_factory=dict)
    skip: Sequence[str] = ()
    fault: Callable[[Column], Column] | None = None


def derive_list_length(path: str) -> DerivedColumn:
    """Define a column holding the length of the list at ``path``, or 0 if it is absent or null."""
    return DerivedColumn("bigint", partial(documents.length, path=path))


def _parse_duration(part: Column) -> Column:
    return duration_seconds(documents.text(part, "duration"))


def _validate_duration(part: Column) -> Column:
    return when(~is_duration(documents.text(part, "duration")), "bad_duration")


def _count(part: Column, key: str) -> Column:
    return strict_count(documents.text(part, key))


def _validate_counts(part: Column) -> Column:
    absent = [~documents.has_key(part, key) for key in _COUNT_KEYS]
    invalid = [
        ~documents.is_missing(part, key) & _count(part, key).isNull()
        for key in _COUNT_KEYS
    ]
    return when(reduce(or_, absent), "absent_count").when(
        reduce(or_, invalid), "bad_count"
    )


DEFAULT_RULES: Mapping[str, PartRule] = {
    **dict.fromkeys(PARTS, PartRule()),
    "contentDetails": PartRule(
        derive={"duration_s": DerivedColumn("double", _parse_duration)},
        skip=("region_restriction", "content_rating"),
        fault=_validate_duration,
    ),
    "statistics": PartRule(
        derive={
            f"{snake_name(key)}_num": DerivedColumn("bigint", partial(_count, key=key))
            for key in _COUNT_KEYS
        },
        fault=_validate_counts,
    ),
}


def table_name(part: str) -> str:
    """Return the name of a part's target table and topic."""
    return f"video_{snake_name(part)}"


def join_detail_pages(
    hits: DataFrame, pages: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Left-join hits to their parsed ``detail_pages`` rows, setting ``fault`` if there is no item."""
    response_columns = ["fetched_at", "body", "error", *get_parsed_columns(pages)]
    responses = pages.selectExpr("hit_id AS id", *response_columns).dropDuplicates(
        ["id"]
    )
    joined = hits.select("msg_no", "id", "search_id", "video_id").join(
        responses, "id", "left"
    )
    return parse_pages(joined).select(
        "msg_no",
        "id",
        "search_id",
        "video_id",
        lit(settings.owner).alias("data_owner"),
        format_stamp("fetched_at").alias("created_at"),
        unix_millis("fetched_at").alias("_timestamp"),
        coalesce("error", "body").alias("response"),
        "page",
        expr("""CASE WHEN fetched_at IS NULL THEN 'no_response'
                    WHEN error IS NOT NULL THEN 'fetch_error'
                    WHEN item_count IS NULL THEN 'bad_body'
                    WHEN item_count = 0 THEN 'no_item' END AS fault"""),
    )


def _build_parts_array(part_names: Iterable[str]) -> Column:
    part_structs = [
        struct(
            lit(name).alias("part_name"),
            documents.get_variant("page", f"items[0].{name}").alias("part"),
        )
        for name in part_names
    ]
    return array(*part_structs)


def _explode_parts(items: DataFrame, part_names: Iterable[str]) -> DataFrame:
    """Explode valid responses to one row per part, with ``part_name`` and the VARIANT ``part``."""
    return items.filter("fault IS NULL").select(
        "*", inline(_build_parts_array(part_names))
    )


def _get_part_key_order() -> Column:
    return expr(
        "json_object_keys(get_json_object(response, '$.items[0].' || part_name))"
    )


def _validate_part(rules: Mapping[str, PartRule]) -> Column:
    reject_reason = when(~documents.is_object("part"), "no_part")
    for name, rule in rules.items():
        if rule.fault:
            reject_reason = reject_reason.when(
                col("part_name") == name, rule.fault(col("part"))
            )
    return reject_reason


def _get_declared_fields(part: str, rule: PartRule) -> dict[str, str]:
    excluded = {*rule.skip, *rule.derive}
    return {
        key: data_type
        for key, data_type in PARTS[part].items()
        if snake_name(key) not in excluded
    }


def _get_derived_columns(rule: PartRule) -> dict[str, DerivedColumn]:
    return {
        name: derived for name, derived in rule.derive.items() if name not in rule.skip
    }


def get_part_field_types(part: str, rule: PartRule) -> dict[str, str]:
    """Return the names and types of a part's lineage, declared and derived columns."""
    return {
        **string_columns(*LINEAGE_FIELDS),
        **{
            snake_name(key): data_type
            for key, data_type in _get_declared_fields(part, rule).items()
        },
        **{
            name: derived.data_type
            for name, derived in _get_derived_columns(rule).items()
        },
    }


def get_part_column_types(part: str, rule: PartRule) -> dict[str, str]:
    """Return the names and types of all output columns of :func:`build_part_table`."""
    return {
        **get_part_field_types(part, rule),
        **string_columns("extra", "message_key"),
        "msg_no": "bigint",
        "_timestamp": "bigint",
        "ingest_date": "date",
    }


def build_part_table(
    items: DataFrame, part: str, rule: PartRule | None = None
) -> DataFrame:
    """Build one part's table. On a name collision, the hit's lineage columns take precedence."""
    rule = rule or DEFAULT_RULES[part]
    if part in FIELD_PARTS:
        excluded_keys = [*PARTS[part], *LINEAGE_FIELDS, *rule.skip, *rule.derive]
        extra = documents.extra_fields_to_json(
            "part", excluded_keys, key_order=_get_part_key_order()
        )
    else:
        translations = map_filter(
            documents.members("part"), lambda tag, _: ~tag.isin(*rule.skip)
        )
        extra = get(array_remove(array(documents.to_json_text(translations)), "{}"), 0)
    valid_parts = _explode_parts(items, [part]).filter(
        _validate_part({part: rule}).isNull()
    )
    return valid_parts.select(
        *LINEAGE_FIELDS,
        *documents.fields("part", _get_declared_fields(part, rule)),
        *[
            compute(col("part")).cast(data_type).alias(name)
            for name, (data_type, compute) in _get_derived_columns(rule).items()
        ],
        extra.alias("extra"),
        message_key("search_id", "id").alias("message_key"),
        "msg_no",
        "_timestamp",
        ingest_date_column(),
    )


def rejects(
    items: DataFrame, rules: Mapping[str, PartRule] = DEFAULT_RULES
) -> DataFrame:
    """Return rejected parts with ``reason`` and ``raw`` text; failed responses use part ``all``."""
    placeholder = expr(
        "array(named_struct('part_name', 'all', 'part', CAST(NULL AS variant)))"
    )
    candidates = when(col("fault").isNull(), _build_parts_array(rules)).otherwise(
        placeholder
    )
    parts = items.select("*", inline(candidates))
    validated = with_column_evaluated_once(
        parts, "reason", coalesce("fault", _validate_part(rules))
    )
    raw = when(col("fault").isNull(), documents.to_json_text("part")).otherwise(
        col("response")
    )
    return (
        validated.filter("reason IS NOT NULL")
        .withColumn("raw", raw)
        .select(*REJECT_COLUMNS)
    )


def localizations(items: DataFrame) -> DataFrame:
    """Return one row per hit and language tag, with the translated title and description."""
    translations = documents.members("page", "items[0].localizations")
    exploded = items.select(
        *LINEAGE_FIELDS, explode(translations).alias("language_tag", "texts")
    )
    text_columns = documents.fields("texts", string_columns("title", "description"))
    return exploded.select("id", "language_tag", *LINEAGE_FIELDS[1:], *text_columns)


def categories(topic_details: DataFrame) -> DataFrame:
    """Explode ``topic_categories``. A hit with no categories gets one row with ``category_no`` -1."""
    exploded = topic_details.select(
        *LINEAGE_FIELDS, posexplode_outer("topic_categories").alias("place", "category")
    )
    return exploded.selectExpr(
        "id", "coalesce(place, -1) AS category_no", *LINEAGE_FIELDS[1:], "category"
    )


def _select_by_part(values: Mapping[str, Column]) -> Column:
    return coalesce(*[when(col("part_name") == part, v) for part, v in values.items()])


def _get_skipped_fields(rules: Mapping[str, PartRule]) -> Column:
    return _select_by_part(
        {part: string_array(rule.skip) for part, rule in rules.items()}
    )


def explode_part_fields(items: DataFrame) -> DataFrame:
    """Explode parts to one row per field, including undeclared fields, without validation."""
    members = documents.snake_case_keys(
        documents.members("part"), _get_part_key_order()
    )
    exploded = _explode_parts(items, FIELD_PARTS).select(
        "id", "part_name", explode(members).alias("field_name", "value")
    )
    name = col("field_name")
    is_excluded = name.isin(*LINEAGE_FIELDS) | array_contains(
        _get_skipped_fields(DEFAULT_RULES), name
    )
    is_nested = documents.is_object("value") | documents.size("value").isNotNull()
    return exploded.filter(~is_excluded).select(
        "id",
        _select_by_part({part: lit(snake_name(part)) for part in FIELD_PARTS}).alias(
            "part_name"
        ),
        "field_name",
        when(~is_nested, documents.text("value")).alias("scalar_value"),
        when(is_nested, documents.to_json_text("value")).alias("nested_json"),
    )


def preview_rules(items: DataFrame, rules: Mapping[str, PartRule]) -> DataFrame:
    """Dry-run rules, returning the value and retained fields per hit, part and derived field."""
    derived_by_part = {
        part: array(
            *[
                struct(
                    lit(name).alias("derived_name"),
                    compute(col("part")).cast(data_type).alias("derived_value"),
                )
                for name, (data_type, compute) in rule.derive.items()
            ]
        )
        for part, rule in rules.items()
        if rule.derive
    }
    if not derived_by_part:
        raise ValueError("At least one rule must derive a field")
    names = transform(documents.keys("part"), lambda key: snake_case(key))
    retained_fields = array_join(
        sort_array(array_except(names, _get_skipped_fields(rules))), ","
    )
    valid_parts = _explode_parts(items, list(rules)).filter(
        _validate_part(rules).isNull()
    )
    return valid_parts.withColumn("kept_fields", retained_fields).select(
        "id", "part_name", inline_outer(_select_by_part(derived_by_part)), "kept_fields"
    )
