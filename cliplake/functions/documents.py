"""Parse and query semi-structured JSON documents stored as VARIANT columns.

A VARIANT preserves what a struct would lose: undeclared keys, value types, and the difference
between an absent key and a null. Paths use dot notation, such as ``snippet.title``; the empty path
refers to the root value.

Extracting a nested value as a VARIANT (:func:`get_variant`, :func:`get_array`, :func:`members`)
re-encodes it, which costs almost as much as parsing. All other functions here read in place.
"""

from __future__ import annotations

import secrets
from collections.abc import Collection, Mapping, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_position,
    array_size,
    coalesce,
    col,
    concat,
    exists,
    expr,
    lit,
    map_entries,
    map_filter,
    map_from_entries,
    map_keys,
    map_zip_with,
    regexp_replace,
    replace,
    reverse,
    rtrim,
    schema_of_variant,
    struct,
    to_json,
    transform,
    try_parse_json,
    try_variant_get,
    when,
)

from cliplake.functions.evaluation import with_column_evaluated_once, let
from cliplake.functions.text import snake_case, snake_name

STRING_TOKEN = r'"(?:[^"\\]++|\\.)*+"'

# The two markers below are random per process and never persisted, so no input can contain them.
_NONCE = secrets.token_hex(8)
_NUMBER_MARKER = f"\ufdd0{_NONCE}"

# The parser ignores trailing content after the first value. To detect it, this key is inserted
# before the final brace, so it is only parsed if the text is a single complete object.
_SENTINEL_KEY = f"end{_NONCE}"

# A VARIANT normalizes 1.0, 1.00 and 1e0 to 1. To preserve their original format, numbers other than
# plain integers are wrapped in markers and parsed as strings.
_END_OF_VALUE = r"(?=\s*+[,\]}])"
_PLAIN_INTEGER = r"(?:0|-?[1-9]\d{0,37}+)(?![.eE\d])"
_NUMBER = r"-?(?:0|[1-9]\d*+)(?:\.\d++)?(?:[eE][-+]?\d++)?"
_NEXT_VERBATIM_NUMBER = (
    rf'\G((?:{STRING_TOKEN}|[^"\d-]++|{_PLAIN_INTEGER})*+)({_NUMBER}){_END_OF_VALUE}'
)
_VERBATIM_NUMBER_PREFILTER = rf"\d(?:[.eE][-+]?\d++|(?<=-0)|\d{{38,}}+){_END_OF_VALUE}"


def parse_object(
    df: DataFrame, input_col: str, output_col: str, keep_spelling: bool = True
) -> DataFrame:
    """Parse ``input_col`` into the VARIANT ``output_col``; null unless it is one complete JSON object.

    Duplicate keys keep their last value, which requires enabling a Spark session setting.
    ``keep_spelling=False`` does not preserve number formatting and is about twice as fast; use it
    when no number is read as text.
    """
    df.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    raw = col(input_col)
    separator = when(raw.rlike(r"\A\s*+\{\s*+\}"), "").otherwise(",")
    raw = when(raw.endswith("}"), raw).otherwise(rtrim(raw, lit(" \t\n\r")))
    if keep_spelling:
        marked = regexp_replace(
            raw, _NEXT_VERBATIM_NUMBER, f'$1"{_NUMBER_MARKER}$2{_NUMBER_MARKER}"'
        )
        raw = when(raw.rlike(_VERBATIM_NUMBER_PREFILTER), marked).otherwise(raw)
    suffix = concat(separator, lit(f'"{_SENTINEL_KEY}":true}}'))
    with_sentinel = replace(
        concat(raw, lit(_NUMBER_MARKER)), lit("}" + _NUMBER_MARKER), suffix
    )
    parsed = with_column_evaluated_once(df, output_col, try_parse_json(with_sentinel))
    return parsed.withColumn(
        output_col, when(_get(output_col, _SENTINEL_KEY, "boolean"), col(output_col))
    )


def _get(document: Column | str, path: str, data_type: str) -> Column:
    return try_variant_get(document, f"$.{path}" if path else "$", data_type)


def get_variant(document: Column | str, path: str) -> Column:
    """Return the value as a VARIANT; SQL null only if the key is absent."""
    return _get(document, path, "variant")


def get_array(document: Column | str, path: str = "") -> Column:
    """Return an array's elements as VARIANTs, or null if the value is not an array."""
    return _get(document, path, "array<variant>")


def members(document: Column | str, path: str = "") -> Column:
    """Return an object's members as a map of VARIANTs, or null if the value is not an object."""
    return _get(document, path, "map<string,variant>")


def keys(document: Column | str, path: str = "") -> Column:
    """Return an object's keys, or null if the value is not an object."""
    return map_keys(_get(document, path, "map<string,struct<>>"))


def size(document: Column | str, path: str = "") -> Column:
    """Return an array's length, or null if the value is not an array."""
    return array_size(_get(document, path, "array<struct<>>"))


def length(document: Column | str, path: str = "") -> Column:
    """Return an array's length, or 0 if the value is not an array."""
    return coalesce(size(document, path), lit(0))


def is_object(document: Column | str, path: str = "") -> Column:
    """Check whether the value is an object, including an empty one."""
    return _get(document, path, "struct<>").isNotNull()


def has_key(document: Column | str, path: str) -> Column:
    """Check whether the key exists, even if its value is null."""
    return get_variant(document, path).isNotNull()


def is_missing(document: Column | str, path: str = "") -> Column:
    """Check whether the value is absent or null."""
    return when(is_object(document, path), False).otherwise(
        _get(document, path, "string").isNull()
    )


def text(document: Column | str, path: str = "") -> Column:
    """Return a string's content, or the literal text of a number or boolean."""
    return _strip_markers(_get(document, path, "string"))


def _strip_markers(value: Column) -> Column:
    return replace(value, lit(_NUMBER_MARKER))


def fields(
    document: Column | str, field_types: Mapping[str, str], path: str = ""
) -> list[Column]:
    """Extract an object's declared fields as snake-cased columns in a single pass.

    Supported types are ``string``, ``array<string>``, ``bigint`` and ``boolean``. Any value can be
    read as a string; for the other types, a type mismatch returns null.
    """
    read_types = {
        key: data_type if "string" in data_type else "variant"
        for key, data_type in field_types.items()
    }
    values = _get(
        document,
        path,
        f"struct<{', '.join(f'`{k}` {t}' for k, t in read_types.items())}>",
    )

    def cast_value(value: Column, data_type: str) -> Column:
        if data_type == "string":
            return _strip_markers(value)
        if data_type == "array<string>":
            return transform(value, _strip_markers)
        return when(
            schema_of_variant(value) == data_type.upper(), value.try_cast(data_type)
        )

    return [
        cast_value(values[key], data_type).alias(snake_name(key))
        for key, data_type in field_types.items()
    ]


def json_type(value: Column | str) -> Column:
    """Return the JSON type: ``string``, ``number``, ``boolean``, ``array``, ``object`` or ``null``."""
    schema = schema_of_variant(value)
    return (
        when(is_object(value), "object")
        .when(size(value).isNotNull(), "array")
        .when(
            (schema == "STRING")
            & ~_get(value, "", "string").startswith(_NUMBER_MARKER),
            "string",
        )
        .when(schema == "BOOLEAN", "boolean")
        .when(is_missing(value), "null")
        .otherwise("number")
    )


def to_json_text(value: Column | str) -> Column:
    """Serialize a VARIANT, or a map of VARIANTs, to JSON with the original number formatting."""
    json_text = replace(to_json(value), lit(f'"{_NUMBER_MARKER}'))
    return replace(json_text, lit(f'{_NUMBER_MARKER}"'))


def snake_case_keys(member_map: Column, key_order: Column | None = None) -> Column:
    """Convert a map's keys to snake case, keeping the last entry when names collide.

    A VARIANT sorts its keys. ``key_order`` supplies their source order instead, and is evaluated
    only for objects that have a collision.
    """

    def deduplicate_by_name(entries: Column) -> Column:
        reversed_keys = reverse(entries["key"] if key_order is None else key_order)

        def supersedes(other: Column, entry: Column) -> Column:
            other_pos, entry_pos = (
                array_position(reversed_keys, e["key"]) for e in (other, entry)
            )
            return (other["name"] == entry["name"]) & (other_pos < entry_pos)

        return F.filter(
            entries,
            lambda entry: ~exists(entries, lambda other: supersedes(other, entry)),
        )

    def to_map(entries: Column) -> Column:
        has_unique_names = F.size(array_distinct(entries["name"])) == F.size(entries)
        deduplicated = when(has_unique_names, entries).otherwise(
            deduplicate_by_name(entries)
        )
        return map_from_entries(
            transform(deduplicated, lambda e: struct(e["name"], e["value"]))
        )

    named_entries = transform(
        map_entries(member_map), lambda e: e.withField("name", snake_case(e["key"]))
    )
    return let(named_entries, to_map)


def extra_fields_to_json(
    document: Column | str,
    excluded_keys: Collection[str],
    paths: Sequence[str] = ("",),
    key_order: Column | None = None,
) -> Column:
    """Serialize fields not in ``excluded_keys`` to a snake-cased JSON object; null if none remain.

    The objects at ``paths`` are merged, with later ones taking precedence. ``excluded_keys`` should
    list the expected keys exactly as they appear in the documents, so that an object with no other
    keys can be skipped without extracting its members.
    """
    exact_keys = sorted({*excluded_keys, _SENTINEL_KEY})
    snake_keys = sorted({snake_name(key) for key in excluded_keys})
    empty_map = expr("CAST(map() AS map<string,variant>)")
    merged = reduce(
        lambda left, right: map_zip_with(left, right, lambda _, a, b: coalesce(b, a)),
        [coalesce(members(document, path), empty_map) for path in paths],
    )
    undeclared = map_filter(merged, lambda key, _: ~key.isin(exact_keys))
    extra_fields = map_filter(
        snake_case_keys(undeclared, key_order), lambda name, _: ~name.isin(snake_keys)
    )
    has_undeclared_keys = [
        exists(keys(document, path), lambda key: ~key.isin(exact_keys))
        for path in paths
    ]
    extra_json = let(
        extra_fields, lambda extra: when(F.size(extra) > 0, to_json_text(extra))
    )
    return when(reduce(or_, has_undeclared_keys), extra_json)
