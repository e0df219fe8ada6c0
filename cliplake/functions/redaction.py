"""Remove all occurrences of a member from JSON text, preserving the remaining text verbatim."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_append,
    array_join,
    coalesce,
    expr,
    get,
    lit,
    regexp_count,
    regexp_extract_all,
    regexp_replace,
    struct,
    transform,
    when,
)

from cliplake.functions.documents import STRING_TOKEN
from cliplake.functions.evaluation import let

_OPEN = r"[\[{]"
_CLOSE = r"[\]}]"
_PLAIN = r'[^"\[\]{}]++'
_FLAT_CONTENT = f"(?:{STRING_TOKEN}|{_PLAIN})*+"


def count_members(json_text: Column, name: str) -> Column:
    """Count the members that :func:`remove_member` would remove."""
    return regexp_count(
        _empty_nested_values(json_text, name),
        lit(rf"[,{{]\s*+{_build_member_pattern(name)}"),
    )


def remove_member(json_text: Column, name: str) -> Column:
    """Remove every member called ``name`` from valid JSON text, at any depth and with any value.

    Quotes inside strings are escaped, so string values that contain the name never match.
    """
    partially_redacted = regexp_replace(
        _empty_nested_values(json_text, name),
        rf",\s*+{_build_member_pattern(name)}",
        "",
    )
    return regexp_replace(
        partially_redacted, rf"\{{\s*+{_build_member_pattern(name)},?", "{"
    )


def _key(name: str) -> str:
    """Build a regex that matches the key, allowing any character to be Unicode-escaped."""
    name_pattern = "".join(rf"(?:\Q{char}\E|\\u(?i:{ord(char):04x}))" for char in name)
    return rf'"{name_pattern}"\s*+:\s*+'


def _build_member_pattern(name: str) -> str:
    """Build a regex that matches the member if its value is a scalar or a flat array or object."""
    return (
        rf"{_key(name)}(?:{STRING_TOKEN}|[-+.\w]++|{_OPEN}{_FLAT_CONTENT}{_CLOSE})\s*+"
    )


def _empty_nested_values(json_text: Column, name: str) -> Column:
    """Empty the member's values if any is nested, since a regex cannot match balanced brackets."""
    nested_pattern = f"{_key(name)}{_OPEN}{_FLAT_CONTENT}{_OPEN}"
    token_pattern = lit(f"(?:{_key(name)})?{_OPEN}|{_CLOSE}|{STRING_TOKEN}|{_PLAIN}")

    def empty_if_nested(text: Column) -> Column:
        emptied = let(
            regexp_extract_all(text, token_pattern, 0), _join_tokens_outside_values
        )
        return when(text.rlike(nested_pattern), emptied).otherwise(text)

    return let(json_text, empty_if_nested)


def _join_tokens_outside_values(tokens: Column) -> Column:
    """Concatenate tokens, skipping those between a key's opening bracket and its matching close.

    A single pass tracks the nesting depth within such a value and records the alternating start
    and end positions of the token ranges to keep.
    """

    def update_state(state: Column, token: Column) -> Column:
        position = state["at"]
        depth = state["depth"]
        boundaries = state["edges"]
        is_opening = (token.endswith("{") | token.endswith("[")) & (
            (depth > 0) | token.startswith('"')
        )
        is_closing = token.isin("}", "]") & (depth > 0)
        boundaries = (
            when(is_opening & (depth == 0), array_append(boundaries, position + 1))
            .when(is_closing & (depth == 1), array_append(boundaries, position))
            .otherwise(boundaries)
        )
        depth += is_opening.cast("int") - is_closing.cast("int")
        return struct(
            (position + 1).alias("at"), depth.alias("depth"), boundaries.alias("edges")
        )

    def join_segments(state: Column) -> Column:
        def extract_segment(boundary: Column, index: Column) -> Column:
            end = coalesce(get(state["edges"], index + 1), state["at"])
            return when(
                index % 2 == 0,
                array_join(F.slice(tokens, boundary, end - boundary), ""),
            )

        return array_join(transform(state["edges"], extract_segment), "")

    initial_state = expr(
        "CAST((1, 0, array(1)) AS struct<at: int, depth: int, edges: array<int>>)"
    )
    return aggregate(tokens, initial_state, update_state, join_segments)
