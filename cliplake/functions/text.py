"""Helpers for normalizing names and labels and extracting tokens from free text."""

from __future__ import annotations

import json
import re
import string
from collections.abc import Iterable, Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_compact,
    array_distinct,
    array_remove,
    coalesce,
    concat,
    from_json,
    lit,
    lower,
    regexp_extract_all,
    regexp_replace,
    rtrim,
    substring_index,
    transform,
    translate,
    trim,
    when,
)

NO_VALUE = "(none)"

_INNER_CAPITAL = r"(?<!\A)(?=[A-Z])"
_TO_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def string_array(values: Iterable[str]) -> Column:
    """Build a constant, possibly empty, string array from one literal, regardless of length."""
    return from_json(lit(json.dumps(list(values))), "array<string>")


def snake_name(name: str) -> str:
    """Convert a name to snake_case on ASCII capitals, e.g. ``viewCount`` to ``view_count``."""
    return re.sub(_INNER_CAPITAL, "_", name).translate(_TO_LOWER)


def snake_case(name: Column | str) -> Column:
    """Convert column values to snake_case, using the same rules as :func:`snake_name`."""
    return ascii_lower(regexp_replace(name, _INNER_CAPITAL, "_"))


def ascii_lower(text: Column | str) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def normalize_topic(topic: Column | str) -> Column:
    """Replace each space in a topic with an underscore."""
    return translate(topic, " ", "_")


def normalize_language_code(language: Column | str, known: Sequence[str]) -> Column:
    """Return the uppercase language code if it is in ``known`` (ignoring case), otherwise null."""
    code = translate(language, string.ascii_lowercase, string.ascii_uppercase)
    return when(code.isin([known_code.upper() for known_code in known]), code)


def fill_null_label(label: Column | str) -> Column:
    """Replace a null label with ``(none)``."""
    return coalesce(label, lit(NO_VALUE))


def plain_text(text: Column | str) -> Column:
    """Lowercase text and normalize its whitespace for duplicate detection."""
    return trim(regexp_replace(lower(text), r"\s{2,}+|[\s&&[^ ]]", " "))


def words(text: Column | str, min_length: int = 1) -> Column:
    """Extract lowercased words of ``min_length`` or more Unicode letters, keeping duplicates."""
    matches = regexp_extract_all(text, lit(rf"\p{{L}}{{{min_length},}}+"), 0)
    return transform(matches, lambda word: lower(word))


def terms(text: Column | str) -> Column:
    """Extract lowercased alphanumeric tokens of any length, keeping duplicates."""
    return regexp_extract_all(lower(text), lit(r"[\p{L}\p{N}][\p{L}\p{M}\p{N}]*+"), 0)


def hashtags(text: Column | str) -> Column:
    """Extract distinct hashtags, lowercased and without the leading ``#``."""
    tags = regexp_extract_all(text, lit(r"#([\p{L}\p{Nd}_]++)"), 1)
    return array_distinct(transform(tags, lambda tag: lower(tag)))


def link_hosts(text: Column | str) -> Column:
    """Extract the host of each HTTP(S) URL, stripping trailing dots and a leading ``www.``."""
    raw_hosts = regexp_extract_all(text, lit(r"(?i)https?://(?=([a-z0-9.-]*+))"), 1)
    hosts = transform(
        raw_hosts,
        lambda host: regexp_replace(rtrim(ascii_lower(host), lit(".")), r"\Awww\.", ""),
    )
    return array_remove(hosts, "")


def category_url(entry: Column, prefix: str) -> Column:
    """Convert an ignore-list entry to a full URL, prepending ``prefix`` to bare names."""
    return when(entry.startswith("https://"), entry).otherwise(
        concat(lit(prefix), entry)
    )


def extract_category_names(urls: Column | str) -> Column:
    """Extract the last path segment of each non-null category URL, ignoring trailing slashes."""
    return transform(
        array_compact(urls), lambda url: substring_index(rtrim(url, lit("/")), "/", -1)
    )
