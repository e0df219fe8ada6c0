"""Property tests comparing JSON expressions with Python's parser on valid and corrupted input."""

from __future__ import annotations

import json

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from cliplake.functions import documents
from cliplake.functions.redaction import count_members, remove_member
from tests import brute_force
from tests.support import make_df

EDGE_CASE_TEXT = st.text('k",:{}[]\\ \n1.e-0é😀', max_size=8)
KEYS = st.just("k") | EDGE_CASE_TEXT
SCALARS = st.one_of(
    st.none(),
    st.booleans(),
    st.integers(),
    st.floats(allow_nan=False, allow_infinity=False),
    EDGE_CASE_TEXT,
)
VALUES = st.recursive(
    SCALARS,
    lambda children: st.lists(children) | st.dictionaries(KEYS, children),
    max_leaves=6,
)
DOCUMENTS = st.builds(
    json.dumps,
    st.dictionaries(KEYS, VALUES, max_size=4),
    indent=st.sampled_from([None, 1]),
    ensure_ascii=st.booleans(),
)

# Each example triggers a Spark job, so batch many documents into one DataFrame per example.
property_test_settings = settings(
    max_examples=12,
    deadline=None,
    database=None,
    derandomize=True,
    suppress_health_check=list(HealthCheck),
)


@st.composite
def damaged(draw) -> str:
    text = draw(DOCUMENTS)
    offset = draw(st.integers(0, len(text)))
    return (
        text[:offset] + draw(EDGE_CASE_TEXT) + text[offset + draw(st.integers(0, 2)) :]
    )


def parse_json_with_raw_numbers(text: str | None) -> dict | None:
    """Parse one JSON object, keeping numeric literals as bytes; return None for other input."""
    try:
        value = json.loads(text or "", parse_int=str.encode, parse_float=str.encode)
    except ValueError:
        return None
    return value if isinstance(value, dict) else None


@property_test_settings
@given(st.lists(DOCUMENTS, min_size=20, max_size=20))
def test_json_round_trip_preserves_values(spark, texts):
    parsed_df = documents.parse_object(
        make_df(spark, "raw string", zip(texts)), "raw", "doc"
    )
    for raw, serialized in parsed_df.select(
        "raw", documents.extra_fields_to_json("doc", [])
    ).collect():
        assert parse_json_with_raw_numbers(
            serialized or "{}"
        ) == parse_json_with_raw_numbers(raw)


@property_test_settings
@given(st.lists(damaged(), min_size=20, max_size=20))
def test_corrupted_text_parses_iff_it_is_a_valid_json_object(spark, texts):
    parsed_df = documents.parse_object(
        make_df(spark, "raw string", zip(texts)), "raw", "doc"
    )
    for raw, is_valid in parsed_df.select("raw", col("doc").isNotNull()).collect():
        assert is_valid == (parse_json_with_raw_numbers(raw) is not None), raw


@property_test_settings
@given(st.lists(DOCUMENTS, min_size=20, max_size=20))
def test_remove_member_matches_key_removal_from_parsed_json(spark, texts):
    raw_col = col("raw")
    df = make_df(spark, "raw string", zip(texts))
    results_df = df.select(
        raw_col, remove_member(raw_col, "k"), count_members(raw_col, "k")
    )
    for raw, redacted, removed_count in results_df.collect():
        assert (
            parse_json_with_raw_numbers(redacted),
            removed_count,
        ) == brute_force.remove_json_key(parse_json_with_raw_numbers(raw), "k")
