"""Edge case tests for column functions."""

from __future__ import annotations

import json
from datetime import UTC, date, datetime

import pytest
from pyspark.sql.functions import col, lit

from cliplake.functions import counts, documents, identifiers, text, times
from cliplake.functions.redaction import count_members, remove_member
from cliplake.settings import DEFAULTS, Weights
from tests.support import make_df


@pytest.fixture
def check(scattered):
    def assert_outputs(column_fn, expected: dict, input_type: str = "string") -> None:
        df = make_df(scattered, f"value {input_type}", [(value,) for value in expected])
        results = df.select(column_fn(col("value"))).toArrow().column(0).to_pylist()
        assert dict(zip(expected, results)) == expected

    return assert_outputs


def utc(*parts: int) -> datetime:
    return datetime(*parts, tzinfo=UTC)


def test_lenient_counts_truncate_and_fall_back_to_zero(check):
    valid = {
        "12": 12,
        " 12.7 ": 12,
        "-1.9": -1,
        "1e3": 1000,
        ".5e1": 5,
        "+7.": 7,
        "120e-1": 12,
    }
    high_precision = {"9223372036854775807": 2**63 - 1, "9007199254740993.5": 2**53 + 1}
    high_precision |= {
        "12." + "9" * 20: 12,
        "-1.2" + "9" * 40 + "e1": -12,
        "0." + "9" * 30: 0,
        ".05e3": 50,
    }
    invalid = [
        None,
        "",
        "12d",
        "1,204",
        "NaN",
        "0x10",
        "\t3",
        "9223372036854775808",
        "1e999999999",
    ]
    check(
        counts.lenient_count,
        valid | high_precision | dict.fromkeys([*invalid, "1e-999999999"], 0),
    )


def test_strict_and_plain_counts_reject_invalid_formats(check):
    invalid = dict.fromkeys([None, "", "1.5", "1e3", "٣", "5\n", "9" * 19])
    check(
        counts.strict_count, {" +07 ": 7, "-3": -3, "1" * 16: int("1" * 16)} | invalid
    )
    check(
        counts.plain_count, {"007": 7, "-3": None, " 7": None, "1" * 16: None} | invalid
    )


def test_score_is_weighted_and_saturates(check):
    def compute_score(count):
        return counts.engagement_score(count, count, count, Weights(1, 10, 100))

    check(compute_score, {2: 222, 2**62: 2**63 - 1, -(2**62): -(2**63)}, "bigint")


def test_parses_iso_8601_durations(check):
    valid = {
        "PT1H2M3S": 3723,
        "P1DT2H": 93_600,
        "P0D": 0,
        "P2W": 1_209_600,
        "PT0.5S": 0.5,
    }
    invalid = [
        None,
        "",
        "P",
        "PT",
        "P1M",
        "P1Y",
        "PT1S2M",
        "PT5Mx",
        "pt5s",
        "PT5S\n",
        "-PT5S",
    ]
    check(times.duration_seconds, valid | dict.fromkeys(invalid))


def test_parses_rfc_3339_timestamps(check):
    valid = {
        "2024-01-02T03:04:05Z": utc(2024, 1, 2, 3, 4, 5),
        "2024-01-02t03:04:05.123456789z": utc(2024, 1, 2, 3, 4, 5, 123_456),
        "2024-01-02T03:04:05-00:30": utc(2024, 1, 2, 3, 34, 5),
        "2024-01-02T03:04:05+23:00": utc(2024, 1, 1, 4, 4, 5),
    }
    invalid = [None, "2024-01-02", "2024-01-02T03:04:05", "2023-02-29T00:00:00Z"]
    check(
        times.parse_rfc3339, valid | dict.fromkeys([*invalid, "2024-01-02T24:00:00Z"])
    )


def test_timestamps_and_dates_are_floored_in_utc(check):
    # 03:00 on 2024-09-29 falls in a DST gap in the session time zone.
    dst_gap = utc(2024, 9, 29, 3)
    before_epoch = utc(1969, 12, 31, 23, 59, 59, 999_999)
    expected = {
        dst_gap: "2024-09-29T03:00:00Z",
        before_epoch: "1969-12-31T23:59:59Z",
        None: None,
    }
    check(
        times.format_stamp,
        expected | {utc(2100, 1, 1): "2100-01-01T00:00:00Z"},
        "timestamp",
    )
    check(times.utc_date, {before_epoch: date(1969, 12, 31)}, "timestamp")


def test_quota_resets_at_0700_utc(check):
    reset = utc(2024, 7, 1, 7)
    expected = {
        utc(2024, 7, 1, 6, 59): reset,
        reset: reset,
        utc(2024, 6, 30, 7, 0, 0, 1): reset,
    }
    check(times.next_quota_reset, expected, "timestamp")


def test_snake_case_matches_in_spark_and_python(check):
    expected = {
        "viewCount": "view_count",
        "URL": "u_r_l",
        "a_B": "a__b",
        "ÉtéX": "Été_x",
        "": "",
    }
    check(text.snake_case, expected)
    assert {name: text.snake_name(name) for name in expected} == expected


def test_text_extraction_and_normalization(check):
    check(text.hashtags, {"#Été#été ## #a-b x#1_": ["été", "a", "1_"], None: None})
    check(
        text.link_hosts, {"HTTP://WWW.A.example./x, https://... ftp://b": ["a.example"]}
    )
    check(text.plain_text, {" ΟΔΟΣ\t\n b c\r": "οδος b c"})
    check(
        lambda value: text.words(value, 3), {"Ab 𝒜𝒜 𝒜𝒜𝒜 One2two": ["𝒜𝒜𝒜", "one", "two"]}
    )
    check(
        lambda value: text.normalize_language_code(value, ["fr"]),
        {"Fr": "FR", "fr-FR": None, "pt": None},
    )


def test_content_hashes_and_keys(check):
    digest = "ba7816bf8f01cfea414140de5dae2223b00361a396177a9cb410ff61f20015ad"
    check(identifiers.sha256, {b"abc": digest}, "binary")
    check(
        identifiers.checksum, {digest: "ungWv48Bz+pBQUDeXa4iI7ADYaOWF3qctBD/YfIAFa0="}
    )
    key = f"artifacts/thumbnails/ba78/16bf/8f01/{digest}"
    check(lambda value: identifiers.object_key(value, DEFAULTS), {digest: key})
    check(
        lambda value: identifiers.message_key(lit("s"), value), {"h": "s|h", None: None}
    )


def test_row_ids_do_not_collide_when_keys_contain_delimiters(spark):
    df = make_df(
        spark, "a string, b string", [("x|y", "z"), ("x", "y|z"), ('x","y', "z")]
    )
    assert df.select(identifiers.row_id("hit", "a", "b")).distinct().count() == 3


def parse_and_collect(spark, json_strings, *columns) -> list:
    parsed_df = documents.parse_object(
        make_df(spark, "raw string", [(raw,) for raw in json_strings]), "raw", "doc"
    )
    return [
        row[0] if len(row) == 1 else tuple(row)
        for row in parsed_df.select(*columns).collect()
    ]


def test_parse_object_accepts_only_one_complete_json_object(spark):
    # The malformed JSON is synthetic test data.
    invalid = [
        None,
        "",
        "null",
        "[{}]",
        '{"a":1',
        '{"a":1} x',
        "{}{}",
        "{},{}",
        "{}]",
        "{'a':1}",
    ]
    invalid += ['{"a":NaN}', '{"a":1,}', '{"a":01.5}', '{"a":1.}', "{1.5:2}"]
    invalid += ['{"__end_of_document__":true} {}', '{"end":true} x']
    valid = ["{}", ' {"a":1}\n', '{"a":1,"a":2}']
    results = parse_and_collect(spark, invalid + valid, col("doc").isNotNull())
    assert results == [False] * len(invalid) + [True] * len(valid)


def test_preserves_numeric_literals(spark):
    numbers = ["1", "1.0", "1.50", "-0", "1E+3", "-2.5e-3", "9" * 38, "9" * 45]
    json_strings = [f'{{"s":"a \\" 2.50, 3e1]","n": {n} ,"z":[{n}]}}' for n in numbers]
    number_col = documents.get_variant("doc", "n")
    columns = [
        documents.text("doc", "s"),
        documents.text(number_col),
        documents.json_type(number_col),
    ]
    results = parse_and_collect(
        spark,
        json_strings,
        *columns,
        documents.to_json_text(documents.get_variant("doc", "z")),
    )
    assert results == [('a " 2.50, 3e1]', n, "number", f"[{n}]") for n in numbers]


def test_preserves_unicode_noncharacters_in_values(spark):
    value = "a\ufdd0\ufdefb\ufdd0"
    raw = json.dumps({"id": value, "n": 1.5}, ensure_ascii=False)
    assert parse_and_collect(spark, [raw], documents.text("doc", "id")) == [value]


def test_parses_long_strings_without_truncation(spark):
    long_text = 'a "quoted" \\ line\n' * 100_000
    raw = json.dumps({"text": long_text, "n": 1.5})
    assert parse_and_collect(spark, [raw], documents.text("doc", "text")) == [long_text]


def test_extra_fields_are_snake_cased_with_values_preserved(spark):
    raw = """{"viewCount": 1, "view_count": 2, "isNew": "true", "n": null,
              "hasParts": {"innerKey": [1.0, null]}}"""
    extra_fields_col = documents.extra_fields_to_json("doc", ["viewCount"])
    with_extras, without_extras = parse_and_collect(
        spark, [raw, '{"viewCount":1}'], extra_fields_col
    )
    assert json.loads(with_extras) == {
        "is_new": "true",
        "has_parts": {"innerKey": [1.0, None]},
        "n": None,
    }
    assert without_extras is None


def test_removes_json_members_at_any_position(check):
    expected = {
        '{"k":1}': ("{}", 1),
        '{ "k" : {"a":"}"} , "b":2}': ('{ "b":2}', 1),
        '{"a":[{"k":null,"k":[[]],"b":1.50}],"\\u006b":"x"}': ('{"a":[{"b":1.50}]}', 3),
        '{"a":"k","b":",\\"k\\":1","kk":["k"]}': (
            '{"a":"k","b":",\\"k\\":1","kk":["k"]}',
            0,
        ),
    }
    check(
        lambda raw: remove_member(raw, "k"),
        {raw: pair[0] for raw, pair in expected.items()},
    )
    check(
        lambda raw: count_members(raw, "k"),
        {raw: pair[1] for raw, pair in expected.items()},
    )


def test_removes_json_members_with_deeply_nested_values(check):
    nested_json = '[{"k":"]","a":' * 2500 + "1" + "}]" * 2500
    raw = f'{{"k":{nested_json},"b":[{{"c":[2],"k":{nested_json}}}],"k":3}}'
    check(lambda value: remove_member(value, "k"), {raw: '{"b":[{"c":[2]}]}'})
    check(lambda value: count_members(value, "k"), {raw: 3})
