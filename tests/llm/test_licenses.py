"""Test license detection against a brute-force scan of every text with every rule."""

from __future__ import annotations

import random
import re
from re import _parser

import pytest

from cliplake.llm.license_rules import BASE_RULES, RULES, LicenseRule
from cliplake.llm.licenses import scan_licenses
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    index_by_doc_id,
    documents,
    lower_ascii,
    generate_text,
)
from tests.support import get_physical_plan

pytestmark = pytest.mark.side_by_side

NOTICES = {
    "Released under the MIT License.": ["mit"],
    "Shared under CC BY-NC-SA 4.0.": ["cc-by", "cc-by-nc-sa"],
    "GNU Lesser General Public License, version 2.1": ["gpl", "lgpl-2.1"],
    "GNU General Public Licence v3": ["gpl-3.0"],
    "// SPDX-License-Identifier: Apache-2.0": ["apache-2.0"],
    "https://creativecommons.org/licenses/by-nd/4.0/": ["cc-by-nd"],
    "Copyright © 2021 Nobody. ALL RIGHTS\nRESERVED": ["copyright", "reserved"],
    "This is not released under the MIT license.": [],
    "Er kommt mit dem Zug, acc by road, ücc by sea, cc byé.": [],
}


def example(parsed_pattern, rng: random.Random) -> str:
    """Generate a random string that matches a parsed regex."""
    text = ""
    for opcode, value in parsed_pattern:
        if opcode is _parser.LITERAL:
            text += chr(value)
        elif opcode is _parser.RANGE:
            text += chr(rng.randint(*value))
        elif opcode is _parser.IN:
            text += example([rng.choice(value)], rng)
        elif opcode is _parser.BRANCH:
            text += example(rng.choice(value[1]), rng)
        elif opcode is _parser.SUBPATTERN:
            text += example(value[3], rng)
        elif opcode is _parser.MAX_REPEAT:
            text += example(value[2], rng) * rng.randint(value[0], min(value[1], 3))
        else:
            text += "7"
    return text


def find_rule_matches(
    text: str | None, rules: tuple[LicenseRule, ...]
) -> list[tuple[int, int, int]]:
    normalised = " ".join(
        re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower_ascii(text))
    )
    return sorted(
        (
            normalised.count(" ", 0, match.start()),
            normalised.count(" ", 0, match.end()) + 1,
            priority,
        )
        for priority, rule in enumerate(rules)
        for match in re.finditer(rf"(?<![^ ])(?:{rule.pattern})(?![^ ])", normalised)
    )


def resolve_overlapping_matches(
    matches: list[tuple[int, int, int]],
) -> list[tuple[int, int, int]]:
    def is_subsumed_by(a, b):
        return b[0] <= a[0] and a[1] <= b[1] and (a[:2] != b[:2] or b[2] < a[2])

    maximal = [a for a in matches if not any(is_subsumed_by(a, b) for b in matches)]
    return [
        a
        for a in maximal
        if not any(b[0] < a[1] and a[0] < b[1] and b[2] < a[2] for b in maximal)
    ]


def test_keyword_prefilter_has_no_false_negatives():
    rng = random.Random(1)
    assert len({rule.pattern for rule in RULES}) == len(RULES) > 200
    for rule in RULES:
        assert rule.keywords, rule
        for _ in range(20):
            assert set(rule.keywords) <= set(
                example(_parser.parse(rule.pattern), rng).split()
            )


def test_detections_match_brute_force_scan(spark):
    rng = random.Random(2)
    examples = [
        example(_parser.parse(rule.pattern), rng) for rule in (*BASE_RULES, *RULES)
    ]
    suffixes = [" ".join(text.split()[rng.randrange(3) :]) for text in examples]
    texts = [
        *EDGE_CASE_TEXTS,
        *examples,
        *("-".join(rng.choices(suffixes, k=8)) for _ in range(150)),
    ]
    results = index_by_doc_id(scan_licenses(documents(spark, texts)))
    for doc_id, text in enumerate(texts):
        for column, rules, matches in (
            ("base_detections", BASE_RULES, find_rule_matches(text, BASE_RULES)),
            (
                "detections",
                RULES,
                resolve_overlapping_matches(find_rule_matches(text, RULES)),
            ),
        ):
            expected = [
                (rules[n].label, start, end)
                for start, end, n in matches
                if rules[n].label
            ]
            assert [
                tuple(match.values())[:3] for match in results[doc_id][column]
            ] == expected, text


def test_assigns_most_specific_labels(spark):
    scanned_df = scan_licenses(documents(spark, list(NOTICES)))
    results = index_by_doc_id(scanned_df)
    assert {row["text"]: row["labels"] for row in results.values()} == NOTICES
    assert (results[4]["score"], results[8]["score"]) == (1.0, 0.0)
    assert "Python" not in get_physical_plan(scanned_df)


@pytest.mark.parametrize("order", [1, -1])
def test_earlier_rule_takes_precedence_on_partial_overlap(spark, order):
    rules = [
        LicenseRule("left", "alpha beta", 0.3),
        LicenseRule("right", "beta gamma", 0.4),
    ][::order]
    scanned_df = scan_licenses(documents(spark, ["alpha beta gamma"]), rules)
    assert scanned_df.first().labels == [rules[0].label]


def test_scans_long_texts_without_truncation(spark):
    texts = [f"{generate_text(1, 200_000)} GPLv2", "CC BY-SA " * 20_000]
    results = index_by_doc_id(scan_licenses(documents(spark, texts)))
    assert [(d["label"], d["start"]) for d in results[0]["detections"]] == [
        ("gpl-2.0", 200_000)
    ]
    assert len(results[1]["base_detections"]) == len(results[1]["detections"]) == 20_000
