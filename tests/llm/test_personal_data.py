"""Test base PII spans against reference regexes, and classifier spans against labelled examples.

All names, numbers and credentials are synthetic.
"""

from __future__ import annotations

import random
import re

import numpy as np
import pytest

from cliplake.llm import weak_supervision
from cliplake.llm.personal_data import find_personal_data
from tests.llm.corpus import EDGE_CASE_TEXTS, index_by_doc_id, documents, generate_text

pytestmark = pytest.mark.side_by_side

PII_CASES = [
    ("name", "Please ask ", "Maria Garcia", " about it."),
    ("name", "Dear ", "Zebulon Quarrie", ", welcome."),
    ("local_phone", "Call me on ", "(415) 555-0132", " today."),
    ("national_id", "My SSN is ", "219-09-9999", "."),
    ("iban", "Transfer to ", "DE89 3704 0044 0532 0130 00", " please."),
    ("account", "account number: ", "80417733", ""),
    ("birth_date", "I was born on ", "12/03/1985", "."),
    ("address", "They live at ", "42 Maple Street", ", Apt 3."),
    ("secret", 'token = "', "0f9e8d7c6b5a49382716aabbccdd", '"'),
    ("masked_email", "write to ", "jane [at] mail [dot] example", " now"),
    ("phone", "😀 phone ", "+1 (415) 555-0132", ""),
    ("card", "card ", "4111111111111111", ""),
]
NON_PII_TEXTS = [
    "The order number 80417733 was published 2021-04-05 in New York.",
    "It sold 120 000 000 units; see commit 0f9e8d7c6b5a49382716 and photo20240101.png.",
    "Quiet Mornings at Saint Martin began on 12/03/1985 with id 000-12-3456.",
    "A reference like DE00 3704 0044 0532 0130 00 has a wrong checksum.",
    generate_text(1, 500),
]


def is_luhn_valid(digits: str) -> bool:
    doubled = [int(digit) * (1 + i % 2) for i, digit in enumerate(reversed(digits))]
    return sum(sum(divmod(value, 10)) for value in doubled) % 10 == 0


def find_base_spans(text: str | None) -> list[tuple[str, int, int]]:
    rules = {
        "email": (
            r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
            lambda value, digits: True,
        ),
        "ip": (
            r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
            lambda value, digits: max(map(int, value.split("."))) <= 255,
        ),
        "card": (
            r"[0-9]([ -]?[0-9])+",
            lambda _, digits: 12 <= len(digits) <= 19 and is_luhn_valid(digits),
        ),
        "phone": (r"\+[0-9][ ().0-9-]+[0-9]", lambda _, digits: 9 <= len(digits) <= 15),
    }
    spans = [
        (kind, *match.span())
        for kind, (pattern, is_valid) in rules.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0], re.sub("[^0-9]", "", match[0]))
    ]
    return sorted(spans, key=lambda span: span[1])


def places(spans: list[dict]) -> list[tuple[str, int, int]]:
    return [(span["kind"], span["start"], span["end"]) for span in spans]


def test_base_spans_match_reference_regexes(spark):
    rng = random.Random(1)
    fragments = [
        "a@b.c",
        "_d@e.f",
        "1.2.3.4",
        "0255.",
        "256",
        "+49 ",
        "4111 1111 1111 1111",
        "000000",
    ]
    fragments += [*"@.-+ ()😀é7\n٣", "30 123456"]
    texts = [
        *EDGE_CASE_TEXTS,
        *("".join(rng.choices(fragments, k=14)) for _ in range(600)),
    ]
    results = index_by_doc_id(find_personal_data(documents(spark, texts)))
    for doc_id, text in enumerate(texts):
        assert places(
            [s for s in results[doc_id]["spans"] if s["base"]]
        ) == find_base_spans(text), text


def test_classifier_detects_pii_without_false_positives(spark):
    texts = ["".join(parts) for _, *parts in PII_CASES]
    results = index_by_doc_id(
        find_personal_data(documents(spark, [*texts, *NON_PII_TEXTS]))
    )
    expected = [
        [(kind, len(prefix), len(prefix + value))]
        for kind, prefix, value, _ in PII_CASES
    ]
    assert [places(results[n]["spans"]) for n in sorted(results)] == expected + [
        []
    ] * len(NON_PII_TEXTS)


def test_scans_long_repetitive_texts_without_truncation(spark):
    runs = [unit * 200_000 for unit in ("7", "7 ", "a", "a.", "1.")] + [
        "x@y" + ".z" * 200_000
    ]
    texts = [f"{run}, a@b.example" for run in runs[:4]] + [
        runs[5],
        "a@b.example " * 20_000,
    ]
    results = index_by_doc_id(
        find_personal_data(documents(spark, texts), columns=["doc_id"])
    )
    assert [results[n]["spans"][-1]["end"] for n in range(6)] == [
        len(t.strip()) for t in texts
    ]
    assert len(results[5]["spans"]) == 20_000


def test_estimates_accuracies_without_labels():
    rng = np.random.default_rng(1)
    accuracies = np.array([0.95, 0.85, 0.7, 0.6])
    true_labels = rng.choice([-1, 1], (40_000, 1))
    votes = np.where(rng.random((40_000, 4)) < accuracies, true_labels, -true_labels)
    votes *= rng.random(votes.shape) < 0.7
    patterns, counts = np.unique(votes, axis=0, return_counts=True)
    estimated = weak_supervision.estimate_accuracies(patterns, counts)
    assert estimated == pytest.approx(accuracies, abs=0.02)

    targets = weak_supervision.compute_posteriors(patterns, estimated)
    weights = weak_supervision.fit_logistic(patterns, targets, counts, np.zeros(4))
    assert weights == pytest.approx(weak_supervision.log_odds(estimated), abs=0.01)
