"""Tests that anchors are context-independent and substring deduplication matches brute force."""

from __future__ import annotations

import math
import random
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from cliplake.llm.hashing import hash_words
from cliplake.llm.recompression import iter_levels, compute_window_anchors
from cliplake.llm.substrings import remove_repeated_passages
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, generate_text, split_words
from tests.support import configured, normalize_rows


def brute_force(rows: list[tuple], window: int) -> Counter:
    def get_ngrams(text):
        words = split_words(text)
        return [" ".join(words[i : i + window]) for i in range(len(words) - window + 1)]

    min_doc_ids, result = {}, Counter()
    for doc_id, text in sorted(
        (row for row in rows if row[0] is not None), key=lambda r: -r[0]
    ):
        min_doc_ids.update(dict.fromkeys(get_ngrams(text), doc_id))
    for doc_id, text in rows:
        sort_key = math.inf if doc_id is None else doc_id
        starts = [
            i
            for i, ngram in enumerate(get_ngrams(text))
            if min_doc_ids.get(ngram, math.inf) < sort_key
        ]
        removed_positions = {
            start + offset for start in starts for offset in range(window)
        }
        kept_words = [
            word
            for i, word in enumerate(split_words(text))
            if i not in removed_positions
        ]
        result[
            doc_id,
            len(kept_words) + len(removed_positions),
            len(removed_positions),
            " ".join(kept_words),
        ] += 1
    return result


@settings(deadline=None, max_examples=150)
@given(st.integers(), st.integers(1, 9), st.sampled_from([1, 2, 5, 13, 50]))
def test_anchors_are_independent_of_surrounding_text(seed, vocab_size, window):
    word_hashes = hash_words(generate_text(seed, window + 25, vocab_size).split())
    isolated_anchors = [
        compute_window_anchors(word_hashes[i : i + window], window)[0]
        for i in range(26)
    ]
    assert compute_window_anchors(word_hashes, window).tolist() == isolated_anchors


def test_recompression_shrinks_each_level_and_windows_share_anchors():
    word_hashes = hash_words(generate_text(1, 20_000).split())
    sizes = [len(symbols.names) for symbols in iter_levels(word_hashes, 4)]
    assert all(after < 0.8 * before for before, after in zip(sizes, sizes[1:]))
    assert len(np.unique(compute_window_anchors(word_hashes, 13))) < 0.4 * len(
        word_hashes
    )
    assert len(np.unique(compute_window_anchors(word_hashes, 50))) < 0.12 * len(
        word_hashes
    )


@pytest.mark.parametrize("window", [2, 13, 50])
def test_passage_removal_matches_brute_force(scattered, window):
    rng = random.Random(window)
    passages = [
        generate_text(n, rng.randint(1, 2 * window), rng.choice([1, 2, 900]))
        for n in range(25)
    ]
    passages += [generate_text(99, window), generate_text(98, window - 1)]
    texts = [
        "\n".join([*rng.choices(passages, k=4), generate_text(-n, n % 3)])
        for n in range(120)
    ]
    texts += [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        *texts[:10],
        f"{generate_text(97, 60)} {generate_text(97, 60)}",
    ]
    rng.shuffle(texts)
    rows = [
        *enumerate(texts, -5),
        (None, texts[3]),
        (None, generate_text(96, 70)),
        (None, generate_text(96, 70)),
    ]
    rows += [
        (500, generate_text(95, 70)),
        (500, generate_text(95, 70)),
        (500, generate_text(95, 80)),
        (501, generate_text(95, 90)),
    ]
    with configured(scattered, {"spark.sql.execution.arrow.maxRecordsPerBatch": "9"}):
        actual = normalize_rows(
            remove_repeated_passages(documents(scattered, rows), window).drop("text")
        )
    assert Counter(actual) == brute_force(rows, window)


def test_long_texts_are_not_truncated(spark):
    long_text = generate_text(1, 100_000)
    rows = [
        (1, f"{long_text} {generate_text(2, 13)}"),
        (2, f"{generate_text(2, 13)} new"),
        (3, f"fresh {long_text}"),
    ]
    actual = normalize_rows(
        remove_repeated_passages(documents(spark, rows), 13).drop("text")
    )
    assert actual[1:] == [(2, 14, 13, "new"), (3, 100_001, 100_000, "fresh")]
