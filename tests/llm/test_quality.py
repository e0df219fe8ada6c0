"""Tests for suffix-array quality metrics against brute-force n-gram counts."""

from __future__ import annotations

from collections import Counter

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from cliplake.llm.quality import (
    QualityRules,
    build_lcp_array,
    drop_low_quality,
    judge_quality,
    find_maximal_repeats,
    build_suffix_array,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    index_by_doc_id,
    documents,
    generate_text,
    split_words,
)

pytestmark = pytest.mark.side_by_side


def count_words_in_repeated_ngrams(words: list[str], width: int) -> int:
    ngrams = [tuple(words[i : i + width]) for i in range(len(words) - width + 1)]
    counts = Counter(ngrams)
    starts = [i for i, ngram in enumerate(ngrams) if counts[ngram] > 1]
    return len({start + offset for start in starts for offset in range(width)})


@given(st.text("abc", max_size=30))
def test_maximal_repeats_match_brute_force(text):
    tokens = np.array([text.index(char) for char in text], np.int64)
    suffix_array = build_suffix_array(tokens)
    assert suffix_array.tolist() == sorted(
        range(len(text)), key=lambda i: tokens[i:].tolist()
    )

    padded, expected = f"^{text}$", []
    for substring in {
        text[a:b] for a in range(len(text)) for b in range(a + 3, len(text) + 1)
    }:
        starts = [i for i in range(len(padded)) if padded.startswith(substring, i)]
        if all(
            len({padded[i + offset] for i in starts}) > 1
            for offset in (-1, len(substring))
        ):
            expected.append(substring)
    repeats = find_maximal_repeats(
        tokens, suffix_array, build_lcp_array(tokens, suffix_array, 3), 3
    )
    assert sorted(text[starts[0] : starts[0] + n] for n, starts in repeats) == sorted(
        expected
    )


def test_quality_metrics_match_brute_force(spark):
    texts = [*EDGE_CASE_TEXTS, "a #b\n \na #b\n \na #b \n$%&", "x x x x"]
    texts += [generate_text(seed, 20 * seed, 2 + seed % 4) for seed in range(25)]
    metrics = index_by_doc_id(judge_quality(documents(spark, texts)))
    for doc_id, text in enumerate(texts):
        words, row = split_words(text), metrics[doc_id]
        lines = [line for line in (text or "").split("\n") if split_words(line)]
        assert row["n_words"] == len(words)
        assert row["word_chars"] == sum(map(len, words))
        assert row["n_symbols"] == sum(char in "#*$%&|<>" for char in text or "")
        assert row["n_dup_lines"] == len(lines) - len(set(lines))
        assert row["n_repeat_words"] == count_words_in_repeated_ngrams(words, 3)
        assert row["n_covered_words"] == count_words_in_repeated_ngrams(words, 8)
        assert not count_words_in_repeated_ngrams(
            words, max(row["longest_repeat"] + 1, 8)
        )
        assert not row["longest_repeat"] or count_words_in_repeated_ngrams(
            words, row["longest_repeat"]
        )
        assert row["base_failed"] == (
            len(words) < 50 or 2 * row["n_repeat_words"] > len(words)
        )


def test_each_threshold_rejects_documents_independently(spark):
    texts = [
        generate_text(1, 50),
        generate_text(2, 49),
        f"{generate_text(3, 20)} {generate_text(4, 60)} {generate_text(3, 20)}",
        f"{generate_text(5, 201)} {generate_text(6, 3000)} {generate_text(5, 201)}",
        f"{generate_text(5, 200)} {generate_text(6, 3000)} {generate_text(5, 200)}",
    ]
    docs_df = documents(spark, texts)
    assert {
        doc_id
        for doc_id, row in index_by_doc_id(judge_quality(docs_df)).items()
        if row["base_failed"]
    } == {1}
    assert set(index_by_doc_id(drop_low_quality(docs_df))) == {0, 4}
    assert set(
        index_by_doc_id(
            drop_low_quality(docs_df, QualityRules(max_covered_fraction=0.4))
        )
    ) == {0, 2, 4}


def test_long_texts_are_not_truncated(spark):
    texts = [
        "again " * 200_000,
        f"{generate_text(1, 300)} {generate_text(2, 200_000)} {generate_text(1, 300)}",
    ]
    metrics = index_by_doc_id(judge_quality(documents(spark, texts)))
    assert (metrics[0]["longest_repeat"], metrics[0]["n_covered_words"]) == (
        199_999,
        200_000,
    )
    assert (metrics[1]["longest_repeat"], metrics[1]["n_repeats"]) == (300, 1)
