"""Test greedy string tiling against a naive reference implementation."""

from __future__ import annotations

import re

import pytest
from hypothesis import given
from hypothesis import strategies as st

from cliplake.llm.decontamination import (
    TilingConfig,
    drop_contaminated,
    flag_contaminated,
    find_greedy_tiles,
)
from cliplake.llm.hashing import hash_words
from tests.llm.corpus import EDGE_CASE_TEXTS, index_by_doc_id, documents, generate_text
from tests.support import make_df

pytestmark = pytest.mark.side_by_side


def reference_greedy_tiling(
    text: list[str], item: list[str], min_length: int
) -> list[tuple[int, int, int]]:
    text, item, tiles = [*text, "end of text"], [*item, "end of item"], []
    while True:
        best = (0, 0, 0)
        for item_start, token in enumerate(item):
            for text_start in (
                i for i, text_token in enumerate(text) if text_token == token
            ):
                length = next(
                    n
                    for n in range(len(item))
                    if text[text_start + n] != item[item_start + n]
                )
                best = max(
                    best, (text_start, item_start, length), key=lambda tile: tile[2]
                )
        text_start, item_start, length = best
        if length < min_length:
            return tiles
        tiles.append(best)
        text[text_start : text_start + length] = ["marked here"] * length
        item[item_start : item_start + length] = ["marked there"] * length


def benchmark(spark, items):
    return make_df(spark, "item_id bigint, text string", items)


@given(st.text("abc", max_size=25), st.text("abc", max_size=15), st.integers(1, 4))
def test_greedy_tiling_matches_reference(text, item, min_length):
    tiles = find_greedy_tiles(
        hash_words(list(text)), hash_words(list(item)), min_length
    )
    assert tiles == reference_greedy_tiling(list(text), list(item), min_length)


def test_flags_reordered_and_reformatted_passages(scattered):
    a, b, c, d = (generate_text(seed, 8) for seed in range(4))
    item = f"{a} {b} {c} {d}"
    texts = [
        f"{generate_text(10, 150_000)} {item}",
        f"{d} {generate_text(11, 9)} {b}. {generate_text(12, 3)} {a} {c}",
        item.upper().replace(" ", " — "),
        f"{a} {generate_text(13, 30)} {c}",
        f"{a} {generate_text(14, 30)} {a} {a}",
        generate_text(15, 12),
        *EDGE_CASE_TEXTS,
    ]
    edge_case_items = [(1, None), (2, "one"), (None, generate_text(15, 9))]
    benchmark_df = benchmark(scattered, [(7, item), (4, item), *edge_case_items])
    docs = documents(scattered, texts)
    results = index_by_doc_id(flag_contaminated(docs, benchmark_df))
    flagged = {
        n: (r["item_id"], r["coverage"])
        for n, r in results.items()
        if r["contaminated"]
    }
    assert flagged == {
        0: (4, 1.0),
        1: (4, 1.0),
        2: (4, 1.0),
        3: (4, 0.5),
        5: (None, 1.0),
    }
    assert results[0]["tiles"] == [{"start": 150_000, "item_start": 0, "length": 32}]
    assert [tile["item_start"] for tile in results[1]["tiles"]] == [24, 8, 0, 16]
    assert set(index_by_doc_id(drop_contaminated(docs, benchmark_df))) == set(
        results
    ) - set(flagged)


@pytest.mark.parametrize("common_seed_items", [1, 1000])
def test_candidate_generation_has_no_false_negatives(spark, common_seed_items):
    template = "which of the following is true"
    items = [(n, f"{template} {generate_text(n, 2 + n, 3)}") for n in range(14)]
    texts = [f"{template * (n % 2)} {generate_text(100 + n, n, 3)}" for n in range(40)]
    config = TilingConfig(min_coverage=0.7, common_seed_items=common_seed_items)
    results = index_by_doc_id(
        flag_contaminated(documents(spark, texts), benchmark(spark, items), config)
    )
    for doc_id, text in enumerate(texts):
        coverages = [
            sum(n for *_, n in reference_greedy_tiling(text.split(), tokens, 4))
            / len(tokens)
            for tokens in (re.findall(r"\w+", item) for _, item in items)
        ]
        flagged_coverages = [coverage for coverage in coverages if coverage >= 0.7]
        assert results[doc_id]["n_items"] == len(flagged_coverages)
        assert results[doc_id]["coverage"] == max(flagged_coverages, default=0)


def test_empty_benchmark_drops_no_documents(spark):
    assert (
        drop_contaminated(
            documents(spark, [generate_text(1, 50)]), benchmark(spark, [])
        ).count()
        == 1
    )
