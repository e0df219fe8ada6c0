"""Tests for SimHash near-duplicate grouping against brute-force pairwise comparison."""

from __future__ import annotations

import random
from itertools import combinations

import pytest
import xxhash

from cliplake.llm.simhash import (
    PIVOTS,
    drop_near_duplicates,
    near_duplicate_groups,
    find_spanning_edges,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    index_by_doc_id,
    documents,
    lower_ascii,
    generate_text,
    split_words,
)
from tests.support import make_df, normalize_rows

pytestmark = pytest.mark.side_by_side


def simhash(text: str | None) -> int:
    words = split_words(lower_ascii(text))
    shingles = [
        " ".join(words[i : i + 3]) for i in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [xxhash.xxh64_intdigest(shingle.encode(), seed=42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def find_connected_components(nodes, edges) -> dict:
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            merged = components[a] | components[b]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def hamming_distance(a: int, b: int) -> int:
    return ((a ^ b) % 2**64).bit_count()


def test_pivots_distinguish_all_values_in_a_zone():
    distances = [
        [hamming_distance(value, pivot) for pivot in PIVOTS[:4]] for value in range(16)
    ]
    assert len({tuple(d - row[0] for d in row) for row in distances}) == 16


def test_near_duplicate_groups_match_brute_force(scattered):
    texts = [*EDGE_CASE_TEXTS, "ONE", generate_text(0, 70_000)]
    for seed in range(6):
        texts += [
            f"{generate_text(seed, 600)} {generate_text(seed + n, n)}"
            for n in (0, 0, 1, 2, 3, 5, 9, 300)
        ]
    fingerprints = [simhash(text) for text in texts]
    pairs = combinations(range(len(texts)), 2)
    similar_pairs = [
        (a, b)
        for a, b in pairs
        if hamming_distance(fingerprints[a], fingerprints[b]) <= 3
    ]
    assert any(fingerprints[a] != fingerprints[b] for a, b in similar_pairs)

    actual = index_by_doc_id(near_duplicate_groups(documents(scattered, texts)))
    assert [
        actual[doc_id]["fingerprint"] % 2**64 for doc_id in range(len(texts))
    ] == fingerprints
    expected = find_connected_components(range(len(texts)), similar_pairs)
    assert {doc_id: row["component_id"] for doc_id, row in actual.items()} == expected


@pytest.mark.parametrize(
    ("radius", "cell_rows"), [(3, 1024), (3, 12), (1, 30), (0, 1024)]
)
def test_skewed_cells_preserve_connected_components(spark, radius, cell_rows):
    rng = random.Random(radius)
    base_fingerprint = rng.getrandbits(64)
    bit_flips = [rng.sample(range(64), rng.randint(1, 5)) for _ in range(500)]
    fingerprints = {
        (base_fingerprint ^ sum(1 << bit for bit in bits)) - 2**63 for bits in bit_flips
    }
    similar_pairs = [
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if hamming_distance(a, b) <= radius
    ]

    df = make_df(spark, "fingerprint bigint", [(value,) for value in fingerprints])
    edges = normalize_rows(find_spanning_edges(df, radius, cell_rows))
    assert find_connected_components(fingerprints, edges) == find_connected_components(
        fingerprints, similar_pairs
    )


def test_deduplication_keeps_exactly_one_row_per_group(spark):
    a, b, c, d = (generate_text(seed, 80) for seed in range(4))
    rows = [
        (5, a),
        (5, a),
        (7, a.upper()),
        (None, a),
        (None, b),
        (None, b),
        (9, c),
        (9, d),
    ]
    deduplicated_df = drop_near_duplicates(
        documents(spark, [*rows, (2, None), (3, "")])
    )
    expected = [(5, a), (None, b), (9, c), (9, d), (2, None)]
    assert sorted(normalize_rows(deduplicated_df), key=repr) == sorted(
        expected, key=repr
    )
