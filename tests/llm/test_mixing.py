"""Test mixture targets against an iterative reference allocation, and check sampling guarantees."""

from __future__ import annotations

import random
from collections import Counter

import pytest
from pyspark.sql.functions import col

from cliplake.llm.mixing import MixtureConfig, mix, plan_mix
from tests.llm.corpus import index_by_doc_id, generate_text, split_words
from tests.support import make_df

pytestmark = pytest.mark.side_by_side

COLUMNS = "doc_id bigint, text string, source string"


def reference_budget_allocation(
    sizes: dict, weights: dict, budget: float, max_epochs: float
) -> dict:
    capped = {}
    while True:
        uncapped = {
            source: weight for source, weight in weights.items() if source not in capped
        }
        remaining = budget * sum(sizes.values()) - sum(capped.values())
        shares = {
            source: remaining * weight / sum(uncapped.values())
            for source, weight in uncapped.items()
        }
        newly_capped = {
            s: max_epochs * sizes[s]
            for s, share in shares.items()
            if share > max_epochs * sizes[s]
        }
        if not newly_capped:
            return shares | capped
        capped |= newly_capped


def test_sampled_sizes_approximate_reallocated_targets(spark, scattered):
    rng = random.Random(1)
    counts = {"": 40, "B": 300, "a": 3, "b": 90, "c": 1, "é": 25, "😀": 60, None: 70}
    sources = [source for source, count in counts.items() for _ in range(count)]
    rows = [
        (n, None if source == "c" else generate_text(n, rng.randrange(60)), source)
        for n, source in enumerate(sources)
    ]
    mixture = MixtureConfig((3, 1, 2), budget=1.5, max_epochs=2)
    plan = index_by_doc_id(
        plan_mix(make_df(scattered, COLUMNS, rows).repartition(4), mixture)
    )

    sizes = {
        s: sum(
            len(split_words(text)) for _, text, row_source in rows if row_source == s
        )
        for s in counts
    }
    targets = reference_budget_allocation(
        sizes, dict(zip(counts, [3, 1, 2] * 3)), 1.5, 2
    )
    for source, target in targets.items():
        source_rows = [row for row in plan.values() if row["source"] == source]
        assert {row["source_size"] for row in source_rows} == {sizes[source]}
        assert source_rows[0]["target"] == pytest.approx(target)
        assert abs(sum(row["taken"] for row in source_rows) - target) <= 30
        epochs = target // max(sizes[source], 1)
        assert {row["copies"] for row in source_rows} <= {epochs, min(epochs + 1, 2)}

    mixed_rows = mix(make_df(spark, COLUMNS, rows[::-1]), mixture).collect()
    planned_copies = Counter({doc_id: row["copies"] for doc_id, row in plan.items()})
    assert Counter(row.doc_id for row in mixed_rows) == planned_copies


def test_sampling_is_weighted_by_quality(spark):
    quality_scores = [4.0, 1.0, None, 0.0, float("nan"), -1.0]
    rows = [
        (n, "word", "web" if n < 6000 else "other", quality_scores[n % 6])
        for n in range(6100)
    ]
    docs = make_df(spark, f"{COLUMNS}, grade double", rows)
    mixture = MixtureConfig({"web": 1}, budget=300 / 6100, quality=lambda: col("grade"))
    sample_counts = Counter(
        (row.source, row.grade) for row in mix(docs, mixture).collect()
    )
    assert set(sample_counts) == {("web", 4.0), ("web", 1.0)}
    assert sample_counts.total() == 300
    assert 2.7 < sample_counts["web", 4.0] / sample_counts["web", 1.0] < 5


def test_rejects_negative_weights():
    with pytest.raises(ValueError):
        MixtureConfig((1, -1))
