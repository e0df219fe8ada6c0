"""Tests for weighted shard assignment and minimal data movement on rebalancing."""

from __future__ import annotations

from collections import Counter
from dataclasses import replace

import pytest
from pyspark.sql.functions import col

from cliplake.llm.sharding import Shard, ShardTree, assign_shards
from tests.llm.corpus import documents
from tests.support import normalize_rows

pytestmark = pytest.mark.side_by_side

TREE = ShardTree.regular(regions=3, racks=2, shards=2)
NUM_KEYS = 30_000


def moves(spark, before: ShardTree, after: ShardTree) -> Counter:
    shard_cols = [
        tree.shard_of(col("id")).alias(name)
        for name, tree in (("a", before), ("b", after))
    ]
    return Counter(normalize_rows(spark.range(NUM_KEYS).select(*shard_cols)))


def test_increasing_shard_weight_moves_keys_only_into_its_subtrees(spark):
    reweighted_tree = ShardTree((replace(TREE.shards[0], weight=4.0), *TREE.shards[1:]))
    move_counts = moves(spark, TREE, reweighted_tree)
    for shard in reweighted_tree.shards:
        fraction = (
            sum(n for (_, dst), n in move_counts.items() if dst == shard.number)
            / NUM_KEYS
        )
        assert fraction == pytest.approx(shard.weight / 15, rel=0.08)
    for src, dst in move_counts:
        assert src // 4 == dst // 4 or dst // 4 == 0
        assert (
            src == dst or dst < 4 and (src >= 4 or dst < 2) and (src >= 2 or dst == 0)
        )


def test_expansion_moves_proportional_share_of_keys_only_to_new_shard(spark):
    tree = TREE.expanded()
    move_counts = {
        (src, dst): n
        for (src, dst), n in moves(spark, tree, tree.expanded()).items()
        if src != dst
    }
    assert {dst for _, dst in move_counts} == {13}
    assert sum(move_counts.values()) / NUM_KEYS == pytest.approx(1 / 14, rel=0.08)


def test_slots_are_contiguous_and_independent_of_partitioning(spark, scattered):
    rows = [(n, "same") for n in range(900)] + [
        (7, "same"),
        (None, None),
        (None, "x" * 10**6),
    ] * 3
    rows += [(None, None)] * 2000
    assignments = normalize_rows(
        assign_shards(documents(spark, rows), TREE).drop("text")
    )
    assert assignments == normalize_rows(
        assign_shards(documents(scattered, rows[::-1]), TREE).drop("text")
    )
    assert len(assignments) == len(rows)
    assert len({(doc_id, shard) for doc_id, shard, _ in assignments}) == 901
    for shard_number in range(12):
        slots = sorted(slot for _, shard, slot in assignments if shard == shard_number)
        assert slots == list(range(len(slots)))


@pytest.mark.parametrize(
    "shards", [(), (Shard(0, "r", "k", 0),), (Shard(0, "r", "k"),) * 2]
)
def test_rejects_invalid_shard_trees(shards):
    with pytest.raises(ValueError):
        ShardTree(shards)
