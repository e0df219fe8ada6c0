"""Shard documents by weighted rendezvous hashing over a tree of regions, racks and shards.

At each level, every child is scored with an exponential draw seeded by the document id and the
child's name, divided by its weight, and the lowest score is selected. Each child thus receives a
share of its parent's documents proportional to its weight, and scores never depend on siblings.
Changing a weight moves documents only into or out of the affected subtrees, never between others.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    broadcast,
    col,
    count,
    get,
    lit,
    monotonically_increasing_id,
    shiftright,
    struct,
    transform,
    xxhash64,
)

from cliplake.llm.frames import exponential_draw, text_or_empty
from cliplake.operators.combine import union_by_name
from cliplake.operators.sequences import OrderedGroups
from cliplake.session import get_shuffle_partitions
from cliplake.storage import materialize

_LEVELS = ("region", "rack", "number")
_BLOCK_KEY = ["shard", "block"]
_SMALL_BLOCK_ROWS = 1000


@dataclass(frozen=True)
class Shard:
    """A leaf of the shard tree. A rack's or region's weight is the sum of its shard weights."""

    number: int
    region: str
    rack: str
    weight: float = 1.0


@dataclass(frozen=True)
class ShardTree:
    """The topology of shards across regions and racks. Shard order does not matter."""

    shards: tuple[Shard, ...]

    def __post_init__(self) -> None:
        if len({shard.number for shard in self.shards}) != len(self.shards):
            raise ValueError("Every shard needs a number of its own")
        if not self.shards or min(shard.weight for shard in self.shards) <= 0:
            raise ValueError("A tree needs shards, each with a weight above 0")

    @classmethod
    def regular(cls, regions: int, racks: int, shards: int) -> ShardTree:
        """Build a balanced tree with ``racks`` per region and ``shards`` per rack.

        Shards have equal weights and are numbered from 0.
        """
        return cls(
            tuple(
                Shard(
                    n, f"region-{n // (racks * shards)}", f"rack-{n // shards % racks}"
                )
                for n in range(regions * racks * shards)
            )
        )

    def expanded(self, weight: float = 1.0) -> ShardTree:
        """Return a tree with an extra shard in a new region, so documents move only to that shard.

        Adding it to an existing rack would also move documents to other shards in that region.
        """
        number = max(shard.number for shard in self.shards) + 1
        return ShardTree(
            (*self.shards, Shard(number, f"expansion-{number}", "rack-0", weight))
        )

    def shard_of(self, key: Column) -> Column:
        """Return the shard number for ``key``. Null is treated like any other key."""

        def select_child(children: Column) -> Column:
            draws = transform(
                children,
                lambda child: exponential_draw(key, child["name"]) / child["weight"],
            )
            indexed_draws = transform(
                draws, lambda draw, i: struct(draw, i.alias("at"))
            )
            return get(children, array_min(indexed_draws)["at"])["below"]

        node = _build_subtree(self.shards, 0)
        for _ in _LEVELS:
            node = transform(array(node), select_child)[0]
        return node


def assign_shards(
    docs: DataFrame, tree: ShardTree, columns: Sequence[str] = ("*",)
) -> DataFrame:
    """Add ``shard`` and ``slot`` columns. The shard depends only on ``doc_id`` and the tree.

    Slots are consecutive from 0 within each shard, in a deterministic pseudorandom order. A first
    pass counts the rows in each block of that order, so shards are numbered in parallel and rows
    are shuffled once; ``docs`` must return the same rows in both passes. Only the selected
    ``columns`` are shuffled and kept.

    Rows with duplicate or null ids share a shard but get distinct slots, and heavily duplicated
    rows are still spread across tasks. The text may be null, and existing ``shard`` and ``slot``
    columns are replaced. Empty input returns no rows.
    """
    n_partitions = get_shuffle_partitions(docs.sparkSession)
    block_bits = (8 * n_partitions // len(tree.shards) + 1).bit_length()
    doc_id = col("doc_id").cast("long")
    sharded_df = docs.drop("shard", "slot").select(
        struct(*columns).alias("row"),
        tree.shard_of(doc_id).alias("shard"),
        xxhash64(doc_id, text_or_empty()).alias("draw"),
    )
    sharded_df = sharded_df.withColumn("block", shiftright("draw", 64 - block_bits))

    # Block sizes are safe to broadcast: at most 16 blocks per partition plus two per shard.
    block_sizes_df = materialize(
        sharded_df.groupBy(*_BLOCK_KEY).agg(count("*").alias("size")), "blocks"
    )
    total_rows, max_block_size = block_sizes_df.agg(
        F.sum("size"), F.max("size")
    ).first()
    skew_threshold = max(2 * (total_rows or 0) // n_partitions, _SMALL_BLOCK_ROWS)
    cumulative_size = F.sum("size").over(Window.partitionBy("shard").orderBy("block"))
    sharded_df = sharded_df.join(
        broadcast(block_sizes_df.withColumn("offset", cumulative_size - col("size"))),
        _BLOCK_KEY,
    )

    row_number = F.row_number().over(Window.partitionBy(*_BLOCK_KEY).orderBy("draw"))
    numbered_df = sharded_df.filter(col("size") <= skew_threshold).withColumn(
        "place", row_number
    )
    if (max_block_size or 0) > skew_threshold:
        numbered_df = union_by_name(
            [
                numbered_df,
                _number_skewed_blocks(sharded_df.filter(col("size") > skew_threshold)),
            ]
        )
    return numbered_df.selectExpr("row.*", "shard", "offset + place - 1 AS slot")


def _number_skewed_blocks(skewed_df: DataFrame) -> DataFrame:
    """Number the rows in blocks skewed by duplicates, using a unique row id as the tiebreaker."""
    indexed_df = materialize(
        skewed_df.withColumn("serial", monotonically_increasing_id()), "repeats"
    )
    return (
        OrderedGroups.by(indexed_df, _BLOCK_KEY, ["draw", "serial"])
        .numbered("place")
        .rows
    )


def _build_subtree(shards: Sequence[Shard], depth: int) -> Column:
    """Build the subtree as nested arrays of ``name, weight, below``, with shard numbers as leaves."""
    if depth == len(_LEVELS):
        return lit(shards[0].number)
    children: dict[str, list[Shard]] = {}
    for shard in shards:
        path = "/".join(str(getattr(shard, level)) for level in _LEVELS[: depth + 1])
        children.setdefault(path, []).append(shard)
    return array(
        *[
            struct(
                lit(path).alias("name"),
                lit(float(sum(shard.weight for shard in child_shards))).alias("weight"),
                _build_subtree(child_shards, depth + 1).alias("below"),
            )
            for path, child_shards in sorted(children.items())
        ]
    )
