"""Connected components and PageRank as joins and pre-aggregated sums."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, expr, lit

from cliplake.operators.combine import lookup_join, union_by_name
from cliplake.session import get_shuffle_partitions
from cliplake.storage import (
    cached,
    release_materialized,
    materialize,
    materialize_with_metrics,
)

CHUNK_SIZE = 100_000

_CHUNK_KEYS = ["node", "piece"]


def connected_components(edges: DataFrame) -> DataFrame:
    """Return the connected components of undirected edges ``a, b`` as ``node, component, size``.

    A component is labelled with its minimum node. Nodes with only self-loops are excluded. The
    large-star and small-star steps of Kiveris et al., "Connected Components in MapReduce and
    Beyond" (2014), contract even long paths in few iterations, and never build adjacency lists.
    """
    pairs = edges.filter("a != b").selectExpr(
        "greatest(a, b) AS high", "least(a, b) AS low"
    )
    pairs = materialize(pairs.distinct(), "edges")
    while True:
        neighbourhoods, metrics = materialize_with_metrics(
            _summarize_neighbourhoods(pairs), "nodes", unsettled=count_if("unsettled")
        )
        if not metrics["unsettled"]:
            break
        prev_pairs = pairs
        pairs = materialize(_small_star(_large_star(pairs, neighbourhoods)), "edges")
        release_materialized(prev_pairs, neighbourhoods)
    release_materialized(pairs)
    labels = neighbourhoods.selectExpr("node", "least AS component")
    component_sizes = labels.groupBy("component").agg(count("*").alias("size"))
    return lookup_join(labels, component_sizes, "component")


def _summarize_neighbourhoods(pairs: DataFrame) -> DataFrame:
    """Return the minimum of each node and its neighbours, and whether it violates the star shape."""
    directed_edges = pairs.selectExpr("stack(2, high, low, low, high) AS (node, other)")
    return directed_edges.groupBy("node").agg(
        expr("least(node, min(other)) AS least"),
        expr("min(other) < node AND count(*) > 1 AS unsettled"),
    )


def _large_star(pairs: DataFrame, neighbourhoods: DataFrame) -> DataFrame:
    """Connect every node's larger neighbours to the minimum node in its neighbourhood."""
    min_nodes = neighbourhoods.selectExpr("node AS low", "least")
    return lookup_join(pairs, min_nodes, "low").selectExpr("high", "least AS low")


def _small_star(pairs: DataFrame) -> DataFrame:
    """Connect every node and its smaller neighbours to the minimum node among them."""
    min_nodes = pairs.groupBy("high").agg(F.min("low").alias("least"))
    updated_pairs = lookup_join(pairs, min_nodes, "high").selectExpr(
        "if(low = least, high, low) AS high", "least AS low"
    )
    return updated_pairs.distinct()


def page_rank(
    edges: DataFrame,
    iterations: int,
    damping: float = 0.85,
    piece_size: int = CHUNK_SIZE,
) -> DataFrame:
    """Compute weighted PageRank of ``source, target, weight`` as ``node, incoming, outgoing, rank``.

    Ranks start uniform and always sum to 1: a dangling node distributes its rank among all nodes.
    Each iteration is one job, which also sums the rank propagated along edges. The remaining rank
    is distributed uniformly, so it enters the next iteration as a scalar.

    The edges are partitioned once and never shuffled again. A node with more than ``piece_size``
    outgoing edges has them split into chunks, and its rank is replicated to each chunk.
    """
    edges = materialize(edges, "edges")
    endpoints = edges.selectExpr(
        "stack(2, source, 0L, weight, target, weight, 0L) AS (node, i, o)"
    )
    degrees = endpoints.groupBy("node").agg(
        F.sum("i").alias("incoming"),
        F.sum("o").alias("outgoing"),
        expr(f"count_if(o > 0) div {piece_size} + 1 AS pieces"),
    )
    nodes, metrics = materialize_with_metrics(degrees, "nodes", count=count("*"))
    node_count = max(metrics["count"], 1)
    base_rank = 1 / node_count
    inflows = nodes.selectExpr("node", "pieces", "0D AS inflow").limit(0)
    num_partitions = min(
        get_shuffle_partitions(edges.sparkSession), 2 + edges.count() // piece_size
    )
    with cached(
        _normalise_edge_weights(edges, nodes, num_partitions)
    ) as normalised_edges:
        for _ in range(iterations):
            chunk_inflows = inflows.selectExpr(
                "node", "explode(sequence(1, pieces)) piece", "inflow"
            )
            contribution = (
                (coalesce("inflow", lit(0.0)) + base_rank) * col("share") * damping
            )
            updated_inflows = (
                normalised_edges.join(chunk_inflows, _CHUNK_KEYS, "left")
                .groupBy(col("target").alias("node"), "pieces")
                .agg(F.sum(contribution).alias("inflow"))
            )
            prev_inflows = inflows
            inflows, metrics = materialize_with_metrics(
                updated_inflows, "ranks", flowed=F.sum("inflow")
            )
            release_materialized(prev_inflows)
            base_rank = (1 - (metrics["flowed"] or 0.0)) / node_count
    release_materialized(edges)
    return (
        union_by_name([nodes, inflows])
        .groupBy("node")
        .agg(
            F.sum("incoming").alias("incoming"),
            F.sum("outgoing").alias("outgoing"),
            (coalesce(F.sum("inflow"), lit(0.0)) + base_rank).alias("rank"),
        )
    )


def _normalise_edge_weights(
    edges: DataFrame, nodes: DataFrame, num_partitions: int
) -> DataFrame:
    """Compute each edge's ``share`` of its source's outgoing weight, partitioned by the join keys."""
    sources = nodes.selectExpr("node AS source", "outgoing", "pieces AS source_pieces")
    targets = nodes.selectExpr("node AS target", "pieces")
    normalised_edges = lookup_join(
        lookup_join(edges, sources, "source"), targets, "target"
    ).selectExpr(
        "source AS node",
        "pmod(xxhash64(target), source_pieces) + 1 AS piece",
        "target",
        "pieces",
        "weight / outgoing AS share",
    )
    return normalised_edges.repartition(
        num_partitions, *_CHUNK_KEYS
    ).sortWithinPartitions(*_CHUNK_KEYS)
