"""Traverse linked lists that are stored as rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_contains,
    col,
    collect_list,
    count,
    count_if,
    element_at,
    map_from_entries,
    map_keys,
    posexplode,
    struct,
    try_element_at,
    when,
)

from cliplake.operators.combine import lookup_join
from cliplake.storage import release_materialized, materialize_with_metrics

SHORT_CHAIN_THRESHOLD = 128


def traverse_chains(
    links: DataFrame,
    start_nodes: DataFrame,
    short_chain_threshold: int = SHORT_CHAIN_THRESHOLD,
) -> DataFrame:
    """Return the nodes reachable from each chain's start, as ``chain, node, step, payload``.

    ``links`` has one row per ``chain`` and ``node``, with the ``next`` node or null and any
    ``payload``. ``start_nodes`` has one row per ``chain`` with its ``start`` node and that node's
    ``step``. Traversal stops at a missing or already visited node.

    Chains of up to ``short_chain_threshold`` nodes are traversed within one row. Longer ones stay
    distributed and are resolved by pointer doubling in O(log n) iterations for n nodes.
    """
    chain_sizes = (
        links.groupBy("chain").agg(count("*").alias("size")).join(start_nodes, "chain")
    )
    links_with_size, metrics = materialize_with_metrics(
        lookup_join(links, chain_sizes, "chain"), "links", longest=F.max("size")
    )
    reachable = _traverse_in_row(
        links_with_size.filter(col("size") <= short_chain_threshold)
    )
    if (metrics["longest"] or 0) > short_chain_threshold:
        reachable = reachable.unionByName(
            _traverse_by_pointer_doubling(
                links_with_size.filter(col("size") > short_chain_threshold)
            )
        )
    return reachable


def _traverse_in_row(links: DataFrame) -> DataFrame:
    entries = collect_list(struct("node", struct("next", "payload")))
    chains = links.groupBy("chain", "start", "step").agg(
        map_from_entries(entries).alias("nodes")
    )

    def extend_path(path: Column, _: Column) -> Column:
        next_node = try_element_at("nodes", element_at(path, -1))["next"]
        is_unvisited = next_node.isNotNull() & ~array_contains(path, next_node)
        return when(is_unvisited, array_append(path, next_node)).otherwise(path)

    path = aggregate(map_keys("nodes"), array("start"), extend_path)
    return (
        chains.select("chain", "step", "nodes", posexplode(path).alias("hops", "node"))
        .withColumn("link", try_element_at("nodes", col("node")))
        .filter("link IS NOT NULL")
        .selectExpr("chain", "node", "step + hops AS step", "link.payload")
    )


def _traverse_by_pointer_doubling(links: DataFrame) -> DataFrame:
    """Traverse chains by doubling the distance each pointer spans on every iteration.

    At the start of an iteration, nodes fewer than ``stride`` hops from the start have a ``step``,
    and every node's ``next`` points ``stride`` hops ahead.
    """
    initial_step = when(col("node") == col("start"), col("step"))
    nodes = links.select("chain", "node", "payload", "next", initial_step.alias("step"))
    stride = 1
    while True:
        frontier = (
            nodes.filter("step IS NOT NULL AND next IS NOT NULL")
            .groupBy("chain", col("next").alias("node"))
            .agg((F.min("step") + stride).alias("arrival"))
        )
        successors = nodes.selectExpr("chain", "node AS next", "next AS after_next")
        updated_nodes = (
            lookup_join(nodes, successors, ["chain", "next"], "left")
            .join(frontier, ["chain", "node"], "left")
            .selectExpr(
                "chain",
                "node",
                "payload",
                "after_next AS next",
                "coalesce(step, arrival) AS step",
                "step IS NULL AND arrival IS NOT NULL AS is_new",
            )
        )
        prev_nodes = nodes
        nodes, metrics = materialize_with_metrics(
            updated_nodes, "links", new=count_if("is_new")
        )
        release_materialized(prev_nodes)
        if metrics["new"] < stride:
            return nodes.filter("step IS NOT NULL").select(
                "chain", "node", "step", "payload"
            )
        stride *= 2
