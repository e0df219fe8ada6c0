"""Compare the generic operators with brute-force implementations on skewed data."""

from __future__ import annotations

import random
from collections import Counter, defaultdict
from itertools import combinations, groupby, pairwise

import pytest
from pyspark.sql.functions import (
    col,
    desc,
    expr,
    input_file_name,
    lit,
    spark_partition_id,
)

from cliplake.operators.chains import traverse_chains
from cliplake.operators.combine import (
    find_existing_keys,
    lookup_join,
    prefilter_if_large,
)
from cliplake.operators.cover import greedy_set_cover
from cliplake.operators.graphs import connected_components, page_rank
from cliplake.operators.meetings import (
    find_candidate_cooccurrences,
    find_repeated_cooccurrences,
)
from cliplake.operators.sequences import (
    OrderedGroups,
    top_rows,
    top_per_group,
    compute_order_statistics,
)
from cliplake.operators.sessions import sessionize, aggregate_time_slots
from tests import brute_force
from tests.support import configured, make_df, get_physical_plan


def collect_row_set(df) -> set[tuple]:
    rows = [tuple(row) for row in df.collect()]
    assert len(rows) == len(set(rows))
    return set(rows)


def test_lookup_join_splits_hot_key_unlike_plain_join(scattered):
    df = scattered.range(0, 60_000, numPartitions=12).selectExpr(
        "if(id % 3 = 0, 0, id) key", "id"
    )
    counts_df = df.groupBy("key").count()

    def count_hot_key_tasks(joined_df) -> int:
        tasks = joined_df.select(
            "key", "id", "count", spark_partition_id().alias("task")
        ).toPandas()
        return tasks[tasks.key == 0].task.nunique()

    skew_conf = {
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
        "spark.sql.shuffle.partitions": "50",
    }
    with configured(scattered, skew_conf):
        assert count_hot_key_tasks(df.join(counts_df, "key")) == 1
        assert count_hot_key_tasks(lookup_join(df, counts_df, "key")) >= 6


@pytest.mark.parametrize(
    ("size", "means"), [(10, "Filter"), (2000, "BroadcastHashJoin")]
)
def test_prefilter_applies_only_to_large_history_and_small_batch(spark, size, means):
    history_df = spark.range(5_000_000)
    batch_df = spark.range(5 - size, 5)
    assert collect_row_set(prefilter_if_large(history_df, batch_df, "id")) == {
        (n,) for n in range(5)
    }
    assert means in get_physical_plan(prefilter_if_large(history_df, batch_df, "id"))
    assert prefilter_if_large(history_df, batch_df, "id", max_rows=9) is history_df
    assert prefilter_if_large(batch_df, batch_df, "id") is batch_df


def test_small_batch_filters_history_before_shuffle(spark):
    history_df = spark.range(10**12).selectExpr("id % 7 AS id")
    plan = get_physical_plan(find_existing_keys(history_df, spark.range(3), "id"))
    assert plan.index("Exchange") < plan.index("BroadcastHashJoin LeftSemi")


def test_ordered_groups_propagate_values_across_blocks(scattered):
    rng = random.Random(1)
    rows = [
        (rng.choice(["hot"] * 8 + ["a", "z", None]), n, rng.choice([None] * 30 + [n]))
        for n in rng.sample(range(10_000), 600)
    ]
    ordered = OrderedGroups.by(
        make_df(scattered, "key string, n int, mark int", rows), ["key"], [desc("n")]
    )
    assert (
        ordered.rows.where("key = 'hot'").select(input_file_name()).distinct().count()
        > 2
    )

    expected = set()
    for _, group in groupby(
        sorted(rows, key=lambda r: (str(r[0]), -r[1])), lambda r: r[0]
    ):
        total, last_mark = 0, None
        for row_number, (key, n, mark) in enumerate(group, start=1):
            total += n
            expected.add((key, n, mark, row_number, total, last_mark))
            last_mark = last_mark if mark is None else mark
    result = ordered.numbered("place").running_sums(total=col("n"))
    assert (
        collect_row_set(result.last_before("last_mark", col("mark")).rows) == expected
    )


@pytest.mark.parametrize("n", [3, 1200])
def test_top_per_group_with_small_and_large_limits(scattered, n):
    df = scattered.range(3000).selectExpr("id < 2900 AS hot", "id")
    actual = collect_row_set(top_per_group(df, ["hot"], [desc("id")], n))
    hot_key_rows = {(True, 2900 - rank, rank) for rank in range(1, n + 1)}
    assert actual == hot_key_rows | {
        (False, 3000 - rank, rank) for rank in range(1, min(n, 100) + 1)
    }


def test_top_rows_rejects_negative_limit(spark):
    with pytest.raises(ValueError, match="negative"):
        top_rows(spark.range(3), ["id"], -1)


def test_order_statistics_are_exact(scattered):
    rng = random.Random(2)
    values = sorted(rng.randrange(-50, 400) for _ in range(1001))
    histogram = [("k", *entry) for entry in Counter(values).items()]
    ranks = {"least": lit(1), "median": expr("(n + 1) div 2"), "most": col("n")}
    df = make_df(scattered, "key string, value int, frequency bigint", histogram)
    assert collect_row_set(compute_order_statistics(df, ["key"], ranks)) == {
        ("k", *values[::500])
    }


def test_sessionize_splits_only_when_gap_is_exceeded(spark):
    seconds = [-10, 0, 0, 10, 21, 31, 32, 100]
    events_df = make_df(
        spark, "key string, second bigint", [("k", second) for second in seconds]
    )
    expected = {("k", -10, 10, 4), ("k", 21, 32, 3), ("k", 100, 100, 1)}
    even_df, odd_df = (
        aggregate_time_slots(events_df.where(f"abs(second) % 2 = {n}"), ["key"], 10)
        for n in (0, 1)
    )
    assert collect_row_set(sessionize(even_df.union(odd_df), ["key"], 10)) == expected


@pytest.mark.parametrize("short_chain", [0, 6, 128])
def test_chain_traversal_stops_at_missing_nodes_and_cycles_for_each_strategy(
    spark, short_chain
):
    rng = random.Random(3)
    chains = {
        f"random{c}": {n: rng.randrange(10) for n in range(rng.randrange(9))}
        for c in range(30)
    }
    chains |= {
        f"line{size}": {n: n + 1 for n in range(size)} for size in (1, 2, 16, 17, 40)
    }
    chains |= {
        "lasso": {n: n + 1 for n in range(20)} | {20: 7},
        "headless": {1: 2, 2: None},
    }
    expected = set()
    for name, chain in chains.items():
        node, visited = 0, []
        while node in chain and node not in visited:
            expected.add((name, node, 5 + len(visited), -node))
            visited.append(node)
            node = chain[node]
    links = [
        (name, *link, -link[0])
        for name, chain in chains.items()
        for link in chain.items()
    ]
    reached_df = traverse_chains(
        make_df(spark, "chain string, node int, next int, payload int", links),
        make_df(
            spark,
            "chain string, start int, step int",
            [(name, 0, 5) for name in chains],
        ),
        short_chain,
    )
    assert collect_row_set(reached_df) == expected


def test_connected_components_with_long_path_hub_and_random_edges(spark):
    rng = random.Random(4)
    edges = [
        *pairwise(rng.sample(range(300), 300)),
        *[(999, n) for n in range(700, 900)],
        (5000, 5000),
    ]
    edges += [
        (rng.randrange(1000, 1200), rng.randrange(1000, 1200)) for _ in range(110)
    ]
    components: list[set] = []
    for edge in (set(edge) for edge in edges if len(set(edge)) == 2):
        overlapping = [nodes for nodes in components if nodes & edge]
        components = [nodes for nodes in components if not nodes & edge] + [
            edge.union(*overlapping)
        ]
    expected = {
        (node, min(nodes), len(nodes)) for nodes in components for node in nodes
    }
    assert (
        collect_row_set(
            connected_components(make_df(spark, "a int, b int", edges + edges[:9]))
        )
        == expected
    )


@pytest.mark.parametrize("iterations", [0, 1, 7])
def test_page_rank_with_hub_source_and_dangling_nodes(scattered, iterations):
    rng = random.Random(5)
    weights = Counter(
        (rng.randrange(25), rng.choice([7, rng.randrange(5, 40)])) for _ in range(120)
    )
    edges_df = make_df(
        scattered,
        "source int, target int, weight bigint",
        [(*e, w) for e, w in weights.items()],
    )
    ranks = {
        row.node: row["rank"]
        for row in page_rank(edges_df, iterations, piece_size=2).collect()
    }
    assert ranks == pytest.approx(brute_force.page_rank(weights, iterations), rel=1e-10)


@pytest.mark.parametrize("set_count", [5, 90])
def test_greedy_set_cover_matches_reference_implementation(spark, set_count):
    rng = random.Random(set_count)
    names = [str(n) for n in range(set_count)]
    elements = [
        tuple(sorted(rng.sample(names, rng.choice([1, 1, 2, 4])))) for _ in range(400)
    ]
    groups_df = make_df(
        spark, "sets array<string>, weight bigint", Counter(elements).items()
    )
    sets = {
        name: {n for n, memberships in enumerate(elements) if name in memberships}
        for name in names
    }
    assert greedy_set_cover(groups_df) == brute_force.greedy_cover(sets)


@pytest.mark.parametrize(("crowd", "tile_size"), [(1, 256), (9, 2), (1000, 256)])
def test_repeated_cooccurrences_match_all_pairs_comparison(scattered, crowd, tile_size):
    rng = random.Random(6)
    places = ["viral"] * 4 + ["busy"] * 2 + list("abcdef")
    events = [
        (rng.choice(places), rng.randrange(45), rng.randrange(-200, 500))
        for _ in range(350)
    ]
    cooccurrences = defaultdict(list)
    for (place_a, actor_a, time_a), (place_b, actor_b, time_b) in combinations(
        events, 2
    ):
        if place_a == place_b and actor_a != actor_b and abs(time_a - time_b) <= 60:
            cooccurrences[min(actor_a, actor_b), max(actor_a, actor_b)].append(
                (place_a, abs(time_a - time_b))
            )
    pairs = {
        (*pair, len(dict(matches)), min(gap for _, gap in matches))
        for pair, matches in cooccurrences.items()
    }
    events_df = make_df(scattered, "place string, actor int, second bigint", events)
    actual = collect_row_set(
        find_repeated_cooccurrences(events_df, 60, crowd, tile_size)
    )
    assert actual == {pair for pair in pairs if pair[2] >= 2}


def test_cooccurrences_include_hot_key_too_large_to_self_join(spark):
    hot_key_df = spark.range(200_000).selectExpr(
        "'viral' place", "id actor", "id % 60 second"
    )
    sparse_df = spark.range(200_000).selectExpr(
        "string(id % 1000) place", "id actor", "id * 99 second"
    )
    pair_df = make_df(
        spark, "place string, actor bigint, second bigint", [("x", 3, 0), ("x", 65, 30)]
    )
    assert collect_row_set(
        find_repeated_cooccurrences(hot_key_df.union(sparse_df).union(pair_df), 60)
    ) == {(3, 65, 2, 2)}


def test_candidate_pairs_stay_linear_in_actor_count_with_second_hot_key(spark):
    unrelated_df = spark.range(10_000, 15_000).selectExpr(
        "'viral' place", "id actor", "0L second"
    )
    sparse_df = spark.range(2000).selectExpr(
        "'viral' place", "id actor", "id * 100 second"
    )
    dense_df = spark.range(2000).selectExpr(
        "'second' place", "id actor", "id % 60 second"
    )
    events_df = unrelated_df.union(sparse_df).union(dense_df)
    assert find_candidate_cooccurrences(events_df, 60).count() < 5 * 2000
    assert find_repeated_cooccurrences(events_df, 60).isEmpty()
