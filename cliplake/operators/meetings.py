"""Find repeatedly co-occurring actor pairs without a quadratic self-join on dense cells."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    collect_set,
    count,
    countDistinct,
    explode,
    expr,
    floor,
    lit,
)

from cliplake.operators.combine import lookup_join, union_by_name
from cliplake.session import get_shuffle_partitions
from cliplake.storage import release_materialized, materialize

DENSE_CELL_THRESHOLD = 32
TILE_SIZE = 256

_CELL_KEYS = ["place", "period"]


def find_repeated_cooccurrences(
    events: DataFrame,
    max_gap: int,
    dense_threshold: int = DENSE_CELL_THRESHOLD,
    tile_size: int = TILE_SIZE,
) -> DataFrame:
    """Return ``actor_a, actor_b, places, closest`` for pairs co-occurring in at least two places.

    ``events`` has columns ``place, actor, second``. Two actors co-occur in a place if they have
    events there at most ``max_gap`` seconds apart; ``closest`` is the pair's minimum gap.
    ``dense_threshold`` and ``tile_size`` tune performance and do not affect the result.
    """
    return (
        find_candidate_cooccurrences(events, max_gap, dense_threshold, tile_size)
        .filter(col("gap") <= max_gap)
        .groupBy("actor_a", "actor_b")
        .agg(countDistinct("place").alias("places"), F.min("gap").alias("closest"))
        .filter("places >= 2")
    )


def find_candidate_cooccurrences(
    events: DataFrame,
    max_gap: int,
    dense_threshold: int = DENSE_CELL_THRESHOLD,
    tile_size: int = TILE_SIZE,
) -> DataFrame:
    """Return ``actor_a, actor_b, place, gap`` candidates for pairs that may co-occur repeatedly.

    Co-occurring events share a *cell*: a place and a time window of twice ``max_gap``. Cells with
    at most ``dense_threshold`` actors are compared pairwise. Denser cells use an extra blocking
    key, ``witness``: a cell in another place that both actors visit. This keeps the number of
    candidates close to the number of result pairs. An actor is compared directly when generating
    its blocking keys would cost more than comparing it with every actor in its dense cells.
    """
    visits = _find_shared_visits(events, max_gap, dense_threshold)
    blocking_keys = visits.filter("NOT direct").selectExpr(
        "actor", "place AS other_place", "xxhash64(place, period) AS witness"
    )
    keyed_visits = lookup_join(
        visits.filter("crowded AND NOT direct"), blocking_keys, "actor"
    )
    keyed_visits = keyed_visits.filter("place != other_place")
    default_key_visits = visits.withColumn("witness", lit(0))
    return _generate_tiled_pairs(
        union_by_name(
            [default_key_visits.filter("direct OR NOT crowded"), keyed_visits]
        ),
        union_by_name([default_key_visits, keyed_visits]),
        tile_size,
    )


def _find_shared_visits(
    events: DataFrame, max_gap: int, dense_threshold: int
) -> DataFrame:
    """Collect ``seconds`` per actor and shared cell, for actors sharing cells in multiple places."""
    slot = floor(col("second") / max(max_gap, 1))
    windowed_events = events.withColumn("period", explode(array(slot, slot + 1)))
    # The collected set is bounded: a period has at most twice max_gap distinct seconds.
    visits = windowed_events.groupBy("actor", *_CELL_KEYS).agg(
        collect_set("second").alias("seconds")
    )
    visits = materialize(visits, "visits")
    cell_sizes = (
        visits.groupBy(*_CELL_KEYS).agg(count("*").alias("size")).filter("size > 1")
    )
    shared_visits = lookup_join(visits, cell_sizes, _CELL_KEYS).withColumn(
        "crowded", col("size") > dense_threshold
    )
    actor_flags = shared_visits.groupBy("actor").agg(
        expr("min(place) != max(place) AS travels"),
        expr("count_if(crowded) * count(*) > sum(if(crowded, size, 0)) AS direct"),
    )
    result = materialize(
        lookup_join(shared_visits, actor_flags.filter("travels"), "actor"), "visits"
    )
    release_materialized(visits)
    return result


def _generate_tiled_pairs(
    left_visits: DataFrame, right_visits: DataFrame, tile_size: int
) -> DataFrame:
    """Pair visits by cell and blocking key, splitting large groups into tiles to limit skew."""
    join_keys = [*_CELL_KEYS, "witness"]
    tile_counts = right_visits.groupBy(*join_keys).agg(
        ceil(count("*") / tile_size).alias("tiles")
    )
    left = lookup_join(left_visits, tile_counts, join_keys).selectExpr(
        *join_keys,
        "explode(sequence(0L, tiles - 1)) AS tile",
        "struct(actor, seconds) AS a",
    )
    right = lookup_join(right_visits, tile_counts, join_keys).selectExpr(
        *join_keys,
        "pmod(xxhash64(actor), tiles) AS tile",
        "struct(actor, seconds) AS b",
    )
    # Tiles are small but compute-heavy, so fix the partition count to prevent coalescing.
    num_partitions = get_shuffle_partitions(left_visits.sparkSession)
    min_gap_expr = "array_min(transform(b.seconds, theirs -> abs(own - theirs)))"
    return (
        left.repartition(num_partitions, *join_keys, "tile")
        .join(
            right.repartition(num_partitions, *join_keys, "tile"), [*join_keys, "tile"]
        )
        .filter("a.actor != b.actor")
        .selectExpr(
            "least(a.actor, b.actor) AS actor_a",
            "greatest(a.actor, b.actor) AS actor_b",
            "place",
            f"array_min(transform(a.seconds, own -> {min_gap_expr})) AS gap",
        )
    )
