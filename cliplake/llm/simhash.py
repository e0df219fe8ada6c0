"""Near-duplicate document detection using SimHash and a pivot distance table.

Every distinct fingerprint gets a vector of Hamming distances to fixed reference fingerprints, the
pivots. By the triangle inequality, if two vectors differ by more than the search radius in any
coordinate, so do their fingerprints. Exact distances are computed only for the remaining pairs.

Distances to random pivots concentrate around 32, so they can prune pairs but are no use as a
partition key. Most pivots therefore differ from the first only within one four-bit *zone*. Their
coordinates, minus the first coordinate, depend on that zone alone. Near-duplicates match in all
but a few zones, so they share a *cell*: a bucket of rows with equal coordinates in a set of zones.
"""

from __future__ import annotations

import math
import random
from collections.abc import Iterator
from functools import partial
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    bit_count,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    explode,
    getbit,
    lit,
    row_number,
    sort_array,
    struct,
    to_json,
    xxhash64,
)

from cliplake.llm.frames import (
    doc_sort_key,
    make_row_udf,
    text_bytes,
    text_key,
    get_unused_column_name,
)
from cliplake.operators.combine import lookup_join, union_by_name
from cliplake.operators.graphs import connected_components
from cliplake.storage import release_materialized, materialize, materialize_with_metrics

_NUM_ZONES = 16
# The distances to these three patterns uniquely identify each of a zone's sixteen values.
_ZONE_PATTERNS = (0b0011, 0b0101, 0b1110)
_NUM_RANDOM_PIVOTS = 15
_VOTE_BATCH_SIZE = 2**16 - 1


def _generate_pivots() -> tuple[int, ...]:
    rng = random.Random(0)
    zone_pivots = [
        pattern << 4 * zone for zone in range(_NUM_ZONES) for pattern in _ZONE_PATTERNS
    ]
    random_pivots = [rng.getrandbits(64) for _ in range(_NUM_RANDOM_PIVOTS)]
    return tuple(
        np.array([0, *zone_pivots, *random_pivots], np.uint64).view(np.int64).tolist()
    )


PIVOTS = _generate_pivots()


def fingerprint(shingle_words: int = 3) -> Column:
    """Return the 64-bit SimHash of the ``text`` column as a signed long.

    A-Z are lower-cased. A bit is set if it is set in over half of the shingles' XXH64 hashes
    (seed 42), counting repeats. A text shorter than a shingle is treated as a single shingle, and
    a text with no words hashes to 0.
    """
    return make_row_udf(partial(_simhash, width=shingle_words), "long")(text_bytes())


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 3,
    cell_rows: int = 1024,
) -> DataFrame:
    """Assign each document to a connected component of near-duplicates.

    Returns ``doc_id, text_key, fingerprint, component, component_id, component_size``. Fingerprints
    share an edge if their Hamming distance is at most ``max_distance``. ``component_id`` is the
    smallest ``doc_id`` in the component, and ``component`` is its smallest fingerprint. The search
    is exact; ``cell_rows`` only controls the amount of work per task.

    Null and empty texts have fingerprint 0 and are matched like any other. Duplicate rows are all
    returned. Rows with a null ``doc_id`` are included, but a component with only such rows has a
    null ``component_id``. Other columns are ignored, and empty input returns no rows.
    """
    fingerprints = materialize(
        docs.select(
            "doc_id",
            text_key().alias("text_key"),
            fingerprint(shingle_words).alias("fingerprint"),
        ),
        "fingerprints",
    )
    distinct = materialize(
        fingerprints.groupBy("fingerprint").agg(
            F.min("doc_id").alias("first"), count("*").alias("n")
        ),
        "fingerprints",
    )
    components = connected_components(
        find_spanning_edges(distinct.select("fingerprint"), max_distance, cell_rows)
    )
    assignments = lookup_join(
        distinct,
        components.selectExpr("node AS fingerprint", "component"),
        "fingerprint",
        "left",
    ).withColumn("component", coalesce("component", "fingerprint"))
    component_stats = assignments.groupBy("component").agg(
        F.min("first").alias("component_id"), F.sum("n").alias("component_size")
    )
    component_lookup = lookup_join(
        assignments.select("fingerprint", "component"), component_stats, "component"
    )
    return lookup_join(fingerprints, component_lookup, "fingerprint")


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Keep exactly one row per group from :func:`near_duplicate_groups`, with all its columns.

    The row with the smallest ``doc_id`` is kept, with nulls ordered last. Ties are broken by the
    text hash, then by the hash of the whole row.
    """
    groups = near_duplicate_groups(docs, shingle_words, max_distance)
    doc_key = struct(doc_sort_key().alias("place"), col("text_key"))
    canonical_keys = (
        groups.groupBy("component").agg(F.min(doc_key).alias("keeper")).select("keeper")
    )

    key_col, rank_col, keep_col = (
        get_unused_column_name(docs, name) for name in ("_key", "_place", "_stays")
    )
    tie_breaker = xxhash64(to_json(struct("*").dropFields("text")))
    keyed = docs.select(
        "*",
        struct(doc_sort_key().alias("place"), text_key().alias("text_key")).alias(
            key_col
        ),
        tie_breaker.alias(rank_col),
    )
    ranked = keyed.withColumn(
        rank_col, row_number().over(Window.partitionBy(key_col).orderBy(rank_col))
    )
    deduplicated = ranked.filter(col(rank_col) == 1).join(
        canonical_keys.toDF(key_col), key_col, "semi"
    )
    return deduplicated.drop(key_col, rank_col)


def find_spanning_edges(
    fingerprints: DataFrame, max_distance: int = 3, cell_rows: int = 1024
) -> DataFrame:
    """Return enough edges ``a, b`` between distinct fingerprints to connect all near-duplicates.

    Each cell emits a spanning forest rather than all matching pairs. Cells with more than
    ``cell_rows`` rows are split on additional zones. Splitting stops when only ``max_distance``
    zones remain unused, at which point a cell has at most ``16 ** max_distance`` rows.
    """
    if not 0 <= max_distance < _NUM_ZONES:
        raise ValueError(
            f"The distance must lie between 0 and {_NUM_ZONES - 1}: {max_distance}"
        )
    initial_masks = array(
        *map(lit, _choose_zone_masks(fingerprints.count(), max_distance))
    )
    candidates = fingerprints.select(
        "fingerprint", explode(initial_masks).alias("zones")
    )
    is_oversized = (col("rows") > cell_rows) & (
        bit_count("zones") < _NUM_ZONES - max_distance
    )
    edges, levels = [], []
    while True:
        members, metrics = materialize_with_metrics(
            _drop_singleton_cells(candidates), "cells", crowded=count_if(is_oversized)
        )
        levels.append(members)
        edges.append(
            _build_spanning_forests(members.filter(~is_oversized), max_distance)
        )
        if not metrics["crowded"]:
            break
        refined_masks = explode(_refine_zone_masks(col("zones"), max_distance)).alias(
            "zones"
        )
        candidates = (
            members.filter(is_oversized).select("fingerprint", refined_masks).distinct()
        )
    result = materialize(union_by_name(edges).distinct(), "links")
    release_materialized(*levels)
    return result


def _simhash(text: bytes, width: int) -> int:
    words = text.lower().split()
    num_shingles = max(len(words) - width + 1, 1) if words else 0
    votes = np.zeros(64, np.int64)
    for start in range(0, num_shingles, _VOTE_BATCH_SIZE):
        chunk = words[start : start + _VOTE_BATCH_SIZE + width - 1]
        shingles = map(
            b" ".join, zip(*(chunk[i:] for i in range(min(width, len(chunk)))))
        )
        hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(42)), ">u8")
        votes += (
            np.unpackbits(hashes.view(np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.uint16)
        )
    return int.from_bytes(
        np.packbits(2 * votes > num_shingles).tobytes(), "big", signed=True
    )


def _compute_pivot_distances() -> list[Column]:
    return [bit_count(col("fingerprint").bitwiseXOR(lit(pivot))) for pivot in PIVOTS]


def _choose_zone_masks(num_fingerprints: int, max_distance: int) -> list[int]:
    """Return zone bitmasks such that any near-duplicate pair matches on at least one mask.

    Zones are assigned round-robin to bands, of which at most ``max_distance`` can differ. More
    bands give more masks with more zones each, so use just enough to make most cells singletons.
    """
    for num_bands in range(max_distance + 1, _NUM_ZONES + 1):
        bands = [
            sum(1 << zone for zone in range(i, _NUM_ZONES, num_bands))
            for i in range(num_bands)
        ]
        masks = [
            sum(chosen) for chosen in combinations(bands, num_bands - max_distance)
        ]
        if (
            4 * min(mask.bit_count() for mask in masks)
            >= math.log2(num_fingerprints + 1) + 4
        ):
            break
    return masks


def _refine_zone_masks(zone_mask: Column, max_distance: int) -> Column:
    """Extend ``zone_mask`` with each of ``max_distance + 1`` bands of the unused zones.

    Any near-duplicate pair is guaranteed to match on at least one of these bands.
    """
    zone_bits = array(*[lit(1 << zone) for zone in range(_NUM_ZONES)])
    unused_zones = F.filter(zone_bits, lambda zone: zone_mask.bitwiseAND(zone) == 0)

    def add_band(band: int) -> Column:
        band_zones = F.filter(unused_zones, lambda _, i: i % (max_distance + 1) == band)
        return aggregate(band_zones, zone_mask, lambda mask, zone: mask + zone)

    return array(*map(add_band, range(max_distance + 1)))


def _drop_singleton_cells(candidates: DataFrame) -> DataFrame:
    """Add the ``cell`` key and its size, ``rows``, dropping cells that have only one row."""
    base_distance, *other_distances = _compute_pivot_distances()
    coordinates = [
        (distance - base_distance) * getbit("zones", lit(i // len(_ZONE_PATTERNS)))
        for i, distance in enumerate(
            other_distances[: _NUM_ZONES * len(_ZONE_PATTERNS)]
        )
    ]
    cells = candidates.withColumn("cell", xxhash64("zones", *coordinates))
    cell_sizes = cells.groupBy("cell").agg(count("*").alias("rows")).filter("rows > 1")
    return lookup_join(cells, cell_sizes, "cell")


def _build_spanning_forests(members: DataFrame, max_distance: int) -> DataFrame:
    distances = array(
        *[distance.cast("tinyint") for distance in _compute_pivot_distances()]
    ).alias("distances")
    cells = members.groupBy("cell").agg(
        sort_array(collect_list(struct("fingerprint", distances))).alias("table")
    )
    return cells.select("table").mapInArrow(
        partial(_emit_cell_edges, max_distance), "a long, b long"
    )


def _emit_cell_edges(
    max_distance: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = batch["table"].flatten()
        fingerprints = rows.field("fingerprint").to_pylist()
        distances = (
            rows.field("distances").flatten().to_numpy().reshape(-1, len(PIVOTS))
        )
        ends = np.cumsum(batch["table"].value_lengths().to_numpy()).tolist()
        edges = [
            edge
            for start, end in zip([0, *ends], ends)
            for edge in _iter_spanning_edges(
                fingerprints[start:end], distances[start:end], max_distance
            )
        ]
        pairs = np.array(edges, np.int64).reshape(-1, 2)
        yield pa.record_batch({"a": pairs[:, 0], "b": pairs[:, 1]})


def _iter_spanning_edges(
    fingerprints: list[int], distances: np.ndarray, max_distance: int
) -> Iterator[tuple[int, int]]:
    """Traverse each connected component, yielding an edge from its root to every other member."""
    unvisited = np.arange(len(fingerprints))
    while len(unvisited) > 1:
        root, unvisited = unvisited[0], unvisited[1:]
        frontier = [root]
        while frontier and len(unvisited):
            current = frontier.pop()
            is_neighbour = (
                np.abs(distances[unvisited] - distances[current]).max(axis=1)
                <= max_distance
            )
            for candidate in np.flatnonzero(is_neighbour):
                diff_bits = (
                    fingerprints[current] ^ fingerprints[unvisited[candidate]]
                ) % 2**64
                is_neighbour[candidate] = diff_bits.bit_count() <= max_distance
            frontier.extend(unvisited[is_neighbour])
            yield from (
                (fingerprints[root], fingerprints[i]) for i in unvisited[is_neighbour]
            )
            unvisited = unvisited[~is_neighbour]
