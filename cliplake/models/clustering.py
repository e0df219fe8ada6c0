"""Spherical k-means over the videos of each topic, without reshuffling vectors between iterations.

The vectors are shuffled once, into blocks that stay cached on the executors. An iteration writes
only each video's theme number and the centroid deltas caused by reassigned videos.

Centroid weights for the lowest-numbered terms are broadcast, up to a fixed size. Weights for the
overflow terms stay in a table and are joined to the blocks that need them. No term is dropped.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, expr, inline

from cliplake.operators.combine import lookup_join, union_by_name
from cliplake.storage import release_materialized, materialize, materialize_with_metrics

BROADCAST_WEIGHTS = 2**22
BLOCK_ENTRIES = 2**17
_TASK_ENTRIES = 2**20

_CELL = ["topic", "term_no", "theme_no"]
_MOVES = """block bigint, topic string, themes array<int>, moved boolean,
    changes array<struct<term_no: bigint, theme_no: bigint, weight: double, videos: bigint>>"""
_MEMBERS = "video_id string, theme_no int, cosine double"


def cluster_videos(
    vectors: DataFrame,
    sizes: DataFrame,
    select_seeds: Callable[[DataFrame], DataFrame],
    themes: int,
) -> tuple[DataFrame, DataFrame]:
    """Reassign videos to the nearest theme within their topic until convergence.

    ``vectors`` has ``topic, video_id, term_no, weight``, and ``sizes`` has its counts of ``entries``
    and ``terms`` per topic. Terms are numbered from 0, and each number belongs to one topic.
    ``select_seeds`` receives the ``count`` of videos grouped by topic and lowest ``term_no``, and
    assigns a ``theme_no`` to some of these groups.

    Returns ``video_id, theme_no, cosine`` and the centroids, ``topic, term_no, theme_no, weight``.
    """
    topic_sizes = sizes.collect()
    entry_counts = {row.topic: row.entries for row in topic_sizes}
    block_counts = {
        topic: math.ceil(size / BLOCK_ENTRIES) for topic, size in entry_counts.items()
    }
    parallelism = min(
        sum(block_counts.values()), vectors.sparkSession.sparkContext.defaultParallelism
    )
    tasks = max(math.ceil(sum(entry_counts.values()) / _TASK_ENTRIES), parallelism, 2)
    with _blocks(vectors, block_counts, tasks) as blocks:
        centroids = _Centroids(
            list(entry_counts), sum(row.terms for row in topic_sizes), themes, tasks
        )
        initial_state = _assign_initial_themes(blocks, select_seeds).mapInArrow(
            _emit_initial_assignments, _MOVES
        )
        state, active_topics = _materialize_iteration(initial_state)
        while active_topics:
            centroids.update(state)
            prev_state, is_active = state, col("topic").isin(active_topics)
            with centroids.applied(
                _reassign_videos, _MOVES, blocks.filter(is_active), prev_state
            ) as updates:
                state, active_topics = _materialize_iteration(
                    union_by_name([updates, prev_state.filter(~is_active)])
                )
            release_materialized(prev_state)
        with centroids.applied(
            _assign_to_nearest_centroid, _MEMBERS, blocks, state
        ) as nearest:
            assignments = materialize(nearest.filter("theme_no > 0"), "members")
        block_sums = _with_state(blocks, state, tasks).mapInArrow(
            _emit_initial_assignments, _MOVES
        )
        weights = materialize(
            _sum_centroid_deltas(_explode_centroid_deltas(block_sums)).drop("videos"),
            "centroids",
        )
        release_materialized(state, *centroids.further)
    return assignments, weights


@contextmanager
def _blocks(
    vectors: DataFrame, counts: dict[str, int], tasks: int
) -> Iterator[DataFrame]:
    """Cache one row per ``block`` of a topic's videos, with unit vectors in deterministic order."""
    spark = vectors.sparkSession
    block_counts = np.array(list(counts.values()), np.int64)
    block_ranges = {
        "topic": pa.array(list(counts), pa.string()),
        "blocks": block_counts,
        "end": block_counts.cumsum(),
    }
    video_struct = """struct(video_id, entries.term_no AS terms,
                      transform(entries.weight, weight -> weight / length) AS weights)"""
    blocks = (
        vectors.join(broadcast(spark.createDataFrame(pa.table(block_ranges))), "topic")
        .selectExpr(
            *vectors.columns, "`end` - pmod(xxhash64(video_id), blocks) AS block"
        )
        .repartition(tasks, "block")
        .groupBy("block", "topic", "video_id")
        .agg(
            expr("sort_array(collect_list(struct(term_no, weight))) AS entries"),
            expr("sqrt(sum(weight * weight)) AS length"),
        )
        .groupBy("block", "topic")
        .agg(expr(f"sort_array(collect_list({video_struct})) AS videos"))
        .selectExpr(
            "block", "topic", "videos.video_id", "videos.terms", "videos.weights"
        )
        .persist()
    )
    try:
        # Once the cache is populated, Spark knows its partitioning and joins it without a shuffle.
        blocks.count()
        yield blocks
    finally:
        blocks.unpersist()


def _assign_initial_themes(
    blocks: DataFrame, select_seeds: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Add the videos' initial ``themes`` to each block; 0 means unassigned."""
    first_terms = blocks.selectExpr(
        "topic", "explode(transform(terms, own -> own[0])) AS term_no"
    )
    seeds = select_seeds(first_terms.groupBy("topic", "term_no").count()).groupBy(
        "topic"
    )
    seeds = seeds.agg(
        expr("map_from_entries(collect_list(struct(term_no, theme_no))) seeds")
    )
    themes = expr("transform(terms, own -> coalesce(try_element_at(seeds, own[0]), 0))")
    return (
        blocks.join(broadcast(seeds), "topic")
        .withColumn("themes", themes)
        .drop("seeds")
    )


def _with_state(blocks: DataFrame, state: DataFrame, tasks: int) -> DataFrame:
    assignments = state.select("block", "themes").repartition(tasks, "block")
    return blocks.join(assignments.hint("shuffle_hash"), "block")


def _materialize_iteration(updates: DataFrame) -> tuple[DataFrame, list[str]]:
    """Materialize an iteration's state and return it with the topics that have not converged."""
    active_topics = expr("collect_set(if(moved, topic, NULL))")
    state, metrics = materialize_with_metrics(updates, "moves", moving=active_topics)
    return state, list(metrics["moving"])


def _explode_centroid_deltas(updates: DataFrame) -> DataFrame:
    return updates.select("topic", inline("changes"))


def _sum_centroid_deltas(changes: DataFrame) -> DataFrame:
    return changes.groupBy(*_CELL).agg(
        *[F.sum(name).alias(name) for name in ("weight", "videos")]
    )


class _Centroids:
    """Vector sums per theme: an array for broadcast terms, and an overflow table in ``further``.

    Each weight tracks how many videos contribute to it, so it resets to exactly 0 when none remain.
    """

    def __init__(
        self, topics: list[str], num_terms: int, themes: int, tasks: int
    ) -> None:
        self.further: list[DataFrame] = []
        self._places = {topic: i for i, topic in enumerate(topics)}
        self._topics = pa.array(topics, pa.string())
        self._terms = num_terms
        self._tasks = tasks
        self._limit = min(num_terms, BROADCAST_WEIGHTS // themes)
        self._topic_of = np.zeros(self._limit, np.int64)
        self._weights = np.zeros((self._limit, themes))
        self._videos = np.zeros((self._limit, themes), np.int64)

    def update(self, updates: DataFrame) -> None:
        """Apply the centroid deltas from one iteration."""
        deltas = _explode_centroid_deltas(updates)
        is_broadcast_term = col("term_no") < self._limit
        driver_deltas = _sum_centroid_deltas(deltas.filter(is_broadcast_term)).toArrow()
        term, theme, weight_delta, count_delta = (
            column.to_numpy() for column in driver_deltas.columns[1:]
        )
        self._topic_of[term] = pc.index_in(
            driver_deltas["topic"], self._topics
        ).to_numpy()
        cells = (term, theme - 1)
        self._videos[cells] += count_delta
        self._weights[cells] = np.where(
            self._videos[cells] > 0, self._weights[cells] + weight_delta, 0
        )
        if self._terms > self._limit:
            prev_overflow = self.further
            overflow = _sum_centroid_deltas(
                union_by_name([*prev_overflow, deltas.filter(~is_broadcast_term)])
            ).filter("videos > 0")
            self.further = [materialize(overflow, "centroids")]
            release_materialized(*prev_overflow)

    @contextmanager
    def applied(
        self, step: Callable, columns: str, blocks: DataFrame, state: DataFrame
    ) -> Iterator[DataFrame]:
        """Yield the result of mapping ``step`` over the blocks with these centroids.

        Materialize the result inside the context, because the broadcast is destroyed on exit.
        """
        weights = self._weights
        input_df = _with_state(blocks, state, self._tasks)
        squared_norms = np.zeros((len(self._places), weights.shape[1]))
        np.add.at(squared_norms, self._topic_of, weights**2)
        for overflow in self.further:
            totals = overflow.groupBy("topic", "theme_no").agg(
                expr("sum(weight * weight)")
            )
            for topic, theme, total in totals.collect():
                squared_norms[self._places[topic], theme - 1] += total
            overflow_terms = (
                f"array_distinct(filter(flatten(terms), term -> term >= {self._limit}))"
            )
            block_terms = blocks.selectExpr(
                "block", f"explode({overflow_terms}) AS term_no"
            )
            cells = expr("collect_list(struct(term_no, theme_no, weight)) AS further")
            block_weights = lookup_join(block_terms, overflow, "term_no").repartition(
                self._tasks, "block"
            )
            input_df = input_df.join(
                block_weights.groupBy("block").agg(cells).hint("shuffle_hash"),
                "block",
                "left",
            )
        norms = dict(zip(self._places, np.sqrt(squared_norms), strict=True))
        broadcast_centroids = blocks.sparkSession.sparkContext.broadcast(
            (weights.T.copy(), norms)
        )
        try:
            yield input_df.mapInArrow(partial(step, broadcast_centroids), columns)
        finally:
            broadcast_centroids.destroy()


class _Block:
    """One row of the blocks DataFrame, with its sparse vector entries as flat arrays."""

    def __init__(self, row: pa.RecordBatch) -> None:
        self.row = row
        terms = row["terms"].flatten()
        self.sizes = terms.value_lengths().to_numpy()
        self.terms = terms.flatten().to_numpy()
        self.weights = row["weights"].flatten().flatten().to_numpy()
        self.themes = row["themes"].flatten().to_numpy()

    def nearest(self, first: np.ndarray, norms: dict) -> tuple[np.ndarray, np.ndarray]:
        """Return each video's nearest theme and cosine similarity; ties go to the last theme.

        A video is reassigned only to a strictly closer theme, which guarantees convergence.
        Rounding keeps summation order from affecting ties. A video that shares no term with any
        theme stays unassigned.
        """
        centroids, column_indices = self._centroids(first)
        offsets = self.sizes.cumsum() - self.sizes
        video_indices = np.arange(len(self.sizes))
        similarities = np.full((len(centroids) + 1, len(video_indices)), -np.inf)
        no_overlap = np.ones(len(video_indices), bool)
        for i, norm in enumerate(norms[self.row["topic"][0].as_py()]):
            if norm > 0:
                dot_products = np.add.reduceat(
                    self.weights * centroids[i][column_indices], offsets
                )
                similarities[i + 1] = np.round(dot_products / norm, 9)
                no_overlap &= dot_products == 0
        max_similarity = similarities.max(axis=0)
        best_theme = len(centroids) - similarities[::-1].argmax(axis=0)
        is_unchanged = no_overlap | (
            similarities[self.themes, video_indices] == max_similarity
        )
        return (
            np.where(is_unchanged, self.themes, best_theme).astype(np.int32),
            max_similarity,
        )

    def moves(self, before: np.ndarray, after: np.ndarray) -> pa.RecordBatch:
        """Return the block's new theme assignments, with the centroid deltas in ``changes``."""
        is_reassigned = before != after
        entry_mask = np.repeat(is_reassigned, self.sizes)
        stride = int(max(before.max(), after.max())) + 1
        themes = np.concatenate(
            [
                np.repeat(s[is_reassigned], self.sizes[is_reassigned])
                for s in (before, after)
            ]
        )
        signs = np.repeat([-1, 1], len(themes) // 2)
        cells, inverse = np.unique(
            np.tile(self.terms[entry_mask], 2) * stride + themes, return_inverse=True
        )
        deltas = {
            "term_no": cells // stride,
            "theme_no": cells % stride,
            "weight": np.bincount(
                inverse, signs * np.tile(self.weights[entry_mask], 2)
            ).astype(float),
            "videos": np.bincount(inverse, signs).astype(np.int64),
        }
        delta_structs = (
            pa.record_batch(deltas).to_struct_array().filter(cells % stride > 0)
        )
        return pa.record_batch(
            {
                "block": self.row["block"],
                "topic": self.row["topic"],
                "themes": pa.ListArray.from_arrays([0, len(after)], after),
                "moved": [bool(is_reassigned.any())],
                "changes": pa.ListArray.from_arrays(
                    [0, len(delta_structs)], delta_structs
                ),
            }
        )

    def _centroids(self, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the theme-by-term weight matrix and the column index of each entry's term."""
        if "further" not in self.row.schema.names:
            return first, self.terms
        block_terms, column_indices = np.unique(self.terms, return_inverse=True)
        centroids = np.zeros((len(first), len(block_terms)))
        num_broadcast_terms = np.searchsorted(block_terms, first.shape[1])
        centroids[:, :num_broadcast_terms] = first[:, block_terms[:num_broadcast_terms]]
        term, theme, weight = (
            field.to_numpy() for field in self.row["further"].flatten().flatten()
        )
        centroids[theme - 1, np.searchsorted(block_terms, term)] = weight
        return centroids, column_indices


def _iter_blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[_Block]:
    return (_Block(batch.slice(i, 1)) for batch in batches for i in range(len(batch)))


def _emit_initial_assignments(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for block in _iter_blocks(batches):
        yield block.moves(np.zeros_like(block.themes), block.themes)


def _reassign_videos(
    centroids: Broadcast, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for block in _iter_blocks(batches):
        yield block.moves(block.themes, block.nearest(*centroids.value)[0])


def _assign_to_nearest_centroid(
    centroids: Broadcast, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for block in _iter_blocks(batches):
        columns = [block.row["video_id"].flatten(), *block.nearest(*centroids.value)]
        yield pa.record_batch(columns, names=["video_id", "theme_no", "cosine"])
