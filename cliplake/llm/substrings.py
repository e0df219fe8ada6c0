"""Substring deduplication: remove passages that already appear in an earlier document.

The algorithm makes three passes over the corpus:

1. Recompression assigns an anchor to every window of words. A window can only be a duplicate if
   its anchor also occurs in another text, so shared anchors identify the candidate spans.
2. Candidate windows are verified by finding the earliest document with the same 128-bit hash.
3. Words covered by a window that first appeared in another document are removed.

Before each shuffle, a task pre-aggregates the occurrences of a hash into one row to limit skew.
Even a passage found in a third of all documents sends only one row per batch to its reducer, and
identical texts are verified once.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, collect_set, explode, struct

from cliplake.llm.frames import (
    doc_sort_key,
    join_lookup,
    make_row_udf,
    text_bytes,
    text_key,
)
from cliplake.llm.hashing import combine_hashes, hash_words
from cliplake.llm.recompression import MAX_WINDOW, compute_window_anchors
from cliplake.llm.spans import build_coverage_mask
from cliplake.operators.combine import union_by_name
from cliplake.storage import release_materialized, materialize, shuffles_freed

_BATCH_BYTES = 2**22
_WINDOW_BATCH_SIZE = 2**15


def remove_repeated_passages(docs: DataFrame, window: int = 50) -> DataFrame:
    """Add ``n_words``, ``n_removed`` and ``kept_text``, the remaining words joined by one space.

    A word is removed if it is part of ``window`` consecutive words that also appear in a document
    with a smaller ``doc_id``. Matching uses the original input, and repeats within a document are
    kept.

    Nothing is removed from texts that are null, empty or shorter than a window. Rows with equal
    ids, such as duplicate rows, are not deduplicated against each other, and null ids sort last.
    Existing columns with the output names are overwritten. Empty input returns no rows.
    """
    if not 1 <= window <= MAX_WINDOW:
        raise ValueError(f"A window has 1 to {MAX_WINDOW} words: {window}")
    texts = docs.select(text_key(), doc_sort_key(), text_bytes()).toDF(
        "key", "doc", "text"
    )
    with shuffles_freed(docs.sparkSession):
        candidates = materialize(_find_candidate_windows(texts, window), "suspects")
        per_text = union_by_name(
            [texts.drop("text"), _find_duplicate_windows(texts, candidates, window)]
        )
        matches = per_text.groupBy("key").agg(
            F.min("doc").alias("first_doc"),
            F.max("doc").alias("last_doc"),
            collect_list("start").alias("starts"),
        )
        affected = matches.filter("first_doc < last_doc OR size(starts) > 0")
        matches = materialize(affected, "repeats")
    release_materialized(candidates)
    remove_spans_udf = make_row_udf(
        partial(_remove_duplicate_spans, window=window),
        "n_words long, n_removed long, kept_text string",
    )

    def deduplicate_text(match: Column) -> Column:
        return remove_spans_udf(
            text_bytes(), match["starts"], match["first_doc"] < doc_sort_key()
        )

    return join_lookup(docs, text_key(), matches, deduplicate_text)


def _find_candidate_windows(texts: DataFrame, window: int) -> DataFrame:
    """Return, per text ``key``, the spans of window starts whose anchor occurs in another text."""
    # A row's shuffle partition depends on its batch, so batches must be deterministic on retry.
    sorted_texts = texts.select("key", "text").sortWithinPartitions("key")
    anchors = sorted_texts.mapInArrow(
        partial(_emit_anchor_rows, window),
        "name long, key binary, start int, end int, known boolean",
    )
    by_anchor = Window.partitionBy("name")
    is_shared = F.min("key").over(by_anchor) != F.max("key").over(by_anchor)
    return (
        anchors.withColumn("known", col("known") | is_shared)
        .filter("known")
        .groupBy("key")
        .agg(collect_set(struct("start", "end")).alias("stretches"))
    )


def _find_duplicate_windows(
    texts: DataFrame, candidates: DataFrame, window: int
) -> DataFrame:
    """Return the ``start`` of each window that occurs before the first document with its ``key``."""
    row_number = F.row_number().over(Window.partitionBy("key").orderBy("doc"))
    first_docs = texts.withColumn("place", row_number).filter("place = 1").drop("place")
    windows = first_docs.join(candidates, "key").mapInArrow(
        partial(_emit_window_rows, window),
        "name long, check long, key binary, doc long, starts array<int>, known boolean",
    )
    seen_earlier = F.min("doc").over(Window.partitionBy("name", "check")) < col("doc")
    flagged = windows.withColumn("known", col("known") | seen_earlier)
    return flagged.filter("known").select("key", explode("starts").alias("start"))


def _split_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split batches by text size to limit memory use during tokenisation."""
    for batch in batches:
        chunk_ids = (
            np.cumsum(pc.binary_length(batch["text"]).to_numpy()) // _BATCH_BYTES
        )
        bounds = np.flatnonzero(np.diff(chunk_ids, prepend=-1, append=-1))
        yield from (batch[start:end] for start, end in zip(bounds[:-1], bounds[1:]))


def _group_sorted_keys(*sorted_keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Group sorted rows by key, returning each group's start index and each row's group id."""
    is_group_start = np.ones(len(sorted_keys[0]), bool)
    is_group_start[1:] = np.any([key[1:] != key[:-1] for key in sorted_keys], axis=0)
    return np.flatnonzero(is_group_start), np.cumsum(is_group_start) - 1


def _salt_resolved_keys(keys: np.ndarray, is_resolved: np.ndarray) -> np.ndarray:
    """Salt the keys of already resolved rows to spread them across shuffle partitions."""
    salted_keys = combine_hashes(keys, np.arange(len(keys), dtype=np.uint64))
    return np.where(is_resolved, salted_keys, keys).view(np.int64)


def _emit_anchor_rows(
    window: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Emit one row per run of windows with the same anchor.

    ``known`` is true if another text in the same batch has that anchor.
    """
    for batch in _split_batches(batches):
        batch = batch.take(pc.index_in(batch["key"].unique(), batch["key"]))
        word_hashes = [hash_words(text.as_py().split()) for text in batch["text"]]
        lengths = np.array([len(hashes) for hashes in word_hashes])
        all_hashes = np.concatenate(word_hashes)
        if lengths.max() < window:
            continue
        # An anchor depends only on its own window, so texts can be concatenated and chunked freely.
        anchors = np.concatenate(
            [
                compute_window_anchors(
                    all_hashes[i : i + _WINDOW_BATCH_SIZE + window - 1], window
                )
                for i in range(0, len(all_hashes), _WINDOW_BATCH_SIZE)
            ]
        )
        text_starts = np.cumsum(lengths) - lengths
        text_ends = text_starts + np.maximum(lengths - window + 1, 0)
        is_boundary = np.zeros(len(all_hashes) + 1, bool)
        is_boundary[1 : len(anchors)] = anchors[1:] != anchors[:-1]
        is_boundary[text_starts] = is_boundary[text_ends] = True
        bounds = np.flatnonzero(is_boundary)
        row_ids = np.searchsorted(text_starts, bounds[:-1], "right") - 1
        valid_spans = np.flatnonzero(bounds[:-1] < text_ends[row_ids])

        valid_spans = valid_spans[
            np.argsort(anchors[bounds[valid_spans]], kind="stable")
        ]
        span_anchors = anchors[bounds[valid_spans]]
        row_ids = row_ids[valid_spans]
        group_starts, group_ids = _group_sorted_keys(span_anchors)
        is_shared = (
            np.maximum.reduceat(row_ids, group_starts) != row_ids[group_starts]
        )[group_ids]
        is_resolved = is_shared.copy()
        is_resolved[group_starts] = False
        sorted_by_anchor = pa.record_batch(
            {
                "name": _salt_resolved_keys(span_anchors, is_resolved),
                "key": batch["key"].take(row_ids),
                "start": (bounds[valid_spans] - text_starts[row_ids]).astype(np.int32),
                "end": (bounds[valid_spans + 1] - text_starts[row_ids]).astype(
                    np.int32
                ),
                "known": is_shared,
            }
        )
        # Keep rows from the same text adjacent for better compression.
        yield sorted_by_anchor.take(np.argsort(valid_spans))


def _emit_window_rows(
    window: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Emit one row per text and distinct candidate window.

    ``known`` is true if an earlier document in the same batch has that window.
    """
    for batch in _split_batches(batches):
        digests, starts = [], []
        for text, spans in zip(batch["text"], batch["stretches"]):
            words = text.as_py().split()
            bounds = (field.to_numpy() for field in spans.values.flatten())
            starts.append(np.flatnonzero(build_coverage_mask(len(words), *bounds)))
            passages = (b" ".join(words[i : i + window]) for i in starts[-1].tolist())
            digests.append(b"".join(map(xxhash.xxh3_128_digest, passages)))
        hashes, checksums = np.frombuffer(b"".join(digests), np.uint64).reshape(-1, 2).T
        row_ids = np.repeat(np.arange(len(batch)), [len(offsets) for offsets in starts])
        doc_keys = batch["doc"].to_numpy()[row_ids]

        order = np.lexsort((doc_keys, checksums, hashes))
        list_offsets, _ = _group_sorted_keys(
            hashes[order], checksums[order], row_ids[order]
        )
        occurrences = pa.ListArray.from_arrays(
            np.append(list_offsets, len(order)),
            np.concatenate(starts)[order].astype(np.int32),
        )
        first_idx = order[list_offsets]
        group_starts, group_ids = _group_sorted_keys(
            hashes[first_idx], checksums[first_idx]
        )
        is_duplicate = (
            doc_keys[first_idx[group_starts]][group_ids] < doc_keys[first_idx]
        )
        sorted_by_hash = pa.record_batch(
            {
                "name": _salt_resolved_keys(hashes[first_idx], is_duplicate),
                "check": checksums[first_idx].view(np.int64),
                "key": batch["key"].take(row_ids[first_idx]),
                "doc": doc_keys[first_idx],
                "starts": occurrences,
                "known": is_duplicate,
            }
        )
        yield sorted_by_hash.take(np.argsort(first_idx))


def _remove_duplicate_spans(
    text: bytes, starts: list[int] | None, is_copy: bool | None, window: int
) -> tuple[int, int, str]:
    words = kept_words = text.split()
    if is_copy and len(words) >= window:
        kept_words = []
    elif starts:
        is_removed = build_coverage_mask(
            len(words), np.array(starts), np.array(starts) + window
        )
        kept_words = [words[i] for i in np.flatnonzero(~is_removed).tolist()]
    return (
        len(words),
        len(words) - len(kept_words),
        b" ".join(kept_words).decode(errors="replace"),
    )
