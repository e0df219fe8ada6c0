"""Detect benchmark contamination in documents using greedy string tiling.

A *tile* is a contiguous token sequence shared by a document and a benchmark item. Tiles are matched
longest first and never overlap, but they may appear in any order, so a passage with reordered
sentences or scattered edits still covers its item. See Wise, "String Similarity via Greedy String
Tiling and Running Karp-Rabin Matching" (1993).

Every tile contains a *seed*, a shared n-gram of the minimum tile length. Joining on seeds yields a
small set of candidate pairs, and the scan only emits the document excerpts around those seeds.
"""

from __future__ import annotations

import re
from collections import defaultdict, deque
from dataclasses import dataclass
from functools import partial

import numpy as np
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    bitmap_bit_position,
    bitmap_bucket_number,
    bitmap_construct_agg,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    count_distinct,
    explode,
    expr,
    flatten,
    lit,
    posexplode,
    sequence,
    shiftrightunsigned,
    size,
    struct,
    transform,
    when,
)

from cliplake.llm.frames import (
    join_lookup,
    make_row_udf,
    text_bytes,
    text_key,
    get_unused_column_name,
    with_struct_fields,
)
from cliplake.llm.hashing import hash_windows, hash_words
from cliplake.llm.spans import build_coverage_mask
from cliplake.operators.combine import lookup_join
from cliplake.storage import release_materialized, materialize

_TOKEN = re.compile(r"\w+")
_FILTER_BITS_RANGE = range(20, 31)
_GAP_TOKEN = 0


@dataclass(frozen=True)
class TilingConfig:
    """Thresholds for contamination detection.

    An item is leaked if tiles of at least ``min_match`` tokens cover ``min_coverage`` of it.
    Seeds shared by more than ``common_seed_items`` items, such as question template boilerplate,
    are excluded from the join wherever no candidate pair can be lost, so the result is unaffected.
    """

    min_match: int = 4
    min_coverage: float = 0.5
    common_seed_items: int = 8

    def __post_init__(self) -> None:
        if self.min_match < 1 or not 0 < self.min_coverage <= 1:
            raise ValueError(
                f"Tiles need a length, and the coverage must be a share: {self}"
            )


def flag_contaminated(
    docs: DataFrame, benchmark: DataFrame, config: TilingConfig = TilingConfig()
) -> DataFrame:
    """Add a ``contaminated`` flag, the leaked item count ``n_items`` and the best-matching item.

    The item with the highest coverage is reported as ``item_id``, ``coverage`` and ``tiles``
    (``start``, ``item_start`` and ``length``, in tokens); ties go to the smallest id. A clean
    document has a null item and tiles and coverage 0. ``benchmark`` must have ``item_id`` and
    ``text``. Tokens are case-insensitive alphanumeric runs, so punctuation and spacing are ignored.

    Texts that are null, empty or shorter than a tile never match, on either side. Items are
    deduplicated by text, keeping the smallest id, and a null id stays null. Results depend only on
    the text, so duplicate rows get the same result. Existing columns with an output name are
    overwritten. An empty benchmark leaves every document clean.
    """
    best_match = F.min(
        struct((-col("coverage")).alias("rank"), "item_id", "coverage", "tiles")
    )
    leaks_by_text = leaks(docs, benchmark, config).groupBy("text_key")

    def build_result(summary: Column) -> Column:
        return struct(
            summary.isNotNull().alias("contaminated"),
            coalesce(summary["n_items"], lit(0)).alias("n_items"),
            summary["best"]["item_id"].alias("item_id"),
            coalesce(summary["best"]["coverage"], lit(0.0)).alias("coverage"),
            summary["best"]["tiles"].alias("tiles"),
        )

    summaries = materialize(
        leaks_by_text.agg(count("*").alias("n_items"), best_match.alias("best")),
        "leaks",
    )
    return join_lookup(docs, text_key(), summaries, build_result)


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, config: TilingConfig = TilingConfig()
) -> DataFrame:
    """Return the rows that :func:`flag_contaminated` considers clean, with columns unchanged."""
    join_key = get_unused_column_name(docs, "_key")
    contaminated_keys = materialize(
        leaks(docs, benchmark, config).select("text_key").distinct(), "leaks"
    )
    return lookup_join(
        docs.withColumn(join_key, text_key()),
        contaminated_keys.toDF(join_key),
        join_key,
        "anti",
    ).drop(join_key)


def leaks(
    docs: DataFrame, benchmark: DataFrame, config: TilingConfig = TilingConfig()
) -> DataFrame:
    """Return ``text_key, item_id, coverage, tiles`` for each distinct text and item it leaks."""
    items = materialize(_prepare_benchmark_items(benchmark, config.min_match), "items")
    seed_filter = docs.sparkSession.sparkContext.broadcast(_build_seed_filter(items))
    excerpt_udf = make_row_udf(
        partial(_extract_candidate_excerpt, known=seed_filter, width=config.min_match),
        "tokens binary, places binary, seeds array<long>",
    )
    scanned = with_struct_fields(
        docs.select(text_key().alias("text_key"), "text"), excerpt_udf(text_bytes())
    )
    excerpts = materialize(
        scanned.drop("text").filter("seeds IS NOT NULL").dropDuplicates(["text_key"]),
        "excerpts",
    )

    pairs = lookup_join(
        _candidates(excerpts, items, config), excerpts.drop("seeds"), "text_key"
    )
    pairs = lookup_join(
        pairs, items.drop("seeds").withColumnRenamed("tokens", "item_tokens"), "item"
    )
    tiling_udf = make_row_udf(
        partial(_tile_excerpt, min_match=config.min_match),
        "tiles array<struct<start: long, item_start: long, length: long>>, coverage double",
    )
    tiled_pairs = with_struct_fields(
        pairs, tiling_udf("tokens", "places", "item_tokens")
    )
    contaminated_pairs = tiled_pairs.filter(col("coverage") >= config.min_coverage)
    result = materialize(
        contaminated_pairs.select("text_key", "item_id", "coverage", "tiles"), "tiles"
    )
    release_materialized(items, excerpts)
    seed_filter.unpersist()
    return result


def find_greedy_tiles(
    text: np.ndarray, item: np.ndarray, min_match: int
) -> list[tuple[int, int, int]]:
    """Return the ``(start, item_start, length)`` tiles between two sequences of token hashes.

    Each pass binary-searches for the longest match between unmarked tokens using Karp-Rabin rolling
    hashes, then marks all still-unmarked matches of that length from left to right.
    """
    text_unmarked = np.ones(len(text), bool)
    item_unmarked = np.ones(len(item), bool)

    def get_windows_if_matching(width: int) -> list[tuple[np.ndarray, np.ndarray]]:
        sides = [
            _hash_unmarked_windows(text, text_unmarked, width),
            _hash_unmarked_windows(item, item_unmarked, width),
        ]
        return sides if np.isin(sides[1][1], sides[0][1]).any() else []

    tiles, max_length = [], min(len(text), len(item))
    while max_length >= min_match and (windows := get_windows_if_matching(min_match)):
        length = min_match
        while length < max_length:
            mid = (length + max_length + 1) // 2
            if longer_windows := get_windows_if_matching(mid):
                length, windows = mid, longer_windows
            else:
                max_length = mid - 1
        starts_by_hash = defaultdict(deque)
        for start, window_hash in zip(*(array.tolist() for array in windows[0])):
            starts_by_hash[window_hash].append(start)
        for item_start, window_hash in zip(*(array.tolist() for array in windows[1])):
            item_span = slice(item_start, item_start + length)
            while starts_by_hash[window_hash] and item_unmarked[item_span].all():
                text_span = slice(
                    start := starts_by_hash[window_hash].popleft(), start + length
                )
                if text_unmarked[text_span].all() and np.array_equal(
                    text[text_span], item[item_span]
                ):
                    text_unmarked[text_span] = item_unmarked[item_span] = False
                    tiles.append((start, item_start, length))
        max_length = length - 1
    return tiles


def _hash_unmarked_windows(
    tokens: np.ndarray, unmarked: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start positions and hashes of windows that contain no marked token."""
    marked_cumsum = np.concatenate([[0], np.cumsum(~unmarked)])
    starts = np.flatnonzero(marked_cumsum[width:] == marked_cumsum[:-width])
    return starts, hash_windows(tokens, width)[starts]


def _hash_tokens(text: bytes) -> np.ndarray:
    return hash_words(_TOKEN.findall(text.decode(errors="replace").casefold()))


def _prepare_benchmark_items(benchmark: DataFrame, width: int) -> DataFrame:
    """Deduplicate items by text and compute their tokens, token count and per-position seeds."""

    def tokenize_item(text: bytes) -> tuple[bytes, int, np.ndarray]:
        tokens = _hash_tokens(text)
        return tokens.tobytes(), len(tokens), hash_windows(tokens, width).view(np.int64)

    distinct_texts = benchmark.groupBy("text").agg(F.min("item_id").alias("item_id"))
    tokenized = make_row_udf(
        tokenize_item, "tokens binary, length long, seeds array<long>"
    )(text_bytes())
    return with_struct_fields(
        distinct_texts.withColumn("item", text_key()), tokenized
    ).drop("text")


def _build_seed_filter(items: DataFrame) -> np.ndarray:
    """Build a bitmap indexed by the seeds' leading bits, capped at 128 MiB for any benchmark size.

    This is only a prefilter that drops windows absent from the benchmark before the join. A denser
    bitmap has more false positives.
    """
    seeds = items.select(explode("seeds").alias("seed"))
    prefix_bits = min(
        max(seeds.count().bit_length() + 12, _FILTER_BITS_RANGE[0]),
        _FILTER_BITS_RANGE[-1],
    )
    slots = seeds.select(
        (shiftrightunsigned("seed", 64 - prefix_bits) + 1).alias("slot")
    )
    buckets = slots.groupBy(bitmap_bucket_number("slot")).agg(
        bitmap_construct_agg(bitmap_bit_position("slot"))
    )
    bitmap = np.zeros(2**prefix_bits // 8, np.uint8)
    for bucket_number, bucket in buckets.collect():
        bitmap[(bucket_number - 1) * len(bucket) : bucket_number * len(bucket)] = (
            np.frombuffer(bucket, np.uint8)
        )
    return bitmap


def _extract_candidate_excerpt(
    text: bytes, known: Broadcast, width: int
) -> tuple[bytes, bytes, np.ndarray] | None:
    """Return the gap-separated token spans that pass the seed filter, their positions and seeds."""
    tokens, bitmap = _hash_tokens(text), known.value
    seeds = hash_windows(tokens, width)
    slots = (seeds >> np.uint64(62 - len(bitmap).bit_length())).view(np.int64)
    starts = np.flatnonzero(bitmap[slots >> 3] >> (slots & 7) & 1)
    if not len(starts):
        return None
    covered = build_coverage_mask(len(tokens) + 1, starts, starts + width)
    positions = np.flatnonzero(covered | np.roll(covered, 1))
    excerpt_tokens = np.where(
        covered[positions], tokens.take(positions, mode="clip"), np.uint64(_GAP_TOKEN)
    )
    return (
        excerpt_tokens.tobytes(),
        positions.tobytes(),
        np.unique(seeds[starts]).view(np.int64),
    )


def _candidates(
    excerpts: DataFrame, items: DataFrame, config: TilingConfig
) -> DataFrame:
    """Return the ``text_key, item`` pairs whose shared seeds could reach the minimum coverage."""

    def count_covered_tokens(places: Column) -> Column:
        token_ranges = transform(
            places, lambda start: sequence(start, start + config.min_match - 1)
        )
        return size(array_distinct(flatten(token_ranges)))

    seeds = items.select("item", "length", posexplode("seeds").alias("place", "seed"))
    seed_frequencies = seeds.groupBy("seed").agg(count_distinct("item").alias("items"))
    seeds = lookup_join(seeds, seed_frequencies, "seed")
    is_common = col("items") > config.common_seed_items
    # Assume every document contains an item's common seeds, unless they alone meet the threshold.
    common_token_count = count_covered_tokens(
        collect_list(when(is_common, col("place")))
    )
    below_threshold = common_token_count / col("length") < config.min_coverage
    assumed_coverage = seeds.groupBy("item", "length").agg(
        when(below_threshold, common_token_count).otherwise(0).alias("granted")
    )
    item_seeds = lookup_join(seeds, assumed_coverage.drop("length"), "item").filter(
        ~is_common | (col("granted") == 0)
    )
    doc_seeds = excerpts.select("text_key", explode("seeds").alias("seed"))
    return (
        lookup_join(doc_seeds, item_seeds, "seed")
        .groupBy("text_key", "item", "length", "granted")
        .agg(count_covered_tokens(collect_set("place")).alias("spanned"))
        .filter(expr("(spanned + granted) / length") >= config.min_coverage)
        .select("text_key", "item")
    )


def _tile_excerpt(
    tokens: bytes, places: bytes, item_tokens: bytes, min_match: int
) -> tuple[list[tuple[int, int, int]], float]:
    item = np.frombuffer(item_tokens, np.uint64)
    doc_positions = np.frombuffer(places, np.int64)
    tiles = find_greedy_tiles(np.frombuffer(tokens, np.uint64), item, min_match)
    doc_tiles = sorted(
        (int(doc_positions[start]), item_start, length)
        for start, item_start, length in tiles
    )
    return doc_tiles, sum(length for *_, length in tiles) / len(item)
