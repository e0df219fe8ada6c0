"""Filter out repetitive documents using a word-level suffix array.

Adjacent suffixes with a long common prefix form LCP intervals, each representing one repeated
passage and all its occurrences. Unlike n-gram counting, this finds repeats of any length at once.
It runs in a single pass without a shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import count

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, struct

from cliplake.llm.frames import make_row_udf, text_bytes, with_struct_fields
from cliplake.llm.spans import build_coverage_mask

_SYMBOLS = b"#*$%&|<>"
_SHORT_REPEAT_WORDS = 3
_METRICS_SCHEMA = (
    "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
    "n_repeats long, n_covered_words long, longest_repeat long"
)


@dataclass(frozen=True)
class QualityRules:
    """Quality thresholds, all measured in words.

    The base rules require at least ``min_words``, with at most ``max_repeat_percent`` of them in
    repeated trigrams. In addition, maximal repeats of at least ``min_repeat`` words may cover at
    most ``max_covered_fraction`` of the text, and none may exceed ``max_longest_repeat``.
    """

    min_words: int = 50
    max_repeat_percent: int = 50
    min_repeat: int = 8
    max_covered_fraction: float = 0.35
    max_longest_repeat: int = 200

    def __post_init__(self) -> None:
        if self.min_repeat < _SHORT_REPEAT_WORDS:
            raise ValueError(
                f"A repeat has at least {_SHORT_REPEAT_WORDS} words: {self.min_repeat}"
            )


def judge_quality(docs: DataFrame, rules: QualityRules = QualityRules()) -> DataFrame:
    """Add quality metrics and the ``base_failed`` and ``kept`` flags to each document.

    The metrics are ``n_words``, ``word_chars`` (code points in words), ``n_symbols`` (characters
    in ``#*$%&|<>``), ``n_dup_lines`` (non-blank lines that duplicate an earlier line),
    ``n_repeat_words`` (words in repeated trigrams), and the maximal repeat statistics
    ``n_repeats``, ``n_covered_words`` and ``longest_repeat`` (0 if there are none).
    Occurrences may overlap, and the first occurrence is included.

    Null or empty text gets 0 for every metric and fails the minimum length. Thresholds are
    inclusive. Rows are evaluated independently, so duplicate rows get identical results. Other
    columns are passed through, unless an output column of the same name replaces them. Memory use
    is linear in a document's word count.
    """
    metrics_udf = make_row_udf(
        partial(_compute_metrics, min_repeat=rules.min_repeat), _METRICS_SCHEMA
    )
    n_words = col("n_words")
    base_failed = (n_words < rules.min_words) | (
        100 * col("n_repeat_words") > rules.max_repeat_percent * n_words
    )
    within_limits = (col("n_covered_words") <= rules.max_covered_fraction * n_words) & (
        col("longest_repeat") <= rules.max_longest_repeat
    )
    flags = {"base_failed": base_failed, "kept": ~base_failed & within_limits}
    return (
        with_struct_fields(docs, metrics_udf(text_bytes()))
        .drop(*flags)
        .withColumns(flags)
    )


def drop_low_quality(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return the rows that pass :func:`judge_quality`, with their columns unchanged."""
    packed_df = docs.select(struct("*").alias("row"), "text")
    return judge_quality(packed_df, rules).filter("kept").select("row.*")


def build_suffix_array(tokens: np.ndarray) -> np.ndarray:
    """Build the suffix array by prefix doubling. Token ids must be less than ``len(tokens)``."""
    length, rank, width = len(tokens), tokens, 1
    while True:
        keys = rank * (length + 1)
        keys[:-width] += rank[width:] + 1
        suffix_array = np.argsort(keys)
        keys = keys[suffix_array]
        differs = keys[1:] != keys[:-1]
        if differs.all():
            return suffix_array
        rank = np.zeros(length, np.int64)
        rank[suffix_array[1:]] = np.cumsum(differs)
        width *= 2


def build_lcp_array(
    tokens: np.ndarray, suffix_array: np.ndarray, min_length: int
) -> np.ndarray:
    """Return the longest common prefix (LCP) length of each sorted suffix and its predecessor.

    Lengths below ``min_length`` are reported as 0. Uses Kasai's linear-time algorithm, run only on
    suffixes whose first ``min_length`` tokens match.
    """
    length = len(tokens)
    padded = np.concatenate([tokens, -1 - np.arange(min_length)])
    ranks = np.arange(1, length)
    for offset in range(min_length):
        ranks = ranks[
            padded[suffix_array[ranks] + offset]
            == padded[suffix_array[ranks - 1] + offset]
        ]
    lcp = np.zeros(length + 1, np.int64)
    if not len(ranks):
        return lcp
    ranks = ranks[np.argsort(suffix_array[ranks])]
    values, match_end = padded.tolist(), 0
    for rank, start, prev_start in zip(
        ranks, suffix_array[ranks].tolist(), suffix_array[ranks - 1].tolist()
    ):
        match_length = max(min_length, match_end - start)
        while values[start + match_length] == values[prev_start + match_length]:
            match_length += 1
        lcp[rank], match_end = match_length, start + match_length
    return lcp


def find_maximal_repeats(
    tokens: np.ndarray, suffix_array: np.ndarray, lcp: np.ndarray, min_length: int
) -> Iterator[tuple[int, list[int]]]:
    """Yield the length and start offsets of each maximal repeat of at least ``min_length`` tokens.

    An LCP interval is right-maximal, and is kept if its suffixes are not all preceded by the same
    token. Offsets entirely within a longer repeat's interval are left to that repeat, which keeps
    the runtime linear without changing the union of the spans.
    """
    depths = np.where(lcp >= min_length, lcp, 0)
    if not depths.any():
        return
    preceding_tokens = np.where(suffix_array > 0, tokens[suffix_array - 1], -1)
    left_changes = np.cumsum(
        np.diff(preceding_tokens, prepend=preceding_tokens[0]) != 0
    )
    open_intervals: list[tuple[int, int, list[int]]] = []
    for rank in (1 + np.flatnonzero(depths[1:] + depths[:-1])).tolist():
        depth, left_bound = int(depths[rank]), rank - 1
        while open_intervals and open_intervals[-1][0] > depth:
            length, left_bound, starts = open_intervals.pop()
            if left_changes[rank - 1] != left_changes[left_bound]:
                yield length, starts
        if depth:
            if not open_intervals or open_intervals[-1][0] < depth:
                open_intervals.append((depth, left_bound, []))
            open_intervals[-1][2].extend(suffix_array[rank - 1 : rank + 1].tolist())


def _compute_metrics(text: bytes, min_repeat: int) -> tuple[int, ...]:
    words = text.split()
    lines = [line for line in text.split(b"\n") if line.strip()]
    tokens = np.fromiter(map({}.setdefault, words, count()), np.int64, len(words))
    suffix_array = build_suffix_array(tokens)
    lcp = build_lcp_array(tokens, suffix_array, _SHORT_REPEAT_WORDS)
    short_repeat_mask = build_coverage_mask(
        len(words), suffix_array, suffix_array + np.maximum(lcp[:-1], lcp[1:])
    )

    n_repeats = 0
    repeat_lengths = np.zeros(len(words), np.int64)
    for length, starts in find_maximal_repeats(tokens, suffix_array, lcp, min_repeat):
        n_repeats += 1
        repeat_lengths[starts] = np.maximum(repeat_lengths[starts], length)
    starts = np.flatnonzero(repeat_lengths)
    return (
        len(words),
        len(b"".join(words).decode(errors="replace")),
        len(text) - len(text.translate(None, _SYMBOLS)),
        len(lines) - len(set(lines)),
        int(short_repeat_mask.sum()),
        n_repeats,
        (
            int(
                build_coverage_mask(
                    len(words), starts, starts + repeat_lengths[starts]
                ).sum()
            )
            if n_repeats
            else 0
        ),
        int(repeat_lengths.max(initial=0)),
    )
