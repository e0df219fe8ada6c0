"""Use recompression to assign the same anchor to identical word windows.

Recompression (Jeż, "Faster Fully Compressed Pattern Matching by Recompression", 2015) shortens a
sequence in rounds. Each round replaces every run of equal symbols with a new symbol, partitions the
alphabet into left and right symbols, and replaces every left-right pair. Here a new symbol is the
hash of what it replaces and one bit of that hash selects its side, so all tasks agree on both
without a shared dictionary.

A symbol depends only on its *support*: the words it covers and the few neighbours that determine
its boundaries. Symbols whose support lies inside a window are its *interior* symbols, and are the
same wherever that window occurs. A window's *anchor* is its highest-level interior symbol plus the
surrounding words. Adjacent windows usually share an anchor, so anchors are far fewer than windows.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from cliplake.llm.hashing import combine_hashes, hash_windows

MAX_WINDOW = 2**12
_OFFSET_BITS = np.uint64(12)
_LEVEL_BITS = np.uint64(5)


class SymbolLevel(NamedTuple):
    """One recompression level: symbol hashes (``names``), boundary word offsets and supports."""

    names: np.ndarray
    bounds: np.ndarray
    support_starts: np.ndarray
    support_ends: np.ndarray

    def merged(
        self,
        hashes: np.ndarray,
        boundaries: np.ndarray,
        left: np.ndarray,
        right: np.ndarray,
    ) -> SymbolLevel:
        """Merge the symbols between ``boundaries``, with supports spanning ``left`` to ``right``.

        The ends of the sequence act as sentinel neighbours whose support fits in no window.
        """
        sentinel = self.bounds[-1] + 1
        return SymbolLevel(
            hashes,
            self.bounds[boundaries],
            np.append(self.support_starts, -sentinel)[left],
            np.append(self.support_ends, sentinel)[right],
        )


def compress_runs(symbols: SymbolLevel) -> SymbolLevel:
    """Replace each maximal run with a hash of its symbol and length."""
    hashes = symbols.names
    boundaries = np.flatnonzero(
        np.concatenate([[True], hashes[1:] != hashes[:-1], [True]])
    )
    run_hashes = combine_hashes(
        hashes[boundaries[:-1]], np.diff(boundaries).view(np.uint64)
    )
    return symbols.merged(run_hashes, boundaries, boundaries[:-1] - 1, boundaries[1:])


def compress_pairs(symbols: SymbolLevel) -> SymbolLevel:
    """Replace each adjacent left-right pair with a hash of both symbols."""
    hashes = symbols.names
    is_right = (hashes & np.uint64(1)).astype(bool)
    boundaries = np.flatnonzero(
        np.concatenate([[True], is_right[:-1] | ~is_right[1:], [True]])
    )
    first, last = boundaries[:-1], boundaries[1:] - 1
    # An unpaired symbol depends on the neighbour it could have paired with, so extend its support.
    return symbols.merged(
        combine_hashes(hashes[first], hashes[last]),
        boundaries,
        first - is_right[first],
        last + ~is_right[last],
    )


def iter_levels(word_hashes: np.ndarray, rounds: int) -> Iterator[SymbolLevel]:
    """Yield the word hashes as the initial level, then the level after each round."""
    positions = np.arange(len(word_hashes) + 1)
    symbols = SymbolLevel(word_hashes, positions, positions[:-1], positions[1:])
    yield symbols
    for _ in range(rounds):
        symbols = compress_pairs(compress_runs(symbols))
        yield symbols


def compute_window_anchors(word_hashes: np.ndarray, window: int) -> np.ndarray:
    """Return the anchor hash for each sliding window of ``window`` words.

    The hash depends only on the words in the window. An anchor spans just over half the window,
    centred on its symbol. Ties between symbols go to the larger hash, then the later position.
    """
    n_windows = len(word_hashes) - window + 1
    anchor_length = window // 2 + 1
    if n_windows <= 0:
        return np.empty(0, np.uint64)
    best_anchors = np.zeros(n_windows, np.uint64)
    # Supports roughly double each round, so later rounds would have no interior symbols.
    for level, symbols in enumerate(
        iter_levels(word_hashes, max(window.bit_length() - 2, 1))
    ):
        starts = (symbols.bounds[:-1] + symbols.bounds[1:] - anchor_length) // 2
        first_window = np.maximum(
            np.maximum(symbols.support_ends, starts + anchor_length) - window, 0
        )
        last_window = np.minimum(
            np.minimum(symbols.support_starts, starts), n_windows - 1
        )
        ranks = (np.uint64(level) << (np.uint64(64) - _LEVEL_BITS)) | (
            symbols.names >> (_LEVEL_BITS + _OFFSET_BITS) << _OFFSET_BITS
        )
        while len(active := np.flatnonzero(first_window <= last_window)):
            first_window, last_window, starts, ranks = (
                a[active] for a in (first_window, last_window, starts, ranks)
            )
            np.maximum.at(
                best_anchors,
                first_window,
                ranks | (starts - first_window).view(np.uint64),
            )
            first_window += 1
    offsets = (best_anchors & np.uint64(MAX_WINDOW - 1)).view(np.int64)
    return combine_hashes(
        best_anchors >> _OFFSET_BITS,
        hash_windows(word_hashes, anchor_length)[np.arange(n_windows) + offsets],
    )
