"""Word and sliding-window hashes that are deterministic across processes."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import xxhash

_BASE = np.uint64(0x9E3779B97F4A7C15)


def hash_words(words: Sequence[bytes] | Sequence[str]) -> np.ndarray:
    """Return a 64-bit hash of each word."""
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))


def hash_windows(hashes: np.ndarray, width: int) -> np.ndarray:
    """Return the Karp-Rabin rolling hash of each window of ``width`` values, modulo 2**64.

    Uses prefix sums, so the running time is independent of the window width.
    """
    num_windows = len(hashes) - width + 1
    if num_windows <= 0:
        return np.empty(0, np.uint64)
    prefix_sums = np.zeros(len(hashes) + 1, np.uint64)
    np.cumsum(hashes * np.cumprod(np.full(len(hashes), _BASE)), out=prefix_sums[1:])
    inverse_powers = np.cumprod(
        np.full(num_windows, pow(int(_BASE), -1, 2**64), np.uint64)
    )
    return (prefix_sums[width:] - prefix_sums[:num_windows]) * inverse_powers


def combine_hashes(first: np.ndarray, second: np.ndarray | np.uint64) -> np.ndarray:
    """Hash each ordered pair, mixing the bits with the SplitMix64 finaliser."""
    mixed = first * _BASE + second
    mixed ^= mixed >> np.uint64(30)
    mixed *= np.uint64(0xBF58476D1CE4E5B9)
    mixed ^= mixed >> np.uint64(27)
    mixed *= np.uint64(0x94D049BB133111EB)
    mixed ^= mixed >> np.uint64(31)
    return mixed
