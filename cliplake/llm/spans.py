"""Convert between spans and boolean position masks within a text."""

from __future__ import annotations

import numpy as np


def build_coverage_mask(
    length: int, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """Return a mask of the positions covered by any span. Ends are exclusive; spans may overlap."""
    deltas = np.bincount(starts, minlength=length + 1) - np.bincount(
        ends, minlength=length + 1
    )
    return np.cumsum(deltas[:length]) > 0


def stretches(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the starts and exclusive ends of the runs of true values in ``mask``."""
    boundaries = np.flatnonzero(np.diff(mask, prepend=False, append=False))
    return boundaries[::2], boundaries[1::2]
