"""NumPy helpers for ragged arrays."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

# 2^64 divided by the golden ratio: the odd Fibonacci hashing multiplier, which mixes a value into the high bits.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)


def find_runs(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and exclusive end indices of each run of true values in ``mask``."""
    boundaries = np.flatnonzero(np.diff(mask, prepend=False, append=False))
    return boundaries[::2], boundaries[1::2]


def concat_ranges(starts: np.ndarray | int, counts: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[start, start + count)`` given by ``starts`` and ``counts``."""
    return np.arange(counts.sum()) + np.repeat(
        starts - (np.cumsum(counts) - counts), counts
    )


def shift_array(values: np.ndarray, offset: int, fill_value: int = 0) -> np.ndarray:
    """Shift ``values`` right by ``offset`` (left if negative), padding with ``fill_value``."""
    shifted = np.full_like(values, fill_value)
    if offset > 0:
        shifted[offset:] = values[:-offset]
    else:
        shifted[:offset] = values[-offset:]
    return shifted


def run_start_mask(sorted_values: np.ndarray) -> np.ndarray:
    """Return a mask that marks the first element of each run of equal values."""
    mask = np.ones(len(sorted_values), bool)
    np.not_equal(sorted_values[1:], sorted_values[:-1], out=mask[1:])
    return mask


def distinct(values: np.ndarray) -> np.ndarray:
    """Return the distinct values in ascending order. For integers, sorting is several times faster than ``np.unique``."""
    sorted_values = np.sort(values)
    return sorted_values.compress(run_start_mask(sorted_values))


def slices_by_weight(weights: np.ndarray, limit: int) -> Iterator[slice]:
    """Yield consecutive slices with total weight at most ``limit``. An element over the limit gets its own slice."""
    cum_weights = np.cumsum(weights, dtype=np.int64)
    start = 0
    while start < len(weights):
        stop = max(
            start + 1,
            int(
                np.searchsorted(
                    cum_weights, cum_weights[start] - weights[start] + limit, "right"
                )
            ),
        )
        yield slice(start, stop)
        start = stop
