"""Locally consistent parsing of a token sequence into progressively longer symbols by recompression (Jeż, 2015).

Each round merges runs and pairs of adjacent symbols into new ones. A new symbol is identified by a hash of its parts,
so all tasks agree on its identifier and no dictionary has to be shuffled between rounds.

Merges are determined by the *priority* of each symbol boundary: a hash of the two adjacent tokens, or zero if they
are equal. A boundary whose priority is a local minimum is removed to form a pair; a plateau of such minima forms a
run. Merges never overlap, and a symbol depends only on its own tokens and one token on either side. Identical
substrings therefore have the same interior symbols, regardless of context.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from tabscore.llm.arrays import run_start_mask, concat_ranges
from tabscore.llm.text import mix_hash

_UNBREAKABLE_PRIORITY = ~np.uint64(0)
_LENGTH_BITS = np.uint64(6)
# Number of windows parsed per batch, chosen so that the arrays fit in the CPU cache.
_WINDOWS_AT_ONCE = 1 << 16


class Symbols(NamedTuple):
    """Symbols spanning ``lengths`` tokens from ``starts``. ``names`` are hashes that include both boundary priorities."""

    starts: np.ndarray
    lengths: np.ndarray
    names: np.ndarray


def recompress(tokens: np.ndarray, max_length: int) -> Iterator[Symbols]:
    """Yield the tokens as symbols, then each round's new symbols of up to ``max_length`` tokens."""
    priorities = np.full(len(tokens) + 1, _UNBREAKABLE_PRIORITY)
    priorities[1:-1] = (
        mix_hash(mix_hash(tokens[:-1]) + tokens[1:]) >> np.uint64(1)
    ) * (tokens[:-1] != tokens[1:])
    hashes = tokens
    offsets = np.arange(len(priorities))
    new = np.arange(len(tokens))
    while len(new):
        yield Symbols(
            offsets[new],
            offsets[new + 1] - offsets[new],
            mix_hash(mix_hash(priorities[new] + hashes[new]) + priorities[new + 1]),
        )
        boundaries = np.flatnonzero(~_local_minima_mask(priorities))
        merged = np.flatnonzero(np.diff(boundaries) > 1)
        merged_hashes = _hash_merged_symbols(
            hashes, boundaries[merged], boundaries[merged + 1] - boundaries[merged]
        )
        hashes = hashes[boundaries[:-1]]
        offsets = offsets[boundaries]
        priorities = priorities[boundaries]
        hashes[merged] = merged_hashes
        new = merged[offsets[merged + 1] - offsets[merged] <= max_length]


def find_anchors(tokens: np.ndarray, window: int) -> np.ndarray:
    """Return the anchor of each sliding window of ``window`` tokens: its maximum interior symbol by length, then hash.

    Identical windows share an anchor. Symbol length is capped at two fifths of a window, so that one symbol can
    anchor several consecutive windows.
    """
    batch_starts = range(0, len(tokens) - window + 1, _WINDOWS_AT_ONCE)
    batch_anchors = [
        _compute_anchors(tokens[start : start + _WINDOWS_AT_ONCE + window - 1], window)
        for start in batch_starts
    ]
    return np.concatenate([np.zeros(0, np.uint64), *batch_anchors])


def _compute_anchors(tokens: np.ndarray, window: int) -> np.ndarray:
    max_length = min(2 * window // 5, (1 << int(_LENGTH_BITS)) - 1)
    by_length = np.zeros((max_length, len(tokens)), np.uint64)
    for starts, lengths, hashes in recompress(tokens, max_length):
        by_length[lengths - 1, starts] = (
            lengths.astype(np.uint64) << 64 - _LENGTH_BITS | hashes >> _LENGTH_BITS
        )
    sliding_max = by_length[0]
    for span in range(2, window - 1):
        sliding_max = np.maximum(sliding_max[:-1], sliding_max[1:])
        if span <= max_length:
            np.maximum(
                sliding_max, by_length[span - 1, : len(sliding_max)], out=sliding_max
            )
    return sliding_max[1:-1]


def _local_minima_mask(priorities: np.ndarray) -> np.ndarray:
    """Return a mask of the priorities, or runs of equal priorities, that are lower than both neighbours."""
    run_starts = np.flatnonzero(run_start_mask(priorities))
    run_priorities = priorities[run_starts]
    is_minimum = np.zeros(len(run_starts), bool)
    is_minimum[1:-1] = run_priorities[1:-1] < np.minimum(
        run_priorities[:-2], run_priorities[2:]
    )
    return np.repeat(is_minimum, np.diff(run_starts, append=len(priorities)))


def _hash_merged_symbols(
    names: np.ndarray, starts: np.ndarray, counts: np.ndarray
) -> np.ndarray:
    """Hash each run or pair made up of ``counts`` symbols beginning at ``starts``."""
    offsets = concat_ranges(0, counts)
    part_hashes = mix_hash(
        names[np.repeat(starts, counts) + offsets] + offsets.astype(np.uint64)
    )
    return np.add.reduceat(part_hashes, np.cumsum(counts) - counts)
