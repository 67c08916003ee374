"""Branch-and-bound search on decomposed data, or BOND (de Vries, Mamoulis, Nes and Kersten, 2002).

Vectors are stored in columnar form, one array per dimension. A query scans its highest-magnitude dimensions first.
The minimum and maximum contributions of the remaining dimensions bound each row's score, and a row is pruned from
the candidate bitmap as soon as those bounds rule it out. Only the remaining candidates are scored in full.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass, field

import numpy as np

from tabscore.llm.vectors import integers

# Number of dimensions scanned between pruning passes.
DIMENSIONS_PER_STEP = 8


@dataclass
class RangeTopK:
    """Collector for the top ``k`` scores between ``low`` and ``high``, inclusive.

    ``best`` holds the (score, id) pairs found so far, sorted by descending score and then ascending id.
    """

    k: int
    low: float = -math.inf
    high: float = math.inf
    best: list[tuple[int, int]] = field(default_factory=list)

    @property
    def floor(self) -> float:
        """The minimum score a new row needs to enter the top ``k``."""
        return self.best[-1][0] if len(self.best) == self.k else self.low

    def admits(
        self, partial_scores: np.ndarray, min_remaining: int, max_remaining: int
    ) -> np.ndarray:
        """Return a mask of rows that can still reach the top ``k``, given bounds on the rest of their scores."""
        threshold = self.floor
        within_upper_bound = partial_scores[partial_scores <= self.high - max_remaining]
        if len(within_upper_bound) >= self.k:
            threshold = max(
                threshold,
                int(np.partition(within_upper_bound, -self.k)[-self.k]) + min_remaining,
            )
        return (partial_scores >= threshold - max_remaining) & (
            partial_scores <= self.high - min_remaining
        )

    def offer(self, scores: np.ndarray, ids: np.ndarray) -> None:
        """Merge rows with exact scores into the current top ``k``."""
        in_range_idx = np.flatnonzero((scores >= self.floor) & (scores <= self.high))
        top_idx = in_range_idx[
            np.lexsort((ids[in_range_idx], -scores[in_range_idx]))[: self.k]
        ]
        candidates = zip(scores[top_idx].tolist(), ids[top_idx].tolist(), strict=True)
        self.best = sorted(
            [*self.best, *candidates], key=lambda pair: (-pair[0], pair[1])
        )[: self.k]


class ColumnarVectors:
    """Vectors with unique ``ids``, stored as one array per dimension with per-dimension min/max statistics."""

    def __init__(self, ids: np.ndarray, values: np.ndarray):
        self.ids = ids
        self._largest = float(np.abs(values).max())
        self._values = integers(values, self._largest)
        self._extremes = np.stack([self._values.min(axis=1), self._values.max(axis=1)])

    def scan(
        self, query: np.ndarray, eligible: np.ndarray, collectors: Sequence[RangeTopK]
    ) -> int:
        """Pass the unpruned ``eligible`` rows to each collector and return the number of values read."""
        magnitudes = np.abs(query[: len(self._values)])
        dim_order = np.argsort(-magnitudes, kind="stable")[
            : np.count_nonzero(magnitudes)
        ]
        weights = integers(
            query[dim_order], float(magnitudes.sum()) * max(self._largest, 1.0)
        )
        term_bounds = np.sort(self._extremes[:, dim_order] * weights, axis=0)
        min_remaining, max_remaining = np.cumsum(term_bounds[:, ::-1], axis=1)[
            :, ::-1
        ].tolist()
        row_idx = np.flatnonzero(eligible)
        scores, num_read = np.zeros(len(row_idx), weights.dtype), 0
        for start in range(0, len(dim_order), DIMENSIONS_PER_STEP):
            if start:
                is_candidate = np.logical_or.reduce(
                    [
                        collector.admits(
                            scores, min_remaining[start], max_remaining[start]
                        )
                        for collector in collectors
                    ]
                )
                row_idx, scores = row_idx[is_candidate], scores[is_candidate]
            values = self._values[dim_order[start : start + DIMENSIONS_PER_STEP]].take(
                row_idx, axis=1
            )
            scores, num_read = (
                scores
                + (weights[start : start + DIMENSIONS_PER_STEP, None] * values).sum(
                    axis=0
                ),
                num_read + values.size,
            )
        for collector in collectors:
            collector.offer(scores, self.ids[row_idx])
        return num_read
