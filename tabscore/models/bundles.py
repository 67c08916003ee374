"""Feature bundling for faster histogram aggregation.

Leaf trees use similar splits, so many encoded columns have few distinct code combinations. Pre-aggregating patterns
by combination, then aggregating those sums by code, takes one pass over the patterns instead of one per column.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

# Below this many patterns, task scheduling overhead outweighs any savings from bundling.
MIN_PATTERNS = 12_000
# Minimum ratio of patterns to distinct combinations in a bundle.
PATTERNS_PER_COMBINATION = 32
# Number of recent bundles to try for a column before creating a new one.
_MAX_OPEN_BUNDLES = 4


class FeatureBundle(NamedTuple):
    """Bundled ``columns``, with each pattern's ``combination`` ID and each combination's histogram ``bins``."""

    columns: list[int]
    combination: np.ndarray
    bins: np.ndarray

    def add(
        self,
        histograms: np.ndarray,
        patterns: np.ndarray,
        nodes: np.ndarray,
        sums: np.ndarray,
    ) -> None:
        """Accumulate the ``sums`` of ``patterns`` into ``histograms`` in place, at the rows indexed by ``nodes``."""
        n_combos, (n_nodes, n_bins) = len(self.bins), histograms.shape
        keys = nodes * n_combos + self.combination.take(patterns)
        combo_sums = np.zeros(n_nodes * n_combos, complex)
        np.add.at(combo_sums, keys, sums)
        nonzero = np.flatnonzero(combo_sums != 0)
        node_ids, combo_ids = np.divmod(nonzero, n_combos)
        bin_indices = self.bins.take(combo_ids, axis=0) + (node_ids * n_bins)[:, None]
        np.add.at(
            histograms.reshape(-1),
            bin_indices.reshape(-1),
            combo_sums.take(nonzero).repeat(len(self.columns)),
        )


def find_bundles(codes: np.ndarray, widths: Sequence[int]) -> tuple[FeatureBundle, ...]:
    """Greedily group columns into disjoint bundles of two or more, omitting columns that cannot be bundled."""
    if len(codes) < MIN_PATTERNS:
        return ()
    groups: list[tuple[list[int], np.ndarray]] = []
    for col_idx, (col_codes, width) in enumerate(zip(codes.T, widths, strict=True)):
        for columns, combo_ids in groups[-_MAX_OPEN_BUNDLES:]:
            composite_keys = combo_ids * width + col_codes
            seen = np.zeros(composite_keys.max() + 1, bool)
            seen[composite_keys] = True
            if np.count_nonzero(seen) * PATTERNS_PER_COMBINATION <= len(codes):
                columns.append(col_idx)
                combo_ids[:] = np.searchsorted(np.flatnonzero(seen), composite_keys)
                break
        else:
            groups.append(([col_idx], np.unique(col_codes, return_inverse=True)[1]))
    offsets = np.cumsum([0, *widths], dtype=np.int32)
    return tuple(
        _build_bundle(codes, offsets, *group) for group in groups if len(group[0]) > 1
    )


def _build_bundle(
    codes: np.ndarray, offsets: np.ndarray, columns: list[int], combo_ids: np.ndarray
) -> FeatureBundle:
    example_rows = np.zeros(combo_ids.max() + 1, np.int64)
    example_rows[combo_ids] = np.arange(len(codes))
    bins = np.ascontiguousarray(codes[np.ix_(example_rows, columns)] + offsets[columns])
    return FeatureBundle(
        columns, combo_ids.astype(np.min_scalar_type(len(example_rows))), bins
    )
