"""Count pairs of frequency ranks by direct addressing.

The matrix of all pairs is split into square tiles. Because frequent items have low ranks, most occurrences
fall in a few tiles near the origin. Those are counted in dense arrays, and the sparse tiles as sorted
coordinate lists.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from tabscore.llm.arrays import run_start_mask

TILE_BITS = 8
# A tile uses a dense array if it has at most this many cells per occurrence, which also bounds memory usage.
CELLS_PER_OCCURRENCE = 8


def count_pairs(
    left: np.ndarray, right: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct pairs as ``left * width + right``, and their counts. ``right`` must be below ``width``."""
    cells_per_tile = 1 << 2 * TILE_BITS
    offset_mask = (1 << TILE_BITS) - 1
    tiles = pa.array(
        (left & ~offset_mask) * width + (right & ~offset_mask)
    ).dictionary_encode()
    tile_origins = tiles.dictionary.to_numpy()
    tile_indices = tiles.indices.to_numpy()
    is_dense = np.bincount(tile_indices) * CELLS_PER_OCCURRENCE >= cells_per_tile
    in_dense_tile = is_dense[tile_indices]

    tile_offsets = (np.cumsum(is_dense) - 1) * cells_per_tile
    cell_counts = np.bincount(
        tile_offsets[tile_indices[in_dense_tile]]
        + ((left[in_dense_tile] & offset_mask) << TILE_BITS)
        + (right[in_dense_tile] & offset_mask)
    )
    nonzero = np.flatnonzero(cell_counts)
    dense_pairs = (
        tile_origins[is_dense][nonzero // cells_per_tile]
        + (nonzero >> TILE_BITS & offset_mask) * width
        + (nonzero & offset_mask)
    )

    sparse_pairs = np.sort(left[~in_dense_tile] * width + right[~in_dense_tile])
    run_starts = np.flatnonzero(run_start_mask(sparse_pairs))
    sparse_counts = np.diff(run_starts, append=len(sparse_pairs))
    return np.append(dense_pairs, sparse_pairs[run_starts]), np.append(
        cell_counts[nonzero], sparse_counts
    )
