"""Bitmask-based traversal of many small trees at once, based on QuickScorer (Lucchese et al., 2015).

Each leaf is represented by one bit. A lookup table per column stores the reachable leaves for every code and tree.
ANDing the masks for a row's codes leaves only its leaf's bit set, so a row costs one lookup per column, not per split.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

import numpy as np

from tabscore.models.trees import NO_FEATURE, Tree

MAX_LEAVES = 64
MAX_TABLE_BYTES = 16 * 1024 * 1024
# Evaluating one split for a row costs about as much as ANDing this many bytes of masks.
BYTES_PER_SPLIT = 40
# Sized so that each chunk of masks fits in the CPU cache.
_CHUNK_BYTES = 128 * 1024


class LeafMasks:
    """Finds each row's leaf in ``trees``. Falls back to per-tree traversal if bitmasks would be too large or slower."""

    def __init__(self, trees: Sequence[Tree]):
        self._trees = trees
        self.leaves = [tree.leaves() for tree in trees]
        self._tables: dict[int, np.ndarray] = {}
        max_leaf_count = max(map(len, self.leaves), default=1)
        table_sizes = _lookup_table_sizes(trees)
        mask_dtype = np.min_scalar_type(2 ** min(max_leaf_count, MAX_LEAVES) - 1)
        self._row_bytes, num_splits = len(trees) * mask_dtype.itemsize, sum(
            len(leaves) - 1 for leaves in self.leaves
        )
        within_limits = (
            max_leaf_count <= MAX_LEAVES
            and sum(table_sizes.values()) * self._row_bytes <= MAX_TABLE_BYTES
        )
        if (
            within_limits
            and len(table_sizes) * self._row_bytes <= num_splits * BYTES_PER_SPLIT
        ):
            full_masks = np.array(
                [2 ** len(leaves) - 1 for leaves in self.leaves], mask_dtype
            )
            self._tables = {
                column: np.tile(full_masks, (size, 1))
                for column, size in table_sizes.items()
            }
            for tree_idx in range(len(trees)):
                self._rule_out(tree_idx)

    def ranks(self, codes: np.ndarray) -> Iterable[np.ndarray]:
        """For each tree, return the zero-based index into its ``leaves`` that each row of ``codes`` reaches."""
        if not self._tables:
            rank_lookups = (
                np.searchsorted(leaves, np.arange(leaves[-1] + 1))
                for leaves in self.leaves
            )
            return (
                lookup.take(tree.route(codes))
                for lookup, tree in zip(rank_lookups, self._trees, strict=True)
            )
        leaf_ranks = np.empty((len(self._trees), len(codes)), np.uint8)
        chunk_size = max(_CHUNK_BYTES // self._row_bytes, 1)
        for start in range(0, len(codes), chunk_size):
            chunk = codes[start : start + chunk_size]
            masks = (
                table.take(chunk[:, column], axis=0, mode="clip")
                for column, table in self._tables.items()
            )
            reachable = next(masks)
            for mask in masks:
                reachable &= mask
            leaf_ranks[:, start : start + chunk_size] = np.bitwise_count(
                reachable - 1
            ).T
        return leaf_ranks

    def _rule_out(self, tree_idx: int) -> None:
        """For each split in one tree, clear the leaf bits of the branch that each code does not take."""
        tree = self._trees[tree_idx]
        node_masks = {
            leaf: 1 << rank for rank, leaf in enumerate(self.leaves[tree_idx].tolist())
        }
        for node_id, (feature, column, low, high, subset, left, *_) in reversed(
            list(enumerate(tree.nodes.tolist()))
        ):
            if feature != NO_FEATURE:
                masks, node_masks[node_id] = (
                    self._tables[column][:, tree_idx],
                    node_masks[left] | node_masks[left + 1],
                )
                code = np.arange(len(masks))
                goes_right = (
                    tree.subsets[subset].take(code, mode="clip")
                    if subset
                    else (code < low) | (code > high)
                )
                masks &= ~np.where(
                    goes_right,
                    masks.dtype.type(node_masks[left]),
                    masks.dtype.type(node_masks[left + 1]),
                )


def _lookup_table_sizes(trees: Sequence[Tree]) -> dict[int, int]:
    """Return the number of codes to distinguish per split column. Higher codes are clipped to the last entry."""
    table_sizes: dict[int, int] = {}
    for tree in trees:
        for _, column, _, high, subset, *_ in tree.splits().tolist():
            table_sizes[column] = max(
                table_sizes.get(column, 0),
                tree.subsets.shape[1] if subset else high + 2,
            )
    return table_sizes
