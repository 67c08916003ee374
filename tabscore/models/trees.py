"""A binary decision tree over integer codes."""

from __future__ import annotations

from dataclasses import dataclass, replace

import numpy as np

NO_FEATURE = -1
MAX_CODE = np.iinfo(np.int16).max
# Up to this many splits per level, comparing whole columns is faster than looking up the split for each row.
_MAX_SCANNED_SPLITS = 10

# A pattern is routed to node ``left`` if its code in ``column`` is between ``low`` and ``high`` and is not
# in the tree's subset at index ``subset``; otherwise it is routed to ``left + 1``. A leaf points to itself.
NODE_DTYPE = np.dtype(
    [
        ("feature", np.int32),
        ("column", np.int32),
        ("low", np.int16),
        ("high", np.int16),
        ("subset", np.int32),
        ("left", np.int64),
        ("value", np.float64),
        ("gain", np.float64),
    ]
)


def make_leaf_nodes(indices: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Create leaf nodes for the given ``indices`` in a tree's node array."""
    nodes = np.zeros(len(indices), NODE_DTYPE)
    nodes["feature"], nodes["high"], nodes["left"], nodes["value"] = (
        NO_FEATURE,
        MAX_CODE,
        indices,
        values,
    )
    return nodes


@dataclass(frozen=True, eq=False)
class Tree:
    """A tree stored as ``nodes``, root first, and the ``subsets`` of codes that categorical splits send right.

    Subset 0 is empty and is shared by all other nodes.
    """

    nodes: np.ndarray
    subsets: np.ndarray
    depth: int

    def route(self, codes: np.ndarray) -> np.ndarray:
        """Return the leaf index for each row of ``codes``."""
        nodes = self.nodes
        is_column_major = codes.flags.f_contiguous
        if is_column_major and len(nodes) <= 2 * _MAX_SCANNED_SPLITS * self.depth:
            return self._scan(codes.T)
        flat_codes, (row_stride, column_stride) = codes.ravel("A"), (
            (1, len(codes)) if is_column_major else (codes.shape[1], 1)
        )
        row_offsets = np.arange(len(codes)) * row_stride
        column_offsets = nodes["column"].astype(np.int64) * column_stride
        subset_offsets = (
            nodes["subset"] * self.subsets.shape[1] if len(self.subsets) > 1 else None
        )
        current_nodes = 0 if self.depth else np.zeros(len(codes), np.int64)
        for _ in range(self.depth):
            code = flat_codes.take(row_offsets + column_offsets.take(current_nodes))
            goes_right = (code < nodes["low"].take(current_nodes)) | (
                code > nodes["high"].take(current_nodes)
            )
            if subset_offsets is not None:
                goes_right |= self.subsets.reshape(-1).take(
                    subset_offsets.take(current_nodes) + code
                )
            current_nodes = nodes["left"].take(current_nodes) + goes_right
        return current_nodes

    def _scan(self, columns: np.ndarray) -> np.ndarray:
        """Like :meth:`route`, but evaluate one split at a time. Relies on parents preceding their children."""
        current_nodes = np.zeros(columns.shape[1], np.min_scalar_type(len(self.nodes)))
        for node_idx, (feature, column, low, high, subset, left, *_) in enumerate(
            self.nodes.tolist()
        ):
            if feature != NO_FEATURE:
                code = columns[column]
                goes_right = (
                    self.subsets[subset].take(code)
                    if subset
                    else (code < low) | (code > high)
                )
                current_nodes += (current_nodes == node_idx) * (
                    goes_right + current_nodes.dtype.type(left - node_idx)
                )
        return current_nodes.astype(np.int64)

    def predict(self, codes: np.ndarray) -> np.ndarray:
        return self.nodes["value"].take(self.route(codes))

    def splits(self) -> np.ndarray:
        """Return the internal nodes."""
        return self.nodes[self.nodes["feature"] != NO_FEATURE]

    def leaves(self) -> np.ndarray:
        """Return the indices of the reachable leaves in ascending order."""
        left_children = self.splits()["left"]
        reachable = np.sort(np.concatenate([[0], left_children, left_children + 1]))
        return reachable[self.nodes["feature"][reachable] == NO_FEATURE]

    def with_values(self, values: np.ndarray) -> Tree:
        nodes = self.nodes.copy()
        nodes["value"] = values
        return replace(self, nodes=nodes)

    def to_dict(self) -> dict:
        return {
            "nodes": self.nodes.tolist(),
            "subsets": self.subsets.astype(int).tolist(),
            "depth": self.depth,
        }

    @classmethod
    def from_dict(cls, data: dict) -> Tree:
        return cls(
            np.array(list(map(tuple, data["nodes"])), NODE_DTYPE),
            np.array(data["subsets"], bool),
            data["depth"],
        )
