"""Decision tree split finding from histograms aggregated by Spark.

A histogram holds two sums for each code of each column: a *signal*, such as a gradient or a count of
positives, and its *weight*. They are packed into the real and imaginary parts of one complex number, so
that a single NumPy operation adds both.
"""

from __future__ import annotations

import heapq
import math
from dataclasses import dataclass, replace
from typing import NamedTuple

import numpy as np

from tabscore.models.features import CATEGORY, FeatureSpace
from tabscore.models.trees import MAX_CODE, NO_FEATURE, Tree, make_leaf_nodes

# Sums below this fraction of the root's weight are treated as floating-point error.
NOISE_TOLERANCE = 1e-12
# Prior weight that shrinks a category level's mean towards the node mean before levels are sorted.
CATEGORY_SMOOTHING = 10.0
# Maximum number of histogram entries aggregated per tree in one job. Wider tree levels take several jobs.
MAX_TREE_ENTRIES = 500_000

_EPSILON = 1e-300


@dataclass(frozen=True)
class NewtonCriterion:
    """Second-order gain and leaf values, with L1 and L2 penalties (Chen and Guestrin, 2016)."""

    l1: float = 0.0
    l2: float = 0.0

    def value(self, sums: np.ndarray) -> np.ndarray:
        return self._shrunk(sums.real) / np.maximum(sums.imag + self.l2, _EPSILON)

    def score(self, sums: np.ndarray) -> np.ndarray:
        return self._shrunk(sums.real) * self.value(sums)

    def _shrunk(self, signal: np.ndarray) -> np.ndarray:
        return signal - np.clip(signal, -self.l1, self.l1) if self.l1 else signal


@dataclass(frozen=True)
class ImpurityCriterion:
    """Split criterion using the decrease in ``gini`` or ``entropy`` as gain and the positive rate as leaf value."""

    measure: str = "gini"

    def value(self, sums: np.ndarray) -> np.ndarray:
        return sums.real / np.maximum(sums.imag, _EPSILON)

    def score(self, sums: np.ndarray) -> np.ndarray:
        prob = self.value(sums)
        negatives = sums.imag - sums.real
        if self.measure == "gini":
            return -2 * prob * negatives
        return sums.real * np.log(np.maximum(prob, _EPSILON)) + negatives * np.log(
            np.maximum(1 - prob, _EPSILON)
        )


@dataclass(frozen=True)
class GrowthParams:
    """Split constraints and feature sampling settings for a tree.

    ``feature_share`` controls feature sampling per tree, and ``split_features`` (a count or ``"sqrt"``)
    controls feature sampling per node.
    """

    criterion: NewtonCriterion | ImpurityCriterion
    depth: int
    leaves: int | None = None
    min_child_weight: float = 0.0
    min_gain: float = 0.0
    feature_share: float = 1.0
    split_features: int | str | None = None
    min_split_weight: float = 0.0


def num_split_features(split_features: int | str | None, num_features: int) -> int:
    """Return the number of features to sample per node, capped at ``num_features``."""
    requested = math.isqrt(num_features) if split_features == "sqrt" else split_features
    return min(requested or num_features, num_features)


class SplitCandidates:
    """All candidate splits of a feature space, each expressed as the range of codes sent to the left child.

    A flag uses a single code. A numeric feature uses a range up to some bin, with or without the missing-value
    code. A categorical feature also uses a range once its levels are sorted by mean signal (Fisher, 1958).
    """

    def __init__(self, space: FeatureSpace):
        widths = space.widths
        self.offsets = np.cumsum([0, *widths])
        self.widest = max(widths)
        self.feature_count = len(space.features)
        self.nodes_per_pass = max(2, MAX_TREE_ENTRIES // int(self.offsets[-1]))
        self.categories = [
            f.column
            for f in space.features
            if not f.level and space.fields[f.column].kind == CATEGORY
        ]
        ranges = []
        for feature_idx, (_, column, level) in enumerate(space.features):
            if level:
                ranges.append((feature_idx, column, level, level))
            else:
                lows = (0,) if column in self.categories else (0, 1)
                ranges += [
                    (feature_idx, column, low, high)
                    for low in lows
                    for high in range(low, widths[column] - 1)
                ]
        self.feature, self.column, self.low, self.high = (
            np.array(ranges, np.int64).reshape(-1, 4).T
        )
        self.start, self.stop = (
            self.offsets[self.column] + self.low,
            self.offsets[self.column] + self.high + 1,
        )


class NodeSums(NamedTuple):
    """Histograms for the requested nodes and totals for every leaf."""

    histograms: np.ndarray
    totals: np.ndarray


class _PendingLevel(NamedTuple):
    """A batch of ``nodes`` at one ``depth`` awaiting histograms. Only those indexed by ``summed`` are aggregated.

    Below the root, nodes are sibling pairs. The heavier sibling's histogram is derived by subtraction from ``parents``.
    """

    depth: int
    nodes: np.ndarray
    summed: np.ndarray
    parents: np.ndarray | None = None

    def histograms(self, aggregated: np.ndarray, noise: float) -> np.ndarray:
        if self.parents is None:
            return aggregated
        child_hists = np.repeat(aggregated, 2, axis=0)
        sibling_hists = self.parents - aggregated
        # Zero out floating-point error in empty bins, where it would break ties between thresholds.
        child_hists[self.summed ^ 1] = np.where(
            np.abs(sibling_hists) > noise, sibling_hists, 0
        )
        return child_hists


class TreeGrower:
    """Grows one tree level by level: get the next nodes from :meth:`wanted`, then pass their sums to :meth:`accept`.

    ``sums`` and all leaf values always reflect the most recently accepted sums.
    """

    def __init__(
        self,
        candidates: SplitCandidates,
        params: GrowthParams,
        rng: np.random.Generator,
    ):
        self.candidates = candidates
        self.rules = params
        self.rng = rng
        self.tree = Tree(
            make_leaf_nodes(np.arange(1), np.zeros(1)),
            np.zeros((1, candidates.widest), bool),
            0,
        )
        self.sums = np.zeros(1, complex)
        self._waiting = [_PendingLevel(0, np.arange(1), np.arange(1))]
        is_sampled = rng.permutation(candidates.feature_count) < max(
            1, int(params.feature_share * candidates.feature_count)
        )
        self._allowed = np.flatnonzero(is_sampled[candidates.feature])

    @property
    def is_complete(self) -> bool:
        return not self._waiting

    def wanted(self) -> np.ndarray:
        """Return the nodes whose histograms are needed next."""
        return (
            self._waiting[-1].nodes[self._waiting[-1].summed]
            if self._waiting
            else np.arange(0)
        )

    def accept(self, node_sums: NodeSums) -> None:
        """Update the leaf values, split the pending nodes, and queue their children."""
        self.sums = node_sums.totals
        self.tree = self.tree.with_values(
            self.rules.criterion.value(self._with_inner_nodes(self.sums))
        )
        if self.is_complete:
            return
        level = self._waiting.pop()
        depth, nodes = level.depth, level.nodes
        can_split = self.sums[nodes].imag >= max(
            2 * self.rules.min_child_weight, self.rules.min_split_weight
        )
        if not (can_split.any() and len(self._allowed)):
            return
        histograms = level.histograms(
            node_sums.histograms, NOISE_TOLERANCE * self.sums.imag.sum()
        )
        self._split(nodes[can_split], histograms[can_split], depth)
        can_expand = (
            self._prune()
            if self.rules.leaves
            else self.tree.nodes["feature"] != NO_FEATURE
        )
        if depth + 1 < self.rules.depth:
            self._queue_children(
                nodes[can_expand[nodes]], histograms[can_expand[nodes]], depth + 1
            )

    def _queue_children(
        self, parents: np.ndarray, histograms: np.ndarray, depth: int
    ) -> None:
        batch_size = self.candidates.nodes_per_pass
        for start in range(0, len(parents), batch_size):
            siblings = self.tree.nodes["left"][
                parents[start : start + batch_size], None
            ] + (0, 1)
            lighter_idx = 2 * np.arange(len(siblings)) + self.sums[
                siblings
            ].imag.argmin(axis=1)
            self._waiting.append(
                _PendingLevel(
                    depth,
                    siblings.reshape(-1),
                    lighter_idx,
                    histograms[start : start + batch_size],
                )
            )

    def _with_inner_nodes(self, leaf_sums: np.ndarray) -> np.ndarray:
        """Propagate leaf sums to the internal nodes if pruning could turn those back into leaves."""
        if not self.rules.leaves:
            return leaf_sums
        sums = leaf_sums.copy()
        internal_ids = np.flatnonzero(self.tree.nodes["feature"] != NO_FEATURE)
        left = self.tree.nodes["left"][internal_ids]
        for _ in range(self.tree.depth):
            sums[internal_ids] = sums[left] + sums[left + 1]
        return sums

    def _split(self, nodes: np.ndarray, histograms: np.ndarray, depth: int) -> None:
        """Apply the best valid split, if any, to each of ``nodes``."""
        candidates = self.candidates
        totals = self.sums[nodes, None]
        prefix_sums = np.zeros((len(nodes), histograms.shape[1] + 1), complex)
        prefix_sums[:, 1:] = histograms
        level_ranks = {
            column: self._sort_levels(prefix_sums, column, totals)
            for column in candidates.categories
        }
        np.cumsum(prefix_sums, axis=1, out=prefix_sums)
        starts = candidates.start[self._allowed]
        stops = candidates.stop[self._allowed]
        left = prefix_sums.take(stops, axis=1) - prefix_sums.take(starts, axis=1)
        gains = self._gains(left, totals)
        best_idx = gains.argmax(axis=1)
        valid_rows = np.flatnonzero(gains[np.arange(len(nodes)), best_idx] > -np.inf)
        if not len(valid_rows):
            return
        best_idx, candidate_ids = (
            best_idx[valid_rows],
            self._allowed[best_idx[valid_rows]],
        )
        parents = self.tree.nodes[nodes[valid_rows]]
        for field in ("feature", "column", "low", "high"):
            parents[field] = getattr(candidates, field)[candidate_ids]
        parents["gain"] = gains[valid_rows, best_idx]
        for column in level_ranks.keys() & set(parents["column"].tolist()):
            self._ranges_to_subsets(parents, column, level_ranks[column][valid_rows])
        self._add_children(
            nodes[valid_rows], parents, left[valid_rows, best_idx], depth
        )

    def _ranges_to_subsets(
        self, parents: np.ndarray, column: int, level_ranks: np.ndarray
    ) -> None:
        """Convert the splits on a categorical column from ranges of sorted levels to sets of codes."""
        split_idx = np.flatnonzero(parents["column"] == column)
        subsets = self.tree.subsets
        goes_right = np.zeros((len(split_idx), self.candidates.widest), bool)
        goes_right[:, : level_ranks.shape[1]] = (
            level_ranks[split_idx] > parents["high"][split_idx, None]
        )
        parents["high"][split_idx], parents["subset"][split_idx] = MAX_CODE, len(
            subsets
        ) + np.arange(len(split_idx))
        self.tree = replace(self.tree, subsets=np.concatenate([subsets, goes_right]))

    def _add_children(
        self,
        node_ids: np.ndarray,
        parents: np.ndarray,
        left_sums: np.ndarray,
        depth: int,
    ) -> None:
        """Replace the leaves at ``node_ids`` with ``parents``, and append two child leaves for each."""
        first_child_id = len(self.sums)
        sums = np.column_stack([left_sums, self.sums[node_ids] - left_sums]).reshape(-1)
        children = make_leaf_nodes(
            first_child_id + np.arange(len(sums)), self.rules.criterion.value(sums)
        )
        parents["left"] = first_child_id + 2 * np.arange(len(parents))
        nodes = np.concatenate([self.tree.nodes, children], dtype=children.dtype)
        nodes[node_ids] = parents
        self.tree = Tree(nodes, self.tree.subsets, max(self.tree.depth, depth + 1))
        self.sums = np.concatenate([self.sums, sums])

    def _sort_levels(
        self, padded_hists: np.ndarray, column: int, totals: np.ndarray
    ) -> np.ndarray:
        """Sort a categorical column's histogram bins in place by smoothed mean signal, and return each level's rank."""
        start, stop = self.candidates.offsets[column : column + 2] + 1
        levels = padded_hists[:, start:stop]
        residuals = levels.real - levels.imag * (
            totals.real / np.maximum(totals.imag, _EPSILON)
        )
        order = np.argsort(
            residuals / (levels.imag + CATEGORY_SMOOTHING), axis=1, kind="stable"
        )
        rows = np.arange(len(order))[:, None]
        ranks = np.empty_like(order)
        levels[:], ranks[rows, order] = levels[rows, order], np.arange(stop - start)
        return ranks

    def _gains(self, left: np.ndarray, totals: np.ndarray) -> np.ndarray:
        """Return the gain of each node's candidate splits, or ``-inf`` where a split violates the constraints.

        If none of a node's sampled features gives a valid split, sampling continues until one does.
        """
        params, right = self.rules, totals - left
        with np.errstate(over="ignore", invalid="ignore"):
            gains = (
                params.criterion.score(left)
                + params.criterion.score(right)
                - params.criterion.score(totals)
            )
        is_valid = np.minimum(left.imag, right.imag) >= max(
            params.min_child_weight, NOISE_TOLERANCE * self.sums.imag.sum(), _EPSILON
        )
        is_valid &= gains > params.min_gain + NOISE_TOLERANCE * totals.imag
        num_features = self.candidates.feature_count
        if (
            num_sampled := num_split_features(params.split_features, num_features)
        ) < num_features:
            ranks = self.rng.permuted(
                np.tile(np.arange(num_features), (len(left), 1)), axis=1
            )
            ranks = ranks[:, self.candidates.feature[self._allowed]]
            is_valid &= ranks <= np.maximum(
                num_sampled - 1,
                np.where(is_valid, ranks, num_features).min(axis=1, keepdims=True),
            )
        return np.where(is_valid, gains, -np.inf)

    def _prune(self) -> np.ndarray:
        """Keep the splits that best-first growth would make, and return a mask of those it could expand further.

        Later splits can only evict earlier ones, never restore them, so this yields exactly the
        best-first tree with one job per level instead of one per split.
        """
        nodes = self.tree.nodes
        is_split = nodes["feature"] != NO_FEATURE
        if is_split.sum() < self.rules.leaves - 1:
            return is_split
        gains = nodes["gain"].tolist()
        left_ids = nodes["left"].tolist()
        split_flags = is_split.tolist()
        selected_ids, heap = [], [(0.0, 0)]
        while len(selected_ids) < self.rules.leaves - 1:
            selected_ids.append(heapq.heappop(heap)[1])
            for child in (left_ids[selected_ids[-1]], left_ids[selected_ids[-1]] + 1):
                if split_flags[child]:
                    heapq.heappush(heap, (-gains[child], child))
        is_split[selected_ids] = False
        pruned_ids = np.flatnonzero(is_split)
        nodes[pruned_ids] = make_leaf_nodes(pruned_ids, nodes["value"][pruned_ids])
        return np.bincount(selected_ids[:-1], minlength=len(nodes)) > 0
