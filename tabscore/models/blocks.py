"""Spark jobs for tree training: histogram aggregation over cached blocks of patterns.

Training an ensemble takes hundreds of short jobs. Planning each as a DataFrame query would cost several
times more than running it, so these jobs use an RDD of NumPy blocks. A task reads only its block and its
arguments, and its random seeds include the block number, so a failed task can be retried on any
executor with the same result.
"""

from __future__ import annotations

import math
import pickle
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import cached_property, partial
from itertools import groupby
from operator import itemgetter
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel, TaskContext

from tabscore.models.bundles import FeatureBundle, find_bundles
from tabscore.models.features import FeatureSpace
from tabscore.models.growth import SplitCandidates, TreeGrower, NodeSums
from tabscore.models.patterns import Patterns, Split
from tabscore.models.trees import Tree
from tabscore.storage import materialize
from tabscore.workers import without_delays

MAX_BLOCK_PATTERNS = 100_000
# Scheduling a task costs about as much as aggregating this many patterns.
TASK_COST_PATTERNS = 2_000
# Maximum number of partial sums merged by a single task or by the driver.
FAN_IN = 16
# Collecting partial sums to the driver avoids a shuffle. This budget is shared by all fits on one set of blocks.
MAX_COLLECTED_BYTES = 256 * 1024 * 1024
# Rewriting a block's margins costs about as much as routing this many patterns through one tree level.
REWRITE_COST = 1_500_000
REWRITES_PER_CHECKPOINT = 10
_ENTRY_BYTES = np.dtype(complex).itemsize

# Maps each pattern's target total, row count and margin to a signal and a weight.
WeightFunction = Callable[[np.ndarray, np.ndarray, np.random.Generator], np.ndarray]


class Block(NamedTuple):
    """One partition of patterns. ``train`` and ``test`` have one row per split, and ``margins`` one per model.

    ``train`` and ``test`` store a pattern's target total as the real part and its row count as the imaginary part.
    ``unbundled`` holds the indices of the splits that do not use ``bundles``.
    """

    number: int
    codes: np.ndarray
    train: np.ndarray
    test: np.ndarray
    margins: np.ndarray
    bundles: tuple[FeatureBundle, ...] = ()
    unbundled: tuple[int, ...] = ()


class TreeSpec(NamedTuple):
    """A tree to grow for ``model``, with training rows weighted by ``weigh`` using the random ``seed``.

    Models are indexed as ``candidate_index * num_splits + split_index``.
    """

    grower: TreeGrower
    model: int
    seed: tuple[int, ...]
    weigh: WeightFunction


class _PackedSums(NamedTuple):
    """Sparse encoding of one tree's sums. Most bins of deep nodes are empty, so only ``filled`` bins are sent."""

    filled: np.ndarray
    values: np.ndarray
    totals: np.ndarray

    @classmethod
    def of(cls, histograms: np.ndarray, totals: np.ndarray) -> _PackedSums:
        is_nonzero = histograms != 0
        return cls(np.packbits(is_nonzero), histograms.compress(is_nonzero), totals)

    def places(self) -> np.ndarray:
        return np.flatnonzero(np.unpackbits(self.filled).view(bool))

    def dense(self) -> np.ndarray:
        histograms = np.zeros(8 * len(self.filled), complex)
        histograms[self.places()] = self.values
        return histograms


# Partial sums keyed by (request index, block number).
_KeyedSums = tuple[tuple[int, int], _PackedSums]


class _BlockLayout(NamedTuple):
    """The ``size`` patterns of a set of splits, partitioned into ``block_count`` blocks without leaf columns."""

    size: int
    target_means: list[float]
    block_count: int
    blocks: RDD

    @classmethod
    def of(cls, patterns: Patterns, splits: Sequence[Split]) -> _BlockLayout:
        means_sql = ", ".join(
            f"try_divide(sum(total[{index}]), sum(n[{index}]))"
            for index in range(len(splits))
        )
        counts_df = patterns.tally(
            [split.train for split in splits] + [split.test for split in splits]
        )
        counts_df = materialize(counts_df) if patterns.keys else counts_df
        num_patterns, target_means = counts_df.selectExpr(
            "count(*)", f"array({means_sql})"
        ).first()
        if None in target_means:
            raise ValueError(
                f"No rows to train on where {splits[target_means.index(None)].train}."
            )
        num_blocks = math.ceil(
            max(
                2,
                math.sqrt(num_patterns / TASK_COST_PATTERNS),
                num_patterns / MAX_BLOCK_PATTERNS,
            )
        )
        partitioned_df = counts_df.repartition(
            num_blocks, "codes"
        ).sortWithinPartitions("codes")
        packed_df = partitioned_df.mapInArrow(
            partial(_pack_block, len(patterns.space.fields), len(splits)),
            "block binary",
        )
        return cls(
            num_patterns,
            target_means,
            num_blocks,
            packed_df.rdd.map(lambda row: pickle.loads(row.block)),
        )


class Blocks:
    """The patterns for a set of splits, hash-partitioned into cached blocks. Use as a context manager.

    The layout depends only on the patterns, so a seed gives the same model on any cluster. Fits on the same
    splits share one aggregation and one shuffle, regardless of their leaf indicators or feature selection.

    With ``bundled``, related columns are aggregated together. This is faster but changes floating-point rounding,
    so ties between features that split the training rows identically may break differently. Use it for fits where
    only the scores are kept, and for forests, whose sums are integers. The ``kept`` split is never bundled.
    """

    def __init__(
        self,
        patterns: Patterns,
        splits: Sequence[Split],
        bundled: bool = False,
        kept: Split | None = None,
    ):
        self.spark = patterns.spark
        self.space = patterns.space
        self.splits = list(splits)
        self.candidates = SplitCandidates(patterns.space)
        if (key := tuple(splits)) not in patterns.layouts:
            patterns.layouts[key] = _BlockLayout.of(patterns, splits)
        self.size, self.target_means, self.count, base_rdd = patterns.layouts[key]
        self.rdd = base_rdd.map(partial(_with_leaf_columns, self.space))
        if bundled:
            unbundled = tuple(
                index for index, split in enumerate(splits) if split == kept
            )
            self.rdd = self.rdd.map(
                partial(_with_bundles, self.space.widths, unbundled=unbundled)
            )
        self._counts, self._collected = patterns.counts, 0

    def add_up(
        self, parts: RDD, requests: int, bytes_per_partial: int
    ) -> list[_PackedSums]:
        """Merge the blocks' partial sums per request, reducing on the executors until few and small enough to collect.

        Unlike ``treeReduce``, this sums in a fixed order, so rounding cannot break ties differently between runs.
        """
        num_partials = self.count
        while num_partials > FAN_IN or (
            num_partials > 1
            and self._collected + num_partials * bytes_per_partial > MAX_COLLECTED_BYTES
        ):
            num_groups = math.ceil(num_partials / FAN_IN)
            partitioned_rdd = parts.partitionBy(
                min(num_partials, requests * num_groups),
                partial(_group_partition_id, FAN_IN, num_groups),
            )
            parts = partitioned_rdd.mapPartitions(partial(_sum_block_groups, FAN_IN))
            num_partials = num_groups
        collected = sorted(parts.collect(), key=itemgetter(0))
        if num_partials > 1:
            self._collected += sum(
                array.nbytes for _, sums in collected for array in sums
            )
        by_request = groupby(collected, lambda part: part[0][0])
        return [_sum_in_order(group) for _, group in by_request]

    @cached_property
    def test_squares(self) -> list[float]:
        """The sum of squared targets over each split's test rows."""
        sum_exprs = [
            f"coalesce(sum(if({split.test}, squares, 0)), 0D)" for split in self.splits
        ]
        return list(self._counts.selectExpr(*sum_exprs).first())

    def __enter__(self) -> Self:
        self.rdd.persist(StorageLevel.MEMORY_AND_DISK)
        return self

    def __exit__(self, *exc_info: object) -> None:
        self.rdd.unpersist()


class Margins:
    """Blocks with the running score of one ensemble per candidate and split. Use as a context manager.

    New trees are sent with each job and applied on the fly until the cumulative cost reaches that of writing
    them into the margins. Each rewrite is cached, and every tenth is checkpointed to shared storage.
    """

    def __init__(self, blocks: Blocks, num_candidates: int = 1):
        self._offsets = blocks.candidates.offsets
        self._stored = (
            blocks.rdd
            if num_candidates == 1
            else blocks.rdd.map(partial(_replicate_margins, num_candidates))
        )
        self._add_up = blocks.add_up
        self._cached: list[RDD] = []
        self._pending: list[tuple[int, Tree]] = []
        self._block_size = max(blocks.size / blocks.count, TASK_COST_PATTERNS)
        self._repeated_work = self._rewrites = 0

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *exc_info: object) -> None:
        for rdd in self._cached:
            rdd.unpersist()

    def add(self, model_idx: int, tree: Tree) -> None:
        """Add a completed tree's predictions to its model's margins."""
        self._pending.append((model_idx, tree))

    def current(self) -> RDD:
        """Return the blocks with all added trees applied."""
        self._repeated_work += (
            sum(tree.depth + 1 for _, tree in self._pending) * self._block_size
        )
        if self._repeated_work >= REWRITE_COST:
            self._rewrite()
        return self._advanced()

    def step(self, tree_specs: Sequence[TreeSpec]) -> None:
        """Grow each tree by one level in a single Spark job."""
        requests = [
            (grower.tree, grower.wanted(), *rest) for grower, *rest in tree_specs
        ]
        num_bins = self._offsets[-1]
        node_counts = [len(spec.grower.wanted()) for spec in tree_specs]
        parts = self.current().flatMap(
            partial(_compute_block_histograms, self._offsets, requests)
        )
        merged_sums = self._add_up(
            parts, len(tree_specs), sum(node_counts) * num_bins * _ENTRY_BYTES
        )
        for spec, num_nodes, sums in zip(
            tree_specs, node_counts, merged_sums, strict=True
        ):
            histograms = sums.dense()[: num_nodes * num_bins].reshape(
                num_nodes, num_bins
            )
            spec.grower.accept(NodeSums(histograms, sums.totals))

    def grow(self, tree_specs: Sequence[TreeSpec]) -> None:
        """Grow the trees together, level by level, until all are complete."""
        while active_specs := [
            spec for spec in tree_specs if not spec.grower.is_complete
        ]:
            self.step(active_specs)

    def _advanced(self) -> RDD:
        return self._stored.mapPartitions(without_delays).map(
            partial(_update_margins, tuple(self._pending))
        )

    def _rewrite(self) -> None:
        self._stored = self._advanced().persist(StorageLevel.MEMORY_AND_DISK)
        self._pending, self._repeated_work, self._rewrites = [], 0, self._rewrites + 1
        if self._rewrites % REWRITES_PER_CHECKPOINT == 0:
            self._stored.checkpoint()
        self._cached.append(self._stored)
        if len(self._cached) > 2:
            self._cached.pop(0).unpersist()


def _pack_block(
    fields: int, splits: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Serialise a partition's patterns as one binary value to avoid creating Python rows when converting to an RDD."""
    if batch_list := list(batches):
        table = pa.concat_batches(batch_list)
        totals, counts = (
            table[name].flatten().to_numpy().reshape(len(table), -1)
            for name in ("total", "n")
        )
        sums = np.ascontiguousarray((totals + 1j * counts).T)
        codes = table["codes"].flatten().to_numpy().reshape(len(table), fields)
        margins = np.zeros((splits, len(codes)))
        block = Block(
            TaskContext.get().partitionId(),
            codes,
            sums[:splits],
            sums[splits:],
            margins,
        )
        yield pa.record_batch({"block": [pickle.dumps(block)]})


def _with_leaf_columns(space: FeatureSpace, block: Block) -> Block:
    """Add leaf columns and downcast to the smallest lossless dtypes, since every job reads every block."""
    codes = space.expand(block.codes).astype(
        np.uint8 if max(space.widths) <= 256 else np.int16
    )
    return block._replace(
        codes=codes,
        train=_downcast_if_lossless(block.train),
        test=_downcast_if_lossless(block.test),
    )


def _with_bundles(
    widths: Sequence[int], block: Block, unbundled: tuple[int, ...] = ()
) -> Block:
    return block._replace(
        bundles=find_bundles(block.codes, widths), unbundled=unbundled
    )


def _downcast_if_lossless(sums: np.ndarray) -> np.ndarray:
    with np.errstate(over="ignore"):
        downcast = sums.astype(np.complex64)
    return downcast if np.array_equal(downcast, sums) else sums


def _replicate_margins(count: int, block: Block) -> Block:
    return block._replace(margins=np.tile(block.margins, (count, 1)))


def _update_margins(trees: Sequence[tuple[int, Tree]], block: Block) -> Block:
    margins = block.margins.copy()
    for model_idx, tree in trees:
        margins[model_idx] += tree.predict(block.codes)
    return block._replace(margins=margins)


def _compute_block_histograms(
    offsets: np.ndarray, requests: Sequence[tuple], block: Block
) -> Iterator[_KeyedSums]:
    """For each tree, yield the block's histograms for the requested nodes and its totals for all leaves."""
    num_bins = offsets[-1]
    bundled_columns = {column for bundle in block.bundles for column in bundle.columns}
    all_columns = [
        (int(offsets[column]), codes) for column, codes in enumerate(block.codes.T)
    ]
    unbundled_columns = [
        entry
        for column, entry in enumerate(all_columns)
        if column not in bundled_columns
    ]
    for request_idx, (tree, nodes, model_idx, seed, weight_fn) in enumerate(requests):
        bundles, single_columns = (
            ((), all_columns)
            if model_idx % len(block.train) in block.unbundled
            else (block.bundles, unbundled_columns)
        )
        rng = np.random.default_rng([*seed, 1 + block.number])
        sums = weight_fn(
            block.train[model_idx % len(block.train)].astype(complex),
            block.margins[model_idx],
            rng,
        )
        leaf_idx = tree.route(block.codes)
        totals = np.zeros(len(tree.nodes), complex)
        node_to_row = np.full(len(tree.nodes), -1)
        np.add.at(totals, leaf_idx, sums)
        node_to_row[nodes] = np.arange(len(nodes))
        histogram_rows = node_to_row.take(leaf_idx)
        active_idx = np.flatnonzero((histogram_rows >= 0) & (sums != 0))
        histograms = np.zeros(len(nodes) * num_bins, complex)
        histogram_rows = histogram_rows.take(active_idx)
        sums = sums.take(active_idx)
        for bundle in bundles:
            bundle.add(
                histograms.reshape(len(nodes), num_bins),
                active_idx,
                histogram_rows,
                sums,
            )
        row_starts = histogram_rows * num_bins
        for offset, codes in single_columns:
            np.add.at(histograms[offset:], row_starts + codes.take(active_idx), sums)
        yield (request_idx, block.number), _PackedSums.of(histograms, totals)


def _group_partition_id(size: int, groups: int, key: tuple[int, int]) -> int:
    return key[0] * groups + key[1] // size


def _sum_block_groups(size: int, parts: Iterable[_KeyedSums]) -> Iterator[_KeyedSums]:
    """Merge each request's partial sums in groups of ``size`` consecutive blocks."""
    sorted_parts = sorted(without_delays(parts), key=itemgetter(0))
    for key, group in groupby(
        sorted_parts, lambda part: (part[0][0], part[0][1] // size)
    ):
        yield key, _sum_in_order(group)


def _sum_in_order(parts: Iterable[_KeyedSums]) -> _PackedSums:
    sorted_sums = [sums for _, sums in sorted(parts, key=itemgetter(0))]
    histograms = sorted_sums[0].dense()
    for sums in sorted_sums[1:]:
        np.add.at(histograms, sums.places(), sums.values)
    return _PackedSums.of(histograms, sum(sums.totals for sums in sorted_sums))
