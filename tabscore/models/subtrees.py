"""Distributed training of deep trees on tables that span many partitions.

Aggregating a histogram for every node in every partition costs O(nodes * partitions), and both grow with the table.
Only the upper part of a tree (its *crown*) is trained that way: the nodes with too many patterns for a single task.
Below those, each subtree's patterns are shuffled to one task, which trains the subtree locally (Panda et al., 2009).

A node's *key* packs the tree index into the upper 32 bits and the node number into the lower 32: 1 for the root, and
2k and 2k + 1 for the children of k. Feature sampling is seeded by the key, so a tree does not depend on where local
training starts. The split rules match MLlib's.

Patterns with the same flag (indicator feature) values share a *flag group*, identified by ``kind``. The patterns of
one flag group in one node form a *cell*. Flags are aggregated and split per cell, so individual patterns are read
only when their node samples a numeric or categorical feature.
"""

from __future__ import annotations

import math
import pickle
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property, partial
from typing import TYPE_CHECKING, NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import RDD, Broadcast, TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, raise_error, when

from tabscore.models.features import FeatureSpace
from tabscore.models.growth import NOISE_TOLERANCE, ImpurityCriterion
from tabscore.models.node_tables import NODE_SCHEMA
from tabscore.models.trees import NO_FEATURE
from tabscore.storage import materialize
from tabscore.workers import settle_worker, ship_library

if TYPE_CHECKING:
    from tabscore.models.forests import ForestParams

# Maximum patterns per subtree, and the approximate block size. A task processes at most twice this many.
TASK_PATTERNS = 100_000
# With feature subsampling, coalesce this many tasks into one, provided that no core is left idle.
MERGED_TASKS = 4
# Trees are trained in batches that shuffle up to this many patterns in total.
SHUFFLED_PATTERNS = 20_000_000

_NUMBER_BITS, _NO_TASK = 32, -1
_NODE_NUMBER_MASK = (1 << _NUMBER_BITS) - 1
_NODE_DTYPE = np.dtype(
    [
        ("key", "i8"),
        ("sums", complex),
        ("feature", "i4"),
        ("code", "i4"),
        ("gain", "f8"),
        ("task", "i4"),
    ]
)


class _PatternBlock(NamedTuple):
    """The flag group (``kind``), ``sums`` and feature codes of each pattern in a block.

    Throughout this module, sums are complex: the real part counts positives and the imaginary part counts rows.
    ``flags`` has one column of codes per flag group. ``numbers`` has one per pattern, for the non-flag features.
    """

    flags: np.ndarray
    kind: np.ndarray
    numbers: np.ndarray
    sums: np.ndarray


class _Frontier(NamedTuple):
    """The ``keys`` of the active nodes, and each cell's node index (``place``), flag group (``kind``) and ``sums``.

    A cell's pattern indices are ``rows[start : start + size]``.
    """

    keys: np.ndarray
    rows: np.ndarray
    place: np.ndarray
    kind: np.ndarray
    start: np.ndarray
    size: np.ndarray
    sums: np.ndarray

    @classmethod
    def of(
        cls, keys: np.ndarray, place: np.ndarray | int, patterns: _PatternBlock
    ) -> _Frontier:
        """Group patterns with a nonzero row count into cells. ``place`` is each pattern's index into ``keys``."""
        num_groups = patterns.flags.shape[1]
        active_rows = np.flatnonzero(patterns.sums.imag > 0)
        cell_ids, order, start = _sort_and_group(
            (place * num_groups + patterns.kind.astype(np.int64)).take(active_rows)
        )
        rows = active_rows.take(order)
        size = np.diff(start, append=len(rows))
        sums = np.add.reduceat(patterns.sums.take(rows), start)
        return cls(keys, rows, *np.divmod(cell_ids, num_groups), start, size, sums)

    def where(self, mask: np.ndarray) -> _Frontier:
        """Filter the cells by ``mask``, keeping all nodes."""
        indices = np.flatnonzero(mask)
        return _Frontier(
            self.keys, self.rows, *(values.take(indices) for values in self[2:])
        )

    def members(self) -> np.ndarray:
        """Return the pattern indices, ordered by cell."""
        return self.rows.take(_concat_ranges(self.start, self.size))


class _FrontierHistogram(NamedTuple):
    """A frontier's per-node pattern counts (``patterns``) and ``totals``, and the ``sums`` of its non-empty ``bins``.

    Bins are sorted by feature sampling order, then by node, then by code.
    """

    patterns: np.ndarray
    totals: np.ndarray
    bins: np.ndarray
    sums: np.ndarray

    def merge(self, other: _FrontierHistogram) -> _FrontierHistogram:
        merged = _sum_by_bin(
            np.append(self.bins, other.bins), np.append(self.sums, other.sums)
        )
        return _FrontierHistogram(
            self.patterns + other.patterns, self.totals + other.totals, *merged
        )


@dataclass(frozen=True)
class _Splitter:
    """Finds and applies splits. ``cuts[feature][code]`` is the threshold that sends codes up to ``code`` left."""

    params: ForestParams
    space: FeatureSpace
    column: np.ndarray
    level: np.ndarray
    cuts: Sequence[Sequence[float]]

    @classmethod
    def of(
        cls, params: ForestParams, space: FeatureSpace, cuts: Sequence[Sequence[float]]
    ) -> _Splitter:
        _, column, level = zip(*space.features, strict=True)
        return cls(params, space, np.array(column), np.array(level, np.int16), cuts)

    @cached_property
    def widths(self) -> np.ndarray:
        """The number of bins per feature."""
        return np.array(list(map(len, self.cuts)))

    def drawn(self, keys: np.ndarray) -> np.ndarray:
        """Sample each node's candidate features without replacement (Floyd's algorithm), one row per draw."""
        num_features = len(self.column)
        subset_strategy = self.params.split_features
        subset_size = min(
            (
                math.ceil(math.sqrt(num_features))
                if subset_strategy == "sqrt"
                else subset_strategy or num_features
            ),
            num_features,
        )
        if subset_size == num_features:
            return np.broadcast_to(
                np.arange(num_features)[:, None], (num_features, len(keys))
            )
        state = _splitmix64(keys.astype(np.uint64)) + np.uint64(
            self.params.seed % 2**64
        )
        sampled = np.empty((subset_size, len(keys)), np.int64)
        for draw_idx, max_feature in enumerate(
            range(num_features - subset_size, num_features)
        ):
            state = _splitmix64(state)
            candidate = (state % np.uint64(max_feature + 1)).astype(np.int64)
            sampled[draw_idx] = np.where(
                (sampled[:draw_idx] == candidate).any(axis=0), max_feature, candidate
            )
        return sampled

    def tally(self, patterns: _PatternBlock, frontier: _Frontier) -> _FrontierHistogram:
        """Build the histogram of the sampled features. A flag has a single bin, for the patterns that set it."""
        num_nodes = len(frontier.keys)
        max_bins = self.widths.max()
        bins = []
        sums = []
        for draw_idx, features in enumerate(self.drawn(frontier.keys)):
            offsets = _start_offsets(self.widths.take(features))
            flagged = np.flatnonzero(self._sets_flag(patterns, frontier, features))
            bin_ids = offsets.take(frontier.place.take(flagged))
            bin_sums = frontier.sums.take(flagged)
            if (is_non_flag := self.level.take(features) == 0).any():
                cells = frontier.where(is_non_flag.take(frontier.place))
                rows, codes = self._read(patterns, cells, features)
                bin_ids = np.append(
                    bin_ids, offsets.take(cells.place).repeat(cells.size) + codes
                )
                bin_sums = np.append(bin_sums, patterns.sums.take(rows))
            bin_ids, bin_sums = _sum_by_bin(bin_ids, bin_sums)
            node_idx = np.searchsorted(offsets, bin_ids, "right") - 1
            bins.append(
                (draw_idx * num_nodes + node_idx) * max_bins
                + bin_ids
                - offsets.take(node_idx)
            )
            sums.append(bin_sums)
        sizes = np.zeros(num_nodes, np.int64)
        totals = np.zeros(num_nodes, complex)
        np.add.at(sizes, frontier.place, frontier.size)
        np.add.at(totals, frontier.place, frontier.sums)
        return _FrontierHistogram(
            sizes, totals, np.concatenate(bins), np.concatenate(sums)
        )

    def choose(self, keys: np.ndarray, histogram: _FrontierHistogram) -> np.ndarray:
        """Return the nodes with their best splits, taking the first on ties. Nodes with no gain become leaves."""
        params = self.params
        nodes = np.zeros(len(keys), _NODE_DTYPE)
        nodes["key"], nodes["sums"], nodes["feature"], nodes["task"] = (
            keys,
            histogram.totals,
            NO_FEATURE,
            _NO_TASK,
        )
        group, code = np.divmod(histogram.bins, self.widths.max())
        draw_idx, node_idx = np.divmod(group, len(keys))
        cum_sums = np.cumsum(histogram.sums)
        is_group_start = np.diff(group, prepend=-1) != 0
        child_sums = cum_sums - (cum_sums - histogram.sums)[is_group_start].take(
            np.cumsum(is_group_start) - 1
        )
        total = histogram.totals.take(node_idx)
        within_depth = (keys & _NODE_NUMBER_MASK) < 2**params.depth
        has_min_rows = np.minimum(child_sums.imag, total.imag - child_sums.imag) >= max(
            params.min_rows_per_leaf, 1
        )
        valid = np.flatnonzero(has_min_rows & within_depth.take(node_idx))
        child_sums = child_sums[valid]
        total = total[valid]
        node_idx = node_idx[valid]
        score = ImpurityCriterion(params.impurity).score
        gains = (
            score(child_sums)
            + score(total - child_sums)
            - score(histogram.totals).take(node_idx)
        )
        best_gains = np.zeros(len(keys))
        np.maximum.at(best_gains, node_idx, gains)
        best_candidates = np.flatnonzero(
            (gains == best_gains.take(node_idx))
            & (gains > NOISE_TOLERANCE * total.imag)
        )
        split_nodes, first = np.unique(node_idx[best_candidates], return_index=True)
        best_bins = valid[best_candidates[first]]
        nodes["feature"][split_nodes], nodes["code"][split_nodes] = (
            self.drawn(keys)[draw_idx[best_bins], split_nodes],
            code[best_bins],
        )
        nodes["gain"][split_nodes] = best_gains[split_nodes] / (
            math.log(2) if params.impurity == "entropy" else 1
        )
        return nodes

    def descend(
        self, patterns: _PatternBlock, frontier: _Frontier, nodes: np.ndarray
    ) -> _Frontier:
        """Apply the splits in ``nodes`` and return the next level's frontier. Flag splits keep cells intact."""
        features = nodes["feature"]
        is_split = nodes["feature"] != NO_FEATURE
        left = 2 * np.cumsum(is_split) - 2
        is_threshold_split = is_split & (self.level.take(features) == 0)
        flag_cells = frontier.where(
            (is_split & ~is_threshold_split).take(frontier.place)
        )
        child_idx = left.take(flag_cells.place) + self._sets_flag(
            patterns, flag_cells, features
        )
        flag_cells = flag_cells._replace(keys=_child_keys(nodes), place=child_idx)
        if not is_threshold_split.any():
            return flag_cells
        threshold_cells = frontier.where(is_threshold_split.take(frontier.place))
        parent_rows, codes = self._read(patterns, threshold_cells, features)
        goes_right = codes > nodes["code"].astype(np.int16).take(
            threshold_cells.place
        ).repeat(threshold_cells.size)
        rows = frontier.rows.copy()
        start = threshold_cells.start
        parts = [flag_cells]
        for side, indices in enumerate(map(np.flatnonzero, (~goes_right, goes_right))):
            child_rows = parent_rows.take(indices)
            size = np.diff(
                np.searchsorted(indices, np.cumsum(threshold_cells.size)), prepend=0
            )
            cells = threshold_cells._replace(
                place=left.take(threshold_cells.place) + side, start=start, size=size
            ).where(size > 0)
            rows[_concat_ranges(cells.start, cells.size)], start = (
                child_rows,
                start + size,
            )
            parts.append(
                cells._replace(
                    sums=np.add.reduceat(
                        patterns.sums.take(child_rows), _start_offsets(cells.size)
                    )
                )
            )
        return _Frontier(
            flag_cells.keys,
            rows,
            *map(np.concatenate, zip(*(part[2:] for part in parts), strict=True)),
        )

    def table(self, nodes: np.ndarray) -> pa.RecordBatch:
        """Convert the nodes to a record batch matching :data:`NODE_SCHEMA`."""
        node_number = nodes["key"] & _NODE_NUMBER_MASK
        is_leaf = nodes["feature"] == NO_FEATURE
        sums = nodes["sums"]
        offsets = _start_offsets(self.widths)
        split_columns = {
            "feature": nodes["feature"],
            "left": (2 * node_number - 1).astype(np.int32),
            "right": (2 * node_number).astype(np.int32),
            "threshold": np.concatenate(self.cuts)[
                offsets[nodes["feature"]] + nodes["code"]
            ],
        }
        return pa.record_batch(
            {
                "tree": (nodes["key"] >> _NUMBER_BITS).astype(np.int32),
                "id": (node_number - 1).astype(np.int32),
                "n": sums.imag.astype(np.int64),
                "positives": sums.real.astype(np.int64),
                **{
                    name: pa.array(values.copy(), mask=is_leaf)
                    for name, values in split_columns.items()
                },
                "codes": pa.nulls(len(nodes), pa.list_(pa.int32())),
                "gain": pa.array(nodes["gain"].copy(), mask=is_leaf),
            }
        )

    def _sets_flag(
        self, patterns: _PatternBlock, frontier: _Frontier, features: np.ndarray
    ) -> np.ndarray:
        """Return whether each cell has its node's flag set. Always false for non-flag features."""
        starts = self.column.take(features) * patterns.flags.shape[1]
        level = self.level.take(features)
        codes = patterns.flags.take(starts.take(frontier.place) + frontier.kind)
        return codes == np.where(level, level, -1).take(frontier.place)

    def _read(
        self, patterns: _PatternBlock, frontier: _Frontier, features: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the cells' pattern indices and their codes for each node's feature, which must not be a flag."""
        starts = (np.cumsum(self.level == 0) - 1).take(features) * len(patterns.sums)
        rows = frontier.members()
        return rows, patterns.numbers.take(
            starts.take(frontier.place).repeat(frontier.size) + rows
        )


class SubtreeTrainer:
    """Trains trees on rows with a 0/1 ``label``, aggregated by ``codes`` into ``size`` distinct patterns.

    ``cuts`` lists each feature's thresholds by code. If the space has leaf trees, ``codes`` ends with their inputs.
    """

    def __init__(
        self,
        encoded_df: DataFrame,
        space: FeatureSpace,
        cuts: Sequence[Sequence[float]],
    ):
        self._spark = encoded_df.sparkSession
        self._space = space
        self._cuts = cuts
        ship_library(self._spark)
        label = when(col("label").isin(0, 1), col("label")).otherwise(
            raise_error("A label is not 0 or 1.")
        )
        self.counts = materialize(
            encoded_df.groupBy("codes").agg(
                count("*").alias("n"), F.sum(label).alias("positives")
            )
        )
        self.size = self.counts.count()
        partitioned_df = self.counts.repartition(
            math.ceil(self.size / TASK_PATTERNS), "codes"
        ).sortWithinPartitions("codes")
        self._packed = materialize(
            partitioned_df.mapInArrow(partial(_pack_block, space), "block binary")
        )
        self._blocks = self._packed.rdd.map(lambda row: pickle.loads(row.block))

    def write(self, params: ForestParams, first_tree: int, path: str) -> None:
        """Train ``params.trees`` trees starting at ``first_tree`` and write their nodes, renumbering trees from 0."""
        splitter = _Splitter.of(params, self._space, self._cuts)
        crowns, num_tasks = self._crowns(
            splitter, range(first_tree, first_tree + params.trees)
        )
        sc = self._spark.sparkContext
        crown_nodes = np.concatenate(
            [nodes for levels in crowns.values() for nodes in levels]
        )
        crowns_bc = sc.broadcast(crowns)
        if params.split_features:
            num_tasks = min(
                num_tasks,
                max(math.ceil(num_tasks / MERGED_TASKS), sc.defaultParallelism),
            )
        chunks_rdd = self._per_block(partial(_pieces, splitter), crowns_bc).partitionBy(
            num_tasks, int
        )
        nodes_rdd = chunks_rdd.mapPartitions(
            partial(_grow_subtrees, splitter)
        ) + sc.parallelize([crown_nodes[crown_nodes["task"] == _NO_TASK]], 1)
        serialized_df = self._spark.createDataFrame(
            nodes_rdd.map(lambda nodes: (nodes.tobytes(),)), "nodes binary"
        )
        nodes_df = serialized_df.mapInArrow(
            partial(_node_batches, splitter), NODE_SCHEMA
        )
        nodes_df.withColumn("tree", col("tree") - first_tree).write.parquet(path)
        chunks_rdd.cleanShuffleDependencies()
        crowns_bc.unpersist()

    def _crowns(
        self, rules: _Splitter, trees: range
    ) -> tuple[dict[int, list[np.ndarray]], int]:
        """Train the crowns. Return their nodes by level, with a ``task`` on each subtree root, and the task count."""
        crowns = {tree: [] for tree in trees}
        assigned_patterns = 0
        task = 0
        active_crowns = crowns
        while active_crowns:
            crowns_bc = self._spark.sparkContext.broadcast(active_crowns)
            num_partitions = min(
                len(active_crowns), self._spark.sparkContext.defaultParallelism
            )
            histograms = self._per_block(
                partial(_build_frontier_histograms, rules), crowns_bc
            ).reduceByKey(_FrontierHistogram.merge, num_partitions, int)
            for tree, (nodes, sizes) in sorted(
                histograms.map(
                    partial(_choose_level_splits, rules, crowns_bc)
                ).collect()
            ):
                for node_idx in np.flatnonzero(
                    (sizes <= TASK_PATTERNS) & (nodes["feature"] != NO_FEATURE)
                ):
                    task = assigned_patterns // TASK_PATTERNS
                    assigned_patterns = assigned_patterns + int(sizes[node_idx])
                    nodes["feature"][node_idx], nodes["task"][node_idx] = (
                        NO_FEATURE,
                        task,
                    )
                crowns[tree].append(nodes)
            histograms.cleanShuffleDependencies()
            crowns_bc.unpersist()
            active_crowns = {
                tree: crowns[tree]
                for tree in active_crowns
                if len(_child_keys(crowns[tree][-1]))
            }
        return crowns, task + 1

    def _per_block(self, func: partial, crowns: Broadcast) -> RDD:
        """Apply ``func`` to every block and crown. With fewer blocks than cores, also parallelize across trees."""
        sc = self._spark.sparkContext
        trees = list(crowns.value)
        num_shards = min(
            len(trees),
            math.ceil(sc.defaultParallelism / self._blocks.getNumPartitions()),
        )
        shard_funcs = (
            partial(func, crowns, trees[shard::num_shards])
            for shard in range(num_shards)
        )
        return sc.union(
            [self._blocks.flatMap(shard_func) for shard_func in shard_funcs]
        )


def _pack_block(
    space: FeatureSpace, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    if input_batches := list(batches):
        table = pa.concat_batches(input_batches)
        codes = table["codes"].flatten().to_numpy().reshape(len(table), -1)
        sums = table["positives"].to_numpy() + 1j * table["n"].to_numpy()
        yield pa.record_batch(
            {
                "block": [
                    pickle.dumps(
                        _block(space, TaskContext.get().partitionId(), codes, sums)
                    )
                ]
            }
        )


def _block(
    space: FeatureSpace, number: int, codes: np.ndarray, sums: np.ndarray
) -> tuple[int, np.ndarray, _PatternBlock]:
    """Return the block number, one representative column of codes per flag group, and the block's patterns."""
    representatives, flags, group_ids = _deduplicate_codes(space, codes)
    non_flag_codes = codes[
        :, [column for _, column, level in space.features if not level]
    ]
    return (
        number,
        _downcast(codes[representatives].T),
        _PatternBlock(flags, _downcast(group_ids), _downcast(non_flag_codes.T), sums),
    )


def _deduplicate_codes(
    space: FeatureSpace, codes: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return a representative row index per flag group, its field and leaf-tree codes, and every row's group ID.

    The leaf trees' input codes come last in ``codes``.
    """
    num_fields = len(space.fields)
    columns = space.expand(codes[:, -num_fields:]).T
    columns[:num_fields] = codes[:, :num_fields].T
    group_ids = np.zeros(len(codes), np.int64)
    cardinality = 1
    widths = space.widths
    for column in sorted({column for _, column, level in space.features if level}):
        if cardinality * widths[column] > np.iinfo(np.int64).max:
            group_ids = _dictionary_encode(group_ids)
            cardinality = len(codes)
        group_ids = group_ids * widths[column] + columns[column]
        cardinality = cardinality * widths[column]
    group_ids = _dictionary_encode(group_ids)
    representatives = np.zeros(group_ids.max() + 1, np.int64)
    representatives[group_ids] = np.arange(len(codes))
    return representatives, _downcast(columns.take(representatives, axis=1)), group_ids


def _init_roots(
    rules: _Splitter, block: tuple, trees: Sequence[int]
) -> Iterator[tuple[int, _PatternBlock, _Frontier]]:
    """Yield each tree with the block's patterns and root frontier. Bootstrapping uses Poisson resampling."""
    (block_id, _, patterns), frontier = block, None
    sums = patterns.sums
    for tree in trees:
        keys = _frontier_keys(tree, [])
        if rules.params.bootstrap:
            rng = np.random.default_rng([rules.params.seed % 2**64, tree, block_id])
            positives = rng.poisson(sums.real)
            patterns = patterns._replace(
                sums=positives + 1j * (positives + rng.poisson(sums.imag - sums.real))
            )
        if rules.params.bootstrap or frontier is None:
            frontier = _Frontier.of(keys, 0, patterns)
        yield tree, patterns, frontier._replace(keys=keys)


def _build_frontier_histograms(
    rules: _Splitter, crowns: Broadcast, trees: Sequence[int], block: tuple
) -> Iterator[tuple[int, _FrontierHistogram]]:
    settle_worker()
    for tree, patterns, frontier in _init_roots(rules, block, trees):
        for nodes in _active_branches(crowns.value[tree]):
            frontier = rules.descend(patterns, frontier, nodes)
        yield tree, rules.tally(patterns, frontier)


def _choose_level_splits(
    rules: _Splitter, crowns: Broadcast, entry: tuple[int, _FrontierHistogram]
) -> tuple[int, tuple]:
    tree, histogram = entry
    return tree, (
        rules.choose(_frontier_keys(tree, crowns.value[tree]), histogram),
        histogram.patterns,
    )


def _pieces(
    rules: _Splitter, crowns: Broadcast, trees: Sequence[int], block: tuple
) -> Iterator[tuple[int, tuple]]:
    """Yield each subtree's root key and its cells in this block as compressed integer matrices, keyed by task."""
    settle_worker()
    for tree, patterns, frontier in _init_roots(rules, block, trees):
        counts = _downcast(np.int64([patterns.sums.real, patterns.sums.imag]))
        for nodes in crowns.value[tree]:
            assigned = frontier.where((nodes["task"] != _NO_TASK).take(frontier.place))
            root_indices, order, starts = _sort_and_group(assigned.place)
            for root, cell_indices in zip(
                nodes[root_indices], np.split(order, starts)[1:], strict=True
            ):
                rows = assigned.rows.take(
                    _concat_ranges(
                        assigned.start[cell_indices], assigned.size[cell_indices]
                    )
                )
                cells = block[1].take(assigned.kind[cell_indices], axis=1), _downcast(
                    assigned.size[cell_indices]
                )
                payload = pickle.dumps(
                    (
                        *cells,
                        patterns.numbers.take(rows, axis=1),
                        counts.take(rows, axis=1),
                    )
                )
                yield int(root["task"]), (
                    int(root["key"]),
                    pa.compress(payload, "zstd", asbytes=True),
                    len(payload),
                )
            frontier = rules.descend(patterns, frontier, nodes)


def _grow_subtrees(
    rules: _Splitter, pieces: Iterable[tuple[int, tuple]]
) -> Iterator[np.ndarray]:
    """Train a task's subtrees locally and yield their nodes level by level."""
    settle_worker()
    chunks = [
        (key, *pickle.loads(pa.decompress(payload, size, "zstd")))
        for _, (key, payload, size) in pieces
    ]
    if chunks:
        root_keys, representatives, sizes, non_flag_codes, counts = zip(
            *chunks, strict=True
        )
        keys, node_idx = np.unique(root_keys, return_inverse=True)
        (_, flags, group_ids), (positives, row_counts) = _deduplicate_codes(
            rules.space, np.hstack(representatives).T
        ), np.hstack(counts)
        patterns = _PatternBlock(
            flags,
            group_ids.repeat(np.hstack(sizes)),
            np.hstack(non_flag_codes),
            positives + 1j * row_counts,
        )
        frontier = _Frontier.of(
            keys,
            node_idx.repeat([chunk_counts.shape[1] for chunk_counts in counts]),
            patterns,
        )
        while len(frontier.keys):
            yield (
                nodes := rules.choose(frontier.keys, rules.tally(patterns, frontier))
            )
            frontier = rules.descend(patterns, frontier, nodes)


def _node_batches(
    rules: _Splitter, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield rules.table(
            np.frombuffer(b"".join(batch["nodes"].to_pylist()), _NODE_DTYPE)
        )


def _frontier_keys(tree: int, crown: Sequence[np.ndarray]) -> np.ndarray:
    return _child_keys(crown[-1]) if crown else np.array([(tree << _NUMBER_BITS) + 1])


def _active_branches(crown: Sequence[np.ndarray]) -> list[np.ndarray]:
    """Return the crown without its completed branches, which patterns no longer need to be routed through."""
    levels = [nodes.copy() for nodes in crown]
    for depth in reversed(range(1, len(levels))):
        is_active = (levels[depth]["feature"] != NO_FEATURE).reshape(-1, 2).any(axis=1)
        parent_features, levels[depth] = (
            levels[depth - 1]["feature"],
            levels[depth][is_active.repeat(2)],
        )
        parent_features[np.flatnonzero(parent_features != NO_FEATURE)[~is_active]] = (
            NO_FEATURE
        )
    return levels


def _child_keys(nodes: np.ndarray) -> np.ndarray:
    parent_keys = nodes["key"][nodes["feature"] != NO_FEATURE]
    return (
        (parent_keys + (parent_keys & _NODE_NUMBER_MASK))[:, None] + (0, 1)
    ).reshape(-1)


def _sum_by_bin(bins: np.ndarray, sums: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct ``bins`` in ascending order and their totals. Only sparse bins require a sort."""
    if (size := bins.max(initial=0) + 1) > 4 * len(bins):
        distinct, order, starts = _sort_and_group(bins)
        return distinct, np.add.reduceat(sums.take(order), starts)
    totals = np.zeros(size, complex)
    np.add.at(totals, bins, sums)
    non_empty = np.flatnonzero(totals.imag > 0)
    return non_empty, totals.take(non_empty)


def _sort_and_group(values: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the distinct ``values``, the sort indices, and each group's start offset in sorted order.

    Sorting values with their indices packed into the low bits is several times faster than an argsort.
    """
    index_bits = len(values).bit_length()
    packed = np.sort((values << index_bits) | np.arange(len(values)))
    starts = np.flatnonzero(np.diff(packed >> index_bits, prepend=-1) != 0)
    return packed.take(starts) >> index_bits, packed & ((1 << index_bits) - 1), starts


def _dictionary_encode(values: np.ndarray) -> np.ndarray:
    return pa.array(values).dictionary_encode().indices.to_numpy().astype(np.int64)


def _start_offsets(sizes: np.ndarray) -> np.ndarray:
    return np.cumsum(sizes) - sizes


def _concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    return (starts - _start_offsets(sizes)).repeat(sizes) + np.arange(sizes.sum())


def _downcast(counts: np.ndarray) -> np.ndarray:
    return counts.astype(np.min_scalar_type(counts.max(initial=0)), order="C")


def _splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply one step of SplitMix64."""
    values = values + np.uint64(0x9E3779B97F4A7C15)
    for shift, factor in (30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB), (31, 1):
        values = (values ^ (values >> np.uint64(shift))) * np.uint64(factor)
    return values
