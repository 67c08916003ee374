"""Distributed scoring for a forest that is too large to broadcast.

Rows are binned by the split thresholds, deduplicated and partitioned into blocks. Trees are partitioned into groups,
and each task scores one block against one group, a batch of trees at a time. The driver collects only the thresholds.
"""

from __future__ import annotations

import math
import pickle
from collections.abc import Iterable, Iterator, Mapping
from dataclasses import replace
from functools import partial
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql.functions import col, collect_list, concat, lit, sort_array
from pyspark.sql.types import NumericType, StringType

from tabscore.functions.names import column
from tabscore.models.features import NUMBER, FeatureSpace
from tabscore.models.node_tables import LoadedTrees
from tabscore.models.patterns import to_list_array
from tabscore.operators.joins import join_summary
from tabscore.storage import materialize, materialize_columns

# Target number of distinct rows per block, reduced if a block would exceed BLOCK_VALUES feature values.
BLOCK_PATTERNS = 50_000
BLOCK_VALUES = 10_000_000
# Approximate number of nodes a task loads at a time. A larger tree is still loaded whole.
PACK_NODES = 100_000
# Fixed so that votes are summed in the same order on any cluster.
NUM_TREE_GROUPS = 4


def with_votes(
    rows: DataFrame,
    nodes: DataFrame,
    space: FeatureSpace,
    numeric_cols: Mapping[str, Column],
    name: str,
) -> DataFrame:
    """Add a column with the positive-class fraction of each row's leaf, summed over all trees.

    ``numeric_cols`` maps each numeric field to the expression compared with the split thresholds.
    """
    binned_space = _build_binned_space(space, nodes)
    values = {
        f"_value_{i}": numeric_cols[field.name]
        for i, field in enumerate(space.fields)
        if field.kind == NUMBER
    }
    bins = concat(binned_space.codes("int"), *(["codes"] if space.leaf_trees else []))
    keyed_df = materialize_columns(
        rows.withColumns(values).withColumn("_bins", bins).drop(*values)
    )
    patterns_df = materialize(keyed_df.groupBy("_bins").count())
    if not (n_patterns := patterns_df.count()):
        return rows.withColumn(name, lit(0.0))
    n_blocks = math.ceil(
        max(
            n_patterns / BLOCK_PATTERNS, n_patterns * len(space.features) / BLOCK_VALUES
        )
    )
    partitioned_df = patterns_df.repartition(n_blocks, "_bins")
    blocks_df = materialize(
        partitioned_df.mapInArrow(_pack_block, "block long, bins binary, copies binary")
    )
    pairs = blocks_df.drop("copies").rdd.cartesian(
        _partition_trees(nodes, binned_space).rdd
    )
    partial_votes_rdd = pairs.mapPartitions(partial(_score_block, space))
    partial_votes_df = rows.sparkSession.createDataFrame(
        partial_votes_rdd, "block long, team long, votes binary"
    )
    cogrouped = blocks_df.groupBy("block").cogroup(partial_votes_df.groupBy("block"))
    votes_df = cogrouped.applyInArrow(
        lambda b, v: _add_up(b, v), "_bins array<int>, _copies long, _votes double"
    )
    spread_cols = [
        column(field.name)
        for field in rows.schema
        if isinstance(field.dataType, NumericType | StringType)
    ]
    joined_df = join_summary(
        keyed_df, votes_df, "_bins", "_copies", ["_bins", *spread_cols]
    )
    return joined_df.select(*map(column, rows.columns), col("_votes").alias(name))


def _build_binned_space(space: FeatureSpace, nodes: DataFrame) -> FeatureSpace:
    """Build a feature space that reads numeric fields from temporary columns and bins them at the split thresholds."""
    field_indices = _numeric_field_indices(space)
    splits_df = (
        nodes.where(col("feature").isin(list(field_indices)))
        .select("feature", "threshold")
        .distinct()
    )
    by_feature = (
        splits_df.groupBy("feature")
        .agg(sort_array(collect_list("threshold")))
        .collect()
    )
    bin_edges = {
        field_indices[feature]: tuple(thresholds) for feature, thresholds in by_feature
    }
    fields = (
        (
            field._replace(name=f"_value_{idx}", values=bin_edges.get(idx, ()))
            if field.kind == NUMBER
            else field
        )
        for idx, field in enumerate(space.fields)
    )
    return replace(space, fields=tuple(fields))


def _numeric_field_indices(space: FeatureSpace) -> dict[int, int]:
    """Map each numeric feature's index to the index of its source field."""
    field_indices = {
        idx: field_idx
        for idx, (_, field_idx, level) in enumerate(space.features)
        if not level
    }
    return {
        idx: field_idx
        for idx, field_idx in field_indices.items()
        if space.fields[field_idx].kind == NUMBER
    }


def _partition_trees(nodes: DataFrame, binned_space: FeatureSpace) -> DataFrame:
    """Batch whole trees into one partition per group, with thresholds converted to ``binned_space`` codes."""

    def pack_trees(table: pa.Table) -> pa.Table:
        trees = LoadedTrees.from_arrow(table.drop_columns("pack"))
        thresholds = trees.threshold.copy()
        for feature_idx, field_idx in _numeric_field_indices(binned_space).items():
            mask = trees.feature == feature_idx
            thresholds[mask] = (
                np.searchsorted(binned_space.fields[field_idx].values, thresholds[mask])
                + 1
            )
        payload = pickle.dumps(trees._replace(threshold=thresholds.astype(np.int32)))
        return pa.table({"pack": table["pack"][:1], "trees": [payload]})

    keyed_df = LoadedTrees.columns(nodes).withColumn(
        "pack", col("tree") % math.ceil(nodes.count() / PACK_NODES)
    )
    packed_df = keyed_df.groupBy("pack").applyInArrow(
        lambda table: pack_trees(table), "pack int, trees binary"
    )
    return materialize(
        packed_df.repartition(NUM_TREE_GROUPS, "pack").sortWithinPartitions("pack")
    )


def _pack_block(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    if input_batches := list(batches):
        table = pa.concat_batches(input_batches)
        bins = table["_bins"].flatten().to_numpy().reshape(len(table), -1)
        payload = pickle.dumps(bins.astype(np.min_scalar_type(bins.max())))
        counts = table["count"].to_numpy().tobytes()
        yield pa.record_batch(
            {
                "block": [TaskContext.get().partitionId()],
                "bins": [payload],
                "copies": [counts],
            }
        )


def _score_block(
    space: FeatureSpace, pairs: Iterable[tuple[Row, Row]]
) -> Iterator[tuple[int, int, bytes]]:
    """Yield each block's partial votes from one tree group, identified by the group's last ``pack`` ID."""
    n_fields, (_, col_indices, levels) = len(space.fields), map(
        np.array, zip(*space.features, strict=True)
    )
    for (block_id, payload), block_pairs in groupby(pairs, lambda pair: pair[0]):
        bins = pickle.loads(payload)
        leaves = space.expand(bins[:, -n_fields:])[:, n_fields:]
        values = np.hstack([bins[:, :n_fields], leaves]).take(col_indices, axis=1)
        inputs = np.where(levels == 0, values, values == levels).astype(
            bins.dtype, order="C"
        )
        votes = np.zeros(len(bins))
        for _, (pack_id, trees) in block_pairs:
            votes += pickle.loads(trees).votes(inputs)
        yield block_id, pack_id, votes.tobytes()


def _add_up(block: pa.Table, partial_votes: pa.Table) -> pa.Table:
    bins = pickle.loads(block["bins"][0].as_py())
    counts = np.frombuffer(block["copies"][0].as_py(), np.int64)
    votes = sum(map(np.frombuffer, partial_votes.sort_by("team")["votes"].to_pylist()))
    return pa.table(
        {
            "_bins": to_list_array(bins.astype(np.int32)),
            "_copies": counts,
            "_votes": votes,
        }
    )
