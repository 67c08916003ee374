"""Read a saved MLlib forest as a node table that Spark can query without loading the model."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, get

from tabscore.functions.names import collection_literal
from tabscore.operators.reshaping import create_small_table
from tabscore.operators.selection import feature_rank
from tabscore.storage import join_path

# The subset of fields read from the Parquet files of a saved MLlib tree ensemble.
_MLLIB_NODE_SCHEMA = """treeID int, nodeData struct<
    id: int, impurityStats: array<double>, rawCount: long, gain: double, leftChild: int, rightChild: int,
    split: struct<featureIndex: int, leftCategoriesOrThreshold: array<double>, numCategories: int>>"""
NODE_SCHEMA = """tree int, id int, n long, positives long,
    feature int, left int, right int, threshold double, codes array<int>, gain double"""
# Maximum number of (row, tree) pairs traversed in one batch.
_TRAVERSAL_BATCH_SIZE = 1 << 16
# Steps between filtering out finished traversals, since filtering costs as much as a traversal step.
_STEPS_PER_PASS = 4


def read_nodes(spark: SparkSession, path: str) -> DataFrame:
    """Read the nodes of the MLlib binary classification forest saved at ``path``.

    Each node has a zero-based ``tree`` and ``id`` within it, a training row count ``n`` and a count of ``positives``.
    Internal nodes also have a ``feature`` index, ``left`` and ``right`` children, either a ``threshold`` or
    the category ``codes`` routed left, and a ``gain`` equal to the impurity decrease times ``n``.
    """
    raw_df = (
        spark.read.schema(_MLLIB_NODE_SCHEMA)
        .parquet(join_path(path, "data"))
        .select("treeID", "nodeData.*")
    )
    split_exprs = {
        "feature": "split.featureIndex",
        "left": "leftChild",
        "right": "rightChild",
        "threshold": "if(split.numCategories < 0, split.leftCategoriesOrThreshold[0], NULL)",
        "codes": "if(split.numCategories < 0, NULL, CAST(split.leftCategoriesOrThreshold AS array<int>))",
        "gain": "gain * rawCount",
    }
    return raw_df.selectExpr(
        "treeID AS tree",
        "id",
        "rawCount AS n",
        "CAST(coalesce(get(impurityStats, 1), 0) AS long) AS positives",
        *[
            f"if(leftChild < 0, NULL, {expr}) AS {name}"
            for name, expr in split_exprs.items()
        ],
    )


def with_node_numbers(nodes_df: DataFrame) -> DataFrame:
    """Add a heap-style ``node`` number: 1 for the root, and 2k and 2k + 1 for the left and right children of node k.

    Nodes that are unreachable from the root are dropped.
    """

    def number_nodes(tree: pa.Table) -> pa.Table:
        tree = tree.sort_by("id")
        ids = tree["id"].to_numpy()
        left, right = (
            np.searchsorted(ids, tree[side].fill_null(0).to_numpy())
            for side in ("left", "right")
        )
        numbers = (np.arange(len(tree)) == 0).astype(np.int64)
        level = np.arange(1)
        while len(level := level[left[level] > 0]):
            numbers[left[level]], numbers[right[level]] = (
                2 * numbers[level],
                2 * numbers[level] + 1,
            )
            level = np.append(left[level], right[level])
        return tree.append_column("node", pa.array(numbers)).filter(numbers > 0)

    input_schema = ", ".join(f"`{name}` {dtype}" for name, dtype in nodes_df.dtypes)
    return nodes_df.groupBy("tree").applyInArrow(
        lambda tree: number_nodes(tree), f"{input_schema}, node long"
    )


def feature_name(names: Sequence[str]) -> Column:
    """Return the name of a node's split feature, or null for a leaf."""
    return get(collection_literal(list(names), "array<string>"), "feature")


def split_summary(nodes_df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Return ``splits``, ``total_gain``, ``mean_gain`` and ``rank`` for every feature, including unused ones."""
    stats_df = (
        nodes_df.where("feature IS NOT NULL")
        .groupBy(feature_name(names).alias("feature"))
        .agg(
            count("*").alias("splits"),
            F.sum("gain").alias("total_gain"),
            avg("gain").alias("mean_gain"),
        )
    )
    features_df = create_small_table(
        nodes_df.sparkSession, zip(names), "feature string"
    )
    return (
        features_df.join(stats_df, "feature", "left")
        .fillna(0)
        .withColumn("rank", feature_rank(col("splits")))
    )


class LoadedTrees(NamedTuple):
    """Trees with threshold splits, stored as node arrays. A leaf has ``feature`` -1 and is its own child."""

    roots: np.ndarray
    feature: np.ndarray
    threshold: np.ndarray
    children: np.ndarray
    share: np.ndarray

    @classmethod
    def of(cls, nodes_df: DataFrame) -> LoadedTrees:
        """Collect complete trees from a node table to the driver."""
        return cls.from_arrow(cls.columns(nodes_df).toArrow())

    @staticmethod
    def columns(nodes_df: DataFrame) -> DataFrame:
        """Project a node table to the columns required by :meth:`from_arrow`."""
        child_exprs = [f"coalesce({side}, id) AS {side}" for side in ("left", "right")]
        split_exprs = [
            "coalesce(feature, -1) AS feature",
            "coalesce(threshold, 0) AS threshold",
            *child_exprs,
        ]
        return nodes_df.selectExpr(
            "tree", "id", *split_exprs, "coalesce(try_divide(positives, n), 0) AS share"
        )

    @classmethod
    def from_arrow(cls, table: pa.Table) -> LoadedTrees:
        """Load complete trees from an Arrow table with the schema produced by :meth:`columns`."""
        tree_ids, node_ids, feature, threshold, left, right, positive_rate = (
            values.to_numpy()
            for values in table.sort_by(
                [("tree", "ascending"), ("id", "ascending")]
            ).columns
        )
        offset = tree_ids.astype(np.int64) << 32
        children = np.searchsorted(
            offset + node_ids, np.column_stack([offset + left, offset + right])
        ).astype(np.int32)
        return cls(
            np.flatnonzero(node_ids == 0), feature, threshold, children, positive_rate
        )

    def leaves(self, inputs: np.ndarray) -> np.ndarray:
        """Return the leaf node index for each tree and row of ``inputs``, with shape (trees, rows)."""
        leaf_indices = np.repeat(self.roots, len(inputs))
        row_offsets = np.tile(
            np.arange(0, inputs.size, inputs.shape[1]), len(self.roots)
        )
        nodes = leaf_indices
        pair_indices = np.arange(len(leaf_indices))
        while len(active := np.flatnonzero(self.feature.take(nodes) >= 0)):
            nodes = nodes.take(active)
            pair_indices = pair_indices.take(active)
            row_offsets = row_offsets.take(active)
            for _ in range(_STEPS_PER_PASS):
                goes_right = inputs.take(
                    row_offsets + self.feature.take(nodes)
                ) > self.threshold.take(nodes)
                nodes = self.children.take(2 * nodes + goes_right).astype(np.intp)
            leaf_indices[pair_indices] = nodes
        return leaf_indices.reshape(len(self.roots), -1)

    def votes(self, inputs: np.ndarray) -> np.ndarray:
        """Return the sum of leaf positive rates for each row, accumulated in tree order."""
        total = np.zeros(len(inputs))
        trees_per_batch = max(_TRAVERSAL_BATCH_SIZE // len(inputs), 1)
        for start in range(0, len(self.roots), trees_per_batch):
            for leaves in self._replace(
                roots=self.roots[start : start + trees_per_batch]
            ).leaves(inputs):
                total += self.share.take(leaves)
        return total
