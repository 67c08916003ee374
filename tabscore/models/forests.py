"""Random forests, forests without bagging, and single decision trees. Each tree is trained independently.

Shallow forests use the same histogram aggregation as boosted trees, which covers all folds in one job. Deep forests
are trained with MLlib on small tables and completed subtree by subtree on large ones. Because their size scales with
the data, they are persisted to storage and only loaded into memory in parts.
"""

from __future__ import annotations

import math
import threading
import uuid
from collections.abc import Callable
from dataclasses import dataclass, replace
from functools import cache, partial
from itertools import product
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    col,
    concat,
    count,
    greatest,
    least,
    lit,
    struct,
    when,
)

from tabscore.functions.missing import nan_to_null
from tabscore.functions.names import column
from tabscore.models import subtrees
from tabscore.models.blocks import Blocks, Margins, TreeSpec
from tabscore.models.ensembles import TreeEnsemble
from tabscore.models.features import NUMBER, FeatureSpace, Field, fit_thresholds
from tabscore.models.forest_votes import with_votes
from tabscore.models.growth import TreeGrower, GrowthParams, ImpurityCriterion
from tabscore.models.linear import with_vectors
from tabscore.models.node_tables import NODE_SCHEMA, LoadedTrees, read_nodes
from tabscore.models.patterns import to_code_matrix
from tabscore.models.unpruned import UnprunedForestClassifier
from tabscore.operators.fingerprints import fingerprint
from tabscore.operators.reshaping import union_tables
from tabscore.session import map_concurrently
from tabscore.sources.sinks import read_json, write_json, write_table
from tabscore.storage import (
    join_path,
    matching_paths,
    materialize,
    shared_folder,
    write_new_file,
)
from tabscore.workers import ship_library

# Maximum tree depth supported by MLlib.
MAX_DEPTH = 30
# A deep tree predicts the label of any training row that shares all bins with the row being scored, so it
# needs much finer bins than a shallow tree.
DEEP_BINS = 1024
# Maximum number of histogram entries that one job returns for a batch of shallow trees.
MAX_PASS_ENTRIES = 2_000_000
# Deep forests are fitted in parts of PART_TREES trees. Up to PASS_NODES nodes, they are broadcast to score in one pass.
PART_TREES = 50
PASS_NODES = 2_000_000
# Maximum number of parts fitted concurrently, and therefore held in memory, across all forests in the application.
PARTS_AT_ONCE = 8
# Row limit for using MLlib, which stores every feature of every row and aggregates every node in every partition.
MLLIB_ROWS = 200_000

_FIT_SEMAPHORE = threading.BoundedSemaphore(PARTS_AT_ONCE)
_FITTED = "_FITTED"
_NODES = "forest_nodes"
_LAYOUT = "forest"
_ROWS_PER_TASK = 100_000
# Parts fitted concurrently on a large table, so that cores stay busy while one part waits for a job.
_MAX_CONCURRENT_SHUFFLES = 2
# Maximum number of values expanded into dense feature vectors per scoring batch.
_VALUES_PER_BATCH = 1 << 19
# Replaces infinity, which MLlib rejects. Missing values are encoded as a number below all others.
_INFINITY_SENTINEL = 1e300


@dataclass(frozen=True)
class ForestParams:
    """Forest hyperparameters. Each node samples ``split_features`` features: a count, ``"sqrt"`` or None for all."""

    trees: int
    depth: int
    impurity: str = "gini"
    bootstrap: bool = True
    split_features: int | str | None = "sqrt"
    min_rows_per_leaf: int = 1
    seed: int = 42
    min_rows_to_split: int = 2


@dataclass(frozen=True)
class DeepForest:
    """Unpruned trees persisted as a ``nodes`` table with a ``part`` column, plus the feature space used to fit them.

    If the space has leaf flags, input rows need their ``codes`` and ``leaves``. Categories are ordinal-encoded.
    """

    space: FeatureSpace
    nodes: DataFrame
    trees: int

    @classmethod
    def fit(
        cls,
        rows: DataFrame,
        space: FeatureSpace,
        label: str,
        row_id: str,
        params: ForestParams,
        max_bins: int,
    ) -> DeepForest:
        """Fit on all of ``rows``, discretizing each numeric feature into at most ``max_bins`` quantile bins.

        Each part is checkpointed to shared storage as soon as it is fitted, keyed by a fingerprint of the data and
        parameters. Resuming an interrupted fit, or refitting with more trees, trains only the missing parts.
        Rows are partitioned and sorted by ``row_id``, so the forest does not depend on input order or the cluster.
        """
        return DeepTrainer(rows, space, label, row_id, max_bins).fit(params)

    def splitting_from(self, min_rows: int) -> DeepForest:
        """Prune the splits of nodes with fewer than ``min_rows`` rows. Trees grow top-down, so no refit is needed.

        Descendants of a pruned node remain in ``nodes`` as unreachable leaves.
        """
        split_cols = ("feature", "left", "right", "threshold", "codes", "gain")
        pruned_df = self.nodes.withColumns(
            {name: when(col("n") >= min_rows, col(name)) for name in split_cols}
        )
        return replace(self, nodes=pruned_df)

    def transform(
        self, rows: DataFrame, name: str = "probability", leaf: str | None = None
    ) -> DataFrame:
        """Add the predicted probability: the positive rate of each row's leaf, averaged over all trees.

        ``leaf`` names an optional output column for the row's leaf index in the first tree. A forest with more than
        :data:`PASS_NODES` nodes stays on the executors, where only distinct rows are scored.
        """
        ship_library(rows.sparkSession)
        sc = rows.sparkSession.sparkContext
        scored_df = rows
        evaluate = partial(_evaluate_trees, self.space)
        if leaf:
            tree_bc = sc.broadcast(
                LoadedTrees.of(self.nodes.where("part = 0 AND tree = 0"))
            )
            scored_df = scored_df.withColumn(
                leaf, evaluate(tree_bc, lambda tree, x: tree.leaves(x)[0], "long")
            )
        if leaf and self.trees == 1:
            votes = evaluate(tree_bc, LoadedTrees.votes, "double")
        elif self.nodes.count() <= PASS_NODES:
            votes = evaluate(
                sc.broadcast(LoadedTrees.of(self.nodes)), LoadedTrees.votes, "double"
            )
        else:
            numeric_exprs = {
                c: _to_finite(nan_to_null(column(c).cast("double")))
                for c in self.space.field_names(NUMBER)
            }
            scored_df = with_votes(
                scored_df, self.nodes, self.space, numeric_exprs, "_votes"
            )
            votes = col("_votes")
        return scored_df.withColumn(name, least(votes / self.trees, lit(1.0))).drop(
            "_votes"
        )

    def importances(self) -> dict[str, float]:
        """Return each feature's normalized impurity decrease, averaged over all trees."""
        gains_df = (
            self.nodes.where("gain > 0")
            .groupBy("tree", "feature")
            .agg(F.sum("gain").alias("gain"))
        )
        per_tree_df = gains_df.selectExpr(
            "feature", "gain / sum(gain) OVER (PARTITION BY tree) AS share"
        )
        shares = dict(per_tree_df.groupBy("feature").agg(F.sum("share")).collect())
        total = math.fsum(shares.values()) or 1
        return {
            name: shares.get(idx, 0.0) / total
            for idx, name in enumerate(self.space.names)
        }

    def save(self, spark: SparkSession, folder: str) -> None:
        """Write the node table and the model metadata to ``folder``."""
        write_table(self.nodes, folder, _NODES)
        write_json(
            spark, {"space": self.space.to_dict(), "trees": self.trees}, folder, _LAYOUT
        )

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> DeepForest:
        """Load a forest written by :meth:`save`. Trees are read lazily."""
        meta = read_json(spark, folder, _LAYOUT)
        return cls(
            FeatureSpace.from_dict(meta["space"]),
            spark.read.parquet(join_path(folder, _NODES)),
            meta["trees"],
        )


class _PreparedTrainer(NamedTuple):
    """A ``grow`` function that returns a forest's nodes and, for large tables, the ``binned`` space of all thresholds."""

    grow: Callable[[ForestParams], DataFrame]
    binned: FeatureSpace | None = None


class DeepTrainer:
    """Thread-safe trainer for deep forests on one dataset. The first fit prepares and materializes it for reuse."""

    def __init__(
        self,
        rows: DataFrame,
        space: FeatureSpace,
        label: str,
        row_id: str,
        max_bins: int,
    ):
        self._space = space
        self._label = label
        self._turn = threading.Lock()
        self._prepare = cache(partial(_prepare, rows, space, label, row_id, max_bins))

    def fit(self, params: ForestParams) -> DeepForest:
        """See :meth:`DeepForest.fit`."""
        nodes = self._prepared().grow(params)
        return DeepForest(self._space, nodes, params.trees).splitting_from(
            params.min_rows_to_split
        )

    def condense(self, rows: DataFrame, weight: str) -> DataFrame:
        """Return a labelled evaluation set whose ``weight`` column counts the input rows that each row represents.

        If the training table is large, rows with the same label and bins are aggregated into one.
        """
        if not (binned := self._prepared().binned):
            return rows.withColumn(weight, lit(1))
        text_cols = [
            column(field.name) for field in binned.fields if field.kind != NUMBER
        ]
        group_keys = [
            binned.codes().alias("_bins"),
            column(self._label),
            *text_cols,
            *(["codes"] if binned.leaf_trees else []),
        ]
        min_exprs = [
            F.min(column(name)).alias(name) for name in binned.field_names(NUMBER)
        ]
        agg_df = (
            _with_finite_numbers(rows, binned)
            .groupBy(*group_keys)
            .agg(count("*").alias(weight), *min_exprs)
        )
        return materialize(agg_df.drop("_bins"))

    def _prepared(self) -> _PreparedTrainer:
        with self._turn:
            return self._prepare()


def shallow_forests(blocks: Blocks, params: ForestParams) -> list[TreeEnsemble]:
    """Fit one shallow forest per data split. Trees are grown in batches to bound each job's result size."""
    growth_params = GrowthParams(
        ImpurityCriterion(params.impurity),
        params.depth,
        min_child_weight=params.min_rows_per_leaf,
        split_features=params.split_features,
        min_split_weight=params.min_rows_to_split,
    )
    specs = []
    resample = partial(_resample, params.bootstrap)
    for split, tree_idx in product(range(len(blocks.splits)), range(params.trees)):
        seed = (params.seed, tree_idx, split)
        specs.append(
            TreeSpec(
                TreeGrower(
                    blocks.candidates, growth_params, np.random.default_rng(seed)
                ),
                split,
                seed,
                resample,
            )
        )
    max_level_width = min(blocks.candidates.nodes_per_pass, 2 ** (params.depth - 1))
    batch_size = max(
        1, MAX_PASS_ENTRIES // (max_level_width * blocks.candidates.offsets[-1])
    )
    with Margins(blocks) as margins:
        for start in range(0, len(specs), batch_size):
            margins.grow(specs[start : start + batch_size])
    trees = [
        grower.tree.with_values(grower.tree.nodes["value"] / params.trees)
        for grower, *_ in specs
    ]
    return [
        TreeEnsemble(blocks.space, tuple(trees[start : start + params.trees]))
        for start in range(0, len(trees), params.trees)
    ]


def _resample(
    bootstrap: bool, sums: np.ndarray, margins: np.ndarray, rng: np.random.Generator
) -> np.ndarray:
    """Return the positive and total row counts per pattern, Poisson-resampled if ``bootstrap`` is set."""
    if not bootstrap:
        return sums
    positives = rng.poisson(sums.real)
    return positives + 1j * (positives + rng.poisson(sums.imag - sums.real))


def with_finite_vectors(rows: DataFrame, space: FeatureSpace, name: str) -> DataFrame:
    """Add a feature vector for MLlib trees, clamping infinities and encoding missing values below all others."""
    finite_exprs = {
        field: _to_finite(nan_to_null(column(field).cast("double")))
        for field in space.field_names(NUMBER)
    }
    staged_df = rows.withColumns({"_row": struct("*"), **finite_exprs})
    return with_vectors(staged_df, space, name).select("_row.*", name)


def _to_finite(number: Column) -> Column:
    return when(number.isNull(), -2 * _INFINITY_SENTINEL).otherwise(
        least(greatest(number, lit(-_INFINITY_SENTINEL)), lit(_INFINITY_SENTINEL))
    )


def _with_finite_numbers(rows: DataFrame, space: FeatureSpace) -> DataFrame:
    numeric_exprs = {
        name: nan_to_null(column(name).cast("double"))
        for name in space.field_names(NUMBER)
    }
    return rows.withColumns(
        {
            name: when(expr.isNotNull(), _to_finite(expr))
            for name, expr in numeric_exprs.items()
        }
    )


def _prepare(
    rows: DataFrame, space: FeatureSpace, label: str, row_id: str, max_bins: int
) -> _PreparedTrainer:
    if not (num_partitions := math.ceil(rows.count() / _ROWS_PER_TASK)):
        raise ValueError("No rows to train on.")
    if num_partitions * _ROWS_PER_TASK > MLLIB_ROWS:
        return _prepare_subtrees(rows, space, label, max_bins)
    features_col = col("_inputs").alias(
        "features", metadata={"ml_attr": {"num_attrs": len(space.features)}}
    )
    features_df = with_finite_vectors(rows, space, "_inputs").select(
        column(row_id).alias("id"), column(label).alias("label"), features_col
    )
    train_df = materialize(
        features_df.repartition(num_partitions, "id").sortWithinPartitions("id")
    )
    return _PreparedTrainer(
        partial(_train_with_mllib, train_df, num_partitions, max_bins)
    )


def _train_with_mllib(
    training: DataFrame, tasks: int, max_bins: int, params: ForestParams
) -> DataFrame:
    """Train a forest in checkpointed parts on feature vectors in ``tasks`` partitions, and return its nodes."""
    # Fingerprint in single precision, because the last digit of an imputed mean can vary between runs.
    spark = training.sparkSession
    float32_df = training.withColumn("features", vector_to_array("features", "float32"))
    cache_key = fingerprint(
        float32_df, replace(params, trees=0, min_rows_to_split=0), max_bins
    )
    folder = join_path(shared_folder(spark), "forests", cache_key)

    def fit_part(first_tree: int) -> DataFrame:
        # MLlib seeds each partition's sampler with the seed plus the partition index.
        part_size = min(PART_TREES, params.trees - first_tree)
        seed = params.seed + first_tree * tasks
        part_params = replace(params, trees=part_size, seed=seed)
        write = partial(_write_mllib_part, training, part_params, max_bins)
        location = _get_or_write_part(
            spark, folder, f"seed-{seed}-trees-{part_size}", write
        )
        return _as_part(read_nodes(spark, location), first_tree)

    return union_tables(
        map_concurrently(
            spark, fit_part, range(0, params.trees, PART_TREES), PARTS_AT_ONCE
        )
    )


def _prepare_subtrees(
    rows: DataFrame, space: FeatureSpace, label: str, max_bins: int
) -> _PreparedTrainer:
    """Prepare a subtree trainer by counting the rows per distinct combination of bins."""
    finite_df = _with_finite_numbers(rows, space)
    numeric_cols = space.field_names(NUMBER)
    thresholds = dict.fromkeys(numeric_cols, ()) | fit_thresholds(
        finite_df, numeric_cols, max_bins
    )
    fields = tuple(
        field._replace(values=thresholds.get(field.name, field.values))
        for field in space.fields
    )
    edges_by_field = [
        (
            [-1.5 * _INFINITY_SENTINEL, *field.values, _INFINITY_SENTINEL]
            if field.kind == NUMBER
            else np.arange(field.width) + 0.5
        )
        for field in fields
    ]
    bin_edges = [
        [0.5] if level else edges_by_field[field_idx]
        for _, field_idx, level in space.features
    ]
    binned = replace(space, fields=fields)
    codes = concat(binned.codes(), *(["codes"] if space.leaf_trees else []))
    encoded_df = finite_df.select(
        codes.alias("codes"), column(label).cast("double").alias("label")
    )
    return _PreparedTrainer(
        partial(
            _train_with_subtrees,
            subtrees.SubtreeTrainer(encoded_df, space, bin_edges),
            space,
            fields,
        ),
        binned,
    )


def _train_with_subtrees(
    trainer: subtrees.SubtreeTrainer,
    space: FeatureSpace,
    fields: tuple[Field, ...],
    params: ForestParams,
) -> DataFrame:
    """Train a forest in checkpointed parts on the patterns in ``trainer``, and return its nodes."""
    if params.depth > MAX_DEPTH or params.impurity not in ("gini", "entropy"):
        raise ValueError(
            f"A deep tree splits by gini or entropy, down to a depth of at most {MAX_DEPTH}."
        )
    spark = trainer.counts.sparkSession
    cache_key = fingerprint(
        trainer.counts,
        space.to_dict(),
        fields,
        replace(params, trees=0, min_rows_to_split=0),
    )
    folder = join_path(shared_folder(spark), "forests", cache_key)
    part_size = min(PART_TREES, max(subtrees.SHUFFLED_PATTERNS // trainer.size, 1))

    def fit_part(first_tree: int) -> DataFrame:
        part_params = replace(params, trees=min(part_size, params.trees - first_tree))
        write = partial(trainer.write, part_params, first_tree)
        location = _get_or_write_part(
            spark, folder, f"first-{first_tree}-trees-{part_params.trees}", write
        )
        return _as_part(spark.read.schema(NODE_SCHEMA).parquet(location), first_tree)

    return union_tables(
        map_concurrently(
            spark, fit_part, range(0, params.trees, part_size), _MAX_CONCURRENT_SHUFFLES
        )
    )


def _as_part(nodes: DataFrame, first_tree: int) -> DataFrame:
    return nodes.withColumns(
        {"tree": col("tree") + first_tree, "part": lit(first_tree)}
    )


def _get_or_write_part(
    spark: SparkSession, folder: str, name: str, write: Callable[[str], None]
) -> str:
    """Return the path of a forest part in ``folder``, writing it unless a previous run already completed it."""
    if success_markers := matching_paths(
        spark, join_path(folder, f"{name}-*", _FITTED)
    ):
        return success_markers[0].removesuffix(f"/{_FITTED}")
    location = join_path(folder, f"{name}-{uuid.uuid4().hex}")
    with _FIT_SEMAPHORE:
        write(location)
    write_new_file(spark, join_path(location, _FITTED), b"")
    return location


def _write_mllib_part(
    training: DataFrame, params: ForestParams, max_bins: int, location: str
) -> None:
    estimator = UnprunedForestClassifier(
        numTrees=params.trees,
        maxDepth=params.depth,
        maxBins=max_bins,
        impurity=params.impurity,
        bootstrap=params.bootstrap,
        featureSubsetStrategy=str(params.split_features or "all"),
        minInstancesPerNode=params.min_rows_per_leaf,
        seed=params.seed,
        # Avoid sending all partially grown trees to every task at every level.
        cacheNodeIds=True,
    )
    estimator.fit(training).save(location)


def _evaluate_trees(
    space: FeatureSpace,
    trees: Broadcast,
    result: Callable[[LoadedTrees, np.ndarray], np.ndarray],
    data_type: str,
) -> Column:
    """Apply ``result`` to each row's :func:`with_finite_vectors` features. The JVM sends one value per field, no flags."""
    _, source_cols, levels = map(np.array, zip(*space.features, strict=True))
    chunk_size = max(_VALUES_PER_BATCH // len(levels), 1)

    def expand_features(matrix: np.ndarray) -> np.ndarray:
        values = matrix.take(source_cols, axis=1)
        return np.where(levels == 0, values, values == levels)

    def predict_batch(values: pa.Array, *codes: pa.Array) -> pa.Array:
        leaf_codes = [
            to_code_matrix(code_array, space)[:, len(space.fields) :]
            for code_array in codes
        ]
        matrix = np.hstack(
            [values.flatten().to_numpy().reshape(len(values), -1), *leaf_codes]
        )
        chunks = (
            expand_features(matrix[start : start + chunk_size])
            for start in range(0, len(matrix), chunk_size)
        )
        return pa.array(
            np.concatenate([result(trees.value, chunk) for chunk in chunks])
        )

    field_exprs = [
        (
            _to_finite(nan_to_null(column(field.name).cast("double")))
            if field.kind == NUMBER
            else field.code().cast("double")
        )
        for field in space.fields
    ]
    return arrow_udf(predict_batch, data_type)(
        array(*field_exprs), *(["codes"] if space.leaf_trees else [])
    )
