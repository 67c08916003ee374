"""Tree-leaf flags: encode the leaves of a boosted model as learned interaction features (He et al., 2014)."""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabscore.models.boosting import BoostParams, fit_boosted_trees
from tabscore.models.ensembles import TreeEnsemble
from tabscore.models.features import FeatureSpace
from tabscore.models.patterns import Patterns, to_code_matrix
from tabscore.operators.feature_tables import flag_counts

LEAF_PARAMS = BoostParams(
    trees=50, depth=3, rate=0.1, row_share=0.8, feature_share=0.8, seed=2019
)


def leaf_space(model: TreeEnsemble) -> FeatureSpace:
    """Return the model's feature space with one flag appended per leaf."""
    return model.space.with_leaves(model.trees)


def with_leaf_flags(
    patterns: Patterns, train_filter: str, params: BoostParams = LEAF_PARAMS
) -> Patterns:
    """Fit boosted trees on the rows matching ``train_filter``, and add their leaf flags to all rows."""
    return patterns.with_space(
        leaf_space(fit_boosted_trees(patterns, params, train_filter))
    )


def leaf_counts(patterns: Patterns, train_filter: str) -> DataFrame:
    """Return ``(feature, tree, n, positives)`` per leaf flag, for rows matching ``train_filter`` with that flag set."""
    return (
        patterns.tally([train_filter])
        .mapInArrow(
            partial(_count_leaves, patterns.space),
            "tree int, flag int, n long, positives long",
        )
        .groupBy("tree", "flag")
        .agg(F.sum("n").alias("n"), F.sum("positives").alias("positives"))
        .selectExpr("'f' || flag AS feature", "tree", "n", "positives")
    )


def leaf_value_counts(
    patterns: Patterns, train_filter: str, leaf_counts_df: DataFrame
) -> DataFrame:
    """Compute value counts for the leaf flags from the output of :func:`leaf_counts`."""
    n, positives = (
        patterns.counts.where(train_filter)
        .agg(F.sum("n"), F.sum("total").cast("long"))
        .first()
    )
    return flag_counts(leaf_counts_df, n, positives)


def _count_leaves(
    space: FeatureSpace, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Pre-aggregate counts per leaf flag within each batch, to avoid exploding patterns into one row per tree."""
    num_leaves = np.array(space.widths[len(space.fields) :], int) - 1
    tree_ids = np.arange(len(num_leaves), dtype=np.int32).repeat(num_leaves)
    for batch in batches:
        flags = (
            to_code_matrix(batch["codes"], space)[:, len(space.fields) :]
            + (np.cumsum(num_leaves) - num_leaves - 1)
        ).ravel("F")
        weight_arrays = (
            np.tile(batch[name].flatten().to_numpy(), len(num_leaves))
            for name in ("n", "total")
        )
        n, positives = (
            np.bincount(flags, weights, len(tree_ids)).astype(np.int64)
            for weights in weight_arrays
        )
        observed = np.flatnonzero(n).astype(np.int32)
        yield pa.record_batch(
            {
                "tree": tree_ids[observed],
                "flag": observed,
                "n": n[observed],
                "positives": positives[observed],
            }
        )
