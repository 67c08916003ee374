"""Scoring, feature importance and persistence for fitted tree ensembles."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import tanh

from tabscore.models.expressions import (
    MAX_FLAG_COMPARISONS,
    max_flag_comparisons,
    margin_expr,
)
from tabscore.models.features import FeatureSpace
from tabscore.models.leaf_masks import LeafMasks
from tabscore.models.patterns import apply_to_codes
from tabscore.models.trees import NODE_DTYPE, Tree
from tabscore.operators.reshaping import create_small_table
from tabscore.sources.sinks import read_json, write_json
from tabscore.storage import join_path, is_complete

# Spark takes seconds to plan an expression with this many splits, and ships it with every task.
MAX_COMPILED_SPLITS = 3_000

_ARTIFACT_NAME = "model"


def to_prediction(margins: np.ndarray, logit_scale: float | None) -> np.ndarray:
    """Return the probabilities ``sigmoid(margins * logit_scale)``, or the raw margins if the scale is ``None``."""
    return (
        margins
        if logit_scale is None
        else 0.5 + 0.5 * np.tanh(margins * (logit_scale / 2))
    )


@dataclass(frozen=True)
class TreeEnsemble:
    """A fitted ensemble and its feature space. The margin is ``start`` plus the sum of the tree outputs."""

    space: FeatureSpace
    trees: tuple[Tree, ...]
    start: float = 0.0
    logit_scale: float | None = None

    def margins(self, codes: np.ndarray) -> np.ndarray:
        margins = np.full(len(codes), self.start)
        masks = self._leaf_masks
        for tree, leaves, ranks in zip(
            self.trees, masks.leaves, masks.ranks(codes), strict=True
        ):
            margins += tree.nodes["value"].take(leaves).take(ranks)
        return margins

    @cached_property
    def _leaf_masks(self) -> LeafMasks:
        return LeafMasks(self.trees)

    def predict(self, codes: np.ndarray) -> np.ndarray:
        return to_prediction(self.margins(codes), self.logit_scale)

    def prediction(self) -> Column:
        """Build a column expression that computes the prediction from ``codes`` in the JVM.

        Falls back to scoring Arrow batches if the model exceeds :data:`MAX_COMPILED_SPLITS` or its leaf flags
        exceed :data:`MAX_FLAG_COMPARISONS`.
        """
        if sum(len(tree.splits()) for tree in self.trees) > MAX_COMPILED_SPLITS:
            return apply_to_codes(self.space, self.predict, "double")
        if max_flag_comparisons(self.space, self.trees) > MAX_FLAG_COMPARISONS:
            margin = apply_to_codes(self.space, self.margins, "double")
        else:
            margin = margin_expr(self.space, self.trees, self.start)
        return (
            margin
            if self.logit_scale is None
            else 0.5 + 0.5 * tanh(margin * (self.logit_scale / 2))
        )

    def transform(self, rows: DataFrame, name: str = "probability") -> DataFrame:
        """Encode and score a batch or streaming DataFrame. Rows are scored independently, without a shuffle."""
        return (
            rows.withColumn("codes", self.space.codes())
            .withColumn(name, self.prediction())
            .drop("codes")
        )

    def importance(self, spark: SparkSession) -> DataFrame:
        """Return ``splits``, ``total_gain`` and ``mean_gain`` for every feature, including unused ones."""
        splits = np.concatenate(
            [np.zeros(0, NODE_DTYPE), *(tree.splits() for tree in self.trees)]
        )
        counts = np.bincount(splits["feature"], minlength=len(self.space.features))
        gains = np.bincount(splits["feature"], splits["gain"], len(counts)).astype(
            float
        )
        columns = (
            self.space.names,
            counts.tolist(),
            gains.tolist(),
            (gains / np.maximum(counts, 1)).tolist(),
        )
        schema = "feature string, splits int, total_gain double, mean_gain double"
        return create_small_table(spark, zip(*columns, strict=True), schema)

    def save(self, spark: SparkSession, folder: str) -> None:
        """Write the model, with its thresholds, levels and feature order, as JSON under ``folder``."""
        payload = {
            "space": self.space.to_dict(),
            "trees": [tree.to_dict() for tree in self.trees],
            "start": self.start,
            "logit_scale": self.logit_scale,
        }
        write_json(spark, payload, folder, _ARTIFACT_NAME)

    @staticmethod
    def is_saved(spark: SparkSession, folder: str) -> bool:
        return is_complete(spark, join_path(folder, _ARTIFACT_NAME))

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> TreeEnsemble:
        """Load a model written by :meth:`save`."""
        payload = read_json(spark, folder, _ARTIFACT_NAME)
        trees = tuple(map(Tree.from_dict, payload["trees"]))
        return cls(
            FeatureSpace.from_dict(payload["space"]),
            trees,
            payload["start"],
            payload["logit_scale"],
        )


def predictions(models: Sequence[TreeEnsemble]) -> Column:
    """Return an array column of predictions from models that share a feature space, such as one per fold."""
    return apply_to_codes(
        models[0].space,
        lambda codes: np.column_stack([model.predict(codes) for model in models]),
        "array<double>",
    )
