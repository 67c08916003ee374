"""A soft-voting ensemble of five different classifiers."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple, get_type_hints

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col

from tabscore.functions.numeric import weighted_mean
from tabscore.models.blocks import Blocks
from tabscore.models.boosting import BoostParams, boost_splits
from tabscore.models.ensembles import TreeEnsemble
from tabscore.models.features import FeatureSpace
from tabscore.models.forests import (
    MAX_DEPTH,
    DeepForest,
    DeepTrainer,
    ForestParams,
    shallow_forests,
)
from tabscore.models.linear import LogisticClassifier, LogisticTrainer
from tabscore.models.patterns import Patterns, Split
from tabscore.operators.blending import VOTE_WEIGHTS
from tabscore.session import run_concurrently
from tabscore.storage import join_path


@dataclass(frozen=True)
class MemberParams:
    """Hyperparameters of the tree-based members. The fifth is an L1 logistic regression with the default penalty."""

    forest: ForestParams = ForestParams(trees=750, depth=3, min_rows_per_leaf=2)
    boosting: BoostParams = BoostParams(
        trees=900,
        depth=3,
        rate=0.0008,
        loss="exponential",
        split_features="sqrt",
        l2=0.0,
        seed=42,
    )
    extra_trees: ForestParams = ForestParams(
        trees=750, depth=MAX_DEPTH, impurity="entropy", bootstrap=False
    )
    tree: ForestParams = ForestParams(
        1, MAX_DEPTH, impurity="entropy", bootstrap=False, split_features=None
    )


class VotingEnsemble(NamedTuple):
    """The five fitted members of a soft-voting ensemble."""

    forest: TreeEnsemble
    logistic: LogisticClassifier
    boosting: TreeEnsemble
    extra_trees: DeepForest
    tree: DeepForest

    @property
    def space(self) -> FeatureSpace:
        return self.forest.space

    def transform(self, rows: DataFrame) -> DataFrame:
        """Add the per-member probabilities as ``members`` and their weighted mean as ``probability``.

        ``rows`` must be prepared in the same way as the training data.
        """
        scored_df = self.logistic.transform(rows, "logistic")
        scored_df = self.tree.transform(
            self.extra_trees.transform(scored_df, "extra_trees"), "tree"
        )
        probability_cols = [col(name) for name in VOTE_WEIGHTS]
        return scored_df.withColumns(
            {"forest": self.forest.prediction(), "boosting": self.boosting.prediction()}
        ).select(
            *rows.columns,
            array(*probability_cols).alias("members"),
            weighted_mean(probability_cols, list(VOTE_WEIGHTS.values())).alias(
                "probability"
            ),
        )

    def save(self, spark: SparkSession, folder: str) -> None:
        """Save each member to its own subdirectory under ``folder``."""
        for name, member in self._asdict().items():
            member.save(spark, join_path(folder, "members", name))

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> VotingEnsemble:
        """Load an ensemble written by :meth:`save`."""
        return cls(
            *(
                member_cls.load(spark, join_path(folder, "members", name))
                for name, member_cls in get_type_hints(cls).items()
            )
        )


def fit_ensembles(
    patterns: Patterns,
    row_id: str,
    train_filters: Sequence[str],
    members: MemberParams,
    deep_bins: int,
) -> list[VotingEnsemble]:
    """Fit one ensemble per training filter, training the members concurrently.

    The rows of ``patterns`` must include ``leaves`` and have no missing numeric values.
    """
    df = patterns.rows
    space = patterns.space
    splits = [Split(train_filter) for train_filter in train_filters]
    deep_trainers = [
        DeepTrainer(df.where(train_filter), space, patterns.target, row_id, deep_bins)
        for train_filter in train_filters
    ]

    def fit_shallow_forests() -> list[TreeEnsemble]:
        with Blocks(patterns, splits, bundled=True) as blocks:
            return shallow_forests(blocks, members.forest)

    def fit_logistic_models() -> list[LogisticClassifier]:
        train_df = df.where(
            " OR ".join(f"({train_filter})" for train_filter in train_filters)
        )
        with LogisticTrainer(
            train_df, space, patterns.target, patterns.keys
        ) as trainer:
            return [
                LogisticClassifier(space, trainer.fit(train_filter))
                for train_filter in train_filters
            ]

    def fit_deep_forests(params: ForestParams) -> list[DeepForest]:
        return [trainer.fit(params) for trainer in deep_trainers]

    fitted_members = run_concurrently(
        patterns.spark,
        fit_shallow_forests,
        fit_logistic_models,
        lambda: boost_splits(patterns, members.boosting, splits),
        lambda: fit_deep_forests(members.extra_trees),
        lambda: fit_deep_forests(members.tree),
    )
    return [
        VotingEnsemble(*split_members)
        for split_members in zip(*fitted_members, strict=True)
    ]
