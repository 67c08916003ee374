"""Gradient-boosted trees (Friedman, 2001), trained on all cross-validation splits at once.

Trees are built sequentially, with one Spark job per tree level. Multiple hyperparameter sets can also share
those jobs.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass, replace
from functools import partial
from itertools import product
from statistics import fmean
from typing import Self

import numpy as np

from tabscore.models.blocks import Blocks, Margins, TreeSpec
from tabscore.models.ensembles import TreeEnsemble, to_prediction
from tabscore.models.growth import TreeGrower, GrowthParams, NewtonCriterion
from tabscore.models.patterns import Patterns, Split
from tabscore.models.search import best_score_index
from tabscore.models.trees import Tree, make_leaf_nodes
from tabscore.models.validation import Score, staged_errors, staged_scores
from tabscore.operators.experiments import PATIENCE

# Factor that converts a margin to log-odds for each loss. With squared error, the margin is the prediction.
LOGIT_SCALES = {"logistic": 1.0, "exponential": 2.0, "squared": None}


@dataclass(frozen=True)
class BoostParams:
    """Gradient boosting hyperparameters.

    If ``leaves`` is set, trees grow best-first up to that many leaves. ``min_child_weight`` is the
    minimum Hessian sum in a leaf. Rows are resampled every ``trees_per_sample`` trees.
    Features are sampled per tree, and ``split_features`` (a count or ``"sqrt"``) per node. ``l1`` and
    ``l2`` regularise leaf values.
    """

    trees: int = 100
    depth: int = 3
    rate: float = 0.1
    leaves: int | None = None
    min_child_weight: float = 1.0
    min_split_gain: float = 0.0
    row_share: float = 1.0
    feature_share: float = 1.0
    split_features: int | str | None = None
    l1: float = 0.0
    l2: float = 1.0
    loss: str = "logistic"
    seed: int = 0
    trees_per_sample: int = 1

    def __post_init__(self) -> None:
        if self.loss not in LOGIT_SCALES:
            raise ValueError(
                f"loss must be one of {list(LOGIT_SCALES)}, not {self.loss!r}."
            )
        if self.depth < 1 or (self.leaves is not None and self.leaves < 2):
            raise ValueError(
                "A tree needs a depth of at least 1 and at least 2 leaves."
            )
        if not all(
            0 < fraction <= 1
            for fraction in (self.rate, self.row_share, self.feature_share)
        ):
            raise ValueError(
                "rate, row_share and feature_share must be above 0 and at most 1."
            )
        if self.trees_per_sample < 1:
            raise ValueError("A sample of the rows must serve at least one tree.")
        if self.loss == "squared" and self.row_share < 1:
            raise ValueError(
                "Rows can be sampled only for a 0/1 target, whose patterns keep both class counts."
            )

    @property
    def reachable_depth(self) -> int:
        return min(self.depth, self.leaves - 1) if self.leaves else self.depth

    def growth_rules(self) -> GrowthParams:
        return GrowthParams(
            NewtonCriterion(self.l1, self.l2),
            self.depth,
            self.leaves,
            self.min_child_weight,
            self.min_split_gain,
            self.feature_share,
            self.split_features,
        )


class Booster:
    """Context manager that incrementally trains one model per candidate and split of ``blocks``.

    Models and scores are ordered by candidate, then split. Each model is identical to one trained separately.
    """

    def __init__(self, blocks: Blocks, *candidates: BoostParams):
        self._blocks = blocks
        self._margins = Margins(blocks, len(candidates))
        self._fits = list(product(candidates, range(len(blocks.splits))))
        self._starts = [
            _initial_margin(params.loss, blocks.target_means[split])
            for params, split in self._fits
        ]
        self._trees: list[list[Tree]] = [[] for _ in self._fits]
        self._judged, self._judged_counts = Margins(blocks, len(candidates)), [0] * len(
            self._fits
        )
        for idx, bias in enumerate(self._starts):
            for margins in (self._margins, self._judged):
                margins.add(
                    idx,
                    Tree(
                        make_leaf_nodes(np.arange(1), np.array([bias])),
                        np.zeros((1, 1), bool),
                        0,
                    ),
                )

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *exc_info: object) -> None:
        self._margins.__exit__(*exc_info)
        self._judged.__exit__(*exc_info)

    def grow_to(self, trees: int) -> None:
        """Train each model to ``trees`` trees, capped at its own limit. Resuming later gives the same result."""
        for number in range(
            max(map(len, self._trees)),
            min(trees, max(params.trees for params, _ in self._fits)),
        ):
            active_indices = [
                model_idx
                for model_idx, (params, _) in enumerate(self._fits)
                if number < params.trees
            ]
            tree_specs = [
                self._plant(model_idx, number) for model_idx in active_indices
            ]
            self._margins.grow(tree_specs)
            for grower, model_idx, *_ in tree_specs:
                tree = grower.tree.with_values(
                    grower.tree.nodes["value"] * self._fits[model_idx][0].rate
                )
                self._trees[model_idx].append(tree)
                self._margins.add(model_idx, tree)

    def models(self) -> list[TreeEnsemble]:
        return [
            TreeEnsemble(
                self._blocks.space, tuple(trees), bias, LOGIT_SCALES[params.loss]
            )
            for trees, bias, (params, _) in zip(
                self._trees, self._starts, self._fits, strict=True
            )
        ]

    def scores(self, stages: int = 1) -> list[list[Score]]:
        """Return the models' validation scores after each of the last ``stages`` trees."""
        return self._judge(staged_scores, stages)

    def merits(self, stages: int = 1) -> list[list[float]]:
        """Like :meth:`scores`, but return one higher-is-better metric: AUC, or negative RMSE for regression."""
        if all(params.loss == "squared" for params, _ in self._fits):
            return [
                [-error for error in stage]
                for stage in self._judge(staged_errors, stages)
            ]
        return [[score.auc for score in stage] for stage in self.scores(stages)]

    def _judge(self, metric_fn: Callable[..., list], stages: int) -> list:
        """Evaluate incrementally from the last evaluation's margins to avoid reapplying earlier trees."""
        models = self.models()
        increments = [
            replace(model, trees=model.trees[count:], start=0.0)
            for model, count in zip(models, self._judged_counts, strict=True)
        ]
        if any(len(increment.trees) < stages - 1 for increment in increments):
            return metric_fn(self._blocks, models, stages)
        metrics = metric_fn(self._blocks, increments, stages, self._judged.current())
        for model_idx, increment in enumerate(increments):
            for tree in increment.trees:
                self._judged.add(model_idx, tree)
        self._judged_counts = [len(model.trees) for model in models]
        return metrics

    def _plant(self, model_idx: int, number: int) -> TreeSpec:
        params, split = self._fits[model_idx]
        rng = np.random.default_rng((params.seed, number, split))
        row_seed = (params.seed, number - number % params.trees_per_sample, split)
        grad_fn = partial(_gradients, params.loss, params.row_share)
        return TreeSpec(
            TreeGrower(self._blocks.candidates, params.growth_rules(), rng),
            model_idx,
            row_seed,
            grad_fn,
        )


def boost_splits(
    patterns: Patterns, params: BoostParams, splits: list[Split]
) -> list[TreeEnsemble]:
    """Fit one model on the training rows of each split."""
    with Blocks(patterns, [Split(split.train) for split in splits]) as blocks, Booster(
        blocks, params
    ) as booster:
        booster.grow_to(params.trees)
        return booster.models()


def fit_boosted_trees(
    patterns: Patterns, params: BoostParams, train: str = "true"
) -> TreeEnsemble:
    """Fit one model on the rows matching the SQL predicate ``train``."""
    return boost_splits(patterns, params, [Split(train)])[0]


def cross_validate(blocks: Blocks, params: BoostParams) -> list[Score]:
    """Fit a model on each split's training rows and return the validation scores."""
    with Booster(blocks, params) as booster:
        booster.grow_to(params.trees)
        return booster.scores()[0]


def validation_curve(
    blocks: Blocks, params: BoostParams, patience: int = PATIENCE
) -> list[list[float]]:
    """Return per-split validation metrics after each tree, up to ``params.trees``, with early stopping.

    Early stopping cannot trigger until ``patience`` trees past the best mean, so evaluation is deferred until then.
    """
    curve: list[list[float]] = []
    with Booster(blocks, params) as booster:
        while len(curve) < (
            end := min(params.trees, best_tree_count(curve) + patience)
        ):
            booster.grow_to(end)
            curve += booster.merits(end - len(curve))
    return curve


def best_tree_count(curve: list[list[float]]) -> int:
    """Return the smallest tree count that achieves the highest mean validation metric."""
    return best_score_index([fmean(scores) for scores in curve]) + 1 if curve else 1


def _initial_margin(loss: str, target_mean: float) -> float:
    """Return the constant margin that minimises the loss."""
    if LOGIT_SCALES[loss] is None:
        return target_mean
    positive_rate = min(max(target_mean, 1e-9), 1 - 1e-9)
    return math.log(positive_rate / (1 - positive_rate)) / LOGIT_SCALES[loss]


def _gradients(
    loss: str,
    row_share: float,
    sums: np.ndarray,
    margins: np.ndarray,
    rng: np.random.Generator,
) -> np.ndarray:
    """Return each pattern's negative gradient (real) and Hessian (imaginary). Row sampling is a binomial draw."""
    target_sums, counts = sums.real, sums.imag
    if row_share < 1:
        target_sums, negatives = rng.binomial(
            np.array([target_sums, counts - target_sums], np.int64), row_share
        )
        counts = target_sums + negatives
    if loss == "exponential":
        pos_loss = target_sums * np.exp(-margins)
        neg_loss = (counts - target_sums) * np.exp(margins)
        return pos_loss - neg_loss + 1j * (pos_loss + neg_loss)
    predicted = to_prediction(margins, LOGIT_SCALES[loss])
    hessian = predicted * (1 - predicted) if loss == "logistic" else 1.0
    return target_sums - counts * predicted + 1j * (counts * hessian)
