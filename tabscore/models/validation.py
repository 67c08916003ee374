"""Exact validation metrics for ensembles, computed for all splits and any number of tree counts in one job.

AUC counts the positive-negative row pairs that the model ranks correctly. It is computed without collecting all
probabilities in one task. A bounded-size histogram per model groups them into narrow buckets and treats pairs
within a bucket as ties. The exact probabilities, sharded by bucket, then provide the correction for those pairs.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterator, Sequence
from functools import partial
from typing import NamedTuple

import numpy as np
from pyspark import RDD

from tabscore.models.blocks import MAX_BLOCK_PATTERNS, Block, Blocks
from tabscore.models.ensembles import TreeEnsemble, to_prediction

NUM_BUCKETS = 1_000_000
_BUCKETED_SHARD = -1


class Score(NamedTuple):
    """A classifier's metrics on the test rows of its split. ``auc`` is NaN if either class is absent."""

    n: int
    positives: int
    correct: int
    auc: float

    @property
    def accuracy(self) -> float:
        return self.correct / self.n if self.n else math.nan


class _ScoreHistogram(NamedTuple):
    """Ascending ``values`` and their ``sums``: positive counts in the real part, row counts in the imaginary part."""

    values: np.ndarray
    sums: np.ndarray

    @classmethod
    def of(cls, values: np.ndarray, sums: np.ndarray) -> _ScoreHistogram:
        distinct, inverse = np.unique(values, return_inverse=True)
        totals = np.zeros(len(distinct), complex)
        np.add.at(totals, inverse, sums)
        return cls(distinct, totals)

    @classmethod
    def merged(cls, histograms: Sequence[_ScoreHistogram]) -> _ScoreHistogram:
        return cls.of(*map(np.concatenate, zip(*histograms, strict=True)))

    def by_step(self) -> _ScoreHistogram:
        buckets = _bucketize(self.values)
        starts = np.flatnonzero(np.diff(buckets, prepend=-np.inf))
        return _ScoreHistogram(buckets[starts], np.add.reduceat(self.sums, starts))

    def ordered_pairs(self) -> float:
        """Count the concordant pairs, in which the positive row has the higher value. Ties count as half."""
        negatives = self.sums.imag - self.sums.real
        return float(self.sums.real @ (np.cumsum(negatives) - negatives / 2))


def staged_scores(
    blocks: Blocks,
    models: Sequence[TreeEnsemble],
    stages: int = 1,
    begun: RDD | None = None,
) -> list[list[Score]]:
    """Evaluate classifiers at each of the last ``stages`` tree counts, in ascending order.

    Models map to splits round-robin. ``begun`` holds blocks with the margins of earlier trees to resume from.
    """
    shards = math.ceil(blocks.size / MAX_BLOCK_PATTERNS)
    histograms = (
        (begun or blocks.rdd)
        .flatMap(partial(_build_histograms, models, stages, shards))
        .mapValues(lambda histogram: [histogram])
    )
    totals = defaultdict(partial(np.zeros, 4))
    for key, counts in (
        histograms.reduceByKey(_merge_histograms, blocks.count)
        .map(_compute_metric_counts)
        .collect()
    ):
        totals[key] += counts
    return [
        [_score_from_counts(*totals[stage, split]) for split in range(len(models))]
        for stage in range(stages)
    ]


def staged_errors(
    blocks: Blocks,
    models: Sequence[TreeEnsemble],
    stages: int = 1,
    begun: RDD | None = None,
) -> list[list[float]]:
    """Like :func:`staged_scores`, but return the RMSE of regression models, or NaN if there are no test rows."""
    row_counts, errors = sum(
        (begun or blocks.rdd).map(partial(_error_terms, models, stages)).collect()
    )
    with np.errstate(invalid="ignore"):
        return np.sqrt(
            np.maximum(errors + blocks.test_squares, 0) / row_counts
        ).tolist()


def _staged_predictions(
    models: Sequence[TreeEnsemble], stages: int, block: Block
) -> Iterator[tuple]:
    """Yield the stage, model index, predictions and sums for the block's test patterns.

    Trees are summed in the same order as in scoring, so patterns that reach the same leaves tie exactly.
    """
    for model_idx, model in enumerate(models):
        sums = block.test[model_idx % len(block.test)].astype(complex)
        test_indices = np.flatnonzero(sums)
        num_initial_trees = len(model.trees) - stages + 1
        codes = block.codes.T.take(test_indices, axis=1).T
        margins = model.start + block.margins[model_idx % len(block.margins)].take(
            test_indices
        )
        for stage, trees in enumerate(
            [model.trees[:num_initial_trees], *zip(model.trees[num_initial_trees:])]
        ):
            for tree in trees:
                margins = margins + tree.predict(codes)
            yield stage, model_idx, to_prediction(margins, model.logit_scale), sums[
                test_indices
            ]


def _build_histograms(
    models: Sequence[TreeEnsemble], stages: int, shards: int, block: Block
) -> Iterator[tuple[tuple, _ScoreHistogram]]:
    for stage, split, probabilities, sums in _staged_predictions(models, stages, block):
        histogram = _ScoreHistogram.of(probabilities, sums)
        yield (stage, split, _BUCKETED_SHARD), histogram.by_step()
        shard_ids = _bucketize(histogram.values).astype(int) % shards
        order = np.argsort(shard_ids.astype(np.min_scalar_type(shards)), kind="stable")
        for indices in np.split(
            order, np.flatnonzero(np.diff(shard_ids[order], prepend=-1))
        )[1:]:
            yield (stage, split, int(shard_ids[indices[0]])), _ScoreHistogram(
                histogram.values[indices], histogram.sums[indices]
            )


def _merge_histograms(
    earlier: list[_ScoreHistogram], later: list[_ScoreHistogram]
) -> list[_ScoreHistogram]:
    """Buffer histograms and merge them in batches, since each merge re-sorts all values."""
    histograms = earlier + later
    return (
        [_ScoreHistogram.merged(histograms)]
        if sum(len(histogram.values) for histogram in histograms[1:]) > NUM_BUCKETS
        else histograms
    )


def _compute_metric_counts(
    entry: tuple[tuple, list[_ScoreHistogram]],
) -> tuple[tuple, tuple]:
    """Return a shard's contribution to its model's row, positive, correct prediction and concordant pair counts."""
    (*key, shard), histogram = entry[0], _ScoreHistogram.merged(entry[1])
    if shard != _BUCKETED_SHARD:
        return tuple(key), (
            0,
            0,
            0,
            histogram.ordered_pairs() - histogram.by_step().ordered_pairs(),
        )
    positives = histogram.sums.real
    row_counts = histogram.sums.imag
    correct = np.where(
        histogram.values > NUM_BUCKETS / 2, positives, row_counts - positives
    )
    return tuple(key), (
        row_counts.sum(),
        positives.sum(),
        correct.sum(),
        histogram.ordered_pairs(),
    )


def _bucketize(probabilities: np.ndarray) -> np.ndarray:
    return np.ceil(probabilities * NUM_BUCKETS)


def _score_from_counts(
    num_rows: float, positives: float, correct: float, concordant_pairs: float
) -> Score:
    total_pairs = positives * (num_rows - positives)
    return Score(
        int(num_rows),
        int(positives),
        int(correct),
        float(concordant_pairs / total_pairs) if total_pairs else math.nan,
    )


def _error_terms(
    models: Sequence[TreeEnsemble], stages: int, block: Block
) -> np.ndarray:
    """Return, per stage and split, the row count and the sum of squared errors minus the sum of squared targets."""
    terms = np.zeros((2, stages, len(models)))
    for stage, split, predictions, sums in _staged_predictions(models, stages, block):
        terms[:, stage, split] = sums.imag.sum(), predictions @ (
            predictions * sums.imag - 2 * sums.real
        )
    return terms
