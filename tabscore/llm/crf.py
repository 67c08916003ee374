"""A linear-chain conditional random field over hashed features (Lafferty, McCallum and Pereira, 2001).

Sequences are concatenated into one token stream. ``features`` has a row per feature template and a column per
token, and ``is_first`` marks the first token of each sequence. Tag 0 is the start state of every sequence.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import pairwise
from typing import NamedTuple

import numpy as np


class TaggedBatch(NamedTuple):
    """A batch of training sequences."""

    features: np.ndarray
    is_first: np.ndarray
    tags: np.ndarray


@dataclass(frozen=True, eq=False)
class LinearChainCrf:
    """A CRF parameterised by ``weights[feature, tag]`` and ``transitions[previous tag, tag]``."""

    weights: np.ndarray
    transitions: np.ndarray

    @classmethod
    def fit(
        cls,
        batches: Sequence[TaggedBatch],
        num_features: int,
        num_tags: int,
        epochs: int = 8,
        lr: float = 0.3,
    ) -> LinearChainCrf:
        """Maximise the conditional likelihood with AdaGrad (Duchi, Hazan and Singer, 2011)."""
        model = cls(
            np.zeros((num_features, num_tags), np.float32),
            np.zeros((num_tags, num_tags)),
        )
        # Initialise the squared-gradient accumulators to 1 so a feature seen only once does not take a full step.
        weight_accum = np.ones_like(model.weights)
        transition_accum = np.ones_like(model.transitions)
        for batch in [*batches] * epochs:
            emission_grad, transition_grad = model.gradients(batch)
            feature_ids, inverse = np.unique(
                batch.features.reshape(-1), return_inverse=True
            )
            weight_grad = np.column_stack(
                [
                    np.bincount(inverse, np.tile(grad, len(batch.features)))
                    for grad in emission_grad.T
                ]
            )
            weight_accum[feature_ids] += weight_grad**2
            transition_accum += transition_grad**2
            model.weights[feature_ids] += (
                lr * weight_grad / np.sqrt(weight_accum[feature_ids])
            )
            model.transitions[:] += lr * transition_grad / np.sqrt(transition_accum)
        return model

    def emissions(self, features: np.ndarray) -> np.ndarray:
        """Return the emission score for each token and tag."""
        return sum(self.weights.take(template, axis=0) for template in features)

    def gradients(self, batch: TaggedBatch) -> tuple[np.ndarray, np.ndarray]:
        """Compute the log-likelihood gradients for emissions and transitions with the forward-backward algorithm."""
        seq_ids = np.cumsum(batch.is_first) - 1
        steps = np.arange(len(seq_ids)) - np.flatnonzero(batch.is_first)[seq_ids]
        one_hot = np.eye(len(self.transitions))
        exp_trans = np.exp(self.transitions)
        is_token = np.zeros((steps.max() + 1, seq_ids[-1] + 1, 1), bool)
        potentials = np.ones((*is_token.shape[:2], len(one_hot)))
        is_token[steps, seq_ids] = True
        potentials[steps, seq_ids] = np.exp(self.emissions(batch.features), dtype=float)
        alpha = np.tile(one_hot[0], is_token.shape)
        beta = np.ones_like(potentials)
        for step in range(1, len(potentials)):
            alpha[step] = _normalise(
                alpha[step - 1] @ exp_trans * potentials[step - 1], 1
            )
        for step in range(len(potentials) - 1, 0, -1):
            beta[step - 1] = np.where(
                is_token[step],
                _normalise((beta[step] * potentials[step]) @ exp_trans.T, 1),
                1,
            )
        joint = (
            alpha[steps, seq_ids, :, None]
            * exp_trans
            * (potentials * beta)[steps, seq_ids, None, :]
        )
        prev_tags = np.where(batch.is_first, 0, np.roll(batch.tags, 1))
        residuals = one_hot[prev_tags, :, None] * one_hot[
            batch.tags, None, :
        ] - _normalise(joint, (1, 2))
        return residuals.sum(axis=1), residuals.sum(axis=0)

    def viterbi(self, features: np.ndarray, is_first: np.ndarray) -> np.ndarray:
        """Decode the highest-scoring tags for all sequences.

        The Viterbi step is a max-plus matrix product, which is associative. A pairwise tree reduction therefore
        needs only O(log n) array operations for n tokens. Backtracking down the tree then selects the best
        intermediate tag for each pair.
        """
        if not len(is_first):
            return np.zeros(0, np.intp)
        scores = self._steps(self.emissions(features))
        scores[:, :, is_first] = scores[:1, :, is_first]
        return _best_path(scores, 0)[1:]

    def viterbi_in_blocks(self, emissions: Sequence[np.ndarray]) -> np.ndarray:
        """Decode one long sequence from the :meth:`emissions` of its consecutive blocks.

        Each block is reduced to a single step matrix. The best path over these matrices fixes the tags at the block
        boundaries, and the blocks are then decoded one at a time between those tags.
        """
        if not (blocks := [block for block in emissions if len(block)]):
            return np.zeros(0, np.int8)
        boundary_tags = _best_path(
            np.concatenate(
                [_max_plus_products(self._steps(block))[-1] for block in blocks], axis=2
            ),
            0,
        )
        paths = (
            _best_path(self._steps(block), *ends)
            for block, ends in zip(blocks, pairwise(boundary_tags), strict=True)
        )
        return np.concatenate([path[1:].astype(np.int8) for path in paths])

    def _steps(self, emissions: np.ndarray) -> np.ndarray:
        """Return transition plus emission scores, indexed by ``[previous tag, tag, token]``."""
        return self.transitions[:, :, None] + np.ascontiguousarray(emissions.T, float)


def _max_plus_products(scores: np.ndarray) -> list[np.ndarray]:
    """Return every level of a pairwise max-plus tree reduction, from the input steps up to the root."""
    levels = [scores]
    while scores.shape[2] > 1:
        num_paired = scores.shape[2] // 2 * 2
        left, right = (
            np.ascontiguousarray(scores[:, :, offset:num_paired:2]) for offset in (0, 1)
        )
        scores = np.concatenate(
            [(left[:, :, None] + right).max(axis=1), scores[:, :, num_paired:]], axis=2
        )
        levels.append(scores)
    return levels


def _best_path(
    steps: np.ndarray, start_tag: int, end_tag: int | None = None
) -> np.ndarray:
    """Return the best tag path, including both endpoints. The final tag is unconstrained if ``end_tag`` is None."""
    *levels, root = _max_plus_products(steps)
    tags = np.array(
        [start_tag, root[start_tag, :, 0].argmax() if end_tag is None else end_tag]
    )
    for scores in reversed(levels):
        left_idx = np.arange(0, scores.shape[2] - 1, 2)
        from_tags = tags[: len(left_idx)]
        to_tags = tags[1 : len(left_idx) + 1]
        tags = np.full(scores.shape[2] + 1, tags[-1])
        tags[left_idx], tags[left_idx + 2] = from_tags, to_tags
        tags[left_idx + 1] = (
            scores[from_tags, :, left_idx] + scores[:, to_tags, left_idx + 1].T
        ).argmax(axis=1)
    return tags


def _normalise(values: np.ndarray, axis: int | tuple[int, ...]) -> np.ndarray:
    return values / values.sum(axis=axis, keepdims=True)
