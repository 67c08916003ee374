"""Brute-force reference implementations of the statistics and learners, used to verify results in tests."""

import math

import numpy as np


def auc(labels, scores):
    labels = np.asarray(labels)
    scores = np.asarray(scores, float)
    negatives = np.sort(scores[labels == 0])
    positives = scores[labels == 1]
    doubled_ranks = np.searchsorted(negatives, positives, "left") + np.searchsorted(
        negatives, positives, "right"
    )
    return doubled_ranks.sum() / 2 / len(positives) / len(negatives)


def ks_iv(values, labels, bin_edges):
    """Return a feature's KS statistic and information value for the given bin edges. NaN is treated as missing."""
    present = ~np.isnan(values)
    bins = np.where(
        present,
        np.searchsorted(bin_edges, np.where(present, values, 0)),
        len(bin_edges),
    )
    p, q = (
        np.bincount(bins[labels == label], minlength=len(bin_edges) + 1)
        for label in (1, 0)
    )
    iv = sum(
        (a / p.sum() - b / q.sum()) * math.log(a / p.sum() / (b / q.sum()))
        for a, b in zip(p, q)
        if a and b
    )
    p, q = p[:-1], q[:-1]
    return (
        np.abs(p.cumsum() / p.sum() - q.cumsum() / q.sum()).max()
        if p.sum() and q.sum()
        else 0.0
    ), iv


def gradients(loss, target, margin):
    """Return the negative gradient and the Hessian of the loss for each row."""
    if loss == "squared":
        return target - margin, np.ones(len(target))
    if loss == "exponential":
        weight = np.exp(-(2 * target - 1) * margin)
        return (2 * target - 1) * weight, weight
    probability = 1 / (1 + np.exp(-margin))
    return target - probability, probability * (1 - probability)


def newton_step(gradient, hessian, params):
    gradient_sum = gradient.sum()
    return math.copysign(max(abs(gradient_sum) - params.l1, 0), gradient_sum) / (
        hessian.sum() + params.l2
    )


def boosted_margins(split_masks, target, params, base_margin, gains=None):
    """Compute margins with standard best-first boosting. ``split_masks`` has one boolean row mask per candidate split.

    If ``gains`` is provided, the gain of each chosen split is appended to it.
    """
    margin = np.full(len(target), base_margin)
    for _ in range(params.trees):
        gradient, hessian = gradients(params.loss, target, margin)
        for mask in _best_first_leaves(
            split_masks, gradient, hessian, params, [] if gains is None else gains
        ):
            margin[mask] += params.rate * newton_step(
                gradient[mask], hessian[mask], params
            )
    return margin


def _best_first_leaves(split_masks, gradient, hessian, params, gains):
    def leaf_score(mask):
        return newton_step(gradient[mask], hessian[mask], params) ** 2 * (
            hessian[mask].sum() + params.l2
        )

    leaves = [(0, np.ones(len(gradient), bool))]
    while len(leaves) < (params.leaves or math.inf):
        candidates = [
            (
                leaf_score(mask & split) + leaf_score(mask & ~split) - leaf_score(mask),
                leaf_index,
                split,
            )
            for leaf_index, (depth, mask) in enumerate(leaves)
            for split in split_masks
            if depth < params.depth
            and min(hessian[mask & split].sum(), hessian[mask & ~split].sum())
            >= params.min_child_weight
        ]
        gain, leaf_index, split = max(
            candidates, key=lambda candidate: candidate[0], default=(0, 0, None)
        )
        if gain <= params.min_split_gain + 1e-9:
            break
        gains.append(gain)
        depth, mask = leaves.pop(leaf_index)
        leaves += [(depth + 1, mask & split), (depth + 1, mask & ~split)]
    return [mask for _, mask in leaves]


def l1_objective(features, labels, intercept, weights, c):
    margin = intercept + features @ weights
    return np.abs(weights).sum() + c * (np.logaddexp(0, margin) - labels * margin).sum()


def min_l1_objective(features, labels, c, num_iterations=300):
    """Return the minimum of the L1 logistic objective, using coordinate descent on a quadratic upper bound."""
    centred = features - features.mean(axis=0)
    intercept = 0.0
    weights = np.zeros(features.shape[1])
    margin = np.zeros(len(labels))
    for _ in range(num_iterations):
        step = 4 * gradients("logistic", labels, margin)[0].mean()
        intercept = intercept + step
        margin = margin + step
        for j, column in enumerate(centred.T):
            if hessian_bound := c * (column @ column) / 4:
                unpenalized = (
                    weights[j]
                    + c
                    * (gradients("logistic", labels, margin)[0] @ column)
                    / hessian_bound
                )
                thresholded = math.copysign(
                    max(abs(unpenalized) - 1 / hessian_bound, 0), unpenalized
                )
                margin, weights[j] = (
                    margin + (thresholded - weights[j]) * column,
                    thresholded,
                )
    return l1_objective(centred, labels, intercept, weights, c)
