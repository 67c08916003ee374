"""Tests for one-hot encoding with a vocabulary table, and logistic regression on the encoded features."""

from pathlib import Path

import numpy as np
import pandas as pd
import pytest
from tabscore.operators import joins
from tabscore.operators.vocabulary import Vocabulary


def test_vocabulary_above_broadcast_limit_is_encoded_with_join(
    spark, monkeypatch, spread_out
):
    monkeypatch.setattr(joins, "BROADCAST_LIMIT_BYTES", -1)
    train_rows = [("hot", 10, 1)] * 50 + [
        ("Hot", 9, 0),
        ("é", None, None),
        (None, None, 1),
        ("", 9, 1),
    ]
    df = spark.createDataFrame(
        [*train_rows, ("unseen", 9, 2)], "z string, `a b` int, y int"
    )
    vocabulary = Vocabulary.fit(df.where("y IS DISTINCT FROM 2"), ["z", "a b"], "y")
    expected = [
        ("", 1, 1),
        ("Hot", 1, 0),
        ("hot", 50, 50),
        ("é", 0, 0),
        ("10", 50, 50),
        ("9", 2, 1),
    ]
    assert (
        vocabulary.table.orderBy("position").select("level", "n", "positives").collect()
        == expected
    )
    encoded_rows = vocabulary.encode(df).collect()
    active_indices = {
        row.z: np.flatnonzero(row.features.toArray()).tolist() for row in encoded_rows
    }
    assert active_indices == {
        "hot": [2, 4],
        "Hot": [1, 5],
        "é": [3],
        None: [],
        "": [0, 5],
        "unseen": [5],
    }
    assert [row.features.size for row in encoded_rows] == [6] * 55


def run_coordinate_descent(margins, labels, columns, weights, c=2, num_iterations=400):
    """Return the L1-regularised logistic objective before and after coordinate descent.

    A column's one-hot indicators are mutually exclusive, so their weights are updated as one block.
    """

    def objective():
        return (
            np.abs(weights).sum()
            + c * (np.logaddexp(0, margins) - labels * margins).sum()
        )

    initial_loss = objective()
    weight_indices = [
        column.fillna(len(weights) - 1).to_numpy(int) for column in columns
    ]
    for _ in range(num_iterations):
        for idx in weight_indices:
            margins = margins + 4 * (labels - 1 / (1 + np.exp(-margins))).mean()
            bound = c * np.bincount(idx, minlength=len(weights))[:-1] / 4
            used = np.flatnonzero(bound)
            delta = np.zeros(len(weights))
            unpenalised = (
                weights[used]
                + c
                * np.bincount(idx, labels - 1 / (1 + np.exp(-margins)))[used]
                / bound[used]
            )
            delta[used] = (
                np.sign(unpenalised)
                * np.maximum(np.abs(unpenalised) - 1 / bound[used], 0)
                - weights[used]
            )
            weights, margins = weights + delta, margins + delta[idx]
    return initial_loss, objective()
