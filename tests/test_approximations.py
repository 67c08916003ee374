"""Test that sketch-based jobs stay within their stated error bounds."""

import math

import numpy as np
import pandas as pd
import pytest

from tabscore.operators.metrics import approximate_roc_auc
from tabscore.plans import scores
from tests import brute_force


@pytest.fixture(params=["medium_data", "awkward_data"])
def data(request):
    return request.getfixturevalue(request.param)


def is_within_rank_tolerance(sorted_values, estimate, target_rank):
    """Return whether ``estimate`` occurs in ``sorted_values`` within 0.001 * N + 1 ranks of ``target_rank``."""
    min_rank = np.searchsorted(sorted_values, estimate, "left") + 1
    max_rank = np.searchsorted(sorted_values, estimate, "right")
    tolerance = 0.001 * len(sorted_values) + 1
    return (
        min_rank <= max_rank
        and min_rank - tolerance <= target_rank <= max_rank + tolerance
    )


def test_approximate_auc_with_class_imbalance_and_narrow_score_range(spark):
    rng = np.random.default_rng(1)
    labels = (rng.random(60_000) < 0.002).astype(int)
    predictions = pd.DataFrame(
        {"label": labels, "score": 0.5 + 1e-9 * np.maximum(rng.normal(labels), 0)}
    )
    (estimate,) = approximate_roc_auc(
        spark.createDataFrame(predictions), [], "score", "label"
    ).collect()
    assert estimate.auc_estimate == pytest.approx(
        brute_force.auc(labels, predictions.score), abs=0.005
    )
