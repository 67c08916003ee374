"""Tests that feature ablation matches a reference that masks one column at a time."""

from pathlib import Path

import numpy as np
import pandas as pd
import pytest
from pyspark.ml.feature import SQLTransformer

from tabscore.ml.inspection import evaluate_feature_ablation
from tests import brute_force


def test_ablation_metrics_match_brute_force(spark):
    rng = np.random.default_rng(0)
    weights = {"a.b": 3, "c": 1, "unused": 0}
    pdf = pd.DataFrame(rng.integers(0, 40, (500, 3)), columns=list(weights))
    labels = (rng.integers(0, 40, 500) < pdf["a.b"]).to_numpy(int)
    score_expr = "double(3 * coalesce(`a.b`, 0) + coalesce(c, 0))"
    model = SQLTransformer(
        statement=f"SELECT *, {score_expr} AS probability FROM __THIS__"
    )

    def compute_metrics(ablated_feature):
        scores = sum(
            pdf[name].to_numpy(float) * weight
            for name, weight in weights.items()
            if name != ablated_feature
        )
        ks, _ = brute_force.ks_iv(scores, labels, np.unique(np.sort(scores)[99::100]))
        return np.array([brute_force.auc(labels, scores), 100 * ks, scores.mean()])

    df = spark.createDataFrame(pdf.assign(y=labels))
    actual = evaluate_feature_ablation(model, df, list(weights), "y", bins=5).collect()
    assert sorted(row.feature for row in actual) == list(weights)
    for row in actual:
        assert [row.auc, row.ks_pct, row.mean_score] == pytest.approx(
            compute_metrics(row.feature)
        )
        assert [row.auc_loss, row.ks_loss, -row.score_shift] == pytest.approx(
            compute_metrics(None) - compute_metrics(row.feature)
        )
    assert evaluate_feature_ablation(model, df.limit(0), list(weights), "y").isEmpty()
