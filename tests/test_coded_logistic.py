"""Test logistic regression with leaf indicator features on a large table stored as feature codes."""

import numpy as np
import pytest

from tabscore.models import linear
from tabscore.models.boosting import BoostParams
from tabscore.models.features import FeatureSpace
from tabscore.models.leaves import with_leaf_flags
from tabscore.models.patterns import Patterns


def test_large_table_fits_same_weights_without_materialising_leaves_or_vectors(
    spark, monkeypatch
):
    exprs = [
        "id % 7 / 2 AS x",
        "string(nullif(id % 3, 0)) AS colour",
        "string(id % 4) AS town",
        "id % 5 AS fold",
    ]
    df = spark.range(0, 900, 1, 2).selectExpr(
        *exprs, "int(id % 7 + id % 3 + pmod(hash(id), 6) > 6) AS y"
    )
    base_patterns = Patterns.of(
        df, FeatureSpace.fit(df, ["x"], ["colour"], ["town"], max_bins=3), "y"
    )
    patterns = with_leaf_flags(base_patterns, "true", BoostParams(trees=2, depth=2))

    def fit_coefficients():
        with linear.LogisticTrainer(
            linear.rows_with_leaves(patterns), patterns.space, "y", ["fold"]
        ) as trainer:
            model = trainer.fit("fold <> 0", max_iterations=10)
        return [model.intercept, *model.weights]

    expected = fit_coefficients()
    checkpointed_columns = set()
    original_checkpoint = type(df).checkpoint
    monkeypatch.setattr(linear, "is_large", lambda _: True)
    monkeypatch.setattr(
        type(df),
        "checkpoint",
        lambda self: checkpointed_columns.update(self.columns)
        or original_checkpoint(self),
    )
    monkeypatch.setattr(
        type(df), "persist", lambda *_: pytest.fail("The vectors were cached.")
    )
    np.testing.assert_allclose(fit_coefficients(), expected, atol=1e-8)
    assert checkpointed_columns == {"x", "town", "codes", "fold", "y", "_rows"}
