"""Tests that scoring deduplicated rows gives the same predictions as scoring every row."""

import pytest
from tabscore.models import patterns as pattern_module
from tabscore.models.boosting import BoostParams, fit_boosted_trees
from tabscore.models.features import NUMBER, Feature, FeatureSpace, Field
from tabscore.models.patterns import Patterns
from tabscore.operators import joins
from tabscore.operators.metrics import roc_auc
from tests.support import get_physical_plan

FEATURE_SPACE = FeatureSpace(
    (Field("x", NUMBER, (0.5, 1.5, 2.5, 3.5)),), (Feature("x", 0),)
)


@pytest.mark.parametrize(
    ("limit", "is_looked_up"), [(joins.BROADCAST_LIMIT_BYTES, True), (-1, False)]
)
def test_large_table_uses_prediction_lookup_when_patterns_fit_broadcast_limit(
    spark, monkeypatch, limit, is_looked_up
):
    df = spark.range(0, 60, 1, 2).selectExpr(
        "id div 2 AS id", "nullif(id % 5, 0) AS x", "id % 5 / 3 AS y"
    )
    patterns = Patterns.of(
        df.selectExpr("*", "id < 20 AS fits"), FEATURE_SPACE, "y", ["fits"]
    )
    prediction = fit_boosted_trees(
        patterns, BoostParams(trees=1, depth=2, loss="squared"), "fits"
    ).prediction()
    monkeypatch.setattr(pattern_module, "is_large", lambda _: True)
    monkeypatch.setattr(joins, "BROADCAST_LIMIT_BYTES", limit)
    actual = patterns.with_result(patterns.rows, "estimate", prediction)
    assert (
        actual.collect() == patterns.rows.withColumn("estimate", prediction).collect()
    )
    assert ("aggregate(" not in get_physical_plan(actual)) == is_looked_up
