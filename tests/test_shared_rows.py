"""Tests for deep forests that share the same training data."""

from unittest.mock import MagicMock

from tabscore.models import forests, voting
from tabscore.models.features import NUMBER, Feature, FeatureSpace, Field
from tabscore.models.forests import ForestParams
from tabscore.models.patterns import Patterns

FEATURE_SPACE = FeatureSpace((Field("x", NUMBER, ()),), (Feature("x", 0),))


def test_deep_ensemble_members_fit_split_thresholds_once(spark, monkeypatch):
    df = spark.range(0, 80, 1, 2).selectExpr(
        "id", "id % 8 AS x", "int(id % 8 > 2) AS y"
    )
    fit_thresholds_spy = MagicMock(wraps=forests.fit_thresholds)
    monkeypatch.setattr(forests, "MLLIB_ROWS", 0)
    monkeypatch.setattr(forests, "fit_thresholds", fit_thresholds_spy)
    for attr_name in ("Blocks", "LogisticTrainer"):
        monkeypatch.setattr(voting, attr_name, MagicMock())
    for attr_name in ("shallow_forests", "boost_splits"):
        monkeypatch.setattr(voting, attr_name, lambda *_: [None])
    member_params = voting.MemberParams(extra_trees=ForestParams(2, 3, bootstrap=False))
    (ensemble,) = voting.fit_ensembles(
        Patterns.of(df, FEATURE_SPACE, "y"), "id", ["true"], member_params, 16
    )
    roots = [
        model.nodes.where("id = 0").select("n", "threshold").collect()
        for model in ensemble[-2:]
    ]
    assert (
        roots == [[(80, 2.5)] * 2, [(80, 2.5)]] and fit_thresholds_spy.call_count == 1
    )
