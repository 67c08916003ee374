"""Test that bundling correlated features during training does not change the fitted models."""

from unittest.mock import MagicMock

import pytest

from tabscore.models import blocks, bundles, voting
from tabscore.models.blocks import Blocks
from tabscore.models.features import NUMBER, Feature, FeatureSpace, Field
from tabscore.models.forests import ForestParams, shallow_forests
from tabscore.models.patterns import Patterns, Split


@pytest.fixture
def patterns(spark, monkeypatch):
    """Build enough patterns to trigger feature bundling in both blocks."""
    monkeypatch.setattr(blocks, "TASK_COST_PATTERNS", bundles.MIN_PATTERNS)
    exprs = [
        "id % 30",
        "id div 30 % 30",
        "id div 900",
        "id % 15",
        "id % 6",
        "29 - id % 30",
    ]
    label_expr = "int(id % 30 + id % 6 + pmod(hash(id), 20) > 25) AS y"
    aliased_exprs = [f"{expr} AS x{i}" for i, expr in enumerate(exprs)]
    fields = tuple(Field(f"x{i}", NUMBER, tuple(range(29))) for i in range(len(exprs)))
    space = FeatureSpace(
        fields, tuple(Feature(field.name, i) for i, field in enumerate(fields))
    )
    return Patterns.of(
        spark.range(0, 27_000, 1, 2).selectExpr("id", *aliased_exprs, label_expr),
        space,
        "y",
    )


def test_ensemble_shallow_forest_uses_bundles_and_matches_unbundled_fit(
    patterns, monkeypatch
):
    params = ForestParams(trees=3, depth=3)
    fit_spy = MagicMock(wraps=shallow_forests)
    with Blocks(patterns, [Split()]) as unbundled_blocks:
        (expected,) = shallow_forests(unbundled_blocks, params)
    monkeypatch.setattr(voting, "shallow_forests", fit_spy)
    monkeypatch.setattr(voting, "boost_splits", lambda *_: [None])
    for trainer_name in ("DeepTrainer", "LogisticTrainer"):
        monkeypatch.setattr(voting, trainer_name, MagicMock())
    (ensemble,) = voting.fit_ensembles(
        patterns, "id", ["true"], voting.MemberParams(forest=params), 8
    )
    assert all(block.bundles for block in fit_spy.call_args.args[0].rdd.collect())
    assert [tree.to_dict() for tree in ensemble.forest.trees] == [
        tree.to_dict() for tree in expected.trees
    ]
