"""Tests for incremental computation of validation curves."""

import pytest

from tabscore.models import blocks as block_module
from tabscore.models import boosting
from tabscore.models.blocks import Blocks
from tabscore.models.boosting import Booster, BoostParams
from tabscore.models.features import NUMBER, Feature, FeatureSpace, Field
from tabscore.models.patterns import Patterns, fold_splits
from tabscore.models.validation import staged_scores


@pytest.mark.parametrize("rewrite_cost", [1, block_module.REWRITE_COST])
def test_incremental_curve_scores_only_new_trees_and_matches_full_recompute(
    spark, monkeypatch, rewrite_cost
):
    exprs = [
        "id % 11 AS x",
        "id % 2 AS fold",
        "int(id % 11 + pmod(hash(id), 9) > 9) AS y",
    ]
    space = FeatureSpace(
        (Field("x", NUMBER, tuple(map(float, range(10)))),), (Feature("x", 0),)
    )
    patterns = Patterns.of(
        spark.range(0, 400, 1, 2).selectExpr(*exprs), space, "y", ["fold"]
    )
    tree_counts = []
    curve = []

    def spy_staged_scores(blocks, models, *args):
        tree_counts.append(len(models[0].trees))
        return staged_scores(blocks, models, *args)

    monkeypatch.setattr(block_module, "REWRITE_COST", rewrite_cost)
    monkeypatch.setattr(boosting, "staged_scores", spy_staged_scores)
    with Blocks(patterns, fold_splits(2)) as blocks, Booster(
        blocks, BoostParams(depth=1, rate=0.5)
    ) as booster:
        for num_trees in (2, 4, 6):
            booster.grow_to(num_trees)
            curve += booster.scores(2)
        assert tree_counts == [2, 2, 2]
        assert curve == staged_scores(blocks, booster.models(), 6) == booster.scores(6)
        assert curve[0] != curve[-1] == booster.scores()[0]
