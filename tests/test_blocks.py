"""Test the compact storage format of cached blocks."""

import numpy as np
import pytest

from tabscore.models.blocks import Blocks
from tabscore.models.boosting import BoostParams, fit_boosted_trees
from tabscore.models.features import CATEGORY, NUMBER, Feature, FeatureSpace, Field
from tabscore.models.patterns import Patterns, Split
from tests.support import get_physical_plan


@pytest.mark.parametrize(
    ("cuts", "unit", "sizes"), [(254, 1, (1, 8)), (255, 0.1, (2, 16))]
)
def test_blocks_use_smallest_lossless_dtypes_and_preserve_routing(
    spark, cuts, unit, sizes
):
    exprs = [
        "id % 257 AS x",
        "string(id % 5) AS town",
        f"pmod(hash(id), 7) * {unit}D AS y",
    ]
    fields = Field("x", NUMBER, tuple(map(float, range(cuts)))), Field(
        "town", CATEGORY, tuple("01234")
    )
    space = FeatureSpace(fields, (Feature("x", 0), Feature("town", 1)))
    patterns = Patterns.of(spark.range(0, 900, 1, 2).selectExpr(*exprs), space, "y")
    blocks = Blocks(patterns, [Split()]).rdd.collect()
    assert {(block.codes.itemsize, block.train.itemsize) for block in blocks} == {sizes}
    assert max(block.codes.max() for block in blocks) == cuts + 1
    for depth in (4, 14):
        (tree,) = fit_boosted_trees(
            patterns, BoostParams(trees=1, depth=depth, loss="squared", l2=0)
        ).trees
        np.testing.assert_array_equal(
            tree.route(blocks[0].codes),
            tree.route(blocks[0].codes.astype(np.int16, "C")),
        )


def test_aggregating_unkeyed_patterns_avoids_shuffle_and_extra_checkpoint(
    spark, monkeypatch
):
    df = spark.range(0, 30, 1, 2).selectExpr("id % 3 AS x", "int(id < 10) AS y")
    patterns = Patterns.of(
        df, FeatureSpace((Field("x", NUMBER, (0.5, 1.5)),), (Feature("x", 0),)), "y"
    )
    aggregated = patterns.tally(["codes[0] < 3", "codes[0] = 1"])
    assert sorted(aggregated.collect()) == [
        ([1], [10, 10], [4, 4]),
        ([2], [10, 0], [3, 0]),
    ]
    monkeypatch.setattr(
        type(df), "checkpoint", lambda _: pytest.fail("The patterns were stored again.")
    )
    assert "Exchange" not in get_physical_plan(aggregated) and Blocks(
        patterns, [Split()]
    ).target_means == [1 / 3]
