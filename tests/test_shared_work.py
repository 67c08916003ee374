"""Tests for reusing block layouts across fits, and completed fits from an interrupted grid search."""

from dataclasses import replace

import pytest
from pyspark import RDD

from tabscore.models import blocks as block_module
from tabscore.models.boosting import BoostParams, fit_boosted_trees
from tabscore.models.features import FeatureSpace
from tabscore.models.leaves import with_leaf_flags
from tabscore.models.patterns import Patterns

SUBSAMPLED_PARAMS = BoostParams(trees=2, depth=2, row_share=0.8)


@pytest.fixture(scope="module")
def patterns(spark):
    df = spark.range(0, 600, 1, 2).selectExpr(
        "double(id % 11) AS a", "double(id % 7) AS b", "int(id % 2) AS fold"
    )
    df = df.selectExpr("*", "int(a + pmod(hash(a, b, fold), 6) > b + 4) AS label")
    return Patterns.of(df, FeatureSpace.fit(df, ["a", "b"]), "label", ["fold"])


def test_fit_with_leaf_flags_reuses_cached_blocks(patterns, monkeypatch):
    leaf_patterns = with_leaf_flags(patterns, "fold = 0", SUBSAMPLED_PARAMS)
    expected = fit_boosted_trees(
        replace(leaf_patterns, layouts={}), SUBSAMPLED_PARAMS, "fold = 0"
    )
    monkeypatch.setattr(
        Patterns, "tally", lambda *_: pytest.fail("The patterns were laid out again.")
    )
    actual = fit_boosted_trees(leaf_patterns, SUBSAMPLED_PARAMS, "fold = 0")
    assert [tree.to_dict() for tree in actual.trees] == [
        tree.to_dict() for tree in expected.trees
    ]


def test_fit_stops_collecting_every_block_at_byte_limit_without_changing_trees(
    patterns, monkeypatch
):
    params = replace(SUBSAMPLED_PARAMS, trees=4, depth=1)
    collected = []
    original_collect = RDD.collect
    expected = fit_boosted_trees(patterns, params)
    monkeypatch.setattr(
        block_module, "MAX_COLLECTED_BYTES", 3 * 16 * sum(patterns.space.widths)
    )
    monkeypatch.setattr(
        RDD,
        "collect",
        lambda rdd: collected.append(original_collect(rdd)) or collected[-1],
    )
    actual = fit_boosted_trees(patterns, params)
    assert list(map(len, collected)) == [2, 1, 1, 1]
    assert [tree.to_dict() for tree in actual.trees] == [
        tree.to_dict() for tree in expected.trees
    ]


def test_empty_bins_do_not_count_towards_collect_limit(patterns, monkeypatch):
    unused_values = tuple(map(float, range(100, 600)))
    fields = tuple(
        field._replace(values=field.values + unused_values)
        for field in patterns.space.fields
    )
    sparse = patterns.with_space(replace(patterns.space, fields=fields))
    collected = []
    original_collect = RDD.collect
    monkeypatch.setattr(
        block_module, "MAX_COLLECTED_BYTES", 3 * 16 * sum(sparse.space.widths)
    )
    monkeypatch.setattr(
        RDD,
        "collect",
        lambda rdd: collected.append(original_collect(rdd)) or collected[-1],
    )
    fit_boosted_trees(sparse, replace(SUBSAMPLED_PARAMS, trees=4, depth=1))
    assert list(map(len, collected)) == [2, 2, 2, 2]
