"""Tests that category levels are collected and counted from distinct combinations, without unpivoting every row."""

from unittest.mock import Mock

import pytest
from pyspark.sql.functions import col

from tabscore.models.features import FeatureSpace
from tabscore.operators import encoding, feature_tables, reshaping


@pytest.fixture
def rows(spark):
    signed_zeros = "double(if(id % 2 = 0, '0.0', '-0.0')) AS `a.b`"
    return spark.range(0, 120, 1, 2).selectExpr(
        "id", signed_zeros, "nullif(id % 3, 0) AS n", "int(id % 6 = 1) AS y"
    )


@pytest.fixture
def unpivot(monkeypatch):
    spy = Mock(wraps=reshaping.to_long)
    for module in encoding, feature_tables:
        monkeypatch.setattr(module, "to_long", spy)
    return spy


def test_feature_space_fits_levels_from_distinct_combinations(rows, unpivot):
    space = FeatureSpace.fit(rows, flagged=["a.b"], categories=["n"])
    assert [field.values for field in space.fields] == [("1", "2"), ("-0.0", "0.0")]
    assert unpivot.call_args.args[0].count() == 6


def test_one_hot_counts_use_distinct_combinations(rows, unpivot):
    counts_df = (
        feature_tables.one_hot_counts(rows, ["a.b", "n"], "y", col("id") < 60)
        .where("value = 1")
        .drop("value")
    )
    assert sorted(counts_df.collect()) == [
        ("a.b_-0.0", 30, 10),
        ("a.b_0.0", 30, 0),
        ("n_1", 20, 10),
        ("n_2", 20, 0),
    ]
    assert unpivot.call_args.args[0].count() == 6
