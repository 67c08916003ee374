"""Tests that feature encoding, leaf counting and leaf scoring avoid per-step and per-tree work in the JVM."""

import math
from dataclasses import replace

import numpy as np

from tabscore.models import ensembles, expressions
from tabscore.models.boosting import BoostParams, fit_boosted_trees
from tabscore.models.features import CATEGORY, NUMBER, FeatureSpace, Field
from tabscore.models.leaves import leaf_counts, with_leaf_flags
from tabscore.models.patterns import Patterns
from tests.support import get_physical_plan


def test_many_numeric_columns_are_binned_with_compiled_comparisons(spark, configure):
    configure(
        {
            "spark.sql.codegen.factoryMode": "CODEGEN_ONLY",
            "spark.sql.codegen.fallback": "false",
        }
    )
    thresholds = (-1.7e308, -0.0, 5e-324, *(i / 3 for i in range(1, 30)))
    numbers = [-math.inf, 0.0, 0.5, math.inf, *thresholds]
    space = FeatureSpace(
        tuple(Field(f"x.`{i}", NUMBER, thresholds) for i in range(40)), ()
    )
    values = [[number] * 40 for number in [None, math.nan, *numbers]]
    encoded_df = spark.createDataFrame(values, space.field_names(NUMBER)).select(
        space.codes()
    )
    expected = [0, 0, *np.searchsorted(thresholds, numbers) + 1]
    assert [codes for (codes,) in encoded_df.collect()] == [
        [code] * 40 for code in expected
    ]
    assert "aggregate(" not in get_physical_plan(encoded_df) and not get_physical_plan(
        encoded_df
    ).startswith("*")


def test_leaf_counts_do_not_explode_rows_per_tree(spark):
    df = spark.range(0, 90, 1, 2).selectExpr(
        "double(id % 3) AS x", "int(id % 3 = 2) AS y"
    )
    patterns = Patterns.of(df, FeatureSpace.fit(df, ["x"]), "y")
    counts_df = leaf_counts(
        with_leaf_flags(patterns, "true", BoostParams(trees=2, depth=1)), "true"
    )
    assert sorted(counts_df.collect()) == [
        ("f0", 0, 60, 0),
        ("f1", 0, 30, 30),
        ("f2", 1, 60, 0),
        ("f3", 1, 30, 30),
    ]
    assert "Generate" not in get_physical_plan(counts_df)


def test_many_leaf_flags_use_arrow_udf_and_match_jvm_result(spark, monkeypatch):
    df = spark.range(0, 300, 1, 2).selectExpr(
        "id", "nullif(id % 9, 0) AS x", "string(id % 7) AS town"
    )
    df = df.selectExpr("*", "pmod(hash(x, town), 2) AS y")
    patterns = Patterns.of(df, FeatureSpace.fit(df, ["x"], categories=["town"]), "y")
    space = patterns.space.with_leaves(
        fit_boosted_trees(patterns, BoostParams(trees=2, rate=1.0)).trees * 20
    )
    base_model = fit_boosted_trees(patterns.with_space(space), BoostParams(trees=2))
    model = replace(base_model, trees=base_model.trees * 10)

    def score_rows():
        return patterns.rows.select(
            "id",
            model.prediction().alias("p"),
            expressions.leaf_indices_expr(space).alias("leaves"),
        )

    udf_df = score_rows()
    for module in ensembles, expressions:
        monkeypatch.setattr(module, "MAX_FLAG_COMPARISONS", math.inf)
    assert "lambdafunction((lambda sum" not in get_physical_plan(
        udf_df
    ) and "ArrowEvalPython" in get_physical_plan(udf_df)
    assert (
        "Python" not in get_physical_plan(score_rows())
        and udf_df.collect() == score_rows().collect()
    )


def test_high_cardinality_category_uses_checksum_lookup(spark):
    levels = ("", " ", "é", *map(str, range(500)))
    df = spark.createDataFrame(
        [[value] for value in (None, "unseen", "007", *levels)], "room string"
    )
    encoded_df = df.select(Field("room", CATEGORY, levels).code().alias("code"))
    assert [code for (code,) in encoded_df.collect()] == [
        0,
        0,
        0,
        *range(1, 504),
    ] and "crc32" in get_physical_plan(encoded_df)
