"""Edge case and persistence tests for imputation, encoding and scaling."""

import math

import pandas as pd
import pytest
from pyspark.sql.types import StructType

from tabscore.operators import encoding
from tabscore.operators.imputation import FillValues
from tabscore.operators.reshaping import conform_to_schema
from tabscore.operators.scaling import Scaler


def test_imputation_uses_smallest_mode_and_leaves_empty_groups_null(spark, tmp_path):
    schema = "port string, size int, title string, age double"
    train_rows = [
        ("S", 10, "Mr", 20.0),
        ("C", 9, "Mr", 40.0),
        (None, None, "Ms", math.nan),
        (None, None, None, 5.0),
    ]
    FillValues.fit(
        spark.createDataFrame(train_rows, schema), ["port", "size"], {"age": "title"}
    ).save(str(tmp_path))
    new_df = spark.createDataFrame(
        [(None, None, title, None) for title in ("Mr", "Ms", "Dr", None)], schema
    )
    imputed = {
        row.title: row
        for row in FillValues.load(spark, str(tmp_path))
        .transform(new_df, "filled")
        .collect()
    }
    assert tuple(imputed.pop("Mr")) == ("C", 9, "Mr", 30.0, ["age", "port", "size"])
    assert [(row.age, row.filled) for row in imputed.values()] == [
        (None, ["port", "size"])
    ] * 3


def test_ordinal_encoding_uses_code_point_order_and_maps_unseen_levels_to_minus_one(
    spark,
):
    def make_df(*levels):
        return spark.createDataFrame(
            [(level, level) for level in levels], "raw string, coded string"
        )

    codes = encoding.fit_ordinal_codes(
        make_df("9", "10", "a", "Z", "", None, "9"), ["coded"]
    )
    encoded_df = encoding.ordinal_encode(
        make_df("", "10", "9", "Z", "a", "new", None), codes, ["coded"]
    )
    assert dict(encoded_df.collect()) == {
        "": 0,
        "10": 1,
        "9": 2,
        "Z": 3,
        "a": 4,
        "new": -1,
        None: -1,
    }


def test_null_counts_towards_cardinality_and_exceeding_level_limit_raises(spark):
    df = spark.range(9).selectExpr("id % 8 AS eight", "nullif(id, 8) AS eight_and_null")
    assert encoding.low_cardinality_columns(df, df.columns) == ["eight"]
    with pytest.raises(ValueError, match="more than 7 levels"):
        encoding.collect_levels(df, ["eight"], limit=7)


def test_saved_scaler_handles_constant_and_all_null_columns(spark, tmp_path):
    schema = "varies double, constant double, empty double"
    train_df = spark.createDataFrame(
        [(1.0, 0.1, None), (3.0, 0.1, None), (math.nan, 0.1, None)], schema
    )
    Scaler.fit(train_df, train_df.columns).save(spark, str(tmp_path))
    scaled = (
        Scaler.load(spark, str(tmp_path))
        .transform(spark.createDataFrame([(5.0, 2.1, 1.0)], schema))
        .first()
    )
    assert (scaled.z_varies, scaled.z_constant, scaled.z_empty) == (3, 2, None)


def test_scaler_detects_constant_columns_despite_rounding_error(spark):
    constant_exprs = [f"{i / 10}D AS c{i}" for i in range(1, 30)]
    df = spark.range(151, numPartitions=7).selectExpr(*constant_exprs)
    assert {stddev for _, stddev in Scaler.fit(df, df.columns).moments.values()} == {
        1.0
    }


def test_conform_to_schema_reorders_casts_adds_and_drops_columns(spark):
    df = conform_to_schema(
        spark.createDataFrame([("x", 2)], "extra string, b int"),
        StructType.fromDDL("a int, b double"),
    )
    assert df.dtypes == [("a", "int"), ("b", "double")] and tuple(df.first()) == (
        None,
        2.0,
    )
