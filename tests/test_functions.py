"""Tests for column expressions, with hand-computed expected values."""

import math
from fractions import Fraction

import pytest
from pyspark.sql.functions import col, lit, struct

from tabscore.functions import formatting, missing, numeric, text


@pytest.fixture
def evaluate(spark):
    def evaluate_expr(expr_fn, values, dtype="double"):
        df = spark.createDataFrame([(value,) for value in values], f"x {dtype}")
        return [result for (result,) in df.select(expr_fn(col("x"))).collect()]

    return evaluate_expr


def test_title_of_extracts_first_abbreviation(evaluate):
    names = [
        "Doe, Mrs. A",
        "St. John, Mr. B",
        "none",
        "Señor. X",
        "a" * 200_000 + " Dr.",
        None,
    ]
    assert evaluate(text.title_of, names, "string") == [
        "Mrs",
        "St",
        None,
        "or",
        "Dr",
        None,
    ]


def test_code_list_parsing_extracts_first_code_and_count(evaluate):
    def parse_codes(codes):
        return struct(
            text.code_letters(codes), text.code_number(codes), text.code_count(codes)
        )

    actual = evaluate(
        parse_codes, ["C85", "B5 B7", "F G63", "a007x  ", "", None], "string"
    )
    expected = [
        ("C", "85", 1),
        ("B", "5", 2),
        ("", "9999", 2),
        ("a", "007", 3),
        ("", "9999", 1),
        ("", "", 9999),
    ]
    assert list(map(tuple, actual)) == expected


def test_bucketize_ratio_and_threshold_expressions(evaluate):
    counts = [-1, 0, 1, 2, 3, 4, 5, None]
    assert evaluate(lambda x: numeric.bucketize(x, [1, 3, 5]), counts, "int") == [
        0,
        0,
        1,
        1,
        2,
        2,
        3,
        None,
    ]
    assert evaluate(lambda x: numeric.ratio(lit(3.0), x), [2, 0, None], "int") == [
        1.5,
        math.inf,
        None,
    ]
    assert evaluate(lambda x: numeric.exceeds(x, 18), [18.0, 18.5, None]) == [
        False,
        True,
        False,
    ]
    assert evaluate(lambda x: numeric.to_class(x, 0.62), [0.62, 0.63, None]) == [
        0,
        1,
        None,
    ]


def test_floor_fraction_of_count_is_exact(evaluate):
    assert evaluate(
        lambda x: numeric.floor_fraction_of(x, 0.8), [891, 5, 0, 10**17 + 4], "long"
    ) == [712, 4, 0, 8 * 10**16 + 3]
    assert evaluate(lambda x: numeric.floor_fraction_of(x, 0.29), [100], "long") == [29]


def test_fraction_sort_key_orders_beyond_double_precision(spark):
    pairs = [(10**17, 3 * 10**17 + 1), (1, 3), (10**17 + 1, 3 * 10**17), (0, 5), (7, 7)]
    sorted_df = spark.createDataFrame(pairs, "a long, b long").orderBy(
        numeric.fraction_sort_key(col("a"), col("b"))
    )
    assert list(map(tuple, sorted_df.collect())) == sorted(
        pairs, key=lambda pair: Fraction(*pair)
    )


def test_missing_value_markers_are_converted_to_null(evaluate):
    values = [1.0, -999.0, math.nan, math.inf, None]
    assert evaluate(missing.present, values) == [1.0, None, None, math.inf, None]
    assert evaluate(lambda x: missing.present(x, None), values) == [
        1.0,
        -999.0,
        None,
        math.inf,
        None,
    ]
    assert evaluate(missing.finite, values) == [1.0, None, None, None, None]


def test_number_formatting_rounds_half_away_from_zero(evaluate):
    values = [0.3625, -0.3625, -0.0001, 1.0, 100.0, 0.5, math.inf, None]
    expected = ["0.363", "-0.363", "0.0", "1.0", "100.0", "0.5", "inf", "nan"]
    assert evaluate(lambda x: formatting.format_trimmed(x, 3), values) == expected
    assert evaluate(formatting.percent, [0.125, 1.005, None]) == [
        "0.13%",
        "1.01%",
        "nan%",
    ]
