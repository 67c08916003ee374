"""Tests for binning, KS, IV and PSI on hand-computed cases, and for cut point rules on random samples."""

import math
import random

import numpy as np
import pytest
from pyspark.sql.functions import col

from tabscore.operators import feature_tables, score_tables
from tabscore.operators.binning import EvenCuts, StrideCuts, fit_bins, value_counts
from tabscore.operators.correlation import correlation_matrix
from tabscore.operators.stability import population_stability

CASES = {
    "plain": ([i / 10 for i in range(1, 11)], [0, 0, 1, 0, 1, 0, 1, 1, 0, 1], 3),
    "ties": ([1.0] * 6 + [2.0, 3.0, 4.0, 5.0], [0] * 7 + [1] * 3, 5),
    "missing": (
        [1.0, 1.0, 2.0, 2.0, 2.0, None, -999.0, math.nan],
        [0, 1, 1, 1, 0, 1, 0, 0],
        10,
    ),
}

# 2x2 contingency tables: (positives, negatives) for flag = 1 and flag = 0, then the expected IV and KS.
FLAG_TABLES = [
    ((233, 81), (109, 468), 1.3416814135556492, 0.5337455661010448),
    ((119, 372), (223, 177), 0.4518713131593065, 0.3296424120410315),
    ((136, 80), (206, 469), 0.34096601933555615, 0.2519413287316652),
    ((87, 97), (255, 452), 0.0360234479432142, 0.07770108330936631),
    ((0, 1), (342, 548), 3.3208644107744546e-06, 0.0018214936247723523),
    ((88, 368), (190, 66), 1.3221335574678796, 0.5313795046911779),
]


def case_rows(spark, case_name):
    values, labels, bins = CASES[case_name]
    return (
        spark.createDataFrame(
            list(zip(values, labels, strict=True)), "x double, label int"
        ),
        bins,
    )


def test_contingency_tables_match_expected_iv_and_ks(spark):
    counts = [
        (str(index), value, sum(class_counts), class_counts[0])
        for index, table in enumerate(FLAG_TABLES)
        for value, class_counts in ((1.0, table[0]), (0.0, table[1]))
    ]
    bins = feature_tables.numeric_bins(
        spark.createDataFrame(counts, ["feature", "value", "n", "positives"])
    )
    actual = feature_tables.ks_iv(bins).orderBy("feature").select("iv", "ks").collect()
    np.testing.assert_allclose(
        actual, [table[2:] for table in FLAG_TABLES], rtol=0, atol=1e-12
    )


@pytest.mark.parametrize(
    ("case", "sizes", "uppers", "ks", "iv"),
    [
        ("plain", [5, 4, 1, 0], [0.5, 0.9, 1.0, None], 0.2, 0.081093),
        ("ties", [6, 1, 2, 1, 0], [1, 2, 4, 5, None], 1, 0),
        ("missing", [2, 3, 3], [1, 2, None], 0.166667, 0.346574),
    ],
)
def test_feature_bins_match_expected_values(spark, case, sizes, uppers, ks, iv):
    df, bins = case_rows(spark, case)
    bins_df = feature_tables.numeric_bins(
        feature_tables.numeric_counts(df, ["x"], "label"), bins=bins
    )
    assert [(row.n, row.upper) for row in bins_df.orderBy("bin").collect()] == list(
        zip(sizes, uppers, strict=True)
    )
    assert tuple(
        feature_tables.ks_iv(bins_df).select("ks", "iv").first()
    ) == pytest.approx((ks, iv), abs=1e-6)


@pytest.mark.parametrize(
    ("case", "sizes", "ks", "iv", "cutoff"),
    [
        ("plain", [3, 3, 4], [20, 40, 0], 0.716704, 0.6),
        ("ties", [6, 2, 2], [600 / 7, 200 / 3, 0], math.inf, 1.0),
    ],
)
def test_ks_table_matches_expected_values(spark, case, sizes, ks, iv, cutoff):
    df, bins = case_rows(spark, case)
    counts_df = score_tables.score_counts(df, [], "x", "label")
    ks_pdf = score_tables.ks_table(counts_df, [], bins).orderBy("bin").toPandas()
    assert list(ks_pdf.n) == sizes and list(ks_pdf.ks_pct) == pytest.approx(ks)
    assert ks_pdf.total_iv[0] == pytest.approx(iv, abs=1e-6)
    assert score_tables.ks_summary(counts_df, [], bins).first().cutoff == cutoff


def test_psi_matches_expected_values(spark):
    cases = {
        "moved": (range(1, 11), [0, 1, 2, 11]),
        "emptied": (range(1, 11), [1, 2]),
        "one bin": ([7] * 10, [7, 8]),
    }
    cases |= {None: ([1, 2, 3], [3, 2, 1]), "ended": ([1], []), "new": ([], [1])}
    baseline_df, sample_df = (
        spark.createDataFrame(
            [(name, float(x)) for name in cases for x in cases[name][i]],
            "name string, x double",
        )
        for i in (0, 1)
    )
    actual = dict(
        population_stability(baseline_df, sample_df, ["name"], "x", bins=2)
        .select("name", "psi")
        .collect()
    )
    expected = {
        "moved": 0.274653,
        "emptied": math.inf,
        "one bin": 0.346574,
        None: 0,
        "ended": None,
        "new": None,
    }
    assert actual == pytest.approx(expected, abs=1e-6)


def test_supports_custom_positive_label_and_special_characters_in_feature_names(spark):
    df = spark.createDataFrame(
        [(1, "yes"), (1, "yes"), (2, "no"), (2, None)], "`a. b` int, label string"
    )
    counts_df = feature_tables.numeric_counts(
        df, ["a. b"], "label", positive_label="yes"
    )
    assert tuple(
        feature_tables.ks_iv(feature_tables.numeric_bins(counts_df)).first()
    ) == ("a. b", 2, 0, 1)


def test_ks_iv_returns_feature_row_for_empty_input(spark):
    counts_df = feature_tables.numeric_counts(
        spark.createDataFrame([], "x double, label int"), ["x"], "label"
    )
    assert tuple(
        feature_tables.ks_iv(feature_tables.numeric_bins(counts_df)).first()
    ) == ("x", 0, 0, 0)


def even_cuts(values, bins):
    return {values[max(1, len(values) * j // bins) - 1] for j in range(1, bins + 1)}


def stride_cuts(values, bins):
    cut_points = {
        values[min(len(values) - 1, j * math.ceil(len(values) / bins))]
        for j in range(1, bins + 1)
    }
    return set(values) if len(set(values)) < bins else cut_points


@pytest.mark.parametrize(
    ("rule", "definition"), [(EvenCuts, even_cuts), (StrideCuts, stride_cuts)]
)
@pytest.mark.parametrize("bins", [1, 3, 10])
def test_cut_points_match_reference_on_random_samples(
    spark, spread_out, rule, definition, bins
):
    rng = random.Random(bins)
    sizes = [*range(1, 45), *range(1, 45), 3000]
    samples = [
        sorted(float(rng.randrange(bound)) for _ in range(size))
        for size in sizes
        for bound in (3, 12, 5000)
    ]
    df = spark.createDataFrame(
        [(i, x) for i, sample in enumerate(samples) for x in sample],
        "sample int, x double",
    )
    fitted = (
        fit_bins(value_counts(df, ["sample"], col("x")), ["sample"], rule(bins))
        .orderBy("sample")
        .collect()
    )
    for sample, row in zip(samples, fitted, strict=True):
        assert [bin_.upper for bin_ in row.bins] == sorted(definition(sample, bins))
        assert [bin_.cum_n for bin_ in row.bins] == [
            sum(x <= bin_.upper for x in sample) for bin_ in row.bins
        ]
        assert row.bins[0].lower == sample[0]


def test_correlation_handles_large_offsets_and_pairwise_constant_columns(
    spark, configure
):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "7"})
    rng = np.random.default_rng(0)
    a, b = rng.integers(0, 50, (2, 120)).astype(float)
    sparse_b = np.where(np.arange(120) % 4 == 0, b, np.nan)
    columns = [a, a + 1e12, b, sparse_b, np.where(np.isnan(sparse_b), a * 1e9, 0.1)]
    df = spark.createDataFrame(
        np.transpose(columns).tolist(), ["a", "a_far", "b", "rare", "steady"]
    ).repartition(5)
    actual = {
        row[:2]: row.correlation for row in correlation_matrix(df, df.columns).collect()
    }
    assert actual["a", "b"] == pytest.approx(np.corrcoef(a, b)[0, 1], abs=1e-12)
    assert (actual["a", "a_far"], actual["a_far", "b"]) == pytest.approx(
        (1, actual["a", "b"]), abs=1e-6
    )
    assert actual["rare", "steady"] is None and actual["b", "rare"] == pytest.approx(1)
