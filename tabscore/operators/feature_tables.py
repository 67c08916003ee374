"""Predictive power of each feature: bin statistics, information value (IV) and Kolmogorov-Smirnov (KS).

KS is reported as a fraction and uses non-missing values only. IV treats missing values as an additional
bin, which is always listed last, even when it is empty.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    count,
    count_if,
    expr,
    get,
    hll_sketch_agg,
    hll_sketch_estimate,
    lit,
    percentile_approx,
    when,
    xxhash64,
)

from tabscore.functions.information import feature_information_value
from tabscore.functions.missing import MISSING_MARKER, present
from tabscore.functions.names import column, collection_literal
from tabscore.operators.binning import (
    DEFAULT_BINS,
    StrideCuts,
    bin_number,
    cumulative_counts,
    fit_bins,
)
from tabscore.operators.encoding import ordinal_code_counts, aggregate_by_levels
from tabscore.operators.joins import prepare_lookup
from tabscore.operators.reshaping import create_small_table, union_tables, to_long

FEATURE_KEYS = ("feature",)


def numeric_counts(
    rows: DataFrame,
    features: Sequence[str],
    label: str,
    positive_label: object = 1,
    missing_marker: float | None = MISSING_MARKER,
) -> DataFrame:
    """Compute value counts for numeric features. Any label other than ``positive_label`` counts as negative."""
    return _count_values(
        _unpivot_numeric(rows, features, label, positive_label, missing_marker),
        features,
    )


def level_counts(
    rows: DataFrame,
    features: Sequence[str],
    label: str,
    positive_label: object = 1,
    as_type: str = "string",
) -> DataFrame:
    """Compute value counts for discrete features, cast to ``as_type`` for comparison and ordering."""
    flagged_df = rows.withColumn("_positive", column(label) == positive_label)
    return _count_values(
        to_long(flagged_df, features, ["_positive"], as_type), features
    )


def flag_counts(active_counts: DataFrame, n: int, positives: int) -> DataFrame:
    """Compute value counts for sparse 0/1 flags from the ``(feature, n, positives)`` counts of active flags.

    Counts for 0 are derived by subtracting from the totals ``n`` and ``positives``, so the input stays sparse.
    """
    ones = "1D, n, positives"
    zeros = f"0D, {n} - n, {positives} - positives"
    missing = "NULL, 0L, 0L"
    counts = active_counts.selectExpr(
        "feature", f"stack(3, {ones}, {zeros}, {missing}) AS (value, n, positives)"
    )
    return counts.where("n > 0 OR value IS NULL")


def one_hot_counts(
    rows: DataFrame, columns: Sequence[str], label: str, condition: Column
) -> DataFrame:
    """Compute one-hot value counts over rows matching ``condition``, deriving the flags from all ``rows``."""
    flagged_df = rows.withColumns(
        {"_counted": condition, "_positive": condition & (column(label) == 1)}
    )
    count_exprs = [
        count_if("_counted").alias("_rows"),
        count_if("_positive").alias("_positives"),
    ]
    active_counts = (
        to_long(
            aggregate_by_levels(flagged_df, columns, *count_exprs),
            columns,
            ["_rows", "_positives"],
            "string",
        )
        .where("value IS NOT NULL")
        .groupBy(concat_ws("_", "feature", "value").alias("feature"))
        .agg(F.sum("_rows").alias("n"), F.sum("_positives").alias("positives"))
    )
    return flag_counts(active_counts, *flagged_df.agg(*count_exprs).first())


def ordinal_counts(
    rows: DataFrame, columns: Sequence[str], label: str, condition: Column
) -> DataFrame:
    """Compute ordinal value counts over labelled rows matching ``condition``, fitting the codes on all ``rows``."""
    return (
        ordinal_code_counts(
            rows.withColumn("_outcome", when(condition, column(label))),
            columns,
            ["_outcome"],
        )
        .where("_outcome IS NOT NULL")
        .groupBy("feature", "value")
        .agg(F.sum("n").alias("n"), expr("sum(if(_outcome = 1, n, 0)) AS positives"))
    )


def numeric_bins(
    counts: DataFrame,
    group_cols: Sequence[str] = FEATURE_KEYS,
    bins: int = DEFAULT_BINS,
) -> DataFrame:
    """Return one row per feature and equal-frequency bin, with its bounds, class counts, KS and IV."""
    missing_bin = """struct(
        array_size(bins) + 1 AS bin, CAST(NULL AS double) AS lower, CAST(NULL AS double) AS upper,
        total_missing AS n, total_missing_positives AS positives,
        total_n AS cum_n, total_positives AS cum_positives)"""
    bins_df = (
        fit_bins(counts, group_cols, StrideCuts(bins))
        .selectExpr("*", f"inline(concat(bins, array({missing_bin})))")
        .withColumn("is_missing", col("upper").isNull())
    )
    return _with_ks_iv(bins_df, [*group_cols, "bin", "is_missing", "lower", "upper"])


def discrete_bins(
    counts: DataFrame,
    group_cols: Sequence[str] = FEATURE_KEYS,
    few_values: bool = False,
) -> DataFrame:
    """Like :func:`numeric_bins`, but with one bin per distinct value and no cardinality limit.

    Set ``few_values`` only if each feature's cardinality is bounded by construction.
    """
    bins_df = cumulative_counts(counts, group_cols, few_values=few_values).withColumns(
        {
            "is_missing": col("value").isNull(),
            "bin": expr("if(value IS NULL, total_levels + 1, cum_levels)"),
            "n": expr("n + missing"),
            "positives": expr("positives + missing_positives"),
        }
    )
    return _with_ks_iv(bins_df, [*group_cols, "bin", "is_missing", "value"])


def ks_iv(bins_df: DataFrame, group_cols: Sequence[str] = FEATURE_KEYS) -> DataFrame:
    """Aggregate a bin table to one row per feature with ``bins`` (non-missing bin count), ``iv`` and ``ks``."""
    return bins_df.groupBy(*group_cols).agg(
        count_if(~col("is_missing")).cast("int").alias("bins"),
        F.sum("iv").alias("iv"),
        coalesce(F.max("ks"), lit(0.0)).alias("ks"),
    )


def approximate_ks_iv(
    rows: DataFrame,
    features: Sequence[str],
    label: str,
    bins: int = DEFAULT_BINS,
    rank_error: float = 0.001,
) -> DataFrame:
    """Compute IV and KS using cut points from a quantile sketch, in two scans that shuffle only aggregates.

    Each cut point is within ``rank_error * N + 1`` ranks of the exact one. The statistics are exact for
    the returned ``cuts``.
    """
    long_df = _unpivot_numeric(rows, features, label, 1, MISSING_MARKER)
    cuts = prepare_lookup(
        _sketch_cuts(long_df.where("value IS NOT NULL"), bins, rank_error)
    )
    upper_bound = get("cuts", bin_number("value", "cuts", bins) - 1)
    binned_value = when(col("few_values"), col("value")).otherwise(upper_bound)
    counts = _count_values(
        long_df.join(cuts, "feature", "left").withColumn("value", binned_value),
        features,
    )
    return (
        discrete_bins(counts, few_values=True)
        .groupBy("feature")
        .agg(
            expr("sum(if(is_missing, 0, n)) AS present"),
            expr("sum(if(is_missing, n, 0)) AS missing"),
            expr("sort_array(collect_list(value)) AS cuts"),
            expr("sum(iv) AS iv"),
            expr("coalesce(max(ks), 0D) AS ks"),
        )
    )


def _sketch_cuts(long_df: DataFrame, bins: int, rank_error: float) -> DataFrame:
    """Approximate :class:`StrideCuts` with a quantile sketch.

    The target ranks depend on the row count, which is unknown during the scan. The sketch is therefore
    queried on a fine quantile grid, which uses half of the error budget.
    """
    steps = math.ceil(2 / rank_error)
    grid = collection_literal(
        [step / steps for step in range(steps + 1)], "array<double>"
    )
    rank_sql = f"1 + j * ((n + {bins - 1}) div {bins})"
    cut_sql = (
        f"if({rank_sql} >= n, highest, grid[CAST(({rank_sql}) * {steps} div n AS int)])"
    )
    return (
        long_df.groupBy("feature")
        .agg(
            count("*").alias("n"),
            F.max("value").alias("highest"),
            percentile_approx("value", grid, 2 * steps).alias("grid"),
            (hll_sketch_estimate(hll_sketch_agg(xxhash64("value"))) < bins).alias(
                "few_values"
            ),
        )
        .selectExpr(
            "feature",
            "few_values",
            f"transform(sequence(1, {bins}), j -> {cut_sql}) AS cuts",
        )
    )


def _unpivot_numeric(
    rows: DataFrame,
    features: Sequence[str],
    label: str,
    positive_label: object,
    missing_marker: float | None,
) -> DataFrame:
    flagged_df = rows.withColumn("_positive", column(label) == positive_label)
    return to_long(flagged_df, features, ["_positive"]).withColumn(
        "value", present(col("value"), missing_marker)
    )


def _count_values(long_df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Compute value counts, including a missing-value row for every feature even if its count is zero."""
    empty_bins = create_small_table(
        long_df.sparkSession,
        [(name, 0) for name in features],
        "feature string, _rows int",
    )
    return (
        union_tables([long_df.withColumn("_rows", lit(1)), empty_bins])
        .groupBy("feature", "value")
        .agg(F.sum("_rows").alias("n"), count_if("_positive").alias("positives"))
    )


def _with_ks_iv(bins: DataFrame, keys: Sequence[str]) -> DataFrame:
    def build_cum_share_sql(cum_count: str, total: str) -> str:
        return f"if(is_missing, if(n > 0, 1D, 0D), try_divide({cum_count}, {total}))"

    all_rows = "(total_n + total_missing)"
    all_positives = "(total_positives + total_missing_positives)"
    shares = bins.selectExpr(
        *keys,
        "n",
        "positives",
        "n - positives AS negatives",
        f"coalesce(try_divide(n, {all_rows}), 0D) AS row_share",
        "coalesce(try_divide(positives, n), 0D) AS positive_rate",
        build_cum_share_sql("cum_positives", "total_positives")
        + " AS cum_positive_share",
        build_cum_share_sql("cum_n - cum_positives", "total_n - total_positives")
        + " AS cum_negative_share",
        f"try_divide(positives, {all_positives}) AS p",
        f"try_divide(n - positives, {all_rows} - {all_positives}) AS q",
    )
    return shares.withColumns(
        {
            "ks": expr("abs(cum_positive_share - cum_negative_share)"),
            "iv": feature_information_value(col("p"), col("q")),
        }
    ).drop("p", "q")
