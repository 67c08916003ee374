"""Running accuracy and KS over a stream of scores.

Each monitor is a single aggregation with a few counters per key, intended for update mode. No watermark
is set, because late-arriving rows must always be counted. The monitors also work on static DataFrames.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    avg,
    col,
    count_if,
    expr,
    get,
    lit,
    posexplode,
    try_divide,
)

from tabscore.functions.missing import nan_to_null
from tabscore.functions.numeric import to_class
from tabscore.operators.binning import DEFAULT_BINS, apply_bins
from tabscore.operators.joins import join_groups
from tabscore.operators.stability import sum_per_bin
from tabscore.sources.sinks import write_table
from tabscore.storage import join_path, is_complete


def load_or_fit_baseline(
    spark: SparkSession, folder: str, fit: Callable[[], DataFrame]
) -> DataFrame:
    """Load the baseline from ``folder``, fitting it only on the first run so bin edges are stable across restarts."""
    path = join_path(folder, "baseline")
    return (
        spark.read.parquet(path)
        if is_complete(spark, path)
        else write_table(fit(), folder, "baseline")
    )


def running_accuracy(
    scores_df: DataFrame, group_cols: Sequence[str], score_col: str, label_col: str
) -> DataFrame:
    """Compute the row count, missing score count, mean score and accuracy on labeled rows for each group."""
    score = nan_to_null(score_col)
    is_correct = (to_class(score) == col(label_col)).cast("int")
    return scores_df.groupBy(*group_cols).agg(
        F.count("*").alias("n"),
        count_if(score.isNull()).alias("unscored"),
        avg(score).alias("mean_score"),
        F.count(is_correct).alias("judged"),
        avg(is_correct).alias("accuracy"),
    )


def running_class_counts(
    scores_df: DataFrame,
    baseline_df: DataFrame,
    group_cols: Sequence[str],
    score_col: str,
    label_col: str,
    num_bins: int = DEFAULT_BINS,
) -> DataFrame:
    """Compute ``positives`` and ``negatives`` as arrays of per-bin counts for each group that has a baseline."""
    return (
        apply_bins(scores_df, baseline_df, group_cols, score_col, num_bins, clamp=True)
        .where("bin IS NOT NULL")
        .groupBy(*group_cols)
        .agg(
            sum_per_bin(num_bins, label_col).alias("positives"),
            sum_per_bin(num_bins, f"1 - {label_col}").alias("negatives"),
        )
    )


def running_ks_table(
    class_counts_df: DataFrame, baseline_df: DataFrame, group_cols: Sequence[str]
) -> DataFrame:
    """Return one row per group and bin with the KS at that bin's upper edge, or null if either class is absent."""
    return _ks_rows(
        join_groups(
            class_counts_df, baseline_df.select(*group_cols, "cuts"), group_cols
        ),
        group_cols,
    )


def empty_ks_table(baseline_df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Return the initial :func:`running_ks_table` output, with all counts set to zero."""
    zeros = expr("transform(cuts, cut -> 0L)")
    return _ks_rows(
        baseline_df.withColumns({"positives": zeros, "negatives": zeros}), group_cols
    )


def _ks_rows(histogram_df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    def sum_array(counts: Column) -> Column:
        return aggregate(
            counts, lit(0).cast("long"), lambda total, count: total + count
        )

    def cumulative_share(counts_col: str) -> Column:
        return try_divide(
            sum_array(F.slice(counts_col, 1, col("place") + 1)),
            sum_array(col(counts_col)),
        )

    return histogram_df.select("*", posexplode("cuts").alias("place", "upper")).select(
        *group_cols,
        (col("place") + 1).alias("bin"),
        "upper",
        get("positives", "place").alias("positives"),
        get("negatives", "place").alias("negatives"),
        (
            100 * F.abs(cumulative_share("positives") - cumulative_share("negatives"))
        ).alias("ks_pct"),
    )
