"""Per-group quartiles and kernel density estimates for box and violin plots."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    count,
    expr,
    percentile_approx,
    stddev_samp,
    when,
)

from tabscore.functions.missing import nan_to_null
from tabscore.operators.joins import prepare_lookup, join_groups
from tabscore.operators.ordering import covers_rank, with_running_totals
from tabscore.storage import materialize

# The five-number summary, indexed by quartile from 0 (minimum) to 4 (maximum).
SUMMARY_COLUMNS = ("min_value", "q1", "median", "q3", "max_value")
NEGLIGIBLE_DENSITY = 1e-12


def quartiles(df: DataFrame, group_cols: Sequence[str], value_col: str) -> DataFrame:
    """Compute the exact minimum, maximum and linearly interpolated quartiles per group.

    Spark's ``percentile`` collects a group's distinct values in a single task. To avoid that, this
    selects only the required ranks from range-partitioned value counts.
    """

    def get_rank_bounds(quartile: int) -> tuple[str, str]:
        return (
            f"1 + (total_n - 1) * {quartile} div 4",
            f"1 + ((total_n - 1) * {quartile} + 3) div 4",
        )

    def interpolate(quartile: int) -> str:
        lower, upper = (
            f"min(if(cum_n >= {rank}, value, NULL))"
            for rank in get_rank_bounds(quartile)
        )
        return f"if({upper} = {lower}, {lower}, {lower} + ({upper} - {lower}) * ((total_n - 1) * {quartile} % 4 / 4))"

    ranks = [
        rank
        for quartile in range(len(SUMMARY_COLUMNS))
        for rank in get_rank_bounds(quartile)
    ]
    counts = (
        _non_null_values(df, group_cols, value_col)
        .groupBy(*group_cols, "value")
        .agg(count("*").alias("n"))
    )
    return (
        with_running_totals(
            counts, ["value"], group_cols, ["n"], keep=covers_rank(ranks)
        )
        .groupBy(*group_cols, "total_n")
        .agg(
            *[
                expr(interpolate(quartile)).alias(name)
                for quartile, name in enumerate(SUMMARY_COLUMNS)
            ]
        )
        .withColumnRenamed("total_n", "n")
    )


def approximate_quartiles(
    df: DataFrame, group_cols: Sequence[str], value_col: str, rank_error: float = 0.001
) -> DataFrame:
    """Estimate quartiles from a sketch to within ``rank_error * n + 1`` ranks. The minimum and maximum are exact."""
    approx_quartiles = percentile_approx(
        "value", [0.25, 0.5, 0.75], math.ceil(4 / rank_error)
    )
    summary = concat(array(F.min("value")), approx_quartiles, array(F.max("value")))
    return (
        _non_null_values(df, group_cols, value_col)
        .groupBy(*group_cols)
        .agg(count("*").alias("n"), summary.alias("_summary"))
        .select(
            *group_cols,
            "n",
            *[col("_summary")[i].alias(name) for i, name in enumerate(SUMMARY_COLUMNS)],
        )
    )


def kernel_density(
    df: DataFrame, group_cols: Sequence[str], value_col: str, num_points: int = 100
) -> DataFrame:
    """Compute a Gaussian kernel density estimate for each group with at least two distinct values.

    The bandwidth follows Scott's rule, and the grid extends two bandwidths beyond the minimum and maximum.
    The kernel is evaluated once per distinct value rather than once per row.
    """
    summaries = materialize(
        _non_null_values(df, group_cols, value_col)
        .withColumn("number", col("value"))
        .groupingSets([[*group_cols], [*group_cols, "value"]], *group_cols, "value")
        .agg(
            count("*").alias("n"),
            F.min("number").alias("lowest"),
            F.max("number").alias("highest"),
            stddev_samp("number").alias("deviation"),
        )
    )
    kde_params = summaries.where("value IS NULL AND lowest < highest").selectExpr(
        *group_cols,
        "n AS total_n",
        "deviation * pow(n, -0.2) AS bandwidth",
        "lowest - 2 * bandwidth AS start",
        f"(highest - lowest + 4 * bandwidth) / {num_points - 1} AS step",
    )
    counts = summaries.where("value IS NOT NULL").select(*group_cols, "value", "n")
    density = expr("kernels / (total_n * bandwidth * sqrt(2 * pi()))")
    return (
        join_groups(counts, prepare_lookup(kde_params), group_cols)
        .selectExpr("*", f"explode(sequence(0, {num_points - 1})) AS point")
        .selectExpr("*", "(start + point * step - value) / bandwidth AS distance")
        .groupBy(*kde_params.columns, "point")
        .agg(expr("sum(n * exp(-distance * distance / 2)) AS kernels"))
        .select(
            *group_cols,
            "point",
            "bandwidth",
            expr("start + point * step AS x"),
            when(density < NEGLIGIBLE_DENSITY, 0.0).otherwise(density).alias("density"),
        )
    )


def _non_null_values(
    df: DataFrame, group_cols: Sequence[str], value_col: str
) -> DataFrame:
    return df.select(*group_cols, nan_to_null(value_col).alias("value")).where(
        "value IS NOT NULL"
    )
