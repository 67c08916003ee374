"""Per-group accuracy, area under the ROC curve (AUC) and regression error.

Classification metrics use only rows that have both a score and a 0/1 label.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_if,
    expr,
    inline,
    lit,
    percentile_approx,
    sqrt,
    struct,
    try_divide,
    when,
)

from tabscore.functions.missing import nan_to_null
from tabscore.functions.names import collection_literal
from tabscore.functions.numeric import EXACT_INTEGER_TYPE, to_class
from tabscore.operators.ordering import with_running_totals
from tabscore.operators.score_tables import filter_scored_and_labelled, score_counts


def accuracy(
    df: DataFrame,
    group_cols: Sequence[str],
    score: str,
    label: str,
    cutoffs: Sequence[float] = (0.5,),
) -> DataFrame:
    """Compute ``n``, ``predicted_positive``, ``correct`` and ``accuracy`` for each group and cutoff."""

    def count_predictions(cutoff: float) -> Column:
        predicted = to_class(col(score), cutoff)
        return struct(
            lit(float(cutoff)).alias("cutoff"),
            count("*").alias("n"),
            count_if(predicted == 1).alias("predicted_positive"),
            count_if(predicted == col(label)).alias("correct"),
        )

    return (
        filter_scored_and_labelled(df, score, label)
        .groupBy(*group_cols)
        .agg(array(*map(count_predictions, cutoffs)).alias("_tallies"))
        .select(*group_cols, inline("_tallies"))
        .withColumn("accuracy", try_divide("correct", "n"))
    )


def roc_auc(
    df: DataFrame,
    group_cols: Sequence[str],
    score: str,
    label: str,
    weight: str | None = None,
) -> DataFrame:
    """Compute the exact AUC from mid-ranks, counting ties as one half. The AUC is null if a class is absent.

    ``weight`` names a frequency-weight column: the number of observations each row represents.
    """
    counts = score_counts(df, group_cols, score, label, weight).selectExpr(
        "*", "n - positives AS negatives"
    )
    return (
        with_running_totals(counts, ["value"], group_cols, ["negatives"])
        .groupBy(*group_cols)
        .agg(
            F.sum("positives").alias("positives"),
            F.sum("negatives").alias("negatives"),
            expr(
                f"sum(CAST(positives AS {EXACT_INTEGER_TYPE}) * (2 * cum_negatives - negatives)) AS half_wins"
            ),
        )
        .withColumn(
            "auc",
            expr("try_divide(CAST(half_wins AS double), 2D * positives * negatives)"),
        )
        .drop("half_wins")
    )


def approximate_roc_auc(
    df: DataFrame,
    group_cols: Sequence[str],
    score: str,
    label: str,
    max_error: float = 0.005,
) -> DataFrame:
    """Estimate the AUC to within ``max_error`` in a single aggregation, without sorting the scores.

    Each class is summarized by K evenly spaced quantiles of its scores. The error in its CDF is at most
    ``1 / 2K`` plus the sketch's rank error, regardless of ties, and the AUC error is at most
    the sum of the two CDF errors.
    """
    num_quantiles = math.ceil(1.5 / max_error)
    grid = collection_literal(
        [(i + 0.5) / num_quantiles for i in range(num_quantiles)], "array<double>"
    )

    def estimate_quantiles(class_label: int) -> Column:
        return percentile_approx(
            when(col(label) == class_label, col(score)), grid, math.ceil(20 / max_error)
        )

    def sum_positive_ranks(tie_order: int) -> Column:
        """Sum the zero-based ranks of the positive quantiles among all quantiles, breaking ties by ``tie_order``."""
        merged = f"""sort_array(concat(
            transform(positive_points, x -> struct(x AS score, {tie_order} AS side)),
            transform(negative_points, x -> struct(x AS score, 0 AS side))))"""
        return expr(
            f"aggregate(transform({merged}, (x, i) -> abs(x.side) * i), 0L, (a, b) -> a + b)"
        )

    mann_whitney_u = (
        sum_positive_ranks(-1) + sum_positive_ranks(1)
    ) / 2 - num_quantiles * (num_quantiles - 1) / 2
    return (
        filter_scored_and_labelled(df, score, label)
        .groupBy(*group_cols)
        .agg(
            count_if(col(label) == 1).alias("positives"),
            count_if(col(label) == 0).alias("negatives"),
            estimate_quantiles(1).alias("positive_points"),
            estimate_quantiles(0).alias("negative_points"),
        )
        .select(
            *group_cols,
            "positives",
            "negatives",
            (mann_whitney_u / num_quantiles**2).alias("auc_estimate"),
        )
    )


def regression_error(
    df: DataFrame, group_cols: Sequence[str], prediction: str, target: str
) -> DataFrame:
    """Compute ``mse`` and ``rmse`` over the ``n`` rows with a prediction, counting the rest as ``unpredicted``."""
    error = nan_to_null(prediction) - col(target)
    return (
        df.where(nan_to_null(target).isNotNull())
        .groupBy(*group_cols)
        .agg(
            count(error).alias("n"),
            count_if(error.isNull()).alias("unpredicted"),
            avg(error * error).alias("mse"),
        )
        .withColumn("rmse", sqrt("mse"))
    )
