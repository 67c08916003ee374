"""Kolmogorov-Smirnov (KS) statistic, weight of evidence and information value (IV) of model scores.

All functions take one or more group columns, such as the model and the fold. KS is reported as a percentage.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    col,
    concat,
    concat_ws,
    expr,
    inline,
    isnan,
    lit,
    posexplode,
    row_number,
    transform,
    try_divide,
    when,
)

from tabscore.functions.formatting import fixed, interval_label, percent, format_trimmed
from tabscore.functions.information import (
    scaled_ks_gap,
    score_information_value,
    weight_of_evidence,
)
from tabscore.functions.numeric import EXACT_INTEGER_TYPE, fraction_sort_key
from tabscore.operators.binning import DEFAULT_BINS, EvenCuts, fit_bins, value_counts
from tabscore.operators.joins import prepare_lookup, join_groups
from tabscore.storage import materialize

CUTOFF_DECIMALS = 3

_COUNT_FIELDS = ("n", "positives", "negatives")
_PERCENT_FIELDS = (
    "row_pct",
    "positive_rate_pct",
    "cum_positive_pct",
    "cum_negative_pct",
    "ks_pct",
)
REPORT_FIELDS = ("bin", "span", *_COUNT_FIELDS, *_PERCENT_FIELDS, "woe", "iv")


def filter_scored_and_labelled(df: DataFrame, score: str, label: str) -> DataFrame:
    """Return the rows that have both a score and a label."""
    return df.where(col(score).isNotNull() & ~isnan(score) & col(label).isNotNull())


def score_counts(
    df: DataFrame,
    groups: Sequence[str],
    score: str,
    label: str,
    weight: str | None = None,
) -> DataFrame:
    """Compute value counts of the scores, over the rows that have both a score and a label."""
    return value_counts(
        filter_scored_and_labelled(df, score, label),
        groups,
        col(score),
        col(label) == 1,
        weight,
    )


def ks_table(
    counts: DataFrame, groups: Sequence[str], bins: int = DEFAULT_BINS
) -> DataFrame:
    """Return one row per group and score bin, with the group's overall KS and IV repeated on each.

    Metrics that depend on a class's distribution are null if the group has no rows of that class.
    """
    positive_share = try_divide("positives", "total_positives")
    negative_share = try_divide("negatives", "total_negatives")
    ks_gap = scaled_ks_gap(
        col("cum_positives"),
        col("cum_negatives"),
        col("total_positives"),
        col("total_negatives"),
    )
    window = Window.partitionBy(*groups)
    return (
        fit_bins(counts, groups, EvenCuts(bins))
        .select(*groups, inline("bins"), "total_n", "total_positives")
        .selectExpr(
            "*",
            "n - positives AS negatives",
            "cum_n - cum_positives AS cum_negatives",
            "total_n - total_positives AS total_negatives",
        )
        .select(
            *groups,
            "bin",
            "lower",
            "upper",
            *_COUNT_FIELDS,
            _percentage(col("n"), col("total_n")).alias("row_pct"),
            _percentage(col("positives"), col("n")).alias("positive_rate_pct"),
            _percentage(col("cum_positives"), col("total_positives")).alias(
                "cum_positive_pct"
            ),
            _percentage(col("cum_negatives"), col("total_negatives")).alias(
                "cum_negative_pct"
            ),
            _percentage(ks_gap, _class_pair_count()).alias("ks_pct"),
            weight_of_evidence(positive_share, negative_share).alias("woe"),
            score_information_value(positive_share, negative_share).alias("iv"),
        )
        .withColumns(
            {
                "total_ks_pct": F.max("ks_pct").over(window),
                "total_iv": F.sum("iv").over(window),
            }
        )
    )


def ks_summary(
    counts: DataFrame,
    groups: Sequence[str],
    bins: int = DEFAULT_BINS,
    decimals: int = CUTOFF_DECIMALS,
) -> DataFrame:
    """Return ``n``, ``positives``, the number of ``bins`` and the point of maximum class separation per group.

    ``bin`` is the first bin with the largest KS gap, ``ks_pct`` is that gap and ``cutoff`` is the bin's rounded
    upper bound. ``ks_key`` sorts groups by their exact KS. These four are null if a class is absent.
    """
    positives = col("total_positives")
    negatives = col("total_n") - col("total_positives")
    ks_gaps = transform(
        "bins",
        lambda b: scaled_ks_gap(
            b.cum_positives, b.cum_n - b.cum_positives, positives, negatives
        ),
    )
    return (
        fit_bins(counts, groups, EvenCuts(bins))
        .withColumns(
            {
                "gaps": when(_class_pair_count() > 0, ks_gaps),
                "pairs": _class_pair_count(),
            }
        )
        .selectExpr(
            "*",
            "array_max(gaps) AS gap",
            "CAST(array_position(gaps, array_max(gaps)) AS int) AS bin",
        )
        .select(
            *groups,
            col("total_n").alias("n"),
            positives.alias("positives"),
            "bin",
            _percentage(col("gap"), col("pairs")).alias("ks_pct"),
            F.round(expr("get(bins, bin - 1).upper"), decimals).alias("cutoff"),
            fraction_sort_key(col("gap"), col("pairs")).alias("ks_key"),
            array_size("bins").alias("bins"),
        )
    )


def ks_cutoffs(
    counts: DataFrame, groups: Sequence[str], bins: int = DEFAULT_BINS
) -> DataFrame:
    """Return the :func:`ks_summary` of each group that has both classes, with the ``accuracy`` at its cutoff."""
    counts = materialize(counts)
    summary = prepare_lookup(
        ks_summary(counts, groups, bins)
        .where("cutoff IS NOT NULL")
        .drop("n", "positives")
    )
    return (
        join_groups(counts, summary, groups)
        .groupBy(*summary.columns)
        .agg(
            F.sum("n").alias("n"),
            (_count_correct(col("cutoff")) / F.sum("n")).alias("accuracy"),
        )
    )


def compare_folds(
    counts: DataFrame, groups: Sequence[str], fold: str, cutoff: float = 0.5
) -> DataFrame:
    """Compute accuracy and KS per fold and flag each group's best fold by each metric. Ties go to the lowest fold."""
    keys = [*groups, fold]
    counts = materialize(counts)
    correct_counts = counts.groupBy(*keys).agg(
        _count_correct(lit(cutoff)).alias("correct")
    )

    def is_best(sort_key: Column) -> Column:
        window = Window.partitionBy(*groups).orderBy(sort_key.desc(), fold)
        return sort_key.isNotNull() & (row_number().over(window) == 1)

    return (
        join_groups(ks_summary(counts, keys), correct_counts, keys)
        .withColumn("accuracy_key", fraction_sort_key(col("correct"), col("n")))
        .select(
            *keys,
            "n",
            (col("correct") / col("n")).alias("accuracy"),
            "ks_pct",
            "cutoff",
            is_best(col("accuracy_key")).alias("best_by_accuracy"),
            is_best(col("ks_key")).alias("best_by_ks"),
        )
    )


def ks_report_lines(
    ks_df: DataFrame, groups: Sequence[str], decimals: int = CUTOFF_DECIMALS
) -> DataFrame:
    """Render a :func:`ks_table` as tab-separated lines: IV, KS, a header, then one line per bin."""
    bin_label = interval_label(
        col("bin"),
        format_trimmed(col("lower"), decimals),
        format_trimmed(col("upper"), decimals),
    )
    detail_line = concat_ws(
        "\t",
        "bin",
        bin_label,
        *_COUNT_FIELDS,
        *[percent(col(name)) for name in _PERCENT_FIELDS],
        fixed(col("woe"), 4),
        fixed(col("iv"), 4),
    )
    header_lines = [
        concat(lit("iv\t"), fixed(col("total_iv"), 4)),
        concat(lit("ks\t"), percent(col("total_ks_pct"))),
        lit("\t".join(REPORT_FIELDS)),
    ]
    lines = posexplode(array(*header_lines, detail_line)).alias("place", "line")
    return (
        ks_df.select(*groups, "bin", lines)
        .where((col("bin") == 1) | (col("place") == len(header_lines)))
        .select(*groups, (col("bin") + col("place")).alias("line_no"), "line")
    )


def _class_pair_count() -> Column:
    return expr(
        f"CAST(total_positives AS {EXACT_INTEGER_TYPE}) * (total_n - total_positives)"
    )


def _percentage(numerator: Column, denominator: Column) -> Column:
    return try_divide((numerator * 100).cast("double"), denominator.cast("double"))


def _count_correct(cutoff: Column) -> Column:
    return F.sum(
        when(col("value") > cutoff, col("positives")).otherwise(
            col("n") - col("positives")
        )
    )
