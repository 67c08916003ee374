"""The population stability index (PSI) of a sample against bins fitted on a baseline.

Missing values are excluded from both datasets, and bin proportions are not smoothed. For pre-aggregated
input, pass the name of the count column as ``weight``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import aggregate, col, expr, get, lit, transform, when

from tabscore.functions.information import psi_term
from tabscore.functions.missing import nan_to_null
from tabscore.operators.binning import DEFAULT_BINS, EvenCuts, bin_number, fit_bins
from tabscore.operators.joins import prepare_lookup, join_groups
from tabscore.operators.reshaping import union_tables
from tabscore.storage import materialize


def fit_baseline(
    df: DataFrame,
    groups: Sequence[str],
    value: str,
    bins: int = DEFAULT_BINS,
    weight: str = "1",
) -> DataFrame:
    """Return one row per group with its ``baseline_rows``, upper bin edges (``cuts``) and per-bin ``shares``."""
    counts = df.groupBy(*groups, nan_to_null(value).alias("value")).agg(
        expr(f"sum({weight}) AS n")
    )
    return fit_bins(
        counts.withColumn("positives", lit(0)), groups, EvenCuts(bins)
    ).select(
        *groups,
        col("total_n").alias("baseline_rows"),
        col("bins.upper").alias("cuts"),
        expr("transform(bins, b -> b.n / total_n)").alias("shares"),
    )


def psi_from_baseline(
    baseline_df: DataFrame,
    sample_df: DataFrame,
    groups: Sequence[str],
    value: str,
    periods: Sequence[str] = (),
    bins: int = DEFAULT_BINS,
    weight: str = "1",
) -> DataFrame:
    """Compute PSI per group and period of ``sample_df`` against a fitted baseline; null if either is empty.

    The sample only needs joins to one lookup table and a single aggregation, so it may be a streaming DataFrame.
    """
    lookup = prepare_lookup(baseline_df)
    values_df = sample_df.select(
        *groups, *periods, nan_to_null(value).alias("value"), expr(f"{weight} AS n")
    )
    bin_counts = (
        join_groups(values_df, lookup, groups, "left")
        .withColumn("bin", bin_number("value", "cuts", bins))
        .groupBy(*groups, *periods)
        .agg(
            expr("sum(if(value IS NULL, 0, n)) AS sample_rows"),
            sum_per_bin(bins, "n").alias("counts"),
        )
    )
    terms = transform(
        "shares",
        lambda share, i: psi_term(share, get("counts", i) / col("sample_rows")),
    )
    psi = aggregate(terms, lit(0.0), lambda acc, term: acc + term)
    return join_groups(bin_counts, lookup, groups, "left").select(
        *groups,
        *periods,
        expr("coalesce(baseline_rows, 0) AS baseline_rows"),
        "sample_rows",
        expr("coalesce(array_size(cuts), 0) AS bins"),
        when(expr("baseline_rows > 0 AND sample_rows > 0"), psi).alias("psi"),
    )


def population_stability(
    baseline_df: DataFrame,
    sample_df: DataFrame,
    groups: Sequence[str],
    value: str,
    bins: int = DEFAULT_BINS,
    weight: str = "1",
) -> DataFrame:
    """Compute the PSI of ``sample_df`` against ``baseline_df`` for every group that occurs in either."""
    fitted_baseline = materialize(
        fit_baseline(baseline_df, groups, value, bins, weight)
    )
    all_groups_df = union_tables([sample_df, fitted_baseline.select(*groups)])
    return psi_from_baseline(
        fitted_baseline, all_groups_df, groups, value, bins=bins, weight=weight
    )


def sum_per_bin(bins: int, value_sql: str) -> Column:
    """Return an aggregate expression that sums ``value_sql`` by ``bin`` into an array, for bins 1 to ``bins``."""
    return expr(
        f"array({', '.join(f'sum(if(bin = {i}, {value_sql}, 0))' for i in range(1, bins + 1))})"
    )
