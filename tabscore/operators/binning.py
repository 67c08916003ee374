"""Exact equal-frequency bins that never split ties.

Rows are first reduced to *value counts*: one row per group and distinct ``value``, with ``n`` rows
of which ``positives`` have label 1. A null value stands for the missing ones. Heavy ties thus
collapse before anything is sorted.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    count_if,
    expr,
    lit,
    sort_array,
    struct,
    when,
)

from tabscore.operators.joins import prepare_lookup, join_groups
from tabscore.operators.ordering import with_running_totals

DEFAULT_BINS = 10


@dataclass(frozen=True)
class EvenCuts:
    """Cuts at the sorted positions ``max(1, floor(N * j / bins))``. The rule for scores and drift."""

    bins: int = DEFAULT_BINS

    def is_cut(self) -> Column:
        return _contains_cut_position(self._positions_up_to)

    def _positions_up_to(self, rank: str) -> str:
        return f"if({rank} = 0, 0, least({self.bins}, (({rank} + 1) * {self.bins} - 1) div total_n))"


@dataclass(frozen=True)
class StrideCuts:
    """Cuts at the sorted positions ``min(N, 1 + j * ceil(N / bins))``. The rule for features.

    With fewer than ``bins`` distinct values, each value is a cut.
    """

    bins: int = DEFAULT_BINS

    def is_cut(self) -> Column:
        return expr(f"n > 0 AND total_levels < {self.bins}") | _contains_cut_position(
            self._positions_up_to
        )

    def _positions_up_to(self, rank: str) -> str:
        stride = f"(total_n + {self.bins - 1}) div {self.bins}"
        return f"CASE {rank} WHEN 0 THEN 0 WHEN total_n THEN {self.bins} ELSE ({rank} - 1) div ({stride}) END"


def _contains_cut_position(positions_up_to: Callable[[str], str]) -> Column:
    """Whether more cut positions lie up to a value's last copy than before its first."""
    return expr(f"{positions_up_to('cum_n')} > {positions_up_to('(cum_n - n)')}")


def value_counts(
    rows: DataFrame,
    groups: Sequence[str],
    value: Column,
    positive: Column | None = None,
    weight: str | None = None,
) -> DataFrame:
    """Reduce rows to value counts. ``positive`` says which rows are positives; by default none is.

    ``weight`` names a column with the number of rows that each one stands for.
    """
    n = count("*")
    positives = lit(0).cast("long") if positive is None else count_if(positive)
    if weight:
        n = F.sum(weight)
        positives = (
            positives
            if positive is None
            else F.sum(when(positive, col(weight)).otherwise(0))
        )
    return rows.groupBy(*groups, value.alias("value")).agg(
        n.alias("n"), positives.alias("positives")
    )


def cumulative_counts(
    counts: DataFrame,
    groups: Sequence[str],
    keep: Column | None = None,
    few_values: bool = False,
) -> DataFrame:
    """Running totals of value counts in ascending order, with the missing values counted apart.

    The weights are ``n``, ``positives`` and ``levels`` (distinct values) for present values, and
    ``missing`` and ``missing_positives`` for the others. With ``few_values``, which promises that
    every group is small, a plain window does the work.
    """
    weights = {
        "n": "if(value IS NULL, 0, n)",
        "positives": "if(value IS NULL, 0, positives)",
        "levels": "if(value IS NULL, 0, 1)",
        "missing": "if(value IS NULL, n, 0)",
        "missing_positives": "if(value IS NULL, positives, 0)",
    }
    weighted = counts.select(
        *groups, "value", *[expr(f"{sql} AS {name}") for name, sql in weights.items()]
    )
    if not few_values:
        return with_running_totals(weighted, ["value"], groups, list(weights), keep)
    group = Window.partitionBy(*groups)
    totals = weighted.select(
        "*",
        *[
            F.sum(name).over(group.orderBy("value")).alias(f"cum_{name}")
            for name in weights
        ],
        *[F.sum(name).over(group).alias(f"total_{name}") for name in weights],
    )
    return totals if keep is None else totals.where(keep)


def fit_bins(
    counts: DataFrame, groups: Sequence[str], rule: EvenCuts | StrideCuts
) -> DataFrame:
    """Fit right-closed bins to each group's value counts.

    One row per group. ``bins`` lists ``(bin, lower, upper, n, positives, cum_n, cum_positives)`` in
    ascending order; ``upper`` is the cut, and ``lower`` the previous cut or the minimum. ``total_n``
    and ``total_positives`` count the present values, ``total_missing`` and
    ``total_missing_positives`` the others.
    """
    is_cut = rule.is_cut()
    needed = is_cut | expr("cum_n = n OR missing > 0")
    totals = ["total_n", "total_positives", "total_missing", "total_missing_positives"]
    per_group = (
        cumulative_counts(counts, groups, needed)
        .groupBy(*groups)
        .agg(
            *[expr(f"max({total}) AS {total}") for total in totals],
            F.min("value").alias("lowest"),
            sort_array(
                collect_list(when(is_cut, struct("value", "cum_n", "cum_positives")))
            ).alias("cuts"),
        )
    )
    bins = """transform(cuts, (cut, i) -> struct(
        i + 1 AS bin,
        coalesce(get(cuts, i - 1).value, lowest) AS lower,
        cut.value AS upper,
        cut.cum_n - coalesce(get(cuts, i - 1).cum_n, 0) AS n,
        cut.cum_positives - coalesce(get(cuts, i - 1).cum_positives, 0) AS positives,
        cut.cum_n AS cum_n,
        cut.cum_positives AS cum_positives))"""
    return per_group.select(*groups, expr(bins).alias("bins"), *totals)


def bin_number(value: str, cuts: str, max_bins: int, clamp: bool = False) -> Column:
    """The number, from 1, of the first cut in the array column ``cuts`` that is not below ``value``.

    A value above every cut goes to the last bin. A single bin has no open end, so there it goes to
    none, unless ``clamp`` is set. The comparisons are spelled out to stay in generated code.
    """
    inside = " ".join(
        f"WHEN {value} <= get({cuts}, {i}) THEN {i + 1}" for i in range(max_bins)
    )
    above = f"WHEN {value} IS NOT NULL AND array_size({cuts}) > {0 if clamp else 1} THEN array_size({cuts})"
    return expr(f"CASE {inside} {above} END")


def apply_bins(
    rows: DataFrame,
    baseline: DataFrame,
    groups: Sequence[str],
    value: str,
    max_bins: int = DEFAULT_BINS,
    clamp: bool = False,
) -> DataFrame:
    """Add each row's ``bin`` under its group's ``cuts`` in ``baseline``, or null if the group has none.

    ``rows`` may be a stream.
    """
    cuts = prepare_lookup(baseline.select(*groups, col("cuts").alias("_cuts")))
    joined = join_groups(rows, cuts, groups, "left")
    return joined.withColumn("bin", bin_number(value, "_cuts", max_bins, clamp)).drop(
        "_cuts"
    )
