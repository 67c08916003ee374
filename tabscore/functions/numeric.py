"""Bucketing, ratios, thresholds and exact comparison of fractions."""

from __future__ import annotations

import math
from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    call_function,
    coalesce,
    lit,
    nullif,
    signum,
    when,
)

# Wide enough for the product of two row counts.
EXACT_INTEGER_TYPE = "decimal(38,0)"
# Statistics are rounded to this many decimals before ranking, so that Spark's nondeterministic
# summation order cannot break ties.
TIE_DECIMALS = 9


def bucketize(number: Column, splits: Sequence[float]) -> Column:
    """Return the zero-based bucket index, where bucket i starts at ``splits[i - 1]``. Nulls are preserved."""
    return sum((number >= split).cast("int") for split in splits)


def ratio(numerator: Column, denominator: Column) -> Column:
    """Divide two columns, returning signed infinity for a zero denominator and NaN for 0/0."""
    return when(denominator == 0, signum(numerator) * math.inf).otherwise(
        numerator / denominator
    )


def exceeds(number: Column, threshold: float) -> Column:
    """Check whether ``number`` is above ``threshold``, returning false for null."""
    return coalesce(number > threshold, lit(False))


def to_class(score: Column, cutoff: Column | float = 0.5) -> Column:
    """Binarize a score: 1 if strictly above ``cutoff``, otherwise 0. Nulls are preserved."""
    return (score > cutoff).cast("int")


def weighted_mean(columns: Sequence[Column], weights: Sequence[float]) -> Column:
    """Return the row-wise weighted mean of ``columns``, or null if any input is null."""
    return sum(
        col * weight for col, weight in zip(columns, weights, strict=True)
    ) / sum(weights)


def integer_divide(dividend: Column, divisor: Column | int) -> Column:
    """Perform integer division, avoiding the floating-point conversion in ``floor(a / b)``."""
    return call_function("div", dividend, lit(divisor))


def floor_fraction_of(count: Column, fraction: float) -> Column:
    """Compute ``floor(fraction * count)`` in integer arithmetic, using the decimal representation of ``fraction``."""
    rational = Fraction(str(fraction)).limit_denominator(1_000_000)
    return integer_divide(count * rational.numerator, rational.denominator)


def fraction_sort_key(numerator: Column, denominator: Column) -> Column:
    """Return a sort key that orders ratios of counts exactly, or null if the denominator is 0.

    The key holds the first 48 decimal places, enough to distinguish any two fractions between 0 and 1
    whose denominators are below 10^24.
    """
    denominator = nullif(denominator.cast(EXACT_INTEGER_TYPE), lit(0))
    remainder = numerator.cast(EXACT_INTEGER_TYPE)
    digits = []
    for _ in range(4):
        scaled = remainder * 10**12
        digits.append(integer_divide(scaled, denominator))
        remainder = scaled % denominator
    return when(denominator.isNotNull(), array(*digits))
