"""Format numbers and intervals for reports."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    concat,
    format_string,
    isnan,
    lit,
    regexp_replace,
    when,
)


def fixed(number: Column, decimals: int) -> Column:
    """Format ``number`` to ``decimals`` places, rounding half away from zero, or as ``inf``, ``-inf`` or ``nan``."""
    return (
        when(number.isNull() | isnan(number), "nan")
        .when(number == math.inf, "inf")
        .when(number == -math.inf, "-inf")
        .otherwise(format_string(f"%.{decimals}f", F.round(number, decimals) + 0.0))
    )


def format_trimmed(number: Column, decimals: int) -> Column:
    """Format with :func:`fixed` and strip trailing zeros, keeping at least one decimal: ``0.25``, ``1.0``."""
    return regexp_replace(fixed(number, decimals), r"(\.[0-9]+?)0+$", "$1")


def percent(number: Column) -> Column:
    """Format a number already on the 0-100 scale as a percentage, such as ``12.50%``."""
    return concat(fixed(number, 2), lit("%"))


def interval_label(bin_no: Column, lower: Column, upper: Column) -> Column:
    """Format string bounds as ``[lower,upper]`` for bin 1 and ``(lower,upper]`` for later bins."""
    return concat(
        when(bin_no == 1, "[").otherwise("("), lower, lit(","), upper, lit("]")
    )
