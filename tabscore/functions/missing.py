"""Normalize missing numeric values to null.

Spark sorts NaN above every number and propagates it through sums, so it is replaced on input.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, nanvl, when

# Conventional sentinel for missing values in scorecard tables.
MISSING_MARKER = -999.0


def nan_to_null(number: Column | str) -> Column:
    """Replace NaN with null."""
    return nanvl(number, lit(None))


def present(number: Column, marker: float | None = MISSING_MARKER) -> Column:
    """Replace NaN and the sentinel ``marker`` with null. Infinite values are preserved."""
    number = nan_to_null(number)
    return number if marker is None else when(number != marker, number)


def finite(number: Column, marker: float | None = MISSING_MARKER) -> Column:
    """Apply :func:`present` and also replace infinite values with null."""
    return when(F.abs(number) < math.inf, present(number, marker))
