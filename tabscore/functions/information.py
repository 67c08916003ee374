"""Per-bin terms of the scorecard statistics.

``p`` and ``q`` are the fractions of all positives and all negatives, respectively, that fall in a bin.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import log, when

from tabscore.functions.numeric import EXACT_INTEGER_TYPE


def weight_of_evidence(p: Column, q: Column) -> Column:
    """Compute ``ln(p / q)``: 0 with no positives, infinity with no negatives, null if either input is null."""
    is_defined = p.isNotNull() & q.isNotNull()
    return when(
        is_defined, when(p == 0, 0.0).when(q == 0, math.inf).otherwise(log(p / q))
    )


def score_information_value(p: Column, q: Column) -> Column:
    """Compute a score bin's information value, which is infinite if the bin contains only positives."""
    return F.abs((p - q) * weight_of_evidence(p, q))


def feature_information_value(p: Column, q: Column) -> Column:
    """Compute a feature bin's information value. Single-class bins contribute 0 to keep sums finite."""
    return when((p > 0) & (q > 0), (p - q) * log(p / q)).otherwise(0.0)


def psi_term(expected: Column, actual: Column) -> Column:
    """Compute a bin's unsmoothed population stability index term, which is infinite if ``actual`` is 0."""
    return when(actual == 0, math.inf).otherwise(
        (expected - actual) * log(expected / actual)
    )


def scaled_ks_gap(
    cum_positives: Column, cum_negatives: Column, positives: Column, negatives: Column
) -> Column:
    """Compute the KS gap at a cutoff, scaled to an integer by ``positives * negatives`` so ties are exact."""
    return F.abs(
        cum_positives.cast(EXACT_INTEGER_TYPE) * negatives
        - cum_negatives.cast(EXACT_INTEGER_TYPE) * positives
    )
