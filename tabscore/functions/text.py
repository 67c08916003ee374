"""Feature extraction from free text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_size,
    coalesce,
    concat,
    lit,
    nullif,
    regexp_extract,
    split,
    when,
)

# A run of ASCII letters followed by a period. Matching only from the start of a run, without
# backtracking, keeps the search linear on very long names.
TITLE_PATTERN = r"(?<![A-Za-z])([A-Za-z]++)\."
# A room code such as C85: letters followed by digits.
CODE_PATTERN = r"\A([A-Za-z]++)([0-9]++)"
# Sentinel for the numeric part of an unparseable code and for the length of a null code list.
UNKNOWN_CODE = 9999


def title_of(name: Column | str) -> Column:
    """Extract the first abbreviation in a name, such as ``Mrs`` in ``Doe, Mrs. Ann``, or null if there is none."""
    return nullif(regexp_extract(name, TITLE_PATTERN, 1), lit(""))


def cross_categories(*categories: Column) -> Column:
    """Concatenate categories into a feature cross, such as ``male3``. Return null if any input is null."""
    return concat(*[category.cast("string") for category in categories])


def one_hot_name(name: str, level: Column) -> Column:
    """Return the one-hot feature name for ``level``, such as ``pclass_3``, or null if ``level`` is null."""
    return cross_categories(lit(f"{name}_"), level)


def code_letters(codes: Column) -> Column:
    """Extract the first code's letters, or an empty string if the list is null or does not start with a code."""
    return coalesce(regexp_extract(codes, CODE_PATTERN, 1), lit(""))


def code_number(codes: Column) -> Column:
    """Extract the first code's digits as a string: empty for a null list, ``9999`` if unparseable."""
    digits = nullif(regexp_extract(codes, CODE_PATTERN, 2), lit(""))
    return when(codes.isNull(), "").otherwise(coalesce(digits, lit(str(UNKNOWN_CODE))))


def code_count(codes: Column) -> Column:
    """Count the tokens delimited by single spaces, including empty ones. Return 9999 for a null list."""
    return coalesce(array_size(split(codes, " ")), lit(UNKNOWN_CODE))
