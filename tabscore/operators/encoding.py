"""One-hot and ordinal encoding.

Levels are strings ordered by code point. One-hot flags are stored sparsely as an array of each row's active
flag names. The array stays small at any cardinality and, unlike column names, is case-sensitive (``Mr`` vs ``MR``).
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    array_intersect,
    coalesce,
    col,
    count,
    explode,
    lit,
    sort_array,
    transform,
)
from pyspark.sql.types import IntegralType

from tabscore.functions.names import column, collection_literal
from tabscore.functions.text import one_hot_name
from tabscore.operators.joins import join_lookups
from tabscore.operators.ordering import with_position
from tabscore.operators.profiling import LOW_CARDINALITY_THRESHOLD, cardinality_profile
from tabscore.operators.reshaping import to_long
from tabscore.storage import materialize

NULL_CODE = -1
# Default size limit for a fixed one-hot layout. A layout is part of a schema or model, so it must fit on one machine.
MAX_LEVELS = 30_000


def low_cardinality_columns(
    rows: DataFrame, columns: Sequence[str], limit: int = LOW_CARDINALITY_THRESHOLD
) -> list[str]:
    """Return the ``columns`` with at most ``limit`` distinct values, counting null as a value."""
    profile = cardinality_profile(rows.select(*map(column, columns)), limit)
    low_cardinality_cols = {
        row.column_name for row in profile.where("few_levels").collect()
    }
    return [name for name in columns if name in low_cardinality_cols]


def aggregate_by_levels(
    rows: DataFrame, columns: Sequence[str], *sums: Column, keep: Sequence[str] = ()
) -> DataFrame:
    """Group by ``keep`` and the levels of ``columns``, applying any aggregates in ``sums``.

    Pre-aggregating before an unpivot costs one lookup per row instead of one per row and column.
    """
    input_schema = rows.select(*map(column, dict.fromkeys(columns))).schema
    levels = [
        column(field.name)
        .cast(field.dataType if isinstance(field.dataType, IntegralType) else "string")
        .alias(name)
        for name, field in zip(dict.fromkeys(columns), input_schema, strict=True)
    ]
    keys = [*map(column, keep), *levels]
    return rows.groupBy(*keys).agg(*sums) if sums else rows.select(*keys).distinct()


def distinct_levels(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return ``(column_name, level)`` for each distinct non-null value of the columns, in a single scan."""
    levels = to_long(rows, columns, as_type="string").distinct()
    return levels.where("value IS NOT NULL").toDF("column_name", "level")


def collect_levels(
    rows: DataFrame, columns: Sequence[str], limit: int = MAX_LEVELS
) -> dict[str, list[str]]:
    """Collect each column's sorted levels. Raise instead of truncating if the total exceeds ``limit``."""
    level_rows = (
        distinct_levels(rows, columns).orderBy("column_name", "level").take(limit + 1)
        if columns
        else []
    )
    if len(level_rows) > limit:
        raise ValueError(
            f"{list(columns)} have more than {limit} levels; raise max_levels or use ordinal codes."
        )
    return {
        name: [row.level for row in level_rows if row.column_name == name]
        for name in columns
    }


def flag_names(levels: Mapping[str, Sequence[str]]) -> list[str]:
    """Return the sorted one-hot flag names for ``levels``, such as ``pclass_3``."""
    return sorted(
        f"{name}_{level}" for name, values in levels.items() for level in values
    )


def active_flag_names(columns: Sequence[str]) -> Column:
    """Return a sorted array of each row's active flag names. Null values produce no flag."""
    return sort_array(
        array_compact(array(*[one_hot_name(name, column(name)) for name in columns]))
    )


def align_flags(rows: DataFrame, flags_col: str, layout: Sequence[str]) -> DataFrame:
    """Align separately encoded rows with the one-hot ``layout`` used in training.

    ``aligned`` holds 0 or 1 for each flag in the layout, or null if the flag never occurs in ``rows``.
    ``dropped`` lists the row's flags that are not in the layout. Both are computed once per distinct flag array.
    """
    layout_array = collection_literal(list(layout), "array<string>")
    combinations = materialize(rows.select(flags_col).distinct())
    matched_df = combinations.select(
        explode(array_intersect(flags_col, layout_array))
    ).distinct()
    matched_flags = {name for (name,) in matched_df.collect()}
    masked_layout = collection_literal(
        [name if name in matched_flags else None for name in layout], "array<string>"
    )
    alignment_exprs = {
        "aligned": transform(
            masked_layout, lambda name: array_contains(flags_col, name).cast("int")
        ),
        "dropped": F.filter(
            flags_col, lambda name: ~array_contains(layout_array, name)
        ),
    }
    return join_lookups(rows, [combinations.withColumns(alignment_exprs)])


def fit_ordinal_codes(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return ``(column_name, level, code)`` with zero-based codes per column and no cardinality limit."""
    return _assign_ordinal_codes(distinct_levels(rows, columns))


def ordinal_code_counts(
    rows: DataFrame, columns: Sequence[str], keep: Sequence[str]
) -> DataFrame:
    """Count rows as ``n`` per ``keep``, ``feature`` and ordinal code ``value``, encoding after aggregation."""
    combinations = aggregate_by_levels(
        rows, columns, count("*").alias("_rows"), keep=keep
    )
    by_level = to_long(combinations, columns, [*keep, "_rows"], "string").groupBy(
        *keep, "feature", "value"
    )
    counts = materialize(by_level.agg(F.sum("_rows").alias("count")))
    level_counts = counts.withColumnsRenamed(
        {"feature": "column_name", "value": "level"}
    )
    codes = _assign_ordinal_codes(
        level_counts.select("column_name", "level").dropna().distinct()
    )
    return level_counts.join(codes, ["column_name", "level"], "left").selectExpr(
        *keep,
        "column_name AS feature",
        f"CAST(coalesce(code, {NULL_CODE}) AS double) AS value",
        "count AS n",
    )


def ordinal_encode(
    rows: DataFrame, codes: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Replace the columns with their fitted ordinal codes, encoding null and unseen levels as -1.

    A column requires a shuffle only if its own lookup is too large to broadcast.
    """
    codes_df = materialize(codes)
    indexed_cols = dict(enumerate(columns))
    keyed_df = rows.withColumns(
        {f"_level_{i}": column(name).cast("string") for i, name in indexed_cols.items()}
    )
    lookups = [
        codes_df.where(col("column_name") == name).selectExpr(
            f"level AS _level_{i}", f"code AS _code_{i}"
        )
        for i, name in indexed_cols.items()
    ]
    code_exprs = {
        name: coalesce(f"_code_{i}", lit(NULL_CODE)) for i, name in indexed_cols.items()
    }
    return (
        join_lookups(keyed_df, lookups)
        .withColumns(code_exprs)
        .select(*map(column, rows.columns))
    )


def _assign_ordinal_codes(levels: DataFrame) -> DataFrame:
    ranked_df = with_position(levels, ["level"], ["column_name"])
    return ranked_df.selectExpr(
        "column_name", "level", "CAST(position - 1 AS int) AS code"
    )
