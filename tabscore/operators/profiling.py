"""Profiling of missing values, cardinality and label rates. Each profile covers all its columns in one scan."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, count, expr, get, posexplode
from pyspark.sql.types import DoubleType, FloatType, StructField

from tabscore.functions.names import column, collection_literal, quoted
from tabscore.operators.reshaping import explode_named, create_small_table, union_tables

# Columns with at most this many distinct values, including null, are suitable for one-hot encoding.
LOW_CARDINALITY_THRESHOLD = 8


def missing_profile(df: DataFrame) -> DataFrame:
    """Return the count and fraction of null or NaN values for each column that has any."""
    agg_exprs = {
        field.name: f"struct(count(*) AS row_count, count(*) - count({_nan_to_null_sql(field)}) AS missing)"
        for field in df.schema
    }
    return (
        _aggregate_per_column(df, agg_exprs)
        .where("missing > 0")
        .selectExpr("*", "missing / row_count AS missing_share")
    )


def missingness_rates(df: DataFrame, columns: Sequence[str], label: str) -> DataFrame:
    """Return the labelled row count and mean label for each column, split by whether its value is missing."""
    label_sql = quoted(label)

    def build_agg_expr(value_sql: str) -> str:
        return f"""struct(
            count(*) - count({value_sql}) AS missing_rows,
            count({value_sql}) AS present_rows,
            avg(if({value_sql} IS NULL, {label_sql}, NULL)) AS missing_rate,
            avg(if({value_sql} IS NULL, NULL, {label_sql})) AS present_rate)"""

    agg_exprs = {
        name: build_agg_expr(_nan_to_null_sql(df.schema[name])) for name in columns
    }
    return _aggregate_per_column(df.where(column(label).isNotNull()), agg_exprs)


def cardinality_profile(
    df: DataFrame, low_cardinality_threshold: int = LOW_CARDINALITY_THRESHOLD
) -> DataFrame:
    """Return each column's exact distinct count, with flags for missing values and low cardinality.

    Values are shuffled by value across the cluster. Unpivoting into one column per data type preserves their types.
    """
    data_types = list(dict.fromkeys(field.dataType for field in df.schema))
    stack_rows = [
        ", ".join(
            [
                str(col_index),
                *(
                    _nan_to_null_sql(field) if field.dataType == dtype else "NULL"
                    for dtype in data_types
                ),
            ]
        )
        for col_index, field in enumerate(df.schema)
    ]
    value_cols = [f"slot_{index}" for index in range(len(data_types))]
    distinct_df = (
        df.selectExpr(
            f"stack({len(stack_rows)}, {', '.join(stack_rows)}) AS (place, {', '.join(value_cols)})"
        )
        .distinct()
        .selectExpr(
            "place",
            " AND ".join(f"{name} IS NULL" for name in value_cols) + " AS is_missing",
        )
    )
    all_columns_df = create_small_table(
        df.sparkSession,
        [[col_index] for col_index in range(len(stack_rows))],
        "place int",
    )
    return (
        union_tables([distinct_df, all_columns_df])
        .groupBy("place")
        .agg(
            expr("count_if(NOT is_missing) AS distinct_values"),
            expr("count_if(is_missing) > 0 AS has_missing"),
            expr(f"count(is_missing) <= {low_cardinality_threshold} AS few_levels"),
        )
        .select(
            _column_name(df.columns), "distinct_values", "has_missing", "few_levels"
        )
    )


def approximate_cardinality(df: DataFrame, precision: int = 15) -> DataFrame:
    """Return each column's non-missing count and a HyperLogLog estimate of its distinct count.

    The standard error is ``1.04 / sqrt(2 ** precision)``, or 0.6% by default.
    """

    def build_agg_expr(value_sql: str) -> str:
        sketch = f"hll_sketch_agg(if({value_sql} IS NULL, NULL, xxhash64({value_sql})), {precision})"
        return f"struct(count({value_sql}) AS present, hll_sketch_estimate({sketch}) AS distinct_estimate)"

    return _aggregate_per_column(
        df, {field.name: build_agg_expr(_nan_to_null_sql(field)) for field in df.schema}
    )


def label_rates(
    df: DataFrame, breakdowns: Mapping[str, Column], label: str
) -> DataFrame:
    """Return the labelled row count ``n``, ``positives`` and positive ``rate`` per breakdown and non-null level."""
    levels = explode_named(
        {name: level.cast("string") for name, level in breakdowns.items()},
        "breakdown",
        "level",
    )
    return (
        df.select(column(label).alias("_label"), levels)
        .where("_label IS NOT NULL AND level IS NOT NULL")
        .groupBy("breakdown", "level")
        .agg(
            count("*").alias("n"),
            F.sum("_label").alias("positives"),
            avg("_label").alias("rate"),
        )
    )


def label_counts(
    df: DataFrame, breakdowns: Mapping[str, Column], label: str
) -> DataFrame:
    """Return the row count ``n`` and its ``share`` of the level per breakdown, level and observed 0/1 label."""
    unpivot_expr = (
        f"stack(2, 1, positives, 0, n - positives) AS ({quoted(label)}, label_rows)"
    )
    return (
        label_rates(df, breakdowns, label)
        .selectExpr("breakdown", "level", "n", unpivot_expr)
        .where("label_rows > 0")
        .selectExpr(
            "breakdown",
            "level",
            quoted(label),
            "label_rows AS n",
            "label_rows / n AS share",
        )
    )


def frequencies(df: DataFrame, value: Column) -> DataFrame:
    """Return the row count ``n`` for each non-null ``value``."""
    return df.groupBy(value.alias("value")).agg(count(value).alias("n")).where("n > 0")


def _nan_to_null_sql(field: StructField) -> str:
    """Return a SQL expression for the column with NaN replaced by null."""
    name = quoted(field.name)
    return (
        f"if(isnan({name}), NULL, {name})"
        if isinstance(field.dataType, (DoubleType, FloatType))
        else name
    )


def _column_name(names: Sequence[str]) -> Column:
    return get(collection_literal(list(names), "array<string>"), "place").alias(
        "column_name"
    )


def _aggregate_per_column(df: DataFrame, agg_exprs: Mapping[str, str]) -> DataFrame:
    """Aggregate one struct per column in a single pass, and return one row for each."""
    return (
        df.selectExpr(f"array({', '.join(agg_exprs.values())}) AS measures")
        .select(posexplode("measures").alias("place", "measure"))
        .select(_column_name(list(agg_exprs)), "measure.*")
    )
