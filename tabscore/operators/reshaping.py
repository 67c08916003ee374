"""Helpers to union, split, conform and unpivot DataFrames."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, inline, lit, struct
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DoubleType, FloatType, StructType

from tabscore.functions.missing import nan_to_null
from tabscore.functions.names import column, quoted


def union_tables(tables: Iterable[DataFrame]) -> DataFrame:
    """Union the tables by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), tables
    )


def union_with_source(tables: Mapping[str, DataFrame], source_col: str) -> DataFrame:
    """Like :func:`union_tables`, with a leading column ``source_col`` identifying each row's source table."""
    return union_tables(
        table.select(lit(source).alias(source_col), "*")
        for source, table in tables.items()
    )


def split_labelled(rows: DataFrame, label: str) -> tuple[DataFrame, DataFrame]:
    """Split into labelled rows for training and unlabelled rows for scoring, dropping ``label`` from the latter."""
    return rows.where(column(label).isNotNull()), rows.where(
        column(label).isNull()
    ).drop(label)


def replace_nans_with_null(rows: DataFrame) -> DataFrame:
    """Replace NaN with null in all float and double columns."""
    float_cols = [
        field.name
        for field in rows.schema
        if isinstance(field.dataType, (DoubleType, FloatType))
    ]
    return rows.withColumns({name: nan_to_null(column(name)) for name in float_cols})


def conform_to_schema(rows: DataFrame, schema: StructType) -> DataFrame:
    """Reorder and cast columns to match ``schema``, filling missing columns with null and dropping extra ones."""
    existing_cols = set(rows.columns)
    return rows.select(
        *[
            (column(field.name) if field.name in existing_cols else lit(None))
            .cast(field.dataType)
            .alias(field.name)
            for field in schema
        ]
    )


def to_long(
    rows: DataFrame,
    features: Sequence[str],
    keep: Sequence[str] = (),
    as_type: str = "double",
) -> DataFrame:
    """Unpivot ``features`` into ``feature`` and ``value`` columns, retaining nulls and the ``keep`` columns.

    In long format, a single aggregation handles any number of features.
    """
    id_cols = [quoted(name) for name in keep]
    feature_cols = [quoted(name) for name in features]
    cast_df = rows.selectExpr(
        *id_cols, *[f"CAST({name} AS {as_type}) AS {name}" for name in feature_cols]
    )
    return cast_df.unpivot(id_cols, feature_cols, "feature", "value")


def explode_named(values: Mapping[str, Column], key_col: str, value_col: str) -> Column:
    """Explode ``values`` into one row per entry, with columns ``key_col`` and ``value_col``."""
    return inline(
        array(
            *[
                struct(lit(key).alias(key_col), expr.alias(value_col))
                for key, expr in values.items()
            ]
        )
    )


def create_small_table(
    spark: SparkSession, rows: Iterable[Sequence], schema: str | StructType
) -> DataFrame:
    """Create a single-partition DataFrame of fitted state or results, using Arrow to avoid Python worker tasks."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    ).coalesce(1)
