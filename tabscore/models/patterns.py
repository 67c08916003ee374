"""Aggregate rows into patterns: distinct combinations of feature codes and their counts.

Rows with identical codes are indistinguishable to a tree, so training needs only their row count and
target sum. Duplicate rows collapse into a single pattern, and the number of patterns levels off as a
table grows.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, field, replace
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, coalesce, count, lit

from tabscore.functions.names import column
from tabscore.models.features import FeatureSpace
from tabscore.operators.joins import with_result_per_key
from tabscore.storage import is_large, materialize
from tabscore.workers import ship_library


class Split(NamedTuple):
    """SQL predicates that select the training and test rows for one model."""

    train: str = "true"
    test: str = "false"


def fold_splits(folds: int, condition: str = "true") -> list[Split]:
    """Return one split per value of the ``fold`` column, testing on that fold and training on the others."""
    return [
        Split(f"({condition}) AND fold <> {fold}", f"({condition}) AND fold = {fold}")
        for fold in range(folds)
    ]


@dataclass(frozen=True)
class Patterns:
    """Encoded ``rows`` and their aggregated ``counts``, grouped by ``codes`` and ``keys``.

    ``counts`` holds the row count ``n``, the sum of ``target`` (``total``) and its sum of squares (``squares``).
    ``layouts`` caches the blocks built by earlier fits, keyed by splits, for any feature space with the same codes.
    """

    rows: DataFrame
    counts: DataFrame
    space: FeatureSpace
    target: str
    keys: tuple[str, ...]
    layouts: dict = field(default_factory=dict, compare=False, repr=False)

    @classmethod
    def of(
        cls, rows: DataFrame, space: FeatureSpace, target: str, keys: Sequence[str] = ()
    ) -> Patterns:
        """Encode and aggregate ``rows``. ``keys`` are the columns that splits may reference, such as the fold."""
        return cls.of_coded(
            rows.withColumn("codes", space.codes()), space, target, keys
        )

    @classmethod
    def of_coded(
        cls,
        encoded_df: DataFrame,
        space: FeatureSpace,
        target: str,
        keys: Sequence[str] = (),
    ) -> Patterns:
        """Like :meth:`of`, but reuse the existing ``codes`` column."""
        ship_library(encoded_df.sparkSession)
        value = coalesce(column(target).cast("double"), lit(0.0))
        aggs = (
            count("*").alias("n"),
            F.sum(value).alias("total"),
            F.sum(value * value).alias("squares"),
        )
        return cls(
            encoded_df,
            materialize(encoded_df.groupBy("codes", *keys).agg(*aggs)),
            space,
            target,
            tuple(keys),
        )

    @property
    def spark(self) -> SparkSession:
        return self.rows.sparkSession

    def with_space(self, space: FeatureSpace) -> Patterns:
        """Return a copy using ``space``, which may add leaf flags or select features but must have the same codes."""
        return replace(self, space=space)

    def with_result(self, rows: DataFrame, name: str, expr: Column) -> DataFrame:
        """Add ``expr``, which must depend only on ``codes``, to a subset of the rows. Large tables use a lookup."""
        if is_large(self.rows):
            return with_result_per_key(rows, self.counts.select("codes"), name, expr)
        return rows.withColumn(name, expr)

    def tally(self, conditions: Sequence[str]) -> DataFrame:
        """Return ``codes`` with ``n`` and ``total`` arrays, one element per condition, for patterns matching any."""
        # Without keys, counts already has one row per pattern, so no aggregation is needed.
        agg_func = "sum" if self.keys else ""

        def sum_per_condition(name: str) -> Column:
            sums = ", ".join(
                f"{agg_func}(if({condition}, {name}, 0))" for condition in conditions
            )
            return F.expr(f"array({sums}) AS {name}")

        matched_df = self.counts.where(
            " OR ".join(f"({condition})" for condition in conditions)
        )
        arrays = sum_per_condition("n"), sum_per_condition("total")
        return (
            matched_df.groupBy("codes").agg(*arrays)
            if self.keys
            else matched_df.select("codes", *arrays)
        )


def to_code_matrix(
    codes: pa.Array | pa.ChunkedArray, space: FeatureSpace
) -> np.ndarray:
    """Convert an Arrow column of field codes to a matrix and append the leaf columns."""
    lists = codes.combine_chunks() if isinstance(codes, pa.ChunkedArray) else codes
    return space.expand(
        lists.flatten().to_numpy().reshape(len(lists), len(space.fields))
    )


def to_list_array(matrix: np.ndarray) -> pa.Array:
    """Convert a matrix to an Arrow list array with one list per row."""
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(offsets, matrix.reshape(-1))


def apply_to_codes(
    space: FeatureSpace, func: Callable[[np.ndarray], np.ndarray], data_type: str
) -> Column:
    """Apply ``func`` to batches of ``codes`` in an Arrow UDF. A 2D result produces an array column."""
    ship_library(SparkSession.active())

    def process_batch(codes: pa.Array) -> pa.Array:
        result = func(to_code_matrix(codes, space))
        return pa.array(result) if result.ndim == 1 else to_list_array(result)

    return arrow_udf(process_batch, data_type)("codes")
