"""One-hot encoding for columns of any cardinality. The vocabulary is joined, never collected to the driver."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    array_remove,
    array_repeat,
    col,
    count,
    count_if,
    from_json,
    lit,
    struct,
    to_json,
)
from pyspark.sql.types import StructField, StructType

from tabscore.functions.names import column, collection_literal
from tabscore.operators.encoding import NULL_CODE, ordinal_encode
from tabscore.operators.ordering import with_position
from tabscore.operators.reshaping import to_long
from tabscore.storage import materialize

# MLlib vector indices are 32-bit integers.
_MAX_VECTOR_SIZE = 2**31 - 1


@dataclass(frozen=True)
class Vocabulary:
    """The ``size`` levels of ``columns``, stored as a lookup ``table`` of ``column_name``, ``level`` and ``position``.

    Positions are 0-based vector indices, sorted by column in the given order and then by level in code point order.
    """

    table: DataFrame
    columns: tuple[str, ...]
    size: int

    @classmethod
    def fit(cls, df: DataFrame, columns: Sequence[str], label: str) -> Vocabulary:
        """Index every non-null value, regardless of frequency, and count its labelled rows ``n`` and ``positives``."""
        counts = (
            to_long(
                df.withColumn("_label", column(label)), columns, ["_label"], "string"
            )
            .where("value IS NOT NULL")
            .groupBy(col("feature").alias("column_name"), col("value").alias("level"))
            .agg(
                count("_label").alias("n"),
                count_if(col("_label") == 1).alias("positives"),
            )
            .withColumn(
                "_column",
                array_position(
                    collection_literal(list(columns), "array<string>"),
                    col("column_name"),
                ),
            )
        )
        indexed_df = with_position(counts, ["_column", "level"])
        table = materialize(
            indexed_df.selectExpr(
                "column_name", "level", "position - 1 AS position", "n", "positives"
            )
        )
        if (size := table.count()) > _MAX_VECTOR_SIZE:
            raise ValueError(
                f"{list(columns)} have {size} levels, more than a vector can hold."
            )
        return cls(table, tuple(columns), size)

    def level_counts(self) -> list[int]:
        """Return the number of levels in each column."""
        counts = dict(self.table.groupBy("column_name").count().collect())
        return [counts.get(name, 0) for name in self.columns]

    def encode(self, df: DataFrame, output_col: str = "features") -> DataFrame:
        """Add a sparse one-hot vector column. Null and unseen values are encoded as all zeros."""
        codes = self.table.selectExpr(
            "column_name", "level", "CAST(position AS int) AS code"
        )
        staged_df = df.select(struct("*").alias("_row"), *map(column, self.columns))
        encoded_df = ordinal_encode(staged_df, codes, self.columns)
        indices = array_remove(array(*map(column, self.columns)), NULL_CODE)
        return encoded_df.select(
            "_row.*", _flag_vector(indices, max(self.size, 1)).alias(output_col)
        )


def _flag_vector(indices: Column, size: int) -> Column:
    """Build a sparse vector with ones at ascending ``indices``. Parsing JSON is the only way to do this in the JVM."""
    ones = array_repeat(lit(1.0), F.size(indices)).alias("values")
    vector_struct = struct(
        lit(0).alias("type"), lit(size).alias("size"), indices.alias("indices"), ones
    )
    parsed = from_json(
        to_json(struct(vector_struct.alias("vector"))),
        StructType([StructField("vector", VectorUDT())]),
    )
    return parsed["vector"]
