"""Standardisation of numeric columns using the training data's mean and population standard deviation."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, lit, stddev_pop, struct, when

from tabscore.functions.missing import nan_to_null
from tabscore.functions.names import column
from tabscore.operators.reshaping import create_small_table
from tabscore.storage import join_path, claim_output_path

_TABLE = "scaler"
_SCHEMA = "column_name string, mean double, deviation double"


@dataclass(frozen=True)
class Scaler:
    """A standard scaler that stores each column's ``(mean, stddev)``.

    Unlike MLlib's scaler, it ignores missing values and divides by the population stddev, or by 1 if that is 0.
    """

    moments: Mapping[str, tuple[float | None, float]]

    @classmethod
    def fit(cls, df: DataFrame, columns: Sequence[str]) -> Scaler:
        """Compute the mean and standard deviation of all ``columns`` in one scan."""

        def aggregate_moments(value: Column) -> Column:
            # Floating-point error from merging partial aggregates can give a constant column a non-zero stddev.
            return struct(
                avg(value), when(F.min(value) < F.max(value), stddev_pop(value))
            )

        stats = df.agg(
            *[
                aggregate_moments(nan_to_null(column(name).cast("double")))
                for name in columns
            ]
        ).first()
        return cls(
            {
                name: (mean, stddev or 1.0)
                for name, (mean, stddev) in zip(columns, stats, strict=True)
            }
        )

    def z_score(self, name: str) -> Column:
        """Return the standardised column; null if the value is missing or the column had no training values."""
        mean, stddev = self.moments[name]
        return (nan_to_null(column(name).cast("double")) - lit(mean)) / stddev

    def transform(self, df: DataFrame, prefix: str = "z_") -> DataFrame:
        """Add every standardised column under a prefixed name."""
        return df.withColumns(
            {prefix + name: self.z_score(name) for name in self.moments}
        )

    def save(self, spark: SparkSession, directory: str) -> None:
        """Write the means and standard deviations to the ``scaler`` table in ``directory``."""
        rows = [(name, *moments) for name, moments in self.moments.items()]
        create_small_table(spark, rows, _SCHEMA).write.mode("overwrite").parquet(
            claim_output_path(spark, directory, _TABLE)
        )

    @classmethod
    def load(cls, spark: SparkSession, directory: str) -> Scaler:
        """Load a scaler written by :meth:`save`."""
        rows = (
            spark.read.schema(_SCHEMA).parquet(join_path(directory, _TABLE)).collect()
        )
        return cls({name: (mean, stddev) for name, mean, stddev in sorted(rows)})
