"""Missing-value imputation using the mode or a group mean."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, array_compact, avg, coalesce, col, desc, when

from tabscore.operators.joins import join_lookups
from tabscore.operators.profiling import frequencies
from tabscore.operators.reshaping import replace_nans_with_null
from tabscore.storage import join_path, matching_paths, claim_output_path


@dataclass(frozen=True)
class FillValues:
    """Fitted imputation values: one table per column, containing ``fill`` and, for group means, the group key.

    The values are kept in DataFrames because the number of groups may grow with the data.
    """

    tables: Mapping[str, DataFrame]

    @classmethod
    def fit(
        cls,
        df: DataFrame,
        mode_cols: Sequence[str] = (),
        mean_keys: Mapping[str, str] | None = None,
    ) -> FillValues:
        """Compute the modes of ``mode_cols`` and the group means of the columns in ``mean_keys``.

        ``mean_keys`` maps each column to its group key. Ties for the mode resolve to the smallest value.
        """
        df = replace_nans_with_null(df)
        tables = {
            name: frequencies(df, col(name))
            .orderBy(desc("n"), "value")
            .limit(1)
            .selectExpr("value AS fill")
            for name in mode_cols
        }
        for name, key in (mean_keys or {}).items():
            tables[name] = (
                df.where(col(name).isNotNull())
                .groupBy(key)
                .agg(avg(name).alias("fill"))
            )
        return cls(tables)

    def transform(self, df: DataFrame, audit_col: str | None = None) -> DataFrame:
        """Impute missing values. A value stays null if its group key is null or has no fitted mean.

        ``audit_col`` names an optional output column listing each row's imputed columns alphabetically.
        """
        impute_cols = sorted(self.tables)
        output_cols = df.columns
        mean_cols = [name for name in impute_cols if len(self.tables[name].columns) > 1]
        lookups = [
            self.tables[name].withColumnRenamed("fill", f"_fill_{name}")
            for name in mean_cols
        ]
        df = join_lookups(replace_nans_with_null(df), lookups).withColumns(
            {
                f"_fill_{name}": self.tables[name].scalar()
                for name in impute_cols
                if name not in mean_cols
            }
        )
        exprs = {name: coalesce(name, f"_fill_{name}") for name in impute_cols}
        if audit_col:
            imputed_names = [
                when(col(name).isNull() & exprs[name].isNotNull(), name)
                for name in impute_cols
            ]
            exprs[audit_col], output_cols = array_compact(array(*imputed_names)), [
                *output_cols,
                audit_col,
            ]
        return df.withColumns(exprs).select(*output_cols)

    def save(self, location: str) -> None:
        """Write one Parquet table per column under ``location``."""
        for name, table in self.tables.items():
            table.write.mode("overwrite").parquet(
                claim_output_path(table.sparkSession, location, name)
            )

    @classmethod
    def load(cls, spark: SparkSession, location: str) -> FillValues:
        """Load fill values written by :meth:`save`."""
        paths = matching_paths(spark, join_path(location, "[^_]*"))
        if not paths:
            raise FileNotFoundError(f"No fill values are saved at {location}.")
        return cls({path.rsplit("/", 1)[1]: spark.read.parquet(path) for path in paths})
