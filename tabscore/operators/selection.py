"""Feature ranking and selection by statistics or feature importances.

These tables hold one row per feature of a table or model, so group sizes are bounded by the number of features.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array_position, col, count, row_number, struct

from tabscore.functions.names import column, collection_literal
from tabscore.functions.numeric import TIE_DECIMALS

# A feature is selected when its IV or KS exceeds this threshold.
MIN_SEPARATION = 0.02
# The models whose most important features are merged, in that order, and how many each contributes.
SELECTION_MODELS = ("forest", "adaboost", "extra_trees")
TOP_FEATURES = 250


def feature_rank(metric: Column, groups: Sequence[str] = ()) -> Column:
    """Rank from 1 by ``metric`` descending with nulls last, breaking ties by ``feature`` in code point order."""
    return row_number().over(
        Window.partitionBy(*groups).orderBy(metric.desc_nulls_last(), "feature")
    )


def statistic_rank(statistic: str, groups: Sequence[str] = ()) -> Column:
    """Apply :func:`feature_rank` to a computed statistic, rounded to ignore floating-point noise."""
    return feature_rank(F.round(statistic, TIE_DECIMALS), groups)


def top_features(
    features_df: DataFrame, metric: Column, n: int, groups: Sequence[str] = ()
) -> DataFrame:
    """Return the top ``n`` features per group with their ``rank``. Spark prunes rows before the shuffle."""
    return features_df.withColumn("rank", feature_rank(metric, groups)).where(
        col("rank") <= n
    )


def screen_by_ks_iv(
    stats_df: DataFrame, threshold: float = MIN_SEPARATION
) -> DataFrame:
    """Add the flags ``by_iv``, ``by_ks`` and ``selected``, which is true if either statistic exceeds the threshold."""
    flags = {
        f"by_{name}": F.round(name, TIE_DECIMALS) > threshold for name in ("iv", "ks")
    }
    return stats_df.withColumns(flags).withColumn(
        "selected", col("by_iv") | col("by_ks")
    )


def merge_feature_lists(
    ranked_df: DataFrame, models: Sequence[str], groups: Sequence[str] = ()
) -> DataFrame:
    """Concatenate the ranked lists of ``models`` in order and deduplicate, keeping each feature's first occurrence.

    ``ranked_df`` has ``model_name``, ``feature`` and ``rank``. The result has each feature's merged
    ``position``, the model and rank of its first occurrence, and the number of ``lists`` that contain it.
    """
    model_position = array_position(
        collection_literal(list(models), "array<string>"), col("model_name")
    )
    window = Window.partitionBy(*groups).orderBy("first")
    return (
        ranked_df.where(model_position > 0)
        .groupBy(*groups, "feature")
        .agg(
            F.min(struct(model_position, "rank", "model_name")).alias("first"),
            count("*").cast("int").alias("lists"),
        )
        .select(
            *groups,
            "feature",
            row_number().over(window).alias("position"),
            col("first.model_name").alias("first_model"),
            col("first.rank").alias("first_rank"),
            "lists",
        )
    )


def selected_names(selection_df: DataFrame) -> set[str]:
    """Collect the names of the features flagged as ``selected``."""
    return {
        row.feature
        for row in selection_df.where("selected").select("feature").collect()
    }


def keep_selected_features(
    df: DataFrame, passthrough_cols: Sequence[str], selection_df: DataFrame
) -> DataFrame:
    """Return ``df`` with only ``passthrough_cols`` and the selected features."""
    selected = selected_names(selection_df)
    return df.select(
        *map(column, passthrough_cols),
        *[column(name) for name in df.columns if name in selected],
    )
