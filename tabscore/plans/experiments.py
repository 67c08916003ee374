"""Jobs that analyse the logs of earlier experiments.

Log rows with the same key are exact duplicates, so ``distinct`` is enough to deduplicate them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tabscore.functions.missing import nan_to_null
from tabscore.operators import experiments, selection
from tabscore.sources.tables import DataLocation, read_table


def cv_summary(spark: SparkSession, data: DataLocation) -> DataFrame:
    """Summarise cross-validation scores and flag the best candidate in each hyperparameter search."""
    return experiments.summarise_candidates(
        read_table(spark, data, "fold_scores").distinct(), ["search_id"]
    )


def early_stop_rounds(
    spark: SparkSession, data: DataLocation, patience: int = experiments.PATIENCE
) -> DataFrame:
    """Apply early stopping to logged validation curves to find each run's best tree count."""
    return experiments.early_stop(
        read_table(spark, data, "round_scores").distinct(), "run_id", "auc", patience
    )


def sweep_stop_point(spark: SparkSession, data: DataLocation) -> DataFrame:
    """Find where each parameter sweep should have stopped, and its best run up to that point."""
    runs_df = read_table(spark, data, "run_log").select(
        "sweep_id", "run_id", "finished_at", "train_acc", "test_acc"
    )
    return experiments.sweep_stops(runs_df.distinct())


def top_features_union(
    spark: SparkSession, data: DataLocation, top: int = selection.TOP_FEATURES
) -> DataFrame:
    """Merge three models' top features into one ordered, deduplicated list per selection run."""
    importances_df = read_table(spark, data, "importance_log").distinct()
    ranked_df = selection.top_features(
        importances_df, nan_to_null("importance"), top, ["selection_id", "model_name"]
    )
    return selection.merge_feature_lists(
        ranked_df, selection.SELECTION_MODELS, ["selection_id"]
    )
