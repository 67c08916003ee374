"""Feature ablation: measure how a fitted model performs when one of its inputs is missing.

All scenarios are scored in one pass. Each row is replicated per scenario within its task, which outputs only the
scenario id, score and label, so the number of jobs does not grow with the number of features.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import Transformer
from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, col, element_at, explode, lit, sequence, when

from tabscore.functions.names import column
from tabscore.ml.evaluation import positive_score
from tabscore.operators.binning import DEFAULT_BINS
from tabscore.operators.metrics import roc_auc
from tabscore.operators.score_tables import ks_summary, score_counts
from tabscore.storage import materialize

_SCENARIO_COLUMN = "_scenario"


def evaluate_feature_ablation(
    model: Transformer,
    df: DataFrame,
    features: Sequence[str],
    label: str,
    score: str = "probability",
    bins: int = DEFAULT_BINS,
) -> DataFrame:
    """Return ``auc``, ``ks_pct`` and ``mean_score`` for each ``feature`` with that feature set to null in every row.

    ``auc_loss``, ``ks_loss`` and ``score_shift`` compare these with the unmodified baseline. Unlabelled rows count
    only towards the mean, AUC and KS require both classes, and empty input returns no rows. The model must score
    each row independently and accept nulls.
    """
    scenario = col(_SCENARIO_COLUMN)
    keys = [_SCENARIO_COLUMN]
    replicated_df = df.withColumn(
        _SCENARIO_COLUMN, explode(sequence(lit(0), lit(len(features))))
    )
    ablated_columns = {
        name: when(scenario != scenario_id, column(name))
        for scenario_id, name in enumerate(features, start=1)
    }
    predictions_df = model.transform(replicated_df.withColumns(ablated_columns))
    scores_df = materialize(
        predictions_df.select(
            scenario,
            positive_score(predictions_df, score).alias("score"),
            column(label).alias("label"),
        )
    )
    ks_df = ks_summary(score_counts(scores_df, keys, "score", "label"), keys, bins)
    metrics_df = materialize(
        scores_df.groupBy(_SCENARIO_COLUMN)
        .agg(avg("score").alias("mean_score"))
        .join(
            roc_auc(scores_df, keys, "score", "label").select(_SCENARIO_COLUMN, "auc"),
            _SCENARIO_COLUMN,
            "left",
        )
        .join(ks_df.select(_SCENARIO_COLUMN, "ks_pct"), _SCENARIO_COLUMN, "left")
    )
    baseline = (
        metrics_df.where(scenario == 0).select("auc", "ks_pct", "mean_score").first()
        or [None] * 3
    )
    baseline_auc, baseline_ks_pct, baseline_mean_score = (
        lit(value).cast("double") for value in baseline
    )
    return metrics_df.where(scenario > 0).select(
        element_at(lit(list(features)).cast("array<string>"), scenario).alias(
            "feature"
        ),
        "auc",
        (baseline_auc - col("auc")).alias("auc_loss"),
        "ks_pct",
        (baseline_ks_pct - col("ks_pct")).alias("ks_loss"),
        "mean_score",
        (col("mean_score") - baseline_mean_score).alias("score_shift"),
    )
