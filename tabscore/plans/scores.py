"""Jobs that evaluate, ensemble and monitor logged model scores."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import asdict, dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit, trunc, when

from tabscore.functions.names import column
from tabscore.functions.numeric import to_class
from tabscore.operators import metrics, score_tables, stability
from tabscore.operators.binning import DEFAULT_BINS, apply_bins
from tabscore.operators.blending import soft_vote
from tabscore.operators.joins import join_summary, latest_per_key
from tabscore.plans.passengers import ID, LABEL
from tabscore.sources.sinks import write_reports
from tabscore.sources.tables import DataLocation, read_table
from tabscore.storage import materialize, output_folder

MODEL = ("model_name",)
# The default cutoff, and the stricter one used to evaluate the categorical boosting jobs.
STANDARD_CUTOFFS = (0.5, 0.62)
SECOND_HALF_YEAR = "2024-07-01"
RECENCY_COLUMNS = ("scored_at", "score_id")

HAS_SCORE = "score IS NOT NULL AND NOT isnan(score)"


@dataclass(frozen=True)
class ScoreSource:
    """The name and column mapping of a score table.

    Without ``model_name``, all scores belong to a single model. Without ``score_id``, rows are not deduplicated.
    """

    table: str = "score_log"
    score: str = "score"
    label: str = "label"
    scored_at: str = "scored_at"
    model_name: str | None = "model_name"
    score_id: str | None = "score_id"

    def read(self, spark: SparkSession, data: DataLocation, needed: str) -> DataFrame:
        """Read the id, model, score and ``needed`` columns, aliased to their default names.

        Drops rows with a missing score or a null in ``needed``, and deduplicates if ``score_id`` is set.
        """
        column_map = {
            alias: name
            for alias, name in asdict(self).items()
            if alias in ("score_id", *MODEL, "score", needed)
        }
        log = read_table(spark, data, self.table).select(
            *[
                (column(name) if name else lit(self.table)).alias(alias)
                for alias, name in column_map.items()
            ]
        )
        non_null_df = log.where(col(needed).isNotNull())
        return (
            deduplicate_scores(non_null_df, needed)
            if self.score_id
            else non_null_df.where(HAS_SCORE)
        )


def deduplicate_scores(log: DataFrame, *columns: str) -> DataFrame:
    """Drop missing scores and duplicate rows, keeping the id, model, score and ``columns``.

    Rows with the same id are exact duplicates, so the other columns are pruned first to reduce shuffle size.
    """
    return log.where(HAS_SCORE).select("score_id", *MODEL, "score", *columns).distinct()


def scored_before(day: str) -> Column:
    """Return a predicate for rows scored before the given ISO date."""
    return col("scored_at") < lit(day).cast("timestamp_ntz")


def score_ks_table(
    spark: SparkSession,
    data: DataLocation,
    source: ScoreSource = ScoreSource(),
    bins: int = DEFAULT_BINS,
) -> DataFrame:
    """Build each model's table of score bins with KS, weight of evidence and information value."""
    return score_tables.ks_table(
        _counts(source.read(spark, data, "label"), MODEL), MODEL, bins
    )


def ks_report(
    spark: SparkSession, data: DataLocation, output_dir: str | None = None
) -> DataFrame:
    """Write each model's decile table as a tab-separated text report, and return the lines read back from the output."""
    lines = score_tables.ks_report_lines(score_ks_table(spark, data), MODEL)
    return write_reports(
        lines, output_folder(spark, output_dir, "ks_report"), "ks_reports", "model_name"
    )


def ks_threshold(spark: SparkSession, data: DataLocation) -> DataFrame:
    """Select the cutoff that maximizes KS for each model, and compute accuracy at that cutoff."""
    cutoffs = score_tables.ks_cutoffs(
        _counts(_labelled_scores(spark, data), MODEL), MODEL
    )
    return cutoffs.select(*MODEL, "n", "bin", "ks_pct", "cutoff", "accuracy")


def segment_ks(
    spark: SparkSession, data: DataLocation, segments: Sequence[str] = ("sex", "pclass")
) -> DataFrame:
    """Compute the KS statistic for each model and passenger segment."""
    passenger_segments = (
        read_table(spark, data, "passengers_train").select(ID, *segments).dropna()
    )
    group_cols = [*MODEL, *segments]
    scores = materialize(_labelled_scores(spark, data, ID))
    passenger_summary = (
        scores.groupBy(ID)
        .agg(count("*").alias("scores"))
        .join(passenger_segments, ID, "left")
    )
    segmented_scores = join_summary(
        scores, passenger_summary, ID, "scores", ["score_id"]
    ).dropna(subset=list(segments))
    summary = score_tables.ks_summary(_counts(segmented_scores, group_cols), group_cols)
    return summary.select(*group_cols, "n", "positives", "bins", "ks_pct")


def best_fold_from_scores(spark: SparkSession, data: DataLocation) -> DataFrame:
    """Compare each model's validation folds, and pick the best by accuracy and by KS."""
    validation_scores = _labelled_scores(spark, data, "fold").where("fold IS NOT NULL")
    return score_tables.compare_folds(
        _counts(validation_scores, [*MODEL, "fold"]), MODEL, "fold"
    )


def score_accuracy(
    spark: SparkSession, data: DataLocation, cutoffs: Sequence[float] = STANDARD_CUTOFFS
) -> DataFrame:
    """Compute each model's classification accuracy at each cutoff."""
    return metrics.accuracy(
        _labelled_scores(spark, data), MODEL, "score", "label", cutoffs
    )


def roc_auc(spark: SparkSession, data: DataLocation) -> DataFrame:
    """Compute each model's exact area under the ROC curve."""
    return metrics.roc_auc(_labelled_scores(spark, data), MODEL, "score", "label")


def approx_roc_auc(
    spark: SparkSession, data: DataLocation, max_error: float = 0.005
) -> DataFrame:
    """Estimate each model's monthly AUC within a guaranteed error bound, without ranking the scores."""
    monthly_scores = _labelled_scores(spark, data, "scored_at").withColumn(
        "month", trunc("scored_at", "month")
    )
    return metrics.approximate_roc_auc(
        monthly_scores, [*MODEL, "month"], "score", "label", max_error
    )


def apply_score_bins(
    spark: SparkSession, data: DataLocation, baseline_end: str = SECOND_HALF_YEAR
) -> DataFrame:
    """Fit each model's score deciles on a baseline period, and assign every score to a bin."""
    scores = deduplicate_scores(read_table(spark, data, "score_log"), "scored_at")
    baseline = stability.fit_baseline(
        scores.where(scored_before(baseline_end)), MODEL, "score"
    )
    period = when(scored_before(baseline_end), "baseline").otherwise("later")
    return apply_bins(scores, baseline, MODEL, "score").select(
        "score_id", *MODEL, period.alias("period"), "bin"
    )


def score_psi(
    spark: SparkSession,
    data: DataLocation,
    baseline_end: str = SECOND_HALF_YEAR,
    source: ScoreSource = ScoreSource(),
    bins: int = DEFAULT_BINS,
) -> DataFrame:
    """Measure each model's score drift after a baseline period using the population stability index (PSI)."""
    scores = source.read(spark, data, "scored_at")
    in_baseline = scored_before(baseline_end)
    return stability.population_stability(
        scores.where(in_baseline), scores.where(~in_baseline), MODEL, "score", bins
    )


def soft_vote_scores(spark: SparkSession, data: DataLocation) -> DataFrame:
    """Combine the five ensemble members' latest probabilities for each passenger by soft voting."""
    latest_scores = latest_per_key(
        read_table(spark, data, "score_log").where(HAS_SCORE),
        [ID, *MODEL],
        RECENCY_COLUMNS,
    )
    return soft_vote(latest_scores, ID, "model_name", "score")


def attach_scores(
    spark: SparkSession, data: DataLocation, model: str = "boosting"
) -> DataFrame:
    """Left join each training passenger to the model's latest score, and add the predicted class."""
    model_scores = (
        read_table(spark, data, "score_log")
        .where(HAS_SCORE)
        .where(col("model_name") == model)
    )
    latest_scores = latest_per_key(model_scores, [ID], RECENCY_COLUMNS).select(
        ID, "score_id", "score"
    )
    passengers_df = read_table(spark, data, "passengers_train").select(
        ID, "name", LABEL
    )
    return passengers_df.join(latest_scores, ID, "left").withColumn(
        "predicted", to_class(col("score"))
    )


def _labelled_scores(
    spark: SparkSession, data: DataLocation, *columns: str
) -> DataFrame:
    return deduplicate_scores(
        read_table(spark, data, "score_log").where("label IS NOT NULL"),
        "label",
        *columns,
    )


def _counts(scores: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    return score_tables.score_counts(scores, group_cols, "score", "label")
