"""Jobs that compute feature statistics, rank and select features, and monitor feature drift."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import add_months, col, count, lit, trunc, when

from tabscore.functions.formatting import fixed, interval_label
from tabscore.functions.names import column
from tabscore.functions.numeric import TIE_DECIMALS
from tabscore.operators import correlation, feature_tables, selection, stability
from tabscore.operators.binning import DEFAULT_BINS
from tabscore.operators.encoding import ordinal_code_counts
from tabscore.operators.reshaping import union_tables, union_with_source, to_long
from tabscore.operators.splitting import training_condition
from tabscore.plans import passengers
from tabscore.plans.passengers import LABEL
from tabscore.session import map_concurrently, run_concurrently
from tabscore.sources.sinks import write_sorted_csv, write_table
from tabscore.sources.tables import CASE_FEATURES, DataLocation, read_table
from tabscore.storage import materialize, output_folder

TEXT_COLUMNS = ("sex", "embarked", "cabin", "ticket")


def feature_bins_numeric(
    spark: SparkSession,
    data: DataLocation,
    table: str = "feature_matrix",
    features: Sequence[str] = CASE_FEATURES,
    label: str = "label",
    positive: object = 1,
    bins: int = DEFAULT_BINS,
) -> DataFrame:
    """Compute counts, KS and IV per equal-frequency bin of each numeric feature, with a bin for missing values."""
    labelled_df = read_table(spark, data, table).where(column(label).isNotNull())
    return feature_tables.numeric_bins(
        feature_tables.numeric_counts(labelled_df, features, label, positive), bins=bins
    )


def feature_ks_iv(
    spark: SparkSession,
    data: DataLocation,
    table: str = "feature_matrix",
    features: Sequence[str] = CASE_FEATURES,
    label: str = "label",
    positive: object = 1,
    bins: int = DEFAULT_BINS,
) -> DataFrame:
    """Compute IV and KS to measure how well each numeric feature separates the classes."""
    return feature_tables.ks_iv(
        feature_bins_numeric(spark, data, table, features, label, positive, bins)
    )


def approx_feature_ks_iv(spark: SparkSession, data: DataLocation) -> DataFrame:
    """Estimate IV and KS for the case features using approximate deciles, without sorting their values."""
    return feature_tables.approximate_ks_iv(
        _labelled_cases(spark, data), CASE_FEATURES, "label"
    )


def feature_bins_discrete(spark: SparkSession, data: DataLocation) -> DataFrame:
    """Compute class counts, KS and IV for each value of the passenger string columns, including ``ticket``."""
    counts = feature_tables.level_counts(
        passengers.labelled_passengers(spark, data), TEXT_COLUMNS, LABEL
    )
    return feature_tables.discrete_bins(counts).drop("is_missing")


def select_by_ks_iv(
    spark: SparkSession,
    data: DataLocation,
    output_dir: str | None = None,
    threshold: float = selection.MIN_SEPARATION,
) -> DataFrame:
    """Select and write the case features whose IV or KS exceeds ``threshold`` on the training split (first 80%)."""
    cases = _labelled_cases(spark, data)
    statistics = feature_tables.ks_iv(
        _case_bins(cases.where(training_condition(cases, [col("case_id")])))
    )
    selection_df = materialize(
        selection.screen_by_ks_iv(statistics.drop("bins"), threshold)
    )
    pruned_df = selection.keep_selected_features(
        read_table(spark, data, "feature_matrix"), ["case_id", "label"], selection_df
    )
    write_table(
        pruned_df,
        output_folder(spark, output_dir, "select_by_ks_iv"),
        "selected_features",
    )
    return selection_df


def label_correlation(
    spark: SparkSession, data: DataLocation, top: int = 25
) -> DataFrame:
    """Return the ``top`` case features by absolute correlation with the label."""
    correlations = correlation.label_correlations(
        read_table(spark, data, "feature_matrix"), CASE_FEATURES, "label"
    )
    return selection.top_features(
        correlations, F.round(F.abs("correlation"), TIE_DECIMALS), top
    )


def feature_correlations(spark: SparkSession, data: DataLocation) -> DataFrame:
    """Compute pairwise correlations to find redundant case features, using rows where both values are present."""
    return correlation.correlation_matrix(
        read_table(spark, data, "feature_matrix"), CASE_FEATURES
    )


def feature_psi_monthly(spark: SparkSession, data: DataLocation) -> DataFrame:
    """Compute the monthly PSI of each case feature, using the first month as the baseline."""
    cases = read_table(spark, data, "feature_matrix")
    (second_month,) = cases.agg(
        add_months(trunc(F.min("observed_at"), "month"), 1)
    ).first()
    in_baseline = col("observed_at") < lit(second_month).cast("timestamp_ntz")
    baseline = stability.fit_baseline(
        to_long(cases.where(in_baseline), CASE_FEATURES), ["feature"], "value"
    )
    post_baseline_df = cases.where(~in_baseline).withColumn(
        "month", trunc("observed_at", "month")
    )
    sample = to_long(post_baseline_df, CASE_FEATURES, ["month"])
    return stability.psi_from_baseline(
        baseline, sample, ["feature"], "value", periods=["month"]
    ).drop("bins")


def train_test_psi(spark: SparkSession, data: DataLocation) -> DataFrame:
    """Compute the PSI between the training and test sets for each derived passenger feature."""
    passengers_df = passengers.union_train_test(spark, data)
    features = passengers.with_categorical_features(passengers_df)
    group_cols = ["dataset", "feature", "value"]
    numeric_dfs = [
        to_long(features, _without_fare(passengers.CATEGORICAL_NUMBERS), ["dataset"]),
        to_long(passengers.with_per_person_fare(passengers_df), ["fare"], ["dataset"]),
    ]
    counts = union_tables(
        run_concurrently(
            spark,
            lambda: materialize(
                union_tables(numeric_dfs)
                .groupBy(*group_cols)
                .agg(count("*").alias("n"))
            ),
            lambda: ordinal_code_counts(features, passengers.CATEGORIES, ["dataset"]),
        )
    )
    train_counts = counts.where("dataset = 'train'")
    test_counts = counts.where("dataset = 'test'")
    return stability.population_stability(
        train_counts, test_counts, ["feature"], "value", weight="n"
    )


def feature_ranking_report(
    spark: SparkSession, data: DataLocation, output_dir: str | None = None
) -> DataFrame:
    """Rank the one-hot and the categorical passenger features by IV and by KS on the training split.

    Writes four rankings as CSV, and every feature's bins with their interval labels.
    """
    output_path = output_folder(spark, output_dir, "feature_ranking_report")
    group_cols = ["feature_set", "feature"]
    features, is_train = run_concurrently(
        spark,
        lambda: materialize(
            passengers.build_categorical_features(
                passengers.union_train_test(spark, data)
            )
        ),
        lambda: passengers.lowest_ids_train(spark, data),
    )
    numeric_cols, one_hot_cols = passengers.split_one_hot_columns(features)
    counts = {
        "one_hot": one_hot_counts(features, numeric_cols, one_hot_cols, is_train),
        "categorical": categorical_counts(features, is_train),
    }
    bins = feature_tables.numeric_bins(
        union_with_source(counts, "feature_set"), group_cols
    )
    interval = interval_label(
        col("bin"), fixed(col("lower"), 2), fixed(col("upper"), 2)
    )
    labelled_bins = bins.withColumn(
        "interval", when(col("is_missing"), "missing").otherwise(interval)
    )
    statistics = feature_tables.ks_iv(
        write_table(labelled_bins, output_path, "bin_detail"), group_cols
    ).drop("bins")
    rank_exprs = {
        f"{name}_rank": selection.statistic_rank(name, ["feature_set"])
        for name in ("iv", "ks")
    }
    ranking = materialize(statistics.withColumns(rank_exprs))

    def write_ranking(ranking_key: tuple[str, str]) -> None:
        feature_set, statistic = ranking_key
        subset_df = ranking.where(col("feature_set") == feature_set)
        write_sorted_csv(
            subset_df,
            output_path,
            f"{feature_set}_by_{statistic}",
            [f"{statistic}_rank"],
            ["feature", "iv", "ks"],
        )

    list(
        map_concurrently(
            spark,
            write_ranking,
            [(name, statistic) for name in counts for statistic in ("iv", "ks")],
        )
    )
    return ranking


def one_hot_counts(
    features: DataFrame,
    numeric_cols: Sequence[str],
    flagged: Sequence[str],
    is_train: Column,
) -> DataFrame:
    """Count one-hot feature values on the training split, including indicators that are only set outside it."""
    indicator_counts = feature_tables.one_hot_counts(features, flagged, LABEL, is_train)
    return union_tables(
        [
            feature_tables.numeric_counts(
                features.where(is_train), numeric_cols, LABEL
            ),
            indicator_counts,
        ]
    )


def categorical_counts(features: DataFrame, is_train: Column) -> DataFrame:
    """Like :func:`one_hot_counts`, but for the categorical feature set, with string columns ordinal-encoded."""
    ordinal_counts = feature_tables.ordinal_counts(
        features, passengers.CATEGORIES, LABEL, is_train
    )
    return union_tables(
        [
            feature_tables.numeric_counts(
                features.where(is_train), passengers.CATEGORICAL_NUMBERS, LABEL
            ),
            ordinal_counts,
        ]
    )


def _without_fare(numeric_cols: Sequence[str]) -> list[str]:
    return [name for name in numeric_cols if name != "fare"]


def _labelled_cases(spark: SparkSession, data: DataLocation) -> DataFrame:
    return read_table(spark, data, "feature_matrix").where("label IS NOT NULL")


def _case_bins(cases: DataFrame) -> DataFrame:
    return feature_tables.numeric_bins(
        feature_tables.numeric_counts(cases, CASE_FEATURES, "label")
    )
