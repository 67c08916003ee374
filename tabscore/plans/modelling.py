"""Shared settings, input preparation and reporting for the passenger modelling jobs."""

from __future__ import annotations

import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, when

from tabscore.functions.numeric import to_class
from tabscore.models.boosting import BoostParams
from tabscore.models.ensembles import TreeEnsemble
from tabscore.models.features import FLAGS, MAX_BINS, NUMBER, FeatureSpace
from tabscore.models.forests import DEEP_BINS
from tabscore.models.leaves import LEAF_PARAMS, with_leaf_flags
from tabscore.models.linear import with_coded_vectors
from tabscore.models.patterns import Patterns
from tabscore.models.selection import (
    SelectionModels,
    Selection,
    select_by_importance,
    select_combined,
)
from tabscore.models.voting import MemberParams
from tabscore.operators import splitting
from tabscore.operators.encoding import MAX_LEVELS
from tabscore.operators.reshaping import create_small_table
from tabscore.plans import passengers
from tabscore.plans.passengers import ID, LABEL
from tabscore.plans.screening import categorical_counts, one_hot_counts
from tabscore.session import run_concurrently
from tabscore.sources.sinks import read_json, write_json, write_predictions, write_table
from tabscore.sources.tables import DataLocation
from tabscore.storage import materialize_columns

logger = logging.getLogger(__name__)

IS_TRAINING = f"role = '{splitting.TRAIN}'"
IS_LABELLED = f"role <> '{splitting.SCORE}'"
IS_SCORING = f"role = '{splitting.SCORE}'"
_SPACE_ARTIFACT_NAME = "feature_space"

# Returns the predicate that assigns labelled passengers to the training set.
TrainingRule = Callable[[SparkSession, DataLocation], Column]


@dataclass(frozen=True)
class Settings:
    """Model hyperparameters for the passenger jobs. The defaults are the tuned production values.

    Numeric features are binned at up to ``max_bins`` quantiles, or ``deep_bins`` for the unpruned tree and forest,
    whether standalone or in a voting ensemble. If string features exceed ``max_levels`` levels, the job fails
    rather than dropping any. Early stopping evaluates at most ``max_trees`` trees.
    """

    max_bins: int = MAX_BINS
    deep_bins: int = DEEP_BINS
    max_levels: int = MAX_LEVELS
    max_trees: int = 10_000
    leaf_trees: BoostParams = LEAF_PARAMS
    one_hot: BoostParams = BoostParams(
        trees=40,
        depth=5,
        rate=0.09,
        min_split_gain=0.01,
        row_share=0.8,
        feature_share=0.8,
    )
    categorical: BoostParams = BoostParams(
        trees=100,
        depth=2,
        leaves=3,
        rate=0.182191218,
        min_child_weight=2.0,
        row_share=0.7,
        seed=88,
        trees_per_sample=2,
    )
    ks_cutoff: BoostParams = BoostParams(trees=800, depth=3, rate=0.3)
    panel: SelectionModels = SelectionModels()
    members: MemberParams = MemberParams()

    def fit_space(
        self,
        rows: DataFrame,
        numeric_cols: Sequence[str],
        flagged: Sequence[str] = (),
        categories: Sequence[str] = (),
    ) -> FeatureSpace:
        """Fit a feature space on ``rows`` using the configured bin and level limits."""
        return FeatureSpace.fit(
            rows, numeric_cols, flagged, categories, self.max_bins, self.max_levels
        )


DEFAULTS = Settings()


def all_labelled_train(spark: SparkSession, data: DataLocation) -> Column:
    """Return a predicate that selects every labelled passenger for training, leaving no holdout."""
    return lit(True)


def random_share_trains(spark: SparkSession, data: DataLocation) -> Column:
    """Return a predicate that selects a random 80% of the labelled passengers for training."""
    return splitting.training_condition(
        passengers.labelled_passengers(spark, data), splitting.random_sort_keys(ID)
    )


def one_hot_rows(
    spark: SparkSession, data: DataLocation, rule: TrainingRule
) -> tuple[DataFrame, list[str], list[str]]:
    """Return the materialized base features with a ``role`` column, and the numeric and one-hot column names."""
    return _feature_rows(spark, data, rule, passengers.base_set)


def age_predictors(
    spark: SparkSession, data: DataLocation, settings: Settings
) -> tuple[DataFrame, FeatureSpace]:
    """Return the base features of all passengers and a one-hot feature space that excludes ``age``."""
    rows, numeric_cols, one_hot_cols = one_hot_rows(spark, data, all_labelled_train)
    return rows, settings.fit_space(
        rows, [name for name in numeric_cols if name != "age"], one_hot_cols
    )


def one_hot_patterns(
    spark: SparkSession,
    data: DataLocation,
    rule: TrainingRule,
    settings: Settings,
    folds: int = 1,
    seed: int = splitting.DEFAULT_SEED,
) -> Patterns:
    """Build one-hot feature patterns for all passengers, with a ``role`` and a stratified ``fold`` within each role."""
    rows, numeric_cols, one_hot_cols = one_hot_rows(spark, data, rule)
    return _build_patterns(
        rows, lambda: settings.fit_space(rows, numeric_cols, one_hot_cols), folds, seed
    )


def categorical_rows(spark: SparkSession, data: DataLocation) -> DataFrame:
    """Materialize the categorical feature set, including the base features, and assign ``role`` by the default split."""
    is_train, features_df = run_concurrently(
        spark,
        lambda: passengers.lowest_ids_train(spark, data),
        lambda: materialize_columns(
            passengers.build_categorical_features(
                passengers.union_train_test(spark, data)
            )
        ),
    )
    return features_df.withColumn("role", splitting.role(is_train, LABEL))


def one_hot_selection(
    spark: SparkSession,
    data: DataLocation,
    settings: Settings,
    folds: int = 1,
    seed: int = splitting.DEFAULT_SEED,
    rows: DataFrame | None = None,
) -> Selection:
    """Fit and select one-hot features and leaf indicators on the first 80% of the labelled passengers.

    Pass ``rows`` to reuse an existing :func:`categorical_rows` result for ``data``.
    """
    if rows is None:
        patterns = one_hot_patterns(
            spark, data, passengers.lowest_ids_train, settings, folds, seed
        )
    else:
        patterns = _build_patterns(
            rows,
            lambda: settings.fit_space(rows, *passengers.split_one_hot_columns(rows)),
            folds,
            seed,
        )
    numeric_cols = patterns.space.field_names(NUMBER)
    one_hot_cols = patterns.space.field_names(FLAGS)
    counts = one_hot_counts(
        patterns.rows, numeric_cols, one_hot_cols, expr(IS_TRAINING)
    )
    return select_combined(
        with_leaf_flags(patterns, IS_TRAINING, settings.leaf_trees),
        counts,
        IS_TRAINING,
        settings.one_hot,
    )


def categorical_selection(
    spark: SparkSession,
    data: DataLocation,
    settings: Settings,
    folds: int = 1,
    strata: Sequence[str] = ("role", LABEL),
    rows: DataFrame | None = None,
) -> Selection:
    """Fit and select categorical features and leaf indicators, with the split and ``rows`` as in :func:`one_hot_selection`."""
    numeric_cols = passengers.CATEGORICAL_NUMBERS
    categorical_cols = passengers.CATEGORIES
    seed = settings.categorical.seed
    rows = categorical_rows(spark, data) if rows is None else rows
    patterns = _build_patterns(
        rows,
        lambda: settings.fit_space(rows, numeric_cols, (), categorical_cols),
        folds,
        seed,
        strata,
    )
    counts = categorical_counts(rows, expr(IS_TRAINING))
    return select_combined(
        with_leaf_flags(patterns, IS_TRAINING, settings.leaf_trees),
        counts,
        IS_TRAINING,
        settings.categorical,
    )


def imputed_selection(
    spark: SparkSession, data: DataLocation, rule: TrainingRule, settings: Settings
) -> Selection:
    """Select imputed, one-hot and leaf indicator features by their importance in three models fitted on the training rows."""
    rows, numeric_cols, one_hot_cols = _feature_rows(
        spark, data, rule, passengers.imputed_set
    )
    one_hot_cols, selection_models = [
        *one_hot_cols,
        *passengers.BAND_FEATURES,
    ], settings.panel
    patterns = _build_patterns(
        rows,
        lambda: settings.fit_space(rows, numeric_cols, one_hot_cols),
        selection_models.folds,
    )
    return select_by_importance(
        with_leaf_flags(patterns, IS_TRAINING, settings.leaf_trees),
        ID,
        IS_TRAINING,
        selection_models,
        settings.max_bins,
    )


def selected_imputed_patterns(
    spark: SparkSession,
    data: DataLocation,
    settings: Settings,
    folds: int,
    selection_dir: str | None,
) -> Patterns:
    """Build patterns for all passengers in ``folds`` folds, using :func:`imputed_selection` on all labelled rows.

    Feature selection is the slowest step of the jobs that use it. Pass ``selection_dir`` to load it from the
    output of an earlier ``select_multi_model`` run instead.
    """
    if selection_dir:
        space = FeatureSpace.from_dict(
            read_json(spark, selection_dir, _SPACE_ARTIFACT_NAME)
        )
        features_df = materialize_columns(
            passengers.imputed_set(passengers.union_train_test(spark, data))
        )
        rows = features_df.withColumn(
            "role", splitting.role(all_labelled_train(spark, data), LABEL)
        )
    else:
        selected_patterns = imputed_selection(
            spark, data, all_labelled_train, settings
        ).patterns
        space, rows = selected_patterns.space, selected_patterns.rows.drop(
            "fold", "codes"
        )
    return _build_patterns(rows, lambda: space, folds)


def scored_rows(patterns: Patterns, model: TreeEnsemble) -> DataFrame:
    """Return each passenger's id, role and label with the model's ``probability`` and ``predicted`` class."""
    return with_predicted_class(
        patterns.rows.select(ID, "role", LABEL, model.prediction().alias("probability"))
    )


def with_predicted_class(rows: DataFrame) -> DataFrame:
    """Add the ``predicted`` class using a probability threshold of 0.5."""
    return rows.withColumn("predicted", to_class(col("probability")))


def role_accuracies(
    patterns: Patterns, model: TreeEnsemble, cutoff: float = 0.5
) -> tuple[float, float | None]:
    """Compute the model's training and holdout accuracy using only the aggregated pattern counts."""
    correct_count = when(col("probability") > cutoff, col("total")).otherwise(
        col("n") - col("total")
    )
    accuracy_df = (
        patterns.counts.where(IS_LABELLED)
        .withColumn("probability", model.prediction())
        .groupBy("role")
        .agg(F.sum(correct_count) / F.sum("n"))
    )
    accuracies = dict(accuracy_df.collect())
    return accuracies[splitting.TRAIN], accuracies.get(splitting.HOLDOUT)


def with_role_accuracy(
    rows: DataFrame, train_accuracy: float, holdout_accuracy: float | None
) -> DataFrame:
    """Add the ``accuracy`` for each row's role, or null for scoring rows."""
    accuracy = when(expr(IS_TRAINING), train_accuracy).when(
        expr(IS_LABELLED), holdout_accuracy
    )
    return rows.withColumn("accuracy", accuracy)


def publish_predictions(scored_df: DataFrame, folder: str) -> DataFrame:
    """Write all scores and the prediction file for unlabelled passengers, and return the saved scores."""
    saved_df = write_table(scored_df, folder, "scores")
    write_predictions(saved_df.where(IS_SCORING), folder, ID, "predicted")
    return saved_df


def write_features(patterns: Patterns, folder: str) -> None:
    """Write the feature vectors, the feature names with their 1-based positions, and the fitted feature space."""
    vectors_df = with_coded_vectors(patterns.rows, patterns.space).select(
        ID, "role", LABEL, "features"
    )
    names_df = create_small_table(
        patterns.spark,
        enumerate(patterns.space.names, start=1),
        "position int, feature string",
    )
    write_table(vectors_df, folder, "features")
    write_table(names_df, folder, "feature_names")
    write_json(patterns.spark, patterns.space.to_dict(), folder, _SPACE_ARTIFACT_NAME)


def report(spark: SparkSession, folder: str, **figures: float | None) -> None:
    """Log a job's summary metrics and write them to the ``metrics`` table."""
    logger.info("%s: %s", folder, figures)
    rows = [
        (name, None if value is None else float(value))
        for name, value in figures.items()
    ]
    write_table(
        create_small_table(spark, rows, "metric string, value double"),
        folder,
        "metrics",
    )


def _feature_rows(
    spark: SparkSession,
    data: DataLocation,
    rule: TrainingRule,
    derive: Callable[[DataFrame], DataFrame],
) -> tuple[DataFrame, list[str], list[str]]:
    passengers_df = passengers.union_train_test(spark, data)
    is_train, features_df, (numeric_cols, one_hot_cols) = run_concurrently(
        spark,
        lambda: rule(spark, data),
        lambda: materialize_columns(derive(passengers_df)),
        lambda: passengers.split_one_hot_columns(passengers_df),
    )
    return (
        features_df.withColumn("role", splitting.role(is_train, LABEL)),
        numeric_cols,
        one_hot_cols,
    )


def _build_patterns(
    rows: DataFrame,
    fit_space: Callable[[], FeatureSpace],
    folds: int,
    seed: int = splitting.DEFAULT_SEED,
    strata: Sequence[str] = ("role", LABEL),
) -> Patterns:
    def assign_folds() -> DataFrame:
        if folds == 1:
            return rows.withColumn("fold", lit(0))
        return splitting.stratified_folds(rows, ID, strata, {"fold": folds}, seed)

    folds_df, space = run_concurrently(rows.sparkSession, assign_folds, fit_space)
    return Patterns.of(folds_df, space, LABEL, ["role", "fold"])
