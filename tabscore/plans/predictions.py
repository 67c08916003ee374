"""End-to-end jobs that turn raw passenger data into evaluation metrics or a prediction file.

Jobs that accept ``selection_dir`` can reuse the features that ``select_multi_model`` saved there.
Every prediction job also saves its fitted chain to the output folder for scoring new passengers.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import replace
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col, desc, lit

from tabscore.functions.numeric import fraction_sort_key, to_class
from tabscore.models import linear
from tabscore.models.boosting import BoostParams, fit_boosted_trees, boost_splits
from tabscore.models.ensembles import predictions
from tabscore.models.features import NUMBER
from tabscore.models.patterns import Patterns, fold_splits
from tabscore.models.voting import VotingEnsemble, fit_ensembles
from tabscore.operators import metrics, score_tables
from tabscore.operators.reshaping import union_tables
from tabscore.operators.splitting import DEFAULT_SEED, HOLDOUT, TRAIN, VALIDATION
from tabscore.plans import modelling, passengers
from tabscore.plans.chain import Chain, ticket_fares
from tabscore.plans.modelling import (
    DEFAULTS,
    IS_LABELLED,
    IS_SCORING,
    IS_TRAINING,
    Settings,
)
from tabscore.plans.passengers import ID, LABEL
from tabscore.session import map_concurrently, run_concurrently
from tabscore.sources.run_log import RunLog
from tabscore.sources.tables import DataLocation
from tabscore.storage import join_path, materialize, materialize_columns, output_folder

FOLDS = 5
# Classification threshold used to measure accuracy in the categorical boosting jobs.
STRICT_CUTOFF = 0.62

_FOLD_COLUMNS = (ID, "role", LABEL, "fold")


def one_hot_boost_evaluate(
    spark: SparkSession,
    data: DataLocation,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Fit boosted trees on selected one-hot and leaf features of the first 80%, and measure holdout accuracy."""
    patterns = modelling.one_hot_selection(spark, data, settings).patterns
    model = fit_boosted_trees(patterns, settings.one_hot, IS_TRAINING)
    train_acc, holdout_acc = modelling.role_accuracies(patterns, model)
    folder = output_folder(spark, output_dir, "one_hot_boost_evaluate")
    modelling.report(
        spark, folder, training_accuracy=train_acc, holdout_accuracy=holdout_acc
    )
    return modelling.with_role_accuracy(
        modelling.scored_rows(patterns, model).where(IS_LABELLED),
        train_acc,
        holdout_acc,
    )


class PreparedInputs(NamedTuple):
    """Feature ``rows`` and aggregated ``tickets`` shared by jobs on the same data. Jobs compute any that are None."""

    rows: DataFrame | None = None
    tickets: DataFrame | None = None

    @classmethod
    def of(cls, spark: SparkSession, data: DataLocation) -> PreparedInputs:
        rows, tickets = run_concurrently(
            spark,
            lambda: modelling.categorical_rows(spark, data),
            lambda: materialize_columns(
                ticket_fares(passengers.union_train_test(spark, data))
            ),
        )
        return cls(rows, tickets)


def one_hot_boost_predict(
    spark: SparkSession,
    data: DataLocation,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
    prepared: PreparedInputs = PreparedInputs(),
) -> DataFrame:
    """Fit boosted trees on selected one-hot and leaf features of all labelled passengers, and write predictions."""
    folder = output_folder(spark, output_dir, "one_hot_boost_predict")
    patterns = modelling.one_hot_selection(
        spark, data, settings, 1, DEFAULT_SEED, prepared.rows
    ).patterns
    model = fit_boosted_trees(patterns, settings.one_hot, IS_LABELLED)
    Chain.of(model, passengers.union_train_test(spark, data), prepared.tickets).save(
        folder
    )
    scored = modelling.scored_rows(patterns, model)
    return modelling.publish_predictions(scored.replace(HOLDOUT, TRAIN, "role"), folder)


def categorical_boost_predict(
    spark: SparkSession,
    data: DataLocation,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
    prepared: PreparedInputs = PreparedInputs(),
) -> DataFrame:
    """Fit boosted trees on categorical and leaf features with fixed parameters, log the run and write predictions."""
    folder = output_folder(spark, output_dir, "categorical_boost_predict")
    patterns = modelling.categorical_selection(
        spark, data, settings, 1, (), prepared.rows
    ).patterns
    model = fit_boosted_trees(patterns, settings.categorical, IS_TRAINING)
    Chain.of(model, passengers.union_train_test(spark, data), prepared.tickets).save(
        folder
    )
    accuracies = modelling.role_accuracies(patterns, model, STRICT_CUTOFF)
    run_log(spark, folder).record(
        build_run_log_entry(settings.categorical, *accuracies)
    )
    scored = modelling.with_role_accuracy(
        modelling.scored_rows(patterns, model), *accuracies
    )
    return modelling.publish_predictions(scored, folder)


def leaf_logistic_predict(
    spark: SparkSession,
    data: DataLocation,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
    selection_dir: str | None = None,
) -> DataFrame:
    """Impute, add leaf indicators, select features, and predict with the best of five L1 logistic fold models."""
    patterns = modelling.selected_imputed_patterns(
        spark, data, settings, FOLDS, selection_dir
    )
    rows, means = _prepare_linear_inputs(patterns)
    with linear.LogisticTrainer(rows, patterns.space, LABEL, ["fold"]) as trainer:
        models = list(
            map_concurrently(
                spark, trainer.fit, [split.train for split in fold_splits(FOLDS)], FOLDS
            )
        )

    def score_by_fold(df: DataFrame) -> DataFrame:
        scored = linear.with_logistic_probability(
            df, patterns.space, models, col("fold")
        )
        return scored.select(*_FOLD_COLUMNS, "probability")

    folder = output_folder(spark, output_dir, "leaf_logistic_predict")
    scored, best_fold = _predict_with_best_fold(rows, score_by_fold, folder)
    best_model = linear.LogisticClassifier(patterns.space, models[best_fold])
    Chain.of_imputed(best_model, passengers.union_train_test(spark, data), means).save(
        folder
    )
    return scored


def leaf_boost_ks_cutoff_predict(
    spark: SparkSession,
    data: DataLocation,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
    selection_dir: str | None = None,
) -> DataFrame:
    """Predict with the boosted fold model that has the highest KS statistic, using that fold's KS threshold."""
    folder = output_folder(spark, output_dir, "leaf_boost_ks_cutoff_predict")
    patterns = modelling.selected_imputed_patterns(
        spark, data, settings, FOLDS, selection_dir
    )
    models = boost_splits(patterns, settings.ks_cutoff, fold_splits(FOLDS, IS_TRAINING))
    rows = materialize_columns(
        patterns.rows.select(*_FOLD_COLUMNS, predictions(models).alias("by_fold"))
    )

    def score_by_fold(df: DataFrame) -> DataFrame:
        return df.selectExpr(*_FOLD_COLUMNS, "by_fold[fold] AS probability")

    validation = score_by_fold(_validation_rows(rows))
    counts = score_tables.score_counts(validation, ["fold"], "probability", LABEL)
    # KS is undefined for a single-class fold, so default to a KS of 0 and a threshold of 0.5.
    ks_by_fold = materialize(
        score_tables.ks_summary(counts, ["fold"]).fillna({"ks_pct": 0.0, "cutoff": 0.5})
    )
    best = ks_by_fold.orderBy(desc("ks_key"), "fold").first()
    best_fold_rows = validation.where(col("fold") == best.fold)
    best_metrics = metrics.accuracy(
        best_fold_rows, [], "probability", LABEL, [best.cutoff]
    ).first()
    modelling.report(
        spark,
        folder,
        fold=best.fold,
        ks_pct=best.ks_pct,
        cutoff=best.cutoff,
        accuracy=best_metrics.accuracy,
    )
    Chain.of_imputed(
        models[best.fold], passengers.union_train_test(spark, data), {}, best.cutoff
    ).save(folder)
    scored = (
        union_tables([validation, score_by_fold(_rows_to_score(rows, best.fold))])
        .join(broadcast(ks_by_fold.select("fold", "ks_pct", "cutoff")), "fold")
        .select(*_FOLD_COLUMNS, "probability", "ks_pct", "cutoff")
        .withColumn("predicted", to_class(col("probability"), col("cutoff")))
    )
    return modelling.publish_predictions(scored, folder)


def voting_best_fold_predict(
    spark: SparkSession,
    data: DataLocation,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
    selection_dir: str | None = None,
) -> DataFrame:
    """Cross-validate the five-model voting ensemble on five folds, and predict with the most accurate ensemble."""
    patterns = modelling.selected_imputed_patterns(
        spark, data, settings, FOLDS, selection_dir
    )
    rows, means = _prepare_linear_inputs(patterns)
    ensembles = _fit_ensembles(
        patterns,
        rows,
        [split.train for split in fold_splits(FOLDS, IS_TRAINING)],
        settings,
    )

    def score_by_fold(df: DataFrame) -> DataFrame:
        scored_folds = [
            ensemble.transform(df.where(col("fold") == fold))
            for fold, ensemble in enumerate(ensembles)
        ]
        return union_tables(scored_folds).select(
            *_FOLD_COLUMNS, "members", "probability"
        )

    folder = output_folder(spark, output_dir, "voting_best_fold_predict")
    scored, best_fold = _predict_with_best_fold(rows, score_by_fold, folder)
    Chain.of_imputed(
        ensembles[best_fold], passengers.union_train_test(spark, data), means
    ).save(folder)
    return scored


def voting_holdout_predict(
    spark: SparkSession,
    data: DataLocation,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Fit the five-model voting ensemble on a random 80%, measure holdout accuracy, and write predictions."""
    folder = output_folder(spark, output_dir, "voting_holdout_predict")
    patterns = modelling.imputed_selection(
        spark, data, modelling.random_share_trains, settings
    ).patterns
    rows, means = _prepare_linear_inputs(patterns)
    (ensemble,) = _fit_ensembles(patterns, rows, [IS_TRAINING], settings)
    Chain.of_imputed(ensemble, passengers.union_train_test(spark, data), means).save(
        folder
    )
    classified = modelling.with_predicted_class(
        ensemble.transform(rows).select(ID, "role", LABEL, "members", "probability")
    )
    scored = modelling.publish_predictions(classified, folder)
    holdout_metrics = metrics.accuracy(
        scored.where(col("role") == HOLDOUT), [], "probability", LABEL
    ).first()
    modelling.report(spark, folder, holdout_accuracy=holdout_metrics.accuracy)
    return scored


def run_log(spark: SparkSession, folder: str) -> RunLog:
    """Return the log of categorical boosting runs for an output folder."""
    return RunLog(spark, join_path(folder, "run_log"))


def build_run_log_entry(
    params: BoostParams, training_accuracy: float, holdout_accuracy: float | None
) -> dict[str, object]:
    """Map a boosting run's parameters and accuracies to the run log's column names."""
    return {
        "learning_rate": params.rate,
        "max_depth": params.depth,
        "num_leaves": params.leaves,
        "min_child_weight": params.min_child_weight,
        "subsample": params.row_share,
        "colsample_bytree": params.feature_share,
        "bagging_freq": params.trees_per_sample,
        "num_boost_round": params.trees,
        "train_acc": training_accuracy,
        "test_acc": holdout_accuracy,
    }


def _prepare_linear_inputs(patterns: Patterns) -> tuple[DataFrame, dict[str, float]]:
    """Return the rows with leaf features, and the training means used to fill nulls left by group-mean imputation."""
    means = linear.column_means(
        patterns.rows, patterns.space.field_names(NUMBER), IS_TRAINING
    )
    return (
        linear.with_leaves(
            materialize_columns(linear.fill_missing_numbers(patterns.rows, means)),
            patterns.space,
        ),
        means,
    )


def _fit_ensembles(
    patterns: Patterns, rows: DataFrame, train_filters: list[str], settings: Settings
) -> list[VotingEnsemble]:
    return fit_ensembles(
        replace(patterns, rows=rows),
        ID,
        train_filters,
        settings.members,
        settings.deep_bins,
    )


def _validation_rows(rows: DataFrame) -> DataFrame:
    return rows.where(IS_LABELLED).withColumn("role", lit(VALIDATION))


def _rows_to_score(rows: DataFrame, fold: int) -> DataFrame:
    return rows.where(IS_SCORING).withColumn("fold", lit(fold))


def _predict_with_best_fold(
    rows: DataFrame, score: Callable[[DataFrame], DataFrame], folder: str
) -> tuple[DataFrame, int]:
    """Score labelled rows with their own fold's model and unlabelled rows with the most accurate fold's model.

    Return the published predictions and the index of the best fold.
    """
    validation = materialize_columns(score(_validation_rows(rows)))
    accuracy_by_fold = metrics.accuracy(validation, ["fold"], "probability", LABEL)
    best = accuracy_by_fold.orderBy(
        fraction_sort_key(col("correct"), col("n")).desc(), "fold"
    ).first()
    modelling.report(rows.sparkSession, folder, fold=best.fold, accuracy=best.accuracy)
    scored = union_tables([validation, score(_rows_to_score(rows, best.fold))])
    return (
        modelling.publish_predictions(modelling.with_predicted_class(scored), folder),
        best.fold,
    )
