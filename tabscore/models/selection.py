"""Model-based feature selection."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial
from statistics import fmean

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, when

from tabscore.functions.names import column
from tabscore.functions.numeric import to_class
from tabscore.models.adaboost import adaboost
from tabscore.models.blocks import Blocks
from tabscore.models.boosting import BoostParams, fit_boosted_trees
from tabscore.models.features import CATEGORY, FLAGS, NUMBER, FeatureSpace
from tabscore.models.forests import DeepTrainer, ForestParams
from tabscore.models.leaves import leaf_counts, leaf_value_counts
from tabscore.models.linear import with_leaves
from tabscore.models.patterns import Patterns, Split, fold_splits
from tabscore.models.search import best_score_index
from tabscore.operators import feature_tables, selection
from tabscore.operators.fingerprints import fingerprint
from tabscore.operators.reshaping import (
    create_small_table,
    union_tables,
    union_with_source,
)
from tabscore.session import map_concurrently, run_concurrently
from tabscore.sources.sinks import read_json, write_json
from tabscore.storage import (
    join_path,
    is_complete,
    materialize,
    materialize_columns,
    shared_folder,
)


@dataclass(frozen=True)
class Selection:
    """A ``report`` of metrics for every candidate feature, and the ``patterns`` restricted to the selected ones."""

    report: DataFrame
    patterns: Patterns


@dataclass(frozen=True)
class SelectionModels:
    """Parameters and tuning grids for the three models used in importance-based feature selection.

    A forest's split size is the minimum number of rows required to split a node.
    """

    forest: ForestParams = ForestParams(trees=500, depth=20)
    forest_split_sizes: Sequence[int] = (2, 3)
    adaboost_rules: int = 500
    adaboost_rates: Sequence[float] = (0.5, 0.6)
    extra_trees: ForestParams = ForestParams(trees=500, depth=15, bootstrap=False)
    extra_trees_split_sizes: Sequence[int] = (3, 4)
    folds: int = 10
    top: int = selection.TOP_FEATURES


def field_counts(
    df: DataFrame, space: FeatureSpace, label: str, train: str
) -> DataFrame:
    """Return value counts of all non-leaf features over rows matching ``train``. Categories use ordinal codes."""
    counters = {
        NUMBER: lambda names: feature_tables.numeric_counts(
            df.where(train), names, label
        ),
        FLAGS: lambda names: feature_tables.one_hot_counts(
            df, names, label, expr(train)
        ),
        CATEGORY: lambda names: feature_tables.ordinal_counts(
            df, names, label, expr(train)
        ),
    }
    return union_tables(
        count(space.field_names(kind))
        for kind, count in counters.items()
        if space.field_names(kind)
    )


def select_combined(
    patterns: Patterns, base_counts: DataFrame, train: str, params: BoostParams
) -> Selection:
    """Select features that pass the IV or KS test, or that are used by a boosted model fitted on all features.

    ``base_counts`` holds the value counts of all features except the leaf flags.
    """
    group_cols = ["kind", "feature"]

    def screen_features() -> DataFrame:
        leaf_df = leaf_value_counts(patterns, train, leaf_counts(patterns, train))
        bins_df = feature_tables.numeric_bins(
            union_with_source({"base": base_counts, "leaf": leaf_df}, "kind"),
            group_cols,
        )
        return materialize(
            selection.screen_by_ks_iv(feature_tables.ks_iv(bins_df, group_cols))
        )

    screened_df, model = run_concurrently(
        patterns.spark,
        screen_features,
        lambda: fit_boosted_trees(patterns, params, train),
    )
    report_df = screened_df.join(
        model.importance(patterns.spark), "feature"
    ).selectExpr(
        "feature", "kind", "iv", "ks", "splits", "selected OR splits > 0 AS selected"
    )
    selected = selection.selected_names(report_df)
    ordered_names = [name for name in patterns.space.names if name in selected]
    return Selection(
        report_df, patterns.with_space(patterns.space.select(ordered_names))
    )


def select_by_importance(
    patterns: Patterns, row_id: str, train: str, config: SelectionModels, max_bins: int
) -> Selection:
    """Tune a random forest, AdaBoost and a forest without bootstrapping, then merge their top features in order.

    Each model is refitted on all training rows using the hyperparameter with the best cross-validated accuracy.
    The ``fold`` column must split those rows into ``config.folds`` folds. Like forest parts, each model's result
    is cached in shared storage, keyed by a fingerprint of its input, to avoid recomputation.
    """
    spark = patterns.spark
    label = patterns.target
    splits = [*fold_splits(config.folds, train), Split(train)]
    space = patterns.space
    train_df = with_leaves(
        materialize_columns(patterns.rows.where(train)), patterns.space
    )
    trainers = {
        split: DeepTrainer(train_df.where(split.train), space, label, row_id, max_bins)
        for split in splits
    }

    def evaluate_fold(
        params: ForestParams, split_sizes: Sequence[int], split: Split
    ) -> list[float]:
        forest = trainers[split].fit(params)
        test_df = trainers[split].condense(train_df.where(split.test), "_weight")
        scored_dfs = (
            forest.splitting_from(size).transform(test_df) for size in split_sizes
        )
        weighted_correct = (to_class(col("probability")) == column(label)).cast(
            "int"
        ) * col("_weight")
        accuracy = F.sum(weighted_correct) / F.sum(
            when(weighted_correct.isNotNull(), col("_weight"))
        )
        return [df.agg(accuracy).first()[0] or 0.0 for df in scored_dfs]

    def tune_forest(
        params: ForestParams, split_sizes: Sequence[int]
    ) -> tuple[float, dict[str, float]]:
        scores_by_fold = map_concurrently(
            spark, partial(evaluate_fold, params, split_sizes), splits[:-1], 2
        )
        best_size = split_sizes[
            best_score_index(
                [fmean(scores) for scores in zip(*scores_by_fold, strict=True)]
            )
        ]
        return (
            best_size,
            trainers[splits[-1]].fit(params).splitting_from(best_size).importances(),
        )

    def tune_adaboost() -> tuple[float, dict[str, float]]:
        rates = config.adaboost_rates
        with Blocks(
            patterns, splits * len(rates), bundled=True, kept=splits[-1]
        ) as blocks:
            fits = adaboost(
                blocks, config.adaboost_rules, [rate for rate in rates for _ in splits]
            )
        fits_by_rate = [
            fits[start : start + len(splits)]
            for start in range(0, len(fits), len(splits))
        ]
        best = best_score_index(
            [
                fmean(fit.score.accuracy for fit in group if fit.score.n)
                for group in fits_by_rate
            ]
        )
        return rates[best], fits_by_rate[best][-1].importances()

    tuners = [
        partial(tune_forest, config.forest, config.forest_split_sizes),
        tune_adaboost,
        partial(tune_forest, config.extra_trees, config.extra_trees_split_sizes),
    ]
    input_df = train_df.select(
        *map(
            column,
            [row_id, label, "fold", *(field.name for field in patterns.space.fields)],
        )
    )
    cache_dir = join_path(
        shared_folder(spark),
        "panels",
        fingerprint(input_df, patterns.space.to_dict(), config, max_bins),
    )

    def load_or_tune(model_name: str, tune: Callable[[], tuple]) -> list:
        if not is_complete(spark, join_path(cache_dir, model_name)):
            write_json(spark, {"verdict": tune()}, cache_dir, model_name)
        return read_json(spark, cache_dir, model_name)["verdict"]

    results = map_concurrently(
        spark,
        lambda args: load_or_tune(*args),
        zip(selection.SELECTION_MODELS, tuners, strict=True),
    )
    rows = [
        (model_name, feature, float(best_param), importance)
        for model_name, (best_param, importances) in zip(
            selection.SELECTION_MODELS, results, strict=True
        )
        for feature, importance in importances.items()
    ]
    importances = create_small_table(
        spark,
        rows,
        "model_name string, feature string, setting double, importance double",
    )
    ranked_df = importances.withColumn(
        "rank", selection.feature_rank(col("importance"), ["model_name"])
    )
    merged_df = selection.merge_feature_lists(
        ranked_df.where(col("rank") <= config.top), selection.SELECTION_MODELS
    )
    positions_df = merged_df.select("feature", "position")
    selected = [
        row.feature
        for row in sorted(positions_df.collect(), key=lambda row: row.position)
    ]
    report_df = ranked_df.join(positions_df, "feature", "left").select(
        *ranked_df.columns, "position"
    )
    return Selection(report_df, patterns.with_space(patterns.space.select(selected)))
