"""Tests comparing tree learners with row-by-row references on a small table with nulls, ties and duplicate skew."""

import math
from dataclasses import replace
from itertools import combinations

import numpy as np
import pandas as pd
import pytest

from tabscore.models import blocks as block_module
from tabscore.models import ensembles, forests, growth
from tabscore.models.blocks import Blocks
from tabscore.models.boosting import (
    Booster,
    BoostParams,
    best_tree_count,
    fit_boosted_trees,
    validation_curve,
)
from tabscore.models.ensembles import TreeEnsemble, to_prediction
from tabscore.models.features import NUMBER, FeatureSpace, Field
from tabscore.models.forests import (
    DEEP_BINS,
    MAX_DEPTH,
    DeepForest,
    ForestParams,
    shallow_forests,
)
from tabscore.models.leaves import leaf_counts, leaf_space
from tabscore.models.linear import rows_with_leaves, with_vectors
from tabscore.models.patterns import Patterns, fold_splits
from tabscore.models.unpruned import UnprunedForestClassifier
from tabscore.models.validation import staged_scores
from tests import brute_force
from tests.support import get_physical_plan

SINGLE_TREE = ForestParams(
    trees=1, depth=MAX_DEPTH, impurity="entropy", bootstrap=False, split_features=None
)


@pytest.fixture(scope="module")
def table():
    rng, num_rows = np.random.default_rng(3), 600
    pdf = pd.DataFrame(
        {
            "x": np.where(
                rng.random(num_rows) < 0.2, np.nan, rng.normal(size=num_rows).round(1)
            ),
            "noise": rng.choice([0, 1, 2, 3, np.inf], num_rows),
            "colour": rng.choice(["red", "Red", "blue", None], num_rows),
            "town": rng.choice(list("abcdef"), num_rows),
            "fixed": "same",
        }
    )
    logits = (
        1.5 * pdf.x.fillna(1)
        + 2 * (pdf.colour == "red")
        + 2 * pdf.town.isin(["b", "e"])
        - 1.5
    )
    pdf["y"] = (rng.random(num_rows) < 1 / (1 + np.exp(-logits))).astype(int)
    pdf.loc[400:, ["x", "noise", "colour", "town"]] = [0.0, 1.0, "blue", "a"]
    return pdf.assign(id=range(num_rows), fold=np.arange(num_rows) % 3)


@pytest.fixture(scope="module")
def patterns(spark, table):
    df = spark.createDataFrame(table).repartition(3)
    space = FeatureSpace.fit(
        df, ["x", "noise"], ["colour", "town", "fixed"], max_bins=12
    )
    return Patterns.of(df, space, "y", ["fold"])


@pytest.fixture(scope="module")
def codes(patterns):
    return np.array(
        [row.codes for row in patterns.rows.orderBy("id").collect()], np.int16
    )


@pytest.fixture(scope="module")
def folds(patterns):
    with Blocks(patterns, fold_splits(3)) as blocks:
        yield blocks


@pytest.fixture(scope="module")
def questions(patterns, table):
    masks = []
    for field in patterns.space.fields:
        values = table[field.name]
        if field.kind == NUMBER:
            masks += [
                values.isna(),
                *(
                    mask
                    for threshold in field.values
                    for mask in (values <= threshold, ~(values > threshold))
                ),
            ]
        else:
            masks += [values == level for level in field.values]
    return [mask.to_numpy() for mask in masks]


def test_patterns_are_deduplicated_and_partitioned_across_blocks(folds, codes):
    assert folds.size == len(np.unique(codes, axis=0)) < 400
    assert (
        max(folds.rdd.map(lambda block: len(block.codes)).collect()) < 0.6 * folds.size
    )


@pytest.mark.parametrize("count", [0, 1, 5, 300])
def test_numeric_binning_uses_inclusive_upper_thresholds(spark, count):
    field = Field("a b", NUMBER, tuple(float(threshold) for threshold in range(count)))
    numbers = [-math.inf, -1.0, 0.0, 0.5, 4.0, 255.0, 256.5, 299.0, 1e9, math.inf]
    df = spark.createDataFrame(
        [(number,) for number in [None, math.nan, *numbers]], "`a b` double"
    )
    actual = [code for (code,) in df.select(field.code()).collect()]
    assert actual == [0, 0, *(np.searchsorted(field.values, numbers) + 1)]


@pytest.mark.parametrize(
    "params",
    [
        BoostParams(trees=4, depth=3, rate=0.3, min_child_weight=3),
        BoostParams(trees=3, depth=6, leaves=5, rate=0.5, min_child_weight=2, l1=0.5),
        BoostParams(
            trees=3,
            depth=3,
            rate=0.4,
            min_split_gain=2.0,
            min_child_weight=9,
            loss="exponential",
            l2=0,
        ),
        BoostParams(
            trees=3, depth=2, rate=0.5, min_child_weight=5, loss="squared", l2=0
        ),
    ],
)
def test_boosting_predictions_and_gains_match_brute_force(
    spark, patterns, table, codes, questions, params
):
    model = fit_boosted_trees(patterns, params)
    gains = []
    margins = brute_force.boosted_margins(
        questions, table.y.to_numpy(), params, model.start, gains
    )
    importance = model.importance(spark).toPandas()
    assert importance.splits.sum() == len(
        gains
    ) and importance.total_gain.sum() == pytest.approx(sum(gains))
    assert to_prediction(np.array([model.start]), model.logit_scale) == pytest.approx(
        table.y.mean()
    )
    np.testing.assert_allclose(
        model.predict(codes), to_prediction(margins, model.logit_scale), atol=1e-9
    )


@pytest.mark.parametrize("leaves", [None, 5])
def test_leaf_values_match_newton_step_over_many_rounds(
    patterns, table, codes, questions, leaves
):
    params = BoostParams(trees=25, depth=4, leaves=leaves, rate=0.1, min_child_weight=3)
    model = fit_boosted_trees(patterns, params)
    labels = table.y.to_numpy()
    margins = np.full(len(labels), model.start)
    for tree in model.trees:
        gradient, hessian = brute_force.gradients("logistic", labels, margins)
        leaf_ids = tree.route(codes)
        assert sorted(set(leaf_ids)) == list(tree.leaves()) and len(tree.leaves()) <= (
            leaves or 16
        )
        for leaf in tree.leaves():
            step = brute_force.newton_step(
                gradient[leaf_ids == leaf], hessian[leaf_ids == leaf], params
            )
            assert tree.nodes["value"][leaf] == pytest.approx(params.rate * step)
        margins += tree.predict(codes)
    expected_margins = brute_force.boosted_margins(
        questions, labels, params, model.start
    )
    loss, expected_loss = (
        (np.logaddexp(0, margin) - labels * margin).sum()
        for margin in (margins, expected_margins)
    )
    assert loss == pytest.approx(expected_loss, rel=1e-9)


def test_aggregating_wide_tree_levels_in_multiple_jobs_preserves_predictions(
    patterns, codes, monkeypatch
):
    params = BoostParams(trees=2, depth=5, leaves=9, min_child_weight=3)
    expected = fit_boosted_trees(patterns, params).predict(codes)
    monkeypatch.setattr(growth, "MAX_TREE_ENTRIES", 1)
    np.testing.assert_allclose(
        fit_boosted_trees(patterns, params).predict(codes), expected
    )


def test_aggregating_many_blocks_on_executors_preserves_predictions(
    patterns, codes, monkeypatch
):
    params = BoostParams(trees=2, min_child_weight=3)
    expected = fit_boosted_trees(patterns, params).predict(codes)
    for name, value in {
        "MAX_BLOCK_PATTERNS": 40,
        "FAN_IN": 3,
        "MAX_COLLECTED_BYTES": 1,
    }.items():
        monkeypatch.setattr(block_module, name, value)
    repartitioned = replace(patterns, layouts={})
    np.testing.assert_allclose(
        fit_boosted_trees(repartitioned, params).predict(codes), expected
    )
    assert [layout.block_count > 3 for layout in repartitioned.layouts.values()] == [
        True
    ]


def test_categorical_split_selects_optimal_level_subset(spark, table):
    df = spark.createDataFrame(table)
    town_patterns = Patterns.of(df, FeatureSpace.fit(df, categories=["town"]), "y")
    params = BoostParams(trees=1, depth=1, rate=1.0)
    model = fit_boosted_trees(town_patterns, params)
    subsets = [
        table.town.isin(towns).to_numpy()
        for size in (1, 2, 3)
        for towns in combinations("abcdef", size)
    ]
    expected = brute_force.boosted_margins(
        subsets, table.y.to_numpy(), params, model.start
    )
    actual = model.transform(df).orderBy("id").toPandas().probability
    np.testing.assert_allclose(actual, to_prediction(expected, 1.0))


def test_training_is_deterministic_after_cache_eviction(
    spark, patterns, folds, codes, monkeypatch
):
    monkeypatch.setattr(block_module, "REWRITE_COST", 1)
    monkeypatch.setattr(block_module, "REWRITES_PER_CHECKPOINT", 3)
    params = BoostParams(trees=12, row_share=0.7, feature_share=0.7)
    with Booster(folds, params) as baseline_booster:
        baseline_booster.grow_to(12)
    with Blocks(patterns, fold_splits(3)) as blocks, Booster(
        blocks, params
    ) as evicted_booster:
        for num_trees in (2, 7, 12):
            evicted_booster.grow_to(num_trees)
            for rdd in list(spark.sparkContext._jsc.getPersistentRDDs().values()):
                rdd.unpersist(True)
    for expected, actual in zip(
        baseline_booster.models(), evicted_booster.models(), strict=True
    ):
        np.testing.assert_array_equal(actual.predict(codes), expected.predict(codes))


def test_validation_scores_match_brute_force_for_each_stage_and_fold(
    folds, table, codes
):
    with Booster(folds, BoostParams(trees=4, rate=0.3)) as booster:
        booster.grow_to(4)
        stages = booster.scores(4)
        models = booster.models()
    for num_trees, scores in enumerate(stages, start=1):
        for fold, (score, model) in enumerate(zip(scores, models, strict=True)):
            labels = table.y[table.fold == fold].to_numpy()
            probability = replace(model, trees=model.trees[:num_trees]).predict(
                codes[table.fold == fold]
            )
            assert score[:3] == (
                len(labels),
                labels.sum(),
                ((probability > 0.5) == labels).sum(),
            )
            assert score.auc == pytest.approx(brute_force.auc(labels, probability))


def test_auc_is_exact_for_nearly_tied_scores(patterns, folds, table, codes):
    model = fit_boosted_trees(patterns, BoostParams(trees=2))
    scaled = replace(
        model,
        trees=tuple(
            tree.with_values(1e-8 * tree.nodes["value"]) for tree in model.trees
        ),
    )
    assert np.ptp(scaled.predict(codes)) < 2e-9
    for fold, score in enumerate(staged_scores(folds, [scaled] * 3)[0]):
        in_fold = table.fold == fold
        assert score.auc == pytest.approx(
            brute_force.auc(table.y[in_fold], scaled.predict(codes[in_fold])), rel=1e-12
        )
        assert score.auc > 0.7


def test_regression_is_evaluated_with_rmse(spark, table):
    pdf = table.dropna(subset="x").assign(target=lambda frame: frame.x + 3 * frame.y)
    df = spark.createDataFrame(pdf)
    town_patterns = Patterns.of(
        df, FeatureSpace.fit(df, ["noise"], ["town"]), "target", ["fold"]
    )
    encoded = np.array(
        [row.codes for row in town_patterns.rows.orderBy("id").collect()], np.int16
    )
    with Blocks(town_patterns, fold_splits(3)) as blocks, Booster(
        blocks, BoostParams(trees=3, loss="squared")
    ) as booster:
        booster.grow_to(3)
        stages = booster.merits(3)
        models = booster.models()
    for num_trees, metrics in enumerate(stages, start=1):
        for fold, (neg_rmse, model) in enumerate(zip(metrics, models, strict=True)):
            errors = (
                replace(model, trees=model.trees[:num_trees]).predict(encoded)
                - pdf.target
            )[pdf.fold == fold]
            assert -neg_rmse == pytest.approx((errors**2).mean() ** 0.5)


def test_validation_curve_stops_early_when_patience_is_exhausted(folds):
    curve = validation_curve(
        folds, BoostParams(trees=200, depth=3, rate=0.5), patience=5
    )
    assert len(curve) == best_tree_count(curve) + 5 < 200
    assert all(end < best_tree_count(curve[:end]) + 5 for end in range(1, len(curve)))


def test_trees_per_sample_controls_row_subsample_reuse(patterns):
    model = fit_boosted_trees(
        patterns,
        BoostParams(trees=4, depth=1, rate=1e-9, row_share=0.5, trees_per_sample=2),
    )
    first, second, third, fourth = (tree.nodes["gain"][0] for tree in model.trees)
    assert second == pytest.approx(first) != third and fourth == pytest.approx(third)


def test_compiled_jvm_scoring_matches_array_scoring(spark, table, monkeypatch):
    df = spark.createDataFrame(table)
    base_patterns = Patterns.of(
        df, FeatureSpace.fit(df, ["x", "noise"], ["colour"], ["town"]), "y"
    )
    leaf_patterns = base_patterns.with_space(
        leaf_space(
            fit_boosted_trees(base_patterns, BoostParams(trees=3, feature_share=0.6))
        )
    )
    model = fit_boosted_trees(
        leaf_patterns, BoostParams(trees=5, depth=5, leaves=12, feature_share=0.5)
    )
    splits = np.concatenate([tree.splits() for tree in model.trees])
    jvm_df = model.transform(df.repartition(2))
    assert (
        (splits["subset"] > 0).any()
        and (splits["column"] > 3).any()
        and "Python" not in get_physical_plan(jvm_df)
    )
    monkeypatch.setattr(ensembles, "MAX_COMPILED_SPLITS", 0)
    actual, expected = (
        scored_df.orderBy("id").toPandas().probability
        for scored_df in (jvm_df, model.transform(df))
    )
    np.testing.assert_allclose(actual, expected, rtol=0, atol=1e-12)


def test_save_and_load_preserves_edge_case_predictions(spark, patterns, tmp_path):
    leaf_patterns = patterns.with_space(
        leaf_space(fit_boosted_trees(patterns, BoostParams(trees=2)))
    )
    model = fit_boosted_trees(leaf_patterns, BoostParams(trees=3))
    model.save(spark, str(tmp_path))
    edge_cases_df = spark.createDataFrame(
        [
            (None, None, None, None, None),
            (math.nan, -math.inf, "green", "z", ""),
            (1e300, 2.0, "red", "b", "same"),
        ],
        "x double, noise double, colour string, town string, fixed string",
    )
    expected = [row.probability for row in model.transform(edge_cases_df).collect()]
    assert expected == [
        row.probability
        for row in TreeEnsemble.load(spark, str(tmp_path))
        .transform(edge_cases_df)
        .collect()
    ]
    assert all(0 < probability < 1 for probability in expected)


def test_leaf_flags_are_counted_and_vectorized_in_selected_order(patterns, table):
    leaf_patterns = patterns.with_space(
        leaf_space(fit_boosted_trees(patterns, BoostParams(trees=3, depth=2)))
    )
    selected_space = leaf_patterns.space.select(["f5", "x", "colour_Red", "f0"])
    rows = (
        with_vectors(rows_with_leaves(leaf_patterns), selected_space)
        .orderBy("id")
        .collect()
    )
    expected = [
        [5 in row.leaves, table.x[row.id], row.colour == "Red", 0 in row.leaves]
        for row in rows
    ]
    np.testing.assert_array_equal(
        [row.features.toArray() for row in rows], np.array(expected, float)
    )
    for feature, tree, n, positives in leaf_counts(
        leaf_patterns, "fold <> 0"
    ).collect():
        labels = [
            row.y for row in rows if row.fold != 0 and f"f{row.leaves[tree]}" == feature
        ]
        assert (n, positives) == (len(labels), sum(labels))


def entropy_tree_probabilities(split_masks, labels, in_node, depth):
    def weighted_entropy(mask):
        class_probs = np.bincount(labels[mask]) / mask.sum()
        return -mask.sum() * sum(p * math.log(p) for p in class_probs if p)

    candidates = [
        (in_node & mask, in_node & ~mask)
        for mask in split_masks
        if (in_node & mask).any() and (in_node & ~mask).any()
    ]
    if not depth or not candidates:
        return in_node * labels[in_node].mean()
    best_split = min(candidates, key=lambda split: sum(map(weighted_entropy, split)))
    return sum(
        entropy_tree_probabilities(split_masks, labels, in_child, depth - 1)
        for in_child in best_split
    )


def fit_deep_forest(patterns, params, train_filter="fold <> 0", space=None):
    forest = DeepForest.fit(
        patterns.rows.where(train_filter),
        space or patterns.space,
        "y",
        "id",
        params,
        DEEP_BINS,
    )
    return forest, forest.transform(patterns.rows, leaf="leaf").orderBy("id").toPandas()


def test_deep_tree_top_splits_match_greedy_reference(patterns, table):
    one_hot_space = patterns.space.select(
        [name for name in patterns.space.names if "_" in name]
    )
    _, scored = fit_deep_forest(
        patterns, replace(SINGLE_TREE, depth=2), "true", one_hot_space
    )
    split_masks = [
        (table[column] == level).to_numpy()
        for column, level in (name.split("_") for name in one_hot_space.names)
    ]
    expected = entropy_tree_probabilities(
        split_masks, table.y.to_numpy(), np.ones(len(table), bool), 2
    )
    np.testing.assert_allclose(scored.probability, expected)


def test_unpruned_tree_fits_all_separable_training_rows(patterns):
    _, scored = fit_deep_forest(patterns, SINGLE_TREE)
    train_pdf = scored[scored.fold != 0]
    np.testing.assert_allclose(
        scored.probability, scored.leaf.map(train_pdf.groupby("leaf").y.mean())
    )
    labels_by_features = train_pdf.groupby(
        ["x", "noise", "colour", "town"], dropna=False
    ).y
    np.testing.assert_allclose(
        train_pdf.probability, labels_by_features.transform("mean")
    )


def test_forest_without_bootstrap_varies_root_splits_and_preserves_training_mean(
    spark, patterns, tmp_path, monkeypatch
):
    monkeypatch.setattr(forests, "PART_TREES", 10)
    monkeypatch.setattr(forests, "PASS_NODES", 1)
    forest, scored = fit_deep_forest(
        patterns, ForestParams(trees=23, depth=8, bootstrap=False, min_rows_per_leaf=5)
    )
    is_train = scored.fold != 0
    nodes = forest.nodes.where("feature IS NOT NULL").orderBy("tree", "id").toPandas()
    trees = [
        tuple(zip(group.feature, group.threshold, strict=True))
        for _, group in nodes.groupby("tree")
    ]
    assert len({tree[0] for tree in trees}) >= 4 and len(set(trees)) >= 20
    assert scored.probability[is_train].mean() == pytest.approx(
        scored.y[is_train].mean()
    )
    assert brute_force.auc(scored.y[~is_train], scored.probability[~is_train]) > 0.7
    importances = forest.importances()
    assert sum(importances.values()) == pytest.approx(1)
    assert importances["x"] > importances["noise"] > importances["fixed_same"] == 0
    forest.save(spark, str(tmp_path))
    rescored = (
        DeepForest.load(spark, str(tmp_path))
        .transform(patterns.rows.where("id < 9"))
        .orderBy("id")
        .toPandas()
    )
    np.testing.assert_allclose(rescored.probability, scored.probability[:9])


def test_interrupted_forest_fit_resumes_and_matches_mllib_predictions(
    patterns, monkeypatch
):
    monkeypatch.setattr(forests, "PART_TREES", 2)
    monkeypatch.setattr(forests, "PARTS_AT_ONCE", 1)
    params = ForestParams(trees=6, depth=9, seed=7)
    subforests = []
    original_fit = UnprunedForestClassifier.fit

    def fit_or_interrupt(max_fits, estimator, df):
        if len(subforests) == max_fits:
            raise InterruptedError
        subforests.append(original_fit(estimator, df))
        return subforests[-1]

    monkeypatch.setattr(
        UnprunedForestClassifier,
        "fit",
        lambda estimator, df: fit_or_interrupt(2, estimator, df),
    )
    with pytest.raises(InterruptedError):
        fit_deep_forest(patterns, params)
    monkeypatch.setattr(
        UnprunedForestClassifier,
        "fit",
        lambda estimator, df: fit_or_interrupt(3, estimator, df),
    )
    _, scored = fit_deep_forest(patterns, params)
    vectors_df = forests.with_finite_vectors(
        patterns.rows, patterns.space, "features"
    ).orderBy("id")
    probabilities = [
        [row.probability[1] for row in model.transform(vectors_df).collect()]
        for model in subforests
    ]
    np.testing.assert_allclose(scored.probability, np.mean(probabilities, axis=0))
    with pytest.raises(InterruptedError):
        fit_deep_forest(patterns, params, "fold <> 2")


def test_bagged_forests_beat_chance_on_holdout(patterns, folds, table, codes):
    for fold, model in enumerate(
        shallow_forests(folds, ForestParams(trees=40, depth=3, min_rows_per_leaf=2))
    ):
        assert (
            brute_force.auc(
                table.y[table.fold == fold], model.predict(codes[table.fold == fold])
            )
            > 0.7
        )
        assert len({tree.nodes.tobytes() for tree in model.trees}) == 40
    _, scored = fit_deep_forest(patterns, ForestParams(trees=30, depth=20), "fold <> 1")
    holdout_pdf = scored[scored.fold == 1]
    assert (
        len(holdout_pdf) == 200
        and brute_force.auc(holdout_pdf.y, holdout_pdf.probability) > 0.65
    )


def test_rejects_empty_training_set_and_invalid_params(patterns):
    with pytest.raises(ValueError, match="No rows to train on"):
        fit_boosted_trees(patterns, BoostParams(), "fold > 5")
    for invalid_params in (
        {"loss": "hinge"},
        {"depth": 0},
        {"row_share": 0},
        {"loss": "squared", "row_share": 0.5},
    ):
        with pytest.raises(ValueError):
            BoostParams(**invalid_params)
