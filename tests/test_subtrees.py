"""Tests for deep trees whose subtrees are grown in executor tasks, checked against brute-force traversal."""

from dataclasses import replace

import numpy as np
import pandas as pd
import pytest

from tabscore.models import forest_votes, forests, selection, subtrees
from tabscore.models.boosting import BoostParams
from tabscore.models.features import FeatureSpace
from tabscore.models.forests import DEEP_BINS, MAX_DEPTH, DeepForest, ForestParams
from tabscore.models.leaves import with_leaf_flags
from tabscore.models.linear import rows_with_leaves
from tabscore.models.node_tables import LoadedTrees, with_node_numbers
from tabscore.models.patterns import Patterns
from tabscore.models.unpruned import UnprunedForestClassifier
from tabscore.operators import joins


@pytest.fixture(scope="module")
def cases(spark):
    """Return ``(df, space, features, labels)`` for data with missing values, infinities, duplicates and leaf flags."""
    rng, size = np.random.default_rng(5), 500
    pdf = pd.DataFrame(
        {
            "x": np.where(
                rng.random(size) < 0.2, np.nan, rng.normal(size=size).round(1)
            ),
            "z": rng.choice([-np.inf, 0, 1, np.inf], size),
            "colour": rng.choice(["red", "Red", None], size),
            "town": rng.choice(list("abcd"), size),
        }
    )
    pdf.loc[400:] = [0.0, 1.0, "red", "a"]
    log_odds = (
        1.5 * pdf.x.fillna(1) + 2 * (pdf.colour == "red") + (pdf.town == "b") - 1.5
    )
    df = spark.createDataFrame(
        pdf.assign(id=range(size), y=(rng.logistic(size=size) < log_odds).astype(int))
    )
    base_patterns = Patterns.of(
        df, FeatureSpace.fit(df, ["x", "z"], ["colour"], ["town"], max_bins=8), "y"
    )
    patterns = with_leaf_flags(base_patterns, "true", BoostParams(trees=2, depth=2))
    df = rows_with_leaves(patterns)
    vector_rows = (
        forests.with_finite_vectors(df, patterns.space, "features")
        .orderBy("id")
        .collect()
    )
    return (
        df,
        patterns.space,
        np.array([row.features for row in vector_rows]),
        np.array([row.y for row in vector_rows]),
    )


@pytest.fixture(autouse=True)
def as_a_large_table(monkeypatch):
    monkeypatch.setattr(forests, "MLLIB_ROWS", 0)
    monkeypatch.setattr(subtrees, "TASK_PATTERNS", 120)
    monkeypatch.setattr(
        UnprunedForestClassifier,
        "fit",
        lambda *_: pytest.fail("Every partition summed every node."),
    )


def impurity(labels, criterion):
    class_probs = np.bincount(labels)[np.unique(labels)] / max(len(labels), 1)
    return len(labels) * (
        1 - class_probs @ class_probs
        if criterion == "gini"
        else -class_probs @ np.log2(class_probs)
    )


def walk_and_check_nodes(forest, features, labels, criterion):
    """Yield each node with a mask of the rows that reach it, after verifying its counts and gain."""
    for _, nodes_pdf in (
        with_node_numbers(forest.nodes).toPandas().sort_values("node").groupby("tree")
    ):
        node_masks = {1: np.ones(len(labels), bool)}
        for node in nodes_pdf.itertuples():
            mask = node_masks.pop(node.node)
            assert (node.n, node.positives) == (mask.sum(), labels[mask].sum())
            if pd.notna(node.feature):
                left = features[:, int(node.feature)] <= node.threshold
                node_masks |= {
                    2 * node.node: mask & left,
                    2 * node.node + 1: mask & ~left,
                }
                child_impurity = impurity(labels[mask & left], criterion) + impurity(
                    labels[mask & ~left], criterion
                )
                assert node.gain == pytest.approx(
                    impurity(labels[mask], criterion) - child_impurity
                )
            yield node, mask
        assert not node_masks


def test_tree_takes_best_split_at_each_node_until_no_gain_remains(cases):
    df, space, features, labels = cases
    params = ForestParams(1, MAX_DEPTH, "entropy", bootstrap=False, split_features=None)
    tree = DeepForest.fit(df, space, "y", "id", params, DEEP_BINS)
    scored_pdf = (
        tree.transform(df, leaf="leaf")
        .orderBy("id")
        .select("leaf", "probability")
        .toPandas()
    )
    for node, mask in walk_and_check_nodes(tree, features, labels, "entropy"):
        splits = [
            values <= threshold
            for values in features[mask].T
            for threshold in np.unique(values)
        ]
        min_impurity = min(
            impurity(labels[mask][s], "entropy") + impurity(labels[mask][~s], "entropy")
            for s in splits
        )
        assert np.nan_to_num(node.gain) == pytest.approx(
            impurity(labels[mask], "entropy") - min_impurity, abs=1e-9
        )
        if pd.isna(node.feature):
            np.testing.assert_allclose(
                scored_pdf.probability[mask], labels[mask].mean()
            )
            np.testing.assert_array_equal(
                scored_pdf.leaf == scored_pdf.leaf[mask].iloc[0], mask
            )


def test_forest_is_independent_of_partitioning_and_batch_limits(cases, monkeypatch):
    df, space, features, labels = cases
    params = ForestParams(trees=6, depth=5, bootstrap=False, min_rows_per_leaf=3)
    forest = DeepForest.fit(df, space, "y", "id", params, 16)
    expected = np.zeros(len(labels))
    for node, mask in walk_and_check_nodes(forest, features, labels, "gini"):
        assert node.n >= 3 and node.node < 2**6
        expected += mask * pd.isna(node.feature) * labels[mask].mean() / 6
    monkeypatch.setattr(subtrees, "TASK_PATTERNS", 10_000)
    monkeypatch.setattr(subtrees, "SHUFFLED_PATTERNS", 1_200)
    monkeypatch.setattr(forests, "PASS_NODES", 1)
    refit_forest = DeepForest.fit(df.repartition(3), space, "y", "id", params, 16)
    baseline_pdf, refit_pdf = (
        model.nodes.orderBy("tree", "id").toPandas() for model in (forest, refit_forest)
    )
    pd.testing.assert_frame_equal(
        baseline_pdf.drop(columns="part"), refit_pdf.drop(columns="part")
    )
    assert (
        refit_pdf.part.nunique() > 1
        and baseline_pdf.feature[baseline_pdf.id == 0].nunique() > 1
    )
    np.testing.assert_allclose(
        refit_forest.transform(df).orderBy("id").toPandas().probability, expected
    )


def test_bootstrap_samples_duplicate_rows_independently(spark):
    df = spark.range(20_000).selectExpr(
        "id", "string(id % 2) AS side", "int(id % 2) AS y"
    )
    forest = DeepForest.fit(
        df, FeatureSpace.fit(df, flagged=["side"]), "y", "id", ForestParams(12, 3), 8
    )
    sample_sizes = forest.nodes.where("id = 0").toPandas().n
    assert (
        len(sample_sizes) == 12
        and sample_sizes.nunique() > 9
        and (abs(sample_sizes - 20_000) < 700).all()
    )


def test_feature_selection_does_not_checkpoint_leaves_or_feature_vectors(
    cases, monkeypatch
):
    df, space, *_ = cases
    checkpointed_cols = set()
    original_checkpoint = type(df).checkpoint
    params = ForestParams(trees=2, depth=2)
    monkeypatch.setattr(
        type(df),
        "checkpoint",
        lambda x: checkpointed_cols.update(x.columns) or original_checkpoint(x),
    )
    patterns = Patterns.of_coded(
        df.drop("leaves").withColumn("fold", df.id % 2), space, "y", ["fold"]
    )
    models = selection.SelectionModels(
        params, (2,), 2, (0.5,), replace(params, bootstrap=False), (2,), folds=2, top=2
    )
    selected = selection.select_by_importance(patterns, "id", "true", models, 8)
    assert 2 <= len(selected.patterns.space.features) <= 6 and not checkpointed_cols & {
        "leaves",
        "features",
    }
    assert dict(
        selected.report.groupBy("model_name").sum("importance").collect()
    ) == pytest.approx(dict.fromkeys(selection.selection.SELECTION_MODELS, 1))


def test_large_forest_scores_duplicate_rows_without_collecting_trees_to_driver(
    cases, monkeypatch
):
    df, space, *_ = cases
    forest = DeepForest.fit(
        df.where("id < 300"), space, "y", "id", ForestParams(trees=4, depth=6), 100
    )
    doubled_df = df.union(df)
    expected = forest.transform(doubled_df).orderBy("id").toPandas()
    monkeypatch.setattr(forests, "PASS_NODES", 1)
    monkeypatch.setattr(forest_votes, "PACK_NODES", 1)
    monkeypatch.setattr(forest_votes, "BLOCK_PATTERNS", 150)
    monkeypatch.setattr(joins, "BROADCAST_LIMIT_BYTES", -1)
    monkeypatch.setattr(
        LoadedTrees,
        "of",
        lambda *_: pytest.fail("The trees passed through the application."),
    )
    pd.testing.assert_frame_equal(
        forest.transform(doubled_df).orderBy("id").toPandas(),
        expected,
        rtol=1e-12,
        atol=0,
    )
    assert (
        forest.transform(doubled_df.where("false")).select("probability").collect()
        == []
    )


def test_aggregated_validation_rows_score_same_as_original_rows(cases):
    df, space, *_ = cases
    trainer = forests.DeepTrainer(df.where("id % 4 = 0"), space, "y", "id", 6)
    val_df = df.where("id % 4 > 0")
    forest = trainer.fit(ForestParams(trees=2, depth=8))
    aggregated_df = trainer.condense(val_df, "n")
    expected = forest.transform(val_df).groupBy("y", "probability").count().collect()
    assert sorted(
        forest.transform(aggregated_df).groupBy("y", "probability").sum("n").collect()
    ) == sorted(expected)
    assert aggregated_df.count() < val_df.count() - 70
