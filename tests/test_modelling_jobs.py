"""The passenger modelling jobs from end to end, with few trees so that they run in seconds."""

import inspect
import math
from dataclasses import replace
from pathlib import Path

import numpy as np
import pandas as pd
import pytest
from tabscore.plans import modelling, predictions, rescoring
from tabscore.plans.modelling import DEFAULTS
from tabscore.plans.preparation_sql import AGE_IMPUTATION_ERROR, ONE_HOT_FEATURES
from tabscore.plans.screening_sql import FEATURE_RANKING_REPORT
from tests import brute_force
from tests.awkward_tables import TRAINING_LINES
from tests.support import read_csv_parts, sql_frame


def with_tree_count(params, trees):
    return replace(params, trees=trees)


FAST_SETTINGS = replace(
    DEFAULTS,
    leaf_trees=with_tree_count(DEFAULTS.leaf_trees, 4),
    one_hot=with_tree_count(DEFAULTS.one_hot, 8),
    categorical=with_tree_count(DEFAULTS.categorical, 8),
    ks_cutoff=with_tree_count(DEFAULTS.ks_cutoff, 8),
    panel=replace(
        DEFAULTS.panel,
        forest=replace(DEFAULTS.panel.forest, trees=8, depth=5),
        extra_trees=replace(DEFAULTS.panel.extra_trees, trees=8, depth=4),
        adaboost_rules=6,
        folds=2,
        top=12,
    ),
    members=replace(
        DEFAULTS.members,
        forest=with_tree_count(DEFAULTS.members.forest, 20),
        boosting=with_tree_count(DEFAULTS.members.boosting, 6),
        extra_trees=with_tree_count(DEFAULTS.members.extra_trees, 20),
    ),
)
# Well above chance, and low enough for the sampling error of a few hundred held-out rows.
MIN_AUC = 0.7


@pytest.fixture(scope="module")
def selections():
    return {}


@pytest.fixture
def shared_selection(monkeypatch, selections):
    """Let jobs that begin with the very same feature selection compute it only once."""

    def remembered(select):
        def lookup(spark, *arguments):
            key = (select.__name__, repr(arguments))
            if key not in selections:
                selections[key] = select(spark, *arguments)
            return selections[key]

        return lookup

    for name in ("one_hot_selection", "categorical_selection", "imputed_selection"):
        monkeypatch.setattr(modelling, name, remembered(getattr(modelling, name)))


def assert_default_split(rows):
    known = rows[rows.survived.notna()].sort_values("passenger_id")
    trains = len(known) * 4 // 5
    assert list(known.role) == ["train"] * trains + ["holdout"] * (len(known) - trains)
    assert (rows.role[rows.survived.isna()] == "score").all()


def assert_prediction_quality(rows, role, cutoff=0.5):
    assert rows.passenger_id.is_unique and rows.probability.between(0, 1).all()
    assert (rows.predicted == (rows.probability > cutoff)).all()
    assert (
        brute_force.auc(
            rows.survived[rows.role == role], rows.probability[rows.role == role]
        )
        > MIN_AUC
    )


def assert_predictions_written(rows, data, folder):
    assert len(rows) == len(sql_frame(data, ONE_HOT_FEATURES))
    expected = rows[rows.survived.isna()].sort_values("passenger_id")
    written = read_csv_parts(folder / "predictions")
    assert list(written.columns) == ["PassengerId", "Survived"]
    assert (
        written.to_numpy().tolist()
        == expected[["passenger_id", "predicted"]].to_numpy().tolist()
    )


def assert_scored_by_best_fold(rows, merit):
    validation = rows[rows.role == "validation"]
    sizes = pd.crosstab(validation.fold, validation.survived)
    assert (
        list(sizes.index) == [0, 1, 2, 3, 4]
        and ((sizes.max() - sizes.min()) <= 1).all()
    )
    assert set(rows.fold[rows.role == "score"]) == {
        merit[validation.index].groupby(validation.fold).mean().idxmax()
    }


def assert_trials(table, folds):
    scores = np.array(table.fold_scores.tolist())
    assert scores.shape == (len(table), folds)
    np.testing.assert_allclose(
        [table.mean_score, table.std_score], [scores.mean(axis=1), scores.std(axis=1)]
    )
    assert (
        list(table.index[table.is_best]) == [table.mean_score.idxmax()]
        and table.mean_score.max() > 0.7
    )


def read_metrics(folder):
    return pd.read_parquet(folder / "metrics").set_index("metric").value


def dense_features(data):
    """The labelled passengers' one-hot features with mean-filled gaps, and their labels."""
    rows = sql_frame(data, ONE_HOT_FEATURES)
    numbers = (
        rows[["age", "fare", "pclass", "sibsp", "parch", "family"]]
        .dropna(axis=1, how="all")
        .astype(float)
    )
    flags = pd.DataFrame([dict.fromkeys(names, 1.0) for names in rows["flags"]]).fillna(
        0
    )
    known = pd.concat([numbers, flags], axis=1)[rows.survived.notna()]
    return known.fillna(known.mean()), rows.survived.dropna().to_numpy(int)


def test_one_hot_boosting_is_evaluated_and_refitted(
    spark, small_data, tmp_path, shared_selection
):
    evaluated = predictions.one_hot_boost_evaluate(
        spark, small_data, str(tmp_path), FAST_SETTINGS
    ).toPandas()
    assert_default_split(evaluated)
    assert_prediction_quality(evaluated, "holdout")
    is_right = evaluated.predicted == evaluated.survived
    np.testing.assert_allclose(
        evaluated.accuracy, is_right.groupby(evaluated.role).transform("mean")
    )
    refitted = predictions.one_hot_boost_predict(
        spark, small_data, str(tmp_path), FAST_SETTINGS
    ).toPandas()
    assert ((refitted.role == "train") == refitted.survived.notna()).all()
    assert_prediction_quality(refitted, "train")
    assert_predictions_written(refitted, small_data, tmp_path)


def test_a_rerun_replaces_the_predictions_and_extends_the_log(
    spark, small_data, tmp_path, shared_selection
):
    for _ in range(2):
        rows = predictions.categorical_boost_predict(
            spark, small_data, str(tmp_path), FAST_SETTINGS
        ).toPandas()
    assert_default_split(rows)
    assert_prediction_quality(rows, "holdout")
    assert_predictions_written(rows, small_data, tmp_path)
    accuracy = (
        ((rows.probability > 0.62) == rows.survived)
        .groupby(rows.role)
        .mean()
        .drop("score")
    )
    np.testing.assert_allclose(rows.accuracy, rows.role.map(accuracy))
    log = predictions.run_log(spark, str(tmp_path)).read().toPandas()
    assert sorted(log.run_id) == [1, 2] and list(log.test_acc) == pytest.approx(
        [accuracy.holdout] * 2
    )


@pytest.mark.parametrize(
    "job", [predictions.leaf_logistic_predict, predictions.voting_best_fold_predict]
)
def test_the_most_accurate_fold_scores_the_unlabelled(
    spark, small_data, tmp_path, job, shared_selection
):
    rows = job(spark, small_data, str(tmp_path), FAST_SETTINGS).toPandas()
    assert_prediction_quality(rows, "validation")
    assert_scored_by_best_fold(rows, rows.predicted == rows.survived)
    assert_predictions_written(rows, small_data, tmp_path)
    winner = rows[
        (rows.role == "validation") & (rows.fold == read_metrics(tmp_path).fold)
    ]
    assert read_metrics(tmp_path).accuracy == pytest.approx(
        (winner.predicted == winner.survived).mean()
    )
    if "members" in rows:
        np.testing.assert_allclose(
            rows.probability, np.array(rows.members.tolist()) @ [3, 4, 5, 2, 2] / 16
        )


def test_the_fold_with_the_largest_ks_sets_the_cutoff(
    spark, small_data, tmp_path, shared_selection
):
    rows = predictions.leaf_boost_ks_cutoff_predict(
        spark, small_data, str(tmp_path), FAST_SETTINGS
    ).toPandas()
    assert_prediction_quality(rows, "validation", rows.cutoff)
    assert_scored_by_best_fold(rows, rows.ks_pct)
    assert_predictions_written(rows, small_data, tmp_path)
    for _, fold in rows[rows.role == "validation"].groupby("fold"):
        cuts = np.unique(
            np.sort(fold.probability)[[len(fold) * j // 10 - 1 for j in range(1, 11)]]
        )
        ks, _ = brute_force.ks_iv(
            fold.probability.to_numpy(), fold.survived.to_numpy(), cuts
        )
        assert fold.ks_pct.iloc[0] == pytest.approx(100 * ks) and fold.cutoff.iloc[
            0
        ] in cuts.round(3)


def test_saved_chains_score_delivered_files_as_they_scored_in_the_fit(
    spark, small_data, tmp_path, shared_selection
):
    fitted = rescoring.fit_chains(
        spark, small_data, str(tmp_path / "chains"), FAST_SETTINGS
    ).toPandas()
    known = pd.read_parquet(
        Path(small_data) / "passengers_train.parquet", dtype_backend="pyarrow"
    )
    # Two made-up passengers, one of them delivered twice, share a ticket that the fit never saw.
    new = "".join(f"{number},,1,N,female,9,0,0,NEW,30,,Z\n" for number in (-1, -1, -2))
    (tmp_path / "train_1.csv").write_text(
        known.to_csv(index=False, header=TRAINING_LINES[0].split(",")) + new
    )
    delivered = {"deliveries": str(tmp_path / "train_1.csv")}
    scored = rescoring.score_deliveries(
        spark, delivered, str(tmp_path / "chains"), str(tmp_path / "out")
    ).toPandas()
    both = scored.merge(fitted, on=["chain", "passenger_id"])
    assert (
        len(both) == 2 * len(known) and (both.probability_x == both.probability_y).all()
    )
    assert (
        list(scored.fare[scored.passenger_id < 0]) == [15] * 6
        and scored.probability.between(0, 1).all()
    )
    assert (
        len(read_csv_parts(tmp_path / "out" / "one_hot" / "predictions"))
        == len(known) + 2
    )
