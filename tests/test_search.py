"""Tests for candidate sampling and selection in hyperparameter search."""

import math

import pytest
from tabscore.models.search import Range, best_trial, best_score_index, bayesian_search


def test_best_score_index_returns_first_tie_and_ignores_nan():
    assert best_score_index([math.nan, 0.5, 0.7, 0.7]) == 2


def test_bayesian_search_converges_towards_optimum(spark):
    search_space = {
        "rate": Range(1e-4, 1.0, log=True),
        "depth": Range(1, 21),
        "fixed": Range(2.0, 2.0),
    }

    def objective(candidate):
        return [
            -((math.log10(candidate["rate"]) + 3) ** 2)
            - ((candidate["depth"] - 15) / 5) ** 2
        ]

    trials = bayesian_search(
        spark, search_space, objective, random_trials=3, guided_trials=12, seed=0
    )
    assert len({tuple(trial.candidate.values()) for trial in trials}) == 15
    assert best_trial(trials).mean > -0.1 > best_trial(trials[:3]).mean
