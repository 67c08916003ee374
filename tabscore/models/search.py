"""Hyperparameter search. Each trial runs a distributed cross-validation."""

from __future__ import annotations

import math
import random
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from itertools import product
from statistics import NormalDist

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from tabscore.models.trials import Candidate, Trial, TrialLog
from tabscore.operators.reshaping import create_small_table
from tabscore.session import map_concurrently

Grid = Mapping[str, Sequence]
# Evaluates a candidate and returns either its per-fold scores or a complete Trial.
Objective = Callable[[Candidate], list[float] | Trial]

# The surrogate model's length scale on the unit cube, its noise relative to the score variance, and the
# number of random candidates sampled to choose the next trial.
_LENGTH_SCALE, _NOISE, _OPTIONS = 0.5, 0.01, 1000


@dataclass(frozen=True)
class Range:
    """A search range from ``low`` to ``high``: log-scaled if ``log`` is set, otherwise integer if both bounds are."""

    low: float
    high: float
    log: bool = False

    @property
    def sql_type(self) -> str:
        return (
            "int"
            if isinstance(self.low, int) and isinstance(self.high, int) and not self.log
            else "double"
        )

    def draw(self, rng: random.Random) -> float:
        if self.log:
            return min(self.low * (self.high / self.low) ** rng.random(), self.high)
        return (
            rng.randint(self.low, self.high)
            if self.sql_type == "int"
            else rng.uniform(self.low, self.high)
        )

    def place(self, value: float) -> float:
        """Normalize ``value`` from this range to [0, 1]."""
        scale = math.log if self.log else float
        return (scale(value) - scale(self.low)) / (
            scale(self.high) - scale(self.low) or 1
        )


def best_score_index(scores: Sequence[float]) -> int:
    """Return the index of the highest score, taking the first on ties. NaN ranks lowest."""
    return int(np.argmax(np.nan_to_num(scores, nan=-np.inf)))


def best_trial(trials: Sequence[Trial]) -> Trial:
    """Return the trial with the highest mean score, taking the earliest on ties."""
    return trials[best_score_index([trial.mean for trial in trials])]


def grid_candidates(grid: Grid) -> list[Candidate]:
    """Return all combinations, sorted ascending by the parameters as listed. An empty grid gives one candidate."""
    return [
        dict(zip(grid, values, strict=True))
        for values in product(*map(sorted, grid.values()))
    ]


def random_candidates(grid: Grid, count: int, seed: int) -> list[Candidate]:
    """Sample up to ``count`` combinations without replacement. Deterministic for a given seed."""
    shape = [len(values) for values in grid.values()]
    flat_indices = random.Random(seed).sample(
        range(math.prod(shape)), min(count, math.prod(shape))
    )
    return [
        {
            name: grid[name][index]
            for name, index in zip(
                grid, np.unravel_index(flat_index, shape), strict=True
            )
        }
        for flat_index in flat_indices
    ]


def run_trials(
    spark: SparkSession,
    candidates: Sequence[Candidate],
    evaluate: Objective,
    log: TrialLog | None = None,
) -> list[Trial]:
    """Evaluate independent candidates concurrently, reusing any results already in ``log``."""
    return list(
        map_concurrently(
            spark,
            lambda args: _run_trial(*args, evaluate, log),
            enumerate(candidates, start=1),
        )
    )


def bayesian_search(
    spark: SparkSession,
    ranges: Mapping[str, Range],
    evaluate: Objective,
    random_trials: int,
    guided_trials: int,
    seed: int,
    constrain: Callable[[Candidate], Candidate] = dict,
    log: TrialLog | None = None,
) -> list[Trial]:
    """Run random trials, then sequentially evaluate the candidate with the highest expected improvement.

    Expected improvement comes from a Gaussian process fitted to the observed scores (Snoek, Larochelle and Adams,
    2012). ``constrain`` maps a sampled candidate to the nearest feasible one.

    Each trial is appended to ``log`` on completion. Candidates depend only on the seed and earlier scores, so a
    restarted search replays the logged trials without refitting and resumes exactly where it stopped.
    """
    rng = random.Random(seed)

    def sample_candidates(count: int) -> list[Candidate]:
        return [
            constrain({name: bounds.draw(rng) for name, bounds in ranges.items()})
            for _ in range(count)
        ]

    def normalize(candidates: Sequence[Candidate]) -> np.ndarray:
        return np.array(
            [
                [bounds.place(candidate[name]) for name, bounds in ranges.items()]
                for candidate in candidates
            ]
        )

    trials = run_trials(spark, sample_candidates(random_trials), evaluate, log)
    for _ in range(guided_trials):
        observed = [trial.candidate for trial in trials]
        pool = [
            candidate
            for candidate in sample_candidates(_OPTIONS)
            if candidate not in observed
        ] or observed
        scores = np.nan_to_num([trial.mean for trial in trials])
        next_candidate = pool[
            best_score_index(
                _expected_improvement(normalize(observed), scores, normalize(pool))
            )
        ]
        trials.append(_run_trial(len(trials) + 1, next_candidate, evaluate, log))
    return trials


def trial_table(
    spark: SparkSession, trials: Sequence[Trial], number_col: str
) -> DataFrame:
    """Return one row per trial with a 1-based ``number_col``, its numeric parameters, its scores and ``is_best``."""
    best = best_trial(trials)
    param_types = {
        name: (
            "int"
            if all(isinstance(trial.candidate[name], int) for trial in trials)
            else "double"
        )
        for name in best.candidate
    }
    rows = [
        (
            trial_number,
            *[trial.candidate[name] for name in param_types],
            trial.fold_scores,
            trial.mean,
            float(np.std(trial.fold_scores)),
            trial is best,
        )
        for trial_number, trial in enumerate(trials, start=1)
    ]
    column_defs = [
        f"{number_col} int",
        *(f"{name} {dtype}" for name, dtype in param_types.items()),
    ]
    score_schema = "fold_scores array<double>, mean_score double, std_score double, is_best boolean"
    return create_small_table(spark, rows, ", ".join([*column_defs, score_schema]))


def _run_trial(
    trial_number: int, candidate: Candidate, evaluate: Objective, log: TrialLog | None
) -> Trial:
    result = (log and log.find(candidate)) or evaluate(candidate)
    trial = result if isinstance(result, Trial) else Trial(candidate, result)
    if log:
        log.append(trial_number, trial)
    return trial


def _expected_improvement(
    observed: np.ndarray, scores: np.ndarray, candidates: np.ndarray
) -> np.ndarray:
    def matern_kernel(points: np.ndarray) -> np.ndarray:
        distance = (
            math.sqrt(5)
            * np.linalg.norm(points[:, None] - observed, axis=2)
            / _LENGTH_SCALE
        )
        return (1 + distance + distance**2 / 3) * np.exp(-distance)

    standardized = (scores - scores.mean()) / (scores.std() or 1)
    cross_cov = matern_kernel(candidates)
    weights = np.linalg.solve(
        matern_kernel(observed) + _NOISE * np.eye(len(observed)), cross_cov.T
    ).T
    posterior_std = np.sqrt(np.maximum(1 - (weights * cross_cov).sum(axis=1), 1e-12))
    z_scores = (weights @ standardized - standardized.max()) / posterior_std
    normal = NormalDist()
    return posterior_std * np.array(
        [z * normal.cdf(z) + normal.pdf(z) for z in z_scores]
    )
