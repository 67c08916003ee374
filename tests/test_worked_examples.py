"""Tests for jobs on small inputs with hand-computed results. All names and logs are synthetic."""

import math
from datetime import datetime

import pandas as pd
import pytest

from tabscore.plans import deliveries, experiments, profiles, scores, screening
from tests.awkward_tables import write_rows
from tests.support import assert_same_rows

PASSENGERS = [
    (1, 1, 1, "A, Mrs. B", "female", 20.0, 0, 0, "T", 30.0, None, "S"),
    (2, 1, 1, "A, Mrs. C", "female", 40.0, 0, 0, "T", 30.0, "C1", "S"),
    (3, 0, 3, "D, Mr. E", "male", None, 0, 0, "U", 7.0, None, "S"),
]


@pytest.fixture
def run(spark, tmp_path):
    def run_job(job, **tables):
        for name, rows in tables.items():
            write_rows(tmp_path / f"{name}.parquet", name, rows)
        return job(spark, str(tmp_path)).collect()

    return run_job


def make_score_log_rows(*entries):
    """Build score log rows from ``(passenger_id, model_name, fold, score, label)`` tuples, dated one day apart."""
    return [
        (day, *entry[:3], datetime(2024, 1, day), *entry[3:])
        for day, entry in enumerate(entries, start=1)
    ]


def test_cv_summary_ranks_by_mean_score_and_disqualifies_candidates_with_failed_folds(
    run,
):
    rows = [
        (1, i, fold, "{}", score)
        for i, cv_scores in enumerate([(0.6, 0.8), (0.7, 0.7), (0.9, None)], 1)
        for fold, score in enumerate(cv_scores)
    ]
    expected = [
        (1, 1, "{}", 2, 0, 0.7, 0.1, 1, True),
        (1, 2, "{}", 2, 0, 0.7, 0.0, 2, False),
        (1, 3, "{}", 2, 1, None, None, None, False),
    ]
    assert_same_rows(run(experiments.cv_summary, fold_scores=rows + rows[:1]), expected)


def test_early_stopping_triggers_after_thirty_rounds_without_improvement(run):
    curves = [
        (peak, 0, step, 0.9 if step == peak else 0.6)
        for peak in (31, 32)
        for step in range(1, 41)
    ]
    expected = [(31, 40, 31, 0.9, None), (32, 40, 1, 0.6, 31)]
    assert_same_rows(run(experiments.early_stop_rounds, round_scores=curves), expected)


def test_sweep_does_not_stop_before_fourth_run(run):
    test_accs = [0.5, 0.7, 0.7, 0.6, 0.9]
    runs = [
        (10 - day, 1, datetime(2024, 1, day), *[None] * 8, 0.8, acc)
        for day, acc in enumerate(test_accs, start=1)
    ]
    assert run(experiments.sweep_stop_point, run_log=runs) == [(1, 5, 4, 6, 8, 0.7)]


def test_computes_ks_by_segment_and_by_fold(run):
    log_rows = make_score_log_rows(
        *[
            (1, "m", 0, score, label)
            for score, label in [(0.1, 0), (0.4, 1), (0.45, 0), (0.9, 1)]
        ],
        *[(3, "m", 1, score, label) for score, label in [(0.6, 0), (0.7, 1)]],
    )
    by_segment = run(scores.segment_ks, score_log=log_rows, passengers_train=PASSENGERS)
    assert_same_rows(
        by_segment,
        [("m", "female", 1, 4, 2, 4, 50.0), ("m", "male", 3, 2, 1, 2, 100.0)],
    )
    by_fold = run(scores.best_fold_from_scores, score_log=log_rows)
    assert_same_rows(
        by_fold,
        [
            ("m", 0, 4, 0.75, 50.0, 0.1, True, False),
            ("m", 1, 2, 0.5, 100.0, 0.6, False, True),
        ],
    )


def test_grouped_density_matches_gaussian_kde(run):
    curve = sorted(
        row
        for row in run(profiles.grouped_density, passengers_train=PASSENGERS)
        if row.level == "female"
    )
    bandwidth = math.sqrt(200) * 2**-0.2
    density = (
        (math.exp(-2) + math.exp(-((2 + 20 / bandwidth) ** 2) / 2))
        / 2
        / (bandwidth * math.sqrt(2 * math.pi))
    )
    assert len(curve) == 100 and curve[0][4:] == pytest.approx(
        (bandwidth, 20 - 2 * bandwidth, density)
    )
    assert curve[-1][4:] == pytest.approx((bandwidth, 40 + 2 * bandwidth, density))


def test_schema_inference_uses_widest_type_per_column(run):
    lines = [
        "header",
        "1,1,N,male,5,0,0,17,1.5,,S",
        '2,1,N,male,,0,0,"A 17",2,,S',
        "3,cut short",
    ]
    rows = [
        (line_no, "test_1.csv", line_no, datetime(2024, 1, 1), line)
        for line_no, line in enumerate(lines, start=1)
    ]
    actual = {
        row.column_name: row[2:]
        for row in run(deliveries.csv_infer_types, manifest_lines=rows)
    }
    expected = {
        "age": ("bigint", 1, 1),
        "fare": ("double", 2, 0),
        "ticket": ("string", 2, 0),
        "cabin": (None, 0, 2),
    }
    assert len(actual) == 11 and expected.items() <= actual.items()


def test_profile_report_matches_expected_statistics(run):
    report = run(
        profiles.profile_report, passengers_train=PASSENGERS, passengers_test=[]
    )
    sections = {
        "missing_train": {"age": 1 / 3, "cabin": 2 / 3},
        "rate_sex": {"female": 1, "male": 0},
        "rate_pclass": {"1": 1, "3": 0},
        "rate_sexpclass": {"female1": 1, "male3": 0},
        "rate_embarked": {"S": 2 / 3},
        "rate_parch": {"0": 2 / 3},
        "rate_sibsp": {"0": 2 / 3},
        "title": {"Mrs": 2, "Mr": 1},
        "shared_ticket": {"T": 2},
        "age_by_pclass": {"1|1": 30},
        "age_by_sex": {"female|1": 30},
        "fare_by_pclass": {"1|1": 15, "3|0": 7},
    }
    assert_same_rows(
        report,
        [
            (name, item, float(stats[item]))
            for name, stats in sections.items()
            for item in stats
        ],
    )


def test_screening_jobs_accept_custom_tables_columns_and_bin_counts(spark, tmp_path):
    days = [datetime(2024, 1, 1)] * 4 + [datetime(2024, 9, 1)] * 4
    loans = {
        "p d": [0.1, 0.2, 0.3, 0.4, 0.1, 0.3, 0.3, 0.4],
        "bad": [0, 0, 0, 1, *[None] * 4],
        "day": days,
    }
    pd.DataFrame(loans).to_parquet(tmp_path / "loans.parquet", coerce_timestamps="us")
    source = scores.ScoreSource(
        "loans", "p d", "bad", "day", model_name=None, score_id=None
    )
    data_dir = str(tmp_path)
    ks_rows = (
        scores.score_ks_table(spark, data_dir, source, bins=2)
        .select("upper", "positives", "ks_pct")
        .collect()
    )
    assert_same_rows(ks_rows, [(0.2, 0, 200 / 3), (0.4, 1, 0.0)])
    assert scores.score_psi(
        spark, data_dir, source=source, bins=2
    ).first().psi == pytest.approx(math.log(3) / 4)
    assert screening.feature_ks_iv(
        spark, data_dir, "loans", ["p d"], "bad", bins=2
    ).collect() == [("p d", 2, 0.0, 1.0)]
