"""Tests that models with production settings outperform a baseline predicting that only women survive."""

from dataclasses import replace
from pathlib import Path

import numpy as np
import pandas as pd
import pytest

from tabscore.plans import predictions
from tests import brute_force


@pytest.fixture(scope="module")
def people(medium_data):
    tables = [
        pd.read_parquet(Path(medium_data) / f"passengers_{split}.parquet")
        for split in ("train", "test")
    ]
    return pd.concat(tables).set_index("passenger_id")


def auc_gain_over_sex_baseline(scored_df, passengers):
    holdout = scored_df.where("role = 'holdout'").toPandas()
    is_female = passengers.sex[holdout.passenger_id] == "female"
    return brute_force.auc(holdout.survived, holdout.probability) - brute_force.auc(
        holdout.survived, is_female
    )


@pytest.mark.parametrize(
    ("job", "lead"),
    [
        (predictions.one_hot_boost_evaluate, 0.1),
        (predictions.categorical_boost_predict, 0.1),
    ],
)
def test_holdout_auc_beats_baseline(spark, medium_data, people, job, lead):
    assert auc_gain_over_sex_baseline(job(spark, medium_data), people) >= lead
