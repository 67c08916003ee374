"""Validate the node tables of saved forests by routing the training rows through the trees."""

from dataclasses import replace

import numpy as np
import pandas as pd
import pytest

from tabscore.models import forests
from tabscore.models.features import UNKNOWN_LEVEL
from tabscore.plans import audits
from tabscore.plans.preparation_sql import CATEGORICAL_FEATURE_TABLE
from tests.support import sql_frame


def assert_rows_reach_their_nodes(nodes, labels, get_left_mask):
    def compute_weighted_gini(mask):
        return 2 * labels[mask].sum() * (1 - labels[mask].mean())

    node_masks = {1: np.ones(len(labels), bool)}
    for node in nodes.sort_values("node").itertuples():
        mask = node_masks.pop(node.node)
        assert (node.n, node.positives) == (mask.sum(), labels[mask].sum())
        if pd.notna(node.feature):
            left = mask & get_left_mask(node)
            right = mask & ~get_left_mask(node)
            node_masks |= {2 * node.node: left, 2 * node.node + 1: right}
            assert node.gain == pytest.approx(
                compute_weighted_gini(mask)
                - compute_weighted_gini(left)
                - compute_weighted_gini(right),
                abs=1e-9,
            )
    assert not node_masks


def test_split_rules_list_left_branch_categories(spark, small_data):
    rules = audits.category_split_rules(spark, small_data).toPandas()
    training_data = sql_frame(small_data, CATEGORICAL_FEATURE_TABLE).dropna(
        subset="survived"
    )

    def get_left_mask(node):
        values = training_data[node.feature]
        if pd.isna(node.threshold):
            return values.fillna(UNKNOWN_LEVEL).isin(node.levels).to_numpy()
        return ~(values > node.threshold).to_numpy()

    assert_rows_reach_their_nodes(
        rules, training_data.survived.to_numpy(), get_left_mask
    )
    assert rules.levels.dropna().map(len).max() > 2
