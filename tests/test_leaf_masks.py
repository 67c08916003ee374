"""Tests that bitmask leaf lookup matches tree traversal."""

import numpy as np
import pytest

from tabscore.models.ensembles import TreeEnsemble
from tabscore.models.features import NUMBER, FeatureSpace, Field
from tabscore.models.trees import MAX_CODE, Tree, make_leaf_nodes

COLUMNS, WIDTH = 4, 40


def random_tree(rng, num_leaves):
    """Build a random tree with range and subset splits, plus two unreachable nodes to simulate pruning."""
    nodes = make_leaf_nodes(
        np.arange(2 * num_leaves + 1), rng.normal(size=2 * num_leaves + 1)
    )
    leaf_depths = {0: 0}
    for left_child in range(3, len(nodes), 2):
        parent = rng.choice(list(leaf_depths))
        subset = rng.integers(3)
        lower_bound = rng.integers(3)
        bounds = (
            (0, MAX_CODE) if subset else (lower_bound, rng.integers(lower_bound, 30))
        )
        nodes[parent] = (
            0,
            rng.integers(2 if subset else COLUMNS),
            *bounds,
            subset,
            left_child,
            0,
            0,
        )
        leaf_depths |= dict.fromkeys(
            [left_child, left_child + 1], leaf_depths.pop(parent) + 1
        )
    return Tree(
        nodes,
        np.vstack([np.zeros(WIDTH, bool), rng.random((2, WIDTH)) < 0.5]),
        max(leaf_depths.values()),
    )


@pytest.mark.parametrize(
    ("leaves", "walked"),
    [(1, True), (2, False), (8, False), (9, False), (64, False), (65, True)],
)
def test_small_trees_skip_traversal_with_same_flags_and_margins(
    leaves, walked, monkeypatch
):
    rng = np.random.default_rng(leaves)
    trees = [
        random_tree(rng, num_leaves)
        for num_leaves in (1, leaves, leaves, (leaves + 1) // 2)
    ]
    codes = rng.integers(0, WIDTH, (9_000, COLUMNS), np.int16)
    expected_flags = np.column_stack(
        [np.searchsorted(tree.leaves(), tree.route(codes)) + 1 for tree in trees]
    )
    expected_margins = sum((tree.predict(codes) for tree in trees), 0.25)
    if not walked:
        monkeypatch.setattr(Tree, "route", lambda *_: pytest.fail("A tree was walked."))
    space = FeatureSpace(
        tuple(Field(name, NUMBER, tuple(range(WIDTH - 2))) for name in "abcd"), ()
    )
    np.testing.assert_array_equal(
        space.with_leaves(trees).expand(codes), np.hstack([codes, expected_flags])
    )
    np.testing.assert_array_equal(
        TreeEnsemble(space, tuple(trees), 0.25).margins(codes), expected_margins
    )
