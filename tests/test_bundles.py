"""Test histograms aggregated over bundled feature codes against per-column aggregation."""

import numpy as np

from tabscore.models import blocks, bundles
from tabscore.models.trees import Tree, make_leaf_nodes


def test_correlated_columns_are_bundled_without_changing_histograms():
    rng = np.random.default_rng(1)
    num_patterns = bundles.MIN_PATTERNS
    bins_per_column = [300, *[9] * 20, 300]
    group_ids = rng.integers(0, 100, num_patterns)
    correlated_columns = [rng.integers(0, 9, 100)[group_ids] for _ in range(20)]
    codes = np.column_stack(
        [
            rng.integers(0, 300, num_patterns),
            *correlated_columns,
            rng.integers(0, 300, num_patterns),
        ]
    )
    sums = (rng.normal(size=num_patterns) + 1j * rng.random(num_patterns)) * (
        rng.random(num_patterns) < 0.8
    )
    block = blocks._with_bundles(
        bins_per_column,
        blocks.Block(0, codes, sums[None], sums[None], np.zeros((1, num_patterns))),
    )
    assert [bundle.columns for bundle in block.bundles] == [list(range(1, 21))]

    nodes = make_leaf_nodes(np.arange(3), np.zeros(3))
    offsets = np.cumsum([0, *bins_per_column])
    nodes["feature"][0], nodes["high"][0], nodes["left"][0] = 0, 99, 1
    tree = Tree(nodes, np.zeros((1, 300), bool), 1)
    leaf_ids = 1 + (codes[:, 0] > 99)
    for requested_nodes in ([2, 1], [2]):
        request = (tree, np.array(requested_nodes), 0, (), lambda stats, *_: stats)
        ((_, actual),) = blocks._compute_block_histograms(offsets, [request], block)
        expected = [
            sums[(leaf_ids == node) & (column == code)].sum()
            for node in requested_nodes
            for column, num_bins in zip(codes.T, bins_per_column, strict=True)
            for code in range(num_bins)
        ]
        np.testing.assert_allclose(
            actual.dense()[: len(expected)], expected, rtol=1e-12
        )
