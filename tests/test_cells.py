"""Test per-cell aggregation and splitting of flag features in deep trees against a full scan of the patterns."""

import numpy as np

from tabscore.models import subtrees
from tabscore.models.features import FLAGS, NUMBER, Feature, FeatureSpace, Field
from tabscore.models.forests import ForestParams
from tabscore.models.trees import NO_FEATURE


def test_patterns_with_identical_flags_share_a_cell_and_route_to_correct_nodes():
    rng = np.random.default_rng(2)
    num_patterns = 3_000
    num_flag_fields = 40
    fields = [
        Field("x", NUMBER, tuple(range(300))),
        *(Field(f"t{k}", FLAGS, tuple("abc")) for k in range(num_flag_fields)),
    ]
    flags = [
        Feature(f"t{k}_{level}", k + 1, level)
        for k in range(num_flag_fields)
        for level in (1, 2, 3)
    ]
    space = FeatureSpace(tuple(fields), (Feature("x", 0), *flags))
    cell_codes = rng.integers(0, 4, (12, num_flag_fields))
    # Make two cells differ only in the first flag field, which does not fit in a 64-bit key with the other fields.
    cell_codes[1] = [3 - cell_codes[0, 0], *cell_codes[0, 1:]]
    codes = np.column_stack(
        [rng.integers(0, 302, num_patterns), cell_codes[np.arange(num_patterns) % 12]]
    ).astype(np.int16)
    sums = rng.binomial(2, (np.arange(num_patterns) % 12 + codes[:, 0] / 40) / 20) + 2j
    splitter = subtrees._Splitter.of(
        ForestParams(1, 7, "gini", False, 60),
        space,
        [range(302), *[[0.5]] * len(flags)],
    )
    ((_, patterns, frontier),) = subtrees._init_roots(
        splitter, subtrees._block(space, 0, codes, sums), [0]
    )
    assert frontier.size.tolist() == [num_patterns // 12] * 12

    node_masks = {1: np.ones(num_patterns, bool)}
    while len(frontier.keys):
        nodes = splitter.choose(frontier.keys, splitter.tally(patterns, frontier))
        assert nodes["sums"].tolist() == [
            sums[node_masks[key]].sum() for key in nodes["key"]
        ]
        for key, feature, code in nodes[nodes["feature"] != NO_FEATURE][
            ["key", "feature", "code"]
        ].tolist():
            _, column, level = space.features[feature]
            right_mask = codes[:, column] == level if level else codes[:, column] > code
            node_masks |= {
                2 * key: node_masks[key] & ~right_mask,
                2 * key + 1: node_masks[key] & right_mask,
            }
        frontier = splitter.descend(patterns, frontier, nodes)
    assert len(node_masks) > 24
