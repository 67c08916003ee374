"""Translate fitted trees to Spark SQL over the ``codes`` column, so scoring needs no Python worker.

Each tree becomes nested conditionals, and each row evaluates a single path. A split on a leaf flag is replaced by
that leaf's path predicate. The trees are wrapped in one array inside a higher-order function so that Spark interprets
them, because generated code for thousands of splits would exceed the JVM's compilation size limit.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence

import numpy as np
from pyspark.sql import Column
from pyspark.sql.functions import expr

from tabscore.models.features import FeatureSpace
from tabscore.models.patterns import apply_to_codes
from tabscore.models.trees import NO_FEATURE, Tree

# Spark interprets these expressions, so above this many comparisons per row, leaf flags are computed on Arrow batches.
MAX_FLAG_COMPARISONS = 100


def margin_expr(space: FeatureSpace, trees: Sequence[Tree], start: float) -> Column:
    """Build an expression for ``start`` plus each row's leaf values, summed in tree order."""
    paths = [dict(_iter_leaf_conditions(tree, 0, [])) for tree in space.leaf_trees]
    flags = {
        (col_idx, level): leaf_conditions[leaf]
        for col_idx, leaf_conditions in enumerate(paths, start=len(space.fields))
        for level, leaf in enumerate(sorted(leaf_conditions), start=1)
    }
    values = (
        _subtree_sql(
            tree, 0, [f"{value!r}D" for value in tree.nodes["value"].tolist()], flags
        )
        for tree in trees
    )
    return expr(
        f"aggregate(array({', '.join([f'{float(start)!r}D', *values])}), 0D, (sum, value) -> sum + value)"
    )


def max_flag_comparisons(space: FeatureSpace, trees: Sequence[Tree]) -> int:
    """Return an upper bound on the comparisons per row needed to evaluate leaf flags while traversing ``trees``."""
    return sum(tree.depth for tree in trees) * max(
        (tree.depth for tree in space.leaf_trees), default=0
    )


def leaf_indices_expr(space: FeatureSpace) -> Column:
    """Build an expression for the indices of each row's active leaf flags, one per tree."""
    if sum(tree.depth for tree in space.leaf_trees) > MAX_FLAG_COMPARISONS:
        n_fields = len(space.fields)
        offsets = np.cumsum(
            [-1, *(width - 1 for width in space.widths[n_fields:-1])], dtype=np.int32
        )
        return apply_to_codes(
            space, lambda codes: codes[:, n_fields:] + offsets, "array<int>"
        )
    index_exprs, offset = [], 0
    for tree in space.leaf_trees:
        flag_indices = offset + np.searchsorted(
            tree.leaves(), np.arange(len(tree.nodes))
        )
        index_exprs.append(
            _subtree_sql(tree, 0, list(map(str, flag_indices.tolist())), {})
        )
        offset += len(tree.leaves())
    return expr(
        f"transform(array({', '.join(index_exprs)}), flag -> CAST(flag AS int))"
    )


def _subtree_sql(
    tree: Tree, place: int, values: Sequence[str], flags: Mapping[tuple[int, int], str]
) -> str:
    node = tree.nodes[place]
    if node["feature"] == NO_FEATURE:
        return values[place]
    left, right = (
        _subtree_sql(tree, node["left"] + side, values, flags) for side in (0, 1)
    )
    return f"if({flags.get((node['column'], node['low'])) or _left_condition_sql(tree, place)}, {left}, {right})"


def _iter_leaf_conditions(
    tree: Tree, place: int, conditions: Sequence[str]
) -> Iterator[tuple[int, str]]:
    """Yield the node index and SQL path predicate of each leaf in the subtree rooted at ``place``."""
    node = tree.nodes[place]
    if node["feature"] == NO_FEATURE:
        yield place, " AND ".join(conditions) or "true"
    else:
        yield from _iter_leaf_conditions(
            tree, node["left"], [*conditions, _left_condition_sql(tree, place)]
        )
        yield from _iter_leaf_conditions(
            tree,
            node["left"] + 1,
            [*conditions, f"NOT ({_left_condition_sql(tree, place)})"],
        )


def _left_condition_sql(tree: Tree, place: int) -> str:
    col_idx, low, high, subset = tree.nodes[["column", "low", "high", "subset"]][place]
    code = f"codes[{col_idx}]"
    if subset:
        return f"{code} NOT IN ({', '.join(f'{right_code}S' for right_code in np.flatnonzero(tree.subsets[subset]))})"
    if low == high:
        return f"{code} = {low}S"
    return f"{code} <= {high}S" + (f" AND {code} >= {low}S" if low else "")
