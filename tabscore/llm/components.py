"""Distributed connected components for graphs of any size."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, coalesce, col, explode, lit, min_by, xxhash64

from tabscore.operators.joins import join_lookups
from tabscore.storage import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``(node, root)`` for each non-isolated node in ``edges`` (``a``, ``b``); ``root`` identifies its component.

    Each iteration contracts the nodes that select the same leader: the first node in their neighborhood under a
    new pseudo-random ordering. This halves even a path graph, so the number of iterations is logarithmic (Lacki,
    Mirrokni and Wlodarczyk, 2018). Leaders are selected by aggregation, so the neighbors of a high-degree node are
    never collected in one place.
    """
    mappings, edges = [], _simplify_edges(edges)
    while not edges.isEmpty():
        endpoints = edges.select(
            explode(array("a", "b")).alias("node"), array("a", "b").alias("pair")
        )
        neighbors = endpoints.select("node", explode("pair").alias("near"))
        leader = min_by("near", xxhash64(lit(len(mappings)), "near"))
        mappings.append(
            materialize(neighbors.groupBy("node").agg(leader.alias("root")))
        )
        edges = _simplify_edges(
            _replace(_replace(edges, "a", mappings[-1]), "b", mappings[-1])
        )
    roots = mappings.pop() if mappings else edges.toDF("node", "root")
    for mapping in reversed(mappings):
        roots = _replace(mapping, "root", roots)
    return roots


def spanning_star_edges(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Reduce the edges ``(a, b)`` within a task to one edge per non-root node, preserving connectivity."""
    nodes, indices = np.unique(np.concatenate([a, b]), return_inverse=True)
    (left, right), roots = indices.reshape(2, -1), np.arange(len(nodes))
    while (unmerged := roots[left] != roots[right]).any():
        left = roots[left[unmerged]]
        right = roots[right[unmerged]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while (roots[roots] != roots).any():
            roots = roots[roots]
    non_root_mask = roots != np.arange(len(nodes))
    return nodes[roots[non_root_mask]], nodes[non_root_mask]


def _simplify_edges(edges: DataFrame) -> DataFrame:
    """Remove self-loops and duplicate edges, and materialize the result."""
    return materialize(
        edges.where("a <> b")
        .selectExpr("least(a, b) AS a", "greatest(a, b) AS b")
        .distinct()
    )


def _replace(df: DataFrame, name: str, roots: DataFrame) -> DataFrame:
    """Replace each node in column ``name`` with its root, if it has one. High-degree nodes are salted to avoid skew."""
    joined = join_lookups(
        df, [roots.select(col("node").alias(name), col("root").alias("new"))]
    )
    return joined.withColumn(name, coalesce("new", name)).select(*df.columns)
