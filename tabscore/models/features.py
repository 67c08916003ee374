"""The fitted feature space that encodes rows as model inputs.

A *field* is an input column encoded as a small integer: a numeric bin index or a categorical level index,
with 0 for a missing value or unseen level. A *feature* is a model input and the unit of feature
selection. All one-hot flags of a column, or of a tree's leaves, share one code, so hundreds of flags
cost no more than their few source columns.
"""

from __future__ import annotations

import math
import zlib
from collections import defaultdict
from collections.abc import Iterable, Sequence
from dataclasses import dataclass, replace
from functools import cached_property
from itertools import pairwise
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_position,
    coalesce,
    concat,
    crc32,
    expr,
    get,
    lit,
    when,
)

from tabscore.functions.missing import finite, nan_to_null
from tabscore.functions.names import column, collection_literal, quoted
from tabscore.models.leaf_masks import LeafMasks
from tabscore.models.trees import MAX_CODE, Tree
from tabscore.operators.binning import StrideCuts, fit_bins, value_counts
from tabscore.operators.encoding import MAX_LEVELS, collect_levels, aggregate_by_levels
from tabscore.operators.reshaping import to_long
from tabscore.session import run_concurrently

NUMBER = "number"
FLAGS = "flags"
CATEGORY = "category"
# Matches the MLlib default. More bins give finer splits but leave more distinct patterns to train on.
MAX_BINS = 32
# Level name for code 0 of a categorical field.
UNKNOWN_LEVEL = "(missing or unseen)"
# Maximum thresholds to inline as comparisons, which Spark compiles. Longer lists use an interpreted binary search.
_INLINE_LIMIT = 64
# Maximum levels to search linearly. Longer lists use a CRC32 hash lookup.
_MAX_INLINE_LEVELS = 32


class Field(NamedTuple):
    """An input column with its ascending thresholds (numeric) or its levels (categorical)."""

    name: str
    kind: str
    values: tuple

    @property
    def width(self) -> int:
        """The number of possible codes, including 0."""
        return len(self.values) + (2 if self.kind == NUMBER else 1)

    def code(self) -> Column:
        """Encode each value as the 1-based index of its level, or of the first threshold at or above it."""
        if self.kind != NUMBER:
            return coalesce(
                _level_index(self.values, column(self.name).cast("string")), lit(0)
            )
        if len(self.values) <= _INLINE_LIMIT:
            value = f"CAST({quoted(self.name)} AS double)"
            cases = " ".join(
                f"WHEN {value} <= {float(cut)!r}D THEN {code}"
                for code, cut in enumerate(self.values, 1)
            )
            return expr(
                f"CASE WHEN {value} IS NULL OR isnan({value}) THEN 0 {cases} ELSE {self.width - 1} END"
            )
        col = column(self.name).cast("double")
        thresholds = collection_literal(list(self.values), "array<double>")
        steps = collection_literal(
            [2**power for power in reversed(range(len(self.values).bit_length()))],
            "array<int>",
        )

        def bisect(code: Column, step: Column) -> Column:
            return when(col > get(thresholds, code + step - 2), code + step).otherwise(
                code
            )

        return when(nan_to_null(col).isNull(), 0).otherwise(
            aggregate(steps, lit(1), bisect)
        )


class Feature(NamedTuple):
    """An encoded ``column`` or, if ``level`` is nonzero, the one-hot flag for that level of the column."""

    name: str
    column: int
    level: int = 0


@dataclass(frozen=True)
class FeatureSpace:
    """The input ``fields``, the selected ``features``, and the trees that each add a leaf index column."""

    fields: tuple[Field, ...]
    features: tuple[Feature, ...]
    leaf_trees: tuple[Tree, ...] = ()

    @classmethod
    def fit(
        cls,
        rows: DataFrame,
        numbers: Sequence[str] = (),
        flagged: Sequence[str] = (),
        categories: Sequence[str] = (),
        max_bins: int = MAX_BINS,
        max_levels: int = MAX_LEVELS,
    ) -> FeatureSpace:
        """Fit bin thresholds and categorical levels without using labels.

        ``flagged`` columns are one-hot encoded; ``categories`` each become one unordered feature. If they
        have more than ``max_levels`` levels in total, the fit fails rather than dropping any.
        """
        categorical_cols = [*flagged, *categories]
        thresholds, levels = run_concurrently(
            rows.sparkSession,
            lambda: fit_thresholds(rows, numbers, max_bins),
            lambda: collect_levels(
                aggregate_by_levels(rows, categorical_cols),
                categorical_cols,
                max_levels,
            ),
        )
        fields = [
            Field(name, NUMBER, thresholds.get(name, ())) for name in sorted(numbers)
        ]
        fields += [
            Field(name, CATEGORY, tuple(levels[name])) for name in sorted(categories)
        ]
        fields += [Field(name, FLAGS, tuple(levels[name])) for name in sorted(flagged)]
        if too_wide := [field.name for field in fields if field.width > MAX_CODE]:
            raise ValueError(
                f"{too_wide} have more than {MAX_CODE - 1} bins or levels; use ordinal codes as numbers."
            )
        column_features = [
            Feature(field.name, idx)
            for idx, field in enumerate(fields)
            if field.kind != FLAGS
        ]
        one_hot_features = [
            Feature(f"{field.name}_{level}", idx, code)
            for idx, field in enumerate(fields)
            if field.kind == FLAGS
            for code, level in enumerate(field.values, start=1)
        ]
        return cls(tuple(fields), (*column_features, *sorted(one_hot_features)))

    @property
    def names(self) -> list[str]:
        return [feature.name for feature in self.features]

    def field_names(self, kind: str) -> list[str]:
        return [field.name for field in self.fields if field.kind == kind]

    @property
    def widths(self) -> list[int]:
        """The number of codes in each column of :meth:`expand`."""
        return [field.width for field in self.fields] + [
            len(tree.leaves()) + 1 for tree in self.leaf_trees
        ]

    def codes(self, data_type: str = "smallint") -> Column:
        """Build an array column of each row's field codes.

        Appending an empty array from a higher-order function bypasses whole-stage codegen, whose single method would
        be too large for the JVM to compile. Spark then generates a short method per field.
        """
        codegen_barrier = expr("filter(array(0S), code -> false)")
        return concat(
            array(*[field.code().cast(data_type) for field in self.fields]),
            codegen_barrier,
        )

    def expand(self, codes: np.ndarray) -> np.ndarray:
        """Append a column of 1-based leaf indices for each leaf tree to a matrix of field codes.

        The result is column-major, the fastest layout for tree evaluation.
        """
        expanded = np.empty(
            (len(codes), codes.shape[1] + len(self.leaf_trees)), np.int16, order="F"
        )
        expanded[:, : codes.shape[1]] = codes
        for col_idx, ranks in enumerate(
            self._leaf_masks.ranks(expanded), start=codes.shape[1]
        ):
            expanded[:, col_idx] = ranks + 1
        return expanded

    @cached_property
    def _leaf_masks(self) -> LeafMasks:
        return LeafMasks(self.leaf_trees)

    def attributes(self) -> dict:
        """Build MLlib vector column metadata with the feature names and the categorical levels in code order."""
        attrs = defaultdict(list)
        for idx, (name, source, level) in enumerate(self.features):
            if level or self.fields[source].kind == NUMBER:
                attrs["binary" if level else "numeric"].append(
                    {"idx": idx, "name": name}
                )
            else:
                attrs["nominal"].append(
                    {
                        "idx": idx,
                        "name": name,
                        "vals": [UNKNOWN_LEVEL, *self.fields[source].values],
                    }
                )
        return {"ml_attr": {"attrs": attrs, "num_attrs": len(self.features)}}

    def with_leaves(self, trees: Sequence[Tree]) -> FeatureSpace:
        """Add a one-hot flag for every leaf of ``trees``, named ``f0``, ``f1`` and so on in tree order."""
        if self.leaf_trees:
            raise ValueError("This feature space has leaf flags already.")
        column_levels = [
            (len(self.fields) + tree_idx, leaf + 1)
            for tree_idx, tree in enumerate(trees)
            for leaf in range(len(tree.leaves()))
        ]
        leaf_features = [
            Feature(f"f{idx}", *column_level)
            for idx, column_level in enumerate(column_levels)
        ]
        return FeatureSpace(self.fields, (*self.features, *leaf_features), tuple(trees))

    def select(self, names: Iterable[str]) -> FeatureSpace:
        """Keep only the named features, in the given order."""
        by_name = {feature.name: feature for feature in self.features}
        return replace(self, features=tuple(by_name[name] for name in names))

    def to_dict(self) -> dict:
        trees = [tree.to_dict() for tree in self.leaf_trees]
        return {"fields": self.fields, "features": self.features, "leaf_trees": trees}

    @classmethod
    def from_dict(cls, payload: dict) -> FeatureSpace:
        return cls(
            tuple(
                Field(name, kind, tuple(values))
                for name, kind, values in payload["fields"]
            ),
            tuple(Feature(*feature) for feature in payload["features"]),
            tuple(map(Tree.from_dict, payload["leaf_trees"])),
        )


def fit_thresholds(
    rows: DataFrame, numbers: Sequence[str], max_bins: int
) -> dict[str, tuple[float, ...]]:
    """Compute midpoints between exact quantiles, which unlike approximate ones do not depend on row order."""
    if not numbers:
        return {}
    counts_df = value_counts(
        to_long(rows, numbers), ["feature"], finite(F.col("value"), None)
    )
    bins_df = fit_bins(counts_df, ["feature"], StrideCuts(max_bins))
    edges = bins_df.selectExpr(
        "feature", "sort_array(array_union(bins.lower, bins.upper))"
    ).collect()
    return {
        name: tuple(_midpoint(*pair) for pair in pairwise([*values, math.inf]))
        for name, values in edges
    }


def _level_index(levels: Sequence[str], col: Column) -> Column:
    """Return the 1-based index of ``col`` in ``levels``, or 0 or null if there is no match."""
    if len(levels) <= _MAX_INLINE_LEVELS:
        return array_position(collection_literal(list(levels), "array<string>"), col)
    bucket_levels = [[] for _ in levels]
    bucket_codes = [[0] for _ in levels]
    for code, level in enumerate(levels, start=1):
        bucket_idx = zlib.crc32(level.encode()) % len(levels)
        bucket_levels[bucket_idx].append(level)
        bucket_codes[bucket_idx].append(code)
    bucket = (crc32(col.cast("binary")) % len(levels)).cast("int")
    position = array_position(
        get(collection_literal(bucket_levels, "array<array<string>>"), bucket), col
    )
    return get(
        get(collection_literal(bucket_codes, "array<array<long>>"), bucket),
        position.cast("int"),
    )


def _midpoint(low: float, high: float) -> float:
    middle = low / 2 + high / 2
    return middle if middle < high else low
