"""Feature vector assembly and MLlib linear models."""

from __future__ import annotations

import threading
from collections.abc import Mapping, Sequence
from contextlib import nullcontext
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import CountVectorizerModel, VectorAssembler, VectorSlicer
from pyspark.ml.linalg import VectorUDT
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    avg,
    coalesce,
    concat,
    count,
    exp,
    expr,
    get,
    lit,
)
from pyspark.sql.pandas.types import to_arrow_type

from tabscore.functions.missing import nan_to_null
from tabscore.functions.names import column, collection_literal
from tabscore.models.expressions import leaf_indices_expr
from tabscore.models.features import FLAGS, NUMBER, FeatureSpace, Field
from tabscore.models.patterns import Patterns, to_code_matrix
from tabscore.operators.encoding import active_flag_names
from tabscore.sources.sinks import read_json, write_json
from tabscore.storage import is_large, materialize, materialize_columns
from tabscore.workers import ship_library

# Default inverse L1 regularization strength and iteration limit.
DEFAULT_C, DEFAULT_ITERATIONS = 2, 100
# Relative convergence tolerance. Below it, hundreds of extra iterations only adjust the weights of very rare flags.
TOLERANCE = 1e-4
# Complete sets of one-hot flags are collinear. This L2 penalty is just enough to make the solution unique.
_RIDGE = 1e-6
# Log-odds bound used to clip the infinite intercept of a single-class training set.
_MAX_LOG_ODDS = 40.0


class LogisticModel(NamedTuple):
    """A fitted logistic regression: the intercept, one weight per feature and the iteration count."""

    intercept: float
    weights: tuple[float, ...]
    iterations: int


class LogisticClassifier(NamedTuple):
    """A logistic ``model`` and the feature space it was fitted on."""

    space: FeatureSpace
    model: LogisticModel

    def transform(self, rows: DataFrame, name: str = "probability") -> DataFrame:
        """Add the probability of label 1. Requires ``codes``, ``leaves`` and no missing numeric values."""
        return with_logistic_probability(rows, self.space, [self.model], lit(0), name)

    def save(self, spark: SparkSession, folder: str) -> None:
        """Write the model and its feature space as JSON under ``folder``."""
        write_json(
            spark,
            {"space": self.space.to_dict(), **self.model._asdict()},
            folder,
            "logistic",
        )

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> LogisticClassifier:
        """Load a classifier written by :meth:`save`."""
        saved = read_json(spark, folder, "logistic")
        model = LogisticModel(
            saved["intercept"], tuple(saved["weights"]), saved["iterations"]
        )
        return cls(FeatureSpace.from_dict(saved["space"]), model)


def column_means(
    rows: DataFrame, numeric_cols: Sequence[str], condition: str = "true"
) -> dict[str, float]:
    """Return each column's mean over the rows matching ``condition``, or 0 if it has no values in those rows."""
    means = (
        rows.where(condition).agg(*[avg(_known(name)) for name in numeric_cols]).first()
    )
    return {name: mean or 0.0 for name, mean in zip(numeric_cols, means, strict=True)}


def fill_missing_numbers(rows: DataFrame, values: Mapping[str, float]) -> DataFrame:
    """Replace nulls and NaNs using ``values``, a mapping of column name to fill value."""
    return rows.withColumns(
        {name: coalesce(_known(name), lit(value)) for name, value in values.items()}
    )


def fill_with_means(
    rows: DataFrame, numeric_cols: Sequence[str], condition: str = "true"
) -> DataFrame:
    """Impute missing values in ``numeric_cols`` with their :func:`column_means`."""
    return fill_missing_numbers(rows, column_means(rows, numeric_cols, condition))


def with_leaves(encoded_df: DataFrame, space: FeatureSpace) -> DataFrame:
    """Add the ``leaves`` column required by :func:`with_vectors`, if the feature space has leaf flags."""
    return (
        encoded_df.withColumn("leaves", leaf_indices_expr(space))
        if space.leaf_trees
        else encoded_df
    )


def rows_with_leaves(patterns: Patterns) -> DataFrame:
    """Return the rows of ``patterns`` with :func:`with_leaves` applied."""
    return with_leaves(patterns.rows, patterns.space)


def with_vectors(
    rows: DataFrame, space: FeatureSpace, name: str = "features"
) -> DataFrame:
    """Add a sparse feature vector in feature space order. Numeric values are unscaled, with NaN for missing values.

    The column metadata holds feature names and category levels, so MLlib trees use categorical splits for categories.
    """
    value_features = [feature for feature in space.features if not feature.level]
    flag_names = [feature.name for feature in space.features if feature.level]
    inputs = {
        f"_input_{feature.column}": _as_double(space.fields[feature.column])
        for feature in value_features
    }
    active_flags = active_flag_names(space.field_names(FLAGS)).cast("array<string>")
    if space.leaf_trees:
        active_flags = concat(
            active_flags, expr("transform(leaves, leaf -> 'f' || leaf)")
        )
    df = rows.withColumns({**inputs, "_names": active_flags})
    input_cols = list(inputs)
    if flag_names:
        df = CountVectorizerModel.from_vocabulary(
            flag_names, "_names", "_flags"
        ).transform(df)
        input_cols.append("_flags")
    df = VectorAssembler(
        inputCols=input_cols, outputCol="_vector", handleInvalid="keep"
    ).transform(df)
    indices = {
        feature: i
        for i, feature in enumerate(
            [*(feature.name for feature in value_features), *flag_names]
        )
    }
    slicer = VectorSlicer(
        inputCol="_vector",
        outputCol=name,
        indices=[indices[feature] for feature in space.names],
    )
    return (
        slicer.transform(df)
        .select(*map(column, rows.columns), name)
        .withMetadata(name, space.attributes())
    )


def with_coded_vectors(
    encoded_df: DataFrame, space: FeatureSpace, name: str = "features"
) -> DataFrame:
    """Like :func:`with_vectors`, but derive flag indices from the ``codes`` column instead of flag names."""
    ship_library(encoded_df.sparkSession)
    offsets = np.cumsum([0, *space.widths])
    size = len(space.features)
    vector_type = to_arrow_type(VectorUDT())
    value_fields = [feature.column for feature in space.features if not feature.level]
    value_columns = np.array(
        [
            len(value_fields) if level else value_fields.index(source)
            for _, source, level in space.features
        ],
        int,
    )
    # Map each code to its vector index. Codes that are not features map to the out-of-range index `size`.
    code_to_index = np.full(offsets[-1], size, np.int32)
    for index, (_, source, level) in enumerate(space.features):
        code_to_index[
            offsets[source] + level if level else slice(*offsets[source : source + 2])
        ] = index

    def assemble_vectors(raw_values: pa.Array, codes: pa.Array) -> pa.Array:
        values = (
            raw_values.flatten()
            .to_numpy(zero_copy_only=False)
            .reshape(len(codes), len(value_fields) + 1)
        )
        positions = code_to_index.take(to_code_matrix(codes, space) + offsets[:-1])
        positions[:, value_fields] = np.where(
            values[:, :-1] == 0, size, positions[:, value_fields]
        )
        positions.sort(axis=1)
        indices = positions[positions < size]
        counts = (positions < size).sum(axis=1)
        entries = values[
            np.arange(len(codes)).repeat(counts), value_columns.take(indices)
        ]
        indptr = np.append(0, np.cumsum(counts)).astype(np.int32)
        type_and_size = np.zeros(len(codes), np.int8), np.full(
            len(codes), size, np.int32
        )
        lists = (
            pa.ListArray.from_arrays(indptr, flat, vector_type[i].type)
            for i, flat in ((2, indices), (3, entries))
        )
        return pa.StructArray.from_arrays(
            [*type_and_size, *lists], fields=list(vector_type)
        )

    raw_values = array(
        *[_as_double(space.fields[source]) for source in value_fields], lit(1.0)
    )
    vectors = arrow_udf(assemble_vectors, VectorUDT())(raw_values, "codes")
    return encoded_df.withColumn(name, vectors).withMetadata(name, space.attributes())


class LogisticTrainer:
    """Context manager that fits L1 logistic regressions on one cached, deduplicated DataFrame.

    ``keys`` are the columns that a training filter may reference, such as the fold.

    Leaf flags make a vector many times larger than its row, and MLlib caches a copy of the vectors for every fit.
    Large inputs with leaf flags are therefore stored as ``codes``, and a lock makes their fits run sequentially.
    """

    def __init__(
        self, rows: DataFrame, space: FeatureSpace, label: str, keys: Sequence[str] = ()
    ):
        input_cols = [column(field.name) for field in space.fields] + (
            ["leaves"] if space.leaf_trees else []
        )
        labeled_df = rows.where(column(label).isNotNull())
        row_count = count("*").alias("_rows")
        self._is_coded = (
            bool(space.leaf_trees) and "codes" in rows.columns and is_large(rows)
        )
        if self._is_coded:
            value_cols = [
                column(field.name) for field in space.fields if field.kind != FLAGS
            ]
            distinct_df = materialize_columns(
                labeled_df.groupBy(*value_cols, "codes", *keys, label).agg(row_count)
            )
            vectors_df = with_coded_vectors(distinct_df, space)
        else:
            distinct_df = materialize(
                labeled_df.groupBy(*input_cols, *keys, label).agg(row_count)
            )
            vectors_df = with_vectors(distinct_df, space)
        self._distinct, self._space = distinct_df, space
        self._table = vectors_df.select("features", label, "_rows", *keys)
        self._label = label
        self._turn = threading.Lock() if self._is_coded else nullcontext()

    def __enter__(self) -> Self:
        if not self._is_coded:
            self._table.persist(StorageLevel.MEMORY_AND_DISK)
        return self

    def __exit__(self, *exc_info: object) -> None:
        self._table.unpersist()

    def distinct_rows(self) -> DataFrame:
        """Return deduplicated labeled rows for :func:`with_logistic_probability`, with their counts in ``_rows``."""
        if self._is_coded:
            return with_leaves(self._distinct, self._space)
        return self._distinct.withColumn("codes", self._space.codes())

    def fit(
        self,
        train: str = "true",
        c: float = DEFAULT_C,
        max_iterations: int = DEFAULT_ITERATIONS,
    ) -> LogisticModel:
        """Minimize the L1 norm of the coefficients plus ``c`` times the total log loss, without standardization."""
        train_df = self._table.where(train)
        (num_rows,) = train_df.agg(F.sum("_rows")).first()
        if not num_rows:
            raise ValueError(f"No rows to train on where {train}.")
        estimator = LogisticRegression(
            labelCol=self._label,
            weightCol="_rows",
            elasticNetParam=1.0,
            regParam=1 / (c * num_rows),
            maxIter=max_iterations,
            tol=TOLERANCE,
            standardization=False,
            family="binomial",
        )
        with self._turn:
            model = estimator.fit(train_df)
        weights = tuple(model.coefficients.toArray().tolist())
        return LogisticModel(
            finite_intercept(model), weights, model.summary.totalIterations
        )


def finite_intercept(model: LogisticRegressionModel) -> float:
    """Return the intercept clipped to a finite range. MLlib makes it infinite for single-class training data."""
    return min(max(model.intercept, -_MAX_LOG_ODDS), _MAX_LOG_ODDS)


def with_logistic_probability(
    rows: DataFrame,
    space: FeatureSpace,
    models: Sequence[LogisticModel],
    model_index: Column,
    name: str = "probability",
) -> DataFrame:
    """Add the probability of label 1 to each encoded row, using the model selected by ``model_index``.

    Each row looks up only the weights of its active flags, which avoids building a feature vector.
    """
    offsets = np.cumsum([0, *space.widths])
    weights = np.zeros((len(models), offsets[-1] + 1))
    weights[
        :, [offsets[feature.column] + feature.level for feature in space.features]
    ] = [m.weights for m in models]
    weights[:, -1] = [model.intercept for model in models]
    terms = [expr(f"_weights[{offsets[-1]}]")]
    for index, field in enumerate(space.fields):
        if field.kind == FLAGS:
            terms.append(expr(f"_weights[{offsets[index]} + codes[{index}]]"))
        elif field.name in space.names:
            terms.append(expr(f"_weights[{offsets[index]}]") * _as_double(field))
    if space.leaf_trees:
        leaf_weights = f"transform(leaves, (leaf, tree) -> _weights[{offsets[len(space.fields)] + 1} + leaf + tree])"
        terms.append(
            expr(f"aggregate({leaf_weights}, 0D, (total, weight) -> total + weight)")
        )
    df = rows.withColumn(
        "_weights",
        get(collection_literal(weights.tolist(), "array<array<double>>"), model_index),
    )
    return df.withColumn(name, 1 / (1 + exp(-sum(terms)))).drop("_weights")


def fit_least_squares(
    vectors_df: DataFrame, target: str, prediction_col: str
) -> LinearRegressionModel:
    """Fit a linear regression with an intercept in one aggregation pass over the rows with a non-null ``target``."""
    estimator = LinearRegression(
        labelCol=target, predictionCol=prediction_col, regParam=_RIDGE
    )
    return estimator.fit(vectors_df.where(column(target).isNotNull()))


def _known(name: str) -> Column:
    return nan_to_null(column(name).cast("double"))


def _as_double(field: Field) -> Column:
    return (column(field.name) if field.kind == NUMBER else field.code()).cast("double")
