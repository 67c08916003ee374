"""Pearson correlation with pairwise deletion of missing values.

Each coefficient uses every row where both of its columns are finite and not the missing marker, regardless
of missing values in other columns. It is null if either column is constant on those rows.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, expr, max_by

from tabscore.functions.missing import MISSING_MARKER, finite
from tabscore.functions.names import column, collection_literal, quoted
from tabscore.operators.reshaping import create_small_table, union_tables, to_long
from tabscore.workers import ship_library

_MOMENTS_SCHEMA = "a long, b long, n long, mean_a double, mean_b double, squares_a double, squares_b double, products double"
# A centred sum of squares below this fraction of the raw sum is unreliable due to catastrophic cancellation.
_CANCELLATION_THRESHOLD = 1e-4


def label_correlations(
    df: DataFrame,
    features: Sequence[str],
    label: str,
    missing_marker: float | None = MISSING_MARKER,
) -> DataFrame:
    """Return ``(feature, pairs, correlation)`` for each feature whose correlation with the label is defined."""
    labelled_df = df.withColumn("_label", column(label).cast("double")).where(
        "_label IS NOT NULL"
    )
    return (
        to_long(labelled_df, features, ["_label"])
        .where(finite(col("value"), missing_marker).isNotNull())
        .groupBy("feature")
        .agg(
            expr("count(*) AS pairs"),
            expr(
                "try_divide(covar_pop(value, _label), stddev_pop(value) * stddev_pop(_label)) AS correlation"
            ),
            expr("min(value) < max(value) AND min(_label) < max(_label) AS varies"),
        )
        .where("varies")
        .drop("varies")
    )


def correlation_matrix(
    df: DataFrame,
    features: Sequence[str],
    missing_marker: float | None = MISSING_MARKER,
) -> DataFrame:
    """Return ``(feature_a, feature_b, pairs, correlation)`` for each feature pair, with ``feature_a < feature_b``.

    One ``corr`` aggregate per pair exceeds codegen limits at a few dozen columns. Instead, each partition
    is reduced to pairwise moments using matrix products, and only the moments are shuffled and merged
    (Chan, Golub and LeVeque, 1979).
    """
    spark, features = df.sparkSession, sorted(features)
    ship_library(spark)
    moments = df.selectExpr(
        *[f"CAST({quoted(name)} AS double)" for name in features]
    ).mapInArrow(
        lambda batches: _partition_moments(batches, missing_marker), _MOMENTS_SCHEMA
    )
    all_pairs = create_small_table(
        spark,
        np.transpose(np.triu_indices(len(features), 1)).tolist(),
        "a long, b long",
    )
    window = Window.partitionBy("a", "b")
    feature_names = collection_literal(features, "array<string>")
    return (
        union_tables([moments, all_pairs])
        .withColumns(
            {
                f"d{side}": col(f"mean_{side}")
                - max_by(f"mean_{side}", "n").over(window)
                for side in "ab"
            }
        )
        .groupBy("a", "b")
        .agg(
            expr("coalesce(sum(n), 0) AS pairs"),
            expr(
                "sum(squares_a + n * da * da) - pow(sum(n * da), 2) / sum(n) AS squares_a"
            ),
            expr(
                "sum(squares_b + n * db * db) - pow(sum(n * db), 2) / sum(n) AS squares_b"
            ),
            expr(
                "sum(products + n * da * db) - sum(n * da) * sum(n * db) / sum(n) AS products"
            ),
        )
        .select(
            feature_names[col("a")].alias("feature_a"),
            feature_names[col("b")].alias("feature_b"),
            "pairs",
            expr(
                "try_divide(products, sqrt(squares_a) * sqrt(squares_b)) AS correlation"
            ),
        )
    )


def _partition_moments(
    batches: Iterator[pa.RecordBatch], missing_marker: float | None
) -> Iterator[pa.RecordBatch]:
    """Aggregate a partition's batches into one row of moments per column pair."""
    n = mean = squares = products = np.zeros((1, 1))
    for batch in batches:
        values = np.array(
            [array.to_numpy(zero_copy_only=False) for array in batch.columns]
        )
        batch_n, batch_mean, batch_squares, batch_products = _batch_moments(
            values, missing_marker
        )
        delta = batch_mean - mean
        batch_weight = batch_n / np.maximum(n + batch_n, 1)
        squares = squares + batch_squares + n * batch_weight * delta * delta
        products = products + batch_products + n * batch_weight * delta * delta.T
        n, mean = n + batch_n, mean + delta * batch_weight
    a, b = np.nonzero(np.triu(n, 1))
    moments = [
        a,
        b,
        n[a, b].astype(np.int64),
        mean[a, b],
        mean[b, a],
        squares[a, b],
        squares[b, a],
        products[a, b],
    ]
    yield pa.record_batch(
        moments, [field.split()[0] for field in _MOMENTS_SCHEMA.split(",")]
    )


def _batch_moments(
    values: np.ndarray, missing_marker: float | None
) -> tuple[np.ndarray, ...]:
    """Compute pairwise counts, means, and centred sums of squares and cross products.

    Entry ``[a, b]`` describes column a over the rows where both a and b are valid.
    """
    valid = np.isfinite(values) & (values != missing_marker)
    medians = np.array(
        [
            [np.median(row[ok]) if ok.any() else 0.0]
            for row, ok in zip(values, valid, strict=True)
        ]
    )
    shifted = np.where(valid, values - medians, 0.0)
    mask = valid.astype(float)
    n = mask @ mask.T
    sums = shifted @ mask.T
    raw_squares = shifted**2 @ mask.T
    offset = sums / np.maximum(n, 1)
    mean = medians + offset
    squares = raw_squares - sums * offset
    products = shifted @ shifted.T - sums * offset.T
    for a, b in zip(
        *np.nonzero(squares < _CANCELLATION_THRESHOLD * raw_squares), strict=True
    ):
        pair_values = values[[a, b]][:, valid[a] & valid[b]]
        pair_shifted = pair_values - pair_values[:, :1]
        x, y = pair_shifted - pair_shifted.mean(axis=1, keepdims=True)
        mean[a, b], squares[a, b] = pair_values[0, 0] + pair_shifted[0].mean(), x @ x
        products[a, b] = products[b, a] = x @ y
    return n, np.where(n > 0, mean, 0.0), squares, products
