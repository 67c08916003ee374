"""Single-pass least squares using sufficient statistics.

A regularized least-squares fit and its squared error depend only on the row count, means and covariances.
A few weighted rows with the same moments can therefore replace an entire fold in any number of fits.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, concat, lit

from tabscore.operators.reshaping import create_small_table
from tabscore.workers import ship_library

# The moment matrix grows quadratically with the feature count. Above this limit, using the raw rows is cheaper.
MAX_FEATURES = 256
# MLlib LinearRegression parameters for which the moments remain sufficient statistics.
PARAMETERS = frozenset(
    {"regParam", "elasticNetParam", "fitIntercept", "standardization", "maxIter", "tol"}
)


def moment_rows(df: DataFrame) -> DataFrame:
    """Return rows with a ``weight`` whose ``features`` and ``label`` match the moments of ``df`` in each ``fold``."""
    ship_library(df.sparkSession)
    values = concat(
        array(lit(1.0), col("label").cast("double")), vector_to_array("features")
    )
    products_df = df.select("fold", values.alias("values")).mapInArrow(
        _sum_cross_products, "fold int, place long, sum double"
    )
    sums = (
        products_df.groupBy("fold", "place")
        .agg(F.sum("sum").alias("sum"))
        .toArrow()
        .sort_by("place")
    )
    folds, sums = sums["fold"].to_numpy(), sums["sum"].to_numpy()
    if not np.isfinite(sums).all():
        return df.withColumn("weight", lit(1.0))
    rows = [
        (fold, *row)
        for fold in np.unique(folds).tolist()
        for row in _sigma_points(sums[folds == fold])
    ]
    points_df = create_small_table(
        df.sparkSession,
        rows,
        "fold int, weight double, label double, features array<double>",
    )
    return points_df.withColumn("features", array_to_vector("features"))


def _sum_cross_products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield the flattened Gram matrix (sums of pairwise products) for each fold in a partition."""
    sums = defaultdict(float)
    for batch in batches:
        folds = batch["fold"].to_numpy()
        values = batch["values"].flatten().to_numpy().reshape(len(batch), -1)
        for fold in np.unique(folds).tolist():
            fold_data = values[folds == fold]
            sums[fold] += (fold_data.T @ fold_data).reshape(-1)
    for fold, fold_data in sums.items():
        yield pa.record_batch(
            {
                "fold": np.full(len(fold_data), fold, np.int32),
                "place": np.arange(len(fold_data)),
                "sum": fold_data,
            }
        )


def _sigma_points(sums: np.ndarray) -> list[tuple[float, float, list[float]]]:
    """Return (weight, label, features) for a sigma point on either side of the mean along each principal axis."""
    gram = sums.reshape(round(len(sums) ** 0.5), -1)
    count, mean = gram[0, 0], gram[0, 1:] / gram[0, 0]
    covariance = gram[1:, 1:] / count - np.outer(mean, mean)
    # Standardize each column so that rare flags keep their precision and constant columns stay exactly constant.
    std = np.sqrt(np.maximum(covariance.diagonal(), 0))
    scale = np.where(std > 0, std, 1)
    eigenvalues, eigenvectors = np.linalg.eigh(covariance / np.outer(scale, scale))
    offsets = (eigenvectors * np.sqrt(np.maximum(eigenvalues, 0) * len(mean))).T * std
    points = np.vstack([mean + offsets, mean - offsets]).tolist()
    return [
        (float(count) / len(points), label, features) for label, *features in points
    ]
