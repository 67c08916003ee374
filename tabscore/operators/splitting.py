"""Train/holdout splits and cross-validation folds with exact sizes.

Rows are randomly ordered by sorting on a seeded hash of the row id. The result is therefore independent of
input order, partitioning and task retries.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, expr, floor, lit, when, xxhash64
from pyspark.sql.types import IntegralType

from tabscore.functions.numeric import floor_fraction_of
from tabscore.operators.ordering import with_position
from tabscore.storage import is_large, materialize_columns

TRAIN = "train"
HOLDOUT = "holdout"
VALIDATION = "validation"
SCORE = "score"
TRAIN_SHARE = 0.8
DEFAULT_SEED = 42
# Rows are counted in this many equal-width buckets of a key's range, so that only one bucket has to be sorted.
_NUM_RANGE_BUCKETS = 4096


def random_sort_keys(row_id: str, seed: int = DEFAULT_SEED) -> list[Column]:
    """Return sort keys that put rows with unique ids in a reproducible random order."""
    return [xxhash64(lit(seed), row_id), col(row_id)]


def ordered_holdout(
    rows: DataFrame, order: Sequence[Column | str], train_share: float = TRAIN_SHARE
) -> DataFrame:
    """Add ``position`` and ``role``: train for the first ``floor(train_share * N)`` rows, holdout for the rest."""
    numbered = with_position(rows, order, total="_rows")
    is_train = col("position") <= floor_fraction_of(col("_rows"), train_share)
    return numbered.withColumn("role", role(is_train)).drop("_rows")


def training_condition(
    rows: DataFrame, order: Sequence[Column], train_share: float = TRAIN_SHARE
) -> Column:
    """Return a predicate matching exactly the first ``floor(train_share * N)`` rows. ``order`` must have no ties.

    Only the sort keys are shuffled to find the last training row; for a large table with integer keys, only
    those in the boundary bucket. The predicate compares against that row's keys, so it also splits any table
    derived from ``rows`` without a join.
    """
    keys = rows.select(*[key.alias(f"key_{index}") for index, key in enumerate(order)])
    rank = floor_fraction_of(col("_rows"), train_share)
    if isinstance(keys.schema[0].dataType, IntegralType) and is_large(keys):
        keys, rank = _find_boundary_bucket(keys, train_share)
    numbered = with_position(
        keys, keys.columns, total="_rows", store=materialize_columns
    )
    boundary_rows = (
        numbered.where(col("position") == rank).select(*keys.columns).collect()
    )
    if not boundary_rows:
        return lit(False)
    bounds = [
        lit(value).cast(field.dataType)
        for value, field in zip(boundary_rows[0], keys.schema, strict=True)
    ]
    condition = lit(True)
    for key, bound in zip(reversed(order), reversed(bounds), strict=True):
        condition = (key < bound) | ((key == bound) & condition)
    return condition


def role(is_train: Column, label: str | None = None) -> Column:
    """Return ``train`` or ``holdout`` according to ``is_train``, or ``score`` where the ``label`` column is null."""
    split = when(is_train, TRAIN).otherwise(HOLDOUT)
    return split if label is None else when(col(label).isNull(), SCORE).otherwise(split)


def random_holdout(
    rows: DataFrame,
    row_id: str,
    train_share: float = TRAIN_SHARE,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Add a ``role`` column that assigns ``floor(train_share * N)`` random rows to training, regardless of label."""
    return rows.withColumn(
        "role",
        role(training_condition(rows, random_sort_keys(row_id, seed), train_share)),
    )


def ordered_folds(
    rows: DataFrame, order: Sequence[Column | str], strata: Sequence[str], folds: int
) -> DataFrame:
    """Add a 0-based ``fold``. Within a stratum, folds are contiguous in ``order`` and differ in size by at most 1."""
    numbered = with_position(rows, order, strata, "_place", "_rows")
    return numbered.withColumn(
        "fold", expr(f"CAST({folds} * (_place - 1) div _rows AS int)")
    ).drop("_place", "_rows")


def stratified_folds(
    rows: DataFrame,
    row_id: str,
    strata: Sequence[str],
    folds: Mapping[str, int],
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Assign each stratum's randomly ordered rows round-robin to 0-based folds whose sizes differ by at most 1.

    ``folds`` maps each new column to its number of folds; all columns use the same random order.
    """
    random_key, _ = random_sort_keys(row_id, seed)
    keyed_df = rows.withColumn("_shuffle", random_key)
    numbered = with_position(
        keyed_df,
        ["_shuffle", row_id],
        strata,
        "_place",
        store=_store_without_random_key,
    )
    fold_cols = {
        name: ((col("_place") - 1) % num_folds).cast("int")
        for name, num_folds in folds.items()
    }
    return numbered.withColumns(fold_cols).drop("_shuffle", "_place")


def _find_boundary_bucket(
    keys: DataFrame, train_share: float
) -> tuple[DataFrame, Column]:
    """Bucket by the first key's range; return the bucket with the last training row and that row's rank within it."""
    first_key = col(keys.columns[0]).cast("double")
    rank, min_key, max_key = keys.agg(
        floor_fraction_of(count("*"), train_share), F.min(first_key), F.max(first_key)
    ).first()
    if min_key != max_key:
        bucket = coalesce(
            floor((first_key - min_key) / (max_key - min_key) * _NUM_RANGE_BUCKETS),
            lit(-1),
        )
        for bucket_id, size in sorted(keys.groupBy(bucket).count().collect()):
            if rank <= size:
                return keys.where(bucket == bucket_id), lit(rank)
            rank -= size
    return keys, lit(rank)


def _store_without_random_key(numbered: DataFrame) -> DataFrame:
    """Materialize with the hash key zeroed out: it is not needed after row numbering and does not compress."""
    return materialize_columns(numbered.withColumn("_shuffle", lit(0)))
