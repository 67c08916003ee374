"""Vector quantisation and grid partitioning for exact search, which compares every query with every row.

Blocks of rows are hash-partitioned into shards and queries into groups, both of bounded size. Each task searches one
shard for one group and returns a few rows per query, so vector pairs are never shuffled and duplicate vectors cost
no more than distinct ones.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    floor,
    forall,
    lit,
    pmod,
    raise_error,
    sequence,
    transform,
    when,
    xxhash64,
)

from tabscore.functions.names import column
from tabscore.llm.arrays import concat_ranges
from tabscore.operators.joins import latest_per_key

# Maximum number of vector components per row block, per shard of blocks, and per query group.
BLOCK_COMPONENTS = 1 << 18
SHARD_COMPONENTS = 1 << 25
GROUP_COMPONENTS = 1 << 20

# Every double of at least this magnitude is an integer.
_FLOAT_INTEGER_THRESHOLD = 2.0**52
# Scores and their bounds fit in 64 bits as long as every sum of absolute products is below this limit.
_MAGNITUDE_LIMIT = 2.0**60
_INT64_INFO = np.iinfo(np.int64)


def quantise(
    df: DataFrame, vec_id: str, vector: str, scale: float, **extra_columns: Column
) -> DataFrame:
    """Return ``vec_id``, ``vector`` with each component as the double ``floor(scale * x)``, and ``extra_columns``.

    Rows are dropped if the id or vector is null, or if a scaled component is null or not finite. Rows are
    deduplicated by id, keeping the greatest vector. Other columns are ignored.
    """
    scaled_df = df.select(
        column(vec_id).cast("long").alias("vec_id"),
        transform(column(vector), lambda x: x.cast("double") * scale).alias("vector"),
        *[value.alias(name) for name, value in extra_columns.items()],
    )
    valid_df = scaled_df.where(
        col("vec_id").isNotNull() & forall("vector", lambda x: F.abs(x) < math.inf)
    )
    floored_vector = transform(
        "vector",
        lambda x: when(
            F.abs(x) < _FLOAT_INTEGER_THRESHOLD, floor(x).cast("double")
        ).otherwise(x),
    )
    return latest_per_key(
        valid_df.withColumn("vector", floored_vector),
        ["vec_id"],
        ["vector", *extra_columns],
    )


def to_padded_matrix(vectors: pa.ListArray) -> np.ndarray:
    """Return a matrix with one row per vector, zero-padded to a common width."""
    lengths = vectors.value_lengths().to_numpy()
    matrix = np.zeros((len(vectors), lengths.max(initial=1)))
    matrix[np.repeat(np.arange(len(vectors)), lengths), concat_ranges(0, lengths)] = (
        vectors.flatten().to_numpy()
    )
    return matrix


def split_into_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split each batch evenly into blocks of at most roughly :data:`BLOCK_COMPONENTS` ``vector`` components."""
    for batch in batches:
        max_dims = batch["vector"].value_lengths().to_numpy().max(initial=1)
        block_size = math.ceil(
            len(batch) / math.ceil(len(batch) * int(max_dims) / BLOCK_COMPONENTS)
        )
        yield from (
            batch.slice(start, block_size) for start in range(0, len(batch), block_size)
        )


def integers(values: np.ndarray, max_abs_sum: float) -> np.ndarray:
    """Convert integer-valued doubles to int64, or to Python ints if a sum of products could overflow."""
    return (
        values.astype(np.int64)
        if max_abs_sum < _MAGNITUDE_LIMIT
        else np.frompyfunc(int, 1, 1)(values)
    )


def as_longs(scores: np.ndarray | list[int]) -> pa.Array:
    """Convert a task's top scores to longs.

    Scores above the long range raise an error. Those below it become null, as they may not reach the final top-k.
    """
    if isinstance(scores, np.ndarray) and scores.dtype == np.int64:
        return pa.array(scores)
    if max(scores, default=0) > _INT64_INFO.max:
        raise OverflowError(
            "A score does not fit a long; quantise with a smaller scale."
        )
    return pa.array(
        [score if score >= _INT64_INFO.min else None for score in scores], pa.int64()
    )


def checked_score(name: str) -> Column:
    """Return a score column from :func:`as_longs`, raising an error if a null reaches the final result."""
    overflow_error = raise_error(
        lit("A score does not fit a long; quantise with a smaller scale.")
    )
    return coalesce(col(name), overflow_error).alias(name)


def search_cells(
    blocks: DataFrame,
    queries: DataFrame,
    query_size: Column,
    search_fn: Callable[[pa.Table, pa.Table], pa.Table],
    schema: Mapping[str, str],
) -> DataFrame:
    """Apply ``search_fn`` to every pair of a ``blocks`` shard (``ids``, ``components``) and a ``queries`` group.

    Both inputs should be materialized. ``query_size`` is the number of values in a query and its results.
    """
    (index_components,), (query_components,) = (
        blocks.agg(F.sum("components")).first(),
        queries.agg(F.sum(query_size)).first(),
    )
    target_tasks = 2 * blocks.sparkSession.sparkContext.defaultParallelism
    num_shards = math.ceil(
        max(
            (index_components or 1) / SHARD_COMPONENTS,
            min(target_tasks, (index_components or 1) / BLOCK_COMPONENTS),
        )
    )
    num_groups = math.ceil(
        max((query_components or 1) / GROUP_COMPONENTS, target_tasks / num_shards)
    )

    def partition_and_replicate(
        df: DataFrame,
        key_col: str,
        bucket_col: str,
        num_buckets: int,
        replica_col: str,
        num_replicas: int,
    ) -> DataFrame:
        bucketed_df = df.withColumn(
            bucket_col, pmod(xxhash64(key_col), lit(num_buckets)).cast("int")
        )
        replicated_df = bucketed_df.withColumn(
            replica_col, explode(sequence(lit(0), lit(num_replicas - 1)))
        )
        # Set the partition count explicitly: a grid cell needs far more compute than its size in bytes suggests.
        return replicated_df.repartition(
            min(2 * num_shards * num_groups, 50 * target_tasks), "shard", "group"
        )

    return (
        partition_and_replicate(blocks, "ids", "shard", num_shards, "group", num_groups)
        .groupBy("shard", "group")
        .cogroup(
            partition_and_replicate(
                queries, "vec_id", "group", num_groups, "shard", num_shards
            ).groupBy("shard", "group")
        )
        .applyInArrow(
            lambda shard, group: search_fn(shard, group),
            ", ".join(map(" ".join, schema.items())),
        )
    )
