"""Exact top-k search by inner product over a bit-sliced index.

Vectors are quantised to integers and indexed in blocks of rows, with one bitmap per dimension and bit. A
query's scores are the weighted sum of the dimensions, computed with bitmap arithmetic, and its top rows are
selected by scanning the sum from the most significant slice down.
Blocks are paired with queries using the grid partitioning in :mod:`tabscore.llm.vectors`.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, desc, row_number, size

from tabscore.llm import bit_slices, vectors
from tabscore.llm.arrays import run_start_mask
from tabscore.storage import materialize
from tabscore.workers import ship_library

QUANTISATION_SCALE = 64
# Maximum words per slice for a block's dimension products, and for the terms summed in one batch.
_PRODUCT_WORDS = 1 << 18
_TERM_WORDS = 1 << 15

# Equivalent DuckDB query over the ``embeddings`` table, using every twentieth row as a query vector.
TOP_INNER_PRODUCTS_SQL = """
WITH vectors AS (
    SELECT vec_id, list_transform(embedding, lambda x: floor(64 * x::DOUBLE)) AS vector
    FROM embeddings
    WHERE len(list_filter(embedding, lambda x: x IS NULL OR NOT isfinite(x))) = 0
), scores AS (
    SELECT q.vec_id AS query_id, v.vec_id, list_inner_product(q.vector, v.vector)::BIGINT AS score
    FROM vectors q JOIN vectors v ON q.vec_id <> v.vec_id
    WHERE q.vec_id % 20 = 0
)
SELECT query_id, (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INT AS rank, vec_id, score
FROM scores QUALIFY rank <= 20
"""


class Block(NamedTuple):
    """An index block sorted by ``ids``. ``slices[bit, dimension]`` encode offsets from the dimension minima ``lows``."""

    ids: np.ndarray
    lows: np.ndarray
    slices: np.ndarray

    @classmethod
    def of(cls, ids: np.ndarray, matrix: np.ndarray) -> Block:
        order = np.argsort(ids)
        int_matrix = vectors.integers(matrix, np.abs(matrix).max())
        shifted = np.ascontiguousarray((int_matrix[order] - int_matrix.min(axis=0)).T)
        return cls(
            ids[order],
            matrix.min(axis=0).astype(float),
            bit_slices.to_bit_slices(shifted),
        )

    @classmethod
    def from_bytes(cls, ids: bytes, lows: bytes, slices: bytes) -> Block:
        row_ids = np.frombuffer(ids, np.int64)
        minima = np.frombuffer(lows)
        return cls(
            row_ids,
            minima,
            np.frombuffer(slices, np.uint64).reshape(
                -1, len(minima), math.ceil(len(row_ids) / 64)
            ),
        )

    def search(
        self, query_ids: np.ndarray, queries: np.ndarray, k: int
    ) -> Iterator[np.ndarray]:
        """Yield (query id, row id, score) rows for each query's top ``k`` matches, excluding its own id."""
        num_dims = min(queries.shape[1], len(self.lows))
        num_words = self.slices.shape[2]
        max_abs_value = int(np.abs(self.lows).max()) + (1 << len(self.slices))
        max_abs_sum = (int(np.abs(queries).max()) + 1) * num_dims * max_abs_value
        weights, lows = (
            vectors.integers(array[..., :num_dims], max_abs_sum)
            for array in (queries, self.lows)
        )
        # Queries have few distinct weights, so compute each (weight, dimension) product only once.
        terms, term_idx = np.unique(
            weights * num_dims + np.arange(num_dims), return_inverse=True
        )
        if len(terms) * num_words > _PRODUCT_WORDS and len(queries) > 1:
            for half in np.array_split(np.arange(len(queries)), 2):
                yield from self.search(query_ids[half], queries[half], k)
            return
        factors = terms // num_dims
        dim_idx = (terms % num_dims).astype(np.intp)
        # Negative weights use the complement of the slices, which offsets all of a query's scores by a constant.
        signed_slices = (
            self.slices[:, dim_idx]
            ^ np.where(factors < 0, bit_slices.ALL_ONES, 0)[:, None]
        )
        products = bit_slices.multiply(
            np.ascontiguousarray(signed_slices), np.abs(factors)
        )
        score_offsets = weights @ lows + np.minimum(weights, 0).sum(axis=1) * (
            (1 << len(self.slices)) - 1
        )
        batch_size = max(_TERM_WORDS // (num_dims * num_words), 1)
        for start in range(0, len(queries), batch_size):
            batch = slice(start, start + batch_size)
            sums = bit_slices.add_up(products.take(term_idx[batch].T, axis=1))
            query_idx, row_idx = bit_slices.top_k_rows(
                sums, bit_slices.to_bitmaps(self.ids != query_ids[batch, None]), k
            )
            scores = (
                bit_slices.read(sums, query_idx, row_idx, weights.dtype)
                + score_offsets[batch][query_idx]
            )
            yield np.column_stack(
                [query_ids[batch][query_idx], self.ids[row_idx], scores]
            )


def quantise(
    df: DataFrame,
    vec_id: str = "vec_id",
    vector: str = "embedding",
    scale: float = QUANTISATION_SCALE,
) -> DataFrame:
    """Return ``vec_id`` and the quantised ``vector`` of each valid row. See :func:`tabscore.llm.vectors.quantise`."""
    return vectors.quantise(df, vec_id, vector, scale)


def build_index(quantised_df: DataFrame) -> DataFrame:
    """Build a table of index blocks from quantised vectors. It can be saved and searched repeatedly."""
    ship_library(quantised_df.sparkSession)
    return quantised_df.mapInArrow(
        _to_blocks, "components long, ids binary, lows binary, slices binary"
    )


def top_k(index: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    """Return ``query_id``, ``rank``, ``vec_id`` and ``score`` for each quantised query's top ``k`` inner products.

    Self-matches are excluded and ties go to the smaller id. With fewer than ``k`` candidates, all are returned.
    Shorter vectors are zero-padded. Vectors may be of any size; an error is raised only if a returned score
    overflows a long. An empty index or query set returns no rows.
    """
    schema = dict.fromkeys(["query_id", "vec_id", "score"], "long")
    query_size = size("vector") + k
    candidates_df = vectors.search_cells(
        materialize(index),
        materialize(queries),
        query_size,
        partial(_search_cell, k),
        schema,
    )
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    top_k_df = candidates_df.withColumn("rank", rank).where(col("rank") <= k)
    return top_k_df.select("query_id", "rank", "vec_id", vectors.checked_score("score"))


def _to_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in vectors.split_into_blocks(batches):
        block = Block.of(
            batch["vec_id"].to_numpy(), vectors.to_padded_matrix(batch["vector"])
        )
        serialised = {
            name: [values.tobytes()] for name, values in block._asdict().items()
        }
        yield pa.record_batch(
            {"components": [len(block.ids) * len(block.lows)], **serialised}
        )


def _search_cell(k: int, blocks: pa.Table, group: pa.Table) -> pa.Table:
    """Return the top ``k`` matches in one index shard for each query in one group."""
    top_matches = np.zeros((0, 3), np.int64)
    if len(group):
        query_ids = group["vec_id"].to_numpy()
        queries = vectors.to_padded_matrix(group["vector"].combine_chunks())
        for serialised in blocks.select(Block._fields).to_pylist():
            matches = np.concatenate(
                [
                    top_matches,
                    *Block.from_bytes(**serialised).search(query_ids, queries, k),
                ]
            )
            matches, positions = matches[
                np.lexsort((matches[:, 1], -matches[:, 2], matches[:, 0]))
            ], np.arange(len(matches))
            top_matches = matches[
                positions
                - np.maximum.accumulate(positions * run_start_mask(matches[:, 0]))
                < k
            ]
    return pa.table(
        [*top_matches[:, :2].astype(np.int64).T, vectors.as_longs(top_matches[:, 2])],
        ["query_id", "vec_id", "score"],
    )
