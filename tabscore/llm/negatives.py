"""Hard negative mining: find rows with a different label that score close to, but below, a positive.

Positives and negatives are found by exact search, using :mod:`tabscore.llm.vertical_scan` over the partition
grid of :mod:`tabscore.llm.vectors`. Rows are never grouped by label, so imbalanced labels cause no data skew.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import array, col, collect_list, desc, row_number, size

from tabscore.functions.names import column
from tabscore.llm import vectors
from tabscore.llm.vertical_scan import ColumnarVectors, RangeTopK
from tabscore.storage import materialize
from tabscore.workers import ship_library

_POSITIVE_FIELDS = dict.fromkeys(["anchor_id", "positive_id", "positive_score"], "long")
_TRIPLET_FIELDS = {**_POSITIVE_FIELDS, "negative_id": "long", "negative_score": "long"}

# DuckDB reference query: brute-force triplets from a table ``labelled`` (vec_id, embedding, label), using every
# hundredth id as an anchor.
HARD_NEGATIVES_SQL = """
WITH vectors AS (
    SELECT vec_id, label, list_transform(embedding, lambda x: floor(256 * x::DOUBLE)) AS vector FROM labelled
    WHERE label IS NOT NULL AND len(list_filter(embedding, lambda x: x IS NULL OR NOT isfinite(x))) = 0
), scores AS MATERIALIZED (
    SELECT a.vec_id AS anchor_id, v.vec_id, a.label = v.label AS alike,
        list_inner_product(a.vector, v.vector)::BIGINT AS score
    FROM vectors a JOIN vectors v ON a.vec_id <> v.vec_id WHERE a.vec_id % 100 = 0
), positives AS (
    FROM scores WHERE alike QUALIFY row_number() OVER (PARTITION BY anchor_id ORDER BY score DESC, vec_id) <= 5
)
SELECT anchor_id, p.vec_id AS positive_id,
    (row_number() OVER (PARTITION BY anchor_id, p.vec_id ORDER BY n.score DESC, n.vec_id))::INT AS rank,
    n.vec_id AS negative_id, p.score AS positive_score, n.score AS negative_score
FROM positives p JOIN scores n USING (anchor_id)
WHERE NOT n.alike AND 100 * n.score BETWEEN 30 * p.score AND 90 * p.score QUALIFY rank <= 10
"""


@dataclass(frozen=True)
class MiningParams:
    """Select the top ``positives`` per anchor, and for each the top ``negatives`` within ``min_percent`` to
    ``max_percent`` of its score. The upper bound excludes rows that are probably mislabelled positives.

    A score is the inner product of two vectors quantised as ``floor(scale * x)``.
    """

    positives: int = 5
    negatives: int = 10
    min_percent: int = 30
    max_percent: int = 90
    scale: float = 256

    def __post_init__(self) -> None:
        if min(self.positives, self.negatives) < 1:
            raise ValueError("Ask for at least one positive and one negative.")

    def window(self, positive_score: int) -> RangeTopK:
        low = -(-self.min_percent * positive_score // 100)
        high = self.max_percent * positive_score // 100
        return RangeTopK(self.negatives, low, high)


def mine_hard_negatives(
    corpus: DataFrame,
    anchors: DataFrame,
    vec_id: str = "vec_id",
    vector: str = "embedding",
    label: str = "label",
    params: MiningParams = MiningParams(),
) -> DataFrame:
    """Mine training triplets for ``anchors`` from ``corpus``. Return ``anchor_id``, ``positive_id``, the negative's
    1-based ``rank``, ``negative_id``, ``positive_score`` and ``negative_score``.

    In both inputs, a row is dropped if its id, label or vector is null, or a component is null or not finite. Rows
    are deduplicated by id, keeping the greatest vector and label. Shorter or empty vectors are zero-padded. An
    anchor is never matched with its own id, and ties are broken by ascending id. A positive without negatives, such
    as one with a score below zero, produces no rows, and neither does empty input. Vectors may be of any size;
    only a positive score that overflows a long raises an error. Other columns are ignored.
    """

    def prepare_vectors(df: DataFrame) -> DataFrame:
        labelled_df = df.where(column(label).isNotNull())
        return vectors.quantise(
            labelled_df,
            vec_id,
            vector,
            params.scale,
            label=column(label).cast("string"),
        )

    ship_library(corpus.sparkSession)
    schema = "components long, ids binary, labels array<string>, values binary"
    blocks_df = materialize(
        prepare_vectors(corpus).mapInArrow(_to_columnar_blocks, schema)
    )
    queries_df = materialize(prepare_vectors(anchors))
    query_size = size("vector") + params.positives * params.negatives

    candidates_df = vectors.search_cells(
        blocks_df,
        queries_df,
        query_size,
        partial(_find_positives, params),
        _POSITIVE_FIELDS,
    )
    positives_df = (
        _top_k_per_group(candidates_df, ["anchor_id"], "positive", params.positives)
        .where("positive_score IS NOT NULL")
        .groupBy(col("anchor_id").alias("vec_id"))
        .agg(collect_list(array("positive_id", "positive_score")).alias("positives"))
    )
    paired_df = materialize(queries_df.join(positives_df, "vec_id"))
    candidates_df = vectors.search_cells(
        blocks_df,
        paired_df,
        query_size,
        partial(_find_negatives, params),
        _TRIPLET_FIELDS,
    )
    triplets_df = _top_k_per_group(
        candidates_df, ["anchor_id", "positive_id"], "negative", params.negatives
    )
    return triplets_df.select(
        "anchor_id",
        "positive_id",
        "rank",
        "negative_id",
        "positive_score",
        "negative_score",
    )


def _top_k_per_group(
    df: DataFrame, group_cols: Sequence[str], prefix: str, k: int
) -> DataFrame:
    window_spec = Window.partitionBy(*group_cols).orderBy(
        desc(f"{prefix}_score"), f"{prefix}_id"
    )
    return df.withColumn("rank", row_number().over(window_spec)).where(col("rank") <= k)


def _to_columnar_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for block in vectors.split_into_blocks(batches):
        values = vectors.to_padded_matrix(block["vector"]).T
        labels = pa.ListArray.from_arrays([0, len(block)], block["label"])
        id_bytes = block["vec_id"].to_numpy().tobytes()
        value_bytes = values.tobytes()
        yield pa.record_batch(
            {
                "components": [values.size],
                "ids": [id_bytes],
                "labels": labels,
                "values": [value_bytes],
            }
        )


def _find_positives(
    params: MiningParams, shard: pa.Table, anchors: pa.Table
) -> pa.Table:
    collectors = [[RangeTopK(params.positives)] for _ in range(len(anchors))]
    _scan(shard, anchors, collectors, same_label=True)
    results = zip(anchors["vec_id"].to_pylist(), collectors, strict=True)
    return _table(
        [
            (anchor_id, vec_id, score)
            for anchor_id, (collector,) in results
            for score, vec_id in collector.best
        ],
        list(_POSITIVE_FIELDS),
    )


def _find_negatives(
    params: MiningParams, shard: pa.Table, anchors: pa.Table
) -> pa.Table:
    positives = anchors["positives"].to_pylist()
    collectors = [
        [params.window(score) for _, score in anchor_positives]
        for anchor_positives in positives
    ]
    _scan(shard, anchors, collectors, same_label=False)
    triplets = [
        (anchor_id, *positive, negative_id, score)
        for anchor_id, anchor_positives, anchor_collectors in zip(
            anchors["vec_id"].to_pylist(), positives, collectors, strict=True
        )
        for positive, collector in zip(anchor_positives, anchor_collectors, strict=True)
        for score, negative_id in collector.best
    ]
    return _table(triplets, list(_TRIPLET_FIELDS))


def _scan(
    shard: pa.Table,
    anchors: pa.Table,
    collectors: Sequence[Sequence[RangeTopK]],
    same_label: bool,
) -> None:
    """Update each anchor's top-k collectors from rows with the same or a different label, excluding its own id."""
    queries = vectors.to_padded_matrix(anchors["vector"].combine_chunks())
    searches = list(
        zip(
            anchors["vec_id"].to_pylist(),
            anchors["label"].to_pylist(),
            queries,
            collectors,
            strict=True,
        )
    )
    for ids, labels, values in zip(
        shard["ids"], shard["labels"], shard["values"], strict=True
    ):
        encoded, vec_ids = labels.values.dictionary_encode(), np.frombuffer(
            ids.as_py(), np.int64
        )
        block = ColumnarVectors(
            vec_ids, np.frombuffer(values.as_py()).reshape(-1, len(vec_ids))
        )
        codes = encoded.indices.to_numpy()
        label_to_code = {
            name: code for code, name in enumerate(encoded.dictionary.to_pylist())
        }
        for anchor_id, label, query, anchor_collectors in searches:
            block.scan(
                query,
                ((codes == label_to_code.get(label, -1)) == same_label)
                & (vec_ids != anchor_id),
                anchor_collectors,
            )


def _table(rows: Sequence[tuple], column_names: Sequence[str]) -> pa.Table:
    return pa.table(
        {
            name: vectors.as_longs([row[index] for row in rows])
            for index, name in enumerate(column_names)
        }
    )
