"""Test bit-sliced vector search against exact integer dot products."""

import math

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PySparkException
from tabscore.llm.vector_search import Block, build_index, quantise, top_k
from tests.llm.samples import with_conflicting_columns

VALUE_RANGES = st.sampled_from([1, 3, 100, 2**28, 2**50])


def brute_force_top_k(vectors, query_id, k):
    scores = {
        vec_id: sum(a * b for a, b in zip(vectors[query_id], vector))
        for vec_id, vector in vectors.items()
    }
    ranked_ids = sorted(
        scores.keys() - {query_id}, key=lambda vec_id: (-scores[vec_id], vec_id)
    )
    return [(query_id, vec_id, scores[vec_id]) for vec_id in ranked_ids[:k]]


@settings(max_examples=60, deadline=None, database=None)
@given(
    st.integers(1, 150),
    st.integers(1, 9),
    VALUE_RANGES,
    st.integers(1, 70),
    st.integers(0),
)
def test_block_search_matches_brute_force(
    num_rows, num_dimensions, max_magnitude, k, seed
):
    rng = np.random.default_rng(seed)
    ids = rng.permutation(num_rows) - 5
    matrix = rng.integers(-max_magnitude, max_magnitude, (num_rows, num_dimensions))
    vectors = dict(zip(ids.tolist(), matrix.tolist(), strict=True))
    actual = np.concatenate(list(Block.of(ids, matrix).search(ids[:4], matrix[:4], k)))
    expected = [
        row
        for query_id in ids[:4].tolist()
        for row in brute_force_top_k(vectors, query_id, k)
    ]
    assert sorted(map(tuple, actual.tolist())) == sorted(expected)


def test_handles_edge_case_and_duplicate_vectors_across_shards_and_groups(
    spark, monkeypatch, spread_out
):
    monkeypatch.setattr("tabscore.llm.vectors.SHARD_COMPONENTS", 100)
    rng = np.random.default_rng(0)
    valid_vectors = {
        vec_id: rng.normal(size=3).tolist() if vec_id % 3 else [2.0, 2.0, -0.001]
        for vec_id in range(-40, 80)
    }
    valid_vectors |= {
        100: [],
        101: [0.5],
        102: [1.0, 1.0, 1.0, 9.0],
        120: [1e6, -1e6, 0.0],
    }
    valid_vectors |= {163: [4e7], 164: [0.0, 0.0, 0.0, 0.0, 1e30]}
    invalid_rows = [
        (140, None),
        (160, [None, 1.0]),
        (161, [math.nan]),
        (162, [math.inf]),
        (None, [1.0]),
    ]
    df = spark.createDataFrame(
        [*valid_vectors.items(), (0, valid_vectors[0]), *invalid_rows],
        "vec_id long, embedding array<double>",
    )
    vectors = quantise(with_conflicting_columns(df))
    actual = (
        top_k(build_index(vectors), vectors.where("vec_id % 20 = 0"), 5)
        .orderBy("query_id", "rank")
        .drop("rank")
    )
    quantised = {
        vec_id: [math.floor(64 * x) for x in vector]
        for vec_id, vector in valid_vectors.items()
    }
    assert actual.collect() == [
        row
        for query_id in sorted(quantised)
        if query_id % 20 == 0
        for row in brute_force_top_k(quantised, query_id, 5)
    ]


@pytest.mark.parametrize("huge", [1e30, -1e30])
def test_raises_when_returned_score_overflows_long(spark, huge):
    vectors = quantise(
        spark.createDataFrame(
            [(0, [1.0]), (1, [huge])], "vec_id long, embedding array<double>"
        )
    )
    with pytest.raises(PySparkException, match="does not fit a long"):
        top_k(build_index(vectors), vectors, 1).collect()


def test_returns_no_rows_without_candidates_or_queries(spark):
    df = quantise(spark.sql("SELECT 0 AS vec_id, array(1.0) AS embedding"))
    for candidates, queries in (df, df), (df.limit(0), df), (df, df.limit(0)):
        assert top_k(build_index(candidates), queries, 3).collect() == []
