"""Tests for importance resampling against reference n-gram counts and the expected sampling distribution."""

import math
import re
from collections import Counter
from itertools import pairwise

import numpy as np
import pytest
from tabscore.llm.importance import ImportanceModel, resample
from tests.llm.samples import EDGE_CASE_ROWS, make_documents, count_ids


def ngrams(text):
    tokens = re.findall(r"[^\W_]+|[^\w\s]+", text)
    return [*tokens, *pairwise(tokens)]


def test_weights_equal_likelihood_ratio_of_bag_of_ngram_models(spark):
    texts = ["the cat sat, the end.", "the cat ran", "BUY!! now!! BUY!!", "café 12 cat"]
    buckets = 1 << 20
    docs_df = make_documents(
        spark, [(doc_id, text, None) for doc_id, text in enumerate(texts)]
    )
    model = ImportanceModel.fit(
        docs_df, docs_df.where("doc_id < 2"), buckets=buckets, smoothing=1 / buckets
    )
    raw_counts, target_counts = (
        Counter(ngram for text in subset for ngram in ngrams(text))
        for subset in (texts, texts[:2])
    )

    def log_ratio(ngram):
        raw_prob = (raw_counts[ngram] + 1 / buckets) / (raw_counts.total() + 1)
        return math.log(
            (target_counts[ngram] + raw_prob) / (target_counts.total() + 1) / raw_prob
        )

    actual = resample(docs_df, model, 2).orderBy("doc_id").collect()
    assert [row.log_weight for row in actual] == pytest.approx(
        [sum(map(log_ratio, ngrams(text))) for text in texts]
    )


def test_sampling_is_proportional_to_weight_and_independent_of_partitioning(
    spark, spread_out
):
    model = ImportanceModel(np.array([math.log(3) / 2]))
    docs_df = spark.range(40_000).selectExpr(
        "id AS doc_id", "if(id % 2 = 0, 'three grams', 'one') AS text"
    )
    sampled_ids, repartitioned_ids = (
        {row.doc_id for row in resample(df, model, 1_000).where("selected").collect()}
        for df in (docs_df, docs_df.repartition(3))
    )
    assert len(sampled_ids) == 1_000 and sampled_ids == repartitioned_ids
    assert np.mean([doc_id % 2 == 0 for doc_id in sampled_ids]) == pytest.approx(
        0.75, abs=0.04
    )


def test_handles_edge_cases_and_empty_input(odd_docs, no_docs):
    uniform_model = ImportanceModel.fit(odd_docs, no_docs)
    np.testing.assert_allclose(uniform_model.log_ratios, 0, atol=1e-12)
    rows = resample(odd_docs, ImportanceModel(np.ones(7)), 99).collect()
    assert count_ids(rows) == count_ids(EDGE_CASE_ROWS) and all(
        row.selected for row in rows
    )
    assert {row.doc_id for row in rows if row.log_weight == 0} == {3, 4, 5, None}
    assert {row.doc_id for row in rows if row.rank > len(rows) - 4} == {3, 4, 5, None}
    assert resample(no_docs, ImportanceModel.fit(no_docs, no_docs), 5).collect() == []
