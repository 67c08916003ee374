"""Test the string kernel against n-gram sets and the classifier against exact kernel ridge regression."""

import math
import re
import zlib

import numpy as np
import pytest
from tabscore.llm.language import (
    KernelParams,
    Landmarks,
    LanguageModel,
    NgramMatrix,
    identify_languages,
    filter_by_language,
)
from tabscore.llm.sampling import sample_per_label
from tests.llm.samples import EDGE_CASE_ROWS, make_documents, count_ids, random_text

TRAINING = [
    (doc_id, random_text(doc_id, 3 + doc_id, language), language)
    for doc_id, language in enumerate(["aa", "bb"] * 12)
]


@pytest.fixture(scope="module")
def model(spark):
    return LanguageModel.fit(make_documents(spark, TRAINING))


def kernels(left_texts, right_texts):
    def extract_ngrams(text):
        words = re.findall(r"[^\W\d_]+", text.lower())
        padded = f" {' '.join(words)} " if words else ""
        return {
            padded[start : start + length]
            for length in range(1, 5)
            for start in range(len(padded) - length + 1)
        }

    pairs = [
        [(a, b) for b in map(extract_ngrams, right_texts)]
        for a in map(extract_ngrams, left_texts)
    ]
    return np.array(
        [
            [len(a & b) / math.sqrt(len(a) * len(b) or 1) for a, b in row]
            for row in pairs
        ]
    )


def test_kernel_counts_distinct_shared_ngrams():
    texts = ["", "Banana, banana!", "42", "a bandana", "ÜBER über", "b", "..."]
    ngram_matrix = NgramMatrix.of(texts, 4)
    np.testing.assert_allclose(
        Landmarks.of(ngram_matrix).kernels(ngram_matrix), kernels(texts, texts)
    )


def test_matches_exact_regression_when_all_examples_are_landmarks(model):
    train_texts = [text for _, text, _ in TRAINING]
    test_texts = [random_text(99, 12, language) for language in ("aa", "bb", "cc")]
    targets = np.array(
        [[label == language for language in model.languages] for *_, label in TRAINING],
        float,
    )
    coefficients = np.linalg.solve(
        kernels(train_texts, train_texts)
        + KernelParams.ridge * np.eye(len(train_texts)),
        targets,
    )
    np.testing.assert_allclose(
        model.responses(NgramMatrix.of(test_texts, 4)),
        kernels(test_texts, train_texts) @ coefficients,
        atol=0.01,
    )


def test_filter_drops_unknown_scripts_and_unselected_languages(spark, model):
    docs = make_documents(
        spark,
        [
            (doc_id, random_text(50, 30, language), None)
            for doc_id, language in enumerate(["aa", "bb", "cc"])
        ],
    )
    assert count_ids(filter_by_language(docs, model).collect()) == [0, 1]
    assert count_ids(filter_by_language(docs, model, languages=["bb"]).collect()) == [1]


def test_sample_is_bounded_and_keeps_rare_labels(spark):
    examples = spark.range(9_000).selectExpr(
        "if(id < 3000, 0, id) AS id", "id > 8990 AS label", "'x' AS text"
    )
    sample, label_counts = sample_per_label(examples, 100)
    assert label_counts == {False: 8991, True: 9} and dict(
        sample.groupBy("label").count().collect()
    ) == {False: 50, True: 9}


def test_handles_edge_case_rows_and_empty_input(odd_docs, no_docs):
    rows = identify_languages(odd_docs, LanguageModel.fit(odd_docs)).collect()
    assert count_ids(rows) == count_ids(EDGE_CASE_ROWS) and {
        row.language for row in rows
    } == {"aa", "bb", "und"}
    assert count_ids(row for row in rows if row[1:] == ("und", 0)) == [3, 4, 5, 6, None]
    untrained = LanguageModel.fit(no_docs)
    assert {row[1:] for row in identify_languages(odd_docs, untrained).collect()} == {
        ("und", 0)
    }
    assert filter_by_language(odd_docs, untrained).count() == len(EDGE_CASE_ROWS) - 5
