"""Test the CRF against exhaustive enumeration of tag sequences and the scanner on known secrets.

All keys and passwords in this file are dummy values, not real credentials.
"""

import hashlib
import inspect
import ipaddress
import re
from encodings import cp1252
from itertools import product
from random import Random
from string import ascii_letters, digits

import numpy as np
import pytest
from tabscore.llm.crf import LinearChainCrf, TaggedBatch
from tabscore.llm.secret_scan import (
    SecretScanner,
    find_secrets,
    find_pattern_spans,
    redact_secrets,
)
from tests.llm.samples import EDGE_CASE_ROWS, make_documents, count_ids, random_text

HEX = "0123456789abcdef" * 2


@pytest.fixture(scope="module")
def scanner(spark):
    return SecretScanner.fit(
        make_documents(
            spark, [(doc_id, random_text(doc_id), None) for doc_id in range(200)]
        )
    )


def random_crf(seed, length):
    rng = np.random.default_rng(seed)
    is_first = np.append(True, rng.random(length - 1) < 0.3)
    batch = TaggedBatch(
        rng.integers(0, 6, (2, length)), is_first, rng.integers(0, 3, length)
    )
    return LinearChainCrf(rng.normal(size=(6, 3)), rng.normal(size=(3, 3))), batch


def path_scores(crf, batch):
    paths = np.array(list(product(range(3), repeat=len(batch.tags))))
    previous_tags = np.where(batch.is_first, 0, np.roll(paths, 1, axis=1))
    emission_scores = crf.emissions(batch.features)[np.arange(paths.shape[1]), paths]
    return (
        paths,
        previous_tags,
        (emission_scores + crf.transitions[previous_tags, paths]).sum(axis=1),
    )


@pytest.mark.parametrize("length", range(1, 9))
def test_viterbi_and_gradients_match_brute_force(length):
    for seed in range(5):
        crf, batch = random_crf(seed, length)
        paths, previous_tags, scores = path_scores(crf, batch)
        np.testing.assert_array_equal(
            crf.viterbi(batch.features, batch.is_first), paths[scores.argmax()]
        )
        residuals = (paths == batch.tags).all(axis=1) - np.exp(scores) / np.exp(
            scores
        ).sum()
        token_grads, transition_grads = crf.gradients(batch)
        np.testing.assert_allclose(
            token_grads, np.einsum("p,ptj->tj", residuals, np.eye(3)[paths]), atol=1e-9
        )
        expected = np.einsum(
            "p,pti,ptj->ij", residuals, np.eye(3)[previous_tags], np.eye(3)[paths]
        )
        np.testing.assert_allclose(transition_grads, expected, atol=1e-9)


@pytest.mark.parametrize(
    ("text", "expected"),
    [
        (f"\U0001f600 Api_Key\" : '{HEX}'", [("assign", 14, 46), ("hex", 14, 46)]),
        ("password=short secret:12345678", [("assign", 22, 30)]),
        ("token=token:12345678", []),
        ("paſsword=12345678 toKen=12345678", []),
        (f"AKIA{'X' * 11} xAKIA{'X' * 12}y", [("access", 17, 33)]),
        (f"{HEX[1:]} g{HEX}G", [("hex", 33, 65)]),
    ],
)
def test_patterns_match_expected_spans(scanner, text, expected):
    assert find_pattern_spans(text) == expected
    assert [
        span for span in scanner.scan([text])[0] if span.kind != "tagged"
    ] == expected


def test_tagger_detects_secrets_missed_by_patterns(scanner):
    rng, texts, secrets = Random(5), [], []
    for seed in range(200):
        secrets.append(
            rng.choice(["", "ghp_", "sk-", "zz9_"])
            + "".join(rng.choices(ascii_letters + digits, k=30))
        )
        texts.append(
            f"{random_text(-seed, 20)} {rng.choice(['', 'Bearer ', 'pwd: '])}{secrets[-1]} {random_text(seed, 20)}"
        )
    detected = [
        [text[start:end] for _, start, end in spans]
        for text, spans in zip(texts, scanner.scan(texts))
    ]
    assert (
        np.mean([matches == [secret] for matches, secret in zip(detected, secrets)])
        > 0.93
    )


def test_uses_context_for_short_values_and_ignores_non_secrets(scanner):
    assert scanner.scan(
        ["kati the password is Tulip4711 moka", "kati the version is Tulip4711 moka"]
    ) == [
        [("tagged", 21, 30)],
        [],
    ]
    non_secrets = "ann.42@mail7.example.com +1 (017) 555-7713 97.51.17.173 4111111111111111 2024-05-06 getUserName"
    assert not any(
        scanner.scan(
            [
                f"{random_text(n, 9)} {value} {random_text(-n, 9)}"
                for n, value in enumerate(non_secrets.split())
            ]
        )
    )


def test_detects_key_in_source_code_with_few_false_positives(scanner):
    code = inspect.getsource(ipaddress) + inspect.getsource(cp1252)
    key = "q7Lw2ZpX9vK4mT1bR8yN3cH6"
    false_positives, spans_with_key = scanner.scan(
        [code, f'{code}\n    client = connect("{key}")\n']
    )
    assert len(false_positives) < code.count("\n") / 500 and spans_with_key[
        -1
    ].end - spans_with_key[-1].start == len(key)
    assert spans_with_key[-1].start > len(code)


def test_redaction_merges_overlapping_spans_and_preserves_other_data(spark, scanner):
    docs = make_documents(
        spark, [*EDGE_CASE_ROWS, (20, f'{HEX} é token = "{HEX}" ka', None)]
    )
    redacted = redact_secrets(docs, scanner, length="n_chars")
    assert (
        redacted.dtypes == docs.dtypes and redacted.count() == len(EDGE_CASE_ROWS) + 1
    )
    assert redacted.exceptAll(docs).select("text", "n_chars").collect() == [
        ('<SECRET> é token = "<SECRET>" ka', 32)
    ]


def test_handles_edge_case_rows_and_empty_input(odd_docs, no_docs):
    rows = find_secrets(
        odd_docs, SecretScanner.fit(odd_docs, max_examples=1_000)
    ).collect()
    assert count_ids(rows) == count_ids(EDGE_CASE_ROWS) and not any(
        row.spans for row in rows
    )
    assert (
        find_secrets(no_docs, SecretScanner.fit(no_docs, max_examples=200)).collect()
        == []
    )
