"""Tests for tiled pair counts, phrase counts and collocations against brute-force counts."""

import re
from collections import Counter
from random import Random

import numpy as np
import pytest

from tabscore.llm import collocations, pair_tiles, phrases
from tabscore.llm.collocations import top_collocations
from tabscore.llm.phrases import PhraseCounts, count_phrases
from tabscore.operators.reshaping import create_small_table
from tests.llm.samples import EDGE_CASE_ROWS, make_documents


def count_ngrams(rows, max_words=4):
    counts = Counter()
    for _, text, lang in rows:
        for segment in re.split(
            r"[.,;:!?\x0A-\x0D]", (text or "").encode().lower().decode()
        ):
            words = re.findall(r"[^\x20\x09]+", segment)
            spans = (
                (i, i + size)
                for size in range(1, max_words + 1)
                for i in range(len(words) - size + 1)
            )
            counts.update(
                ("und" if lang is None else lang, *words[start:end])
                for start, end in spans
            )
    return counts


def brute_force_collocations(rows, min_count, top_k):
    counts, ranked = count_ngrams(rows), []
    candidates = {
        key: freq for key, freq in counts.items() if len(key) > 2 and freq >= min_count
    }
    subsumed = {
        subphrase
        for (lang, *words), freq in candidates.items()
        for subphrase in (
            (lang, *words[start:end])
            for start in range(3)
            for end in range(start + 2, 5)
        )
        if 2 < len(subphrase) <= len(words) and 100 * freq >= 80 * counts[subphrase]
    }
    for language in {key[0] for key in candidates}:
        total_words, scored = (
            sum(count for key, count in counts.items() if key[:-1] == (language,)),
            [],
        )
        for (lang, *words), freq in candidates.items():
            if lang == language and (lang, *words) not in subsumed:
                splits = [
                    (counts[lang, *words[:k]], counts[lang, *words[k:]])
                    for k in range(1, len(words))
                ]
                score, _, split = min(
                    (2_000_000 * freq // sum(split), k, split)
                    for k, split in enumerate(splits)
                )
                scored.append((" ".join(words), freq, *split, total_words, score))
        scored.sort(key=lambda row: (-row[-1], -row[1], row[0].encode()))
        ranked += [
            (language, rank, *row) for rank, row in enumerate(scored[:top_k], start=1)
        ]
    return sorted(ranked)


def random_document_rows():
    rng = Random(4)
    words = [
        "a",
        "A",
        "b",
        "É",
        "é",
        "new york",
        "la la la la la",
        "x y",
        "\U0001f600",
        "～ z",
        "\x00",
        "c\td",
    ]
    separators = [" "] * 12 + list(".,;:!?\n\v\f\r")
    texts = [
        "".join(rng.choice(words) + rng.choice(separators) for _ in range(80))
        for _ in range(60)
    ]
    return [
        (doc_id, text, rng.choice(["aa", "aa", "a\tb.\n", "", None, "und"]))
        for doc_id, text in enumerate(texts)
    ]


@pytest.mark.parametrize("cells_per_occurrence", [0, 8, 1 << 16])
@pytest.mark.parametrize("width", [1, 7, 256, 1000])
def test_dense_and_sparse_tiles_produce_same_counts(
    monkeypatch, cells_per_occurrence, width
):
    monkeypatch.setattr(pair_tiles, "CELLS_PER_OCCURRENCE", cells_per_occurrence)
    left, right = np.random.default_rng(width).zipf(1.3, (2, 30_000)) % [
        [3000],
        [width],
    ]
    pairs, counts = pair_tiles.count_pairs(left, right, width)
    assert sorted(zip(pairs, counts, strict=True)) == sorted(
        Counter(left * width + right).items()
    )


def test_matches_brute_force_with_small_blocks_and_shuffle_joins(
    spark, monkeypatch, spread_out, without_broadcasts
):
    monkeypatch.setattr(phrases, "BLOCK_WORDS", 97)
    actual = top_collocations(
        count_phrases(make_documents(spark, random_document_rows()), min_count=3),
        top=150,
    ).collect()
    assert sorted(map(tuple, actual)) == brute_force_collocations(
        random_document_rows(), 3, 150
    )


def test_counts_are_exact_for_edge_cases_and_longer_phrases(spark, monkeypatch):
    monkeypatch.setattr(phrases, "BLOCK_WORDS", 5_000)
    rows = EDGE_CASE_ROWS + random_document_rows()
    counts = count_phrases(make_documents(spark, rows), min_count=2, max_words=5)
    expected = count_ngrams(rows, 5)
    actual = {
        (row.lang, *row.phrase.split(" ")): row.n for row in counts.phrases.collect()
    }
    assert actual == {key: count for key, count in expected.items() if count >= 2}
    assert sum(row.n for row in counts.totals.collect()) == sum(
        count_ngrams(rows, 1).values()
    )


def test_score_is_exact_when_products_exceed_64_bits(spark):
    freq = 2**61 + 1
    left = 2**62 + 3
    right = 2**62 + 5
    rows = [("aa", "x", 1, left), ("aa", "y", 1, right), ("aa", "x y", 2, freq)]
    df = create_small_table(spark, rows, "lang string, phrase string, size int, n long")
    (actual,) = top_collocations(
        PhraseCounts(df, create_small_table(spark, [("aa", 9)], "lang string, n long"))
    ).collect()
    assert actual.score == 2_000_000 * freq // (left + right) == 499_999


def test_returns_no_collocations_for_empty_input_or_infrequent_phrases(spark, no_docs):
    for docs_df in no_docs, make_documents(
        spark, [(1, "just once", "aa"), (2, None, None)]
    ):
        assert top_collocations(count_phrases(docs_df)).collect() == []
