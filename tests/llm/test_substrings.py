"""Test recompression, and check substring deduplication against a brute-force comparison of all windows."""

from collections import Counter
from random import Random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tabscore.llm import recompression
from tabscore.llm.recompression import find_anchors, recompress
from tabscore.llm.substrings import remove_repeated_passages
from tabscore.llm.text import mix_hash
from tests.llm.samples import EDGE_CASE_ROWS, make_documents, random_text

small_alphabet = st.integers(0, 3)


def make_tokens(letters):
    return mix_hash(np.array(letters, np.uint64) + np.uint64(1))


def brute_force_deduplicate(rows, window_size):
    tokenized_docs = [
        (doc_id, (text or "").encode().split()) for doc_id, text, _ in rows
    ]
    min_doc_ids = {}

    def get_windows(doc_id, words):
        starts = range(0 if doc_id is None else len(words) - window_size + 1)
        return [(start, tuple(words[start : start + window_size])) for start in starts]

    for doc_id, words in tokenized_docs:
        for _, passage in get_windows(doc_id, words):
            min_doc_ids[passage] = min(min_doc_ids.get(passage, doc_id), doc_id)
    for doc_id, words in tokenized_docs:
        starts = [
            start
            for start, passage in get_windows(doc_id, words)
            if min_doc_ids[passage] < doc_id
        ]
        removed_positions = frozenset(
            position
            for start in starts
            for position in range(start, start + window_size)
        )
        remaining_text = b" ".join(
            word
            for position, word in enumerate(words)
            if position not in removed_positions
        )
        yield doc_id, len(words), len(
            removed_positions
        ), removed_positions, remaining_text.decode()


def assert_matches_brute_force(docs, rows, window_size=13):
    actual = [
        (
            *row[:3],
            frozenset(position for span in row.removed for position in range(*span)),
            row.text,
        )
        for row in remove_repeated_passages(docs, window=window_size).collect()
    ]
    assert Counter(actual) == Counter(brute_force_deduplicate(rows, window_size))


@settings(max_examples=300, deadline=None, database=None)
@given(
    st.lists(small_alphabet, min_size=3, max_size=40),
    st.lists(small_alphabet),
    st.lists(small_alphabet),
)
def test_substring_interior_symbols_are_context_independent(substring, prefix, suffix):
    def get_interior_symbols(letters, offset):
        return {
            (level, start - offset, length, symbol_id)
            for level, symbols in enumerate(
                recompress(make_tokens(letters), len(substring))
            )
            for start, length, symbol_id in zip(*symbols, strict=True)
            if offset < start and start + length < offset + len(substring)
        }

    sequence = prefix + substring + suffix
    assert get_interior_symbols(sequence, len(prefix)) == get_interior_symbols(
        substring, 0
    )
    assert (
        find_anchors(make_tokens(sequence), len(substring))[len(prefix)]
        == find_anchors(make_tokens(substring), len(substring))[0]
    )


def test_runs_and_pairs_merge_into_single_symbol():
    _, first, *_, last = recompress(make_tokens([9, *[1] * 50, *[2, 3] * 50, 8]), 1000)
    assert set(first.lengths) == {2, 50} and list(last.lengths) == [152]


def test_consecutive_windows_share_anchors_regardless_of_batch_size(monkeypatch):
    tokens = make_tokens(np.random.default_rng(0).integers(0, 1000, 5000))
    anchors = find_anchors(tokens, 13)
    monkeypatch.setattr(recompression, "_WINDOWS_AT_ONCE", 7)
    assert (find_anchors(tokens, 13) == anchors).all() and len(
        set(anchors)
    ) < 0.3 * len(anchors) == 0.3 * 4988


@pytest.mark.parametrize("window", [3, 6, 13])
def test_deduplicates_repetitive_texts_with_hot_key(
    spark, window, spread_out, without_broadcasts
):
    rng = Random(window)
    passage = random_text(0, 30).split()
    fragments = [
        ["a"] * 20,
        ["a", "b"] * 9,
        ["a", "a", "b"] * 6,
        passage,
        passage[:12],
        passage[5:18],
        ["A"],
        [" "],
    ]
    rows = [
        (
            doc_id,
            rng.choice(" \t\n\v\f\r").join(
                sum(rng.choices([*fragments, random_text(doc_id, 9).split()], k=4), [])
            ),
            None,
        )
        for doc_id in rng.sample(range(-100, 100), 200)
    ]
    assert_matches_brute_force(make_documents(spark, rows).repartition(7), rows, window)


def test_handles_edge_case_rows_and_duplicate_ids(spark):
    rows = [
        *EDGE_CASE_ROWS,
        (None, random_text(1), None),
        (20, random_text(20), None),
        (20, random_text(7, 500), None),
        (21, random_text(20), None),
    ]
    assert_matches_brute_force(make_documents(spark, rows), rows)


def test_handles_empty_input_and_rejects_short_window(no_docs):
    assert remove_repeated_passages(no_docs).collect() == []
    with pytest.raises(ValueError, match="three words"):
        remove_repeated_passages(no_docs, window=2)
