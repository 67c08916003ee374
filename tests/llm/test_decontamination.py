"""Tests for the q-gram filter and banded alignment against brute-force alignment of every passage."""

import re
from pathlib import Path
from random import Random

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest

from tabscore.llm import decontamination
from tabscore.llm.decontamination import (
    MatchParams,
    PassageIndex,
    drop_contaminated,
    find_leaks,
)
from tabscore.operators.reshaping import create_small_table
from tests.llm.samples import EDGE_CASE_ROWS, make_documents, count_ids, random_text
from tests.support import get_physical_plan


def normalize_text(text):
    return " ".join(re.findall(r"[^\W_]+", text.lower()))


def min_substring_edit_distance(passage, text):
    """Return the minimum edit distance between ``passage`` and any substring of ``text``."""
    code_points = np.array(list(map(ord, text)))
    offsets = np.arange(len(text) + 1)
    costs = np.zeros(len(text) + 1, int)
    for row, char in enumerate(passage, 1):
        costs = np.append(
            row, np.minimum(costs[:-1] + (code_points != ord(char)), costs[1:] + 1)
        )
        costs = np.minimum.accumulate(costs - offsets) + offsets
    return costs.min()


def apply_random_edits(text, num_edits, rng):
    """Return ``text`` corrupted by random insertions, deletions and substitutions."""
    inserted, num_removed = rng.choice([("x", 0), ("", 1), (None, None)])
    for pos in (rng.randrange(len(text) - num_edits) for _ in range(num_edits)):
        replacement, skip = (
            rng.choice([("x", 0), ("", 1), ("x", 1)])
            if inserted is None
            else (inserted, num_removed)
        )
        text = text[:pos] + replacement + text[pos + skip :]
    return text


def make_benchmark(spark, rows):
    return create_small_table(spark, rows, "item_id long, text string")


@pytest.mark.parametrize("hits_at_once", [300, 1_000_000])
@pytest.mark.parametrize(
    "params", [MatchParams(), MatchParams(passage=30, error_rate=0.2, q=3)]
)
def test_qgram_filter_and_banded_alignment_match_brute_force(
    monkeypatch, params, hits_at_once
):
    monkeypatch.setattr(decontamination, "_HITS_AT_ONCE", hits_at_once)
    rng = Random(hits_at_once)
    items = [
        normalize_text(random_text(-i, num_words))
        for i, num_words in enumerate([2, 6, 9, 15, 22])
    ]
    texts = [
        random_text(i, i % 7)[:-1]
        + apply_random_edits(rng.choice(items[1:]), i % 13, rng)
        + random_text(i, i % 3)
        for i in range(90)
    ]
    actual = (
        PassageIndex(pa.array(range(len(items))), items, params)
        .search(texts)
        .to_pylist()
    )
    for text, leaks in zip(texts, actual, strict=True):
        expected = {}
        for item_id, item in enumerate(items):
            size = min(len(item), params.passage)
            for offset in range(
                len(item) - size + 1 if len(item) >= params.min_length else 0
            ):
                if (
                    edits := min_substring_edit_distance(
                        item[offset : offset + size], normalize_text(text)
                    )
                ) <= params.budget(size):
                    expected[item_id] = min(edits, expected.get(item_id, edits))
        assert {leak["item_id"]: leak["edits"] for leak in leaks} == expected
    assert 20 < sum(map(bool, actual)) < 90


def test_finds_excerpt_at_any_offset_with_max_allowed_edits():
    rng = Random(0)
    item = normalize_text(random_text(0, 60))
    texts = [
        f"0{apply_random_edits(item[offset : offset + 80], 8, rng)}0"
        for offset in range(len(item) - 79)
    ]
    within_budget = [
        min_substring_edit_distance(item[offset : offset + 80], normalize_text(text))
        <= 8
        for offset, text in enumerate(texts)
    ]
    actual = (
        PassageIndex(pa.array([0]), [item], MatchParams()).search(texts).to_pylist()
    )
    assert (
        all(
            leaks
            for leaks, should_match in zip(actual, within_budget, strict=True)
            if should_match
        )
        and sum(within_budget) > 200
    )


def test_matches_ignore_case_and_punctuation_and_do_not_span_documents():
    item = random_text(0, 13)
    reformatted = item.upper().replace(" ", "!!\n")
    texts = [f"\U0001f600 ... {reformatted} and on", item[:40], item[40:]]
    (leak,), *fragment_leaks = (
        PassageIndex(pa.array([7]), [item], MatchParams()).search(texts).to_pylist()
    )
    assert texts[0][leak["start"] : leak["end"]] == reformatted[
        :-1
    ] and fragment_leaks == [[], []]


def test_sharded_benchmark_produces_same_leaks(spark, without_broadcasts):
    benchmark_df = make_benchmark(
        spark, [(item_id, random_text(item_id, 20)) for item_id in range(6)]
    )
    docs_df = make_documents(
        spark,
        [
            (n // 2, f"{random_text(n % 9, 20)} {random_text(n % 4, 20)}", None)
            for n in range(40)
        ],
    )
    unsharded_df, sharded_df = (
        find_leaks(docs_df, benchmark_df, params=MatchParams(shard_characters=size))
        for size in (10**6, 300)
    )
    assert sorted(sharded_df.collect()) == sorted(
        unsharded_df.collect()
    ) and "Join" not in get_physical_plan(sharded_df)


def test_handles_edge_cases_and_empty_input(spark, odd_docs, no_docs, caplog):
    benchmark_df = make_benchmark(
        spark,
        [
            (None, random_text(1)),
            (None, random_text(1)),
            (2, None),
            (3, ""),
            (4, "46"),
            (5, "x" * 25),
        ],
    )
    rows = find_leaks(odd_docs, benchmark_df).collect()
    assert count_ids(rows) == count_ids(EDGE_CASE_ROWS) and count_ids(
        row for row in rows if len(row.leaks) == 1
    ) == [1, 1, 2, 8]
    assert "too short" in caplog.text
    clean_df = drop_contaminated(odd_docs, make_benchmark(spark, []))
    assert clean_df.columns == odd_docs.columns and clean_df.count() == len(
        EDGE_CASE_ROWS
    )
    assert find_leaks(no_docs, benchmark_df).collect() == []
