"""Test sequence packing against a brute-force sum-of-squares rule and by reconstructing the documents."""

import zlib
from collections import Counter, defaultdict
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tabscore.llm import tokenizing
from tabscore.llm.inputs import TOKENIZER_FILENAME
from tabscore.llm.packing import (
    PackingParams,
    Piece,
    SumOfSquaresPacker,
    pack_documents,
    pack_stream,
    build_training_sequences,
)
from tests.llm.samples import EDGE_CASE_ROWS, make_documents, random_text

EDGE_CASE_STRINGS = [
    *"aZéÉßİıΣǅ'.,!<5٣ \n\t\x1c ̸́中",
    "'s",
    "'LL",
    "<|endoftext|>",
    "word",
    "\U0001f600",
]


@pytest.fixture(scope="module", params=["word_bpe_49k.json", "byte_bpe_50k.json"])
def encoders(request, tokenizer_dir):
    tokenizer_json = (tokenizer_dir / request.param).read_text("utf-8")
    return tokenizing.Encoder(tokenizer_json), Tokenizer.from_str(tokenizer_json)


def blank(number, length):
    return Piece(number, 0, length, length, bytes(4 * length))


@settings(max_examples=300, deadline=None, database=None)
@given(
    st.lists(
        st.lists(st.sampled_from(EDGE_CASE_STRINGS) | st.characters(codec="utf-8")).map(
            "".join
        ),
        min_size=1,
        max_size=4,
    )
)
def test_cached_word_encoding_matches_full_text_encoding(encoders, texts):
    encoder, tokenizer = encoders
    actual = [
        np.frombuffer(ids, "<u4").tolist() for ids in encoder.encode(pa.array(texts))
    ]
    assert actual == [
        tokenizer.encode(text, add_special_tokens=False).ids for text in texts
    ]
    assert encoder.by_word == (tokenizer.model.end_of_word_suffix == "</w>")


def test_cache_eviction_preserves_token_ids(encoders, monkeypatch):
    monkeypatch.setattr(tokenizing, "MAX_CACHE_BYTES", 2_000)
    monkeypatch.setattr(tokenizing, "_BATCH_BYTES", 1_000)
    (encoder, tokenizer), texts = encoders, [
        random_text(seed).title() for seed in range(40)
    ]
    actual = [
        np.frombuffer(ids, "<u4").tolist() for ids in encoder.encode(pa.array(texts))
    ]
    assert actual == [
        encoding.ids
        for encoding in tokenizer.encode_batch(texts, add_special_tokens=False)
    ]


def test_every_placement_minimises_sum_of_squares():
    rng, packer, level_counts = Random(0), SumOfSquaresPacker(12), Counter()

    def simulate_placement(level, length):
        updated_counts = level_counts + Counter([level + length]) - Counter([level])
        return Counter(
            {
                fill_level: count
                for fill_level, count in updated_counts.items()
                if fill_level < 12
            }
        )

    for doc_id in range(2_000):
        length = rng.choice([1, 2, 3, 5, 5, 7, 8, 11, 12])
        candidates = [level for level in [0, *level_counts] if level + length <= 12]
        best_level = min(
            candidates,
            key=lambda level: (
                sum(count**2 for count in simulate_placement(level, length).values()),
                -level,
            ),
        )
        assert packer.best_level(length) == best_level
        assert (packer.place(blank(doc_id, length)) is not None) == (
            best_level + length == 12
        )
        level_counts = simulate_placement(best_level, length)


@pytest.mark.parametrize("top_up", [False, True])
def test_open_windows_are_padded_or_topped_up(top_up):
    lengths = Random(1).choices(range(1, 40), k=5_000)
    windows = list(
        pack_stream(map(blank, range(5_000), lengths), PackingParams(64, top_up=top_up))
    )
    sizes = [sum(piece.length for piece in window) for window in windows]
    assert sum(sizes) == sum(lengths) and max(sizes) == 64
    if top_up:
        assert len(windows) == -(-sum(lengths) // 64) and sum(
            map(len, windows)
        ) < 1.02 * len(lengths)
    else:
        assert sum(map(len, windows)) == len(lengths) and sum(sizes) > 0.98 * 64 * len(
            windows
        )


def test_buffering_is_bounded_when_documents_cannot_share_a_window():
    consumed_ids = []
    stream = (
        consumed_ids.append(doc_id) or blank(doc_id, 7) for doc_id in range(1_000)
    )
    next(pack_stream(stream, PackingParams(10, max_open_windows=20)))
    assert len(consumed_ids) == 21


@pytest.mark.parametrize("top_up", [False, True])
def test_exceeding_max_open_windows_flushes_only_one_window(top_up):
    lengths = [9, *[7] * 20, *[3] * 20]
    windows = list(
        pack_stream(
            map(blank, range(41), lengths),
            PackingParams(10, max_open_windows=20, top_up=top_up),
        )
    )
    layouts = [[piece.length for piece in window] for window in windows]
    assert (
        layouts[0] == ([9, 1] if top_up else [9])
        and layouts.count([7, 3]) == 20 - top_up
    )
    assert sum(map(sum, layouts)) == sum(lengths) and len(layouts) == 21


def test_handles_edge_case_rows_and_empty_input(odd_docs, no_docs, tokenizer_dir):
    tokenizer_file = str(tokenizer_dir / TOKENIZER_FILENAME)
    expected = defaultdict(Counter)
    actual = defaultdict(Counter)
    tokenizer = Tokenizer.from_file(tokenizer_file)
    for doc_id, text, _ in EDGE_CASE_ROWS:
        expected[doc_id].update(
            enumerate([*tokenizer.encode(text or "", add_special_tokens=False).ids, 1])
        )
    for piece in pack_documents(odd_docs, tokenizer_file).collect():
        actual[piece.doc_id].update(
            enumerate(np.frombuffer(piece.ids, "<u4").tolist(), piece.start)
        )
    assert actual == expected
    assert pack_documents(no_docs, tokenizer_file).collect() == []


@pytest.mark.parametrize(("words", "sizes"), [(11, [4, 8]), (10, [8, 8])])
def test_sequences_are_padded_unless_length_is_power_of_two(
    spark, tokenizer_dir, words, sizes
):
    docs = make_documents(spark, [(1, "a " * words, None)])
    pieces = pack_documents(
        docs, str(tokenizer_dir / TOKENIZER_FILENAME), params=PackingParams(8)
    )
    sequences = sorted(
        build_training_sequences(pieces, 8, pad_id=7).collect(),
        key=lambda row: row.lengths,
    )
    last, first = (np.frombuffer(row.ids, "<u4").tolist() for row in sequences)
    assert [len(last), len(first)] == sizes and last == [
        *first[: words - 8],
        1,
        *[7] * 8,
    ][: sizes[0]]
