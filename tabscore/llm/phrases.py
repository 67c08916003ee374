"""Exact frequent-phrase (n-gram) counting, extending phrases by one word per pass.

The corpus is tokenized once and stored as blocks of bounded size. Frequent words are ranked by frequency, and
adjacent rank pairs are counted with :mod:`tabscore.llm.pair_tiles`. The frequent pairs are then ranked and paired
with the next word, and so on. Apriori pruning applies: a phrase is counted only if both its prefix and its suffix
are frequent (Agrawal and Srikant, 1994).

Counts are pre-aggregated per block, so the most frequent phrase costs no more to shuffle than a rare one.
Small rank tables are broadcast. Larger ones are joined, so each block receives only the ranks of its own phrases.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass, replace
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    desc,
    lit,
    monotonically_increasing_id,
    octet_length,
    struct,
    substring_index,
    unhex,
)

from tabscore.functions.names import column
from tabscore.llm.pair_tiles import count_pairs
from tabscore.llm.text import prepare_workers, clean_text_column, text_slices
from tabscore.operators import joins
from tabscore.operators.ordering import with_position
from tabscore.operators.reshaping import union_tables
from tabscore.storage import materialize

MIN_COUNT, MAX_WORDS = 30, 4
UNKNOWN_LANGUAGE = "und"
BLOCK_WORDS = 1 << 20

# Phrase delimiters. All are normalized to the token ".", which cannot be a word.
_STOPS, _GAP = b".,;:!?\n\v\f\r", b"."
_DELIMITER_TRANSLATION = bytes.maketrans(_STOPS, _GAP * len(_STOPS))
_BYTES_PER_RANK = 16


class PhraseCounts(NamedTuple):
    """Phrase counts in ``phrases`` (lang, phrase, size, n), including unigrams, and word ``totals`` (lang, n)."""

    phrases: DataFrame
    totals: DataFrame


def count_phrases(
    docs: DataFrame,
    text: str = "text",
    lang: str = "lang",
    min_count: int = MIN_COUNT,
    max_words: int = MAX_WORDS,
) -> PhraseCounts:
    """Count, per language, phrases of up to ``max_words`` words that occur at least ``min_count`` times.

    ASCII letters are lowercased, spaces and tabs separate words, and no phrase crosses a line break or one of
    ``.,;:!?``. Null text is treated as empty and a null language as ``und``. Overlapping occurrences and duplicate
    rows are all counted. A very long text is tokenized in one piece and then spans several blocks. Empty input
    yields no phrases, and other columns are ignored.
    """
    prepare_workers(docs.sparkSession)
    language = coalesce(column(lang).cast("string"), lit(UNKNOWN_LANGUAGE))
    texts = docs.select(
        language.cast("binary").alias("lang"),
        clean_text_column(text).cast("binary").alias("text"),
    )
    blocks = texts.mapInArrow(
        partial(_blocks, BLOCK_WORDS, max_words - 1),
        "words binary, codes binary, own int",
    )
    corpus = _Corpus(
        materialize(blocks.withColumn("block", monotonically_increasing_id()))
    )

    counts = materialize(corpus.counts())
    word, lang_hex = (
        substring_index(col("key").cast("string"), "\t", side) for side in (1, -1)
    )
    decoded_columns = {"lang": unhex(lang_hex).cast("string"), "phrase": word}
    totals = counts.groupBy(decoded_columns["lang"].alias("lang")).agg(
        F.sum("n").alias("n")
    )
    ranked = _rank(counts, min_count)
    levels = [ranked.withColumns(decoded_columns)]
    for _ in range(1, max_words):
        corpus = corpus.with_ranks(ranked)
        ranked = _rank(corpus.counts(), min_count)
        levels.append(_spell(ranked, levels[-1], levels[0], corpus.width))
    phrase_dfs = (
        level.select("lang", "phrase", lit(size).alias("size"), "n")
        for size, level in enumerate(levels, 1)
    )
    return PhraseCounts(materialize(union_tables(phrase_dfs)), totals)


@dataclass(frozen=True)
class _Corpus:
    """Tokenized ``blocks`` and the ranks for each phrase length processed so far. Word ranks are below ``width``.

    ``tables`` holds one broadcast rank table per length, or None if those ranks are stored in a column of ``blocks``.
    """

    blocks: DataFrame
    tables: tuple[Broadcast | None, ...] = ()
    width: int = 0

    def counts(self) -> DataFrame:
        """Return the ``key`` and count ``n`` of candidate phrases one word longer than those already ranked."""
        return self._counts_in(self.blocks).groupBy("key").agg(F.sum("n").alias("n"))

    def with_ranks(self, ranked: DataFrame) -> _Corpus:
        """Return a corpus that also holds the ``rank`` of each frequent key from :meth:`counts`."""
        ranks = ranked.select("key", "rank")
        size_bytes = F.sum(
            lit(_BYTES_PER_RANK) + (lit(0) if self.tables else octet_length("key"))
        )
        count, size_bytes = ranks.agg(
            F.count("*"), coalesce(size_bytes, lit(0))
        ).first()
        width = self.width or count + 1
        if (count + 1) * width >= 1 << 63:
            raise OverflowError(
                "There are too many frequent phrases to number their pairs; raise min_count."
            )
        if size_bytes <= joins.BROADCAST_LIMIT_BYTES:
            table = ranks.sparkSession.sparkContext.broadcast(
                ranks.toArrow().combine_chunks()
            )
            return replace(self, tables=(*self.tables, table), width=width)
        rank_list = collect_list(struct("key", "rank")).alias(
            f"ranks_{len(self.tables)}"
        )
        with_overlaps = self.blocks.withColumn("own", octet_length("codes"))
        block_ranks = (
            self._counts_in(with_overlaps)
            .join(ranks, "key")
            .groupBy("block")
            .agg(rank_list)
        )
        return _Corpus(
            materialize(self.blocks.join(block_ranks, "block")),
            (*self.tables, None),
            width,
        )

    def _counts_in(self, blocks: DataFrame) -> DataFrame:
        key_type = "long" if self.tables else "binary"
        return blocks.mapInArrow(
            partial(_count_partition, self.tables, self.width),
            f"block long, key {key_type}, n long",
        )


def _rank(counts: DataFrame, min_count: int) -> DataFrame:
    """Filter to frequent keys and add a 1-based ``rank`` by descending count."""
    frequent = materialize(counts.where(col("n") >= min_count))
    return with_position(frequent, [desc("n"), "key"], name="rank")


def _spell(
    pairs: DataFrame, prefixes: DataFrame, words: DataFrame, width: int
) -> DataFrame:
    """Decode the keys of ranked pairs into ``lang`` and ``phrase`` columns."""
    unpacked = pairs.selectExpr(
        "rank", "n", f"key div {width} AS head", f"key % {width} AS tail"
    )
    lookups = [
        prefixes.selectExpr("rank AS head", "lang", "phrase"),
        words.selectExpr("rank AS tail", "phrase AS word"),
    ]
    return joins.join_lookups(unpacked, lookups).selectExpr(
        "rank", "n", "lang", "phrase || ' ' || word AS phrase"
    )


def _blocks(
    size: int, overlap: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield blocks of ``size`` tokens, plus ``overlap`` tokens for phrases that cross the block boundary."""
    buffer = pa.table(
        {"word": pa.array([], pa.binary()), "lang": pa.array([], pa.binary())}
    )
    for batch in batches:
        for rows, texts in text_slices(batch["text"]):
            tokens = pa.array(
                [_tokenize(text) for text in texts], pa.list_(pa.binary())
            )
            languages = pa.array(
                [
                    language.hex().encode()
                    for language in batch["lang"][rows].to_pylist()
                ]
            )
            new_tokens = pa.table(
                {
                    "word": tokens.flatten(),
                    "lang": languages.take(tokens.value_parent_indices()),
                }
            )
            buffer = pa.concat_tables([buffer, new_tokens])
            while len(buffer) >= size + overlap:
                yield _block(buffer[: size + overlap], size)
                buffer = buffer[size:]
    if len(buffer):
        yield _block(buffer, len(buffer))


def _tokenize(text: bytes) -> list[bytes]:
    return (
        (text + _GAP)
        .lower()
        .translate(_DELIMITER_TRANSLATION)
        .replace(_GAP, b" " + _GAP + b" ")
        .split()
    )


def _block(tokens: pa.Table, own: int) -> pa.RecordBatch:
    """Dictionary-encode tokens as ``codes`` into ``words``, whose lines hold a word, a tab and a hex-encoded language."""
    encoded = (
        pc.binary_join_element_wise(tokens["word"], tokens["lang"], b"\t")
        .combine_chunks()
        .dictionary_encode()
    )
    words = b"\n".join(encoded.dictionary.to_pylist())
    codes = encoded.indices.to_numpy().astype("<i4").tobytes()
    return pa.record_batch(
        {"words": [words], "codes": [codes], "own": pa.array([own], pa.int32())}
    )


def _count_partition(
    tables: Sequence[Broadcast | None], width: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for block in (
        batch.slice(row, 1) for batch in batches for row in range(len(batch))
    ):
        keys, counts = _count_block(
            block,
            [partial(_lookup_ranks, block, *level) for level in enumerate(tables)],
            width,
        )
        yield pa.record_batch(
            {
                "block": pa.repeat(block["block"][0], len(counts)),
                "key": keys,
                "n": counts,
            }
        )


def _count_block(
    block: pa.RecordBatch,
    rank_lookups: Sequence[Callable[[pa.Array], np.ndarray]],
    width: int,
) -> tuple[pa.Array | np.ndarray, np.ndarray]:
    words = pc.split_pattern(block["words"], b"\n").flatten()
    codes = np.frombuffer(block["codes"][0].as_buffer(), "<i4")
    overlap_start = block["own"][0].as_py()
    if not rank_lookups:
        word_indices = np.flatnonzero(
            ~pc.starts_with(words, _GAP).to_numpy(zero_copy_only=False)
        )
        return (
            words.take(word_indices),
            np.bincount(codes[:overlap_start], minlength=len(words))[word_indices],
        )
    word_ranks = ranks = rank_lookups[0](words)[codes]
    starts = np.arange(len(codes))
    for size in range(1, len(rank_lookups) + 1):
        candidates = np.flatnonzero(
            (ranks[:-1] > 0) & (ranks[1:] > 0) & (np.diff(starts) == 1)
        )
        starts = starts[candidates]
        heads = ranks[candidates]
        tails = word_ranks[starts + size]
        if size < len(rank_lookups):
            ranks = rank_lookups[size](pa.array(heads * width + tails))
    num_pairs = np.searchsorted(starts, overlap_start)
    return count_pairs(heads[:num_pairs], tails[:num_pairs], width)


def _lookup_ranks(
    block: pa.RecordBatch, level: int, table: Broadcast | None, keys: pa.Array
) -> np.ndarray:
    """Return the rank of each key, or 0 if it is not frequent."""
    frequent_keys, ranks = (
        table.value.columns if table else block[f"ranks_{level}"].flatten().flatten()
    )
    return np.append(ranks.to_numpy(), 0)[
        pc.index_in(keys, frequent_keys).fill_null(-1).to_numpy()
    ]
