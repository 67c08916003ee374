"""Importance resampling to select text that resembles a target corpus (Xie et al., 2023).

Two bag-of-n-grams models are fitted over hashed word unigrams and bigrams, one on the target corpus and one on
the raw corpus. A document's importance weight is its likelihood ratio under the two models. Adding Gumbel
noise to the log weights and keeping the top ``k`` samples ``k`` documents without replacement, each in
proportion to its weight (Kool, van Hoof and Welling, 2019).
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cache, partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, desc, lit, log, when

from tabscore.functions.names import column
from tabscore.llm.arrays import run_start_mask
from tabscore.llm.counting import count_buckets
from tabscore.llm.sampling import uniform
from tabscore.llm.text import (
    SpanHashes,
    TextBatch,
    characters,
    map_text_batches,
    split_into_windows,
    mix_hash,
    clean_text_column,
)
from tabscore.operators.ordering import with_position
from tabscore.storage import materialize

NUM_BUCKETS = 10_000
_SPACE, _WORD, _PUNCTUATION = range(3)
_TOKEN_END_PATTERN = re.compile(r"\s|[^\W_](?=[\W_])")


@dataclass(frozen=True, eq=False)
class ImportanceModel:
    """The log ratio of target probability to raw probability for each n-gram hash bucket."""

    log_ratios: np.ndarray

    @classmethod
    def fit(
        cls,
        raw: DataFrame,
        target: DataFrame,
        text: str = "text",
        buckets: int = NUM_BUCKETS,
        smoothing: float = 1.0,
    ) -> ImportanceModel:
        """Fit the model on the n-gram counts of both corpora, including duplicate rows.

        The target model is smoothed towards the raw model with ``smoothing`` pseudocounts per bucket. Unseen
        buckets therefore carry no signal, and an empty target gives all documents the same weight.
        """
        bucket_fn = partial(_buckets, buckets)
        raw_counts, target_counts = (
            count_buckets(docs, text, bucket_fn, buckets) for docs in (raw, target)
        )
        raw_probs = (raw_counts + smoothing) / (raw_counts.sum() + smoothing * buckets)
        prior = smoothing * buckets * raw_probs
        return cls(
            np.log(
                (target_counts + prior)
                / (target_counts.sum() + prior.sum())
                / raw_probs
            )
        )

    def log_weight(self, text: str = "text") -> Column:
        """Return the log importance weight of a text column, or 0 for null or blank text."""
        return map_text_batches(text, self._log_weights, "double")

    def _log_weights(self, texts: Sequence[str]) -> pa.Array:
        ngrams = hashed_ngrams(texts, len(self.log_ratios))
        sums = [
            np.bincount(text_idx, self.log_ratios.take(buckets), len(texts))
            for text_idx, buckets in ngrams
        ]
        return pa.array(sum(sums), pa.float64())


def resample(
    docs: DataFrame,
    model: ImportanceModel,
    k: int,
    doc_id: str = "doc_id",
    text: str = "text",
    seed: int = 0,
) -> DataFrame:
    """Sample ``k`` rows without replacement, or all rows if there are fewer than ``k``.

    Returns ``doc_id``, ``log_weight``, ``gumbel_key``, a 1-based ``rank`` and a ``selected`` flag for every row.

    The noise is a hash of the seed, id and text, so the sample is reproducible on any cluster. Ties are broken by
    ascending id, nulls first; duplicate rows tie and get consecutive ranks. Other columns are ignored. ``k`` can
    be arbitrarily large because ranks are computed over range partitions. Null and blank texts rank last, very
    long texts are scored in windows without truncation, and an empty input produces no rows.
    """
    noise = -log(-log(uniform(lit(seed), column(doc_id), clean_text_column(text))))
    noise = when(clean_text_column(text).rlike(r"(?U)\S"), noise).otherwise(-math.inf)
    weighted_df = docs.select(column(doc_id), model.log_weight(text), noise).toDF(
        "doc_id", "log_weight", "noise"
    )
    keyed_df = materialize(
        weighted_df.selectExpr(
            "doc_id", "log_weight", "log_weight + noise AS gumbel_key"
        )
    )
    ranked_df = with_position(keyed_df, [desc("gumbel_key"), "doc_id"], name="rank")
    return ranked_df.withColumn("selected", col("rank") <= k)


def hashed_ngrams(
    texts: Sequence[str], buckets: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield (text indices, hash buckets) for all unigrams, then all bigrams. Long texts are processed per window.

    A token is a run of alphanumeric characters or a run of other non-whitespace characters. Case is preserved.
    """
    text_idx = np.zeros(0, np.intp)
    tokens = np.zeros(0, np.uint64)
    for unigrams in map(_hash_tokens, split_into_windows(texts, _TOKEN_END_PATTERN)):
        # Carry over the previous window's last token to form the bigram that spans the boundary.
        text_idx = np.append(text_idx[-1:], unigrams[0])
        tokens = np.append(tokens[-1:], unigrams[1])
        same_text = text_idx[1:] == text_idx[:-1]
        for ngram_text_idx, hashes in unigrams, (
            text_idx[1:][same_text],
            (mix_hash(tokens[:-1]) + tokens[1:])[same_text],
        ):
            yield ngram_text_idx, (
                (hashes >> np.uint64(32)) * np.uint64(buckets) >> np.uint64(32)
            ).astype(np.intp)


def _hash_tokens(texts: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
    """Return the text index and hash of each token."""
    batch = TextBatch.of(texts)
    char_classes = _char_class_table().take(batch.points)
    starts = np.flatnonzero(run_start_mask(char_classes))
    token_runs = np.flatnonzero(char_classes.take(starts) != _SPACE)
    return batch.owners(starts[token_runs]), SpanHashes(batch.points)(
        starts[token_runs], starts[token_runs + 1]
    )


def _buckets(buckets: int, texts: Sequence[str]) -> Iterator[np.ndarray]:
    return (bucket_ids for _, bucket_ids in hashed_ngrams(texts, buckets))


@cache
def _char_class_table() -> np.ndarray:
    tables = characters()
    return np.select(
        [tables.is_space, tables.is_alphanumeric], [_SPACE, _WORD], _PUNCTUATION
    ).astype(np.uint8)
