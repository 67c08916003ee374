"""Toxicity scoring for deobfuscated text.

A single insult makes a text toxic regardless of its length, so the score is a noisy-OR: each feature (*cue*) has
an independent probability of making its text toxic, and a text is clean only if none of them does. A feature is a
word or a stem (word prefix) occurring at least once or at least twice. Features and their probabilities are learned
from labelled texts in any language.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, lit, log

from tabscore.functions.names import column
from tabscore.llm.arrays import run_start_mask, concat_ranges, find_runs, shift_array
from tabscore.llm.deobfuscation import Deobfuscator
from tabscore.llm.sampling import SAMPLE_TASKS, sample_per_label
from tabscore.llm.text import (
    MAX_BATCH_TEXTS,
    SpanHashes,
    TextBatch,
    characters,
    map_text_batches,
    needs_windowing,
    clean_text_column,
    text_slices,
    window_bounds,
)
from tabscore.operators.joins import latest_per_key
from tabscore.storage import materialize

STEM_LENGTHS = range(3, 9)
# Stem hashes are multiples of this, reserving the low bits for the text's index in its batch plus one flag bit.
_STEM = 2 * MAX_BATCH_TEXTS
_FILTER_SIZE = 1 << 18
_SIGNATURE_LENGTH = 32
_FEATURE_COUNT_BATCH_SIZE = 2_000_000
# Candidate probabilities for each feature, expressed as hazards: -log(1 - p).
_HAZARD_GRID = -np.log1p(
    -np.array([0, 0.02, 0.05, 0.1, 0.2, 0.35, 0.5, 0.65, 0.8, 0.9, 0.96, 0.99])
)
_BASE_HAZARD_GRID = np.geomspace(1e-3, 5, 60)
# Critical value of the log-likelihood ratio at the 1% significance level.
_SIGNIFICANCE_THRESHOLD = 3.32
# Minimum precision and maximum p-value (over distinct groups of texts) to keep a feature as a standalone predictor.
_SURE_SHARE, _LUCK = 0.9, 1e-5


@dataclass(frozen=True)
class ToxicityParams:
    """Training parameters. At most ``max_examples`` labelled texts are sampled, half from each class.

    Every feature significantly associated with toxicity is a candidate. A candidate is kept if it improves the
    log-likelihood by more than ``min_gain`` given the other features.
    """

    max_examples: int = 20_000
    min_gain: float = 4.5


@dataclass(frozen=True, eq=False)
class ToxicityModel:
    """Noisy-OR model: sorted feature hashes (``cues``), their ``hazards``, and the hazard of a text with none."""

    deobfuscator: Deobfuscator
    cues: np.ndarray
    hazards: np.ndarray
    base_hazard: float

    @classmethod
    def fit(
        cls,
        labelled_df: DataFrame,
        deobfuscator: Deobfuscator,
        label: str = "toxic",
        doc_id: str = "doc_id",
        text: str = "text",
        params: ToxicityParams = ToxicityParams(),
    ) -> ToxicityModel:
        """Fit on the rows labelled 0 or 1. Ids are used only for sampling, and sampled texts are deduplicated.

        Without toxic examples the model has no features, and every text scores about 0.
        """
        examples_df = labelled_df.select(
            column(doc_id).alias("id"),
            column(label).cast("int").alias("label"),
            clean_text_column(text).alias("text"),
        )
        sample_df, class_counts = sample_per_label(
            examples_df.where("label IN (0, 1)"), params.max_examples
        )
        sample_counts = dict(sample_df.groupBy("label").count().collect())
        # Deduplicate, or every rare word in a heavily duplicated toxic text would look like an insult.
        signatures_df = sample_df.withColumn(
            "signature", map_text_batches("text", _min_hashes, "long")
        )
        sample_df = materialize(
            latest_per_key(signatures_df, ["label", "signature"], ["rank"]).repartition(
                SAMPLE_TASKS
            )
        )
        candidates = _select_candidate_features(sample_df, deobfuscator)

        def match_candidates(texts: list[str]) -> pa.Array:
            text_idx, feature_idx = _find_feature_occurrences(
                deobfuscator.restore_windows(texts), candidates
            )
            return pa.ListArray.from_arrays(
                np.searchsorted(text_idx, np.arange(len(texts) + 1)).astype(np.int32),
                feature_idx,
            )

        table = sample_df.select(
            "label",
            map_text_batches("text", match_candidates, "array<int>").alias("cues"),
        ).toArrow()
        is_toxic = table["label"].to_numpy() == 1
        feature_lists = table["cues"].combine_chunks()
        # Weight by inverse sampling rate, since one class may have been downsampled more than the other.
        clean_weight, toxic_weight = (
            class_counts.get(value, 1) / sample_counts.get(value, 1) for value in (0, 1)
        )
        hazards, base_hazard = _fit_noisy_or(
            feature_lists,
            is_toxic,
            len(candidates),
            clean_weight / toxic_weight,
            params.min_gain,
        )
        return cls(
            deobfuscator, candidates[hazards > 0], hazards[hazards > 0], base_hazard
        )

    def scores(self, texts: Sequence[str]) -> np.ndarray:
        """Return the probability that each text is toxic."""
        text_idx, feature_idx = _find_feature_occurrences(
            self.deobfuscator.restore_windows(texts), self.cues
        )
        return -np.expm1(
            -self.base_hazard
            - np.bincount(text_idx, self.hazards[feature_idx], len(texts))
        )

    def score(self, text: str = "text") -> Column:
        """Apply :meth:`scores` to a text column."""
        return map_text_batches(
            text, lambda texts: pa.array(self.scores(texts)), "double"
        )


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, doc_id: str = "doc_id", text: str = "text"
) -> DataFrame:
    """Return ``doc_id`` and a ``score`` from 0 to 1 for every row, including duplicates and rows with null ids.

    Null or empty texts score the same as texts with no features. Very long texts are deobfuscated in windows, without
    truncation. Empty input returns no rows, and other columns are ignored.
    """
    return docs.select(column(doc_id).alias("doc_id"), model.score(text).alias("score"))


def _min_hashes(texts: Sequence[str]) -> pa.Array:
    """Return the MinHash of each text's character shingles, which most of its near-duplicates share."""
    if not needs_windowing(texts):
        return pa.array(_batch_min_hashes(texts))
    overlapping_windows = (
        [texts[0][max(start - _SIGNATURE_LENGTH, 0) : stop]]
        for start, stop in window_bounds(texts[0])
    )
    return pa.array(min(map(_batch_min_hashes, overlapping_windows)))


def _batch_min_hashes(texts: Sequence[str]) -> np.ndarray:
    batch = TextBatch.of(texts, _SIGNATURE_LENGTH)
    shingle_counts = np.maximum(np.diff(batch.starts) - 2 * _SIGNATURE_LENGTH, 0) + 1
    starts = concat_ranges(batch.starts[:-1], shingle_counts)
    hashes = SpanHashes(batch.points)(starts, starts + _SIGNATURE_LENGTH)
    return np.minimum.reduceat(
        hashes.view(np.int64), np.cumsum(shingle_counts) - shingle_counts
    )


def _hash_stems(batch: TextBatch) -> Iterator[np.ndarray]:
    """Yield hashes of whole words, then of stems of each length, with the text index in the low bits."""
    starts, ends = map(
        np.ascontiguousarray, find_runs(characters().is_letter.take(batch.points))
    )
    text_idx = batch.owners(starts)
    hash_spans = SpanHashes(batch.points)
    yield ~hash_spans(starts, ends).view(np.int64) & -_STEM | text_idx
    for length in STEM_LENGTHS:
        longer_words = np.flatnonzero(ends - starts > length)
        text_idx = text_idx.take(longer_words)
        starts = starts.take(longer_words)
        ends = ends.take(longer_words)
        yield hash_spans(starts, starts + length).view(np.int64) & -_STEM | text_idx


def _extract_features(
    stems_by_window: Iterable[Iterable[np.ndarray]],
) -> tuple[np.ndarray, np.ndarray]:
    """Return distinct (feature hash, text index) pairs. A stem emits an even hash, and also hash + 1 if it repeats."""
    distinct = repeated = np.zeros(0, np.int64)
    for stems in stems_by_window:
        sorted_keys = np.sort(np.concatenate([distinct, repeated, *stems]))
        is_first = run_start_mask(sorted_keys)
        distinct = sorted_keys[is_first]
        repeated = sorted_keys[~is_first & shift_array(is_first, 1)]
    packed_pairs = np.concatenate([distinct, repeated + MAX_BATCH_TEXTS])
    return packed_pairs // MAX_BATCH_TEXTS, packed_pairs % MAX_BATCH_TEXTS


def _find_feature_occurrences(
    windows: Iterable[TextBatch], vocabulary: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return (text index, ``vocabulary`` index) pairs for the features in each text, sorted by text."""
    prefilter = np.zeros(_FILTER_SIZE, bool)
    prefilter[vocabulary // 2 & _FILTER_SIZE - 1] = True

    def filter_stems(batch: TextBatch) -> Iterator[np.ndarray]:
        return (
            stems[prefilter.take(stems // _STEM & _FILTER_SIZE - 1)]
            for stems in _hash_stems(batch)
        )

    features, text_idx = _extract_features(map(filter_stems, windows))
    feature_idx = np.searchsorted(vocabulary, features)
    packed_pairs = np.sort(
        (text_idx << 32 | feature_idx)[
            vocabulary.take(feature_idx, mode="clip") == features
        ]
    )
    return packed_pairs >> 32, (packed_pairs & 0xFFFFFFFF).astype(np.int32)


def _select_candidate_features(
    sample_df: DataFrame, deobfuscator: Deobfuscator
) -> np.ndarray:
    """Return the features whose toxic rate significantly exceeds the sample's, using a likelihood-ratio test."""
    sample_counts = dict(sample_df.groupBy("label").count().collect())
    if len(sample_counts) < 2:
        return np.zeros(0, np.int64)
    toxic_rate = sample_counts[1] / (sample_counts[0] + sample_counts[1])
    counts_df = (
        sample_df.mapInArrow(
            partial(_count_features, deobfuscator), "cue long, toxic long, clean long"
        )
        .groupBy("cue")
        .agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
    )
    doc_freq = col("toxic") + col("clean")
    log_likelihood_ratio = sum(
        col(name) * log(greatest(name, lit(1)) / doc_freq / expected_rate)
        for name, expected_rate in (("toxic", toxic_rate), ("clean", 1 - toxic_rate))
    )
    significant_df = counts_df.where(
        (col("toxic") > greatest(doc_freq * toxic_rate, lit(1)))
        & (log_likelihood_ratio > _SIGNIFICANCE_THRESHOLD)
    )
    return np.sort(significant_df.select("cue").toArrow()["cue"].to_numpy())


def _count_features(
    deobfuscator: Deobfuscator, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield each feature's toxic and clean document counts, pre-aggregated over chunks of a partition."""
    buffer = [np.zeros(0, np.int64)]

    def flush_counts() -> pa.RecordBatch:
        keys, counts = np.unique(np.concatenate(buffer), return_counts=True)
        del buffer[1:]
        return pa.record_batch(
            {
                "cue": keys >> 1,
                "toxic": counts * (keys & 1),
                "clean": counts * (1 - (keys & 1)),
            }
        )

    for batch in batches:
        for rows, texts in text_slices(batch["text"]):
            features, text_idx = _extract_features(
                map(_hash_stems, deobfuscator.restore_windows(texts))
            )
            buffer.append(features << 1 | batch["label"][rows].to_numpy()[text_idx])
            if sum(map(len, buffer)) > _FEATURE_COUNT_BATCH_SIZE:
                yield flush_counts()
    yield flush_counts()


def _fit_noisy_or(
    feature_lists: pa.ListArray,
    is_toxic: np.ndarray,
    num_features: int,
    clean_weight: float,
    min_gain: float,
) -> tuple[np.ndarray, float]:
    """Fit the feature hazards and the base hazard by greedy coordinate ascent on the penalised likelihood.

    Each feature gets a pseudocount of one clean text, so a few examples cannot push its probability to 1.
    """
    toxic_lists = feature_lists.filter(is_toxic)
    text_idx = toxic_lists.value_parent_indices().to_numpy()
    feature_idx = toxic_lists.flatten().to_numpy()
    postings = np.split(
        text_idx[np.argsort(feature_idx, kind="stable")],
        np.cumsum(np.bincount(feature_idx, minlength=num_features))[:-1],
    )
    clean_counts = 1 + clean_weight * np.bincount(
        feature_lists.filter(~is_toxic).flatten().to_numpy(), minlength=num_features
    )
    hazards = np.zeros(num_features)
    text_hazards = np.zeros(len(toxic_lists))

    def compute_log_likelihoods(
        grid: np.ndarray, other_hazards: np.ndarray, clean_count: float
    ) -> np.ndarray:
        return (
            np.log(-np.expm1(-grid[:, None] - other_hazards)).sum(axis=1)
            - grid * clean_count
        )

    def find_best_update(feature: int) -> tuple[float, float]:
        other_hazards = base_hazard + text_hazards[postings[feature]] - hazards[feature]
        objective = compute_log_likelihoods(
            _HAZARD_GRID, other_hazards, clean_counts[feature]
        ) - min_gain * (_HAZARD_GRID > 0)
        return (
            round(objective.max() - objective[_HAZARD_GRID == hazards[feature]][0], 6),
            _HAZARD_GRID[objective.argmax()],
        )

    # Each pass applies only updates with over half the maximum gain, so strong features are fitted before weak ones.
    max_gain = math.inf
    while max_gain > 0:
        base_hazard = _BASE_HAZARD_GRID[
            compute_log_likelihoods(
                _BASE_HAZARD_GRID, text_hazards, 1 + clean_weight * (~is_toxic).sum()
            ).argmax()
        ]
        estimated_gains = np.array(
            [find_best_update(feature)[0] for feature in range(num_features)]
        )
        max_gain = estimated_gains.max(initial=0)
        for feature in np.argsort(-estimated_gains, kind="stable")[
            : (estimated_gains > max_gain / 2).sum()
        ]:
            gain, hazard = find_best_update(feature)
            if gain > max_gain / 2:
                text_hazards[postings[feature]] += hazard - hazards[feature]
                hazards[feature] = hazard

    # Insults co-occur, so the fit selects only some of them. Group texts by their selected features to test the rest.
    group_keys = np.bincount(
        text_idx, (np.random.default_rng(0).random(num_features) * hazards)[feature_idx]
    ).round(9)
    for feature in np.flatnonzero(hazards == 0):
        precision = len(postings[feature]) / (
            len(postings[feature]) + clean_counts[feature]
        )
        if (
            precision >= _SURE_SHARE
            and is_toxic.mean() ** len(set(group_keys[postings[feature]])) < _LUCK
        ):
            hazards[feature] = -math.log(1 - _SURE_SHARE)
    return hazards, float(base_hazard)
