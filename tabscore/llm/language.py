"""Language identification by kernel ridge regression on a string kernel.

The blended-spectrum presence kernel counts the distinct character n-grams, of every length up to a limit,
that two texts share, and is normalised to 1 for equal texts (Ionescu, Popescu and Cahill, 2016). The Nystroem
approximation restricts the regression to kernel values against a few landmark texts (Williams and
Seeger, 2001). Each task computes partial sums of the normal equations, with one binary target per language.

A batch is scored as ``presence @ landmarks.T @ coefficients``. The product of the last two factors is
precomputed, so scoring cost is independent of the number of landmarks.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cache, cached_property, partial
from itertools import chain, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, col

from tabscore.functions.names import column
from tabscore.llm.arrays import distinct, shift_array
from tabscore.llm.sampling import sample_per_label
from tabscore.llm.text import (
    MAX_BATCH_TEXTS,
    TextBatch,
    characters,
    map_text_batches,
    split_into_windows,
    needs_windowing,
    clean_text_column,
    text_slices,
)

UNDETERMINED = "und"
# A 32-bit key holds a text's index within its batch in the high bits and an n-gram hash in the remaining bits.
_NGRAM_HASH_BITS = 32 - (MAX_BATCH_TEXTS - 1).bit_length()
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
_SPACE = ord(" ")


@dataclass(frozen=True)
class KernelParams:
    """Training parameters: n-grams of 1 to ``longest`` characters, from at most ``max_examples`` labelled texts.

    Up to ``landmarks`` examples are chosen as landmarks. Both samples are balanced across languages.
    """

    longest: int = 4
    landmarks: int = 512
    max_examples: int = 12_000
    ridge: float = 0.01


class NgramMatrix(NamedTuple):
    """A sparse presence matrix: text ``i`` contains the hashed n-grams ``grams[offsets[i]:offsets[i + 1]]``."""

    grams: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: Sequence[str], longest: int) -> NgramMatrix:
        """Extract n-grams from lower-cased words surrounded by single spaces. A text without letters has none."""
        if needs_windowing(texts):
            return cls._of_windows(split_into_windows(texts), longest)
        batch = TextBatch.of([f" {text}" for text in texts])
        code_points = _letters().take(batch.points)
        keep_mask = (code_points != _SPACE) | (shift_array(code_points, 1) != _SPACE)
        keep_mask[batch.starts[:-1]] = True
        lengths = np.add.reduceat(keep_mask, batch.starts[:-1], dtype=np.intp)
        keep_mask[batch.starts[:-1][lengths == 1]] = False
        code_points = code_points[keep_mask]
        lengths = np.where(lengths == 1, 0, lengths)
        text_prefixes = np.arange(batch.size, dtype=np.uint32) << np.uint32(
            _NGRAM_HASH_BITS
        )
        char_prefixes = np.repeat(text_prefixes, lengths)
        keys = []
        for offset, ngrams in enumerate(_hash_ngrams(code_points, longest)):
            keys.append(
                (char_prefixes[offset:] | ngrams)[
                    char_prefixes[: len(ngrams)] == char_prefixes[offset:]
                ]
            )
        unique_keys = distinct(np.concatenate(keys))
        offsets = np.append(
            np.searchsorted(unique_keys, text_prefixes), len(unique_keys)
        )
        return cls(
            (unique_keys & np.uint32((1 << _NGRAM_HASH_BITS) - 1)).astype(np.int32),
            offsets,
        )

    @classmethod
    def _of_windows(cls, windows: Iterator[Sequence[str]], longest: int) -> NgramMatrix:
        """Extract one long text's n-grams, overlapping its windows to keep n-grams that span a boundary."""
        seen = np.zeros(1 << _NGRAM_HASH_BITS, bool)
        code_points = np.uint32([_SPACE])
        for window in chain(windows, [[" "]]):
            code_points = np.append(
                code_points[-longest:], _letters().take(TextBatch.of(window, 0).points)
            )
            code_points = code_points[
                (code_points != _SPACE) | (shift_array(code_points, 1) != _SPACE)
            ]
            if len(code_points) > 1:
                seen[np.concatenate(list(_hash_ngrams(code_points, longest)))] = True
        return cls(np.flatnonzero(seen).astype(np.int32), np.array([0, seen.sum()]))

    @property
    def norms(self) -> np.ndarray:
        return np.sqrt(np.maximum(np.diff(self.offsets), 1))


@dataclass(frozen=True, eq=False)
class Landmarks:
    """The landmarks' n-gram ``vocabulary``, with a ``members`` bitmap of the landmarks containing each n-gram.

    Row 0 of ``members`` is all zeros and represents out-of-vocabulary n-grams.
    """

    vocabulary: np.ndarray
    members: np.ndarray
    norms: np.ndarray

    @classmethod
    def of(cls, ngrams: NgramMatrix) -> Landmarks:
        vocabulary = distinct(ngrams.grams)
        members = np.zeros(
            (len(vocabulary) + 1, (len(ngrams.norms) + 7) // 8), np.uint8
        )
        rows = np.searchsorted(vocabulary, ngrams.grams) + 1
        for index, (start, end) in enumerate(pairwise(ngrams.offsets)):
            members[rows[start:end], index // 8] |= 128 >> index % 8
        return cls(vocabulary, members, ngrams.norms)

    @cached_property
    def _rows(self) -> np.ndarray:
        return _build_vocabulary_index(self.vocabulary)

    def kernels(self, ngrams: NgramMatrix) -> np.ndarray:
        """Compute the kernel matrix between the texts and the landmarks."""
        rows = self._rows.take(ngrams.grams)
        shared_counts = np.zeros((len(ngrams.norms), len(self.norms)))
        for text_index, (start, end) in enumerate(pairwise(ngrams.offsets)):
            for presence in self._unpacked(rows[start:end]):
                shared_counts[text_index] += presence.sum(axis=0, dtype=np.uint16)
        return shared_counts / ngrams.norms[:, None] / self.norms

    def gram_weights(self, coefficients: np.ndarray) -> np.ndarray:
        """Convert per-landmark coefficients to per-n-gram weights."""
        scaled = (coefficients / self.norms[:, None]).astype(np.float32)
        return np.concatenate(
            [
                presence @ scaled
                for presence in self._unpacked(np.arange(len(self.members)))
            ]
        )

    def _unpacked(
        self, rows: np.ndarray, chunk_size: int = 8192
    ) -> Iterator[np.ndarray]:
        for start in range(0, len(rows), chunk_size):
            yield np.unpackbits(
                self.members[rows[start : start + chunk_size]],
                axis=1,
                count=len(self.norms),
            )


@dataclass(frozen=True, eq=False)
class LanguageModel:
    """A language classifier with one row of n-gram ``weights`` per language. Column 0 is for unknown n-grams."""

    languages: tuple[str, ...]
    longest: int
    vocabulary: np.ndarray
    weights: np.ndarray

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        language: str = "lang",
        doc_id: str = "doc_id",
        text: str = "text",
        params: KernelParams = KernelParams(),
    ) -> LanguageModel:
        """Train on rows with a non-null language. Ids are only used for sampling, and duplicate rows count once."""
        examples_df = docs.select(
            column(doc_id).alias("id"),
            column(language).cast("string").alias("label"),
            clean_text_column(text).alias("text"),
        )
        sample_df, label_counts = sample_per_label(
            examples_df.where("label IS NOT NULL"), params.max_examples
        )
        languages = tuple(sorted(label_counts))
        train_df = sample_df.where(col("text").rlike(r"\p{L}"))
        ngrams = _collect_landmark_ngrams(train_df, params)
        if not len(ngrams.grams):
            return cls((), params.longest, ngrams.grams, np.zeros((0, 1), np.float32))
        landmarks = Landmarks.of(ngrams)
        num_landmarks = len(ngrams.norms)
        sums_df = train_df.mapInArrow(
            partial(_normal_equations, landmarks, languages, params.longest),
            "sums binary",
        )
        equations = sum(
            np.frombuffer(task_sums).reshape(num_landmarks, -1)
            for (task_sums,) in sums_df.collect()
        )
        # Diagonal jitter keeps the system non-singular when two landmarks are duplicates.
        penalty = params.ridge * (
            landmarks.kernels(ngrams) + 1e-6 * np.eye(num_landmarks)
        )
        coefficients = np.linalg.solve(
            equations[:, :num_landmarks] + penalty, equations[:, num_landmarks:]
        )
        return cls(
            languages,
            params.longest,
            landmarks.vocabulary,
            landmarks.gram_weights(coefficients).T.copy(),
        )

    @cached_property
    def _rows(self) -> np.ndarray:
        return _build_vocabulary_index(self.vocabulary)

    def responses(self, ngrams: NgramMatrix) -> np.ndarray:
        """Return each text's regression score per language: near 1 for its own and near 0 for the others."""
        rows = self._rows.take(ngrams.grams).astype(np.intp)
        non_empty = np.flatnonzero(np.diff(ngrams.offsets))
        dot_products = np.zeros((len(ngrams.norms), len(self.languages)))
        for index, weights in enumerate(self.weights):
            dot_products[non_empty, index] = np.add.reduceat(
                weights.take(rows), ngrams.offsets[non_empty]
            )
        return dot_products / ngrams.norms[:, None]

    def prediction(self, text: str = "text") -> Column:
        """Return a struct column with the most likely ``language`` and its ``score`` from 0 to 1.

        Ties are broken by language name. The language is ``und``, with score 0, if the text is null or has no
        letters, or if the model is empty.
        """
        return map_text_batches(
            text, self._predict, "struct<language: string, score: double>"
        )

    def _predict(self, texts: Sequence[str]) -> pa.Array:
        ngrams = NgramMatrix.of(texts, self.longest)
        undetermined_scores = np.where(np.diff(ngrams.offsets) == 0, 0.0, -np.inf)
        scores = np.column_stack([undetermined_scores, self.responses(ngrams)])
        labels = pa.array([UNDETERMINED, *self.languages]).take(scores.argmax(axis=1))
        return pa.StructArray.from_arrays(
            [labels, scores.max(axis=1).clip(0, 1)], ["language", "score"]
        )


def identify_languages(
    docs: DataFrame, model: LanguageModel, doc_id: str = "doc_id", text: str = "text"
) -> DataFrame:
    """Return ``doc_id``, ``language`` and ``score`` for every row, including duplicates and rows with a null id.

    Texts that are null or have no letters are labelled ``und``. Very long texts are processed in windows, without
    truncation. Other columns are ignored, and empty input returns no rows.
    """
    predictions_df = docs.select(
        column(doc_id).alias("doc_id"), model.prediction(text).alias("prediction")
    )
    return predictions_df.select("doc_id", "prediction.*")


def filter_by_language(
    docs: DataFrame,
    model: LanguageModel,
    text: str = "text",
    min_score: float = 0.2,
    languages: Sequence[str] | None = None,
) -> DataFrame:
    """Keep rows predicted as one of ``languages`` (by default, any) with a score of at least ``min_score``.

    All columns are preserved. Texts that are null or have no letters are always dropped. An empty model drops
    only those.
    """
    if not model.languages:
        return docs.where(clean_text_column(text).rlike(r"\p{L}"))
    prediction = model.prediction(text)
    allowed_languages = model.languages if languages is None else languages
    return docs.where(
        prediction["language"].isin(list(allowed_languages))
        & (prediction["score"] >= min_score)
    )


def _collect_landmark_ngrams(sample_df: DataFrame, params: KernelParams) -> NgramMatrix:
    def extract_ngrams(texts: list[str]) -> pa.Array:
        ngrams = NgramMatrix.of(texts, params.longest)
        return pa.ListArray.from_arrays(ngrams.offsets.astype(np.int32), ngrams.grams)

    # Sort and broadcast only the join keys to avoid shuffling the texts.
    keys_df = (
        sample_df.select("rank", "label")
        .orderBy("rank", "label")
        .limit(params.landmarks)
    )
    landmarks_df = sample_df.join(broadcast(keys_df), ["rank", "label"])
    table = landmarks_df.select(
        "rank",
        "label",
        map_text_batches("text", extract_ngrams, "array<int>").alias("grams"),
    ).toArrow()
    ngram_lists = table.sort_by([("rank", "ascending"), ("label", "ascending")])[
        "grams"
    ].combine_chunks()
    return NgramMatrix(
        ngram_lists.flatten().to_numpy(),
        np.cumsum([0, *ngram_lists.value_lengths().to_pylist()]),
    )


def _normal_equations(
    landmarks: Landmarks,
    languages: Sequence[str],
    longest: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Compute a partition's ``K.T @ [K Y]`` from its landmark kernel matrix ``K`` and one-vs-rest targets ``Y``."""
    sums = np.zeros((len(landmarks.norms), len(landmarks.norms) + len(languages)))
    for batch in batches:
        targets = batch["label"].to_numpy(zero_copy_only=False)[:, None] == np.array(
            languages, object
        )
        for rows, texts in text_slices(batch["text"]):
            kernels = landmarks.kernels(NgramMatrix.of(texts, longest))
            sums += kernels.T @ np.hstack([kernels, targets[rows]])
    yield pa.record_batch({"sums": [sums.tobytes()]})


def _hash_ngrams(code_points: np.ndarray, longest: int) -> Iterator[np.ndarray]:
    """Yield the n-gram hashes at every start position, one array for each n from 1 to ``longest``."""
    hashes = np.zeros(len(code_points) + 1, np.uint32)
    for offset in range(longest):
        hashes = (
            (hashes[:-1] ^ (hashes[:-1] >> np.uint32(15))) + code_points[offset:]
        ) * _HASH_MULTIPLIER
        yield hashes >> np.uint32(32 - _NGRAM_HASH_BITS)


def _build_vocabulary_index(vocabulary: np.ndarray) -> np.ndarray:
    """Build a lookup table from n-gram hash to 1-based position in ``vocabulary``, or 0 if absent."""
    lookup = np.zeros(1 << _NGRAM_HASH_BITS, np.int32)
    lookup[vocabulary] = np.arange(1, len(vocabulary) + 1)
    return lookup


@cache
def _letters() -> np.ndarray:
    return np.where(characters().is_letter, characters().lower, np.uint32(_SPACE))
