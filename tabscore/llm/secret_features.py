"""Tokenization and feature extraction for the secret tagger: token shape, context and file-level features."""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from functools import cache
from string import ascii_lowercase, ascii_uppercase, digits, hexdigits
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column
from pyspark.sql.functions import array, lit, regexp_count

from tabscore.llm.arrays import run_start_mask, find_runs, shift_array
from tabscore.llm.text import SpanHashes, TextBatch, characters, window_bounds

NUM_TEMPLATES = 14
_TEMPLATE_BITS = 15
NUM_FEATURES = NUM_TEMPLATES << _TEMPLATE_BITS

# Character property flags. The first five apply to token characters, the rest to separators.
_LOWER, _UPPER, _DIGIT, _FOREIGN, _NOT_HEX, _BREAKS_WORD, _ASSIGNS, _NEW_LINE = (
    1 << bit for bit in range(8)
)
_CHAR_CLASS_MASK = _LOWER | _UPPER | _DIGIT | _FOREIGN
# Punctuation that can occur inside keys and passwords.
_JOINERS = "-_./+!#$%&*"
_TOKEN_PATTERN = re.compile(r"[^\W_]*")
_COMPOUND_BOUNDARY_PATTERN = re.compile(rf"[^\w{re.escape(_JOINERS)}](?=[^\W_])")
_LENGTH_BIN_EDGES = (2, 4, 6, 8, 12, 16, 20, 28, 36, 48)
_TRANSITION_BIN_EDGES = (1, 2, 3, 5, 9)
# The character class changes at about 60% of positions in a random key, versus 30% in a camel-case identifier.
_TRANSITION_RATE_STEPS = 12
_RATIO_BIN_EDGES = (0.04, 0.15)


class Tokens(NamedTuple):
    """Alphanumeric tokens, each with a text index (``owners``), offsets in that text and a column of ``features``."""

    owners: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    features: np.ndarray

    @property
    def is_first(self) -> np.ndarray:
        return run_start_mask(self.owners)

    @classmethod
    def of(
        cls, texts: Sequence[str], file_counts: Sequence[Sequence[int]] | None = None
    ) -> Tokens:
        """Tokenize ``texts`` and extract features. Features never cross texts, so batching does not affect them.

        If the texts are passages, ``file_counts`` holds the :func:`file_token_counts` of each one's source file.
        """
        batch = TextBatch.of(texts)
        properties = _char_property_table().take(batch.points)
        starts, ends = map(
            np.ascontiguousarray, find_runs(properties & _CHAR_CLASS_MASK > 0)
        )
        text_indices = batch.owners(starts)
        count_matrix = np.array(file_counts or [(0, 0, 0)]).T
        features = np.zeros((NUM_TEMPLATES, 0), int)
        if len(starts):
            features = _extract_features(
                batch, properties, count_matrix, text_indices, starts, ends
            )
        return cls(
            text_indices,
            starts - batch.starts[text_indices],
            ends - batch.starts[text_indices],
            features,
        )

    @classmethod
    def by_window(cls, text: str) -> Iterator[Tokens]:
        """Yield the result of :meth:`of` for a single long text, one window at a time.

        Each window's context is the two preceding tokens, the following token and the counts for the rest of the file.
        """
        windows = [
            (start, stop, _TOKEN_PATTERN.match(text, stop).end())
            for start, stop in window_bounds(text, _COMPOUND_BOUNDARY_PATTERN)
        ]
        total_counts = sum(
            _counts(text[start:end]) - (end > stop, 0, 0)
            for start, stop, end in windows
        )
        offset = 0
        for start, stop, end in windows:
            text_indices, starts, ends, features = cls.of(
                [text[offset:end]], [total_counts - _counts(text[offset:end])]
            )
            in_window = slice(*np.searchsorted(starts + offset, (start, stop)))
            yield cls(
                text_indices[in_window],
                starts[in_window] + offset,
                ends[in_window] + offset,
                features[:, in_window],
            )
            offset = min(starts[: in_window.stop][-2:] + offset, default=stop)


def file_token_counts(text: Column) -> Column:
    """Count all tokens, tokens followed by an assignment operator, and tokens followed by a line break."""
    token_char = r"[\p{L}\p{N}]"
    separator = r"[^\p{L}\p{N}]*?"
    return array(
        *[
            regexp_count(text, lit(token_char + suffix))
            for suffix in ("++", f"{separator}[:=]", f"{separator}\n")
        ]
    )


def _counts(text: str) -> np.ndarray:
    """Count tokens, and the separators between them that contain an assignment operator or a line break."""
    properties = _char_property_table().take(TextBatch.of([text]).points)
    starts, _ = find_runs(properties & _CHAR_CLASS_MASK > 0)
    separator_flags = np.bitwise_or.reduceat(properties, starts)[:-1]
    return np.array(
        [
            len(starts),
            np.count_nonzero(separator_flags & _ASSIGNS),
            np.count_nonzero(separator_flags & _NEW_LINE),
        ]
    )


def _extract_features(
    batch: TextBatch,
    properties: np.ndarray,
    file_counts: np.ndarray,
    text_indices: np.ndarray,
    starts: np.ndarray,
    ends: np.ndarray,
) -> np.ndarray:
    same_text = {
        offset: shift_array(text_indices, offset, -1) == text_indices
        for offset in (2, 1, -1)
    }

    def shift_within_text(values: np.ndarray, offset: int) -> np.ndarray:
        return shift_array(values, offset) * same_text[offset]

    def hash_spans(span_starts: np.ndarray, span_ends: np.ndarray) -> np.ndarray:
        return (
            hashes(span_starts, span_ends) >> np.uint64(64 - _TEMPLATE_BITS)
        ).astype(np.int32)

    hashes = SpanHashes(characters().lower.take(batch.points))
    token_flags, separator_flags = (
        np.bitwise_or.reduceat(properties, np.column_stack([starts, ends]).reshape(-1))
        .reshape(-1, 2)
        .T
    )
    run_ids = np.cumsum(run_start_mask(properties & _CHAR_CLASS_MASK), dtype=np.int32)
    lengths = ends - starts
    transitions = run_ids.take(ends - 1) - run_ids.take(starts)
    shape = _encode_token_shape(token_flags, lengths, transitions)
    token_hash = hash_spans(starts, ends)

    # A compound is a run of tokens separated only by joiner characters, such as the segments of a key.
    joins_next = (separator_flags & _BREAKS_WORD == 0) & same_text[-1]
    joins_previous = shift_array(joins_next, 1)
    compound_starts = np.flatnonzero(~joins_previous)
    compound_ids = np.cumsum(~joins_previous) - 1
    compound_flags = np.bitwise_or.reduceat(token_flags, compound_starts)
    compound_shape = _encode_token_shape(
        compound_flags,
        np.add.reduceat(lengths, compound_starts),
        np.add.reduceat(transitions, compound_starts),
    )

    separator_hash = hash_spans(
        ends,
        np.minimum(
            shift_array(starts, -1, len(batch.points)), batch.starts[text_indices + 1]
        ),
    )
    tokens_per_text = np.maximum(
        np.bincount(text_indices, minlength=batch.size) + file_counts[0], 1
    )
    inner_separators = separator_flags * same_text[-1]
    assignment_bins, newline_bins = (
        np.digitize(
            (
                np.bincount(text_indices, inner_separators & flag > 0, batch.size)
                + counts
            )
            / tokens_per_text,
            _RATIO_BIN_EDGES,
        )
        for flag, counts in zip((_ASSIGNS, _NEW_LINE), file_counts[1:], strict=True)
    )
    file_kind = (assignment_bins * (len(_RATIO_BIN_EDGES) + 1) + newline_bins).take(
        text_indices
    )
    transition_rate = (
        np.minimum(lengths >> 3, 3) * _TRANSITION_RATE_STEPS
        + _TRANSITION_RATE_STEPS * transitions // lengths
    )
    templates = [
        shape,
        transition_rate * (_CHAR_CLASS_MASK + 1) + (token_flags & _CHAR_CLASS_MASK),
        compound_shape.take(compound_ids),
        compound_flags.take(compound_ids).astype(np.int32) * 2 + joins_previous,
        token_hash,
        hash_spans(starts, np.minimum(starts + 4, ends)),
        shift_within_text(token_hash, 1),
        shift_within_text(token_hash, 2),
        shift_within_text(token_hash, -1),
        shift_within_text(separator_hash, 1),
        separator_hash,
        shift_array(shape, 1) * joins_previous,
        shift_array(shape, -1) * joins_next,
        file_kind * (_CHAR_CLASS_MASK + 1) + (token_flags & _CHAR_CLASS_MASK),
    ]
    return np.array(templates, np.intp) + (
        np.arange(NUM_TEMPLATES)[:, None] << _TEMPLATE_BITS
    )


def _encode_token_shape(
    properties: np.ndarray, lengths: np.ndarray, transitions: np.ndarray
) -> np.ndarray:
    """Encode the character classes, binned length and binned class-transition count as a single integer."""
    shape = properties.astype(np.int32)
    for counts, bin_edges in (lengths, _LENGTH_BIN_EDGES), (
        transitions,
        _TRANSITION_BIN_EDGES,
    ):
        bins = np.digitize(np.arange(bin_edges[-1] + 1), bin_edges).astype(np.int32)
        shape = shape * (len(bin_edges) + 1) + bins.take(counts, mode="clip")
    return shape


@cache
def _char_property_table() -> np.ndarray:
    table = np.where(
        characters().is_alphanumeric, _FOREIGN | _NOT_HEX, _BREAKS_WORD
    ).astype(np.uint8)
    properties_by_chars = {
        ascii_lowercase: _LOWER | _NOT_HEX,
        ascii_uppercase: _UPPER | _NOT_HEX,
        digits: _DIGIT,
        _JOINERS: 0,
        ":=": _BREAKS_WORD | _ASSIGNS,
        "\n": _BREAKS_WORD | _NEW_LINE,
    }
    for chars, properties in properties_by_chars.items():
        table[list(map(ord, chars))] = properties
    table[list(map(ord, hexdigits))] &= _CHAR_CLASS_MASK
    return table
