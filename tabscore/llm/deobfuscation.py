"""Noisy-channel deobfuscation of words disguised by leetspeak, letter spacing or repetition.

An ambiguous character has several candidates: keep it as written, replace it with a letter that it resembles
or masks, or drop it as noise. The candidates form a lattice, and the Viterbi algorithm finds the lowest-cost
path under the channel model plus a character language model trained on the corpus. Costs are negative natural
log probabilities, scaled by 100.

Invisible characters and stylised alphabets are unambiguous, so they are normalised before decoding. A space
between two multi-character fragments, as in ``id iot``, is always treated as a word boundary.
"""

from __future__ import annotations

import re
import sys
import unicodedata
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame

from tabscore.llm.arrays import run_start_mask, concat_ranges, find_runs, shift_array
from tabscore.llm.counting import count_buckets
from tabscore.llm.text import (
    TextBatch,
    characters,
    map_text_batches,
    split_into_windows,
)

# Leetspeak substitutions, and the separators that may be inserted between the letters of a word.
LEET = {
    "0": "o",
    "1": "il",
    "2": "z",
    "3": "e",
    "4": "a",
    "5": "s",
    "6": "gb",
    "7": "t",
    "8": "b",
    "9": "g",
    "@": "a",
    "$": "s",
    "!": "il",
    "|": "li",
    "+": "t",
    "€": "e",
}
SEPARATORS = " .-_*~/\\·•"
# Cyrillic and Greek homoglyphs of Latin letters, and the letters that an asterisk can mask.
HOMOGLYPHS = {
    "а": "a",
    "в": "b",
    "е": "e",
    "к": "k",
    "м": "m",
    "н": "h",
    "о": "o",
    "р": "p",
    "с": "c",
    "т": "t",
    "у": "y",
    "х": "x",
    "ѕ": "s",
    "і": "i",
    "ј": "j",
    "ԁ": "d",
    "α": "a",
    "ε": "e",
    "ι": "i",
    "κ": "k",
    "ν": "vn",
    "ο": "o",
    "ρ": "p",
    "τ": "t",
    "υ": "uy",
    "χ": "x",
}
WILDCARDS = {"*": "aeiou"}
# The soft hyphen and zero-width characters.
INVISIBLE_CHARS = "\u00ad\u200b\u200c\u200d\u2060\ufeff"
# Circled, full-width and mathematical forms of letters and digits.
STYLISED_RANGES = (
    range(0x24B6, 0x24EA),
    range(0xFF01, 0xFF5F),
    range(0x1D400, 0x1D800),
)
# Maximum number of separators between two letters of a spaced-out word.
MAX_SEPARATOR_GAP = 3

# The language model predicts a symbol from the previous three in the same word. Symbol 0 is the word boundary,
# 1 to 26 are a to z, and all other letters share the last five.
ORDER, SYMBOL_BITS = 4, 5
NUM_SYMBOLS = 1 << SYMBOL_BITS
NUM_STATES = NUM_SYMBOLS ** (ORDER - 1)

AS_WRITTEN, DROPPED, FIRST_LETTER = range(3)
MAX_CANDIDATES = FIRST_LETTER + max(map(len, (LEET | HOMOGLYPHS | WILDCARDS).values()))
IMPOSSIBLE = -1
_LETTER = 1
_LEET = 2
_SEPARATOR = 4
_LOOKALIKE = 8
# Word boundaries that decoding never drops: unambiguous delimiters, and a space after two or more letters.
_HARD_BOUNDARY_PATTERN = re.compile(r"[\t\n,;?、。]|[A-Za-zА-я]{2} ")


@dataclass(frozen=True)
class ChannelModel:
    """Costs of keeping, replacing or dropping an ambiguous character."""

    symbol_as_letter: int = 150
    symbol_inside_word: int = 900
    digit_beside_word: int = 700
    symbol_before_word: int = 600
    symbol_after_word: int = 0
    lookalike_among_latin: int = 2000
    mask_as_letter: int = 300
    mask_inside_word: int = 700
    drop_from_pair: int = 700
    drop_from_run: int = 50
    join_single_letters: int = 50
    join_at_mark: int = 450


class Lattice(NamedTuple):
    """The ``positions`` to decode, with the code ``points`` and ``costs`` of their candidates."""

    positions: np.ndarray
    points: np.ndarray
    costs: np.ndarray

    @classmethod
    def of(cls, points: np.ndarray, channel: ChannelModel) -> Lattice:
        """Build a lattice over a lowercased batch's ambiguous characters and the ``ORDER - 1`` positions after each."""
        roles = _char_role_table().take(points)
        is_letter = roles & _LETTER > 0
        in_word = roles & (_LETTER | _LEET) > 0
        is_separator = roles == _SEPARATOR
        prev_in_word = shift_array(in_word, 1)
        next_in_word = shift_array(in_word, -1)
        is_spacing = _letter_spacing_mask(
            in_word & ~prev_in_word & ~next_in_word, is_separator
        )
        is_inner_sep = is_separator & (points != ord(" ")) & prev_in_word & next_in_word
        # Only decode leetspeak in words that contain a letter, so numbers are left unchanged.
        starts, ends = find_runs(in_word | is_spacing | is_inner_sep)
        leet_positions = np.flatnonzero(roles == _LEET)
        letters_before = np.cumsum(shift_array(is_letter, 1), dtype=np.int32)
        word_idx = np.searchsorted(ends, leet_positions, "right")
        after_letter = letters_before[leet_positions] > letters_before[starts[word_idx]]
        before_letter = letters_before[ends[word_idx]] > letters_before[leet_positions]
        is_leet = np.zeros(len(points), bool)
        keep_costs = np.zeros(len(points), np.int16)
        is_leet[leet_positions] = after_letter | before_letter
        keep_costs[leet_positions] = np.select(
            [
                after_letter & before_letter,
                ~after_letter & ~before_letter,
                characters().is_alphanumeric[points[leet_positions]],
                before_letter,
            ],
            [
                channel.symbol_inside_word,
                0,
                channel.digit_beside_word,
                channel.symbol_before_word,
            ],
            channel.symbol_after_word,
        )
        is_homoglyph = _mixed_script_homoglyphs(
            roles & _LOOKALIKE > 0, is_letter & (points <= ord("z")), starts
        )
        is_wildcard = (
            is_inner_sep & ~is_spacing & np.isin(points, list(map(ord, WILDCARDS)))
        )
        is_wildcard &= shift_array(is_letter, 1) | shift_array(is_letter, -1)
        keep_costs[is_homoglyph], keep_costs[is_wildcard] = (
            channel.lookalike_among_latin,
            channel.mask_inside_word,
        )
        is_replaceable = is_leet | is_homoglyph | is_wildcard
        is_repeat = (points == shift_array(points, 1)) & (is_letter | is_leet)
        in_run = is_repeat & (shift_array(is_repeat, 1) | shift_array(is_repeat, -1))
        is_ambiguous = is_replaceable | is_repeat | is_spacing | is_inner_sep
        positions = np.flatnonzero(
            np.logical_or.reduce(
                [
                    is_ambiguous,
                    *(shift_array(is_ambiguous, lag) for lag in range(1, ORDER)),
                ]
            )
        )
        observed = points[positions]
        costs = np.full((len(positions), MAX_CANDIDATES), IMPOSSIBLE, np.int16)
        candidates = np.repeat(observed[:, None], MAX_CANDIDATES, axis=1)
        costs[:, AS_WRITTEN] = keep_costs[positions]
        costs[:, DROPPED] = np.select(
            [mask[positions] for mask in (in_run, is_repeat, is_spacing, is_inner_sep)],
            [
                channel.drop_from_run,
                channel.drop_from_pair,
                channel.join_single_letters,
                channel.join_at_mark,
            ],
            IMPOSSIBLE,
        )
        # Apply the drop cost only to the first separator of each gap.
        costs[(is_spacing & shift_array(is_spacing, 1))[positions], DROPPED] = 0
        rows = np.flatnonzero(is_replaceable[positions])
        for symbol, letters in (LEET | HOMOGLYPHS | WILDCARDS).items():
            matching_rows = rows[observed[rows] == ord(symbol)]
            cost = (
                channel.mask_as_letter
                if symbol in WILDCARDS
                else channel.symbol_as_letter
            )
            for candidate_idx, letter in enumerate(letters, FIRST_LETTER):
                (
                    candidates[matching_rows, candidate_idx],
                    costs[matching_rows, candidate_idx],
                ) = (ord(letter), cost)
        return cls(positions, candidates, costs)


@dataclass(frozen=True, eq=False)
class Deobfuscator:
    """A decoder combining language model ``gram_costs``, indexed by state and next symbol, with a ``channel`` model."""

    gram_costs: np.ndarray
    channel: ChannelModel = ChannelModel()

    @classmethod
    def fit(
        cls, docs: DataFrame, text: str = "text", channel: ChannelModel = ChannelModel()
    ) -> Deobfuscator:
        """Fit the language model on the character n-gram counts of all texts."""
        return cls.of_counts(
            count_buckets(docs, text, _ngrams_by_window, NUM_STATES * NUM_SYMBOLS),
            channel,
        )

    @classmethod
    def of_counts(
        cls, counts: np.ndarray, channel: ChannelModel = ChannelModel()
    ) -> Deobfuscator:
        """Build a model with interpolated Witten-Bell (1991) smoothing. All-zero counts give a uniform distribution."""
        probabilities = np.full((1, NUM_SYMBOLS), 1 / NUM_SYMBOLS)
        for context_length in range(ORDER):
            ngram_counts = counts.reshape(
                -1, NUM_SYMBOLS**context_length, NUM_SYMBOLS
            ).sum(axis=0)
            num_types = np.maximum(
                np.count_nonzero(ngram_counts, axis=1, keepdims=True), 1
            )
            lower_order = np.tile(
                probabilities, (len(ngram_counts) // len(probabilities), 1)
            )
            probabilities = (ngram_counts + num_types * lower_order) / (
                ngram_counts.sum(axis=1, keepdims=True) + num_types
            )
        costs = np.round(-100 * np.log(probabilities.reshape(-1))).astype(np.int16)
        # Consecutive word boundaries count as one, so repeats cost nothing.
        costs[0] = 0
        return cls(costs, channel)

    def restored(self, text: str = "text") -> Column:
        """Return the deobfuscated, lowercased text column. Nulls become empty strings."""

        def restore_batch(texts: list[str]) -> pa.Array:
            parts = zip(
                *(batch.texts(ORDER) for batch in self.restore_windows(texts)),
                strict=True,
            )
            return pa.array(list(map("".join, parts)), pa.string())

        return map_text_batches(text, restore_batch, "string")

    def restore_windows(self, texts: Sequence[str]) -> Iterator[TextBatch]:
        """Apply :meth:`restore` per window. Long texts are split where all paths converge, so no path is lost."""
        return map(self.restore, split_into_windows(texts, _HARD_BOUNDARY_PATTERN))

    def restore(self, texts: Sequence[str]) -> TextBatch:
        """Return the most likely originals of ``texts``, lowercased, each followed by ``ORDER`` padding characters."""
        batch = _normalise_texts(texts, ORDER)
        lattice = Lattice.of(batch.points, self.channel)
        best_candidates = self.viterbi(batch.points, lattice)
        batch.points[lattice.positions] = lattice.points[
            np.arange(len(best_candidates)), best_candidates
        ]
        return _delete_positions(batch, lattice.positions[best_candidates == DROPPED])

    def viterbi(self, points: np.ndarray, lattice: Lattice) -> np.ndarray:
        """Return the index of the best candidate at each lattice position.

        All paths converge after ``ORDER - 1`` unambiguous characters or one unambiguous word boundary, so the
        ambiguous segments in between are independent. They are decoded in lockstep, one character per step, each
        keeping the lowest-cost path into every state.
        """
        symbols = symbol_table().take(lattice.points)
        indices = np.arange(len(lattice.positions))
        is_boundary = (symbols[:, AS_WRITTEN] == 0) & (
            lattice.costs[:, DROPPED:] == IMPOSSIBLE
        ).all(axis=1)
        is_first = run_start_mask(lattice.positions - indices) | shift_array(
            is_boundary, 1
        )
        is_last = shift_array(is_first, -1, True)
        rows = np.flatnonzero(is_first)
        states = np.zeros_like(rows)
        costs = np.zeros_like(rows)
        backpointers = []
        for lag in range(ORDER - 1, 0, -1):
            states = advance_states(
                states, symbol_table().take(points[lattice.positions[rows] - lag])
            )
        while len(rows):
            allowed = lattice.costs.take(rows, axis=0) != IMPOSSIBLE
            allowed[:, DROPPED] &= states != 0
            parents, candidates = np.divmod(np.flatnonzero(allowed), MAX_CANDIDATES)
            rows = rows[parents]
            states = states[parents]
            is_emitted = candidates != DROPPED
            emitted = symbols[rows, candidates]
            costs = (
                costs[parents]
                + lattice.costs[rows, candidates]
                + is_emitted * self.gram_costs[states * NUM_SYMBOLS + emitted]
            )
            states = (
                np.where(is_emitted, advance_states(states, emitted), states)
                * ~is_last[rows]
            )
            state_keys = rows * NUM_STATES + states
            order = np.lexsort((costs, state_keys))
            best = order[run_start_mask(state_keys[order])]
            finished = best[is_last[rows[best]]]
            active = best[~is_last[rows[best]]]
            backpointers.append((rows, candidates, parents, finished, active))
            rows = rows[active] + 1
            states = states[active]
            costs = costs[active]
        best_candidates = np.zeros(len(indices), np.intp)
        best_parents = indices[:0]
        for rows, candidates, parents, finished, active in reversed(backpointers):
            paths = np.concatenate([finished, active[best_parents]])
            best_candidates[rows[paths]], best_parents = (
                candidates[paths],
                parents[paths],
            )
        return best_candidates


def advance_states(states: np.ndarray, symbols: np.ndarray) -> np.ndarray:
    """Return the language model states after consuming ``symbols``. A word boundary resets the state."""
    return (states * NUM_SYMBOLS + symbols) % NUM_STATES * (symbols != 0)


def character_grams(texts: Sequence[str]) -> np.ndarray:
    """Return the n-gram id (state and symbol packed into one integer) of every letter and word end."""
    symbols = symbol_table().take(_normalise_texts(texts, 1).points)
    ngrams = symbols.astype(np.int32)
    prev_symbols = shift_array(symbols, 1)
    for lag in range(1, ORDER):
        ngrams |= prev_symbols.astype(np.int32) << SYMBOL_BITS * lag
        prev_symbols = shift_array(symbols, lag + 1) * (prev_symbols != 0)
    return ngrams[ngrams != 0].astype(np.intp)


@cache
def symbol_table() -> np.ndarray:
    """Return the lookup table from code point to language model symbol."""
    lower = characters().lower.astype(np.int32)
    letters = np.where(
        lower <= ord("z"), lower - ord("a") + 1, 27 + lower % (NUM_SYMBOLS - 27)
    )
    return (letters * characters().is_letter).astype(np.uint8)


def _ngrams_by_window(texts: Sequence[str]) -> Iterator[np.ndarray]:
    return map(character_grams, split_into_windows(texts, _HARD_BOUNDARY_PATTERN))


def _letter_spacing_mask(
    is_isolated: np.ndarray, is_separator: np.ndarray
) -> np.ndarray:
    """Flag the separators within runs of three or more evenly spaced, isolated characters."""
    positions = np.flatnonzero(is_isolated)
    starts = positions[:-1] + 1
    widths = np.diff(positions) - 1
    is_gap = widths <= MAX_SEPARATOR_GAP
    for offset in range(MAX_SEPARATOR_GAP):
        is_gap &= (offset >= widths) | is_separator.take(starts + offset, mode="clip")
    widths = widths * is_gap
    is_evenly_spaced = (widths == shift_array(widths, 1)) | (
        widths == shift_array(widths, -1)
    )
    mask = np.zeros(len(is_isolated), bool)
    mask[concat_ranges(starts[is_evenly_spaced], widths[is_evenly_spaced])] = True
    return mask


def _mixed_script_homoglyphs(
    is_homoglyph: np.ndarray, is_latin: np.ndarray, word_starts: np.ndarray
) -> np.ndarray:
    """Flag homoglyphs only in words that contain a Latin letter, so Russian and Greek words are left unchanged."""
    positions = np.flatnonzero(is_homoglyph)
    mask = np.zeros(len(is_homoglyph), bool)
    if len(positions):
        mask[positions] = np.logical_or.reduceat(is_latin, word_starts)[
            np.searchsorted(word_starts, positions, "right") - 1
        ]
    return mask


def _normalise_texts(texts: Sequence[str], padding: int) -> TextBatch:
    """Lowercase the texts, map stylised characters to their plain forms and strip invisible characters."""
    batch = TextBatch.of(texts, padding)
    points = _normalisation_table().take(batch.points)
    return _delete_positions(
        TextBatch(points, batch.starts),
        np.flatnonzero(points == ord(INVISIBLE_CHARS[0])),
    )


def _delete_positions(batch: TextBatch, positions: np.ndarray) -> TextBatch:
    return TextBatch(
        np.delete(batch.points, positions),
        batch.starts - np.searchsorted(positions, batch.starts),
    )


@cache
def _normalisation_table() -> np.ndarray:
    """Map each code point to its plain lowercase form, and all invisible characters to ``INVISIBLE_CHARS[0]``."""
    table = characters().lower.copy()
    for block in STYLISED_RANGES:
        table[block] = [
            ord(unicodedata.normalize("NFKC", chr(point)).lower()[0]) for point in block
        ]
    table[list(map(ord, INVISIBLE_CHARS))] = ord(INVISIBLE_CHARS[0])
    return table


@cache
def _char_role_table() -> np.ndarray:
    roles = np.zeros(sys.maxunicode + 1, np.uint8)
    roles[characters().is_letter] = _LETTER
    roles[list(map(ord, LEET))] = _LEET
    roles[list(map(ord, HOMOGLYPHS))] |= _LOOKALIKE
    roles[list(map(ord, SEPARATORS))] = _SEPARATOR
    return roles
