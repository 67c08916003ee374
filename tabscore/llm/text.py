"""Text batches stored as flat arrays of code points, for vectorized scanning with NumPy."""

from __future__ import annotations

import re
import sys
from collections.abc import Callable, Iterator, Sequence
from functools import cache
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, lit, make_valid_utf8

from tabscore.functions.names import column
from tabscore.llm.arrays import GOLDEN_RATIO_64, slices_by_weight
from tabscore.workers import ship_library

# Texts are scanned in batches of this size, so that temporary arrays fit in the CPU cache.
BATCH_BYTES = 1 << 18
MAX_BATCH_TEXTS = 1 << 10
# Longer texts are scanned in windows of about this many characters.
WINDOW_CHARS = BATCH_BYTES
ANY_BOUNDARY_PATTERN = re.compile("")
_CACHED_POWER_COUNT = 2 * BATCH_BYTES
_ARROW_MAX_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"


class UnicodeTables(NamedTuple):
    """Unicode properties, indexed by code point."""

    is_letter: np.ndarray
    is_alphanumeric: np.ndarray
    is_space: np.ndarray
    lower: np.ndarray


@cache
def characters() -> UnicodeTables:
    """Return the Unicode lookup tables, which are built once per process."""
    lower = np.arange(sys.maxunicode + 1, dtype=np.uint32)
    all_chars = lower.copy().view("U1")
    uppercase_points = np.flatnonzero(np.strings.istitle(all_chars))
    lower[uppercase_points] = [
        ord(chr(code_point).lower()[0]) for code_point in uppercase_points
    ]
    return UnicodeTables(
        np.strings.isalpha(all_chars),
        np.strings.isalnum(all_chars),
        np.strings.isspace(all_chars),
        lower,
    )


class TextBatch(NamedTuple):
    """Concatenated code ``points`` of several texts. Text ``i`` begins at ``starts[i]``, followed by newlines."""

    points: np.ndarray
    starts: np.ndarray

    @classmethod
    def of(cls, texts: Sequence[str], gap: int = 1) -> TextBatch:
        """Concatenate ``texts`` into a batch, with ``gap`` newlines after each."""
        joined = ("\n" * gap).join([*texts, ""])
        starts = np.cumsum([0, *(len(text) + gap for text in texts)])
        return cls(np.frombuffer(joined.encode("utf-32-le"), "<u4"), starts)

    @property
    def size(self) -> int:
        return len(self.starts) - 1

    def owners(self, positions: np.ndarray) -> np.ndarray:
        """Return the index of the text containing each position. ``positions`` must be in ascending order."""
        return np.repeat(
            np.arange(self.size), np.diff(np.searchsorted(positions, self.starts))
        )

    def texts(self, gap: int = 1) -> list[str]:
        """Decode the batch back into strings. This is the inverse of :meth:`of`."""
        joined = self.points.astype("<u4").tobytes().decode("utf-32-le")
        return [
            joined[start : end - gap] for start, end in pairwise(self.starts.tolist())
        ]


class SpanHashes:
    """Computes a 64-bit hash of any span of an array in constant time, using polynomial prefix sums."""

    def __init__(self, values: np.ndarray):
        powers, self._inverses = (
            _cached_hash_powers()
            if len(values) <= _CACHED_POWER_COUNT
            else _hash_powers(len(values))
        )
        self._sums = np.zeros(len(values) + 1, np.uint64)
        np.cumsum((values + np.uint64(1)) * powers[: len(values)], out=self._sums[1:])

    def __call__(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix_hash(
            (self._sums.take(ends) - self._sums.take(starts))
            * self._inverses.take(starts)
        )


def mix_hash(values: np.ndarray) -> np.ndarray:
    """Mix unsigned 64-bit values so that their high bits can be used as bucket indices."""
    values = values * GOLDEN_RATIO_64
    return (values ^ (values >> np.uint64(32))) * GOLDEN_RATIO_64


def prepare_workers(spark: SparkSession) -> None:
    """Ship the library to the executors and limit the size of the Arrow batches sent to Python.

    Both the JVM and the Python worker retain the memory allocated for their largest batch. A limit already set
    on the session is not overridden.
    """
    ship_library(spark)
    if spark.conf.get(_ARROW_MAX_BYTES_CONF, None) is None:
        spark.conf.set(_ARROW_MAX_BYTES_CONF, "4m")


def clean_text_column(col_name: str) -> Column:
    """Cast a column to string, replacing nulls with empty strings and invalid UTF-8 bytes with U+FFFD."""
    return coalesce(make_valid_utf8(column(col_name).cast("string")), lit(""))


def text_slices(texts: pa.Array) -> Iterator[tuple[slice, list[str]]]:
    """Split an array without nulls into size-limited batches of whole texts. A single text may exceed the limit."""
    sizes = np.maximum(
        pc.binary_length(texts).to_numpy(), BATCH_BYTES // MAX_BATCH_TEXTS
    )
    for rows in slices_by_weight(sizes, BATCH_BYTES):
        yield rows, texts[rows].to_pylist()


def needs_windowing(texts: Sequence[str]) -> bool:
    """Return whether the batch is a single text long enough to be scanned in windows."""
    return len(texts) == 1 and len(texts[0]) > WINDOW_CHARS


def window_bounds(
    text: str, boundary: re.Pattern = ANY_BOUNDARY_PATTERN
) -> Iterator[tuple[int, int]]:
    """Yield ``(start, stop)`` for consecutive windows. A full window extends through the next ``boundary`` match."""
    start = 0
    while start < len(text):
        match = boundary.search(text, start + WINDOW_CHARS)
        stop = match.end() if match else len(text)
        yield start, stop
        start = stop


def split_into_windows(
    texts: Sequence[str], boundary: re.Pattern = ANY_BOUNDARY_PATTERN
) -> Iterator[Sequence[str]]:
    """Yield one batch per window of a single long text, or otherwise the batch unchanged."""
    if needs_windowing(texts):
        yield from (
            [texts[0][start:stop]] for start, stop in window_bounds(texts[0], boundary)
        )
    else:
        yield texts


def map_text_batches(
    col_name: str, func: Callable[[list[str]], pa.Array], data_type: str
) -> Column:
    """Apply ``func`` to batches of a text column in an Arrow UDF. No other column leaves the JVM."""
    prepare_workers(SparkSession.active())

    def run(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays([func(batch) for _, batch in text_slices(texts)])

    return arrow_udf(run, data_type)(clean_text_column(col_name))


def _hash_powers(count: int) -> tuple[np.ndarray, ...]:
    """Return the first ``count`` powers of the hash base and their inverses modulo ``2^64``."""
    return tuple(
        np.cumprod(np.full(count, pow(int(GOLDEN_RATIO_64), sign, 1 << 64), np.uint64))
        for sign in (1, -1)
    )


@cache
def _cached_hash_powers() -> tuple[np.ndarray, ...]:
    return _hash_powers(_CACHED_POWER_COUNT)
