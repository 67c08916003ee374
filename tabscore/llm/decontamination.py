"""Approximate matching of benchmark passages in documents, using q-gram filtering and banded alignment.

If a passage of ``n`` characters occurs with at most ``e`` edits, then at least ``n + 1 - q (e + 1)`` of its
q-grams occur unchanged, on ``e + 1`` adjacent diagonals of the alignment matrix (Jokinen and Ukkonen, 1991).
Shared q-grams are therefore counted in diagonal bands that overlap by ``e`` (Rasmussen, Stoye and Myers,
2006), and only regions that reach the bound are aligned. The filter has no false negatives.

Before comparison, texts are lowercased and each run of non-alphanumeric characters is collapsed to one space.
The benchmark is indexed in shards of bounded size, which are shipped to the executors as files and
memory-mapped there. The documents are scanned once, regardless of the number of shards.
"""

from __future__ import annotations

import logging
import math
import pickle
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import SparkFiles
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, pmod, sort_array, struct, xxhash64

from tabscore.functions.names import column
from tabscore.llm.arrays import distinct, concat_ranges, shift_array, slices_by_weight
from tabscore.llm.text import (
    TextBatch,
    characters,
    map_text_batches,
    needs_windowing,
    clean_text_column,
    window_bounds,
)
from tabscore.storage import materialize
from tabscore.workers import ship_file

logger = logging.getLogger(__name__)

_SPACE = ord(" ")
# Separates texts and never matches a passage character.
_SENTINEL = 0
# A band starts at every 16th diagonal.
_BAND_BITS = 4
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
# Maximum number of q-gram hits, and of alignments, that a task processes at a time.
_HITS_AT_ONCE = 1_000_000
_ALIGNMENT_BATCH_SIZE = 2_048


@dataclass(frozen=True)
class MatchParams:
    """Leak detection settings. A leak is a benchmark passage found with at most ``error_rate`` edits per character.

    An item's passages are all its substrings of ``passage`` characters. A shorter item is a single passage, with
    its edit budget capped so that at least one q-gram stays intact. Items under ``min_length``, such as a bare
    answer, would match by chance, so they are skipped and listed in a warning. The benchmark is indexed in shards
    of about ``shard_characters`` characters; the shard size does not affect the result.
    """

    passage: int = 80
    error_rate: float = 0.1
    q: int = 8
    min_length: int = 20
    shard_characters: int = 2_000_000

    def __post_init__(self) -> None:
        if (
            not self.q <= self.min_length <= self.passage
            or self.q * (self.max_edits + 1) > self.passage
        ):
            raise ValueError(
                "q is too large for min_length or for the error rate, or min_length exceeds a passage."
            )

    @property
    def max_edits(self) -> int:
        return int(self.error_rate * self.passage)

    def budget(self, length: int) -> int:
        """Return the number of edits allowed in a passage of ``length`` characters."""
        return min(int(self.error_rate * length), length // self.q - 1)


class _Window(NamedTuple):
    """Normalised text with its source offsets (``origins``). Only matches ending in ``[low, high)`` are reported."""

    batch: TextBatch
    origins: np.ndarray
    low: float = -math.inf
    high: float = math.inf


# Maps (text index, item index) to (start, end, minimum edit distance), aggregated over the pair's matches.
_Leaks = dict[tuple[int, int], tuple[int, int, int]]


class PassageIndex:
    """An inverted index from q-gram hash to position, over the passages of a set of benchmark items.

    A hash collision only adds a q-gram hit, so it can cause an extra alignment but never a missed match.
    """

    def __init__(self, item_ids: pa.Array, items: Sequence[str], params: MatchParams):
        self.item_ids, self.params = item_ids, params
        (self.points, item_starts), _ = normalise(items, 1)
        item_lengths = np.diff(item_starts) - 1
        sizes = np.minimum(item_lengths, params.passage)
        is_searchable = item_lengths >= params.min_length
        budgets = np.array([params.budget(size) for size in sizes.tolist()], np.int64)
        thresholds = sizes + 1 - params.q * (budgets + 1)
        counts = (item_lengths - sizes + 1) * is_searchable
        self.skipped = item_ids.filter(~is_searchable).to_pylist()
        self.items = np.repeat(np.arange(len(sizes)), counts)
        self.starts = concat_ranges(item_starts[:-1], counts)
        self.lengths, self.budgets, self.thresholds = np.repeat(
            np.int32([sizes, budgets, thresholds]), counts, axis=1
        )
        self.last_grams = self.starts + self.lengths - params.q
        self.threshold_at = np.zeros(len(self.points), np.int32)
        qgram_counts = (item_lengths - params.q + 1) * is_searchable
        self.threshold_at[concat_ranges(item_starts[:-1], qgram_counts)] = np.repeat(
            thresholds, qgram_counts
        )
        self.bits = min(len(self.points).bit_length() + 4, 23)
        positions = np.flatnonzero(self.threshold_at)
        buckets = self._buckets(self.points)[positions]
        self.places = positions[np.argsort(buckets, kind="stable")].astype(np.int32)
        self.bucket_starts = np.cumsum(
            np.bincount(buckets + 1, minlength=(1 << self.bits) + 1), dtype=np.int32
        )

    def to_bytes(self) -> bytes:
        """Serialise the index as an Arrow IPC file for :func:`_mmap_index_shard`, with one column per array."""
        buffers, sink = [], pa.BufferOutputStream()
        parts = [
            pickle.dumps(self, protocol=5, buffer_callback=buffers.append),
            *map(bytes, buffers),
        ]
        batch = pa.record_batch(
            {
                str(i): pa.array([part], pa.large_binary())
                for i, part in enumerate(parts)
            }
        )
        with pa.ipc.new_file(sink, batch.schema) as writer:
            writer.write(batch)
        return sink.getvalue().to_pybytes()

    def search(self, texts: Sequence[str], *other_shards: PassageIndex) -> pa.Array:
        """Search this shard and ``other_shards``, returning each text's leaked items, spans and edit distances."""
        results: list[tuple[PassageIndex, _Leaks]] = [
            (shard, {}) for shard in (self, *other_shards)
        ]
        for window in _normalised_windows(texts, self.params):
            for shard, shard_leaks in results:
                shard._add_leaks(window, shard_leaks)
        text_idx_by_shard, leaks = zip(
            *(shard._tabulate(shard_leaks) for shard, shard_leaks in results),
            strict=True,
        )
        text_idx = np.concatenate(text_idx_by_shard)
        offsets = np.searchsorted(np.sort(text_idx), np.arange(len(texts) + 1)).astype(
            np.int32
        )
        return pa.ListArray.from_arrays(
            offsets, pa.concat_arrays(leaks).take(np.argsort(text_idx, kind="stable"))
        )

    def _add_leaks(self, window: _Window, leaks: _Leaks) -> None:
        batch, origins, low, high = window
        for passages, ends, edits in self._matches(batch.points):
            in_range = (low <= ends) & (ends < high)
            passages = passages[in_range]
            ends = ends[in_range]
            edits = edits[in_range]
            text_indices = np.searchsorted(batch.starts, ends - 1, "right") - 1
            first_pos = np.maximum(
                ends - self.lengths[passages], batch.starts[text_indices]
            )
            last_pos = (
                np.minimum(
                    ends, batch.starts[text_indices + 1] - self.params.max_edits - 1
                )
                - 1
            )
            matches = (
                text_indices,
                self.items[passages],
                origins[first_pos],
                origins[last_pos] + 1,
                edits,
            )
            for text_idx, item_idx, start, end, cost in zip(
                *(values.tolist() for values in matches), strict=True
            ):
                existing = leaks.get((text_idx, item_idx), (start, end, cost))
                leaks[text_idx, item_idx] = (
                    min(start, existing[0]),
                    max(end, existing[1]),
                    min(cost, existing[2]),
                )

    def _tabulate(self, leaks: _Leaks) -> tuple[np.ndarray, pa.Array]:
        rows = sorted((*key, *leak) for key, leak in leaks.items())
        text_indices, item_indices, starts, ends, edits = (
            np.array(rows, np.int64).reshape(-1, 5).T
        )
        return text_indices, pa.StructArray.from_arrays(
            [self.item_ids.take(item_indices), starts, ends, edits],
            ["item_id", "start", "end", "edits"],
        )

    def _buckets(self, points: np.ndarray) -> np.ndarray:
        """Return the hash bucket of the q-gram starting at each position."""
        hashes = np.zeros(max(len(points) + 1 - self.params.q, 0), np.uint32)
        for offset in range(self.params.q):
            hashes += points[offset : offset + len(hashes)]
            hashes *= _HASH_MULTIPLIER
        return (hashes >> np.uint32(32 - self.bits)).astype(np.intp)

    def _matches(
        self, points: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield the passages found in ``points``, with their end positions and edit distances."""
        buckets = self._buckets(points)
        offsets = self.bucket_starts.take(buckets)
        counts = self.bucket_starts[1:].take(buckets) - offsets
        text_positions = np.flatnonzero(counts)
        offsets = offsets.take(text_positions)
        counts = counts.take(text_positions).astype(np.intp)
        for chunk in slices_by_weight(counts, _HITS_AT_ONCE):
            # Extend the chunk by the maximum match length so all q-grams of a match fall in one chunk.
            chunk = slice(
                chunk.start, chunk.stop + self.params.passage + self.params.max_edits
            )
            index_positions = self.places.take(
                concat_ranges(offsets[chunk], counts[chunk])
            )
            bands, passages = self._dense_regions(
                np.repeat(text_positions[chunk], counts[chunk]), index_positions
            )
            for start in range(0, len(bands), _ALIGNMENT_BATCH_SIZE):
                batch_slice = slice(start, start + _ALIGNMENT_BATCH_SIZE)
                yield self._align(points, bands[batch_slice], passages[batch_slice])

    def _dense_regions(
        self, text_positions: np.ndarray, index_positions: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the candidate (band, passage) pairs whose hit count meets the q-gram lemma threshold."""
        diagonals = text_positions - index_positions
        hits = (diagonals >> _BAND_BITS << 32) + index_positions
        in_overlap = diagonals & ((1 << _BAND_BITS) - 1) < self.params.max_edits
        hits = distinct(np.concatenate([hits, hits.compress(in_overlap) - (1 << 32)]))
        # A hit can start a region only if enough other hits follow within one passage length.
        last_required = np.arange(-1, len(hits) - 1) + self.threshold_at.take(
            hits & 0xFFFFFFFF
        )
        seed_hits = hits.compress(
            hits.take(last_required, mode="clip") - hits < self.params.passage
        )
        first_passage = np.searchsorted(self.last_grams, seed_hits & 0xFFFFFFFF)
        num_passages = (
            np.searchsorted(self.starts, seed_hits & 0xFFFFFFFF, "right")
            - first_passage
        )
        regions = distinct(
            np.repeat(seed_hits >> 32 << 32, num_passages)
            + concat_ranges(first_passage, num_passages)
        )
        bands = regions >> 32
        passages = regions & 0xFFFFFFFF
        first_hit = np.searchsorted(hits, (bands << 32) + self.starts[passages])
        hit_counts = (
            np.searchsorted(hits, (bands << 32) + self.last_grams[passages], "right")
            - first_hit
        )
        is_candidate = hit_counts >= self.thresholds[passages]
        return bands[is_candidate], passages[is_candidate]

    def _align(
        self, points: np.ndarray, bands: np.ndarray, passages: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Run a banded semi-global alignment of each passage against the text and keep those within the edit budget."""
        starts = self.starts[passages]
        lengths = self.lengths[passages]
        width = (1 << _BAND_BITS) + self.params.max_edits
        band_starts = starts + (bands << _BAND_BITS)
        offsets = np.arange(lengths.max() + width)[:, None]
        # Out-of-bounds positions map to the last code point, which is a sentinel.
        text = points.take(np.clip(band_starts + offsets, -1, len(points) - 1))
        costs = np.zeros((width, len(passages)), np.int16)
        for row, expected in enumerate(
            self.points.take(starts + offsets[:-width], mode="clip")
        ):
            updated = costs + (text[row : row + width] != expected)
            np.minimum(updated[:-1], costs[1:] + 1, out=updated[:-1])
            # Any insertion run length within the edit budget is a sum of these powers of two.
            for run in (1 << bit for bit in range(self.params.max_edits.bit_length())):
                np.minimum(updated[run:], updated[:-run] + run, out=updated[run:])
            costs = (
                updated
                if row < lengths.min()
                else np.where(row < lengths, updated, costs)
            )
        edits = costs.min(axis=0)
        ends = band_starts + lengths + costs.argmin(axis=0)
        within_budget = edits <= self.budgets[passages]
        return passages[within_budget], ends[within_budget], edits[within_budget]


def normalise(texts: Sequence[str], padding: int) -> tuple[TextBatch, np.ndarray]:
    """Return the normalised texts, each followed by ``padding`` sentinels, and each code point's source offset."""
    batch = TextBatch.of(texts, padding)
    points = _case_fold_table().take(batch.points)
    points[concat_ranges(batch.starts[1:] - padding, np.full(batch.size, padding))] = (
        _SENTINEL
    )
    keep_idx = np.flatnonzero((points != _SPACE) | (shift_array(points, 1) > _SPACE))
    points = points.take(keep_idx)
    not_trailing_space = (points != _SPACE) | (shift_array(points, -1) != _SENTINEL)
    keep_idx = keep_idx[not_trailing_space]
    points = points[not_trailing_space]
    starts = np.searchsorted(keep_idx, batch.starts)
    return TextBatch(points, starts), keep_idx - np.repeat(
        batch.starts[:-1], np.diff(starts)
    )


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    doc_id: str = "doc_id",
    text: str = "text",
    params: MatchParams = MatchParams(),
) -> DataFrame:
    """Return ``doc_id``, ``contaminated`` and the ``leaks`` from ``benchmark`` for each row of ``docs``.

    ``benchmark`` needs ``item_id`` and ``text`` columns. Each leak has the ``item_id``, the ``start`` and ``end``
    code point offsets spanning the item's matches (accurate to within their edit distance), and the minimum
    ``edits`` of any matched passage.

    Null and empty texts on either side never match. Duplicate documents are preserved, duplicate benchmark items
    are deduplicated, null ids are passed through, and other columns are ignored. Very long texts are searched in
    windows, without truncation. Empty ``docs`` produces no rows, and an empty benchmark produces no leaks.
    """
    leaks_df = _with_leaks(docs, column(doc_id), text, benchmark, params)
    return leaks_df.selectExpr(
        "row AS doc_id", "size(leaks) > 0 AS contaminated", "leaks"
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    text: str = "text",
    params: MatchParams = MatchParams(),
) -> DataFrame:
    """Drop the rows that :func:`find_leaks` flags as contaminated, preserving all columns."""
    return (
        _with_leaks(docs, struct("*"), text, benchmark, params)
        .where("size(leaks) = 0")
        .select("row.*")
    )


def _normalised_windows(texts: Sequence[str], params: MatchParams) -> Iterator[_Window]:
    """Yield one normalised window for a batch, or overlapping windows for a long text.

    Each window starts on a band boundary and contains the full band of every match it reports, so the
    alignments are identical to those of the unsplit text.
    """
    padding = params.max_edits + 1
    band_stride = 1 << _BAND_BITS
    if not needs_windowing(texts):
        yield _Window(*normalise(texts, padding))
        return

    def to_padded_batch(points: np.ndarray) -> TextBatch:
        return TextBatch(
            np.pad(points, (0, padding), constant_values=_SENTINEL),
            np.array([0, len(points) + padding]),
        )

    margin = params.passage + band_stride + params.max_edits
    points, origins, low, last_point = (
        np.zeros(0, np.uint32),
        np.zeros(0, np.intp),
        0,
        _SENTINEL,
    )
    for start, stop in window_bounds(texts[0]):
        chunk = _case_fold_table().take(TextBatch.of([texts[0][start:stop]], 0).points)
        keep_idx = np.flatnonzero(
            (chunk != _SPACE) | (shift_array(chunk, 1, last_point) > _SPACE)
        )
        points, origins, last_point = (
            np.append(points, chunk.take(keep_idx)),
            np.append(origins, start + keep_idx),
            chunk[-1],
        )
        if (consumed := (len(points) - 2 * margin) // band_stride * band_stride) > 0:
            yield _Window(to_padded_batch(points), origins, low, len(points) - margin)
            points, origins, low = (
                points[consumed:],
                origins[consumed:],
                len(points) - margin - consumed,
            )
    yield _Window(
        to_padded_batch(points[:-1] if last_point == _SPACE else points), origins, low
    )


def _with_leaks(
    docs: DataFrame, row: Column, text: str, benchmark: DataFrame, params: MatchParams
) -> DataFrame:
    items = materialize(
        benchmark.select("item_id", clean_text_column("text").alias("text")).distinct()
    )
    (total_chars,) = items.agg(F.sum(F.length("text") + 1)).first()
    num_shards = math.ceil((total_chars or 1) / params.shard_characters)

    def build_and_ship_shard(shard_id: int) -> str:
        shard_items = items.where(
            pmod(xxhash64("item_id", "text"), lit(num_shards)) == shard_id
        ).toArrow()
        index = PassageIndex(
            shard_items["item_id"].combine_chunks(),
            shard_items["text"].to_pylist(),
            params,
        )
        if index.skipped:
            logger.warning(
                "Benchmark items %s are too short to be evidence and are not searched for.",
                index.skipped,
            )
        return ship_file(docs.sparkSession, index.to_bytes())

    first_file, *other_files = map(build_and_ship_shard, range(num_shards))
    id_type = items.schema["item_id"].dataType.simpleString()
    data_type = (
        f"array<struct<item_id: {id_type}, start: long, end: long, edits: long>>"
    )
    leaks = map_text_batches(
        text,
        lambda texts: _mmap_index_shard(first_file).search(
            texts, *map(_mmap_index_shard, other_files)
        ),
        data_type,
    )
    return docs.select(row.alias("row"), sort_array(leaks).alias("leaks"))


@cache
def _mmap_index_shard(name: str) -> PassageIndex:
    """Memory-map a shipped index shard. Its arrays are zero-copy, so workers on the same machine share their pages."""
    parts = pa.ipc.open_file(pa.memory_map(SparkFiles.get(name))).get_batch(0).columns
    pickled, *buffers = (part[0].as_buffer() for part in parts)
    return pickle.loads(pickled, buffers=buffers)


@cache
def _case_fold_table() -> np.ndarray:
    return np.where(characters().is_alphanumeric, characters().lower, np.uint32(_SPACE))
