"""Pack documents into training sequences with sum-of-squares bin packing (Csirik et al., 2006).

The algorithm counts the partly filled windows at every fill level, and places each document so as to
minimise the sum of the squared counts. That keeps gaps of all sizes available, so later documents tend
to fit one exactly without being split.

Every input partition is tokenized and packed as one stream, in id order. There is no shuffle, and a
retried task produces the same sequences.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import islice
from pathlib import Path
from typing import Any, NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    bit_count,
    col,
    collect_list,
    concat,
    lit,
    rpad,
    sort_array,
    struct,
    when,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tabscore.functions.names import column
from tabscore.llm.text import prepare_workers, clean_text_column
from tabscore.llm.tokenizing import ID_TYPE, encoder

_PIECE_SCHEMA = "start long, length long, doc_tokens long, ids binary, sequence_id long, offset long"
_WINDOWS_PER_BATCH = 512
_NO_WINDOW = np.iinfo(np.int32).max


@dataclass(frozen=True)
class PackingParams:
    """Each window holds ``window`` tokens, and the EOS token ``end_id`` is appended to every document.

    To bound task memory, the fullest window is closed whenever more than ``max_open_windows`` are open. The rest
    are closed when the stream ends. With ``top_up``, a window is filled with tokens from the emptiest windows as it
    closes, which leaves at most one short window per stream; without it, closed windows are left to be padded.
    """

    window: int = 2048
    end_id: int = 1
    max_open_windows: int = 16_384
    top_up: bool = True


class Piece(NamedTuple):
    """A slice of ``length`` token ``ids`` at offset ``start`` in a document of ``doc_tokens`` tokens."""

    doc_id: Any
    start: int
    length: int
    doc_tokens: int
    ids: bytes

    def part(self, offset: int, length: int) -> Piece:
        """Return a slice of up to ``length`` tokens, starting at ``offset`` within this piece."""
        ids = self.ids[offset * ID_TYPE.itemsize : (offset + length) * ID_TYPE.itemsize]
        return Piece(
            self.doc_id,
            self.start + offset,
            len(ids) // ID_TYPE.itemsize,
            self.doc_tokens,
            ids,
        )


class SumOfSquaresPacker:
    """Tracks the open windows of one stream. ``counts[level]`` is the number that hold ``level`` tokens."""

    def __init__(self, window: int):
        self.window, self.open_windows = window, 0
        self.counts = np.zeros(window + 1, np.int32)
        self._windows: dict[int, list[list[Piece]]] = defaultdict(list)

    def best_level(self, length: int) -> int:
        """Return the best fill level for a piece, or 0 for a new window. Ties go to the highest level."""
        source_counts = self.counts[: self.window + 1 - length]
        target_counts = self.counts[length:]
        cost_deltas = np.where(
            source_counts > 0, 2 * (target_counts - source_counts) + 2, _NO_WINDOW
        )
        # Empty and full windows are not counted, so only one squared term changes at either end.
        cost_deltas[0] = 2 * target_counts[0] + 1
        cost_deltas[-1] -= 1
        return len(cost_deltas) - 1 - int(cost_deltas[::-1].argmin())

    def place(self, piece: Piece) -> list[Piece] | None:
        """Add a piece, and return its window if that is now full."""
        level = self.best_level(piece.length)
        pieces = self._take(level) if level else []
        pieces.append(piece)
        if level + piece.length == self.window:
            return pieces
        self._keep(level + piece.length, pieces)
        return None

    def close_fullest(self, top_up: bool) -> list[Piece]:
        """Close and return the fullest open window, first filling it from the emptiest ones if ``top_up`` is set."""
        level = int(np.flatnonzero(self.counts)[-1])
        pieces = self._take(level)
        while top_up and level < self.window and self.open_windows:
            min_level = int(np.flatnonzero(self.counts)[0])
            source_window = self._take(min_level)
            source_piece = source_window.pop()
            moved_piece = source_piece.part(0, self.window - level)
            if source_piece.length > moved_piece.length:
                source_window.append(
                    source_piece.part(moved_piece.length, source_piece.length)
                )
            if source_window:
                self._keep(min_level - moved_piece.length, source_window)
            pieces.append(moved_piece)
            level += moved_piece.length
        return pieces

    def _take(self, level: int) -> list[Piece]:
        self.counts[level] -= 1
        self.open_windows -= 1
        return self._windows[level].pop()

    def _keep(self, level: int, pieces: list[Piece]) -> None:
        self.counts[level] += 1
        self.open_windows += 1
        self._windows[level].append(pieces)


def pack_stream(
    documents: Iterable[Piece], params: PackingParams
) -> Iterator[list[Piece]]:
    """Pack a stream of whole documents into windows. Long documents are first split into window-sized chunks."""
    packer = SumOfSquaresPacker(params.window)
    for document in documents:
        for offset in range(0, document.length, params.window):
            if full_window := packer.place(document.part(offset, params.window)):
                yield full_window
        while packer.open_windows > params.max_open_windows:
            yield packer.close_fullest(params.top_up)
    while packer.open_windows:
        yield packer.close_fullest(params.top_up)


def pack_documents(
    docs: DataFrame,
    tokenizer_file: str,
    doc_id: str = "doc_id",
    text: str = "text",
    params: PackingParams = PackingParams(),
) -> DataFrame:
    """Tokenize and pack ``docs`` so that every token belongs to exactly one piece.

    Return one row per piece: ``doc_id``, its ``start`` and ``length`` within the document's ``doc_tokens``, its
    ``ids`` as little-endian unsigned 32-bit integers, its ``sequence_id``, and its ``offset`` in that sequence.
    Pieces in a sequence are contiguous. Sequence ids are unique but not consecutive. A null or blank text produces
    only the EOS token. Every input row is a document, including duplicates and rows with a null id. Other columns
    are ignored, and empty input returns no rows.
    """
    prepare_workers(docs.sparkSession)
    input_df = docs.select(
        column(doc_id).alias("doc_id"), clean_text_column(text).alias("text")
    )
    schema = StructType([input_df.schema["doc_id"], *StructType.fromDDL(_PIECE_SCHEMA)])
    pack = partial(
        _pack_partition,
        Path(tokenizer_file).read_text("utf-8"),
        params,
        to_arrow_schema(schema),
    )
    return input_df.sortWithinPartitions("doc_id", "text").mapInArrow(pack, schema)


def build_training_sequences(
    pieces: DataFrame, window: int = 2048, pad_id: int = 0
) -> DataFrame:
    """Concatenate pieces into rows of ``sequence_id``, ``ids`` and the pieces' ``lengths`` for the attention mask.

    A sequence is padded to ``window`` unless its length is a power of two.
    """
    sorted_pieces = sort_array(collect_list(struct("offset", "length", "ids")))
    sequences_df = pieces.groupBy("sequence_id").agg(
        sorted_pieces.alias("pieces"), F.sum("length").alias("tokens")
    )
    num_bytes = (
        when(bit_count("tokens") == 1, col("tokens")).otherwise(window)
        * ID_TYPE.itemsize
    )
    ids = aggregate("pieces.ids", lit(b""), lambda acc, x: concat(acc, x))
    padded_ids = rpad(
        ids, num_bytes.cast("int"), lit(np.array(pad_id, ID_TYPE).tobytes())
    )
    return sequences_df.select(
        "sequence_id", padded_ids.alias("ids"), col("pieces.length").alias("lengths")
    )


def _pack_partition(
    definition: str,
    params: PackingParams,
    schema: pa.Schema,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    first_id = TaskContext.get().partitionId() << 32
    windows = enumerate(
        pack_stream(_tokenize_documents(definition, params.end_id, batches), params),
        first_id,
    )
    while window_batch := list(islice(windows, _WINDOWS_PER_BATCH)):
        rows = []
        for sequence_id, pieces in window_batch:
            offset = 0
            for piece in pieces:
                rows.append((*piece, sequence_id, offset))
                offset += piece.length
        yield pa.record_batch(list(map(list, zip(*rows, strict=True))), schema=schema)


def _tokenize_documents(
    definition: str, end_id: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[Piece]:
    eos_bytes = np.array(end_id, ID_TYPE).tobytes()
    for batch in batches:
        for doc_id, ids in zip(
            batch["doc_id"].to_pylist(),
            encoder(definition).encode(batch["text"]),
            strict=True,
        ):
            num_tokens = len(ids) // ID_TYPE.itemsize + 1
            yield Piece(doc_id, 0, num_tokens, num_tokens, ids + eos_bytes)
