"""Parallel reader for a single large CSV file with line breaks inside quoted fields.

Spark reads multiline CSV in a single task, because a split cannot tell whether it starts inside quotes. However,
every quote toggles that state, including doubled ones. Each split is therefore scanned under both start states,
and chaining the results gives every split its actual start state and its line and record offsets.
Each task then assembles its own lines into records; only the few records that span a boundary are shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from functools import partial
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_size,
    coalesce,
    col,
    collect_list,
    concat,
    explode,
    lit,
    nullif,
    raise_error,
    regexp_replace,
    replace,
    sort_array,
    struct,
    when,
)
from pyspark.sql.types import StructType

from tabscore.sources.csv_lines import split_fields
from tabscore.sources.tables import CSV_DIALECT, get_header_indices
from tabscore.storage import materialize
from tabscore.workers import ship_library

_FRAGMENT_SCHEMA = "record_no long, line_no long, text string, is_whole boolean"


class _ParserState(NamedTuple):
    """Parser state at a line boundary: whether it is inside quotes, and the lines and records started so far."""

    quoted: bool
    lines: int = 0
    records: int = 0

    def read(self, lines: pa.Array) -> tuple[np.ndarray, np.ndarray, _ParserState]:
        """Scan ``lines`` and return a record-start mask, a continuation mask and the resulting state."""
        toggles = pc.count_substring(lines, '"').to_numpy() % 2 == 1
        quoted = np.logical_xor.accumulate(np.append(self.quoted, toggles))
        is_start = ~quoted[:-1] & ~pc.is_in(lines, pa.array(["", "\r"])).to_numpy(
            zero_copy_only=False
        )
        return (
            is_start,
            quoted[:-1],
            _ParserState(
                bool(quoted[-1]),
                self.lines + len(lines),
                self.records + int(is_start.sum()),
            ),
        )


def read_records(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read one CSV file with a header, returning a 1-based ``record_no``, the starting ``line_no`` and the fields.

    Columns are matched by name, as in ``read_csv``. LF or CRLF ends a record outside quotes and is preserved
    inside them. Empty fields become null, whitespace is not trimmed, and blank lines are skipped. Invalid
    quoting, a wrong field count or a value that cannot be cast fails the read.
    """
    text_df = spark.read.text(path, lineSep="\n")
    if len(text_df.inputFiles()) != 1:
        raise ValueError(f"{path} must be a single file.")
    ship_library(spark)
    # Materialize the lines, because Spark may choose different split boundaries on a second read.
    lines_df = materialize(
        text_df.selectExpr(
            "_metadata.file_block_start AS split", "make_valid_utf8(value) AS line"
        )
    )
    fragments_df = lines_df.mapInArrow(
        partial(
            _assemble_record_fragments, _compute_split_start_states(lines_df, path)
        ),
        _FRAGMENT_SCHEMA,
    )
    sorted_fragments = sort_array(collect_list(struct("line_no", "text")))["text"]
    reassembled_df = (
        fragments_df.where("NOT is_whole")
        .groupBy("record_no")
        .agg(F.min("line_no"), array_join(sorted_fragments, "\n"))
    )
    records_df = (
        fragments_df.where("is_whole")
        .drop("is_whole")
        .union(reassembled_df)
        .where("record_no > 0")
    )

    header = (
        spark.read.options(**{**CSV_DIALECT, "header": "false", "multiLine": "true"})
        .csv(path)
        .first()
    )
    declared_schema = StructType.fromDDL(schema)
    indices = get_header_indices(
        [name or "" for name in header or ()], declared_schema.names, path
    )
    fields = split_fields(regexp_replace("text", r"\r\z", ""))
    # Use a generator so that each record is split once rather than once per field.
    fields_df = records_df.select(
        "record_no", "line_no", explode(array(fields)).alias("fields")
    )
    valid_fields = when(array_size("fields") == len(header), col("fields")).otherwise(
        _raise_record_error("is malformed")
    )

    def cast_field(index: int, name: str) -> Column:
        raw = nullif(replace(col("fields")[index], lit('""'), lit('"')), lit(""))
        cast_error = when(
            raw.isNotNull(), _raise_record_error(f"has an unreadable {name}")
        )
        return coalesce(raw.try_cast(declared_schema[name].dataType), cast_error).alias(
            name
        )

    return fields_df.withColumn("fields", valid_fields).select(
        "record_no", "line_no", *map(cast_field, indices, declared_schema.names)
    )


def _raise_record_error(reason: str) -> Column:
    return raise_error(
        concat(lit("The record on line "), col("line_no"), lit(f" {reason}."))
    )


def _compute_split_start_states(
    lines_df: DataFrame, path: str
) -> dict[int, _ParserState]:
    """Return the parser state at the start of each split."""
    start_states, state = {}, _ParserState(False)
    end_states_df = lines_df.mapInArrow(
        _compute_split_end_states, "split long, exits array<array<long>>"
    )
    for split, end_states in sorted(end_states_df.collect()):
        quoted, line_count, record_count = end_states[state.quoted]
        start_states[split], state = state, _ParserState(
            bool(quoted), state.lines + line_count, state.records + record_count
        )
    if state.quoted:
        raise ValueError(f"{path} ends inside a quoted field.")
    return start_states


def _group_by_split(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[int, pa.Array]]:
    for batch in batches:
        splits = batch["split"].to_numpy()
        for start, end in pairwise(
            [*np.flatnonzero(np.diff(splits, prepend=-1)), len(splits)]
        ):
            yield int(splits[start]), batch["line"][start:end]


def _compute_split_end_states(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    end_states: dict[int, list[_ParserState]] = {}
    for split, lines in _group_by_split(batches):
        end_states[split] = [
            state.read(lines)[-1]
            for state in end_states.get(
                split, [_ParserState(False), _ParserState(True)]
            )
        ]
    if end_states:
        yield pa.record_batch(
            {
                "split": list(end_states),
                "exits": np.array(list(end_states.values()), np.int64).tolist(),
            }
        )


def _assemble_record_fragments(
    entrances: Mapping[int, _ParserState], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Join each batch's lines into one fragment per record. The header is record 0."""
    current_states: dict[int, _ParserState] = {}
    for split, lines in _group_by_split(batches):
        start_state = current_states.get(split, entrances[split])
        is_start, is_continuation, current_states[split] = start_state.read(lines)
        if not len(line_indices := np.flatnonzero(is_start | is_continuation)):
            continue
        offsets = np.flatnonzero(np.append(True, is_start[line_indices[1:]]))
        grouped_lines = pa.ListArray.from_arrays(
            np.append(offsets, len(line_indices)).astype(np.int32),
            lines.take(line_indices),
        )
        is_whole = is_start[line_indices[offsets]]
        is_whole[-1] &= not current_states[split].quoted
        yield pa.record_batch(
            {
                "record_no": start_state.records
                - 1
                + np.cumsum(is_start)[line_indices[offsets]],
                "line_no": start_state.lines + 1 + line_indices[offsets],
                "text": pc.binary_join(grouped_lines, "\n"),
                "is_whole": is_whole,
            }
        )
