"""Substring deduplication: remove passages that also occur in an earlier document.

1. Texts are parsed by :mod:`tabscore.llm.recompression`, and every window of words is represented by its highest
   interior symbol. Consecutive windows usually share a symbol, and together form that symbol's *span*.
2. Symbols are shuffled by their hash (``name``). If a symbol occurs in no other document, its windows are not
   duplicates. If the symbol's first document has an identical span around it, they are confirmed duplicates.
3. That leaves shared symbols whose spans differ, as happens at the boundaries of a duplicate passage. Their windows
   are verified individually, using a 128-bit digest of their words.

Both comparisons start with a map-side combine, and only each task's first document for a symbol is compared across
tasks. This avoids skew even if a third of the corpus shares a passage. The texts themselves are shuffled once.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from functools import partial
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    arrow_udf,
    collect_list,
    explode,
    expr,
    flatten,
    min_by,
    struct,
    when,
)
from xxhash import xxh3_64_intdigest, xxh3_128_digest

from tabscore.functions.names import column
from tabscore.llm.arrays import run_start_mask, concat_ranges, find_runs
from tabscore.llm.recompression import find_anchors
from tabscore.llm.text import (
    SpanHashes,
    prepare_workers,
    clean_text_column,
    text_slices,
)

WINDOW_WORDS = 13
# Number of symbols or windows that a task buffers for the map-side combine before the shuffle.
COMBINED_ROWS = 1 << 19

# Number of hash bits used to compare symbols. Collisions only cause a few extra windows to be verified.
_SYMBOL_HASH_BITS = 48
# Texts are keyed by id and text hash. The hash distinguishes different texts that share an id.
_TEXT_KEY_COLUMNS = ["doc_id", "version"]
_SPAN_SCHEMA = "doc_id long, version int, content long, name long, start int, count int, copied boolean"
_TRIMMED_SCHEMA = (
    "n_words long, n_removed long, starts array<long>, ends array<long>, text binary"
)

# DuckDB reference query: computes the words kept in the ``documents`` table by comparing all 13-word windows.
KEPT_WORDS_SQL = r"""
WITH texts AS (SELECT doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words FROM documents),
words AS (SELECT doc_id, unnest(words) AS word, unnest(range(len(words))) AS place FROM texts),
windows AS (
    SELECT *, if(count(*) OVER ahead = 13, string_agg(word, ' ') OVER ahead, NULL) AS passage
    FROM words WINDOW ahead AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 12 FOLLOWING)
),
repeats AS (SELECT *, passage IS NOT NULL AND doc_id > min(doc_id) OVER (PARTITION BY passage) AS seen FROM windows),
judged AS (SELECT *, bool_or(seen) OVER (PARTITION BY doc_id ORDER BY place ROWS 12 PRECEDING) AS gone FROM repeats)
SELECT doc_id, count(word) AS n_words, count(word) FILTER (gone) AS n_removed,
    sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT gone), '')) AS kept_sha256
FROM texts LEFT JOIN judged USING (doc_id) GROUP BY doc_id
"""


def remove_repeated_passages(
    docs: DataFrame,
    doc_id: str = "doc_id",
    text: str = "text",
    window: int = WINDOW_WORDS,
) -> DataFrame:
    """Remove every word covered by a ``window`` of words that also occurs in a document with a smaller id.

    Returns each row's ``doc_id``, ``n_words``, ``n_removed``, the ``removed`` word ranges ``[start, end)``, and
    ``text``, the remaining words joined by spaces. Words are split on ASCII whitespace and compared without
    normalization. All windows are evaluated against the original input, and repeats within a document are kept.

    Null texts are treated as empty, and texts shorter than a window keep all their words. Rows with the same id are
    not deduplicated against each other, and duplicate rows are preserved. Rows with a null id are excluded from
    matching. Even a very long text is held fully in memory, at about ten times its size. Empty input returns no
    rows, and other columns are ignored.
    """
    if window < 3:
        raise ValueError("A window needs three words at least to have an interior.")
    prepare_workers(docs.sparkSession)
    texts = docs.select(
        column(doc_id).cast("long").alias("doc_id"),
        clean_text_column(text).cast("binary").alias("text"),
    )
    texts = texts.withColumn("version", F.hash("text"))

    symbols = _flag_duplicate_spans(
        texts.where("doc_id IS NOT NULL"), partial(_extract_symbols, window), ["name"]
    )
    span = struct("start", "count", "copied")
    shared_spans = symbols.groupBy(*_TEXT_KEY_COLUMNS).agg(
        collect_list(span).alias("shared")
    )
    # Null out texts with no shared spans instead of filtering them, so that both joins reuse the same shuffle.
    candidates = texts.join(shared_spans, _TEXT_KEY_COLUMNS, "left").withColumn(
        "text", expr("if(shared IS NULL, NULL, text)")
    )

    windows = _flag_duplicate_spans(
        candidates, partial(_windows, window), ["name", "content"]
    )
    word_range = array("start", F.col("start") + F.col("count") + (window - 1))
    repeats = (
        windows.where("copied")
        .groupBy(*_TEXT_KEY_COLUMNS)
        .agg(flatten(collect_list(word_range)).alias("repeats"))
    )

    trimmed = texts.join(repeats, _TEXT_KEY_COLUMNS, "left").select(
        "doc_id", arrow_udf(_remove_spans, _TRIMMED_SCHEMA)("text", "repeats")
    )
    return trimmed.toDF("doc_id", "kept").selectExpr(
        "doc_id",
        "kept.n_words",
        "kept.n_removed",
        "zip_with(kept.starts, kept.ends, (start, end) -> named_struct('start', start, 'end', end)) AS removed",
        "CAST(kept.text AS string) AS text",
    )


def _flag_duplicate_spans(
    texts: DataFrame,
    extract: Callable[[pa.RecordBatch], Iterator[pa.RecordBatch]],
    key_cols: Sequence[str],
) -> DataFrame:
    """Compare the spans from ``extract`` (``count`` windows from word ``start``), grouped by ``key_cols``.

    A span is flagged ``copied`` if the same ``content`` was found in an earlier document, and ``varied`` if its key
    occurs with multiple documents and multiple contents. All other spans are dropped.
    """

    def combine_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        buffer, num_rows = [], 0
        for spans in (
            spans for batch in batches for spans in extract(batch) if len(spans)
        ):
            buffer.append(spans)
            num_rows += len(spans)
            if num_rows >= COMBINED_ROWS:
                yield _flag_local_duplicates(pa.concat_batches(buffer), key_cols)
                buffer, num_rows = [], 0
        if num_rows:
            yield _flag_local_duplicates(pa.concat_batches(buffer), key_cols)

    doc_id = F.col("doc_id")
    content = F.col("content")
    key_window = Window.partitionBy(*key_cols, when(F.col("follows"), doc_id))

    def has_multiple_values(col: Column) -> Column:
        return F.min(col).over(key_window) < F.max(col).over(key_window)

    matches_first_doc = (F.min(doc_id).over(key_window) < doc_id) & (
        min_by(content, doc_id).over(key_window) == content
    )
    has_variants = F.max("varied").over(key_window) | (
        has_multiple_values(doc_id) & has_multiple_values(content)
    )
    combined = texts.mapInArrow(
        combine_partition,
        f"{_SPAN_SCHEMA}, follows boolean, varied boolean, again array<int>",
    )
    flagged = combined.withColumns(
        {"copied": F.col("copied") | matches_first_doc, "varied": has_variants}
    ).where("copied OR varied")
    return flagged.withColumn("start", explode(array_append("again", F.col("start"))))


def _flag_local_duplicates(
    spans: pa.RecordBatch, key_cols: Sequence[str]
) -> pa.RecordBatch:
    """Flag duplicate spans within one batch, before the shuffle.

    A span whose key occurs in an earlier document of the batch is marked ``follows`` and skips the cross-task
    comparison. Identical spans within the first document collapse into one row, with the extra starts in ``again``.
    """
    ids, version, content, start, copied = (
        np.asarray(spans[name])
        for name in (*_TEXT_KEY_COLUMNS, "content", "start", "copied")
    )
    order = np.argsort(spans["name"].to_numpy())
    is_group_start = np.logical_or.reduce(
        [run_start_mask(spans[name].to_numpy()[order]) for name in key_cols]
    )
    group_starts = np.flatnonzero(is_group_start)
    group_ids = np.empty_like(order)
    group_ids[order] = np.cumsum(is_group_start) - 1
    is_later_doc = ids > np.minimum.reduceat(ids[order], group_starts)[group_ids]
    group_ref_rows = np.empty_like(group_starts)
    group_ref_rows[group_ids[~is_later_doc]] = np.flatnonzero(~is_later_doc)
    ref_rows = group_ref_rows[group_ids]
    content_differs = content != content[ref_rows]
    has_variants = (
        np.bincount(
            group_ids[is_later_doc & content_differs], minlength=len(group_starts)
        )[group_ids]
        > 0
    )
    is_same_doc_repeat = (
        ~is_later_doc
        & ~content_differs
        & (version == version[ref_rows])
        & (copied == copied[ref_rows])
    )
    is_same_doc_repeat[group_ref_rows] = False
    offsets = np.cumsum(
        np.bincount(ref_rows[is_same_doc_repeat] + 1, minlength=len(ids) + 1),
        dtype=np.int32,
    )
    repeat_starts = pa.ListArray.from_arrays(
        offsets, start[is_same_doc_repeat][np.argsort(ref_rows[is_same_doc_repeat])]
    )
    flagged = _append_columns(
        spans,
        copied=copied | is_later_doc & ~content_differs,
        follows=is_later_doc,
        varied=has_variants,
        again=repeat_starts,
    )
    return flagged.filter(~is_same_doc_repeat)


def _extract_symbols(window: int, batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Yield each symbol's span, with the symbol hash in ``name`` and a hash of the span's words in ``content``."""
    for rows, texts in text_slices(batch["text"]):
        word_hashes = [
            np.fromiter(map(xxh3_64_intdigest, text.split()), np.uint64)
            for text in texts
        ]
        tokens = np.concatenate(word_hashes)
        word_counts = np.array([len(hashes) for hashes in word_hashes])
        window_counts = np.maximum(word_counts - window + 1, 0)
        starts = concat_ranges(0, window_counts)
        text_indices = np.repeat(np.arange(len(texts)), window_counts)
        positions = (np.cumsum(word_counts) - word_counts)[text_indices] + starts
        symbols = find_anchors(tokens, window)[positions]
        run_starts = np.flatnonzero(run_start_mask(symbols) | (starts == 0))
        run_lengths = np.diff(run_starts, append=len(symbols))
        yield _append_columns(
            batch.select(_TEXT_KEY_COLUMNS)[rows].take(text_indices[run_starts]),
            content=SpanHashes(tokens)(
                positions[run_starts], positions[run_starts] + run_lengths + window - 1
            ).view(np.int64),
            name=symbols[run_starts].view(np.int64) & (1 << _SYMBOL_HASH_BITS) - 1,
            start=starts[run_starts].astype(np.int32),
            count=run_lengths.astype(np.int32),
            copied=np.zeros(len(run_starts), bool),
        )


def _windows(window: int, batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Yield individual unverified windows and merged duplicate spans, each with a digest split into two longs."""
    span_arrays, digests = [], bytearray()
    for row in np.flatnonzero(batch["shared"].is_valid()).tolist():
        words = batch["text"][row].as_py().split()
        starts, counts, copied = (
            np.asarray(field) for field in batch["shared"][row].values.flatten()
        )
        run_starts, run_ends = find_runs(
            _spans_to_mask(starts[copied], (starts + counts)[copied], len(words))
        )
        spans = [
            (row, start, end - start, True)
            for start, end in zip(run_starts, run_ends, strict=True)
        ]
        spans += [
            (row, start, 1, False)
            for start in concat_ranges(starts[~copied], counts[~copied]).tolist()
        ]
        for _, start, count, _ in spans:
            digests += xxh3_128_digest(
                b" ".join(words[start : start + count + window - 1])
            )
        span_arrays.append(np.array(spans, np.int32))
    if span_arrays:
        (text_indices, starts, counts, copied), digest_halves = np.concatenate(
            span_arrays
        ).T, np.frombuffer(digests, "<i8")
        text_keys = batch.select(_TEXT_KEY_COLUMNS).take(text_indices)
        yield _append_columns(
            text_keys,
            content=digest_halves[::2],
            name=digest_halves[1::2],
            start=starts,
            count=counts,
            copied=copied > 0,
        )


def _append_columns(
    batch: pa.RecordBatch, **columns: np.ndarray | pa.Array
) -> pa.RecordBatch:
    return pa.record_batch(
        {**{name: batch[name] for name in batch.column_names}, **columns}
    )


def _spans_to_mask(starts: np.ndarray, ends: np.ndarray, size: int) -> np.ndarray:
    """Return a boolean mask of the positions covered by any span."""
    return (
        np.cumsum(
            np.bincount(starts, minlength=size + 1)
            - np.bincount(ends, minlength=size + 1)
        )[:-1]
        > 0
    )


def _remove_spans(texts: pa.Array, repeats: pa.Array) -> pa.Array:
    """Remove each text's ``repeats``, given as a flat list of alternating start and end word offsets."""
    rows = []
    for text, spans in zip(texts.to_pylist(), repeats, strict=True):
        words = text.split()
        if not spans.is_valid:
            rows.append((len(words), 0, [], [], b" ".join(words)))
            continue
        removed = _spans_to_mask(*spans.values.to_numpy().reshape(-1, 2).T, len(words))
        rows.append(
            (
                len(words),
                int(removed.sum()),
                *find_runs(removed),
                b" ".join(compress(words, (~removed).tolist())),
            )
        )
    count_type = pa.int64()
    offsets_type = pa.list_(pa.int64())
    fields = {
        "n_words": count_type,
        "n_removed": count_type,
        "starts": offsets_type,
        "ends": offsets_type,
        "text": pa.binary(),
    }
    return pa.array(rows, pa.struct(fields))
