"""Detection and redaction of passwords, keys and tokens.

Three regexes match well-known formats. A conditional random field (CRF) assigns each token a BIO tag (begin,
inside, outside) to catch what the regexes miss: other key formats, other variable names, and secrets
mentioned in prose. Scanning requires no shuffle.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from dataclasses import dataclass
from random import Random
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    greatest,
    lit,
    pmod,
    struct,
    substring,
    xxhash64,
)

from tabscore.functions.names import column
from tabscore.llm.arrays import run_start_mask, shift_array
from tabscore.llm.crf import LinearChainCrf, TaggedBatch
from tabscore.llm.sampling import uniform
from tabscore.llm.secret_examples import (
    generate_filler_passage,
    generate_labelled_passage,
)
from tabscore.llm.secret_features import NUM_FEATURES, Tokens, file_token_counts
from tabscore.llm.text import map_text_batches, needs_windowing, clean_text_column

# Well-known formats by kind: a regex whose capture group is the secret, and the minimum length of that group.
PATTERNS = {
    "assign": (
        r"""(?i:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        8,
    ),
    "access": (r"(AKIA[A-Z0-9]+)", 16),
    "hex": (r"([0-9a-f]{32,})", 32),
}
TAGGER_KIND = "tagged"
SECRET_KINDS = (*PATTERNS, TAGGER_KIND)
PLACEHOLDER = "<SECRET>"
MAX_EXAMPLES = 6_000
OUTSIDE, BEGIN, INSIDE = range(3)

_ANY_PATTERN = "|".join(pattern for pattern, _ in PATTERNS.values())
_PASSAGE_LENGTH = 160
_EXAMPLES_PER_STEP = 200


class Span(NamedTuple):
    """A secret's ``kind`` and code point offsets, from ``start`` (inclusive) to ``end`` (exclusive)."""

    kind: str
    start: int
    end: int


def find_pattern_spans(text: str, whole_matches: bool = False) -> list[Span]:
    """Return each pattern's leftmost non-overlapping matches, dropping those below the minimum length.

    An assignment's span covers its value or, with ``whole_matches``, runs from its name to the end of its value.
    """
    return [
        Span(kind, *match.span(0 if whole_matches else 1))
        for kind, (pattern, min_length) in PATTERNS.items()
        for match in re.finditer(pattern, text, re.ASCII)
        if len(match[1]) >= min_length
    ]


@dataclass(frozen=True)
class SecretScanner:
    """Secret detector that combines the regex patterns with a fitted CRF ``tagger``."""

    tagger: LinearChainCrf

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        doc_id: str = "doc_id",
        text: str = "text",
        max_examples: int = MAX_EXAMPLES,
        seed: int = 0,
    ) -> SecretScanner:
        """Train on ``max_examples`` short passages, each sampled at a random offset in a random document.

        Labels come from regex matches and injected synthetic secrets, and file-level features from the full source
        document. If the corpus is small or empty, passages are reused and supplemented with random filler text.
        """
        rng = Random(seed)
        passages = _sample_passages(docs, doc_id, text, max_examples, seed)
        training_passages = (
            (
                passages[i % len(passages)]
                if passages and i % 10
                else (generate_filler_passage(rng), (0, 0, 0))
            )
            for i in range(max_examples)
        )
        examples = [
            (*generate_labelled_passage(passage, rng), file_counts)
            for passage, file_counts in training_passages
        ]
        batches = [
            _build_tagged_batch(examples[i : i + _EXAMPLES_PER_STEP])
            for i in range(0, max_examples, _EXAMPLES_PER_STEP)
        ]
        return cls(LinearChainCrf.fit(batches, NUM_FEATURES, 3))

    def scan(
        self, texts: Sequence[str], whole_matches: bool = False
    ) -> list[list[Span]]:
        """Return the secret spans of each text, sorted by start and then kind.

        Combines :func:`find_pattern_spans` with any tagger spans not fully covered by the regex-matched secrets.
        """
        # Pre-filter with Arrow's regex engine, which rules out most texts much faster than ``re`` but gives no offsets.
        has_match = pc.match_substring_regex(
            pa.array(texts, pa.string()), _ANY_PATTERN
        ).to_pylist()
        spans_by_text = [
            find_pattern_spans(text, whole_matches) if matched else []
            for text, matched in zip(texts, has_match, strict=True)
        ]
        pattern_masks: dict[int, np.ndarray] = {}
        for index, start, end in self._tagged_spans(texts):
            if index not in pattern_masks:
                pattern_masks[index] = _spans_to_mask(
                    len(texts[index]),
                    find_pattern_spans(texts[index]) if has_match[index] else [],
                )
            if not pattern_masks[index][start:end].all():
                spans_by_text[index].append(Span(TAGGER_KIND, start, end))
        return [
            sorted(spans, key=lambda span: (span.start, SECRET_KINDS.index(span.kind)))
            for spans in spans_by_text
        ]

    def spans(self, text: str = "text", whole_matches: bool = False) -> Column:
        """Apply :meth:`scan` to a text column, returning an array of structs."""
        span_type = pa.struct(
            {"kind": pa.string(), "start": pa.int64(), "end": pa.int64()}
        )
        data_type = "array<struct<kind: string, start: long, end: long>>"
        return map_text_batches(
            text,
            lambda texts: pa.array(
                self.scan(texts, whole_matches), pa.list_(span_type)
            ),
            data_type,
        )

    def redacted(self, text: str = "text", placeholder: str = PLACEHOLDER) -> Column:
        """Return the text with each contiguous run of secrets replaced by ``placeholder``, or null if it has none."""

        def redact_batch(texts: list[str]) -> pa.Array:
            scanned = zip(texts, self.scan(texts), strict=True)
            redacted_texts = [
                _redact(original, spans, placeholder) if spans else None
                for original, spans in scanned
            ]
            return pa.array(redacted_texts, pa.string())

        return map_text_batches(text, redact_batch, "string")

    def _tagged_spans(self, texts: Sequence[str]) -> list[list[int]]:
        tags, text_indices, starts, ends = (
            self._tag_long(texts[0]) if needs_windowing(texts) else self._tag(texts)
        )
        continues_span = (
            (tags == INSIDE)
            & (shift_array(tags, 1) != OUTSIDE)
            & ~run_start_mask(text_indices)
        )
        is_start = (tags != OUTSIDE) & ~continues_span
        is_end = (tags != OUTSIDE) & ~shift_array(continues_span, -1)
        return np.column_stack(
            [text_indices[is_start], starts[is_start], ends[is_end]]
        ).tolist()

    def _tag(self, texts: Sequence[str]) -> tuple[np.ndarray, ...]:
        """Return the tag, text index, start offset and end offset of each token."""
        tokens = Tokens.of(texts)
        return (
            self.tagger.viterbi(tokens.features, tokens.is_first),
            tokens.owners,
            tokens.starts,
            tokens.ends,
        )

    def _tag_long(self, text: str) -> tuple[np.ndarray, ...]:
        """Tag one long text like :meth:`_tag`, retaining only the token offsets and emission scores of each window."""
        emissions, offsets = [], []
        for tokens in Tokens.by_window(text):
            emissions.append(self.tagger.emissions(tokens.features))
            offsets.append(np.int32([tokens.starts, tokens.ends]))
        tags = self.tagger.viterbi_in_blocks(emissions)
        return tags, np.zeros_like(tags), *np.hstack(offsets)


def find_secrets(
    docs: DataFrame,
    scanner: SecretScanner,
    doc_id: str = "doc_id",
    text: str = "text",
    whole_matches: bool = False,
) -> DataFrame:
    """Return ``doc_id`` and ``spans`` for every row, including duplicates and rows with a null id.

    Null or empty text has no spans. Spans of different kinds may overlap. Very long texts are tagged in full, one
    window at a time. Empty input yields no rows, and other columns are ignored. With ``whole_matches``, the span of an
    assignment begins at its name rather than at its value.
    """
    return docs.select(
        column(doc_id).alias("doc_id"),
        scanner.spans(text, whole_matches).alias("spans"),
    )


def redact_secrets(
    docs: DataFrame,
    scanner: SecretScanner,
    text: str = "text",
    length: str | None = None,
) -> DataFrame:
    """Redact secrets in ``text``, preserving all rows and columns. Nulls and texts without secrets are unchanged.

    If ``length`` names a column, it is recomputed for the redacted rows.
    """
    scanned = docs.select(
        struct("*").alias("row"), scanner.redacted(text).alias("redacted")
    )
    updates = {text: col("redacted"), length: F.length("redacted")}
    output_columns = (
        (
            coalesce(updates[field.name].cast(field.dataType), col("row")[field.name])
            if field.name in updates
            else col("row")[field.name]
        )
        for field in docs.schema
    )
    return scanned.select(*output_columns).toDF(*docs.columns)


def _sample_passages(
    docs: DataFrame, doc_id: str, text: str, count: int, seed: int
) -> list[tuple[str, list[int]]]:
    """Sample up to ``count`` passages with their documents' token counts, dropping the possibly truncated edge words."""
    rows = docs.select(
        uniform(lit(seed), column(doc_id)).alias("draw"),
        clean_text_column(text).alias("text"),
    )
    start = (
        pmod(xxhash64("draw"), greatest(F.length("text") - _PASSAGE_LENGTH, lit(1))) + 1
    )
    passages = rows.where(col("draw") < 1.2 * count / max(docs.count(), 1)).select(
        "draw",
        substring("text", start.cast("int"), _PASSAGE_LENGTH).alias("passage"),
        file_token_counts(col("text")),
    )
    sampled_rows = passages.orderBy(*map(column, passages.columns)).take(count)
    return [
        (" ".join(passage.split(" ")[1:-1]), file_counts)
        for _, passage, file_counts in sampled_rows
    ]


def _build_tagged_batch(
    examples: Sequence[tuple[str, list[tuple[int, int]], Sequence[int]]],
) -> TaggedBatch:
    tokens = Tokens.of(
        [text for text, _, _ in examples],
        [file_counts for _, _, file_counts in examples],
    )
    tags = np.full(len(tokens.starts), OUTSIDE)
    bounds = np.searchsorted(tokens.owners, np.arange(len(examples) + 1))
    for (text, injected_spans, _), first, stop in zip(examples, bounds, bounds[1:]):
        for start, end in [
            *(span[1:] for span in find_pattern_spans(text)),
            *injected_spans,
        ]:
            token_indices = first + np.flatnonzero(
                (tokens.ends[first:stop] > start) & (tokens.starts[first:stop] < end)
            )
            tags[token_indices], tags[token_indices[:1]] = INSIDE, BEGIN
    return TaggedBatch(tokens.features, tokens.is_first, tags)


def _spans_to_mask(length: int, spans: Sequence[Span]) -> np.ndarray:
    mask = np.zeros(length, bool)
    for _, start, end in spans:
        mask[start:end] = True
    return mask


def _redact(text: str, spans: Sequence[Span], placeholder: str) -> str:
    segments, last_end = [], None
    for _, start, end in spans:
        if last_end is None or start > last_end:
            segments.append(text[last_end:start])
        last_end = max(last_end or 0, end)
    return placeholder.join([*segments, text[last_end:]])
