"""Near-duplicate detection using SimHash fingerprints and multi-index hashing.

Two fingerprints within Hamming distance ``d`` differ by at most ``d // m`` bits in at least one of ``m``
segments (Norouzi, Punjani and Fleet, 2012). Each segment is therefore indexed as a hash table and probed with
the small Hamming ball around every key. The resulting candidates are verified on all 64 bits.

Texts are read once and never shuffled. Fingerprints are deduplicated before the search, skewed buckets are
split into tiles that are verified by different tasks, and each task emits a spanning forest of its edges
rather than the full edge list.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import combinations, islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    expr,
    lit,
    md5,
    pmod,
    shiftrightunsigned,
    struct,
    to_json,
    xxhash64,
)
from xxhash import xxh64_intdigest

from tabscore.functions.names import column, collection_literal
from tabscore.llm.arrays import concat_ranges, slices_by_weight
from tabscore.llm.components import connected_components, spanning_star_edges
from tabscore.llm.text import map_text_batches, clean_text_column
from tabscore.operators.joins import prepare_lookup, join_summary, latest_per_key
from tabscore.storage import materialize

SHINGLE_SEED = 42
# Maximum number of shingles and of candidate pairs that a task holds in memory at a time.
_SHINGLE_BATCH_SIZE = 50_000
_PAIR_BATCH_SIZE = 1_000_000


@dataclass(frozen=True)
class SimHashParams:
    """SimHash settings: fingerprints of ``shingle_words``-word shingles match within ``max_distance`` bits.

    ``segments`` and ``tile_size`` (fingerprints per tile of a skewed bucket) affect only performance.
    """

    shingle_words: int = 3
    max_distance: int = 3
    segments: int = 2
    tile_size: int = 512

    def __post_init__(self) -> None:
        if self.segments not in (2, 4, 8):
            raise ValueError("A fingerprint is cut into 2, 4 or 8 segments.")

    @property
    def segment_bits(self) -> int:
        return 64 // self.segments

    def ball(self) -> list[int]:
        """Return the XOR masks of the Hamming ball to probe around a key, including 0 for the key itself."""
        distances = range(self.max_distance // self.segments + 1)
        bit_combinations = (
            bits
            for distance in distances
            for bits in combinations(range(self.segment_bits), distance)
        )
        return [sum(1 << bit for bit in bits) for bits in bit_combinations]


def fingerprint(text: str = "text", shingle_words: int = 3) -> Column:
    """Compute the SimHash of a text column as a long: the bits set in over half of its shingles' XXH64 hashes.

    Only A-Z are lowercased, and words are split on ASCII whitespace. Every occurrence of a shingle counts.
    A text with fewer than ``shingle_words`` words is a single shingle. Null and blank texts have fingerprint 0.
    """

    def fingerprint_batch(texts: list[str]) -> pa.Array:
        return pa.array(
            np.frombuffer(
                b"".join(_fingerprint(doc, shingle_words) for doc in texts), np.int64
            )
        )

    return map_text_batches(text, fingerprint_batch, "long")


def near_duplicate_groups(
    docs: DataFrame,
    doc_id: str = "doc_id",
    text: str = "text",
    params: SimHashParams = SimHashParams(),
) -> DataFrame:
    """Return each row's ``doc_id``, ``fingerprint`` and ``component_id`` (the minimum id in its connected component).

    Null and blank texts are matched like any others, using fingerprint 0. Duplicate rows are preserved.
    Rows with a null id are matched too, but ``component_id`` is null only if the component has no other id.
    Other columns are ignored. Long texts are hashed without truncation, and empty input returns no rows.
    """
    fingerprints = docs.select(
        column(doc_id).alias("key"),
        fingerprint(text, params.shingle_words).alias("fingerprint"),
    )
    return _with_component_min_key(fingerprints, params).selectExpr(
        "key AS doc_id", "fingerprint", "smallest AS component_id"
    )


def drop_near_duplicates(
    docs: DataFrame,
    doc_id: str = "doc_id",
    text: str = "text",
    params: SimHashParams = SimHashParams(),
) -> DataFrame:
    """Keep exactly one row, with all its columns, from each group of :func:`near_duplicate_groups`.

    The row with the smallest id is kept, with nulls ordered last. Ties are broken by content hash.
    """
    id_col = column(doc_id)
    text_hash = xxhash64(clean_text_column(text))
    key = struct(
        id_col.isNull().alias("unnamed"), id_col.alias("id"), text_hash.alias("digest")
    ).alias("key")
    fingerprints = docs.select(
        key, fingerprint(text, params.shingle_words).alias("fingerprint")
    )
    key_counts = (
        _with_component_min_key(fingerprints, params)
        .groupBy("key", expr("key = smallest AS stays"))
        .count()
    )
    duplicate_keys = materialize(key_counts.where("NOT stays OR count > 1"))
    keyed_rows = docs.select(key, struct("*").alias("row"))
    deduplicated = keyed_rows.join(
        prepare_lookup(duplicate_keys.select("key")), "key", "left_anti"
    )
    if not (tied_keys := duplicate_keys.where("stays").select("key")).isEmpty():
        tied_rows = keyed_rows.join(
            prepare_lookup(tied_keys), "key", "left_semi"
        ).withColumn("content", md5(to_json("row")))
        deduplicated = deduplicated.unionByName(
            latest_per_key(tied_rows, ["key"], ["content"]).drop("content")
        )
    return deduplicated.select("row.*")


def build_hamming_edges(
    fingerprints: DataFrame, params: SimHashParams = SimHashParams()
) -> DataFrame:
    """Build edges ``(a, b)`` over distinct fingerprints, with the same connectivity as all near-duplicate pairs."""
    bits = params.segment_bits
    bucket_keys = [
        shiftrightunsigned("fingerprint", segment * bits).bitwiseAND((1 << bits) - 1)
        + (segment << bits)
        for segment in range(params.segments)
    ]
    entries = fingerprints.select(
        "fingerprint", explode(array(*bucket_keys)).alias("bucket")
    )
    skewed_buckets = (
        entries.groupBy("bucket").count().where(col("count") > params.tile_size)
    )
    tile = coalesce(
        pmod(xxhash64("fingerprint"), ceil(col("count") / params.tile_size)), lit(0)
    )
    tiles = materialize(
        join_summary(entries, skewed_buckets, "bucket", "count", ["fingerprint"])
        .groupBy("bucket", tile.alias("tile"))
        .agg(collect_list("fingerprint").alias("fetched"))
    )
    # Probe only from the higher (bucket, tile) to the lower, so that each pair of tiles is compared once.
    probes = (
        tiles.toDF("home", "own_tile", "probing")
        .withColumn("flip", explode(collection_literal(params.ball(), "array<long>")))
        .where("home ^ flip <= home")
        .selectExpr(
            "home ^ flip AS bucket",
            "if(flip = 0, own_tile, NULL) AS own_tile",
            "probing",
        )
    )
    candidates = probes.join(tiles, "bucket").where(
        "own_tile IS NULL OR own_tile > tile OR (own_tile = tile AND size(fetched) > 1)"
    )
    repartitioned = candidates.select("probing", "fetched").repartition(
        col("probing")[0], col("fetched")[0]
    )
    # A retried task may emit a different spanning forest, so no shuffle may mix the output of two attempts.
    return materialize(
        repartitioned.mapInArrow(
            partial(_verify_candidate_pairs, params.max_distance), "a long, b long"
        )
    )


def _with_component_min_key(
    fingerprints: DataFrame, params: SimHashParams
) -> DataFrame:
    """Add ``smallest``, the minimum key in the connected component, to rows of ``key`` and ``fingerprint``."""
    fingerprints = materialize(fingerprints)
    nodes = materialize(
        fingerprints.groupBy("fingerprint").agg(
            F.min("key").alias("key"), count("*").alias("copies")
        )
    )
    roots = connected_components(build_hamming_edges(nodes, params)).withColumnRenamed(
        "node", "fingerprint"
    )
    duplicate_nodes = materialize(
        nodes.join(roots, "fingerprint", "left")
        .where("root IS NOT NULL OR copies > 1")
        .withColumn("root", coalesce("root", "fingerprint"))
    )
    components = duplicate_nodes.groupBy("root").agg(
        F.min("key").alias("smallest"), count("*").alias("members")
    )
    labeled = join_summary(
        duplicate_nodes, components, "root", "members", ["fingerprint"]
    )
    joined = join_summary(
        fingerprints,
        labeled.select("fingerprint", "smallest", "copies"),
        "fingerprint",
        "copies",
        ["key"],
    )
    return joined.select(
        "key", "fingerprint", coalesce("smallest", "key").alias("smallest")
    )


def _fingerprint(text: str, shingle_words: int) -> bytes:
    # On bytes, ``lower`` and ``split`` handle only ASCII letters and whitespace.
    words = text.encode().lower().split()
    shingles = map(
        b" ".join,
        zip(
            *(
                islice(words, offset, None)
                for offset in range(min(shingle_words, len(words)))
            )
        ),
    )
    hashes = map(xxh64_intdigest, shingles, repeat(SHINGLE_SEED))
    bit_counts = np.zeros(64, np.int64)
    num_shingles = 0
    while len(
        hash_batch := np.fromiter(islice(hashes, _SHINGLE_BATCH_SIZE), np.uint64)
    ):
        bit_counts += (
            np.unpackbits(hash_batch.view(np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.uint16)
        )
        num_shingles += len(hash_batch)
    return np.packbits(2 * bit_counts > num_shingles).tobytes()


def _verify_candidate_pairs(
    max_distance: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Compare full fingerprints for each pair of tiles, and yield a spanning forest of the matches."""
    for batch in batches:
        left_sizes, right_sizes = (
            side.value_lengths().to_numpy().astype(np.int64) for side in batch.columns
        )
        for rows in slices_by_weight(left_sizes * right_sizes, _PAIR_BATCH_SIZE):
            left, right = (side[rows].flatten().to_numpy() for side in batch.columns)
            candidate_counts = np.repeat(right_sizes[rows], left_sizes[rows])
            right_offsets = np.repeat(
                np.cumsum(right_sizes[rows]) - right_sizes[rows], left_sizes[rows]
            )
            a = np.repeat(left, candidate_counts)
            b = right[concat_ranges(right_offsets, candidate_counts)]
            is_match = np.bitwise_count((a ^ b).view(np.uint64)) <= max_distance
            yield pa.record_batch(
                list(spanning_star_edges(a[is_match], b[is_match])), ["a", "b"]
            )
