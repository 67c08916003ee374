"""Test SimHash and its multi-index search against brute-force pairwise comparison."""

import re
from itertools import combinations
from random import Random

import numpy as np
import pytest
from xxhash import xxh64_intdigest
from tabscore.llm.components import connected_components
from tabscore.llm.simhash import (
    SimHashParams,
    drop_near_duplicates,
    build_hamming_edges,
    near_duplicate_groups,
)
from tabscore.operators.reshaping import create_small_table
from tests.llm.samples import EDGE_CASE_ROWS, count_ids


def simhash(text):
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = [
        " ".join(words[start : start + 3])
        for start in range(max(len(words) - 2, bool(words)))
    ]
    hashes = np.array(
        [xxh64_intdigest(shingle.encode(), 42) for shingle in shingles], np.uint64
    )
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * np.count_nonzero(hashes & np.uint64(1 << bit)) > len(hashes)
    )


def min_key_per_component(fingerprints, max_distance=3):
    """Map each key to the smallest key in its connected component, linking fingerprints by Hamming distance."""
    components = {key: {key} for key in fingerprints}
    for a, b in combinations(fingerprints, 2):
        if (
            (fingerprints[a] ^ fingerprints[b]) % 2**64
        ).bit_count() <= max_distance and components[a] is not components[b]:
            components.update(
                dict.fromkeys(merged := components[a] | components[b], merged)
            )
    return {key: min(component) for key, component in components.items()}


@pytest.mark.parametrize(
    "params",
    [
        SimHashParams(tile_size=8),
        SimHashParams(max_distance=5, segments=4, tile_size=50),
    ],
)
def test_skewed_buckets_preserve_connectivity(spark, params):
    rng, fingerprints = Random(0), set()
    for centre in [0, 2**64 - 1, *(rng.getrandbits(64) for _ in range(60))]:
        # The first two centres produce large clusters whose members differ only in the low 32 bits.
        cluster_size, num_bits = (150, 32) if centre in (0, 2**64 - 1) else (4, 64)
        bit_flips = (
            rng.sample(range(num_bits), rng.randint(1, params.max_distance + 2))
            for _ in range(cluster_size)
        )
        fingerprints |= {
            (centre ^ sum(1 << bit for bit in bits)) - 2**63
            for bits in [[], *bit_flips]
        }
    edges = build_hamming_edges(
        create_small_table(spark, zip(fingerprints), "fingerprint long"), params
    )
    roots = connected_components(edges).toPandas()
    actual = dict(zip(roots.node, roots.groupby("root").node.transform("min")))
    expected = min_key_per_component(
        {value: value for value in fingerprints}, params.max_distance
    )
    assert {value: actual.get(value, value) for value in fingerprints} == expected


def test_star_graph_forms_one_component_without_broadcast(spark, without_broadcasts):
    roots = connected_components(
        spark.range(1, 200).selectExpr("0L AS a", "id AS b")
    ).collect()
    assert (
        sorted(row.node for row in roots) == list(range(200))
        and len({row.root for row in roots}) == 1
    )


def test_long_path_and_star_graph_each_form_one_component(spark):
    edges = spark.range(300).selectExpr(
        "if(id < 200, id + 1, -1) AS a", "if(id < 200, id, id + 1000) AS b"
    )
    sizes = connected_components(edges).groupBy("root").count().collect()
    assert sorted(row["count"] for row in sizes) == [101, 201]


def test_deduplicates_edge_case_rows_without_broadcast(odd_docs, without_broadcasts):
    rows = near_duplicate_groups(odd_docs).collect()
    expected = [(doc_id, simhash(text)) for doc_id, text, _ in EDGE_CASE_ROWS]
    assert sorted(
        ((row.doc_id, row.fingerprint % 2**64) for row in rows), key=str
    ) == sorted(expected, key=str)
    duplicates = {
        (row.doc_id, row.component_id) for row in rows if row.doc_id != row.component_id
    }
    assert duplicates == {(2, 1), (4, 3), (5, 3), (None, 3)}
    deduplicated = drop_near_duplicates(odd_docs)
    assert deduplicated.columns == odd_docs.columns and count_ids(
        deduplicated.collect()
    ) == [-(2**63), 1, 3, 6, 7, 8, 9, None]


def test_empty_input_returns_no_groups(no_docs):
    assert near_duplicate_groups(no_docs).collect() == []
