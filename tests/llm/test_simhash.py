import random
from itertools import combinations

import pytest
import xxhash

from coverbook.llm.byte_index import (
    FINGERPRINT_BYTES,
    select_bands,
    find_spanning_edges,
)
from coverbook.llm.jobs import near_duplicates
from tests.llm.corpus import DOCUMENTS, ascii_lower, sort_rows, split_words
from tests.support.compare import values


def reference_simhash(text):
    words = split_words(ascii_lower(text))
    shingles = [
        " ".join(words[i : i + 4]) for i in range(max(len(words) - 3, bool(words)))
    ]
    hashes = [xxhash.xxh64_intdigest(shingle, 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def reference_connected_components(nodes, edges):
    components = {node: frozenset([node]) for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return components


def reference_similar_pairs(fingerprints, max_distance):
    return [
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if ((a ^ b) % 2**64).bit_count() <= max_distance
    ]


def test_near_duplicate_clusters_match_brute_force(spark, odd_corpus, any_size):
    doc_hashes = [(doc_id, reference_simhash(text)) for doc_id, text, *_ in DOCUMENTS]
    fingerprints = {simhash for _, simhash in doc_hashes}
    clusters = reference_connected_components(
        fingerprints, reference_similar_pairs(fingerprints, 4)
    )

    def get_canonical_id(simhash):
        return min(
            (k for k, v in doc_hashes if v in clusters[simhash] and k is not None),
            default=None,
        )

    expected = [
        (doc_id, f"{simhash:016x}", get_canonical_id(simhash))
        for doc_id, simhash in doc_hashes
    ]
    assert values(near_duplicates(spark, odd_corpus)) == sort_rows(expected)


@pytest.mark.parametrize(("distance", "tile_size"), [(4, 512), (4, 8), (1, 8), (6, 64)])
def test_spanning_edges_preserve_connectivity_in_skewed_buckets(
    spark, as_if_large, distance, tile_size
):
    rng = random.Random(distance)
    fingerprints = [rng.getrandbits(64) for _ in range(8)]
    while len(fingerprints) < 900:
        flipped_bits = rng.sample(range(64), distance + rng.randint(0, 1))
        fingerprints.append(
            rng.choice(fingerprints[: rng.choice([1, 900])])
            ^ sum(1 << bit for bit in flipped_bits)
        )
    signed = {value - 2**63 for value in fingerprints}
    df = spark.createDataFrame([(value,) for value in signed], "fingerprint long")
    edges = values(find_spanning_edges(df, distance, tile_size))
    assert reference_connected_components(
        signed, edges
    ) == reference_connected_components(
        signed, reference_similar_pairs(signed, distance)
    )


@pytest.mark.parametrize("shared", range(2, 9))
def test_every_set_of_shared_positions_contains_a_band(shared):
    bands = select_bands(shared)
    for positions in map(set, combinations(range(FINGERPRINT_BYTES), shared)):
        assert any(map(positions.issuperset, bands))
