"""Tests for SimHash fingerprints, the byte index and near-duplicate clustering."""

import random
import re
from itertools import combinations

import pytest
import xxhash

from shelftally.llm import queries
from shelftally.llm.byte_index import key_positions, find_spanning_edges
from shelftally.llm.near_duplicates import drop_near_duplicates, near_duplicate_classes
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, prose, split_on_whitespace
from tests.support import make_df, collect_sorted_rows


def plain_fingerprint(text):
    words = split_on_whitespace(
        re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    )
    shingles = [
        " ".join(words[i : i + 3]) for i in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return sum(
        1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes)
    )


def reference_components(nodes, edges):
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            components[a] |= components[b]
            components.update(dict.fromkeys(components[b], components[a]))
    return {node: min(members) for node, members in components.items()}


def reference_clusters(fingerprints, max_distance=3):
    pairs = combinations(fingerprints, 2)
    edges = [
        (a, b)
        for a, b in pairs
        if ((fingerprints[a] ^ fingerprints[b]) % 2**64).bit_count() <= max_distance
    ]
    return reference_components(fingerprints, edges)


@pytest.mark.parametrize("min_shared", range(1, 9))
def test_every_set_of_shared_positions_contains_an_index_key(min_shared):
    keys = key_positions(min_shared)
    assert all(
        any(set(k) <= set(s) for k in keys) for s in combinations(range(8), min_shared)
    )


@pytest.mark.parametrize(("distance", "lane_size"), [(3, 512), (3, 16), (5, 64)])
def test_spanning_edges_preserve_connected_components(spark, distance, lane_size):
    rng, fingerprints = random.Random(distance), set()
    for _ in range(60):
        value = rng.getrandbits(64)
        for _ in range(6):
            mutated_bytes = rng.sample(
                range(8), rng.choice([distance, distance, distance + 1])
            )
            value ^= sum(1 << 8 * byte + rng.randrange(8) for byte in mutated_bytes)
            fingerprints.add(value - 2**63)
    fingerprints |= {rng.getrandbits(22) for _ in range(300)}
    fingerprints_df = make_df(
        spark, [(value,) for value in fingerprints], "fingerprint long"
    )
    edges = collect_sorted_rows(
        find_spanning_edges(fingerprints_df, distance, lane_size)
    )
    assert reference_components(fingerprints, edges) == reference_clusters(
        {fp: fp for fp in fingerprints}, distance
    )


def test_edge_case_and_edited_text_clusters_match_brute_force(spark):
    base_text = prose(1, 1500)
    texts = [
        *EDGE_CASE_TEXTS,
        "ONE",
        base_text.upper(),
        *(f"{base_text} edit{i}" for i in range(30)),
    ]
    texts.append(prose(2, 30_000))
    fingerprints = dict(enumerate(map(plain_fingerprint, texts)))
    clusters = reference_clusters(fingerprints)
    actual = collect_sorted_rows(near_duplicate_classes(documents(spark, texts)))
    assert [(i, fp % 2**64, c) for i, fp, c in actual] == [
        (i, fingerprints[i], clusters[i]) for i in fingerprints
    ]


def test_sample_clusters_match_brute_force(spark, sample_dir, sample_texts):
    fingerprints = {
        doc_id: plain_fingerprint(text) for doc_id, text in sample_texts.items()
    }
    clusters = reference_clusters(fingerprints)
    expected = [
        (i, f"{fingerprints[i]:016x}", clusters[i]) for i in sorted(fingerprints)
    ]
    assert (
        collect_sorted_rows(queries.simhash_near_duplicates(spark, sample_dir))
        == expected
    )


def test_keeps_exactly_one_row_per_cluster(spark):
    a, b, c, d = map(prose, range(4))
    rows = [
        (5, a, "en"),
        (5, a, "en"),
        (5, a, "de"),
        (9, a),
        (None, a),
        (None, b),
        (5, c),
    ]
    rows += [(7, d), (7, d.upper())]
    deduplicated_rows = collect_sorted_rows(
        drop_near_duplicates(documents(spark, rows)), "doc_id", "text", "lang"
    )
    assert len(deduplicated_rows) == 4
    assert {(i, text.lower(), lang) for i, text, lang in deduplicated_rows} == {
        (5, a, "de"),
        (None, b, None),
        (5, c, None),
        (7, d, None),
    }
