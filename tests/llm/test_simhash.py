"""Tests for SimHash, the Gray-order index and connected components against brute force."""

import random
import re
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
import xxhash

from rosterlake.llm import queries
from rosterlake.llm.gray_index import GrayIndex, gray_rank
from rosterlake.llm.simhash import (
    drop_near_duplicates,
    find_near_duplicates,
    find_spanning_edges,
)
from tests.builders import columns, count_values
from tests.llm.texts import EDGE_CASE_ROWS, make_documents_df, prose, read_rows


def reference_simhash(text: str | None) -> int:
    words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
    shingles = [words[n : n + 4] for n in range(max(len(words) - 3, bool(words)))]
    hashes = [xxhash.xxh64_intdigest(b" ".join(shingle), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def brute_force_pairs(hashes, radius: int) -> list[tuple[int, int]]:
    return [(a, b) for a, b in combinations(hashes, 2) if (a ^ b).bit_count() <= radius]


def find_components(nodes, edges) -> dict[int, frozenset]:
    components = {node: frozenset([node]) for node in nodes}
    for a, b in edges:
        if b not in components[a]:
            merged = components[a] | components[b]
            components |= dict.fromkeys(merged, merged)
    return components


def expected_rows(rows: list[tuple]) -> Counter:
    hashes = [reference_simhash(text) for _, text in rows]
    components = find_components(hashes, brute_force_pairs(set(hashes), 4))

    def get_component_id(simhash: int) -> int | None:
        ids = (
            i
            for (i, _), other in zip(rows, hashes)
            if other in components[simhash] and i is not None
        )
        return min(ids, default=None)

    return Counter(
        (i, f"{simhash:016x}", get_component_id(simhash))
        for (i, _), simhash in zip(rows, hashes)
    )


def make_clustered_hashes(count: int) -> list[int]:
    """Generate a mix of random hashes, chains of near-duplicates and one dense cluster."""
    rng = random.Random(count)
    hashes = [0, 2**64 - 1]
    while len(hashes) < count:
        base_hash = rng.choice([rng.getrandbits(64), rng.choice(hashes), hashes[1]])
        hashes.append(
            base_hash
            ^ sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 6)))
        )
    return list(set(hashes[:count]))


def test_neighbours_in_gray_order_differ_in_one_bit():
    hashes = np.arange(256, dtype=np.uint64) << np.uint64(56)
    sorted_hashes = hashes[np.argsort(gray_rank(hashes))]
    assert set(np.bitwise_count(sorted_hashes[1:] ^ sorted_hashes[:-1])) == {1}


@pytest.mark.parametrize("count, radius", [(1, 4), (2, 64), (5, 0), (300, 4), (900, 9)])
def test_index_finds_all_pairs_within_radius(count, radius):
    hashes = np.array(make_clustered_hashes(count), np.uint64)
    hashes = hashes[np.argsort(gray_rank(hashes))]
    starts = np.arange(len(hashes)) + 1
    ends = np.full(len(hashes), len(hashes))
    batches = GrayIndex(hashes).neighbours(radius, starts, ends)
    actual = [
        pair for a, b in batches for pair in zip(hashes[a].tolist(), hashes[b].tolist())
    ]
    assert sorted(actual) == sorted(brute_force_pairs(hashes.tolist(), radius))


@pytest.mark.parametrize(
    "distance, bucket_rows", [(4, 20_000), (4, 25), (2, 40), (7, 8)]
)
def test_bucket_splitting_preserves_connected_components(spark, distance, bucket_rows):
    hashes = make_clustered_hashes(700)
    signed_hashes_df = columns(
        spark, fingerprint=np.array(hashes, np.uint64).view(np.int64)
    )
    edges = (
        find_spanning_edges(signed_hashes_df, distance, bucket_rows)
        .distinct()
        .collect()
    )
    actual = find_components(hashes, [(a % 2**64, b % 2**64) for a, b in edges])
    assert actual == find_components(hashes, brute_force_pairs(hashes, distance))


def test_dense_cluster_has_bounded_edge_count(spark):
    hashes = [1 << a | 1 << b for a, b in combinations(range(40), 2)]
    assert find_spanning_edges(columns(spark, fingerprint=hashes)).count() < 5 * len(
        hashes
    )


def test_handles_edge_case_rows(spark):
    near_duplicates = [(20 + n, f"{prose(8, 2000)} ending {n}") for n in range(4)]
    rows = [
        *EDGE_CASE_ROWS,
        *near_duplicates,
        (30, prose(2).upper().replace(" ", "\t ")),
        (31, "ONE"),
    ]
    docs_df = make_documents_df(spark, rows)
    actual = find_near_duplicates(docs_df).collect()
    assert Counter(tuple(row[:3]) for row in actual) == expected_rows(rows)
    assert {row.component_id for row in actual if row.doc_id in range(20, 24)} == {20}

    component_ids = {row.component_id for row in actual}
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.dtypes == docs_df.dtypes
    assert count_values(deduplicated_df, "doc_id") == Counter([*component_ids, 7])


def test_handles_empty_input(spark):
    assert find_near_duplicates(make_documents_df(spark, [])).collect() == []


def test_sample_matches_brute_force(spark, sample_dir):
    actual = count_values(queries.near_copies(spark, sample_dir).drop("kept"))
    assert actual == expected_rows(read_rows(sample_dir))
