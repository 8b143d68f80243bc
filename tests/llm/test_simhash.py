"""SimHash fingerprints and near-duplicate clusters match a brute-force reference."""

import random
from collections import Counter
from itertools import combinations

import pytest
import xxhash

from tests.llm.documents import (
    ascii_lower,
    documents,
    edge_case_rows,
    generate_text,
    split_words,
    write_corpus,
)
from tests.support import create_df, collect_sorted_rows
from wardstar.llm import queries
from wardstar.llm.simhash import drop_near_duplicates, find_edges_within_distance


def reference_fingerprint(text: str | None) -> int:
    words = split_words(ascii_lower(text))
    shingles = [
        " ".join(words[i : i + 3]) for i in range(max(len(words) - 2, 1)) if words
    ]
    hashes = [
        xxhash.xxh64(shingle.encode(), seed=42).intdigest() for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def reference_components(nodes: set[int], edges) -> dict[int, frozenset]:
    components = {node: frozenset([node]) for node in nodes}
    for a, b in edges:
        components.update(
            dict.fromkeys(components[a] | components[b], components[a] | components[b])
        )
    return components


def pairs_within_distance(
    fingerprints: set[int], max_distance: int
) -> set[tuple[int, int]]:
    pairs = combinations(sorted(fingerprints), 2)
    return {(a, b) for a, b in pairs if ((a ^ b) % 2**64).bit_count() <= max_distance}


@pytest.mark.parametrize("distance", [0, 1, 2, 3, 4])
def test_edges_yield_same_connected_components_as_brute_force(spread_out, distance):
    rng = random.Random(distance)
    fingerprints = [0, -1, -(2**63), *(rng.getrandbits(63) for _ in range(5))]
    for _ in range(80):
        flip_mask = sum(1 << bit for bit in rng.sample(range(63), rng.randint(1, 6)))
        fingerprints.append(rng.choice(fingerprints) ^ flip_mask)
    fingerprints = set(fingerprints)
    df = create_df(spread_out, "fingerprint long", [(fp,) for fp in fingerprints])
    edges = collect_sorted_rows(find_edges_within_distance(df, distance))
    expected = pairs_within_distance(fingerprints, distance)
    assert len(set(edges)) == len(edges) and set(edges) <= expected
    assert reference_components(fingerprints, edges) == reference_components(
        fingerprints, expected
    )


def test_query_matches_brute_force(spread_out, tmp_path):
    rng = random.Random(0)
    edited_words = generate_text(0, 1_500).split()
    rows = [*((i, generate_text(1, 80)) for i in range(500, 560)), *edge_case_rows(600)]
    for i in rng.sample(range(100), 100):
        edited_words[rng.randrange(len(edited_words))] = f"Edit{i}"
        rows += [(i, " ".join(edited_words)), (i + 100, generate_text(i + 2, 40))]
    actual = collect_sorted_rows(
        queries.near_duplicates(spread_out, write_corpus(tmp_path, rows))
    )

    doc_fingerprints = [(doc_id, reference_fingerprint(text)) for doc_id, text in rows]
    fingerprints = {fp for _, fp in doc_fingerprints}
    components = reference_components(
        fingerprints, pairs_within_distance(fingerprints, 2)
    )
    assert max(map(len, components.values())) > 3

    def get_min_doc_id(fp: int) -> int | None:
        ids = (
            doc_id
            for doc_id, other_fp in doc_fingerprints
            if other_fp in components[fp]
        )
        return min((doc_id for doc_id in ids if doc_id is not None), default=None)

    expected = [
        (doc_id, f"{fp:016x}", get_min_doc_id(fp)) for doc_id, fp in doc_fingerprints
    ]
    assert Counter(actual) == Counter(expected)


def test_keeps_exactly_one_row_per_cluster(spark):
    text = generate_text(1, 50)
    other_text = generate_text(2, 50)
    expected = [(3, text), (3, other_text), (5, None), (None, "without id")]
    duplicates = [
        (None, text),
        (3, text),
        (4, text.upper()),
        (6, ""),
        (None, "without id"),
    ]
    deduplicated_df = drop_near_duplicates(documents(spark, duplicates + expected))
    assert collect_sorted_rows(deduplicated_df) == collect_sorted_rows(
        documents(spark, expected)
    )


def test_empty_corpus(spark, tmp_path):
    assert queries.near_duplicates(spark, write_corpus(tmp_path, [])).count() == 0
