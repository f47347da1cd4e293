import random
from itertools import combinations

import pytest
import xxhash

from grossup.llm import jobs
from grossup.llm.components import connected_components
from grossup.llm.simhash import (
    find_near_duplicate_edges,
    fingerprint,
    near_duplicate_groups,
    pivot_distances,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    collect_sorted,
    random_text,
    stored,
    table,
)


def reference_fingerprint(text: str | None) -> int:
    words = (text or "").encode().lower().split()
    shingles = (
        [words[i : i + 3] for i in range(max(len(words) - 2, 1))] if words else []
    )
    hashes = [
        xxhash.xxh64_intdigest(b" ".join(shingle), seed=42) for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def reference_connected_components(nodes, edges) -> dict:
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components |= dict.fromkeys(merged, merged)
    return {node: min(component) for node, component in components.items()}


def hamming_distance(left: int, right: int) -> int:
    return ((left ^ right) % 2**64).bit_count()


@pytest.mark.parametrize("text", [*EDGE_CASE_TEXTS[1:], "four words tie votes"])
def test_fingerprint_is_bitwise_majority_of_shingle_hashes(text):
    assert fingerprint(text.encode(), 3) % 2**64 == reference_fingerprint(text)


def test_job_matches_all_pairs_comparison(spark, small_dir):
    fingerprints = {
        doc["doc_id"]: reference_fingerprint(doc["text"]) for doc in stored(small_dir)
    }
    roots = reference_connected_components(
        fingerprints,
        (
            ids
            for ids in combinations(fingerprints, 2)
            if hamming_distance(*map(fingerprints.get, ids)) <= 2
        ),
    )
    expected = [
        (doc_id, f"{value:016x}", roots[doc_id])
        for doc_id, value in fingerprints.items()
    ]
    assert collect_sorted(jobs.near_duplicates(spark, small_dir)) == expected


@pytest.mark.parametrize(
    "max_distance, crowded_cell", [(2, 16), (2, 1), (1, 3), (3, 40)]
)
def test_edges_give_same_components_as_all_pairs_comparison(
    spark, max_distance, crowded_cell
):
    rng = random.Random(max_distance)
    fingerprints = set()
    for cluster_size in (150, 20, 8, 4, 4, 2, 2, 2):
        centre = rng.getrandbits(64)
        fingerprints |= {
            centre ^ sum(1 << bit for bit in rng.sample(range(64), rng.randint(0, 4)))
            for _ in range(cluster_size)
        }
    signed_fingerprints = [value - 2**64 * (value >> 63) for value in fingerprints]
    fingerprints_df = table(
        spark, "fingerprint long", zip(signed_fingerprints)
    ).withColumn("distances", pivot_distances("fingerprint"))

    edges = find_near_duplicate_edges(
        fingerprints_df, max_distance, crowded_cell
    ).collect()
    close_pairs = [
        pair
        for pair in combinations(signed_fingerprints, 2)
        if hamming_distance(*pair) <= max_distance
    ]
    assert all(hamming_distance(*edge) <= max_distance for edge in edges)
    assert reference_connected_components(
        signed_fingerprints, edges
    ) == reference_connected_components(signed_fingerprints, close_pairs)


def test_connected_components_of_shuffled_chain_and_star_graphs(spark):
    chain = random.Random(0).sample(range(-20, 20), 40)
    edges = [
        *zip(chain, chain[1:]),
        *((500, leaf) for leaf in range(100, 400)),
        (900, 900),
    ]
    roots = dict(
        connected_components(table(spark, "node long, other long", edges)).collect()
    )
    assert roots == dict.fromkeys(range(-19, 20), -20) | dict.fromkeys(
        [*range(101, 400), 500], 100
    )


def test_smallest_id_represents_near_duplicate_and_blank_text_groups(spark):
    long_text = random_text(3000, 1)
    texts = [
        random_text(50, 2),
        long_text,
        None,
        long_text + " more",
        " ",
        long_text.upper(),
    ]
    rows = collect_sorted(near_duplicate_groups(documents(spark, texts)))
    assert [row.component_id for row in rows] == [0, 1, 2, 1, 2, 1]
    assert [row.doc_id for row in rows if row.is_representative] == [0, 1, 2]
