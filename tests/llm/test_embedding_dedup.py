"""Test embedding near-duplicate detection against brute-force pairwise cosine similarity."""

import math

import numpy as np
import pytest
from pyspark.sql.functions import lit

from grossup.errors import DataError
from grossup.llm import jobs, vector_clusters
from grossup.llm.embedding_dedup import GraphIndex, near_duplicate_vectors
from grossup.llm.proximity_graph import (
    Edges,
    range_search,
    robust_prune,
    label_components,
)
from grossup.llm.vectors import directions
from tests.llm.corpus import collect_sorted, stored, table

SCHEMA = "vec_id long, embedding array<float>"


def sample_cluster(
    centre: np.ndarray, count: int, noise: float, rng: np.random.Generator
) -> np.ndarray:
    return centre / np.linalg.norm(centre) + noise * rng.standard_normal(
        (count, len(centre))
    ) / math.sqrt(len(centre))


def make_mixed_vectors(dim: int = 32) -> np.ndarray:
    """Generate singletons, pairs above and below the threshold, a chain, loose and tight clusters, and exact duplicates."""
    rng = np.random.default_rng(1)
    base = rng.standard_normal((900, dim))
    pairs = [
        sample_cluster(vector, 1, rng.uniform(0.2, 0.6), rng) for vector in base[:300]
    ]
    chain = np.pad(
        [[math.cos(0.4 * step), math.sin(0.4 * step)] for step in range(12)],
        [(0, 0), (0, dim - 2)],
    )
    clusters = [
        sample_cluster(base[400], 80, 0.33, rng),
        sample_cluster(base[401], 700, 0.08, rng),
        sample_cluster(base[401], 30, 0.45, rng),
    ]
    vectors = np.vstack(
        [base, *pairs, chain, *clusters, np.repeat(base[:2], 40, axis=0)]
    )
    return rng.permutation(vectors).astype(np.float32)


def brute_force_clusters(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    normalised = vectors.astype(float) / np.linalg.norm(
        vectors.astype(float), axis=1, keepdims=True
    )
    adjacency = normalised @ normalised.T >= 0.9
    labels = np.arange(len(normalised))
    while not np.array_equal(
        labels, new_labels := np.where(adjacency, labels, len(normalised)).min(axis=1)
    ):
        labels = new_labels
    return adjacency.sum(axis=1) - 1, labels


def found(spark, vectors: np.ndarray, **index) -> tuple[np.ndarray, np.ndarray, float]:
    result_df = near_duplicate_vectors(
        table(spark, SCHEMA, enumerate(vectors)), index=GraphIndex(**index)
    )
    rows = collect_sorted(result_df, "vec_id")
    assert all(row.kept == (row.vec_id == row.component_id) for row in rows)
    return (
        np.array([row.n_links for row in rows]),
        np.array([row.component_id for row in rows]),
        rows[0].recall,
    )


def assert_high_recall_no_false_positives(
    vectors: np.ndarray, degrees: np.ndarray, labels: np.ndarray
) -> None:
    true_degrees, true_labels = brute_force_clusters(vectors)
    assert (degrees <= true_degrees).all() and degrees.sum() % 2 == 0
    assert np.array_equal(true_labels[labels], true_labels)
    assert degrees.sum() >= 0.99 * true_degrees.sum()
    assert (degrees[true_degrees == 1] == 1).mean() >= 0.9
    assert (labels == true_labels).mean() >= 0.98


def test_edges_and_components_approximate_brute_force(spark):
    vectors = make_mixed_vectors()
    degrees, labels, recall = found(spark, vectors)
    assert_high_recall_no_false_positives(vectors, degrees, labels)
    assert recall >= 0.95


def test_deep_tree_and_oversized_cells_keep_recall_without_duplicate_edges(
    spark, at_scale, monkeypatch
):
    monkeypatch.setattr(vector_clusters, "BRANCHES", 5)
    monkeypatch.setattr(vector_clusters, "VECTORS_PER_GROUP", 300)
    vectors = make_mixed_vectors()
    degrees, labels, _ = found(spark, vectors, cell_size=100, shard_size=150, overlap=4)
    assert_high_recall_no_false_positives(vectors, degrees, labels)


def test_low_recall_retries_with_wider_index_or_raises(spark):
    vectors = make_mixed_vectors()
    low_recall_config = {
        "cell_size": 30,
        "overlap": 1,
        "min_recall": 0.97,
        "audited_nodes": 3000,
    }
    with pytest.raises(DataError, match="recall"):
        found(spark, vectors, attempts=1, **low_recall_config)
    degrees, _, recall = found(spark, vectors, **low_recall_config)
    true_degrees, _ = brute_force_clusters(vectors)
    degrees = degrees[true_degrees > 0]
    true_degrees = true_degrees[true_degrees > 0]
    assert recall >= 0.97
    assert np.average(
        degrees / true_degrees, weights=1 / (true_degrees + 1)
    ) == pytest.approx(recall, abs=0.005)


def test_job_matches_brute_force(spark, small_dir):
    true_degrees, true_labels = brute_force_clusters(
        np.array([row["embedding"] for row in stored(small_dir, "embeddings")])
    )
    rows = collect_sorted(jobs.embedding_duplicates(spark, small_dir), "vec_id")
    assert [(row.n_links, row.component_id) for row in rows] == [
        (degree, rows[label].vec_id) for degree, label in zip(true_degrees, true_labels)
    ]


def test_range_search_from_medoid_finds_neighbours_of_unindexed_queries():
    vectors = directions(make_mixed_vectors())
    indexed, queries = vectors[::2], vectors[1::2]
    edges = robust_prune(indexed, 12, 1.2)
    retrieved = range_search(
        indexed, edges, queries, np.full(len(queries), -1), 0.85, 8
    )
    similarities = queries @ indexed.T
    assert np.bincount(edges.source).max() <= 12
    assert not retrieved[similarities < 0.849].any()
    assert (
        np.mean(
            [
                hits[row >= 0.9].mean()
                for hits, row in zip(retrieved, similarities)
                if row.max() >= 0.9
            ]
        )
        >= 0.9
    )


def test_robust_prune_drops_edge_occluded_by_closer_neighbour():
    arc = directions(
        np.array([[math.cos(angle), math.sin(angle)] for angle in (0, 0.1, 0.2, -0.15)])
    )
    source, target = robust_prune(arc, 3, 1.2)
    assert target[source == 0].tolist() == [1, 3]


def test_labels_connected_components_of_shuffled_path_graph():
    path = np.random.default_rng(0).permutation(np.arange(1, 500))
    assert label_components(Edges(path[:-1], path[1:]), 501).tolist() == [
        0,
        *[1] * 499,
        500,
    ]


def test_handles_degenerate_vectors_ties_duplicates_and_column_name_collisions(spark):
    rows = [
        (5, [1.0, 0, 0, 0], 4, 3),
        (5, [1.0, 0, 0, 0], 4, 3),
        (None, [1e300, 0, 0, 0], 4, 3),
        (7, [1e-300], 4, 3),
        (3, [9.0, 3, 3, 1], 4, 3),
        (5, [0.0, 0, -1, 0], 0, 5),
        (9, [9.0, -3, -3, -1.000001], 0, 9),
        *(
            (10 + i, vector, 0, 10 + i)
            for i, vector in enumerate(2 * [None, [], [0.0, -0.0], [1.0, None]])
        ),
        *(
            (20 + i, [1.0, value], 0, 20 + i)
            for i, value in enumerate(2 * [math.nan, math.inf, -math.inf])
        ),
    ]
    colliding_cols = dict.fromkeys(
        ["node", "cells", "FOUND", "row_key", "vector", "id", "kept"], lit("theirs")
    )
    vectors_df = table(
        spark, "vec_id long, embedding array<double>, links long, root long", rows
    ).withColumns(colliding_cols)
    result = near_duplicate_vectors(vectors_df).collect()
    assert len(result) == len(rows)
    for row in result:
        assert (row.n_links, row.component_id, row.kept) == (
            row.links,
            row.root,
            row.vec_id == row.root,
        )
    assert {row[name] for row in result for name in list(colliding_cols)[:-1]} == {
        "theirs"
    }


def test_high_dimensional_vectors_are_compared_in_full_without_padding_others(spark):
    rng = np.random.default_rng(2)
    short_vectors = directions(rng.standard_normal((3000, 48)))
    tail = directions(rng.standard_normal((1, 500_000)))[0]
    # Three long vectors share a prefix, but one has a negated tail. The fourth is dominated by its prefix.
    long_vectors = [
        np.append(short_vectors[0], 2 * tail),
        np.append(short_vectors[0], 2.1 * tail[:-9]),
        np.append(short_vectors[0], -2 * tail),
    ]
    degrees, labels, recall = found(
        spark, [*short_vectors, *long_vectors, np.append(short_vectors[1], 0.1 * tail)]
    )
    assert {i: labels[i] for i in np.flatnonzero(degrees)} == {
        1: 1,
        3000: 3000,
        3001: 3000,
        3003: 1,
    }
    assert (degrees.max(), recall) == (1, 1.0)


@pytest.mark.parametrize("rows", [[], [(1, None)], [(1, [1.0]), (2, [-1.0])]])
def test_keeps_all_rows_when_there_are_no_duplicates(spark, rows):
    result = collect_sorted(
        near_duplicate_vectors(table(spark, SCHEMA, rows)), "vec_id"
    )
    assert [(row.vec_id, row.n_links, row.kept, row.recall) for row in result] == [
        (vec_id, 0, True, 1.0) for vec_id, _ in rows
    ]
