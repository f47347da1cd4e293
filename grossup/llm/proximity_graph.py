"""Build and search a flat proximity graph over one shard of unit vectors (Subramanya et al., 2019).

Vertex ids are row indices. Pruning is vectorised over the whole shard, and search over chunks of queries.
"""

from typing import NamedTuple

import numpy as np

from grossup.llm.batches import sizes_to_offsets

# A query in a dense cluster traverses all of the cluster's edges, so limit how many queries run at once.
QUERIES_PER_CHUNK = 256


class Edges(NamedTuple):
    source: np.ndarray
    target: np.ndarray


def robust_prune(vectors: np.ndarray, max_degree: int, alpha: float) -> Edges:
    """Select up to ``max_degree`` edges per vertex, pruning candidates ``alpha`` times closer to a selected neighbour.

    Candidates are the nearest neighbours plus geometrically spaced ranks beyond them. The first pass uses an
    ``alpha`` of 1, so edges leaving a dense cluster are selected before intra-cluster edges fill the list.
    """
    n_vertices = len(vectors)
    sq_distances = 2 - 2 * (vectors @ vectors.T)
    np.fill_diagonal(sq_distances, -1)
    ranks = np.union1d(
        np.arange(1, max_degree),
        np.geomspace(max_degree, max(n_vertices, max_degree), 2 * max_degree).astype(
            int
        ),
    )
    candidates = np.argsort(sq_distances, axis=1)[:, ranks[ranks < n_vertices]]
    dist_to_vertex = np.take_along_axis(sq_distances, candidates, axis=1)

    dist_to_selected = np.full_like(dist_to_vertex, np.inf)
    selected = np.zeros(candidates.shape, bool)
    free_slots = np.full(n_vertices, max_degree)
    for alpha_sq in (1, alpha**2):
        for col in range(candidates.shape[1]):
            rows = np.flatnonzero(
                (alpha_sq * dist_to_selected[:, col] > dist_to_vertex[:, col])
                & ~selected[:, col]
                & (free_slots > 0)
            )
            selected[rows, col] = True
            free_slots[rows] -= 1
            dist_to_new = sq_distances[
                candidates[rows, col, None], candidates[rows, col:]
            ]
            dist_to_selected[rows, col:] = np.minimum(
                dist_to_selected[rows, col:], dist_to_new
            )
    return Edges(np.nonzero(selected)[0], candidates[selected])


def range_search(
    vectors: np.ndarray,
    edges: Edges,
    queries: np.ndarray,
    query_vertices: np.ndarray,
    min_similarity: float,
    beam_width: int,
) -> np.ndarray:
    """Return a query-by-vertex mask of the visited vertices with a similarity of at least ``min_similarity``.

    A greedy beam search from the medoid keeps the top ``beam_width`` vertices, which are then expanded until no
    more in-range vertices are found. Expansion also starts from each query's own vertex in ``query_vertices``,
    where -1 means the query is not in this shard.
    """
    medoid = int(np.argmax(vectors @ vectors.sum(axis=0)))
    offsets, neighbours = _build_adjacency(edges, len(vectors))
    out_neighbours = np.full((len(vectors), max(np.diff(offsets).max(), 1)), medoid)
    out_neighbours[np.arange(out_neighbours.shape[1]) < np.diff(offsets)[:, None]] = (
        neighbours
    )
    # Range expansion treats edges as undirected, since pruning can leave a vertex with no incoming edges.
    undirected = _build_adjacency(
        Edges(np.concatenate(edges), np.concatenate(edges[::-1])), len(vectors)
    )

    def search_chunk(start: int) -> np.ndarray:
        chunk = queries[start : start + QUERIES_PER_CHUNK]
        chunk_vertices = query_vertices[start : start + QUERIES_PER_CHUNK]
        beam = _descend(vectors, out_neighbours, medoid, chunk, beam_width)
        return _expand_within_range(
            vectors,
            undirected,
            chunk,
            np.column_stack(
                [beam, np.where(chunk_vertices < 0, medoid, chunk_vertices)]
            ),
            min_similarity,
        )

    return np.vstack(
        [search_chunk(start) for start in range(0, len(queries), QUERIES_PER_CHUNK)]
    )


def label_components(edges: Edges, n_vertices: int) -> np.ndarray:
    """Label each vertex with the smallest vertex id in its connected component."""
    labels = np.arange(n_vertices)
    while len(edges.source):
        np.minimum.at(labels, np.maximum(*edges), np.minimum(*edges))
        while not np.array_equal(labels, labels[labels]):
            labels = labels[labels]
        source = labels[edges.source]
        target = labels[edges.target]
        edges = Edges(source[source != target], target[source != target])
    return labels


def _build_adjacency(edges: Edges, n_vertices: int) -> tuple[np.ndarray, np.ndarray]:
    """Return deduplicated adjacency lists in CSR format, as (offsets, neighbours)."""
    edge_keys = np.sort(edges.source * n_vertices + edges.target)
    source, target = np.divmod(
        edge_keys[np.diff(edge_keys, prepend=-1) > 0], n_vertices
    )
    return sizes_to_offsets(np.bincount(source, minlength=n_vertices)), target


def _descend(
    vectors: np.ndarray,
    out_neighbours: np.ndarray,
    medoid: int,
    queries: np.ndarray,
    beam_width: int,
) -> np.ndarray:
    """Run a beam search, expanding each query's best unexpanded vertex until its top ``beam_width`` are expanded."""
    beam = np.full((len(queries), beam_width), medoid)
    scores = np.full((len(queries), beam_width), -np.inf, np.float32)
    scores[:, 0] = queries @ vectors[medoid]
    unexpanded = np.isfinite(scores)
    visited = np.zeros((len(queries), len(vectors)), bool)
    visited[:, medoid] = True
    while len(active := np.flatnonzero(unexpanded.any(axis=1))):
        best_idx = np.where(unexpanded[active], scores[active], -np.inf).argmax(axis=1)
        unexpanded[active, best_idx] = False
        neighbours = out_neighbours[beam[active, best_idx]]
        is_new = ~visited[active[:, None], neighbours]
        visited[active[:, None], neighbours] = True
        similarity = np.where(
            is_new, (vectors[neighbours] @ queries[active, :, None])[:, :, 0], -np.inf
        )
        top_k = np.argsort(-np.hstack([scores[active], similarity]), axis=1)[
            :, :beam_width
        ]
        for state, new_values in (
            (beam, neighbours),
            (scores, similarity),
            (unexpanded, is_new),
        ):
            state[active] = np.take_along_axis(
                np.hstack([state[active], new_values]), top_k, axis=1
            )
    return beam


def _expand_within_range(
    vectors: np.ndarray,
    adjacency: tuple,
    queries: np.ndarray,
    seeds: np.ndarray,
    min_similarity: float,
) -> np.ndarray:
    """Run a breadth-first search from ``seeds``, expanding only vertices that meet ``min_similarity``."""
    offsets, neighbours = adjacency
    matches, visited = np.zeros((2, len(queries) * len(vectors)), bool)
    frontier = (np.arange(len(queries))[:, None] * len(vectors) + seeds).ravel()
    while len(frontier := np.sort(frontier[~visited[frontier]])):
        frontier = frontier[np.diff(frontier, prepend=-1) > 0]
        query_idx, vertex_idx = np.divmod(frontier, len(vectors))
        in_range = (
            _compute_pair_similarities(queries, query_idx, vectors, vertex_idx)
            >= min_similarity
        )
        visited[frontier], matches[frontier] = True, in_range
        starts = offsets[vertex_idx[in_range]]
        degrees = np.diff(offsets)[vertex_idx[in_range]]
        edge_idx = np.arange(degrees.sum()) + np.repeat(
            starts - sizes_to_offsets(degrees)[:-1], degrees
        )
        frontier = (
            np.repeat(query_idx[in_range], degrees) * len(vectors)
            + neighbours[edge_idx]
        )
    return matches.reshape(len(queries), len(vectors))


def _compute_pair_similarities(
    queries: np.ndarray,
    query_idx: np.ndarray,
    vectors: np.ndarray,
    vertex_idx: np.ndarray,
) -> np.ndarray:
    """Compute the similarity of each (query, vertex) pair, in batches no larger than the shard to bound memory."""
    batches = (
        slice(start, start + len(vectors))
        for start in range(0, len(query_idx), len(vectors))
    )
    return np.concatenate(
        [
            np.einsum("ij,ij->i", queries[query_idx[batch]], vectors[vertex_idx[batch]])
            for batch in batches
        ]
    )
