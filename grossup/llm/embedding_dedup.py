"""Find near-duplicate embeddings by range search over a flat proximity graph built with robust pruning.

Identical vectors are collapsed into one *node*. Nodes are clustered into overlapping cells, and a graph is built for
each shard of a cell. Each node's adjacency lists are merged across its shards, and the node then queries the merged
graph in each of its cells. Candidates are verified in double precision, and recall is estimated by brute force.

Tasks never emit the matching pairs. They only return each node's link count and one edge into its connected component.
"""

import logging
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_max,
    array_min,
    coalesce,
    col,
    lit,
    pmod,
    struct,
    when,
    xxhash64,
)

from grossup.errors import DataError, SettingsError
from grossup.llm.batches import to_list_array, map_batches
from grossup.llm.components import connected_components
from grossup.llm.documents import attach
from grossup.llm.hot_keys import skew_safe_join, with_group_aggregates
from grossup.llm.proximity_graph import (
    Edges,
    range_search,
    robust_prune,
    label_components,
)
from grossup.llm.vector_clusters import with_cells
from grossup.llm.vectors import Condensed, to_padded_matrix, is_finite
from grossup.operators.frames import aggregate, with_columns
from grossup.sources.scratch import materialise, releasing_scratch

log = logging.getLogger("grossup")

# An oversized cell's nodes are hash-partitioned into parts, each with its own graph, and its queries into blocks.
SHARD_KEYS = ("cell", "part", "block")

# The search also traverses vertices up to this far below the threshold, to find matches only reachable through them.
RANGE_SLACK = 0.05

AUDITED_ROWS_PER_STEP = 256

# Vectors are padded to the maximum length, capped at this multiple of the geometric mean length.
MAX_PADDING = 4


@dataclass(frozen=True)
class GraphIndex:
    """Parameters for graph construction, search and recall estimation. They only affect recall and cost."""

    # Target nodes per cell (by nearest cell), cells assigned to each node, and nodes per shard graph.
    cell_size: int = 512
    overlap: int = 2
    shard_size: int = 2048

    # Out-degree of a node within a shard, pruning factor, and beam width of the search.
    degree: int = 12
    alpha: float = 1.2
    beam: int = 8

    # Approximate sample size for the brute-force recall check. Below min_recall, overlap, degree and beam are doubled.
    audited_nodes: int = 1024
    min_recall: float = 0.95
    attempts: int = 5

    def widened(self) -> "GraphIndex":
        return replace(
            self, overlap=2 * self.overlap, degree=2 * self.degree, beam=2 * self.beam
        )


@releasing_scratch
def near_duplicate_vectors(
    rows: DataFrame, threshold: float = 0.9, index: GraphIndex = GraphIndex()
) -> DataFrame:
    """Add ``n_links``, ``component_id``, ``kept`` and estimated ``recall`` to rows with ``vec_id`` and ``embedding``.

    Two rows are linked when the search finds the pair and their cosine similarity is at least ``threshold``.
    ``component_id`` is the smallest id in the connected component, and rows with that id are kept. ``recall`` is the
    fraction of the sampled nodes' true links that were found. Raises ``DataError`` if no attempt reaches
    ``index.min_recall``.

    Vectors that are null, empty or all zero, or that contain a null or non-finite value, are never linked. Shorter
    vectors are treated as zero-padded, and a very long vector is compared in full without inflating the others.
    Identical vectors, detected by a 64-bit hash, are always linked, as are duplicate rows.
    A null id is never chosen to identify a component. Empty input gives empty output. Other columns pass through
    unless they share an output column's name.
    """
    if not 0 < threshold <= 1:
        raise SettingsError(
            f"the cosine threshold must be above 0 and at most 1, not {threshold}"
        )
    is_valid = is_finite("embedding") & (
        (array_max("embedding") > 0) | (array_min("embedding") < 0)
    )
    join_key = struct(
        col("vec_id").alias("id"), when(is_valid, xxhash64("embedding")).alias("node")
    )
    keyed = rows.filter(is_valid).selectExpr(
        "vec_id AS id", "xxhash64(embedding) AS node", "embedding AS vector"
    )

    for _ in range(index.attempts):
        nodes, links, recall = _search_and_audit(keyed, threshold, index)
        log.info("embedding links: recall %.4f with %s", recall, index)
        if recall >= index.min_recall:
            break
        index = index.widened()
    else:
        raise DataError(
            f"the recall is still below {index.min_recall} after {index.attempts} attempts"
        )

    def build_outputs(result: Column) -> dict[str, Column]:
        component_id = coalesce(result["component_id"], col("vec_id"))
        return {
            "n_links": coalesce(result["n_links"], lit(0)),
            "component_id": component_id,
            "kept": component_id.eqNullSafe(col("vec_id")),
            "recall": lit(recall),
        }

    duplicates = skew_safe_join(
        keyed.select("id", "node"),
        materialise(_build_duplicate_groups(nodes, links), "groups"),
        ["node"],
        "id",
    )
    results = duplicates.selectExpr(
        "struct(id, node) AS row_key", "n_links", "component_id"
    ).distinct()
    return attach(rows, results, build_outputs, join_key)


def _search_and_audit(
    keyed: DataFrame, threshold: float, index: GraphIndex
) -> tuple[DataFrame, DataFrame, float]:
    """Return the nodes, their partial ``links`` counts with an ``other`` node in the same component, and the recall."""
    padded_length = f"least(max(size(vector)), bigint(rint({MAX_PADDING} * exp(avg(ln(size(vector)))))))"
    width = keyed.selectExpr(f"coalesce({padded_length}, 1) + 1").first()[0]
    nodes = _assign_nodes_to_cells(keyed, width, threshold, index)
    cores = nodes.select("node", "copies", "core").dropna()
    cores = with_group_aggregates(
        cores, ["core"], "node", "members > 1", members="sum(copies)", other="min(node)"
    )
    shards = _build_shards(nodes, index.shard_size)
    shard_links = _search_shards(
        shards,
        _build_adjacency_lists(shards, width, index),
        width,
        threshold,
        index.beam,
    )
    links = materialise(
        shard_links.unionByName(
            cores.selectExpr("node", "members - copies AS links", "other")
        ),
        "links",
    )
    return (
        nodes,
        links,
        _estimate_recall(nodes, links, width, threshold, index.audited_nodes),
    )


@releasing_scratch
def _assign_nodes_to_cells(
    keyed: DataFrame, width: int, threshold: float, index: GraphIndex
) -> DataFrame:
    nodes = aggregate(
        keyed, ["node"], first_id="min(id)", copies="count(*)", vector="first(vector)"
    )
    nodes = materialise(nodes, "nodes")
    if num_nodes := nodes.count():
        return with_cells(
            nodes, num_nodes, width, threshold, index.cell_size, index.overlap
        )
    return with_columns(nodes, cells="array(0L)", core="bigint(NULL)")


@dataclass(frozen=True)
class Shards:
    """The ``parts`` and ``blocks`` counts per cell, and the nodes assigned to each shard as vertices or queries."""

    cells: DataFrame
    nodes: DataFrame


def _build_shards(nodes: DataFrame, shard_size: int) -> Shards:
    """Build one shard for each combination of query block and graph part within a cell.

    Nodes in a cell's largest core are not used as queries: links within the core are already known, and the rest are
    found from their other endpoint. This keeps the cost of a near-duplicate group linear rather than quadratic.
    """
    members = nodes.selectExpr(
        "node", "copies", "vector", "core", "cells", "explode(cells) AS cell"
    )
    cores = aggregate(
        members, ["cell", "core"], size="count(*)", core_size="count(core)"
    )
    cells = aggregate(
        cores,
        ["cell"],
        largest_core="max(struct(core_size, core)).core",
        parts=f"int(ceil(sum(size) / {shard_size}))",
        blocks=f"int(greatest(ceil((sum(size) - max(core_size)) / {shard_size}), 1))",
    )
    cells = materialise(cells, "cells")
    assigned = with_columns(
        skew_safe_join(members, cells, ["cell"], "node"),
        own_part="int(pmod(node, parts))",
        own_block="if(core = largest_core, -1, int(pmod(node, blocks)))",
    )
    vertex_shards = (
        "transform(sequence(0, blocks - 1), block -> struct(own_part AS part, block))"
    )
    query_shards = (
        "transform(sequence(0, parts - 1), part -> struct(part, own_block AS block))"
    )
    replicated = assigned.selectExpr(
        "*",
        f"inline(if(own_block < 0, {vertex_shards}, array_union({vertex_shards}, {query_shards})))",
    )
    role_flags = (
        "part = own_part AS is_vertex",
        "block = own_block AS is_query",
        "own_block < 0 AS never_asks",
    )
    # Repartition once so that graph construction and search reuse the same shuffle.
    return Shards(
        cells,
        replicated.selectExpr(
            *SHARD_KEYS, *members.columns[:-1], *role_flags
        ).repartition(*SHARD_KEYS),
    )


def _get_cell_matrix(shard: pa.Table) -> np.ndarray:
    return to_padded_matrix(
        shard["cells"], pc.max(pc.list_value_length(shard["cells"])).as_py(), padding=-1
    )


def _build_adjacency_lists(shards: Shards, width: int, index: GraphIndex) -> DataFrame:
    """Build each part's graph and replicate every edge to the shards of each cell that contains both endpoints.

    Neighbours are identified by the low 32 bits of their hash. A collision can only add an edge, which is harmless
    because edges only guide the search.
    """

    def build_graph(shard: pa.Table) -> pa.Table:
        vertices = shard.filter(
            pc.field("is_vertex") & (pc.field("block") == 0)
        ).sort_by("node")
        if vertices.num_rows < 2:
            return pa.table({})
        node_ids = vertices["node"].to_numpy()
        cells = _get_cell_matrix(vertices)
        source, target = robust_prune(
            Condensed.of(vertices["vector"], width).directions(),
            index.degree,
            index.alpha,
        )
        tables = []
        for cell in cells.T:
            in_same_cell = (cells[target] == cell[source, None]).any(axis=1) & (
                cell[source] >= 0
            )
            unique_sources, degrees = np.unique(
                source[in_same_cell], return_counts=True
            )
            neighbours = to_list_array(
                node_ids[target[in_same_cell]].astype(np.int32), degrees
            )
            tables.append(
                pa.table(
                    {
                        "cell": cell[unique_sources],
                        "node": node_ids[unique_sources],
                        "neighbours": neighbours,
                    }
                )
            )
        return pa.concat_tables(tables)

    adjacency_lists = shards.nodes.groupBy(*SHARD_KEYS).applyInArrow(
        build_graph, "cell long, node long, neighbours array<int>"
    )
    return skew_safe_join(adjacency_lists, shards.cells, ["cell"], "node").selectExpr(
        "cell",
        "int(pmod(node, parts)) AS part",
        "explode(sequence(0, blocks - 1)) AS block",
        "node",
        "neighbours",
    )


def _search_shards(
    shards: Shards,
    adjacency_lists: DataFrame,
    width: int,
    threshold: float,
    beam_width: int,
) -> DataFrame:
    def search_shard(shard: pa.Table, shard_adjacency: pa.Table) -> pa.Table:
        shard = shard.sort_by("node")
        is_vertex = shard["is_vertex"].to_numpy()
        is_query = shard["is_query"].to_numpy()
        if not (is_vertex.any() and is_query.any()):
            return pa.table({})
        node_ids = shard["node"].to_numpy()
        copies = shard["copies"].to_numpy()
        vectors = Condensed.of(shard["vector"], width)
        unit_vectors = vectors.directions()
        vertex_index = np.where(is_vertex, np.cumsum(is_vertex) - 1, -1)
        edges = _build_local_edges(node_ids[is_vertex], shard_adjacency)
        min_similarity = threshold - RANGE_SLACK
        candidates = range_search(
            unit_vectors[is_vertex],
            edges,
            unit_vectors[is_query],
            vertex_index[is_query],
            min_similarity,
            beam_width,
        )

        query, vertex = np.nonzero(candidates)
        pairs = _deduplicate_shard_pairs(
            shard,
            Edges(np.flatnonzero(is_query)[query], np.flatnonzero(is_vertex)[vertex]),
        )
        source, target = pairs = _verify_pairs(pairs, vectors, threshold)
        link_counts = np.bincount(source, copies[target], len(node_ids)) + np.bincount(
            target, copies[source], len(node_ids)
        )
        local_roots = node_ids[label_components(pairs, len(node_ids))]
        return pa.table(
            {
                "node": node_ids,
                "links": link_counts.astype(np.int64),
                "other": local_roots,
            }
        ).filter(link_counts > 0)

    cogrouped = shards.nodes.groupBy(*SHARD_KEYS).cogroup(
        adjacency_lists.groupBy(*SHARD_KEYS)
    )
    return cogrouped.applyInArrow(search_shard, "node long, links long, other long")


def _build_local_edges(vertices: np.ndarray, adjacency_lists: pa.Table) -> Edges:
    source = np.searchsorted(vertices, adjacency_lists["node"].to_numpy())[
        pc.list_parent_indices(adjacency_lists["neighbours"])
    ]
    target = pc.index_in(
        pc.list_flatten(adjacency_lists["neighbours"]),
        pa.array(vertices.astype(np.int32)),
    )
    return Edges(
        source[target.is_valid().to_numpy()],
        target.drop_null().to_numpy().astype(np.int64),
    )


def _deduplicate_shard_pairs(shard: pa.Table, pairs: Edges) -> Edges:
    """Keep each pair once, from its smaller query node in the first cell containing both. Drop pairs within a core."""
    core = shard["core"].fill_null(-1).to_numpy()
    cells = _get_cell_matrix(shard)
    query, vertex = pairs
    keep_mask = (query < vertex) | shard["never_asks"].to_numpy()[vertex]
    keep_mask &= (core[query] != core[vertex]) | (core[query] < 0)
    for cell in cells.T:
        is_earlier = (cell >= 0) & (cell < shard["cell"][0].as_py())
        for other_cell in cells.T:
            keep_mask &= ~(is_earlier[query] & (cell[query] == other_cell[vertex]))
    return Edges(query[keep_mask], vertex[keep_mask])


def _verify_pairs(pairs: Edges, vectors: Condensed, threshold: float) -> Edges:
    (sources, row), (targets, column) = (
        np.unique(endpoints, return_inverse=True) for endpoints in pairs
    )
    is_linked = vectors.take(sources).linked(vectors.take(targets), threshold)[
        row, column
    ]
    return Edges(pairs.source[is_linked], pairs.target[is_linked])


def _estimate_recall(
    nodes: DataFrame, links: DataFrame, width: int, threshold: float, sample_size: int
) -> float:
    """Estimate recall on a sample of nodes, as the minimum of the per-link, per-node and per-group averages.

    The per-group average down-weights nodes with many links, so a large duplicate group cannot mask missed isolated pairs.
    """
    is_sampled = pmod("node", max(nodes.count(), 1)) < sample_size
    sample = (
        nodes.filter(is_sampled)
        .select("node", "vector")
        .limit(2 * sample_size)
        .toArrow()
    )
    sc = nodes.sparkSession.sparkContext
    sample_broadcast = sc.broadcast(
        (sample["node"].to_numpy(), Condensed.of(sample["vector"], width))
    )

    def count_links(node_ids: pa.Array, copies: pa.Array, vectors: pa.Array) -> tuple:
        probe_ids, probe_vectors = sample_broadcast.value
        totals = np.zeros(len(probe_ids), np.int64)
        for start in range(0, len(node_ids), AUDITED_ROWS_PER_STEP):
            chunk = slice(start, start + AUDITED_ROWS_PER_STEP)
            probe, row = np.nonzero(
                probe_vectors.linked(Condensed.of(vectors[chunk], width), threshold)
            )
            np.add.at(
                totals,
                probe,
                copies[chunk].to_numpy()[row]
                * (probe_ids[probe] != node_ids[chunk].to_numpy()[row]),
            )
        return probe_ids[totals > 0], totals[totals > 0]

    exact_counts = map_batches(
        nodes.select("node", "copies", "vector"), count_links, "node long, exact long"
    )
    combined = exact_counts.unionByName(
        links.filter(is_sampled).drop("other"), allowMissingColumns=True
    )
    link_counts = aggregate(
        combined, ["node"], exact="sum(exact)", found="coalesce(sum(links), 0)"
    ).filter("exact > 0")
    recall_exprs = (
        f"sum(found / exact * {weight}) / sum({weight})"
        for weight in ("exact", "1", "1 / (exact + 1)")
    )
    return link_counts.selectExpr(f"least({', '.join(recall_exprs)}, 1D)").first()[0]


def _build_duplicate_groups(nodes: DataFrame, links: DataFrame) -> DataFrame:
    """Return ``n_links`` and ``component_id`` for each node that has links or exact duplicates."""
    combined = links.drop("other").unionByName(
        connected_components(links), allowMissingColumns=True
    )
    node_stats = aggregate(combined, ["node"], links="sum(links)", root="min(root)")
    linked_nodes = (
        nodes.select("node", "first_id", "copies")
        .join(node_stats, "node", "left")
        .filter("links > 0 OR copies > 1")
    )
    with_root = with_columns(
        linked_nodes,
        n_links="coalesce(links, 0) + copies - 1",
        root="coalesce(root, node)",
    )
    components = with_group_aggregates(
        materialise(with_root, "rooted"), ["root"], "node", component_id="min(first_id)"
    )
    return components.select("node", "n_links", "component_id")
