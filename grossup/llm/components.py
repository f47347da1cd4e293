"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014)."""

from pyspark.sql import DataFrame

from grossup.llm.hot_keys import skew_safe_join
from grossup.operators.frames import aggregate
from grossup.sources.scratch import materialise, releasing_scratch


@releasing_scratch
def connected_components(links: DataFrame) -> DataFrame:
    """Given edges between ``node`` and ``other``, map each ``node`` to ``root``, the smallest node in its component.

    Root nodes are omitted. The number of iterations is logarithmic in component size. Each iteration is
    materialised, so losing an executor recomputes at most one.
    """
    oriented = links.selectExpr(
        "greatest(node, other) AS node", "least(node, other) AS other"
    ).filter("node > other")
    edges = materialise(oriented.distinct(), "edges")
    while not _is_star_forest(edges):
        edges = materialise(
            _small_star(materialise(_large_star(edges), "edges")), "edges"
        )
    return edges.withColumnRenamed("other", "root")


def _symmetrise_edges(edges: DataFrame) -> DataFrame:
    return edges.selectExpr("stack(2, node, other, other, node) AS (node, other)")


def _with_min_neighbour(edges: DataFrame) -> DataFrame:
    return skew_safe_join(
        edges, aggregate(edges, ["node"], lowest="min(other)"), ["node"], "other"
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node that has a smaller neighbour has exactly one neighbour."""
    node_stats = aggregate(
        _symmetrise_edges(edges), ["node"], lowest="min(other)", neighbours="count(*)"
    )
    return node_stats.filter("lowest < node AND neighbours > 1").isEmpty()


def _large_star(edges: DataFrame) -> DataFrame:
    """Link each node's larger neighbours to the smallest node of its neighbourhood."""
    neighbours = _with_min_neighbour(_symmetrise_edges(edges))
    return (
        neighbours.filter("other > node")
        .selectExpr("other", "least(node, lowest)")
        .toDF("node", "other")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Link each node and its smaller neighbours to the smallest of them."""
    neighbours = _with_min_neighbour(edges)
    return (
        neighbours.selectExpr("if(other = lowest, node, other)", "lowest")
        .toDF("node", "other")
        .distinct()
    )
