"""Overlapping vector clusters from hierarchical spherical k-means, with a tree depth that scales with the data.

Only the root centroids are broadcast. Lower-level centroids stay in a table and are cogrouped with their vectors.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from grossup.llm.batches import to_list_array, with_arrow_columns
from grossup.llm.hot_keys import skew_safe_join
from grossup.llm.vectors import Condensed, directions
from grossup.operators.frames import aggregate, with_columns
from grossup.sources.scratch import materialise

# Maximum number of children per cell, and the approximate number of vectors sampled to fit each centroid.
BRANCHES = 512
SAMPLE_PER_CENTROID = 32
LLOYD_STEPS = 8

VECTORS_PER_GROUP = 8192

# Well above single-precision rounding error.
ROUNDING_MARGIN = 1e-4

NEAREST = "nearest array<struct<similarity:float,cell:long>>"


def with_cells(
    points: DataFrame, count: int, width: int, threshold: float, size: int, overlap: int
) -> DataFrame:
    """Add the ``overlap`` nearest ``cells`` and the ``core`` to ``count`` materialised points (``node``, ``vector``).

    Each cell is the nearest cell for about ``size`` points. Its core is the points within half the threshold angle
    of its centroid, so by the triangle inequality every pair in it meets the threshold. A group of near-duplicates
    large enough to dominate a cell pulls the centroid towards it and becomes the core. Any vector similar to a core
    point is also near that centroid, so core points are assigned to other cells only if those are nearby.
    Condensing a vector to fit ``width`` can overestimate its similarity, so such vectors are excluded from cores.
    """
    levels = max(math.ceil(math.log(count / size, BRANCHES)), 1)
    points = with_columns(points, nearest="array(struct(1F AS similarity, 0L AS cell))")
    for remaining_levels in range(levels, 0, -1):
        members = points.selectExpr(
            "node", "vector", "posexplode(nearest.cell) AS (choice, cell)"
        )
        num_buckets_expr = f"ceil(count(*) / {VECTORS_PER_GROUP})"
        cells = materialise(
            aggregate(
                members, ["cell"], size="count_if(choice = 0)", pieces=num_buckets_expr
            ),
            "cells",
        )
        branches = (
            f"int(least(ceil(pow(size / {size}, 1 / {remaining_levels})), {BRANCHES}))"
        )
        members = skew_safe_join(
            members, with_columns(cells, branches=branches), ["cell"], "node"
        )
        centroids = _fit_cell_centroids(members.filter("choice = 0"), width, threshold)
        if remaining_levels == levels:
            assigned_df = _assign_top_level_cells(points, centroids, width, overlap)
        else:
            assigned_df = points.drop("nearest").join(
                _assign_child_cells(members, centroids, width, overlap), "node"
            )
        points = materialise(assigned_df, "placed_points")

    angle = math.acos(threshold)
    in_core = f"nearest[0].similarity >= {math.cos(angle / 2) + ROUNDING_MARGIN} AND size(vector) < {width}"
    nearby_cells = (
        f"filter(nearest, choice -> choice.similarity >= {math.cos(2 * angle)})"
    )
    assignment_exprs = {
        "cells": f"if({in_core}, {nearby_cells}, nearest).cell",
        "core": f"if({in_core}, nearest[0].cell, NULL)",
    }
    return with_columns(points, assignment_exprs).drop("nearest")


def fit_centroids(sample: np.ndarray, branches: int, threshold: float) -> np.ndarray:
    """Fit spherical k-means centroids with Lloyd's algorithm.

    A centroid whose similarity to an earlier one reaches ``threshold`` is dropped, as it would split a cluster.
    """
    centroids = sample[:branches]
    for _ in range(LLOYD_STEPS):
        nearest = (sample @ centroids.T).argmax(axis=1)
        sums = (nearest == np.arange(len(centroids))[:, None]).astype(
            np.float32
        ) @ sample
        centroids = directions(
            np.where(sums.any(axis=1, keepdims=True), sums, centroids)
        )
        centroids = centroids[
            ~np.tril(centroids @ centroids.T >= threshold, -1).any(axis=1)
        ]
    return centroids


def _fit_cell_centroids(members: DataFrame, width: int, threshold: float) -> DataFrame:
    """Return one row per cell with the centroids of its child cells."""

    def fit_cell(sample: pa.Table) -> pa.Table:
        vectors = Condensed.of(sample.sort_by("node")["vector"], width).directions()
        centroids = fit_centroids(vectors, sample["branches"][0].as_py(), threshold)
        return (
            sample.select(["cell", "pieces"])
            .slice(0, 1)
            .append_column("centroids", [[centroids.tobytes()]])
        )

    sample = members.filter(
        f"pmod(xxhash64(node, cell), size) < branches * {SAMPLE_PER_CENTROID}"
    )
    return sample.groupBy("cell").applyInArrow(
        fit_cell, "cell long, pieces long, centroids binary"
    )


def _find_nearest_cells(
    vectors: pa.Array, width: int, centroids: bytes, cell: int, overlap: int
) -> pa.Array:
    similarity = (
        Condensed.of(vectors, width).directions()
        @ np.frombuffer(centroids, np.float32).reshape(-1, width).T
    )
    top_indices = np.argsort(-similarity, axis=1)[:, :overlap]
    fields = [
        np.take_along_axis(similarity, top_indices, axis=1).ravel(),
        cell * BRANCHES + top_indices.ravel(),
    ]
    return to_list_array(
        pa.StructArray.from_arrays(fields, ["similarity", "cell"]),
        np.full(*top_indices.shape),
    )


def _assign_top_level_cells(
    points: DataFrame, centroids: DataFrame, width: int, overlap: int
) -> DataFrame:
    (root,) = centroids.collect()
    centroids_bc = points.sparkSession.sparkContext.broadcast(bytes(root["centroids"]))
    return with_arrow_columns(
        points,
        lambda batch: (
            _find_nearest_cells(batch, width, centroids_bc.value, 0, overlap),
        ),
        NEAREST,
        "vector",
    )


def _assign_child_cells(
    members: DataFrame, centroids: DataFrame, width: int, overlap: int
) -> DataFrame:
    """Find each node's nearest child cells across all its current cells. Large cells are salted into buckets."""

    def assign_bucket(bucket: pa.Table, cell_centroids: pa.Table) -> pa.Table:
        if not (bucket.num_rows and cell_centroids.num_rows):
            return pa.table({})
        nearest = _find_nearest_cells(
            bucket["vector"],
            width,
            cell_centroids["centroids"][0].as_py(),
            cell_centroids["cell"][0].as_py(),
            overlap,
        )
        return pa.table({"node": bucket["node"], "nearest": nearest})

    salted_members = members.selectExpr(
        "cell", "pmod(node, pieces) AS piece", "node", "vector"
    )
    replicated_centroids = materialise(centroids, "centroids").withColumn(
        "piece", expr("explode(sequence(0L, pieces - 1))")
    )
    cogrouped = salted_members.groupBy("cell", "piece").cogroup(
        replicated_centroids.groupBy("cell", "piece")
    )
    top_k_expr = (
        f"slice(sort_array(flatten(collect_list(nearest)), false), 1, {overlap})"
    )
    return aggregate(
        cogrouped.applyInArrow(assign_bucket, f"node long, {NEAREST}"),
        ["node"],
        nearest=top_k_expr,
    )
