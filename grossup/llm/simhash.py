"""SimHash near-duplicate detection, indexed by a table of Hamming distances to pivot fingerprints.

By the triangle inequality, two fingerprints ``r`` bits apart differ by at most ``r`` in their distance
to any pivot. The pivots are chosen so that the table also provides join keys, which avoids comparing
unrelated fingerprints: one pivot is zero, and each *tile* pivot sets a disjoint pair of bits. The
distance to a tile minus the distance to zero depends only on those two bits. With the tiles grouped
into bands, fingerprints within ``r`` bits agree on these differences in all but at most ``r`` bands.
"""

from functools import reduce
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import bit_count, col, expr, lit, transform

from grossup.errors import SettingsError
from grossup.functions.sql import array_of
from grossup.llm.batches import mix_hash64, with_arrow_columns
from grossup.llm.components import connected_components
from grossup.llm.documents import attach, select_keyed_texts
from grossup.llm.hot_keys import skew_safe_join, with_group_aggregates
from grossup.operators.frames import aggregate, with_columns
from grossup.sources.scratch import materialise, releasing_scratch

FINGERPRINT_BITS = 64
HASH_SEED = 42
MAX_DISTANCE = 4

NUM_TILES = FINGERPRINT_BITS // 2
TILE_PIVOTS = np.uint64(3) << np.arange(0, FINGERPRINT_BITS, 2, dtype=np.uint64)
RANDOM_PIVOTS = mix_hash64(np.arange(15))
PIVOTS = np.concatenate([np.zeros(1, np.uint64), TILE_PIVOTS, RANDOM_PIVOTS]).view(
    np.int64
)

# Number of bands in each LSH bucket key, regardless of the search distance.
MATCHING_BANDS = 4


@releasing_scratch
def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 2,
    crowded_cell: int = 16,
) -> DataFrame:
    """Add each document's ``fingerprint`` and ``component_id``, the smallest ``doc_id`` in its connected component.

    Fingerprints are connected if their Hamming distance is at most ``max_distance``. ``is_representative`` marks
    the document to keep from each component. ``crowded_cell`` is the largest bucket size to compare pairwise;
    it affects only the query plan, not the result.

    Null, empty and blank texts have fingerprint zero and are matched like any other. Long texts are not truncated.
    ``component_id`` is null only if every id in the component is null. Ties on the smallest id are broken by text
    hash. Rows with the same id and text get the same result, and ``n_repeats`` counts the extra copies. Empty input
    returns an empty DataFrame. Other columns are preserved unless they share a name with an output column.
    """
    if shingle_words < 1 or not 0 <= max_distance <= MAX_DISTANCE:
        raise SettingsError(
            f"shingles need a word or more, and the distance must be 0 to {MAX_DISTANCE} bits"
        )

    def compute_fingerprints(texts: pa.Array) -> tuple:
        return (
            [
                fingerprint(text, shingle_words)
                for text in texts.cast(pa.large_binary()).to_pylist()
            ],
        )

    hashed_texts = with_arrow_columns(
        select_keyed_texts(docs), compute_fingerprints, "fingerprint long", "text"
    )
    fingerprints = materialise(hashed_texts.drop("text"), "fingerprints")
    distinct_fingerprints = aggregate(
        fingerprints,
        ["fingerprint"],
        earliest="min(struct(row_key.id IS NULL AS unnamed, row_key))",
    )
    pivot_table = materialise(
        distinct_fingerprints.withColumn("distances", pivot_distances("fingerprint")),
        "pivot_table",
    )

    components = connected_components(
        find_near_duplicate_edges(
            pivot_table.drop("earliest"), max_distance, crowded_cell
        )
    )
    with_roots = pivot_table.join(components, col("fingerprint") == col("node"), "left")
    members = with_roots.selectExpr(
        "fingerprint", "earliest", "coalesce(root, fingerprint) AS root"
    )
    with_representative = with_group_aggregates(
        members, ["root"], "fingerprint", leader="min(earliest).row_key"
    )
    representatives = materialise(
        with_representative.select("fingerprint", "leader"), "leaders"
    )
    return attach(
        docs,
        skew_safe_join(
            aggregate(fingerprints, fingerprints.columns, n_repeats="count(*) - 1"),
            representatives,
            ["fingerprint"],
            "row_key",
        ),
        lambda result: {
            "fingerprint": result["fingerprint"],
            "component_id": result["leader"]["id"],
            "is_representative": result["leader"] == result["row_key"],
            "n_repeats": result["n_repeats"],
        },
    )


def fingerprint(text: bytes, shingle_words: int) -> int:
    """Return the signed 64-bit SimHash: the bits set in over half of the shingle hashes. Only A-Z are lower-cased."""
    words = text.lower().split()
    shingles = map(
        b" ".join,
        zip(*(words[offset:] for offset in range(min(shingle_words, len(words))))),
    )
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED)), ">u8"
    )
    bit_counts = (
        np.unpackbits(hashes.view(np.uint8))
        .reshape(-1, FINGERPRINT_BITS)
        .sum(axis=0, dtype=np.uint32)
    )
    return int.from_bytes(
        np.packbits(bit_counts > len(hashes) // 2).tobytes(), signed=True
    )


def pivot_distances(column: str) -> Column:
    return transform(
        lit(PIVOTS),
        lambda pivot: bit_count(col(column).bitwiseXOR(pivot)).cast("tinyint"),
    )


def find_near_duplicate_edges(
    pivot_table: DataFrame, max_distance: int, crowded_cell: int
) -> DataFrame:
    """Return verified edges (``node``, ``other``) with the same connected components as all near-duplicate pairs."""
    buckets = _assign_lsh_buckets(pivot_table, max_distance)
    shared_buckets = with_group_aggregates(
        buckets, ["cell"], "fingerprint", "members > 1", members="count(*)"
    )
    points = shared_buckets.join(pivot_table, "fingerprint").selectExpr(
        "cell", "members", "struct(fingerprint, distances) AS point"
    )
    points = materialise(points, "cells")

    sparse_points = points.filter(col("members") <= crowded_cell).drop("members")
    sparse_pairs = sparse_points.join(
        sparse_points.withColumnRenamed("point", "partner"), "cell"
    ).drop("cell")
    dense_points = (
        points.filter(col("members") > crowded_cell).select("point").distinct()
    )
    candidates = sparse_pairs.filter(
        "point.fingerprint > partner.fingerprint"
    ).unionByName(_find_midpoint_candidates(dense_points, max_distance))
    lower_bound_sql = "array_max(zip_with(point.distances, partner.distances, (ours, theirs) -> abs(ours - theirs)))"
    prefiltered = candidates.filter(f"{lower_bound_sql} <= {max_distance}")
    verified = prefiltered.filter(
        f"bit_count(point.fingerprint ^ partner.fingerprint) <= {max_distance}"
    )
    return verified.selectExpr(
        "point.fingerprint AS node", "partner.fingerprint AS other"
    )


def _assign_lsh_buckets(pivot_table: DataFrame, max_distance: int) -> DataFrame:
    """Emit one bucket (``cell``) per band combination. Fingerprints within ``max_distance`` share at least one."""
    bands = {
        f"band_{i}": f"xxhash64(transform(slice(distances, {tiles[0] + 2}, {len(tiles)}), d -> d - distances[0]))"
        for i, tiles in enumerate(
            np.array_split(np.arange(NUM_TILES), MATCHING_BANDS + max_distance)
        )
    }
    bucket_keys = (
        f"xxhash64({i}, {', '.join(band_names)})"
        for i, band_names in enumerate(combinations(bands, MATCHING_BANDS))
    )
    return with_columns(pivot_table, bands).selectExpr(
        "fingerprint", f"explode({array_of(bucket_keys)}) AS cell"
    )


def _find_midpoint_candidates(dense_points: DataFrame, max_distance: int) -> DataFrame:
    """Generate candidate pairs for dense buckets, with a bounded number of pairs per fingerprint.

    Two near-duplicate fingerprints have a midpoint within half the distance of both. Every fingerprint around
    a midpoint is close to the one nearest that midpoint, so pairing each with the nearest connects them all.
    """

    def flip_higher_bit(df: DataFrame, _: int) -> DataFrame:
        # Position FINGERPRINT_BITS is a sentinel meaning no further bit is flipped.
        exploded = df.withColumn(
            "bit",
            expr(
                f"explode(sequence(least(bit + 1, {FINGERPRINT_BITS}), {FINGERPRINT_BITS}))"
            ),
        )
        return exploded.withColumn(
            "midpoint",
            expr(f"midpoint ^ if(bit < {FINGERPRINT_BITS}, shiftleft(1L, bit), 0L)"),
        )

    initial = dense_points.selectExpr(
        "point", "point.fingerprint AS midpoint", "-1 AS bit"
    )
    midpoints = reduce(flip_higher_bit, range((max_distance + 1) // 2), initial).drop(
        "bit"
    )
    nearest_sql = "min(struct(bit_count(point.fingerprint ^ midpoint), point)).point"
    pairs = with_group_aggregates(
        midpoints,
        ["midpoint"],
        "point",
        "members > 1",
        members="count(*)",
        partner=nearest_sql,
    )
    return pairs.filter("point.fingerprint != partner.fingerprint").select(
        "point", "partner"
    )
