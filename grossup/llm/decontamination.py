"""Detect benchmark contamination with greedy string tiling, including items whose parts have been reordered.

Every tile starts with a *seed*, an n-gram of the minimum tile length. Documents and benchmark items are joined
on their seed hashes. Tiling only runs on pairs that could reach the coverage threshold and on pairs that share
a *passage*, an n-gram too long to match by chance.
"""

from collections.abc import Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_max,
    coalesce,
    col,
    desc,
    explode,
    floor,
    isnotnull,
    lit,
    row_number,
)

from grossup.errors import SettingsError
from grossup.llm.batches import (
    to_list_array,
    span_hashes,
    window_starts,
    with_arrow_columns,
)
from grossup.llm.documents import attach, select_keyed_texts, row_key, text_or_empty
from grossup.llm.hot_keys import skew_safe_join, with_group_aggregates
from grossup.llm.tiling import Tokens, greedy_string_tiling, tokenise
from grossup.operators.frames import aggregate
from grossup.sources.scratch import materialise, releasing_scratch
from grossup.sources.sizes import broadcast_if_small

# The Bloom filter that prefilters document seeds uses four 64-bit words per benchmark seed, capped at 32 MB.
# Beyond the cap, a larger benchmark only lets more false positives through to the join.
BLOOM_WORDS_PER_SEED = 4
MAX_BLOOM_WORDS = 4 << 20

# If a passage occurs in more distinct item variants than this, only the shortest is tiled, as their representative.
MAX_TILED_VARIANTS = 20

ITEMS_PER_ROW = 64
TILES_SCHEMA = "array<struct<start:int,end:int,item_token:int,tokens:int>>"


@releasing_scratch
def flag_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    min_match: int = 4,
    min_coverage: float = 0.5,
    min_passage: int = 13,
    instructions: Sequence[str] = (),
) -> DataFrame:
    """Add ``contaminated``, ``n_items``, and the ``item_id``, ``coverage`` and ``tiles`` of the best-matching item.

    ``benchmark`` has ``item_id`` and ``text`` columns. An item matches when tiles of at least ``min_match`` tokens
    cover at least ``min_coverage`` of its tokens. It also matches on an excerpt, a single tile of at least
    ``min_passage`` tokens, regardless of the item's length or how many items contain that excerpt. Excerpts of
    ``instructions`` are ignored, as these are boilerplate shared between items and not leakage. Items matched only
    through several very common passages may overlap, so ``n_items`` then counts the items of the most common one.

    Tokens are case-insensitive runs of letters and digits. Each tile records its code point offsets in the document,
    its first token position in the item and its length. Coverage ties are broken by the smallest item id. If no item
    matches, ``item_id`` is null and ``coverage`` is 0.

    Documents and items that are null, empty or shorter than ``min_match`` never match; long texts are not truncated.
    Duplicate items count once. Duplicate rows and null ids are processed like any other row. An empty benchmark flags
    nothing, and empty input gives empty output. Other columns pass through unless they share an output column's name.
    """
    if min_match < 1 or not 0 < min_coverage <= 1:
        raise SettingsError(
            "a tile needs a token or more, and the coverage must be above 0 and at most 1"
        )
    texts = select_keyed_texts(docs)
    min_passage = max(min_passage, min_match)
    ngram_sizes = {"seeds": min_match, "passages": min_passage}
    distinct_items = benchmark.select(
        row_key("item_id").alias("item"), text_or_empty().alias("text")
    ).distinct()
    items = materialise(_with_ngram_hashes(distinct_items, ngram_sizes), "items")
    passages = _build_passage_seeds(items, instructions, min_passage)
    probes = _select_probes(items, min_match, min_coverage).unionByName(
        passages, allowMissingColumns=True
    )
    probes = materialise(probes, "probes")

    prefiltered = _with_ngram_hashes(texts, ngram_sizes, _build_bloom_filter(probes))
    hits = materialise(
        prefiltered.selectExpr(
            "row_key", "explode(array_union(seeds, passages)) AS seed"
        ),
        "hits",
    )
    seed_matches = skew_safe_join(hits, probes, ["seed"], "row_key")
    coverage_bound = f"(sum(places) + max(skipped)) * {min_match} / max(item_tokens)"
    pairs = aggregate(
        seed_matches, ["row_key", "item"], reach=coverage_bound, holders="max(holders)"
    )
    candidates = pairs.filter((col("reach") >= min_coverage) | isnotnull("holders"))

    has_excerpt = isnotnull("holders") & (array_max("tiles.tokens") >= min_passage)
    matches = _compute_tile_coverage(texts, candidates, items, min_match).filter(
        (col("coverage") >= min_coverage) | has_excerpt
    )
    best_match = "min(struct(-coverage AS rank, item, coverage, tiles))"
    return attach(
        docs,
        aggregate(
            matches,
            ["row_key"],
            n_items="greatest(count(DISTINCT item), max(holders))",
            best=best_match,
        ),
        lambda result: {
            "contaminated": result.isNotNull(),
            "n_items": coalesce(result["n_items"], lit(0)),
            "item_id": result["best"]["item"]["id"],
            "coverage": coalesce(result["best"]["coverage"], lit(0.0)),
            "tiles": coalesce(result["best"]["tiles"], array().cast(TILES_SCHEMA)),
        },
    )


def _with_ngram_hashes(
    texts: DataFrame,
    ngram_sizes: Mapping[str, int],
    bloom_filter: np.ndarray | None = None,
) -> DataFrame:
    """Add a column of n-gram hashes, in text order, for each size. If given, ``bloom_filter`` filters the hashes."""
    bloom_broadcast = texts.sparkSession.sparkContext.broadcast(bloom_filter)

    def hash_ngrams(tokens: Tokens, ngram_size: int, batch_size: int) -> pa.Array:
        starts = window_starts(tokens.text_no, ngram_size)
        seeds = span_hashes(tokens.hashes, starts, starts + ngram_size).view(np.int64)
        if (bitmap := bloom_broadcast.value) is not None:
            in_filter = (bitmap[(seeds >> 6) % len(bitmap)] >> (seeds & 63)) & 1 == 1
            starts = starts[in_filter]
            seeds = seeds[in_filter]
        return to_list_array(
            seeds, np.bincount(tokens.text_no[starts], minlength=batch_size)
        )

    def hash_batch(batch: pa.Array) -> tuple:
        tokens = tokenise(batch.to_pylist())
        return tuple(
            hash_ngrams(tokens, ngram_size, len(batch))
            for ngram_size in ngram_sizes.values()
        )

    return with_arrow_columns(
        texts,
        hash_batch,
        ", ".join(f"{name} array<long>" for name in ngram_sizes),
        "text",
    )


def _build_bloom_filter(probes: DataFrame) -> np.ndarray:
    bitmap = np.zeros(
        min(BLOOM_WORDS_PER_SEED * probes.count() + 1, MAX_BLOOM_WORDS), np.int64
    )
    bit_positions = probes.selectExpr(
        f"pmod(shiftright(seed, 6), {len(bitmap)}) AS word", "int(seed & 63) AS bit"
    )
    words = aggregate(
        bit_positions, ["word"], bits="bit_or(shiftleft(1L, bit))"
    ).toArrow()
    bitmap[words["word"].to_numpy()] = words["bits"].to_numpy()
    return bitmap


def _select_probes(items: DataFrame, ngram_size: int, min_coverage: float) -> DataFrame:
    """Select each item's probe seeds, with their occurrence count (``places``) and the number of seeds ``skipped``.

    A phrase common to many items would join all of them to every document that contains it. To avoid that fan-out,
    each item's most frequent seeds are skipped, as long as they cannot reach ``min_coverage`` on their own.
    """
    item_tokens = f"size(seeds) + {ngram_size - 1} AS item_tokens"
    seeds = items.selectExpr("item", item_tokens, "posexplode(seeds) AS (at, seed)")
    seed_counts = with_group_aggregates(seeds, ["seed"], "item", uses="count(*)")

    exploded = seed_counts.selectExpr(
        "item",
        "item_tokens",
        "uses",
        f"explode(sequence(at, at + {ngram_size - 1})) AS token",
    )
    tokens = aggregate(exploded, ["item", "item_tokens", "token"], uses="max(uses)")
    running_coverage = row_number().over(
        Window.partitionBy("item").orderBy(desc("uses"))
    ) / col("item_tokens")
    above_threshold = tokens.withColumn("covered", running_coverage).filter(
        col("covered") >= min_coverage
    )
    required_seeds = seed_counts.join(
        aggregate(above_threshold, ["item"], most_uses="max(uses)"), "item"
    ).filter("uses <= most_uses")

    probes = aggregate(
        required_seeds, ["item", "item_tokens", "seed"], places="count(*)"
    )
    probed_count = F.sum("places").over(Window.partitionBy("item"))
    return probes.withColumn(
        "skipped", col("item_tokens") - (ngram_size - 1) - probed_count
    )


def _build_passage_seeds(
    items: DataFrame, instructions: Sequence[str], ngram_size: int
) -> DataFrame:
    """Return each passage not in ``instructions`` as an extra item ``seed``, with its item count (``holders``)."""
    tokens = tokenise(instructions)
    starts = window_starts(tokens.text_no, ngram_size)
    instruction_hashes = (
        span_hashes(tokens.hashes, starts, starts + ngram_size).view(np.int64).tolist()
    )

    variants = items.selectExpr(
        "item", "xxhash64(seeds) AS wording", "size(seeds) AS size", "passages"
    )
    passages = variants.withColumn("seed", explode(array_distinct("passages"))).drop(
        "passages"
    )
    passage_stats = with_group_aggregates(
        passages.filter(~col("seed").isin(instruction_hashes)),
        ["seed"],
        "item",
        holders="count(*)",
        wordings="count(DISTINCT wording)",
        shortest="min(struct(size, item)).item",
    )
    return passage_stats.filter(
        f"wordings <= {MAX_TILED_VARIANTS} OR item = shortest"
    ).select("item", "seed", "holders")


def _compute_tile_coverage(
    texts: DataFrame, candidates: DataFrame, items: DataFrame, min_match: int
) -> DataFrame:
    """Compute ``coverage`` and ``tiles`` for each candidate pair, serialising a document once per batch of items."""

    def tile_document(text: str, item_texts: list[str]) -> list[tuple]:
        tokens, results = tokenise([text]), []
        for item in (tokenise([item_text]) for item_text in item_texts):
            tiles = greedy_string_tiling(item, tokens, min_match)
            spans = sorted(
                (tokens.start[doc_pos], tokens.end[doc_pos + size - 1], item_pos, size)
                for item_pos, doc_pos, size in tiles
            )
            results.append(
                (sum(tile.length for tile in tiles) / len(item.start), spans)
            )
        return results

    def tile_batch(documents: pa.Array, item_texts: pa.Array) -> tuple:
        return (
            list(map(tile_document, documents.to_pylist(), item_texts.to_pylist())),
        )

    with_item_text = skew_safe_join(
        candidates, items.select("item", "text"), ["item"], "row_key"
    )
    batch_id = floor(
        row_number().over(Window.partitionBy("row_key").orderBy("item")) / ITEMS_PER_ROW
    )
    items_agg = "collect_list(struct(item, holders, text))"
    batches = aggregate(
        with_item_text.withColumn("batch", batch_id),
        ["row_key", "batch"],
        items=items_agg,
    )
    doc_batches = texts.join(
        broadcast_if_small(materialise(batches, "candidates")), "row_key"
    )
    schema = f"results array<struct<coverage:double,tiles:{TILES_SCHEMA}>>"
    tiled = with_arrow_columns(doc_batches, tile_batch, schema, "text", "items.text")
    pairs = tiled.selectExpr("row_key", "inline(arrays_zip(items, results))")
    return pairs.select("row_key", "items.item", "items.holders", "results.*")
