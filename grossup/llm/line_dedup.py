"""Corpus-wide line deduplication, by exact match or within edit distance 1.

Two lines one edit apart become equal when a character is deleted from one or both, so they are found by
joining on hashed deletion variants. Most variants have no match, so two lossless filters prune them first:
matching lines share their first or last half, and are identical outside the segment that contains the edit.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_xor,
    coalesce,
    col,
    expr,
    length,
    size,
    split,
    struct,
    when,
    xxhash64,
)

from grossup.errors import SettingsError
from grossup.llm.documents import (
    attach,
    select_keyed_texts,
    select_lines,
    text_or_empty,
)
from grossup.llm.hot_keys import with_group_aggregates
from grossup.operators.frames import aggregate
from grossup.sources.scratch import materialise, releasing_scratch
from grossup.sources.sizes import broadcast_if_small

SEGMENT_CHARS = 32


@releasing_scratch
def dedup_lines(
    docs: DataFrame, max_edits: int = 1, min_fuzzy_chars: int = 1
) -> DataFrame:
    """Deduplicate lines across the corpus, adding ``deduped_text``, ``n_lines`` and ``n_removed_lines``.

    A line is removed if any earlier line, kept or not, is within ``max_edits`` (0 or 1) code point insertions,
    deletions or substitutions. Lines are ordered by ``doc_id`` (nulls first), then by line number; texts that
    share an ID are ordered by their hash. Fuzzy matching applies to lines of any length by default. If
    ``min_fuzzy_chars`` is raised, lines shorter than that are only matched exactly.

    Blank lines are always kept, so empty text stays empty and null text stays null. Runtime is linear in line
    length. Duplicate rows are treated as one document and get the same result.
    Empty input gives empty output. Other columns pass through unless they share a name with an output column.
    """
    if max_edits not in (0, 1):
        raise SettingsError(
            "max_edits must be 0 or 1: a line's variants grow as its length to that power"
        )
    texts = select_keyed_texts(docs)
    lines = texts.selectExpr(
        "row_key", r"posexplode(split(text, '\n')) AS (line_no, line)"
    )
    line_hashes = lines.select(
        struct("row_key", "line_no").alias("place"),
        # Hash blank lines by position so that they are never treated as duplicates.
        when(col("line").rlike(r"\S"), xxhash64("line"))
        .otherwise(xxhash64("row_key", "line_no"))
        .alias("id"),
        F.hash("line").alias("second_id"),
        when(length("line") >= min_fuzzy_chars, _hash_halves()).alias("halves"),
    )
    # Only a line's first occurrence can be kept. Dropping exact duplicates here also avoids hot keys downstream.
    unique_lines = aggregate(
        line_hashes, ["id", "second_id"], place="min(place)", halves="first(halves)"
    )
    unique_lines = materialise(unique_lines.select("place", "halves"), "first_lines")

    retained_lines = unique_lines.select("place")
    if max_edits:
        near_duplicates = materialise(
            _find_one_edit_duplicates(
                _split_into_segments(_find_candidate_lines(unique_lines, texts))
            ),
            "near_lines",
        )
        retained_lines = retained_lines.join(
            broadcast_if_small(near_duplicates), "place", "left_anti"
        )

    def build_output_columns(doc_result: Column) -> dict[str, Column]:
        line_nos = coalesce(doc_result["numbers"], array())
        n_lines = size(split(text_or_empty(), "\n")).cast("long")
        return {
            "deduped_text": select_lines(line_nos),
            "n_lines": n_lines,
            "n_removed_lines": n_lines - size(line_nos),
        }

    retained_by_doc = aggregate(
        retained_lines.select("place.*"),
        ["row_key"],
        numbers="sort_array(collect_list(line_no))",
    )
    return attach(docs, retained_by_doc, build_output_columns)


def _hash_halves() -> Column:
    """Hash a line's left and right halves, using the half-widths for its own length and for one character less."""
    widths = ("int(length(line) div 2)", "int((length(line) - 1) div 2)")
    hashes = (
        f"xxhash64('{side}', {side}(line, {width}))"
        for side in ("left", "right")
        for width in widths
    )
    return when(
        col("line").rlike(r"\S"), expr(f"array_distinct(array({', '.join(hashes)}))")
    )


def _find_candidate_lines(unique_lines: DataFrame, texts: DataFrame) -> DataFrame:
    """Return the ``place`` and ``line`` of each line that shares its left or right half with a different line."""
    halves = unique_lines.selectExpr("place", "explode(halves) AS half")
    shared_halves = with_group_aggregates(
        halves, ["half"], "place", "lines > 1", lines="count(*)"
    )
    candidates_by_doc = materialise(
        aggregate(
            shared_halves.select("place.*"), ["row_key"], numbers="collect_set(line_no)"
        ),
        "suspects",
    )
    split_texts = texts.join(
        broadcast_if_small(candidates_by_doc), "row_key"
    ).withColumn("lines", split("text", "\n"))
    candidates = split_texts.selectExpr(
        "row_key", "lines", "explode(numbers) AS line_no"
    )
    return candidates.selectExpr(
        "struct(row_key, line_no) AS place", "lines[line_no] AS line"
    ).distinct()


def _split_into_segments(lines: DataFrame) -> DataFrame:
    """Split lines into segments (``block``), each with a hash of the remainder of the line (``rest``).

    A ``shortened`` segment will have one character deleted, so the segments after it are shifted by one character.
    Combining segment hashes with XOR gives each deletion variant a join key without rehashing the whole line.
    """
    pattern = f"'(?s).{{1,{SEGMENT_CHARS}}}'"
    segment_arrays = lines.selectExpr(
        "place",
        f"regexp_extract_all(line, {pattern}, 0) AS own",
        f"regexp_extract_all(substr(line, 2), {pattern}, 0) AS moved",
    )
    segments = segment_arrays.selectExpr(
        "place", "posexplode(arrays_zip(own, moved)) AS (no, cuts)"
    )
    # A single-character line also has a deletion variant: the empty string.
    segments = segments.selectExpr(
        "place", "no", "cuts.own", "coalesce(cuts.moved, if(no = 0, '', NULL)) AS moved"
    )

    line_window = Window.partitionBy("place").orderBy("no")
    running_window = line_window.rowsBetween(Window.unboundedPreceding, 0)
    full_window = line_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    segment_hash = xxhash64("no", "own")
    shifted_hash = expr("if(moved IS NULL, 0, xxhash64(no, moved))")
    prefix_hash = bit_xor(segment_hash).over(running_window).bitwiseXOR(segment_hash)
    suffix_hash = (
        bit_xor(shifted_hash)
        .over(full_window)
        .bitwiseXOR(bit_xor(shifted_hash).over(running_window))
    )
    hashed_segments = segments.withColumns(
        {
            "own_rest": bit_xor(segment_hash)
            .over(full_window)
            .bitwiseXOR(segment_hash),
            "moved_rest": prefix_hash.bitwiseXOR(suffix_hash),
        }
    )
    unpivot_expr = """stack(2,
        false, own, xxhash64(own_rest, no, length(own)),
        true, left(own, 1) || moved, xxhash64(moved_rest, no, length(moved))) AS (shortened, block, rest)"""
    return materialise(
        hashed_segments.selectExpr("place", unpivot_expr).filter("block IS NOT NULL"),
        "blocks",
    )


def _find_one_edit_duplicates(segments: DataFrame) -> DataFrame:
    """Return the ``place`` of each line verified to be within edit distance 1 of an earlier line.

    Lines that produce the same variant by deleting at the same position differ by a substitution, so each only
    needs to be compared with the earliest of them. Keys that omit the position match a variant against an
    unmodified line, which detects insertions and deletions.
    """
    candidates = with_group_aggregates(
        segments, ["rest"], "place", "lines > 1", lines="count(*)"
    )
    deletions = candidates.withColumn(
        "at", expr("explode(if(shortened, sequence(1, length(block)), array(0)))")
    )
    variants = deletions.withColumn(
        "remains", expr("if(shortened, overlay(block, '', at, 1), block)")
    )
    join_keys_expr = """stack(2,
        xxhash64(rest, remains), if(shortened, 'longer', 'whole'),
        xxhash64(rest, remains, at), if(shortened, 'substituted', NULL)) AS (variant, role)"""
    keyed_variants = variants.selectExpr(
        "struct(place, block) AS line", join_keys_expr
    ).filter("role IS NOT NULL")
    matches = with_group_aggregates(
        keyed_variants,
        ["variant"],
        "line",
        "lines > 1",
        lines="count(*)",
        earliest="min(line)",
        unshortened="min(line) FILTER (WHERE role = 'whole')",
    )
    pairs = matches.selectExpr(
        "line", "if(role = 'longer', unshortened, earliest) AS partner"
    )
    verified_pairs = pairs.filter(
        "partner.place < line.place AND levenshtein(line.block, partner.block) <= 1"
    )
    return verified_pairs.select("line.place").distinct()
