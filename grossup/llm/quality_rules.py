"""Rule-based quality filtering: length and repetition checks per text, and boilerplate line removal per host."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_except,
    array_size,
    coalesce,
    col,
    length,
    lit,
    lower,
    posexplode,
    regexp_replace,
    sequence,
    size,
    split,
    transform,
    trim,
    when,
    xxhash64,
)

from grossup.llm.batches import repeated_window_mask, split_words, with_arrow_columns
from grossup.llm.documents import attach, select_lines, row_key, text_or_empty
from grossup.llm.hot_keys import skew_safe_join
from grossup.operators.frames import aggregate
from grossup.sources.scratch import materialise, releasing_scratch

SYMBOL_PATTERN = "[#*$%&|<>]"
REPEAT_WINDOW_WORDS = 8


@dataclass(frozen=True)
class QualityThresholds:
    """Thresholds for text quality, boilerplate detection and the content remaining after boilerplate removal."""

    min_words: int = 20
    max_repeat_percent: int = 30

    # A line is boilerplate if it appears in more than this many documents from one host, regardless of host size.
    max_line_documents: int = 3

    # A document with removed lines is flagged as depleted if the remaining text is below either minimum.
    min_remaining_chars: int = 50
    min_remaining_percent: int = 25


@releasing_scratch
def apply_quality_rules(
    docs: DataFrame,
    limits: QualityThresholds = QualityThresholds(),
    host: str = "source",
) -> DataFrame:
    """Add text metrics, ``clean_text`` with boilerplate removed, ``n_removed_lines`` and quality flags.

    ``base_failed`` flags original text that is too short or repetitive, ``depleted`` flags too little text left
    after boilerplate removal, and ``kept`` is true when neither applies. Lines are compared after lower-casing and
    normalising numbers and whitespace. Exact duplicates count as one document per host, so duplicating a
    document never turns it into boilerplate.

    A null text is measured as empty, fails, and stays null. Null hosts are grouped as one host. Blank lines are
    retained, and a value exactly at a threshold passes. Long texts are not truncated, and duplicate rows get the
    same result. Empty input returns an empty DataFrame. Other columns are preserved unless they share a name
    with an output column.
    """
    join_key = row_key("doc_id", text_or_empty(), host)

    def build_output_columns(boilerplate: Column) -> dict[str, Column]:
        removed_lines = boilerplate["numbers"]
        total_chars = length(text_or_empty()).cast("long")
        remaining_chars = total_chars - boilerplate["chars"]
        below_minimum = (remaining_chars < limits.min_remaining_chars) | (
            100 * remaining_chars < limits.min_remaining_percent * total_chars
        )
        depleted = removed_lines.isNotNull() & below_minimum
        too_repetitive = 100 * col("n_repeat_words") > limits.max_repeat_percent * col(
            "n_words"
        )
        base_failed = (col("n_words") < limits.min_words) | too_repetitive
        retained_lines = array_except(
            sequence(lit(0), size(split("text", "\n")) - 1), removed_lines
        )
        return {
            "base_failed": base_failed,
            "depleted": depleted,
            "kept": ~base_failed & ~depleted,
            "n_removed_lines": coalesce(array_size(removed_lines), lit(0)).cast("long"),
            "clean_text": when(removed_lines.isNull(), col("text")).otherwise(
                select_lines(retained_lines)
            ),
        }

    return attach(
        with_text_metrics(docs),
        _find_boilerplate_lines(docs, join_key, host, limits),
        build_output_columns,
        join_key,
    )


def with_text_metrics(docs: DataFrame) -> DataFrame:
    """Add ``n_words``, ``word_chars``, ``n_symbols``, ``n_repeat_words`` and ``n_dup_lines``.

    ``n_repeat_words`` counts words covered by an 8-gram that occurs more than once in the text.
    ``n_dup_lines`` counts non-blank lines that duplicate an earlier line of the text.
    """
    schema = "n_words long, word_chars long, n_symbols long, n_repeat_words long"
    non_blank_lines = F.filter(
        split(text_or_empty(), "\n"), lambda line: line.rlike(r"\S")
    )
    n_dup_lines = transform(
        array(non_blank_lines), lambda lines: size(lines) - size(array_distinct(lines))
    )[0]
    return with_arrow_columns(
        docs, _compute_word_metrics, schema, text_or_empty()
    ).withColumn("n_dup_lines", n_dup_lines.cast("long"))


def _compute_word_metrics(texts: pa.Array) -> tuple:
    words = split_words(texts)
    word_lengths = pc.utf8_length(words.vocabulary).to_numpy()[words.code]
    word_chars = np.bincount(words.text_no, word_lengths, len(texts)).astype(np.int64)
    n_repeat_words = np.bincount(
        words.text_no[repeated_window_mask(words, REPEAT_WINDOW_WORDS)],
        minlength=len(texts),
    )
    return (
        words.per_text,
        word_chars,
        pc.count_substring_regex(texts, SYMBOL_PATTERN),
        n_repeat_words,
    )


def _find_boilerplate_lines(
    docs: DataFrame, join_key: Column, host: str, limits: QualityThresholds
) -> DataFrame:
    """Return each affected document's boilerplate line ``numbers`` and their total ``chars``, including newlines."""
    exploded = docs.select(
        join_key.alias("row_key"),
        xxhash64(host).alias("host"),
        posexplode(split(text_or_empty(), "\n")).alias("line_no", "line"),
    )
    normalised = trim(
        regexp_replace(
            regexp_replace(lower("line"), r"\s\s+|[\t-\r]", " "), "[0-9]+", "0"
        )
    )
    line_columns = {
        "chars": length("line") + 1,
        "line": when(col("line").rlike(r"\S"), xxhash64(normalised)),
    }
    lines = materialise(exploded.withColumns(line_columns), "lines")

    non_blank_lines = lines.filter("line IS NOT NULL")
    doc_frequencies = aggregate(
        non_blank_lines, ["host", "line"], documents="count(DISTINCT row_key.content)"
    )
    frequent_lines = doc_frequencies.filter(
        col("documents") > limits.max_line_documents
    )
    boilerplate = skew_safe_join(
        non_blank_lines,
        materialise(frequent_lines.select("host", "line"), "boilerplate"),
        ["host", "line"],
        "row_key",
    )
    deduplicated = boilerplate.select("row_key", "line_no", "chars").distinct()
    return aggregate(
        deduplicated, ["row_key"], numbers="collect_list(line_no)", chars="sum(chars)"
    )
