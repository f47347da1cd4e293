"""Corpus preprocessing pipeline: quality filtering, line dedup, near dedup, decontamination and BPE tokenisation.

Each stage has the signature ``stage(spark, docs, data_dir)`` and consumes the previous stage's full output. All but
the last preserve the schema of ``docs`` and recompute ``n_chars`` when the text changes. The first stage drops null
and empty texts, but every stage accepts them, as well as duplicate rows and empty tables (see each operator's docs).
Long texts are not truncated. Input columns are preserved even if an operator outputs a column of the same name.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, struct

from grossup.llm.batches import set_arrow_batch_size
from grossup.llm.bpe import WordBpeTokenizer
from grossup.llm.decontamination import flag_contaminated
from grossup.llm.documents import read_table
from grossup.llm.jobs import token_digests
from grossup.llm.line_dedup import dedup_lines
from grossup.llm.quality_rules import QualityThresholds, apply_quality_rules
from grossup.llm.simhash import near_duplicate_groups
from grossup.sources.scratch import materialise, releasing_scratch

# Smaller than the default, because one Python worker is reused across stages and retains the memory each allocates.
BATCH_BYTES = 1 << 20


def _pack_original_row(docs: DataFrame, *extra_columns: str) -> DataFrame:
    """Select an operator's inputs and pack the full row into an ``original`` struct so outputs cannot overwrite it."""
    return docs.select("doc_id", "text", *extra_columns, struct("*").alias("original"))


def _unpack_with_text(df: DataFrame, text_column: str) -> DataFrame:
    """Unpack the original rows, replacing their text with ``text_column``."""
    docs = df.select(
        col("original").withField("text", col(text_column)).alias("original")
    ).select("original.*")
    return (
        docs.withColumn("n_chars", length("text").cast("long"))
        if "n_chars" in docs.columns
        else docs
    )


def keep_good_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Strip per-source boilerplate and drop documents that are short, repetitive or lose too much text."""
    set_arrow_batch_size(spark, BATCH_BYTES)
    return _unpack_with_text(
        apply_quality_rules(_pack_original_row(docs, "source")).filter("kept"),
        "clean_text",
    )


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Remove lines within edit distance 1 of an earlier line, and drop documents left with too little text.

    Reuses the quality stage's thresholds, so a near-duplicate document is dropped entirely rather than
    retained for the few lines that differ.
    """
    thresholds = QualityThresholds()
    deduped_text = col("deduped_text")
    has_min_words = deduped_text.rlike(rf"^\s*+(?:\S++\s*+){{{thresholds.min_words}}}")
    has_min_remaining = 100.0 * length(deduped_text) >= float(
        thresholds.min_remaining_percent
    ) * length("text")
    should_keep = (col("n_removed_lines") == 0) | (has_min_words & has_min_remaining)
    return _unpack_with_text(
        dedup_lines(_pack_original_row(docs)).filter(should_keep), "deduped_text"
    )


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Deduplicate near-duplicate documents, keeping the row with the smallest id in each group."""
    set_arrow_batch_size(spark, BATCH_BYTES)
    representatives = near_duplicate_groups(
        _pack_original_row(docs), shingle_words=3, max_distance=2
    ).filter("is_representative")
    # Only duplicate rows that also share an id need the dropDuplicates shuffle.
    deduplicated = representatives.filter("n_repeats > 0").dropDuplicates(
        ["fingerprint"]
    )
    return (
        representatives.filter("n_repeats = 0")
        .unionByName(deduplicated)
        .select("original.*")
    )


def drop_contaminated(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that contain half of an item in the ``benchmark`` table, or a long excerpt of one."""
    set_arrow_batch_size(spark, BATCH_BYTES)
    flagged = flag_contaminated(
        _pack_original_row(docs), read_table(spark, data_dir, "benchmark")
    )
    return flagged.filter("NOT contaminated").select("original.*")


def tokenise(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Return each document's ``token_ids``, token count, and digests of the ids and the decoded text."""
    set_arrow_batch_size(spark, BATCH_BYTES)
    return (
        WordBpeTokenizer(spark)
        .round_trip(docs)
        .select("doc_id", *token_digests(), "token_ids")
    )


STAGES = [
    ("quality_rules", keep_good_quality),
    ("line_dedup", remove_repeated_lines),
    ("simhash_near_dedup", keep_one_of_each_group),
    ("benchmark_decontamination", drop_contaminated),
    ("bpe_encoding", tokenise),
]


@releasing_scratch
def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materialising each result as Parquet in the shared directory."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialise(stage(spark, docs, sf_dir), name)
    return docs
