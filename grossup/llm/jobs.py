"""Jobs that run each corpus operator on a full table with default settings, called as ``job(spark, data_dir)``."""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat,
    concat_ws,
    crc32,
    lit,
    sha2,
    size,
    to_json,
    transform,
)

from grossup.llm.bpe import WordBpeTokenizer
from grossup.llm.class_lm import fit_class_model
from grossup.llm.conversations import repair_conversations, explode_repaired_turns
from grossup.llm.decontamination import flag_contaminated
from grossup.llm.documents import read_table
from grossup.llm.embedding_dedup import near_duplicate_vectors
from grossup.llm.line_dedup import dedup_lines
from grossup.llm.pii import PII_PATTERNS, TERM_KIND, build_masking_edits, sanitise
from grossup.llm.quality_model import fit_quality_model
from grossup.llm.quality_rules import apply_quality_rules
from grossup.llm.simhash import near_duplicate_groups
from grossup.llm.token_counts import TokenCounter
from grossup.llm.url_rules import judge_urls
from grossup.llm.whitening import fit_whitening
from grossup.operators.frames import create_literal_df

# URL filtering rules for the crawl, as (host, path, verdict).
URL_RULES = (
    ("org", "/", "allow"),
    ("example.org", "/es/", "block"),
    ("example.org", "/en/1", "block"),
    ("com", "/fr/", "allow"),
    ("com", "/de/", "block"),
)


def _in_fold(fold: int, num_folds: int) -> Column:
    """Test whether ``doc_id`` hashes to ``fold``. The split is stable across runs, and null IDs are in no fold."""
    return (crc32(col("doc_id").cast("string")) % num_folds).eqNullSafe(fold)


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's sanitised text, ``kind:start:end`` spans, and counts and a digest of pattern matches."""

    def filter_spans(kind: str) -> Column:
        return F.filter("spans", lambda span: span["kind"] == kind)

    def format_spans(kinds: Iterable[str]) -> Column:
        spans = concat(*map(filter_spans, kinds))
        formatted = transform(
            spans, lambda span: concat_ws(":", span["kind"], span["start"], span["end"])
        )
        return array_join(formatted, ",")

    return sanitise(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        *(
            size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in PII_PATTERNS
        ),
        sha2(format_spans(PII_PATTERNS), 256).alias("base_sha256"),
        format_spans([*PII_PATTERNS, TERM_KIND]).alias("spans"),
        "sanitised_text",
    )


def token_counts_after_masking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token counts before and after PII masking, and the number of re-encoded characters."""
    docs = read_table(spark, data_dir, "documents")
    counter = TokenCounter(spark)
    edited_df = counter.apply_edits(
        counter.index(docs.select("doc_id", "text")), build_masking_edits(docs)
    )
    return edited_df.selectExpr(
        "doc_id",
        "n_tokens - token_change AS n_tokens_before",
        "n_tokens",
        "n_edits",
        "reencoded_chars",
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain half of a benchmark item or a long excerpt of one, and locate the matches."""
    flagged_df = flag_contaminated(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )
    return flagged_df.select(
        "doc_id",
        "contaminated",
        "n_items",
        "item_id",
        "coverage",
        to_json("tiles").alias("tiles"),
    )


def token_digests() -> list[Column]:
    """Return columns for the token count and the digests of ``token_ids`` and ``decoded``, for comparing runs."""
    return [
        size("token_ids").cast("long").alias("n_tokens"),
        sha2(array_join(col("token_ids").cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        sha2("decoded", 256).alias("decoded_sha256"),
    ]


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode each document, and return digests of the token IDs and the decoded text."""
    return (
        WordBpeTokenizer(spark)
        .round_trip(read_table(spark, data_dir, "documents"))
        .select("doc_id", *token_digests())
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines that are within edit distance 1 of an earlier line in the corpus."""
    deduped_df = dedup_lines(read_table(spark, data_dir, "documents"))
    return deduped_df.selectExpr(
        "doc_id", "n_lines", "n_removed_lines", "deduped_text AS text"
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a quality model and score each document. A third of the labels are ``held_out`` to measure accuracy."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    held_out = _in_fold(1, 3)
    model = fit_quality_model(
        docs, read_table(spark, data_dir, "labels").filter(~held_out)
    )
    predicted = (col("score") >= 0.5).cast("int")
    return model.score(docs).select(
        "doc_id", held_out.alias("held_out"), "score", predicted.alias("predicted")
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics and whether it is kept after removing its source's boilerplate."""
    metric_cols = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    verdicts_df = apply_quality_rules(
        read_table(spark, data_dir, "documents").select("doc_id", "text", "source")
    )
    return verdicts_df.select(
        "doc_id", *metric_cols, "base_failed", "kept", "n_removed_lines"
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page according to ``URL_RULES``. Pages that match no rule are allowed."""
    rules_df = create_literal_df(spark, ["host", "path", "verdict"], URL_RULES)
    return judge_urls(read_table(spark, data_dir, "pages"), rules_df).select(
        "page_id", "host", "path", "rule", "verdict"
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under a model trained on the corpus, with a seventh ``held_out``."""
    docs = read_table(spark, data_dir, "documents")
    held_out = _in_fold(2, 7)
    model = fit_class_model(docs.filter(~held_out))
    train_tokens = lit(model.tokens).cast("long").alias("train_tokens")
    return model.score(docs).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        train_tokens,
        "base_score",
        "score",
        "perplexity",
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash of three-word shingles and its connected component at Hamming distance <= 2."""
    components_df = near_duplicate_groups(read_table(spark, data_dir, "documents"))
    return components_df.selectExpr(
        "doc_id",
        "lower(lpad(hex(fingerprint), 16, '0')) AS fingerprint",
        "component_id",
    )


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's link count at a cosine threshold of 0.9, its connected component and whether it is kept."""
    components_df = near_duplicate_vectors(read_table(spark, data_dir, "embeddings"))
    return components_df.select("vec_id", "n_links", "component_id", "kept", "recall")


def repaired_conversations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each conversation's turns after applying the minimum-cost edits that make it well formed."""
    return explode_repaired_turns(
        repair_conversations(read_table(spark, data_dir, "conversations"))
    )


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project each vector onto the top 16 principal components, scaled to unit variance."""
    vectors = read_table(spark, data_dir, "embeddings").select("vec_id", "embedding")
    return fit_whitening(vectors).apply(vectors).drop("embedding")
