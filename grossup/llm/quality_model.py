"""Attention-based multiple-instance quality classifier that treats each document as a bag of passages."""

from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, lit, xxhash64

from grossup.llm.attention import Weights, forward, train
from grossup.llm.batches import (
    to_list_array,
    repeated_window_mask,
    sizes_to_offsets,
    split_words,
    with_arrow_columns,
)
from grossup.llm.documents import text_or_empty
from grossup.operators.frames import aggregate
from grossup.sources.scratch import materialise

# Each pattern yields one feature: the fraction of a passage's words that match it.
WORD_SHAPES = (
    r"^\p{Ll}+$",
    r"^\p{Lu}\p{Ll}",
    r"\p{Lu}\p{Lu}",
    r"\p{N}",
    r"^[^\p{L}\p{N}]+$",
    r"[^\p{L}\p{N}.,;:!?'\"()-]",
    r"\.$",
    r"[,;:]$",
    r"[!?]$",
)
WORD_LENGTH_BOUNDS = (2, 3, 4, 6, 8, 11, 15, 25)
REPEAT_WIDTHS = (1, 3, 8)
WORD_BUCKETS = 64

# The two extra features are the fraction of words equal to the previous word, and the relative passage length.
FEATURES = (
    len(WORD_SHAPES)
    + len(WORD_LENGTH_BOUNDS)
    + 1
    + len(REPEAT_WIDTHS)
    + WORD_BUCKETS
    + 2
)

# Style features vary by about 0.1, so rescale them to vary by about 1.
STYLE_SCALE = 8.0


@dataclass(frozen=True)
class QualityModel:
    weights: Weights
    centre: np.ndarray
    passage_words: int

    def score(self, docs: DataFrame) -> DataFrame:
        """Add ``score``, the probability of label 1, and per-passage ``attention`` weights that sum to 1.

        Only the text is used, without truncation. A null or empty text is treated as one empty passage. Rows are
        scored independently, so duplicate texts get the same result regardless of id. Empty input returns an
        empty DataFrame. Other columns are preserved unless they share a name with an output column.
        """
        weights = self.weights
        feature_means = self.centre
        passage_words = self.passage_words

        def score_texts(texts: pa.Array) -> tuple:
            features, bag_sizes = encode_passages(texts, passage_words)
            result = forward(weights, features - feature_means, bag_sizes)
            return result.score, to_list_array(result.attention, bag_sizes)

        return with_arrow_columns(
            docs, score_texts, "score double, attention array<double>", text_or_empty()
        )


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    label: str = "quality",
    max_documents: int = 8_000,
    max_passages: int = 80_000,
    passage_words: int = 64,
    steps: int = 500,
    seed: int = 0,
) -> QualityModel:
    """Train on the documents labelled in ``labels`` (``doc_id`` and a 0/1 column named by ``label``).

    Whole documents are sampled by a hash of their id, up to ``max_documents`` documents and ``max_passages``
    passages in total. Passages are encoded on the executors, so no raw text is collected to the driver. Null ids
    and labels are ignored, labels are averaged per id, and duplicate rows count once. With no training data,
    the model scores every document 0.5.
    """
    mean_labels = aggregate(
        labels.select("doc_id", col(label).alias("label")).dropna(),
        ["doc_id"],
        label="avg(label)",
    )
    matched_labels = mean_labels.join(
        docs.select("doc_id").distinct(), "doc_id", "left_semi"
    )
    sampled_labels = materialise(
        matched_labels.orderBy(xxhash64("doc_id", lit(seed)), "doc_id").limit(
            max_documents
        ),
        "drawn",
    )
    texts = docs.select("doc_id", text_or_empty().alias("text")).join(
        broadcast(sampled_labels), "doc_id"
    )

    def encode_batch(batch: pa.Array) -> tuple:
        features, bag_sizes = encode_passages(batch, passage_words)
        return [
            bag.tobytes()
            for bag in np.split(features, sizes_to_offsets(bag_sizes)[1:-1])
        ], bag_sizes

    encoded = with_arrow_columns(
        texts, encode_batch, "passages binary, size long", "text"
    )
    sample_key = xxhash64("doc_id", "text", lit(seed)).alias("draw")
    bags = materialise(
        encoded.select(sample_key, "label", "size", "passages").dropDuplicates(
            ["draw"]
        ),
        "bags",
    )
    eligible = bags.filter(col("size") <= max_passages)
    sizes_by_key = (
        eligible.select("draw", "size").orderBy("draw").limit(max_documents).toArrow()
    )
    keys_within_budget = sizes_by_key["draw"].to_numpy()[
        np.cumsum(sizes_by_key["size"].to_numpy()) <= max_passages
    ]
    sample = eligible.filter(
        col("draw") <= int(keys_within_budget[-1])
        if len(keys_within_budget)
        else lit(False)
    )

    table = sample.toArrow().sort_by("draw")
    features = np.frombuffer(
        b"".join(table["passages"].to_pylist()), np.float32
    ).reshape(-1, FEATURES)
    feature_means = features.sum(axis=0) / max(len(features), 1)
    weights = train(
        features - feature_means,
        table["size"].to_numpy(),
        table["label"].to_numpy(),
        steps,
        seed,
    )
    return QualityModel(weights, feature_means, passage_words)


def encode_passages(
    texts: pa.Array, passage_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return a feature matrix with one row per passage, and the number of passages in each text.

    Each text is split evenly into passages of at most ``passage_words`` words. Features are relative word
    frequencies: by word shape, by word length, within n-grams repeated in the text, and by hash bucket.
    """
    words = split_words(texts)
    bag_sizes = np.maximum(-(-words.per_text // passage_words), 1)
    word_pos = (
        np.arange(len(words.code)) - sizes_to_offsets(words.per_text)[words.text_no]
    )
    passage_idx = (
        sizes_to_offsets(bag_sizes)[words.text_no]
        + word_pos * bag_sizes[words.text_no] // words.per_text[words.text_no]
    )
    n_passages = int(bag_sizes.sum())
    word_counts = np.bincount(passage_idx, minlength=n_passages)

    def count_by_bucket(vocab_buckets: np.ndarray, n_buckets: int) -> np.ndarray:
        return np.bincount(
            passage_idx * n_buckets + vocab_buckets[words.code],
            minlength=n_passages * n_buckets,
        ).reshape(-1, n_buckets)

    shape_matches = (
        pc.match_substring_regex(words.vocabulary, pattern) for pattern in WORD_SHAPES
    )
    masks = [
        matches.to_numpy(zero_copy_only=False)[words.code] for matches in shape_matches
    ]
    masks += [repeated_window_mask(words, width) for width in REPEAT_WIDTHS]
    masks.append((words.code == np.roll(words.code, 1)) & (word_pos > 0))
    mask_counts = [
        np.bincount(passage_idx[mask], minlength=n_passages) for mask in masks
    ]
    length_buckets = np.searchsorted(
        WORD_LENGTH_BOUNDS, pc.utf8_length(words.vocabulary).to_numpy(), side="right"
    )
    style_counts = np.column_stack(
        [*mask_counts, count_by_bucket(length_buckets, len(WORD_LENGTH_BOUNDS) + 1)]
    )

    lowercase_vocab = (
        pc.utf8_lower(words.vocabulary).cast(pa.large_binary()).to_pylist()
    )
    hashed_counts = count_by_bucket(
        np.fromiter(map(crc32, lowercase_vocab), np.int64) % WORD_BUCKETS, WORD_BUCKETS
    )
    inv_word_counts = 1 / np.maximum(word_counts, 1)[:, None]
    features = [
        STYLE_SCALE * style_counts * inv_word_counts,
        np.sqrt(hashed_counts * inv_word_counts),
        word_counts / passage_words,
    ]
    return np.column_stack(features).astype(np.float32), bag_sizes
