import math
import zlib
from collections import Counter

import numpy as np
import pytest
import regex

from grossup.llm import attention, jobs, quality_model
from grossup.llm.quality_model import fit_quality_model
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    collect_sorted,
    random_text,
    stored,
    table,
)

LABELS_SCHEMA = "doc_id long, quality int"


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    bag_sizes = np.array([1, 4, 2])
    labels = np.array([1.0, 0.0, 1.0])
    instances = rng.normal(size=(7, 5))
    shapes = {
        name: value.shape for name, value in attention.init_weights(5, rng).items()
    }
    weights = {name: rng.normal(0, 0.3, shape) for name, shape in shapes.items()}

    def loss(name: str, delta: np.ndarray) -> float:
        score = attention.forward(
            weights | {name: weights[name] + delta}, instances, bag_sizes
        ).score
        return -np.log(np.where(labels == 1, score, 1 - score)).mean()

    for name, gradient in attention.compute_gradients(
        weights, instances, bag_sizes, labels
    ).items():
        delta = rng.normal(0, 1e-6, shapes[name])
        assert (gradient * delta).sum() == pytest.approx(
            (loss(name, delta) - loss(name, -delta)) / 2, rel=1e-4
        )


def reference_passage_features(text: str, passage_words: int) -> list[list[float]]:
    words = [word.decode() for word in text.encode().split()]

    def find_repeated_positions(ngram_size: int) -> set[int]:
        ngrams = [
            tuple(words[i : i + ngram_size]) for i in range(len(words) - ngram_size + 1)
        ]
        return {
            i + offset
            for i, ngram in enumerate(ngrams)
            if ngrams.count(ngram) > 1
            for offset in range(ngram_size)
        }

    def extract_features(positions: list[int]) -> list[float]:
        passage = [words[i] for i in positions]
        size = max(len(positions), 1)
        style_counts = [
            sum(bool(regex.search(pattern, word)) for word in passage)
            for pattern in quality_model.WORD_SHAPES
        ]
        style_counts += [
            len(find_repeated_positions(ngram_size).intersection(positions))
            for ngram_size in (1, 3, 8)
        ]
        style_counts.append(sum(i > 0 and words[i] == words[i - 1] for i in positions))
        length_bins = Counter(
            sum(len(word) >= bound for bound in quality_model.WORD_LENGTH_BOUNDS)
            for word in passage
        )
        hash_buckets = Counter(
            zlib.crc32(word.lower().encode()) % 64 for word in passage
        )
        scaled_ratios = [
            8 * count / size
            for count in style_counts
            + [length_bins[bin_index] for bin_index in range(9)]
        ]
        return [
            *scaled_ratios,
            *(math.sqrt(hash_buckets[bucket] / size) for bucket in range(64)),
            len(positions) / passage_words,
        ]

    n_passages = max(math.ceil(len(words) / passage_words), 1)
    return [
        extract_features(
            [
                i
                for i in range(len(words))
                if i * n_passages // len(words) == passage_index
            ]
        )
        for passage_index in range(n_passages)
    ]


def test_scores_match_per_passage_reference(spark):
    rng = np.random.default_rng(1)
    shapes = {
        name: value.shape
        for name, value in attention.init_weights(quality_model.FEATURES, rng).items()
    }
    weights = {name: rng.normal(0, 0.2, shape) for name, shape in shapes.items()}
    feature_means = rng.random(quality_model.FEATURES)

    def reference_score(text: str | None) -> float:
        passages = reference_passage_features(text or "", 10)
        embedded = [
            np.tanh(
                (passage - feature_means) @ weights["embed"] + weights["embed_bias"]
            )
            for passage in passages
        ]
        gated = [
            np.tanh(row @ weights["content"]) / (1 + np.exp(-row @ weights["gate"]))
            for row in embedded
        ]
        pooled = np.average(
            embedded,
            axis=0,
            weights=[math.exp(row @ weights["attend"]) for row in gated],
        )
        return 1 / (
            1 + math.exp(-pooled @ weights["output"] - weights["output_bias"][0])
        )

    texts = [
        None,
        " ",
        "one",
        f"{random_text(9, 0)} Élan, élan élan NOW! 42 $$ {random_text(9, 0)} end.",
        random_text(95, 1),
    ]
    rows = collect_sorted(
        quality_model.QualityModel(weights, feature_means, 10).score(
            documents(spark, texts)
        )
    )
    assert [row.score for row in rows] == pytest.approx(
        list(map(reference_score, texts)), abs=1e-6
    )


def test_attention_identifies_spam_passage_from_document_labels(spark):
    def make_text(doc_id: int) -> str:
        # In odd-numbered documents, one of the five passages is synthetic spam.
        return " ".join(
            (
                "BUY!! $$$ " * 32
                if doc_id % 2 and i == doc_id % 5
                else random_text(64, doc_id * 5 + i)
            )
            for i in range(5)
        )

    docs_df = documents(spark, map(make_text, range(240)))
    model = fit_quality_model(
        docs_df,
        table(
            spark, LABELS_SCHEMA, [(doc_id, 1 - doc_id % 2) for doc_id in range(200)]
        ),
    )
    for row in collect_sorted(model.score(docs_df))[200:]:
        assert (row.score >= 0.5) == (row.doc_id % 2 == 0)
        assert sum(row.attention) == pytest.approx(1)
        assert row.doc_id % 2 == 0 or np.argmax(row.attention) == row.doc_id % 5


def test_job_beats_majority_class_baseline_on_held_out_labels(spark, large_dir):
    rows_by_id = {
        row.doc_id: row for row in jobs.quality_scores(spark, large_dir).collect()
    }
    assert all(
        row.held_out == (zlib.crc32(str(doc_id).encode()) % 3 == 1)
        for doc_id, row in rows_by_id.items()
    )
    held_out_labels = [
        label
        for label in stored(large_dir, "labels")
        if rows_by_id[label["doc_id"]].held_out
    ]
    n_errors = sum(
        rows_by_id[label["doc_id"]].predicted != label["quality"]
        for label in held_out_labels
    )
    assert n_errors < 0.5 * sum(label["quality"] == 0 for label in held_out_labels)


def test_training_sample_respects_document_and_passage_limits(spark, monkeypatch):
    sample_sizes = []
    monkeypatch.setattr(
        quality_model,
        "train",
        lambda passages, bag_sizes, *_: sample_sizes.append(
            (len(bag_sizes), len(passages))
        ),
    )
    docs_df = documents(spark, [random_text(100, i) for i in range(50)])
    labels_df = table(
        spark, LABELS_SCHEMA, [(doc_id, doc_id % 2) for doc_id in range(500)]
    )
    fit_quality_model(docs_df, labels_df, max_documents=10)
    fit_quality_model(docs_df, labels_df, max_passages=15)
    assert sample_sizes == [(10, 20), (7, 14)]


def test_scores_default_to_half_without_usable_labels(spark):
    docs_df = documents(spark, EDGE_CASE_TEXTS)
    model = fit_quality_model(
        docs_df, table(spark, LABELS_SCHEMA, [(0, None), (None, 1), (99, 1)])
    )
    assert [row.score for row in model.score(docs_df).collect()] == [0.5] * len(
        EDGE_CASE_TEXTS
    )
