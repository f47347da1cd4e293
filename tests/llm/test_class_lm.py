import math
import random
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from grossup.llm import count_blocks, jobs
from grossup.llm.class_lm import END, fit_class_model
from grossup.llm.exchange import log_likelihood, compute_move_gains
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, collect_sorted, stored


def tokens(text: str | None) -> list[str]:
    return [word.decode() for word in (text or "").encode().lower().split()] + [END]


@pytest.mark.parametrize("seed", range(20))
def test_move_gains_match_full_likelihood_recomputation(seed):
    rng = np.random.default_rng(seed)
    bigrams = rng.poisson(rng.exponential(3, (9, 9))).astype(float)
    class_of = rng.integers(0, 4, 9)

    def class_counts(target_class: int) -> np.ndarray:
        membership = np.eye(4)[[target_class, *class_of[1:]]]
        return membership.T @ bigrams @ membership

    next_counts, prev_counts = (
        np.bincount(class_of[1:], counts[1:], 4)
        for counts in (bigrams[0], bigrams[:, 0])
    )
    (gains,) = compute_move_gains(
        class_counts(class_of[0]),
        class_of[:1],
        next_counts[None],
        prev_counts[None],
        bigrams[0, :1],
    )
    likelihoods = np.array(
        [log_likelihood(class_counts(candidate)) for candidate in range(4)]
    )
    assert gains == pytest.approx(likelihoods - likelihoods[class_of[0]])


def test_converges_to_local_optimum_with_zero_count_floor_and_tolerance(
    spark, monkeypatch
):
    monkeypatch.setattr(count_blocks, "PARTS_PER_DEAL", 3)
    texts = ["the cat sat", "a dog ran", "the dog sat", "a cat ran", "the bird flew"]
    model = fit_class_model(
        documents(spark, texts), classes=3, count_floor=0, tolerance=0
    )
    class_of = {
        row.word: model.class_of[row.unit] for row in model.vocabulary.collect()
    }

    def likelihood(assignment: dict[str, int]) -> float:
        sequence = [assignment[token] for text in texts for token in tokens(text)]
        counts = np.zeros((3, 3))
        np.add.at(counts, (np.roll(sequence, 1), sequence), 1)
        return log_likelihood(counts)

    assert model.converged and model.passes > 0
    move_likelihoods = (
        likelihood(class_of | {word: candidate})
        for word in class_of
        for candidate in range(3)
    )
    assert max(move_likelihoods) == pytest.approx(likelihood(class_of))
    assert not fit_class_model(
        documents(spark, texts), classes=3, count_floor=0, passes=0
    ).converged


def test_learns_word_order_and_scores_match_model_probabilities(spark, at_scale):
    rng = random.Random(0)
    roles = [[f"{role}{i}" for i in range(8)] for role in ("who", "does", "what")]
    texts = [
        " ".join(rng.choice(role) for role in roles * 4) for _ in range(200)
    ] + EDGE_CASE_TEXTS
    model = fit_class_model(
        documents(spark, texts), classes=6, passes=10, listed_words=25
    )

    counts = Counter(token for text in texts for token in tokens(text))
    eval_texts = [
        "who1 does2 what3",
        "what3 does2 who1",
        "who1 unheard",
        *EDGE_CASE_TEXTS,
    ] + ["one one"] * 99

    def class_of(word: str) -> int:
        return model.class_of[model.lexicon.locate(pa.array([word]))[0][0]]

    def bigram_prob(previous: str, word: str) -> float:
        emission = (counts[word] + 1) / model.class_mass[class_of(word)]
        return model.transitions[class_of(previous), class_of(word)] * emission

    rows = collect_sorted(model.score(documents(spark, eval_texts)))
    for row, sequence in zip(rows, map(tokens, eval_texts), strict=True):
        assert row.score == pytest.approx(
            sum(map(math.log10, map(bigram_prob, [END, *sequence], sequence)))
        )
    oov_prob = (model.transitions[class_of("who1")] / model.class_mass).sum()
    assert sum(
        bigram_prob("who1", word) for word in counts
    ) + oov_prob == pytest.approx(1)
    assert rows[0].base_score == pytest.approx(rows[1].base_score)
    assert rows[0].score > rows[0].base_score + 1 > rows[1].score + 4


def test_many_words_with_same_suffix_are_clustered_by_context(spark):
    texts = [f"{('left', 'right')[i % 2]} w{i:04}ing " * 5 for i in range(5000)]
    model = fit_class_model(documents(spark, texts), classes=4)
    eval_texts = ["left w4998ing", "left w4999ing", "right w4999ing", "right w4998ing"]
    scores = [
        row.score for row in collect_sorted(model.score(documents(spark, eval_texts)))
    ]
    assert scores[0] > scores[1] + 1 and scores[2] > scores[3] + 1


def test_join_lookup_clusters_and_scores_like_in_memory_lexicon(spark, at_scale):
    rng = random.Random(1)
    words = ["long" * 30, *(f"w{i}" for i in range(300))]
    texts = [
        " ".join(rng.choices(words, [1 / rank for rank in range(1, 302)], k=30))
        for _ in range(200)
    ] + EDGE_CASE_TEXTS
    docs_df = documents(spark, texts)
    sequence = [token for text in texts for token in tokens(text)]
    lexicon_model, join_model = (
        fit_class_model(docs_df, classes=5, passes=2, listed_words=limit)
        for limit in (1000, 7)
    )
    assert np.array_equal(lexicon_model.class_of, join_model.class_of)

    counts = Counter(sequence)
    unit_ids = {row.word: row.unit for row in join_model.vocabulary.dropna().collect()}
    assert unit_ids.keys() == {word for word, n in counts.items() if n > 5} and len(
        set(unit_ids.values())
    ) == len(unit_ids)
    class_of = {
        word: join_model.class_of[
            unit_ids.get(word, zlib.crc32(word[-3:].encode()) % 1024)
        ]
        for word in counts
    }
    bigrams = np.zeros((5, 5))
    for previous, word in zip([END, *sequence], sequence):
        bigrams[class_of[previous], class_of[word]] += 1
    n_successors = (bigrams > 0).sum(axis=1, keepdims=True)
    priors = (bigrams.sum(axis=0) + 1) / (len(sequence) + 5)
    assert join_model.transitions == pytest.approx(
        (bigrams + n_successors * priors)
        / (bigrams.sum(axis=1)[:, None] + n_successors)
    )

    def bigram_log_prob(previous: str, word: str) -> float:
        emission = (counts[word] + 1) / join_model.class_mass[class_of[word]]
        return math.log10(
            join_model.transitions[class_of[previous], class_of[word]] * emission
        )

    expected = [
        sum(map(bigram_log_prob, [END, *doc_tokens], doc_tokens))
        for doc_tokens in map(tokens, texts)
    ]
    assert [
        row.score for row in collect_sorted(join_model.score(docs_df))
    ] == pytest.approx(expected)


def test_job_has_exact_counts_and_beats_unigram_baseline_on_held_out_set(
    spark, medium_dir
):
    tokens_by_doc = {doc["doc_id"]: tokens(doc["text"]) for doc in stored(medium_dir)}
    held_out = {
        doc_id for doc_id in tokens_by_doc if zlib.crc32(str(doc_id).encode()) % 7 == 2
    }
    counts = Counter(
        token
        for doc_id, doc_tokens in tokens_by_doc.items()
        if doc_id not in held_out
        for token in doc_tokens
    )
    total = counts.total()

    rows = collect_sorted(jobs.language_model_scores(spark, medium_dir))
    for row, (doc_id, doc_tokens) in zip(rows, tokens_by_doc.items(), strict=True):
        n_in_vocab = sum(token in counts for token in doc_tokens)
        assert tuple(row)[:5] == (
            doc_id,
            doc_id in held_out,
            len(doc_tokens),
            n_in_vocab,
            total,
        )
        unigram_score = sum(
            math.log10((counts[token] + 1) / (total + len(counts) + 1))
            for token in doc_tokens
        )
        assert row.base_score == pytest.approx(unigram_score, rel=1e-10)
    assert sum(row.score - row.base_score for row in rows if row.held_out) > 0
