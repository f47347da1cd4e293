import hashlib
import os
import random
from itertools import product

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from grossup.errors import SettingsError
from grossup.llm import jobs
from grossup.llm.automaton import START_STATE, compile_merges
from grossup.llm.bpe import DEFAULT_FILE, MAX_VECTORISED_WORD_BYTES, WordBpeTokenizer
from grossup.llm.lockstep import build_encoder_tables
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, collect_sorted, stored, table


@pytest.fixture(scope="module")
def library() -> Tokenizer:
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_FILE))


def apply_merges_in_order(word: str, merges: list[tuple[str, str]]) -> list[str]:
    tokens = [*word[:-1], word[-1] + "$"]
    for pair in merges:
        pos = 0
        while pos < len(tokens) - 1:
            if (tokens[pos], tokens[pos + 1]) == pair:
                tokens[pos : pos + 2] = ["".join(pair)]
            pos += 1
    return tokens


def random_merges(rng: random.Random) -> tuple[list[str], list[tuple[str, str]]]:
    vocab, merges = ["a", "b", "a$", "b$"], []
    for _ in range(14):
        left = rng.choice([token for token in vocab if "$" not in token])
        right = rng.choice(vocab)
        if left + right not in vocab:
            vocab.append(left + right)
            merges.append((left, right))
    return vocab, merges


@settings(max_examples=100, deadline=None)
@given(st.randoms(use_true_random=True))
def test_automaton_accepts_only_reference_bpe_tokenization(rng):
    vocab, merges = random_merges(rng)
    automaton = compile_merges(
        {token: token_id for token_id, token in enumerate(vocab)}, merges, "$"
    )

    for word in (
        "".join(letters)
        for size in range(1, 8)
        for letters in product("ab", repeat=size)
    ):
        assert [
            vocab[token_id] for token_id in automaton.encode(word)
        ] == apply_merges_in_order(word, merges)
    for (first, first_id), (last, last_id) in product(
        automaton.inner.items(), automaton.final.items()
    ):
        accepted = (
            automaton.step(automaton.step(START_STATE, first_id), last_id) is not None
        )
        assert accepted == (
            apply_merges_in_order(first + last, merges) == [first, last + "$"]
        )


@settings(max_examples=50, deadline=None)
@given(st.randoms(use_true_random=True))
def test_vectorised_encoder_matches_reference_bpe(rng):
    vocab, merges = random_merges(rng)
    vocab += [
        chr(byte) + suffix
        for byte in range(256)
        for suffix in ("", "$")
        if chr(byte) not in "ab$"
    ]
    # Use "</w>" as the end-of-word suffix so that a literal "$" can have its own inner and word-final tokens.
    full_vocab = [*(token.replace("$", "</w>") for token in vocab), "$", "$</w>"]
    merge_rules = [(left, right.replace("$", "</w>")) for left, right in merges]
    automaton = compile_merges(
        {token: token_id for token_id, token in enumerate(full_vocab)},
        merge_rules,
        "</w>",
    )
    tables = build_encoder_tables(automaton, lambda token: token.encode("latin-1"))

    words = ["".join(rng.choices("aaabbbc", k=rng.randint(1, 30))) for _ in range(100)]
    encoded = tables.encode(pa.array(words)).to_pylist()
    assert [[vocab[token_id] for token_id in ids] for ids in encoded] == [
        apply_merges_in_order(word, merges) for word in words
    ]


def test_encodes_batches_without_short_words_and_near_vectorised_length_limit(
    spark, library
):
    bpe = WordBpeTokenizer(spark)
    boundary_words = [
        ("thering" * 50)[: MAX_VECTORISED_WORD_BYTES + offset] for offset in (-1, 0, 1)
    ]
    for texts in (
        [None, " "],
        ["\N{NO-BREAK SPACE}"],
        ["<|endoftext|>"],
        boundary_words[2:],
        boundary_words,
    ):
        rows = collect_sorted(bpe.round_trip(documents(spark, texts).coalesce(1)))
        assert [row.token_ids for row in rows] == [
            library.encode(text or "").ids for text in texts
        ]


def test_matches_reference_tokenizer_on_edge_cases(spark, library):
    rng = random.Random(0)
    alphabet = [
        chr(codepoint)
        for codepoint in (
            *range(0x3000),
            *range(0x1F600, 0x1F650),
            *range(0x10D00, 0x10E00),
        )
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        "a" * 50_001,
        "<|startoftext|><|ENDOFTEXT|>",
        " ".join(f"a{c}'S{c}1" for c in alphabet),
    ]
    texts += [
        "".join(rng.choices(alphabet[: rng.choice([128, 0x300, 20_000])], k=60))
        for _ in range(300)
    ]
    bpe = WordBpeTokenizer(spark)
    for row, text in zip(
        collect_sorted(bpe.decode(bpe.encode(documents(spark, texts)))),
        texts,
        strict=True,
    ):
        assert row.token_ids == library.encode(text or "", add_special_tokens=False).ids
        assert row.decoded == library.decode(row.token_ids, skip_special_tokens=False)

    token_ids_df = table(
        spark,
        "doc_id long, token_ids array<int>",
        enumerate([None, [], [-1, 0, None, 10**6, 1]]),
    )
    assert [row.decoded for row in collect_sorted(bpe.decode(token_ids_df))] == [
        "",
        "",
        '! "',
    ]


def test_job_digests_match_reference_tokenizer(spark, small_dir, library):
    def digest(text: str) -> str:
        return hashlib.sha256(text.encode()).hexdigest()

    for row, doc in zip(
        collect_sorted(jobs.bpe_round_trip(spark, small_dir)),
        stored(small_dir),
        strict=True,
    ):
        ids = library.encode(doc["text"], add_special_tokens=False).ids
        assert tuple(row)[1:] == (
            len(ids),
            digest(" ".join(map(str, ids))),
            digest(library.decode(ids, False)),
        )


def test_rejects_unsupported_tokenizers(spark):
    with pytest.raises(SettingsError):
        WordBpeTokenizer(
            spark, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
        )
    with pytest.raises(ValueError, match="before making it"):
        compile_merges({"a": 0, "aa": 1, "aaa": 2}, [("aa", "a"), ("a", "a")], "$")
    with pytest.raises(ValueError, match="lacks a token"):
        build_encoder_tables(compile_merges({"a": 0, "a$": 1}, [], "$"), str.encode)
