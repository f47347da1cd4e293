import base64
import os
import random
from pathlib import Path

import pytest
import tiktoken

from grossup.llm import jobs
from grossup.llm.documents import read_table
from grossup.llm.pii import build_masking_edits
from grossup.llm.token_counts import DEFAULT_FILE, TokenCounter
from grossup.sources.scratch import materialise
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    collect_sorted,
    random_text,
    stored,
    table,
)

PRE_TOKEN_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
EDITS_SCHEMA = "doc_id long, start int, end int, replacement string"


@pytest.fixture(scope="module")
def count():
    lines = map(
        bytes.split,
        Path(os.environ["TOKENIZER_DIR"], DEFAULT_FILE).read_bytes().splitlines(),
    )
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    encoding = tiktoken.Encoding(
        "whole", pat_str=PRE_TOKEN_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    return lambda text: len(encoding.encode_ordinary(text or ""))


def test_incremental_counts_match_full_reencoding_after_each_edit_batch(spark, count):
    rng = random.Random(0)

    def random_string(n_fragments: int) -> str:
        return "".join(
            rng.choices(
                [
                    " ",
                    "  ",
                    "\n",
                    "the",
                    "re",
                    "'",
                    "'s",
                    "l",
                    "é",
                    "東",
                    "。",
                    "12",
                    "!",
                ],
                k=n_fragments,
            )
        )

    counter = TokenCounter(spark, leaf_chars=4)
    texts = EDGE_CASE_TEXTS + [random_string(rng.randrange(80)) for _ in range(300)]
    indexed_df = counter.index(documents(spark, texts))
    assert [row.n_tokens for row in collect_sorted(indexed_df)] == list(
        map(count, texts)
    )

    for _ in range(3):
        edits = []
        for doc_id, text in enumerate(texts):
            offsets = sorted(
                set(rng.choices(range(len(text or "") + 1), k=6)), reverse=True
            )
            for end, start in zip(offsets[::2], [*offsets[1::2], 0]):
                end = rng.choice([start, end])
                replacement = random_string(rng.choice([0, 1, 30]))
                edits.append((doc_id, start, end, replacement))
                texts[doc_id] = (
                    (texts[doc_id] or "")[:start]
                    + replacement
                    + (texts[doc_id] or "")[end:]
                )
        indexed_df = materialise(
            counter.apply_edits(indexed_df, table(spark, EDITS_SCHEMA, edits))
        )
        assert [(row.text, row.n_tokens) for row in collect_sorted(indexed_df)] == [
            (text, count(text)) for text in texts
        ]


def test_small_edit_to_long_text_reencodes_few_characters(spark, count):
    counter = TokenCounter(spark)
    text = random_text(100_000, 1)
    edits_df = table(spark, EDITS_SCHEMA, [(0, 300_000, 300_005, " new words ")])
    row = counter.apply_edits(counter.index(documents(spark, [text])), edits_df).first()
    assert row.reencoded_chars < 1000
    assert (row.n_tokens, row.token_change) == (
        count(row.text),
        count(row.text) - count(text),
    )


def test_counts_tokens_in_very_long_whitespace_run(spark):
    # This vocabulary has no multi-space token.
    assert (
        TokenCounter(spark)
        .index(documents(spark, [" " * 1_500_000 + "x"]))
        .first()
        .n_tokens
        == 1_500_000
    )


def test_handles_overlapping_duplicate_and_invalid_edits(spark):
    edits = [
        (0, 0, 4, "X"),
        (0, 2, 3, None),
        (1, -5, 99, "all"),
        (2, 3, 1, "+"),
        (2, 3, 1, "+"),
    ]
    edits += [(3, None, 1, "x"), (None, 0, 1, "x"), (99, 0, 1, "x"), (4, 7, 9, "new")]
    counter = TokenCounter(spark)
    indexed_df = counter.index(
        documents(spark, ["abcdef", "abcdef", "abcdef", None, None])
    )
    rows = collect_sorted(
        counter.apply_edits(indexed_df, table(spark, EDITS_SCHEMA, edits))
    )
    assert [(row.text, row.n_edits) for row in rows] == [
        ("Xdef", 2),
        ("all", 1),
        ("abc+def", 1),
        (None, 0),
        ("new", 1),
    ]


def test_job_counts_tokens_before_and_after_masking(spark, small_dir, count):
    texts = {doc["doc_id"]: doc["text"] for doc in stored(small_dir)}
    masked = dict(texts)
    for doc_id, start, end, mask in sorted(
        build_masking_edits(read_table(spark, small_dir, "documents")).collect()
    )[::-1]:
        masked[doc_id] = masked[doc_id][:start] + mask + masked[doc_id][end:]
    assert masked != texts
    rows = collect_sorted(jobs.token_counts_after_masking(spark, small_dir))
    assert [tuple(row)[:3] for row in rows] == [
        (doc_id, count(texts[doc_id]), count(masked[doc_id])) for doc_id in texts
    ]
