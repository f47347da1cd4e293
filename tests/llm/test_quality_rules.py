import random
import re
from collections import Counter

import duckdb

from grossup.llm.jobs_sql import QUALITY_VERDICTS
from grossup.llm.quality_rules import apply_quality_rules, with_text_metrics
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    collect_sorted,
    random_text,
    stored,
    table,
)

SCHEMA = "doc_id long, text string, source string"


def reference_metrics(text: str | None) -> tuple:
    words = [word.decode() for word in (text or "").encode().split()]
    lines = [line for line in (text or "").split("\n") if line.encode().split()]
    ngrams = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        i + offset
        for i, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for offset in range(8)
    }
    n_symbols = sum(char in "#*$%&|<>" for char in text or "")
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(repeated_positions),
        len(lines) - len(set(lines)),
    )


def test_text_metrics_match_reference(spark, small_dir):
    eight_words = random_text(8, 1)
    texts = [
        *EDGE_CASE_TEXTS,
        eight_words,
        eight_words,
        "a " * 8,
        "a " * 9,
        "x\nx \nx\n \n \nx\r",
        f"{eight_words} z {eight_words}",
    ]
    texts += [doc["text"] for doc in stored(small_dir)]
    rows = collect_sorted(with_text_metrics(documents(spark, texts)))
    assert [tuple(row)[3:] for row in rows] == [
        reference_metrics(text) for text in texts
    ]


def test_removes_boilerplate_per_host_and_rejects_depleted_documents(spark, at_scale):
    footer = random_text(25, 0)
    rows = [
        (doc_id, f"{random_text(40, doc_id)}\n\n{footer} page {doc_id * 7}", "shop")
        for doc_id in (1, 2, 3)
    ]
    rows.append((4, f"sale\n  {footer.upper()}\tPAGE 1", "shop"))
    rows += [
        (doc_id, f"{random_text(40, doc_id)}\n{footer} page 1", None)
        for doc_id in (5, 6, 7)
    ]
    result = collect_sorted(apply_quality_rules(table(spark, SCHEMA, rows)))
    assert [row.n_removed_lines for row in result] == [1, 1, 1, 1, 0, 0, 0]
    assert [row.doc_id for row in result if not row.kept] == [4]
    assert (result[0].clean_text, result[3].clean_text) == (
        random_text(40, 1) + "\n",
        "sale",
    )


def test_boilerplate_removal_matches_brute_force(spark):
    rng = random.Random(0)
    shared_lines = [f"{random_text(6, i)} page 1" for i in range(25)]

    def random_line() -> str:
        base_line = rng.choice(shared_lines)
        variants = [
            base_line.upper(),
            base_line.replace(" ", " \t"),
            f" {base_line}{rng.randrange(99)}\r",
        ]
        return rng.choice(
            [
                base_line,
                rng.choice(variants),
                " ",
                random_text(9, rng.randrange(100, 10_000)),
            ]
        )

    def normalise_lines(text: str) -> list[str]:
        return [
            re.sub("[0-9]+", "0", " ".join(line.lower().split()))
            for line in text.split("\n")
        ]

    rows = [
        ("\n".join(random_line() for _ in range(5)), rng.choice(["a", "b", None]))
        for _ in range(100)
    ]
    rows += rng.sample(rows, 30)

    def compute_expected(text: str, host: str | None) -> tuple[str, bool]:
        host_docs = [
            normalise_lines(doc_text)
            for doc_text, doc_host in set(rows)
            if doc_host == host
        ]
        boilerplate_mask = [
            bool(line) and sum(line in doc_lines for doc_lines in host_docs) > 3
            for line in normalise_lines(text)
        ]
        remaining_chars = len(text) - sum(
            len(line) + 1
            for line, is_boilerplate in zip(text.split("\n"), boilerplate_mask)
            if is_boilerplate
        )
        clean_text = "\n".join(
            line
            for line, is_boilerplate in zip(text.split("\n"), boilerplate_mask)
            if not is_boilerplate
        )
        return clean_text, any(boilerplate_mask) and (
            remaining_chars < 50 or 4 * remaining_chars < len(text)
        )

    result = collect_sorted(
        apply_quality_rules(
            table(spark, SCHEMA, [(doc_id, *row) for doc_id, row in enumerate(rows)])
        )
    )
    assert [(row.clean_text, row.depleted) for row in result] == [
        compute_expected(*row) for row in rows
    ]
    assert {row.depleted for row in result if row.n_removed_lines} == {True, False}


def test_boilerplate_detection_counts_only_distinct_texts(spark):
    texts = [random_text(30, 0)] * 30 + [
        f"{random_text(30, i)}\nshared by five" for i in range(1, 6)
    ]
    texts += [random_text(30, i) for i in range(6, 10)]
    result = apply_quality_rules(documents(spark, texts)).collect()
    assert all(
        row.kept and row.clean_text == row.text.removesuffix("\nshared by five")
        for row in result
    )


def test_removes_footer_regardless_of_host_size(spark):
    footer = random_text(30, 10_000)
    line_at_threshold = random_text(5, 10_001)
    texts = [f"{random_text(2, i)}\n{footer}" for i in range(50)]
    texts += [f"{random_text(20, i)}\n{line_at_threshold}" for i in range(50, 53)]
    texts += [random_text(20, i) for i in range(53, 10_000)]
    docs_df = documents(spark, texts)
    expected = [(1, False)] * 50 + [(0, True)] * 9950
    assert [
        (row.n_removed_lines, row.kept)
        for row in collect_sorted(apply_quality_rules(docs_df))
    ] == expected
    with duckdb.connect() as connection:
        connection.register("documents", docs_df.toArrow())
        assert (
            connection.sql(QUALITY_VERDICTS)
            .order("doc_id")
            .select("n_removed_lines, kept")
            .fetchall()
            == expected
        )


def test_length_and_repetition_thresholds_are_inclusive(spark):
    repeated_prefix = f"{random_text(9, 1)} {random_text(9, 1)} "
    texts = [
        random_text(19, 0),
        random_text(20, 0),
        repeated_prefix + random_text(42, 2),
        repeated_prefix + random_text(41, 3),
        None,
    ]
    result = collect_sorted(apply_quality_rules(documents(spark, texts)))
    assert (
        [row.base_failed for row in result]
        == [not row.kept for row in result]
        == [True, False, False, True, True]
    )
