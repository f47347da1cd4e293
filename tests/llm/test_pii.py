"""Test PII detection and redaction. All addresses, numbers and names are synthetic."""

import hashlib
import math
import random
import re

from grossup.llm import jobs
from grossup.llm.disclosure import DisclosurePolicy
from grossup.llm.pii import sanitise
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    collect_sorted,
    random_text,
    stored,
    table,
)

REFERENCE_PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([ -]?[0-9])+",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}


def is_valid(kind: str, value: str) -> bool:
    digits = [int(char) for char in value if char.isdigit()]
    if kind == "ip":
        return all(int(octet) <= 255 for octet in value.split("."))
    if kind == "card":
        luhn_sum = sum(
            sum(divmod(digit * (1 + pos % 2), 10))
            for pos, digit in enumerate(reversed(digits))
        )
        return 13 <= len(digits) <= 19 and luhn_sum % 10 == 0
    return kind == "email" or 9 <= len(digits) <= 15


def reference_spans(text: str | None) -> list[str]:
    matches = (
        (kind, match)
        for kind, pattern in REFERENCE_PATTERNS.items()
        for match in re.finditer(pattern, text or "")
    )
    return [
        f"{kind}:{match.start()}:{match.end()}"
        for kind, match in matches
        if is_valid(kind, match[0])
    ]


def test_job_spans_match_reference_regexes(spark, small_dir, tmp_path):
    rng = random.Random(0)
    fragments = [
        "a@b.c",
        "_d@e.f",
        "1.2.3.4",
        "256",
        "007",
        "4111 1111-1111 1111",
        "+1 (555) 010-9999",
        *" .-@+😀x1\n",
    ]
    texts = ["".join(rng.choices(fragments, k=12)) for _ in range(300)]
    texts += EDGE_CASE_TEXTS + [doc["text"] for doc in stored(small_dir)]
    documents(spark, texts).write.parquet(f"{tmp_path}/documents.parquet")

    for row, text in zip(
        collect_sorted(jobs.personal_data(spark, str(tmp_path))), texts, strict=True
    ):
        expected = reference_spans(text)
        assert [
            span
            for span in row.spans.split(",")
            if span and not span.startswith("term")
        ] == expected
        assert (
            row.base_sha256 == hashlib.sha256(",".join(expected).encode()).hexdigest()
        )
        assert tuple(row)[1:5] == tuple(
            sum(span.startswith(kind) for span in expected)
            for kind in REFERENCE_PATTERNS
        )
        assert (row.sanitised_text == text) == (row.spans == "")


def test_quasi_identifiers_are_generalised_or_redacted(spark, at_scale):
    texts = [
        f"{random_text(3, i)} the Zyxlor of Hartwell, Quimby: zq@mail.example"
        for i in range(4)
    ]
    texts += ["Quimby wrote to other@mail.example", "Quimby wrote nothing"]
    texts += [f"the harbour of {random_text(3, i)}" for i in range(10, 60)]
    # Exact duplicates are not independent evidence of co-occurrence, even when their terms are rare.
    texts += ["Vexmoor keeps 10.0.0.1"] * 5
    sanitised = [
        row.sanitised_text for row in collect_sorted(sanitise(documents(spark, texts)))
    ]

    # Zyxlor, Hartwell and "zyx*" have a disclosure score of 1. Quimby scores 1 + ln(4/6) / ln(61/4) = 0.85.
    assert (
        sanitised[0] == f"{random_text(3, 0)} the [REMOVED] of har*, [REMOVED]: [EMAIL]"
    )
    assert sanitised[4:6] == ["[REMOVED] wrote to [EMAIL]", "Quimby wrote nothing"]
    assert sanitised[6:56] == texts[6:56]
    assert sanitised[56] == "Vexmoor keeps [IP]"


def test_quasi_identifiers_are_redacted_regardless_of_distance_from_entity(spark):
    # The names, email address and card number are synthetic.
    texts = [f"Zyxlor {random_text(30, i)} zq@mail.example" for i in range(3)]
    texts += [
        f"Quimby is 42, card 4111 1111 1111 1111 {random_text(3, i)}"
        for i in range(3, 6)
    ]
    texts += [f"a card is {random_text(3, i)}" for i in range(10, 40)]
    sanitised = [
        row.sanitised_text for row in collect_sorted(sanitise(documents(spark, texts)))
    ]
    assert sanitised[0] == f"[REMOVED] {random_text(30, 0)} [EMAIL]"
    assert sanitised[3] == f"[REMOVED] is [REMOVED], card [CARD] {random_text(3, 3)}"
    assert sanitised[6:] == texts[6:]


def test_term_spans_match_brute_force_disclosure_scores(spark):
    rng = random.Random(4)
    words = [
        f"{word}{suffix}"
        for word in random_text(25, 0).split()
        for suffix in ("", "É𝐱")
    ]

    def make_text(doc_id: int) -> str:
        topic = doc_id % 6
        doc_words = rng.choices(words[8 * topic : 8 * topic + 9], k=3) + rng.choices(
            words, k=doc_id % 2
        )
        addresses = [f"p{topic}@x.example", f"q{topic // 2}@x.example", "", ""][
            : rng.choice([0, 1, 2, 2, 2])
        ]
        return "😀 ".join(doc_words + addresses * (topic < 5))

    texts = [make_text(doc_id) for doc_id in range(90)]
    texts += rng.sample(texts, 20)
    terms = [list(re.finditer(r"[^\W_]+", text)) for text in texts]
    stems = {
        term[0].lower(): term[0].lower()[:3] + "*"
        for matches in terms
        for term in matches
        if len(term[0]) > 3
    }
    forms = [
        {
            form
            for term in matches
            for form in (term[0].lower(), stems.get(term[0].lower()))
        }
        for matches in terms
    ]
    emails = [list(re.finditer(REFERENCE_PATTERNS["email"], text)) for text in texts]

    def disclosure_score(entity: str, form: str) -> float:
        entity_doc_ids = [
            doc_id
            for doc_id, matches in enumerate(emails)
            if entity in (email[0] for email in matches)
        ]
        cooccurrences = [
            texts[doc_id] for doc_id in entity_doc_ids if form in forms[doc_id]
        ]
        if len(set(cooccurrences)) < 3:
            return 0
        pmi = math.log(
            len(cooccurrences)
            * len(texts)
            / (len(entity_doc_ids) * sum(form in doc_forms for doc_forms in forms))
        )
        return pmi / math.log(len(texts) / len(entity_doc_ids))

    entities = {email[0] for matches in emails for email in matches}
    max_scores = {
        form: max(disclosure_score(entity, form) for entity in entities)
        for form in set().union(*forms)
        if form
    }

    def expected_spans(doc_id: int) -> list[tuple]:
        spans = [
            term
            for term in terms[doc_id]
            if max_scores[term[0].lower()] >= (0.7 if emails[doc_id] else 0.85)
        ]
        spans = [
            term
            for term in spans
            if not any(
                email.start() <= term.start() < email.end() for email in emails[doc_id]
            )
        ]
        span_stems = (stems.get(term[0].lower()) for term in spans)
        return [
            (*term.span(), stem if max_scores.get(stem, 1) < 0.7 else "[REMOVED]")
            for term, stem in zip(spans, span_stems)
        ]

    rows = collect_sorted(
        sanitise(
            documents(spark, texts),
            DisclosurePolicy(threshold=0.7, threshold_elsewhere=0.85),
        )
    )
    actual = [
        [tuple(span)[1:] for span in row.spans if span.kind == "term"] for row in rows
    ]
    assert actual == list(map(expected_spans, range(len(texts))))
    assert {span[2][-1] for spans in actual for span in spans} == {"*", "]"}


def test_protected_entities_are_masked_and_related_terms_generalised_via_taxonomy(
    spark, at_scale
):
    texts = [
        f"{random_text(2, i)} has Glim-Fever, takes Zorbex and vexol in Ulm"
        for i in range(3)
    ]
    texts += [
        f"{random_text(2, i)} has fever and takes aspirin in town" for i in range(3, 40)
    ]
    protected_df = table(
        spark,
        "entity string",
        [("glim fever",), ("GLIM  FEVER",), ("absent",), (None,), ("",)],
    )
    taxonomy_edges = [
        ("Zorbex", "antiviral"),
        ("antiviral", "A drug"),
        ("aspirin", "a drug"),
        ("a drug", "a thing"),
    ]
    taxonomy_edges += [
        ("vexol", "tonic"),
        ("tonic", "vexol"),
        ("town", None),
        (None, "x"),
    ]
    taxonomy_df = table(spark, "term string, broader string", taxonomy_edges)
    rows = collect_sorted(
        sanitise(documents(spark, texts), protected=protected_df, taxonomy=taxonomy_df)
    )
    assert (
        rows[0].sanitised_text
        == f"{random_text(2, 0)} has [ENTITY], takes A drug and [REMOVED] in [REMOVED]"
    )
    assert [row.sanitised_text for row in rows[3:]] == texts[3:]


def test_long_address_lists_avoid_entity_term_cross_join(spark):
    # Cross joining addresses with terms would produce 2.4 billion rows.
    address_list = ", ".join(f"Name{i} u{i}@mail.example" for i in range(20_000))
    rows = collect_sorted(
        sanitise(
            documents(spark, [*(f"{address_list} {i}" for i in range(3)), "a name"])
        )
    )
    assert rows[1].sanitised_text == ", ".join(["nam* [EMAIL]"] * 20_000) + " 1"


def test_handles_overlapping_spans_and_very_long_inputs(spark):
    texts = [
        "😀 +1 10.20.30.40 55 end",
        "7" * 200_000,
        "a" * 200_000 + " @",
        "x@y" + ".z" * 50_000,
        "a@b.c " * 5000,
    ]
    rows = collect_sorted(sanitise(documents(spark, texts)))
    assert [tuple(span)[:3] for span in rows[0].spans] == [
        ("phone", 2, 19),
        ("ip", 5, 16),
    ]
    assert [row.sanitised_text for row in rows] == [
        "😀 [PHONE] end",
        *texts[1:3],
        "[EMAIL]",
        "[EMAIL] " * 5000,
    ]
