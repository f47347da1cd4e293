import random
from os.path import commonprefix

import pytest

from grossup.errors import SettingsError
from grossup.llm.line_dedup import dedup_lines
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, collect_sorted, random_text


def within_one_edit(left: str, right: str) -> bool:
    shorter, longer = sorted((left, right), key=len)
    prefix_len = len(commonprefix([left, right]))
    return (
        len(longer) - len(shorter) <= 1
        and longer[prefix_len + 1 :]
        == shorter[prefix_len + (len(left) == len(right)) :]
    )


def reference_dedup(texts: list[str | None], min_fuzzy_chars: int) -> list[str | None]:
    seen = []

    def should_keep(line: str) -> bool:
        fuzzy_candidates = (
            earlier
            for earlier in seen
            if min(len(earlier), len(line)) >= min_fuzzy_chars
        )
        is_duplicate = line in seen or any(
            within_one_edit(line, earlier) for earlier in fuzzy_candidates
        )
        seen.append(line)
        return not is_duplicate or not line.encode().strip()

    return [text and "\n".join(filter(should_keep, text.split("\n"))) for text in texts]


def apply_random_edit(line: str, rng: random.Random) -> str:
    pos = rng.choice(
        [
            0,
            len(line) // 2,
            31,
            32,
            33,
            len(line) - 1,
            len(line),
            rng.randrange(len(line) + 1),
        ]
    )
    return (
        line[:pos] + rng.choice(["", "a", "é", "😀"]) + line[pos + rng.randint(0, 1) :]
    )


@pytest.mark.parametrize("min_fuzzy_chars", [1, 2, 20])
def test_matches_brute_force_pairwise_dedup(spark, at_scale, min_fuzzy_chars):
    rng = random.Random(min_fuzzy_chars)
    lines = [
        "".join(rng.choices("ab é", k=size))
        for size in (2, 3, 19, 20, 21, 31, 32, 33, 64, 65, 200) * 6
    ]
    for _ in range(500):
        lines.append(apply_random_edit(rng.choice(lines), rng))
    rng.shuffle(lines)
    texts = [
        "\n".join(lines[start : start + 5]) for start in range(0, len(lines), 5)
    ] + EDGE_CASE_TEXTS * 2
    rows = collect_sorted(
        dedup_lines(documents(spark, texts), min_fuzzy_chars=min_fuzzy_chars)
    )
    assert [row.deduped_text for row in rows] == reference_dedup(texts, min_fuzzy_chars)


def test_fuzzy_matching_applies_to_short_lines_by_default(spark):
    docs_df = documents(
        spark, ["Page 1 of 10\na", "Page 2 of 10\nb\n\nax\nPage 3 of 11"]
    )
    assert [row.deduped_text for row in collect_sorted(dedup_lines(docs_df))] == [
        "Page 1 of 10\na",
        "\nPage 3 of 11",
    ]


def test_very_long_line_matches_single_edit_but_not_transposition(spark):
    head = random_text(30_000, 1)
    tail = random_text(20_000, 2)
    texts = [f"{head}{middle}{tail}" for middle in ("xy", "yx", "xyz")]
    assert [
        row.n_removed_lines
        for row in collect_sorted(dedup_lines(documents(spark, texts)))
    ] == [0, 0, 1]


def test_zero_max_edits_removes_only_exact_duplicates(spark):
    line = random_text(10, 1)
    docs_df = documents(spark, [f"{line}\n\n{line}", f"{line}!\n\n{line}"])
    assert [
        row.deduped_text for row in collect_sorted(dedup_lines(docs_df, max_edits=0))
    ] == [f"{line}\n", f"{line}!\n"]
    with pytest.raises(SettingsError):
        dedup_lines(docs_df, max_edits=-1)
