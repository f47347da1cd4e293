"""Test conversation repair against a brute-force edit search. All conversation data is synthetic."""

import hashlib
import random
import re
from collections import defaultdict
from itertools import pairwise, product

import pytest
from pyspark.sql.functions import lit

from grossup.errors import SettingsError
from grossup.llm import conversations, jobs
from grossup.llm.conversations import (
    repair_conversations,
    explode_repaired_turns,
    summarise_repairs,
)
from grossup.llm.edit_search import START, EditCosts, EditSearch
from tests.llm.corpus import table

SCHEMA = "conv_id long, turn long, role string, text string"
WHITESPACE = " \t\n\x0b\x0c\r"


def get_turn_faults(turns: list[tuple[str, str]]) -> str:
    def classify_turn(pos: int, role: str, text: str) -> str:
        if not text.strip(WHITESPACE):
            return "b"
        return (
            "d"
            if (role, text) in turns[:pos]
            else "." if text.rstrip(WHITESPACE)[-1] in ".!?" else "t"
        )

    return "".join(classify_turn(pos, *turn) for pos, turn in enumerate(turns))


def brute_force_min_cost_repair(
    turns: list[tuple[str, str]], faults: str
) -> tuple[int, str, tuple]:
    """Find the minimum-cost edit script by trying every edit, keeping the best script per valid role-sequence prefix."""

    def extend_scripts(
        scripts: dict, op_code: str, cost: int, role: str, text: str
    ) -> list:
        return [
            (
                initials + (role[:1] or "?"),
                (total_cost + cost, audit + op_code, (*lines, f"{role}:{text}")),
            )
            for initials, (total_cost, audit, lines) in scripts.items()
        ]

    def prune(candidates: list) -> dict:
        valid = (pair for pair in candidates if re.fullmatch("s?(ua)*u?", pair[0]))
        return dict(sorted(valid, key=lambda pair: pair[1], reverse=True))

    def with_insertions(scripts: dict) -> dict:
        for role in ("user", "assistant", "user"):
            scripts = prune(
                [*scripts.items(), *extend_scripts(scripts, "I", 5, role, "")]
            )
        return scripts

    scripts = with_insertions({"": (0, "", ())})
    for (role, text), fault in zip(turns, faults):
        candidates = [
            (key, (total_cost + 2, audit + "D", lines))
            for key, (total_cost, audit, lines) in scripts.items()
        ]
        for op_code, cost, new_role in [
            ("K", 0, role),
            ("R", 1, "user"),
            ("R", 1, "assistant"),
        ] * (fault in ".t"):
            candidates += extend_scripts(
                scripts, op_code, cost + 5 * (fault == "t"), new_role, text
            )
        scripts = with_insertions(prune(candidates))
    return min(
        script
        for initials, script in scripts.items()
        if re.fullmatch("(s?(ua)+)?", initials)
    )


def expected_summary(rows: list[tuple]) -> tuple:
    """Compute the expected repair summary from one conversation's (turn, role, text) rows."""
    rows = sorted(
        (turn is not None, turn or 0, role or "", text or "")
        for turn, role, text in rows
    )
    turn_numbers = {turn for has_number, turn, *_ in rows if has_number}
    turns = [row[2:] for row in rows]
    faults = get_turn_faults(turns)
    cost, audit, lines = brute_force_min_cost_repair(turns, faults)
    n_gaps = (
        max(turn_numbers) - min(turn_numbers) + 1 - len(turn_numbers)
        if turn_numbers
        else 0
    )
    n_invalid_transitions = sum(
        prev[0][:1] + curr[0][:1] not in ("su", "ua", "au")
        for prev, curr in pairwise(turns)
    )
    return (
        n_gaps,
        *map(faults.count, "bdt"),
        n_invalid_transitions,
        cost,
        audit,
        hashlib.sha256("\n".join(lines).encode()).hexdigest(),
    )


def make_noisy_rows() -> list[tuple]:
    rng = random.Random(3)
    roles = 4 * ["user", "assistant"] + [
        "system",
        "system",
        "tool",
        "User",
        "agent",
        "",
        None,
    ]

    def sample_text() -> str | None:
        edge_cases = [
            None,
            "",
            " \x0b\n",
            "Same.",
            "cut of",
            "Why?\t\r\n",
            "é😀.\N{NO-BREAK SPACE}",
            "Done.\x1c",
        ]
        return (
            rng.choice(edge_cases)
            if rng.random() < 0.3
            else f"Line {rng.randrange(500)}{rng.choice('.!?')}"
        )

    sizes = {
        None: 9,
        0: 150,
        **{conv_id: rng.randint(1, 14) for conv_id in range(1, 120)},
    }
    rows = [
        (
            conv_id,
            rng.choice([None, *range(-1, 2 * size)]),
            rng.choice(roles),
            sample_text(),
        )
        for conv_id, size in sizes.items()
        for _ in range(size)
    ]
    rows += [(200, turn, "system", " ") for turn in range(7)] + [
        (200, 7, "system", "Late."),
        (200, 8, "user", "Hi."),
    ]
    rows += [
        (200, 9, "assistant", "word " * 200_000 + "end."),
        *[(201, 0, "user", "Again.")] * 70,
    ]
    return rows + rng.sample(rows, 40)


def test_edit_search_finds_min_cost_script_with_lexicographic_tie_break():
    for size in range(5):
        for initials, faults in product(
            product("sua?", repeat=size), product(".tb", repeat=min(size, 3))
        ):
            initials, faults = "".join(initials), "".join(faults).ljust(size, ".")
            expected = brute_force_min_cost_repair(
                [(initial, "") for initial in initials], faults
            )[:2]
            assert (
                EditSearch(initials, faults, None, EditCosts()).cheapest(START)
                == expected
            )


@pytest.mark.parametrize("part_turns", [64, 3])
def test_repairs_match_brute_force_regardless_of_chunk_size(
    spark, monkeypatch, request, part_turns
):
    if part_turns == 3:
        request.getfixturevalue("at_scale")
        monkeypatch.setattr(conversations, "PARTS_PER_BRANCH", 4)
    rows = make_noisy_rows()
    by_conversation = defaultdict(list)
    for conv_id, *turn in rows:
        by_conversation[conv_id].append(turn)
    colliding_cols = dict.fromkeys(
        ["conversation", "part", "turns", "audit", "origin", "seen"], lit("theirs")
    )
    parts_df = repair_conversations(
        table(spark, SCHEMA, rows).withColumns(colliding_cols), part_turns=part_turns
    )

    summaries = summarise_repairs(parts_df).collect()
    assert len(summaries) == len(by_conversation)
    expected = {
        conv_id: expected_summary(turns) for conv_id, turns in by_conversation.items()
    }
    assert {row[0]: row[1:] for row in summaries} == expected


def test_repair_respects_custom_edit_costs(spark):
    rows = [
        (1, 0, "system", "Be brief."),
        (1, 1, "user", "Hi."),
        (1, 2, "user", "Hello."),
        (1, 3, "user", "Bye."),
    ]

    def repair_turns(costs: EditCosts) -> list[tuple]:
        repaired_df = explode_repaired_turns(
            repair_conversations(table(spark, SCHEMA, rows), costs)
        )
        return [row[3:] for row in sorted(repaired_df.collect())]

    assert repair_turns(EditCosts()) == [
        (0, "system", "Be brief."),
        (2, "user", "Hello."),
        (3, "assistant", "Bye."),
    ]
    with_replies = [
        turn
        for _, *user_turn in rows[1:]
        for turn in (tuple(user_turn), (None, "assistant", ""))
    ]
    assert repair_turns(EditCosts(rerole=9, delete=9, insert=1)) == [
        rows[0][1:],
        *with_replies,
    ]
    with pytest.raises(SettingsError):
        repair_turns(EditCosts(insert=0))


def test_job_outputs_only_valid_role_sequences(spark, small_dir):
    initials = defaultdict(str)
    for row in sorted(jobs.repaired_conversations(spark, small_dir).collect()):
        initials[row.conv_id] += row.role[0]
    assert initials and all(
        re.fullmatch("s?(ua)+", role_sequence) for role_sequence in initials.values()
    )


def test_empty_input_returns_no_rows(spark):
    assert (
        summarise_repairs(repair_conversations(table(spark, SCHEMA, []))).collect()
        == []
    )
