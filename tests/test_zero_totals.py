"""Test zero-filling of null addends of zero totals against hand-calculated values and an iterative reference."""

import random
from itertools import count

import pytest

from grossup import Settings, SettingsError
from grossup import questionnaire as q
from grossup.operators.zero_totals import fill_zero_parts, find_filled_cells
from grossup.plans.corrections import fill_zero_totals, load_corrected_responses
from grossup.plans.run import Run
from tests.forms import row
from tests.support import get_export_path, make_df, read_export, values, write_inputs


def reference_iterative_fills(
    record: dict, identities: list[q.Identity]
) -> list[tuple[str, str, int]]:
    record, fills = dict(record), []
    for fill_pass in count(1):
        previous_fill_count = len(fills)
        for rule_name, addends, total in identities:
            null_addends = [
                addend
                for addend in addends
                if record[addend] is None and record[total] == 0
            ]
            record |= dict.fromkeys(null_addends, 0.0)
            fills += [(addend, rule_name, fill_pass) for addend in null_addends]
        if len(fills) == previous_fill_count:
            return fills


@pytest.mark.parametrize(
    "identities",
    [q.IDENTITIES, random.Random(1).sample(q.IDENTITIES, len(q.IDENTITIES))],
)
def test_fills_match_iterative_reference_for_any_rule_order(spark, identities):
    rng = random.Random(0)
    columns = sorted(
        {name for _, addends, total in identities for name in (*addends, total)}
    )
    rows = [
        {
            "no": row_id,
            **{name: rng.choice([*[None] * 6, 0.0, -0.0, 3.0]) for name in columns},
        }
        for row_id in range(500)
    ]
    df = make_df(spark, {"no": "bigint", **dict.fromkeys(columns, "double")}, rows)
    expected = sorted(
        (record["no"], *fill)
        for record in rows
        for fill in reference_iterative_fills(record, identities)
    )
    assert values(find_filled_cells(df, ["no"], identities)) == expected

    for row_id, name, _, fill_pass in expected:
        if row_id % 2 and fill_pass <= 2:
            rows[row_id][name] = 0.0
    assert values(fill_zero_parts(df, "no % 2 = 1", 2, identities)) == [
        tuple(record.values()) for record in rows
    ]


def test_job_reports_all_passes_and_writes_only_first_pass(spark, tmp_path):
    frozen_rows = [
        row(1, 1, q211=0.0, q210=0.0, q209=7.0, q205=1.0, q206=-1.0),
        row(2, 1, q211=0.0, status="Check needed"),
    ]
    frozen_rows += [row(3, 0, status="Check needed")]
    analyst_edit = {
        "line_no": 1,
        "edit_file": "construction",
        "reference": 3,
        "instance": 0,
        "q709": 0.0,
        "q701": 0.25,
    }
    inputs = write_inputs(
        tmp_path / "in", frozen_responses=frozen_rows, analyst_edits=[analyst_edit]
    )

    result_df = fill_zero_totals(spark, inputs, Settings(folder=str(tmp_path)))
    assert values(
        result_df, "reference", "is_constructed", "column_name", "rule", "fill_pass"
    ) == [
        (1, False, "q202", "sal_oth_expend", 2),
        (1, False, "q203", "sal_oth_expend", 2),
        (1, False, "q204", "intram", 1),
        (1, False, "q207", "research_expend", 2),
        (1, False, "q219", "capex", 1),
        (1, False, "q220", "capex", 1),
        (1, False, "q222", "purchases_split", 3),
        (1, False, "q223", "purchases_split", 3),
        (3, True, "q702", "sf_expend", 1),
    ]
    stored_df = spark.read.parquet(
        str(tmp_path / "tables/business_2023_v2/zero_filled")
    )
    assert values(stored_df, "reference", "q204", "q222") == [
        (1, 0, None),
        (2, None, None),
        (3, None, None),
    ]
    violations = read_export(
        get_export_path(tmp_path, "identity_violations_after_filling")
    )
    assert sorted((record["reference"], record["rule"]) for record in violations) == [
        ("1", "capex"),
        ("3", "sf_expend"),
    ]

    all_passes_df = load_corrected_responses(
        Run(spark, inputs, Settings(fill_zeros=True, fill_all_passes=True))
    )
    assert values(all_passes_df, "reference", "q204", "q222") == [
        (1, 0, 0),
        (2, None, None),
        (3, None, None),
    ]


def test_rejects_cyclic_identities(spark):
    cyclic_identities = [
        q.Identity("there", ("a",), "b"),
        q.Identity("back", ("b",), "a"),
    ]
    with pytest.raises(SettingsError, match="part of itself"):
        fill_zero_parts(
            spark.range(1).selectExpr("id AS a", "id AS b"),
            identities=cyclic_identities,
        )
