"""Tests for questionnaire schema evolution. The question codes and answers are synthetic."""

from dataclasses import replace

from grossup import Settings
from grossup.plans.freezing import (
    freeze_review_cycle,
    freeze_snapshot,
    refreeze_reviewed_changes,
)
from grossup.plans.staging import stage_open_questionnaire
from grossup.plans.storage import export_table
from tests.forms import POSTCODES, answer, row, unit
from tests.support import get_export_path, read_export, values, write_inputs


def test_all_answered_codes_round_trip_through_staging(spark, tmp_path):
    undeclared = {
        "0211": "1.5",
        "211a": "TRUE",
        "211A": " b ",
        "": "31/01/2020",
        "9001": "",
        "q`'😀": "7",
        "0": "x",
    }
    bulk_answers = {f"new-{i}": str(i) for i in range(3000)}
    answers = [
        *(answer(1, 0, code, text, day=2) for code, text in undeclared.items()),
        answer(1, 0, "0211", None, day=1),
        answer(1, 0, "0211", "2", day=2),
        answer(1, 0, "9001", "later", day=3),
        answer(1, 0, 211, "40"),
        answer(1, 0, 201, "12.0"),
        answer(1, 0, 305, "n/a"),
        answer(1, 0, 601, "zz9 9zz"),
        answer(1, 1, "unanswered", None),
        answer(1, None, "9002", "no instance"),
        *(answer(3, 2, code, text) for code, text in bulk_answers.items()),
    ]
    contributors = [unit(1, legalstatus="7"), unit(2)]
    data_dir = write_inputs(
        tmp_path,
        contributors=contributors,
        responses=2 * answers,
        postcode_directory=POSTCODES,
    )
    result = stage_open_questionnaire(spark, data_dir, Settings(folder=str(tmp_path)))

    declared = {"211": (40.0, None), "201": (12.0, None), "601": (None, "ZZ9  9ZZ")}
    assert values(result) == sorted(
        [
            *(
                (1, 0, code, "nonprofit", "0001", False, None, text)
                for code, text in undeclared.items()
            ),
            *(
                (1, 0, code, "nonprofit", "0001", True, *typed_values)
                for code, typed_values in declared.items()
            ),
            *(
                (3, 2, code, "business", None, False, None, text)
                for code, text in bulk_answers.items()
            ),
        ]
    )
    staged_df = spark.read.parquet(str(tmp_path / "tables/staged"))
    sizes_df = staged_df.selectExpr("reference", "instance", "size(other_answers)")
    assert values(sizes_df) == [(1, 0, 7), (1, 1, 0), (2, None, None), (3, 2, 3000)]

    profile = read_export(get_export_path(tmp_path, "undeclared_questions"))
    suggested_types = {
        record["questioncode"]: record["suggested_type"] for record in profile
    }
    assert [suggested_types[code] for code in undeclared] == [
        "number",
        "flag",
        "text",
        "date",
        "text",
        "integer",
        "text",
    ]


def test_new_question_is_preserved_through_freeze_review_and_export(spark, tmp_path):
    def write_snapshot(name: str, *answers, **tables) -> str:
        return write_inputs(
            tmp_path / name,
            contributors=[unit(1), unit(2), unit(3)],
            responses=answers,
            **tables,
        )

    unchanged = [answer(1, 0, 9001, "as before"), answer(2, 0, 211, "5")]
    special_text = ' "later",\n\\ é'
    july_dir = write_snapshot(
        "july",
        *unchanged,
        answer(2, 0, 9001, "first"),
        answer(2, 0, 9002, "withdrawn"),
        answer(3, 0, 211, "1"),
    )
    amendment = row(1, 0, q211=8.0) | {
        "line_no": 1,
        "edit_file": "amendments",
        "accept_changes": True,
    }
    october_dir = write_snapshot(
        "october",
        *unchanged,
        answer(2, 0, 9001, special_text),
        answer(3, 0, 211, "2"),
        analyst_edits=[amendment],
    )
    settings = Settings(
        folder=str(tmp_path), open_questionnaire=True, check_postcodes=False
    )

    freeze_snapshot(spark, july_dir, settings)
    review_df = freeze_review_cycle(
        spark, october_dir, replace(settings, frozen_version=2, run=3)
    )
    assert values(review_df, "reference", "remaining_change") == [(2, None), (3, None)]
    review_rows = read_export(
        get_export_path(tmp_path, "amendments_to_review", start=2)
    )
    assert [record["changed_columns"] for record in review_rows] == [
        '["q9001","q9002"]',
        '["q211"]',
    ]

    # The analysts' amendments file has no column for the new question, so the amended row keeps its existing answer.
    refreeze_reviewed_changes(
        spark, october_dir, replace(settings, frozen_version=3, run=4)
    )
    (tmp_path / "theirs.csv").write_text(
        "name,source\nunit,reference\nspend,q211\nnew,q9001\ngone,q9002\n"
    )
    paths = {
        "layout": str(tmp_path / "theirs.csv"),
        "table": str(tmp_path / "tables/frozen/v4"),
    }
    expected = [
        (1, 8.0, "as before", None),
        (2, 5.0, special_text, None),
        (3, 2.0, None, None),
    ]
    assert values(export_table(spark, october_dir, **paths)) == expected
