"""Test change detection between versions and applying analyst-approved changes."""

import csv

import pytest

from grossup import Settings, SettingsError
from grossup.operators import changes
from grossup.operators.run_diff import diff_runs
from grossup.plans.freezing import (
    compare_snapshot,
    freeze_snapshot,
    refreeze_reviewed_changes,
)
from grossup.plans.run import Run
from tests.forms import answer, numbered, row, unit, unreturned_form
from tests.support import (
    assert_same_rows,
    get_export_path,
    get_file_mtimes,
    make_df,
    read_export,
    read_report,
    values,
    write_inputs,
)


def edit_row(review_file, reference, instance, accepted, **overrides):
    return row(
        reference, instance, edit_file=review_file, accept_changes=accepted, **overrides
    )


@pytest.fixture
def review(spark):
    def apply_edits(frozen_rows, *edits):
        return changes.apply_review(
            make_df(spark, "frozen_responses", frozen_rows),
            make_df(spark, "analyst_edits", numbered(*edits)),
        )

    return apply_edits


def test_change_detection_is_null_safe_and_respects_tolerance(spark):
    old_rows = [
        unreturned_form(1),
        row(2, 0, q211=1.0, q601="ab1 2cd"),
        row(3, 0, q211=5.0),
        row(3, 1),
        row(4, 0),
    ]
    new_rows = [
        unreturned_form(1),
        row(2, 0, q211=1.000001, q601="AB1  2CD"),
        row(3, 0, q211=7.0, q305=0.0),
        row(5, 0),
    ]
    changes_df = changes.detect_changes(
        make_df(spark, "frozen_responses", old_rows),
        make_df(spark, "frozen_responses", new_rows),
    )
    columns = (
        "reference",
        "instance",
        "change_type",
        "review_file",
        "q211_diff",
        "changed_columns",
    )
    assert values(changes.assign_review_files(changes_df), *columns) == [
        (3, 0, "amendment", "amendments", 2.0, ["q211", "q305"]),
        (3, 1, "deletion", "amendments", None, None),
        (4, 0, "deletion", "deletions", None, None),
        (5, 0, "addition", "additions", None, None),
    ]


def test_accepting_one_row_applies_all_unit_amendments_but_not_deletions(review):
    result = review(
        [row(1, 0), row(1, 1, q211=1.0), row(1, 2, q211=2.0), row(2, 1, q211=1.0)],
        edit_row("amendments", 1, 0, True),
        edit_row("amendments", 1, 1, None, q211=10.0),
        edit_row("amendments", 1, 2, False, change_type="deletion"),
        edit_row("amendments", 2, 1, False, q211=20.0),
        edit_row("amendments", 2, 1, True, q211=30.0),
    )
    assert values(result.rows, "reference", "instance", "q211") == [
        (1, 0, None),
        (1, 1, 10.0),
        (1, 2, 2.0),
        (2, 1, 1.0),
    ]
    assert result.counts.first().asDict() == {"amended": 2, "added": 0, "removed": 0}


def test_amending_to_no_research_removes_detail_rows_and_zeroes_staff(review):
    result = review(
        [row(1, 0, q405=3.0), row(1, 1)],
        edit_row("amendments", 1, 0, True, q604="No"),
        edit_row("amendments", 1, 2, True),
    )
    assert values(result.rows, "instance", "q405", "q709") == [(0, 0.0, 0.0)]


def test_additions_replace_placeholders_and_deleting_instance_zero_cascades(review):
    result = review(
        [
            unreturned_form(1),
            row(2, 0),
            row(2, 1),
            row(2, 2),
            unreturned_form(3),
            row(11, 1),
        ],
        edit_row("additions", 1, 0, True),
        edit_row("additions", 1, 11, False),
        edit_row("deletions", 2, 0, True),
        edit_row("deletions", 2, 1, False),
        edit_row("deletions", 3, None, True),
    )
    assert values(result.rows, "reference", "instance") == [
        (1, 0),
        (1, 11),
        (2, 2),
        (11, 1),
    ]


def test_key_conflict_rejects_entire_additions_file(review):
    result = review(
        [unreturned_form(1)],
        edit_row("additions", 1, None, False),
        edit_row("additions", 2, 0, True),
    )
    assert values(result.rows, "reference") == [(1,)]
    assert values(result.blocking_keys) == [(1, None)]


def test_accepting_all_changes_reproduces_snapshot(spark, small_dir, tmp_path):
    assert (
        compare_snapshot(spark, small_dir, Settings(folder=str(tmp_path))).count() > 0
    )
    assert read_report(tmp_path, "compared_with") == {"frozen_version": "24-07-01_v1"}
    no_research_units = set()
    for review_file in changes.REVIEW_FILES:
        business_rows = read_export(
            get_export_path(tmp_path, f"{review_file}_to_review")
            / "survey_type=business"
        )
        assert [record["reference"] for record in business_rows] == sorted(
            record["reference"] for record in business_rows
        )
        accepted_rows = [
            record | {"accept_changes": "TRUE"}
            for record in read_export(
                get_export_path(tmp_path, f"{review_file}_to_review")
            )
        ]
        no_research_units |= {
            int(record["reference"])
            for record in accepted_rows
            if review_file == "amendments" and record["q604"] == "No"
        }
        with (tmp_path / f"{review_file}.csv").open("w", newline="") as csv_file:
            writer = csv.DictWriter(csv_file, accepted_rows[0])
            writer.writeheader()
            writer.writerows(accepted_rows)

    refreeze_reviewed_changes(
        spark, small_dir, Settings(folder=str(tmp_path), review_folder=str(tmp_path))
    )
    remaining_changes_df = compare_snapshot(
        spark, small_dir, Settings(folder=str(tmp_path), frozen_version=2)
    )
    assert {
        reference for (reference,) in values(remaining_changes_df, "reference")
    } <= no_research_units


def test_missing_or_empty_review_files_leave_data_unchanged(spark, small_dir, tmp_path):
    (tmp_path / "additions.csv").touch()
    refrozen_df = refreeze_reviewed_changes(
        spark, small_dir, Settings(review_folder=str(tmp_path))
    ).drop("last_frozen")
    assert_same_rows(
        refrozen_df, Run(spark, small_dir).frozen.select(*refrozen_df.columns)
    )


def test_freeze_is_idempotent_and_preserves_existing_versions(
    spark, small_dir, tmp_path
):
    settings = Settings(folder=str(tmp_path))
    frozen_df = freeze_snapshot(spark, small_dir, settings)
    original_mtimes = get_file_mtimes(tmp_path / "tables")
    assert_same_rows(freeze_snapshot(spark, small_dir, settings), frozen_df)
    assert get_file_mtimes(tmp_path / "tables") == original_mtimes
    run = Run(spark, small_dir, settings)
    assert_same_rows(run.version(1).read(), run.inputs["frozen_responses"])
    with pytest.raises(SettingsError, match="not later"):
        refreeze_reviewed_changes(
            spark, small_dir, Settings(folder=str(tmp_path), frozen_version=2, run=2)
        )


def test_initial_freeze_needs_no_previous_version_and_preserves_empty_strings(
    spark, tmp_path
):
    responses = [answer(1, 0, 712, ""), answer(1, 1, 712, ' "a"\r\nb ')]
    data_dir = write_inputs(
        tmp_path,
        contributors=[unit(1), unit(2), unit(3, legalstatus="7")],
        responses=responses,
    )
    (tmp_path / "frozen_responses.parquet").unlink()
    frozen_df = freeze_snapshot(spark, data_dir)
    assert values(frozen_df, "reference", "instance", "q712") == [
        (1, 0, ""),
        (1, 1, ' "a"\r\nb '),
        (2, None, None),
    ]


def test_diff_runs_respects_tolerance_and_treats_null_as_zero_or_empty(spark):
    schema = {"key": "string", "211": "double", "note": "string"}
    old_rows = [
        {"key": "same", "211": 0.0, "note": ""},
        {"key": None, "211": 1.0, "note": "a"},
        {"key": "gone"},
    ]
    new_rows = [
        {"key": "same"},
        {"key": None, "211": 1.005, "note": "A"},
        {"key": "come"},
    ]
    diff_df = diff_runs(
        make_df(spark, schema, old_rows),
        make_df(spark, schema, new_rows),
        ["key"],
        tolerance=0.01,
    )
    assert values(diff_df) == [
        ("come", "new_only", None),
        ("gone", "old_only", None),
        (None, "different", ["note"]),
    ]
