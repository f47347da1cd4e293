"""Tests for staging long-format answers into typed wide rows."""

import pytest

from grossup import DataError, Settings
from grossup.operators import staging
from grossup.plans.staging import stage_snapshot
from tests.forms import POSTCODES, answer, row, unit
from tests.support import (
    get_export_path,
    make_df,
    read_export,
    read_report,
    values,
    write_inputs,
)


def test_pivot_keeps_earliest_non_null_answer_even_if_unparseable(spark):
    answers = [
        answer(1, 0, 211, None, day=1),
        answer(1, 0, 211, "9", day=2),
        answer(1, 0, 211, "10", day=2),
        answer(1, 0, 211, "1", day=3),
        answer(1, 0, 305, "n/a", day=1),
        answer(1, 0, 305, "5", day=2),
        answer(1, 0, 201, "12.0"),
        answer(1, 1, 201, "12.5"),
        answer(1, 1, 712, " as typed "),
        answer(1, 2, 999, "not a question"),
        answer(1, None, 211, "7"),
    ]
    pivoted = staging.pivot_answers(make_df(spark, "responses", answers * 2))
    assert values(pivoted, "instance", "q211", "q305", "q201", "q712") == [
        (0, 10.0, None, 12, None),
        (1, None, None, None, " as typed "),
        (2, None, None, None, None),
    ]


def test_non_responders_and_unmatched_responses_are_retained(spark):
    contributors = make_df(
        spark, "contributors", [unit(1), unit(1), unit(2, legalstatus="7"), unit(3)]
    )
    answers = [
        answer(1, 0, 211, "1"),
        answer(1, 700, 211, "2"),
        answer(3, None, 211, "3"),
        answer(4, 1, 211, "4"),
    ]
    df = staging.assemble_responses(contributors, make_df(spark, "responses", answers))
    assert values(df, "reference", "instance", "survey_type", "status", "q211") == [
        (1, 0, "business", "Clear", 1.0),
        (1, 700, "business", "Clear", 2.0),
        (2, None, "nonprofit", "Clear", None),
        (3, None, "business", "Clear", None),
        (4, 1, "business", None, 4.0),
    ]


def test_postcode_validation_can_be_disabled(spark):
    df = make_df(spark, "frozen_responses", [row(1, 0), row(1, 1, q601="zz9 9zz")])
    checked = staging.harmonise_postcodes(
        df, make_df(spark, "postcode_directory", POSTCODES)
    )
    assert values(checked, "instance", "q601", "postcodes_harmonised") == [
        (0, None, "HO1  1ME"),
        (1, "ZZ9  9ZZ", None),
    ]
    assert values(staging.harmonise_postcodes(df, None), "postcodes_harmonised") == [
        ("HO1  1ME",),
        ("ZZ9  9ZZ",),
    ]


def test_column_present_under_both_alias_and_standard_name_raises(spark):
    assert staging.standardise_column_names(spark.range(1).toDF("period")).columns == [
        "survey_year"
    ]
    with pytest.raises(DataError, match="both period and survey_year"):
        staging.standardise_column_names(
            spark.range(1).selectExpr("id AS period", "id AS survey_year")
        )


def test_staging_writes_table_and_reports(spark, tmp_path):
    answers = [
        answer(1, 0, 604, "No"),
        answer(1, 0, 211, "40"),
        answer(1, 0, 219, "3"),
        answer(1, 1, 601, "not a postcode"),
    ]
    contributors = [unit(1), unit(2, legalstatus="7")]
    data_dir = write_inputs(
        tmp_path / "in",
        contributors=contributors,
        responses=answers,
        postcode_directory=POSTCODES,
    )
    stage_snapshot(spark, data_dir, Settings(folder=str(tmp_path)))

    business_df = spark.read.parquet(
        str(tmp_path / "tables/staged/survey_type=business")
    )
    assert values(business_df, "instance", "q219") == [(0, 3.0), (1, None)]
    assert [
        record["incorrect_postcode"]
        for record in read_export(get_export_path(tmp_path, "invalid_postcodes"))
    ] == ["not a postcode"]
    assert read_report(tmp_path, "spend_without_activity")["spend"] == 40
    assert read_report(tmp_path, "response_rate")["response_rate"] == 0.5
