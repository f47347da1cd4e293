"""Tests that a materialised table is reused only by a job that would produce the same output."""

from dataclasses import replace

import pytest

from grossup import Settings, SettingsError, TableExistsError
from grossup.plans.freezing import freeze_snapshot, refreeze_reviewed_changes
from grossup.plans.imputation import impute_business
from grossup.plans.mapping import map_responses
from grossup.plans.publication import disclosure_microdata, long_form_extract
from grossup.sources.files import Location
from tests.forms import LOOKUPS, answer, long_form, numbered, row, short_form, unit
from tests.support import values, write_inputs


def test_tables_built_from_different_inputs_are_rejected(spark, tmp_path):
    settings = Settings(folder=str(tmp_path / "out"))
    first_dir, second_dir = (
        write_inputs(tmp_path / str(ref), frozen_responses=[row(ref, 0)])
        for ref in (1, 2)
    )
    for _ in range(2):
        assert values(map_responses(spark, first_dir, settings), "reference") == [(1,)]
    write_inputs(tmp_path / "1", frozen_responses=[row(3, 0)])
    for changed_dir in (first_dir, second_dir):
        with pytest.raises(SettingsError, match="other inputs .*frozen_responses"):
            map_responses(spark, changed_dir, settings)
    assert values(
        map_responses(spark, second_dir, replace(settings, run=3)), "reference"
    ) == [(2,)]


def test_directory_fingerprint_covers_nested_data_files_and_ignores_markers(
    spark, tmp_path
):
    part_file = tmp_path / "year=2023" / "part-0.csv"
    location = Location(spark, tmp_path)
    part_file.parent.mkdir()
    empty_fingerprint = location.stamp()
    part_file.write_text("reference\n1\n")
    initial_fingerprint = location.stamp()
    (tmp_path / "_SUCCESS").touch()
    assert location.stamp() == initial_fingerprint != empty_fingerprint
    part_file.write_text("reference\n2\n")
    assert location.stamp() != initial_fingerprint


def test_version_written_by_another_job_or_review_is_rejected(spark, tmp_path):
    data_dir = write_inputs(
        tmp_path / "in",
        contributors=[unit(1)],
        responses=[answer(1, 0, 211, "5")],
        frozen_responses=[row(1, 0, q211=1.0)],
        analyst_edits=numbered(
            row(1, 0, q211=99.0), edit_file="amendments", accept_changes=True
        ),
    )
    settings = Settings(folder=str(tmp_path / "out"))
    assert values(freeze_snapshot(spark, data_dir, settings), "q211") == [(5.0,)]
    with pytest.raises(TableExistsError, match="another job"):
        refreeze_reviewed_changes(spark, data_dir, settings)
    assert values(
        refreeze_reviewed_changes(spark, data_dir, replace(settings, run=3)), "q211"
    ) == [(99.0,)]

    review_settings = replace(settings, run=4, review_folder=str(tmp_path))
    refreeze_reviewed_changes(spark, data_dir, review_settings)
    (tmp_path / "deletions.csv").touch()
    with pytest.raises(TableExistsError, match="another deletions.csv"):
        refreeze_reviewed_changes(spark, data_dir, review_settings)


def test_long_form_extract_omits_short_forms_without_affecting_other_extracts(
    spark, tmp_path
):
    forms = [
        *long_form(1, {"q211": 100.0, "q601": "AB1 2CD"}),
        short_form(2, q701=30.0),
    ]
    data_dir = write_inputs(tmp_path / "in", frozen_responses=forms, **LOOKUPS)
    settings = Settings(folder=str(tmp_path / "out"), use_second_source=False)
    extract_df = long_form_extract(spark, data_dir, settings)
    assert values(extract_df, "reference", "q211") == [(1, 100.0)]
    assert values(spark.read.parquet(*extract_df.inputFiles()), "reference") == [(1,)]
    assert values(
        disclosure_microdata(spark, data_dir, settings), "reference", "q211"
    ) == [(1, 100.0), (2, 30.0)]
    assert values(long_form_extract(spark, data_dir, settings)) == values(extract_df)
