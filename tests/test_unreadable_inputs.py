"""Tests for cast failures in string-typed input tables. All responses and malformed values are synthetic."""

import csv
import json
from dataclasses import replace

import pyarrow.parquet as pq
import pytest

from grossup import DataError, Settings
from grossup.plans.curated import curated_statistics
from grossup.plans.estimation import cell_weights
from grossup.plans.freezing import REVIEW_FILE_SCHEMA, refreeze_reviewed_changes
from grossup.plans.run import Run
from grossup.plans.staging import stage_snapshot
from grossup.sources.schemas import TABLE_SCHEMAS
from tests.forms import answer, row, short_form, unit
from tests.support import (
    make_arrow_table,
    get_export_path,
    read_export,
    values,
    write_inputs,
)

RETURNS = [
    short_form(1, employment="1,000"),
    short_form(2, employment="n/a", q709="£5"),
    short_form(3, employment=" "),
]
CELLS = [
    {"cell_no": "1", "uni_count": "30.0", "uni_employment": "20000"},
    {"cell_no": "2", "uni_count": "lots"},
]


@pytest.fixture
def inputs(tmp_path):
    """Write the responses as CSV, the cell universe as string-typed Parquet, and all other tables typed and empty."""
    input_dir = tmp_path / "inputs"
    input_dir.mkdir()
    with (input_dir / "frozen_responses.csv").open(
        "w", newline="", encoding="utf-8"
    ) as file:
        writer = csv.DictWriter(file, list(TABLE_SCHEMAS["frozen_responses"]))
        writer.writeheader()
        writer.writerows(RETURNS)
    tables = {
        name: make_arrow_table(schema, [])
        for name, schema in TABLE_SCHEMAS.items()
        if name != "frozen_responses"
    }
    tables["cell_universe"] = make_arrow_table(
        dict.fromkeys(TABLE_SCHEMAS["cell_universe"], "string"), CELLS
    )
    for name, table in tables.items():
        pq.write_table(table, input_dir / f"{name}.parquet")
    return str(input_dir)


def test_cast_failures_on_load_are_reported_with_row_key(spark, inputs, tmp_path):
    weights_df = cell_weights(spark, inputs, Settings(folder=str(tmp_path)))
    assert values(weights_df, "sample_employment", "a_weight", "g_weight") == [
        (1000, 10.0, 2.0)
    ]

    def read_cast_failures(table_name: str) -> list[tuple]:
        return [
            tuple(record.values())
            for record in read_export(
                get_export_path(tmp_path, f"unreadable_{table_name}")
            )
        ]

    assert read_cast_failures("frozen_responses") == [
        ("2", "0", "employment", "n/a"),
        ("2", "0", "q709", "£5"),
    ]
    assert read_cast_failures("cell_universe") == [("2", "uni_count", "lots")]


def test_strict_mode_raises_for_every_concurrent_reader(spark, inputs):
    run = Run(spark, inputs, Settings(strict=True))

    def assert_read_raises() -> None:
        with pytest.raises(DataError, match="unreadable_cell_universe: 1 rows"):
            run.inputs["cell_universe"].count()

    run.together(assert_read_raises, assert_read_raises, assert_read_raises)


def test_landing_inputs_does_not_mask_cast_failures(spark, inputs):
    with pytest.raises(DataError, match="unreadable_cell_universe"):
        curated_statistics(spark, inputs, Settings(strict=True))


def test_snapshot_staging_reports_cast_failures(spark, tmp_path):
    snapshot_tables = {
        "contributors": [unit(1, employment="ten"), unit(2, employment=" ")],
        "responses": [answer(1, 0, 211, "5"), answer(2, "first", 211, "7")],
    }
    for name, records in snapshot_tables.items():
        (tmp_path / "snapshot" / name).mkdir(parents=True)
        json_lines = "\n".join(json.dumps(record, default=str) for record in records)
        (tmp_path / "snapshot" / name / "records.json").write_text(json_lines)
    inputs = write_inputs(tmp_path)
    settings = Settings(folder=str(tmp_path), check_postcodes=False)

    staged_df = stage_snapshot(spark, inputs, settings)
    assert values(staged_df, "reference", "employment", "q211") == [
        (1, None, 5.0),
        (2, None, None),
    ]
    failures = [
        tuple(record.values())
        for name in snapshot_tables
        for record in read_export(get_export_path(tmp_path, f"unreadable_{name}"))
    ]
    assert failures == [
        ("1", "employment", "ten"),
        ("2", "", "211", "instance", "first"),
    ]
    with pytest.raises(DataError, match="unreadable_"):
        stage_snapshot(spark, inputs, replace(settings, strict=True))


def test_malformed_review_row_leaves_frozen_unit_unchanged(spark, tmp_path, at_scale):
    review_defaults = {"change_type": "amendment", "accept_changes": "TRUE"}
    amendments = [
        row(1, 1, q211="£12"),
        row(1, 2, q211="7"),
        row(2, 1, q211="1,200"),
        row(3, 1, accept_changes="yes"),
    ]
    with (tmp_path / "amendments.csv").open("w", newline="", encoding="utf-8") as file:
        writer = csv.DictWriter(file, list(REVIEW_FILE_SCHEMA))
        writer.writeheader()
        writer.writerows(review_defaults | amendment for amendment in amendments)
    frozen_rows = [
        row(amendment["reference"], amendment["instance"], q211=5.0)
        for amendment in amendments
    ]
    inputs = write_inputs(tmp_path / "inputs", frozen_responses=frozen_rows)
    settings = Settings(folder=str(tmp_path), review_folder=str(tmp_path))

    with pytest.raises(DataError, match="unreadable_review_files: 2 rows"):
        refreeze_reviewed_changes(spark, inputs, replace(settings, strict=True))
    refrozen_df = refreeze_reviewed_changes(spark, inputs, settings)
    assert values(refrozen_df, "reference", "q211") == [
        (1, 5.0),
        (1, 5.0),
        (2, 1200.0),
        (3, 5.0),
    ]
    failures = [
        tuple(record.values())
        for record in read_export(
            get_export_path(tmp_path, "unreadable_review_files", start=2)
        )
    ]
    assert failures == [
        ("amendments", "1", "1", "q211", "£12"),
        ("amendments", "3", "1", "accept_changes", "yes"),
    ]
