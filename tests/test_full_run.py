"""End-to-end tests for pipeline runs: output files, totals and restarts."""

import csv
from dataclasses import replace

import pyarrow.parquet as pq
import pytest

from grossup import Clips, Settings, SettingsError, Trim
from grossup.plans.comparison import compare_stored_runs
from grossup.plans.corrections import load_corrected_responses
from grossup.plans.estimation import apportion_sites
from grossup.plans.run import Run
from tests.forms import LOOKUPS, answer, long_form, numbered, unit, unreturned_form
from tests.support import get_export_path, read_export, values, write_inputs


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    return tmp_path_factory.mktemp("business")


def approx_total_spend(rows, column="q211"):
    return pytest.approx(sum(float(row[column] or 0) for row in rows), abs=0.51)


@pytest.fixture
def small_snapshot(tmp_path):
    def make_answers(reference, spend, postcode):
        return [
            answer(reference, 1, code, text)
            for code, text in {200: "C", 201: "1", 211: spend, 601: postcode}.items()
        ]

    unreturned = {"status": "Form sent out"}
    sampled = {"formtype": "0006", "selectiontype": "P"}
    return write_inputs(
        tmp_path,
        contributors=[
            unit(1),
            unit(1),
            unit(2),
            unit(3, **unreturned),
            unit(4, **unreturned),
            unit(5, rusic=None, **sampled),
        ],
        responses=[
            *make_answers(1, "100", "nowhere") * 2,
            *make_answers(2, "5000", "nowhere"),
            answer(5, 0, 701, " 7 "),
            *make_answers(9, "1", None),
        ],
        analyst_edits=numbered(
            {
                "edit_file": "construction",
                "reference": 4,
                "instance": 1,
                "q200": "C",
                "q211": 30.0,
            },
            {"edit_file": "postcode", "reference": 1, "instance": 1, "q601": "ab1 2cd"},
        ),
        analyst_flags=numbered(
            {"flag_file": "ref_list", "reference": 2, "formtype": "1", "cellnumber": 1}
        ),
        ni_responses=[{"ru_ref": 1, "period_year": 2023, "q211": 8.0}],
        cell_universe=[{"cell_no": 1, "uni_count": 10, "uni_employment": 100}],
        **LOOKUPS,
    )


def test_frozen_and_snapshot_runs_are_stored_separately_and_compared(
    spark, small_snapshot, tmp_path
):
    comparison_df = compare_stored_runs(
        spark, small_snapshot, Settings(folder=str(tmp_path))
    ).filter("q211_new > 0")
    # There is no frozen data, so every row apportioned by the snapshot run is new.
    expected = [(1, 100.0), (3, 100.0), (4, 30.0), (5, 7.0)]
    assert (
        values(comparison_df.filter("outcome = 'new_only'"), "reference", "q211_new")
        == expected
    )
    assert len(list(tmp_path.glob("from_*/tables/*/apportioned"))) == 2


def test_postcode_correction_updates_site_regardless_of_formatting(spark, tmp_path):
    sites = [
        {"q211": 900.0, "q601": "AB1 2CD", "q602": 40.0},
        {"q601": "nowhere", "q602": 40.0},
        {"q601": "AB12 3CD", "q602": 20.0},
    ]
    patches = [
        {"q601": "ab1 2cd"},
        {"q601": "AB1  2CD"},
        {"referencepostcode": "ab12cd"},
        {"q601": "ne1 1ew"},
    ]
    data_dir = write_inputs(
        tmp_path,
        frozen_responses=[row for ref in range(4) for row in long_form(ref, *sites)],
        analyst_edits=numbered(
            *({"reference": ref, **patch} for ref, patch in enumerate(patches)),
            edit_file="postcode",
            instance=2,
        ),
        **LOOKUPS,
    )
    apportioned_df = apportion_sites(
        spark, data_dir, Settings(postcode_corrections=True)
    ).filter("q211 > 0")
    # The duplicated first site counts once, so the split is 40:20.
    # A postcode missing from the directory is retained because an analyst supplied it.
    merged_sites = [
        (ref, *site)
        for ref in range(3)
        for site in (("AB1  2CD", 600.0), ("AB12 3CD", 300.0))
    ]
    distinct_sites = [
        (3, "AB1  2CD", 360.0),
        (3, "AB12 3CD", 180.0),
        (3, "NE1  1EW", 360.0),
    ]
    assert (
        values(apportioned_df, "reference", "postcode", "q211")
        == merged_sites + distinct_sites
    )


def test_row_replaced_by_construction_is_reported(spark, tmp_path):
    construction = {
        "edit_file": "construction",
        "construction_type": "new",
        "reference": 1,
        "instance": 1,
        "q211": 5.0,
    }
    data_dir = write_inputs(
        tmp_path,
        frozen_responses=[unreturned_form(1)],
        analyst_edits=numbered(construction),
    )
    df = load_corrected_responses(
        Run(spark, data_dir, Settings(folder=str(tmp_path), constructions=True))
    )
    assert values(df, "instance", "q211") == [(1, 5.0)]
    (replaced_row,) = read_export(
        get_export_path(tmp_path, "rows_displaced_by_constructions")
    )
    assert replaced_row["status"] == "Form sent out"


@pytest.mark.parametrize(
    "invalid",
    [
        lambda: Clips(upper=-0.1),
        lambda: Clips(upper=0.6, lower=0.4),
        lambda: Clips(upper=float("nan")),
        lambda: Trim(lower_percent=50, upper_percent=50),
        lambda: Settings(survey_type="charity"),
        lambda: Settings(year=23),
        lambda: Settings(run=0),
        lambda: Settings(least_ratios=0),
    ],
)
def test_invalid_settings_are_rejected(invalid):
    with pytest.raises(SettingsError):
        invalid()
