"""Test tables, extracts and reports against hand-calculated expected values."""

import pytest

from grossup.operators import tables
from grossup.plans import analysis, mapping, publication
from grossup.plans.estimation import Estimate
from grossup.plans.imputation import returns_as_backdata
from grossup.plans.run import Run
from grossup.plans.staging import answer_coercion_report
from tests.forms import (
    CODE_LOOKUPS,
    LOOKUPS,
    answer,
    long_form,
    row,
    short_form,
    unit,
    unreturned_form,
)
from tests.support import values, write_inputs

# Unit 1 spends 100 on civil and 60 on defence work, 75% of it in the north. Unit 2, in Scotland, has its values
# imputed from the civil row. Unit 3 is a Welsh short form with a design weight of 4 and an employment
# calibration weight of 80 / (4 * 10) = 2. Northern Ireland adds 8 to total spend.
CIVIL_ANSWERS = {
    "q211": 100.0,
    "q202": 50.0,
    "q219": 4.0,
    "q220": 8.0,
    "q243": 20.0,
    "q250": 40.0,
    "q601": "AB1 2CD",
}
DEFENCE_ANSWERS = {
    "q200": "D",
    "q201": 2,
    "q211": 60.0,
    "q202": 30.0,
    "q601": "AB12 3CD",
}
STAFF_ANSWERS = {"q405": 4.0, "q406": 2.0, "q407": 4.0, "q411": 8.0, "q412": 2.0}
FROZEN_RESPONSES = [
    *long_form(
        1,
        CIVIL_ANSWERS | {"q602": 75.0},
        DEFENCE_ANSWERS | {"q602": 25.0},
        **STAFF_ANSWERS,
    ),
    unreturned_form(2, region="XX", statusencoded="100"),
    short_form(3, region="WW", q701=10.0, q705=3.0, q706=1.0, q713="Yes"),
]


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory):
    return write_inputs(
        tmp_path_factory.mktemp("in"),
        frozen_responses=FROZEN_RESPONSES,
        ni_responses=[
            {"ru_ref": 9, "period_year": 2023, "q200": "C", "q211": 8.0, "q219": 1.0}
        ],
        cell_universe=[{"cell_no": 1, "uni_count": 4, "uni_employment": 80}],
        unit_owners=[{"ruref": 1, "ultfoc": "FR"}],
        **LOOKUPS,
    )


@pytest.fixture(scope="module")
def estimate(spark, data_dir):
    return Estimate(Run(spark, data_dir), keep=["publishable", "second_source"])


def test_spend_by_civil_or_defence_and_by_country(estimate):
    assert values(publication.export_by_civil_defence(estimate)) == [
        ("C", "Civil", 240.0),
        ("D", "Defence", 60.0),
    ]
    spend_by_country = dict(values(publication.export_by_country(estimate)))
    assert spend_by_country == {
        "England": 160.0,
        "Scotland": 100.0,
        "Wales": 40.0,
        "Northern Ireland": 8.0,
    }


def test_fte_totals(estimate):
    # Unit 1 has 6 researchers and 4 technicians; units 2 and 3 each contribute 4 researchers and 4 technicians.
    totals = dict(values(publication.export_fte_totals(estimate)))
    assert totals == {
        "emp_researcher": 14.0,
        "emp_technician": 12.0,
        "emp_other": 0.0,
        "emp_total": 26.0,
    }


def test_short_form_extract(estimate):
    columns = "reference q701 q702 q705 headcount_civil headcount_defence q713 q714 foreign_owner ua_county sizeband"
    extract_df = publication.export_short_form(estimate)
    assert values(extract_df, *columns.split()) == [
        (3, 40.0, 0.0, 24.0, 24.0, 0.0, 1, 3, "GB", "south", 2)
    ]


def test_long_form_extract(estimate):
    assert values(
        publication.export_long_form(estimate),
        "reference",
        "instance",
        "q200",
        "foreign_owner",
        "q211",
    ) == [
        (1, 1, "C", "FR", 75.0),
        (1, 1, "D", "FR", 45.0),
        (1, 2, "C", "FR", 25.0),
        (1, 2, "D", "FR", 15.0),
        (2, 1, "C", "GB", 100.0),
        (9, 1, "C", "GB", 8.0),
    ]


def test_regional_microdata_composite_measures(estimate):
    civil_df = publication.export_regional_microdata(estimate).filter("q200 = 'C'")
    actual = values(civil_df, "reference", "scope", "c_lnd_bl", "ovss_oth", "oth_sc")
    expected = [
        (1, "GB", 3, 5, 10),
        (1, "GB", 9, 15, 30),
        (2, "GB", 12, 20, 40),
        (3, "GB", 4.8, 8, 16),
    ]
    assert actual == [
        pytest.approx(record) for record in [*expected, (9, "NI", 1, 0, 0)]
    ]


def test_merged_archive_aggregates_sites_per_unit(estimate):
    actual = values(
        publication.export_merged_archive(estimate), "ru_ref", "civ_or_def", "q211"
    )
    assert actual == [
        (1, "C", 100.0),
        (1, "D", 60.0),
        (2, "C", 100.0),
        (3, "C", 40.0),
        (9, "C", 8.0),
    ]


def test_imputation_shares(estimate):
    assert values(
        tables.compute_imputation_shares(estimate.imputed, estimate.weighted)
    ) == [
        ("A", "R", 2, 2, 140.0, 140 / 240),
        ("A", "TMI", 1, 1, 100.0, 100 / 240),
        ("B", "R", 1, 1, 60.0, 1.0),
    ]


def test_late_return_revisions_include_added_removed_and_revised_units(spark, tmp_path):
    data_dir = write_inputs(
        tmp_path,
        frozen_responses=[
            row(1, 1, q211=10.0),
            row(2, 1, q211=20.0),
            unreturned_form(3),
        ],
        contributors=[unit(1), unit(2, status="Check needed"), unit(3)],
        responses=[
            answer(1, 1, 211, "14"),
            answer(2, 1, 211, "20"),
            answer(3, 0, 709, "5"),
        ],
    )
    assert values(analysis.late_return_revisions(spark, data_dir)) == [
        (1, 2, 2, 30.0, 19.0, 5.0, 20.0, 4.0)
    ]


def test_clipping_upper_outlier_lowers_estimate(spark, tmp_path):
    spend = [1.0] * 9 + [100.0]
    data_dir = write_inputs(
        tmp_path,
        frozen_responses=[
            short_form(reference, q701=amount, q709=amount)
            for reference, amount in enumerate(spend)
        ],
        cell_universe=[{"cell_no": 1, "uni_count": 100, "uni_employment": 1}],
    )
    metrics_by_clip = {
        (upper, lower): metrics
        for upper, lower, *metrics in values(
            analysis.outlier_clip_sensitivity(spark, data_dir)
        )
    }
    # Without clipping, all ten units have weight 10. A clipped outlier gets weight 1, so the rest represent 99 firms.
    assert (metrics_by_clip[2, 0], metrics_by_clip[5, 0], metrics_by_clip[0, 5]) == (
        [0, 1090.0],
        [1, 199.0],
        [1, 1 + 108 * 11.0],
    )


def test_coercion_report_counts_cast_failures(spark, tmp_path):
    data_dir = write_inputs(
        tmp_path,
        responses=[answer(1, 0, 211, text) for text in (" 1e3", "1,200", " ", None)]
        + [answer(1, 0, 201, "2.5")],
        contributors=[unit(1, birthdate="29/02/2020"), unit(2, birthdate="29/02/2021")],
    )
    counts_by_field = {
        field: counts
        for field, *counts in values(answer_coercion_report(spark, data_dir))
    }
    assert [
        counts_by_field[field] for field in ("q211", "q201", "birthdate", "q305")
    ] == [[4, 2, 1, 1], [1, 0, 0, 1], [2, 0, 1, 1], [0, 0, 0, 0]]


def test_lookup_consistency_and_reduced_postcode_directory(spark, tmp_path):
    direct_lookups = [
        {"mapper": "sic_pg_alpha", "from_code": code, "to_code": "B"}
        for code in ("10110", "20000")
    ]
    data_dir = write_inputs(
        tmp_path,
        frozen_responses=[row(1, 0), row(1, 1), row(2, 0)],
        code_lookups=CODE_LOOKUPS + direct_lookups,
        postcode_directory=[
            {"pcd2": "AB1     ", "itl": None},
            {"pcd2": "AB1  2CD", "itl": "north"},
        ],
    )
    assert values(mapping.lookup_consistency(spark, data_dir)) == [
        ("10110", "1", "A", "B", "mismatch", 2),
        ("20000", None, None, "B", "gap", 0),
    ]
    assert values(mapping.reduce_postcode_directory(spark, data_dir)) == [
        ("AB1     ", None),
        ("AB1  2CD", "north"),
    ]
