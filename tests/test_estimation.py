"""Test outlier detection, weighting and site apportionment against hand-calculated results."""

import pytest

from grossup import Clips, Settings
from grossup.operators import outliers, sites, weights
from grossup.plans.estimation import flag_outliers, weight_units
from tests.forms import POSTCODES, numbered, row, short_form, unreturned_form
from tests.support import (
    get_export_path,
    make_df,
    read_export,
    read_report,
    values,
    write_inputs,
)


def make_cell_returns(size, cell):
    return [
        short_form(cell * 100 + n, cellnumber=cell, q701=float(n))
        for n in range(1, size + 1)
    ]


@pytest.mark.parametrize(
    ("clips", "flagged"),
    [
        (Clips(), [210, 329, 330]),
        (Clips(upper=0, lower=0.1), [101, 201, 301, 302, 303]),
    ],
)
def test_clipped_row_count_is_rounded_half_up(spark, clips, flagged):
    df = make_df(
        spark,
        "frozen_responses",
        [
            *make_cell_returns(9, 1),
            *make_cell_returns(10, 2),
            *make_cell_returns(30, 3),
            short_form(1, q701=0.0),
        ],
    )
    assert values(
        outliers.rank_returns(df).filter(outliers.is_clipped(clips)), "reference"
    ) == [(n,) for n in flagged]


def test_manual_outlier_flags_override_automatic_flags(spark, tmp_path):
    flags = numbered(
        {
            "reference": 110,
            "manual_outlier": " FALSE ",
            "auto_override_outlier_status": True,
        },
        {"reference": 110, "manual_outlier": "true"},
        {
            "reference": 101,
            "manual_outlier": "yes",
            "auto_override_outlier_status": True,
        },
        {"reference": 999, "manual_outlier": "true"},
        flag_file="outlier",
    )
    data_dir = write_inputs(
        tmp_path / "in", frozen_responses=make_cell_returns(10, 1), analyst_flags=flags
    )
    units_df = flag_outliers(spark, data_dir, Settings(folder=str(tmp_path)))
    assert values(units_df.filter("auto_outlier OR outlier")) == [
        (101, 1, False, True),
        (110, 1, True, False),
    ]
    assert read_report(tmp_path, "outlier_overrides") == {
        "made_outliers": 1,
        "made_ordinary": 1,
    }
    report = read_report(tmp_path, "outlier_questions")
    assert (
        report["eligible"]["q701"],
        report["flagged"]["q701"],
        len(report["without_values"]),
    ) == (10, 1, 6)
    assert len(read_export(get_export_path(tmp_path, "outlier_flags"))) == 10


def test_weights_scale_sample_to_population_count_and_employment(spark, tmp_path):
    sample_rows = [short_form(n, employment=10 * n) for n in (1, 2, 3, 4)]
    other_rows = [
        unreturned_form(5, formtype="0006", selectiontype="P"),
        row(6, 0),
        short_form(7, cellnumber=2),
        short_form(8, cellnumber=3),
    ]
    data_dir = write_inputs(
        tmp_path,
        frozen_responses=sample_rows + other_rows,
        analyst_flags=numbered(
            {"reference": 4},
            {"reference": 7},
            flag_file="outlier",
            manual_outlier="true",
        ),
        cell_universe=[
            {"cell_no": cell, "uni_count": 10, "uni_employment": 400} for cell in (1, 2)
        ],
    )
    actual = values(weight_units(spark, data_dir), "reference", "a_weight", "g_weight")
    assert actual == [
        (n, 3.0, 2.0) if n in (1, 2, 3, 5) else (n, 1.0, 1.0) for n in range(1, 9)
    ]


def test_spend_columns_use_a_weight_and_staff_columns_use_both_weights(spark):
    record = {"q211": 5.0, "q305": None, "q706": 5.0, "a_weight": 3.0, "g_weight": 2.0}
    df = make_df(spark, dict.fromkeys(record, "double"), [record])
    assert values(weights.apply_weights(df), "q211", "q305", "q706") == [
        (15.0, None, 30.0)
    ]
    assert values(
        weights.apply_weights(df, "_estimated"), "q211", "q211_estimated"
    ) == [(5.0, 15.0)]


LINE_SCHEMA = {
    **dict.fromkeys(("reference", "instance", "pg_numeric"), "bigint"),
    **dict.fromkeys(
        (
            "formtype",
            "referencepostcode",
            "imp_marker",
            "q200",
            "pg_alpha",
            "q601",
            "q604",
        ),
        "string",
    ),
    **dict.fromkeys(("q602", "q211"), "double"),
}
NORTH = "AB1  2CD"
SOUTH = "AB12 3CD"
HOME = "HO1  1ME"
UNLISTED = "ZZ9  9ZZ"


def product(product_group, spend, **overrides):
    return {
        "q200": "C",
        "pg_alpha": "A",
        "pg_numeric": product_group,
        "q211": spend,
        **overrides,
    }


def site(postcode, percent):
    return {"q601": postcode, "q602": percent}


@pytest.mark.parametrize(
    ("lines", "placed", "lost"),
    [
        pytest.param(
            [
                product(1, 60.0),
                product(1, 40.0),
                product(2, 50.0),
                site(NORTH, 30.0),
                site(SOUTH, 10.0),
            ],
            [(1, NORTH, 75.0), (1, SOUTH, 25.0), (2, NORTH, 37.5), (2, SOUTH, 12.5)],
            [],
            id="every product at every site",
        ),
        pytest.param(
            [
                product(1, 80.0),
                site(NORTH, 20.0),
                site(NORTH, 30.0),
                site(SOUTH, 10.0),
                site(UNLISTED, 60.0),
                product(None, 5.0),
            ],
            [(1, NORTH, 60.0), (1, SOUTH, 20.0)],
            [("no_product_code", 5.0)],
            id="repeated and unlisted sites",
        ),
        pytest.param(
            [product(1, 9.0), site(NORTH, None)],
            [(1, NORTH, 9.0)],
            [],
            id="an only site needs no percentage",
        ),
        pytest.param(
            [product(1, 9.0), site(NORTH, None), site(SOUTH, 0.0)],
            [],
            [("no_percentages", 9.0)],
            id="no shares",
        ),
        pytest.param(
            [product(1, 9.0, imp_marker="CF"), site(UNLISTED, 100.0)],
            [],
            [("no_listed_site", 9.0)],
            id="unlisted",
        ),
        pytest.param(
            [product(1, 4.0, imp_marker="TMI"), product(1, 5.0)],
            [(1, HOME, 9.0)],
            [],
            id="imputed at home",
        ),
        pytest.param(
            [product(1, 4.0), product(None, 5.0)],
            [(1, HOME, 4.0), (None, HOME, 5.0)],
            [],
            id="no site named",
        ),
    ],
)
def test_spend_is_apportioned_to_sites_or_reported_as_unallocated(
    spark, lines, placed, lost
):
    defaults = {
        "reference": 1,
        "formtype": "0001",
        "referencepostcode": "ho11me",
        "imp_marker": "R",
    }
    imputed_df = make_df(
        spark,
        LINE_SCHEMA,
        [defaults | {"instance": 100 * n} | line for n, line in enumerate(lines, 1)],
    )
    postcodes_df = make_df(spark, "postcode_directory", POSTCODES)
    candidates_df = sites.candidate_sites(imputed_df, postcodes_df)
    assert (
        values(
            sites.apportion_to_sites(imputed_df, candidates_df, postcodes_df),
            "pg_numeric",
            "postcode",
            "q211",
        )
        == placed
    )
    assert (
        values(
            sites.find_unallocated_spend(imputed_df, candidates_df), "reason", "spend"
        )
        == lost
    )
