"""Tests for published tables, extracts and data quality checks on small inputs."""

import pytest

from grossup import questionnaire as q
from grossup.operators import checks, extracts, second_source, tables
from tests.forms import CODE_LOOKUPS, numbered, row
from tests.support import make_df, values

BASE_SCHEMA = {
    **dict.fromkeys(
        ("reference", "instance", "rusic", "pg_numeric", "wowenterprisereference"),
        "bigint",
    ),
    **dict.fromkeys(("q200", "pg_alpha", "itl1", "itl2", "postcode"), "string"),
    **dict.fromkeys(q.VALUE_COLUMNS, "double"),
    "form_status": "int",
}


def layout(spark, mapper, *codes):
    return make_df(
        spark, "code_lookups", [{"mapper": mapper, "from_code": code} for code in codes]
    )


def test_product_total_includes_products_missing_from_layout(spark):
    gb = make_df(
        spark,
        BASE_SCHEMA,
        [{"pg_alpha": "A", "q211": 1.0}, {"pg_alpha": "Z", "q211": 2.0}, {"q211": 4.0}],
    )
    ni = make_df(
        spark, BASE_SCHEMA, [{"pg_alpha": "A", "q211": 8.0}, {"pg_alpha": "B"}]
    )
    products = layout(spark, "pg_layout", "A", "A", "B", "total", None)
    expected_gb = [("GB", "A", 1.0), ("GB", "B", 0.0), ("GB", "total", 3.0)]
    expected_uk = [("UK", "A", 9.0), ("UK", "B", 0.0), ("UK", "total", 11.0)]
    assert (
        values(
            tables.summarise_by_product_group(gb, ni, products),
            "scope",
            "pg_alpha",
            "spend",
        )
        == expected_gb + expected_uk
    )
    assert (
        values(
            tables.summarise_by_product_group(gb, None, products),
            "scope",
            "pg_alpha",
            "spend",
        )
        == expected_gb
    )


def test_industry_summary_aggregates_by_sic_division_or_range(spark):
    spend = {1110: 1.0, 3999: 2.0, 10110: 4.0, 99000: 8.0, None: 16.0}
    df = make_df(
        spark,
        BASE_SCHEMA,
        [{"rusic": rusic, "q211": amount} for rusic, amount in spend.items()],
    )
    expected = {
        " 01-03": 3.0,
        "03-10": 6.0,
        "010 ": 4.0,
        "20": 0.0,
        "10-01": 0.0,
        "other": 0.0,
        "All": 15.0,
    }
    assert (
        dict(
            values(
                tables.summarise_by_industry(
                    df, layout(spark, "sic_layout", *expected)
                ),
                "sic",
                "spend",
            )
        )
        == expected
    )


def test_units_with_null_group_count_as_one_contributor_and_rank_last_in_ties(spark):
    spend = [(1, 5.0), (None, 1.0), (None, 1.0), (2, 2.0), (3, 1.0)]
    rows = [
        {"itl1": "N", "pg_alpha": "A", "wowenterprisereference": group, "q211": amount}
        for group, amount in spend
    ]
    top_df = tables.find_top_contributors(make_df(spark, BASE_SCHEMA, rows))
    actual = values(
        top_df,
        "contributor_rank",
        "wowenterprisereference",
        "share",
        "contributor_count",
    )
    assert actual == [(1, 1, 0.5, 4), (2, 2, 0.2, 4), (3, None, 0.2, 4)]


def test_national_accounts_reclassifies_software_after_scaling(spark):
    df = make_df(
        spark,
        BASE_SCHEMA,
        [
            {
                "q209": 2500.0,
                "q221": 1500.0,
                "q211": 9400.0,
                "q305": -7.0,
                "emp_total": 1200.0,
            }
        ],
    )
    actual = values(
        extracts.national_accounts(df),
        "q0202",
        "q0208",
        "q0222",
        "q305",
        "q202",
        "emp_total",
    )
    assert actual == [(2.0, 0.0, 11.0, -7.0, None, 1200.0)]


def test_second_source_patch_applies_to_all_unit_rows_before_mapping(spark):
    record = {
        "ru_ref": 1,
        "current_sic": 10110,
        "ult_foc": "",
        "q200": "C",
        "q211": 5.0,
        "q411": 1.0,
        "q412": 2.0,
    }
    patches = numbered({"q200": "D", "q201": 2}, {"q211": 99.0}, reference=1)
    responses = second_source.rename(
        make_df(spark, "ni_responses", [record, record, record | {"ru_ref": 2}])
    )
    patched = second_source.apply_patches(
        responses, make_df(spark, "analyst_edits", patches)
    )
    conformed = second_source.conform_to_main_survey(
        patched, make_df(spark, "code_lookups", CODE_LOOKUPS)
    )
    assert values(
        conformed, "reference", "pg_alpha", "q211", "emp_total", "ultfoc", "formtype"
    ) == [
        (1, "B", 5.0, 2.0, "GB", "0003"),
        (1, "B", 5.0, 2.0, "GB", "0003"),
        (2, "A", 5.0, 1.0, "GB", "0003"),
    ]


def test_identity_rule_requires_total_and_inequality_rule_requires_both_operands(spark):
    rows = [
        row(1, 0, q701=10.0, q709=10.5),
        row(2, 0, q701=10.0, q709=11.0),
        row(3, 0, q701=10.0, q221=5.0),
        row(4, 0, q209=4.0, q221=4.25),
    ]
    violations = checks.find_rule_violations(
        make_df(spark, "frozen_responses", rows), q.IDENTITIES, q.INEQUALITIES
    )
    assert values(violations) == [
        (2, 0, "sf_expend", -1.0),
        (4, 0, "software_within_equipment", 0.25),
    ]


@pytest.mark.parametrize(
    ("owners", "expected"),
    [
        ([], {"non_empty": 1, "unique_grain": 0, "format": 0}),
        (
            ["FR", "FR", None, None, " ", "fr", "FR\n"],
            {"non_empty": 0, "unique_grain": 4, "format": 2},
        ),
    ],
)
def test_table_checks_count_every_invalid_row(spark, owners, expected):
    df = make_df(spark, "unit_owners", [{"ultfoc": owner} for owner in owners])
    results = checks.check_table(
        df, ["ultfoc"], {"format": checks.malformed("ultfoc", "[A-Z]{2}")}
    )
    assert dict(values(results, "check_name", "violations")) == expected
