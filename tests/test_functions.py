"""Edge-case tests for row-level SQL expressions. The malformed inputs are synthetic."""

from datetime import UTC, date, datetime

import pytest

from grossup.functions import codes, measures, text
from grossup.functions import predicates as is_
from grossup.functions.sql import true_condition_names, literal, quoted
from tests.support import make_df, spark_settings


@pytest.fixture
def check(spark):
    def assert_results(
        expression: str, cases: dict, column: str = "x", data_type: str = "string"
    ) -> None:
        df = make_df(spark, {column: data_type}, [{column: value} for value in cases])
        assert (
            dict(zip(cases, (row[0] for row in df.selectExpr(expression).collect())))
            == cases
        )

    return assert_results


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_number_parsing_accepts_only_finite_decimals(spark, check, ansi):
    valid = {"12": 12.0, " 12.0 ": 12.0, "-1e3": -1000.0, "+.5": 0.5, "7.": 7.0}
    invalid = [
        "1,200",
        "£5",
        "NaN",
        "Infinity",
        "1e999",
        "12d",
        "0x1p3",
        "\t4",
        "4\n",
        "1 2",
        "-",
        ".",
        "",
        "٣",
        None,
    ]
    with spark_settings(spark, {"spark.sql.ansi.enabled": ansi}):
        check(text.read_number("x"), valid | dict.fromkeys(invalid))


def test_integer_cast_returns_null_for_fractions_and_overflow(check):
    check(
        text.whole("x"),
        {12.0: 12, -3.0: -3, 12.5: None, 1e30: None, None: None},
        data_type="double",
    )


def test_boolean_parsing_accepts_only_true_and_false(check):
    check(
        text.read_flag("x"),
        {" TRUE ": True, "False": False, "1": None, "yes": None, "t": None, None: None},
    )


def test_date_parsing_accepts_only_valid_day_first_dates(check):
    invalid = dict.fromkeys(
        [
            "31/02/2011",
            "07/25/2009",
            "00/00/0000",
            "1/2/2003",
            " 01/02/2003",
            "2003-02-01",
            "",
        ]
    )
    check(text.read_day_first_date("x"), {"29/02/2004": date(2004, 2, 29), **invalid})


def test_parse_cell_accepts_thousands_separators_and_trailing_zeros(check):
    cases = {
        "1,234": 1234,
        "6.0": 6,
        "0001": 1,
        "9007199254740993": 9007199254740993,
        "6.5": None,
        "": None,
    }
    check(text.parse_cell("x", "bigint"), cases)
    check(
        text.parse_cell("x", "double"),
        {"1,234.5": 1234.5, "1.0E7": 1e7, "NaN": None, "n/a": None},
    )


def test_parse_cell_accepts_day_first_timestamps(check):
    expected = "2024-02-03 09:30:00"
    cases = {
        "3/2/2024 9:30": expected,
        "2024-02-03T09:30:00Z": expected,
        "03/02/2024": "2024-02-03 00:00:00",
        "soon": None,
    }
    check(f"string({text.parse_cell('x', 'timestamp')})", cases)


def test_postcodes_are_normalised(check):
    cases = {
        "ab1 2cd": "AB1  2CD",
        "ab12cde": "AB12 CDE",
        " a1 2 cd": "A1   2CD",
        "ab1": "AB1     ",
        "": " " * 8,
    }
    check(
        text.standard_postcode("x"),
        cases | {"abcd1234": None, "a1\t2cd": "A1\t  2CD", None: None},
    )


def test_manually_entered_codes_are_normalised(check):
    check(
        text.normalise_formtype("x"),
        {"1": "0001", "6.0": "0006", "0006": "0006", "3": None, None: None},
    )
    check(
        text.to_snake_case("x"),
        {"SHORT  TO LONG ": "short_to_long", " New": "new", " ": None, None: None},
    )


def test_size_band_lower_bounds_are_inclusive(check):
    cases = {
        -1: None,
        0: 1,
        9: 1,
        10: 2,
        19: 2,
        20: 3,
        49: 3,
        50: 4,
        99: 4,
        100: 5,
        249: 5,
        250: 6,
        None: None,
    }
    check(codes.SIZE_BAND, cases, "employment", "bigint")


def test_code_mappings(check):
    check(
        codes.FORM_STATUS,
        {"210": 600, "211": 800, "999": None, None: None},
        "statusencoded",
    )
    check(
        codes.AREA,
        {"HH": "area_se", "XX": "area_oth", "YY": None, None: None},
        "region",
    )
    check(codes.encode_yes_no("x"), {"Yes": 1, "No": 2, "yes": 3, None: 3})


def test_negated_predicates_keep_nulls(check):
    check(
        f"NOT {is_.CLEAR_STATUS}",
        {"Clear": False, "Check needed": True, None: True},
        "status",
    )
    check(is_.BUSINESS, {"7": False, "1": True, None: True}, "legalstatus")


def test_rounding_is_half_even_for_thousands_and_half_up_for_clips(check):
    check(
        measures.round_to_thousands("x"),
        {2500.0: 2.0, 3500.0: 4.0, 0.0: 0.0, -1500.0: -1500.0, None: None},
        "x",
        "double",
    )
    check(measures.round_half_up("x"), {0.45: 0, 0.5: 1, 2.5: 3}, "x", "double")


def test_to_utc_date_ignores_session_time_zone(spark, check):
    with spark_settings(spark, {"spark.sql.session.timeZone": "Asia/Tokyo"}):
        check(
            codes.to_utc_date("x"),
            {datetime(2024, 3, 31, 23, 59, tzinfo=UTC): date(2024, 3, 31)},
            "x",
            "timestamp",
        )


def test_special_characters_in_literals_and_identifiers_are_escaped(spark):
    special_text = "it's a \\ `test`"
    names_expr = true_condition_names({"b": "true", "c": "NULL", "a": "true"})
    result = (
        spark.range(1)
        .selectExpr(
            f"{literal(special_text)} AS {quoted(special_text)}",
            literal(1e-9),
            names_expr,
        )
        .first()
    )
    assert (result[special_text], *result[1:]) == (special_text, 1e-9, ["a", "b"])
