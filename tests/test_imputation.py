"""Imputation tests on a dataset small enough to verify by hand."""

import csv
from pathlib import Path

import pytest

from grossup import DataError, Settings
from grossup import questionnaire as q
from grossup.operators.imputation import prepare
from grossup.plans.historic import historic_backdata
from grossup.plans.imputation import Imputation, impute_business, impute_nonprofit
from grossup.plans.run import Run
from grossup.sources.schemas import TABLE_SCHEMAS
from tests.forms import (
    LOOKUPS,
    long_form,
    numbered,
    backdata_row,
    row,
    short_form,
    unreturned_form,
)
from tests.support import (
    assert_same_rows,
    get_export_path,
    make_df,
    read_export,
    read_report,
    values,
    write_inputs,
)

CHECK_NEEDED = {"status": "Check needed"}

FROZEN_RESPONSES = [
    # Class C_A: four donors with 50% of spend on salaries. Three have backdata, with growth ratios of 2, 4 and 6.
    *(
        record
        for ref, spend in enumerate([20.0, 40.0, 60.0, 80.0], 1)
        for record in long_form(ref, {"q211": spend, "q202": spend / 2})
    ),
    # A fifth C_A donor, excluded by a manual trim.
    *long_form(5, {"q211": 800.0, "q202": 0.0}),
    # Class C_B: two donors with 100% of spend on salaries, too few for a growth link or class-level proportions.
    *long_form(6, {"q201": 2, "q211": 400.0, "q202": 400.0}),
    *long_form(7, {"q201": 2, "q211": 600.0, "q202": 600.0}),
    unreturned_form(10),
    unreturned_form(11),
    *long_form(12, {"q211": 999.0}, {"q201": 3, "q211": 5.0}, **CHECK_NEEDED),
    short_form(20, q701=100.0, q705=10.0, q706=3.0, q707=1.0),
    short_form(21, q201=2, q701=100.0),
    unreturned_form(22, formtype="0006", selectiontype="P"),
]
BACKDATA = [
    *(backdata_row(ref, q211=10.0) for ref in (1, 2, 3, 3)),
    *(backdata_row(ref, q201="B", imp_class="C_B", q211=100.0) for ref in (6, 7)),
    backdata_row(10, 1, q211=7.0, q202=3.0, q601="ab1 2cd"),
    backdata_row(10, 2, q201="B", imp_class="C_B", q211=9.0),
    backdata_row(10, 3, q201="C", imp_class="C_C", q211=11.0),
    backdata_row(10, 4, imp_marker="no_imputation", q211=13.0),
]
MANUAL_TRIMS = numbered(
    {"reference": 5, "manual_trim": True},
    {"reference": 5, "instance": 1, "manual_trim": False},
    flag_file="trim",
)


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory):
    return write_inputs(
        tmp_path_factory.mktemp("in"),
        frozen_responses=FROZEN_RESPONSES,
        backdata=BACKDATA,
        analyst_flags=MANUAL_TRIMS,
        **LOOKUPS,
    )


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    return tmp_path_factory.mktemp("out")


@pytest.fixture(scope="module")
def imputed(spark, data_dir, folder):
    return impute_business(spark, data_dir, Settings(folder=str(folder)))


def get_imputed_lines(df, reference):
    return values(
        df.filter(f"reference = {reference} AND instance > 0"),
        "instance",
        "imp_marker",
        "q211",
        "q202",
    )


def test_backdata_is_carried_forward_and_scaled_by_class_growth_link(imputed):
    assert get_imputed_lines(imputed, 10) == [
        (1, "MoR", 28.0, 12.0),
        (2, "MoR", 9.0, 0.0),
        (3, "CF", 11.0, 0.0),
    ]


def test_units_without_backdata_use_class_mean_and_donor_proportions(imputed):
    assert get_imputed_lines(imputed, 11) == [(1, "TMI", 50.0, 25.0)]
    assert get_imputed_lines(imputed, 12) == [
        (1, "TMI", 50.0, 25.0),
        (2, "No mean found", 5.0, None),
    ]


def test_short_form_expansion_uses_class_with_fallback_to_all_civil_donors(imputed):
    assert get_imputed_lines(imputed, 20) == [(1, "R", 100.0, 10.0), (2, "R", 0.0, 0.0)]
    assert get_imputed_lines(imputed, 21)[0] == (1, "R", 100.0, pytest.approx(55.0))
    assert values(imputed.filter("reference = 20"), "instance", "headcount_total") == [
        (0, None),
        (1, 7.5),
        (2, 2.5),
    ]


def test_sampled_short_forms_are_not_imputed(imputed):
    assert get_imputed_lines(imputed, 22) == [
        (1, "no_imputation", None, None),
        (2, "no_imputation", None, None),
    ]


def test_audit_tables_record_imputation_lineage(imputed, folder):
    links = [
        record
        for record in read_export(get_export_path(folder, "growth_links"))
        if record["variable"] == "q211"
    ]
    assert sorted(
        (record["imp_class"], record["ratio"], record["link"]) for record in links
    ) == [
        *(("C_A", ratio, "4.0") for ratio in ("2.0", "4.0", "6.0")),
        *(("C_B", ratio, "1.0") for ratio in ("4.0", "6.0")),
    ]
    donors = read_export(get_export_path(folder, "donor_trimming"))
    assert {record["reference"] for record in donors} == set(
        "123467"
    ) and "manual_trim" in donors[0]
    assert read_export(get_export_path(folder, "trim_counts"))
    assert read_report(folder, "imputed_identity_violations")["row_count"] > 0


def test_spend_only_imputation_matches_full_imputation(spark, data_dir, imputed):
    columns = ("reference", "instance", "imp_marker", "q211")
    assert_same_rows(
        Imputation(Run(spark, data_dir), values=q.SPEND_COLUMNS)
        .imputed()
        .select(*columns),
        imputed.select(*columns),
    )


def test_untrimmed_class_mean_is_used_without_backdata_or_manual_trims(spark, data_dir):
    df = impute_business(
        spark, data_dir, Settings(use_backdata=False, use_analyst_flags=False)
    )
    assert get_imputed_lines(df, 10) == [(1, "TMI", 200.0, 20.0)]


def test_constructed_rows_are_excluded_from_imputation_unless_forced(spark, data_dir):
    run = Run(spark, data_dir)
    flagged_df = run.frozen.selectExpr(
        "*",
        "reference IN (4, 11, 12) AS is_constructed",
        "reference = 12 AS force_imputation",
    )
    df = (
        Imputation(run, flagged_df, q.SPEND_COLUMNS)
        .imputed()
        .filter("reference IN (4, 12) AND instance = 1")
    )
    assert values(df, "reference", "imp_marker", "q211") == [
        (4, "constructed", 80.0),
        (12, "TMI", 40.0),
    ]


def test_civil_defence_assignment_uses_most_specific_tier_and_per_unit_seed(
    spark, tmp_path
):
    donors = long_form(1, {}, {"q200": "D"}, {"q201": 2}, {"q201": 2})
    recipients = [
        unreturned_form(2000),
        unreturned_form(2001),
        unreturned_form(3001, q201=1, rusic=5),
        unreturned_form(4000, cellnumber=817),
    ]
    imputation = Imputation(
        Run(
            spark,
            write_inputs(tmp_path, frozen_responses=donors + recipients, **LOOKUPS),
        )
    )
    assigned_df = imputation.drawn(imputation.long_lines).filter("reference > 1")
    assert values(assigned_df, "reference", "tier", "civil_share", "imp_class") == [
        (2000, "pg_sic_group_imputed", 0.5, "D_A"),
        (2001, "pg_sic_group_imputed", 0.5, "C_A"),
        (3001, "pg_group_imputed", 0.5, "C_A"),
        (4000, "fall_back_imputed", 0.75, "C_A_817"),
    ]


def test_staff_are_apportioned_by_salary_share(spark):
    header_row = row(1, 0, q405=9.0, q406=5.0, q501=10.0)
    detail_rows = [
        row(1, 1, q200="C", q202=10.0),
        row(1, 2, q200="C", q202=20.0),
        row(1, 3, q200="D"),
        row(1, 4, q202=30.0),
    ]
    df = prepare.apportion_staff(
        prepare.select_long_forms(
            make_df(spark, "frozen_responses", [header_row, *detail_rows])
        )
    )
    assert values(df, "instance", "emp_researcher", "headcount_res_m") == [
        (0, None, None),
        (1, 3.0, 1.6667),
        (2, 6.0, 3.3333),
        (3, 0.0, None),
        (4, None, 5.0),
    ]


def test_no_activity_repair_leaves_one_detail_row(spark):
    frozen_df = make_df(
        spark,
        "frozen_responses",
        [
            row(1, 0),
            row(1, 1, q604="No"),
            row(1, 2),
            unreturned_form(2),
            row(3, 1, q604="No"),
        ],
    )
    repaired_df = prepare.repair_no_activity(prepare.select_long_forms(frozen_df))
    assert values(repaired_df, "reference", "instance", "source_instance") == [
        (1, 0, 0),
        (1, 1, 0),
        (2, 1, None),
    ]
    assert prepare.find_no_activity_contradictions(frozen_df).count() == 4


def test_nonprofit_imputation_groups_by_area_and_excludes_defence_spend(
    spark, tmp_path
):
    details = (
        {"q200": None, "q211": 10.0},
        {"q200": "D", "q211": 20.0},
        {"q200": "D", "q211": 30.0, "q601": "ab12cd"},
    )
    frozen_rows = [
        *long_form(1, *details, legalstatus="7"),
        unreturned_form(2, legalstatus="7"),
        *long_form(3, {"q211": 99.0}),
    ]
    data_dir = write_inputs(tmp_path / "in", frozen_responses=frozen_rows, **LOOKUPS)
    df = impute_nonprofit(spark, data_dir, Settings(folder=str(tmp_path))).filter(
        "instance > 0"
    )
    assert values(
        df, "reference", "instance", "q200", "imp_class", "imp_marker", "q211"
    ) == [
        (1, 1, "C", "area_se", "R", 10.0),
        (1, 3, None, "area_se", "R", None),
        (2, 1, "C", "area_se", "TMI", 10.0),
    ]
    assert [
        record["defence_rows"]
        for record in read_export(get_export_path(tmp_path, "units_with_defence"))
    ] == ["2"]


def test_historic_extract_converts_to_backdata_with_spend_on_instance_one(
    spark, tmp_path
):
    data_dir = write_inputs(tmp_path, **LOOKUPS)
    base_row = {
        "RUReference": 1,
        "Instance": 0,
        "FormStatus": 800,
        "RUSICcur": 10110,
        "Region": "YY",
    }
    rename_map = Path(__file__).parents[1] / "examples/historic_renames.csv"
    old_names = dict.fromkeys(
        record["old_name"]
        for record in csv.DictReader(rename_map.read_text().splitlines())
    )
    with (tmp_path / "historic_extract.csv").open("w", newline="") as file:
        writer = csv.DictWriter(file, old_names)
        writer.writeheader()
        breakdown = {"q0303": 1, "q0327": 0.25, "q0208": 3, "q0210": 2}
        writer.writerow(
            base_row
            | breakdown
            | {"q0222": 1.5, "q0214": 1, "q0216": 2, "q0218": -3, "q0509": 4}
        )
        writer.writerow(base_row | {"Instance": 2, "q0601": "ab12cd"})
        writer.writerow(base_row | {"RUReference": 2, "FormStatus": 200})
        writer.writerow(base_row | {"RUReference": 3, "Instance": 1})
    with pytest.raises(DataError, match="absent.csv does not exist"):
        historic_backdata(spark, data_dir, rename_map=str(tmp_path / "absent.csv"))
    backdata_df = historic_backdata(spark, data_dir, rename_map=str(rename_map))
    assert values(backdata_df.filter("instance = 1"), "q214", "q209", "q221") == [
        (1250.0, 5000.0, 2000.0)
    ]
    assert dict(backdata_df.dtypes) == TABLE_SCHEMAS["backdata"]
    columns = (
        "reference",
        "instance",
        "q201",
        "imp_class",
        "q601",
        "q211",
        "q204",
        "emp_researcher",
    )
    assert values(backdata_df, *columns) == [
        (1, 0, "A", "area_oth", None, 0.0, 0.0, 0.0),
        (1, 1, "A", "area_oth", None, 1500.0, 2997.0, 4.0),
        (1, 2, "A", "area_oth", "AB1  2CD", 0.0, 0.0, 0.0),
    ]
