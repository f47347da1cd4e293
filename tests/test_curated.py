"""Test the curated estimation pipeline, which materialises one table per stage."""

import csv
import shutil

import pytest

from grossup import DataError, Settings, TableExistsError
from grossup.operators import outliers, tables
from grossup.operators.imputation.means import impute_class_means
from grossup.plans.curated import (
    STAGES,
    InterruptedWarehouse,
    Warehouse,
    curated_mapped_responses,
    curated_statistics,
    curated_statistics_by_year,
)
from grossup.plans.quality import input_quality_report, no_activity_spenders
from grossup.plans.run import Run
from grossup.sources.schemas import TABLE_SCHEMAS
from tests.forms import answer, numbered, unit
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

SHORT = {"formtype": "0006", "selectiontype": "P"}


def site_factor_row(reference, site_id, proportion):
    key = {
        "reference": reference,
        "instance": 0,
        "survey_year": 2023,
        "survey_type": "business",
    }
    return key | {"site_id": site_id, "site_proportion": proportion}


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory):
    return write_inputs(
        tmp_path_factory.mktemp("in"),
        contributors=[
            unit(1, **SHORT),
            unit(2, **SHORT),
            unit(3, status="Form sent out", **SHORT),
            unit(4, cellnumber=9),
        ],
        responses=[
            answer(1, 0, 709, "100"),
            answer(2, 0, 709, "300"),
            answer(8, 0, 709, "5"),
        ],
        cell_universe=[{"cell_no": 1, "uni_count": 10, "uni_employment": 100}],
        site_factors=[
            site_factor_row(1, "a", 0.25),
            site_factor_row(1, "b", 0.75),
            site_factor_row(2, "a", 0.9),
            site_factor_row(3, "a", 1.0),
            site_factor_row(9, "a", 1.0),
        ],
        analyst_flags=numbered(
            {"outlier_reason": "one-off"},
            flag_file="audited",
            reference=2,
            instance=0,
            manual_outlier="True",
        ),
    )


@pytest.fixture(scope="module")
def folder(spark, data_dir, tmp_path_factory):
    output_dir = tmp_path_factory.mktemp("warehouse")
    curated_statistics(spark, data_dir, Settings(folder=str(output_dir)))
    return output_dir


@pytest.fixture
def warehouse(spark, data_dir, folder):
    return Warehouse(Run(spark, data_dir, Settings(folder=str(folder))))


def test_curated_total_equals_allocated_spend(warehouse, folder):
    assert values(
        warehouse.table("curated").read(), "survey_year", "survey_type", "output_value"
    ) == [(2023, "business", 300.0)]
    assert (folder / "tables/warehouse/estimated/survey_year=2023").is_dir()
    metric_by_stage = {
        "imputed": "imputed",
        "outlier_adjusted": "overridden",
        "estimated": "weighted",
        "site_apportioned": "split",
    }
    assert [
        read_report(folder, f"{stage}_counts")[metric]
        for stage, metric in metric_by_stage.items()
    ] == [1, 1, 2, 2]
    assert read_report(folder, "stage_checks")["failed"] == 0


def test_quarantined_and_unallocated_rows_are_exported_with_reasons(folder):
    def read_reasons(export_name):
        return sorted(
            (record["reference"], record["reason"])
            for record in read_export(get_export_path(folder, export_name))
        )

    assert read_reasons("quarantined_responses") == [
        ("4", "unknown_cell"),
        ("8", "unknown_unit"),
    ]
    assert read_reasons("unallocated") == [
        ("2", "faulty_factors"),
        ("9", "factors_without_response"),
    ]


def test_build_raises_or_reuses_existing_tables_without_modifying_them(
    warehouse, folder
):
    original_mtimes = get_file_mtimes(folder / "tables" / "warehouse")
    with pytest.raises(TableExistsError):
        warehouse.build()
    assert set(warehouse.build("reuse").values()) == {"reused"}
    assert get_file_mtimes(folder / "tables" / "warehouse") == original_mtimes


def test_interrupted_build_resumes_and_checks_report_missing_or_invalid_tables(
    spark, data_dir, warehouse, tmp_path
):
    settings = Settings(folder=str(tmp_path))
    interrupted = InterruptedWarehouse(Run(spark, data_dir, settings))
    with pytest.raises(InterruptedError):
        interrupted.build()
    failed_checks = values(interrupted.check().filter("NOT passed"), "stage", "detail")
    assert {stage for stage, _ in failed_checks} == {
        "outlier_adjusted",
        "estimated",
        "site_apportioned",
        "curated",
    }
    assert all(f"{stage} does not exist" in detail for stage, detail in failed_checks)

    restarted = Warehouse(Run(spark, data_dir, settings))
    assert list(restarted.build("reuse").values()) == ["reused"] * 3 + ["built"] * 4
    for stage in STAGES:
        assert_same_rows(restarted.table(stage).read(), warehouse.table(stage).read())

    curated_table = restarted.table("curated")
    estimated_table = restarted.table("estimated")
    curated_table.create(curated_table.read().replace(300.0, 301.0), replace=True)
    estimated_table.create(estimated_table.read().drop("g_weight"), replace=True)
    failed_checks = values(
        restarted.check().filter("NOT passed"), "stage", "check_name", "detail"
    )
    assert failed_checks[0] == ("curated", "reconciles", None)
    assert [detail for _, _, detail in failed_checks[1:]] == [
        "table estimated lacks required columns: g_weight"
    ] * 3


def test_stale_tables_are_rebuilt_after_interrupted_replace(
    spark, data_dir, folder, tmp_path
):
    shutil.copytree(folder / "tables", tmp_path / "tables")
    settings = Settings(folder=str(tmp_path))
    with pytest.raises(InterruptedError):
        InterruptedWarehouse(Run(spark, data_dir, settings)).build("replace")
    actions = Warehouse(Run(spark, data_dir, settings)).build("reuse")
    assert list(actions.values()) == ["reused"] * 3 + ["built"] * 4


def test_strict_mode_raises_on_data_quality_failures(spark, data_dir, small_dir):
    strict_settings = Settings(strict=True)
    with pytest.raises(DataError, match="quarantined_responses: 2 rows"):
        curated_mapped_responses(spark, data_dir, strict_settings)
    with pytest.raises(DataError, match="checks failed"):
        input_quality_report(spark, small_dir, strict_settings)
    with pytest.raises(DataError, match="no_activity_spenders"):
        no_activity_spenders(spark, small_dir, strict_settings)


def test_rejects_input_with_both_period_and_survey_year_columns(spark, tmp_path):
    (tmp_path / "contributors.csv").write_text(
        ",".join([*TABLE_SCHEMAS["contributors"], "survey_year"]) + "\n"
    )
    with pytest.raises(DataError, match="contributors has both period and survey_year"):
        curated_mapped_responses(spark, str(tmp_path))


def test_class_mean_imputation_accepts_custom_columns_and_statuses(spark):
    schema = {"kind": "string", "status": "string", "601": "double"}
    records = [
        (None, "in", 1.0),
        (None, "in", 3.0),
        (None, "out", 9.0),
        ("lone", "out", 9.0),
        ("lone", "gone", None),
    ]
    df = make_df(spark, schema, [dict(zip(schema, record)) for record in records])
    imputed_df = impute_class_means(df, "601", ["kind"], ["in"], ["out"]).filter(
        "status <> 'in'"
    )
    assert values(imputed_df, "601_imputed", "imp_marker") == [
        (2.0, "TMI"),
        (9.0, "no_mean_found"),
        (None, "not_imputed"),
    ]
    for target_col in ("status", "absent"):
        with pytest.raises(DataError, match="missing or not numeric"):
            impute_class_means(df, target_col, ["kind"])


def test_only_valid_decisions_override_automatic_outlier_flags(spark):
    schema = {"reference": "bigint", "instance": "bigint", "auto_outlier": "boolean"}
    df = make_df(
        spark,
        schema,
        [
            {"reference": n, "instance": 0, "auto_outlier": n < 3 or None}
            for n in (1, 2, 3, 4)
        ],
    )
    decision_rows = [{"reference": n} for n in (1, 2, 2, 9)] + [
        {"reference": 3, "manual_outlier": "1"},
        {"reference": 4, "outlier_reason": " "},
    ]
    decisions_df = make_df(
        spark,
        "analyst_flags",
        numbered(
            *decision_rows, instance=0, manual_outlier="false", outlier_reason="checked"
        ),
    )
    validated_df = outliers.validate_outlier_decisions(decisions_df, df)
    reasons = [reason for _, reason in values(validated_df, "line_no", "reason")]
    assert reasons == [
        None,
        "duplicate_key",
        "duplicate_key",
        "unmatched",
        "unreadable_flag",
        "no_reason",
    ]
    assert values(
        outliers.apply_outlier_decisions(df, validated_df),
        "reference",
        "outlier",
        "outlier_source",
    ) == [
        (1, False, "manual_outlier"),
        (2, True, "auto"),
        (3, False, "default_none"),
        (4, False, "default_none"),
    ]


def test_curated_measures_raise_on_null_measure_or_empty_input(spark):
    df = make_df(
        spark, {"year": "bigint", "spend": "double"}, [{"spend": 1.0}, {"year": 2023}]
    )
    assert values(
        tables.build_curated_measures(
            df.dropna(subset="spend"), {"all": "spend"}, ["year"]
        )
    ) == [(None, "all", 1.0)]
    with pytest.raises(Exception, match="spend has nulls"):
        tables.build_curated_measures(df, {"all": "spend"}, ["year"]).collect()
    with pytest.raises(DataError, match="no rows"):
        tables.build_curated_measures(df.limit(0), {"all": "spend"}, ["year"])


def test_tables_built_from_different_inputs_are_not_reused(spark, folder, tmp_path):
    with pytest.raises(
        TableExistsError, match="staged was built from another contributors"
    ):
        Warehouse(
            Run(spark, write_inputs(tmp_path), Settings(folder=str(folder)))
        ).build("reuse")


def test_years_are_processed_independently_and_string_references_match_exactly(
    spark, tmp_path
):
    # "SYN 3" responds only in 2023, so its 2022 spend is imputed as the mean of that year's values (10 and 30).
    spend = {
        (2022, "007"): "10",
        (2022, "7"): "30",
        (2022, "SYN 3"): None,
        (2023, "007"): "500",
        (2023, "SYN 3"): "1",
    }
    inputs = {
        "contributors": [
            unit(
                reference,
                period=year * 100 + 12,
                status="Clear" if response else "Form sent out",
                **SHORT,
            )
            for (year, reference), response in spend.items()
        ],
        "responses": [
            answer(reference, 0, 709, response) | {"period": year * 100 + 12}
            for (year, reference), response in spend.items()
        ],
        "site_factors": [
            site_factor_row(reference, site_id, 0.5) | {"survey_year": year}
            for year, reference in spend
            for site_id in "ab"
        ],
        "cell_universe": [{"cell_no": 1, "uni_count": 10, "uni_employment": 100}],
        "unit_owners": [{"ruref": "007", "ultfoc": "FR"}],
        "analyst_flags": numbered(
            {"outlier_reason": "one-off"},
            flag_file="audited",
            reference="007",
            instance=0,
            manual_outlier="True",
        ),
    }
    for table_name, rows in inputs.items():
        with (tmp_path / f"{table_name}.csv").open("w", newline="") as file:
            writer = csv.DictWriter(file, TABLE_SCHEMAS[table_name])
            writer.writeheader()
            writer.writerows(rows)

    yearly_df = curated_statistics_by_year(
        spark, str(tmp_path), Settings(text_references=True, strict=True)
    )
    assert values(
        yearly_df, "survey_year", "reference", "site_rows", "spend", "output_value"
    ) == [
        (2022, "007", 2, 10.0, 60.0),
        (2022, "7", 2, 30.0, 60.0),
        (2022, "SYN 3", 2, 20.0, 60.0),
        (2023, "007", 2, 500.0, 501.0),
        (2023, "SYN 3", 2, 1.0, 501.0),
    ]
