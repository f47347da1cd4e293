"""Tests for physical plan properties that affect scalability."""

import re
from dataclasses import astuple

import pytest

from grossup.operators import file_weights, zero_totals
from grossup.operators.imputation.prepare import prepare_long_forms
from grossup.plans.estimation import Estimate
from grossup.plans.publication import merged_archive_extract
from grossup.plans.quality import identity_violations
from grossup.plans.run import Run
from grossup.plans.staging import load_latest_responses, response_rate
from grossup.settings import Settings
from tests.forms import answer, unit
from tests.support import values, write_inputs

FORBIDDEN_OPERATORS = (
    "CartesianProduct",
    "BroadcastNestedLoopJoin",
    "EvalPython",
    "InPandas",
    "SinglePartition",
    "Window",
)


@pytest.fixture
def plan(capsys):
    def explain(df) -> str:
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


def test_wide_transformations_use_only_equi_joins_and_aggregates(
    spark, small_dir, plan, at_scale
):
    run = Run(spark, small_dir)
    estimate = Estimate(run)
    long_forms_df = prepare_long_forms(
        run.frozen, run.inputs["code_lookups"], run.flags("trim")
    )
    for df in (
        load_latest_responses(run),
        long_forms_df,
        estimate.base,
        estimate.imputation.imputed(),
    ):
        plan_text = plan(df)
        assert [
            operator
            for operator in (*FORBIDDEN_OPERATORS, "BroadcastExchange")
            if operator in plan_text
        ] == []


def test_scans_use_column_pruning_and_predicate_pushdown(spark, small_dir, plan):
    assert set(
        re.findall(r"ReadSchema: (.*)", plan(response_rate(spark, small_dir)))
    ) == {"struct<reference:bigint>"}
    assert re.search(
        r"PushedFilters: .*In\(status", plan(identity_violations(spark, small_dir))
    )


def test_open_staging_and_file_weights_avoid_unscalable_operators(
    spark, small_dir, plan, at_scale
):
    raw_df = spark.range(9).selectExpr(
        *(f"string(id) AS {name}" for name in astuple(file_weights.WeightColumns()))
    )
    parsed_df = file_weights.parse_weighting_input(raw_df)
    staged_df = load_latest_responses(
        Run(spark, small_dir, Settings(open_questionnaire=True))
    )
    for plan_text in map(
        plan,
        (
            staged_df,
            file_weights.attach_file_weights(
                parsed_df, file_weights.sample_weights(parsed_df)
            ),
        ),
    ):
        assert [
            operator
            for operator in (*FORBIDDEN_OPERATORS, "BroadcastExchange")
            if operator in plan_text
        ] == []


def test_zero_total_passes_use_single_scan_without_shuffle(spark, small_dir, plan):
    frozen_df = Run(spark, small_dir).frozen
    for plan_text in map(
        plan,
        (
            zero_totals.find_filled_cells(frozen_df),
            zero_totals.fill_zero_parts(frozen_df, passes=None),
        ),
    ):
        assert plan_text.count("ReadSchema") == 1 and "Exchange" not in plan_text


def test_merged_archive_is_not_reaggregated_after_export(spark, small_dir, plan):
    assert "Aggregate" not in plan(merged_archive_extract(spark, small_dir))


@pytest.mark.parametrize(
    "keep, fill_zeros, stored",
    [((), False, False), (["staged"], False, True), ((), True, True)],
)
def test_breakdown_columns_are_staged_only_when_needed(
    spark, tmp_path, keep, fill_zeros, stored
):
    data_dir = write_inputs(
        tmp_path, contributors=[unit(1)], responses=[answer(1, 1, 211, "5")]
    )
    staged_df = Estimate(
        Run(spark, data_dir, Settings(from_snapshot=True, fill_zeros=fill_zeros)),
        ["q211"],
        keep,
    ).staged
    assert ("q250" in spark.read.parquet(*staged_df.inputFiles()).columns) == stored
    assert values(staged_df, "q202", "q211") == [(None, 5.0)]
