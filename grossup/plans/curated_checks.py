"""Data quality checks for the stage tables of the curated estimation pipeline."""

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from grossup.errors import DataError
from grossup.functions.sql import literal
from grossup.functions.text import is_blank
from grossup.operators import checks
from grossup.operators.frames import create_literal_df, union_all, with_columns
from grossup.operators.sites import FACTOR_TOLERANCE, RESPONSE_KEY
from grossup.sources.schemas import require_columns
from grossup.sources.stored import StoredTable

SURVEY_KEY = ("survey_year", "survey_type")
SPEND_MEASURE = "total_211_apportioned"
RECONCILIATION_TOLERANCE = 1e-9


class Expectations(NamedTuple):
    """A table's unique key, its other required columns, and the violation condition for each row-level check."""

    grain: tuple[str, ...]
    columns: tuple[str, ...]
    faults: dict[str, str]


EXPECTATIONS = {
    "mapped": Expectations(
        RESPONSE_KEY,
        ("ultfoc", "cellnumber", "uni_count", "uni_employment"),
        {
            "owner_present": is_blank("ultfoc"),
            "population_present": "cellnumber IS NOT NULL AND (uni_count IS NULL OR uni_employment IS NULL)",
        },
    ),
    "imputed": Expectations(
        RESPONSE_KEY,
        ("spend_imputed", "imp_marker"),
        {
            "value_present": "spend_imputed IS NULL AND NOT imp_marker <=> 'no_mean_found'"
        },
    ),
    "outlier_adjusted": Expectations(
        RESPONSE_KEY,
        ("outlier", "outlier_adjustment_applied", "outlier_reason"),
        {
            "reason_present": f"outlier_adjustment_applied AND {is_blank('outlier_reason')}"
        },
    ),
    "estimated": Expectations(
        RESPONSE_KEY,
        ("a_weight", "g_weight"),
        {
            "weights_positive": f"{checks.not_positive('a_weight')} OR {checks.not_positive('g_weight')}"
        },
    ),
    "site_apportioned": Expectations(
        (*RESPONSE_KEY, "site_id"),
        ("site_proportion", "spend_apportioned"),
        {"value_non_negative": "spend_apportioned < 0"},
    ),
    "curated": Expectations((*SURVEY_KEY, "output_measure"), ("output_value",), {}),
}


def check_stages(
    spark: SparkSession, get_table: Callable[[str], StoredTable]
) -> DataFrame:
    """Return one row per stage and check. If a table or column is missing, its checks fail and ``detail`` names it."""

    def read_stage(stage: str) -> DataFrame:
        df = get_table(stage).read()
        expectations = EXPECTATIONS[stage]
        require_columns(
            df.columns,
            (*expectations.grain, *SURVEY_KEY, *expectations.columns),
            f"table {stage}",
        )
        return df

    def run_checks(
        stage: str, check_names: list[str], check_fn: Callable[[str], DataFrame]
    ) -> DataFrame:
        try:
            results_df = check_fn(stage).selectExpr("*", "string(NULL) AS detail")
        except DataError as error:
            failures_df = create_literal_df(
                spark, ["check_name"], [(name,) for name in check_names]
            )
            results_df = with_columns(
                failures_df, violations="1L", passed="false", detail=literal(str(error))
            )
        return results_df.selectExpr(f"'{stage}' AS stage", "*")

    def check_rows(stage: str) -> DataFrame:
        return checks.check_table(
            read_stage(stage), EXPECTATIONS[stage].grain, EXPECTATIONS[stage].faults
        )

    def check_proportions_sum(stage: str) -> DataFrame:
        return checks.check_group_sums(
            "proportions_sum",
            read_stage(stage),
            RESPONSE_KEY,
            "site_proportion",
            1.0,
            FACTOR_TOLERANCE,
        )

    def reconcile_totals(stage: str) -> DataFrame:
        column = "spend_apportioned"
        published_df = (
            read_stage(stage)
            .filter(f"output_measure = '{SPEND_MEASURE}'")
            .withColumnRenamed("output_value", column)
        )
        source_df = read_stage("site_apportioned")
        return checks.check_reconciles(
            "reconciles",
            published_df,
            source_df,
            SURVEY_KEY,
            column,
            RECONCILIATION_TOLERANCE,
        )

    row_check_results = [
        run_checks(
            stage, ["non_empty", "unique_grain", *expectations.faults], check_rows
        )
        for stage, expectations in EXPECTATIONS.items()
    ]
    return union_all(
        *row_check_results,
        run_checks("site_apportioned", ["proportions_sum"], check_proportions_sum),
        run_checks("curated", ["reconciles"], reconcile_totals),
    )
