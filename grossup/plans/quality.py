"""Data quality jobs that validate the inputs before estimation."""

from pyspark.sql import DataFrame, SparkSession

from grossup import questionnaire as q
from grossup.errors import DataError
from grossup.functions.measures import total
from grossup.functions.predicates import CLEAR_STATUS
from grossup.functions.text import is_blank
from grossup.operators import checks
from grossup.operators.frames import union_all
from grossup.operators.staging import unlisted_postcodes
from grossup.plans.corrections import load_corrected_responses
from grossup.plans.run import Run
from grossup.settings import DEFAULT_SETTINGS, Settings
from grossup.sources.scratch import materialise

# Table name -> (unique key columns, violation condition for each additional check).
INPUT_CHECKS = {
    "contributors": (
        [q.UNIT_KEY],
        {
            "cell_range": checks.out_of_range("cellnumber", *q.CELL_RANGE),
            "formtype_allowed": checks.not_in_allowed(
                "formtype", [q.LONG_FORM, q.SHORT_FORM]
            ),
            "employment_valid": "employment IS NULL OR employment < 0",
        },
    ),
    "responses": (
        [*q.ROW_KEY, "questioncode"],
        {
            "instance_present": "instance IS NULL",
            "response_present": is_blank("response"),
        },
    ),
    "frozen_responses": (q.ROW_KEY, {"spend_non_negative": "q211 < 0"}),
    "backdata": (
        q.ROW_KEY,
        {"marker_allowed": checks.not_in_allowed("imp_marker", q.HISTORY_MARKERS)},
    ),
    "unit_owners": (
        ["ruref"],
        {
            "owner_present": is_blank("ultfoc"),
            "owner_format": checks.malformed("ultfoc", "[A-Z]{2}"),
        },
    ),
    "postcode_directory": (["pcd2"], {"itl_present": is_blank("itl")}),
    "cell_universe": (
        ["cell_no"],
        {
            "cell_range": checks.out_of_range("cell_no", *q.CELL_RANGE),
            "population_positive": "uni_count < 1",
        },
    ),
}


def publish_checks(run: Run, name: str, results_df: DataFrame) -> DataFrame:
    """Store and export check results. In strict mode, then raise ``DataError`` if any check failed."""
    report_df = run.workspace.table(name).create(results_df, replace=True)
    summary = run.workspace.report_rows(name, report_df, failed="count_if(NOT passed)")
    if summary["failed"] and run.settings.strict:
        raise DataError(
            f"{summary['failed']} checks failed, listed in {summary['path']}"
        )
    return report_df


def input_quality_report(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Check the input tables for emptiness, duplicate keys, missing values, ranges and formats, in one pass each."""
    run = Run(spark, data_dir, settings)
    result_dfs = (
        checks.check_table(
            run.inputs[name], key_columns, violation_conditions
        ).selectExpr(f"'{name}' AS table_name", "*")
        for name, (key_columns, violation_conditions) in INPUT_CHECKS.items()
    )
    return publish_checks(run, "input_quality", union_all(*result_dfs))


def identity_violations(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Find clear-status responses whose components don't sum to their total, or exceed their parent value."""
    clear_responses_df = load_corrected_responses(
        Run(spark, data_dir, settings)
    ).filter(CLEAR_STATUS)
    return checks.find_rule_violations(clear_responses_df, q.IDENTITIES, q.INEQUALITIES)


def no_activity_spenders(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Find units that report research spend despite declaring no research activity."""
    run = Run(spark, data_dir, settings)
    violations_df = materialise(
        checks.find_spend_without_activity(load_corrected_responses(run)), "spenders"
    )
    run.workspace.reject(
        "no_activity_spenders", violations_df, total_spend=total("spend")
    )
    return violations_df


def invalid_postcodes(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Report responses whose postcode has no match in the directory, for analysts to correct."""
    run = Run(spark, data_dir, settings)
    unmatched_df = materialise(
        unlisted_postcodes(
            load_corrected_responses(run), run.inputs["postcode_directory"]
        ),
        "unlisted",
    )
    run.workspace.report_rows("invalid_postcodes", unmatched_df)
    return unmatched_df
