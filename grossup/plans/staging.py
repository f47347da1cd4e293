"""Jobs that ingest and stage a snapshot of the collection system."""

from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from grossup import questionnaire as q
from grossup.functions.predicates import NO_ACTIVITY
from grossup.operators import open_questions, staging
from grossup.operators.frames import union_all
from grossup.plans.run import Run
from grossup.settings import DEFAULT_SETTINGS, Settings
from grossup.sources.input_schemas import PARSE_ERRORS_COLUMN
from grossup.sources.inputs import SNAPSHOT_NAME
from grossup.sources.scratch import materialise
from grossup.sources.snapshot import (
    PARTS,
    SOURCE,
    read_documents,
    read_snapshot,
    write_snapshot,
)

# Persisted tables keep every answer column; job results omit the detailed monetary breakdowns.
FINER_ANSWERS = frozenset(
    {*q.MASTER_BY_COMPONENT, *q.question_columns(307, 308, 309)} - {"q202"}
)
MAIN_COLUMNS = (
    *q.UNIT_COLUMNS,
    *(name for name in q.ANSWER_COLUMNS if name not in FINER_ANSWERS),
)


def load_latest_responses(run: Run) -> DataFrame:
    """Return the latest snapshot in wide format with harmonised postcodes. Persist the result before reusing it."""
    return _build_staged_responses(
        run, run.inputs["contributors"], run.inputs["responses"]
    )


def stage_files(run: Run, snapshot_path: str) -> DataFrame:
    """Load a JSON snapshot into the ``staged`` table and write the staging reports."""
    return _stage_and_persist(run, *_read(run, snapshot_path))


def _read(run: Run, snapshot_path: str) -> tuple[DataFrame, DataFrame]:
    return read_snapshot(
        run.spark, snapshot_path, run.settings.text_references, run.reject_unreadable
    )


def _stage_and_persist(
    run: Run, contributors: DataFrame, responses: DataFrame
) -> DataFrame:
    staged = run.workspace.table("staged").create(
        _build_staged_responses(run, contributors, responses),
        ["survey_type"],
        replace=True,
    )
    report_staging(run, staged, contributors, responses)
    return staged


def _read_staging_inputs(run: Run) -> tuple[DataFrame, DataFrame]:
    """Read the input folder's ``snapshot``, falling back to its contributors and responses tables."""
    if (run.inputs.folder / SNAPSHOT_NAME).exists():
        return _read(run, (run.inputs.folder / SNAPSHOT_NAME).path)
    return run.inputs["contributors"], run.inputs["responses"]


def report_staging(
    run: Run, staged: DataFrame, contributors: DataFrame, responses: DataFrame
) -> None:
    """Write the initial data quality reports: response rate, spend without research activity, and invalid postcodes."""
    workspace = run.workspace
    response_rate_df = staging.compute_response_rate(contributors, responses)
    inactive_spend_df = staged.filter(f"{NO_ACTIVITY} AND q211 > 0").select(
        *q.ROW_KEY, "q604", "q211"
    )
    report_actions = [
        lambda: workspace.report("response_rate", **response_rate_df.first().asDict()),
        lambda: workspace.report_rows(
            "spend_without_activity", inactive_spend_df, spend="sum(q211)"
        ),
    ]
    if run.settings.check_postcodes:
        report_actions.append(lambda: _report_postcodes(run, staged))
    run.together(*report_actions)


def _build_staged_responses(
    run: Run, contributors: DataFrame, responses: DataFrame
) -> DataFrame:
    postcode_lookup_df = (
        run.inputs["postcode_directory"] if run.settings.check_postcodes else None
    )
    return staging.stage_responses(
        contributors,
        responses,
        postcode_lookup_df,
        keep_others=run.settings.open_questionnaire,
    )


def _report_postcodes(run: Run, staged: DataFrame) -> None:
    raw_postcodes_df = staged.filter("postcodes_harmonised IS NULL").withColumn(
        "q601", col("q601_as_typed")
    )
    invalid_df = staging.unlisted_postcodes(
        raw_postcodes_df, run.inputs["postcode_directory"]
    )
    run.workspace.report_rows("invalid_postcodes", invalid_df)


def stage_snapshot(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Stage the JSON snapshot in wide format, with typed columns and validated postcodes.

    Uses the input folder's ``snapshot`` if it exists. Otherwise a snapshot is first written from the
    contributors and responses tables.
    """
    run = Run(spark, data_dir, settings)
    snapshot = run.inputs.folder / SNAPSHOT_NAME
    if not snapshot.exists():
        snapshot = run.workspace.files / SNAPSHOT_NAME
        write_snapshot(
            run.inputs["contributors"], run.inputs["responses"], snapshot.path
        )
    staged = stage_files(run, snapshot.path)
    return staged.selectExpr(
        *q.ROW_KEY, "survey_type", *MAIN_COLUMNS, "postcodes_harmonised"
    )


def stage_documents(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
    *,
    documents: str | None = None,
) -> DataFrame:
    """Stage a folder of whole-file JSON ``documents`` (default ``snapshot``) and count each row's source records.

    Records are persisted under ``loaded`` with their source file and position, and record counts are reported per file.
    A field that fails to parse as its type becomes null and is reported with its record's location, or fails a strict run.
    """
    run = Run(spark, data_dir, settings)
    parsed_dfs = read_documents(
        spark,
        documents or (run.inputs.folder / SNAPSHOT_NAME).path,
        settings.text_references,
    )
    tables = (run.workspace.table(f"loaded/{part}") for part in PARTS)
    loaded_dfs = run.together(
        *(
            partial(table.create, df, replace=True)
            for table, df in zip(tables, parsed_dfs)
        )
    )
    parse_error_dfs = (
        df.selectExpr(f"'{part}' AS part", *SOURCE, f"inline({PARSE_ERRORS_COLUMN})")
        for part, df in zip(PARTS, loaded_dfs)
    )
    run.workspace.reject("unreadable_fields", union_all(*parse_error_dfs))
    total_exprs = {name: f"sum({name})" for name in staging.RECORD_COUNTS}
    staged, _ = run.together(
        lambda: _stage_and_persist(run, *staging.with_record_counts(*loaded_dfs)),
        lambda: run.workspace.report_rows(
            "records_by_file", staging.records_by_file(*loaded_dfs), **total_exprs
        ),
    )
    return staged.select(
        *q.ROW_KEY,
        "survey_type",
        *MAIN_COLUMNS,
        "postcodes_harmonised",
        *staging.ROW_COUNTS,
    )


def stage_open_questionnaire(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Stage the snapshot, including undeclared questions, and return the persisted answers in long format."""
    run = Run(spark, data_dir, replace(settings, open_questionnaire=True))
    staged = _stage_and_persist(run, *_read_staging_inputs(run))
    run.workspace.report_rows(
        "undeclared_questions",
        open_questions.profile_undeclared(staged),
        answers="sum(answers)",
    )
    return open_questions.answers_by_question(staged)


def undeclared_questions(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Profile the answered but undeclared questions, inferring the narrowest lossless type for each.

    The inferred types are also exported as ``draft_schema``, which jobs that accept a schema can read unmodified.
    """
    run = Run(spark, data_dir, settings)
    _, responses = _read_staging_inputs(run)
    undeclared_df = responses.filter(f"NOT {staging.is_answer_for(q.ANSWER_COLUMNS)}")
    pivoted_df = staging.pivot_answers(undeclared_df, (), others="true")
    profile_df = materialise(open_questions.profile_undeclared(pivoted_df), "profile")
    run.workspace.export(
        "draft_schema", open_questions.draft_schema(profile_df), order=["column"]
    )
    return profile_df


def response_rate(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the ratio of units with at least one response to units surveyed."""
    inputs = Run(spark, data_dir, settings).inputs
    return staging.compute_response_rate(inputs["contributors"], inputs["responses"])


def answer_coercion_report(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Count the raw values that fail type coercion for each numeric question and for the birth date."""
    inputs = Run(spark, data_dir, settings).inputs
    return staging.count_coercion_losses(inputs["contributors"], inputs["responses"])
