"""Freeze, compare, review and refreeze jobs, which merge late returns into the versioned data used for estimation."""

from collections.abc import Callable, Sequence
from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, monotonically_increasing_id

from grossup import questionnaire as q
from grossup.errors import SettingsError, TableExistsError
from grossup.operators import changes
from grossup.operators.frames import held, join_null_safe, union_all
from grossup.operators.run_diff import diff_runs
from grossup.operators.staging import assemble_responses
from grossup.operators.units import join_units
from grossup.plans.run import Run
from grossup.plans.staging import MAIN_COLUMNS, load_latest_responses
from grossup.settings import DEFAULT_SETTINGS, Settings
from grossup.sources.delimited import read_csv_as_strings, write_csv
from grossup.sources.files import Location
from grossup.sources.input_schemas import PARSE_ERRORS_COLUMN
from grossup.sources.schemas import (
    TABLE_SCHEMAS,
    WIDE_RESPONSES_SCHEMA,
    conform_with_parse_errors,
    require_columns,
)
from grossup.sources.scratch import materialise, releasing_scratch
from grossup.sources.workspace import differences, observe_metrics

# Version number assigned to the ``frozen_responses`` input.
FIRST_VERSION = 1

REVIEW_FILE_SCHEMA = {
    **WIDE_RESPONSES_SCHEMA,
    "change_type": "string",
    "accept_changes": "boolean",
}


def save_version(
    run: Run, number: int, build: Callable[[], DataFrame], origin: dict[str, object]
) -> DataFrame:
    """Save a frozen version and read it back. Completed versions are never overwritten, so reruns are idempotent.

    Raises ``TableExistsError`` if the version already exists with a different ``origin``.
    """
    version = run.version(number)
    metadata = version.receipt()
    if metadata is None:
        return version.create(build(), origin=origin)
    if mismatches := differences(metadata.get("origin", {}), origin):
        raise TableExistsError(
            f"frozen version {number} exists already, with another {mismatches}; take a new run number"
        )
    return version.read()


def freeze(
    run: Run,
    job: str,
    build: Callable[[], DataFrame],
    **source_fingerprints: str | None,
) -> DataFrame:
    """Set ``last_frozen`` to the run's date and number, and save the rows as a version with that number.

    The version's origin records the ``job``, the run's settings and inputs, and any extra ``source_fingerprints``.
    """
    settings = run.settings
    if settings.run <= (settings.frozen_version or FIRST_VERSION):
        raise SettingsError(
            f"run {settings.run} is not later than the frozen version that it follows"
        )
    origin = {
        "job": job,
        **settings.method,
        **run.workspace.identify(),
        **source_fingerprints,
    }
    return save_version(
        run,
        settings.run,
        lambda: build().withColumn("last_frozen", lit(settings.stamp)),
        origin,
    )


def refreeze(run: Run) -> DataFrame:
    """Apply the review specified in the settings and save the result as a new frozen version."""
    folder = run.settings.review_folder
    if folder is None:
        return freeze(
            run,
            "refreeze",
            lambda: _apply_review(run, run.inputs.edits(*changes.REVIEW_FILES)),
        )
    files = _get_review_file_paths(Location(run.spark, folder))
    fingerprints = {location.name: location.stamp() for location in files.values()}
    return freeze(
        run,
        "refreeze",
        lambda: _apply_review(run, read_review_lines(run, files)),
        **fingerprints,
    )


def _apply_review(run: Run, lines: DataFrame) -> DataFrame:
    """Apply review lines to the frozen rows, and report change counts and any keys that blocked additions."""
    result = changes.apply_review(run.frozen, lines)
    run.together(
        lambda: run.workspace.report_rows(
            "keys_blocking_additions", result.blocking_keys
        ),
        lambda: run.workspace.report("refreeze", **result.counts.first().asDict()),
    )
    return result.rows


def _assemble_snapshot(run: Run) -> DataFrame:
    inputs = run.inputs
    return assemble_responses(
        inputs["contributors"],
        inputs["responses"],
        keep_others=run.settings.open_questionnaire,
    )


def _get_review_file_paths(folder: Location) -> dict[str, Location]:
    return {
        review_file: folder / f"{review_file}.csv"
        for review_file in changes.REVIEW_FILES
    }


def read_review_lines(run: Run, files: dict[str, Location]) -> DataFrame:
    """Read the three review files with their declared schema, preserving line order. Skip missing or empty files.

    Spreadsheets don't distinguish empty strings from nulls, so both are read as null. A value that cannot be parsed
    would erase a frozen answer or a review decision, so it is reported and fails a strict run. Otherwise all lines for
    its unit are dropped, since they are accepted together, and the next comparison lists them for review again.
    """
    extra_fields = (
        {q.OTHER_ANSWERS: q.OTHER_ANSWERS_TYPE}
        if run.settings.open_questionnaire
        else {}
    )
    schema = run.inputs.declared(REVIEW_FILE_SCHEMA | extra_fields)

    def parse_file(review_file: str) -> DataFrame:
        raw_df = read_csv_as_strings(
            run.spark, files[review_file].path, keep_empty_text=False
        )
        require_columns(raw_df.columns, schema, files[review_file].path)
        return conform_with_parse_errors(raw_df, schema).withColumn(
            "edit_file", lit(review_file)
        )

    empty_df = conform_with_parse_errors(
        run.spark.range(0), run.inputs.declared(TABLE_SCHEMAS["analyst_edits"])
    )
    parsed_df = union_all(
        empty_df,
        *(
            parse_file(review_file)
            for review_file in files
            if files[review_file].has_content()
        ),
    )
    observed_df, observation = observe_metrics(
        parsed_df, lost=f"sum(size({PARSE_ERRORS_COLUMN}))"
    )
    lines_df = materialise(
        observed_df.withColumn("line_no", monotonically_increasing_id()), "review"
    )
    if observation.get["lost"]:
        parse_errors_df = lines_df.selectExpr(
            "edit_file", *q.ROW_KEY, f"inline({PARSE_ERRORS_COLUMN})"
        )
        run.reject_unreadable("review_files", parse_errors_df)
        invalid_units_df = materialise(
            parse_errors_df.select(q.UNIT_KEY).distinct(), "spoiled_units"
        )
        lines_df = materialise(join_units(lines_df, invalid_units_df, "anti"), "review")
    return lines_df.drop(PARSE_ERRORS_COLUMN)


def write_review_files(run: Run, latest_df: DataFrame) -> DataFrame:
    """Diff ``latest_df`` against the frozen version, export the changes for review as unaccepted, and return them."""
    detected_df = materialise(changes.detect_changes(run.frozen, latest_df), "changes")
    changes_df = materialise(changes.assign_review_files(detected_df), "changes")

    def export_file(review_file: str) -> None:
        review_df = changes_df.filter(col("review_file") == review_file).drop(
            "review_file"
        )
        if review_file != "amendments":
            review_df = review_df.drop(
                "changed_columns",
                *(name for name in review_df.columns if name.endswith("_diff")),
            )
        run.workspace.export(
            f"{review_file}_to_review",
            review_df,
            order=q.ROW_KEY,
            split_by=["survey_type"],
        )

    run.together(
        *(partial(export_file, review_file) for review_file in changes.REVIEW_FILES),
        lambda: run.workspace.report(
            "compared_with",
            frozen_version=run.frozen.agg(F.max("last_frozen")).first()[0],
        ),
    )
    return changes_df


def accept_all_changes(run: Run, found: DataFrame) -> dict[str, Location]:
    """Simulate an analyst review by copying the review files exported for ``found`` with every row accepted."""
    files = _get_review_file_paths(run.workspace.files / "reviewed")

    def write_accepted_copy(review_file: str) -> None:
        raw_df = read_csv_as_strings(
            run.spark, run.workspace.export_path(f"{review_file}_to_review")
        )
        write_csv(
            raw_df.withColumn("accept_changes", lit(True)), files[review_file].path
        )

    run.together(
        *(
            partial(write_accepted_copy, row.review_file)
            for row in found.select("review_file").distinct().collect()
        )
    )
    return files


def freeze_snapshot(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Stage one survey's rows from the latest snapshot and save them as a new frozen version, keeping earlier versions."""
    run = Run(spark, data_dir, settings)

    def load_survey_responses() -> DataFrame:
        survey_df = load_latest_responses(run).filter(
            col("survey_type") == settings.survey_type
        )
        return survey_df.selectExpr(
            *q.RESPONSE_COLUMNS,
            *held(survey_df, [q.OTHER_ANSWERS]),
            "postcodes_harmonised",
        )

    save_tasks = [lambda: freeze(run, "freeze_snapshot", load_survey_responses)]
    if settings.frozen_version is None and "frozen_responses" in run.inputs:
        origin = {
            name: fingerprint
            for name, fingerprint in run.workspace.identify().items()
            if name.startswith("frozen_")
        }
        save_tasks.append(
            lambda: save_version(
                run, FIRST_VERSION, lambda: run.inputs["frozen_responses"], origin
            )
        )
    frozen_df, *_ = run.together(*save_tasks)
    return frozen_df.selectExpr(
        *q.ROW_KEY, *MAIN_COLUMNS, "postcodes_harmonised", "last_frozen"
    )


def compare_snapshot(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Diff the latest snapshot against the frozen version, and write the review files for analysts."""
    run = Run(spark, data_dir, settings)
    changes_df = write_review_files(run, _assemble_snapshot(run))
    summary_columns = "review_file change_type survey_type status q211 q211_diff changed_columns accept_changes"
    return changes_df.select(*q.ROW_KEY, *summary_columns.split())


def refreeze_reviewed_changes(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Merge the accepted amendments, additions and deletions into the frozen data and save it as a new version."""
    run = Run(spark, data_dir, settings)
    return refreeze(run).selectExpr(*q.ROW_KEY, *MAIN_COLUMNS, "last_frozen")


@releasing_scratch
def freeze_review_cycle(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compare, accept every change, refreeze and compare again, to show which changes were resolved and which remain.

    Some can remain: amending a unit to report no research removes detail rows that are still in the snapshot. If
    ``review_folder`` is set, the analysts' reviewed files are applied instead of accepting every change.
    """
    run = Run(spark, data_dir, replace(settings, layout_folder=None))
    latest_df = materialise(_assemble_snapshot(run), "latest")
    changes_df = write_review_files(run, latest_df)
    if settings.review_folder:
        refrozen_df = refreeze(run)
    else:
        refrozen_df = freeze(
            run,
            "freeze_review_cycle",
            lambda: _apply_review(
                run, read_review_lines(run, accept_all_changes(run, changes_df))
            ),
        )
    remaining_df = materialise(
        changes.detect_changes(refrozen_df, latest_df), "remaining"
    )
    run.workspace.report_rows("remaining_changes", remaining_df)

    before_df = changes_df.select(*q.ROW_KEY, "review_file", "change_type")
    after_df = remaining_df.selectExpr(
        *q.ROW_KEY,
        "change_type AS remaining_change",
        "changed_columns AS remaining_columns",
    )
    new_version_df = refrozen_df.selectExpr(
        *q.ROW_KEY, "true AS in_new_version", "status", "q211"
    )
    all_changes_df = join_null_safe(before_df, after_df, q.ROW_KEY, "full")
    return join_null_safe(all_changes_df, new_version_df, q.ROW_KEY, "left").fillna(
        {"in_new_version": False}
    )


def run_to_run_diff(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
    keys: Sequence[str] = q.ROW_KEY,
    columns: Sequence[str] = q.UNIT_COLUMNS + q.ANSWER_COLUMNS,
    tolerance: float = 0.001,
) -> DataFrame:
    """Refreeze, then diff the old and new frozen versions by key, listing the columns that differ."""
    run = Run(spark, data_dir, settings)
    old_df, new_df = run.frozen, refreeze(run)
    run.workspace.report_columns(old_df, new_df)
    diff_df = materialise(
        diff_runs(old_df, new_df, keys, columns, tolerance, shown=["q211"]),
        "differences",
    )
    run.workspace.export("run_differences", diff_df)
    return diff_df
