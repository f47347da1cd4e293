"""Jobs that validate and apply analyst correction files."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import desc, row_number, xxhash64

from grossup import questionnaire as q
from grossup.functions.predicates import CLEAR_STATUS
from grossup.functions.sql import any_of
from grossup.operators import corrections, lookups, zero_totals
from grossup.operators.checks import find_rule_violations
from grossup.operators.frames import held, join_null_safe
from grossup.plans.run import Run
from grossup.plans.staging import MAIN_COLUMNS, load_latest_responses
from grossup.settings import DEFAULT_SETTINGS, Settings
from grossup.sources.scratch import materialise
from grossup.sources.sizes import broadcast_if_small, materialize_subset

# Analyst-entered values should add up exactly, so this tolerance only allows for floating-point error.
CONSTRUCTED_TOLERANCE = 1e-6


def load_corrected_responses(run: Run) -> DataFrame:
    """Load the input to estimation: the frozen or latest responses, with the enabled corrections applied."""
    staged_df = (
        materialise(load_latest_responses(run), "staged")
        if run.settings.from_snapshot
        else run.frozen
    )
    return corrected(run, staged_df)


def corrected(run: Run, responses: DataFrame) -> DataFrame:
    """Apply constructions, zero filling and the reference list, each only if enabled.

    Undeclared answers are dropped because no correction references them. They remain in the staged data.
    """
    responses = responses.drop(q.OTHER_ANSWERS)
    if run.settings.constructions:
        responses = _deduplicate_by_key(run, constructed(run, responses))
    if run.settings.fill_zeros:
        responses = with_zeros_filled(run, responses)
    return (
        with_reference_list(run, responses)
        if run.settings.reference_list
        else responses
    )


def _deduplicate_by_key(run: Run, rows: DataFrame) -> DataFrame:
    """Deduplicate by row key, preferring constructed rows, and report the dropped rows.

    A constructed row can have the same key as the unreturned form that it replaces.
    """
    dedup_window = Window.partitionBy(*q.ROW_KEY).orderBy(
        desc("is_constructed"), xxhash64(*q.ANSWER_COLUMNS)
    )
    duplicate_keys_df = materialise(
        rows.groupBy(*q.ROW_KEY).count().filter("count > 1").drop("count"),
        "shared_keys",
    )
    duplicates_df, unique_df = (
        join_null_safe(rows, broadcast_if_small(duplicate_keys_df), q.ROW_KEY, how)
        for how in ("semi", "anti")
    )
    flagged_df = materialise(
        duplicates_df.withColumn("displaced", row_number().over(dedup_window) > 1),
        "placed",
    )
    run.workspace.report_rows(
        "rows_displaced_by_constructions",
        flagged_df.filter("displaced").drop("displaced"),
    )
    return unique_df.unionByName(flagged_df.filter("NOT displaced").drop("displaced"))


def relocated(run: Run, imputed: DataFrame) -> DataFrame:
    """Apply postcode patches to imputed rows. This runs after imputation so carried-forward sites can be fixed too."""
    return corrections.update_imputed_sites(with_postcode_patches(run, imputed))


def constructed(run: Run, responses: DataFrame) -> DataFrame:
    """Apply valid constructions and store the result, reporting rejected constructions and any rule violations."""
    workspace = run.workspace
    constructions_df = run.inputs.edits("construction")
    invalid_df = materialise(
        corrections.find_invalid_corrections(constructions_df, responses), "faults"
    )
    workspace.reject("rejected_constructions", invalid_df)
    rows = workspace.resume(
        "corrected",
        lambda: corrections.construct(responses, constructions_df, invalid_df),
    )
    violations_df = find_rule_violations(
        rows.filter("is_constructed"),
        q.IDENTITIES,
        q.INEQUALITIES,
        CONSTRUCTED_TOLERANCE,
    )
    workspace.report_rows("constructed_identity_violations", violations_df)
    return rows


def _is_repairable(rows: DataFrame) -> str:
    return any_of(CLEAR_STATUS, *held(rows, ["is_constructed"]))


def with_zeros_filled(
    run: Run, responses: DataFrame, table: str = "zero_filled_responses"
) -> DataFrame:
    """Fill missing components of zero totals and store the result, reporting remaining identity violations."""
    is_repairable = _is_repairable(responses)
    max_passes = None if run.settings.fill_all_passes else 1
    rows = run.workspace.resume(
        table, lambda: zero_totals.fill_zero_parts(responses, is_repairable, max_passes)
    )
    is_constructed = any_of(*held(rows, ["is_constructed"]))
    violations_df = find_rule_violations(
        rows.filter(is_constructed), tolerance=CONSTRUCTED_TOLERANCE
    )
    violations_df = violations_df.union(
        find_rule_violations(rows.filter(f"{CLEAR_STATUS} AND NOT {is_constructed}"))
    )
    run.workspace.report_rows("identity_violations_after_filling", violations_df)
    return rows


def with_reference_list(run: Run, responses: DataFrame) -> DataFrame:
    """Move listed units to the reference list cell, reporting any that are missing from the responses."""
    units_df = materialize_subset(
        lookups.find_units_to_move(run.inputs.flags("ref_list")), "listed_units"
    )
    run.workspace.reject(
        "absent_listed_units",
        units_df.join(responses.select(q.UNIT_KEY).distinct(), q.UNIT_KEY, "anti"),
    )
    return lookups.move_to_reference_list(responses, units_df)


def with_postcode_patches(run: Run, rows: DataFrame) -> DataFrame:
    """Apply valid postcode patches, reporting rejected patches and those with no matching region."""
    inputs, workspace = run.inputs, run.workspace
    validated_df = materialise(
        corrections.validate_postcode_patches(inputs.edits("postcode"), rows), "patches"
    )
    local_area_df = lookups.add_local_area(
        validated_df.filter("reason IS NULL").drop("reason"),
        inputs["postcode_directory"],
    )
    unmatched_df = lookups.add_regions(local_area_df, inputs["code_lookups"]).filter(
        "itl2 IS NULL OR itl1 IS NULL"
    )
    run.together(
        lambda: workspace.reject(
            "rejected_postcode_patches", validated_df.filter("reason IS NOT NULL")
        ),
        lambda: workspace.report_rows(
            "patched_postcodes_without_geography", unmatched_df
        ),
    )
    return corrections.patch_postcodes(rows, validated_df)


def construction_rejects(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return correction file lines that conflict with each other or the frozen data, with the rejection reason."""
    run = Run(spark, data_dir, settings)
    return corrections.find_invalid_corrections(
        run.inputs.edits("construction", "postcode"), run.frozen
    )


def apply_constructions(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Apply analyst constructions to the frozen data: patch values, add rows and convert short forms to long forms."""
    run = Run(spark, data_dir, settings)
    return constructed(run, run.frozen).selectExpr(
        *q.ROW_KEY, *MAIN_COLUMNS, "is_constructed", "force_imputation"
    )


def fill_zero_totals(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Fill missing components of zero totals on constructed and clear rows, and return each filled cell with its rule.

    The result covers all passes. The stored table covers only the first pass unless ``fill_all_passes`` is set.
    """
    run = Run(spark, data_dir, settings)
    rows = constructed(run, run.frozen)
    with_zeros_filled(run, rows, "zero_filled")
    return zero_totals.find_filled_cells(
        rows.filter(_is_repairable(rows)), [*q.ROW_KEY, "is_constructed"]
    )


def reference_list_override(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return each frozen row's cell and selection type after moving listed large units to the reference list cell."""
    run = Run(spark, data_dir, settings)
    return with_reference_list(run, run.frozen).select(
        *q.ROW_KEY, "cellnumber", "selectiontype", "moved"
    )


def postcode_corrections(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return each frozen row's postcodes and geography after applying analyst postcode patches."""
    run = Run(spark, data_dir, settings)
    patched_df = with_postcode_patches(
        run, run.frozen.select(*q.ROW_KEY, *corrections.POSTCODE_CELLS)
    )
    enriched_df = corrections.refresh_geography(
        patched_df, run.inputs["postcode_directory"], run.inputs["code_lookups"]
    )
    return enriched_df.select(
        *q.ROW_KEY,
        *corrections.POSTCODE_CELLS,
        "postcodes_harmonised",
        "is_constructed",
        "itl",
        "itl2",
        "itl1",
    )
