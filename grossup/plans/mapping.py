"""Jobs that enrich responses from lookup tables, and that validate and maintain those tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from grossup import questionnaire as q
from grossup.errors import DataError
from grossup.operators import checks, lookups, second_source
from grossup.operators.frames import union_all
from grossup.plans.corrections import load_corrected_responses
from grossup.plans.run import Run
from grossup.settings import DEFAULT_SETTINGS, Settings
from grossup.sources.delimited import read_csv
from grossup.sources.schemas import TABLE_SCHEMAS
from grossup.sources.scratch import materialise
from grossup.sources.workspace import Workspace

LOOKUP_KEYS = {
    "unit_owners": ["ruref"],
    "cell_universe": ["cell_no"],
    "postcode_directory": ["pcd2"],
    "code_lookups": ["mapper", "from_code"],
}


def validate_lookups(workspace: Workspace, **tables: DataFrame) -> None:
    """Report nulls in the lookups, and raise on an out-of-range cell or a duplicate key, which would fan out joins.

    ``code_lookups`` may contain duplicate keys, since it is deduplicated to one target per code before use.
    """

    def check_lookup(name: str) -> DataFrame:
        failure_conditions = {
            f"null_{column}": f"{column} IS NULL" for column in TABLE_SCHEMAS[name]
        }
        if name == "cell_universe":
            failure_conditions["cell_range"] = checks.out_of_range(
                "cell_no", *q.CELL_RANGE
            )
        return checks.check_table(
            tables[name], LOOKUP_KEYS[name], failure_conditions
        ).withColumn("lookup", lit(name))

    failed_checks = union_all(*map(check_lookup, tables)).filter("NOT passed").collect()
    workspace.report(
        "lookup_checks",
        **{f"{row.lookup}.{row.check_name}": row.violations for row in failed_checks},
    )
    for row in failed_checks:
        if row.lookup != "code_lookups" and row.check_name in (
            "unique_grain",
            "cell_range",
        ):
            raise DataError(
                f"{row.lookup} fails {row.check_name} on {row.violations} rows"
            )


def apply_lookups(run: Run, responses: DataFrame) -> DataFrame:
    """Validate the lookup tables, then enrich ``responses`` with them."""
    tables = {name: run.inputs[name] for name in LOOKUP_KEYS}
    validate_lookups(run.workspace, **tables)
    return lookups.enrich_with_lookups(responses, **tables)


def report_mapping(run: Run, mapped: DataFrame) -> None:
    """Report conflicting code mappings and unmatched keys. In strict mode, raise if a cell has no population."""
    workspace = run.workspace
    unmatched = lookups.unmatched_keys(
        mapped, run.inputs["unit_owners"], run.inputs["code_lookups"]
    )
    metrics, _ = run.together(
        lambda: workspace.report_rows(
            "unmatched_keys", unmatched, cells="count_if(lookup_name = 'cell')"
        ),
        lambda: workspace.report_rows(
            "lookup_conflicts",
            lookups.find_conflicting_codes(run.inputs["code_lookups"]),
        ),
    )
    if metrics["cells"] and run.settings.strict:
        raise DataError(
            f"{metrics['cells']} cells have no population, listed in {metrics['path']}"
        )


def conform_ni_returns(run: Run, returns: DataFrame) -> DataFrame:
    """Conform Northern Ireland returns to the main survey's schema, applying analyst corrections if enabled."""
    renamed = second_source.rename(returns)
    if run.settings.second_source_corrections:
        renamed = second_source.apply_patches(renamed, run.inputs.edits("ni"))
    return second_source.conform_to_main_survey(renamed, run.inputs["code_lookups"])


def map_responses(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Enrich each response with its product group, owner, cell population and geography."""
    run = Run(spark, data_dir, settings.for_survey(q.BUSINESS))
    mapped = run.workspace.resume(
        "mapped", lambda: apply_lookups(run, load_corrected_responses(run))
    )
    report_mapping(run, mapped)
    added_columns = "pg_numeric pg_alpha ultfoc uni_count uni_employment postcode itl itl2 itl1 area"
    return mapped.select(*q.ROW_KEY, *added_columns.split())


def ingest_ni_responses(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Take in Northern Ireland's returns as CSV, correct them and conform them to the published rows."""
    run = Run(spark, data_dir, settings)

    def land_and_conform() -> DataFrame:
        raw_responses = run.inputs["ni_responses"]
        landed = run.workspace.land(
            "ni_responses", raw_responses, dict(raw_responses.dtypes)
        )
        return conform_ni_returns(run, materialise(landed, "ni_responses"))

    code_columns = "reference period_year rusic employment ultfoc q200 pg_numeric pg_alpha itl2 itl1"
    return run.workspace.resume("second_source", land_and_conform).selectExpr(
        *code_columns.split(), *q.VALUE_COLUMNS
    )


def reduce_postcode_directory(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Project the wide postcode directory to a postcode-to-local-area lookup, export it as CSV and read it back."""
    run = Run(spark, data_dir, settings)
    schema = TABLE_SCHEMAS["postcode_directory"]
    postcode_lookup = run.workspace.land(
        "postcode_directory", run.inputs.raw("postcode_directory"), schema
    )
    return read_csv(
        spark, run.workspace.export("postcode_lookup", postcode_lookup), schema
    )


def lookup_conflicts(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the codes that a lookup maps to no value or to multiple values."""
    return lookups.find_conflicting_codes(
        Run(spark, data_dir, settings).inputs["code_lookups"]
    )


def lookup_consistency(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return industries whose product group letter is inconsistent across lookups, with affected unit counts."""
    run = Run(spark, data_dir, settings)
    return lookups.find_inconsistent_industries(
        run.inputs["code_lookups"], load_corrected_responses(run)
    )


def unmatched_lookup_keys(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return each lookup's unmatched join keys in the responses, with affected row and unit counts."""
    run = Run(spark, data_dir, settings)
    inputs = run.inputs
    code_lookups = run.inputs["code_lookups"]
    with_product_group = lookups.add_product_group(
        load_corrected_responses(run), code_lookups
    )
    with_population = lookups.add_population(
        with_product_group, inputs["cell_universe"]
    )
    with_geography = lookups.add_regions(
        lookups.add_local_area(with_population, inputs["postcode_directory"]),
        code_lookups,
    )
    return lookups.unmatched_keys(with_geography, inputs["unit_owners"], code_lookups)
