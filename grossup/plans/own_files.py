"""Jobs that process user-supplied files with custom schemas or column names."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from grossup.functions.sql import literal
from grossup.operators import file_weights
from grossup.operators.file_weights import SampleCodes, WeightColumns
from grossup.operators.schema_staging import stage_by_schema, with_key_fields
from grossup.plans.run import Run
from grossup.settings import DEFAULT_SETTINGS, Settings
from grossup.sources.delimited import read_csv_as_strings
from grossup.sources.deliveries import read_table_files
from grossup.sources.files import Location
from grossup.sources.input_schemas import PARSE_ERRORS_COLUMN, InputSchema
from grossup.sources.scratch import materialise
from grossup.sources.snapshot import PARTS
from grossup.sources.stored import read_stored_table
from grossup.sources.workspace import observe_metrics


def stage_with_schemas(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
    *,
    schemas: Sequence[str],
) -> DataFrame:
    """Stage and export the snapshot using the columns and types in ``schemas``, then read the export back.

    If several schema files declare a column, the first takes precedence. Contributors and responses may span files
    with different columns. Declared columns missing from every file are reported and left null. Values that fail to
    parse are set to null and reported, or fail the run in strict mode. Empty strings are read back as null.
    """
    run = Run(spark, data_dir, settings)
    schema = with_key_fields(
        InputSchema.from_files(Location(spark, path) for path in schemas),
        settings.text_references,
    )
    staging = stage_by_schema(
        *(read_table_files(run.inputs.folder, table_name) for table_name in PARTS),
        schema,
    )
    workspace = run.workspace
    workspace.report("schema", types=schema.types, absent_columns=staging.absent)
    workspace.reject("unreadable_cells", staging.unreadable)
    staged_df = workspace.table("staged_under_schemas").create(
        staging.rows, replace=True
    )
    path = workspace.export("staged_under_schemas", schema.for_export(staged_df))
    return schema.cast(read_csv_as_strings(spark, path, keep_empty_text=False)).drop(
        PARSE_ERRORS_COLUMN
    )


def weight_table(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
    *,
    table: str,
    names: WeightColumns = WeightColumns(),
    codes: SampleCodes = SampleCodes(),
) -> DataFrame:
    """Add weights to a CSV or Parquet ``table`` of responses, using the column mapping in ``names``.

    Each row must include its cell's population. Numbers that fail to parse are reported with their key, and their rows
    are excluded from the sample and left unweighted; in strict mode the run fails instead. Input columns are unchanged.
    """
    workspace = Run(spark, data_dir, settings).workspace
    source = Location(spark, table)
    input_df = (
        read_csv_as_strings(spark, source.path)
        if source.name.endswith(".csv")
        else read_stored_table(source)
    )

    columns_by_metric = {f"lost_{i}": column for i, column in enumerate(names.numbers)}
    metric_exprs = {
        metric: f"count_if(array_contains({PARSE_ERRORS_COLUMN}.column_name, {literal(column)}))"
        for metric, column in columns_by_metric.items()
    }
    observed_df, observation = observe_metrics(
        file_weights.parse_weighting_input(input_df, names, codes),
        row_count="count(*)",
        **metric_exprs,
    )
    parsed_df = materialise(observed_df, "responses_to_weight")
    parse_error_counts = {
        column: observation.get[metric] for metric, column in columns_by_metric.items()
    }
    workspace.report(
        "weighting_input",
        row_count=observation.get["row_count"],
        unreadable=parse_error_counts,
    )
    workspace.reject(
        "unreadable_numbers", file_weights.unreadable_numbers(parsed_df, names)
    )

    cell_weights_df = materialise(
        file_weights.sample_weights(parsed_df), "cell_weights"
    )
    flattened_weights_df = cell_weights_df.selectExpr("cell.*", "* EXCEPT (cell)")
    workspace.report_rows(
        "sample_weights",
        flattened_weights_df,
        conflicting_populations="count_if(conflicting)",
    )
    return workspace.table("weighted_responses").create(
        file_weights.attach_file_weights(parsed_df, cell_weights_df), replace=True
    )
