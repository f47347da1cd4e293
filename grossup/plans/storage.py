"""Jobs that export responses as CSV for downstream tools and store them in a multi-year history table."""

from pyspark.sql import DataFrame, SparkSession

from grossup import questionnaire as q
from grossup.functions.codes import PERIOD_YEAR, SURVEY_TYPE
from grossup.functions.measures import total
from grossup.operators.frames import aggregate, apply_layout, project
from grossup.operators.staging import assemble_responses
from grossup.plans.estimation import get_or_build_publication_base
from grossup.plans.run import Run
from grossup.settings import DEFAULT_SETTINGS, Settings
from grossup.sources.delimited import read_csv, read_labelled_csv
from grossup.sources.files import Location
from grossup.sources.layouts import Layout
from grossup.sources.stored import read_stored_table

EXPORT_SCHEMA = {
    "ru_ref": "bigint",
    "instance": "bigint",
    "form_type": "string",
    "turnover": "bigint",
    "intram": "double",
    "post_code": "string",
    "comments": "string",
    "data_source": "string",
}
EXPORT_SOURCES = {
    "ru_ref": "reference",
    "form_type": "formtype",
    "turnover": "format_number(frozenturnover, 0)",
    "intram": "q211",
    "post_code": "q601",
    "comments": "q712",
}

SLICE = ("survey_year", "survey_type")

# Backdata has no legal status, so infer the survey type: only non-profits have area-based imputation classes.
BACKDATA_SURVEY_TYPE = (
    f"if(startswith(imp_class, 'area'), '{q.NONPROFIT}', '{q.BUSINESS}')"
)


def csv_export_round_trip(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Export the frozen responses as sorted CSV using the export schema, then read the files back."""
    run = Run(spark, data_dir, settings)
    export_df = apply_layout(run.frozen, tuple(EXPORT_SCHEMA), **EXPORT_SOURCES)
    path = run.workspace.export("responses", export_df, order=["ru_ref", "instance"])
    return read_csv(
        spark, path, run.inputs.declared(EXPORT_SCHEMA), keep_empty_text=False
    )


def export_table(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
    *,
    layout: str,
    table: str | None = None,
) -> DataFrame:
    """Export a stored ``table`` (default: the publication base) using the given ``layout`` file, then read it back.

    The layout file is a CSV with one row per output column: ``name``, ``source``, and optionally a ``label`` and a
    column to ``add`` or ``subtract``.
    """
    run = Run(spark, data_dir, settings)
    export_layout = Layout(Location(spark, layout))
    source_df = (
        get_or_build_publication_base(run)
        if table is None
        else read_stored_table(Location(spark, table))
    )
    path = run.workspace.export(
        Location(spark, layout).name.removesuffix(".csv"),
        source_df,
        layout=export_layout,
    )
    return (read_labelled_csv if export_layout.labels else read_csv)(
        spark, path, dict(export_layout.apply(source_df).dtypes)
    )


def stage_table_backfill(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Build the response history table and return the row count, unit count and spend per partition.

    The table is created from the frozen version and backfilled with the previous period. The current year's
    non-profit partition is then overwritten from the latest snapshot, leaving other partitions untouched.
    Restarting the same run completes the remaining steps. An existing table from a different run or inputs is rejected.
    """
    run = Run(spark, data_dir, settings)

    def select_history_columns(df: DataFrame, survey_type_expr: str) -> DataFrame:
        return project(
            df,
            (*q.ROW_KEY, "q211", *SLICE),
            survey_year=PERIOD_YEAR,
            survey_type=survey_type_expr,
        )

    table = run.workspace.table("response_history")
    lineage = {
        "run": settings.run,
        "settings": settings.method,
        "inputs": run.workspace.identify(),
    }
    if (table.receipt() or {}).get("origin") != lineage:
        table.create(
            select_history_columns(run.frozen, SURVEY_TYPE), SLICE, origin=lineage
        )
    table.append(
        select_history_columns(run.inputs["backdata"], BACKDATA_SURVEY_TYPE).distinct(),
        label="backdata",
    )
    latest_df = assemble_responses(
        run.inputs["contributors"], run.inputs["responses"], ["q211"]
    )
    history_df = table.replace_slice(
        select_history_columns(latest_df, "survey_type"),
        survey_year=settings.year,
        survey_type=q.NONPROFIT,
    )
    return aggregate(
        history_df,
        SLICE,
        row_count="count(*)",
        unit_count=f"count(DISTINCT {q.UNIT_KEY})",
        spend=total("q211"),
    )
