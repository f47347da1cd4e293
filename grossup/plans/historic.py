"""Convert a legacy system extract into the initial backdata for the non-profit series."""

from collections import defaultdict

from pyspark.sql import DataFrame, SparkSession

from grossup import questionnaire as q
from grossup.errors import DataError
from grossup.functions.measures import sum_columns
from grossup.functions.sql import quoted
from grossup.functions.text import parse_cell
from grossup.operators.frames import project
from grossup.operators.imputation.backdata import convert_historic
from grossup.plans.run import Run
from grossup.settings import DEFAULT_SETTINGS, Settings
from grossup.sources.delimited import read_csv_as_strings
from grossup.sources.files import Location
from grossup.sources.schemas import (
    ROW_KEY_SCHEMA,
    conform_to_schema,
    require_columns,
    columns_of_type,
)
from grossup.sources.scratch import materialise

EXTRACT_SCHEMA = {
    **ROW_KEY_SCHEMA,
    **columns_of_type("bigint", "period", "form_status", "rusic"),
    **columns_of_type("string", "region", "q601"),
    **columns_of_type("double", "q602", *q.MONEY_COLUMNS, *q.STAFF_QUESTIONS),
}


def read_rename_map(location: Location) -> dict[str, list[str]]:
    """Map each target column to its legacy source columns, from a CSV file of ``old_name`` and ``new_name``.

    The legacy system split some questions, so a target may have several sources, but only if its type is ``double``.
    """
    column_mapping = defaultdict(list)
    for record in location.read_records("old_name", "new_name"):
        if record["old_name"] not in column_mapping[record["new_name"]]:
            column_mapping[record["new_name"]].append(record["old_name"])
    require_columns(
        column_mapping, (*q.ROW_KEY, "form_status"), f"rename map {location}"
    )
    for name, old_names in column_mapping.items():
        if name not in EXTRACT_SCHEMA or (
            len(old_names) > 1 and EXTRACT_SCHEMA[name] != "double"
        ):
            raise DataError(
                f"rename map {location} cannot make {name} from {', '.join(old_names)}"
            )
    return dict(column_mapping)


def convert_extract(run: Run, path: str, rename_map: str) -> DataFrame:
    """Convert the CSV extract at ``path`` to the backdata schema and export it. Unmapped questions are left empty."""
    column_mapping = read_rename_map(Location(run.spark, rename_map))
    raw_df = read_csv_as_strings(run.spark, path)
    require_columns(
        raw_df.columns,
        [old_name for old_names in column_mapping.values() for old_name in old_names],
        path,
    )

    def build_column_expr(old_names: list[str]) -> str:
        if len(old_names) == 1:
            return quoted(old_names[0])
        value_exprs = [parse_cell(quoted(old_name), "double") for old_name in old_names]
        return f"if(coalesce({', '.join(value_exprs)}) IS NULL, NULL, {sum_columns(value_exprs)})"

    renamed_df = project(
        raw_df,
        list(column_mapping),
        **{
            name: build_column_expr(old_names)
            for name, old_names in column_mapping.items()
        },
    )
    extract_df = materialise(
        conform_to_schema(renamed_df, run.inputs.declared(EXTRACT_SCHEMA)), "extract"
    )
    backdata_df = materialise(
        convert_historic(extract_df, run.inputs["code_lookups"]), "backdata"
    )
    run.workspace.export("backdata", backdata_df)
    return backdata_df


def historic_backdata(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
    *,
    rename_map: str,
) -> DataFrame:
    """Convert ``historic_extract.csv``, in thousands and held per unit, into backdata for non-profit imputation.

    Old question codes resemble today's but mean other things, so ``rename_map`` has no default.
    """
    run = Run(spark, data_dir, settings.for_survey(q.NONPROFIT))
    return convert_extract(
        run, (run.inputs.folder / "historic_extract.csv").path, rename_map
    )
