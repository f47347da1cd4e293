"""Compare the stored results of two runs."""

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from grossup import questionnaire as q
from grossup.errors import SettingsError
from grossup.operators.changes import OUTCOMES, compare_sums
from grossup.operators.sites import PRODUCT_KEY
from grossup.plans.estimation import Estimate
from grossup.plans.run import Run
from grossup.settings import DEFAULT_SETTINGS, Settings
from grossup.sources.files import Location
from grossup.sources.schemas import require_columns
from grossup.sources.scratch import materialise, releasing_scratch
from grossup.sources.stored import read_stored_table

PRODUCT_AT_SITE = (q.UNIT_KEY, "formtype", *PRODUCT_KEY, "postcode")


def compare_tables(
    run: Run, old: str, new: str, keys: Sequence[str], value: str, tolerance: float
) -> DataFrame:
    """Compare the tables at two paths, then export and report the result. No other inputs are read."""
    old_df, new_df = (
        read_stored_table(Location(run.spark, path)) for path in (old, new)
    )
    for path, df in ((old, old_df), (new, new_df)):
        require_columns(df.columns, [*keys, value], f"table {path}")
    run.workspace.report_columns(old_df, new_df)
    comparison_df = materialise(
        compare_sums(old_df, new_df, keys, value, tolerance), "comparison"
    )
    count_exprs = {outcome: f"count_if(outcome = '{outcome}')" for outcome in OUTCOMES}
    run.workspace.report_rows("run_comparison", comparison_df, **count_exprs)
    return comparison_df


@releasing_scratch
def compare_stored_runs(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
    *,
    old: str | None = None,
    new: str | None = None,
    keys: Sequence[str] = PRODUCT_AT_SITE,
    value: str = "q211",
    tolerance: float = 0.001,
) -> DataFrame:
    """Compare spend by unit, product and site between the stored tables ``old`` and ``new``.

    If neither path is given, apportion the business estimates from the frozen version and from the
    corrected snapshot into separate folders, then compare those two tables.
    """
    if (old is None) != (new is None):
        raise SettingsError("name both tables to compare, or neither")
    run = Run(spark, data_dir, settings)

    def build_apportioned_table(folder_name: str, run_settings: Settings) -> str:
        sub_run = Run(
            spark,
            data_dir,
            replace(
                run_settings.for_survey(q.BUSINESS),
                folder=(run.workspace.folder / folder_name).path,
            ),
        )
        sub_run.workspace.resume("apportioned", lambda: Estimate(sub_run).apportioned)
        return sub_run.workspace.stage_table("apportioned").folder().path

    if old is None:
        old, new = run.together(
            lambda: build_apportioned_table("from_frozen", settings),
            lambda: build_apportioned_table("from_snapshot", settings.live()),
        )
    return compare_tables(run, old, new, keys, value, tolerance)
