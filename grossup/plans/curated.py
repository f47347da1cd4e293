"""Curated estimation pipeline: uses simpler methods than the full run, and stores and validates a table per stage."""

from collections.abc import Callable
from contextlib import suppress
from dataclasses import replace
from functools import partial
from itertools import dropwhile, pairwise
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from grossup import questionnaire as q
from grossup.errors import TableExistsError
from grossup.functions import predicates as is_
from grossup.functions.codes import PERIOD_YEAR, ROW_SPEND
from grossup.functions.measures import total
from grossup.functions.sql import first_true_name
from grossup.operators import lookups, outliers, sites, staging, tables, weights
from grossup.operators.frames import aggregate, join_skewed, union_all, with_columns
from grossup.operators.imputation.means import impute_class_means
from grossup.plans.curated_checks import SPEND_MEASURE, SURVEY_KEY, check_stages
from grossup.plans.mapping import validate_lookups
from grossup.plans.quality import publish_checks
from grossup.plans.run import Run
from grossup.questionnaire import ROW_KEY, UNIT_KEY
from grossup.settings import DEFAULT_SETTINGS, Settings
from grossup.sources.schemas import get_required_schema
from grossup.sources.scratch import materialise
from grossup.sources.sizes import repartition_if_small
from grossup.sources.stored import StoredTable
from grossup.sources.workspace import differences, observe_metrics

CELL = (*SURVEY_KEY, "cellnumber")
SPEND_QUESTIONS = ("q211", "q709")
MAPPED_COLUMNS = (
    *ROW_KEY,
    *SURVEY_KEY,
    *"status formtype selectiontype cellnumber employment q709 spend ultfoc uni_count uni_employment".split(),
)


def stage_latest_snapshot(
    run: Run, columns: tuple[str, ...] = q.ANSWER_COLUMNS, by_year: bool = False
) -> DataFrame:
    """Return the latest snapshot in wide format, with canonical year and type column names. Persist it before reuse."""
    for name in ("contributors", "responses"):
        staging.require_unambiguous_columns(run.inputs.raw(name), name)
    assemble = staging.assemble_by_year if by_year else staging.assemble_responses
    rows = assemble(
        run.inputs["contributors"], run.inputs["responses"], columns, read_once=True
    )
    return staging.standardise_column_names(
        with_columns(rows.drop("survey"), period=PERIOD_YEAR)
    )


def map_rows(run: Run, staged: DataFrame) -> DataFrame:
    """Enrich each response that can hold spend with its owner and cell population. Quarantine unmatched rows."""
    owners_df = run.inputs["unit_owners"]
    cells_df = run.inputs["cell_universe"]
    reject_conditions = {
        "unknown_unit": "survey_year IS NULL",
        "unknown_cell": "cellnumber IS NOT NULL AND uni_count IS NULL",
    }
    responses_df = staged.filter(f"NOT ({is_.LONG} AND {is_.UNIT_LEVEL})")
    validated_df = with_columns(
        lookups.add_population(responses_df, cells_df),
        reason=first_true_name(reject_conditions),
    )
    quarantined_df = validated_df.filter("reason IS NOT NULL").select(
        *ROW_KEY, "cellnumber", *SPEND_QUESTIONS, "reason"
    )
    run.together(
        lambda: validate_lookups(
            run.workspace, unit_owners=owners_df, cell_universe=cells_df
        ),
        lambda: run.workspace.reject("quarantined_responses", quarantined_df),
    )
    valid_df = with_columns(
        validated_df.filter("reason IS NULL"),
        instance="coalesce(instance, 0)",
        spend=ROW_SPEND,
    )
    return lookups.add_owner(valid_df, owners_df).select(*MAPPED_COLUMNS, "region")


def impute_rows(run: Run, rows: DataFrame) -> DataFrame:
    """Impute spend for unreturned and suspect responses using the cell mean."""
    return impute_class_means(rows, "spend", CELL)


def adjust_outliers(run: Run, rows: DataFrame) -> DataFrame:
    """Apply valid audited outlier decisions and report the rejected ones."""
    decisions_df = materialise(
        outliers.validate_outlier_decisions(run.inputs.flags("audited"), rows),
        "decisions",
    )
    run.workspace.reject(
        "rejected_outlier_decisions", decisions_df.filter("reason IS NOT NULL")
    )
    return outliers.apply_outlier_decisions(rows, decisions_df)


def weigh_rows(run: Run, rows: DataFrame) -> DataFrame:
    """Attach weights. Unlike the full run, a response counts towards the sample only if its total spend is not null."""
    cell_weights_df = weights.cell_weights(
        rows.filter("q709 IS NOT NULL"), run.inputs["cell_universe"], CELL
    )
    return weights.attach_weights(
        rows, materialise(cell_weights_df, "cell_weights"), CELL
    )


def allocate_rows(run: Run, rows: DataFrame) -> DataFrame:
    """Allocate imputed spend using the declared site factors, reporting rows that cannot be allocated."""
    factors_df = materialise(
        sites.factor_sites(run.inputs["site_factors"]), "factor_sites"
    )
    spend_df = rows.withColumn("spend", col("spend_imputed"))
    factor_sets_df = materialise(sites.factor_sets(factors_df), "factor_sets")
    run.workspace.reject(
        "unallocated", sites.find_allocation_gaps(spend_df, factor_sets_df, ["spend"])
    )
    return sites.allocate_by_factors(spend_df, factors_df, factor_sets_df, ["spend"])


def curate_rows(run: Run, rows: DataFrame) -> DataFrame:
    """Sum the allocated spend by year and survey."""
    return tables.build_curated_measures(
        rows,
        {SPEND_MEASURE: "spend_apportioned"},
        SURVEY_KEY,
        source_table_identifier="intermediate.site_apportioned_responses",
        source_snapshot_id=None,
        run_id=run.settings.stamp,
    )


class Stage(NamedTuple):
    """A pipeline stage: its transform of the upstream table, the inputs it is first to use, and its count metrics."""

    build: Callable[[Run, DataFrame], DataFrame] | None
    inputs: tuple[str, ...] = ()
    counts: dict[str, str] = {}


STAGES = {
    "staged": Stage(None, ("contributors", "responses")),
    "mapped": Stage(map_rows, ("unit_owners", "cell_universe")),
    "imputed": Stage(impute_rows, (), {"imputed": "imp_marker = 'TMI'"}),
    "outlier_adjusted": Stage(
        adjust_outliers,
        ("analyst_flags",),
        {"overridden": "outlier_adjustment_applied"},
    ),
    "estimated": Stage(weigh_rows, (), {"weighted": "a_weight <> 1 OR g_weight <> 1"}),
    "site_apportioned": Stage(
        allocate_rows, ("site_factors",), {"split": "site_proportion < 1"}
    ),
    "curated": Stage(curate_rows),
}
PREVIOUS = {stage: upstream for upstream, stage in pairwise(STAGES)}


class Warehouse:
    """Manages the pipeline's stage tables in the run folder. With ``by_year``, the inputs may span several years."""

    def __init__(self, run: Run, by_year: bool = False):
        self.run = run
        self.by_year = by_year

    def table(self, stage: str) -> StoredTable:
        return self.run.workspace.table(f"warehouse/{stage}")

    def build(self, existing: str = "refuse") -> dict[str, str]:
        """Build each table from its stored upstream table, and return each stage's status: ``built`` or ``reused``.

        ``existing`` controls how committed tables are handled: ``refuse`` to start, ``reuse`` them or ``replace`` them.
        """
        pending_stages = self._pending(existing)
        self._land([name for stage in pending_stages for name in STAGES[stage].inputs])
        for stage in pending_stages:
            if stage in PREVIOUS:
                self._store(
                    stage,
                    STAGES[stage].build(self.run, self.table(PREVIOUS[stage]).read()),
                )
            else:
                self._store(
                    stage, stage_latest_snapshot(self.run, by_year=self.by_year)
                )
        return {
            stage: "built" if stage in pending_stages else "reused" for stage in STAGES
        }

    def check(self) -> DataFrame:
        """Validate the stored tables, reconcile the curated totals, and store the results."""
        return publish_checks(
            self.run, "stage_checks", check_stages(self.run.spark, self.table)
        )

    def _pending(self, existing: str) -> list[str]:
        if existing == "reuse":
            return list(dropwhile(self._is_current, STAGES))
        committed_stages = [stage for stage in STAGES if self.table(stage).exists()]
        if committed_stages and existing != "replace":
            raise TableExistsError(
                f"tables {committed_stages} exist already; ask to reuse or to replace them"
            )
        return list(STAGES)

    def _is_current(self, stage: str) -> bool:
        """Return whether the table is committed and was not left stale by an interrupted rebuild.

        Raises ``TableExistsError`` if it was built from different inputs.
        """
        commit_metadata = self.table(stage).receipt()
        if commit_metadata is None or commit_metadata.get(
            "built_from"
        ) != self._source_write(stage):
            return False
        if changed_inputs := differences(
            commit_metadata.get("origin", {}), self._origin(stage)
        ):
            raise TableExistsError(
                f"table {stage} was built from another {changed_inputs}; ask to replace it"
            )
        return True

    def _source_write(self, stage: str) -> int | None:
        return (
            self.table(PREVIOUS[stage]).receipt()["write"]
            if stage in PREVIOUS
            else None
        )

    def _origin(self, stage: str) -> dict[str, object]:
        fingerprints = self.run.workspace.identify().items()
        input_fingerprints = {
            name: fingerprint
            for name, fingerprint in fingerprints
            if name.partition(".")[0] in STAGES[stage].inputs
        }
        return {
            **input_fingerprints,
            "by_year": self.by_year,
            "text_references": self.run.settings.text_references,
        }

    def _land(self, names: list[str]) -> None:
        """Land each input's required columns as CSV and use those copies for the rest of the run."""
        run = self.run

        def land_input(name: str) -> None:
            # Loading a text input also reports its unparseable values, which the copy would otherwise drop silently.
            column_types = dict(
                run.inputs[name].select(*get_required_schema(name)).dtypes
            )
            run.inputs[name] = run.workspace.land(
                name,
                repartition_if_small(run.inputs.raw(name).select(*column_types)),
                column_types,
            )

        run.together(*(partial(land_input, name) for name in names))

    def _store(self, stage: str, rows: DataFrame) -> None:
        count_exprs = {
            name: f"count_if({condition})"
            for name, condition in STAGES[stage].counts.items()
        }
        observed_df, observation = observe_metrics(
            rows, row_count="count(*)", **count_exprs
        )
        lineage = {
            "built_from": self._source_write(stage),
            "origin": self._origin(stage),
        }
        self.table(stage).create(observed_df, ["survey_year"], replace=True, **lineage)
        self.run.workspace.report(f"{stage}_counts", **observation.get)


class InterruptedWarehouse(Warehouse):
    """Simulates a failure to test restarts: raises after writing the outlier-adjusted files, before committing them."""

    def _store(self, stage: str, rows: DataFrame) -> None:
        if stage == "outlier_adjusted":
            self.table(stage).write_files(rows, ["survey_year"])
            raise InterruptedError(f"stopped while writing {stage}")
        super()._store(stage, rows)


def _build_mapped_table(run: Run) -> DataFrame:
    """Build the mapped table for the single-stage jobs, which need only the two spend questions staged."""

    def build() -> DataFrame:
        return map_rows(
            run, materialise(stage_latest_snapshot(run, SPEND_QUESTIONS), "staged")
        )

    return run.workspace.resume("mapped_responses", build)


def curated_mapped_responses(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the latest responses at the canonical grain, with owner and cell population."""
    return _build_mapped_table(Run(spark, data_dir, settings)).select(*MAPPED_COLUMNS)


def class_mean_imputation(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Impute spend for unreturned or suspect responses using the untrimmed cell mean."""
    run = Run(spark, data_dir, settings)
    return impute_rows(run, _build_mapped_table(run)).select(
        *ROW_KEY, *CELL, "spend", "spend_imputed", "imp_marker"
    )


def audited_outlier_overrides(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Apply audited analyst outlier decisions to individual responses, recording each flag's source and reason."""
    run = Run(spark, data_dir, settings)
    adjusted_df = adjust_outliers(run, _build_mapped_table(run))
    return adjusted_df.select(
        *ROW_KEY,
        *SURVEY_KEY,
        "outlier",
        "outlier_source",
        "outlier_adjustment_applied",
        "outlier_reason",
    )


def curated_response_weights(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return each response's design and calibration weights after applying the audited outlier decisions."""
    run = Run(spark, data_dir, settings)
    return weigh_rows(run, adjust_outliers(run, _build_mapped_table(run))).select(
        *ROW_KEY, *CELL, "outlier", *weights.WEIGHT_COLUMNS
    )


def explicit_site_allocation(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Allocate each response's spend across its sites using the declared and validated proportions."""
    run = Run(spark, data_dir, settings)
    return allocate_rows(run, impute_rows(run, _build_mapped_table(run)))


def site_factor_faults(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the site factor sets that are invalid for allocation, with their violation counts."""
    factors_df = sites.factor_sites(
        Run(spark, data_dir, settings).inputs["site_factors"]
    )
    return sites.factor_sets(factors_df).filter("faulty").drop("faulty")


def early_regional_estimate(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Estimate weighted spend by region and ownership from the live snapshot, as a quick preview of the full run."""
    run = Run(spark, data_dir, settings)
    rows = weigh_rows(
        run, adjust_outliers(run, impute_rows(run, _build_mapped_table(run)))
    )
    return aggregate(
        rows.withColumn("foreign_owned", col("ultfoc") != lookups.HOME_COUNTRY),
        [*SURVEY_KEY, "region", "foreign_owned"],
        unit_count=f"count(DISTINCT {UNIT_KEY})",
        estimated_spend=total("spend_imputed * a_weight"),
        imputed_spend=total("spend_imputed * a_weight", where="imp_marker = 'TMI'"),
    )


def curated_statistics(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Run the pipeline end to end, from landing the inputs as CSV to the validated table of curated statistics."""
    warehouse = Warehouse(Run(spark, data_dir, settings))
    warehouse.build(settings.existing)
    warehouse.check()
    return warehouse.table("curated").read()


def curated_statistics_by_year(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Estimate each input year separately, and return each unit's spend alongside that year's published total."""
    warehouse = Warehouse(Run(spark, data_dir, settings), by_year=True)
    warehouse.build(settings.existing)
    warehouse.check()
    allocated_df = warehouse.table("site_apportioned").read()
    published_df = warehouse.table("curated").read()
    unit_totals_df = aggregate(
        allocated_df,
        [*SURVEY_KEY, UNIT_KEY],
        site_rows="count(*)",
        spend="sum(spend_apportioned)",
    )
    return join_skewed(
        unit_totals_df,
        published_df.select(*SURVEY_KEY, "output_value"),
        SURVEY_KEY,
        [UNIT_KEY],
    )


def curated_stage_checks(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Build any missing stage tables, then validate them all and reconcile the published totals."""
    warehouse = Warehouse(Run(spark, data_dir, settings))
    warehouse.build("reuse")
    return warehouse.check().drop("detail")


def curated_statistics_resume(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Simulate a restart: interrupt the pipeline mid-write, rerun it, and report which stages were reused."""
    initial_run = Run(spark, data_dir, settings)
    with suppress(InterruptedError):
        InterruptedWarehouse(initial_run).build("reuse")

    warehouse = Warehouse(
        Run(
            spark, data_dir, replace(settings, folder=initial_run.workspace.folder.path)
        )
    )
    actions = warehouse.build("reuse")
    warehouse.check()

    def summarise_stage(stage: str) -> DataFrame:
        label_exprs = (f"'{stage}' AS stage", f"'{actions[stage]}' AS action")
        return (
            warehouse.table(stage)
            .read()
            .selectExpr(*label_exprs, "count(*) AS row_count")
        )

    return union_all(*(summarise_stage(stage) for stage in STAGES if stage != "staged"))
