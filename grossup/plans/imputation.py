"""Non-response imputation: the end-to-end pipeline and a job for each step."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from grossup import questionnaire as q
from grossup.functions import predicates as is_
from grossup.functions.sql import is_in
from grossup.operators.checks import find_rule_violations
from grossup.operators.frames import aggregate, union_all
from grossup.operators.imputation import (
    breakdowns,
    civil_defence,
    means,
    prepare,
    ratios,
)
from grossup.operators.imputation.backdata import as_backdata
from grossup.operators.imputation.targets import ALL_TARGETS, CLASS_KEY, SERIES_KEY
from grossup.operators.units import head_row_struct, get_head_rows
from grossup.plans.corrections import relocated, load_corrected_responses
from grossup.plans.run import Run, once
from grossup.questionnaire import ROW_KEY, UNIT_KEY
from grossup.settings import DEFAULT_SETTINGS, Settings
from grossup.sources.delimited import read_csv
from grossup.sources.schemas import TABLE_SCHEMAS
from grossup.sources.scratch import materialise

LINES = (*ROW_KEY, *prepare.LINE_COLUMNS, *q.VALUE_COLUMNS)
DONOR_AUDIT = (*ROW_KEY, "variable", *CLASS_KEY, "value", "value_rank", "trimmed")
MEAN_AUDIT = (*SERIES_KEY, "class_size", "zero_count", "kept_count", "trimmed_mean")

# Unit-level columns read from the head row for short-form lines, outliers, weights and extracts.
HEAD_ANSWERS = (
    *q.question_columns(201, 251, 307, 308, 309, 601, 602, 604, 605, 713, 714),
    *q.SHORT_FORM_QUESTIONS,
)

# Long-form lines that don't match this predicate skip all joins and go straight to the output.
MAY_CHANGE = f"({is_.BAD_STATUS} OR {is_.NO_ACTIVITY})"

# Detailed funding columns: included in exported files, but dropped from the widest result DataFrames.
FINER_FUNDING = q.question_columns(*range(242, 251))


class Imputation:
    """Imputation pipeline whose steps are computed lazily and cached.

    Lines are materialised once: long-form lines with the wide schema, and the far more numerous
    short-form lines with only their master columns. Each statistic is one scan of the lines,
    materialised as a small table, and a final pass applies all of those tables together.
    """

    def __init__(
        self,
        run: Run,
        responses: DataFrame | None = None,
        values: Sequence[str] = q.VALUE_COLUMNS,
    ):
        """Set up imputation of the ``values`` columns in ``responses`` (default: the run's corrected responses).

        ``values`` is ``VALUE_COLUMNS``, ``SPEND_AND_STAFF_COLUMNS`` or ``SPEND_COLUMNS``.
        ``ALL_TARGETS`` is sufficient when only the statistics are needed.
        """
        self.run = run
        self.settings = run.settings
        self.responses = prepare.with_construction_flags(
            load_corrected_responses(run) if responses is None else responses
        )
        self.values = values

    @property
    def backdata(self) -> DataFrame:
        return self.run.inputs["backdata"]

    @once
    def units(self) -> DataFrame:
        """The head row of each unit in the survey population."""
        head_rows = get_head_rows(
            self.responses,
            ["instance", *q.UNIT_COLUMNS, *HEAD_ANSWERS, *prepare.CONSTRUCTION_FLAGS],
        )
        return materialise(
            head_rows.filter(is_.POPULATIONS[self.settings.survey_type]), "units"
        )

    @once
    def long_lines(self) -> DataFrame:
        """Long-form lines before imputation."""
        code_lookups = self.run.inputs["code_lookups"]
        trim_flags = self.run.flags("trim")
        lines = prepare.prepare_long_forms(
            self.responses,
            code_lookups,
            trim_flags,
            self.settings.survey_type,
            self.values,
        )
        return self._store(lines)

    @once
    def short_lines(self) -> DataFrame:
        """Short-form lines before imputation."""
        code_lookups = self.run.inputs["code_lookups"]
        trim_flags = self.run.flags("trim")
        return self._store(
            prepare.prepare_short_forms(self.units, code_lookups, trim_flags)
        )

    def _store(self, lines: DataFrame) -> DataFrame:
        return materialise(
            lines.drop(*set(q.VALUE_COLUMNS).difference(self.values)), "lines"
        )

    @once
    def lines(self) -> DataFrame:
        """All lines before imputation. Only the business survey has short forms."""
        if not self.settings.is_business:
            return self.long_lines
        return union_all(
            *self.run.together(lambda: self.long_lines, lambda: self.short_lines)
        )

    @once
    def carried_units(self) -> DataFrame:
        """Non-responding units whose lines are carried forward from the previous period."""
        units = ratios.find_carry_forward_units(
            self.lines, self.backdata, self.settings.carry_short_forms
        )
        return materialise(units, "carried_units")

    @once
    def carried(self) -> DataFrame:
        return ratios.carry_forward(
            self.carried_units, self.backdata, self.settings.survey_type, self.values
        )

    @once
    def growth(self) -> DataFrame:
        """Responders' growth ratios by imputation class and target variable."""
        return ratios.compute_growth_ratios(self.lines, self.backdata)

    @once
    def trimmed_growth(self) -> DataFrame:
        return ratios.trim_ratios(self.growth, self.settings.trim)

    @once
    def links(self) -> DataFrame:
        """Growth factors (links) to apply to the carried-forward lines of each imputation class."""
        return materialise(
            ratios.growth_links(self.trimmed_growth, self.settings.least_ratios),
            "links",
        )

    @once
    def grown(self) -> DataFrame:
        """Carried-forward lines with the growth links applied."""
        return ratios.apply_links(
            *self.run.together(lambda: self.carried, lambda: self.links)
        )

    @once
    def civil_shares(self) -> DataFrame:
        return materialise(civil_defence.civil_shares(self.long_lines), "civil_shares")

    def drawn(self, lines: DataFrame) -> DataFrame:
        """Impute the civil/defence category in ``lines`` by random draw. No-op for the non-profit survey."""
        return (
            civil_defence.draw_civil_defence(lines, self.civil_shares)
            if self.settings.is_business
            else lines
        )

    @once
    def donors(self) -> DataFrame:
        """Donors by imputation class and target variable, ranked and flagged for trimming."""
        return means.trim_donors(self.drawn(self.lines), self.settings.trim)

    @once
    def class_means(self) -> DataFrame:
        return materialise(means.compute_trimmed_means(self.donors), "class_means")

    @once
    def proportions(self) -> breakdowns.DonorProportions:
        """Donor proportions for splitting each master column into its components."""
        lines = self.drawn(self.long_lines)
        return breakdowns.compute_donor_proportions(
            lines, self.class_means, self.settings.expansion_donors
        )

    def _uncarried(self, lines: DataFrame) -> DataFrame:
        return (
            ratios.exclude_carried_units(lines, self.carried_units)
            if self.settings.use_backdata
            else lines
        )

    def _needs(self, columns: Iterable[str]) -> bool:
        return not set(self.values).isdisjoint(columns)

    @once
    def averaged_long(self) -> DataFrame:
        """Long-form imputation candidates not carried forward, with class means imputed and split into components."""
        candidate_lines = self.drawn(
            self._uncarried(self.long_lines.filter(MAY_CHANGE))
        )
        mean_imputed = means.impute_trimmed_means(candidate_lines, self.class_means)
        if not self._needs(q.BREAKDOWNS["q211"] + q.BREAKDOWNS["q305"]):
            return mean_imputed
        return breakdowns.split_imputed_money(mean_imputed, self.proportions)

    @once
    def averaged_short(self) -> DataFrame:
        """Short-form lines not carried forward, with class means imputed for non-responders."""
        mean_imputed = means.impute_trimmed_means(
            self._uncarried(self.short_lines.filter(is_.BAD_STATUS)), self.class_means
        )
        return mean_imputed.unionByName(
            self.short_lines.filter(f"NOT {is_.BAD_STATUS}")
        )

    @once
    def expanded(self) -> DataFrame:
        """``averaged_short`` with estimates for the breakdown columns that the short form doesn't collect."""
        if not self._needs(q.MASTER_BY_COMPONENT):
            return self.averaged_short
        expanded = breakdowns.expand_short_forms(self.averaged_short, self.proportions)
        return (
            breakdowns.add_short_staff_totals(expanded)
            if self._needs(q.STAFF_COLUMNS)
            else expanded
        )

    def imputed(self) -> DataFrame:
        """Return every reported or imputed line exactly once, with its ``imp_marker``."""

        def finalise(lines: DataFrame) -> DataFrame:
            with_totals = (
                breakdowns.recompute_long_staff_totals(lines)
                if self._needs(q.STAFF_COLUMNS)
                else lines
            )
            return with_totals.selectExpr(*prepare.DESCRIPTION, *self.values)

        branches = [
            lambda: finalise(self.long_lines.filter(f"NOT {MAY_CHANGE}")),
            lambda: finalise(self.averaged_long),
        ]
        if self.settings.is_business:
            branches.append(
                lambda: self.expanded.selectExpr(*prepare.DESCRIPTION, *self.values)
            )
        if self.settings.use_backdata:
            branches.append(lambda: finalise(self.grown))
        _, *branch_dfs = self.run.together(lambda: self.class_means, *branches)
        return reduce(DataFrame.union, branch_dfs)

    def export_donors(self) -> None:
        """Export the donors and their trim flags, with a null ``manual_trim`` column for analysts to fill in."""
        donors = self.donors.selectExpr(*DONOR_AUDIT, "boolean(NULL) AS manual_trim")
        self.run.workspace.export("donor_trimming", donors)

    def export_audits(self) -> None:
        """Export the audit tables that analysts use to trace imputed values to their source."""
        workspace = self.run.workspace
        population_filter = is_.POPULATIONS[self.settings.survey_type]
        contradictions = prepare.find_no_activity_contradictions(
            self.responses.selectExpr(*q.RESPONSE_COLUMNS)
        )
        export_tasks = [
            self.export_donors,
            lambda: workspace.export(
                "trim_counts", self.class_means.select(*MEAN_AUDIT)
            ),
            lambda: workspace.report_rows(
                "no_activity_with_detail", contradictions.filter(population_filter)
            ),
        ]
        if self.settings.use_backdata:
            export_tasks.append(self.export_ratios)
        if not self.settings.is_business:
            export_tasks.append(self._report_defence)
        self.run.together(*export_tasks)

    def report_broken_sums(self, imputed: DataFrame) -> None:
        self.run.workspace.report_rows(
            "imputed_identity_violations", find_identity_violations(imputed)
        )

    def export_ratios(self) -> DataFrame:
        audit = ratios.build_ratio_audit(self.trimmed_growth, self.links)
        self.run.workspace.export("growth_links", audit)
        return audit

    def export_trimming_sheet(self, imputed: DataFrame) -> DataFrame:
        audit = materialise(
            means.trimming_sheet(self.lines, self.donors, imputed), "trimming_sheet"
        )
        self.run.workspace.export("trimming_audit", audit)
        return audit

    def _report_defence(self) -> None:
        units = aggregate(
            self.responses,
            [UNIT_KEY],
            head=head_row_struct(["legalstatus"]),
            defence_rows="count_if(q200 = 'D')",
        )
        defence_units = units.select(UNIT_KEY, "head.*", "defence_rows").filter(
            f"{is_.NONPROFIT} AND defence_rows > 0"
        )
        self.run.workspace.report_rows("units_with_defence", defence_units)


def find_identity_violations(imputed: DataFrame) -> DataFrame:
    """Return violations of the accounting identities among imputed lines."""
    return find_rule_violations(imputed.filter(is_.IMPUTED), q.MONEY_IDENTITIES)


def _impute(run: Run) -> DataFrame:
    imputation = Imputation(run)
    imputed, _ = run.together(
        lambda: run.workspace.resume("imputed", imputation.imputed),
        imputation.export_audits,
    )
    imputation.report_broken_sums(imputed)
    return (
        relocated(run, imputed) if run.settings.postcode_corrections else imputed
    ).selectExpr(*LINES)


def impute_business(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Impute business non-response using carry-forward, growth links, trimmed means and short-form expansion."""
    return _impute(Run(spark, data_dir, settings.for_survey(q.BUSINESS)))


def impute_nonprofit(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Impute non-profit non-response, using area as the imputation class and excluding defence work."""
    return _impute(Run(spark, data_dir, settings.for_survey(q.NONPROFIT)))


def staff_apportionment(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Apportion each unit's staff across its long-form rows in proportion to salaries."""
    long_forms = prepare.select_long_forms(
        load_corrected_responses(Run(spark, data_dir, settings))
    )
    return prepare.apportion_staff(long_forms).select(*ROW_KEY, *q.STAFF_COLUMNS)


def short_form_to_long(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Reshape each short form to the long-form schema, with one civil and one defence line."""
    responses = load_corrected_responses(Run(spark, data_dir, settings))
    head_rows = get_head_rows(
        responses, ["formtype", "status", *q.SHORT_FORM_QUESTIONS]
    )
    return prepare.split_short_forms(head_rows).select(
        *ROW_KEY, "q200", *q.MASTER_COLUMNS
    )


def no_activity_repair(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the long forms, normalising unreturned and no-activity ones to one detail row; export contradictions."""
    run = Run(spark, data_dir, settings)
    responses = load_corrected_responses(run)
    run.workspace.report_rows(
        "no_activity_with_detail", prepare.find_no_activity_contradictions(responses)
    )
    repaired = prepare.repair_no_activity(prepare.select_long_forms(responses))
    return repaired.select(*ROW_KEY, "source_instance", "q604", "q200", "q211")


def no_activity_contradictions(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the rows of long forms that report no research activity but have detail rows, which imputation drops."""
    contradictions = prepare.find_no_activity_contradictions(
        load_corrected_responses(Run(spark, data_dir, settings))
    )
    return contradictions.select(
        *ROW_KEY, "status", "q604", "q200", "q201", "q211", "q601"
    )


def imputation_input(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return long and short forms in a common schema, with imputation markers, classes and manual trim flags."""
    return (
        Imputation(Run(spark, data_dir, settings))
        .lines.selectExpr(*LINES, "manual_trim")
        .drop("q602")
    )


def civil_defence_draw(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the lines whose civil/defence category is randomly drawn, with the civil share and tier used."""
    imputation = Imputation(Run(spark, data_dir, settings), values=q.SPEND_COLUMNS)
    recipients = imputation.drawn(
        imputation.long_lines.filter(civil_defence.IS_RECIPIENT)
    )
    return recipients.select(*ROW_KEY, "tier", "civil_share", "q200", "imp_class")


def carry_forward(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return non-responders' lines from the previous period, before growth links are applied."""
    return Imputation(Run(spark, data_dir, settings)).carried.selectExpr(*LINES)


def growth_ratios(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute period-on-period growth ratios by unit, class and variable, for units that responded in both periods."""
    return Imputation(Run(spark, data_dir, settings), values=ALL_TARGETS).growth


def growth_links(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute each class's growth link: the trimmed mean of its units' growth ratios."""
    return Imputation(Run(spark, data_dir, settings), values=ALL_TARGETS).links


def growth_ratio_audit(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Export and return each unit's growth ratio, trim flag and class link, to show how each link was derived."""
    return Imputation(
        Run(spark, data_dir, settings), values=ALL_TARGETS
    ).export_ratios()


def ratio_imputation(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the carried-forward lines, scaled by their class's growth links."""
    return Imputation(Run(spark, data_dir, settings)).grown.selectExpr(*LINES)


def donor_trimming(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Rank donors by class and variable, flagging the extreme values excluded from the trimmed means."""
    imputation = Imputation(Run(spark, data_dir, settings), values=ALL_TARGETS)
    imputation.export_donors()
    return imputation.donors.select(*DONOR_AUDIT)


def trimming_audit(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Export donors, imputed lines and manually trimmed lines as one table, which analysts use to choose manual trims.

    The exported file has all value columns; the returned DataFrame keeps only those that are imputation targets.
    """
    imputation = Imputation(Run(spark, data_dir, settings))
    non_target_columns = [
        name + suffix
        for name in q.VALUE_COLUMNS
        if name not in ALL_TARGETS
        for suffix in ("", "_imputed")
    ]
    return imputation.export_trimming_sheet(imputation.imputed()).drop(
        *non_target_columns
    )


def trimmed_class_means(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute the trimmed mean and audit counts for each class and variable."""
    return Imputation(
        Run(spark, data_dir, settings), values=ALL_TARGETS
    ).class_means.select(*MEAN_AUDIT)


def trimmed_mean_imputation(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the lines of non-responders without backdata, imputed from class means and split into components."""
    imputation = Imputation(Run(spark, data_dir, settings))
    _, *form_dfs = imputation.run.together(
        lambda: imputation.class_means,
        lambda: imputation.averaged_long,
        lambda: imputation.averaged_short,
    )
    recipients = union_all(*form_dfs).filter(
        is_in("imp_marker", ["TMI", "No mean found"])
    )
    return recipients.selectExpr(*ROW_KEY, *CLASS_KEY, "imp_marker", *q.VALUE_COLUMNS)


def short_form_expansion(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return short-form lines with the breakdowns their form doesn't collect, estimated from similar long forms."""
    expanded = Imputation(Run(spark, data_dir, settings)).expanded.filter(
        breakdowns.IS_EXPANDABLE
    )
    return expanded.selectExpr(*ROW_KEY, "imp_class", *q.VALUE_COLUMNS).drop(
        "headcount_tot_m", "headcount_tot_f"
    )


def imputed_identity_violations(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return accounting identity violations that imputed lines inherit from their backdata or donors."""
    return find_identity_violations(
        materialise(
            Imputation(Run(spark, data_dir, settings)).imputed().filter(is_.IMPUTED),
            "imputed",
        )
    )


def export_unusable(run: Run, imputed: DataFrame) -> DataFrame:
    """Export and return the lines whose ``imp_marker`` excludes them from all results."""
    columns = "formtype status selectiontype cellnumber imp_class imp_marker q211"
    unusable = materialise(
        imputed.filter(f"NOT {is_.USABLE}").select(*ROW_KEY, *columns.split()),
        "unusable",
    )
    run.workspace.report_rows("unusable_rows", unusable)
    return unusable


def unusable_rows(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the rows that could not be imputed and are therefore excluded from all results."""
    run = Run(spark, data_dir, settings)
    return export_unusable(run, Imputation(run, values=q.SPEND_COLUMNS).imputed())


def next_period_backdata(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Export this period's reported and imputed rows as backdata, and read them back as the next period's run will."""
    run = Run(spark, data_dir, settings)
    path = run.workspace.export("backdata", as_backdata(Imputation(run).imputed()))
    return read_csv(spark, path, run.inputs.declared(TABLE_SCHEMAS["backdata"])).drop(
        *FINER_FUNDING
    )


def returns_as_backdata(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Export the clear-status responses of a period that was never imputed as backdata, to seed a new series."""
    run = Run(spark, data_dir, settings)
    backdata = as_backdata(Imputation(run).lines)
    run.workspace.export("backdata", backdata)
    return backdata.drop(*FINER_FUNDING)
