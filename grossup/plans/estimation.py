"""Estimation pipeline from responses to the publication base: imputation, outliers, weighting and site apportionment."""

from collections.abc import Callable, Collection, Sequence

from pyspark.sql import DataFrame, SparkSession

from grossup import questionnaire as q
from grossup.functions import predicates as is_
from grossup.functions.codes import FORM_STATUS, PERIOD_YEAR, SIZE_BAND
from grossup.functions.measures import total
from grossup.functions.sql import all_of, any_of
from grossup.operators import lookups, outliers, sites, tables, weights
from grossup.operators.extracts import ARCHIVE_ANSWERS, ENTERPRISE_COLUMNS
from grossup.operators.frames import aggregate, with_columns
from grossup.operators.staging import filter_by_survey_type
from grossup.operators.units import join_units
from grossup.plans import corrections, mapping
from grossup.plans.imputation import Imputation, export_unusable
from grossup.plans.run import Run, once
from grossup.plans.staging import load_latest_responses
from grossup.questionnaire import ROW_KEY, UNIT_KEY
from grossup.settings import DEFAULT_SETTINGS, Settings
from grossup.sources.scratch import materialise

STAGES = tuple(
    "staged mapped imputed relocated flagged weighted apportioned publishable second_source".split()
)

# Downstream stages read each of these several times, so they are always materialised.
SHARED_STAGES = ("staged", "imputed", "relocated", "flagged")

# Unit-level columns joined onto each published row.
PUBLISHED_UNIT_COLUMNS = (
    *"period_year rusic employment region sizeband form_status ultfoc".split(),
    *ENTERPRISE_COLUMNS,
    *ARCHIVE_ANSWERS,
    *weights.WEIGHT_COLUMNS,
)


class Estimate:
    """The stages of the estimation pipeline, each built on first access and cached.

    Stages named in ``keep`` are persisted as workspace tables, and a restart reuses the completed ones.
    Apart from ``SHARED_STAGES``, the others stay lazy, so an output computes only the columns it reads.
    Outliers and weights need only header rows (one per unit), so they can run in parallel with imputation.
    """

    def __init__(
        self,
        run: Run,
        values: Sequence[str] = q.VALUE_COLUMNS,
        keep: Collection[str] = (),
    ):
        self.run = run
        self.settings = run.settings
        self.inputs = run.inputs
        self._values = values
        self._keep = keep

    def _stage(self, name: str, build: Callable[[], DataFrame]) -> DataFrame:
        if name in self._keep:
            return self.run.workspace.resume(name, build)
        return materialise(build(), name) if name in SHARED_STAGES else build()

    @once
    def staged(self) -> DataFrame:
        """The frozen or latest responses, before any corrections."""
        if self.settings.from_snapshot:
            return self._stage(
                "staged",
                lambda: load_latest_responses(self.run).drop(*self._unread_money()),
            )
        return self.run.frozen

    def _unread_money(self) -> set[str]:
        """Return the monetary columns that no persisted stage, correction or estimated value needs.

        Salaries (q202) are always needed, because they are used to apportion staff.
        """
        if self._keep or self.settings.constructions or self.settings.fill_zeros:
            return set()
        return set(q.MONEY_COLUMNS).difference(self._values, ["q202"])

    @once
    def responses(self) -> DataFrame:
        """The responses with the enabled corrections applied."""
        return corrections.corrected(self.run, self.staged)

    @once
    def mapped(self) -> DataFrame:
        """The responses enriched with product groups and geography, plus ownership and population data for businesses."""

        def build() -> DataFrame:
            if self.settings.is_business:
                return mapping.apply_lookups(self.run, self.responses)
            nonprofit_df = filter_by_survey_type(self.responses, q.NONPROFIT)
            return lookups.enrich_with_lookups(
                nonprofit_df,
                self.inputs["code_lookups"],
                self.inputs["postcode_directory"],
            )

        return self._stage("mapped", build)

    @once
    def imputation(self) -> Imputation:
        return Imputation(
            self.run,
            self.mapped if "mapped" in self._keep else self.responses,
            self._values,
        )

    @once
    def imputed(self) -> DataFrame:
        """The imputed rows, with postcode corrections applied if enabled."""
        imputed_df = self._stage("imputed", self._impute)
        if not self.settings.postcode_corrections:
            return imputed_df
        return self._stage(
            "relocated", lambda: corrections.relocated(self.run, imputed_df)
        )

    def _impute(self) -> DataFrame:
        return self.imputation.imputed()

    @once
    def units(self) -> DataFrame:
        """The header rows with the derived period year, size band and form status."""
        return with_columns(
            self.imputation.units,
            period_year=PERIOD_YEAR,
            sizeband=SIZE_BAND,
            form_status=FORM_STATUS,
        )

    @once
    def ranked_returns(self) -> DataFrame:
        return outliers.rank_returns(self.units)

    @once
    def flagged(self) -> DataFrame:
        """The units with their automatic and final outlier flags."""

        def build() -> DataFrame:
            auto_flagged_df = outliers.flag_outlier_units(
                self.units, self.ranked_returns, self.settings.clips
            )
            return outliers.apply_outlier_overrides(
                auto_flagged_df, self.run.flags("outlier")
            )

        return self._stage("flagged", build)

    @once
    def cell_weights(self) -> DataFrame:
        """The design and calibration weights, one row per sampled cell."""
        return materialise(
            weights.cell_weights(self.flagged, self.inputs["cell_universe"]),
            "cell_weights",
        )

    @once
    def weighted(self) -> DataFrame:
        """The units with their weights. The non-profit survey is a census, so its weights are all 1."""
        if not self.settings.is_business:
            return with_columns(self.units, dict.fromkeys(weights.WEIGHT_COLUMNS, "1D"))
        return self._stage(
            "weighted", lambda: weights.attach_weights(self.flagged, self.cell_weights)
        )

    @once
    def owned(self) -> DataFrame:
        """The weighted units with their country of ownership. It isn't collected for non-profits, so theirs is null."""
        if not self.settings.is_business:
            return with_columns(self.weighted, ultfoc="string(NULL)")
        return lookups.add_owner(self.weighted, self.inputs["unit_owners"])

    @once
    def candidate_sites(self) -> DataFrame:
        """The reported and fallback sites of long-form units."""
        return materialise(
            sites.candidate_sites(self.imputed, self.inputs["postcode_directory"]),
            "sites",
        )

    @once
    def apportioned(self) -> DataFrame:
        """The usable rows apportioned by product and site, before weighting."""

        def build() -> DataFrame:
            return sites.apportion_to_sites(
                self.imputed, self.candidate_sites, self.inputs["postcode_directory"]
            )

        return self._stage("apportioned", build)

    @once
    def publishable(self) -> DataFrame:
        """The publishable rows, before weighting."""

        def build() -> DataFrame:
            apportioned_df, units_df = self.run.together(
                lambda: self.apportioned, lambda: self.owned
            )
            units_df = units_df.select(UNIT_KEY, *PUBLISHED_UNIT_COLUMNS)
            return tables.select_publishable_rows(
                apportioned_df,
                units_df,
                self.inputs["code_lookups"],
                extent=self.imputed,
            )

        return self._stage("publishable", build)

    @once
    def base(self) -> DataFrame:
        """The publication base that every national table aggregates. Published rows are weighted only here."""
        return weights.apply_weights(self.publishable)

    @once
    def second_source(self) -> DataFrame | None:
        """Northern Ireland's rows, which join the business survey only in its outputs."""
        if not (self.settings.is_business and self.settings.use_second_source):
            return None
        return self._stage(
            "second_source",
            lambda: mapping.conform_ni_returns(self.run, self.inputs["ni_responses"]),
        )

    def export_outlier_audits(self) -> None:
        """Export the outlier review file for analysts, and report flag and override counts."""
        workspace = self.run.workspace
        flag_columns = (*outliers.QUESTION_FLAGS.values(), "auto_outlier", "outlier")
        short_forms_df = self.flagged.filter(
            all_of(is_.SAMPLED, is_.SHORT, is_.UNIT_LEVEL)
        )
        review_df = short_forms_df.select(
            UNIT_KEY, "status", "cellnumber", *q.SHORT_FORM_QUESTIONS, *flag_columns
        )
        override_counts_df = aggregate(
            self.flagged,
            [],
            made_outliers="count_if(outlier AND NOT auto_outlier)",
            made_ordinary="count_if(auto_outlier AND NOT outlier)",
        )
        self.run.together(
            lambda: workspace.export("outlier_flags", review_df),
            lambda: workspace.report(
                "outlier_overrides", **override_counts_df.first().asDict()
            ),
            lambda: report_question_counts(self.run, self.ranked_returns),
        )

    def export_weight_audit(self) -> None:
        self.run.workspace.export(
            "cell_weights", self.cell_weights, order=["cellnumber"]
        )

    def export_site_audits(self) -> None:
        """Export rows excluded by their imputation marker, and report duplicate sites and unallocated spend."""
        workspace = self.run.workspace
        duplicates_df = self.candidate_sites.filter("named AND mentions > 1").select(
            UNIT_KEY, "q601", "mentions", "percent"
        )
        unallocated_df = sites.find_unallocated_spend(
            self.imputed, self.candidate_sites
        )
        self.run.together(
            lambda: export_unusable(self.run, self.imputed),
            lambda: workspace.report_rows("sites_named_twice", duplicates_df),
            lambda: workspace.report_rows(
                "spend_lost_in_apportionment", unallocated_df, spend=total("spend")
            ),
        )


class PublishedEstimate(Estimate):
    """An estimate for jobs that need only published rows.

    Most short-form rows have no spend or no usable value and can never be published, so they are
    filtered out before their breakdowns are computed and stored.
    """

    def _impute(self) -> DataFrame:
        return (
            super()
            ._impute()
            .filter(
                any_of(sites.IS_LONG_DETAIL_LINE, all_of(is_.USABLE, is_.PUBLISHED))
            )
        )


class LongFormEstimate(PublishedEstimate):
    """An estimate for jobs that need only the published rows of long forms.

    Short-form rows are far more numerous, so they are filtered out before being stored, assigned to sites and weighted.
    The result is persisted under a separate name so that other jobs don't mistake it for the full ``publishable``
    stage. If the full stage is already persisted, it is reused instead.
    """

    def _impute(self) -> DataFrame:
        return super()._impute().filter(is_.LONG)

    def _stage(self, name: str, build: Callable[[], DataFrame]) -> DataFrame:
        if name == "publishable" and not self.run.workspace.stage_table(name).exists():
            return self.run.workspace.resume("publishable_long_forms", build)
        return super()._stage(name, build)


def report_question_counts(run: Run, ranked: DataFrame) -> None:
    """Report eligible and flagged counts per question, and list the questions with no eligible values."""
    counts = outliers.count_outliers_by_question(ranked, run.settings.clips).collect()
    run.workspace.report(
        "outlier_questions",
        eligible={row.variable: row.eligible for row in counts},
        flagged={row.variable: row.flagged for row in counts},
        without_values=[row.variable for row in counts if not row.eligible],
    )


def _join_and_persist(estimate: Estimate, stage_name: str, units: DataFrame) -> None:
    estimate.run.workspace.resume(
        stage_name, lambda: join_units(estimate.responses, units, "inner")
    )


def outlier_review(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Export and return each sampled short form's within-cell rank and outlier flag for each question."""
    run = Run(spark, data_dir, settings)
    ranked_df = outliers.rank_returns(
        corrections.load_corrected_responses(run).filter(is_.BUSINESS)
    )
    flagged_df = with_columns(
        ranked_df.filter(is_.SHORT), flagged=outliers.is_clipped(settings.clips)
    )
    review_df = flagged_df.select(
        UNIT_KEY,
        "variable",
        "cellnumber",
        "value",
        "value_rank",
        "eligible_count",
        "flagged",
    )
    run.together(
        lambda: run.workspace.export("outlier_review", review_df),
        lambda: report_question_counts(run, ranked_df),
    )
    return review_df


def flag_outliers(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Flag the largest sampled returns in each cell as outliers. Analyst overrides take precedence."""
    estimate = Estimate(Run(spark, data_dir, settings))
    flags_df = estimate.flagged.select(
        UNIT_KEY, "cellnumber", "auto_outlier", "outlier"
    )
    estimate.run.together(
        estimate.export_outlier_audits,
        lambda: _join_and_persist(
            estimate, "flagged_responses", flags_df.drop("cellnumber")
        ),
    )
    return flags_df


def cell_weights(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the population, sample and outlier totals and the design and calibration weights of each sampled cell."""
    return Estimate(Run(spark, data_dir, settings)).cell_weights


def weight_units(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Assign each unit the design and calibration weights that gross the sample up to the population."""
    estimate = Estimate(Run(spark, data_dir, settings))
    units_df = estimate.weighted.select(
        UNIT_KEY, "cellnumber", "outlier", *weights.WEIGHT_COLUMNS
    )
    estimate.run.together(
        estimate.export_weight_audit,
        lambda: _join_and_persist(
            estimate, "weighted_responses", units_df.drop("cellnumber")
        ),
    )
    return units_df


def estimated_responses(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return unweighted and weighted spend and staff values for each usable row, to check the effect of the weights."""
    estimate = Estimate(Run(spark, data_dir, settings), q.SPEND_AND_STAFF_COLUMNS)
    imputed_df, units_df = estimate.run.together(
        lambda: estimate.imputed, lambda: estimate.weighted
    )
    usable_df = imputed_df.filter(is_.USABLE).select(
        *ROW_KEY, "imp_marker", *q.SPEND_AND_STAFF_COLUMNS
    )
    return weights.apply_weights(
        join_units(usable_df, units_df.select(UNIT_KEY, *weights.WEIGHT_COLUMNS)),
        suffix="_estimated",
    )


def site_weights(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return each long-form unit's sites and the share of its work done at each."""
    return sites.compute_site_weights(
        Estimate(Run(spark, data_dir, settings), q.SPEND_COLUMNS).candidate_sites
    ).drop("itl")


def apportion_sites(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Apportion each unit's spend and staff across its sites, by product."""
    estimate = Estimate(Run(spark, data_dir, settings), keep=["apportioned"])
    apportioned_df, _ = estimate.run.together(
        lambda: estimate.apportioned, estimate.export_site_audits
    )
    return apportioned_df


def site_spend_losses(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the units with spend left unallocated by site apportionment, with the reason, for analysts to correct."""
    estimate = Estimate(Run(spark, data_dir, settings), q.SPEND_COLUMNS)
    return sites.find_unallocated_spend(estimate.imputed, estimate.candidate_sites)


def get_or_build_publication_base(run: Run) -> DataFrame:
    return run.workspace.resume("publication_base", lambda: PublishedEstimate(run).base)


def publication_base(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Persist and return the weighted, publishable rows shared by the output jobs."""
    base_df = get_or_build_publication_base(Run(spark, data_dir, settings))
    return base_df.selectExpr(
        *ROW_KEY,
        *sites.PRODUCT_KEY,
        "itl",
        "itl2",
        "itl1",
        *weights.WEIGHT_COLUMNS,
        *q.VALUE_COLUMNS
    )
