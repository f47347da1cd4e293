"""Publication jobs. Each ``export_`` function builds a table or extract from an estimate, writes it and returns it."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from grossup import questionnaire as q
from grossup.functions.measures import total
from grossup.operators import extracts, lookups, tables
from grossup.plans.estimation import Estimate, LongFormEstimate, PublishedEstimate
from grossup.plans.imputation import FINER_FUNDING
from grossup.plans.run import Run
from grossup.settings import DEFAULT_SETTINGS, Settings
from grossup.sources.scratch import materialise

UNRETURNED_ARCHIVE_COLUMNS = (
    "wowentref",
    *extracts.ARCHIVE_BLANK_COLUMNS,
    *(name for name in extracts.RETIRED_QUESTIONS if name >= "q230"),
    *FINER_FUNDING,
)


def _export_table(
    estimate: Estimate,
    name: str,
    table: DataFrame,
    order: Sequence[str] = (),
    split_by: Sequence[str] = (),
) -> DataFrame:
    table = materialise(table, name)
    estimate.run.workspace.export(name, table, order, split_by)
    return table


def export_by_product_group(estimate: Estimate) -> DataFrame:
    summary_df = tables.summarise_by_product_group(
        estimate.base, estimate.second_source, estimate.inputs["code_lookups"]
    )
    return _export_table(
        estimate,
        "spend_by_product_group",
        summary_df,
        ["ranking", "pg_alpha"],
        ("scope",),
    )


def export_by_industry(estimate: Estimate) -> DataFrame:
    summary_df = tables.summarise_by_industry(
        estimate.base, estimate.inputs["code_lookups"]
    )
    return _export_table(estimate, "spend_by_industry", summary_df, ["ranking", "sic"])


def export_by_region(estimate: Estimate) -> DataFrame:
    summary_df = tables.summarise_by_region(
        estimate.base, estimate.second_source, estimate.inputs["code_lookups"]
    )
    return _export_table(
        estimate,
        "spend_by_region",
        summary_df,
        ["region_code"],
        ("scope", "region_level"),
    )


def export_by_civil_defence(estimate: Estimate) -> DataFrame:
    return _export_table(
        estimate,
        "spend_by_civil_defence",
        tables.summarise_by_civil_defence(estimate.base),
        ["q200"],
    )


def export_by_country(estimate: Estimate) -> DataFrame:
    summary_df = tables.summarise_by_country(estimate.base, estimate.second_source)
    return _export_table(estimate, "spend_by_country", summary_df, ["country"])


def export_fte_totals(estimate: Estimate) -> DataFrame:
    return _export_table(estimate, "fte_totals", tables.fte_totals(estimate.base))


def export_short_form(estimate: Estimate) -> DataFrame:
    inputs = estimate.inputs
    units_df = lookups.add_product_group(estimate.owned, inputs["code_lookups"])
    with_local_area_df = lookups.add_local_area(units_df, inputs["postcode_directory"])
    return _export_table(
        estimate, "short_form", extracts.short_form(with_local_area_df)
    )


def export_long_form(estimate: Estimate) -> DataFrame:
    extract_df = extracts.long_form(estimate.base, estimate.second_source)
    estimate.run.workspace.export(
        "long_form", extract_df, order=[*q.ROW_KEY, "q200", "product_group", "q211"]
    )
    return extract_df


def export_disclosure_microdata(estimate: Estimate) -> DataFrame:
    extract_df = extracts.disclosure_microdata(
        estimate.publishable, estimate.second_source
    )
    estimate.run.workspace.report_rows(
        "disclosure_microdata", extract_df, control_total=total("q211 * a_weight")
    )
    return extract_df


def export_regional_microdata(estimate: Estimate) -> DataFrame:
    extract_df = extracts.regional_microdata(estimate.base, estimate.second_source)
    gb_spend = total("q211", where="scope = 'GB'")
    estimate.run.workspace.report_rows(
        "regional_microdata", extract_df, split_by=["scope"], control_total=gb_spend
    )
    return extract_df


def export_archive(estimate: Estimate) -> DataFrame:
    extract_df = extracts.archive(estimate.base, estimate.second_source)
    estimate.run.workspace.report_rows(
        "archive", extract_df, control_total=total("q211")
    )
    return extract_df


def export_merged_archive(estimate: Estimate, reused: bool = False) -> DataFrame:
    """Export the archive aggregated across sites. If ``reused``, materialise it so the aggregation runs only once."""
    extract_df = extracts.archive(
        estimate.base, estimate.second_source, merge_sites=True
    )
    if reused:
        extract_df = materialise(extract_df, "merged_archive")
    estimate.run.workspace.report_rows(
        "merged_archive", extract_df, control_total=total("q211")
    )
    return extract_df


def export_national_accounts(estimate: Estimate) -> DataFrame:
    extract_df = extracts.national_accounts(estimate.base)
    estimate.run.workspace.export(
        "national_accounts", extract_df, labels=extracts.ACCOUNTS_LABELS
    )
    return extract_df


def _build_extract_estimate(
    spark: SparkSession,
    data_dir: str,
    settings: Settings,
    kind: type[Estimate] = PublishedEstimate,
) -> Estimate:
    """Build an estimate and materialise the extract's inputs, since an extract is both exported and returned."""
    estimate = kind(
        Run(spark, data_dir, settings), keep=["publishable", "second_source"]
    )
    estimate.run.together(lambda: estimate.publishable, lambda: estimate.second_source)
    return estimate


def spend_by_product_group(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Aggregate in-house spend by product group in a fixed layout, for Great Britain and the UK."""
    return export_by_product_group(
        PublishedEstimate(Run(spark, data_dir, settings), q.SPEND_COLUMNS)
    )


def spend_by_industry(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Aggregate in-house spend by industry division in a fixed layout, with small divisions merged."""
    return export_by_industry(
        PublishedEstimate(Run(spark, data_dir, settings), q.SPEND_COLUMNS)
    )


def spend_by_region(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Spend and staff at two levels of region, with and without Northern Ireland."""
    return export_by_region(
        PublishedEstimate(Run(spark, data_dir, settings), q.SPEND_AND_STAFF_COLUMNS)
    )


def spend_by_civil_defence(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Aggregate in-house spend by civil or defence category."""
    return export_by_civil_defence(
        PublishedEstimate(Run(spark, data_dir, settings), q.SPEND_COLUMNS)
    )


def spend_by_country(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Aggregate in-house spend by each unit's country of registration, for comparison with the site-based table."""
    return export_by_country(
        PublishedEstimate(Run(spark, data_dir, settings), q.SPEND_COLUMNS)
    )


def fte_totals(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute national totals of full-time equivalent research staff by occupation."""
    return export_fte_totals(
        PublishedEstimate(Run(spark, data_dir, settings), q.SPEND_AND_STAFF_COLUMNS)
    )


def short_form_extract(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Export weighted short-form responses that have a clear status, with size band, status and recoded answers."""
    return export_short_form(PublishedEstimate(Run(spark, data_dir, settings)))


def long_form_extract(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """The weighted product-by-site rows of long forms, together with Northern Ireland's."""
    return export_long_form(
        _build_extract_estimate(spark, data_dir, settings, LongFormEstimate)
    )


def disclosure_microdata(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Export unweighted microdata with its weight columns, as the input to disclosure control."""
    extract_df = export_disclosure_microdata(
        _build_extract_estimate(spark, data_dir, settings)
    )
    return extract_df.drop(*FINER_FUNDING, *extracts.ENTERPRISE_COLUMNS)


def regional_microdata(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Weighted microdata for regional analysis, in one file for Great Britain and one for Northern Ireland."""
    extract_df = export_regional_microdata(
        _build_extract_estimate(spark, data_dir, settings)
    )
    return extract_df.drop(*FINER_FUNDING, *extracts.ENTERPRISE_COLUMNS)


def archive_extract(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Export GB and NI rows in the fixed archive schema. Most placeholder columns are written but not returned."""
    return export_archive(_build_extract_estimate(spark, data_dir, settings)).drop(
        *UNRETURNED_ARCHIVE_COLUMNS
    )


def merged_archive_extract(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Export the archive extract aggregated across sites, with one row per unit and product."""
    return export_merged_archive(
        _build_extract_estimate(spark, data_dir, settings), reused=True
    ).drop(*UNRETURNED_ARCHIVE_COLUMNS)


def national_accounts_extract(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Export non-profit results for the national accounts, in thousands and with software spend reclassified."""
    return export_national_accounts(
        _build_extract_estimate(spark, data_dir, settings.for_survey(q.NONPROFIT))
    )
