"""Apportion each unit's values across its sites, so that results can be reported by region."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import isnotnull

from grossup import questionnaire as q
from grossup.functions import predicates as is_
from grossup.functions.codes import ROW_POSTCODE
from grossup.functions.measures import coalesce_zero, total
from grossup.functions.sql import all_of, first_true_name, literal, quoted
from grossup.functions.text import is_blank, standard_postcode
from grossup.operators.frames import (
    aggregate,
    held,
    join_null_safe,
    join_skewed,
    project,
    with_columns,
)
from grossup.operators.lookups import REGION_LEVELS, add_local_area, add_regions
from grossup.operators.units import (
    first_answer,
    join_summary,
    join_units,
    summarise_units,
)
from grossup.questionnaire import ROW_KEY, UNIT_KEY

PRODUCT_KEY = ("q200", "pg_alpha", "pg_numeric")
DESCRIPTIVE_COLUMNS = (
    *ROW_KEY,
    *PRODUCT_KEY,
    "formtype",
    "postcode",
    "itl",
    "q602",
    "q604",
)

IS_LONG_DETAIL_LINE = all_of(is_.LONG, is_.DETAIL)
HAS_PRODUCT = all_of(*(f"{code} IS NOT NULL" for code in PRODUCT_KEY))

# A line reports its site in q601; an imputed line without one falls back to the unit's address.
HAS_SITE = f"(q601 IS NOT NULL OR {is_.IMPUTED})"

REGION_KEY = ("region_level", "region_code")

RESPONSE_KEY = (*ROW_KEY, "survey_year", "survey_type")
FACTOR_TOLERANCE = 1e-9


def candidate_sites(imputed_df: DataFrame, postcode_lookup: DataFrame) -> DataFrame:
    """Return one row per site reported on a long form (``named``), plus the unit's address if it may need a fallback.

    Duplicate sites take their maximum percentage, as the sum could exceed 100. ``postcode`` is
    null unless it is in the postcode lookup or was supplied by an analyst.
    """
    sites_df = aggregate(
        _ensure_patched_postcode(imputed_df).filter(
            all_of(IS_LONG_DETAIL_LINE, HAS_SITE)
        ),
        [UNIT_KEY, "q601"],
        instance="min(instance)",
        referencepostcode="min_by(referencepostcode, instance)",
        patched_postcode=first_answer("patched_postcode"),
        percent=f"max({coalesce_zero('q602')})",
        mentions="count(*)",
    )
    return (
        _resolve_location(sites_df, postcode_lookup)
        .withColumn("named", isnotnull("q601"))
        .drop("referencepostcode")
    )


def _ensure_patched_postcode(df: DataFrame) -> DataFrame:
    return (
        df
        if "patched_postcode" in df.columns
        else with_columns(df, patched_postcode="string(NULL)")
    )


def _resolve_location(df: DataFrame, postcode_lookup: DataFrame) -> DataFrame:
    """Add ``postcode`` and ``itl``. An analyst's ``patched_postcode`` takes precedence, even if not in the lookup."""
    located_df = add_local_area(
        _ensure_patched_postcode(df),
        postcode_lookup,
        f"coalesce(patched_postcode, {ROW_POSTCODE})",
    )
    return with_columns(
        located_df, postcode="coalesce(patched_postcode, postcode)"
    ).drop("patched_postcode")


def compute_site_weights(candidates_df: DataFrame) -> DataFrame:
    """Return the sites with a resolved postcode, each with a ``site_weight`` that sums to 1 per unit.

    Multi-site units whose percentages total 0 are omitted.
    """
    unit_summary_df = summarise_units(
        candidates_df,
        named_sites="count_if(named)",
        listed_percent=total("percent", where="named AND postcode IS NOT NULL"),
    )
    sites_df = join_summary(
        candidates_df.filter("postcode IS NOT NULL"), unit_summary_df
    ).filter("named OR named_sites = 0")
    return sites_df.selectExpr(
        UNIT_KEY,
        "postcode",
        "instance",
        "if(named_sites > 1, percent, 100D) AS percent",
        "if(named_sites > 1, try_divide(percent, listed_percent), 1D) AS site_weight",
        "itl",
    ).filter("site_weight IS NOT NULL")


def apportion_to_sites(
    imputed_df: DataFrame, candidates_df: DataFrame, postcode_lookup: DataFrame
) -> DataFrame:
    """Return the usable rows, with each long form's product totals apportioned across its sites by weight.

    A unit has few products, as the code lists limit them, but may have a very large number of sites, so
    the join replicates the products to each bucket of sites. Spend with no product code, or from a unit
    with no usable site, is dropped here and shows up in the control totals. Other rows are not
    apportioned and keep their own postcode.
    """
    value_columns = held(imputed_df, q.VALUE_COLUMNS)
    output_columns = (*DESCRIPTIVE_COLUMNS, *value_columns)
    usable_df = imputed_df.filter(is_.USABLE)
    detail_df = usable_df.filter(IS_LONG_DETAIL_LINE)
    product_totals_df = aggregate(
        detail_df.filter(HAS_PRODUCT),
        [UNIT_KEY, *PRODUCT_KEY],
        {name: total(name) for name in value_columns},
        q604=first_answer("q604"),
    )
    weighted_exprs = {name: f"{name} * site_weight" for name in value_columns}
    site_products_df = join_units(
        compute_site_weights(candidates_df),
        product_totals_df,
        "inner",
        extent=candidates_df,
    )
    apportioned_df = project(
        site_products_df,
        output_columns,
        formtype=literal(q.LONG_FORM),
        q602="percent",
        **weighted_exprs,
    )

    units_without_sites = summarise_units(
        imputed_df.filter(IS_LONG_DETAIL_LINE), has_site=f"bool_or({HAS_SITE})"
    ).filter("NOT has_site")
    passthrough_df = usable_df.filter(f"NOT {IS_LONG_DETAIL_LINE}").unionByName(
        join_summary(detail_df.filter(f"NOT {HAS_SITE}"), units_without_sites, "semi")
    )
    located_df = _resolve_location(passthrough_df, postcode_lookup)
    return apportioned_df.union(
        project(located_df, output_columns, q602=f"if({is_.SHORT}, 100D, q602)")
    )


def compute_regional_shares(
    units_df: DataFrame,
    sites_df: DataFrame,
    postcode_lookup: DataFrame,
    code_lookups: DataFrame,
) -> DataFrame:
    """Return each unit's ``share`` per region, summing to 1 at each ``region_level``.

    ``sites_df`` comes from ``compute_site_weights``; a unit with no sites is assigned entirely to its address. Locations
    with an unknown region get a null ``region_code``. Each unit has at most one row per region, whatever its site count.
    """
    units_without_sites = units_df.join(
        sites_df.select(UNIT_KEY).distinct(), UNIT_KEY, "anti"
    )
    addresses_df = units_without_sites.selectExpr(
        UNIT_KEY, "0L AS instance", "referencepostcode", "1D AS site_weight"
    )
    fallback_sites_df = add_local_area(
        addresses_df, postcode_lookup, standard_postcode("referencepostcode")
    )
    locations_df = sites_df.select(UNIT_KEY, "itl", "site_weight").union(
        fallback_sites_df.select(UNIT_KEY, "itl", "site_weight")
    )
    unpivoted_df = add_regions(locations_df, code_lookups).unpivot(
        [UNIT_KEY, "site_weight"], list(REGION_LEVELS), *REGION_KEY
    )
    return aggregate(unpivoted_df, [UNIT_KEY, *REGION_KEY], share="sum(site_weight)")


def find_unallocated_spend(
    imputed_df: DataFrame, candidates_df: DataFrame
) -> DataFrame:
    """Return the usable spend that ``apportion_to_sites`` cannot allocate, by unit and ``reason``."""
    detail_df = with_columns(
        imputed_df.filter(all_of(is_.USABLE, IS_LONG_DETAIL_LINE, "q211 <> 0")),
        coded=HAS_PRODUCT,
    )
    spend_df = aggregate(
        detail_df, [UNIT_KEY, "coded"], line_count="count(*)", spend="sum(q211)"
    )
    site_flags_df = aggregate(
        candidates_df, [UNIT_KEY], listed="count_if(named AND postcode IS NOT NULL) > 0"
    )
    site_counts_df = aggregate(
        compute_site_weights(candidates_df), [UNIT_KEY], placed="count(*)"
    )
    reason_conditions = {
        "no_listed_site": "placed IS NULL AND NOT listed",
        "no_percentages": "placed IS NULL",
        "no_product_code": "NOT coded",
    }
    classified_df = with_columns(
        spend_df.join(site_flags_df, UNIT_KEY).join(site_counts_df, UNIT_KEY, "left"),
        reason=first_true_name(reason_conditions),
    )
    return aggregate(
        classified_df.dropna(subset="reason"),
        [UNIT_KEY, "reason"],
        line_count="sum(line_count)",
        spend="sum(spend)",
    )


def factor_sites(factors_df: DataFrame) -> DataFrame:
    """Aggregate the factors to one row per response and site, counting duplicates and invalid proportions."""
    return aggregate(
        factors_df,
        [*RESPONSE_KEY, "site_id"],
        mentions="count(*)",
        bad="count_if(site_proportion IS NULL OR site_proportion < 0)",
        proportion="sum(site_proportion)",
    )


def factor_sets(sites_df: DataFrame, tolerance: float = FACTOR_TOLERANCE) -> DataFrame:
    """Aggregate ``factor_sites`` output to one row per response, with validation error counts and a ``faulty`` flag."""
    is_blank_site = is_blank("site_id")
    factor_sets_df = aggregate(
        sites_df,
        RESPONSE_KEY,
        factor_rows="sum(mentions)",
        blank_sites=f"sum(if({is_blank_site}, mentions, 0))",
        repeated_rows=f"sum(if(NOT {is_blank_site} AND mentions > 1, mentions, 0))",
        bad_proportions="sum(bad)",
        proportion_sum=total("proportion"),
    )
    is_invalid = f"blank_sites + repeated_rows + bad_proportions > 0 OR abs(proportion_sum - 1) > {literal(tolerance)}"
    return with_columns(factor_sets_df, faulty=is_invalid)


def allocate_by_factors(
    df: DataFrame,
    sites_df: DataFrame,
    factor_sets_df: DataFrame,
    value_columns: Sequence[str],
) -> DataFrame:
    """Apportion ``value_columns`` across the sites in each response's valid factor set, as ``<column>_apportioned``.

    Responses with a null value or no valid factor set are omitted; see ``find_allocation_gaps``.
    """
    join_keys = list(RESPONSE_KEY)
    eligible_df = (
        df.dropna(subset=value_columns)
        .select(*join_keys, *value_columns)
        .join(factor_sets_df.filter("NOT faulty"), join_keys, "semi")
    )
    proportions_df = sites_df.selectExpr(
        *join_keys, "site_id", "proportion AS site_proportion"
    )
    return join_skewed(proportions_df, eligible_df, join_keys, ["site_id"]).selectExpr(
        *join_keys,
        "site_id",
        "site_proportion",
        *(
            f"{quoted(name)} * site_proportion AS {quoted(f'{name}_apportioned')}"
            for name in value_columns
        ),
        "'explicit_site_factor' AS apportionment_method",
        "'ref.site_apportionment_factors' AS factor_source",
    )


def find_allocation_gaps(
    df: DataFrame, factor_sets_df: DataFrame, value_columns: Sequence[str]
) -> DataFrame:
    """Return the responses and factor sets that ``allocate_by_factors`` omits, each with a ``reason``."""
    has_all_values = all_of(*(f"{quoted(name)} IS NOT NULL" for name in value_columns))
    joined_df = join_null_safe(
        df.selectExpr(*RESPONSE_KEY, f"{has_all_values} AS valued"),
        factor_sets_df,
        RESPONSE_KEY,
        "full",
    )
    reason_conditions = {
        "factors_without_response": "valued IS NULL",
        "faulty_factors": "faulty",
        "null_value": "NOT valued",
        "no_factors": "faulty IS NULL",
    }
    return joined_df.selectExpr(
        *RESPONSE_KEY, f"{first_true_name(reason_conditions)} AS reason"
    ).filter("reason IS NOT NULL")
