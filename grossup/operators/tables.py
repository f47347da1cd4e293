"""Build the published tables. Each aggregates the publication base before joining it to a layout."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    desc,
    explode_outer,
    expr,
    rint,
    row_number,
    try_divide,
)

from grossup import questionnaire as q
from grossup.errors import DataError
from grossup.functions import predicates as is_
from grossup.functions.codes import COUNTRY, DIVISION
from grossup.functions.measures import coalesce_zero, total
from grossup.functions.sql import literal, quoted, recode
from grossup.operators.frames import aggregate, union_all, with_columns
from grossup.operators.lookups import REGION_LEVELS, add_regions, get_region_names
from grossup.operators.units import join_units
from grossup.questionnaire import UNIT_KEY
from grossup.sources.sizes import broadcast_if_small

HAS_REGIONS = "(itl1 IS NOT NULL AND itl2 IS NOT NULL)"

# Matches a layout code that is a single industry division or an inclusive range of divisions.
DIVISION_RANGE_PATTERN = r"^ *0*([0-9]{1,5})(?:-0*([0-9]{1,5}))? *\z"


def select_publishable_rows(
    apportioned: DataFrame,
    units: DataFrame,
    code_lookups: DataFrame,
    extent: DataFrame | None = None,
) -> DataFrame:
    """Join detail rows with spend to their regions and their unit's columns and weights. Weights are not applied."""
    return add_regions(
        join_units(apportioned.filter(is_.PUBLISHED), units, "inner", extent),
        code_lookups,
    )


def get_table_layout(
    code_lookups: DataFrame, mapper: str, code_column: str
) -> DataFrame:
    """Return the fixed rows of a published table, with ``code_column``, ``label`` and ``ranking``."""
    layout_df = code_lookups.filter(
        f"mapper = {literal(mapper)} AND from_code IS NOT NULL"
    )
    return aggregate(
        layout_df.withColumnRenamed("from_code", code_column),
        [code_column],
        label="min(label)",
        ranking="min(ranking)",
    )


def sum_by_scope(
    gb: DataFrame,
    ni: DataFrame | None,
    keys: Sequence[str],
    value_columns: Sequence[str],
) -> DataFrame:
    """Sum each source by non-null ``keys``, repeating the sums for every ``scope`` that includes the source."""

    def sum_source(df: DataFrame, scopes_expr: str) -> DataFrame:
        sums_df = aggregate(
            df.dropna(subset=keys),
            keys,
            {column: f"sum({column})" for column in value_columns},
        )
        return sums_df.withColumn("scope", expr(f"explode({scopes_expr})"))

    return (
        sum_source(gb, _scopes_expr(ni))
        if ni is None
        else union_all(sum_source(gb, _scopes_expr(ni)), sum_source(ni, "array('UK')"))
    )


def _scopes_expr(ni: DataFrame | None) -> str:
    return "array('GB')" if ni is None else "array('GB', 'UK')"


def summarise_by_product_group(
    gb: DataFrame, ni: DataFrame | None, code_lookups: DataFrame
) -> DataFrame:
    """Sum spend for each row of the product layout. The total includes products missing from the layout."""
    spend_df = sum_by_scope(gb, ni, ["pg_alpha"], ["q211"]).withColumn(
        "pg_alpha", expr("explode(array_distinct(array(pg_alpha, 'total')))")
    )
    layout_df = get_table_layout(code_lookups, "pg_layout", "pg_alpha").withColumn(
        "scope", expr(f"explode({_scopes_expr(ni)})")
    )
    joined_df = layout_df.join(
        aggregate(spend_df, ["scope", "pg_alpha"], spend="sum(q211)"),
        ["scope", "pg_alpha"],
        "left",
    )
    return with_columns(joined_df, spend=coalesce_zero("spend"))


def summarise_by_industry(base_df: DataFrame, code_lookups: DataFrame) -> DataFrame:
    """Sum spend for each row of the industry layout, which merges small divisions into ranges."""
    industries_df = base_df.filter("rusic IS NOT NULL").selectExpr(
        f"{DIVISION} AS division", "q211"
    )
    spend_df = aggregate(industries_df, ["division"], q211="sum(q211)").selectExpr(
        "explode(array(string(division), 'All')) AS member", "q211"
    )
    low, high = (
        f"try_cast(regexp_extract(sic, r'{DIVISION_RANGE_PATTERN}', {group}) AS int)"
        for group in (1, 2)
    )
    members = """CASE WHEN sic = 'All' THEN array('All')
                      WHEN low <= high THEN cast(sequence(low, high) AS array<string>) END"""
    layout_df = with_columns(
        get_table_layout(code_lookups, "sic_layout", "sic"),
        low=low,
        high=f"coalesce({high}, {low})",
    )
    joined_df = layout_df.withColumn("member", explode_outer(expr(members))).join(
        spend_df, "member", "left"
    )
    return aggregate(joined_df, ["sic", "label", "ranking"], spend=total("q211"))


def summarise_by_region(
    gb: DataFrame, ni: DataFrame | None, code_lookups: DataFrame
) -> DataFrame:
    """Sum spend and staff at both region levels, using only rows where both levels are non-null."""
    value_columns = q.SPEND_AND_STAFF_COLUMNS
    region_key = ["region_level", "region_code"]
    unpivoted_df = sum_by_scope(gb, ni, REGION_LEVELS, value_columns).unpivot(
        ["scope", *value_columns], list(REGION_LEVELS), *region_key
    )
    sums_df = aggregate(
        unpivoted_df,
        ["scope", *region_key],
        {column: total(column) for column in value_columns},
    )
    joined_df = sums_df.join(
        broadcast_if_small(get_region_names(code_lookups)), region_key, "left"
    )
    return joined_df.select("scope", *region_key, "region_name", *value_columns)


def summarise_by_civil_defence(base_df: DataFrame) -> DataFrame:
    """Sum spend by civil or defence category. Each unrecognised code gets its own row."""
    category_expr = recode("q200", {"C": "Civil", "D": "Defence"}, otherwise="q200")
    sums_df = aggregate(
        base_df.filter("q200 IS NOT NULL"), ["q200"], spend=total("q211")
    )
    return sums_df.selectExpr("q200", f"{category_expr} AS category", "spend")


def summarise_by_country(gb: DataFrame, ni: DataFrame | None) -> DataFrame:
    """Sum spend by the unit's country of registration, regardless of site location. Nulls form their own group."""
    spend_df = gb.select("region", "q211")
    if ni is not None:
        spend_df = spend_df.union(ni.selectExpr(literal(q.NI_REGION), "q211"))
    return aggregate(
        with_columns(spend_df, country=COUNTRY), ["country"], spend=total("q211")
    )


def fte_totals(base_df: DataFrame) -> DataFrame:
    """Return national full-time equivalent totals, with one row overall and one per occupation."""
    return compute_named_totals(
        base_df, {name: total(name) for name in q.FTE_COLUMNS}
    ).withColumnRenamed("name", "variable")


def compute_named_totals(df: DataFrame, agg_exprs: Mapping[str, str]) -> DataFrame:
    """Compute global aggregates and unpivot them into ``name`` and ``total`` columns."""
    return aggregate(df, [], agg_exprs).unpivot([], list(agg_exprs), "name", "total")


def sum_weighted_spend(df: DataFrame, units: DataFrame, name: str) -> DataFrame:
    """Gross up the unweighted spend in ``df`` by each unit's design weight and return it as one named total."""
    unit_spend_df = aggregate(df, [UNIT_KEY], q211="sum(q211)").join(
        units.select(UNIT_KEY, "a_weight"), UNIT_KEY
    )
    return compute_named_totals(unit_spend_df, {name: total("q211 * a_weight")})


def compute_control_totals(
    imputed: DataFrame,
    apportioned: DataFrame,
    units: DataFrame,
    gb: DataFrame,
    ni: DataFrame | None,
) -> DataFrame:
    """Compute total spend in whole pounds at each step from estimation to publication, so any loss can be traced."""
    filters_by_suffix = {
        "": "true",
        "_by_product": "pg_alpha IS NOT NULL",
        "_by_region": HAS_REGIONS,
    }
    agg_exprs = {
        f"gb{suffix}": total("q211", f"in_gb AND {condition}")
        for suffix, condition in filters_by_suffix.items()
    }
    agg_exprs["gb_by_industry"] = total("q211", "in_gb AND rusic IS NOT NULL")
    columns = ["q211", "pg_alpha", "rusic", *REGION_LEVELS]
    published_df = gb.selectExpr(*columns, "true AS in_gb")
    if ni is not None:
        agg_exprs |= {
            f"uk{suffix}": total("q211", condition)
            for suffix, condition in filters_by_suffix.items()
        }
        published_df = union_all(published_df, ni.select(*columns))
    totals_df = union_all(
        sum_weighted_spend(imputed.filter(is_.USABLE), units, "estimated"),
        sum_weighted_spend(apportioned, units, "apportioned"),
        compute_named_totals(published_df, agg_exprs),
    )
    return totals_df.withColumn("total", rint("total"))


def compute_imputation_shares(imputed: DataFrame, units: DataFrame) -> DataFrame:
    """Compute the share of each product group's weighted spend from returns and from each imputation method."""
    group_keys = ["pg_alpha", "imp_marker"]
    detail_df = imputed.filter(is_.USABLE).filter(is_.DETAIL).filter(is_.PUBLISHED)
    per_unit_df = aggregate(
        detail_df, [*group_keys, UNIT_KEY], row_count="count(*)", q211="sum(q211)"
    )
    per_method_df = aggregate(
        per_unit_df.join(units.select(UNIT_KEY, "a_weight"), UNIT_KEY),
        group_keys,
        row_count="sum(row_count)",
        unit_count="count(*)",
        spend="sum(q211 * a_weight)",
    )
    return per_method_df.withColumn(
        "share",
        try_divide("spend", F.sum("spend").over(Window.partitionBy("pg_alpha"))),
    )


def find_top_contributors(base_df: DataFrame, top_n: int = 3) -> DataFrame:
    """Return the ``top_n`` enterprise groups by spend in each region and product cell, with their share of its spend.

    Spark prunes each task's rows to the top N per cell before shuffling for the ranking window.
    """
    cell_key = ["itl1", "pg_alpha"]
    group_column = "wowenterprisereference"
    group_totals = aggregate(
        base_df.dropna(subset=cell_key), [*cell_key, group_column], spend="sum(q211)"
    )
    cell_totals = aggregate(
        group_totals, cell_key, cell_spend="sum(spend)", contributor_count="count(*)"
    )
    rank_window = Window.partitionBy(*cell_key).orderBy(
        desc("spend"), asc_nulls_last(group_column)
    )
    top_groups = group_totals.withColumn(
        "contributor_rank", row_number().over(rank_window)
    ).filter(col("contributor_rank") <= top_n)
    return top_groups.join(cell_totals, cell_key).selectExpr(
        *cell_key,
        "contributor_rank",
        group_column,
        "spend",
        "try_divide(spend, cell_spend) AS share",
        "contributor_count",
    )


def build_curated_measures(
    df: DataFrame,
    measures: Mapping[str, str],
    group_keys: Sequence[str],
    **provenance: str | None,
) -> DataFrame:
    """Return unweighted sums as ``output_measure`` and ``output_value`` rows, with provenance columns.

    ``measures`` maps each published name to its source column. The job fails if any of those columns
    contains a null, or if ``df`` is empty, so that an empty output is never published as a valid result.
    """
    if df.isEmpty():
        raise DataError("cannot publish: there are no rows to total")

    def require_not_null(column: str) -> str:
        return f"coalesce({quoted(column)}, raise_error({literal(f'cannot publish: {column} has nulls')}))"

    sums_df = aggregate(
        df,
        group_keys,
        {
            name: f"double(sum({require_not_null(column)}))"
            for name, column in measures.items()
        },
    )
    provenance_exprs = {
        name: f"string({literal(value)})" for name, value in provenance.items()
    }
    return with_columns(
        sums_df.unpivot(
            list(group_keys), list(measures), "output_measure", "output_value"
        ),
        provenance_exprs,
    )
