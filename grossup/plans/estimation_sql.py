"""Reference SQL for the outlier, weighting and site apportionment jobs under the default settings."""

from grossup import questionnaire as q
from grossup.plans.imputation_sql import (
    BUSINESS_IMPUTED,
    HAS_USABLE_MARKER,
    NONPROFIT_IMPUTED,
)
from grossup.plans.plain_sql import (
    IS_BUSINESS,
    FORM_STATUS_EXPR,
    HEADER_ROW_CTES,
    IS_SAMPLED_RETURN,
    SIZE_BAND_EXPR,
    VALUES,
    CteMap,
    added,
    blank,
    each,
    flag,
    lookup,
    postcode,
    null_safe_join_condition,
    build_query,
)


def ranked_returns(table: str) -> str:
    return f"""
        SELECT reference, formtype, variable, cellnumber, value,
               row_number() OVER (PARTITION BY cellnumber, variable ORDER BY value, reference) AS value_rank,
               count(*) OVER (PARTITION BY cellnumber, variable) AS eligible_count,
               value_rank > eligible_count - (eligible_count + 10) // 20 AS flagged
        FROM (UNPIVOT (FROM {table} WHERE {IS_SAMPLED_RETURN}) ON {each(q.SHORT_FORM_QUESTIONS)}
              INTO NAME variable VALUE value)
        WHERE value > 0"""


def cell_weights_sql(group_keys: str, from_clause: str) -> str:
    return f"""
        SELECT {group_keys}, uni_count, count(*) AS sample_units, count(*) FILTER (outlier) AS outlier_units, uni_employment,
               CAST(coalesce(sum(employment), 0) AS BIGINT) AS sample_employment,
               CAST(coalesce(sum(employment) FILTER (outlier), 0) AS BIGINT) AS outlier_employment,
               CASE WHEN sample_units = outlier_units THEN 1
                    ELSE (uni_count - outlier_units) / (sample_units - outlier_units) END AS a_weight,
               CASE WHEN a_weight * (sample_employment - outlier_employment) > 0
                    THEN (uni_employment - outlier_employment) / (a_weight * (sample_employment - outlier_employment))
                    ELSE 1 END AS g_weight
        FROM {from_clause} GROUP BY {group_keys}, uni_count, uni_employment"""


ATTACHED_WEIGHTS = each(
    ("a_weight", "g_weight"),
    "coalesce(CASE WHEN selectiontype = 'P' AND formtype = '0006' AND NOT outlier THEN {c} END, 1) AS {c}",
)
WEIGHTING_STEPS: CteMap = {
    **HEADER_ROW_CTES,
    "flagged": f"""
        SELECT h.*, coalesce({flag("manual_outlier")}, auto_override_outlier_status, auto_outlier) AS outlier
        FROM (SELECT *, reference IN (SELECT reference FROM ({ranked_returns("heads")}) WHERE flagged) AS auto_outlier
              FROM heads WHERE {IS_BUSINESS}) h
        LEFT JOIN (FROM analyst_flags WHERE flag_file = 'outlier'
                   QUALIFY line_no = min(line_no) OVER (PARTITION BY reference)) o ON o.reference = h.reference""",
    "cells": cell_weights_sql(
        "cellnumber",
        f"flagged JOIN cell_universe ON cell_no = cellnumber WHERE {IS_SAMPLED_RETURN} AND formtype = '0006'",
    ),
    "weighted": f"SELECT flagged.*, {ATTACHED_WEIGHTS} FROM flagged LEFT JOIN cells USING (cellnumber)",
}
OUTLIER_REVIEW = f"SELECT * EXCLUDE (formtype) FROM ({ranked_returns('frozen_responses')}) WHERE formtype = '0006'"
FLAG_OUTLIERS = build_query(
    WEIGHTING_STEPS, "SELECT reference, cellnumber, auto_outlier, outlier FROM flagged"
)
CELL_WEIGHTS = build_query(WEIGHTING_STEPS, "FROM cells")
WEIGHT_UNITS = build_query(
    WEIGHTING_STEPS,
    "SELECT reference, cellnumber, outlier, a_weight, g_weight FROM weighted",
)

_IS_LONG_DETAIL_LINE = "coalesce(i.formtype = '0001' AND i.instance > 0, false)"
_APPORTIONMENT_STEPS: CteMap = {
    "named_sites": f"""
        SELECT reference, q601 AS postcode, min(instance) AS instance, max(coalesce(q602, 0)) AS percent
        FROM imputed i WHERE {_IS_LONG_DETAIL_LINE} AND q601 IS NOT NULL GROUP BY reference, q601""",
    "all_sites": f"""
        SELECT * REPLACE (CASE WHEN count(*) OVER (PARTITION BY reference) = 1 THEN 100 ELSE percent END AS percent)
        FROM named_sites
        UNION ALL
        SELECT reference, {postcode("any_value(referencepostcode)")}, min(i.instance), 100
        FROM imputed i JOIN heads USING (reference) ANTI JOIN named_sites USING (reference)
        WHERE {_IS_LONG_DETAIL_LINE} AND imp_marker IN ('CF', 'MoR', 'TMI') GROUP BY reference""",
    "sites": """
        SELECT *, percent / sum(percent) OVER (PARTITION BY reference) AS site_weight
        FROM all_sites WHERE postcode IN (SELECT pcd2 FROM postcode_directory)
        QUALIFY sum(percent) OVER (PARTITION BY reference) <> 0""",
    "products": f"""
        SELECT reference, q200, pg_alpha, pg_numeric, first(q604 ORDER BY q604 IS NULL, instance) AS q604,
               {each(q.VALUE_COLUMNS, "sum(coalesce({c}, 0)) AS {c}")}
        FROM imputed i WHERE {HAS_USABLE_MARKER} AND {_IS_LONG_DETAIL_LINE} AND q200 || pg_alpha || pg_numeric IS NOT NULL
        GROUP BY reference, q200, pg_alpha, pg_numeric""",
    "placed": f"""
        SELECT reference, instance, q200, pg_alpha, pg_numeric, '0001' AS formtype, postcode, percent AS q602, q604,
               {each(q.VALUE_COLUMNS, "{c} * site_weight AS {c}")}
        FROM products JOIN sites USING (reference)
        UNION ALL
        SELECT reference, i.instance, i.q200, pg_alpha, pg_numeric, i.formtype,
               coalesce(i.q601, {postcode("referencepostcode")}),
               CASE WHEN i.formtype = '0006' THEN 100 ELSE i.q602 END, i.q604, {each(q.VALUE_COLUMNS, "i.{c}")}
        FROM imputed i JOIN heads USING (reference)
        WHERE {HAS_USABLE_MARKER} AND NOT ({_IS_LONG_DETAIL_LINE} AND reference IN (SELECT reference FROM all_sites))""",
    "apportioned": f"""
        SELECT reference, instance, q200, pg_alpha, pg_numeric, formtype, pcd2 AS postcode, itl, q602, q604, {VALUES}
        FROM placed LEFT JOIN postcode_directory ON pcd2 = placed.postcode""",
}
SITE_WEIGHTS = build_query(BUSINESS_IMPUTED | _APPORTIONMENT_STEPS, "FROM sites")
APPORTION_SITES = build_query(
    BUSINESS_IMPUTED | _APPORTIONMENT_STEPS, "FROM apportioned"
)


def _apply_weights_sql(table: str) -> str:
    male_total, female_total = (
        added(q.BREAKDOWNS["headcount_total"][offset::2]) for offset in (0, 1)
    )
    return f"""
        SELECT * REPLACE ({added(q.BREAKDOWNS["emp_total"])} AS emp_total, {male_total} AS headcount_tot_m,
                          {female_total} AS headcount_tot_f, {male_total} + {female_total} AS headcount_total)
        FROM (SELECT * REPLACE ({each(q.MONEY_COLUMNS, "{c} * a_weight AS {c}")},
                                {each(q.STAFF_COLUMNS, "{c} * a_weight * g_weight AS {c}")}) FROM {table})"""


_BASE_STEPS: CteMap = {
    "unweighted": f"""
        SELECT a.*, {lookup("itl2", "itl")} AS itl2, {lookup("itl1", "itl")} AS itl1, a_weight, g_weight,
               period // 100 AS period_year, rusic, employment, region, wowenterprisereference, q251, q307, q308, q309,
               {SIZE_BAND_EXPR} AS sizeband, {FORM_STATUS_EXPR} AS form_status,
               CASE WHEN {blank("o.ultfoc")} THEN 'GB' ELSE o.ultfoc END AS ultfoc
        FROM apportioned a JOIN weighted USING (reference) LEFT JOIN unit_owners o ON ruref = reference
        WHERE a.q211 > 0 AND a.q604 IS DISTINCT FROM 'No' AND a.instance IS DISTINCT FROM 0""",
    "base": _apply_weights_sql("unweighted"),
}
BUSINESS_BASE = BUSINESS_IMPUTED | WEIGHTING_STEPS | _APPORTIONMENT_STEPS | _BASE_STEPS
_UNWEIGHTED_STEPS: CteMap = {
    "weighted": "SELECT *, 1 AS a_weight, 1 AS g_weight FROM heads"
}
NONPROFIT_BASE = (
    NONPROFIT_IMPUTED | _UNWEIGHTED_STEPS | _APPORTIONMENT_STEPS | _BASE_STEPS
)
PUBLICATION_BASE = build_query(
    BUSINESS_BASE,
    f"SELECT reference, instance, q200, pg_alpha, pg_numeric, itl, itl2, itl1, a_weight, g_weight, {VALUES} FROM base",
)

SITE_SPEND_LOSSES = build_query(
    BUSINESS_BASE,
    f"""SELECT reference,
               CASE WHEN reference IN (SELECT reference FROM sites) THEN 'no_product_code'
                    WHEN reference IN (SELECT reference FROM named_sites JOIN postcode_directory ON pcd2 = postcode)
                    THEN 'no_percentages' ELSE 'no_listed_site' END AS reason,
               count(*) AS line_count, sum(q211) AS spend
        FROM imputed i SEMI JOIN all_sites USING (reference)
        WHERE {HAS_USABLE_MARKER} AND {_IS_LONG_DETAIL_LINE} AND q211 <> 0
          AND (q200 || pg_alpha || pg_numeric IS NULL OR reference NOT IN (SELECT reference FROM sites))
        GROUP BY 1, 2""",
)

ESTIMATED_RESPONSES = build_query(
    {
        **BUSINESS_BASE,
        "usable": f"SELECT i.*, a_weight, g_weight FROM imputed i JOIN weighted USING (reference) WHERE {HAS_USABLE_MARKER}",
    },
    f"""SELECT u.reference, u.instance, u.imp_marker, {each(q.SPEND_AND_STAFF_COLUMNS, "u.{c}")}, u.a_weight, u.g_weight,
               {each(q.SPEND_AND_STAFF_COLUMNS, "g.{c} AS {c}_estimated")}
        FROM usable u JOIN ({_apply_weights_sql("usable")}) g ON {null_safe_join_condition("u", "g")}""",
)
