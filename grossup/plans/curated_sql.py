"""Reference SQL for the expected results of the curated estimation pipeline."""

from grossup.plans.estimation_sql import ATTACHED_WEIGHTS, cell_weights_sql
from grossup.plans.plain_sql import (
    IS_BAD_STATUS,
    IS_CLEAR_STATUS,
    CteMap,
    blank,
    flag,
    build_query,
)
from grossup.plans.quality_sql import table_checks_sql
from grossup.plans.staging_sql import STAGING_CTES

_ROW_KEY = "reference, instance"
_RESPONSE_KEY = f"{_ROW_KEY}, survey_year, survey_type"
_CELL_KEY = "survey_year, survey_type, cellnumber"

SITE_FACTOR_FAULTS = f"""
    SELECT {_RESPONSE_KEY}, count(*) AS factor_rows, count(*) FILTER (no_site) AS blank_sites,
           count(*) FILTER (NOT no_site AND copies > 1) AS repeated_rows,
           count(*) FILTER (coalesce(site_proportion, -1) < 0) AS bad_proportions,
           coalesce(sum(site_proportion), 0) AS proportion_sum
    FROM (SELECT *, {blank("site_id")} AS no_site, count(*) OVER (PARTITION BY {_RESPONSE_KEY}, site_id) AS copies
          FROM site_factors)
    GROUP BY ALL
    HAVING greatest(blank_sites, repeated_rows, bad_proportions) > 0 OR abs(proportion_sum - 1) > 1e-9"""

_STAGE_STEPS: CteMap = {
    **STAGING_CTES,
    "mapped": f"""
        SELECT reference, coalesce(instance, 0) AS instance, period // 100 AS survey_year, survey_type, status,
               formtype, selectiontype, cellnumber, employment, q709, coalesce(q211, q709) AS spend,
               CASE WHEN {blank("o.ultfoc")} THEN 'GB' ELSE o.ultfoc END AS ultfoc, uni_count, uni_employment
        FROM staged s LEFT JOIN unit_owners o ON ruref = reference LEFT JOIN cell_universe ON cell_no = cellnumber
        WHERE reference IN (SELECT reference FROM contributors) AND cell_no IS NOT DISTINCT FROM cellnumber
          AND (formtype = '0001' AND s.instance = 0) IS NOT TRUE""",
    "imputed": f"""
        SELECT *, avg(spend) FILTER ({IS_CLEAR_STATUS}) OVER (PARTITION BY {_CELL_KEY}) AS class_mean,
               CASE WHEN {IS_BAD_STATUS} THEN coalesce(class_mean, spend) ELSE spend END AS spend_imputed,
               CASE WHEN {IS_BAD_STATUS} AND class_mean IS NULL THEN 'no_mean_found' WHEN {IS_BAD_STATUS} THEN 'TMI'
                    ELSE 'not_imputed' END AS imp_marker
        FROM mapped""",
    "decisions": f"""
        SELECT {_ROW_KEY}, {flag("manual_outlier")} AS decision, outlier_reason FROM analyst_flags
        WHERE flag_file = 'audited'
        QUALIFY count(*) OVER (PARTITION BY {_ROW_KEY}) = 1 AND decision IS NOT NULL AND NOT {blank("outlier_reason")}""",
    "outlier_adjusted": f"""
        SELECT *, decision IS TRUE AS outlier, decision IS NOT NULL AS outlier_adjustment_applied,
               CASE WHEN decision IS NULL THEN 'default_none' ELSE 'manual_outlier' END AS outlier_source
        FROM imputed LEFT JOIN decisions USING ({_ROW_KEY})""",
    "cells": cell_weights_sql(
        _CELL_KEY,
        f"""outlier_adjusted
            WHERE selectiontype = 'P' AND formtype = '0006' AND {IS_CLEAR_STATUS} AND instance = 0 AND q709 IS NOT NULL""",
    ),
    "estimated": f"SELECT r.*, {ATTACHED_WEIGHTS} FROM outlier_adjusted r LEFT JOIN cells USING ({_CELL_KEY})",
    "site_apportioned": f"""
        SELECT {_RESPONSE_KEY}, site_id, site_proportion, spend_imputed * site_proportion AS spend_apportioned,
               'explicit_site_factor' AS apportionment_method, 'ref.site_apportionment_factors' AS factor_source
        FROM estimated JOIN site_factors USING ({_RESPONSE_KEY}) ANTI JOIN ({SITE_FACTOR_FAULTS}) USING ({_RESPONSE_KEY})
        WHERE spend_imputed IS NOT NULL""",
    "curated": """
        SELECT survey_year, survey_type, 'total_211_apportioned' AS output_measure,
               sum(spend_apportioned) AS output_value,
               'intermediate.site_apportioned_responses' AS source_table_identifier,
               CAST(NULL AS VARCHAR) AS source_snapshot_id, '24-10-01_v2' AS run_id
        FROM site_apportioned GROUP BY survey_year, survey_type""",
}

CURATED_MAPPED_RESPONSES = build_query(_STAGE_STEPS, "FROM mapped")
CLASS_MEAN_IMPUTATION = build_query(
    _STAGE_STEPS,
    f"SELECT {_ROW_KEY}, {_CELL_KEY}, spend, spend_imputed, imp_marker FROM imputed",
)
AUDITED_OUTLIER_OVERRIDES = build_query(
    _STAGE_STEPS,
    f"SELECT {_RESPONSE_KEY}, outlier, outlier_source, outlier_adjustment_applied, outlier_reason FROM outlier_adjusted",
)
CURATED_RESPONSE_WEIGHTS = build_query(
    _STAGE_STEPS,
    f"SELECT {_ROW_KEY}, {_CELL_KEY}, outlier, a_weight, g_weight FROM estimated",
)
EXPLICIT_SITE_ALLOCATION = build_query(_STAGE_STEPS, "FROM site_apportioned")
CURATED_STATISTICS = build_query(_STAGE_STEPS, "FROM curated")

# Assumes the inputs cover a single year.
CURATED_STATISTICS_BY_YEAR = build_query(
    _STAGE_STEPS,
    """SELECT survey_year, survey_type, reference, count(*) AS site_rows, sum(spend_apportioned) AS spend, output_value
       FROM site_apportioned JOIN curated USING (survey_year, survey_type) GROUP BY ALL""",
)

CURATED_STATISTICS_RESUME = build_query(
    _STAGE_STEPS,
    """SELECT 'mapped' AS stage, 'reused' AS action, count(*) AS row_count FROM mapped
       UNION ALL SELECT 'imputed', 'reused', count(*) FROM imputed
       UNION ALL SELECT 'outlier_adjusted', 'built', count(*) FROM outlier_adjusted
       UNION ALL SELECT 'estimated', 'built', count(*) FROM estimated
       UNION ALL SELECT 'site_apportioned', 'built', count(*) FROM site_apportioned
       UNION ALL SELECT 'curated', 'built', count(*) FROM curated""",
)

_CHECKS = (
    table_checks_sql(
        "mapped",
        _ROW_KEY,
        owner_present=blank("ultfoc"),
        population_present="cellnumber IS NOT NULL AND uni_count + uni_employment IS NULL",
    ),
    table_checks_sql(
        "imputed",
        _ROW_KEY,
        value_present="spend_imputed IS NULL AND imp_marker <> 'no_mean_found'",
    ),
    table_checks_sql(
        "outlier_adjusted",
        _ROW_KEY,
        reason_present=f"outlier_adjustment_applied AND {blank('outlier_reason')}",
    ),
    table_checks_sql(
        "estimated", _ROW_KEY, weights_positive="least(a_weight, g_weight) <= 0"
    ),
    table_checks_sql(
        "site_apportioned",
        f"{_ROW_KEY}, site_id",
        value_non_negative="spend_apportioned < 0",
    ),
    table_checks_sql("curated", "survey_year, survey_type, output_measure"),
    f"""SELECT 'site_apportioned', 'proportions_sum', count(*)
        FROM (SELECT 1 FROM site_apportioned GROUP BY {_ROW_KEY} HAVING abs(sum(site_proportion) - 1) > 1e-9)""",
    """SELECT 'curated', 'reconciles', count(*)
       FROM curated FULL JOIN (SELECT survey_year, survey_type, sum(spend_apportioned) AS amount
                               FROM site_apportioned GROUP BY ALL) USING (survey_year, survey_type)
       WHERE (abs(output_value - amount) <= 1e-9 * abs(amount)) IS NOT TRUE""",
)
CURATED_STAGE_CHECKS = build_query(
    _STAGE_STEPS,
    f"SELECT subject AS stage, check_name, violations, violations = 0 AS passed FROM ({' UNION ALL '.join(_CHECKS)})",
)

EARLY_REGIONAL_ESTIMATE = build_query(
    _STAGE_STEPS,
    """SELECT survey_year, survey_type, region, ultfoc <> 'GB' AS foreign_owned,
              count(DISTINCT reference) AS unit_count,
              coalesce(sum(spend_imputed * a_weight), 0) AS estimated_spend,
              coalesce(sum(spend_imputed * a_weight) FILTER (imp_marker = 'TMI'), 0) AS imputed_spend
       FROM estimated JOIN (SELECT DISTINCT reference, region FROM contributors) USING (reference) GROUP BY ALL""",
)
