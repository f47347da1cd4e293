"""Reference SQL queries for the new-question estimates, with explicit imputation per unit and question."""

from grossup import questionnaire as q
from grossup.plans.estimation_sql import SITE_WEIGHTS, WEIGHTING_STEPS
from grossup.plans.plain_sql import (
    IS_BAD_STATUS,
    IS_CLEAR_STATUS,
    SIZE_BAND_EXPR,
    CteMap,
    blank,
    lookup,
    number,
    postcode,
    build_query,
)
from grossup.plans.staging_sql import STAGING_CTES

_CLASS_WINDOWS = """WINDOW form AS (PARTITION BY questioncode, formtype),
    band AS (PARTITION BY questioncode, formtype, sizeband),
    industry AS (PARTITION BY questioncode, formtype, sizeband, division)"""

_IMPUTATION_CTES: CteMap = {
    **STAGING_CTES,
    **WEIGHTING_STEPS,
    "heads": "FROM staged QUALIFY row_number() OVER (PARTITION BY reference ORDER BY instance NULLS LAST) = 1",
    "numbers": f"""
        SELECT reference, question[2:] AS questioncode, {number("response")} AS value FROM earliest
        WHERE question NOT IN {q.ANSWER_COLUMNS} AND NOT {blank("response")}
        QUALIFY 2 * count(amount) OVER (PARTITION BY question) > count(*) OVER (PARTITION BY question)""",
    "represented": f"""
        SELECT reference, status, formtype, {SIZE_BAND_EXPR} AS sizeband, rusic // 1000 AS division, a_weight
        FROM weighted
        WHERE {IS_CLEAR_STATUS} OR {IS_BAD_STATUS} AND (formtype = '0001' OR formtype = '0006' AND selectiontype = 'C')""",
    "returned": f"""
        SELECT reference, questioncode, formtype, sum(value) AS value
        FROM numbers JOIN represented USING (reference) WHERE {IS_CLEAR_STATUS}
        GROUP BY ALL HAVING count(numbers.value) = count(*)""",
    "paired": """
        SELECT u.reference, asked.questioncode, u.formtype, sizeband, division, a_weight, value
        FROM (SELECT DISTINCT questioncode, formtype FROM returned) asked
        JOIN represented u ON u.formtype IS NOT DISTINCT FROM asked.formtype
        LEFT JOIN returned r ON r.reference = u.reference AND r.questioncode = asked.questioncode""",
    "completed": f"""
        SELECT *,
               CASE WHEN value IS NOT NULL THEN NULL WHEN count(value) OVER industry >= 3 THEN 'industry'
                    WHEN count(value) OVER band >= 3 THEN 'band' ELSE 'form' END AS served_by,
               CASE WHEN value IS NOT NULL THEN NULL
                    WHEN count(value) OVER industry >= 3 THEN avg(value) OVER industry
                    WHEN count(value) OVER band >= 3 THEN avg(value) OVER band
                    ELSE avg(value) OVER form END AS imputed
        FROM paired {_CLASS_WINDOWS}""",
}


def _weighted_totals_sql(weight_expr: str) -> str:
    return f"""count(value) AS answering_units, count(imputed) AS imputed_units,
        coalesce(sum(value * {weight_expr}), 0) AS returned_total,
        coalesce(sum(imputed * {weight_expr}), 0) AS imputed_total, returned_total + imputed_total AS estimated_total"""


ESTIMATE_NEW_QUESTIONS = build_query(
    _IMPUTATION_CTES,
    f"SELECT questioncode, formtype, {_weighted_totals_sql('a_weight')} FROM completed GROUP BY questioncode, formtype",
)

NEW_QUESTIONS_BY_REGION = build_query(
    {
        **STAGING_CTES,
        "staged_sites": f"WITH frozen_responses AS (FROM staged) FROM ({SITE_WEIGHTS})",
        **_IMPUTATION_CTES,
        "places": f"""
            SELECT reference, itl, site_weight FROM staged_sites JOIN postcode_directory ON pcd2 = postcode
            UNION ALL
            SELECT reference, itl, 1 FROM heads ANTI JOIN staged_sites USING (reference)
            LEFT JOIN postcode_directory ON pcd2 = {postcode("referencepostcode")}""",
        "shares": " UNION ALL ".join(
            f"""SELECT reference, '{level}' AS region_level, region_code, sum(site_weight) AS share
                FROM (SELECT *, {lookup(level, "itl")} AS region_code FROM places) GROUP BY ALL"""
            for level in ("itl2", "itl1")
        ),
    },
    f"""SELECT questioncode, region_level, region_code,
               (SELECT min(label) FROM code_lookups WHERE mapper = region_level AND to_code = region_code)
                   AS region_name,
               {_weighted_totals_sql("a_weight * share")}
        FROM completed JOIN shares USING (reference) GROUP BY questioncode, region_level, region_code""",
)

_REDISTRIBUTED_WEIGHT_EXPR = " + ".join(
    f"coalesce(sum(a_weight) FILTER (served_by = '{window}') OVER {window}, 0) / count(value) OVER {window}"
    for window in ("form", "band", "industry")
)
NEW_QUESTION_MICRODATA = build_query(
    _IMPUTATION_CTES,
    f"""SELECT reference, questioncode, formtype, CAST(sizeband AS VARCHAR) AS sizeband,
               CAST(division AS VARCHAR) AS division, value AS amount, a_weight,
               a_weight + {_REDISTRIBUTED_WEIGHT_EXPR} AS answer_weight
        FROM completed {_CLASS_WINDOWS} QUALIFY value IS NOT NULL""",
)
