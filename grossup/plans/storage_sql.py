"""Plain SQL reference queries for the storage jobs."""

from grossup.plans.plain_sql import SURVEY_TYPE_EXPR, build_query
from grossup.plans.staging_sql import STAGING_CTES

CSV_EXPORT_ROUND_TRIP = """
    SELECT reference AS ru_ref, instance, nullif(formtype, '') AS form_type, frozenturnover AS turnover, q211 AS intram,
           nullif(q601, '') AS post_code, nullif(q712, '') AS comments, CAST(NULL AS VARCHAR) AS data_source
    FROM frozen_responses"""

_IS_REPLACED_PARTITION = "(period // 100 = 2023 AND survey_type = 'nonprofit')"
STAGE_TABLE_BACKFILL = build_query(
    {
        **STAGING_CTES,
        "backfilled": f"""
            SELECT reference, q211, period, {SURVEY_TYPE_EXPR} AS survey_type FROM frozen_responses
            UNION ALL
            SELECT reference, q211, period, CASE WHEN imp_class LIKE 'area%' THEN 'nonprofit' ELSE 'business' END
            FROM (SELECT DISTINCT * FROM backdata)""",
        "history": f"""
            FROM backfilled WHERE NOT {_IS_REPLACED_PARTITION}
            UNION ALL SELECT reference, q211, period, survey_type FROM staged WHERE {_IS_REPLACED_PARTITION}""",
    },
    """SELECT period // 100 AS survey_year, survey_type, count(*) AS row_count, count(DISTINCT reference) AS unit_count,
              coalesce(sum(q211), 0) AS spend
       FROM history GROUP BY ALL""",
)
