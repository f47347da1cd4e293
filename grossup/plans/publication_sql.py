"""Reference SQL queries for the published tables and extracts, assuming default settings."""

from grossup import questionnaire as q
from grossup.plans.estimation_sql import BUSINESS_BASE, NONPROFIT_BASE
from grossup.plans.imputation_sql import REDUCED_VALUE_COLUMNS
from grossup.plans.mapping_sql import NI_CTES
from grossup.plans.plain_sql import (
    IS_CLEAR_STATUS,
    FORM_STATUS_EXPR,
    SIZE_BAND_EXPR,
    VALUES,
    CteMap,
    added,
    each,
    round_four_decimals_sql,
    round_half_even_sql,
    build_query,
)

PUBLICATION_CTES: CteMap = {
    **BUSINESS_BASE,
    **NI_CTES,
    "united": "FROM base UNION ALL BY NAME FROM ni",
    "scoped": "SELECT 'GB' AS scope, * FROM base UNION ALL BY NAME SELECT 'UK' AS scope, * FROM united",
    "layouts": """SELECT mapper, from_code AS code, min(label) AS label, min(ranking) AS ranking
                  FROM code_lookups WHERE from_code IS NOT NULL GROUP BY mapper, from_code""",
}

_YES_NO_TEMPLATE = "CASE {c} WHEN 'Yes' THEN 1 WHEN 'No' THEN 2 ELSE 3 END AS {c}"
_MICRODATA_COLUMNS = f"""
    reference, period_year, formtype, form_status, rusic, employment, sizeband, ultfoc, itl, q602, q200, pg_alpha,
    pg_numeric, {each(REDUCED_VALUE_COLUMNS)}, {added(q.question_columns(219, 220))} AS c_lnd_bl,
    {added(q.question_columns(243, 244, 245, 246, 247, 249))} AS ovss_oth, {added(q.question_columns(242, 248, 250))} AS oth_sc"""

SPEND_BY_PRODUCT_GROUP = build_query(
    PUBLICATION_CTES,
    """SELECT scope, code AS pg_alpha, label, ranking,
              (SELECT coalesce(sum(q211), 0) FROM scoped s
               WHERE s.scope = l.scope AND s.pg_alpha IS NOT NULL AND code IN (s.pg_alpha, 'total')) AS spend
       FROM (SELECT *, unnest(['GB', 'UK']) AS scope FROM layouts WHERE mapper = 'pg_layout') l""",
)
SPEND_BY_INDUSTRY = build_query(
    PUBLICATION_CTES,
    r"""SELECT code AS sic, label, ranking,
               (SELECT coalesce(sum(q211), 0) FROM base
                WHERE rusic IS NOT NULL AND (code = 'All' OR regexp_full_match(code, ' *\d+(-\d+)? *')
                      AND rusic // 1000 BETWEEN try_cast(ends[1] AS INT) AND try_cast(ends[-1] AS INT))) AS spend
        FROM (SELECT *, string_split(code, '-') AS ends FROM layouts WHERE mapper = 'sic_layout')""",
)
SPEND_BY_REGION = build_query(
    PUBLICATION_CTES,
    f"""SELECT scope, region_level, region_code,
               (SELECT min(label) FROM code_lookups
                WHERE mapper = region_level AND to_code = region_code) AS region_name,
               {each(("q211", *q.STAFF_COLUMNS), "coalesce(sum({c}), 0) AS {c}")}
        FROM (SELECT *, unnest(['itl1', 'itl2']) AS region_level, unnest([itl1, itl2]) AS region_code
              FROM scoped WHERE itl1 || itl2 IS NOT NULL)
        GROUP BY scope, region_level, region_code""",
)
SPEND_BY_CIVIL_DEFENCE = build_query(
    PUBLICATION_CTES,
    """SELECT q200, CASE q200 WHEN 'C' THEN 'Civil' WHEN 'D' THEN 'Defence' ELSE q200 END AS category,
              sum(q211) AS spend
       FROM base WHERE q200 IS NOT NULL GROUP BY q200""",
)
SPEND_BY_COUNTRY = build_query(
    PUBLICATION_CTES,
    f"""SELECT CASE WHEN formtype = '0003' OR region = 'YY' THEN 'Northern Ireland' WHEN region = 'WW' THEN 'Wales'
                    WHEN region = 'XX' THEN 'Scotland' WHEN region IN {q.GB_REGIONS} THEN 'England' END AS country,
               coalesce(sum(q211), 0) AS spend
        FROM united GROUP BY country""",
)
FTE_TOTALS = build_query(
    PUBLICATION_CTES,
    each(
        q.FTE_COLUMNS,
        "SELECT '{c}' AS variable, coalesce(sum({c}), 0) AS total FROM base",
        " UNION ALL ",
    ),
)

_HEADCOUNT_TEMPLATE = f"CASE WHEN q706 + q707 > 0 THEN {round_four_decimals_sql('q705 * {c} / (q706 + q707)')} ELSE 0 END"
_ZERO_FILL_TEMPLATE = f"coalesce({{c}}, CASE WHEN {IS_CLEAR_STATUS} THEN 0 END)"
SHORT_FORM_EXTRACT = build_query(
    {
        **PUBLICATION_CTES,
        "grossed": f"""
            SELECT * REPLACE ({each(q.question_columns(701, 702, 703, 704), f"{_ZERO_FILL_TEMPLATE} * a_weight AS {{c}}")},
                              {each(q.question_columns(705, 706, 707), f"{_ZERO_FILL_TEMPLATE} * a_weight * g_weight AS {{c}}")})
            FROM weighted WHERE formtype = '0006' AND instance = 0 AND statusencoded IN ('210', '211')""",
    },
    f"""SELECT reference, period // 100 AS period_year, {FORM_STATUS_EXPR} AS form_status, itl AS ua_county, employment,
               wowenterprisereference, rusic, ultfoc AS foreign_owner, pg_alpha AS product_group,
               {SIZE_BAND_EXPR} AS sizeband, q604, q605, {each(q.SHORT_FORM_QUESTIONS)},
               {each(["q706"], _HEADCOUNT_TEMPLATE)} AS headcount_civil, {each(["q707"], _HEADCOUNT_TEMPLATE)} AS headcount_defence,
               {each(("q713", "q714"), _YES_NO_TEMPLATE)}
        FROM grossed
        JOIN (SELECT reference, instance, itl, ultfoc, pg_alpha FROM mapped) USING (reference, instance)""",
)
LONG_FORM_EXTRACT = build_query(
    PUBLICATION_CTES,
    f"""SELECT reference, instance, period_year, formtype, form_status, employment, rusic, ultfoc AS foreign_owner,
               q200, pg_alpha AS product_group, {VALUES}
        FROM united WHERE formtype <> '0006'""",
)
DISCLOSURE_MICRODATA = build_query(
    PUBLICATION_CTES,
    f"SELECT {_MICRODATA_COLUMNS}, a_weight, g_weight FROM (FROM unweighted UNION ALL BY NAME FROM ni)",
)
REGIONAL_MICRODATA = build_query(
    PUBLICATION_CTES,
    f"""SELECT 'GB' AS scope, {_MICRODATA_COLUMNS} FROM base WHERE region IN {q.GB_REGIONS}
        UNION ALL SELECT 'NI', {_MICRODATA_COLUMNS} FROM ni""",
)


def _archive_sql(table: str) -> str:
    retired_columns = q.question_columns(208, 213, 215, 217, 224)
    money_columns = sorted(
        c for c in REDUCED_VALUE_COLUMNS + retired_columns if c not in q.STAFF_COLUMNS
    )
    return f"""
        SELECT period_year, sizeband, q200 AS civ_or_def, pg_alpha AS product_group, reference AS ru_ref,
               formtype AS form_type, form_status, employment AS employee_count, rusic AS current_sic,
               ultfoc AS foreign_owner, {each(money_columns)}, {each(q.STAFF_COLUMNS)},
               {each(q.question_columns(251, 307, 308, 309), _YES_NO_TEMPLATE)}
        FROM (SELECT *, {each(retired_columns, "0e0 AS {c}")} FROM {table})"""


ARCHIVE_EXTRACT = build_query(PUBLICATION_CTES, _archive_sql("united"))
MERGED_ARCHIVE_EXTRACT = build_query(
    {
        **PUBLICATION_CTES,
        "merged": f"""
            SELECT period_year, sizeband, q200, pg_alpha, reference, formtype, form_status, employment, rusic, ultfoc,
                   wowenterprisereference, q251, q307, q308, q309,
                   {each(q.VALUE_COLUMNS, "coalesce(sum({c}), 0) AS {c}")}
            FROM united GROUP BY ALL""",
    },
    _archive_sql("merged"),
)

_THOUSANDS_TEMPLATE = f"CASE WHEN {{c}} > 0 THEN {round_half_even_sql('{c} / 1000')} ELSE {{c}} END AS {{c}}"
NATIONAL_ACCOUNTS_EXTRACT = build_query(
    NONPROFIT_BASE,
    f"""SELECT reference, instance, q200, pg_alpha, pg_numeric, form_status, postcode,
               {added(("q210", "q221"))} AS q0202,
               coalesce(q209, 0) - coalesce(q221, 0) AS q0208, {added(("q211", "q221"))} AS q0222,
               {each(c for c in q.VALUE_COLUMNS if c not in q.question_columns(209, 210, 211))}
        FROM (SELECT * REPLACE ({each(q.MONEY_COLUMNS, _THOUSANDS_TEMPLATE)}) FROM base)""",
)
