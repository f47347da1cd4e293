"""Reference SQL queries for the mapping jobs."""

from grossup import questionnaire as q
from grossup.plans.plain_sql import (
    AREA_EXPR,
    SIZE_BAND_EXPR,
    VALUES,
    CteMap,
    blank,
    each,
    integer,
    lookup,
    postcode,
    build_query,
)

MAPPING_CTES: CteMap = {
    "numbered": f"""
        SELECT *, coalesce(q201, {integer("usual")}) AS pg_numeric
        FROM (SELECT *, {lookup("sic_pg_num", "rusic")} AS usual FROM frozen_responses)""",
    "coded": f"SELECT *, {lookup('pg_num_alpha', 'pg_numeric')} AS pg_alpha FROM numbered",
    "mapped": f"""
        SELECT coded.*, CASE WHEN {blank("o.ultfoc")} THEN 'GB' ELSE o.ultfoc END AS ultfoc, o.ultfoc AS listed_owner,
               uni_count, uni_employment, pcd2 AS postcode, itl,
               {lookup("itl2", "itl")} AS itl2, {lookup("itl1", "itl")} AS itl1, {AREA_EXPR} AS area
        FROM coded LEFT JOIN unit_owners o ON ruref = reference LEFT JOIN cell_universe ON cell_no = cellnumber
        LEFT JOIN postcode_directory ON pcd2 = {postcode("coalesce(q601, referencepostcode)")}""",
}
MAP_RESPONSES = build_query(
    MAPPING_CTES,
    """SELECT reference, instance, pg_numeric, pg_alpha, ultfoc, uni_count, uni_employment,
              postcode, itl, itl2, itl1, area
       FROM mapped""",
)

_FTE_EXPRS = ", ".join(
    f"CASE WHEN q200 = 'C' THEN q{civil_code} WHEN q200 = 'D' THEN q{civil_code + 1} END AS {column}"
    for civil_code, column in zip((405, 407, 409, 411), q.FTE_COLUMNS)
)
_HEADCOUNT_EXPRS = ", ".join(
    f"q{code} AS {column}" for code, column in enumerate(q.HEADCOUNT_COLUMNS, 501)
)
NI_CTES: CteMap = {
    "ni_patched": f"""
        SELECT ru_ref AS reference, period_year, current_sic AS rusic, ru_emp AS employment,
               CASE WHEN {blank("ult_foc")} THEN 'GB' ELSE ult_foc END AS ultfoc, 'N92000002' AS itl,
               {each(("q200", "q201", *q.MONEY_COLUMNS, *q.STAFF_QUESTIONS), "coalesce(p.{c}, n.{c}) AS {c}")},
               {lookup("sic_pg_num", "current_sic")} AS usual
        FROM ni_responses n LEFT JOIN (
            FROM analyst_edits WHERE edit_file = 'ni' QUALIFY line_no = min(line_no) OVER (PARTITION BY reference)
        ) p ON p.reference = ru_ref""",
    "ni": f"""
        SELECT *, {lookup("pg_num_alpha", "pg_numeric")} AS pg_alpha,
               {lookup("itl2", "itl")} AS itl2, {lookup("itl1", "itl")} AS itl1,
               {_FTE_EXPRS}, {_HEADCOUNT_EXPRS}, q507 + q508 AS headcount_total, {SIZE_BAND_EXPR} AS sizeband,
               1 AS instance, '0003' AS formtype, 600 AS form_status, 100 AS q602, 1 AS a_weight, 1 AS g_weight
        FROM (SELECT *, coalesce(q201, {integer("usual")}) AS pg_numeric FROM ni_patched)""",
}
INGEST_NI_RESPONSES = build_query(
    NI_CTES,
    f"""SELECT reference, period_year, rusic, employment, ultfoc, q200, pg_numeric, pg_alpha, itl2, itl1, {VALUES}
        FROM ni""",
)

REDUCE_POSTCODE_DIRECTORY = "SELECT pcd2, itl FROM postcode_directory"

LOOKUP_CONFLICTS = """
    SELECT mapper, from_code, count(DISTINCT to_code) AS target_count,
           list_sort(list_distinct(list(to_code))) AS targets
    FROM code_lookups
    WHERE mapper IN ('sic_pg_num', 'pg_num_alpha', 'sic_pg_alpha', 'itl2', 'itl1') AND from_code IS NOT NULL
    GROUP BY mapper, from_code HAVING target_count <> 1"""

LOOKUP_CONSISTENCY = build_query(
    {
        "industries": f"""
            SELECT sic, {lookup("sic_pg_num", "sic")} AS pg_numeric, {lookup("sic_pg_alpha", "sic")} AS direct
            FROM (SELECT DISTINCT from_code AS sic FROM code_lookups
                  WHERE mapper IN ('sic_pg_num', 'sic_pg_alpha') AND from_code IS NOT NULL)""",
        "routes": f"SELECT *, {lookup('pg_num_alpha', 'pg_numeric')} AS via_number FROM industries",
    },
    """SELECT sic, pg_numeric, via_number, direct,
              CASE WHEN via_number <> direct THEN 'mismatch' ELSE 'gap' END AS problem,
              (SELECT count(DISTINCT reference) FROM frozen_responses WHERE CAST(rusic AS VARCHAR) = sic) AS unit_count
       FROM routes WHERE (via_number = direct) IS NOT TRUE""",
)

UNMATCHED_LOOKUP_KEYS = build_query(
    {
        **MAPPING_CTES,
        "misses": f"""
            SELECT 'cell' AS lookup_name, CAST(cellnumber AS VARCHAR) AS key_value, reference
            FROM mapped WHERE cellnumber NOT IN (SELECT cell_no FROM cell_universe)
            UNION ALL SELECT 'owner', reference, reference FROM mapped WHERE {blank("listed_owner")}
            UNION ALL SELECT 'industry', rusic, reference FROM mapped WHERE q201 IS NULL AND usual IS NULL
            UNION ALL SELECT 'product', q201, reference FROM mapped WHERE {lookup("pg_num_alpha", "q201")} IS NULL
            UNION ALL SELECT 'region', itl, reference FROM mapped WHERE itl2 IS NULL OR itl1 IS NULL""",
    },
    """SELECT lookup_name, key_value, count(*) AS row_count, count(DISTINCT reference) AS unit_count
       FROM misses WHERE key_value IS NOT NULL GROUP BY ALL""",
)
