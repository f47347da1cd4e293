"""Reference SQL queries for the input data quality checks."""

from grossup.plans.plain_sql import (
    IS_CLEAR_STATUS,
    HEADER_ROW_CTES,
    blank,
    identity_violations_sql,
    postcode,
    build_query,
)


def table_checks_sql(table: str, key_columns: str, **violation_conditions: str) -> str:
    """Build a query that returns ``subject``, ``check_name`` and ``violations`` for each check on ``table``."""
    count_queries = {
        "non_empty": f"SELECT CAST(count(*) = 0 AS BIGINT) FROM {table}",
        "unique_grain": f"SELECT count(*) FROM (FROM {table} QUALIFY count(*) OVER (PARTITION BY {key_columns}) > 1)",
        **{
            check: f"SELECT count(*) FROM {table} WHERE {condition}"
            for check, condition in violation_conditions.items()
        },
    }
    return " UNION ALL ".join(
        f"SELECT '{table}' AS subject, '{check}' AS check_name, ({query}) AS violations"
        for check, query in count_queries.items()
    )


_INPUT_CHECKS = (
    table_checks_sql(
        "contributors",
        "reference",
        cell_range="cellnumber NOT BETWEEN 1 AND 817",
        formtype_allowed="coalesce(formtype, '') NOT IN ('0001', '0006')",
        employment_valid="coalesce(employment, -1) < 0",
    ),
    table_checks_sql(
        "responses",
        "reference, instance, questioncode",
        instance_present="instance IS NULL",
        response_present=blank("response"),
    ),
    table_checks_sql(
        "frozen_responses", "reference, instance", spend_non_negative="q211 < 0"
    ),
    table_checks_sql(
        "backdata",
        "reference, instance",
        marker_allowed="imp_marker NOT IN ('R', 'CF', 'MoR', 'TMI')",
    ),
    table_checks_sql(
        "unit_owners",
        "ruref",
        owner_present=blank("ultfoc"),
        owner_format=f"NOT {blank('ultfoc')} AND NOT regexp_full_match(ultfoc, '[A-Z][A-Z]')",
    ),
    table_checks_sql("postcode_directory", "pcd2", itl_present=blank("itl")),
    table_checks_sql(
        "cell_universe",
        "cell_no",
        cell_range="cell_no NOT BETWEEN 1 AND 817",
        population_positive="uni_count < 1",
    ),
)
INPUT_QUALITY_REPORT = f"""
    SELECT subject AS table_name, check_name, violations, violations = 0 AS passed
    FROM ({" UNION ALL ".join(_INPUT_CHECKS)})"""

IDENTITY_VIOLATIONS = build_query(
    {"clear_rows": f"FROM frozen_responses WHERE {IS_CLEAR_STATUS}"},
    f"""{identity_violations_sql("clear_rows")}
        UNION ALL SELECT reference, instance, 'software_within_equipment', q221 - q209 FROM clear_rows WHERE q221 > q209
        UNION ALL SELECT reference, instance, 'salaries_within_spend', q202 - q211 FROM clear_rows WHERE q202 > q211""",
)

NO_ACTIVITY_SPENDERS = build_query(
    {
        **HEADER_ROW_CTES,
        "answered": """
            SELECT reference, coalesce(q211, q709) AS amount FROM frozen_responses
            QUALIFY first_value(q604) OVER (PARTITION BY reference ORDER BY q604 IS NULL, instance) = 'No'""",
    },
    """SELECT reference, formtype, status, count(*) AS spending_rows, sum(amount) AS spend
       FROM answered JOIN heads USING (reference) WHERE amount > 0 GROUP BY ALL""",
)

INVALID_POSTCODES = f"""
    FROM (SELECT reference, instance, formtype, legalstatus, coalesce(q601, referencepostcode) AS incorrect_postcode,
                 {postcode("incorrect_postcode")} AS standard_postcode,
                 CASE WHEN q601 IS NULL THEN 'referencepostcode' ELSE 'q601' END AS postcode_source
          FROM frozen_responses)
    WHERE NOT EXISTS (FROM postcode_directory WHERE pcd2 = standard_postcode)"""
