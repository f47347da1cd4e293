"""Reference SQL for the final state of the streaming monitors after all responses are processed."""

from grossup import questionnaire as q
from grossup.plans.plain_sql import identity_violations_sql, each, number, build_query
from grossup.plans.staging_sql import STAGING_CTES

STREAM_ANSWER_UPSERT = """
    SELECT reference, instance, questioncode, first(response ORDER BY createddate, response) AS response,
           min(createddate) AS createddate, max(createddate) AS last_seen, count(*) AS deliveries
    FROM responses WHERE instance IS NOT NULL AND response IS NOT NULL GROUP BY reference, instance, questioncode"""

STREAM_DAILY_RECEIPTS = build_query(
    {
        "units": "SELECT DISTINCT reference, formtype FROM contributors",
        "days": """
            SELECT formtype, receipt_day, count(*) AS new_units
            FROM (SELECT reference, CAST(make_timestamp(epoch_us(min(createddate))) AS DATE) AS receipt_day
                  FROM responses GROUP BY reference)
            JOIN units USING (reference) GROUP BY ALL""",
    },
    """SELECT *, CAST(sum(new_units) OVER (PARTITION BY formtype ORDER BY receipt_day) AS BIGINT) AS cumulative_units,
              cumulative_units / (SELECT count(*) FROM units WHERE units.formtype = days.formtype) AS response_rate
       FROM days""",
)

STREAM_LATE_CHANGES = f"""
    SELECT DISTINCT r.reference, r.instance, questioncode, createddate, {number("response")} AS new_value,
           CASE 'q' || questioncode {each(q.NUMERIC_COLUMNS, "WHEN '{c}' THEN {c}", " ")} END AS frozen_value,
           CASE WHEN f.reference IS NULL THEN 'addition' ELSE 'amendment' END AS change_type
    FROM responses r LEFT JOIN frozen_responses f ON f.reference = r.reference AND f.instance = r.instance
    WHERE epoch_us(createddate) >= epoch_us(TIMESTAMP '2024-07-01') AND r.instance IS NOT NULL
      AND 'q' || questioncode IN {q.NUMERIC_COLUMNS} AND new_value IS NOT NULL
      AND (abs(new_value - frozen_value) <= 0.00001) IS NOT TRUE"""

STREAM_IDENTITY_ALERTS = build_query(STAGING_CTES, identity_violations_sql("forms"))
