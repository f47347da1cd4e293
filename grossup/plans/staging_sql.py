"""Plain SQL reference queries for the staging jobs."""

from grossup import questionnaire as q
from grossup.plans.plain_sql import (
    SURVEY_TYPE_EXPR,
    CteMap,
    blank,
    each,
    flag,
    integer,
    number,
    postcode,
    build_query,
)
from grossup.plans.staging import MAIN_COLUMNS

STAGING_CTES: CteMap = {
    "earliest": f"""
        SELECT reference, instance, 'q' || questioncode AS question, response, {number("response")} AS amount
        FROM responses WHERE instance IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY reference, instance, questioncode
                                   ORDER BY response IS NULL, createddate, response) = 1""",
    "forms": f"""
        SELECT reference, instance,
               {each(q.NUMERIC_COLUMNS, "max(CASE WHEN question = '{c}' THEN amount END) AS {c}")},
               {each(q.TEXT_ANSWER_COLUMNS, "max(CASE WHEN question = '{c}' THEN response END) AS {c}")},
               max(CASE WHEN question = 'q201' THEN {integer("response")} END) AS q201
        FROM earliest GROUP BY reference, instance""",
    "staged": f"""
        SELECT f.* REPLACE ({postcode("f.q601")} AS q601), {SURVEY_TYPE_EXPR} AS survey_type, pcd2 AS postcodes_harmonised
        FROM (FROM forms FULL JOIN (SELECT DISTINCT reference, {each(q.UNIT_COLUMNS)} FROM contributors)
              USING (reference)) f
        LEFT JOIN postcode_directory ON pcd2 = {postcode("coalesce(f.q601, referencepostcode)")}""",
}

STAGE_SNAPSHOT = build_query(
    STAGING_CTES,
    f"SELECT reference, instance, survey_type, {each(MAIN_COLUMNS)}, postcodes_harmonised FROM staged",
)

_UNDECLARED_CTES: CteMap = {
    **STAGING_CTES,
    "undeclared": f"FROM earliest WHERE question NOT IN {q.ANSWER_COLUMNS} AND response IS NOT NULL",
}
_NUMERIC_CASTS = each((*q.NUMERIC_COLUMNS, "q201"), "CAST({c} AS DOUBLE) AS {c}")

STAGE_OPEN_QUESTIONNAIRE = build_query(
    _UNDECLARED_CTES,
    f"""SELECT reference, instance, question[2:] AS questioncode, survey_type, formtype,
               question IN {q.ANSWER_COLUMNS} AS declared, number_value, text_value
        FROM (FROM (UNPIVOT (SELECT reference, instance, {_NUMERIC_CASTS} FROM staged)
                    ON COLUMNS('^q') INTO NAME question VALUE number_value)
              UNION ALL BY NAME
              FROM (UNPIVOT (SELECT reference, instance, {each(q.TEXT_ANSWER_COLUMNS)} FROM staged)
                    ON COLUMNS('^q') INTO NAME question VALUE text_value)
              UNION ALL BY NAME
              SELECT reference, instance, question, response AS text_value FROM undeclared)
        JOIN staged USING (reference, instance)""",
)

UNDECLARED_QUESTIONS = build_query(
    _UNDECLARED_CTES,
    rf"""SELECT question[2:] AS questioncode, count(DISTINCT reference) AS units, count(*) AS answers,
               count(*) FILTER ({blank("response")}) AS blank_answers, count({integer("response")}) AS integer_answers,
               count(amount) AS number_answers, count({flag("response")}) AS flag_answers,
               count(*) FILTER (regexp_full_match(response, '\d\d/\d\d/\d\d\d\d')
                                AND year(try_strptime(response, '%d/%m/%Y')) > 0) AS date_answers,
               CASE nullif(answers - blank_answers, 0) WHEN integer_answers THEN 'integer'
                    WHEN number_answers THEN 'number' WHEN flag_answers THEN 'flag' WHEN date_answers THEN 'date'
                    ELSE 'text' END AS suggested_type
        FROM undeclared GROUP BY question""",
)

RESPONSE_RATE = """
    SELECT *, responding_units / nullif(contributor_units, 0) AS response_rate
    FROM (SELECT (SELECT count(DISTINCT reference) FROM responses) AS responding_units,
                 (SELECT count(DISTINCT reference) FROM contributors) AS contributor_units)"""

ANSWER_COERCION_REPORT = build_query(
    {
        "fields": f"SELECT unnest({[*q.NUMERIC_COLUMNS, 'q201', 'birthdate']}) AS field",
        "raw": rf"""
            SELECT 'q' || questioncode AS field, {blank("response")} AS is_blank,
                   CASE WHEN questioncode = '201' THEN {integer("response")} ELSE {number("response")} END
                   IS NOT NULL AS readable
            FROM responses
            UNION ALL
            SELECT 'birthdate', {blank("birthdate")},
                   coalesce(regexp_full_match(birthdate, '\d\d/\d\d/\d\d\d\d')
                            AND year(try_strptime(birthdate, '%d/%m/%Y')) > 0, false)
            FROM contributors""",
    },
    """SELECT field, count(is_blank) AS value_rows, count(*) FILTER (is_blank) AS blank_rows,
              count(*) FILTER (readable) AS readable_rows, value_rows - blank_rows - readable_rows AS unreadable_rows
       FROM fields LEFT JOIN raw USING (field) GROUP BY field""",
)
