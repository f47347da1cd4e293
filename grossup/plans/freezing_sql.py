"""Reference SQL for the freezing jobs."""

from grossup import questionnaire as q
from grossup.plans.plain_sql import (
    SURVEY_TYPE_EXPR,
    CteMap,
    each,
    matching_names_sql,
    postcode,
    null_safe_join_condition,
    build_query,
)
from grossup.plans.staging import MAIN_COLUMNS
from grossup.plans.staging_sql import STAGING_CTES

_ROW_COLUMNS = each(q.RESPONSE_COLUMNS)
_LAST_FROZEN_EXPR = "'24-10-01_v2' AS last_frozen"

FREEZE_SNAPSHOT = build_query(
    STAGING_CTES,
    f"""SELECT reference, instance, {each(MAIN_COLUMNS)}, postcodes_harmonised, {_LAST_FROZEN_EXPR}
        FROM staged WHERE survey_type = 'business'""",
)

_AMENDMENT_CONDITIONS = {
    **{
        c: f"abs(n.{c} - o.{c}) > 0.00001 OR (n.{c} IS NULL) <> (o.{c} IS NULL)"
        for c in q.NUMERIC_COLUMNS
    },
    **{c: f"n.{c} IS DISTINCT FROM o.{c}" for c in ("q200", "q201", "q604", "status")},
    "q601": f"n.q601 IS DISTINCT FROM {postcode('o.q601')}",
}


def _snapshot_diff_sql(old_table: str) -> str:
    return f"""
        SELECT n.reference, n.instance, 'amendment' AS change_type, n.survey_type, n.status, n.q211,
               n.q211 - o.q211 AS q211_diff, {matching_names_sql(_AMENDMENT_CONDITIONS)} AS changed_columns
        FROM staged n JOIN {old_table} o ON {null_safe_join_condition("n", "o")} WHERE len(changed_columns) > 0
        UNION ALL
        SELECT reference, instance, 'addition', survey_type, status, q211, NULL, NULL
        FROM staged n ANTI JOIN {old_table} o ON {null_safe_join_condition("n", "o")}
        UNION ALL
        SELECT reference, instance, 'deletion', {SURVEY_TYPE_EXPR}, status, q211, NULL, NULL
        FROM {old_table} o ANTI JOIN staged n ON {null_safe_join_condition("n", "o")}"""


_COMPARISON_STEPS: CteMap = {
    **STAGING_CTES,
    "compared": f"""
        SELECT reference, instance,
               CASE WHEN bool_or(change_type = 'amendment') OVER (PARTITION BY reference) THEN 'amendments'
                    WHEN change_type = 'addition' THEN 'additions' ELSE 'deletions' END AS review_file,
               change_type, survey_type, status, q211, q211_diff, changed_columns, false AS accept_changes
        FROM ({_snapshot_diff_sql("frozen_responses")})""",
}
COMPARE_SNAPSHOT = build_query(_COMPARISON_STEPS, "FROM compared")


def _anti_join_sql(table: str, keys_query: str) -> str:
    return f"SELECT {_ROW_COLUMNS} FROM {table} r ANTI JOIN ({keys_query}) k ON {null_safe_join_condition('r', 'k')}"


_IS_NO_ACTIVITY_HEAD = "instance = 0 AND q604 = 'No'"
_ZEROED_COLUMNS = each(
    q.STAFF_QUESTIONS + q.SHORT_FORM_QUESTIONS + q.SHORT_FORM_TOTALS,
    f"CASE WHEN {_IS_NO_ACTIVITY_HEAD} THEN 0 ELSE {{c}} END AS {{c}}",
)
REFREEZE_STEPS: CteMap = {
    "review": """
        SELECT * FROM analyst_edits
        QUALIFY line_no = min(line_no) OVER (PARTITION BY edit_file, reference, instance)""",
    "accepted": "SELECT * FROM review QUALIFY bool_or(accept_changes) OVER (PARTITION BY edit_file, reference)",
    "deleted": """
        SELECT * FROM review WHERE edit_file = 'deletions' OR (edit_file = 'amendments' AND change_type = 'deletion')
        QUALIFY accept_changes OR bool_or(accept_changes AND instance = 0) OVER (PARTITION BY edit_file, reference)""",
    "replacements": f"""
        SELECT * REPLACE ({_ZEROED_COLUMNS}) FROM accepted
        WHERE edit_file = 'amendments' AND change_type IS DISTINCT FROM 'deletion'""",
    "thinned": _anti_join_sql(
        "frozen_responses", "FROM deleted WHERE edit_file = 'amendments'"
    ),
    "amended": f"""
        FROM ({_anti_join_sql("thinned", "FROM replacements")} UNION ALL SELECT {_ROW_COLUMNS} FROM replacements)
        WHERE NOT (coalesce(instance, 0) > 0 AND reference IN (SELECT reference FROM replacements WHERE {_IS_NO_ACTIVITY_HEAD}))""",
    "additions": f"""
        FROM accepted WHERE edit_file = 'additions' AND NOT EXISTS (
            FROM review r JOIN amended a ON {null_safe_join_condition("r", "a")} WHERE r.edit_file = 'additions')""",
    "extended": f"""
        FROM amended
        WHERE NOT (coalesce(status, '') IN {q.PLACEHOLDER_STATUSES} AND reference IN (SELECT reference FROM additions))
        UNION ALL SELECT {_ROW_COLUMNS} FROM additions""",
    "refrozen": _anti_join_sql(
        "extended", "FROM deleted WHERE edit_file = 'deletions'"
    ),
}
REFREEZE_REVIEWED_CHANGES = build_query(
    REFREEZE_STEPS,
    f"SELECT reference, instance, {each(MAIN_COLUMNS)}, {_LAST_FROZEN_EXPR} FROM refrozen",
)

_DIFF_CONDITIONS = {
    c: (
        f"coalesce(o.{c}, '') <> coalesce(n.{c}, '')"
        if data_type == "string"
        else f"abs(coalesce(o.{c}, 0) - coalesce(n.{c}, 0)) > 0.001"
    )
    for c, data_type in {**q.UNIT_COLUMN_TYPES, **q.ANSWER_TYPES}.items()
}
RUN_TO_RUN_DIFF = build_query(
    REFREEZE_STEPS,
    f"""SELECT coalesce(o.reference, n.reference) AS reference, coalesce(o.instance, n.instance) AS instance,
               CASE WHEN n.reference IS NULL THEN 'old_only' WHEN o.reference IS NULL THEN 'new_only'
                    ELSE 'different' END AS outcome,
               CASE WHEN outcome = 'different' THEN {matching_names_sql(_DIFF_CONDITIONS)} END AS different_columns,
               o.q211 AS q211_old, n.q211 AS q211_new
        FROM frozen_responses o FULL JOIN refrozen n ON {null_safe_join_condition("o", "n")}
        WHERE outcome <> 'different' OR len(different_columns) > 0""",
)

_REVIEW_COLUMN_EXPRS = ", ".join(
    f"nullif(r.{c}, '') AS {c}" if data_type == "string" else f"r.{c}"
    for c, data_type in {**q.UNIT_COLUMN_TYPES, **q.ANSWER_TYPES}.items()
)
_ACCEPTED_LINES = " UNION ALL ".join(
    f"""SELECT review_file AS edit_file, change_type, true AS accept_changes, r.reference, r.instance, {_REVIEW_COLUMN_EXPRS}
        FROM compared c JOIN {table} r ON {null_safe_join_condition("c", "r")} WHERE change_type {operator} 'deletion'"""
    for table, operator in (("staged", "<>"), ("frozen_responses", "="))
)
FREEZE_REVIEW_CYCLE = build_query(
    {
        **_COMPARISON_STEPS,
        **REFREEZE_STEPS,
        "review": _ACCEPTED_LINES,
        "remaining": _snapshot_diff_sql("refrozen"),
    },
    f"""SELECT k.reference, k.instance, c.review_file, c.change_type, r.change_type AS remaining_change,
               r.changed_columns AS remaining_columns, v.reference IS NOT NULL AS in_new_version, v.status, v.q211
        FROM (SELECT reference, instance FROM compared UNION SELECT reference, instance FROM remaining) k
        LEFT JOIN compared c ON {null_safe_join_condition("k", "c")} LEFT JOIN remaining r ON {null_safe_join_condition("k", "r")}
        LEFT JOIN refrozen v ON {null_safe_join_condition("k", "v")}""",
)
