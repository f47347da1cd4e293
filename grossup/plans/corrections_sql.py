"""Reference SQL for the expected results of the correction jobs."""

from grossup import questionnaire as q
from grossup.plans.plain_sql import (
    IS_CLEAR_STATUS,
    HEADER_ROW_CTES,
    CteMap,
    each,
    lookup,
    matching_names_sql,
    postcode,
    null_safe_join_condition,
    build_query,
)
from grossup.plans.staging import MAIN_COLUMNS

_DATA_COLUMNS = q.UNIT_COLUMNS + q.ANSWER_COLUMNS

VALIDATION_STEPS: CteMap = {
    **HEADER_ROW_CTES,
    "lines": r"""
        SELECT *, nullif(replace(trim(regexp_replace(lower(construction_type), '\s+', ' ', 'g')), ' ', '_'), '') AS kind
        FROM analyst_edits WHERE edit_file IN ('construction', 'postcode')""",
    "judged": f"""
        SELECT e.*, CASE
            WHEN count(*) OVER (PARTITION BY edit_file, e.reference, e.instance) > 1 THEN 'duplicate_key'
            WHEN edit_file = 'postcode'
                THEN CASE WHEN coalesce(e.q601, e.referencepostcode) IS NULL THEN 'no_postcode' END
            WHEN kind NOT IN ('new', 'short_to_long') THEN 'bad_type'
            WHEN kind = 'short_to_long' AND e.formtype IS NULL THEN 'no_formtype'
            WHEN kind = 'short_to_long'
                AND count(*) FILTER (e.instance = 0) OVER (PARTITION BY edit_file, e.reference, kind) = 0
                THEN 'no_instance_zero'
            WHEN kind IS DISTINCT FROM 'new' THEN CASE WHEN h.reference IS NULL THEN 'unknown_unit' END
            WHEN f.reference IS NOT NULL THEN 'key_exists'
            WHEN coalesce(e.formtype, h.formtype) IS NULL OR coalesce(e.cellnumber, h.cellnumber) IS NULL
                THEN 'incomplete_new' END AS reason
        FROM lines e LEFT JOIN heads h ON h.reference = e.reference
        LEFT JOIN frozen_responses f ON {null_safe_join_condition("e", "f")}""",
}
CONSTRUCTION_REJECTS = build_query(
    VALIDATION_STEPS,
    "SELECT line_no, edit_file, reference, instance, reason FROM judged WHERE reason IS NOT NULL",
)

_CONSTRUCTION_STEPS: CteMap = {
    **VALIDATION_STEPS,
    "patches": """
        SELECT * REPLACE (CASE WHEN formtype IN ('1', '1.0', '0001') THEN '0001'
                               WHEN formtype IN ('6', '6.0', '0006') THEN '0006' END AS formtype,
                          CASE WHEN kind = 'short_to_long' THEN 'Yes' ELSE q604 END AS q604)
        FROM judged WHERE edit_file = 'construction' QUALIFY count(reason) OVER (PARTITION BY reference) = 0""",
    "promoted": """
        SELECT reference, row_number() OVER (PARTITION BY reference) - 1 AS copy_no
        FROM patches WHERE kind = 'short_to_long'""",
    "targets": """
        SELECT h.* REPLACE (copy_no AS instance) FROM heads h JOIN promoted USING (reference)
        UNION ALL
        SELECT * REPLACE (CASE WHEN instance IS NULL AND status = 'Form sent out'
                               THEN CASE formtype WHEN '0001' THEN 1 WHEN '0006' THEN 0 END
                               ELSE instance END AS instance)
        FROM frozen_responses ANTI JOIN promoted USING (reference)""",
    "patched": f"""
        SELECT t.reference, t.instance, {each(_DATA_COLUMNS, "coalesce(p.{c}, t.{c}) AS {c}")},
               p.line_no IS NOT NULL AS is_constructed, p.force_imputation
        FROM targets t LEFT JOIN (FROM patches WHERE kind IS DISTINCT FROM 'new') p ON {null_safe_join_condition("t", "p")}
        UNION ALL
        SELECT {each(q.RESPONSE_COLUMNS)}, true, force_imputation
        FROM (SELECT p.* REPLACE ({each(("formtype", "cellnumber"), "coalesce(p.{c}, h.{c}) AS {c}")})
              FROM patches p LEFT JOIN heads h ON h.reference = p.reference WHERE kind = 'new')""",
    "finished": f"""
        SELECT * REPLACE (
            CASE WHEN formtype = '0006' AND status = 'Form sent out' THEN NULL ELSE instance END AS instance,
            CASE WHEN is_constructed THEN {postcode("q601")} ELSE q601 END AS q601,
            CASE WHEN is_constructed THEN {postcode("referencepostcode")}
                 ELSE referencepostcode END AS referencepostcode,
            coalesce(force_imputation, false) AS force_imputation)
        FROM patched""",
}
APPLY_CONSTRUCTIONS = build_query(
    _CONSTRUCTION_STEPS,
    f"SELECT reference, instance, {each(MAIN_COLUMNS)}, is_constructed, force_imputation FROM finished",
)

_RULES = ", ".join(
    repr((index, name, list(addends), total))
    for index, (name, addends, total) in enumerate(q.IDENTITIES)
)

# The recursive CTE applies the identities to each row one at a time, stopping once a full cycle fills nothing.
FILL_ZERO_TOTALS = build_query(
    {
        **_CONSTRUCTION_STEPS,
        "rules": f"FROM (VALUES {_RULES}) AS listed(place, rule, addends, total)",
    },
    f"""FROM (
        WITH RECURSIVE walk AS (
            SELECT reference, instance, is_constructed, -1 AS step, 0 AS idle, '' AS rule, []::VARCHAR[] AS filled,
                   {matching_names_sql({name: f"{name} = 0" for name in q.NUMERIC_COLUMNS})} AS zeros,
                   {matching_names_sql({name: f"{name} IS NULL" for name in q.NUMERIC_COLUMNS})} AS missing
            FROM finished WHERE (is_constructed OR {IS_CLEAR_STATUS}) AND len(zeros) > 0
            UNION ALL
            SELECT reference, instance, is_constructed, step + 1, if(len(fills) > 0, 0, idle + 1), next_rule, fills,
                   zeros || fills, [name FOR name IN missing IF NOT list_contains(fills, name)]
            FROM (SELECT walk.*, rules.rule AS next_rule,
                         if(list_contains(zeros, total), list_intersect(addends, missing), []) AS fills
                  FROM walk JOIN rules ON place = (step + 1) % {len(q.IDENTITIES)} WHERE idle < {len(q.IDENTITIES)}))
        SELECT reference, instance, is_constructed, unnest(filled) AS column_name, rule,
               CAST(step // {len(q.IDENTITIES)} + 1 AS BIGINT) AS fill_pass
        FROM walk)""",
)

REFERENCE_LIST_OVERRIDE = """
    SELECT reference, instance, CASE WHEN moved THEN 817 ELSE cellnumber END AS cellnumber,
           CASE WHEN moved THEN 'L' ELSE selectiontype END AS selectiontype, moved
    FROM (SELECT *, reference IN (SELECT reference FROM analyst_flags
                                  WHERE flag_file = 'ref_list' AND formtype = '1' AND cellnumber <> 817) AS moved
          FROM frozen_responses)"""

POSTCODE_CORRECTIONS = build_query(
    {
        **VALIDATION_STEPS,
        "patched": f"""
            SELECT f.reference, f.instance, coalesce(p.q601, f.q601) AS q601,
                   coalesce(p.referencepostcode, f.referencepostcode) AS referencepostcode,
                   CASE WHEN p.line_no IS NULL THEN pcd2
                        ELSE {postcode("coalesce(p.q601, p.referencepostcode)")} END AS postcodes_harmonised,
                   p.line_no IS NOT NULL AS is_constructed
            FROM frozen_responses f
            LEFT JOIN (FROM judged WHERE edit_file = 'postcode' AND reason IS NULL) p ON {null_safe_join_condition("f", "p")}
            LEFT JOIN postcode_directory ON pcd2 = {postcode("coalesce(f.q601, f.referencepostcode)")}""",
    },
    f"""SELECT patched.*, itl, {lookup("itl2", "itl")} AS itl2, {lookup("itl1", "itl")} AS itl1
        FROM patched LEFT JOIN postcode_directory ON pcd2 = postcodes_harmonised""",
)
