"""Plain SQL reference queries for the imputation jobs under the default settings."""

import numpy as np

from grossup import questionnaire as q
from grossup.plans.mapping_sql import MAPPING_CTES
from grossup.plans.plain_sql import (
    AREA_EXPR,
    IS_BAD_STATUS,
    IS_BUSINESS,
    IS_CLEAR_STATUS,
    HEADER_ROW_CTES,
    VALUES,
    CteMap,
    identity_violations_sql,
    each,
    round_four_decimals_sql,
    postcode,
    null_safe_join_condition,
    build_query,
)

HAS_USABLE_MARKER = "imp_marker IN ('R', 'CF', 'MoR', 'TMI')"

_LONG = "formtype = '0001'"
_SHORT = "formtype = '0006'"
_IS_IMPUTABLE = f"({_LONG} OR selectiontype = 'C')"
_HAS_VALID_CLASS = "imp_class NOT LIKE '%nan%'"
_NOT_POSTCODE_ONLY = "(q211 IS NOT NULL OR q601 IS NULL)"
_UNIT_WINDOW = "(PARTITION BY reference ORDER BY instance ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)"
_CODE_COLUMNS = "reference, instance, q200, pg_alpha, pg_numeric, q601, q602, q604, imp_class, imp_marker"
_TARGET_COLUMNS = sorted({*q.TARGET_COLUMNS_BY_FORM[q.LONG_FORM], *q.MASTER_COLUMNS})
_IS_TARGET = f"CASE WHEN {_LONG} THEN variable IN {q.TARGET_COLUMNS_BY_FORM[q.LONG_FORM]} ELSE variable IN {q.MASTER_COLUMNS} END"
_UNIFORM_DRAWS = [
    repr(np.random.RandomState(seed).random_sample()) for seed in range(1000)
]


def _staff_share_sql(staff_col: str, salary_total_col: str, if_zero: str) -> str:
    share = round_four_decimals_sql(f"({staff_col} * q202) / {salary_total_col}")
    return f"CASE WHEN {salary_total_col} = 0 THEN {if_zero} WHEN {salary_total_col} > 0 THEN {share} END"


_FTE_EXPRS = ", ".join(
    f"""CASE q200 WHEN 'C' THEN {_staff_share_sql(f"q{civil_code}", "like_salaries", "0")}
                  WHEN 'D' THEN {_staff_share_sql(f"q{civil_code + 1}", "like_salaries", "0")} END AS {column}"""
    for civil_code, column in zip((405, 407, 409, 411), q.FTE_COLUMNS)
)
_HEADCOUNT_EXPRS = ", ".join(
    f"{_staff_share_sql(f'q{code}', 'all_salaries', 'CASE WHEN instance IS DISTINCT FROM 0 THEN 0 END')} AS {column}"
    for code, column in enumerate(q.HEADCOUNT_COLUMNS, 501)
)

RESHAPE_STEPS: CteMap = {
    **HEADER_ROW_CTES,
    "long_rows": f"FROM frozen_responses WHERE reference IN (SELECT reference FROM heads WHERE {_LONG})",
    "staff_answers": f"""
        SELECT reference, instance, q200, q202,
               {each(q.STAFF_QUESTIONS, f"first_value({{c}} IGNORE NULLS) OVER {_UNIT_WINDOW} AS {{c}}")},
               sum(coalesce(q202, 0)) OVER (PARTITION BY reference, q200) AS like_salaries,
               sum(coalesce(q202, 0)) OVER (PARTITION BY reference) AS all_salaries
        FROM long_rows""",
    "staff": f"""
        SELECT *, headcount_tot_m + headcount_tot_f AS headcount_total
        FROM (SELECT reference, instance, {_FTE_EXPRS}, {_HEADCOUNT_EXPRS} FROM staff_answers)""",
    "short_answers": f"""
        SELECT reference, instance AS source_instance, q604,
               {each(q.SHORT_FORM_QUESTIONS, f"CASE WHEN {IS_CLEAR_STATUS} THEN coalesce({{c}}, 0) ELSE {{c}} END AS {{c}}")}
        FROM heads WHERE {_SHORT}""",
    "short_lines": f"""
        SELECT reference, instance, source_instance, q604, q200,
               [q701, q702][instance] AS q211, [q703, q704][instance] AS q305, [q706, q707][instance] AS emp_total,
               CASE WHEN instance = 0 THEN NULL
                    WHEN q706 + q707 > 0 THEN {round_four_decimals_sql("(q705 * emp_total) / (q706 + q707)")}
                    ELSE 0 END AS headcount_total
        FROM (SELECT *, unnest(range(3)) AS instance, unnest([NULL, 'C', 'D']) AS q200 FROM short_answers)""",
    "long_answers": f"""
        SELECT reference, instance AS source_instance, q200, q211,
               first_value(q604 IGNORE NULLS) OVER unit AS q604,
               coalesce(first_value(status) OVER unit = 'Form sent out', false) AS unreturned,
               row_number() OVER unit = 1 AS is_head
        FROM long_rows WINDOW unit AS {_UNIT_WINDOW}""",
    "repaired": """
        SELECT *, source_instance AS instance FROM long_answers
        WHERE NOT unreturned AND (q604 IS DISTINCT FROM 'No' OR source_instance = 0)
        UNION ALL
        SELECT *, 1 FROM long_answers
        WHERE CASE WHEN unreturned THEN is_head ELSE q604 = 'No' AND source_instance = 0 END""",
}
STAFF_APPORTIONMENT = build_query(RESHAPE_STEPS, "FROM staff")
SHORT_FORM_TO_LONG = build_query(
    RESHAPE_STEPS,
    f"SELECT reference, instance, q200, {each(q.MASTER_COLUMNS)} FROM short_lines",
)
NO_ACTIVITY_REPAIR = build_query(
    RESHAPE_STEPS,
    "SELECT reference, instance, source_instance, q604, q200, q211 FROM repaired",
)
NO_ACTIVITY_CONTRADICTIONS = build_query(
    RESHAPE_STEPS,
    """SELECT reference, instance, status, q604, q200, q201, q211, q601 FROM long_rows
       WHERE reference IN (SELECT reference FROM long_answers WHERE q604 = 'No' AND source_instance > 0)""",
)


def _business_imp_class_sql(
    civil_defence_col: str, product_group_col: str, cell_col: str
) -> str:
    suffix = f"CASE WHEN {cell_col} = 817 THEN '_817' ELSE '' END"
    return f"coalesce({civil_defence_col}, 'nan') || '_' || coalesce({product_group_col}, 'nan') || {suffix}"


def _unpivot_sql(relation: str, columns: list[str] | tuple[str, ...]) -> str:
    return f"(SELECT *, unnest({list(columns)}) AS variable, unnest([{each(columns)}]) AS value FROM {relation})"


def _trimmed(rank_col: str, size_col: str, positive_count_col: str) -> str:
    trim_count = f"((15 * {positive_count_col} + 99) // 100)"
    return f"({positive_count_col} > 10 AND {rank_col} NOT BETWEEN {trim_count} AND {size_col} - {trim_count} + 1)"


def _preparation_ctes(business: bool) -> CteMap:
    source_join_condition = "s.reference = r.reference AND s.instance IS NOT DISTINCT FROM r.source_instance"
    null_defence_exprs = each(
        q.VALUE_COLUMNS, "CASE WHEN q200 = 'D' THEN NULL ELSE {c} END AS {c}"
    )
    civil_only_sql = f"""
        SELECT * REPLACE (nullif(q200, 'D') AS q200, {null_defence_exprs})
        FROM (SELECT * REPLACE (coalesce(q200, CASE WHEN instance > 0 THEN 'C' END) AS q200) FROM described)
        WHERE q200 IS DISTINCT FROM 'D' OR q601 IS NOT NULL"""
    is_answered = (
        f"{IS_CLEAR_STATUS} AND {_LONG} AND instance > 0 AND {_NOT_POSTCODE_ONLY}"
    )
    imp_class_expr = (
        _business_imp_class_sql("q200", "pg_alpha", "cellnumber")
        if business
        else f"coalesce({AREA_EXPR}, 'nan')"
    )
    return {
        **RESHAPE_STEPS,
        **MAPPING_CTES,
        "lines": f"""
            SELECT r.reference, r.instance, source_instance, r.q604, r.q200, {each(q.VALUE_COLUMNS, "s.{c}")}
            FROM repaired r JOIN (
                SELECT f.*, staff.* EXCLUDE (reference, instance) FROM long_rows f
                JOIN staff ON staff.reference = f.reference AND staff.instance IS NOT DISTINCT FROM f.instance
            ) s ON {source_join_condition}
            UNION ALL BY NAME FROM short_lines""",
        "described": f"""
            SELECT r.*, {postcode("s.q601")} AS q601, s.q602, s.pg_numeric, s.pg_alpha,
                   h.status, h.formtype, h.selectiontype, h.cellnumber, h.rusic, h.employees, h.region
            FROM lines r JOIN coded s ON {source_join_condition}
            JOIN (FROM heads WHERE {IS_BUSINESS if business else f"legalstatus = '7' AND {_LONG}"}) h
                ON h.reference = r.reference""",
        "in_scope": "FROM described" if business else civil_only_sql,
        "prepared": f"""
            SELECT * REPLACE ({each(q.VALUE_COLUMNS, f"coalesce({{c}}, CASE WHEN {is_answered} THEN 0 END) AS {{c}}")}),
                   {imp_class_expr} AS imp_class, CASE WHEN {IS_CLEAR_STATUS} THEN 'R' ELSE 'no_imputation' END AS imp_marker,
                   coalesce((SELECT first(manual_trim ORDER BY line_no) FROM analyst_flags t
                             WHERE flag_file = 'trim' AND t.reference = r.reference
                               AND coalesce(t.instance, 1) = r.instance), false) AS manual_trim
            FROM in_scope r""",
    }


_CIVIL_DEFENCE_DRAW_CTES: CteMap = {
    "tiers": f"""
        SELECT *, CASE WHEN pg_alpha IS NOT NULL AND rusic IS NOT NULL
                       THEN avg(civil) OVER (PARTITION BY apart, pg_alpha, rusic) END AS fine,
               CASE WHEN pg_alpha IS NOT NULL THEN avg(civil) OVER (PARTITION BY apart, pg_alpha) END AS coarse,
               avg(civil) OVER () AS overall
        FROM (SELECT *, coalesce(cellnumber = 817, false) AS apart,
                     CASE WHEN {IS_CLEAR_STATUS} THEN CASE q200 WHEN 'C' THEN 1e0 WHEN 'D' THEN 0e0 END END AS civil
              FROM prepared WHERE {_LONG} AND instance > 0 AND NOT manual_trim)""",
    "draws": f"""
        SELECT reference, instance, coalesce(fine, coarse, overall) AS civil_share,
               CASE WHEN fine IS NOT NULL THEN 'pg_sic_group_imputed' WHEN coarse IS NOT NULL THEN 'pg_group_imputed'
                    WHEN overall IS NOT NULL THEN 'fall_back_imputed' END AS tier,
               CASE WHEN civil_share IS NULL THEN q200
                    WHEN CAST({_UNIFORM_DRAWS}[(reference % 1000 + 1000) % 1000 + 1] AS DOUBLE) < civil_share THEN 'C'
                    ELSE 'D' END AS new_q200,
               {_business_imp_class_sql("new_q200", "pg_alpha", "cellnumber")} AS new_class
        FROM tiers WHERE status = 'Form sent out' OR q604 = 'No'""",
    "drawn": """
        SELECT p.* REPLACE (coalesce(new_q200, q200) AS q200, coalesce(new_class, imp_class) AS imp_class)
        FROM prepared p LEFT JOIN draws d ON d.reference = p.reference AND d.instance = p.instance""",
}


def _ratio_imputation_ctes(business: bool) -> CteMap:
    def link_factor_sql(form_type: str, column: str) -> str:
        target = (
            column
            if column in q.TARGET_COLUMNS_BY_FORM[form_type]
            else q.MASTER_BY_COMPONENT.get(column)
        )
        return (
            f"coalesce(nullif(factors['{target}'], 0), 1)"
            if target in q.TARGET_COLUMNS_BY_FORM[form_type]
            else "1"
        )

    def target_totals_sql(relation: str) -> str:
        return f"""SELECT formtype, reference, imp_class, variable, sum(coalesce(value, 0)) AS amount
                   FROM {_unpivot_sql(relation, _TARGET_COLUMNS)}
                   WHERE {_IS_TARGET} AND instance > 0 AND imp_marker = 'R' AND {_HAS_VALID_CLASS} GROUP BY ALL"""

    scaled_exprs = ", ".join(
        f"{c} * CASE WHEN {_LONG} THEN {link_factor_sql(q.LONG_FORM, c)} ELSE {link_factor_sql(q.SHORT_FORM, c)} END AS {c}"
        for c in q.VALUE_COLUMNS
    )
    imp_class_expr = (
        _business_imp_class_sql("b.q200", "b.q201", "u.cellnumber")
        if business
        else "u.imp_class"
    )
    return {
        "prior": """SELECT DISTINCT * REPLACE (CASE formtype WHEN 1 THEN '0001' WHEN 6 THEN '0006' END AS formtype)
                    FROM backdata""",
        "carried": f"""
            SELECT reference, b.instance, b.q200, b.q201 AS pg_alpha, u.pg_numeric, {postcode("b.q601")} AS q601,
                   b.q602, b.q604, {imp_class_expr} AS imp_class,
                   'CF' AS imp_marker, {each(q.VALUE_COLUMNS, "coalesce(b.{c}, 0) AS {c}")}, u.formtype
            FROM (FROM prior WHERE {HAS_USABLE_MARKER}) b JOIN (
                FROM prepared WHERE {IS_BAD_STATUS} AND {_IS_IMPUTABLE} WINDOW unit AS {_UNIT_WINDOW}
                QUALIFY row_number() OVER unit = 1 AND NOT bool_or(manual_trim) OVER unit
            ) u USING (reference)""",
        "growth": f"""
            SELECT formtype, reference, imp_class, variable, c.amount AS current_value, p.amount AS previous_value,
                   nullif(c.amount, 0) / nullif(p.amount, 0) AS ratio
            FROM ({target_totals_sql("prepared WHERE selectiontype IS DISTINCT FROM 'P' AND NOT manual_trim")}) c
            JOIN ({target_totals_sql("prior")}) p USING (formtype, reference, imp_class, variable)""",
        "ranked_growth": f"""
            SELECT *, row_number() OVER (series ORDER BY round(ratio, 9) NULLS LAST, reference) AS place,
                   count(ratio) OVER series AS n, count(*) FILTER (ratio > 0) OVER series AS p,
                   CASE WHEN NOT {_trimmed("place", "n", "p")} THEN ratio END AS kept
            FROM growth WINDOW series AS (PARTITION BY formtype, imp_class, variable)""",
        "links": """
            SELECT formtype, imp_class, variable, count(ratio) AS ratio_count, count(kept) AS kept_count,
                   CASE WHEN count(kept) >= 3 THEN avg(kept) ELSE 1 END AS link
            FROM ranked_growth GROUP BY ALL""",
        "grown": f"""
            SELECT carried.* REPLACE (CASE WHEN factors IS NULL THEN 'CF' ELSE 'MoR' END AS imp_marker, {scaled_exprs})
            FROM carried LEFT JOIN (
                SELECT formtype, imp_class, map_from_entries(list((variable, link))) AS factors FROM links GROUP BY ALL
            ) USING (formtype, imp_class)""",
    }


def _trimmed_mean_ctes() -> CteMap:
    def imputed_value_sql(column: str) -> str:
        master = q.MASTER_BY_COMPONENT.get(column)
        if master not in q.MONEY_MASTER_COLUMNS:
            return f"coalesce(means['{column}'], {column}) AS {column}"
        component_expr = f"CASE WHEN means['{master}'] > 0 THEN means['{master}'] * share_{column} ELSE 0 END"
        return f"CASE WHEN {_LONG} AND means IS NOT NULL THEN {component_expr} ELSE {column} END AS {column}"

    share_exprs = ", ".join(
        f"sum({component}) FILTER (variable = '{master}') / sum({master}) FILTER (variable = '{master}') AS share_{component}"
        for master in q.MONEY_MASTER_COLUMNS
        for component in q.BREAKDOWNS[master]
    )
    is_eligible = (
        f"instance > 0 AND {_IS_IMPUTABLE} AND NOT manual_trim AND {_HAS_VALID_CLASS}"
    )
    return {
        "donors": f"""
            SELECT *, row_number() OVER (series ORDER BY value, employees DESC NULLS LAST, reference, instance)
                      AS value_rank,
                   count(*) OVER series AS n, count(*) FILTER (value > 0) OVER series AS p,
                   {_trimmed("value_rank", "n", "p")} AS trimmed
            FROM {_unpivot_sql(f"drawn WHERE {IS_CLEAR_STATUS} AND {is_eligible} AND {_NOT_POSTCODE_ONLY}", _TARGET_COLUMNS)}
            WHERE {_IS_TARGET} WINDOW series AS (PARTITION BY formtype, imp_class, variable)""",
        "class_means": """
            SELECT formtype, imp_class, variable, count(*) AS class_size, count(*) FILTER (value = 0) AS zero_count,
                   count(*) FILTER (NOT trimmed) AS kept_count, avg(value) FILTER (NOT trimmed) AS trimmed_mean
            FROM donors GROUP BY ALL""",
        "averaged": f"""
            SELECT reference, instance, formtype, imp_class,
                   CASE WHEN means IS NULL THEN 'No mean found' ELSE 'TMI' END AS imp_marker,
                   {", ".join(map(imputed_value_sql, q.VALUE_COLUMNS))}
            FROM drawn
            LEFT JOIN (SELECT formtype, imp_class, map_from_entries(list((variable, trimmed_mean))) AS means
                       FROM class_means GROUP BY ALL) USING (formtype, imp_class)
            LEFT JOIN (SELECT imp_class, {share_exprs} FROM donors WHERE {_LONG} AND NOT trimmed GROUP BY imp_class)
                USING (imp_class)
            WHERE {IS_BAD_STATUS} AND {is_eligible} AND reference NOT IN (SELECT reference FROM carried)""",
        "overlaid": f"""
            SELECT d.* REPLACE (coalesce(a.imp_marker, d.imp_marker) AS imp_marker,
                                CASE WHEN a.imp_marker = 'TMI' THEN 'Yes' ELSE q604 END AS q604,
                                {each(q.VALUE_COLUMNS, "coalesce(a.{c}, d.{c}) AS {c}")})
            FROM drawn d LEFT JOIN averaged a ON a.reference = d.reference AND a.instance = d.instance
            WHERE d.reference NOT IN (SELECT reference FROM carried)""",
    }


def _short_form_expansion_ctes() -> CteMap:
    is_standard_class = f"{_HAS_VALID_CLASS} AND NOT contains(imp_class, '_817')"
    ctes = {
        "short_returns": f"FROM overlaid WHERE {_SHORT} AND imp_marker IN ('R', 'TMI') AND {is_standard_class}"
    }
    for master, components in q.BREAKDOWNS.items():
        ratio_exprs = each(
            components,
            f"CASE WHEN sum({master}) > 0 THEN sum(coalesce({{c}}, 0)) / sum({master}) ELSE 0 END AS {{c}}",
        )
        ctes[
            f"{master}_pool"
        ] = f"""
            FROM drawn ANTI JOIN (FROM donors WHERE trimmed AND variable = '{"q305" if master == "q305" else "q211"}')
            USING (reference, instance) WHERE {IS_CLEAR_STATUS} AND {_LONG} AND {is_standard_class}"""
        ctes[
            f"{master}_parts"
        ] = f"""
            SELECT reference, instance, {each(components, f"r.{master} * coalesce(own.{{c}}, wider.{{c}}, 0) AS {{c}}")}
            FROM short_returns r
            LEFT JOIN (SELECT imp_class, {ratio_exprs} FROM {master}_pool GROUP BY imp_class
                       HAVING count(*) FILTER ({master} > 0) > 3) own USING (imp_class)
            LEFT JOIN (SELECT q200, {ratio_exprs} FROM {master}_pool GROUP BY q200) wider USING (q200)"""
    ctes["expanded"] = f"""
        FROM (SELECT reference, instance, imp_class, {each(q.MASTER_COLUMNS)} FROM short_returns)
        {each(q.MASTER_COLUMNS, "JOIN {c}_parts USING (reference, instance)", " ")}"""
    return ctes


def _imputed(business: bool) -> CteMap:
    male_total, female_total = (
        each(q.BREAKDOWNS["headcount_total"][offset::2], between=" + ")
        for offset in (0, 1)
    )
    return {
        **_preparation_ctes(business),
        **(_CIVIL_DEFENCE_DRAW_CTES if business else {"drawn": "FROM prepared"}),
        **_ratio_imputation_ctes(business),
        **_trimmed_mean_ctes(),
        **_short_form_expansion_ctes(),
        "combined": f"""
            SELECT o.* REPLACE ({each(q.MASTER_BY_COMPONENT, "coalesce(e.{c}, o.{c}) AS {c}")}),
                   e.reference IS NOT NULL AS is_expanded
            FROM overlaid o LEFT JOIN expanded e ON e.reference = o.reference AND e.instance = o.instance
            UNION ALL BY NAME FROM grown""",
        "imputed": f"""
            SELECT {_CODE_COLUMNS}, formtype, {VALUES} FROM (SELECT * REPLACE (
                CASE WHEN {_LONG} THEN emp_researcher + emp_technician + emp_other ELSE emp_total END AS emp_total,
                CASE WHEN {_LONG} OR is_expanded THEN {male_total} ELSE headcount_tot_m END AS headcount_tot_m,
                CASE WHEN {_LONG} OR is_expanded THEN {female_total} ELSE headcount_tot_f END AS headcount_tot_f,
                CASE WHEN {_LONG} THEN ({male_total}) + ({female_total}) ELSE headcount_total END AS headcount_total
            ) FROM combined)""",
    }


BUSINESS_IMPUTED = _imputed(business=True)
NONPROFIT_IMPUTED = _imputed(business=False)

IMPUTATION_INPUT = build_query(
    BUSINESS_IMPUTED,
    f"SELECT {_CODE_COLUMNS.replace('q602, ', '')}, {VALUES}, manual_trim FROM prepared",
)
CIVIL_DEFENCE_DRAW = build_query(
    BUSINESS_IMPUTED,
    "SELECT reference, instance, tier, civil_share, new_q200 AS q200, new_class AS imp_class FROM draws",
)
CARRY_FORWARD = build_query(
    BUSINESS_IMPUTED, f"SELECT {_CODE_COLUMNS}, {VALUES} FROM carried"
)
GROWTH_RATIOS = build_query(BUSINESS_IMPUTED, "FROM growth")
GROWTH_LINKS = build_query(BUSINESS_IMPUTED, "FROM links")
GROWTH_RATIO_AUDIT = build_query(
    BUSINESS_IMPUTED,
    """SELECT formtype, reference, imp_class, variable, current_value, previous_value, ratio,
              ratio IS NOT NULL AND kept IS NULL AS trimmed, kept_count, link
       FROM ranked_growth JOIN links USING (formtype, imp_class, variable)""",
)
RATIO_IMPUTATION = build_query(
    BUSINESS_IMPUTED, f"SELECT {_CODE_COLUMNS}, {VALUES} FROM grown"
)
DONOR_TRIMMING = build_query(
    BUSINESS_IMPUTED,
    "SELECT reference, instance, variable, formtype, imp_class, value, value_rank, trimmed FROM donors",
)
_AUDIT_TARGET_COLUMNS = [c for c in q.VALUE_COLUMNS if c in _TARGET_COLUMNS]
TRIMMING_AUDIT = build_query(
    BUSINESS_IMPUTED,
    f"""SELECT i.reference, i.instance,
               CASE WHEN d.reference IS NOT NULL THEN 'donor' WHEN i.imp_marker IN ('CF', 'MoR', 'TMI') THEN 'imputed'
                    WHEN p.manual_trim THEN 'manual' END AS role,
               h.formtype, h.status, h.selectiontype, h.cellnumber, i.q200, i.pg_alpha, i.imp_class, i.imp_marker,
               {each(_AUDIT_TARGET_COLUMNS, "CASE WHEN i.imp_marker NOT IN ('CF', 'MoR') THEN p.{c} END AS {c}")},
               {each(_AUDIT_TARGET_COLUMNS, "i.{c} AS {c}_imputed")},
               {each(_AUDIT_TARGET_COLUMNS, "coalesce(list_contains(cut, '{c}'), false) AS {c}_trim")},
               role = 'manual' AS manual_trim
        FROM imputed i JOIN heads h USING (reference) LEFT JOIN prepared p ON {null_safe_join_condition("i", "p")}
        LEFT JOIN (SELECT reference, instance, list(variable) FILTER (trimmed) AS cut FROM donors GROUP BY ALL) d
            ON {null_safe_join_condition("i", "d")}
        WHERE role IS NOT NULL""",
)
TRIMMED_CLASS_MEANS = build_query(BUSINESS_IMPUTED, "FROM class_means")
TRIMMED_MEAN_IMPUTATION = build_query(BUSINESS_IMPUTED, "FROM averaged")
SHORT_FORM_EXPANSION = build_query(
    BUSINESS_IMPUTED,
    f"SELECT reference, instance, imp_class, {each(c for c in q.VALUE_COLUMNS if '_tot_' not in c)} FROM expanded",
)
IMPUTE_BUSINESS = build_query(
    BUSINESS_IMPUTED, f"SELECT {_CODE_COLUMNS}, {VALUES} FROM imputed"
)
IMPUTE_NONPROFIT = build_query(
    NONPROFIT_IMPUTED, f"SELECT {_CODE_COLUMNS}, {VALUES} FROM imputed"
)
IMPUTED_IDENTITY_VIOLATIONS = build_query(
    BUSINESS_IMPUTED,
    identity_violations_sql(
        "(FROM imputed WHERE imp_marker IN ('CF', 'MoR', 'TMI'))", q.MONEY_IDENTITIES
    ),
)
UNUSABLE_ROWS = build_query(
    BUSINESS_IMPUTED,
    f"""SELECT reference, i.instance, i.formtype, status, selectiontype, cellnumber, imp_class, imp_marker, i.q211
        FROM imputed i JOIN heads USING (reference) WHERE NOT {HAS_USABLE_MARKER}""",
)

REDUCED_VALUE_COLUMNS = tuple(c for c in q.VALUE_COLUMNS if not "q242" <= c <= "q250")


def _backdata_sql(relation: str) -> str:
    return f"""
        SELECT reference, i.instance, period, h.status, CAST(i.formtype AS BIGINT) AS formtype, h.cellnumber, i.q200,
               pg_alpha AS q201, pg_numeric, i.q601, i.q602, i.q604, {each(REDUCED_VALUE_COLUMNS, "i.{c}")},
               imp_class, imp_marker
        FROM {relation} i JOIN heads h USING (reference) WHERE {HAS_USABLE_MARKER}"""


NEXT_PERIOD_BACKDATA = build_query(BUSINESS_IMPUTED, _backdata_sql("imputed"))
RETURNS_AS_BACKDATA = build_query(BUSINESS_IMPUTED, _backdata_sql("prepared"))
