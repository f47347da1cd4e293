"""Shared pieces of the ``*_sql`` modules, which state in DuckDB's SQL what the jobs beside them return.

The statements are written for clarity on one machine, with the windows and nested loops that
the jobs avoid, and share nothing with them but the column lists. The tests compare the two.
"""

from collections.abc import Iterable

from grossup import questionnaire as q

CteMap = dict[str, str]


def build_query(steps: CteMap, result: str) -> str:
    """``result`` after the named steps that it builds on."""
    return (
        "WITH "
        + ",\n".join(f"{name} AS MATERIALIZED ({sql})" for name, sql in steps.items())
        + f"\n{result}"
    )


def each(columns: Iterable[str], template: str = "{c}", between: str = ", ") -> str:
    """``template`` once for each column, which ``{c}`` stands for."""
    return between.join(template.replace("{c}", column) for column in columns)


def added(columns: Iterable[str]) -> str:
    return f"({each(columns, 'coalesce({c}, 0)', ' + ')})"


def null_safe_join_condition(
    left: str, right: str, keys: Iterable[str] = q.ROW_KEY
) -> str:
    return each(keys, f"{left}.{{c}} IS NOT DISTINCT FROM {right}.{{c}}", " AND ")


def blank(text: str) -> str:
    return f"(coalesce(replace({text}, ' ', ''), '') = '')"


def number(text: str) -> str:
    decimal = (
        rf"regexp_full_match({text}, ' *[-+]?(\d+(\.\d*)?|\.\d+)([eE][-+]?\d+)? *')"
    )
    return f"CASE WHEN {decimal} AND isfinite(try_cast({text} AS DOUBLE)) THEN try_cast({text} AS DOUBLE) END"


def integer(text: str) -> str:
    return (
        f"CASE WHEN {number(text)} % 1 = 0 THEN try_cast({number(text)} AS BIGINT) END"
    )


def flag(text: str) -> str:
    return f"CASE lower(trim({text}, ' ')) WHEN 'true' THEN true WHEN 'false' THEN false END"


def postcode(text: str) -> str:
    code = f"replace(upper({text}), ' ', '')"
    return f"""CASE WHEN length({code}) BETWEEN 5 AND 7
                    THEN left({code}, -3) || repeat(' ', 8 - length({code})) || right({code}, 3)
                    WHEN length({code}) < 5 THEN rpad({code}, 8, ' ') END"""


def lookup(mapper: str, code: str) -> str:
    return f"(SELECT min(to_code) FROM code_lookups WHERE mapper = '{mapper}' AND from_code = CAST({code} AS VARCHAR))"


def round_half_even_sql(value: str) -> str:
    """The nearest whole number, ties to even."""
    return f"CASE WHEN abs(({value}) % 1) = 0.5 THEN 2 * round(({value}) / 2) ELSE round({value}) END"


def round_four_decimals_sql(value: str) -> str:
    return f"({round_half_even_sql(f'({value}) * 10000')} / 10000)"


def matching_names_sql(conditions: dict[str, str]) -> str:
    names = ", ".join(
        f"CASE WHEN {condition} THEN '{name}' END"
        for name, condition in conditions.items()
    )
    return f"list_sort(list_distinct([{names}]))"


def identity_violations_sql(
    rows: str, identities: Iterable[q.Identity] = q.IDENTITIES
) -> str:
    return " UNION ALL ".join(
        f"""SELECT reference, instance, '{name}' AS rule, {added(addends)} - {total} AS difference
            FROM {rows} WHERE abs(difference) > 0.5"""
        for name, addends, total in identities
    )


IS_CLEAR_STATUS = "status IN ('Clear', 'Clear - overridden')"
IS_BAD_STATUS = "status IN ('Form sent out', 'Check needed')"
IS_BUSINESS = "legalstatus IS DISTINCT FROM '7'"
SURVEY_TYPE_EXPR = "CASE WHEN legalstatus = '7' THEN 'nonprofit' ELSE 'business' END"
IS_SAMPLED_RETURN = f"{IS_BUSINESS} AND selectiontype = 'P' AND {IS_CLEAR_STATUS} AND instance = 0 AND cellnumber IS NOT NULL"
AREA_EXPR = f"""CASE WHEN region IN {q.SOUTH_EAST_REGIONS} THEN 'area_se'
                WHEN region IN {q.OTHER_GB_REGIONS} THEN 'area_oth' END"""
FORM_STATUS_EXPR = f"(MAP {q.FORM_STATUS_CODES})[statusencoded]"
SIZE_BAND_EXPR = """CASE WHEN employment >= 250 THEN 6 WHEN employment >= 100 THEN 5 WHEN employment >= 50 THEN 4
                    WHEN employment >= 20 THEN 3 WHEN employment >= 10 THEN 2 WHEN employment >= 0 THEN 1 END"""
VALUES = each(q.VALUE_COLUMNS)

HEADER_ROW_CTES: CteMap = {
    "heads": """SELECT * FROM frozen_responses
                QUALIFY row_number() OVER (PARTITION BY reference ORDER BY instance NULLS LAST) = 1"""
}
