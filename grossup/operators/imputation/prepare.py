"""Prepare long- and short-form responses for imputation and assign their imputation classes."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from grossup import questionnaire as q
from grossup.functions import predicates as is_
from grossup.functions.codes import BUSINESS_CLASS, NONPROFIT_CLASS
from grossup.functions.measures import (
    civil_or_defence,
    headcount_share,
    round_staff,
    total,
)
from grossup.functions.sql import all_of, array_of, first_true_name
from grossup.functions.text import standard_postcode
from grossup.operators.frames import aggregate, held, project, with_columns
from grossup.operators.lookups import add_product_group
from grossup.operators.units import (
    first_answer,
    head_row_struct,
    join_summary,
    summarise_units,
)
from grossup.questionnaire import ROW_KEY, UNIT_KEY
from grossup.sources.scratch import materialise
from grossup.sources.sizes import (
    broadcast_if_small,
    repartition_if_small,
    is_small,
    materialize_subset,
)

# Unit-level columns copied from the head row to every row of the unit.
HEAD_COLUMNS = tuple(
    "period status formtype selectiontype cellnumber rusic employees referencepostcode".split()
)
LINE_COLUMNS = (
    "q200",
    "pg_alpha",
    "pg_numeric",
    "q601",
    "q602",
    "q604",
    "imp_class",
    "imp_marker",
)

# Key and descriptive (non-value) columns of a prepared row.
DESCRIPTION = (*ROW_KEY, *HEAD_COLUMNS, *LINE_COLUMNS)

PRODUCT_GROUP = ("pg_numeric", "pg_alpha")
CONSTRUCTION_FLAGS = ("is_constructed", "force_imputation")
MARKER = first_true_name(
    {
        "constructed": "is_constructed AND NOT force_imputation",
        "R": is_.CLEAR_STATUS,
        "no_imputation": "true",
    }
)

# Aggregate expression: an array of the unit's first answer to each staff question.
FIRST_STAFF_ANSWERS = array_of(map(first_answer, q.STAFF_QUESTIONS))

# Maps each master column to its (civil, defence) short-form source questions.
SHORT_FORM_SOURCES = {
    "q211": ("q701", "q702"),
    "q305": ("q703", "q704"),
    "emp_total": ("q706", "q707"),
}


def with_construction_flags(responses: DataFrame) -> DataFrame:
    """Add any missing construction flags as false, for responses that skipped the construction step."""
    missing_flags = [
        flag for flag in CONSTRUCTION_FLAGS if flag not in responses.columns
    ]
    return (
        with_columns(responses, dict.fromkeys(missing_flags, "false"))
        if missing_flags
        else responses
    )


def select_long_forms(responses: DataFrame) -> DataFrame:
    """Return the rows of units whose head row is a long form, joined with unit-level aggregates.

    Unit-level columns are overwritten with the head row's values. ``is_head`` flags the head row,
    and the ``unit_`` columns hold the unit's first answers and salary totals.
    """
    head_cols = (*HEAD_COLUMNS, "legalstatus", "region")
    responses = with_construction_flags(responses)
    unit_summary_df = summarise_units(
        responses,
        head=head_row_struct(["instance", *head_cols]),
        unit_q604=first_answer("q604"),
        unit_staff=FIRST_STAFF_ANSWERS,
        unit_salaries=total("q202"),
        unit_civil_salaries=total("q202", where="q200 = 'C'"),
        unit_defence_salaries=total("q202", where="q200 = 'D'"),
        unit_constructed="bool_or(is_constructed)",
    )
    return with_columns(
        join_summary(
            repartition_if_small(responses),
            unit_summary_df.filter(f"head.formtype = '{q.LONG_FORM}'"),
        ),
        {name: f"head.{name}" for name in head_cols},
        is_head="instance <=> head.instance",
        source_instance="instance",
        q604="unit_q604",
        like_salaries=civil_or_defence("unit_civil_salaries", "unit_defence_salaries"),
    )


def apportion_staff(rows: DataFrame) -> DataFrame:
    """Apportion unit-level staff numbers across the rows from ``select_long_forms`` in proportion to salaries.

    Full-time equivalents are apportioned separately for civil and defence, headcounts across the whole unit.
    """

    def staff_answer_expr(question: str) -> str:
        return f"unit_staff[{q.STAFF_QUESTIONS.index(question)}]"

    def apportion_expr(
        staff: str, total_salaries: str, zero_salary_default: str
    ) -> str:
        amount = round_staff(f"({staff} * q202) / {total_salaries}")
        return f"CASE WHEN {total_salaries} > 0 THEN {amount} WHEN {total_salaries} = 0 THEN {zero_salary_default} END"

    staff_exprs = {}
    for column, civil, defence in zip(
        q.FTE_COLUMNS, q.CIVIL_FTE_QUESTIONS, q.DEFENCE_FTE_QUESTIONS
    ):
        staff_exprs[column] = apportion_expr(
            civil_or_defence(staff_answer_expr(civil), staff_answer_expr(defence)),
            "like_salaries",
            "0D",
        )
    for column, question in zip(q.HEADCOUNT_COLUMNS, q.HEADCOUNT_QUESTIONS):
        staff_exprs[column] = apportion_expr(
            staff_answer_expr(question),
            "unit_salaries",
            "if(source_instance = 0, NULL, 0D)",
        )
    return with_columns(
        with_columns(rows, staff_exprs),
        headcount_total="headcount_tot_m + headcount_tot_f",
    )


def repair_no_activity(rows: DataFrame) -> DataFrame:
    """Ensure that long forms which are unreturned or report no research have exactly one detail row.

    Expects the output of ``select_long_forms``. The placeholder row is later imputed or counted as
    zero. Detail rows that contradict a 'No' answer are dropped.
    """
    instances_expr = f"""CASE WHEN {is_.UNRETURNED} AND NOT unit_constructed THEN if(is_head, array(1L), NULL)
                         WHEN {is_.NO_ACTIVITY} THEN if(instance = 0, array(0L, 1L), NULL)
                         ELSE array(instance) END"""
    return with_columns(rows, instance=f"explode({instances_expr})")


def find_no_activity_contradictions(responses: DataFrame) -> DataFrame:
    """Return all original rows of long forms that report no research but have detail rows."""
    units_df = summarise_units(
        responses,
        head=head_row_struct(["formtype"]),
        answer=first_answer("q604"),
        has_detail=f"bool_or({is_.DETAIL})",
    )
    contradictions_df = units_df.filter(
        f"head.formtype = '{q.LONG_FORM}' AND answer = 'No' AND has_detail"
    )
    return join_summary(
        responses, materialize_subset(contradictions_df, "contradicted"), "semi"
    )


def fill_zeros(rows: DataFrame, columns: Sequence[str], where: str) -> DataFrame:
    """Fill nulls in ``columns`` with 0 on rows that match ``where``."""
    return with_columns(
        rows, {name: f"coalesce({name}, if({where}, 0D, NULL))" for name in columns}
    )


def split_short_forms(heads: DataFrame) -> DataFrame:
    """Explode each short-form head row into instance 0, civil and defence rows, populating only the master columns."""
    short_forms_df = fill_zeros(
        heads.filter(is_.SHORT), q.SHORT_FORM_QUESTIONS, is_.CLEAR_STATUS
    ).drop("instance", "q200")
    exploded_df = short_forms_df.selectExpr(
        "*", "explode(map(0L, NULL, 1L, 'C', 2L, 'D')) AS (instance, q200)"
    )
    return with_columns(
        exploded_df,
        {
            master: civil_or_defence(*sources)
            for master, sources in SHORT_FORM_SOURCES.items()
        },
        headcount_total=civil_or_defence(
            *map(headcount_share, SHORT_FORM_SOURCES["emp_total"])
        ),
    )


def remove_defence(
    rows: DataFrame, values: Sequence[str] = q.VALUE_COLUMNS
) -> DataFrame:
    """Restrict non-profit data to civil work. Drop defence rows, or null their ``values`` if they have a site postcode."""
    null_defence_exprs = {name: f"if(q200 = 'D', NULL, {name})" for name in values}
    q200 = f"CASE WHEN q200 IS NULL AND {is_.DETAIL} THEN 'C' WHEN q200 <> 'D' THEN q200 END"
    return with_columns(
        rows.filter("NOT q200 <=> 'D' OR q601 IS NOT NULL"),
        null_defence_exprs,
        q200=q200,
    )


def mark_manual_trims(rows: DataFrame, trims: DataFrame | None) -> DataFrame:
    """Add ``manual_trim`` from the first trim file record for each key. A null instance in the file defaults to 1."""
    if trims is None:
        return with_columns(rows, manual_trim="false")
    decisions_df = aggregate(
        trims.fillna({"instance": 1}),
        ROW_KEY,
        manual_trim="min_by(manual_trim, line_no)",
    )
    joined_df = rows.join(
        broadcast_if_small(decisions_df.filter("manual_trim")), list(ROW_KEY), "left"
    )
    return with_columns(joined_df, manual_trim="manual_trim IS NOT NULL")


def _with_product_group(rows: DataFrame, code_lookups: DataFrame) -> DataFrame:
    """Add the product group columns unless the mapping step has already added them."""
    return rows if held(rows, PRODUCT_GROUP) else add_product_group(rows, code_lookups)


def _filter_long_form_candidates(responses: DataFrame) -> DataFrame:
    """Pre-filter to all rows of units that have a long-form row. The result may include other units.

    Most units have no long-form row, so this avoids shuffling them.
    """
    if is_small(responses):
        return responses
    units_df = aggregate(
        responses,
        [UNIT_KEY],
        is_mixed=f"bool_or({is_.LONG}) AND bool_or(NOT {is_.LONG})",
    )
    if not is_small(
        mixed_units_df := materialise(units_df.filter("is_mixed"), "mixed_units")
    ):
        return responses
    return (
        responses.join(broadcast(mixed_units_df), UNIT_KEY, "left")
        .filter(f"{is_.LONG} OR is_mixed")
        .drop("is_mixed")
    )


def prepare_long_forms(
    responses: DataFrame,
    code_lookups: DataFrame,
    trims: DataFrame | None,
    survey_type: str = q.BUSINESS,
    values: Sequence[str] = q.VALUE_COLUMNS,
) -> DataFrame:
    """Return one survey's long-form rows with an imputation class, a marker and the columns in ``values``.

    Businesses are classified by civil or defence and product group. Non-profits are treated as civil and
    classified by area. Monetary columns are packed into one array to keep rows narrow during the joins.
    """
    required_cols = [
        *ROW_KEY,
        *q.UNIT_COLUMNS,
        *q.question_columns(200, 201, 202, 211, 601, 602, 604),
        *q.STAFF_QUESTIONS,
    ]
    money_cols = [name for name in q.MONEY_COLUMNS if name in values]
    packed_df = project(
        with_construction_flags(_filter_long_form_candidates(responses)),
        [*required_cols, *held(responses, PRODUCT_GROUP), *CONSTRUCTION_FLAGS, "money"],
        q601=standard_postcode("q601"),
        money=array_of(money_cols),
    )
    long_forms_df = select_long_forms(
        _with_product_group(packed_df, code_lookups)
    ).filter(is_.POPULATIONS[survey_type])
    lines_df = apportion_staff(
        mark_manual_trims(repair_no_activity(long_forms_df), trims)
    )
    if survey_type == q.NONPROFIT:
        lines_df = remove_defence(lines_df, ["money", "q211", *q.STAFF_COLUMNS])

    is_answered = all_of(is_.CLEAR_STATUS, is_.DETAIL, f"NOT {is_.POSTCODE_ONLY}")
    return project(
        with_columns(lines_df, empty_box=f"if({is_answered}, 0D, NULL)"),
        [
            *DESCRIPTION,
            "manual_trim",
            *(name for name in q.VALUE_COLUMNS if name in values),
        ],
        imp_class=BUSINESS_CLASS if survey_type == q.BUSINESS else NONPROFIT_CLASS,
        imp_marker=MARKER,
        **{
            name: f"coalesce(money[{index}], empty_box)"
            for index, name in enumerate(money_cols)
        },
        **{name: f"coalesce({name}, empty_box)" for name in q.STAFF_COLUMNS},
    )


def prepare_short_forms(
    heads: DataFrame, code_lookups: DataFrame, trims: DataFrame | None
) -> DataFrame:
    """Convert business short-form head rows to the prepared long-form schema, with only the master value columns."""
    marked_df = with_columns(
        with_construction_flags(heads),
        q601=standard_postcode("q601"),
        imp_marker=MARKER,
    )
    lines_df = mark_manual_trims(
        split_short_forms(_with_product_group(marked_df, code_lookups)), trims
    )
    return project(
        lines_df,
        [*DESCRIPTION, "manual_trim", *q.MASTER_COLUMNS],
        imp_class=BUSINESS_CLASS,
    )
