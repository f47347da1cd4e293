"""Detect changes between two versions of the responses and apply those that analysts accept."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit

from grossup import questionnaire as q
from grossup.functions.codes import ROW_SPEND, SURVEY_TYPE
from grossup.functions.measures import coalesce_zero, total
from grossup.functions.predicates import CLEAR_STATUS, DETAIL, NO_ACTIVITY, UNIT_LEVEL
from grossup.functions.sql import (
    true_condition_names,
    first_true_name,
    is_in,
    literal,
    quoted,
)
from grossup.functions.text import standard_postcode
from grossup.operators.frames import (
    aggregate,
    held,
    join_null_safe,
    pair_versions,
    union_all,
    with_columns,
)
from grossup.operators.open_questions import differing_questions
from grossup.operators.units import join_summary, join_units, summarise_units
from grossup.questionnaire import OTHER_ANSWERS, ROW_KEY, UNIT_KEY
from grossup.sources.scratch import materialise

REVIEW_FILES = ("amendments", "additions", "deletions")
COMPARED_CODES = ("q200", "q201", "q601", "q604", "status")
AMENDMENT_TOLERANCE = 1e-5
OUTCOMES = ("old_only", "new_only", "different", "same")

# Unit-level answers that are set to 0 when a unit is amended to report no research activity.
ACTIVITY_QUESTIONS = q.STAFF_QUESTIONS + q.SHORT_FORM_QUESTIONS + q.SHORT_FORM_TOTALS


def detect_changes(
    old: DataFrame,
    new: DataFrame,
    numeric_cols: Sequence[str] = q.NUMERIC_COLUMNS,
    code_cols: Sequence[str] = COMPARED_CODES,
    tolerance: float = AMENDMENT_TOLERANCE,
) -> DataFrame:
    """Return one full row per added, deleted or amended key, taken from ``old`` for deletions and ``new`` otherwise.

    Comparisons are null-safe. An amendment lists its ``changed_columns`` and has a ``_diff``
    for each compared column: new minus old for numeric columns, and the new value for a changed code.
    If ``new`` includes undeclared answers, changes to their text are also listed, but without a ``_diff``.
    """
    other_answer_cols = held(new, [OTHER_ANSWERS])
    value_cols = q.UNIT_COLUMNS + q.ANSWER_COLUMNS + other_answer_cols
    old, new = (
        df.withColumn("q601", expr(standard_postcode("q601"))) for df in (old, new)
    )
    change_conditions = {name: f"NOT old.{name} <=> new.{name}" for name in code_cols}
    diff_exprs = {
        name: f"if({change_conditions[name]}, new.{name}, NULL)" for name in code_cols
    }
    for name in numeric_cols:
        diff_exprs[name] = f"new.{name} - old.{name}"
        change_conditions[name] = (
            f"coalesce(abs({diff_exprs[name]}) > {literal(tolerance)}, NOT old.{name} <=> new.{name})"
        )

    changed_cols_expr = true_condition_names(change_conditions)
    if other_answer_cols:
        changed_cols_expr = f"sort_array({changed_cols_expr} || {differing_questions(f'old.{OTHER_ANSWERS}', f'new.{OTHER_ANSWERS}')})"
        old = (
            old
            if held(old, other_answer_cols)
            else old.withColumn(OTHER_ANSWERS, lit(None).cast(q.OTHER_ANSWERS_TYPE))
        )

    change_type = first_true_name(
        {"addition": "old IS NULL", "deletion": "new IS NULL", "amendment": "true"}
    )
    is_amendment = "change_type = 'amendment'"
    changed_df = (
        pair_versions(old, new, ROW_KEY, value_cols)
        .withColumn("change_type", expr(change_type))
        .selectExpr(
            "*",
            f"if({is_amendment}, {changed_cols_expr}, NULL) AS changed_columns",
            "coalesce(new, old) AS latest",
        )
        .filter("NOT array_size(changed_columns) <=> 0")
    )
    return changed_df.selectExpr(
        *ROW_KEY,
        "latest.*",
        *(
            f"if({is_amendment}, {diff_exprs[column]}, NULL) AS {column}_diff"
            for column in sorted(diff_exprs)
        ),
        "changed_columns",
        "change_type",
    )


def assign_review_files(changes: DataFrame) -> DataFrame:
    """Assign each change to a review file. All changes for an amended unit go to the amendments file."""
    unit_flags = summarise_units(
        changes, unit_amended="bool_or(change_type = 'amendment')"
    )
    return with_columns(
        join_summary(changes, unit_flags),
        accept_changes="false",
        survey_type=SURVEY_TYPE,
        review_file="if(unit_amended, 'amendments', concat(change_type, 's'))",
    ).drop("unit_amended")


class ReviewOutcome(NamedTuple):
    """The updated responses, the conflicting keys that blocked the additions, and a single row of change counts."""

    rows: DataFrame
    blocking_keys: DataFrame
    counts: DataFrame


def apply_review(frozen: DataFrame, edits: DataFrame) -> ReviewOutcome:
    """Apply the accepted amendments, additions and deletions, in that order.

    The three files are applied to a narrow ledger that tracks the current ``source`` of the row
    for each key of an edited unit, so the wide rows only need to be joined once.
    Undeclared answers are taken from the review files if they have that column, and are otherwise preserved by key.
    """
    amended_ledger = materialise(
        _apply_amendments(_build_ledger(frozen, edits)), "ledger"
    )
    blocking_keys = amended_ledger.filter(
        "additions IS NOT NULL AND source IS NOT NULL"
    ).select(*ROW_KEY)
    ledger = _apply_deletions(
        _apply_additions(amended_ledger) if blocking_keys.isEmpty() else amended_ledger,
        "deletions",
    )

    superseded_keys = ledger.filter(
        "frozen IS NOT NULL AND NOT source <=> 'frozen'"
    ).select(*ROW_KEY)
    applied_lines = ledger.filter("source <> 'frozen'").selectExpr(
        "if(source = 'additions', additions.line_no, amendments.line_no) AS line_no"
    )
    is_amended_to_inactive = (
        f"edit_file = 'amendments' AND {UNIT_LEVEL} AND {NO_ACTIVITY}"
    )
    edited_df = with_columns(
        edits.join(applied_lines, "line_no", "semi"),
        {
            name: f"if({is_amended_to_inactive}, 0D, {name})"
            for name in ACTIVITY_QUESTIONS
        },
    )
    unchanged_df = join_null_safe(frozen, superseded_keys, ROW_KEY, "anti")
    counts = aggregate(
        ledger,
        [],
        amended="count_if(frozen IS NOT NULL AND source <> 'frozen')",
        added="count_if(frozen IS NULL AND source IS NOT NULL)",
        removed="count_if(frozen IS NOT NULL AND source IS NULL)",
    )
    if OTHER_ANSWERS in frozen.columns and OTHER_ANSWERS not in edits.columns:
        edited_df = join_null_safe(
            edited_df, frozen.select(*ROW_KEY, OTHER_ANSWERS), ROW_KEY, "left"
        )
    unchanged_df, edited_df = (
        df.selectExpr(*q.RESPONSE_COLUMNS, *held(df, [OTHER_ANSWERS]))
        for df in (unchanged_df, edited_df)
    )
    return ReviewOutcome(
        unchanged_df.unionByName(edited_df, allowMissingColumns=True),
        blocking_keys,
        counts,
    )


def _build_ledger(frozen: DataFrame, edits: DataFrame) -> DataFrame:
    """Build a ledger with one row per key of each edited unit.

    The structs ``frozen``, ``amendments``, ``additions`` and ``deletions`` describe the key's frozen row or first
    line in each review file, and are null where the key is absent. The flags record what was accepted for the unit.
    """
    line_struct = (
        "struct(line_no, status, accept_changes <=> true AS accepted, "
        "edit_file = 'deletions' OR change_type <=> 'deletion' AS deletes, "
        f"{UNIT_LEVEL} AND {NO_ACTIVITY} AS closes)"
    )
    first_line_exprs = {
        file: f"min_by({line_struct}, if(edit_file = '{file}', line_no, NULL))"
        for file in REVIEW_FILES
    }
    first_lines = aggregate(edits, ROW_KEY, first_line_exprs)
    flag_conditions = {"unit_closes": "amendments.closes AND NOT amendments.deletes"}
    for file in REVIEW_FILES:
        flag_conditions[f"{file}_accepted"] = f"{file}.accepted"
        flag_conditions[f"{file}_cascade"] = (
            f"{file}.accepted AND {file}.deletes AND {UNIT_LEVEL}"
        )
    unit_flags = aggregate(
        first_lines,
        [UNIT_KEY],
        {
            name: f"count_if({condition}) > 0"
            for name, condition in flag_conditions.items()
        },
    )

    all_keys = join_null_safe(
        frozen.selectExpr(*ROW_KEY, "struct(status) AS frozen"),
        first_lines,
        ROW_KEY,
        "full",
    )
    ledger = join_units(
        all_keys,
        unit_flags,
        "inner",
        extent=frozen.select(*ROW_KEY).union(edits.select(*ROW_KEY)),
    )
    return with_columns(ledger, source="if(frozen IS NULL, NULL, 'frozen')")


def _apply_deletions(ledger: DataFrame, review_file: str) -> DataFrame:
    """Apply deletions that are accepted directly or cascade from an accepted deletion of the unit's instance 0."""
    return with_columns(
        ledger,
        source=f"if({review_file}.deletes AND ({review_file}.accepted OR {review_file}_cascade), NULL, source)",
    )


def _apply_amendments(ledger: DataFrame) -> DataFrame:
    """Apply a unit's amendments if any is accepted. Amending it to no research activity removes its detail rows."""
    source_expr = f"""CASE WHEN amendments_accepted AND unit_closes AND {DETAIL} THEN NULL
                      WHEN amendments_accepted AND NOT amendments.deletes THEN 'amendments'
                      ELSE source END"""
    return with_columns(_apply_deletions(ledger, "amendments"), source=source_expr)


def _apply_additions(ledger: DataFrame) -> DataFrame:
    """Apply a unit's additions if any is accepted, replacing its placeholder rows."""
    is_placeholder = is_in(
        "if(source = 'frozen', frozen.status, amendments.status)",
        q.PLACEHOLDER_STATUSES,
    )
    source_expr = f"""CASE WHEN additions_accepted AND additions IS NOT NULL THEN 'additions'
                      WHEN additions_accepted AND {is_placeholder} THEN NULL
                      ELSE source END"""
    return with_columns(ledger, source=source_expr)


def compare_sums(
    old: DataFrame,
    new: DataFrame,
    keys: Sequence[str],
    value_col: str,
    tolerance: float,
) -> DataFrame:
    """For each key on either side, return both sides' row counts and sums of ``value_col``, and the ``outcome``.

    The sides are unioned and aggregated rather than joined, so duplicate keys cause no fan-out.
    """
    keys, sum_cols = [quoted(key) for key in keys], {
        side: f"{value_col}_{side}" for side in ("old", "new")
    }
    value_expr = coalesce_zero(f"double({quoted(value_col)})")
    combined_df = union_all(
        old.selectExpr(*keys, f"{value_expr} AS old_value"),
        new.selectExpr(*keys, f"{value_expr} AS new_value"),
    )
    comparison_df = aggregate(
        combined_df,
        keys,
        {f"rows_{side}": f"count({side}_value)" for side in sum_cols},
        **{name: f"sum({side}_value)" for side, name in sum_cols.items()},
    )
    exceeds_tolerance = f"abs({quoted(sum_cols['new'])} - {quoted(sum_cols['old'])}) > {literal(tolerance)}"
    conditions = ("rows_new = 0", "rows_old = 0", exceeds_tolerance, "true")
    return with_columns(
        comparison_df, outcome=first_true_name(dict(zip(OUTCOMES, conditions)))
    )


def compute_spend_revisions(old: DataFrame, new: DataFrame) -> DataFrame:
    """Break down each cell's change in clear-status spend between versions into entering, leaving and revised units."""
    old_spend = old.filter(CLEAR_STATUS).selectExpr(
        "cellnumber", UNIT_KEY, f"{coalesce_zero(ROW_SPEND)} AS old"
    )
    new_spend = new.filter(CLEAR_STATUS).selectExpr(
        "cellnumber", UNIT_KEY, f"{coalesce_zero(ROW_SPEND)} AS new"
    )
    unit_spend = aggregate(
        union_all(old_spend, new_spend),
        ["cellnumber", UNIT_KEY],
        old="sum(old)",
        new="sum(new)",
    )
    return aggregate(
        unit_spend,
        ["cellnumber"],
        old_units="count(old)",
        new_units="count(new)",
        old_spend=total("old"),
        new_spend=total("new"),
        entered_spend=total("new", where="old IS NULL"),
        left_spend=total("old", where="new IS NULL"),
        revised_spend=total("new - old"),
    )
