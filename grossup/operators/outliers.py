"""Detect outliers: sampled returns that are too extreme to be representative of other firms."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from grossup import questionnaire as q
from grossup.functions import predicates as is_
from grossup.functions.measures import round_half_up
from grossup.functions.sql import first_true_name, literal
from grossup.functions.text import is_blank, read_flag
from grossup.operators.corrections import with_key_counts, flag_existing_keys
from grossup.operators.frames import aggregate, first_per_key, with_columns
from grossup.operators.ranking import rank_within_groups
from grossup.questionnaire import ROW_KEY, UNIT_KEY
from grossup.settings import Clips
from grossup.sources.sizes import broadcast_if_small, materialize_subset

QUESTION_FLAGS = {
    question: f"{question}_outlier" for question in q.SHORT_FORM_QUESTIONS
}


def unpivot_eligible_values(
    df: DataFrame,
    id_cols: Sequence[str],
    questions: Sequence[str] = q.SHORT_FORM_QUESTIONS,
) -> DataFrame:
    """Unpivot the positive answers of sampled, clear-status returns into ``variable`` and ``value`` columns."""
    return (
        df.filter(is_.SAMPLED_RETURN)
        .unpivot(list(id_cols), list(questions), "variable", "value")
        .filter("value > 0")
    )


def rank_returns(
    df: DataFrame, group_cols: Sequence[str] = ("cellnumber",)
) -> DataFrame:
    """Rank eligible values within each cell and question, adding ``value_rank`` and ``eligible_count``."""
    values_df = unpivot_eligible_values(df, [UNIT_KEY, "formtype", *group_cols])
    return rank_within_groups(
        values_df, [*group_cols, "variable"], ["value", UNIT_KEY], eligible_count="true"
    )


def is_clipped(clips: Clips) -> str:
    """Return a SQL predicate that is true for ranked values in the upper or lower clip fraction of their cell."""
    upper_count, lower_count = (
        round_half_up(f"eligible_count * {literal(float(clip))}")
        for clip in (clips.upper, clips.lower)
    )
    return (
        f"(value_rank > eligible_count - {upper_count} OR value_rank <= {lower_count})"
    )


def flag_outlier_units(units: DataFrame, ranked: DataFrame, clips: Clips) -> DataFrame:
    """Add an outlier flag per question, and ``auto_outlier`` for units clipped on any question."""
    clipped_df = aggregate(
        ranked.filter(is_clipped(clips)),
        [UNIT_KEY],
        {
            flag: f"bool_or(variable = '{question}')"
            for question, flag in QUESTION_FLAGS.items()
        },
        auto_outlier="bool_or(true)",
    )
    flagged_df = units.join(
        broadcast_if_small(materialize_subset(clipped_df, "clipped_units")),
        UNIT_KEY,
        "left",
    )
    return flagged_df.fillna(False, [*QUESTION_FLAGS.values(), "auto_outlier"])


def apply_outlier_overrides(
    flagged: DataFrame, overrides: DataFrame | None
) -> DataFrame:
    """Add ``outlier`` from each unit's first override record.

    Precedence is ``manual_outlier``, then ``auto_override_outlier_status``, then ``auto_outlier``.
    """
    if overrides is None:
        return flagged.withColumn("outlier", col("auto_outlier"))
    decisions_df = first_per_key(overrides, [UNIT_KEY]).selectExpr(
        UNIT_KEY,
        f"coalesce({read_flag('manual_outlier')}, auto_override_outlier_status) AS outlier",
    )
    joined_df = flagged.join(broadcast_if_small(decisions_df), UNIT_KEY, "left")
    return with_columns(joined_df, outlier="coalesce(outlier, auto_outlier)")


def count_outliers_by_question(ranked: DataFrame, clips: Clips) -> DataFrame:
    """Count the eligible and flagged values for each question, including questions with zero counts."""
    count_exprs = (
        f"struct('{question}' AS variable, count_if(variable = '{question}') AS eligible, "
        f"count_if(variable = '{question}' AND flagged) AS flagged)"
        for question in q.SHORT_FORM_QUESTIONS
    )
    flagged_df = ranked.withColumn("flagged", expr(is_clipped(clips)))
    return aggregate(
        flagged_df, [], counts=f"array({', '.join(count_exprs)})"
    ).selectExpr("inline(counts)")


def validate_outlier_decisions(decisions: DataFrame, df: DataFrame) -> DataFrame:
    """Validate audited outlier decisions, setting a rejection ``reason`` on those that cannot be applied to ``df``."""
    decisions_df = with_key_counts(
        decisions.select("line_no", *ROW_KEY, "manual_outlier", "outlier_reason"),
        ROW_KEY,
    )
    rejection_rules = {
        "duplicate_key": "repeats > 1",
        "unreadable_flag": f"{read_flag('manual_outlier')} IS NULL",
        "no_reason": is_blank("outlier_reason"),
        "unmatched": "existing IS NULL",
    }
    # Deduplicate the keys: a decision applies to every year in which its key occurs.
    flagged_df = flag_existing_keys(decisions_df, df.select(*ROW_KEY).distinct())
    return with_columns(flagged_df, reason=first_true_name(rejection_rules)).drop(
        "repeats", "existing"
    )


def apply_outlier_decisions(
    df: DataFrame, validated_decisions: DataFrame, default: bool = False
) -> DataFrame:
    """Set ``outlier`` from a valid decision, falling back to ``auto_outlier`` and then ``default``, and record the source."""
    decision_expr = f"{read_flag('manual_outlier')} AS decision"
    valid_df = validated_decisions.filter("reason IS NULL").selectExpr(
        *ROW_KEY, decision_expr, "outlier_reason"
    )
    auto_outlier_expr = (
        "auto_outlier" if "auto_outlier" in df.columns else "boolean(NULL)"
    )
    source_conditions = {
        "manual_outlier": "decision IS NOT NULL",
        "auto": f"{auto_outlier_expr} IS NOT NULL",
        "default_none": "true",
    }
    return with_columns(
        df.join(valid_df, list(ROW_KEY), "left"),
        outlier=f"coalesce(decision, {auto_outlier_expr}, {default})",
        outlier_source=first_true_name(source_conditions),
        outlier_adjustment_applied="decision IS NOT NULL",
    ).drop("decision")
