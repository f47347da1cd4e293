"""Carry-forward (CF) and mean of ratios (MoR) imputation for non-responders with previous-period data."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from grossup import questionnaire as q
from grossup.functions import predicates as is_
from grossup.functions.codes import BUSINESS_CLASS
from grossup.functions.measures import coalesce_zero, total
from grossup.functions.sql import all_of, array_of, recode
from grossup.functions.text import standard_postcode
from grossup.operators.frames import aggregate, held, join_skewed, project, with_columns
from grossup.operators.imputation.prepare import DESCRIPTION, HEAD_COLUMNS
from grossup.operators.imputation.targets import (
    ALL_TARGETS,
    CLASS_KEY,
    SERIES_KEY,
    collect_targets_by_class,
    unpivot_targets,
)
from grossup.operators.ranking import trim_by_rank
from grossup.operators.units import (
    LATER_SLICES,
    head_row_struct,
    join_summary,
    summarise_units,
)
from grossup.questionnaire import ROW_KEY, UNIT_KEY
from grossup.settings import Trim
from grossup.sources.sizes import broadcast_if_small


def find_carry_forward_units(
    df: DataFrame, backdata: DataFrame, include_short_forms: bool = True
) -> DataFrame:
    """Return a unit summary of non-responders that have previous-period data and no manual adjustments.

    The summary can be joined back to either ``df`` or ``backdata``.
    """
    recipients_df = summarise_units(
        df.filter(
            all_of(
                is_.BAD_STATUS, is_.IMPUTABLE_FORM if include_short_forms else is_.LONG
            )
        ),
        head=head_row_struct([*HEAD_COLUMNS, "pg_numeric", "imp_class"]),
        untouched=f"bool_and({is_.IN_IMPUTATION_SCOPE})",
    )
    history_df = summarise_units(
        backdata.filter(is_.HAS_HISTORY_MARKER)
    ).withColumnRenamed(LATER_SLICES, "prior_slices")
    return (
        recipients_df.filter("untouched")
        .join(history_df, UNIT_KEY)
        .selectExpr(
            UNIT_KEY,
            "head.*",
            f"array_union({LATER_SLICES}, prior_slices) AS {LATER_SLICES}",
        )
    )


def carry_forward(
    units: DataFrame,
    backdata: DataFrame,
    survey_type: str = q.BUSINESS,
    values: Sequence[str] = q.VALUE_COLUMNS,
) -> DataFrame:
    """Return the previous-period rows of the units from ``find_carry_forward_units``, marked CF.

    Non-profits keep their area as the imputation class.
    """
    previous_df = backdata.filter(is_.HAS_HISTORY_MARKER).selectExpr(
        *ROW_KEY,
        "q200",
        "q201 AS pg_alpha",
        "q601",
        "q602",
        "q604",
        f"{array_of(values)} AS amounts",
    )
    return project(
        join_summary(previous_df, units).distinct(),
        [*DESCRIPTION, *values],
        q601=standard_postcode("q601"),
        imp_class=BUSINESS_CLASS if survey_type == q.BUSINESS else "imp_class",
        imp_marker="'CF'",
        **{
            name: coalesce_zero(f"amounts[{index}]")
            for index, name in enumerate(values)
        },
    )


def exclude_carried_units(df: DataFrame, units: DataFrame) -> DataFrame:
    """Drop the rows of the units returned by ``find_carry_forward_units``."""
    return join_summary(df, units, "anti")


def compute_growth_ratios(df: DataFrame, backdata: DataFrame) -> DataFrame:
    """Compute each target's growth ratio for units that responded with the same class and form type in both periods."""
    targets = held(df, ALL_TARGETS)
    is_returned_line = all_of(is_.RETURNED, is_.DETAIL, is_.VALID_CLASS)
    current_df = df.filter(
        all_of(is_returned_line, f"NOT {is_.SAMPLED}", is_.IN_IMPUTATION_SCOPE)
    )
    formtype_expr = recode(
        "formtype", {int(form): form for form in q.TARGET_COLUMNS_BY_FORM}
    )
    previous_df = backdata.filter(is_returned_line).selectExpr(
        *ROW_KEY, f"{formtype_expr} AS formtype", "imp_class", *targets
    )

    keys = ["formtype", UNIT_KEY, "imp_class"]
    sums_expr = (
        "struct("
        + ", ".join(f"{total(target)} AS {target}" for target in targets)
        + ")"
    )
    matched_df = aggregate(current_df, keys, now=sums_expr).join(
        aggregate(previous_df.distinct(), keys, before=sums_expr), keys
    )
    values_df = matched_df.selectExpr(
        *keys,
        unpivot_targets(targets, current_value="now.{}", previous_value="before.{}"),
    )
    return with_columns(
        values_df, ratio="try_divide(nullif(current_value, 0D), previous_value)"
    )


def trim_ratios(ratios: DataFrame, trim: Trim) -> DataFrame:
    """Rank the ratios (renamed to ``value``) within their class and flag extreme values as trimmed.

    Ranking uses rounded ratios, so those that differ only by floating-point summation order tie.
    """
    return trim_by_rank(
        ratios.withColumnRenamed("ratio", "value"),
        SERIES_KEY,
        [UNIT_KEY],
        trim,
        "round(value, 9)",
    )


def build_ratio_audit(trimmed_ratios: DataFrame, links: DataFrame) -> DataFrame:
    """Return each ratio with its trim flag and its class's growth link. Null ratios are never flagged as trimmed."""
    output_cols = (
        "formtype",
        UNIT_KEY,
        "imp_class",
        "variable",
        "current_value",
        "previous_value",
        "ratio",
        "trimmed",
    )
    joined_df = join_skewed(trimmed_ratios, links, SERIES_KEY, [UNIT_KEY])
    return project(
        joined_df,
        (*output_cols, "kept_count", "link"),
        ratio="value",
        trimmed="trimmed AND value IS NOT NULL",
    )


def growth_links(trimmed_ratios: DataFrame, min_ratios: int) -> DataFrame:
    """Compute the mean retained ratio per class and target, defaulting to 1 if fewer than ``min_ratios`` remain."""
    links_df = aggregate(
        trimmed_ratios,
        SERIES_KEY,
        ratio_count="count(value)",
        kept_count="count_if(NOT trimmed)",
        link="avg(if(trimmed, NULL, value))",
    )
    return with_columns(links_df, link=f"if(kept_count < {min_ratios}, 1D, link)")


def apply_links(carried_forward: DataFrame, links: DataFrame) -> DataFrame:
    """Scale carried-forward rows by their class's growth links, if any, and mark those rows MoR.

    A component column with no link falls back to the link of its master column.
    """

    def link_expr(name: str) -> str:
        candidates = [
            f"links['{target}']"
            for target in (name, q.MASTER_BY_COMPONENT.get(name))
            if target in ALL_TARGETS
        ]
        return f"coalesce({', '.join([*candidates, '1D'])})"

    class_links_df = broadcast_if_small(
        collect_targets_by_class(links, "if(link = 0, 1D, link)", "links")
    )
    return with_columns(
        carried_forward.join(class_links_df, list(CLASS_KEY), "left"),
        {
            name: f"{name} * {link_expr(name)}"
            for name in held(carried_forward, q.VALUE_COLUMNS)
        },
        imp_marker="if(links IS NULL, imp_marker, 'MoR')",
    ).drop("links")
