"""Compute and apply the weights that gross up the short-form sample to the population."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from grossup import questionnaire as q
from grossup.functions import predicates as is_
from grossup.functions.measures import staff_totals, total
from grossup.functions.sql import all_of, array_of
from grossup.operators.frames import aggregate, create_literal_df, held, with_columns
from grossup.operators.lookups import add_population
from grossup.operators.outliers import is_clipped, rank_returns
from grossup.questionnaire import UNIT_KEY
from grossup.settings import Clips
from grossup.sources.sizes import broadcast_if_small

WEIGHT_COLUMNS = ("a_weight", "g_weight")
IS_IN_SAMPLE = all_of(is_.SAMPLED_RETURN, is_.SHORT)

# Monetary columns are weighted by the number of firms; staff columns are also calibrated to employment.
FIRM_WEIGHTED_COLUMNS = q.MONEY_COLUMNS + q.question_columns(
    701, 702, 703, 704, 709, 710
)
EMPLOYMENT_WEIGHTED_COLUMNS = q.STAFF_COLUMNS + q.question_columns(705, 706, 707, 711)

SAMPLE_AGGREGATES = {
    "sample_units": "count(*)",
    "outlier_units": "count_if(outlier)",
    "sample_employment": "coalesce(sum(employment), 0)",
    "outlier_employment": "coalesce(sum(if(outlier, employment, 0)), 0)",
}
DESIGN_WEIGHT = (
    "coalesce(try_divide(uni_count - outlier_units, sample_units - outlier_units), 1D)"
)
GROSSED_EMPLOYMENT = "(a_weight * (sample_employment - outlier_employment))"
CALIBRATION_WEIGHT = f"if({GROSSED_EMPLOYMENT} > 0, (uni_employment - outlier_employment) / {GROSSED_EMPLOYMENT}, 1D)"


def cell_weights(
    df: DataFrame, cell_universe: DataFrame, group_keys: Sequence[str] = ("cellnumber",)
) -> DataFrame:
    """Compute both weights, and their underlying counts, for each sampled cell in ``cell_universe``.

    Outliers represent only themselves. The design weight ``a_weight`` scales the other returns up
    to the remaining firms, and ``g_weight`` calibrates the result to the remaining employment.
    """
    sample_stats = aggregate(df.filter(IS_IN_SAMPLE), group_keys, SAMPLE_AGGREGATES)
    cell_stats = with_columns(
        add_population(sample_stats, cell_universe, "inner"), a_weight=DESIGN_WEIGHT
    )
    return cell_stats.selectExpr(
        *group_keys,
        "uni_count",
        "sample_units",
        "outlier_units",
        "uni_employment",
        "sample_employment",
        "outlier_employment",
        "a_weight",
        f"{CALIBRATION_WEIGHT} AS g_weight",
    )


def attach_weights(
    df: DataFrame, weights: DataFrame, join_keys: Sequence[str] = ("cellnumber",)
) -> DataFrame:
    """Join cell weights to sampled short forms that are not outliers. Both weights are 1 for all other rows."""
    is_weighted = all_of(is_.SAMPLED, is_.SHORT, "NOT outlier")
    joined_df = df.join(
        broadcast_if_small(weights.select(*join_keys, *WEIGHT_COLUMNS)),
        list(join_keys),
        "left",
    )
    return with_columns(
        joined_df,
        {
            weight: f"if({is_weighted}, coalesce({weight}, 1D), 1D)"
            for weight in WEIGHT_COLUMNS
        },
    )


def apply_weights(df: DataFrame, suffix: str = "") -> DataFrame:
    """Multiply the monetary and staff columns present in ``df`` by their weights, and recompute the staff totals.

    If ``suffix`` is given, the results go in new columns and the unweighted ones are kept.
    """
    weighted_df = with_columns(
        df,
        {
            name + suffix: f"{name} * a_weight"
            for name in held(df, FIRM_WEIGHTED_COLUMNS)
        },
        **{
            name + suffix: f"{name} * a_weight * g_weight"
            for name in held(df, EMPLOYMENT_WEIGHTED_COLUMNS)
        },
    )
    if not set(q.STAFF_COLUMNS) <= set(df.columns):
        return weighted_df
    return with_columns(weighted_df, staff_totals(null_as_zero=True, suffix=suffix))


def compute_clip_sensitivity(
    df: DataFrame, cell_universe: DataFrame, clip_percents: Sequence[tuple[int, int]]
) -> DataFrame:
    """Estimate grossed-up short-form spend for each (upper, lower) pair of clip percentages, ranking only once."""
    sample_df = add_population(df.filter(IS_IN_SAMPLE), cell_universe, "inner")
    percents_by_flag = {
        f"outlier_{upper}_{lower}": (upper, lower) for upper, lower in clip_percents
    }
    flag_exprs = {
        flag: f"bool_or({is_clipped(Clips(upper / 100, lower / 100))})"
        for flag, (upper, lower) in percents_by_flag.items()
    }
    scenarios_expr = array_of(
        f"struct({upper} AS upper_percent, {lower} AS lower_percent, {flag} <=> true AS outlier)"
        for flag, (upper, lower) in percents_by_flag.items()
    )
    flagged_df = sample_df.join(
        aggregate(rank_returns(sample_df), [UNIT_KEY], flag_exprs), UNIT_KEY, "left"
    )
    scenario_key = ["upper_percent", "lower_percent"]
    cell_stats = aggregate(
        flagged_df.selectExpr(
            "cellnumber", "uni_count", "q709", f"inline({scenarios_expr})"
        ),
        [*scenario_key, "cellnumber", "uni_count"],
        sample_units="count(*)",
        outlier_units="count_if(outlier)",
        outlier_spend=total("q709", where="outlier"),
        other_spend=total("q709", where="NOT outlier"),
    )
    return aggregate(
        create_literal_df(
            df.sparkSession, scenario_key, percents_by_flag.values()
        ).join(cell_stats, scenario_key, "left"),
        scenario_key,
        outlier_units="coalesce(sum(outlier_units), 0)",
        estimated_spend=total(f"outlier_spend + other_spend * {DESIGN_WEIGHT}"),
    )
