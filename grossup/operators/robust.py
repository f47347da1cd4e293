"""Growth by industry estimated with Huber's robust mean, as a cross-check on the trimmed imputation links."""

from pyspark.sql import DataFrame

from grossup.functions import predicates as is_
from grossup.functions.codes import DIVISION
from grossup.functions.measures import total
from grossup.functions.sql import literal
from grossup.operators.frames import aggregate, join_skewed, with_columns
from grossup.operators.ranking import compute_exact_medians
from grossup.operators.units import head_row_struct
from grossup.questionnaire import ROW_KEY, UNIT_KEY
from grossup.sources.scratch import materialise, releasing_scratch

# For normally distributed data: the ratio of standard deviation to MAD, and the threshold that gives 95% efficiency.
MAD_SCALE_FACTOR = 1.4826
HUBER_THRESHOLD = 1.345


def compute_log_growth(responses: DataFrame, backdata: DataFrame) -> DataFrame:
    """Return each unit's ``division`` and, as ``value``, the log ratio of its current to prior reported spend."""
    reported_spend = total("q211", where=f"{is_.CLEAR_STATUS} AND {is_.DETAIL}")
    current_df = aggregate(
        responses, [UNIT_KEY], head=head_row_struct(["rusic"]), now=reported_spend
    )
    prior_df = (
        backdata.filter(f"{is_.RETURNED} AND {is_.DETAIL}")
        .select(*ROW_KEY, "q211")
        .distinct()
    )
    joined_df = current_df.select(UNIT_KEY, "head.*", "now").join(
        aggregate(prior_df, [UNIT_KEY], before=total("q211")), UNIT_KEY
    )
    return joined_df.filter("now > 0 AND before > 0 AND rusic IS NOT NULL").selectExpr(
        UNIT_KEY, f"{DIVISION} AS division", "ln(now / before) AS value"
    )


@releasing_scratch
def huber_means(
    rows: DataFrame, group: str, tolerance: float = 1e-10, max_steps: int = 200
) -> DataFrame:
    """Return the Huber mean of ``value`` per ``group`` as ``centre``, with ``value_count`` and a ``converged`` flag.

    The estimate starts at the median, and each iteration updates it to the mean of the values clipped to
    a fixed distance around it. Each pass over the data aggregates the values against their group's current
    clipping bounds, and those aggregates are reused for as long as the set of clipped values is unchanged.
    """
    values_df = materialise(rows, "values")
    medians_df = materialise(
        compute_exact_medians(values_df, [group], [UNIT_KEY]).selectExpr(
            group, "median AS centre"
        ),
        "medians",
    )
    deviations_df = with_columns(
        join_skewed(values_df, medians_df, [group], [UNIT_KEY]),
        value="abs(value - centre)",
    )
    clip_distance = (
        f"{literal(HUBER_THRESHOLD)} * ({literal(MAD_SCALE_FACTOR)} * median)"
    )
    mad_df = compute_exact_medians(deviations_df, [group, "centre"], [UNIT_KEY])
    fits_df = materialise(
        with_columns(
            mad_df, reach=clip_distance, steps="0", converged="median = 0"
        ).drop("median"),
        "fits",
    )

    mean_expr = "(inside + below * (fit.centre - reach) + above * (fit.centre + reach)) / value_count"
    update_expr = f"""aggregate(sequence(1, {max_steps}), struct(centre, steps, converged), (fit, _) -> if(
        NOT fit.converged AND fit.steps < {max_steps} AND abs(fit.centre - centre) <= slack,
        struct({mean_expr} AS centre, fit.steps + 1 AS steps, abs({mean_expr} - fit.centre) < {literal(tolerance)} AS converged),
        fit))"""
    while not (
        active_df := fits_df.filter(f"NOT converged AND steps < {max_steps}")
    ).isEmpty():
        clip_stats_df = aggregate(
            join_skewed(
                values_df,
                active_df.select(group, "centre", "reach"),
                [group],
                [UNIT_KEY],
            ),
            [group],
            below="count_if(value - centre < -reach)",
            above="count_if(value - centre > reach)",
            inside=total("value", where="abs(value - centre) <= reach"),
            slack="min(abs(abs(value - centre) - reach))",
        )
        updated_df = with_columns(
            fits_df.join(clip_stats_df, group, "left"), fit=update_expr
        )
        fits_df = materialise(
            updated_df.select(group, "value_count", "reach", "fit.*"), "fits"
        )
    return fits_df.select(group, "value_count", "centre", "converged")
