"""Approximate statistics from fixed-size, mergeable sketches, which avoid sorts and exact distinct counts."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import approx_count_distinct, count

from grossup import questionnaire as q
from grossup.functions import predicates as is_
from grossup.functions.codes import to_utc_date
from grossup.functions.measures import round_half_up
from grossup.functions.sql import all_of, array_of, literal
from grossup.functions.text import is_blank
from grossup.operators.frames import aggregate
from grossup.operators.outliers import unpivot_eligible_values
from grossup.settings import Clips, Trim
from grossup.sources.scratch import materialise
from grossup.sources.sizes import broadcast_if_small

# A quantile's rank error is at most the group size divided by this value.
QUANTILE_ACCURACY = 2000
DISTINCT_RELATIVE_ERROR = 0.015


def estimate_trim_bounds(responses: DataFrame, trim: Trim) -> DataFrame:
    """Estimate the trim bounds and median of positive spend and purchases for each product class."""
    keys = ["q200", "q201", "variable"]
    detail_df = responses.filter(all_of(is_.CLEAR_STATUS, is_.LONG, is_.DETAIL)).dropna(
        subset=["q200", "q201"]
    )
    values_df = detail_df.unpivot(
        ["q200", "q201"], list(q.MONEY_MASTER_COLUMNS), "variable", "value"
    ).filter("value > 0")
    probabilities = array_of(
        map(literal, (trim.lower_percent / 100, 0.5, 1 - trim.upper_percent / 100))
    )
    quantiles_expr = f"percentile_approx(value, {probabilities}, {QUANTILE_ACCURACY})"
    return aggregate(
        values_df,
        keys,
        donor_count="count(*)",
        lower_bound=f"{quantiles_expr}[0]",
        median_value=f"{quantiles_expr}[1]",
        upper_bound=f"{quantiles_expr}[2]",
    )


def estimate_outlier_cutoffs(responses: DataFrame, clips: Clips) -> DataFrame:
    """Estimate the upper outlier cutoff for each cell and question with enough returns for any to be clipped."""
    keys = ["cellnumber", "variable"]
    values_df = unpivot_eligible_values(responses, ["cellnumber"])
    cutoff_expr = (
        f"percentile_approx(value, {literal(1.0 - clips.upper)}, {QUANTILE_ACCURACY})"
    )
    cutoffs_df = aggregate(
        values_df, keys, eligible_count="count(*)", cutoff=cutoff_expr
    )
    applicable_cutoffs_df = cutoffs_df.filter(
        f"{round_half_up(f'eligible_count * {literal(clips.upper)}')} > 0"
    )
    joined_df = values_df.join(
        broadcast_if_small(materialise(applicable_cutoffs_df, "cutoffs")), keys
    )
    return aggregate(
        joined_df, applicable_cutoffs_df.columns, above_count="count_if(value > cutoff)"
    )


def estimate_question_coverage(responses: DataFrame) -> DataFrame:
    """Count non-blank answers and approximate distinct units per question, by UTC month and overall."""
    answers_df = responses.filter(f"NOT {is_blank('response')}").selectExpr(
        "questioncode",
        f"substr(string({to_utc_date('createddate')}), 1, 7) AS month",
        q.UNIT_KEY,
    )
    counts_df = answers_df.groupingSets(
        [["questioncode", "month"], ["questioncode"]], "questioncode", "month"
    ).agg(
        count("*").alias("answer_rows"),
        approx_count_distinct(q.UNIT_KEY, DISTINCT_RELATIVE_ERROR).alias(
            "approx_units"
        ),
    )
    return counts_df.fillna({"month": "all"})
