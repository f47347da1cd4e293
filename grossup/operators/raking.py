"""Calibrate respondent weights to multiple known marginal totals by raking."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_min, col, lit

from grossup.operators.frames import aggregate, join_skewed
from grossup.sources.scratch import materialise
from grossup.sources.workspace import observe_metrics

ITERATIONS_PER_PASS = 5


class RakingResult(NamedTuple):
    """The respondents with their ``weight``, plus the iteration count and convergence status."""

    respondents: DataFrame
    iterations: int
    converged: bool


def rake(
    df: DataFrame,
    responded_expr: str,
    margins: Sequence[str],
    tolerance: float = 1e-9,
    max_iterations: int = 100,
) -> RakingResult:
    """Weight the rows matching ``responded_expr`` so that each category of each margin sums to its count in ``df``.

    Uses iterative proportional fitting. Weights depend only on a row's categories, so one pass
    aggregates ``df`` to a contingency table, the iterations run on that table, and a second pass
    joins the weights back. Rows in a category with no respondents are excluded from the target totals.
    """

    def sum_by_category(amount: str | Column, margin: str) -> Column:
        return F.sum(amount).over(Window.partitionBy(margin))

    def ratio_to_target(weight_col: str, margin: str) -> Column:
        """Return the weighted respondent count of a cell's category divided by its target total."""
        return sum_by_category(
            col(weight_col) * col("respondents"), margin
        ) / sum_by_category("units", margin)

    counts_df = aggregate(
        df, margins, units="count(*)", respondents=f"count_if({responded_expr})"
    )
    min_respondents = array_min(
        array(*(sum_by_category("respondents", margin) for margin in margins))
    )
    cells_df = counts_df.withColumns(
        {"fewest": min_respondents, "weight": lit(1.0)}
    ).filter("fewest > 0")

    iterations, converged = 0, False
    while not converged and iterations < max_iterations:
        # Store each iteration's weights in a separate column so the earliest to converge in this pass can be selected.
        weight_cols = [
            f"weight_{i}"
            for i in range(min(ITERATIONS_PER_PASS, max_iterations - iterations))
        ]
        for weight_col in weight_cols:
            for margin in margins:
                cells_df = cells_df.withColumn(
                    "weight", col("weight") / ratio_to_target("weight", margin)
                )
            cells_df = cells_df.withColumn(weight_col, col("weight"))
        error_cols = {
            f"{weight_col}_misses": array(
                *(F.abs(ratio_to_target(weight_col, m) - 1) for m in margins)
            )
            for weight_col in weight_cols
        }
        metric_exprs = {
            weight_col: f"count_if(array_max({weight_col}_misses) > {tolerance})"
            for weight_col in weight_cols
        }
        observed_df, unconverged_counts = observe_metrics(
            cells_df.withColumns(error_cols), **metric_exprs
        )
        materialised_df = materialise(
            observed_df.select(*margins, "units", "respondents", *weight_cols), "cells"
        )
        selected_col = next(
            (
                weight_col
                for weight_col in weight_cols
                if not unconverged_counts.get[weight_col]
            ),
            weight_cols[-1],
        )
        iterations, converged = (
            iterations + weight_cols.index(selected_col) + 1,
            not unconverged_counts.get[selected_col],
        )
        cells_df = materialised_df.select(
            *margins, "units", "respondents", col(selected_col).alias("weight")
        )

    weighted_df = join_skewed(
        df.filter(responded_expr),
        cells_df.select(*margins, "weight"),
        margins,
        df.columns,
    )
    return RakingResult(weighted_df, iterations, converged)
