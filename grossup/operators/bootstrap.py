"""Bootstrap standard errors for grossed-up totals, resampling within cells."""

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from grossup.functions.measures import coalesce_zero, total
from grossup.operators.frames import aggregate
from grossup.operators.ranking import rank_within_groups
from grossup.questionnaire import UNIT_KEY


def bootstrap_totals(
    sample: DataFrame,
    variables: Sequence[str],
    replicates: int = 500,
    seed: int = 0,
    block_rows: int = 4096,
) -> DataFrame:
    """Return each variable's stratified ``estimate`` with its ``standard_error`` and 95% percentile interval.

    Each replicate draws n - 1 of a cell's n responses with replacement (Rao and Wu, 1988). Cells are
    split into blocks of ``block_rows`` rows, and each block computes its share of every replicate. Draws
    are allocated to blocks without coordination: each block repeatedly bisects the cell's block range, splitting
    the draws binomially. Every split is seeded by its range, so all blocks derive the same allocation.
    """
    values_df = sample.selectExpr(
        UNIT_KEY,
        "cellnumber",
        "uni_count",
        *(f"{coalesce_zero(name)} AS {name}" for name in variables),
    )
    ranked_df = rank_within_groups(
        values_df, ["cellnumber"], [UNIT_KEY], sample_units="true"
    )
    names = list(variables)

    def resample_block(key: tuple[int, int], pdf: pd.DataFrame) -> pd.DataFrame:
        cell, block = map(int, key)
        sample_size = int(pdf["sample_units"].iat[0])
        population_size = float(pdf["uni_count"].iat[0])
        draws_per_replicate = max(sample_size - 1, 1)
        draws = np.full(replicates, draws_per_replicate)

        low, high = 0, -(-sample_size // block_rows)
        while high - low > 1:
            middle = (low + high) // 2
            left_share = (
                (middle - low)
                * block_rows
                / (min(high * block_rows, sample_size) - low * block_rows)
            )
            left_draws = np.random.default_rng([seed, abs(cell), low, high]).binomial(
                draws, left_share
            )
            low, high, draws = (
                (low, middle, left_draws)
                if block < middle
                else (middle, high, draws - left_draws)
            )

        sorted_indices = np.argsort(pdf["value_rank"].to_numpy())
        sampled_indices = sorted_indices[
            np.random.default_rng([seed, abs(cell), low, high]).integers(
                len(pdf), size=draws.sum()
            )
        ]
        replicate_ids = np.repeat(np.arange(replicates), draws)
        sums = {
            name: np.bincount(
                replicate_ids, pdf[name].to_numpy()[sampled_indices], replicates
            )
            for name in names
        }
        weighted_sums = {
            name: amounts * (population_size / draws_per_replicate)
            for name, amounts in sums.items()
        }
        return pd.DataFrame({"replicate": np.arange(replicates), **weighted_sums})

    blocks = ranked_df.withColumn(
        "block", expr(f"(value_rank - 1) div {block_rows}")
    ).groupBy("cellnumber", "block")
    partial_totals = blocks.applyInPandas(
        resample_block,
        ", ".join(["replicate bigint", *(f"{name} double" for name in names)]),
    )
    replicate_totals = aggregate(
        partial_totals, ["replicate"], {name: f"sum({name})" for name in names}
    )
    bootstrap_stats = aggregate(
        replicate_totals.unpivot([], names, "variable", "total"),
        ["variable"],
        standard_error="stddev(total)",
        lower_limit="percentile(total, 0.025)",
        upper_limit="percentile(total, 0.975)",
    )
    estimates = aggregate(
        ranked_df,
        [],
        {name: total(f"{name} * uni_count / sample_units") for name in names},
    )
    return (
        estimates.unpivot([], names, "variable", "estimate")
        .join(bootstrap_stats, "variable", "left")
        .fillna(0.0)
    )
