"""Impute the civil/defence category of long-form rows using a reproducible random draw."""

from functools import cache

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, isnotnull, try_divide, when

from grossup.functions import predicates as is_
from grossup.functions.codes import BUSINESS_CLASS
from grossup.functions.sql import all_of, any_of, first_true_name
from grossup.operators.frames import aggregate, join_null_safe
from grossup.sources.sizes import broadcast_if_small

NUM_SEEDS = 1000
GROUP = ("largest_firms", "pg_alpha", "rusic")

IS_LONG_DETAIL_LINE = all_of(is_.LONG, is_.DETAIL, is_.IN_IMPUTATION_SCOPE)
IS_RECIPIENT = all_of(IS_LONG_DETAIL_LINE, any_of(is_.UNRETURNED, is_.NO_ACTIVITY))


def civil_shares(df: DataFrame) -> DataFrame:
    """Compute the civil share of clear rows per product and industry, using the most specific ``tier`` with donors."""
    counts = aggregate(
        _flag_largest_firms(df.filter(IS_LONG_DETAIL_LINE)),
        GROUP,
        civil=f"count_if({is_.CLEAR_STATUS} AND q200 = 'C')",
        donors=f"count_if({is_.CLEAR_STATUS} AND q200 IN ('C', 'D'))",
    )
    product_window = Window.partitionBy("largest_firms", "pg_alpha")
    product_share = try_divide(
        F.sum("civil").over(product_window), F.sum("donors").over(product_window)
    )
    has_product = isnotnull("pg_alpha")
    has_industry = isnotnull("rusic")
    tiers = {
        "pg_sic_group_imputed": when(
            has_product & has_industry, try_divide("civil", "donors")
        ),
        "pg_group_imputed": when(has_product, product_share),
        "fall_back_imputed": counts.selectExpr(
            "try_divide(sum(civil), sum(donors))"
        ).scalar(),
    }
    tier = first_true_name({name: f"{name} IS NOT NULL" for name in tiers})
    share = f"coalesce({', '.join(tiers)})"
    return counts.withColumns(tiers).selectExpr(
        *GROUP, f"{tier} AS tier", f"{share} AS civil_share"
    )


def draw_civil_defence(df: DataFrame, shares: DataFrame) -> DataFrame:
    """Impute ``q200`` by random draw for unreturned and no-research long forms, then recompute ``imp_class``."""
    joined = join_null_safe(
        _flag_largest_firms(df), broadcast_if_small(shares), GROUP, "left"
    ).drop("largest_firms")
    imputed_category = f"if({IS_RECIPIENT} AND civil_share IS NOT NULL, if({_unit_uniform_expr()} < civil_share, 'C', 'D'), q200)"
    return joined.withColumn("q200", expr(imputed_category)).withColumn(
        "imp_class", expr(BUSINESS_CLASS)
    )


def _flag_largest_firms(df: DataFrame) -> DataFrame:
    return df.withColumn("largest_firms", expr(is_.IN_REFERENCE_LIST_CELL))


@cache
def _unit_uniform_expr() -> str:
    """Return a SQL expression for a deterministic uniform random value per unit.

    The value is the first output of a Mersenne Twister seeded with the last three digits of the reference.
    There are few possible seeds, so the values are precomputed into a literal array and tasks never generate
    random numbers. Non-numeric references are hashed to get a seed.
    """
    rng = np.random.RandomState()

    def draw_first_uniform(seed: int) -> float:
        rng.seed(seed)
        return float(rng.random_sample())

    uniforms = ",".join(repr(draw_first_uniform(seed)) for seed in range(NUM_SEEDS))
    seed_expr = f"int(pmod(coalesce(try_cast(reference AS bigint), xxhash64(reference)), {NUM_SEEDS}))"
    return f"cast(split('{uniforms}', ',') AS array<double>)[{seed_expr}]"
