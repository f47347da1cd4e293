"""Salted joins for skewed data, where one hot key may account for a large share of the rows."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr, pmod, xxhash64

from grossup.operators.frames import aggregate
from grossup.sources.sizes import is_small

# Each salt takes one bit of a 64-bit mask. Adaptive query execution splits any partitions that are still too large.
NUM_SALTS = 64
SALT_BITMASK_AGG = "bit_or(shiftleft(1L, salt))"


def _add_salt(df: DataFrame, salt_by: str) -> DataFrame:
    return df.withColumn("salt", pmod(xxhash64(salt_by), NUM_SALTS).cast("int"))


def _join_salted_groups(
    salted_df: DataFrame, groups_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Replicate each group's row for only the salts that the group uses, then join on the keys and salt."""
    used_salts = expr(
        f"explode(filter(sequence(0, {NUM_SALTS - 1}), salt -> getbit(salts, salt) = 1))"
    )
    return salted_df.join(
        groups_df.withColumn("salt", used_salts).drop("salts"), [*keys, "salt"]
    ).drop("salt")


def with_group_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    salt_by: str,
    having: str = "true",
    **agg_exprs: str,
) -> DataFrame:
    """Add the group-level ``agg_exprs`` to each row, keeping only the groups that satisfy ``having``.

    A window function would send each whole group to one task. Instead, groups are pre-aggregated before the
    shuffle and their rows are salted by the ``salt_by`` column, which should vary within a group.
    """
    salted_df = _add_salt(df, salt_by)
    return _join_salted_groups(
        salted_df,
        aggregate(salted_df, keys, agg_exprs, salts=SALT_BITMASK_AGG).filter(having),
        keys,
    )


def skew_safe_join(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], salt_by: str
) -> DataFrame:
    """Inner join to a materialised ``lookup_df``: broadcast if its measured size is small, else salt by ``salt_by``."""
    if is_small(lookup_df):
        return df.join(broadcast(lookup_df), list(keys))
    salted_df = _add_salt(df, salt_by)
    return _join_salted_groups(
        salted_df,
        aggregate(salted_df, keys, salts=SALT_BITMASK_AGG).join(lookup_df, list(keys)),
        keys,
    )
