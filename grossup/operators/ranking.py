"""Exact ranking within groups that are too large for a single task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    expr,
    monotonically_increasing_id,
    spark_partition_id,
)

from grossup.functions.sql import literal
from grossup.operators.frames import aggregate, join_null_safe, with_columns
from grossup.settings import Trim
from grossup.sources.scratch import materialise
from grossup.sources.sizes import broadcast_if_small


def rank_within_groups(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str | Column],
    **conditions: str,
) -> DataFrame:
    """Add a 1-based ``value_rank`` within ``keys``, plus a per-group count of the rows matching each condition.

    Classes and cells are few and skewed, so a window function would sort a large group in a single task.
    Instead, rows are range-partitioned and sorted by ``keys`` and ``order_by``, which splits a large group
    into consecutive runs, at most one per partition. A row's rank is its position in its run plus the
    sizes of the group's preceding runs. The indexed rows are read twice, so they are materialised to
    keep their positions stable if an executor is lost.

    End ``order_by`` with a unique key, otherwise a large set of tied values cannot be split across partitions.
    """
    position_columns = {
        "range_no": spark_partition_id(),
        "position": monotonically_increasing_id(),
    }
    indexed_df = materialise(
        df.orderBy(*keys, *order_by).withColumns(position_columns), "ranked"
    )

    count_exprs = {
        name: f"count_if({condition})" for name, condition in conditions.items()
    }
    runs_df = aggregate(
        indexed_df,
        [*keys, "range_no"],
        count_exprs,
        run_size="count(*)",
        run_end="max(position)",
    )
    group_window = Window.partitionBy(*keys)
    offsets_df = runs_df.select(
        *keys,
        "range_no",
        (
            F.sum("run_size").over(group_window.orderBy("range_no")) - col("run_end")
        ).alias("offset"),
        *(F.sum(name).over(group_window).alias(name) for name in conditions),
    )
    joined_df = join_null_safe(
        indexed_df,
        broadcast_if_small(materialise(offsets_df, "runs")),
        [*keys, "range_no"],
    )
    return joined_df.withColumn("value_rank", col("position") + col("offset")).drop(
        *position_columns, "offset"
    )


def trim_by_rank(
    df: DataFrame,
    keys: Sequence[str],
    tiebreakers: Sequence[str],
    trim: Trim,
    rank_expr: str = "value",
) -> DataFrame:
    """Rank ``value`` within ``keys`` and flag ranks outside ``first_kept`` to ``last_kept`` as ``trimmed``.

    The cutoff at each end is a percentage of the group's count of *positive* values, rounded up, and the row
    at the cutoff is kept. Zeros and negative values are still ranked; nulls rank last and are trimmed.
    """

    def build_trim_count_expr(percent: float) -> str:
        trim_count = f"greatest(ceil(positive_count * {literal(percent / 100)}) - 1, 0)"
        return f"if(positive_count > {trim.threshold}, {trim_count}, 0)"

    order_by = [expr(rank_expr).asc_nulls_last(), *tiebreakers]
    ranked_df = rank_within_groups(
        df, keys, order_by, value_count="value IS NOT NULL", positive_count="value > 0"
    )
    first_kept = f"1 + {build_trim_count_expr(trim.lower_percent)}"
    last_kept = f"value_count - {build_trim_count_expr(trim.upper_percent)}"
    is_trimmed = f"value_rank < {first_kept} OR value_rank > {last_kept}"
    return with_columns(
        ranked_df, first_kept=first_kept, last_kept=last_kept, trimmed=is_trimmed
    )


def compute_exact_medians(
    df: DataFrame, keys: Sequence[str], tiebreakers: Sequence[str]
) -> DataFrame:
    """Return each group's ``median`` and ``value_count`` of non-null ``value``, without collecting it into one task."""
    ranked_df = rank_within_groups(
        df.filter("value IS NOT NULL"),
        keys,
        ["value", *tiebreakers],
        value_count="true",
    )
    middle_df = ranked_df.filter(
        "value_rank IN ((value_count + 1) div 2, value_count div 2 + 1)"
    )
    return aggregate(
        middle_df, keys, median="avg(value)", value_count="max(value_count)"
    )
