"""Skew-tolerant aggregations and joins by unit, for data where one unit may hold a large share of all rows.

A window over ``reference`` would send that unit to a single task. So would a join to an aggregate
by ``reference``, which adaptive query execution cannot split. Instead, rows are aggregated per
unit, which reduces them before the shuffle, and the summary is joined back on a salted key: the
unit and a *slice* of its instances. A typical unit has one slice, so only large units are
replicated. A summary that is small enough is broadcast instead.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from grossup.operators.frames import aggregate, with_columns
from grossup.questionnaire import UNIT_KEY
from grossup.sources.sizes import broadcast_if_small, is_small, materialize_subset

INSTANCES_PER_SLICE = 64
NUM_SLICES = 16_384
SLICE_EXPR = f"pmod(coalesce(instance, 0) div {INSTANCES_PER_SLICE}, {NUM_SLICES})"
SLICE_KEY = (UNIT_KEY, "slice")

# Summary column listing the slices, other than the first, in which the unit has rows.
LATER_SLICES = "later_slices"

# Sorts a null instance last.
INSTANCE_ORDER = "coalesce(instance, 9223372036854775807L)"


def head_row_struct(columns: Sequence[str]) -> str:
    """Return an aggregate expression for a struct of ``columns`` from the head row (the lowest instance)."""
    return f"min_by(struct({', '.join(columns)}), {INSTANCE_ORDER})"


def first_answer(column: str) -> str:
    """Return an aggregate expression for the first non-null value of ``column``, ordered by instance."""
    return f"min_by({column}, if({column} IS NULL, NULL, {INSTANCE_ORDER}))"


def get_head_rows(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return one row per unit, with ``columns`` taken from its head row."""
    return aggregate(rows, [UNIT_KEY], head=head_row_struct(columns)).select(
        UNIT_KEY, "head.*"
    )


def summarise_units(
    rows: DataFrame, measures: Mapping[str, str] | None = None, /, **more: str
) -> DataFrame:
    """Return one row per unit with the named aggregates and the slice list that ``join_summary`` needs."""
    return aggregate(
        rows,
        [UNIT_KEY],
        measures,
        **more,
        **{LATER_SLICES: f"collect_set(nullif({SLICE_EXPR}, 0))"},
    )


def join_summary(rows: DataFrame, summary: DataFrame, how: str = "inner") -> DataFrame:
    """Join a unit summary back to ``rows``, whose instances must be a subset of those it was computed from."""
    if how != "full" and is_small(summary):
        return rows.join(broadcast(summary.drop(LATER_SLICES)), UNIT_KEY, how)
    return _join_salted(rows, summary, how)


def join_units(
    rows: DataFrame,
    units: DataFrame,
    how: str = "left",
    extent: DataFrame | None = None,
) -> DataFrame:
    """Join any table with a few rows per unit to ``rows``, using a broadcast or salted join.

    Finding the large units takes a second, two-column scan of ``rows``. If ``rows`` is expensive
    to compute, pass a cheaper table containing at least the same keys as ``extent``.
    """
    if is_small(units):
        return rows.join(broadcast(units), UNIT_KEY, how)
    return _join_salted(
        rows, with_later_slices(units, rows if extent is None else extent), how
    )


def with_later_slices(units: DataFrame, rows: DataFrame) -> DataFrame:
    """Add the slice list that ``join_summary`` needs to join ``units`` to ``rows``. It is null unless the unit is large."""
    large_units = materialize_subset(
        summarise_units(rows.filter(f"{SLICE_EXPR} > 0")), "large_units"
    )
    return units.join(broadcast_if_small(large_units), UNIT_KEY, "left")


def replicate_by_slice(summary: DataFrame) -> DataFrame:
    """Explode each unit's row into one row for the first ``slice`` and one for each of its later slices."""
    return with_columns(
        summary, slice=f"explode(array(0L) || coalesce({LATER_SLICES}, array()))"
    ).drop(LATER_SLICES)


def _join_salted(rows: DataFrame, units: DataFrame, how: str) -> DataFrame:
    replicated_units = replicate_by_slice(units)
    if how == "inner":
        # Force a sort-merge join. Otherwise Spark may broadcast the rows and join all of a large unit's rows in one task.
        replicated_units = replicated_units.hint("merge")
    return (
        with_columns(rows, slice=SLICE_EXPR)
        .join(replicated_units, list(SLICE_KEY), how)
        .drop("slice")
    )
