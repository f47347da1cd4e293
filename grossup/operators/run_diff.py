"""Compare the results of two runs by key, allowing duplicate keys on either side."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr
from pyspark.sql.types import NumericType

from grossup.functions.sql import true_condition_names, first_true_name, literal, quoted
from grossup.operators.frames import aggregate, pair_versions, with_columns
from grossup.operators.ranking import rank_within_groups
from grossup.questionnaire import ROW_KEY
from grossup.sources.scratch import materialise

# Duplicate rows are exploded in two stages, in chunks of this size, so that no single array holds every copy.
COPIES_PER_STEP = 65_536


def diff_runs(
    old: DataFrame,
    new: DataFrame,
    keys: Sequence[str] = ROW_KEY,
    columns: Sequence[str] | None = None,
    tolerance: float = 0.001,
    shown: Sequence[str] = (),
) -> DataFrame:
    """Return one row for each key that differs between two results, with the names of the differing columns.

    All shared columns are compared by default. Null is treated as 0 or an empty string, since a CSV round trip loses
    the distinction. The ``shown`` columns are reported for both sides: the sum per key if numeric, else the minimum.

    Identical rows within a key are matched one to one and excluded. The rest are sorted on each side, by text columns
    and then numeric columns, and compared by position. Numbers sort first by their nearest multiple of ``tolerance``,
    so that rounding noise rarely reorders rows. An unpaired row marks its key as different in the columns it populates.
    """
    if columns is None:
        columns = [
            name for name in old.columns if name in new.columns and name not in keys
        ]
    numeric_columns = _get_numeric_columns(old) & _get_numeric_columns(new)
    field_names = {
        name: f"cell_{index}"
        for index, name in enumerate(sorted(columns, key=numeric_columns.__contains__))
    }
    shown_aggs = {
        f"{name}_{side}": "sum" if name in numeric_columns else "min"
        for name in shown
        for side in ("old", "new")
    }
    agg_functions = {"old_rows": "sum", "new_rows": "sum", **shown_aggs}
    agg_exprs = {
        name: f"{function}({quoted(name)})" for name, function in agg_functions.items()
    }

    def normalise_side(rows: DataFrame, side: str) -> DataFrame:
        coalesce_args = {
            name: (
                f"{quoted(name)}, 0"
                if name in numeric_columns
                else f"string({quoted(name)}), ''"
            )
            for name in field_names
        }
        struct_fields = ", ".join(
            f"coalesce({coalesce_args[name]}) AS {field}"
            for name, field in field_names.items()
        )
        return rows.selectExpr(
            f"struct({', '.join(map(quoted, keys))}) AS key",
            f"struct({struct_fields or 0}) AS cells",
            f"1L AS {side}_rows",
            *(f"{quoted(name)} AS {quoted(f'{name}_{side}')}" for name in shown),
        )

    def build_diff_condition(name: str) -> str:
        old_value = f"old.cells.{field_names[name]}"
        new_value = f"new.cells.{field_names[name]}"
        if name in numeric_columns:
            delta = f"try_subtract(coalesce({new_value}, 0), coalesce({old_value}, 0))"
            return f"NOT {new_value} <=> {old_value} AND coalesce(abs(double({delta})) > {literal(tolerance)}, true)"
        return f"coalesce({new_value}, '') <> coalesce({old_value}, '')"

    def build_sort_expr(name: str) -> str:
        value = f"cells.{field_names[name]}"
        return (
            f"rint(try_divide(double({value}), {literal(tolerance)}))"
            if name in numeric_columns
            else value
        )

    combined_df = normalise_side(old, "old").unionByName(
        normalise_side(new, "new"), allowMissingColumns=True
    )
    net_counts_df = with_columns(
        aggregate(combined_df, ["key", "cells"], agg_exprs),
        surplus="nvl(old_rows, 0) - nvl(new_rows, 0)",
    )
    net_counts_df = materialise(
        with_columns(net_counts_df, cells="if(surplus = 0, NULL, cells)"), "netted"
    )

    diff_columns_expr = (
        true_condition_names({name: build_diff_condition(name) for name in field_names})
        if field_names
        else "array('')"
    )
    rounded_sort_key = f"struct({', '.join(map(build_sort_expr, field_names)) or 0})"
    pairs_df = with_columns(
        _pair_unmatched_rows(net_counts_df, rounded_sort_key),
        unpaired="old IS NULL OR new IS NULL",
    )
    compared_df = pairs_df.selectExpr(
        "key", "unpaired", f"explode_outer({diff_columns_expr}) AS name"
    )
    diffs_df = compared_df.filter("unpaired OR name <> ''").unionByName(
        net_counts_df.drop("cells"), allowMissingColumns=True
    )
    summary_df = aggregate(
        diffs_df,
        ["key"],
        agg_exprs,
        findings="count(unpaired)",
        names="collect_set(nullif(name, ''))",
    )
    outcome_expr = first_true_name(
        {
            "old_only": "new_rows IS NULL",
            "new_only": "old_rows IS NULL",
            "different": "true",
        }
    )
    return summary_df.filter("findings > 0").selectExpr(
        "key.*",
        f"{outcome_expr} AS outcome",
        "if(old_rows IS NULL OR new_rows IS NULL, NULL, sort_array(names)) AS different_columns",
        *map(quoted, shown_aggs),
    )


def _get_numeric_columns(rows: DataFrame) -> set[str]:
    return {
        field.name for field in rows.schema if isinstance(field.dataType, NumericType)
    }


def _pair_unmatched_rows(net_counts_df: DataFrame, rounded_sort_key: str) -> DataFrame:
    """Pair unmatched rows by rank as ``old`` and ``new``. Ranking is range-partitioned, so no task sorts a whole key."""
    chunks_df = net_counts_df.filter("surplus <> 0").selectExpr(
        "key",
        "cells",
        "surplus",
        f"explode(sequence(1L, abs(surplus), {COPIES_PER_STEP})) AS first",
    )
    copy_indices = (
        f"sequence(first, least(first + {COPIES_PER_STEP - 1}, abs(surplus)))"
    )
    exploded_df = chunks_df.selectExpr(
        "key", "cells", "surplus > 0 AS is_old", f"explode({copy_indices}) AS copy"
    )
    ranked_df = rank_within_groups(
        exploded_df, ["key", "is_old"], [expr(rounded_sort_key), "cells", "copy"]
    )
    return pair_versions(
        ranked_df.filter("is_old"),
        ranked_df.filter("NOT is_old"),
        ["key", "value_rank"],
        ["cells"],
    )
