"""Trimmed mean imputation (TMI) for non-responders with no previous-period data."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.types import NumericType

from grossup import questionnaire as q
from grossup.errors import DataError
from grossup.functions import predicates as is_
from grossup.functions.sql import all_of, first_true_name, is_in, quoted
from grossup.operators.frames import aggregate, held, join_null_safe, with_columns
from grossup.operators.imputation.targets import (
    ALL_TARGETS,
    CLASS_KEY,
    SERIES_KEY,
    collect_targets_by_class,
    unpivot_targets,
)
from grossup.operators.ranking import trim_by_rank
from grossup.questionnaire import ROW_KEY
from grossup.settings import Trim
from grossup.sources.scratch import materialise
from grossup.sources.sizes import broadcast_if_small

IS_CLASSIFIED_LINE = all_of(
    is_.DETAIL, is_.IMPUTABLE_FORM, is_.IN_IMPUTATION_SCOPE, is_.VALID_CLASS
)
IS_DONOR = all_of(is_.CLEAR_STATUS, f"NOT {is_.POSTCODE_ONLY}", IS_CLASSIFIED_LINE)
IS_RECIPIENT = all_of(is_.BAD_STATUS, IS_CLASSIFIED_LINE)

# Break ties between donors by employee count, descending with nulls last.
SIZE_ORDER = "coalesce(-employees, 9223372036854775807L)"
DONOR_ORDER = ("value", "size_order", *ROW_KEY)


def donor_sort_key(value: str) -> str:
    """Return a SQL sort key for ranking by ``value``, comparable with ``lowest_kept`` and ``highest_kept``."""
    return f"struct({value} AS value, {SIZE_ORDER} AS size_order, {', '.join(ROW_KEY)})"


def trim_donors(df: DataFrame, trim: Trim) -> DataFrame:
    """Return one row per donor and target, ranked within its class, with extreme values flagged as trimmed."""
    unpivot_expr = unpivot_targets(held(df, ALL_TARGETS), value="{}")
    values_df = df.filter(IS_DONOR).selectExpr(
        *ROW_KEY, *CLASS_KEY, f"{SIZE_ORDER} AS size_order", unpivot_expr
    )
    return trim_by_rank(values_df, SERIES_KEY, DONOR_ORDER[1:], trim)


def compute_trimmed_means(donors: DataFrame) -> DataFrame:
    """Compute the trimmed mean and audit counts for each class and target.

    Also returns the sort keys of the lowest and highest retained donors. These bounds show whether
    a given row was trimmed, which avoids joining the ranking back to the wide DataFrame.
    """

    def sort_key_at_rank(rank_col: str) -> str:
        return (
            "struct("
            + ", ".join(
                f"max(if(value_rank = {rank_col}, {key}, NULL)) AS {key}"
                for key in DONOR_ORDER
            )
            + ")"
        )

    return aggregate(
        donors,
        SERIES_KEY,
        class_size="count(*)",
        zero_count="count_if(value = 0)",
        kept_count="count_if(NOT trimmed)",
        trimmed_mean="avg(if(trimmed, NULL, value))",
        lowest_kept=sort_key_at_rank("first_kept"),
        highest_kept=sort_key_at_rank("last_kept"),
    )


def impute_trimmed_means(df: DataFrame, means: DataFrame) -> DataFrame:
    """Impute recipients with their class means and mark them TMI, overwriting any unreliable reported values."""
    class_means_df = broadcast_if_small(
        collect_targets_by_class(means, "trimmed_mean", "means")
    )
    marked_df = with_columns(
        df.join(class_means_df, list(CLASS_KEY), "left"),
        imp_marker=f"if({IS_RECIPIENT}, if(means IS NULL, 'No mean found', 'TMI'), imp_marker)",
        means=f"if({IS_RECIPIENT}, means, NULL)",
    )
    target_exprs = {
        target: f"coalesce(means['{target}'], {target})"
        for target in held(df, ALL_TARGETS)
    }
    return with_columns(
        marked_df, target_exprs, q604="if(means IS NULL, q604, 'Yes')"
    ).drop("means")


def trimming_sheet(
    lines: DataFrame, donors: DataFrame, imputed: DataFrame
) -> DataFrame:
    """Build the trimming report of donor, imputed and manually trimmed rows, labelled by ``role``.

    Includes each value before and after imputation and a trim flag per target. Carried-forward rows
    come from the previous period, so their pre-imputation values are null.
    """
    value_cols = held(imputed, q.VALUE_COLUMNS)
    before_df = lines.selectExpr(
        *ROW_KEY, f"struct({', '.join(value_cols)}) AS before", "manual_trim"
    )
    trims_df = aggregate(
        donors, ROW_KEY, trimmed_for="collect_list(if(trimmed, variable, NULL))"
    )
    role_conditions = {
        "imputed": is_.IMPUTED,
        "donor": "trimmed_for IS NOT NULL",
        "manual": "manual_trim",
    }
    joined_df = join_null_safe(
        join_null_safe(imputed, before_df, ROW_KEY, "left"), trims_df, ROW_KEY, "left"
    )
    return (
        with_columns(joined_df, role=first_true_name(role_conditions))
        .dropna(subset="role")
        .selectExpr(
            *ROW_KEY,
            *"role formtype status selectiontype cellnumber q200 pg_alpha imp_class imp_marker".split(),
            *(
                f"if(imp_marker IN ('CF', 'MoR'), NULL, before.{name}) AS {name}"
                for name in value_cols
            ),
            *(f"{name} AS {name}_imputed" for name in value_cols),
            *(
                f"array_contains(trimmed_for, '{name}') <=> true AS {name}_trim"
                for name in value_cols
                if name in ALL_TARGETS
            ),
            "role = 'manual' AS manual_trim",
        )
    )


def impute_class_means(
    df: DataFrame,
    target: str,
    class_cols: Sequence[str],
    clear_statuses: Sequence[str] = q.CLEAR_STATUSES,
    impute_statuses: Sequence[str] = q.BAD_STATUSES,
) -> DataFrame:
    """Add ``<target>_imputed`` using simple (untrimmed) class mean imputation. Null is treated as its own class."""
    if target not in df.columns or not isinstance(
        df.schema[target].dataType, NumericType
    ):
        raise DataError(f"the imputation target {target} is missing or not numeric")
    target_col = quoted(target)
    means_df = aggregate(
        df.filter(is_in("status", clear_statuses)),
        class_cols,
        class_mean=f"avg({target_col})",
    )
    is_recipient = is_in("status", impute_statuses)
    marker_conditions = {
        "not_imputed": f"NOT {is_recipient}",
        "no_mean_found": "class_mean IS NULL",
        "TMI": "true",
    }
    return with_columns(
        join_null_safe(
            df,
            broadcast_if_small(materialise(means_df, "class_means")),
            class_cols,
            "left",
        ),
        {
            f"{target}_imputed": f"if({is_recipient}, coalesce(class_mean, {target_col}), {target_col})"
        },
        imp_marker=first_true_name(marker_conditions),
    ).drop("class_mean")
