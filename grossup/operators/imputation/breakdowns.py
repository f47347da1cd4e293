"""Split imputed and short-form master totals into components, using proportions from clear long forms."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from grossup import questionnaire as q
from grossup.functions import predicates as is_
from grossup.functions.measures import coalesce_zero, staff_totals, total
from grossup.functions.sql import all_of, array_of, is_in
from grossup.operators.frames import aggregate, held, with_columns
from grossup.operators.imputation.means import IS_DONOR, donor_sort_key
from grossup.operators.imputation.targets import CLASS_KEY, collect_targets_by_class
from grossup.sources.scratch import materialise
from grossup.sources.sizes import broadcast_if_small

# The largest firms are not representative of short-form units, so their classes are excluded from expansion.
IS_ORDINARY_CLASS = (
    f"({is_.VALID_CLASS} AND NOT contains(imp_class, '_{q.REFERENCE_LIST_CELL}'))"
)
IS_EXPANDABLE = all_of(
    is_.SHORT, is_in("imp_marker", ["R", "TMI", "constructed"]), IS_ORDINARY_CLASS
)

# Maps each pool of clear long-form rows to (grouping column, membership predicate).
DONOR_POOLS = {
    "donor_shares": ("imp_class", "is_donor"),
    "class_shares": ("imp_class", IS_ORDINARY_CLASS),
    "wider_shares": ("q200", IS_ORDINARY_CLASS),
}


class DonorProportions(NamedTuple):
    """Per-pool arrays holding the share that each component in ``parts`` has of its master total."""

    parts: Sequence[str]
    table: DataFrame

    def attach(self, df: DataFrame, pool: str) -> DataFrame:
        """Left join the share arrays for ``pool`` onto ``df``, as a column named after the pool."""
        key, _ = DONOR_POOLS[pool]
        shares = self.table.filter(col("pool") == pool).selectExpr(
            f"member AS {key}", f"shares AS {pool}"
        )
        return df.join(broadcast_if_small(shares), key, "left")


def compute_donor_proportions(
    long_lines: DataFrame, means: DataFrame, donor_threshold: int
) -> DonorProportions:
    """Compute the proportions for every donor pool in one pass over the clear, untrimmed long-form rows.

    Staff columns use the trimming of in-house spend. A share is 0 unless the master's sum is positive,
    and a class-level share is null unless the class has more than ``donor_threshold`` positive donors.
    """
    components = held(long_lines, q.MASTER_BY_COMPONENT)
    memberships = ", ".join(
        f"'{pool}', if({is_member}, {key}, NULL)"
        for pool, (key, is_member) in DONOR_POOLS.items()
    )
    pooled = _sum_untrimmed_lines(long_lines, means, components).selectExpr(
        "*", f"explode(map({memberships})) AS (pool, member)"
    )
    by_pool = pooled.filter("member IS NOT NULL").repartition("pool", "member")
    share = f"""CASE WHEN pool = 'class_shares' AND sum(donors) <= {donor_threshold} THEN NULL
                     WHEN sum(whole) > 0 THEN sum(part) / sum(whole) ELSE 0D END"""
    shares = aggregate(by_pool, ["pool", "member", "part_no"], share=share)
    share_arrays = aggregate(
        shares,
        ["pool", "member"],
        shares="sort_array(collect_list(struct(part_no, share))).share",
    )
    return DonorProportions(components, materialise(share_arrays, "proportions"))


def _sum_untrimmed_lines(
    long_lines: DataFrame, means: DataFrame, components: Sequence[str]
) -> DataFrame:
    """Return partial sums per class and component: ``part``, its master ``whole`` and the count of positive ``donors``.

    Rows are aggregated in wide format, grouped by their trim flags, so that only the small result is unpivoted.
    """
    flags = {"is_donor": IS_DONOR}
    for master in held(long_lines, q.MONEY_MASTER_COLUMNS):
        within_bounds = f"{donor_sort_key(master)} BETWEEN kept['{master}'].lowest_kept AND kept['{master}'].highest_kept"
        flags[f"{master}_trimmed"] = f"{IS_DONOR} AND NOT {within_bounds}"

    def build_master_agg(master: str) -> str:
        trim_flag = f"{master if master in q.MONEY_MASTER_COLUMNS else 'q211'}_trimmed"
        return f"struct({total(master)} AS whole, count_if({master} > 0) AS donors, {trim_flag} AS trimmed)"

    trim_bounds = broadcast_if_small(
        collect_targets_by_class(means, "struct(lowest_kept, highest_kept)", "kept")
    )
    flagged = with_columns(
        long_lines.filter(is_.CLEAR_STATUS).join(trim_bounds, list(CLASS_KEY), "left"),
        flags,
    )
    masters = held(long_lines, q.MASTER_COLUMNS)
    sums = aggregate(
        flagged,
        ["imp_class", "q200", *flags],
        parts=array_of(map(total, components)),
        masters=array_of(map(build_master_agg, masters)),
    )
    master_indices = array_of(
        str(masters.index(q.MASTER_BY_COMPONENT[component])) for component in components
    )
    return (
        sums.selectExpr("*", "posexplode(parts) AS (part_no, part)")
        .withColumn("master", expr(f"masters[{master_indices}[part_no]]"))
        .select("imp_class", "q200", "is_donor", "part_no", "part", "master.*")
        .filter("NOT trimmed")
    )


def split_imputed_money(
    long_lines: DataFrame, proportions: DonorProportions
) -> DataFrame:
    """Split the monetary totals of TMI rows into components, using the shares of the donors used for their means."""
    amounts = {
        component: f"if(imp_marker = 'TMI', {q.MASTER_BY_COMPONENT[component]} * donor_shares[{index}], {component})"
        for index, component in enumerate(proportions.parts)
        if component in q.MONEY_COLUMNS
    }
    return with_columns(proportions.attach(long_lines, "donor_shares"), amounts).drop(
        "donor_shares"
    )


def expand_short_forms(
    short_lines: DataFrame, proportions: DonorProportions
) -> DataFrame:
    """Impute the breakdowns that short forms omit from class shares, falling back to overall civil or defence shares."""
    joined = proportions.attach(
        proportions.attach(short_lines, "class_shares"), "wider_shares"
    )
    totals = {
        f"{master}_whole": f"if({IS_EXPANDABLE}, {coalesce_zero(master)}, NULL)"
        for master in held(short_lines, q.MASTER_COLUMNS)
    }
    amounts = {
        component: f"{q.MASTER_BY_COMPONENT[component]}_whole * coalesce(class_shares[{index}], wider_shares[{index}], 0D)"
        for index, component in enumerate(proportions.parts)
    }
    return with_columns(with_columns(joined, totals), amounts).drop(
        *totals, *DONOR_POOLS
    )


def recompute_long_staff_totals(long_lines: DataFrame) -> DataFrame:
    """Recompute the staff totals of long-form rows from their components. A null component gives a null total."""
    totals = staff_totals(null_as_zero=False)
    return with_columns(
        long_lines,
        {
            name: f"if({is_.LONG}, {sum_expr}, {name})"
            for name, sum_expr in totals.items()
        },
    )


def add_short_staff_totals(expanded: DataFrame) -> DataFrame:
    """Add staff totals by sex to expanded short-form rows, leaving their reported master totals unchanged."""
    totals = staff_totals(null_as_zero=False)
    return with_columns(
        expanded,
        {
            name: sum_expr
            for name, sum_expr in totals.items()
            if name not in q.MASTER_COLUMNS
        },
    )
