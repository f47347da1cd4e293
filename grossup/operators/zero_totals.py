"""Fill null addends with zero where their total is zero. Respondents usually leave these blank.

A *pass* applies the identities in order, setting every null addend of a zero total to zero. This can make another
identity's total zero, in the same pass or the next. Each application of an identity is a *step*. The passes are not
run iteratively: a cell is filled at the first step that applies one of its identities after that identity's total
became zero, which is computed from the totals' own steps. Any number of passes therefore costs one scan and no shuffle.
"""

from collections import defaultdict
from collections.abc import Sequence
from graphlib import CycleError, TopologicalSorter

from pyspark.sql import DataFrame

from grossup.errors import SettingsError
from grossup.functions.sql import array_of, literal, quoted
from grossup.operators.frames import project, with_columns
from grossup.questionnaire import IDENTITIES, ROW_KEY, Identity

# Step assigned to a cell that is already zero in the input. The first identity of the first pass is step 0.
REPORTED_ZERO_STEP = -1


def find_filled_cells(
    df: DataFrame,
    id_columns: Sequence[str] = ROW_KEY,
    identities: Sequence[Identity] = IDENTITIES,
) -> DataFrame:
    """Return one row per cell filled in any pass, with ``id_columns``, ``column_name``, ``rule`` and ``fill_pass``."""
    addends = list(_group_rules_by_addend(identities))
    rule_names = array_of(literal(identity.name) for identity in identities)
    steps_expr = f"posexplode({array_of(quoted(_zero_step_column(name)) for name in addends)}) AS (place, step)"
    return (
        _with_zero_steps(df, identities, "true")
        .selectExpr(*map(quoted, id_columns), steps_expr)
        .filter(f"step > {REPORTED_ZERO_STEP}")
        .selectExpr(
            *map(quoted, id_columns),
            f"{array_of(map(literal, addends))}[place] AS column_name",
            f"{rule_names}[step % {len(identities)}] AS rule",
            f"step div {len(identities)} + 1 AS fill_pass",
        )
    )


def fill_zero_parts(
    df: DataFrame,
    where: str = "true",
    passes: int | None = 1,
    identities: Sequence[Identity] = IDENTITIES,
) -> DataFrame:
    """Fill the null addends of zero totals in rows matching ``where``, leaving other rows unchanged.

    ``passes`` limits the number of passes applied; ``None`` means no limit.
    """
    step_condition = (
        "IS NOT NULL" if passes is None else f"< {passes * len(identities)}"
    )
    fill_exprs = {
        name: f"if({quoted(_zero_step_column(name))} {step_condition}, 0, NULL)"
        for name in _group_rules_by_addend(identities)
    }
    output_exprs = {
        name: f"coalesce({quoted(name)}, {fill_expr})"
        for name, fill_expr in fill_exprs.items()
    }
    return project(_with_zero_steps(df, identities, where), df.columns, **output_exprs)


def _zero_step_column(column: str) -> str:
    return f"{column}_zero_at"


def _group_rules_by_addend(identities: Sequence[Identity]) -> dict[str, dict[int, str]]:
    """Map each addend to ``{identity index: total column}`` for the identities it appears in."""
    rules = defaultdict(dict)
    for index, identity in enumerate(identities):
        for addend in identity.addends:
            rules[addend][index] = identity.total
    return dict(rules)


def _with_zero_steps(
    df: DataFrame, identities: Sequence[Identity], where: str
) -> DataFrame:
    """Add the step at which each cell becomes zero, or null if it never does.

    Columns are added in topological order, with totals before their addends.
    """
    rules = _group_rules_by_addend(identities)

    def build_step_expr(name: str) -> str:
        earliest_steps = {
            index: f"({quoted(_zero_step_column(total))} + 1)"
            for index, total in rules.get(name, {}).items()
        }
        candidate_steps = [
            f"{earliest} + pmod({index} - {earliest}, {len(identities)})"
            for index, earliest in earliest_steps.items()
        ]
        first_step = (
            f"least({', '.join(candidate_steps)}, NULL)" if candidate_steps else "NULL"
        )
        return f"CASE WHEN {quoted(name)} IS NULL THEN {first_step} WHEN {quoted(name)} = 0 AND is_repaired THEN {REPORTED_ZERO_STEP} END"

    sorter = TopologicalSorter(
        {addend: totals.values() for addend, totals in rules.items()}
    )
    try:
        sorter.prepare()
    except CycleError as exc:
        raise SettingsError(
            f"a total cannot be a part of itself: {' in '.join(reversed(exc.args[1]))}"
        ) from None
    df = with_columns(df, is_repaired=where)
    while ready_columns := sorter.get_ready():
        df = with_columns(
            df,
            {_zero_step_column(name): build_step_expr(name) for name in ready_columns},
        )
        sorter.done(*ready_columns)
    return df
