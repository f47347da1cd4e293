"""Data quality checks. Results are returned as rows; the checks never fail a job themselves."""

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from grossup import questionnaire as q
from grossup.functions.codes import ROW_SPEND
from grossup.functions.measures import identity_difference, total
from grossup.functions.sql import Scalar, array_of, is_in, literal
from grossup.functions.text import finite_or_null, is_blank
from grossup.operators.frames import aggregate, join_null_safe, with_columns
from grossup.operators.units import first_answer, head_row_struct
from grossup.questionnaire import ROW_KEY, UNIT_KEY

IDENTITY_TOLERANCE = 0.5


def out_of_range(column: str, low: float, high: float) -> str:
    """Return a SQL predicate that flags numbers outside an inclusive range. Nulls are not flagged."""
    return f"({column} < {literal(low)} OR {column} > {literal(high)})"


def not_positive(column: str) -> str:
    """Return a SQL predicate that flags any value that is not a finite positive number."""
    return f"NOT coalesce({finite_or_null(f'try_cast({column} AS double)')} > 0, false)"


def not_in_allowed(column: str, allowed: Iterable[Scalar]) -> str:
    """Return a SQL predicate that flags nulls and values not in ``allowed``."""
    return f"NOT {is_in(column, allowed)}"


def malformed(column: str, pattern: str) -> str:
    """Return a SQL predicate that flags non-blank text that does not fully match ``pattern``."""
    return rf"(NOT {is_blank(column)} AND NOT {column} RLIKE r'^(?:{pattern})\z')"


def verdicts(df: DataFrame, violation_exprs: Mapping[str, str]) -> DataFrame:
    """Evaluate each violation count over ``df``, returning ``check_name``, ``violations`` and ``passed`` per check."""
    counts = aggregate(
        df,
        [],
        {
            name: f"bigint(coalesce({expr}, 0))"
            for name, expr in violation_exprs.items()
        },
    )
    results = counts.unpivot([], list(violation_exprs), "check_name", "violations")
    return with_columns(results, passed="violations = 0")


def check_table(
    df: DataFrame, grain: Sequence[str], predicates: Mapping[str, str]
) -> DataFrame:
    """Check in one pass that a table is non-empty, is unique on ``grain`` and has no rows flagged by ``predicates``."""
    key_counts = aggregate(
        df,
        grain,
        {name: f"count_if({expr})" for name, expr in predicates.items()},
        key_rows="count(*)",
    )
    table_checks = {
        "non_empty": "if(count(*) = 0, 1, 0)",
        "unique_grain": "sum(if(key_rows > 1, key_rows, 0))",
    }
    return verdicts(
        key_counts, {**table_checks, **{name: f"sum({name})" for name in predicates}}
    )


def check_group_sums(
    name: str,
    df: DataFrame,
    keys: Sequence[str],
    column: str,
    expected: float,
    tolerance: float,
) -> DataFrame:
    """Count the groups whose sum of ``column`` differs from ``expected`` by more than ``tolerance``."""
    sums = aggregate(df, keys, amount=total(column))
    return verdicts(
        sums,
        {name: f"count_if(abs(amount - {literal(expected)}) > {literal(tolerance)})"},
    )


def check_reconciles(
    name: str,
    published: DataFrame,
    source: DataFrame,
    keys: Sequence[str],
    column: str,
    tolerance: float,
) -> DataFrame:
    """Count the groups missing from either side, or whose sums of ``column`` differ beyond a relative tolerance."""
    published_sums = aggregate(published, keys, stated=total(column))
    source_sums = aggregate(source, keys, found=total(column))
    is_mismatch = (
        f"coalesce(abs(stated - found) > {literal(tolerance)} * abs(found), true)"
    )
    return verdicts(
        join_null_safe(published_sums, source_sums, keys, "full"),
        {name: f"count_if({is_mismatch})"},
    )


def violated_rules_array(
    identities: Sequence[q.Identity] = q.IDENTITIES,
    inequalities: Mapping[str, tuple[str, str]] | None = None,
    tolerance: float = IDENTITY_TOLERANCE,
) -> str:
    """Return a SQL array expression with a ``rule`` and ``difference`` struct for each rule a row violates."""

    def build_violation_expr(rule: str, difference: str, is_violated: str) -> str:
        return f"if({is_violated}, struct({literal(rule)} AS rule, {difference} AS difference), NULL)"

    diffs = {identity.name: identity_difference(identity) for identity in identities}
    violations = [
        build_violation_expr(rule, diff, f"abs({diff}) > {literal(float(tolerance))}")
        for rule, diff in diffs.items()
    ]
    for rule, (component, total_column) in (inequalities or {}).items():
        violations.append(
            build_violation_expr(
                rule, f"{component} - {total_column}", f"{component} > {total_column}"
            )
        )
    return f"array_compact({array_of(violations)})"


def find_rule_violations(
    df: DataFrame,
    identities: Sequence[q.Identity] = q.IDENTITIES,
    inequalities: Mapping[str, tuple[str, str]] | None = None,
    tolerance: float = IDENTITY_TOLERANCE,
) -> DataFrame:
    """Return a row per total that differs from its components' sum beyond ``tolerance``, and per violated inequality."""
    return df.selectExpr(
        *ROW_KEY, f"inline({violated_rules_array(identities, inequalities, tolerance)})"
    )


def find_spend_without_activity(responses: DataFrame) -> DataFrame:
    """Return the units that report research spend but no research activity."""
    units = aggregate(
        responses.withColumn("row_spend", F.expr(ROW_SPEND)),
        [UNIT_KEY],
        head=head_row_struct(["formtype", "status"]),
        answer=first_answer("q604"),
        spending_rows="count_if(row_spend > 0)",
        spend=total("row_spend", where="row_spend > 0"),
    )
    return units.filter("answer = 'No' AND spending_rows > 0").select(
        UNIT_KEY, "head.*", "spending_rows", "spend"
    )
