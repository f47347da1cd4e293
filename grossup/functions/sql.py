"""Helpers for building Spark SQL expression strings."""

from collections.abc import Iterable, Mapping

Scalar = str | int | float | bool | None


def quoted(name: str) -> str:
    """Quote and escape a column name, so that names such as ``211`` and ``Total spend`` are valid identifiers."""
    return "`" + name.replace("`", "``") + "`"


def literal(value: Scalar) -> str:
    """Format a SQL literal. Floats are marked as doubles, since Spark would otherwise parse them as decimals."""
    if value is None:
        return "NULL"
    if isinstance(value, str):
        return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"
    return f"{value!r}D" if isinstance(value, float) else str(value)


def is_in(value: str, choices: Iterable[Scalar]) -> str:
    """Build a null-safe ``IN`` predicate. It is false for null, so its negation keeps nulls."""
    in_list = ", ".join(map(literal, choices))
    return f"({value} IS NOT NULL AND {value} IN ({in_list}))" if in_list else "false"


def all_of(*conditions: str) -> str:
    return (
        "(" + " AND ".join(f"({condition})" for condition in conditions) + ")"
        if conditions
        else "true"
    )


def any_of(*conditions: str) -> str:
    return (
        "(" + " OR ".join(f"({condition})" for condition in conditions) + ")"
        if conditions
        else "false"
    )


def array_of(items: Iterable[str]) -> str:
    return f"array({', '.join(items)})"


def recode(
    value: str, mapping: Mapping[Scalar, Scalar], otherwise: str = "NULL"
) -> str:
    """Build a ``CASE`` expression that looks up ``value`` in a small mapping."""
    branches = " ".join(
        f"WHEN {literal(old)} THEN {literal(new)}" for old, new in mapping.items()
    )
    return f"CASE {value} {branches} ELSE {otherwise} END"


def first_true_name(conditions: Mapping[str, str]) -> str:
    """Return the name of the first true condition, or null if there is none."""
    branches = " ".join(
        f"WHEN {condition} THEN {literal(name)}"
        for name, condition in conditions.items()
    )
    return f"CASE {branches} END"


def true_condition_names(conditions: Mapping[str, str]) -> str:
    """Return a sorted array of the names of all true conditions."""
    names = array_of(
        f"if({conditions[name]}, {literal(name)}, '')" for name in sorted(conditions)
    )
    return f"array_remove({names}, '')"
