"""Reshape imputation targets between wide (one column per target) and long (one row per target) format.

In long format, a single sort ranks every class on every variable.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from grossup.functions.sql import array_of, literal
from grossup.operators.frames import aggregate
from grossup.questionnaire import TARGET_COLUMNS_BY_FORM

ALL_TARGETS = tuple(
    dict.fromkeys(
        target for targets in TARGET_COLUMNS_BY_FORM.values() for target in targets
    )
)

# Long and short forms use separate donor pools.
CLASS_KEY = ("formtype", "imp_class")
SERIES_KEY = (*CLASS_KEY, "variable")


def unpivot_targets(targets: Sequence[str], **column_templates: str) -> str:
    """Return a SQL generator expression that emits one row per target imputed for the row's form type.

    The target name goes in ``variable`` and replaces ``{}`` in each column template.
    """

    def target_struct(target: str) -> str:
        fields = (
            f"{template.format(target)} AS {name}"
            for name, template in column_templates.items()
        )
        return f"struct({literal(target)} AS variable, {', '.join(fields)})"

    arrays_by_form = {
        form: array_of(
            target_struct(target)
            for target in targets
            if target in TARGET_COLUMNS_BY_FORM[form]
        )
        for form in TARGET_COLUMNS_BY_FORM
    }
    return f"inline(CASE formtype {' '.join(f'WHEN {literal(form)} THEN {arrays_by_form[form]}' for form in arrays_by_form)} END)"


def collect_targets_by_class(
    df: DataFrame, value_expr: str, output_col: str
) -> DataFrame:
    """Return one row per class, with ``output_col`` holding a small map from each target to its ``value_expr``."""
    return aggregate(
        df,
        CLASS_KEY,
        {output_col: f"map_from_entries(collect_list(struct(variable, {value_expr})))"},
    )
