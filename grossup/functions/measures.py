"""SQL expressions for monetary and staffing measures."""

from collections.abc import Iterable

from grossup.questionnaire import BREAKDOWNS, Identity, question_columns

# Published measures that sum several questions: land and buildings, other overseas funds, other funds.
COMPOSITE_MEASURES = {
    "c_lnd_bl": question_columns(219, 220),
    "ovss_oth": question_columns(243, 244, 245, 246, 247, 249),
    "oth_sc": question_columns(242, 248, 250),
}


def coalesce_zero(value: str) -> str:
    return f"coalesce({value}, 0D)"


def sum_columns(columns: Iterable[str], null_as_zero: bool = True) -> str:
    """Sum ``columns`` row-wise, from left to right."""
    return (
        "("
        + " + ".join(
            coalesce_zero(column) if null_as_zero else column for column in columns
        )
        + ")"
    )


def total(value: str, where: str | None = None) -> str:
    """Sum ``value`` over a group, ignoring nulls and returning 0 if there are no values."""
    return coalesce_zero(
        f"sum(if({where}, {value}, NULL))" if where else f"sum({value})"
    )


def round_staff(value: str) -> str:
    """Round half-even to four decimal places, using floating-point arithmetic to match the published series."""
    return f"(rint(({value}) * 10000D) / 10000D)"


def round_half_up(value: str) -> str:
    return f"floor(({value}) + 0.5D)"


def round_to_thousands(amount: str) -> str:
    """Convert positive amounts to whole thousands, rounding half-even. Other values are sentinel codes, left as is."""
    return f"if({amount} > 0, rint({amount} / 1000D), {amount})"


def identity_difference(identity: Identity) -> str:
    """Return the sum of the addends minus the total, or null if the total is null."""
    return f"({sum_columns(identity.addends)} - {identity.total})"


def staff_totals(null_as_zero: bool, suffix: str = "") -> dict[str, str]:
    """Build the four staff totals from their components. ``suffix`` applies to both input and output column names."""

    def sum_components(total_column: str, sex_suffix: str = "") -> str:
        return sum_columns(
            [
                column + suffix
                for column in BREAKDOWNS[total_column]
                if column.endswith(sex_suffix)
            ],
            null_as_zero,
        )

    male_total = sum_components("headcount_total", "_m")
    female_total = sum_components("headcount_total", "_f")
    return {
        f"emp_total{suffix}": sum_components("emp_total"),
        f"headcount_tot_m{suffix}": male_total,
        f"headcount_tot_f{suffix}": female_total,
        f"headcount_total{suffix}": f"({male_total} + {female_total})",
    }


def headcount_share(fte: str) -> str:
    """Apportion a short form's headcount by its civil or defence share of full-time equivalents."""
    return f"if(q706 + q707 > 0, {round_staff(f'(q705 * {fte}) / (q706 + q707)')}, 0D)"


def civil_or_defence(civil: str, defence: str) -> str:
    """Select ``civil`` or ``defence`` based on ``q200``, or null if it is neither."""
    return f"CASE q200 WHEN 'C' THEN {civil} WHEN 'D' THEN {defence} END"
