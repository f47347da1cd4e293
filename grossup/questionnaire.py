"""Questionnaire definitions: columns, code lists and validation rules for totals.

A *unit* is a reporting business, identified by ``reference``. Its ``instance`` 0 holds
unit-level answers, each higher instance is a *detail row* for a product, a site or both,
and a non-responding unit has a single row with a null instance. The row with the lowest
instance is the unit's *head row*.
"""

from typing import NamedTuple


def question_columns(*codes: int) -> tuple[str, ...]:
    """Convert question codes to column names, e.g. 211 to ``q211``."""
    return tuple(f"q{code}" for code in codes)


UNIT_KEY = "reference"
ROW_KEY = ("reference", "instance")

# Code values used on the register and in the published files.
LONG_FORM = "0001"
SHORT_FORM = "0006"
NI_FORM = "0003"
BUSINESS, NONPROFIT = "business", "nonprofit"
NONPROFIT_LEGAL_STATUS = "7"
CLEAR_STATUSES = ("Clear", "Clear - overridden")
UNRETURNED_STATUS = "Form sent out"
BAD_STATUSES = (UNRETURNED_STATUS, "Check needed")
PLACEHOLDER_STATUSES = (
    UNRETURNED_STATUS,
    "Ceased trading (NIL4)",
    "Out of scope (NIL3)",
    "Dormant (NIL5)",
)
REFERENCE_LIST_CELL = 817
CELL_RANGE = (1, REFERENCE_LIST_CELL)
SOUTH_EAST_REGIONS = ("JG", "GF", "GG", "HH")
OTHER_GB_REGIONS = ("AA", "BA", "BB", "DC", "ED", "FE", "KJ", "WW", "XX")
NI_REGION = "YY"
NI_LOCAL_AREA = "N92000002"
GB_REGIONS = SOUTH_EAST_REGIONS + OTHER_GB_REGIONS
REGIONS_BY_COUNTRY = {
    "England": ("AA", "BA", "BB", "DC", "ED", "FE", "GF", "GG", "HH", "JG", "KJ"),
    "Wales": ("WW",),
    "Scotland": ("XX",),
    "Northern Ireland": (NI_REGION,),
}

# Maps the collection system's status code to the published form status.
FORM_STATUS_CODES = {
    "100": 200,
    "101": 100,
    "102": 1000,
    "200": 400,
    "201": 500,
    "210": 600,
    "211": 800,
    "302": 1200,
    "303": 1300,
    "304": 900,
    "309": 1400,
}

# Minimum employment for size bands 1 to 6.
SIZE_BAND_LOWER_BOUNDS = (0, 10, 20, 50, 100, 250)

# Imputation markers: returned (R), carried forward (CF), mean of ratios (MoR), trimmed mean (TMI).
IMPUTED_MARKERS = ("CF", "MoR", "TMI")
HISTORY_MARKERS = ("R", *IMPUTED_MARKERS)
USABLE_MARKERS = (*HISTORY_MARKERS, "constructed")

# Unit attributes from the register, denormalised onto each of the unit's rows.
UNIT_COLUMN_TYPES = {
    "period": "bigint",
    "survey": "string",
    "status": "string",
    "statusencoded": "string",
    "formtype": "string",
    "selectiontype": "string",
    "legalstatus": "string",
    "cellnumber": "bigint",
    "rusic": "bigint",
    "employees": "bigint",
    "employment": "bigint",
    "frozenturnover": "bigint",
    "enterprisereference": "bigint",
    "wowenterprisereference": "bigint",
    "region": "string",
    "referencepostcode": "string",
}
UNIT_COLUMNS = tuple(UNIT_COLUMN_TYPES)

# The four master totals and their components: in-house spend, purchases, full-time equivalents, headcount.
BREAKDOWNS = {
    "q211": question_columns(
        *range(202, 208),
        209,
        210,
        212,
        214,
        216,
        *range(218, 224),
        *range(225, 230),
        237,
    )
    + question_columns(*range(242, 251)),
    "q305": question_columns(302, 303, 304),
    "emp_total": ("emp_researcher", "emp_technician", "emp_other"),
    "headcount_total": tuple(
        f"headcount_{role}_{sex}" for role in ("res", "tec", "oth") for sex in "mf"
    ),
}
MASTER_COLUMNS = tuple(BREAKDOWNS)
MASTER_BY_COMPONENT = {
    component: master
    for master, components in BREAKDOWNS.items()
    for component in components
}
MONEY_MASTER_COLUMNS = ("q211", "q305")

MONEY_COLUMNS = tuple(
    sorted((*MONEY_MASTER_COLUMNS, *BREAKDOWNS["q211"], *BREAKDOWNS["q305"]))
)
FTE_COLUMNS = (*BREAKDOWNS["emp_total"], "emp_total")
HEADCOUNT_COLUMNS = (
    *BREAKDOWNS["headcount_total"],
    "headcount_tot_m",
    "headcount_tot_f",
)
STAFF_COLUMNS = (*FTE_COLUMNS, *HEADCOUNT_COLUMNS, "headcount_total")
VALUE_COLUMNS = MONEY_COLUMNS + STAFF_COLUMNS
SPEND_COLUMNS = ("q211",)
SPEND_AND_STAFF_COLUMNS = SPEND_COLUMNS + STAFF_COLUMNS

# Columns imputed directly for each form type; the rest are derived from them.
TARGET_COLUMNS_BY_FORM = {
    LONG_FORM: (
        *MONEY_MASTER_COLUMNS,
        *BREAKDOWNS["emp_total"],
        *BREAKDOWNS["headcount_total"],
    ),
    SHORT_FORM: MASTER_COLUMNS,
}

# Unit-level staff questions on the long form, in the same order as the staff columns derived from them.
CIVIL_FTE_QUESTIONS = question_columns(405, 407, 409, 411)
DEFENCE_FTE_QUESTIONS = question_columns(406, 408, 410, 412)
HEADCOUNT_QUESTIONS = question_columns(*range(501, 509))
STAFF_QUESTIONS = question_columns(*range(405, 413)) + HEADCOUNT_QUESTIONS

SHORT_FORM_QUESTIONS = question_columns(*range(701, 708))
SHORT_FORM_TOTALS = question_columns(709, 710, 711)

NUMERIC_COLUMNS = tuple(
    sorted(
        (
            *MONEY_COLUMNS,
            *STAFF_QUESTIONS,
            "q602",
            *SHORT_FORM_QUESTIONS,
            *SHORT_FORM_TOTALS,
        )
    )
)
TEXT_ANSWER_COLUMNS = question_columns(
    200, 251, 307, 308, 309, 601, 604, 605, 708, 712, 713, 714
)
ANSWER_COLUMNS = tuple(sorted((*NUMERIC_COLUMNS, *TEXT_ANSWER_COLUMNS, "q201")))
ANSWER_TYPES = {
    name: "string" if name in TEXT_ANSWER_COLUMNS else "double"
    for name in ANSWER_COLUMNS
} | {"q201": "bigint"}
RESPONSE_COLUMNS = ROW_KEY + UNIT_COLUMNS + ANSWER_COLUMNS

# Map column from question code to raw answer, for questions without a dedicated column.
OTHER_ANSWERS = "other_answers"
OTHER_ANSWERS_TYPE = "map<string,string>"


class Identity(NamedTuple):
    """A validation rule that the ``addends`` columns sum to the ``total`` column."""

    name: str
    addends: tuple[str, ...]
    total: str


# In dependency order: each total is defined before it is used as an addend.
MONEY_IDENTITIES = (
    Identity("purchases_split", question_columns(222, 223), "q203"),
    Identity("sal_oth_expend", question_columns(202, 203), "q204"),
    Identity("research_expend", question_columns(205, 206, 207), "q204"),
    Identity("capex", question_columns(219, 220, 209), "q210"),
    Identity("intram", question_columns(204, 210), "q211"),
    Identity("funding", question_columns(212, 214, 216, *range(242, 251)), "q218"),
    Identity("ownership", question_columns(*range(225, 230), 237), "q218"),
    Identity("equality", question_columns(211), "q218"),
    Identity("purchases", question_columns(302, 303, 304), "q305"),
)
IDENTITIES = (
    *MONEY_IDENTITIES,
    Identity("emp_civil", question_columns(405, 407, 409), "q411"),
    Identity("emp_defence", question_columns(406, 408, 410), "q412"),
    Identity("headcount_tot_m", question_columns(501, 503, 505), "q507"),
    Identity("headcount_tot_f", question_columns(502, 504, 506), "q508"),
    Identity("sf_expend", question_columns(701, 702), "q709"),
    Identity("sf_purchases", question_columns(703, 704), "q710"),
    Identity("sf_fte", question_columns(706, 707), "q711"),
)

# Maps rule name to (component, total), where the component must not exceed the total.
INEQUALITIES = {
    "software_within_equipment": ("q221", "q209"),
    "salaries_within_spend": ("q202", "q211"),
}
