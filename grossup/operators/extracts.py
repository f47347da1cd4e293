"""Row-level extracts for downstream teams, each in the fixed column order that its consumers expect."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from grossup import questionnaire as q
from grossup.functions import predicates as is_
from grossup.functions.codes import encode_yes_no
from grossup.functions.measures import (
    COMPOSITE_MEASURES,
    sum_columns,
    headcount_share,
    round_to_thousands,
    coalesce_zero,
    total,
)
from grossup.functions.sql import all_of, is_in
from grossup.operators.frames import (
    aggregate,
    apply_layout,
    project,
    union_all,
    with_columns,
)
from grossup.operators.imputation.prepare import fill_zeros
from grossup.operators.sites import PRODUCT_KEY
from grossup.operators.weights import WEIGHT_COLUMNS, apply_weights

PUBLISHED_NAMES = {"foreign_owner": "ultfoc", "product_group": "pg_alpha"}

SHORT_FORM_LAYOUT = (
    *"reference period_year form_status ua_county employment wowenterprisereference rusic".split(),
    *"foreign_owner product_group sizeband q604 q605".split(),
    *q.SHORT_FORM_QUESTIONS,
    *"headcount_civil headcount_defence q713 q714".split(),
)
LONG_FORM_LAYOUT = (
    *"reference instance period_year formtype form_status employment rusic foreign_owner q200 product_group".split(),
    *q.VALUE_COLUMNS,
)
MICRODATA_LAYOUT = (
    *"reference period_year formtype form_status rusic employment sizeband ultfoc itl q602".split(),
    *PRODUCT_KEY,
    *q.VALUE_COLUMNS,
    *COMPOSITE_MEASURES,
)
ENTERPRISE_COLUMNS = ("enterprisereference", "wowenterprisereference", "frozenturnover")

# The archive schema includes legacy fields and questions that the survey no longer populates.
ARCHIVE_BLANK_COLUMNS = (
    "freeze_id",
    "period",
    "cell_id",
    "period_contributor_id",
    "data_source",
)
RETIRED_QUESTIONS = q.question_columns(
    208, 213, 215, 217, 224, *range(230, 237), *range(238, 242), *range(252, 259)
)
ARCHIVE_ANSWERS = q.question_columns(251, 307, 308, 309)
ARCHIVE_CATEGORIES = {
    "period_year": "period_year",
    "sizeband": "sizeband",
    "civ_or_def": "q200",
    "product_group": "pg_alpha",
    "ru_ref": "reference",
    "form_type": "formtype",
    "form_status": "form_status",
    "employee_count": "employment",
    "wowentref": "wowenterprisereference",
    "current_sic": "rusic",
    "foreign_owner": "ultfoc",
}
ARCHIVE_LAYOUT = (
    *ARCHIVE_BLANK_COLUMNS,
    *ARCHIVE_CATEGORIES,
    *sorted(q.MONEY_COLUMNS + RETIRED_QUESTIONS),
    *q.STAFF_COLUMNS,
    *ARCHIVE_ANSWERS,
)

# The national accounts report software separately from equipment.
# Maps each national accounts code to (source question, sign of the software adjustment).
SOFTWARE_ADJUSTMENTS = {
    "q0202": ("q210", "+"),
    "q0208": ("q209", "-"),
    "q0222": ("q211", "+"),
}
ACCOUNTS_LABELS = {
    "reference": "Reporting unit",
    "instance": "Site line",
    "q200": "Civil or defence",
    "pg_alpha": "Product group",
    "pg_numeric": "Product number",
    "form_status": "Form status",
    "postcode": "Site postcode",
    "q0202": "Capital spend with software",
    "q0208": "Equipment without software",
    "q0222": "In-house spend with software",
    "q202": "Salaries and wages",
    "q203": "Other current spend",
    "q204": "Current spend",
    "q205": "Basic research",
    "q206": "Applied research",
    "q207": "Experimental development",
    "q212": "Own funds",
    "q214": "Funds from UK government",
    "q216": "Funds from other UK businesses",
    "q218": "All funds",
    "q219": "Land",
    "q220": "Buildings",
    "q221": "Software",
    "q222": "Materials",
    "q223": "Services",
    "q225": "Results owned by the unit",
    "q226": "Results owned by UK government",
    "q227": "Results owned by other UK businesses",
    "q228": "Results owned by other UK bodies",
    "q229": "Results owned by the group abroad",
    "q237": "Results freely available",
    "q242": "Funds from UK non-profits",
    "q243": "Funds from the group abroad",
    "q244": "Funds from other businesses abroad",
    "q245": "Funds from governments abroad",
    "q246": "Funds from higher education abroad",
    "q247": "Funds from non-profits abroad",
    "q248": "Funds from international organisations",
    "q249": "Other funds from abroad",
    "q250": "Funds from UK higher education",
    "q302": "Purchases in the UK",
    "q303": "Purchases abroad with government funds",
    "q304": "Other purchases abroad",
    "q305": "All purchases",
    "emp_researcher": "Researchers, full-time equivalent",
    "emp_technician": "Technicians, full-time equivalent",
    "emp_other": "Other staff, full-time equivalent",
    "emp_total": "All staff, full-time equivalent",
    "headcount_res_m": "Researchers, male",
    "headcount_res_f": "Researchers, female",
    "headcount_tec_m": "Technicians, male",
    "headcount_tec_f": "Technicians, female",
    "headcount_oth_m": "Other staff, male",
    "headcount_oth_f": "Other staff, female",
    "headcount_tot_m": "All staff, male",
    "headcount_tot_f": "All staff, female",
    "headcount_total": "All staff",
}

CLEAR_SHORT_FORM = all_of(is_.SHORT, is_.UNIT_LEVEL, is_in("form_status", [600, 800]))


def short_form(units: DataFrame) -> DataFrame:
    """Build the weighted extract of clear short forms from their mapped head rows, including zero-spend units."""
    responses = fill_zeros(
        units.filter(CLEAR_SHORT_FORM), q.SHORT_FORM_QUESTIONS, is_.CLEAR_STATUS
    )
    return project(
        apply_weights(responses),
        SHORT_FORM_LAYOUT,
        **PUBLISHED_NAMES,
        ua_county="itl",
        headcount_civil=headcount_share("q706"),
        headcount_defence=headcount_share("q707"),
        q713=encode_yes_no("q713"),
        q714=encode_yes_no("q714"),
    )


def long_form(base: DataFrame, ni: DataFrame | None) -> DataFrame:
    """Build the extract of weighted product-by-site long-form rows, unioned with the NI rows."""
    return project(
        _union_gb_ni(base.filter(is_.LONG), ni), LONG_FORM_LAYOUT, **PUBLISHED_NAMES
    )


def disclosure_microdata(publishable: DataFrame, ni: DataFrame | None) -> DataFrame:
    """Return unweighted microdata with its weight columns. Disclosure suppression is left to the consumer."""
    return _select_microdata(_union_gb_ni(publishable, ni), after=WEIGHT_COLUMNS)


def regional_microdata(base: DataFrame, ni: DataFrame | None) -> DataFrame:
    """Return weighted microdata with a ``scope``: 'GB' for units registered in a GB region, 'NI' for ``ni`` rows."""
    gb = base.filter(is_in("region", q.GB_REGIONS)).withColumn("scope", lit("GB"))
    return _select_microdata(
        _union_gb_ni(gb, ni).fillna({"scope": "NI"}), before=("scope",)
    )


def archive(
    base: DataFrame, ni: DataFrame | None, merge_sites: bool = False
) -> DataFrame:
    """Return the GB and NI rows in the archive layout. ``merge_sites`` sums rows that differ only by site."""
    dimensions = {
        **ARCHIVE_CATEGORIES,
        **{answer: encode_yes_no(answer) for answer in ARCHIVE_ANSWERS},
    }
    df = project(_union_gb_ni(base, ni), (*dimensions, *q.VALUE_COLUMNS), **dimensions)
    if merge_sites:
        df = aggregate(
            df, list(dimensions), {name: total(name) for name in q.VALUE_COLUMNS}
        )
    return apply_layout(df, ARCHIVE_LAYOUT, **dict.fromkeys(RETIRED_QUESTIONS, "0D"))


def national_accounts(base: DataFrame) -> DataFrame:
    """Return non-profit results with monetary values in thousands and software spend reclassified."""
    scaled = with_columns(
        base, {name: round_to_thousands(name) for name in q.MONEY_COLUMNS}
    )
    adjusted = {
        code: f"{coalesce_zero(source)} {sign} {coalesce_zero('q221')}"
        for code, (source, sign) in SOFTWARE_ADJUSTMENTS.items()
    }
    return project(scaled, tuple(ACCOUNTS_LABELS), **adjusted)


def _union_gb_ni(gb: DataFrame, ni: DataFrame | None) -> DataFrame:
    return gb if ni is None else union_all(gb, ni)


def _select_microdata(
    df: DataFrame, before: tuple[str, ...] = (), after: tuple[str, ...] = ()
) -> DataFrame:
    composites = {
        name: sum_columns(components) for name, components in COMPOSITE_MEASURES.items()
    }
    return project(
        df, (*before, *MICRODATA_LAYOUT, *after, *ENTERPRISE_COLUMNS), **composites
    )
