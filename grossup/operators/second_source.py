"""Northern Ireland's returns, which arrive already imputed and weighted, in a layout of their own."""

from pyspark.sql import DataFrame

from grossup import questionnaire as q
from grossup.functions.codes import SIZE_BAND
from grossup.functions.measures import civil_or_defence
from grossup.functions.sql import literal
from grossup.operators.corrections import overwrite_cells
from grossup.operators.frames import aggregate, join_skewed, with_columns
from grossup.operators.lookups import add_product_group, add_regions, owner_or_default
from grossup.questionnaire import UNIT_KEY

COLUMN_RENAMES = {
    "ru_ref": "reference",
    "current_sic": "rusic",
    "legal_status": "legalstatus",
    "company_name": "referencename",
    "company_postcode": "referencepostcode",
    "ru_emp": "employment",
    "ru_turnover": "frozenturnover",
    "entref": "enterprisereference",
    "wowref": "wowenterprisereference",
    "ult_foc": "ultfoc",
}
PATCHABLE_COLUMNS = ("q200", "q201", *q.MONEY_COLUMNS, *q.STAFF_QUESTIONS)

# Every row is treated as a single-site detail row with clear status and a weight of 1.
CONSTANT_COLUMNS = {
    "itl": literal(q.NI_LOCAL_AREA),
    "instance": "1L",
    "formtype": literal(q.NI_FORM),
    "form_status": "600",
    "q604": "'Yes'",
    "q602": "100D",
    "a_weight": "1D",
    "g_weight": "1D",
}


def rename(returns: DataFrame) -> DataFrame:
    """Rename columns to the main survey's names, which the other functions in this module expect."""
    return returns.withColumnsRenamed(COLUMN_RENAMES)


def apply_patches(returns: DataFrame, patches: DataFrame) -> DataFrame:
    """Apply each unit's first patch to all its rows, since the source has no row-level key."""
    first_patch_df = aggregate(
        patches,
        [UNIT_KEY],
        patch=f"min_by(struct({', '.join(PATCHABLE_COLUMNS)}), line_no)",
    )
    joined_df = join_skewed(
        returns, first_patch_df, [UNIT_KEY], PATCHABLE_COLUMNS, "left"
    )
    return overwrite_cells(joined_df, PATCHABLE_COLUMNS).drop("patch")


def conform_to_main_survey(returns: DataFrame, code_lookups: DataFrame) -> DataFrame:
    """Conform the returns so they can be unioned with the main survey's published rows. Duplicates are kept."""
    conformed_df = with_columns(
        add_product_group(returns, code_lookups),
        dict(
            zip(
                q.FTE_COLUMNS,
                map(civil_or_defence, q.CIVIL_FTE_QUESTIONS, q.DEFENCE_FTE_QUESTIONS),
            )
        ),
        **dict(zip(q.HEADCOUNT_COLUMNS, q.HEADCOUNT_QUESTIONS)),
        headcount_total="q507 + q508",
        ultfoc=owner_or_default("ultfoc"),
        sizeband=SIZE_BAND,
        **CONSTANT_COLUMNS,
    )
    return add_regions(conformed_df.drop("q201", *q.STAFF_QUESTIONS), code_lookups)
