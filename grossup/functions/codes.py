"""SQL expressions for codes and bands derived from a row's own columns."""

from grossup import questionnaire as q
from grossup.functions.sql import first_true_name, is_in, recode
from grossup.functions.text import standard_postcode

SURVEY_TYPE = (
    f"if(legalstatus <=> '{q.NONPROFIT_LEGAL_STATUS}', '{q.NONPROFIT}', '{q.BUSINESS}')"
)
PERIOD_YEAR = "period div 100"
DIVISION = "rusic div 1000"
FORM_STATUS = recode("statusencoded", q.FORM_STATUS_CODES)
AREA = first_true_name(
    {
        "area_se": is_in("region", q.SOUTH_EAST_REGIONS),
        "area_oth": is_in("region", q.OTHER_GB_REGIONS),
    }
)
COUNTRY = first_true_name(
    {
        country: is_in("region", regions)
        for country, regions in q.REGIONS_BY_COUNTRY.items()
    }
)
SIZE_BAND = (
    "nullif("
    + " + ".join(f"int(employment >= {bound})" for bound in q.SIZE_BAND_LOWER_BOUNDS)
    + ", 0)"
)

# Work location: the reported site postcode, falling back to the unit's postcode.
ROW_POSTCODE = standard_postcode("coalesce(q601, referencepostcode)")

# Long forms report spend per product line, short forms as one total.
ROW_SPEND = "coalesce(q211, q709)"

# Imputation classes. Null codes become 'nan', which marks the class as invalid.
BUSINESS_CLASS = (
    "concat(coalesce(q200, 'nan'), '_', coalesce(pg_alpha, 'nan'), "
    f"if(cellnumber <=> {q.REFERENCE_LIST_CELL}, '_{q.REFERENCE_LIST_CELL}', ''))"
)
NONPROFIT_CLASS = f"coalesce({AREA}, 'nan')"


def encode_yes_no(answer: str) -> str:
    """Encode 'Yes' as 1, 'No' as 2 and anything else as 3."""
    return recode(answer, {"Yes": 1, "No": 2}, otherwise="3")


def to_utc_date(timestamp: str) -> str:
    """Convert a timestamp to its UTC date, regardless of the session time zone."""
    return f"date_from_unix_date(int(floor(unix_seconds({timestamp}) / 86400)))"
