"""Null-safe row predicates. None evaluates to null, so each can be negated or combined with ``all_of``."""

from grossup import questionnaire as q
from grossup.functions.sql import all_of, any_of, is_in

CLEAR_STATUS = is_in("status", q.CLEAR_STATUSES)
BAD_STATUS = is_in("status", q.BAD_STATUSES)
UNRETURNED = is_in("status", [q.UNRETURNED_STATUS])

LONG = is_in("formtype", [q.LONG_FORM])
SHORT = is_in("formtype", [q.SHORT_FORM])
SAMPLED = is_in("selectiontype", ["P"])
CENSUS = is_in("selectiontype", ["C"])
IN_REFERENCE_LIST_CELL = is_in("cellnumber", [q.REFERENCE_LIST_CELL])

NONPROFIT = is_in("legalstatus", [q.NONPROFIT_LEGAL_STATUS])
BUSINESS = f"(NOT {NONPROFIT})"
POPULATIONS = {q.BUSINESS: BUSINESS, q.NONPROFIT: NONPROFIT}

UNIT_LEVEL = is_in("instance", [0])
DETAIL = "(instance IS NOT NULL AND instance > 0)"
NO_ACTIVITY = is_in("q604", ["No"])
POSTCODE_ONLY = "(q211 IS NULL AND q601 IS NOT NULL)"

VALID_CLASS = "(imp_class IS NOT NULL AND NOT contains(imp_class, 'nan'))"
RETURNED = is_in("imp_marker", ["R"])
CONSTRUCTED = is_in("imp_marker", ["constructed"])
IMPUTED = is_in("imp_marker", q.IMPUTED_MARKERS)
HAS_HISTORY_MARKER = is_in("imp_marker", q.HISTORY_MARKERS)
USABLE = is_in("imp_marker", q.USABLE_MARKERS)

# Sampled short forms are never imputed, because weighting accounts for their non-response.
IMPUTABLE_FORM = any_of(LONG, all_of(SHORT, CENSUS))

# Manually trimmed or constructed rows are neither imputation donors nor recipients.
IN_IMPUTATION_SCOPE = f"(NOT manual_trim AND NOT {CONSTRUCTED})"

SAMPLED_RETURN = all_of(SAMPLED, CLEAR_STATUS, UNIT_LEVEL, "cellnumber IS NOT NULL")
PUBLISHED = all_of(
    "q211 IS NOT NULL AND q211 > 0", f"NOT {NO_ACTIVITY}", f"NOT {UNIT_LEVEL}"
)
