"""SQL expressions for parsing and normalising text. Unparseable input returns null instead of failing the job."""

import re

from grossup.functions.sql import literal, recode
from grossup.questionnaire import LONG_FORM, SHORT_FORM

# Match decimal notation only. A cast alone would also accept 'NaN', '12d' and hexadecimal.
DECIMAL_PATTERN = r"^ *+[+-]?+([0-9]++\.?+[0-9]*+|\.[0-9]++)([eE][+-]?+[0-9]++)?+ *+\z"
DAY_FIRST_PATTERN = r"^[0-9]{2}/[0-9]{2}/(?!0000)[0-9]{4}\z"
DAY_FIRST_FORMAT = "d/M/yyyy[ H:mm[:ss]]"
TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"

NESTED_TYPES = ("array", "map", "struct")
JSON_OPTIONS = f"map('timestampFormat', {literal(TIMESTAMP_FORMAT)})"


def is_blank(text: str) -> str:
    """Check whether ``text`` is null, empty or only spaces."""
    return f"({text} IS NULL OR trim({text}) = '')"


def finite_or_null(number: str) -> str:
    """Replace NaN and infinities with null. Multiplying any of them by zero gives NaN, which ``nanvl`` catches."""
    return f"nanvl({number} + 0D * {number}, NULL)"


def read_number(text: str) -> str:
    """Parse a finite decimal with optional sign, fraction and exponent as a double."""
    return f"if({text} RLIKE r'{DECIMAL_PATTERN}', {finite_or_null(f'try_cast({text} AS double)')}, NULL)"


def whole(number: str) -> str:
    """Cast a double to bigint, or return null if it has a fractional part."""
    return f"if({number} = rint({number}), try_cast({number} AS bigint), NULL)"


def read_integer(text: str) -> str:
    """Parse an integer within bigint range. Casts via decimal, since a double has only 15 digits of precision."""
    as_double = read_number(text)
    as_decimal = f"try_cast({text} AS decimal(38, 18))"
    as_bigint = f"if({as_decimal} % 1 = 0, try_cast({as_decimal} AS bigint), NULL)"
    return f"CASE WHEN abs({as_double}) BETWEEN 1 AND 1e19 THEN {as_bigint} WHEN {as_double} = 0 THEN 0L END"


def read_flag(text: str) -> str:
    """Parse ``true`` or ``false``, case-insensitively. Other values, including '1' and 'yes', return null."""
    return recode(f"lower(trim({text}))", {"true": True, "false": False})


def read_day_first_date(text: str) -> str:
    """Parse a valid date in strict dd/mm/yyyy format."""
    iso_date = f"concat_ws('-', substr({text}, 7, 4), substr({text}, 4, 2), substr({text}, 1, 2))"
    return (
        f"if({text} RLIKE r'{DAY_FIRST_PATTERN}', try_cast({iso_date} AS date), NULL)"
    )


def parse_cell(text: str, data_type: str) -> str:
    """Parse a cell of a delimited file as ``data_type``.

    Numbers may have thousands separators, integers may end in '.0', and dates may be day-first.
    Also serves as the inverse of ``format_cell``.
    """
    without_commas = f"replace({text}, ',', '')"
    if data_type in ("bigint", "int"):
        integer_text = rf"if(contains({text}, '.'), regexp_replace({without_commas}, r'\.0*\s*$', ''), {without_commas})"
        return f"try_cast({integer_text} AS {data_type})"
    if data_type == "double":
        return finite_or_null(f"try_cast({without_commas} AS double)")
    if data_type == "boolean":
        return read_flag(text)
    if data_type in ("date", "timestamp"):
        day_first = f"try_to_timestamp({text}, '{DAY_FIRST_FORMAT}')"
        return f"coalesce(try_cast({text} AS {data_type}), cast({day_first} AS {data_type}))"
    if data_type.startswith(NESTED_TYPES):
        string_key_schema = re.sub(r"map<\w+(\([0-9,]+\))?,", "map<string,", data_type)
        return f"cast(from_json({text}, {literal(string_key_schema)}, {JSON_OPTIONS}) AS {data_type})"
    return (
        f"try_to_binary({text}, 'hex')"
        if data_type == "binary"
        else f"try_cast({text} AS {data_type})"
    )


def format_cell(value: str, data_type: str) -> str:
    """Serialise a value for a delimited file: nested types as JSON, binary as hex, timestamps with a UTC offset."""
    if data_type.startswith(NESTED_TYPES):
        return f"to_json({value}, {JSON_OPTIONS})"
    if data_type == "timestamp":
        return f"date_format({value}, {literal(TIMESTAMP_FORMAT)})"
    return f"hex({value})" if data_type == "binary" else f"string({value})"


def standard_postcode(text: str) -> str:
    """Normalise to the postcode directory format: upper case, padded to eight characters before the last three.

    Values too short to split are right-padded, and values that are too long return null.
    """
    code = f"upper(replace({text}, ' ', ''))"
    outward = f"substr({code}, 1, length({code}) - 3)"
    return (
        f"CASE WHEN length({code}) < 5 THEN rpad({code}, 8, ' ') "
        f"WHEN length({code}) < 8 THEN concat(rpad({outward}, 5, ' '), substr({code}, -3)) END"
    )


def normalise_formtype(text: str) -> str:
    """Normalise a form type, restoring leading zeros that a spreadsheet may have dropped."""
    variants_by_form = {
        form: (form, str(int(form)), f"{int(form)}.0")
        for form in (LONG_FORM, SHORT_FORM)
    }
    return recode(
        text,
        {
            variant: form
            for form, variants in variants_by_form.items()
            for variant in variants
        },
    )


def to_snake_case(text: str) -> str:
    """Lowercase and trim a label, replacing inner whitespace with underscores. Blank values return null."""
    trimmed = rf"regexp_replace(lower({text}), r'^\s+|\s+$', '')"
    return rf"nullif(regexp_replace({trimmed}, r'\s+', '_'), '')"
