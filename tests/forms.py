"""Factories for the synthetic survey returns used as test inputs."""

from datetime import UTC, datetime
from typing import Any

Row = dict[str, Any]

POSTCODES = [
    {"pcd2": "AB1  2CD", "itl": "north"},
    {"pcd2": "AB12 3CD", "itl": "south"},
    {"pcd2": "HO1  1ME", "itl": "south"},
]
CODE_LOOKUPS = [
    {"mapper": "sic_pg_num", "from_code": "10110", "to_code": "1"},
    {"mapper": "pg_num_alpha", "from_code": "1", "to_code": "A"},
    {"mapper": "pg_num_alpha", "from_code": "2", "to_code": "B"},
    {"mapper": "pg_num_alpha", "from_code": "3", "to_code": "C"},
    {"mapper": "itl2", "from_code": "north", "to_code": "N2", "label": "Far north"},
    {"mapper": "itl1", "from_code": "north", "to_code": "N", "label": "North"},
    {"mapper": "itl2", "from_code": "south", "to_code": "S2", "label": "Far south"},
    {"mapper": "itl1", "from_code": "south", "to_code": "S", "label": "South"},
]
LOOKUPS = {"postcode_directory": POSTCODES, "code_lookups": CODE_LOOKUPS}


def unit(reference: int, **cells: Any) -> Row:
    """Build the unit-level columns, defaulting to a census long form with status Clear."""
    defaults = {
        "period": 202312,
        "survey": "002",
        "status": "Clear",
        "statusencoded": "210",
        "formtype": "0001",
    }
    defaults |= {
        "selectiontype": "C",
        "legalstatus": "1",
        "cellnumber": 1,
        "rusic": 10110,
        "employees": 10,
    }
    defaults |= {"employment": 10, "region": "JG", "referencepostcode": "ho1 1me"}
    return {"reference": reference, **defaults, **cells}


def row(reference: int, instance: int | None, **cells: Any) -> Row:
    return unit(reference, instance=instance, **cells)


def long_form(reference: int, *lines: Row, **unit_overrides: Any) -> list[Row]:
    """Build the instance 0 row plus one detail row per item in ``lines``, defaulting to civil and product 1."""
    details = [
        row(reference, n, **{"q200": "C", "q201": 1, **unit_overrides, **line})
        for n, line in enumerate(lines, 1)
    ]
    return [row(reference, 0, **{"q604": "Yes", **unit_overrides}), *details]


def unreturned_form(reference: int, **cells: Any) -> Row:
    return row(reference, None, status="Form sent out", **cells)


def short_form(reference: int, **cells: Any) -> Row:
    """Build a sampled short form with status Clear."""
    return row(reference, 0, **{"formtype": "0006", "selectiontype": "P", **cells})


def backdata_row(reference: int, instance: int = 1, **cells: Any) -> Row:
    defaults = {
        "period": 202212,
        "formtype": 1,
        "q200": "C",
        "q201": "A",
        "imp_class": "C_A",
        "imp_marker": "R",
    }
    return {"reference": reference, "instance": instance, **defaults, **cells}


def answer(
    reference: int,
    instance: int | None,
    code: int,
    response: str | None,
    month: int = 3,
    day: int = 1,
) -> Row:
    created_at = datetime(2024, month, day, 23, 30, tzinfo=UTC)
    return {
        "reference": reference,
        "instance": instance,
        "questioncode": str(code),
        "response": response,
        "createddate": created_at,
    }


def numbered(*lines: Row, **defaults: Any) -> list[Row]:
    """Build the rows of an analyst-supplied file, assigning ``line_no`` sequentially from 1."""
    return [
        {"line_no": line_no, **defaults, **line}
        for line_no, line in enumerate(lines, 1)
    ]
