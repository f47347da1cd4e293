"""Column types that callers supply as files, so that a new or retyped column needs no change of code.

These types read text strictly: '1,200' is no number and '1/2/2003' no date. What is lost can be listed.
"""

import tomllib
from collections import Counter
from collections.abc import Callable, Iterable, Mapping
from typing import NamedTuple

from pyspark.sql import DataFrame

from grossup.errors import DataError
from grossup.functions.sql import literal, quoted
from grossup.functions.text import (
    is_blank,
    parse_cell,
    read_day_first_date,
    read_flag,
    read_integer,
    read_number,
)
from grossup.sources.files import Location


class ColumnType(NamedTuple):
    """How values are ``stored``, and the expression that ``read``s one from text."""

    stored: str
    read: Callable[[str], str]


NULLED_SUFFIX = "blanked"
COLUMN_TYPES = {
    "integer": ColumnType("bigint", read_integer),
    "number": ColumnType("double", read_number),
    "text": ColumnType("string", lambda text: text),
    "flag": ColumnType("boolean", read_flag),
    "date": ColumnType("date", read_day_first_date),
    "timestamp": ColumnType("timestamp", lambda text: parse_cell(text, "timestamp")),
    NULLED_SUFFIX: ColumnType("double", lambda text: "double(NULL)"),
}

# What schemas written for pandas call these types, and the keys under which a TOML table may give one.
PANDAS_TYPE_ALIASES = {
    "integer": ("int", "int64"),
    "number": ("float", "float64"),
    "text": ("str", "string", "object"),
    "flag": ("bool", "boolean"),
    "timestamp": ("datetime64[ns]",),
    NULLED_SUFFIX: ("pd.na",),
}
TYPE_KEYS = ("type", "Deduced_Data_Type")

PARSE_ERRORS_COLUMN = "unreadable_cells"
PARSE_ERRORS_TYPE = "array<struct<column_name:string,text:string>>"
TIME_TYPES = ("date", "timestamp", "timestamp_ntz")


class InputSchema:
    """Columns in order, each with the name of one of the ``COLUMN_TYPES``."""

    def __init__(self, types: Mapping[str, str]):
        self.types = dict(types)
        spellings = Counter(name.lower() for name in self.types)
        if alike := [name for name in self.types if spellings[name.lower()] > 1]:
            raise DataError(
                f"columns must differ in more than case: {', '.join(alike)}"
            )

    @classmethod
    def from_files(cls, files: Iterable[Location]) -> "InputSchema":
        """Merge schema files, of which the first to name a column decides its type and place.

        A file is CSV with a line of ``column`` and ``type`` for each column or, if it is named ``.toml``,
        a table for each column with its ``type``. One that is missing or empty, or has an unknown type, is an error.
        A name of digits alone is a question's code, and means that question's column: ``211`` is ``q211``.
        """
        types: dict[str, str] = {}
        for file in files:
            if not (
                entries := (
                    _read_toml_entries(file)
                    if file.name.endswith(".toml")
                    else _read_csv_entries(file)
                )
            ):
                raise DataError(f"schema {file} is empty")
            for name, spelled in entries:
                column = f"q{name}" if name.isdecimal() else name
                types.setdefault(
                    column, _resolve_type_name(spelled, f"{name} in schema {file}")
                )
        return cls(types)

    def only(self, columns: Iterable[str]) -> "InputSchema":
        return InputSchema({name: self.types[name] for name in columns})

    def values(self, rows: DataFrame) -> dict[str, str]:
        """Each column's typed value in ``rows``: null where it cannot be read, or where ``rows`` lacks the column."""
        found = dict(rows.dtypes)

        def value(name: str, declared: ColumnType) -> str:
            if name not in found:
                return f"cast(NULL AS {declared.stored})"
            if found[name] in TIME_TYPES and declared.stored in TIME_TYPES:
                return f"cast({quoted(name)} AS {declared.stored})"
            return (
                quoted(name)
                if found[name] == declared.stored != "double"
                else declared.read(_cast_to_string(name))
            )

        return {
            name: value(name, COLUMN_TYPES[kind]) for name, kind in self.types.items()
        }

    def unreadable(self, rows: DataFrame) -> str:
        """The ``unreadable_cells`` among the declared columns that ``rows`` has."""
        tested = {
            name
            for name in rows.columns
            if self.types.get(name) not in (None, NULLED_SUFFIX, "text")
        }
        return unreadable_cells(
            {name: value for name, value in self.values(rows).items() if name in tested}
        )

    def cast(self, rows: DataFrame) -> DataFrame:
        """Just the declared columns, typed, followed by the row's ``unreadable_cells``."""
        cells = {**self.values(rows), PARSE_ERRORS_COLUMN: self.unreadable(rows)}
        return rows.selectExpr(
            *(f"{sql} AS {quoted(name)}" for name, sql in cells.items())
        )

    def for_export(self, rows: DataFrame) -> DataFrame:
        """Typed rows with their dates written as ``cast`` reads them."""
        cells = {name: quoted(name) for name in self.types}
        dates = {
            name: f"date_format({cells[name]}, 'dd/MM/yyyy')"
            for name in cells
            if self.types[name] == "date"
        }
        return rows.selectExpr(
            *(f"{sql} AS {quoted(name)}" for name, sql in (cells | dates).items())
        )


def unreadable_cells(values: Mapping[str, str]) -> str:
    """An array of the ``column_name`` and ``text`` of each cell that isn't blank but whose value is null, by name."""

    def if_lost(name: str) -> str:
        cell = (
            f"struct({literal(name)} AS column_name, {_cast_to_string(name)} AS text)"
        )
        return f"if({values[name]} IS NULL AND NOT {is_blank(_cast_to_string(name))}, array({cell}), array())"

    # Filtering one array would be interpreted, and would read every cell a second time.
    return f"cast(concat({', '.join(map(if_lost, sorted(values))) or 'array()'}) AS {PARSE_ERRORS_TYPE})"


def _cast_to_string(column: str) -> str:
    return f"cast({quoted(column)} AS string)"


def _read_csv_entries(file: Location) -> list[tuple[str, str]]:
    """The lines of a file, or of the parts of an exported folder."""
    parts = [
        file / name
        for name in sorted(file.children())
        if name.startswith("part-") and name != file.name
    ]
    return [
        (line["column"], line["type"])
        for part in parts or [file]
        for line in part.read_records("column", "type")
    ]


def _read_toml_entries(file: Location) -> list[tuple[str, object]]:
    def spelled(entry: object) -> object:
        return (
            next((entry[key] for key in TYPE_KEYS if key in entry), None)
            if isinstance(entry, dict)
            else entry
        )

    try:
        return [
            (name, spelled(entry))
            for name, entry in tomllib.loads(file.read_text()).items()
        ]
    except tomllib.TOMLDecodeError as fault:
        raise DataError(f"schema {file} is not valid TOML: {fault}") from None


def _resolve_type_name(spelled: object, where: str) -> str:
    for name in COLUMN_TYPES:
        if str(spelled).strip().lower() in (name, *PANDAS_TYPE_ALIASES.get(name, ())):
            return name
    raise DataError(
        f"{where} has the type {spelled!r}, which is none of {', '.join(COLUMN_TYPES)}"
    )
