"""Output layouts loaded from user-supplied files, so adding a layout needs no code change."""

from typing import NamedTuple

from pyspark.sql import DataFrame

from grossup.errors import DataError
from grossup.functions.sql import literal, quoted
from grossup.questionnaire import OTHER_ANSWERS
from grossup.sources.files import Location


class OutputColumn(NamedTuple):
    """A column definition from a layout file. Only ``name`` and ``source`` are required."""

    name: str
    source: str
    label: str = ""
    add: str = ""
    subtract: str = ""


class Layout:
    """The ordered columns of an export, loaded from a CSV file with one record per column."""

    def __init__(self, file: Location):
        records = file.read_records("name", "source")
        self.columns = [
            OutputColumn(*(record.get(field) or "" for field in OutputColumn._fields))
            for record in records
        ]
        if not records or len({column.name.lower() for column in self.columns}) < len(
            records
        ):
            raise DataError(f"layout {file} must list some columns, each name once")

    @property
    def labels(self) -> dict[str, str]:
        return {column.name: column.label for column in self.columns if column.label}

    def apply(self, df: DataFrame) -> DataFrame:
        """Project ``df`` onto the layout's columns. Missing source columns become null; sums treat null as 0.

        If ``df`` has the map of undeclared answers, any ``q<code>`` is also a valid source and yields the raw answer.
        """

        def column_or_null(source: str) -> str:
            return quoted(source) if source in df.columns else "NULL"

        def build_expr(column: OutputColumn) -> str:
            adjustments = [
                (sign, name)
                for sign, name in (("+", column.add), ("-", column.subtract))
                if name
            ]
            if adjustments:
                terms = (
                    f"{sign} coalesce({column_or_null(name)}, 0)"
                    for sign, name in [("", column.source), *adjustments]
                )
                return " ".join(terms)
            if column.source in df.columns:
                return quoted(column.source)
            is_other_answer = OTHER_ANSWERS in df.columns and column.source.startswith(
                "q"
            )
            return (
                f"{OTHER_ANSWERS}[{literal(column.source.removeprefix('q'))}]"
                if is_other_answer
                else "string(NULL)"
            )

        return df.selectExpr(
            *(
                f"{build_expr(column)} AS {quoted(column.name)}"
                for column in self.columns
            )
        )
