"""Load the input tables for a run."""

from collections.abc import Callable
from concurrent.futures import Future

from pyspark.sql import DataFrame, SparkSession

from grossup.errors import DataError
from grossup.functions.sql import is_in
from grossup.session import compute_once
from grossup.sources.delimited import read_csv_as_strings
from grossup.sources.files import Location
from grossup.sources.input_schemas import PARSE_ERRORS_COLUMN
from grossup.sources.schemas import (
    TABLE_SCHEMAS,
    UNIT_KEYS,
    Schema,
    conform_to_schema,
    conform_with_parse_errors,
    get_columns_to_parse,
    require_columns,
    with_reference_type,
)
from grossup.sources.scratch import materialise
from grossup.sources.workspace import observe_metrics

# Directory name of the JSON snapshot, which may be stored alongside the tables.
SNAPSHOT_NAME = "snapshot"

# Columns that identify a row to an analyst. Each table uses whichever of them it has.
KEY_COLUMNS = (
    "line_no",
    *UNIT_KEYS,
    "instance",
    "questioncode",
    "site_id",
    "cell_no",
    "mapper",
    "from_code",
)


class InputTables:
    """Input tables in a single directory, each named ``<table>.parquet`` or ``<table>.csv``.

    ``inputs["backdata"]`` returns that table conformed to its declared schema. A missing table or required
    column raises an error that names it. Strings that cannot be parsed as their column's type become null,
    and ``on_parse_errors`` is called with the table name and a DataFrame of those values and their row keys.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        text_references: bool = False,
        on_parse_errors: Callable[[str, DataFrame], None] | None = None,
    ):
        self.spark = spark
        self.text_references = text_references
        self.folder = Location(spark, folder)
        self._on_unreadable = on_parse_errors
        self._loads: dict[str, Future] = {}
        self._stand_ins: dict[str, DataFrame] = {}
        self._raw: dict[str, DataFrame] = {}
        self._delimited: set[str] = set()

    def __getitem__(self, name: str) -> DataFrame:
        if name in self._stand_ins:
            return self._stand_ins[name]
        return compute_once(self._loads, name, lambda: self._load(name))

    def __contains__(self, name: str) -> bool:
        return any(
            (self.folder / f"{name}.{extension}").exists()
            for extension in ("parquet", "csv")
        )

    def __setitem__(self, name: str, rows: DataFrame) -> None:
        """Override the named input table with ``rows``."""
        self._stand_ins[name] = rows

    def declared(self, schema: Schema) -> Schema:
        """Return ``schema`` with the unit reference type that these inputs use."""
        return with_reference_type(schema, "string") if self.text_references else schema

    def identity(self) -> dict[str, str | None]:
        """Return a fingerprint per input, used to check that a stored table was built from the same files."""
        names = [
            name
            for name in self.folder.children()
            if name.partition(".")[0] in (*TABLE_SCHEMAS, SNAPSHOT_NAME)
        ]
        return {name: (self.folder / name).stamp() for name in names}

    def raw(self, name: str) -> DataFrame:
        """Check a table's required columns and return it as stored, including undeclared columns."""
        if name not in self._raw:
            df = self._read(name)
            require_columns(df.columns, TABLE_SCHEMAS[name], name)
            self._raw[name] = df
        return self._raw[name]

    def _load(self, name: str) -> DataFrame:
        raw_df = self.raw(name)
        schema = self.declared(TABLE_SCHEMAS[name])
        if name not in self._delimited and not get_columns_to_parse(raw_df, schema):
            return conform_to_schema(raw_df, schema)
        # Materialise so strings are parsed once rather than on every scan, and count parse errors in the same pass.
        observed_df, observation = observe_metrics(
            conform_with_parse_errors(raw_df, schema),
            lost=f"sum(size({PARSE_ERRORS_COLUMN}))",
        )
        parsed_df = materialise(observed_df, name)
        if self._on_unreadable and observation.get["lost"]:
            key_columns = [key for key in KEY_COLUMNS if key in schema]
            self._on_unreadable(
                name,
                parsed_df.selectExpr(*key_columns, f"inline({PARSE_ERRORS_COLUMN})"),
            )
        return parsed_df.drop(PARSE_ERRORS_COLUMN)

    def _read(self, name: str) -> DataFrame:
        parquet_location = self.folder / f"{name}.parquet"
        csv_location = self.folder / f"{name}.csv"
        if parquet_location.exists():
            return self.spark.read.parquet(parquet_location.path)
        if csv_location.exists():
            self._delimited.add(name)
            return read_csv_as_strings(self.spark, csv_location.path)
        raise DataError(f"table {name} is missing from {self.folder}")

    def edits(self, *files: str) -> DataFrame:
        """Return the rows from the given analyst-edited response files."""
        return self["analyst_edits"].filter(is_in("edit_file", files))

    def flags(self, *files: str) -> DataFrame:
        """Return the rows from the given analyst flag files."""
        return self["analyst_flags"].filter(is_in("flag_file", files))
