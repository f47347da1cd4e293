"""Helpers for building small inputs and comparing results."""

import csv
import json
import math
from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager
from pathlib import Path
from typing import Any

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from grossup.sources.schemas import TABLE_SCHEMAS

ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "boolean": pa.bool_(),
    "timestamp": pa.timestamp("us", tz="UTC"),
}


def make_arrow_table(
    schema: Mapping[str, str], rows: Iterable[Mapping[str, Any]]
) -> pa.Table:
    """Build an Arrow table from dict rows, filling omitted columns with null."""
    rows = list(rows)
    assert all(
        set(row) <= set(schema) for row in rows
    ), "a row names a column that the schema lacks"
    return pa.Table.from_pylist(
        rows,
        pa.schema({name: ARROW_TYPES[data_type] for name, data_type in schema.items()}),
    )


def make_df(
    spark: SparkSession,
    schema: str | Mapping[str, str],
    rows: Iterable[Mapping[str, Any]],
) -> DataFrame:
    """Build a DataFrame from dict rows. ``schema`` is an input table name or a column-to-type mapping."""
    return spark.createDataFrame(
        make_arrow_table(
            TABLE_SCHEMAS[schema] if isinstance(schema, str) else schema, rows
        )
    )


def write_inputs(folder: Path, **tables: Iterable[Mapping[str, Any]]) -> str:
    """Write all input tables to ``folder`` as Parquet and return its path. Omitted tables are written empty."""
    folder.mkdir(exist_ok=True)
    for name, schema in TABLE_SCHEMAS.items():
        pq.write_table(
            make_arrow_table(schema, tables.get(name, [])), folder / f"{name}.parquet"
        )
    return str(folder)


def run_sql(sql: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for name in TABLE_SCHEMAS:
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'"
            )
        return pa.table(connection.sql(sql))


def values(data: DataFrame | pa.Table, *columns: str) -> list[tuple]:
    """Return the given columns (all by default) as a sorted list of row tuples, nulls last."""
    if isinstance(data, DataFrame):
        data = (data.select(*columns) if columns else data).toArrow()
    return sorted(
        zip(*(data[name].to_pylist() for name in columns or data.column_names)),
        key=_sort_key,
    )


def _sort_key(row: tuple) -> tuple:
    return tuple(
        (value is None, float(f"{value:.6e}") if isinstance(value, float) else value)
        for value in row
    )


def _values_match(left: Any, right: Any) -> bool:
    if isinstance(left, float) and isinstance(right, int | float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)
    return left == right


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert equal columns and rows, ignoring row order and floating-point error caused by summation order."""
    actual, expected = (
        data.toArrow() if isinstance(data, DataFrame) else data
        for data in (actual, expected)
    )
    assert (
        actual.column_names == expected.column_names
    ), f"{actual.column_names} are not {expected.column_names}"
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} rows instead of {expected.num_rows}"
    columns = sorted(
        actual.column_names,
        key=lambda name: pa.types.is_floating(actual.schema.field(name).type),
    )
    for actual_row, expected_row in zip(
        values(actual, *columns), values(expected, *columns)
    ):
        mismatches = {
            name: pair
            for name, *pair in zip(columns, actual_row, expected_row)
            if not _values_match(*pair)
        }
        assert not mismatches, f"row {actual_row[:5]} differs: {mismatches}"


def read_export(path: str | Path) -> list[dict[str, str]]:
    """Read the rows of an exported CSV directory in file order, as a non-Spark consumer would."""
    rows = []
    for part_file in sorted(Path(path).rglob("part-*.csv")):
        with part_file.open(newline="", encoding="utf-8") as csv_file:
            rows.extend(csv.DictReader(csv_file))
    return rows


def get_export_path(folder: Path, name: str, start: int = 1) -> Path:
    """Return the CSV directory exported as ``name`` by a job's ``start``-th attempt."""
    (path,) = (folder / f"files-{start}").glob(f"*[0-9]_{name}_??-??-??_v*.csv")
    return path


def read_report(folder: Path, name: str, start: int = 1) -> dict[str, Any]:
    return json.loads((folder / f"files-{start}" / f"{name}.json").read_text())


def get_file_mtimes(folder: Path) -> dict[Path, int]:
    """Return the modification time of every file under ``folder``, for asserting that nothing changed."""
    return {
        path: path.stat().st_mtime_ns for path in folder.rglob("*") if path.is_file()
    }


@contextmanager
def spark_settings(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    original_settings = {key: spark.conf.get(key) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_settings.items():
            spark.conf.set(key, value)
