"""Stored tables. Each is a plain Parquet directory that any reader can open, plus a small JSON commit marker."""

from collections.abc import Sequence
from functools import reduce
from typing import Any
from urllib.parse import quote

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from grossup.errors import DataError, TableExistsError
from grossup.functions.sql import Scalar, all_of, literal, quoted
from grossup.sources.files import Location

COMMIT_MARKER = "_finished.json"

# Staging directory names: one for a write in progress, then a prefix for the committed operation still to be applied.
WRITING = "writing"
TO_APPEND = "append-"
TO_REPLACE = "slice-"


class StoredTable:
    """A crash-safe table that becomes visible only when its commit marker is written after its data files.

    Files are never overwritten or deleted. A retry or a full replacement writes a new version alongside the first
    directory, as ``<name>.2`` and so on, and the latest committed version is current. Assumes a single writer.

    An append or partition overwrite is staged under ``<name>.replaced`` and committed there with a single rename.
    Its files are then moved into the table. If a job fails before the rename, the table is unchanged. If it fails
    afterwards, the remaining moves are completed the next time the table is opened.
    """

    def __init__(self, location: Location):
        self.location = location

    def exists(self) -> bool:
        return self.receipt() is not None

    def receipt(self) -> dict[str, Any] | None:
        """Return the commit metadata of the latest committed version, or None if there is none."""
        commits = (
            (self._folder(version) / COMMIT_MARKER).read_json()
            for version in range(self._writes_begun(), 0, -1)
        )
        return next(filter(None, commits), None)

    def folder(self) -> Location:
        """Return the directory of the current version."""
        return self._folder(self._current()["write"])

    def read(self) -> DataFrame:
        """Read the current version with the schema that it was created with."""
        return self._scan(self._current())

    def create(
        self,
        rows: DataFrame,
        split_by: Sequence[str] = (),
        replace: bool = False,
        **metadata: Any,
    ) -> DataFrame:
        """Write and commit ``rows`` as the whole table, partitioned by ``split_by``."""
        if not replace and self.exists():
            raise TableExistsError(f"table {self.location} exists already")
        version = self.write_files(rows, split_by)
        commit = {
            "schema": rows.schema.jsonValue(),
            "split_by": list(split_by),
            "write": version,
            **metadata,
        }
        (self._folder(version) / COMMIT_MARKER).write_json(commit)
        return self._scan(commit)

    def write_files(self, rows: DataFrame, split_by: Sequence[str] = ()) -> int:
        """Write a new version's data files without committing them, and return its number. First step of ``create``."""
        version = self._writes_begun() + 1
        rows.write.partitionBy(*split_by).parquet(self._folder(version).path)
        return version

    def append(self, rows: DataFrame, label: str = "") -> DataFrame:
        """Append rows that match the table's schema. A ``label`` makes the append idempotent across job restarts."""
        commit = self._current()
        committed_name = TO_APPEND + quote(label, safe="")
        history_dir = self._history(commit)
        if not (
            label
            and any(
                (history_dir / name / committed_name).exists()
                for name in history_dir.children()
            )
        ):
            writer = self._conforming(rows).write
            change_dir = self._next_change(commit)
            writer.partitionBy(*commit["split_by"]).parquet((change_dir / WRITING).path)
            (change_dir / WRITING).move_to(change_dir / committed_name)
        return self.read()

    def replace_slice(self, rows: DataFrame, **where: Scalar) -> DataFrame:
        """Overwrite one partition with the matching ``rows``. ``where`` gives the leading ``split_by`` values.

        The previous data is archived under ``<name>.replaced``.
        """
        commit = self._current()
        static_columns = commit["split_by"][: len(where)]
        dynamic_columns = commit["split_by"][len(where) :]
        if not where or set(where) != set(static_columns):
            raise DataError(
                f"table {self.location} is divided by {commit['split_by']}, not {list(where)}"
            )
        predicate = all_of(
            *(
                f"{quoted(column)} <=> {literal(value)}"
                for column, value in where.items()
            )
        )
        change_dir = self._next_change(commit)
        staging_dir = reduce(
            lambda parent, column: parent.partition(column, where[column]),
            static_columns,
            change_dir / WRITING,
        )
        self._conforming(rows).filter(predicate).drop(
            *static_columns
        ).write.partitionBy(*dynamic_columns).parquet(staging_dir.path)
        (change_dir / WRITING).move_to(
            change_dir / f"{TO_REPLACE}{len(static_columns)}"
        )
        return self.read()

    def _history(self, commit: dict[str, Any]) -> Location:
        return Location(
            self.location.spark, f"{self._folder(commit['write'])}.replaced"
        )

    def _next_change(self, commit: dict[str, Any]) -> Location:
        history_dir = self._history(commit)
        return history_dir / f"change-{history_dir.last_number('change-') + 1}"

    def _finish_change(self, commit: dict[str, Any]) -> None:
        """Complete the latest change's pending moves. Its partition directories mirror their targets in the table."""
        history_dir = self._history(commit)
        table_dir = self._folder(commit["write"])
        change_dir = history_dir / f"change-{history_dir.last_number('change-')}"
        for name in change_dir.children():
            if name.startswith(TO_APPEND):
                _move_files(change_dir / name, table_dir)
            elif name.startswith(TO_REPLACE):
                _replace_partition(
                    change_dir / name,
                    table_dir,
                    int(name.removeprefix(TO_REPLACE)),
                    change_dir / "old",
                )

    def _folder(self, version: int) -> Location:
        return (
            self.location
            if version == 1
            else Location(self.location.spark, f"{self.location}.{version}")
        )

    def _writes_begun(self) -> int:
        version = 0
        while self._folder(version + 1).exists():
            version += 1
        return version

    def _current(self) -> dict[str, Any]:
        commit = self.receipt()
        if commit is None:
            raise DataError(f"table {self.location} does not exist")
        self._finish_change(commit)
        return commit

    def _conforming(self, rows: DataFrame) -> DataFrame:
        stored_df = self.read()
        if mismatched := sorted(
            {
                name
                for name, _ in set(stored_df.dtypes).symmetric_difference(rows.dtypes)
            }
        ):
            raise DataError(
                f"rows differ from table {self.location} in columns: {', '.join(mismatched)}"
            )
        return rows.selectExpr(*map(quoted, stored_df.columns))

    def _scan(self, commit: dict[str, Any]) -> DataFrame:
        schema = StructType.fromJson(commit["schema"])
        df = self.location.spark.read.schema(schema).parquet(
            self._folder(commit["write"]).path
        )
        return df.selectExpr(*map(quoted, schema.names))


def _move_files(source: Location, target: Location) -> None:
    """Merge ``source`` into ``target``. Spark's data file names are unique, so only partition directories collide."""
    for name in source.children():
        if not (target / name).exists():
            (source / name).move_to(target / name)
        elif "=" in name:
            _move_files(source / name, target / name)


def _replace_partition(
    source: Location, target: Location, depth: int, archive_dir: Location
) -> None:
    """Swap the single partition ``depth`` levels below ``source`` into ``target``, unless it has already been moved."""
    if depth:
        for name in source.children():
            _replace_partition(source / name, target / name, depth - 1, archive_dir)
        return
    if not archive_dir.exists():
        target.make_folder()
        target.move_to(archive_dir)
    source.move_to(target)


def read_stored_table(location: Location) -> DataFrame:
    """Read a ``StoredTable``, falling back to plain Parquet if there is no commit marker."""
    if not location.exists():
        raise DataError(f"table {location} does not exist")
    table = StoredTable(location)
    return (
        table.read() if table.exists() else location.spark.read.parquet(location.path)
    )
