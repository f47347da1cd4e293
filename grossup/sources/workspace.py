"""A job's output directory, holding its stage tables, exports and reports."""

import logging
from collections.abc import Callable, Mapping, Sequence
from functools import cache, reduce
from typing import Any

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import asc_nulls_last, expr

from grossup.errors import DataError, SettingsError
from grossup.functions.sql import all_of, literal, quoted
from grossup.settings import Settings
from grossup.sources.delimited import (
    EXPORT_CODEC,
    LANDING_CODEC,
    read_csv,
    write_csv,
    write_labelled_csv,
)
from grossup.sources.files import Location
from grossup.sources.layouts import Layout
from grossup.sources.schemas import Schema
from grossup.sources.scratch import new_scratch_path
from grossup.sources.sizes import measure_input_bytes
from grossup.sources.stored import StoredTable

log = logging.getLogger("grossup")

# Compress exports whose source tables exceed this size, since plain CSV is several times larger than the source.
PLAIN_EXPORT_BYTES = 16 << 20


def observe_metrics(rows: DataFrame, **metrics: str) -> tuple[DataFrame, Observation]:
    """Attach an ``Observation`` that computes aggregate metrics while ``rows`` is written, avoiding a second pass."""
    observation = Observation()
    return (
        rows.observe(
            observation, *(expr(f"{sql} AS {name}") for name, sql in metrics.items())
        ),
        observation,
    )


def differences(recorded: Mapping[str, Any], current: Mapping[str, Any]) -> str:
    """Return a comma-separated list of the keys whose values differ, treating a missing key as None."""
    return ", ".join(
        sorted(
            name
            for name in {*recorded, *current}
            if recorded.get(name) != current.get(name)
        )
    )


class Workspace:
    """Manages stage tables, which a restarted job reuses, and exported files, which it regenerates.

    Tables are stored under ``tables/``. Each job attempt exports to its own ``files-<n>/``, so previously
    published files never change. ``identify`` returns the fingerprints of the job's inputs.
    """

    def __init__(
        self,
        spark: SparkSession,
        settings: Settings,
        identify: Callable[[], dict[str, Any]] = dict,
    ):
        self.spark = spark
        self.settings = settings
        self.identify = cache(identify)
        self.folder = Location(spark, settings.folder or new_scratch_path(spark, "run"))
        self.files = self.folder / f"files-{self.folder.last_number('files-') + 1}"
        self.files.make_folder()

    def table(self, name: str) -> StoredTable:
        return StoredTable(self.folder / "tables" / name)

    def stage_table(self, name: str) -> StoredTable:
        """Return a table scoped to this run, so that later runs never reuse its results."""
        settings = self.settings
        return self.table(
            f"{settings.survey_type}_{settings.year}_v{settings.run}/{name}"
        )

    def resume(self, name: str, build: Callable[[], DataFrame]) -> DataFrame:
        """Return a stage table, building it only if no earlier attempt of this run committed it."""
        return self.resume_table(self.stage_table(name), build)

    def resume_table(
        self, table: StoredTable, build: Callable[[], DataFrame]
    ) -> DataFrame:
        """Reuse a committed table or build it. Raise ``SettingsError`` if it was built with other settings or inputs."""
        provenance = {"settings": self.settings.method, "inputs": self.identify()}
        commit = table.receipt()
        if commit is None:
            return table.create(build(), **provenance)
        for key, current in provenance.items():
            if changed := differences(commit.get(key, {}), current):
                raise SettingsError(
                    f"{table.location} was built with other {key} ({changed}); take a new run number"
                )
        log.info("reusing table %s", table.location)
        return table.read()

    def export_path(self, name: str) -> str:
        return (self.files / self.settings.file_name(name)).path

    def export(
        self,
        name: str,
        rows: DataFrame,
        order: Sequence[str] = (),
        split_by: Sequence[str] = (),
        labels: Mapping[str, str] | None = None,
        layout: Layout | None = None,
    ) -> str:
        """Write a CSV export named by year, ``name``, date and run, and return its path.

        ``layout``, which defaults to the matching file in the layout directory, overrides the columns and ``labels``.
        Exports from large tables are written as ``.csv.gz`` unless the settings disable compression.
        """
        path = self.export_path(name)
        layout = layout or self._supplied_layout(name)
        compression = self._compression(rows)
        if not (layout or labels):
            write_csv(rows, path, order, split_by, compression)
            return path
        # Safe to collect: exports are partitioned only by low-cardinality codes, such as the scope.
        partitions = (
            [row.asDict() for row in rows.select(*split_by).distinct().collect()]
            if split_by
            else []
        )
        for partition in partitions or [{}]:
            output_dir = reduce(
                lambda parent, item: parent.partition(*item),
                partition.items(),
                Location(self.spark, path),
            )
            df = rows.filter(
                all_of(
                    *(
                        f"{quoted(column)} <=> {literal(value)}"
                        for column, value in partition.items()
                    )
                )
            )
            df = df.orderBy(*map(asc_nulls_last, order)) if order else df
            df, header_labels = (
                (layout.apply(df), layout.labels) if layout else (df, labels)
            )
            if header_labels:
                write_labelled_csv(df, output_dir.path, header_labels, compression)
            else:
                write_csv(df, output_dir.path, compression=compression)
        return path

    def _compression(self, rows: DataFrame) -> str:
        is_large = rows.inputFiles() and measure_input_bytes(rows) > PLAIN_EXPORT_BYTES
        return (
            EXPORT_CODEC
            if is_large and self.settings.compress_large_exports
            else "none"
        )

    def _supplied_layout(self, name: str) -> Layout | None:
        if self.settings.layout_folder is None:
            return None
        layout_dir = Location(self.spark, self.settings.layout_folder)
        if not layout_dir.exists():
            raise SettingsError(f"the layout folder {layout_dir} does not exist")
        return (
            Layout(layout_dir / f"{name}.csv")
            if (layout_dir / f"{name}.csv").exists()
            else None
        )

    def land(self, name: str, rows: DataFrame, schema: Schema) -> DataFrame:
        """Write a raw CSV copy of an input to the landing directory, and read the job's input back from that copy."""
        path = (self.files / "landed" / f"{name}.csv").path
        write_csv(rows, path, compression=LANDING_CODEC)
        return read_csv(self.spark, path, schema)

    def report(self, name: str, **metrics: Any) -> None:
        """Log metrics and save them as ``<name>.json``."""
        log.info("%s: %s", name, metrics)
        (self.files / f"{name}.json").write_json(metrics)

    def report_columns(self, old_df: DataFrame, new_df: DataFrame) -> None:
        """Report the columns that appear in only one of the two DataFrames."""
        old_cols = set(old_df.columns)
        new_cols = set(new_df.columns)
        self.report(
            "columns_in_one_run",
            old_only=sorted(old_cols - new_cols),
            new_only=sorted(new_cols - old_cols),
        )

    def report_rows(
        self, name: str, rows: DataFrame, split_by: Sequence[str] = (), **metrics: str
    ) -> dict[str, Any]:
        """Export ``rows`` and report the row count along with any additional aggregate ``metrics``."""
        observed_df, observation = observe_metrics(
            rows, row_count="count(*)", **metrics
        )
        path = self.export(name, observed_df, split_by=split_by)
        summary = {**observation.get, "path": path}
        self.report(name, **summary)
        return summary

    def reject(self, name: str, rows: DataFrame, **metrics: str) -> None:
        """Report invalid rows. In strict mode, raise ``DataError`` if there are any."""
        summary = self.report_rows(name, rows, **metrics)
        if summary["row_count"] and self.settings.strict:
            raise DataError(
                f"{name}: {summary['row_count']} rows, listed in {summary['path']}"
            )
