"""The run context used by every job."""

from collections.abc import Callable
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from grossup.session import (
    SURVEY_SETTINGS,
    compute_once,
    together,
    apply_session_defaults,
)
from grossup.settings import DEFAULT_SETTINGS, Settings
from grossup.sources.inputs import InputTables
from grossup.sources.stored import StoredTable
from grossup.sources.workspace import Workspace


class once[T]:
    """A thread-safe cached property. It is computed once; concurrent callers block and share the result or exception."""

    def __init__(self, func: Callable[[Any], T]):
        self.compute = func
        self.__doc__ = func.__doc__

    def __get__(self, instance: Any, owner: type | None = None) -> T:
        if instance is None:
            return self
        return compute_once(
            vars(instance),
            f"_{self.compute.__name__}_outcome",
            lambda: self.compute(instance),
        )


class Run:
    """A job's inputs, settings and workspace."""

    def __init__(
        self, spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
    ):
        apply_session_defaults(spark, SURVEY_SETTINGS)
        self.spark = spark
        self.settings = settings
        self.inputs = InputTables(
            spark, data_dir, settings.text_references, self.reject_unreadable
        )

    def reject_unreadable(self, table_name: str, parse_errors_df: DataFrame) -> None:
        """Report input values that failed type casting, or fail the run in strict mode."""
        self.workspace.reject(f"unreadable_{table_name}", parse_errors_df)

    @once
    def workspace(self) -> Workspace:
        return Workspace(self.spark, self.settings, self.inputs.identity)

    @once
    def frozen(self) -> DataFrame:
        """The frozen responses, read from the configured version or from the inputs if none is set."""
        version_number = self.settings.frozen_version
        return (
            self.inputs["frozen_responses"]
            if version_number is None
            else self.version(version_number).read()
        )

    def version(self, version_number: int) -> StoredTable:
        """Return the stored table for the given frozen version."""
        return self.workspace.table(f"frozen/v{version_number}")

    def flags(self, file_name: str) -> DataFrame | None:
        """Load an analyst flag file, or return None if analyst flags are disabled."""
        return self.inputs.flags(file_name) if self.settings.use_analyst_flags else None

    def together(self, *actions: Callable[[], Any]) -> list[Any]:
        return together(self.spark, *actions)
