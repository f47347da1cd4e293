"""Intermediate tables written to the cluster's shared storage, so they survive executor loss."""

import re
import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import wraps

from pyspark.sql import DataFrame, SparkSession

from grossup.errors import SettingsError
from grossup.sources.files import Location

SCRATCH_DIR_KEY = "spark.checkpoint.dir"

# Intermediate data is mostly doubles, for which dictionary encoding slows the write and saves no space.
SCRATCH_OPTIONS = {"parquet.enable.dictionary": "false"}

# Scratch directories created so far within the innermost ``releasing_scratch`` call.
_scratch_locations: ContextVar[list[Location]] = ContextVar("made")


def get_scratch_dir(spark: SparkSession) -> str:
    """Return the session's checkpoint directory. Only local mode may fall back to a temporary directory."""
    scratch_dir = (
        spark.conf.get(SCRATCH_DIR_KEY, None) or spark.sparkContext.getCheckpointDir()
    )
    if not scratch_dir:
        if not re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master):
            raise SettingsError(
                f"set {SCRATCH_DIR_KEY} to a folder that every executor can reach"
            )
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="grossup-"))
        scratch_dir = spark.sparkContext.getCheckpointDir()
    return scratch_dir.rstrip("/")


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path under the scratch directory."""
    return f"{get_scratch_dir(spark)}/grossup/{label}-{uuid.uuid4().hex}"


@contextmanager
def scratch_folder(spark: SparkSession, label: str) -> Iterator[str]:
    """Yield a unique directory path. Once written, the directory is deleted on application exit at the latest."""
    location = Location(spark, new_scratch_path(spark, f"scratch/{label}"))
    yield location.path
    file_system, hadoop_path = location.resolve()
    file_system.deleteOnExit(hadoop_path)
    _scratch_locations.get([]).append(location)


def materialise(df: DataFrame, label: str = "rows") -> DataFrame:
    """Compute ``df`` once, write it to a scratch directory as Parquet and read it back.

    Besides truncating lineage, this enables column pruning downstream and gives the table a
    measurable size for deciding whether to broadcast it.
    """
    with scratch_folder(df.sparkSession, label) as path:
        df.write.options(**SCRATCH_OPTIONS).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def releasing_scratch[**P, R](function: Callable[P, R]) -> Callable[P, R]:
    """Decorate ``function`` to delete its scratch directories on return, except those that its result reads.

    No DataFrame other than the result may outlive the call.
    """

    @wraps(function)
    def wrapper(*args: P.args, **kwargs: P.kwargs) -> R:
        locations: list[Location] = []
        token = _scratch_locations.set(locations)
        try:
            result = function(*args, **kwargs)
        finally:
            _scratch_locations.reset(token)
        input_files = result.inputFiles() if isinstance(result, DataFrame) else []
        referenced_names = {
            segment for file in input_files for segment in file.split("/")
        }
        for location in locations:
            if location.name in referenced_names:
                _scratch_locations.get([]).append(location)
            else:
                file_system, hadoop_path = location.resolve()
                file_system.delete(hadoop_path, True)
        return result

    return wrapper
