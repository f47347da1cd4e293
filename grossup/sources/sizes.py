"""Broadcast and partitioning decisions based on measured table size."""

import math
import re
from urllib.parse import unquote

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from grossup.functions.sql import quoted
from grossup.session import SHUFFLE_PARTITIONS_KEY
from grossup.sources.files import Location
from grossup.sources.scratch import materialise

BROADCAST_BYTES = 8 << 20

# Spark's minimum split size, and the smaller input size at which an expensive task already justifies its overhead.
BYTES_PER_SPLIT = 4 << 20
BYTES_PER_TASK = 400 << 10

# Target sort size per task. In a sort, a row takes one word per field and a few of overhead, plus its string data.
BYTES_PER_SORT = 64 << 20
WORD_BYTES, WORDS_PER_ROW = 8, 4

# A table with more input paths than this is assumed to be large, which avoids a size lookup for each path.
MEASURED_PLACES = 128


def measure_input_bytes(rows: DataFrame) -> float:
    """Return the total size of the input files of ``rows``, or infinity if there are none or too many to measure.

    Spark part files in the same directory are measured together.
    """
    paths = {re.sub(r"/part-[^/]*$", "", file) for file in rows.inputFiles()}
    if not 0 < len(paths) <= MEASURED_PLACES:
        return math.inf
    return sum(Location(rows.sparkSession, unquote(path)).size() for path in paths)


def is_small(table: DataFrame) -> bool:
    """Return whether ``table`` is small enough to broadcast, assuming it is no larger than its input files."""
    return measure_input_bytes(table) <= BROADCAST_BYTES


def materialize_subset(subset_df: DataFrame, label: str) -> DataFrame:
    """Materialise a typically small subset of large tables, so it is measured by its own size rather than theirs."""
    return subset_df if is_small(subset_df) else materialise(subset_df, label)


def broadcast_if_small(table: DataFrame) -> DataFrame:
    """Add a broadcast hint if the table's measured size is small; otherwise leave the join strategy to Spark."""
    return broadcast(table) if is_small(table) else table


def broadcast_or_force_shuffle(table: DataFrame) -> DataFrame:
    """Like ``broadcast_if_small``, but force a sort-merge join for a large table so Spark cannot auto-broadcast it.

    Spark estimates size by scaling the file size by the projected share of the row, and counts an array as one value.
    It can therefore underestimate the in-memory size of a few columns from a wide, sparse table by 100x.
    """
    return broadcast(table) if is_small(table) else table.hint("merge")


def estimate_sort_partitions(*tables: DataFrame) -> int | None:
    """Estimate the partitions needed to bound each task's sort size, or None if the session's shuffle setting suffices.

    This scans large tables, because compressed file size is a poor predictor of in-memory size.
    """
    if all(map(is_small, tables)):
        return None
    num_partitions = math.ceil(sum(map(_estimate_sort_bytes, tables)) / BYTES_PER_SORT)
    return (
        num_partitions
        if num_partitions > int(tables[0].sparkSession.conf.get(SHUFFLE_PARTITIONS_KEY))
        else None
    )


def _estimate_sort_bytes(rows: DataFrame) -> int:
    var_length_columns = (
        quoted(name)
        for name, data_type in rows.dtypes
        if data_type.startswith(("string", "array", "map"))
    )
    length_terms = "".join(
        f" + coalesce(octet_length(string({name})), 0)" for name in var_length_columns
    )
    return (
        rows.selectExpr(
            f"sum({WORD_BYTES * (len(rows.columns) + WORDS_PER_ROW)}L{length_terms})"
        ).first()[0]
        or 0
    )


def repartition_if_small(rows: DataFrame) -> DataFrame:
    """Repartition a small scan that would leave most cores idle during expensive work. Large scans are unchanged."""
    input_bytes = measure_input_bytes(rows)
    cores = rows.sparkSession.sparkContext.defaultParallelism
    num_partitions = int(min(input_bytes / BYTES_PER_TASK, cores))
    return (
        rows.repartition(num_partitions)
        if num_partitions > 2 * max(input_bytes / BYTES_PER_SPLIT, 1)
        else rows
    )
