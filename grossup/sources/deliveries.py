"""Read input tables delivered as multiple files whose columns or column order may differ."""

import csv
import re
from urllib.parse import unquote

from pyspark.sql import DataFrame
from pyspark.sql.functions import collect_list, min_by, monotonically_increasing_id

from grossup.errors import DataError
from grossup.sources.delimited import read_csv_with_header
from grossup.sources.files import Location


def read_table_files(folder: Location, table: str) -> list[DataFrame]:
    """Read every ``.csv`` or ``.parquet`` path in ``folder`` named ``<table>`` or ``<table>-<suffix>``, without casting.

    Each path may be a file or a folder of files. Returns one DataFrame per Parquet path, with the merged schema
    of its files, and one per distinct CSV header, covering all the files with that header.
    """
    names = sorted(
        name
        for name in folder.children()
        if re.fullmatch(rf"{table}(-.+)?\.(csv|parquet)", name)
    )
    paths = [_escape_glob((folder / name).path) for name in names]
    dfs = [
        folder.spark.read.parquet(path, mergeSchema=True)
        for path in paths
        if path.endswith(".parquet")
    ]
    if csv_paths := [path for path in paths if path.endswith(".csv")]:
        dfs += [
            read_csv_with_header(folder.spark, *file_group)
            for file_group in _group_files_by_header(folder.spark.read.text(csv_paths))
        ]
    if not dfs:
        raise DataError(f"table {table} is missing from {folder}")
    return dfs


def _group_files_by_header(lines_df: DataFrame) -> list[tuple[list[str], list[str]]]:
    """Group files by header line and return a ``(file paths, column names)`` pair for each group."""
    first_blocks_df = lines_df.filter("_metadata.file_block_start = 0").select(
        "value", "_metadata.file_path"
    )
    indexed_df = first_blocks_df.withColumn(
        "place", monotonically_increasing_id()
    ).filter("trim(value) <> ''")
    headers_df = indexed_df.groupBy("file_path").agg(
        min_by("value", "place").alias("header")
    )
    groups = headers_df.groupBy("header").agg(collect_list("file_path")).collect()
    return [
        ([_escape_glob(unquote(file)) for file in files], *csv.reader([header_line]))
        for header_line, files in sorted(groups)
    ]


def _escape_glob(path: str) -> str:
    """Escape glob metacharacters, since Spark readers treat paths as glob patterns."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)
