"""CSV I/O that preserves every row, plus padding, quotes, line breaks, microseconds, nested values and empty strings.

Null is written as an empty field and an empty string as a pair of quotes. In a single-column file, a null would be a
blank line, which readers skip, so it is also written as a pair of quotes and both are read back as null.
"""

from collections.abc import Collection, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, col, monotonically_increasing_id

from grossup.errors import DataError
from grossup.functions.sql import array_of, literal, quoted
from grossup.functions.text import NESTED_TYPES, TIMESTAMP_FORMAT, format_cell
from grossup.sources.files import Location
from grossup.sources.schemas import Schema, conform_to_schema, to_ddl, require_columns
from grossup.sources.scratch import materialise
from grossup.sources.sizes import broadcast_if_small

# A file with quoted line breaks is not splittable and is read by a single task, so cap the file size.
ROWS_PER_FILE = 1_000_000

# Above this size, it is worth an extra scan to check whether a file can be split across tasks.
LARGE_FILE_BYTES = 128 << 20

# Matches a line holding one complete record. Excludes whitespace-only lines, which Spark skips unless multiLine is set.
CELL = r'(?:"(?:[^"]++|"")*+"|[^",]*+)'
WHOLE_RECORD = rf"\A(?![\x00-\x20]++\z){CELL}(?:,{CELL})*+\z"

# For landing copies of inputs, which are large and read only by Spark.
LANDING_CODEC = "snappy"

# For large exports, which any tool must be able to open. Numeric data gains little from higher compression levels.
EXPORT_CODEC = "gzip"
CODEC_OPTIONS = {"zlib.compress.level": "BEST_SPEED"}
UNSPLITTABLE_FILE = r"\.(gz|snappy)\z"

# A Unicode noncharacter, which never occurs in interchanged text. Used as a sentinel for options that cannot be
# disabled: by default a quoted empty field is read as null, and a NUL after a quote is dropped.
UNUSED_TEXT = "\ufdd0"

DIALECT = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "charToEscapeQuoteEscaping": UNUSED_TEXT,
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def write_csv(
    rows: DataFrame,
    path: str,
    order: Sequence[str] = (),
    split_by: Sequence[str] = (),
    compression: str = "none",
) -> None:
    """Write a new folder of CSV files, each with a header.

    With ``order``, rows are sorted ascending, nulls last, across the files in file name order. With
    ``split_by``, the output is partitioned into one subfolder per distinct combination of those columns.
    """
    if order:
        rows = rows.orderBy(*split_by, *map(asc_nulls_last, order))
    types = {name: data_type for name, data_type in rows.dtypes if name not in split_by}
    columns_to_format = [
        name
        for name in types
        if len(types) == 1 or types[name].startswith((*NESTED_TYPES, "binary", "void"))
    ]
    if columns_to_format:
        cell_exprs = _csv_cell_exprs(types)
        rows = rows.withColumns(
            {name: F.expr(cell_exprs[name]) for name in columns_to_format}
        )
    writer = rows.write.options(
        **DIALECT, timestampFormat=TIMESTAMP_FORMAT, maxRecordsPerFile=ROWS_PER_FILE
    )
    writer.options(**CODEC_OPTIONS).partitionBy(*split_by).csv(
        path, compression=compression
    )


def _csv_cell_exprs(types: Schema) -> dict[str, str]:
    cell_exprs = {
        name: format_cell(quoted(name), data_type) for name, data_type in types.items()
    }
    return (
        cell_exprs
        if len(cell_exprs) > 1
        else {name: f"coalesce({expr}, '')" for name, expr in cell_exprs.items()}
    )


def _empty_strings_to_null(cells: DataFrame) -> DataFrame:
    """Convert empty strings to null if the DataFrame has exactly one column."""
    if len(cells.columns) != 1:
        return cells
    return cells.selectExpr(f"nullif({quoted(cells.columns[0])}, '')").toDF(
        *cells.columns
    )


def write_labelled_csv(
    rows: DataFrame, path: str, labels: Mapping[str, str], compression: str = "none"
) -> None:
    """Write CSV files with a two-row header (labels, then column names), even if the DataFrame is empty.

    Each task prepends both header rows to its partition. A column without a label uses its name as the label.
    """
    header_exprs = [
        array_of(literal(label_map.get(name, name)) for name in rows.columns)
        for label_map in (labels, {})
    ]
    cells_df = rows.selectExpr(
        array_of(_csv_cell_exprs(dict(rows.dtypes)).values()) + " AS cells"
    )
    # Spark's first task writes a file even with no rows. This placeholder gives that file a header and is then dropped.
    placeholder_df = rows.sparkSession.range(1, numPartitions=1).selectExpr(
        "CAST(NULL AS array<string>) AS cells"
    )
    output_df = (
        placeholder_df.union(cells_df)
        .withColumn(
            "is_first", F.expr("monotonically_increasing_id() % shiftleft(1L, 33) = 0")
        )
        .selectExpr(
            f"explode(if(is_first, {array_of([*header_exprs, 'cells'])}, array(cells))) AS cells"
        )
        .filter("cells IS NOT NULL")
        .selectExpr(
            *(
                f"cells[{index}] AS {quoted(name)}"
                for index, name in enumerate(rows.columns)
            )
        )
    )
    writer = output_df.write.options(**DIALECT, **CODEC_OPTIONS, maxRecordsPerFile=0)
    writer.csv(path, header=False, compression=compression)


def read_labelled_csv(spark: SparkSession, path: str, schema: Schema) -> DataFrame:
    """Read files written by ``write_labelled_csv`` and cast their columns to ``schema``.

    The two header rows of each file are dropped by position, so a data row that matches a header row is kept.
    """
    positional_schema = _positional_schema(schema)
    raw_df = spark.read.options(**DIALECT, multiLine=True, nullValue=UNUSED_TEXT).csv(
        path, to_ddl(positional_schema)
    )
    indexed_df = raw_df.select(
        "*", "_metadata.file_path", monotonically_increasing_id().alias("record")
    )
    records_df = materialise(indexed_df, "records")
    header_ids_df = materialise(
        records_df.groupBy("file_path")
        .agg(F.min("record").alias("record"))
        .drop("file_path"),
        "headers",
    )
    data_df = (
        records_df.join(broadcast_if_small(header_ids_df), "record", "anti")
        .select(*positional_schema)
        .toDF(*schema)
    )
    return conform_to_schema(_empty_strings_to_null(data_df), schema)


def read_csv_as_strings(
    spark: SparkSession, path: str, keep_empty_text: bool = True
) -> DataFrame:
    """Read a CSV file or folder with every column as a string. All files must have the same header."""
    if not Location(spark, path).exists():
        raise DataError(f"{path} does not exist")
    null_value = UNUSED_TEXT if keep_empty_text else ""
    reader = spark.read.options(**DIALECT, enforceSchema=False, nullValue=null_value)
    return _empty_strings_to_null(
        reader.csv(path, multiLine=not _should_split_files(spark, path))
    )


def read_csv_with_header(
    spark: SparkSession, files: list[str], header: Sequence[str]
) -> DataFrame:
    """Like ``read_csv_as_strings``, for files with a known ``header``. Drops unnamed and duplicate columns."""
    reader = spark.read.options(
        **DIALECT,
        nullValue=UNUSED_TEXT,
        multiLine=not _should_split_files(spark, files),
    )
    raw_df = reader.csv(files, to_ddl(_positional_schema(header)))
    return raw_df.selectExpr(
        *(
            f"cell_{header.index(name)} AS {quoted(name)}"
            for name in dict.fromkeys(header)
            if name
        )
    )


def _positional_schema(columns: Collection[str]) -> Schema:
    return {f"cell_{index}": "string" for index in range(len(columns))}


def _should_split_files(spark: SparkSession, path: str | list[str]) -> bool:
    """Return whether at least one uncompressed file is large and no record spans multiple lines."""
    lines_df = spark.read.text(path)
    splittable_df = lines_df.filter(
        ~col("_metadata.file_name").rlike(UNSPLITTABLE_FILE)
    )
    large_file_lines_df = splittable_df.filter(
        col("_metadata.file_size") > LARGE_FILE_BYTES
    )
    return (
        not large_file_lines_df.isEmpty()
        and lines_df.filter(~col("value").rlike(WHOLE_RECORD)).isEmpty()
    )


def read_csv(
    spark: SparkSession,
    path: str,
    schema: Schema,
    renames: Mapping[str, str] | None = None,
    keep_empty_text: bool = True,
) -> DataFrame:
    """Read a CSV file or folder, apply ``renames``, then select the ``schema`` columns by name and cast them.

    A missing file or required column raises an error. Values that cannot be cast become null.
    """
    raw_df = read_csv_as_strings(spark, path, keep_empty_text)
    if renames:
        raw_df = raw_df.toDF(*(renames.get(name, name) for name in raw_df.columns))
    require_columns(raw_df.columns, schema, path)
    return conform_to_schema(raw_df, schema)
