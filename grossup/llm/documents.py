"""Helpers for keying rows and joining operator results back to the input.

Each operator works on a narrow projection keyed by ``row_key`` and joins its results back at the end.
The caller's other columns therefore pass through regardless of their names, except that a column with
the same name as one of the operator's outputs is overwritten.
"""

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    lit,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from grossup.session import apply_session_defaults
from grossup.sources.scratch import materialise
from grossup.sources.sizes import broadcast_if_small, repartition_if_small


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    apply_session_defaults(spark)
    return repartition_if_small(spark.read.parquet(f"{data_dir}/{name}.parquet"))


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return coalesce("text", lit(""))


def row_key(id_col: str = "doc_id", *content_cols: str | Column) -> Column:
    """Build a join key from the row's ``id`` and a ``content`` hash, which defaults to a hash of its text.

    Unlike the id alone, this key still joins correctly when the id is null or shared by different texts.
    """
    content_hash = xxhash64(*(content_cols or [text_or_empty()]))
    return struct(col(id_col).alias("id"), content_hash.alias("content"))


def select_keyed_texts(docs: DataFrame) -> DataFrame:
    return docs.select(row_key().alias("row_key"), text_or_empty().alias("text"))


def unique_column_name(df: DataFrame, name: str) -> str:
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def attach(
    df: DataFrame,
    results: DataFrame,
    build_outputs: Callable[[Column], Mapping[str, Column]],
    join_key: Column | None = None,
) -> DataFrame:
    """Left-join ``results`` to ``df`` and add the columns returned by ``build_outputs``.

    ``results`` has at most one row per ``row_key``. ``build_outputs`` receives that row as a struct, null if unmatched.
    """
    result_col = unique_column_name(df, "found")
    key_col = unique_column_name(df, "sought")
    result_structs = broadcast_if_small(
        materialise(results, "findings").select(struct("*").alias(result_col))
    )
    # Compute the key as a column so that text needed only for the key is pruned before any shuffle.
    keyed = df.withColumn(key_col, row_key() if join_key is None else join_key)
    joined = keyed.join(
        result_structs, col(key_col) == col(result_col)["row_key"], "left"
    )
    return joined.withColumns(dict(build_outputs(col(result_col)))).drop(
        result_col, key_col
    )


def select_lines(line_numbers: Column) -> Column:
    """Rebuild ``text`` from the lines at the given ascending, zero-based line numbers."""
    # Wrap the split in a one-element array so it is evaluated once rather than once per line number.
    selected = transform(
        array(split("text", "\n")),
        lambda lines: transform(line_numbers, lambda i: lines[i]),
    )
    return when(col("text").isNotNull(), array_join(selected[0], "\n"))
