"""Helpers for vectorised text processing on size-limited Arrow batches."""

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, col
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from grossup.llm.documents import unique_column_name
from grossup.session import apply_session_defaults

# Per-character arrays use many times the memory of their batch. A text over this limit gets its own batch.
BATCH_BYTES = 2 << 20

# Must be odd to be invertible modulo 2**64; this value also has well-mixed bits.
HASH_BASE = 0x9E3779B97F4A7C15

BatchFunction = Callable[..., tuple]


def set_arrow_batch_size(spark: SparkSession, batch_bytes: int = BATCH_BYTES) -> None:
    """Set the session's Arrow batch size unless it is already configured. This does not affect results."""
    apply_session_defaults(
        spark, {"spark.sql.execution.arrow.maxBytesPerBatch": str(batch_bytes)}
    )


def _to_record_batch(columns: tuple, schema: pa.Schema) -> pa.RecordBatch:
    arrays = [
        (
            values.cast(field.type)
            if isinstance(values, pa.Array)
            else pa.array(values, field.type)
        )
        for values, field in zip(columns, schema, strict=True)
    ]
    return pa.record_batch(arrays, schema=schema)


def with_arrow_columns(
    df: DataFrame, func: BatchFunction, schema: str, *inputs: str | Column
) -> DataFrame:
    """Add the columns in ``schema`` by applying ``func`` to Arrow arrays of ``inputs``, with one value per row."""
    set_arrow_batch_size(df.sparkSession)
    struct_type = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(struct_type)

    def compute(*arrays: pa.Array) -> pa.Array:
        return _to_record_batch(func(*arrays), arrow_schema).to_struct_array()

    # Mark the UDF nondeterministic so that a filter on its result does not make Spark evaluate it twice.
    udf = arrow_udf(compute, struct_type).asNondeterministic()
    result_column = unique_column_name(df, "computed")
    result_df = df.withColumn(result_column, udf(*inputs))
    return result_df.withColumns(
        {name: col(result_column)[name] for name in struct_type.names}
    ).drop(result_column)


def map_batches(df: DataFrame, func: BatchFunction, schema: str) -> DataFrame:
    """Apply ``func`` to each batch's columns as Arrow arrays. It may return any number of rows matching ``schema``."""
    set_arrow_batch_size(df.sparkSession)
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            _to_record_batch(func(*batch.columns), arrow_schema)
            for batch in batches
            if batch.num_rows
        )

    return df.mapInArrow(compute, schema)


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert contiguous segment sizes to start offsets, followed by the end offset of the last segment."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def to_list_array(values: pa.Array | np.ndarray, sizes: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(
        pa.array(sizes_to_offsets(sizes), pa.int32()), values
    )


class WordBatch(NamedTuple):
    """A batch's dictionary-encoded words, in order: ``code`` indexes ``vocabulary`` and ``text_no`` the source text."""

    vocabulary: pa.Array
    code: np.ndarray
    text_no: np.ndarray
    per_text: np.ndarray


def split_words(texts: pa.Array) -> WordBatch:
    """Split texts into words on ASCII whitespace."""
    tokens = pc.ascii_split_whitespace(texts)
    is_word = pc.not_equal(tokens.flatten(), "")
    encoded = tokens.flatten().filter(is_word).dictionary_encode()
    text_no = pc.list_parent_indices(tokens).filter(is_word).to_numpy()
    return WordBatch(
        encoded.dictionary,
        encoded.indices.to_numpy(),
        text_no,
        np.bincount(text_no, minlength=len(texts)),
    )


def mix_hash64(values: np.ndarray) -> np.ndarray:
    """Map integers to well-distributed 64-bit hashes, without collisions."""
    mixed = (values.astype(np.uint64) + np.uint64(1)) * np.uint64(HASH_BASE)
    mixed = (mixed ^ (mixed >> np.uint64(32))) * np.uint64(HASH_BASE)
    return mixed ^ (mixed >> np.uint64(29))


def span_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Compute Karp-Rabin hashes of spans of ``values``, each in constant time using prefix sums."""
    # With one value per character this is the task's largest array, so every step reuses it in place.
    prefix_sums = np.zeros(len(values) + 1, np.uint64)
    terms = _powers(HASH_BASE, prefix_sums[1:])
    np.cumsum(np.multiply(terms, values, out=terms), out=terms)
    span_sums = prefix_sums[ends] - prefix_sums[starts]
    return mix_hash64(span_sums * _powers(pow(HASH_BASE, -1, 1 << 64), terms)[starts])


def _powers(base: int, out: np.ndarray) -> np.ndarray:
    return np.cumprod(np.broadcast_to(np.uint64(base), out.shape), out=out)


def window_starts(segment_ids: np.ndarray, width: int) -> np.ndarray:
    """Return the start indices of sliding windows of ``width`` entries that fit within one segment, such as a text."""
    end_segment_ids = segment_ids[width - 1 :]
    return np.flatnonzero(segment_ids[: len(end_segment_ids)] == end_segment_ids)


def repeated_window_mask(words: WordBatch, width: int) -> np.ndarray:
    """Return a mask of the words covered by an n-gram of ``width`` words that occurs more than once in its text."""
    starts = window_starts(words.text_no, width)
    hashes = span_hashes(
        mix_hash64(words.text_no << 32 | words.code), starts, starts + width
    )
    _, inverse, counts = np.unique(hashes, return_inverse=True, return_counts=True)
    repeated_starts = starts[counts[inverse] > 1]
    mask = np.zeros(len(words.code), bool)
    for offset in range(width):
        mask[repeated_starts + offset] = True
    return mask
