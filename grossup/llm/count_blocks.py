"""Exact counts of high-cardinality integer keys, stored as compressed arrays (a row per key would dwarf the corpus)."""

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from grossup.llm.batches import set_arrow_batch_size, mix_hash64

# Entries a task buffers before flushing, and the maximum fan-out per flush. Together they prevent tiny parts.
ENTRIES_PER_DEAL = 1 << 19
PARTS_PER_DEAL = 512

BLOCK = "steps binary, counts binary"


def pack(values: np.ndarray) -> bytes:
    """Compress non-negative integers with zstd, first grouping bytes by significance so similar ones are adjacent."""
    width = int(values.max(initial=0)).bit_length() // 8 + 1
    planes = values.astype("<i8").view(np.uint8).reshape(-1, 8).T[:width].copy()
    return (
        bytes([width])
        + len(values).to_bytes(5)
        + pa.compress(planes.tobytes(), "zstd", asbytes=True)
    )


def unpack(packed: bytes) -> np.ndarray:
    width = packed[0]
    size = int.from_bytes(packed[1:6])
    planes = np.frombuffer(
        pa.decompress(packed[6:], width * size, "zstd", asbytes=True), np.uint8
    )
    values = np.zeros((size, 8), np.uint8)
    for byte_index, plane in enumerate(planes.reshape(width, size)):
        values[:, byte_index] = plane
    return values.view("<i8").ravel()


def entries_of(steps: bytes, counts: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Decode a block into its ascending keys (delta-encoded in ``steps``) and their counts."""
    return np.cumsum(unpack(steps)), unpack(counts)


def sum_in_blocks(
    rows: DataFrame, get_entries: Callable[..., tuple], blocks: int, low_bits: int = 0
) -> DataFrame:
    """Sum by key the counts that ``get_entries`` returns for each row, producing one row per block.

    Decode the blocks with ``entries_of``. Keys that differ only in their ``low_bits`` share a block. A very large
    number of blocks takes several shuffles, each partitioning into narrower block ranges.
    """

    def merge_parts(parts: pa.Table) -> pa.Table:
        decoded = map(
            entries_of, parts["steps"].to_pylist(), parts["counts"].to_pylist()
        )
        steps, counts = _pack_counts(*_sum_by_key(*map(np.concatenate, zip(*decoded))))
        return pa.table({"steps": [steps], "counts": [counts]})

    set_arrow_batch_size(rows.sparkSession)
    for level in range(math.ceil(math.log(blocks, PARTS_PER_DEAL)) - 1, 0, -1):
        ranges = _partition_entries(
            rows, get_entries, blocks, low_bits, PARTS_PER_DEAL**level
        )
        rows = (
            ranges.hint("rebalance", "block")
            .sortWithinPartitions("block")
            .drop("block")
        )
        get_entries = entries_of
    return (
        _partition_entries(rows, get_entries, blocks, low_bits, 1)
        .groupBy("block")
        .applyInArrow(merge_parts, BLOCK)
    )


def _partition_entries(
    rows: DataFrame,
    get_entries: Callable[..., tuple],
    blocks: int,
    low_bits: int,
    span: int,
) -> DataFrame:
    """Pre-aggregate the rows' entries and hash-partition them into parts, each covering a range of ``span`` blocks."""

    def build_parts(buffer: list[tuple]) -> pa.RecordBatch:
        keys, counts = _sum_by_key(*map(np.concatenate, zip(*buffer)))
        block_ids = (mix_hash64(keys >> low_bits) % blocks // span).astype(
            np.min_scalar_type(blocks)
        )
        block_indices = np.split(
            np.argsort(block_ids, kind="stable"), np.cumsum(np.bincount(block_ids))
        )
        parts = [
            (block, *_pack_counts(keys[idx], counts[idx]))
            for block, idx in enumerate(block_indices)
            if len(idx)
        ]
        return pa.record_batch(
            list(map(pa.array, zip(*parts))), ["block", "steps", "counts"]
        )

    def partition_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        buffer, n_buffered = [], 0
        for row in (row for batch in batches for row in zip(*batch.columns)):
            buffer.append(get_entries(*(value.as_py() for value in row)))
            if (n_buffered := n_buffered + len(buffer[-1][0])) >= ENTRIES_PER_DEAL:
                yield build_parts(buffer)
                buffer, n_buffered = [], 0
        if n_buffered:
            yield build_parts(buffer)

    return rows.mapInArrow(partition_batches, f"block long, {BLOCK}")


def _pack_counts(keys: np.ndarray, counts: np.ndarray) -> tuple[bytes, bytes]:
    return pack(np.diff(keys, prepend=0)), pack(counts)


def _sum_by_key(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    order = np.argsort(keys, kind="stable")
    starts = np.flatnonzero(np.diff(keys[order], prepend=-1))
    return keys[order[starts]], np.add.reduceat(counts[order], starts)
