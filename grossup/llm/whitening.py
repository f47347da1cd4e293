"""PCA whitening: project embeddings onto their principal axes and scale them to unit variance.

The covariance matrix is never built. Distinct vectors are materialised once in blocks, and each eigensolver
pass sums the centred products X^T X Q over all blocks, at a cost linear in both rows and dimensions.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass, fields

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, mode, size, when

from grossup.errors import DataError, SettingsError
from grossup.llm.batches import to_list_array, map_batches, with_arrow_columns
from grossup.llm.subspace import compute_leading_eigenpairs
from grossup.llm.vectors import to_padded_matrix, is_finite
from grossup.sources.files import Location
from grossup.sources.scratch import materialise
from grossup.sources.sizes import measure_input_bytes

# A pass does little work per byte, so startup overhead would dominate smaller tasks.
BYTES_PER_TASK = 8 << 20

# Approximate maximum number of partial sums combined by any one task or by the driver.
SUMS_PER_TASK = 64

# Variances below this fraction of the largest are indistinguishable from rounding error.
NULL_VARIANCE = 1e-12

STORED_TYPES = (np.int8, np.int16, np.float32, np.float64)


@dataclass(frozen=True)
class Whitening:
    # Count and sum of the distinct training vectors. The sum is exact for integers up to 2**53.
    count: int
    total: np.ndarray

    # Principal axes as columns, the variance along each axis, and the total variance across all dimensions.
    axes: np.ndarray
    variances: np.ndarray
    total_variance: float

    # Maximum absolute difference between the training vectors' whitened covariance and the identity matrix.
    identity_error: float = 0.0
    passes: int = 0

    @property
    def explained(self) -> np.ndarray:
        """Explained variance ratio of each axis."""
        return self.variances / self.total_variance

    def apply(self, rows: DataFrame) -> DataFrame:
        """Add a ``whitened`` column, with one element per axis, computed from ``embedding``.

        It is null if the embedding is null, has a null or non-finite element, or differs from the fitted dimension.
        Duplicate rows get the same result, and empty input gives empty output. Other columns are preserved,
        but an existing ``whitened`` column is overwritten.
        """
        mean = self.total / max(self.count, 1)
        projection = self.axes / np.sqrt(self.variances)

        def project(vectors: pa.Array) -> tuple:
            whitened = (to_padded_matrix(vectors, len(mean)) - mean) @ projection
            return (
                pc.if_else(
                    vectors.is_valid(),
                    to_list_array(whitened.ravel(), np.full(*whitened.shape)),
                    None,
                ),
            )

        return with_arrow_columns(
            rows,
            project,
            "whitened array<double>",
            when(_is_valid_embedding(len(mean)), col("embedding")),
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the model to a new JSON file, so later vectors, such as queries, can be projected into the same space."""
        Location(spark, path).write_json(
            {name: np.asarray(value).tolist() for name, value in vars(self).items()}
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "Whitening":
        """Load a model written by ``save``, bit for bit. Raise if the file is missing, truncated or not such a model."""
        payload = Location(spark, path).read_json()
        if not isinstance(payload, dict) or set(payload) != {
            field.name for field in fields(cls)
        }:
            raise DataError(f"{path} holds no whitening")
        total = np.array(payload.pop("total"))
        variances = np.array(payload.pop("variances"))
        axes = np.reshape(payload.pop("axes"), (len(total), len(variances)))
        return cls(total=total, axes=axes, variances=variances, **payload)


def fit_whitening(
    rows: DataFrame, components: int = 16, tolerance: float = 1e-13
) -> Whitening:
    """Fit the leading principal axes of the distinct vectors in ``embedding``, using the population covariance.

    Each axis has a residual of at most ``tolerance`` times the largest variance, and its largest-magnitude element
    is positive. Axes with equal variance form an arbitrary orthonormal basis of their eigenspace. Zero-variance axes
    are dropped, so there may be fewer than ``components``, and there are none for fewer than two distinct vectors.

    Vectors are deduplicated so that duplicates don't bias the axes. Null and empty vectors are excluded, as are those
    with a null or non-finite element and those whose length is not the most common one (the shortest, on a tie).
    """
    if components < 1 or not 0 < tolerance < 1:
        raise SettingsError(
            "whitening needs a component or more, and a tolerance between 0 and 1"
        )
    lengths = (
        rows.filter(is_finite("embedding"))
        .select(size("embedding").alias("length"))
        .filter("length > 0")
    )
    width = lengths.select(mode("length", True)).first()[0]
    if width is None:
        return Whitening(0, np.zeros(0), np.zeros((0, 0)), np.zeros(0), 0.0)
    blocks = _VectorBlockStore(
        rows.filter(_is_valid_embedding(width)).select("embedding").distinct(), width
    )

    sums = blocks.sum(lambda vectors: np.append(vectors.sum(axis=0), len(vectors)))
    total, count = sums[:-1], int(sums[-1])
    mean = total / count

    def multiply_by_covariance(basis: np.ndarray) -> np.ndarray:
        return (
            blocks.sum(lambda centred: centred.T @ (centred @ basis), mean).reshape(
                basis.shape
            )
            / count
        )

    eigenpairs = compute_leading_eigenpairs(
        multiply_by_covariance, width, components, tolerance
    )
    has_variance = eigenpairs.values > NULL_VARIANCE * eigenpairs.values[0]
    variances, axes = (
        eigenpairs.values[has_variance],
        eigenpairs.vectors[:, has_variance],
    )
    axes = axes * np.sign(axes[np.abs(axes).argmax(axis=0), np.arange(len(variances))])

    def compute_moments(centred: np.ndarray) -> np.ndarray:
        whitened = centred @ (axes / np.sqrt(variances))
        return np.append(whitened.T @ whitened, np.square(centred).sum())

    moments = blocks.sum(compute_moments, mean) / count
    identity_error = np.abs(moments[:-1] - np.eye(len(variances)).ravel()).max(
        initial=0.0
    )
    return Whitening(
        count,
        total,
        axes,
        variances,
        float(moments[-1]),
        float(identity_error),
        eigenpairs.passes,
    )


def _is_valid_embedding(width: int) -> Column:
    return is_finite("embedding") & (size("embedding") == width)


def _downcast_lossless(values: np.ndarray) -> np.ndarray:
    with np.errstate(invalid="ignore", over="ignore"):
        return next(
            cast
            for cast in map(values.astype, STORED_TYPES)
            if np.array_equal(cast, values)
        )


def _pack_vector_block(vectors: np.ndarray) -> tuple:
    """Serialise a block to one row in the narrowest lossless dtype. Integer blocks store offsets from the first vector."""
    is_integral = (
        np.array_equal(vectors, np.rint(vectors)) and np.abs(vectors).max() < 2**52
    )
    origin = vectors[0] * is_integral
    entries = _downcast_lossless(vectors - origin)
    return [origin.tobytes()], [entries.dtype.str], [entries.tobytes()]


def _sum_partials(partials: Iterator[np.ndarray]) -> Iterator[pa.RecordBatch]:
    if (first := next(partials, None)) is not None:
        yield pa.record_batch({"partial": [sum(partials, first).tobytes()]})


class _VectorBlockStore:
    """Stores vectors as matrix blocks in shared storage, so passes avoid per-row decoding and tolerate executor loss."""

    def __init__(self, vectors: DataFrame, width: int):
        schema = "origin binary, type string, entries binary"
        blocks_df = materialise(
            map_batches(
                vectors,
                lambda batch: _pack_vector_block(to_padded_matrix(batch, width)),
                schema,
            ),
            "vectors",
        )
        self.rows = blocks_df.coalesce(
            math.ceil(measure_input_bytes(blocks_df) / BYTES_PER_TASK)
        )
        self.tasks = self.rows.rdd.getNumPartitions()

    def sum(
        self,
        block_fn: Callable[[np.ndarray], np.ndarray],
        mean: np.ndarray | float = 0.0,
    ) -> np.ndarray:
        """Apply ``block_fn`` to each block minus ``mean`` in one pass, and tree-reduce the results to a flat sum."""

        def map_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
            for block in (block for batch in batches for block in batch.to_pylist()):
                origin = np.frombuffer(block["origin"])
                yield block_fn(
                    np.frombuffer(block["entries"], block["type"]).reshape(
                        -1, len(origin)
                    )
                    + (origin - mean)
                )

        def read_partials(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
            return (
                np.frombuffer(partial)
                for batch in batches
                for partial in batch["partial"].to_pylist()
            )

        partials_df = self.rows.mapInArrow(
            lambda batches: _sum_partials(map_blocks(batches)), "partial binary"
        )
        num_partitions = self.tasks
        while num_partitions > SUMS_PER_TASK:
            num_partitions = math.ceil(num_partitions / SUMS_PER_TASK)
            partials_df = partials_df.repartition(num_partitions).mapInArrow(
                lambda batches: _sum_partials(read_partials(batches)), "partial binary"
            )
        return sum(np.frombuffer(row["partial"]) for row in partials_df.collect())
