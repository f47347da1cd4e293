"""Helpers for validating embeddings in Spark and processing batches of them as matrices within a task."""

import math
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import array_contains


def is_finite(vector_col: str) -> Column:
    """Return false if the vector is null or has a null, NaN or infinite element. An empty vector counts as finite."""
    # array_contains returns null when there is no match and the array contains a null.
    non_finite_checks = [
        array_contains(vector_col, value) for value in (math.nan, math.inf, -math.inf)
    ]
    return (
        non_finite_checks[0] | non_finite_checks[1] | non_finite_checks[2]
    ).eqNullSafe(False)


def to_padded_matrix(
    lists: pa.Array | pa.ChunkedArray, width: int, padding: float = 0.0
) -> np.ndarray:
    """Return a matrix with one row per list, padded to ``width``. The dtype is inferred from ``padding``."""
    lengths = pc.list_value_length(lists).fill_null(0).to_numpy()
    values = pc.list_flatten(lists).to_numpy()
    matrix = np.full((len(lengths), width), padding)
    matrix[np.arange(width) < lengths[:, None]] = values
    return matrix


def rescale_rows(vectors: np.ndarray) -> np.ndarray:
    """Scale each row by a power of two, which adds no rounding error, so squaring does not overflow or underflow."""
    _, exponents = np.frexp(np.abs(vectors).max(axis=1, keepdims=True))
    return np.ldexp(vectors, -exponents)


def directions(vectors: np.ndarray) -> np.ndarray:
    """Normalise rows to unit length in single precision, which is sufficient for candidate search."""
    vectors = rescale_rows(vectors).astype(np.float32)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def cosine_similarities(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the pairwise cosine similarities between the rows of ``left`` and ``right``, in double precision."""
    left = rescale_rows(left)
    right = rescale_rows(right)
    return (
        left
        @ right.T
        / np.outer(np.linalg.norm(left, axis=1), np.linalg.norm(right, axis=1))
    )


class Condensed(NamedTuple):
    """Variable-length vectors as a fixed-width ``matrix`` whose last column is the norm of all remaining elements.

    Cosine similarity is preserved unless both vectors reach the last column, in which case it is an upper bound. Only
    those long vectors are also stored in full, in ``whole``, so their memory cost is limited to their own size.
    """

    matrix: np.ndarray
    whole: np.ndarray

    @classmethod
    def of(cls, lists: pa.Array | pa.ChunkedArray, width: int) -> "Condensed":
        long_rows = np.flatnonzero(pc.list_value_length(lists).to_numpy() >= width)
        matrix = to_padded_matrix(
            pc.list_slice(lists, 0, width - 1) if len(long_rows) else lists, width
        )
        full_vectors = np.empty(len(matrix), object)
        for row in long_rows:
            full_vectors[row] = rescale_rows(
                lists[row].values.to_numpy().astype(float)[None]
            )[0]
            matrix[row] = np.append(
                full_vectors[row][: width - 1],
                np.linalg.norm(full_vectors[row][width - 1 :]),
            )
        return cls(matrix, full_vectors)

    def take(self, indices: np.ndarray) -> "Condensed":
        return Condensed(self.matrix[indices], self.whole[indices])

    def directions(self) -> np.ndarray:
        return directions(self.matrix)

    def linked(self, other: "Condensed", threshold: float) -> np.ndarray:
        """Return a pairwise mask of whether the full vectors' cosine similarity is at least ``threshold``."""
        is_similar = cosine_similarities(self.matrix, other.matrix) >= threshold
        for row in np.flatnonzero(self.matrix[:, -1]):
            for column in np.flatnonzero(is_similar[row] & (other.matrix[:, -1] > 0)):
                left, right = self.whole[row], other.whole[column]
                dot_product = left[: len(right)] @ right[: len(left)]
                is_similar[row, column] = (
                    dot_product / (np.linalg.norm(left) * np.linalg.norm(right))
                    >= threshold
                )
        return is_similar
