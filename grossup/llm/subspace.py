"""Matrix-free Chebyshev-filtered subspace iteration for the leading eigenpairs of a covariance matrix.

Based on Zhou, Saad, Tiago and Chelikowsky (2006). Each matrix product is one pass over the data; all other
operations work on a tall-skinny block.
"""

import math
from collections.abc import Callable
from itertools import count
from typing import NamedTuple

import numpy as np

Product = Callable[[np.ndarray], np.ndarray]

MAX_DEGREE = 12
MIN_GUARD_VECTORS = 8

# Cap on the filter's amplification of the leading direction over the last requested one, so rounding cannot erase it.
MAX_GROWTH = 1e10

# The damped interval extends at most this fraction of the way to the last requested eigenvalue, even if it is repeated.
MAX_DAMPED_SHARE = 0.9

# No convergence after this many filter iterations indicates clustered eigenvalues, so the block size is doubled.
FILTERS_PER_BLOCK = 12

LANCZOS_STEPS = 48


class Eigenpairs(NamedTuple):
    """Descending ``values``, unit column ``vectors``, the maximum ``residual`` norm and the count of data ``passes``."""

    values: np.ndarray
    vectors: np.ndarray
    residual: float
    passes: int


class _MatrixOperator:
    """Compute and count matrix products, appending a Lanczos vector to estimate the spectrum's lower bound."""

    def __init__(self, product: Product, start: np.ndarray):
        self.product, self.made = product, 0
        self.krylov = start / np.linalg.norm(start)
        self.images = start[:, :0]

    def times(self, block: np.ndarray) -> np.ndarray:
        self.made += 1
        if self.images.shape[1] >= min(len(block), LANCZOS_STEPS):
            return self.product(block)
        image, lanczos_image = np.hsplit(
            self.product(np.hstack([block, self.krylov[:, -1:]])), [-1]
        )
        self.images = np.hstack([self.images, lanczos_image])
        self.krylov = np.hstack(
            [self.krylov, _orthonormalise(self.krylov, lanczos_image)[:, -1:]]
        )
        return image

    def foot(self) -> float:
        """Estimate a lower bound on the smallest eigenvalue. This affects only the convergence rate."""
        values, _, _, residuals = _rayleigh_ritz(self.krylov[:, :-1], self.images)
        return max(values[-1] - residuals[-1], 0.0)


def compute_leading_eigenpairs(
    product: Product, dim: int, k: int, tolerance: float
) -> Eigenpairs:
    """Compute the top ``k`` eigenpairs, with residual norms of at most ``tolerance`` times the largest eigenvalue."""
    rng, k = np.random.default_rng(0), min(k, dim)
    operator = _MatrixOperator(product, rng.standard_normal((dim, 1)))
    basis = _orthonormalise(rng.standard_normal((dim, k + max(k, MIN_GUARD_VECTORS))))
    for iteration in count(1):
        values, basis, image, residuals = _rayleigh_ritz(basis, operator.times(basis))
        unconverged = np.flatnonzero(residuals[:k] > tolerance * values[0])
        # If the basis spans the whole space, the Ritz pairs are exact up to rounding error.
        if not len(unconverged) or basis.shape[1] == dim:
            return Eigenpairs(
                values[:k], basis[:, :k], float(residuals[:k].max()), operator.made
            )

        n_locked, lower_bound = unconverged[0], min(operator.foot(), values[-1])
        upper_bound = min(
            values[-1], lower_bound + MAX_DAMPED_SHARE * (values[k - 1] - lower_bound)
        )
        centre, radius = (upper_bound + lower_bound) / 2, max(
            (upper_bound - lower_bound) / 2, tolerance * values[0]
        )
        first_growth_rate, last_growth_rate = (
            math.acosh(max((values[i] - centre) / radius, 1.001))
            for i in (n_locked, k - 1)
        )
        required_degree = (
            math.ceil(
                math.acosh(residuals[:k].max() / (tolerance * values[0]))
                / last_growth_rate
            )
            + 1
        )
        max_stable_degree = int(
            math.log(MAX_GROWTH) / max(first_growth_rate - last_growth_rate, 1e-9)
        )
        degree = max(min(required_degree, max_stable_degree, MAX_DEGREE), 1)

        filtered = _apply_chebyshev_filter(
            operator, basis, image, n_locked, centre, radius, degree
        )
        extra_vectors = rng.standard_normal(
            (dim, 0 if iteration % FILTERS_PER_BLOCK else basis.shape[1])
        )
        basis = _orthonormalise(basis[:, :n_locked], filtered, extra_vectors)


def _apply_chebyshev_filter(
    operator: _MatrixOperator,
    basis: np.ndarray,
    image: np.ndarray,
    n_locked: int,
    centre: float,
    radius: float,
    degree: int,
) -> np.ndarray:
    """Filter the unlocked columns with a Chebyshev polynomial damping eigenvalues within ``radius`` of ``centre``."""

    def deflate(block: np.ndarray) -> np.ndarray:
        return block - basis[:, :n_locked] @ (basis[:, :n_locked].T @ block)

    previous = basis[:, n_locked:]
    current = deflate(image[:, n_locked:] - centre * previous) / radius
    for _ in range(degree - 1):
        scale = np.linalg.norm(current, axis=0) + np.linalg.norm(previous, axis=0)
        previous = previous / scale
        current = current / scale
        previous, current = current, deflate(
            2 * (operator.times(current) - centre * current) / radius - previous
        )
    return current


def _orthonormalise(*blocks: np.ndarray) -> np.ndarray:
    return np.linalg.qr(np.hstack(blocks)).Q


def _rayleigh_ritz(
    basis: np.ndarray, image: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Return the descending Ritz values of an orthonormal basis, with their vectors, images and residual norms."""
    projected = basis.T @ image
    values, rotation = np.linalg.eigh((projected + projected.T) / 2)
    values = values[::-1]
    vectors = basis @ rotation[:, ::-1]
    images = image @ rotation[:, ::-1]
    return values, vectors, images, np.linalg.norm(images - vectors * values, axis=0)
