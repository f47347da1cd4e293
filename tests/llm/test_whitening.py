"""Test whitening against a dense eigendecomposition."""

import math

import numpy as np
import pytest
from pyspark.sql.functions import lit

from grossup.errors import DataError
from grossup.llm import jobs, whitening
from grossup.llm.subspace import compute_leading_eigenpairs
from grossup.llm.whitening import Whitening, fit_whitening
from tests.llm.corpus import collect_sorted, stored, table

SCHEMA = "vec_id long, embedding array<double>"

SPECTRA = {
    "nearly flat": np.linspace(1.1, 1, 64),
    "one spike": np.r_[1e9, np.linspace(2, 1, 99)],
    "power law": 1 / np.arange(1, 301) ** 2,
    "steep": 0.3 ** np.arange(80),
    "tied across the cut": np.r_[np.arange(12, 2, -1), np.ones(40), np.zeros(30)],
    "a tight cluster": np.r_[1 + 1e-7 * np.arange(50, 0, -1), np.linspace(0.5, 0, 50)],
    "low rank": np.r_[3, 2, 1, np.zeros(61)],
    "isotropic": np.ones(64),
    "zero": np.zeros(64),
    "narrow": np.array([2.0, 1.0]),
}


def dense_whitening(
    vectors: np.ndarray, n_components: int = 16
) -> tuple[np.ndarray, np.ndarray]:
    """Return the whitened vectors and the explained variance ratios."""
    distinct_vectors = np.unique(vectors, axis=0)
    eigenvalues, eigenvectors = np.linalg.eigh(np.cov(distinct_vectors.T, bias=True))
    top_eigenvalues, eigenvectors = (
        eigenvalues[::-1][:n_components],
        eigenvectors[:, ::-1][:, :n_components],
    )
    eigenvectors = eigenvectors * np.sign(
        [eigenvector[np.abs(eigenvector).argmax()] for eigenvector in eigenvectors.T]
    )
    return (vectors - distinct_vectors.mean(axis=0)) @ eigenvectors / np.sqrt(
        top_eigenvalues
    ), top_eigenvalues / eigenvalues.sum()


@pytest.mark.parametrize("name", SPECTRA)
def test_eigenpairs_converge_within_tolerance_for_each_spectrum(name):
    spectrum = SPECTRA[name]
    rotation = np.linalg.qr(
        np.random.default_rng(5).standard_normal((len(spectrum),) * 2)
    ).Q
    matrix = rotation * spectrum @ rotation.T
    eigenvalues, eigenvectors, _, n_passes = compute_leading_eigenpairs(
        matrix.__matmul__, len(matrix), 16, 1e-13
    )

    np.testing.assert_allclose(
        eigenvalues, spectrum[:16], atol=1e-12 * spectrum[0], rtol=0
    )
    np.testing.assert_allclose(
        eigenvectors.T @ eigenvectors, np.eye(len(eigenvalues)), atol=1e-12
    )
    assert (
        np.linalg.norm(matrix @ eigenvectors - eigenvectors * eigenvalues, axis=0).max()
        <= 2e-13 * spectrum[0]
    )
    assert n_passes <= (200 if name == "a tight cluster" else 70)


def test_job_matches_dense_eigendecomposition(spark, small_dir):
    expected, _ = dense_whitening(
        np.array([row["embedding"] for row in stored(small_dir, "embeddings")])
    )
    rows = collect_sorted(jobs.whitened_embeddings(spark, small_dir), "vec_id")
    np.testing.assert_allclose([row.whitened for row in rows], expected, atol=1e-8)


def test_fit_is_robust_to_duplicates_invalid_vectors_and_large_mean(
    spark, at_scale, monkeypatch
):
    monkeypatch.setattr(whitening, "BYTES_PER_TASK", 1000)
    monkeypatch.setattr(whitening, "SUMS_PER_TASK", 3)
    distinct_vectors = (
        np.random.default_rng(2).standard_normal((300, 24)) * 0.6 ** np.arange(24) + 1e6
    )
    vectors = np.vstack(
        [distinct_vectors, np.repeat(distinct_vectors[:1], 150, axis=0)]
    )
    invalid_vectors = [
        None,
        [],
        [1.0, 2.0],
        *([entry] + [0.0] * 23 for entry in (None, math.nan, math.inf, -math.inf)),
    ]
    conflicting_columns = dict.fromkeys(
        ["computed", "length", "whitened"], lit("theirs")
    )
    embeddings_df = table(
        spark, SCHEMA, enumerate([*vectors, *invalid_vectors])
    ).withColumns(conflicting_columns)

    model, (expected, explained_variance_ratio) = fit_whitening(
        embeddings_df, components=3
    ), dense_whitening(vectors, 3)
    result = collect_sorted(model.apply(embeddings_df), "vec_id")
    np.testing.assert_allclose(
        [row.whitened for row in result[: len(vectors)]], expected, atol=1e-7
    )
    np.testing.assert_allclose(model.explained, explained_variance_ratio, rtol=1e-9)
    assert [row.whitened for row in result[len(vectors) :]] == [None] * len(
        invalid_vectors
    )
    assert {(row.computed, row.length) for row in result} == {("theirs", "theirs")}
    assert model.count == 300 and model.passes > 1 and model.identity_error < 1e-10


@pytest.mark.parametrize(
    "vectors, expected",
    [
        ([], []),
        ([None], [None]),
        ([[1.0, 2.0]] * 2, [[], []]),
        ([[1.0, 5.0], [3.0, 5.0]], [[-1.0], [1.0]]),
    ],
)
def test_drops_zero_variance_components(spark, vectors, expected):
    embeddings_df = table(spark, SCHEMA, enumerate(vectors))
    result = collect_sorted(fit_whitening(embeddings_df).apply(embeddings_df), "vec_id")
    assert [
        row.whitened and [round(value, 9) for value in row.whitened] for row in result
    ] == expected


@pytest.mark.parametrize("fitted", [0, 1, 40])
def test_saved_model_round_trips_and_whitens_new_vectors(spark, tmp_path, fitted):
    vectors = np.random.default_rng(3).standard_normal((50, 6)) + 1e6
    path = tmp_path / "whitening.json"
    model = fit_whitening(table(spark, SCHEMA, enumerate(vectors[:fitted])))
    new_vectors = vectors[40:]
    model.save(spark, str(path))
    loaded = Whitening.load(spark, str(path))
    assert all(
        np.array_equal(value, vars(loaded)[name]) for name, value in vars(model).items()
    )

    whitened = [
        row.whitened
        for row in collect_sorted(
            loaded.apply(table(spark, SCHEMA, enumerate(new_vectors))), "vec_id"
        )
    ]
    if fitted > 1:
        # With all components retained, a whitened vector's norm is its Mahalanobis distance from the training data.
        centred = new_vectors - vectors[:fitted].mean(axis=0)
        covariance = np.cov(vectors[:fitted].T, bias=True)
        squared_distances = np.einsum(
            "ij,ji->i", centred, np.linalg.solve(covariance, centred.T)
        )
        np.testing.assert_allclose(
            np.square(whitened).sum(axis=1), squared_distances, rtol=1e-7
        )
    else:
        assert whitened == [[] if fitted else None] * len(new_vectors)

    (tmp_path / "cut.json").write_text(path.read_text()[:-5])
    with pytest.raises(DataError, match="cut.json holds no whitening"):
        Whitening.load(spark, str(tmp_path / "cut.json"))
