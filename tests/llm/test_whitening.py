"""Whitening against a floating-point decomposition, and exact spectra of small matrices."""

from __future__ import annotations

import numpy as np
import pytest

from oncelog.llm import whitening

SCHEMA = "vec_id long, embedding array<float>, label int"


def _whiten(spark, rows, components=16):
    vectors = whitening.whole_vectors(spark.createDataFrame(rows, SCHEMA))
    return whitening.whiten(vectors, components).collect()


def test_equals_a_floating_point_decomposition(spark):
    rng = np.random.default_rng(7)
    data = (rng.normal(size=(60, 6)) * [3, 2, 1, 0.7, 0.5, 0.3]).astype(np.float32)
    rows = [(k, v.tolist(), 0) for k, v in enumerate(data)]
    # Copies, which count once, and vectors that take no part.
    rows += [(100, data[0].tolist(), 0)] * 9 + [(200, None, 0), (201, [1.0, None], 0), (202, [float("nan")], 0)]
    found = _whiten(spark, rows, 4)
    assert len(found) == 4 * 69
    whole = np.floor(64 * data.astype(np.float64))
    values, vectors = np.linalg.eigh(np.cov(whole.T, bias=True))
    values, vectors = values[::-1], vectors[:, ::-1]
    expected = (whole - whole.mean(axis=0)) @ vectors / np.sqrt(values)
    by_place = {(r["vec_id"], r["component"]): r for r in found}
    for c in range(4):
        own = np.array([by_place[k, c + 1]["whitened"] for k in range(60)])
        assert np.allclose(own * np.sign(own @ expected[:, c]), expected[:, c], atol=1e-11)
        assert by_place[0, c + 1]["explained"] == pytest.approx(values[c] / values.sum(), rel=1e-12)
    deviations = ((60 * whole - whole.sum(axis=0)) ** 2).sum(axis=1)
    assert [int(by_place[k, 1]["deviation"]) for k in range(60)] == deviations.astype(int).tolist()
    assert {r["n"] for r in found} == {60} and found[0]["identity_error"] < 1e-12


def test_few_short_and_very_large_vectors(spark):
    assert _whiten(spark, []) == []
    assert _whiten(spark, [(1, [1.0, 2.0], 0), (2, [1.0, 2.0], 0)]) == []
    # Shorter vectors end in zeros; two distinct vectors have one component.
    found = _whiten(spark, [(1, [1.0], 0), (2, [1.0, 0.0], 0), (3, [1.0, 1.0], 0), (4, [], 0)][:3])
    assert sorted((r["vec_id"], r["component"], abs(round(r["whitened"], 9))) for r in found) == [(1, 1, 1), (2, 1, 1), (3, 1, 1)]
    found = _whiten(spark, [(1, [1e9, 0.0], 0), (2, [-1e9, 1.0], 0), (3, [0.0, 5.0], 0)])
    assert len(found) == 6 and found[0]["identity_error"] < 1e-6


def _spectrum(spark, matrix):
    roots = whitening.largest_roots(whitening.characteristic_polynomial(spark, matrix), 16)
    found: list = []
    for root in roots:
        found.append(whitening._null_vector(matrix, root, found))
    vectors = np.array([[x / (1 << whitening.VECTOR_BITS) for x in v] for v in found])
    return np.array([r / (1 << whitening.ROOT_BITS) for r in roots]), vectors


@pytest.mark.parametrize(
    "matrix",
    [
        [[5]],
        [[2, 0, 0], [0, 2, 0], [0, 0, 1]],
        [[7] * 4] * 4,
        [[10**18, 1], [1, 10**18]],
        [[33, 0, 12], [0, 36, 0], [12, 0, 48]],
    ],
)
def test_repeated_and_close_eigenvalues(spark, matrix):
    values, vectors = _spectrum(spark, matrix)
    whole = np.array(matrix, np.float64)
    expected = [v for v in np.linalg.eigvalsh(whole)[::-1] if v > 1e-9]
    assert np.allclose(values, expected, rtol=1e-12)
    assert np.allclose(vectors @ vectors.T, np.eye(len(values)), atol=1e-14)
    assert np.allclose(whole @ vectors.T, vectors.T * values, rtol=1e-13, atol=1e-13 * values[0])
