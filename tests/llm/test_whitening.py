"""Whitened embeddings against NumPy's own eigenvectors, with odd rows."""

import math

import numpy as np
import pytest

from sketchwatch.llm import whitening

SCHEMA = "vec_id long, embedding array<float>, n string, x string, white string"


def _spectrum(values):
    q = np.linalg.qr(np.random.default_rng(len(values)).standard_normal((len(values), len(values))))[0]
    return q @ np.diag(np.array(values, dtype=float)) @ q.T


@pytest.mark.parametrize("values", [range(1, 40), [5, 5, 5, 2, 1, 1, 0, 0], [2.0 ** -i for i in range(50)], [3, 3, 3], [7], [1, 0, 0]])
def test_components_are_eigenvectors(values):
    matrix = _spectrum(values)
    top = sorted(values, reverse=True)
    for wanted in {min(4, len(top)), len(top)}:
        found, vectors = whitening.leading_components(matrix, wanted)
        assert np.allclose(found, top[:wanted], atol=1e-13 * top[0], rtol=0)
        assert np.linalg.norm(matrix @ vectors - vectors * found) < 1e-12 * top[0]
        assert np.abs(vectors.T @ vectors - np.eye(wanted)).max() < 1e-13


def test_whitened_rows_equal_those_from_numpy(spark):
    rng = np.random.default_rng(3)
    data = (rng.standard_normal((300, 12)) * np.arange(1, 13)).astype(np.float32)
    rows = [(i, v.tolist(), "a", "b", "c") for i, v in enumerate(data)]
    # Copies, null and odd vectors are made up for the test.
    odd = [(900, data[0].tolist(), None, None, None), (None, data[1].tolist(), "", "", ""), (901, None, "", "", ""), (902, [], "", "", ""),
           (903, [None] * 12, "", "", ""), (904, [math.nan] * 12, "", "", ""), (905, [math.inf] * 12, "", "", ""), (906, [1.0] * 3, "", "", "")]
    found = whitening.whiten(spark.createDataFrame(rows + odd, SCHEMA)).collect()
    assert len(found) == 302
    x = np.floor(data.astype(float) * 256)
    fit = np.unique(x, axis=0)
    values, vectors = np.linalg.eigh(np.cov(fit.T, bias=True))
    values, vectors = values[::-1][:4], vectors[:, ::-1][:, :4]
    expected = (x - fit.mean(axis=0)) @ vectors / np.sqrt(values)
    white = {r.vec_id: r for r in found}
    got = np.array([white[i].white for i in range(300)])
    assert np.allclose(got * np.sign((got * expected).sum(axis=0)), expected, atol=1e-9)
    sums = [int(s) for s in fit.sum(axis=0)]
    for i in range(300):
        assert white[i].deviation == sum((len(fit) * int(a) - s) ** 2 for a, s in zip(x[i], sums))
    assert white[900].white == white[0].white and white[None].white == white[1].white
    assert {r.n for r in found} == {300} and max(r.identity_error for r in found) < 1e-9
    assert np.allclose(found[0].explained, values / np.trace(np.cov(fit.T, bias=True)), rtol=1e-9)


def test_deviations_beyond_64_bits_are_null():
    assert whitening.deviations(np.array([[1 << 40], [1]]), 1_000, [1_000]) == [None, 0]


@pytest.mark.parametrize("vectors", [[], [None], [[1.0, 2.0]], [[1.0, 2.0]] * 3])
def test_nothing_to_whiten(spark, vectors):
    assert whitening.whiten(spark.createDataFrame([(1, v, "", "", "") for v in vectors], SCHEMA)).collect() == []


def test_vectors_on_a_line_have_one_component(spark):
    rows = [(i, [float(i), 2.0 * i], "", "", "") for i in range(9)]
    assert {len(r.white) for r in whitening.whiten(spark.createDataFrame(rows, SCHEMA)).collect()} == {1}
