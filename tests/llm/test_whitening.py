"""Whitening against plain linear algebra on vectors that the tests draw."""

import numpy as np
import pytest

from filegrain.llm.whitening import eigenvectors, whiten

VECTORS = "vec_id long, embedding array<float>, label int, component int"


def residual(matrix, values, vectors):
    scale = np.abs(matrix).max() or 1
    return max(np.abs(matrix @ vectors - vectors * values).max() / scale, np.abs(vectors.T @ vectors - np.eye(len(matrix))).max())


@pytest.mark.parametrize("spread", [
    np.linspace(1, 40, 24), np.r_[np.full(12, 5.0), np.full(12, 5.0 + 1e-9)], np.r_[1e6, np.full(23, 1e-3)],
    np.r_[np.linspace(3, 3 + 1e-6, 12), np.linspace(1e-4, 2, 12)], np.geomspace(1e-9, 1, 24), np.zeros(24), np.full(24, 2.0)])
def test_eigenvectors_hold_to_double_precision(spread):
    rng = np.random.default_rng(4)
    basis, _ = np.linalg.qr(rng.normal(size=(24, 24)))
    matrix = (basis * spread) @ basis.T
    matrix = (matrix + matrix.T) / 2
    values, vectors = eigenvectors(matrix)
    assert np.all(np.diff(values) <= 0)
    assert np.abs(values - np.linalg.eigvalsh(matrix)[::-1]).max() <= 1e-14 * max(1, np.abs(spread).max())
    assert residual(matrix, values, vectors) < 2e-15


def test_whitening_equals_linear_algebra_over_distinct_vectors(spark):
    rng = np.random.default_rng(8)
    drawn = (rng.normal(size=(300, 6)) * [3, 2, 1.5, 1, 0.5, 0.2]).astype(np.float32)
    vectors = drawn.tolist() + [drawn[0].tolist()] * 200
    odd = [None, [], [float("nan")] * 6, [float("inf")] + [0.0] * 5, [None] + [1.0] * 5, [1.0, 2.0]]
    rows = [(i, v, None, 9) for i, v in enumerate(vectors + odd)] + [(0, vectors[0], None, 9), (None, vectors[1], 1, None)]
    found = whiten(spark.createDataFrame(rows, VECTORS)).collect()
    x = np.floor(256 * drawn.astype(float)).astype(np.int64)
    fitted = np.unique(x, axis=0)
    n, sums = len(fitted), fitted.sum(axis=0)
    values, basis = np.linalg.eigh(np.cov(fitted.T, bias=True))
    values, basis = values[::-1], basis[:, ::-1]
    used = [(i, v) for i, v, *_ in rows if v and len(v) == 6 and None not in v and np.isfinite(v).all()]
    assert len(found) == 4 * len(used)
    at = {i: np.floor(256 * np.array(v, np.float32).astype(float)) for i, v in used}
    signs = {}
    for row in found:
        k, centred = row.component - 1, at[row.vec_id] - sums / n
        assert row.n == n and row.deviation == sum(int(d) ** 2 for d in n * at[row.vec_id] - sums)
        plain = centred @ basis[:, k] / np.sqrt(values[k])
        signs.setdefault(k, np.sign(plain * row.whitened))
        assert abs(plain * signs[k] - row.whitened) < 1e-9
        assert abs(row.explained * values.sum() / values[k] - 1) < 1e-12 and row.identity_error < 1e-10


def test_tables_without_variance_have_no_components(spark):
    same = spark.createDataFrame([(i, [1.0, 2.0], None, None) for i in range(3)], VECTORS)
    assert whiten(same).count() == 0 == whiten(same.where("false")).count()
