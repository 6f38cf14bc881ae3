"""Whitening: eigenpairs against NumPy's, and the result against a plain version."""

import numpy as np
import pytest

from kosha.llm.whitening import eigenvalues_above, principal_components, whiten

SCHEMA = "vec_id long, embedding array<float>, n string, x int"


def symmetric(values, seed=0):
    axes = np.linalg.qr(np.random.default_rng(seed).standard_normal((len(values), len(values))))[0]
    return axes * values @ axes.T


def test_inertia_counts():
    draw = np.random.default_rng(5)
    for _ in range(40):
        matrix = draw.standard_normal((9, 9)) * draw.integers(0, 2, (9, 9))
        matrix = matrix + matrix.T
        np.fill_diagonal(matrix, draw.integers(0, 2) * np.diag(matrix))
        for value in (-1.5, 0.37, 2.0):
            assert eigenvalues_above(matrix, value) == (np.linalg.eigvalsh(matrix) > value).sum()


@pytest.mark.parametrize(
    "values",
    [np.arange(1.0, 65), np.geomspace(1e6, 1e-3, 40), np.ones(20), np.r_[np.full(10, 5.0), np.full(30, 4.999999)], np.r_[3.0, np.zeros(9)], [7.0]],
)
def test_components_equal_a_full_decomposition(values):
    matrix = symmetric(np.asarray(values))
    found, vectors = principal_components(matrix, 8)
    wanted = np.sort(np.asarray(values))[::-1][:8]
    wanted = wanted[wanted > 1e-9]
    assert np.allclose(found, wanted, rtol=1e-9)
    assert np.allclose(vectors.T @ vectors, np.eye(len(found)), atol=1e-12)
    assert np.allclose(matrix @ vectors, vectors * found, atol=1e-10 * max(wanted))


def test_equals_plain_whitening(spark):
    draw = np.random.default_rng(2)
    vectors = (draw.standard_normal((500, 12)) @ np.diag(np.geomspace(1, 0.05, 12)) + 3).astype(np.float32)
    rows = [(i, v.tolist(), "x", 1) for i, v in enumerate(vectors)]
    broken = [None, [], [None] * 12, [float("nan")] * 12, [float("inf")] + [0.0] * 11, [1.0, 2.0]]
    odd = [(1000 + i, v, "x", 1) for i, v in enumerate(broken)] + [rows[0], (None, rows[1][1], None, None)]
    found = whiten(spark.createDataFrame(rows + odd, SCHEMA).repartition(5)).collect()
    x = np.floor(1024 * np.vstack((vectors, vectors[:2])).astype(float)).astype(int) + 100_000
    n, total = len(x), x.sum(axis=0)
    values, axes = np.linalg.eigh(np.cov(x.T, bias=True))
    plain = (x - total / n) @ axes[:, ::-1][:, :8] / np.sqrt(values[::-1][:8])
    assert len(found) == 8 * n and max(r.identity_error for r in found) < 1e-9
    for row in found:
        place = row.vec_id if row.vec_id is not None else 1
        assert abs(abs(row.whitened) - abs(plain[place, row.component - 1])) < 1e-7
        assert (row.n, row.deviation) == (n, int(((n * x[place] - total) ** 2).sum()))
        assert abs(row.explained / (values[::-1][row.component - 1] / values.sum()) - 1) < 1e-9


def test_tables_without_spread(spark):
    same = [(i, [1.0, 2.0], "x", 1) for i in range(5)]
    for rows in ([], same, [(1, None, "x", 1)]):
        assert whiten(spark.createDataFrame(rows, SCHEMA)).collect() == []
