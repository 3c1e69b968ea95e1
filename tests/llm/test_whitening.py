"""Whitening against numpy's own eigenvectors, and odd tables."""

import numpy as np
import pytest

from basketry.llm import whitening


def covariance(kind: str) -> np.ndarray:
    rng = np.random.default_rng(5)
    if kind == "equal eigenvalues":
        return 3 * np.eye(20)
    if kind == "few directions":
        vectors = rng.standard_normal((40, 4))
        return vectors @ vectors.T
    if kind == "wide spread":
        turned = np.linalg.qr(rng.standard_normal((7, 7)))[0]
        return turned @ np.diag([1e6, 1, 1, 1, 0.1, 0, 0]) @ turned.T
    return np.cov(rng.standard_normal((500, 48)), rowvar=False)


@pytest.mark.parametrize("kind", ["equal eigenvalues", "few directions", "wide spread", "random"])
def test_leading_eigenpairs(kind):
    matrix = covariance(kind)
    values, vectors = whitening.leading_eigenpairs(matrix, 12)
    expected = np.linalg.eigvalsh(matrix)[::-1]
    count = min(12, int((expected > 1e-8 * expected[0]).sum()))
    scale = expected[0]
    assert len(values) == count
    assert np.allclose(values, expected[:count], rtol=0, atol=1e-13 * scale)
    assert np.abs(matrix @ vectors - vectors * values).max() < 1e-12 * scale
    assert np.abs(vectors.T @ vectors - np.eye(count)).max() < 1e-11


def test_inertia_counts():
    matrix = covariance("random")
    shifts = np.linspace(0, 3, 50)
    expected = [(np.linalg.eigvalsh(matrix) < shift).sum() for shift in shifts]
    assert whitening.eigenvalues_below(shifts, *whitening.tridiagonal(matrix)).tolist() == expected


def test_whitened_columns_and_exact_deviations(spark):
    rng = np.random.default_rng(1)
    table = [(i, (rng.standard_normal(6) @ np.diag([3, 2, 1, 1, 0.5, 0]) + 5).tolist()) for i in range(200)]
    odd = [(900, None), (901, [1.0] * 5 + [None]), (902, [float("nan")] * 6), (903, [float("inf")] * 6), (904, []), (905, [1.0])]
    rows = spark.createDataFrame(table + table[:3] + odd, "k int, v array<double>")
    got = whitening.whitened(rows, "k", "v", 32).toPandas()
    assert len(got) == 203 * 5 and set(got["component"]) == {1, 2, 3, 4, 5}  # the last entry never varies
    x = np.floor(64 * np.array([v for _, v in table + table[:3]])).astype(int) + whitening.ORIGIN
    n, total = len(x), x.sum(axis=0)
    expected = ((n * x - total) ** 2).sum(axis=1)
    first = got[got["component"] == 1]
    assert sorted(zip(first["k"], first["deviation"])) == sorted(zip([k for k, _ in table + table[:3]], expected))
    wide = got.drop_duplicates(["k", "component"]).pivot(index="k", columns="component", values="whitened")
    wide = wide.loc[[k for k, _ in table + table[:3]]].to_numpy()
    assert np.abs(np.cov(wide, rowvar=False, bias=True) - np.eye(5)).max() < 1e-10
    assert got["identity_error"].nunique() == 1 and got["identity_error"][0] < 1e-10
    assert abs(first["explained"].iloc[0] + sum(got[got["k"] == 7]["explained"][1:]) - 1) < 1e-9


@pytest.mark.parametrize("table", [[], [(1, [1.0, 2.0])], [(1, [1.0, 2.0]), (2, [1.0, 2.0])], [(1, None)]])
def test_tables_without_a_direction_have_no_components(spark, table):
    assert whitening.whitened(spark.createDataFrame(table, "k int, v array<float>"), "k", "v", 4).collect() == []
