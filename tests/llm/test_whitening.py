"""Whitened embeddings against a plain eigendecomposition, and odd vectors."""

import numpy as np
import pytest

from mallpulse.llm.whitening import orthogonal_columns, pivoted_cholesky, whiten

SCHEMA = "vec_id long, embedding array<float>, n string"


def whitened(spark, rows):
    df = spark.createDataFrame(rows, SCHEMA).repartition(3)
    return whiten(df).toPandas().sort_values(["vec_id", "component"])


def plain(vectors):
    """Mean, components and variances of the distinct scaled vectors, by numpy alone."""
    x = np.unique(np.floor(np.array(vectors, np.float32).astype(float) * 256), axis=0)
    values, components = np.linalg.eigh(np.cov(x.T, bias=True))
    return x, values[::-1], components[:, ::-1]


def test_equals_eigendecomposition(spark):
    rng = np.random.default_rng(3)
    vectors = (rng.standard_normal((300, 7)) * [5, 3, 2, 1, 0.5, 0.3, 0.01] + 40).astype(np.float32)
    vectors[200:] = vectors[0]  # a third of all rows repeats one vector
    got = whitened(spark, [(n, v.tolist(), "x") for n, v in enumerate(vectors)])
    x, values, components = plain(vectors)
    assert len(got) == 4 * 300 and set(got["n"]) == {len(x)} == {200}
    assert got["identity_error"].max() < 1e-9
    assert got.groupby("component")["explained"].first().to_numpy() == pytest.approx(values[:4] / values.sum(), rel=1e-9)
    scaled = np.floor(vectors.astype(float) * 256)
    expected = (scaled - x.mean(0)) @ components[:, :4] / np.sqrt(values[:4])
    table = got["whitened"].to_numpy().reshape(-1, 4)
    assert np.abs(table * np.sign((table * expected).sum(0)) - expected).max() < 1e-7
    exact = [sum((len(x) * int(a) - int(s))**2 for a, s in zip(row, x.sum(0), strict=True)) for row in scaled]
    assert got["deviation"].map(int).to_list()[::4] == exact


def test_unusable_vectors_and_repeated_ids(spark):
    rows = [(1, [1.0, 2.0], "a"), (1, [2.0, 1.0], "b"), (None, [0.0, 0.5], "c"), (2, None, "d"), (3, [], "e"), (4, [1.0, None], "f"),
            (5, [float("nan"), 1.0], "g"), (6, [float("inf"), 1.0], "h"), (7, [1.0, 2.0, 3.0], "i"), (8, [0.0, 0.0], "j"), (9, [3e38, 0.0], "k")]
    got = whitened(spark, rows)
    assert sorted(got["vec_id"].fillna(-1)) == [-1, -1, 1, 1, 1, 1, 8, 8]
    assert set(got["n"]) == {4}


def test_large_entries_are_exact(spark):
    got = whitened(spark, [(1, [2.0**40, 1.0], ""), (2, [0.0, 2.0], ""), (3, [-2.0**41, 0.0], "")])
    xs = [(2**48, 256), (0, 512), (-2**49, 0)]
    sums = [sum(c) for c in zip(*xs, strict=True)]
    assert got.groupby("vec_id")["deviation"].first().map(int).to_list() == [sum((3 * a - s)**2 for a, s in zip(x, sums, strict=True)) for x in xs]


def test_no_spread_gives_no_rows(spark):
    assert whitened(spark, []).empty
    assert whitened(spark, [(1, None, ""), (2, [float("nan")], "")]).empty
    assert whitened(spark, [(1, [1.0, 2.0], ""), (2, [1.0, 2.0], "")]).empty


def test_factor_keeps_small_components():
    rng = np.random.default_rng(1)
    turn = np.linalg.qr(rng.standard_normal((9, 9)))[0]
    scale = 10.0 ** -np.arange(9)
    a = turn * scale @ rng.standard_normal((9, 9))
    scatter = a @ a.T
    factor = pivoted_cholesky(scatter)
    assert np.allclose(factor @ factor.T, scatter, atol=1e-12 * np.trace(scatter))
    turned = orthogonal_columns(factor)
    products = turned.T @ turned
    norms = np.sqrt(np.diag(products))
    assert np.abs(products / np.outer(norms, norms) - np.eye(len(norms))).max() < 1e-12
    assert np.all(np.diff(norms) <= 0)
