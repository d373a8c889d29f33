"""Whitening against a decomposition in plain numpy. All vectors are made up for the tests."""

import numpy as np
import pytest

from jobmarket.llm import whitening


def by_force(x):
    z = x - x.mean(axis=0)
    _, s, v = np.linalg.svd(z / np.sqrt(len(x)), full_matrices=False)
    return s**2, z @ v.T / s


def table(spark, x, kind, more=()):
    rows = [(i, [c.item() for c in r], "own") for i, r in enumerate(x)] + list(more)
    return spark.createDataFrame(rows, f"vec_id int, vector array<{kind}>, whitened string").repartition(5)


def close(a, b, tolerance=1e-9):
    """Equal up to the sign of each component."""
    return all(min(np.abs(p - q).max(), np.abs(p + q).max()) < tolerance for p, q in zip(a.T, b.T, strict=True))


def test_far_from_the_origin_and_odd_rows(spark):
    rng = np.random.default_rng(1)
    x = (rng.normal(size=(300, 6)) * [50, 30, 20, 12, 7, 4]).astype(np.int64) + 1_000_000
    x[:40] = x[0]
    odd = [(900, None, ""), (901, [1, None, 3, 4, 5, 6], ""), (902, [1], ""), (None, [], "")]
    docs = table(spark, x, "bigint", odd)
    model = whitening.fit(docs, "vector", components=4)
    variances, want = by_force(x)
    assert model.rows == 300 and model.identity_error < 1e-12
    assert np.allclose(model.variances, variances[:4], rtol=1e-12)
    assert np.isclose(model.total_variance, variances.sum(), rtol=1e-12)
    got = whitening.whiten(docs, model, "vector").orderBy("vec_id").collect()
    assert [r.vec_id for r in got] == list(range(300))
    assert close(np.array([r.whitened for r in got]), want[:, :4])
    assert [r.deviation for r in got] == [int(((300 * r - x.sum(axis=0)) ** 2).sum()) for r in x]


def test_ill_conditioned_values(spark):
    rng = np.random.default_rng(2)
    mix = np.linalg.qr(rng.normal(size=(5, 5)))[0]
    x = rng.normal(size=(200, 5)) * [1, 1e-2, 1e-5, 1e-8, 1e-10] @ mix
    docs = table(spark, x, "double", [(900, [float("nan")] * 5, ""), (901, [float("inf")] * 5, "")])
    model = whitening.fit(docs, "vector")
    # The smallest variance is 20 digits below the largest; a covariance matrix keeps 16.
    assert np.allclose(model.variances, by_force(x)[0], rtol=1e-3)
    assert model.identity_error < 1e-4
    assert whitening.whiten(docs, model, "vector", keep=["vec_id"]).where("deviation is null").count() == 200


def test_directions_without_variance_have_no_component(spark):
    rng = np.random.default_rng(3)
    x = rng.integers(-50, 50, (100, 3))
    x = np.concatenate([x, x[:, :1] + x[:, 1:2], np.full((100, 1), 7)], axis=1)
    model = whitening.fit(table(spark, x, "bigint"), "vector")
    assert len(model.variances) == 3 and model.identity_error < 1e-9


@pytest.mark.parametrize("rows", [0, 1, 3])
def test_nothing_to_learn_from(spark, rows):
    docs = table(spark, np.full((rows, 4), 5), "bigint")
    model = whitening.fit(docs, "vector")
    assert [(r.whitened, r.deviation) for r in whitening.whiten(docs, model, "vector").collect()] == [([], 0)] * rows


def test_exact_squares_beyond_64_bits():
    assert whitening._squares(np.array([[3_000_000_000, 4_000_000_000], [3, 4], [1 << 31, 1 << 31]])) == [None, 25, None]
