"""Whitened vectors against an eigendecomposition in numpy."""

from __future__ import annotations

import numpy as np
import pytest

from ticklens.llm import whitening


def frame(spark, vectors):
    return spark.createDataFrame([(k, None if v is None else [None if x is None else int(x) for x in v], "x") for k, v in enumerate(vectors)], "id long, vector array<long>, whitened string")


def test_components_and_values_equal_numpy(spark):
    rng = np.random.default_rng(3)
    x = np.rint(rng.normal(size=(400, 9)) @ rng.normal(size=(9, 9)) * 50).astype(np.int64) + 10**9
    df = frame(spark, x).repartition(5)
    model = whitening.fit(df, components=4)
    rows = sorted(whitening.whiten(df, model).collect())
    centred = x - x.mean(axis=0)
    values, axes = np.linalg.eigh(centred.T @ centred / len(x))
    expected = centred @ axes[:, ::-1][:, :4] / np.sqrt(values[::-1][:4])
    got = np.array([r.whitened for r in rows])
    assert np.allclose(got * np.sign((got * expected).sum(axis=0)), expected, atol=1e-8)
    assert np.allclose(model.explained, values[::-1][:4] / values.sum(), rtol=1e-10)
    assert whitening.identity_error(df, model) < 1e-10
    n, sums = len(x), x.sum(axis=0)
    assert [int(r.deviation) for r in rows] == [sum(int(n * a - s) ** 2 for a, s in zip(v, sums, strict=True)) for v in x]


def test_badly_conditioned_vectors_are_whitened_too(spark):
    rng = np.random.default_rng(4)
    x = np.rint(rng.normal(size=(500, 5)) * [1e11, 1e8, 1e5, 1e3, 30]).astype(np.int64)
    df = frame(spark, x)
    model = whitening.fit(df)
    assert len(model.deviations) == 5 and whitening.identity_error(df, model) < 1e-4


def test_constant_and_repeated_dimensions_have_no_component(spark):
    rng = np.random.default_rng(5)
    a = rng.integers(-99, 99, (60, 2))
    x = np.column_stack([a, a[:, 0], np.full(60, 7)])
    df = frame(spark, x)
    model = whitening.fit(df)
    assert model.components.shape == (4, 2) and whitening.identity_error(df, model) < 1e-10


@pytest.mark.parametrize("vectors", [[], [None, [None, 1]], [[]]])
def test_nothing_usable(spark, vectors):
    assert whitening.fit(whitening.usable(frame(spark, vectors))) is None


def test_equal_vectors_have_no_components(spark):
    df = whitening.usable(frame(spark, [[1, 2], [1, 2], None, [1, None], [5]]))
    model = whitening.fit(df)
    assert model.n == 2 and whitening.identity_error(df, model) == 0
    assert [(r.whitened, int(r.deviation)) for r in whitening.whiten(df, model).collect()] == [([], 0)] * 2


def test_deviations_beyond_a_long_stay_exact(spark):
    df = frame(spark, [[3 * 10**9, 0], [-3 * 10**9, 1], [0, 0]])
    far = [int(r.deviation) for r in sorted(whitening.whiten(df, whitening.fit(df)).collect())]
    assert far == [81 * 10**18 + 1, 81 * 10**18 + 4, 1]
