"""Whitening against numpy on all rows at once; the vectors are made up for these tests."""

import numpy as np
import pytest

from obsflow.llm.whitening import whiten


def table(spark, rows):
    return spark.createDataFrame([(i, v, 1.0, 2) for i, v in rows], "vec_id long, embedding array<double>, whitened double, part int").repartition(4)


@pytest.mark.parametrize("weigh", [False, True])
def test_whitened_as_by_numpy(spark, weigh):
    rng = np.random.default_rng(2)
    vectors = (rng.normal(0, 1, (300, 6)) @ rng.normal(0, 1, (6, 6)) + 1000).round(1)
    vectors[40:140] = vectors[3]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(None, vectors[5].tolist()), (7, vectors[7].tolist())]
    odd = [(900, None), (901, [1.0, None] * 3), (902, [float("nan")] * 6), (903, [float("inf")] * 6), (904, [])]
    found = whiten(table(spark, rows + odd), weigh_copies=weigh).collect()

    x = np.floor(np.array([v for _, v in rows]) * 256).astype(np.int64)
    fit = x if weigh else np.unique(x, axis=0)
    n, total = len(fit), fit.sum(axis=0)
    variance, axes = np.linalg.eigh(np.cov(fit.T, bias=True))
    variance, axes = variance[::-1], axes[:, ::-1]
    white = (x - total / n) @ axes / np.sqrt(variance)
    assert sorted(str(r.vec_id) for r in found) == sorted(str(i) for i, _ in rows)
    by_id = {r.vec_id: r for r in found}
    sign = np.sign(np.array(by_id[0].whitened) * white[0, :4])
    for (i, _), own, w in zip(rows, x, white):
        row = by_id[i]
        assert row.n == n and int(row.deviation) == sum((n * int(c) - int(s)) ** 2 for c, s in zip(own, total))
        assert np.allclose(row.whitened, w[:4] * sign, atol=1e-8) and np.allclose(row.explained, variance[:4] / variance.sum())
        assert row.identity_error < 1e-8


def test_other_lengths_and_no_variance(spark):
    rows = [(0, [1.0]), (1, [2.0]), (2, [5.0, 5.0]), (3, [5.0, 5.0]), (4, [1.0, 0.0, 2.0]), (5, [3.0, 0.0, 4.0]), (6, [1e12, 0.0, 0.0])]
    found = {r.vec_id: r for r in whiten(table(spark, rows)).collect()}
    assert [abs(found[i].whitened[0]) for i in (0, 1)] == [1, 1]
    assert found[2].whitened == found[3].whitened == [None, None] and found[2].explained == [None, None] and found[2].identity_error is None
    assert found[4].whitened[2] is None and found[4].n == 3
    x = np.array([[256, 0, 512], [768, 0, 1024], [256 * 10**12, 0, 0]], object)
    assert int(found[6].deviation) == sum((3 * x[2] - x.sum(axis=0)) ** 2)


def test_no_vectors_and_too_large_ones(spark):
    assert whiten(table(spark, [])).count() == 0
    with pytest.raises(Exception, match="too large"):
        whiten(table(spark, [(1, [1e300])])).collect()
