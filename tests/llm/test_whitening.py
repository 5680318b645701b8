"""Whitened components against numpy on all rows at once."""

import numpy as np
import pytest

from tankline.llm.whitening import whiten


def plain(rows, by_copies, components):
    """{row: (n, deviation, whitened, explained)} for vectors of one size."""
    x = np.floor(64 * np.array(rows, float)).astype(object) + 1_000_000
    fitted = x if by_copies else np.array(sorted(set(map(tuple, x))), object)
    n, sums = len(fitted), fitted.sum(0)
    near = (fitted - 1_000_000).astype(float)
    values, vectors = np.linalg.eigh(np.cov(near.T, bias=True))
    order = np.argsort(-values)[:components]
    white = ((x - 1_000_000).astype(float) - near.mean(0)) @ vectors[:, order] / np.sqrt(values[order])
    return n, ((n * x - sums) ** 2).sum(1), white, values[order] / values.sum()


@pytest.mark.parametrize("by_copies", [False, True])
def test_equals_numpy(spark, by_copies):
    rng = np.random.default_rng(2)
    rows = (rng.normal(size=(60, 5)) @ rng.normal(size=(5, 5))).round(3).tolist()
    rows += [rows[0]] * 40 + [rows[3]]
    odd = [None, [], [None] + [1.0] * 4, [float("nan")] * 5, [float("inf")] * 5, [1e300] * 5]
    vectors = spark.createDataFrame([(i, v, 7) for i, v in enumerate(rows + odd)], "vec_id long, embedding array<double>, n int")
    found = whiten(vectors.repartition(3), 4, by_copies).collect()
    n, deviation, white, explained = plain(rows, by_copies, 4)
    assert sorted((r["vec_id"], r["component"]) for r in found) == [(i, k) for i in range(len(rows)) for k in range(1, 5)]
    signs = {r["component"]: np.sign(r["whitened"] / white[0, r["component"] - 1]) for r in found if r["vec_id"] == 0}
    for r in found:
        i, k = r["vec_id"], r["component"]
        assert (r["n"], r["deviation"]) == (n, deviation[i])
        assert r["whitened"] * signs[k] == pytest.approx(white[i, k - 1], abs=1e-8)
        assert r["explained"] == pytest.approx(explained[k - 1]) and r["identity_error"] < 1e-9


def test_sizes_apart_and_components_without_variance(spark):
    """Each size has its own components; a single vector has none, and two have one."""
    rows = [(1, [1.0, 2.0]), (2, [1.0, 3.0]), (3, [5.0]), (4, [1.0] * 3), (4, [2.0] * 3), (None, [1.0, 2.0])]
    found = whiten(spark.createDataFrame(rows, "vec_id long, embedding array<float>")).collect()
    assert sorted((r["vec_id"] or 0, r["component"], r["n"], abs(round(r["whitened"], 9)), round(r["explained"], 9)) for r in found) == [
        (0, 1, 2, 1.0, 1.0), (1, 1, 2, 1.0, 1.0), (2, 1, 2, 1.0, 1.0), (4, 1, 2, 1.0, 1.0), (4, 1, 2, 1.0, 1.0)]


def test_deviations_stay_exact_when_large(spark):
    rows = [(1, [1e11, 0.0]), (2, [-1e11, 0.0]), (3, [0.0, 1.0])]
    found = {r["vec_id"]: int(r["deviation"]) for r in whiten(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).collect()}
    x = [[int(64 * a), int(64 * b)] for _, (a, b) in rows]
    want = [sum((3 * v[d] - sum(y[d] for y in x)) ** 2 for d in range(2)) for v in x]
    assert found == dict(zip((1, 2, 3), want))


def test_no_vectors(spark):
    assert whiten(spark.createDataFrame([], "vec_id long, embedding array<float>")).count() == 0
