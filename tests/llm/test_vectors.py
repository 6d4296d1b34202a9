"""Whitened and grouped vectors, compared with dense linear algebra over all pairs."""

from __future__ import annotations

import numpy as np
import pytest

from marginledger.llm import similar_vectors as similar
from marginledger.llm.whitening import principal_components, squared_distances, whitened

SCHEMA = "vec_id long, embedding array<float>, component int, label int"
ODD = [None, [], [1.0, None, 2.0], [float("nan")] * 3, [float("inf"), 0.0, 0.0]]


def rows_of(vectors):
    return [(i, None if v is None else [None if x is None else float(x) for x in v], 7, i % 2) for i, v in enumerate(vectors)]


def test_whitened_vectors_are_white_and_exact(spark):
    draw = np.random.default_rng(3)
    good = (draw.normal(size=(400, 12)) * np.linspace(3, 0.5, 12)).astype(np.float32)
    good[50:90] = good[3]  # repeated rows count
    frame = spark.createDataFrame(rows_of([*good.tolist(), *ODD, [1.0, 2.0]]), SCHEMA).repartition(5)
    found = whitened(frame, "vec_id", "embedding", 5).orderBy("component", "vec_id").toPandas()
    assert len(found) == 5 * 400 and set(found["n"]) == {400}
    grid = np.floor(64 * good.astype(float)) + 1_000_000
    values, vectors = np.linalg.eigh(np.cov(grid.T, bias=True))
    expected = (grid - grid.mean(0)) @ vectors[:, ::-1][:, :5] / np.sqrt(values[::-1][:5])
    got = found["whitened"].to_numpy().reshape(5, 400).T
    assert np.allclose(got * np.sign((got * expected).sum(0)), expected, atol=1e-9)
    assert np.allclose(found.groupby("component")["explained"].first(), values[::-1][:5] / values.sum(), rtol=1e-12)
    exact = [(sum((400 * int(x) - int(s)) ** 2 for x, s in zip(row, grid.sum(0), strict=True))) for row in grid]
    assert [int(d) for d in found["deviation"][:400]] == exact
    assert found["identity_error"].max() < 1e-12


@pytest.mark.parametrize("vectors", [[], ODD, [[1.0, 2.0]], [[1.0, 2.0]] * 5])
def test_nothing_to_whiten_gives_no_rows(spark, vectors):
    assert whitened(spark.createDataFrame(rows_of(vectors), SCHEMA), "vec_id", "embedding").collect() == []


def test_components_of_equal_variance_stay_at_right_angles():
    turn = np.linalg.qr(np.random.default_rng(0).normal(size=(40, 40)))[0]
    given = np.array([9.0, 5, 5, 5, 5, 5 - 1e-13, 2, *np.linspace(1, 0, 33)])
    matrix = turn * given @ turn.T
    values, vectors = principal_components((matrix + matrix.T) / 2, 12)
    assert np.allclose(values, given[:12], atol=1e-12)
    assert np.allclose(vectors.T @ vectors, np.eye(12), atol=1e-12)
    assert np.allclose(matrix @ vectors, vectors * values, atol=1e-12)


def test_sums_of_squares_beyond_64_bits_are_exact():
    assert squared_distances(np.array([[2**40, 3], [2, 3]])) == [str(2**80 + 9), "13"]


def brute_force(vectors, cosine):
    usable = [v is not None and len(v) > 0 and all(x is not None and np.isfinite(x) for x in v) and any(v) for v in vectors]
    unit = [np.array(v, float) / np.linalg.norm(np.array(v, float)) if ok else None for v, ok in zip(vectors, usable, strict=True)]
    near = lambda a, b: a is not None and b is not None and len(a) == len(b) and a @ b >= cosine
    links = [[j for j in range(len(unit)) if i != j and near(unit[i], unit[j])] for i in range(len(unit))]
    label = list(range(len(unit)))
    while (now := [min([label[i], *(label[j] for j in links[i])]) for i in range(len(unit))]) != label:
        label = now
    return [(i, len(found), label[i]) for i, found in enumerate(links)]


def test_groups_equal_a_comparison_of_all_pairs(spark, monkeypatch):
    # Small blocks, so that groups are dealt over several tasks.
    monkeypatch.setattr(similar, "BLOCK", 20)
    draw = np.random.default_rng(4)
    centres = draw.normal(size=(30, 16))
    vectors = [(centres[i % 30] + 0.15 * draw.normal(size=16)).astype(np.float32).tolist() for i in range(300)]
    vectors += [(centres[0] + 0.1 * draw.normal(size=16)).astype(np.float32).tolist() for _ in range(90)]
    vectors += [vectors[5]] * 40 + [(3 * np.array(vectors[5])).tolist(), (-np.array(vectors[5])).tolist()]
    vectors += [*ODD, [0.0] * 16, [-0.0] * 16, [1.0, 2.0], [2.0, 4.0], [1e-30, 2e-30], [5.0]]
    frame = spark.createDataFrame(rows_of(vectors), SCHEMA).repartition(3)
    vectors = [r["embedding"] for r in frame.orderBy("vec_id").collect()]
    found = similar.similar_vectors(frame, "vec_id", "embedding")
    assert sorted(map(tuple, found.collect())) == brute_force(vectors, 0.95)


def test_no_vectors_give_no_groups(spark):
    assert similar.similar_vectors(spark.createDataFrame([], SCHEMA), "vec_id", "embedding").collect() == []
