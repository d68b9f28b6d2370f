"""Whitened embeddings against a dense eigenvalue solver and exact integer arithmetic."""

from __future__ import annotations

import math

import numpy as np
import pytest

from leadline.llm import whitening

SCHEMA = "vec_id long, embedding array<float>, label int, x string, component double"


def table(spark, vectors, repeat=1):
    """Made-up embeddings beside columns whose names the operator uses itself."""
    rows = [(i, v, 1, "x", 0.5) for i, v in enumerate(vectors) for _ in range(repeat)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.mark.parametrize("shape", [(300, 12), (40, 70), (500, 90)])
def test_solver_finds_the_largest_pairs(shape):
    noise = np.random.default_rng(shape[1]).normal(size=shape)
    matrix = noise.T @ noise / len(noise)
    values, axes = whitening.largest_eigenpairs(lambda block: matrix @ block, shape[1], 6)
    dense, vectors = np.linalg.eigh(matrix)
    assert values == pytest.approx(dense[::-1][:6], rel=1e-12)
    assert np.abs(np.sum(axes * vectors[:, ::-1][:, :6], axis=0)) == pytest.approx(np.ones(6), abs=1e-12)


def test_every_vector_is_whitened_and_measured_exactly(spark):
    noise = np.random.default_rng(2)
    vectors = (noise.normal(size=(120, 10)) * np.linspace(0.1, 1, 10)).astype(np.float32)
    odd = [None, [], [1.0] * 9 + [None], [1.0] * 9 + [math.nan], [1.0] * 9 + [math.inf], [1.0] * 3]
    got = whitening.whiten(table(spark, [*vectors.tolist(), *odd]), components=4).toPandas()
    assert len(got) == 480 and set(got["n"]) == {120}
    grid = np.floor(vectors.astype(float) * 1024).astype(np.int64) + 100_000
    sums = grid.sum(axis=0)
    far = ((120 * grid - sums) ** 2).sum(axis=1)
    values, axes = np.linalg.eigh(np.cov(grid.T, bias=True))
    for k in range(1, 5):
        part = got[got["component"] == k].sort_values("vec_id")
        assert part["deviation"].tolist() == far.tolist()
        expected = (grid - sums / 120) @ axes[:, -k] / np.sqrt(values[-k])
        sign = np.sign(expected @ part["whitened"].to_numpy())
        assert part["whitened"].to_numpy() * sign == pytest.approx(expected, abs=1e-9)
        assert part["explained"].tolist() == pytest.approx([values[-k] / values.sum()] * 120, rel=1e-9)
    assert got["identity_error"].max() < 1e-10


def test_empty_and_constant_tables(spark):
    assert whitening.whiten(table(spark, [])).count() == 0
    assert whitening.whiten(table(spark, [None, [math.nan]])).count() == 0
    assert whitening.whiten(table(spark, [[0.5, 1.0]] * 3)).count() == 0
    line = whitening.whiten(table(spark, [[0.0, 1.0], [1.0, 1.0]], repeat=2)).toPandas()
    assert len(line) == 4 and set(line["component"]) == {1} and set(line["whitened"].abs().round(12)) == {1.0}


def test_deviations_beyond_64_bits_are_null(spark):
    got = whitening.whiten(table(spark, [[3e10], [0.0], [0.0]])).toPandas()
    assert got["deviation"].isna().all() and got["whitened"].notna().all()
