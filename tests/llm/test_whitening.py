"""Whitened vectors equal those of a plain eigendecomposition."""

from __future__ import annotations

import numpy as np
import pytest

from hirelake.llm.whitening import Spectrum, rank_one_update, whiten

SCHEMA = "vec_id long, embedding array<double>, n string"


def test_updates_keep_eigenvalues_and_orthogonality():
    random = np.random.default_rng(4)
    repeated = np.repeat(random.normal(size=(3, 12)), 5, axis=0)
    for rows in (random.normal(size=(40, 12)), repeated, np.eye(12), np.zeros((3, 12)), random.normal(size=(5, 12)) * 1e6):
        values, basis, scatter = np.zeros(12), np.eye(12), rows.T @ rows
        for row in rows:
            values, basis = rank_one_update(values, basis, row)
        assert np.abs(basis.T @ basis - np.eye(12)).max() < 1e-10
        assert np.abs(basis * values @ basis.T - scatter).max() <= 1e-10 * max(1, np.abs(scatter).max())
    joined = Spectrum.empty(12)
    rows = random.normal(size=(500, 12)) + 30
    for first in (0, 3, 100, 499):
        joined.add(rows[first:{0: 3, 3: 100, 100: 499, 499: 500}[first]])
    assert np.allclose(joined.values, np.linalg.eigvalsh(np.cov(rows.T) * 499)) and np.allclose(joined.mean, rows.mean(axis=0))


@pytest.mark.parametrize("tasks", [1, 40])
def test_equals_a_plain_eigendecomposition(spark, tasks):
    random = np.random.default_rng(7)
    vectors = (random.normal(size=(400, 6)) * [5, 4, 3, 2, 1, 1] @ random.normal(size=(6, 6)) + 3).tolist()
    odd = [None, [], [1.0] * 5 + [None], [1.0] * 5 + [float("nan")], [float("inf")] * 6, [1.0, 2.0]]
    rows = [(i, vector, "kept") for i, vector in enumerate(vectors + vectors[:1] * 100 + odd)]
    found = whiten(spark.createDataFrame(rows, SCHEMA).repartition(tasks)).toPandas().set_index(["vec_id", "component"])
    x = np.floor(256 * np.array(vectors + vectors[:1] * 100)).astype(int)
    fitted = np.unique(x, axis=0)
    values, directions = np.linalg.eigh(np.cov(fitted.T, bias=True))
    assert len(found) == 4 * len(x) and (found.n == len(fitted)).all() and found.identity_error.max() < 1e-9
    sums = fitted.sum(axis=0)
    for component in range(1, 5):
        part = found.xs(component, level="component").sort_index()
        want = (x - sums / len(fitted)) @ directions[:, -component] / np.sqrt(values[-component])
        sign = np.sign(want[0] * part.whitened.iloc[0])
        assert np.allclose(part.whitened, sign * want, atol=1e-9)
        assert np.allclose(part.explained, values[-component] / values.sum())
        assert [int(d) for d in part.deviation] == ((len(fitted) * x - sums) ** 2).sum(axis=1).tolist()


def test_few_equal_huge_and_no_vectors(spark):
    one = spark.createDataFrame([(1, [1.0, 2.0], ""), (2, [1.0, 2.0], "")], SCHEMA)
    assert {tuple(r)[1:6] for r in whiten(one).collect()} == {(1, 1, 0, None, None), (2, 1, 0, None, None)}
    line = spark.createDataFrame([(1, [1e12, 0.0], ""), (2, [-1e12, 0.0], "")], SCHEMA)
    assert {(r.vec_id, r.component, int(r.deviation), r.whitened and round(abs(r.whitened), 9)) for r in whiten(line).collect()} == {
        (i, c, (2 * 256 * 10**12) ** 2, 1.0 if c == 1 else None) for i in (1, 2) for c in (1, 2)}
    assert whiten(one.limit(0)).count() == 0
