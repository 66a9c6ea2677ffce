"""Nearest vectors against all inner products."""

from __future__ import annotations

import numpy as np
import pytest

from hirelake.llm import neighbours
from hirelake.llm.neighbours import MultiIndex, nearest_vectors

SCHEMA = "vec_id long, embedding array<float>, score string"


def table(spark, vectors):
    return spark.createDataFrame([(i, v, "own") for i, v in enumerate(vectors)], SCHEMA)


def compared(spark, vectors, asked, **options):
    """Share of true neighbours found; scores, order and ties are checked on the way."""
    rows = table(spark, vectors)
    found = {}
    for r in nearest_vectors(rows, rows.where(f"vec_id % {asked} = 0"), **options).orderBy("query_id", "rank").collect():
        found.setdefault(r.query_id, []).append(r)
    usable = {i: np.array(v, np.float32).astype(float) for i, v in enumerate(vectors)
              if v and len(v) == 8 and None not in v and np.isfinite(v).all() and any(v)}
    assert set(found) == {i for i in usable if i % asked == 0}
    hits = total = 0
    for query, got in found.items():
        true = sorted((-float((usable[query] * v).sum()), i) for i, v in usable.items() if i != query)[:20]
        assert [r["rank"] for r in got] == list(range(1, len(true) + 1))
        assert [(-r.score, r.vec_id) for r in got] == sorted((-r.score, r.vec_id) for r in got)
        assert all(np.isclose(r.score, (usable[query] * usable[r.vec_id]).sum()) for r in got)
        hits, total = hits + len({r.vec_id for r in got} & {i for _, i in true}), total + len(true)
    return hits / total


@pytest.mark.parametrize("block", [20_000, 150])
def test_finds_the_true_neighbours(spark, monkeypatch, block):
    monkeypatch.setattr(neighbours, "BLOCK_VECTORS", block)
    monkeypatch.setattr(neighbours, "BLOCK_QUERIES", block)
    random = np.random.default_rng(1)
    centres = random.normal(size=(30, 8))
    vectors = (centres[random.integers(0, 30, 3000)] + 0.3 * random.normal(size=(3000, 8))).tolist()
    assert compared(spark, vectors, 10) >= 0.9


def test_copies_few_rows_and_odd_ones(spark):
    odd = [None, [], [0.0] * 8, [1.0] * 7 + [None], [1.0] * 7 + [float("nan")], [float("inf")] * 8, [1.0]]
    copies = [[1.0, 2.0] * 4] * 50 + [[-1.0, 0.5] * 4] * 3
    assert compared(spark, odd + copies, 3) == 1
    assert compared(spark, copies[-3:], 1) == 1
    assert nearest_vectors(table(spark, odd[:3]), table(spark, copies)).count() == 0


def test_cells_are_visited_by_falling_score():
    random = np.random.default_rng(2)
    index = MultiIndex(random.normal(size=(7, 2)), random.normal(size=(5, 2)), held=random.integers(0, 3, 35))
    first, second = index.scores(random.normal(size=(1, 4)))
    every = (first[0][:, None] + second[0]).ravel()
    visited, least = index.visit(first[0], second[0], 10**9)
    assert visited == [cell for cell in np.argsort(-every) if index.held[cell]] and least == every.min()
    few, least = index.visit(first[0], second[0], 9)
    assert few == visited[:len(few)] and index.held[few[:-1]].sum() < 9 <= index.held[few].sum() and least == every[few[-1]]
