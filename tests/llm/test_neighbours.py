"""Neighbour search against brute force."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from palaver.llm import neighbours


def test_hilbert_curve_visits_neighbouring_cells():
    side = np.arange(16)
    cells = np.stack([a.ravel() for a in np.meshgrid(side, side, side)], axis=1)
    keys = neighbours.hilbert_key(cells, 4)
    assert sorted(keys.tolist()) == list(range(16**3))
    assert (np.abs(np.diff(cells[np.argsort(keys)], axis=0)).sum(axis=1) == 1).all()


@pytest.mark.parametrize("slab", [150, 1 << 16])
def test_recall_and_exact_scores(spark, monkeypatch, slab):
    monkeypatch.setattr(neighbours, "SLAB_ROWS", slab // neighbours.RANGES)
    rng = np.random.default_rng(0)
    vectors = rng.standard_normal((600, 24)).astype(np.float32)
    vectors[100:180] = vectors[100]
    odd = [(700, None), (720, [0.0] * 24), (740, [float("nan")] * 24), (760, [None] * 24), (780, [float("inf")] * 24)]
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)] + odd, "vec_id long, embedding array<float>")
    rows = neighbours.find_neighbours(table, F.col("vec_id") % 20 == 0, k=10).collect()
    got = {}
    for r in sorted(rows, key=lambda r: (r.query_id, r.rank)):
        got.setdefault(r.query_id, []).append((r.vec_id, r.score))
    assert sorted(got) == list(range(0, 600, 20))
    wide, hits = vectors.astype(float), 0
    for q, found in got.items():
        scores = wide @ wide[q]
        scores[q] = -np.inf
        best = np.lexsort((np.arange(600), -scores.round(9)))[:10]
        hits += len(set(best.tolist()) & {v for v, _ in found})
        assert len(found) == 10 and all(s == pytest.approx(scores[v], abs=1e-12) for v, s in found)
        assert [s for _, s in found] == sorted((s for _, s in found), reverse=True)
    assert [v for v, _ in got[120]] == list(range(100, 110))
    assert hits / 300 >= 0.9


def test_few_rows(spark):
    table = spark.createDataFrame([(0, [1.0, 0.0]), (1, [0.5, 1.0]), (2, [2.0, 0.0])], "vec_id long, embedding array<double>")
    found = neighbours.find_neighbours(table, F.col("vec_id") == 0)
    assert [tuple(r) for r in found.orderBy("rank").collect()] == [(0, 1, 2, 2.0), (0, 2, 1, 0.5)]
    assert neighbours.find_neighbours(table.where("false"), F.lit(True)).count() == 0


@pytest.mark.parametrize("equal", [0, 30])
@pytest.mark.parametrize("count", [6, 15, 21, 45])
def test_small_tables_fill_every_rank(spark, count, equal):
    vectors = np.random.default_rng(count).standard_normal((count + equal, 8))
    vectors[count:] = vectors[0]
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, embedding array<double>")
    found = neighbours.find_neighbours(table, F.lit(True)).groupBy("query_id").count().collect()
    assert {r.query_id: r["count"] for r in found} == dict.fromkeys(range(count + equal), min(20, count + equal - 1))
