"""Neighbour search against brute force, and odd vectors."""

import numpy as np
from pyspark.sql import functions as F

from starmart.llm import neighbours
from starmart.llm.neighbours import nearest_neighbours

SCHEMA = "vec_id long, embedding array<float>, score string"


def brute(rows, query, vector, k):
    near = [(-float(np.dot(np.float64(np.float32(vector)), np.float64(np.float32(v)))), i) for i, v in rows if i != query]
    return sorted(near)[:k]


def test_recall_and_exact_scores(spark, monkeypatch):
    rng = np.random.default_rng(0)
    centres = rng.normal(size=(12, 16))
    rows = [(i, (centres[i % 12] + 0.5 * rng.normal(size=16)).tolist()) for i in range(3000)]
    rows += [(3000 + i, rows[20][1]) for i in range(30)]  # copies of one vector
    data = spark.createDataFrame([(i, v, "x") for i, v in rows], SCHEMA)
    for block in (20_000, 150):
        monkeypatch.setattr(neighbours, "BLOCK_ROWS", block)
        got = nearest_neighbours(spark, data, F.col("vec_id") % 20 == 0, k=10, parts=16).collect()
        found = {}
        for r in sorted(got, key=lambda r: (r["query_id"], r["rank"])):
            found.setdefault(r["query_id"], []).append((-r["score"], r["vec_id"]))
        assert set(found) == {i for i, _ in rows if i % 20 == 0}
        hits = 0
        for query, near in found.items():
            want = brute(rows, query, rows[query][1], 10)
            assert len(near) == 10 and near == sorted(near)
            hits += len({i for _, i in near} & {i for _, i in want})
        assert hits / (10 * len(found)) >= 0.9
        assert [i for _, i in found[20]] == [i for _, i in brute(rows, 20, rows[20][1], 10)]


def test_odd_vectors_take_no_part(spark):
    rows = [(0, [1.0, 0.0]), (1, [0.5, 0.5]), (2, [0.5, 0.5]), (3, None), (4, [0.0, 0.0]), (5, [float("nan"), 1.0]),
            (6, [None, 1.0]), (7, [float("inf"), 1.0]), (8, []), (9, [1.0, 2.0, 3.0]), (20, [2.0, -1.0]), (40, None)]
    data = spark.createDataFrame([(i, v, "x") for i, v in rows], SCHEMA)
    got = [tuple(r) for r in nearest_neighbours(spark, data, F.col("vec_id") % 20 == 0).collect()]
    assert sorted(got) == [(0, 1, 20, 2.0), (0, 2, 1, 0.5), (0, 3, 2, 0.5), (20, 1, 0, 2.0), (20, 2, 1, 0.5), (20, 3, 2, 0.5)]
    assert nearest_neighbours(spark, data.where("vec_id = 3"), F.lit(True)).collect() == []
    assert nearest_neighbours(spark, data.limit(0), F.lit(True)).collect() == []
