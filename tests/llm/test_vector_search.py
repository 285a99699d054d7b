"""Recall against all cosines, and rows that can't be compared."""

import numpy as np
from pyspark.sql import functions as F

from arclake.llm.vector_search import nearest_vectors


def brute(rows, query, k):
    own = np.array(rows[query][1], float)
    near = []
    for i, v in rows.values():
        if i != query and len(v) == len(own):
            near.append((-round(float(np.dot(v, own) / np.linalg.norm(v) / np.linalg.norm(own)), 9), i))
    return [i for _, i in sorted(near)[:k]]


def test_recall_on_random_vectors(spark):
    rng = np.random.default_rng(3)
    rows = [(i, rng.standard_normal(48).tolist(), "x") for i in range(3000)]
    copy = rows[0][1]
    rows += [(i, copy, "x") for i in range(3000, 3700)]  # one vector many times
    frame = spark.createDataFrame(rows, "vec_id bigint, embedding array<float>, query string")
    got = nearest_vectors(frame, F.col("vec_id") % 50 == 0).collect()
    found = {}
    for r in sorted(got, key=lambda r: (r.query_id, r.rank)):
        found.setdefault(r.query_id, []).append(r.vec_id)
    table = {r[0]: r[:2] for r in rows}
    assert set(found) == {i for i in table if i % 50 == 0}
    assert found[3050] == [0, 3000, 3001, 3002, 3003] and found[0] == [3000, 3001, 3002, 3003, 3004]
    hits = [len(set(ids) & set(brute(table, q, 5))) / 5 for q, ids in found.items() if 0 < q < 3000]
    assert np.mean(hits) >= 0.9


def test_odd_vectors(spark):
    nan, inf = float("nan"), float("inf")
    rows = [(0, [1.0, 0.0]), (1, [2.0, 0.0]), (2, [0.0, 0.0]), (3, None), (4, [nan, 1.0]), (5, [inf, 1.0]), (6, [None, 1.0]),
            (7, []), (50, [1.0, 1.0]), (100, [1.0, 1.0, 0.0]), (100, [1.0, 1.0, 0.0]), (None, [1.0, 0.0]), (150, None)]
    frame = spark.createDataFrame(rows, "vec_id bigint, embedding array<double>")
    got = nearest_vectors(frame, F.col("vec_id") % 50 == 0).collect()
    assert sorted((r.query_id, r.rank, r.vec_id) for r in got) == [(0, 1, 1), (0, 2, 50), (50, 1, 0), (50, 2, 1)]
    assert nearest_vectors(frame.limit(0), F.lit(True)).count() == 0
