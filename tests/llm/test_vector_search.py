"""Nearest vectors against all inner products."""

import math
import random

from pyspark.sql import functions as F

from tallyspark.llm.vector_search import nearest_vectors


def test_matches_all_products(spark):
    draw = random.Random(2)
    rows = [(i, [draw.choice((-0.5, 0.25, 0.1, 1.0)) for _ in range(6)]) for i in range(1500)]
    rows += [(2000, None), (2001, [None] * 6), (2002, [math.nan] * 6), (2003, [math.inf] * 6), (2004, [1.0])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>").repartition(3)
    found = {(r.query_id, r["rank"]): (r.vec_id, r.score) for r in nearest_vectors(table, F.col("vec_id") % 100 == 0, 7).collect()}
    import numpy as np
    whole = {i: [math.floor(1024 * float(np.float32(x))) for x in v] for i, v in rows[:1500]} | {2004: [1024] + [0] * 5}
    expected = {}
    for q in range(0, 1500, 100):
        order = sorted((-sum(a * b for a, b in zip(whole[q], v)), i) for i, v in whole.items() if i != q)[:7]
        expected |= {(q, n): (i, -s) for n, (s, i) in enumerate(order, 1)}
    assert found == expected


def test_fewer_rows_than_asked(spark):
    table = spark.createDataFrame([(0, [1.0]), (1, [2.0])], "vec_id long, embedding array<float>")
    assert [tuple(r) for r in nearest_vectors(table, F.col("vec_id") == 0).collect()] == [(0, 1, 1, 2048 * 1024)]
    assert nearest_vectors(table.limit(0), F.col("vec_id") == 0).collect() == []
