"""Best matches compared with a full sort of all scores."""

import math
import random

import pytest
from pyspark.sql import functions as F
from surplus_analytics.llm import vector_search


def plain_result(rows, k, scale=64):
    sound = {i: [math.floor(scale * x) for x in v] for i, v in rows
             if i is not None and v is not None and all(x is not None and math.isfinite(x) for x in v)}
    out = []
    for q, a in sound.items():
        if q % 20 == 0:
            scores = sorted((-sum(x * y for x, y in zip(a, b)), i) for i, b in sound.items() if i != q)
            out += [(q, n, i, -s) for n, (s, i) in enumerate(scores[:k], 1)]
    return sorted(out)


def made_up_rows(n, size=1.0):
    rng = random.Random(n)
    rows = [(i, [rng.gauss(0, size) for _ in range(12)]) for i in range(n)]
    rows += [(n + i, rows[0][1]) for i in range(30)]  # ties
    return rows + [(5000, None), (5020, [1.0, None]), (5040, [float("nan")] * 12), (5060, [float("inf")] * 12),
                   (5080, [0.5, -0.25]), (5100, []), (None, [1.0] * 12)]


@pytest.mark.parametrize("size", [0.2, 1e6])
def test_equals_a_full_sort(spark, monkeypatch, size):
    monkeypatch.setattr(vector_search, "SHARD_ROWS", 150)
    monkeypatch.setattr(vector_search, "BLOCK_QUERIES", 9)
    rows = made_up_rows(500, size)
    table = spark.createDataFrame([(i, v, 1) for i, v in rows], "vec_id long, embedding array<double>, query int")
    found = vector_search.nearest_vectors(table, F.col("vec_id") % 20 == 0)
    assert sorted(map(tuple, found.collect())) == plain_result(rows, 20)


def test_small_leaves_give_the_same_result():
    import numpy as np

    rng = np.random.RandomState(1)
    vectors = rng.randint(-9, 9, (300, 3)).astype(float)
    ids = rng.permutation(300)
    for leaf_rows in (1, 7, 300):
        found, scores = vector_search.search_tree(ids[:40], vectors[:40], ids, vectors, 5, leaf_rows)
        for n in range(40):
            all_scores = sorted((-(vectors[n] @ v), i) for v, i in zip(vectors, ids) if i != ids[n])[:5]
            assert list(zip(-scores[n], found[n])) == all_scores


def test_few_rows_repeats_and_empty_tables(spark):
    schema = "vec_id long, embedding array<float>"
    search = lambda rows: vector_search.nearest_vectors(spark.createDataFrame(rows, schema), F.col("vec_id") % 20 == 0).collect()
    assert search([]) == []
    assert search([(0, [1.0])]) == []
    assert [tuple(r) for r in search([(0, [1.0]), (0, [1.0]), (3, [0.5]), (3, [0.5])])] == [(0, 1, 3, 2048)]
