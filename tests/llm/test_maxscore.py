"""Top-k search against sorting all scores."""

import random

import pytest

from riskloom.llm import maxscore


def brute(queries, vectors, k):
    rows = []
    for q, query in queries:
        scored = sorted((-sum(a * b for a, b in zip(query, v)), i) for i, v in vectors if i != q)
        rows += [(q, rank, i, -s) for rank, (s, i) in enumerate(scored[:k], 1)]
    return sorted(rows)


@pytest.mark.parametrize("low, high, zeros", [(-90, 90, 0.0), (0, 50, 0.8), (-50, -1, 0.3), (0, 1, 0.5)])
def test_same_as_sorting_all_scores(spark, monkeypatch, low, high, zeros):
    monkeypatch.setattr(maxscore, "VECTORS_PER_SHARD", 90)
    monkeypatch.setattr(maxscore, "QUERIES_PER_BLOCK", 30)
    rng = random.Random(4)
    vectors = [(i, [0 if rng.random() < zeros else rng.randint(low, high) for _ in range(12)]) for i in range(400)]
    vectors += [(1000 + i, vectors[5][1]) for i in range(40)]  # ties
    table = spark.createDataFrame([(i, v, "x") for i, v in vectors], "vec_id long, vector array<long>, score string")
    queries = [(i, v) for i, v in vectors if i % 5 == 0]
    got = maxscore.top_k(table.filter("vec_id % 5 = 0"), table, 5)
    assert sorted(map(tuple, got.collect())) == brute(queries, vectors, 5)


def test_few_candidates_and_odd_vectors(spark):
    nan, inf = float("nan"), float("inf")
    rows = [(1, [0.5, -0.25]), (2, [1.0, None]), (3, [nan, 1.0]), (4, [-inf, 0.0]), (5, None), (6, [-0.001, 0.0]), (7, []), (None, [1.0, 1.0])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    vectors = table.select("vec_id", maxscore.quantised(table["embedding"], 256).alias("vector"))
    assert {r["vec_id"]: r["vector"] for r in vectors.collect()} == {
        1: [128, -64], 2: None, 3: None, 4: None, 5: None, 6: [-1, 0], 7: [], None: [256, 256]}
    got = maxscore.top_k(vectors.filter("vec_id = 1"), vectors, 5)
    assert sorted(map(tuple, got.collect())) == [(1, 1, 7, 0), (1, 2, 6, -128)]
    assert maxscore.top_k(vectors.filter("vec_id > 99"), vectors, 5).count() == 0
    assert maxscore.top_k(vectors.limit(0), vectors.limit(0), 5).count() == 0


def test_repeated_rows(spark):
    rows = [(1, [1, 0]), (1, [1, 0]), (2, [5, 0]), (3, [4, 0]), (3, [4, 0])]
    table = spark.createDataFrame(rows, "vec_id long, vector array<long>")
    got = maxscore.top_k(table.filter("vec_id = 1"), table, 2)
    assert sorted(map(tuple, got.collect())) == [(1, 1, 2, 5), (1, 2, 3, 4)]
