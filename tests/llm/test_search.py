"""Vector searches against brute force, over small rows with awkward vectors."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from velocast.llm import exact_search, near_search, search


@pytest.fixture(scope="module")
def vectors(spark):
    rng = np.random.default_rng(2)
    centres = rng.normal(size=(6, 12))
    x = centres[rng.integers(0, 6, 700)] + rng.normal(size=(700, 12)) * 0.4
    x[100:160] = x[100]  # one common vector
    rows = [(i, [float(a) for a in v], "x") for i, v in enumerate(x)]
    rows += [(1000, None, "x"), (1001, [None] * 12, "x"), (1002, [float("nan")] * 12, "x"), (1003, [float("inf")] * 12, "x"),
             (1004, [], "x"), (1005, [1.0, 2.0], "x"), (1010, [2.0, 1.0], "x")]
    return spark.createDataFrame(rows, "vec_id long, embedding array<double>, score string")


def expected(df, query: int, change, k: int):
    rows = [(r.vec_id, change(np.array(r.embedding))) for r in df.where("vec_id < 700").collect()]
    own = dict(rows)[query]
    scores = [(-float((v * own).sum()), i) for i, v in rows if i != query]
    return [(i, -s) for s, i in sorted(scores)[:k]]


def test_exact_search_equals_brute_force(spark, vectors):
    found = exact_search.exact_top_k(vectors, F.col("id") % 50 == 0, k=8).toPandas()
    assert set(found.query_id) == set(range(0, 700, 50))
    for q in range(0, 700, 50):
        mine = found[found.query_id == q].sort_values("rank")
        assert list(zip(mine.vec_id, mine.score)) == expected(vectors, q, lambda v: np.floor(64 * v), 8)


def test_exact_search_compares_equal_lengths_and_returns_all_if_few(spark, vectors):
    found = exact_search.exact_top_k(vectors, F.col("id").isin(1005), k=8).collect()
    assert [(r.query_id, r["rank"], r.vec_id, r.score) for r in found] == [(1005, 1, 1010, 128 * 64 + 64 * 128)]
    assert exact_search.exact_top_k(vectors.limit(0), F.lit(True)).count() == 0


def test_blocks_do_not_change_the_result(spark, vectors):
    rows = search.usable_vectors(vectors.where("vec_id < 700"), "vec_id", "embedding").withColumn(
        "v", F.transform("v", lambda x: F.floor(x * 64).cast("double")))
    one, many = (search.merge_best(search.search_blocks(
        rows, F.col("id") % 10 == 0, lambda *a: list(exact_search.search_pruned(*a, k=5)), "long", block, queries), 5)
        for block, queries in ((8192, 2048), (90, 20)))
    order = ["query_id", "rank"]
    assert one.orderBy(order).collect() == many.orderBy(order).collect()


def test_near_search_finds_nine_in_ten(spark, vectors):
    found = near_search.near_neighbours(vectors, F.col("id") % 20 == 0, k=10, centroids=8).toPandas()
    hits = 0
    for q in range(0, 700, 20):
        mine = found[found.query_id == q].sort_values("rank")
        assert len(mine) == 10 and q not in set(mine.vec_id)
        assert list(mine.score) == sorted(mine.score, reverse=True)
        hits += len(set(mine.vec_id) & {i for i, _ in expected(vectors, q, lambda v: v, 10)})
    assert hits >= 0.9 * 35 * 10


def test_near_search_over_all_cells_is_exact(spark, vectors):
    found = near_search.near_neighbours(vectors, F.col("id") == 120, k=10, share=1.0).orderBy("rank").collect()
    assert [r.vec_id for r in found] == [i for i, _ in expected(vectors, 120, lambda v: v, 10)]
    assert near_search.near_neighbours(vectors.limit(0), F.lit(True)).count() == 0


def test_cells_are_walked_by_falling_sum():
    a, b = np.array([0.5, 2.0, -1.0]), np.array([1.0, 0.0])
    sums = [a[i] + b[j] for i, j in near_search.walk(a, b)]
    assert sums == sorted(sums, reverse=True) and len(sums) == 6


def test_large_vectors_take_part_exactly(spark):
    rng = np.random.default_rng(7)
    rows = [(i, [float(x) for x in rng.normal(size=3)]) for i in range(40)] + [(100, [20000.5, -1.0, 0.0]), (101, [1e9, 3.0, -2.0]), (102, [-2e4, 7e5, 1.0])]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = exact_search.exact_top_k(df, F.col("id") % 10 == 0, k=4).collect()
    whole = {i: [math.floor(64 * x) for x in v] for i, v in rows}
    want = {(q, k + 1): (i, -s) for q in whole if q % 10 == 0 for k, (s, i) in enumerate(sorted(
        (-sum(a * b for a, b in zip(whole[q], v)), i) for i, v in whole.items() if i != q)[:4])}
    assert {(r.query_id, r["rank"]): (r.vec_id, r.score) for r in found} == want
