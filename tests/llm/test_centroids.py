"""Clustering against a plain version in Python integers."""

import hashlib
import math

import numpy as np
import pytest

from velocast.llm import centroids


def plain(rows: list[tuple], clusters: int, rounds: int) -> dict:
    vectors = [(i, [math.floor(1024 * x) for x in v]) for i, v in rows]
    first = sorted(vectors, key=lambda r: hashlib.sha256(f"3:{r[0]}".encode()).hexdigest())[:clusters]
    centres = [v for _, v in first]
    assign = lambda: [min((sum((a - b) ** 2 for a, b in zip(v, c)), k) for k, c in enumerate(centres)) for _, v in vectors]
    for _ in range(rounds):
        found = assign()
        for k in range(len(centres)):
            mine = [v for (_, v), (_, c) in zip(vectors, found) if c == k]
            if mine:
                centres[k] = [sum(x) // len(mine) for x in zip(*mine)]
    found = assign()
    total = [sum(d for d, c in found if c == k) for k in range(len(centres))]
    digest = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centres]
    return {i: (c, d, total[c], sum(total), digest[c]) for (i, _), (d, c) in zip(vectors, found)}


@pytest.mark.parametrize("block", [4096, 37])
def test_clusters_equal_plain_integers(spark, monkeypatch, block):
    monkeypatch.setattr(centroids, "BLOCK", block)
    rng = np.random.default_rng(1)
    rows = [(int(i), v.tolist()) for i, v in enumerate(rng.normal(size=(300, 6)) + rng.integers(0, 3, size=(300, 1)))]
    rows += [(i, rows[0][1]) for i in range(400, 450)] + [(900, [3e6] * 6)]
    odd = [(500, None), (501, [1.0]), (502, [None] * 6), (503, [float("nan")] * 6), (504, [float("-inf")] * 6), (505, [])]
    df = spark.createDataFrame([(i, v, "x") for i, v in rows + odd], "vec_id long, embedding array<double>, cluster string")
    got = {r[0]: tuple(r)[1:] for r in centroids.cluster_vectors(df, components=6, clusters=5, rounds=4).collect()}
    assert got == plain(rows, 5, 4)


def test_few_and_no_vectors(spark):
    df = spark.createDataFrame([(1, [0.5, 1.0]), (None, [0.5, 1.0]), (2, [9.0, 9.0])], "vec_id long, embedding array<double>")
    rows = centroids.cluster_vectors(df, components=2).collect()
    assert len(rows) == 3 and {r.inertia for r in rows} == {0}
    assert centroids.cluster_vectors(df.limit(0)).count() == 0
