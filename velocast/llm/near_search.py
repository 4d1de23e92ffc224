"""Approximate nearest neighbours by an inverted multi-index.

Each half of a vector is quantised with its own codebook, so 32 + 32 centroids
make 1024 cells. A query walks centroid pairs by their summed nearness with a
heap, collects the entries of their cells until it has seen a set share of the
rows, and ranks those by their exact inner product. The index is kept in shards
of bounded size under common codebooks, and every query asks every shard.
"""

from __future__ import annotations

import heapq

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from velocast.llm.search import best_rows, merge_best, search_blocks, usable_vectors

SAMPLE = 20_000  # vectors that the codebooks are fitted on, at most


def nearest(x: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return np.argmin((centroids ** 2).sum(1) - 2 * x @ centroids.T, axis=1)


def codebook(x: np.ndarray, size: int, rounds: int = 12) -> np.ndarray:
    """k-means centroids; at most as many as there are different rows."""
    x = np.unique(x, axis=0)
    centroids = x[np.random.default_rng(0).choice(len(x), min(size, len(x)), replace=False)]
    for _ in range(rounds):
        cell = nearest(x, centroids)
        n = np.bincount(cell, minlength=len(centroids))[:, None]
        sums = np.zeros_like(centroids)
        np.add.at(sums, cell, x)
        centroids = np.where(n > 0, sums / np.maximum(n, 1), centroids)
    return centroids


def walk(first: np.ndarray, second: np.ndarray):
    """Index pairs by falling ``first[i] + second[j]``."""
    a, b = np.argsort(-first), np.argsort(-second)
    p, q = first[a].tolist(), second[b].tolist()
    heap = [(-p[0] - q[0], 0, 0)]
    while heap:
        _, i, j = heapq.heappop(heap)
        yield a[i], b[j]
        if j + 1 < len(q):
            heapq.heappush(heap, (-p[i] - q[j + 1], i, j + 1))
        if j == 0 and i + 1 < len(p):
            heapq.heappush(heap, (-p[i + 1] - q[0], i + 1, 0))


def search_index(query_ids, queries, ids, rows, books: dict, share: float, k: int):
    """Per query up to ``k`` near rows of one shard: yields (query ids, row ids, inner products)."""
    half = rows.shape[1] // 2
    one, two = books.get(rows.shape[1]) or (np.zeros((1, half)), np.zeros((1, rows.shape[1] - half)))
    cell = nearest(rows[:, :half], one) * len(two) + nearest(rows[:, half:], two)
    order = np.argsort(cell, kind="stable")
    rows, ids = rows[order], ids[order]
    edges = np.searchsorted(cell[order], np.arange(len(one) * len(two) + 1)).tolist()
    enough = max(share * len(rows), k + 1)
    for name, query, first, second in zip(query_ids, queries, queries[:, :half] @ one.T, queries[:, half:] @ two.T):
        taken, seen = [], 0
        for i, j in walk(first, second):
            start, end = edges[i * len(two) + j], edges[i * len(two) + j + 1]
            if end > start:
                taken.append(np.arange(start, end))
                seen += end - start
                if seen >= enough:
                    break
        near = np.concatenate(taken)
        near = near[ids[near] != name]
        scores = (rows[near] * query).sum(1)  # row by row in the same order, so that equal vectors tie
        best = best_rows(scores, ids[near], k)
        yield np.full(len(best), name), ids[near[best]], scores[best]


def near_neighbours(df: DataFrame, is_query: Column, key: str = "vec_id", vector: str = "embedding",
                    share: float = 0.65, centroids: int = 32, k: int = 20) -> DataFrame:
    """For each query row about the ``k`` other rows of largest inner product: ``query_id``, ``rank``, ``vec_id``, ``score``.

    ``share`` of each shard's rows is ranked exactly: more finds more. Vectors that are null, zero
    or hold a null or non-finite component take no part; a vector meets only those of its own
    length. Ties go to the smaller id; ids must be unique. ``is_query`` is a condition on ``id``.
    """
    whole = usable_vectors(df, key, vector, zero=True)
    sample = [np.array(r["v"]) for r in whole.orderBy(F.xxhash64("id"), "id").limit(SAMPLE).select("v").collect()]
    books = {}
    for n in {len(v) for v in sample}:
        x = np.stack([v for v in sample if len(v) == n])
        books[n] = codebook(x[:, :n // 2], centroids), codebook(x[:, n // 2:], centroids)
    return merge_best(search_blocks(whole, is_query, lambda *a: list(search_index(*a, books, share, k)), "double"), k)


def embedding_near_neighbours(spark: SparkSession, tables: str) -> DataFrame:
    """About the 20 nearest embeddings of every twentieth one."""
    return near_neighbours(spark.read.parquet(f"{tables}/embeddings.parquet"), F.col("id") % 20 == 0)
