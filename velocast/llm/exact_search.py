"""Exact top-k search over integer vectors, pruned by segment statistics.

Each vector is summarised at several resolutions: means and deviations of 2, 4,
8 ... segments. They bound the distance of two vectors from below (and so their
inner product from above). Candidates are cut coarse to fine, and only the
survivors are compared component by component.
"""

from __future__ import annotations

import operator

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from velocast.llm.search import best_rows, merge_best, search_blocks, usable_vectors

LARGEST = 2 ** 20  # sums of products of components up to this size are exact in doubles; vectors beyond it go a way of their own


def segment_statistics(x: np.ndarray, segments: int) -> np.ndarray:
    """Means and deviations per segment, each times the root of its length."""
    parts = np.array_split(x, segments, axis=1)
    root = [np.sqrt(p.shape[1]) for p in parts]
    return np.stack([p.mean(1) * r for p, r in zip(parts, root)] + [p.std(1) * r for p, r in zip(parts, root)], axis=1)


def search_pruned(query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, rows: np.ndarray, k: int = 20):
    """Per query its ``k`` best other rows by inner product: yields (query ids, row ids, scores).

    Statistics keep a vector's length, so the lower bound of a squared distance,
    |x|^2 + |y|^2 - 2 s(x)s(y), says that s(x)s(y) is the most that xy can be.
    """
    levels = [s for s in (2, 4, 8, 16) if s < rows.shape[1]] or [1]
    stats = [(segment_statistics(queries, s), segment_statistics(rows, s)) for s in levels]
    longest = np.sqrt((rows ** 2).sum(1).max())
    for i, (name, query) in enumerate(zip(query_ids, queries)):
        near = np.flatnonzero(ids != name)
        bound = stats[0][1][near] @ stats[0][0][i]
        # The k best exact scores among the most promising candidates set the bar for the others.
        promising = near[np.argpartition(-bound, 4 * k)[:4 * k]] if len(near) > 4 * k else near
        seen = np.sort(rows[promising] @ query)[::-1]
        bar = seen[k - 1] - 1e-9 * longest * np.linalg.norm(query) if len(seen) >= k else -np.inf
        near = near[bound >= bar]
        for of_queries, of_rows in stats[1:]:
            near = near[of_rows[near] @ of_queries[i] >= bar]
        scores = rows[near] @ query
        best = best_rows(scores, ids[near], k)
        yield np.full(len(best), name), ids[near[best]], scores[best].astype(np.int64)


def search_large(query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, rows: np.ndarray, k: int):
    """The same results as :func:`search_pruned`, in integers of any size and one pair at a time."""
    whole = [[int(x) for x in row] for row in rows]
    for name, query in zip(query_ids, ([int(x) for x in q] for q in queries)):
        scores = sorted((-sum(map(operator.mul, row, query)), int(i)) for row, i in zip(whole, ids) if i != name)[:k]
        if any(abs(s) >= 2 ** 63 for s, _ in scores):
            raise ValueError(f"a score of vector {name} does not fit 64 bits")
        yield np.full(len(scores), name), np.array([i for _, i in scores], dtype=np.int64), np.array([-s for s, _ in scores], dtype=np.int64)


def search_any(query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, rows: np.ndarray, k: int = 20):
    """Results of all pairs: pruned among ordinary vectors, plain where one of the two is large."""
    big_query, big_row = (np.abs(x).max(axis=1) > LARGEST for x in (queries, rows))
    for of_queries, of_rows, search in ((~big_query, ~big_row, search_pruned), (~big_query, big_row, search_large), (big_query, big_row | True, search_large)):
        if of_queries.any() and of_rows.any():
            yield from search(query_ids[of_queries], queries[of_queries], ids[of_rows], rows[of_rows], k)


def exact_top_k(df: DataFrame, is_query: Column, key: str = "vec_id", vector: str = "embedding", scale: float = 64, k: int = 20) -> DataFrame:
    """For each query row its ``k`` other rows of highest integer inner product: ``query_id``, ``rank``, ``vec_id``, ``score``.

    Components become floor(scale * x). Vectors that are null or empty, or hold a null or non-finite
    component, take no part; a vector meets only those of its own length. A score that does not
    fit 64 bits stops the job. Ties go to the smaller id; fewer than ``k`` others are all returned. ``is_query`` is a
    condition on ``id``; ids must be unique.
    """
    # Doubles from 2^53 on are whole numbers.
    whole = usable_vectors(df, key, vector).withColumn("v", F.transform(
        "v", lambda x: F.when(F.abs(x * scale) < 2.0 ** 53, F.floor(x * scale).cast("double")).otherwise(x * scale)))
    return merge_best(search_blocks(whole, is_query, lambda *a: list(search_any(*a, k=k)), "long"), k)


def embedding_neighbours(spark: SparkSession, tables: str) -> DataFrame:
    """The 20 best matches of every twentieth embedding among all others."""
    return exact_top_k(spark.read.parquet(f"{tables}/embeddings.parquet"), F.col("id") % 20 == 0)
