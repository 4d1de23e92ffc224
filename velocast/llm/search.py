"""Grid of vector blocks: a set of queries against all rows, without a cross join of rows.

Both sides are packed into blocks of bounded size. Every query block meets
every candidate block in one group, keeps its best rows there, and the best
lists are merged per query.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def usable_vectors(df: DataFrame, key: str, vector: str, zero: bool = False) -> DataFrame:
    """(``id``, ``v``) of the rows whose vector is not null and holds finite components only; ``zero`` drops zero vectors too."""
    v = F.col(vector).cast("array<double>")
    finite = F.forall(v, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = df.select(F.col(key).cast("long").alias("id"), v.alias("v")).where(F.col("id").isNotNull() & F.col(vector).isNotNull() & finite & (F.size(v) > 0))
    return rows.where(F.exists("v", lambda x: x != 0)) if zero else rows


def matrix(column: pa.ChunkedArray) -> np.ndarray:
    """A list column of equal lengths as a matrix."""
    return np.stack([np.asarray(x) for x in column.to_numpy()]) if len(column) else np.zeros((0, 0))


def best_rows(scores: np.ndarray, ids: np.ndarray, k: int) -> np.ndarray:
    """Positions of the ``k`` highest scores, ties to the smaller id."""
    if len(scores) > k:
        least = np.partition(scores, len(scores) - k)[len(scores) - k]
        some = np.flatnonzero(scores >= least)
    else:
        some = np.arange(len(scores))
    return some[np.lexsort((ids[some], -scores[some]))][:k]


def merge_best(found: DataFrame, k: int) -> DataFrame:
    """The ``k`` best rows per query of (``query_id``, ``vec_id``, ``score``), ranked from 1."""
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def search_blocks(vectors: DataFrame, is_query: Column, search: Callable, score: str, block: int = 8192, queries: int = 2048) -> DataFrame:
    """(``query_id``, ``vec_id``, ``score``) found by ``search(query ids, queries, ids, vectors)`` in every pair of blocks.

    Vectors are only compared with those of their own length. The numbers of
    blocks follow the number of rows, so a block's size stays the same at any scale.
    """
    size = F.size("v")
    counts = vectors.groupBy(size.alias("dim")).agg(F.count("*").alias("n"), F.count_if(is_query).alias("q"))
    grid = counts.select("dim", F.ceil(F.col("n") / block).cast("int").alias("rows"), F.greatest(F.ceil(F.col("q") / queries), F.lit(1)).cast("int").alias("cols"))
    placed = vectors.withColumn("dim", size).join(F.broadcast(grid), "dim")  # one row per vector length
    dealt = lambda n, salt: F.pmod(F.xxhash64("id", F.lit(salt)), F.col(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.col(n) - 1))
    asked = placed.where(is_query).withColumn("col", dealt("cols", 1)).select("dim", "col", every("rows").alias("row"), "id", "v")
    rows = placed.withColumn("row", dealt("rows", 2)).select("dim", every("cols").alias("col"), "row", "id", "v")

    def run(left: pa.Table, right: pa.Table) -> pa.Table:
        found = []
        if len(left) and len(right):
            found = search(left.column("q_id").to_numpy(), matrix(left.column("q_v")),
                           right.column("id").to_numpy(), matrix(right.column("v")))
        columns = [np.concatenate(c) for c in zip(*found)] if found else [np.zeros(0, dtype=np.int64)] * 3
        kind = pa.int64() if score == "long" else pa.float64()
        return pa.table([pa.array(columns[0], pa.int64()), pa.array(columns[1], pa.int64()), pa.array(columns[2]).cast(kind)],
                        names=["query_id", "vec_id", "score"])

    keys = ["dim", "col", "row"]
    asked = asked.select(*[F.col(c).alias(f"q_{c}") for c in asked.columns])
    return asked.groupBy(*[f"q_{c}" for c in keys]).cogroup(rows.groupBy(*keys)).applyInArrow(run, f"query_id long, vec_id long, score {score}")
