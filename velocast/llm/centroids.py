"""Centroid clustering of integer vectors with scalar lookup tables.

Rows are kept in blocks, as codes of the values that occur in each dimension.
A round tabulates the squared difference of every occurring value from every
centroid once; distances are then gathers from that table and their sums. All
figures are exact integers, so the result does not depend on how rows are dealt.
"""

from __future__ import annotations

import hashlib
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from velocast.session import materialize

BLOCK = 4096  # rows of a block
SMALL = 2 ** 27  # squared distances of 64 components below this fit a long; larger ones are summed as Python integers


def encode_blocks(batches):
    """One row per block: ids, occurring values of all dimensions one after another, and codes that point to them."""
    for batch in (whole.slice(i, BLOCK) for whole in batches for i in range(0, whole.num_rows, BLOCK)):
        rows = batch.column("v").flatten().to_numpy().reshape(batch.num_rows, -1)
        values, codes, start = [], np.empty(rows.shape, dtype=np.int32), 0
        for d in range(rows.shape[1]):
            occurring, at = np.unique(rows[:, d], return_inverse=True)
            codes[:, d] = at + start
            values.append(occurring)
            start += len(occurring)
        yield pa.RecordBatch.from_arrays(
            [pa.array([batch.column("id").to_pylist()], pa.list_(pa.int64())), pa.array([np.concatenate(values)], pa.list_(pa.float64())),
             pa.array([codes.tobytes()], pa.binary())], names=["ids", "v", "codes"])


def distances(values: np.ndarray, codes: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Squared distance of every row of ``codes`` from every centroid."""
    first = codes.min(axis=0)  # where each dimension's values begin
    lengths = np.diff(np.append(first, len(values)))
    at = np.repeat(centroids.T, lengths, axis=0)
    table = (values[:, None] - at) ** 2
    total = table[codes[:, 0]]
    for d in range(1, codes.shape[1]):
        total = total + table[codes[:, d]]
    return total


def assigned(batches, centroids: list[list[int]]):
    """Per block: ids, exact values, codes, nearest centroid (ties: smaller number) and squared distance."""
    for batch in batches:
        for ids, values, codes in zip(batch.column("ids"), batch.column("v"), batch.column("codes")):
            values = np.asarray(values.values)
            large = max(np.abs(values).max(), *(abs(x) for c in centroids for x in c)) >= SMALL
            values = np.array([int(x) for x in values], dtype=object) if large else values.astype(np.int64)
            codes = np.frombuffer(codes.as_py(), dtype=np.int32).reshape(len(ids), -1)
            all_distances = distances(values, codes, np.array(centroids, dtype=values.dtype))
            nearest = all_distances.argmin(axis=1)
            yield ids, values, codes, nearest, all_distances[np.arange(len(codes)), nearest]


def centroid_sums(blocks: DataFrame, centroids: list[list[int]]) -> dict[tuple[int, int], int]:
    """Sums over each cluster: (cluster, dimension) to the components' sum; dimension -1 counts rows, -2 adds distances."""
    def run(batches):
        sums = {}
        for ids, values, codes, nearest, distance in assigned(batches, centroids):
            for c in np.unique(nearest):
                mine = values[codes[nearest == c]].sum(axis=0)
                for d, x in [*enumerate(mine), (-1, (nearest == c).sum()), (-2, distance[nearest == c].sum())]:
                    sums[int(c), d] = sums.get((int(c), d), 0) + int(x)
        yield pa.RecordBatch.from_arrays([pa.array([c for c, _ in sums], pa.int32()), pa.array([d for _, d in sums], pa.int32()),
                                          pa.array([Decimal(x) for x in sums.values()], pa.decimal128(38, 0))], names=["c", "d", "x"])

    found = blocks.mapInArrow(run, "c int, d int, x decimal(38,0)").groupBy("c", "d").agg(F.sum("x").alias("x"))
    return {(r.c, r.d): int(r.x) for r in found.collect()}  # clusters times dimensions


def cluster_vectors(df: DataFrame, key: str = "vec_id", vector: str = "embedding", components: int = 64, scale: float = 1024,
                    clusters: int = 8, rounds: int = 10, seed: int = 3) -> DataFrame:
    """Per vector: its key, ``cluster``, squared ``distance`` from its centroid, ``cluster_inertia``, ``inertia`` and ``centroid_sha256``.

    Components become floor(scale * x). Vectors that are null, of another length, or hold a null
    or non-finite component are left out. The vectors whose keys have the least hashes under
    ``seed`` are the first centroids (all vectors, if fewer); each round then assigns every vector
    to its nearest centroid and moves each centroid to the floor of its vectors' mean. A row
    without a key is assigned but never a first centroid; repeated rows count each time. A distance
    beyond a 64-bit integer is an error.
    """
    v = F.col(vector).cast("array<double>")
    whole = df.select(F.col(key).cast("long").alias("id"), v.alias("v")).where(
        F.col("v").isNotNull() & (F.size("v") == components) & F.forall("v", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))))
    # Doubles from 2^53 on are whole numbers.
    whole = whole.withColumn("v", F.transform("v", lambda x: F.when(F.abs(x * scale) < 2.0 ** 53, F.floor(x * scale).cast("double")).otherwise(x * scale)))
    blocks = materialize(whole.mapInArrow(encode_blocks, "ids array<bigint>, v array<double>, codes binary"))
    order = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("id").cast("string")), 256)
    centroids = [[int(x) for x in r.v] for r in whole.where("id IS NOT NULL").orderBy(order, "v").limit(clusters).collect()]
    for _ in range(rounds if centroids else 0):
        sums = centroid_sums(blocks, centroids)
        centroids = [[sums[c, d] // sums[c, -1] for d in range(components)] if (c, -1) in sums else old for c, old in enumerate(centroids)]
    sums = centroid_sums(blocks, centroids) if centroids else {}
    inertia = [sums.get((c, -2), 0) for c in range(len(centroids))]
    digests = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids]

    def run(batches):
        for ids, _, _, nearest, distance in (assigned(batches, centroids) if centroids else ()):
            yield pa.RecordBatch.from_arrays([
                ids.values, pa.array(nearest, pa.int32()), pa.array(list(distance), pa.int64()), pa.array([inertia[c] for c in nearest], pa.int64()),
                pa.array([sum(inertia)] * len(nearest), pa.int64()), pa.array([digests[c] for c in nearest])],
                names=[key, "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256"])

    return blocks.mapInArrow(run, f"`{key}` long, cluster int, distance long, cluster_inertia long, inertia long, centroid_sha256 string")


def embedding_clusters(spark: SparkSession, tables: str) -> DataFrame:
    """Eight clusters of all embeddings."""
    return cluster_vectors(spark.read.parquet(f"{tables}/embeddings.parquet"))
