"""Connected components of a graph given as edges, in logarithmically many joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from velocast.session import materialize

SALTS = 16  # tasks that share the edges of one node


def connected_components(edges: DataFrame) -> DataFrame:
    """(``id``, ``root``) for every end of an edge (``a``, ``b``); the root is the component's least id.

    Alternates two steps until nothing changes: every node hangs its larger neighbours, then its
    smaller ones, below the least node that it knows. Neighbours are only gathered through
    aggregates, and the edges of a node are dealt over ``SALTS`` tasks, so a node with very many of
    them is no burden. Self-edges and repeats are allowed.
    """
    now = materialize(edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    mark = None
    while True:
        both = now.union(now.select("b", "a")).toDF("a", "b")
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"), F.max("b").alias("most")).where("most > a")
        least = least.select("a", "m", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))).alias("salt"))
        dealt = both.where("b > a").withColumn("salt", F.pmod(F.xxhash64("b"), F.lit(SALTS)).cast("int"))
        large = dealt.join(least, ["a", "salt"]).select(F.col("b").alias("a"), F.col("m").alias("b"))
        large = large.union(now.where("a = b")).distinct()
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(least, "a").select("b", "m").union(least.select("a", "m")).toDF("a", "b")
        now = materialize(small.distinct())
        state = now.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == mark:
            break
        mark = state
    return now.groupBy(F.col("a").alias("id")).agg(F.min("b").alias("root"))
