"""How text filters interact: what each removes, repeats or alone catches, in every order.

Texts are read once, for the set of filters that each fails. Everything else
follows from counts per set. The step at which an order removes a document is
the min-plus product of two small matrices: 0 where the document fails a filter
(infinite otherwise), and each filter's position in the order.
"""

from __future__ import annotations

import itertools
import re

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from velocast.llm.columns import text_columns

FILTERS = "ABCDE"
UPPER = bytes(range(65, 91))
CONTINUED = bytes(range(128, 192))  # bytes that go on a UTF-8 character
SYMBOL = re.compile(rb"[#$%&*|]")
NEVER = len(FILTERS)

ORDERS = np.array(list(itertools.permutations(range(len(FILTERS)))))
FAILS = np.arange(2 ** len(FILTERS))[:, None] >> np.arange(len(FILTERS)) & 1  # set of filters x filter
# Set of filters x order: the position of the first filter that the document fails.
REMOVED_AT = np.minimum.reduce(np.where(FAILS, 0, NEVER)[:, None, :] + np.argsort(ORDERS, axis=1)[None, :, :], axis=2).clip(max=NEVER)


def text_failures(text: str) -> tuple[bytes, int]:
    """Digest of the text, and the filters A to D that it fails, as bits.

    A: under 50 words. B: under 65 % of the words distinct. C: over 5 % of the characters capital
    letters. D: holds a symbol of ``SYMBOL``. Words end at ASCII white space.
    """
    data = text.encode()
    words = data.split()
    capitals = len(data) - len(data.translate(None, UPPER))
    characters = len(data.translate(None, CONTINUED))
    fails = (len(words) < 50, 100 * len(set(words)) < 65 * len(words), 100 * capitals > 5 * characters, SYMBOL.search(data) is not None)
    return xxhash.xxh3_128_digest(data), sum(f << i for i, f in enumerate(fails))


def interactions(counts: np.ndarray) -> list[np.ndarray]:
    """Columns of the report from counts (all, good, toxic) x set of filters; one value per order and step."""
    place = np.arange(len(ORDERS)) * (NEVER + 1) + REMOVED_AT
    removed, good, toxic = (np.bincount(place.ravel(), np.repeat(w, len(ORDERS)), len(ORDERS) * (NEVER + 1))
                            .reshape(-1, NEVER + 1)[:, :NEVER].round().astype(np.int64) for w in counts)
    failing = counts[0] @ FAILS
    alone = counts[0][1 << np.arange(len(FILTERS))]
    share = np.bincount(ORDERS.ravel(), removed.ravel(), len(FILTERS)).round().astype(np.int64)
    kept = counts[0].sum() - removed.cumsum(axis=1)
    return [kept, removed, failing[ORDERS] - removed, alone[ORDERS], good, toxic, share[ORDERS]]


COUNTS = ["kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley"]


def audit_filters(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text", part: str = "source") -> DataFrame:
    """For every part, order of the five filters and step: what happens to the part's documents there.

    Filters A to D judge a text (:func:`text_failures`); E fails a text that a smaller key has too,
    anywhere in the table. Columns: ``part``, ``filter_order``, ``step`` (from 1), ``kept`` (left
    after the step), ``removed``, ``redundant`` (fail the filter but were removed earlier),
    ``unique_fails`` (fail this filter only), ``good_lost``, ``toxic_lost`` (removed with label
    quality = 1, toxic = 1) and ``shapley`` (what the filter removes, over all orders).

    Null texts and null parts count as empty. Rows without a key fail E where a row with a key has
    their text; rows that share the smallest key all pass it. Repeated labels count once; one
    that says 1 is enough.
    """
    whole = docs.select(F.coalesce(F.col(key).cast("long"), F.lit(2 ** 63 - 1)).alias("id"), F.coalesce(F.col(part).cast("string"), F.lit("")).alias("part"), F.col(text).alias("text"))
    judged = text_columns(whole, ["id", "part"], "text", {"digest": "binary", "fails": "int"}, lambda: text_failures)
    marks = labels.groupBy(F.col(key).cast("long").alias("id")).agg(*[F.coalesce(F.max((F.col(c) == 1).cast("int")), F.lit(0)).alias(m)
                                                                      for c, m in (("quality", "good"), ("toxic", "toxic"))])
    same = ["digest", "part", "fails", "good", "toxic"]
    rows = judged.join(marks, "id", "left").fillna(0, ["good", "toxic"]).groupBy("id", *same).agg(F.count("*").alias("n"))
    # Copies of a text shrink to one row per part and label, however many there are.
    alike = rows.groupBy(*same).agg(F.sum("n").alias("n"), F.min(F.struct("id", "n")).alias("first"))
    leads = F.col("first.id") == F.min("first.id").over(Window.partitionBy("digest"))
    alike = alike.withColumn("original", F.when(leads, F.col("first.n")).otherwise(0))
    split = alike.select("part", "good", "toxic", F.inline(F.array(
        F.struct("fails", F.col("original").alias("n")), F.struct((F.col("fails") + 16).alias("fails"), (F.col("n") - F.col("original")).alias("n")))))
    sets = split.groupBy("part", "fails").agg(F.sum("n").alias("n"), F.sum(F.col("n") * F.col("good")).alias("good"), F.sum(F.col("n") * F.col("toxic")).alias("toxic"))

    def report(place: tuple, table: pa.Table) -> pa.Table:
        counts = np.zeros((3, len(FAILS)), dtype=np.int64)
        for i, c in enumerate(("n", "good", "toxic")):
            counts[i, table.column("fails").to_numpy()] = table.column(c).to_numpy()
        names = np.repeat(["".join(FILTERS[f] for f in order) for order in ORDERS], len(FILTERS))
        steps = np.tile(np.arange(1, len(FILTERS) + 1), len(ORDERS))
        return pa.table([pa.array([place[0].as_py()] * len(names)), pa.array(names), pa.array(steps, pa.int32()), *[pa.array(c.ravel(), pa.int64()) for c in interactions(counts)]],
                        names=["part", "filter_order", "step", *COUNTS])

    return sets.groupBy("part").applyInArrow(report, "part string, filter_order string, step int, " + ", ".join(f"{c} long" for c in COUNTS))


def document_filters(spark: SparkSession, tables: str) -> DataFrame:
    """The interaction of the five filters over all documents, per source."""
    return audit_filters(*[spark.read.parquet(f"{tables}/{t}.parquet") for t in ("documents", "labels")])
