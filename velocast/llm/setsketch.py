"""Near-duplicate documents through SetSketch registers.

A register holds the least of one hash over a document's shingles, taken as an
exponential variate and rounded down on a scale of powers of ``BASE``. Registers
of a union are the greater ones of its parts, and two sets agree in a register at
least as often as their Jaccard similarity says. Bands of registers bring
candidates together; the registers of two candidates and their set sizes give
the likelihood of each similarity; what may reach the threshold is confirmed on
the full shingle sets.

Only connections matter, not every link. The document that shares most buckets
with the others of its block is compared with the whole block first. Those that
it does not reach are then compared with all others, so a large group of near
copies takes about as many comparisons as it has members.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from velocast.llm.columns import text_columns
from velocast.llm.groups import connected_components
from velocast.llm.jaccard import NO_ID, choose_bands, ngrams, text_identity
from velocast.session import materialize

BASE, RATE = 1.1, 20.0  # registers then fit a byte for sets of one to a hundred million shingles
TILE = 200_000  # shingles that one side of a comparison holds, about
DOUBT = 12.0  # a candidate is dropped where its best similarity is e^12 times likelier than any at the threshold


def shingle_set(text: str, n: int = 4) -> np.ndarray:
    """Sorted hashes of the distinct ``n``-word shingles: words end at ASCII white space, A-Z count as a-z."""
    words = text.encode().lower().split()
    return ngrams(words, n) if words else np.zeros(0, dtype=np.uint64)


def register_maker(size: int):
    """Function from a shingle set to its ``size`` registers, one byte each."""
    factors = np.random.default_rng(29).integers(1, 2 ** 63, size=(size, 1), dtype=np.uint64) * np.uint64(2) + np.uint64(1)

    def registers(grams: np.ndarray) -> np.ndarray:
        if not len(grams):
            return np.zeros(size, dtype=np.uint8)
        least = np.min([(grams[i:i + 2048] * factors).min(axis=1) for i in range(0, len(grams), 2048)], axis=0)
        variate = -np.log1p(-(least + 0.5) / 2.0 ** 64) / RATE
        return np.clip(np.floor(1 - np.log(variate) / np.log(BASE)), 0, 255).astype(np.uint8)

    return registers


def may_reach(threshold: float, size: int, sizes: np.ndarray, registers: np.ndarray, others: np.ndarray) -> np.ndarray:
    """Which ``others`` may be as similar as ``threshold`` to the set of ``size`` elements and ``registers``.

    The counts of greater, smaller and equal registers have a joint likelihood for every similarity.
    """
    u = (size / (size + sizes))[:, None]
    v = 1 - u
    more, less = (others < registers).sum(1)[:, None], (others > registers).sum(1)[:, None]
    equal = others.shape[1] - more - less
    most = np.minimum(u / v, v / u)
    share = lambda x: -np.log1p(-np.maximum(x, 0) * (BASE - 1) / BASE) / np.log(BASE)

    def likelihood(j: np.ndarray) -> np.ndarray:
        a, b = share(u - v * j), share(v - u * j)
        logs = [np.log(np.maximum(p, 1e-12)) for p in (a, b, 1 - a - b)]
        return (more * logs[0] + less * logs[1] + equal * logs[2]).max(axis=1)

    reach = likelihood(threshold + np.maximum(most - threshold, 0) * np.linspace(0, 1, 9))
    below = likelihood(np.minimum(most, threshold) * np.linspace(0, 1, 33))
    return (most[:, 0] >= threshold - 1e-9) & (below - reach <= DOUBT)


def connect(asked: pa.Table, rows: pa.Table, percent: int) -> tuple[list[int], list[int]]:
    """Links that connect the documents of ``asked`` with those of ``rows`` and with each other.

    Documents that are connected already are not compared again.
    """
    ids, sizes = rows.column("id").to_numpy(), rows.column("size").to_numpy().astype(np.int64)
    sets = rows.column("grams").to_numpy()
    registers = np.stack([np.frombuffer(r.as_py(), dtype=np.uint8) for r in rows.column("registers")])
    group, a, b = ids.copy(), [], []
    for q in asked.select(["q_id", "q_size", "q_registers", "q_grams"]).to_batches():
        for name, size, own, grams in zip(*[c.to_numpy(zero_copy_only=False) for c in q.columns]):
            home = group[ids == name]
            home = home[0] if len(home) else name
            near = np.flatnonzero(group != home)
            near = near[may_reach(percent / 100, size, sizes[near], np.frombuffer(own, dtype=np.uint8), registers[near])]
            for i in near:
                if group[i] == home:
                    continue
                at = np.searchsorted(grams, sets[i])
                shared = int((grams[np.minimum(at, size - 1)] == sets[i]).sum())
                if 100 * shared >= percent * (size + sizes[i] - shared):
                    group[group == group[i]] = home
                    a.append(name)
                    b.append(ids[i])
    return a, b


def linked(members: DataFrame, asked: Column, percent: int) -> DataFrame:
    """Links (``a``, ``b``) of the ``asked`` members of every block with all members of it, in tiles of bounded size."""
    weight = F.col("size") + 100
    tiles = materialize(members.groupBy("root").agg(
        F.ceil(F.sum(weight) / TILE).cast("int").alias("rows"), F.ceil(F.sum(F.when(asked, weight)) / TILE).cast("int").alias("cols")).where("cols > 0"))
    placed = members.join(tiles, "root")
    dealt = lambda n: F.pmod(F.xxhash64("id"), F.col(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.col(n) - 1))
    columns = ["id", "size", "registers", "grams"]
    left = placed.where(asked).withColumn("col", dealt("cols")).select("root", "col", every("rows").alias("row"), *columns)
    right = placed.withColumn("row", dealt("rows")).select("root", every("cols").alias("col"), "row", *columns)

    def run(some: pa.Table, rows: pa.Table) -> pa.Table:
        a, b = connect(some, rows, percent) if len(some) and len(rows) else ([], [])
        return pa.table([pa.array(a, pa.int64()), pa.array(b, pa.int64())], names=["a", "b"])

    left = left.select(*[F.col(c).alias(f"q_{c}") for c in left.columns])
    return left.groupBy("q_root", "q_col", "q_row").cogroup(right.groupBy("root", "col", "row")).applyInArrow(run, "a long, b long")


def near_duplicates(df: DataFrame, key: str = "doc_id", text: str = "text", n: int = 4, percent: int = 80, recall: float = 0.9999) -> DataFrame:
    """Per row: its key, ``n_shingles``, ``component_id`` and ``kept``.

    Two texts are linked where they share ``percent`` in a hundred of their distinct ``n``-word
    shingles. ``component_id`` is the least key that links reach, the row's own included, and
    ``kept`` says that it is the row's own. Null texts count as empty; texts without a word are
    linked with nothing. Rows without a key are compared as well but never name a component that
    has keys; where none has one, ``component_id`` is null and ``kept`` true. A key that occurs on
    several texts connects them. Other columns are not read.
    """
    bands, rows = choose_bands(percent / 100, recall, most=200)
    number, source = text_identity(key, text)
    whole = df.select(number.alias("id"), source.alias("source"), F.col(text).alias("text"))

    def sketcher():
        registers = register_maker(bands * rows)

        def sketch(t: str):
            grams = shingle_set(t, n)
            return xxhash.xxh3_128_digest(grams.tobytes()), len(grams), registers(grams).tobytes()

        return sketch

    sketches = materialize(text_columns(whole, ["id", "source"], "text", {"digest": "binary", "size": "int", "registers": "binary"}, sketcher))
    classes = materialize(sketches.where("size > 0").groupBy("digest").agg(F.min(F.struct("id", "source", "size", "registers")).alias("first")).select("digest", "first.*"))
    bucket = lambda i: F.xxhash64(F.substring("registers", i * rows + 1, F.lit(rows)), i)
    placed = classes.select("id", F.explode(F.transform(F.sequence(F.lit(0), F.lit(bands - 1)), bucket)).alias("bucket"))
    shared = materialize(placed.groupBy("bucket").agg(F.min("id").alias("b"), F.count("*").alias("n")).where("n > 1"))
    met = materialize(placed.join(shared, "bucket").groupBy("id", "b").agg(F.sum("n").alias("n")))
    blocks = connected_components(met.select(F.col("id").alias("a"), "b")).join(met.groupBy("id").agg(F.sum("n").alias("n")), "id")
    members = blocks.join(classes.select("id", "source", "size", "registers"), "id").join(whole, ["id", "source"])
    sets = materialize(text_columns(members, ["id", "root", "n", "size", "registers"], "text", {"grams": "array<bigint>"},
                                    lambda: lambda t: (np.sort(shingle_set(t, n).view(np.int64)),)))
    centres = materialize(sets.groupBy("root").agg(F.max(F.struct("n", "id"))["id"].alias("centre")))
    centred = sets.join(centres, "root")
    first = materialize(linked(centred, F.col("id") == F.col("centre"), percent))
    reached = first.select(F.col("b").alias("id")).distinct().withColumn("reached", F.lit(True))
    rest = centred.join(reached, "id", "left")
    second = linked(rest, F.col("reached").isNull() & (F.col("id") != F.col("centre")), percent)
    roots = connected_components(first.union(second)).withColumnRenamed("root", "component")
    named = classes.select("digest", "id").join(roots, "id", "left").select("digest", F.coalesce("component", "id").alias("component"))
    own = lambda c: F.when(F.col(c) < NO_ID, F.col(c))
    return (sketches.select("id", "digest", F.col("size").cast("long").alias("n_shingles")).join(materialize(named), "digest", "left")
            .select(own("id").alias(key), "n_shingles", F.coalesce(own("component"), F.when(F.col("n_shingles") == 0, own("id"))).alias("component_id"))
            .withColumn("kept", F.col(key).eqNullSafe(F.col("component_id"))))


def document_components(spark: SparkSession, tables: str) -> DataFrame:
    """Components of all documents that share four fifths of their four-word shingles."""
    return near_duplicates(spark.read.parquet(f"{tables}/documents.parquet"))
