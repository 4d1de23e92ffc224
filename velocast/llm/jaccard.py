"""Joins texts whose word n-grams overlap: Jaccard similarity by MinHash banding, then exact checks.

Equal n-gram sets form one class, whatever its number of copies. MinHash bands,
as many as the target recall needs, bring classes that may be similar into one
bucket. Buckets that share members form blocks, and within a block every pair
is compared on its full n-gram sets. Large blocks are dealt into tiles of
bounded size, and a tile reports links per text, never pairs.
"""

from __future__ import annotations

import math
import re

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from velocast.llm.columns import text_columns
from velocast.llm.groups import connected_components
from velocast.session import materialize

WORD = re.compile(r"\w+")
TILE = 200_000  # n-grams that a tile's side holds, about
NO_ID = 2 ** 62  # rows without a key are numbered from here on


def choose_bands(threshold: float, recall: float, most: int = 140) -> tuple[int, int]:
    """Bands and rows per band: the longest bands that find pairs at the threshold with the given
    probability, within ``most`` hashes. Longer bands bring fewer dissimilar texts together."""
    for rows in range(most, 0, -1):
        bands = math.ceil(math.log(1 - recall) / math.log1p(-threshold ** rows))
        if bands * rows <= most:
            return bands, rows
    raise ValueError("the target recall needs more hashes")


def ngrams(words: list, n: int) -> np.ndarray:
    """Sorted distinct 64-bit hashes of the ``n``-grams of ``words``; fewer words than ``n`` are one n-gram."""
    h = np.fromiter(map(xxhash.xxh3_64_intdigest, words), dtype=np.uint64, count=len(words))
    width = min(n, len(h))
    grams = np.full(len(h) - width + 1, len(h) if width < n else n, dtype=np.uint64)
    for k in range(width):
        grams = (grams ^ h[k:len(h) - width + 1 + k]) * np.uint64(0x9E3779B97F4A7C15)
        grams ^= grams >> np.uint64(32)
    return np.unique(grams)


def shingles(text: str, n: int = 5) -> np.ndarray:
    """The :func:`ngrams` of the text's lower-case words; a text without any word is itself the only one."""
    return ngrams(WORD.findall(text.lower()) or [text.strip()], n)


def sketcher(n: int, bands: int, rows: int):
    """Text to (digest of its n-gram set, number of n-grams, one bucket per band)."""
    rng = np.random.default_rng(11)
    factors = rng.integers(1, 2 ** 63, size=(bands * rows, 1), dtype=np.uint64) * np.uint64(2) + np.uint64(1)
    mix = rng.integers(1, 2 ** 63, size=rows, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
    names = np.arange(bands, dtype=np.uint64) * np.uint64(0xD1B54A32D192ED03)

    def sketch(text: str):
        grams = shingles(text, n)
        least = np.min([(grams[i:i + 2048] * factors).min(axis=1) for i in range(0, len(grams), 2048)], axis=0)
        least ^= least >> np.uint64(29)
        buckets = (least.reshape(bands, rows) * mix).sum(axis=1, dtype=np.uint64) ^ names
        return xxhash.xxh3_128_digest(grams.tobytes()), len(grams), buckets.view(np.int64)

    return sketch


def link_tile(ids: np.ndarray, copies: np.ndarray, side: np.ndarray, sets: list[np.ndarray], threshold: float, apart: bool):
    """Links of each text in a tile: how many other texts, copies included, and the least id it hangs together with.

    With ``apart`` only pairs across two sides count; pairs within a side belong to that side's own tile.
    """
    size = np.array([len(s) for s in sets])
    grams, at = np.unique(np.concatenate(sets), return_inverse=True)
    owner = np.repeat(np.arange(len(ids)), size)[np.argsort(at, kind="stable")]
    counts = np.bincount(at, minlength=len(grams))
    starts = np.concatenate([[0], np.cumsum(counts)])
    edges = np.concatenate([[0], np.cumsum(size)])
    links, group = np.zeros(len(ids), dtype=np.int64), np.arange(len(ids))
    for i in range(len(ids)):
        own = at[edges[i]:edges[i + 1]]
        own = own[counts[own] > 1]
        n = counts[own]
        if not len(own):
            continue
        places = np.repeat(starts[own] - np.concatenate([[0], np.cumsum(n)[:-1]]), n) + np.arange(n.sum())
        shared = np.bincount(owner[places], minlength=len(ids))
        near = shared / (size[i] + size - shared) >= threshold
        near[i] = False
        if apart:
            near &= side != side[i]
        links[i] = copies[near].sum()
        joined = np.unique(group[near | (np.arange(len(ids)) == i)])
        if len(joined) > 1:
            group[np.isin(group, joined)] = joined[0]
    return links, ids[group]


def similar_texts(df: DataFrame, key: str = "doc_id", text: str = "text", n: int = 5, threshold: float = 0.8, recall: float = 0.999) -> DataFrame:
    """Each row's key with ``class_id``, ``copy_id`` and ``n_links``.

    ``copy_id`` is the least key among rows of equal n-gram sets, ``class_id`` the least key of all
    rows that links connect, and ``n_links`` the number of other rows with a similarity of
    ``threshold`` or more, copies included. Null texts count as empty; empty texts are copies of
    each other. Keys are integers; repeated rows count as copies. Other columns are not carried.
    """
    bands, rows = choose_bands(threshold, recall)
    whole = df.select(F.col(key).cast("long").alias("id"), F.col(text).alias("text"))
    sketches = materialize(text_columns(whole, ["id"], "text", {"digest": "binary", "size": "int", "buckets": "array<bigint>"},
                                        lambda: sketcher(n, bands, rows)))
    classes = materialize(sketches.groupBy("digest").agg(F.min(F.struct("id", "size", "buckets")).alias("first"), F.count("*").alias("copies"))
                          .select("digest", "first.*", "copies"))
    placed = classes.select("id", F.explode("buckets").alias("bucket"))
    shared = placed.groupBy("bucket").agg(F.min("id").alias("b"), F.count("*").alias("n")).where("n > 1")
    candidates = placed.join(shared, "bucket").where("id <> b").select(F.col("id").alias("a"), "b")
    blocks = materialize(connected_components(candidates).join(classes.select("id", "size", "copies"), "id"))
    tiles = blocks.groupBy("root").agg(F.ceil(F.sum(F.col("size") + 100) / TILE).cast("int").alias("tiles"))
    members = blocks.join(tiles, "root").select("id", "root", "copies", "tiles", F.pmod(F.xxhash64("id"), "tiles").cast("int").alias("side"))
    sets = text_columns(members.join(whole, "id"), ["id", "root", "copies", "tiles", "side"], "text", {"grams": "array<bigint>"},
                        lambda: lambda t: (shingles(t, n).view(np.int64),))
    dealt = sets.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("tiles") - 1))).select(
        "root", F.least("side", "other").alias("low"), F.greatest("side", "other").alias("high"), "id", "copies", "side", "grams")

    def link(place: tuple, tile: pa.Table) -> pa.Table:
        _, low, high = (x.as_py() for x in place)
        # A key that occurs on several rows has one text here as well.
        ids, first = np.unique(tile.column("id").to_numpy(), return_index=True)
        copies, side = (tile.column(c).to_numpy()[first] for c in ("copies", "side"))
        grams = tile.column("grams").take(pa.array(first)).to_numpy()
        links, lead = link_tile(ids, copies, side, list(grams), threshold, apart=low != high)
        return pa.table({"a": ids, "b": lead, "links": links})

    linked = materialize(dealt.groupBy("root", "low", "high").applyInArrow(link, "a long, b long, links long").where("links > 0"))
    found = linked.groupBy(F.col("a").alias("id")).agg(F.sum("links").alias("links")).join(connected_components(linked.select("a", "b")), "id")
    of_class = classes.select("digest", "id", "copies").join(found, "id", "left").select(
        "digest", F.coalesce("root", "id").alias("class_id"), F.col("id").alias("copy_id"),
        (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"))
    return sketches.select(F.col("id").alias(key), "digest").join(of_class, "digest").drop("digest")


def text_identity(key: str, text: str) -> tuple[Column, Column]:
    """A row's number (its key, or one from ``NO_ID`` on that follows from its text) and a hash of its text."""
    source = F.xxhash64(F.coalesce(F.col(f"`{text}`").cast("string"), F.lit("")))
    return F.coalesce(F.col(f"`{key}`").cast("long"), F.lit(NO_ID) + F.pmod(source, F.lit(NO_ID))), source


def one_per_class(df: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``df`` with one row of each class of texts that are similar, directly or through others: that of the least key.

    Rows without a key come after those with one. Of rows that share key and text one stays.
    """
    number, source = text_identity(key, text)
    keyed = df.withColumns({"__id": number, "__source": source})
    found = materialize(similar_texts(keyed.select("__id", F.col(f"`{text}`").alias("__text")), "__id", "__text").select("__id", "class_id"))
    kept = keyed.join(found.where("class_id <> __id").select("__id"), "__id", "left_anti")
    repeated = materialize(found.groupBy("__id").count().where("count > 1").select("__id"))
    if not repeated.isEmpty():
        kept = kept.join(repeated, "__id", "left_anti").unionByName(kept.join(repeated, "__id", "left_semi").dropDuplicates(["__id", "__source"]))
    return kept.select(*[F.col(f"`{c}`") for c in df.columns])


def similar_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Classes and links of all documents that share four fifths of their five-word sequences."""
    return similar_texts(spark.read.parquet(f"{tables}/documents.parquet"))
