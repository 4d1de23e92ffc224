"""Packing of token sequences into as few fixed-size training sequences as best-fit decreasing finds.

Items of one length are interchangeable, so best-fit decreasing needs only the
number of items of each length. The plan walks the lengths from long to short;
a segment tree over remaining capacities finds the tightest open bin in
logarithmic time, and bins with equal remaining room are moved together. Plan
and histogram are bounded by the capacity, not by the data. Each item then
looks its place up by length and rank.
"""

from __future__ import annotations

import functools
import os
import re
from array import array

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from velocast.llm.columns import WordCache, text_columns
from velocast.session import materialize


class TightestBin:
    """Segment tree over remaining capacities 0..capacity that marks those with open bins."""

    def __init__(self, capacity: int):
        self.leaves = 1 << capacity.bit_length()
        self.open = bytearray(2 * self.leaves)

    def mark(self, room: int, is_open: bool) -> None:
        node = room + self.leaves
        self.open[node] = is_open
        while node > 1:
            node //= 2
            self.open[node] = self.open[2 * node] | self.open[2 * node + 1]

    def at_least(self, room: int) -> int | None:
        """The smallest marked capacity that is ``room`` or more."""
        node = room + self.leaves
        if self.open[node]:
            return room
        while node > 1 and (node % 2 or not self.open[node + 1]):
            node //= 2
        if node <= 1:
            return None
        node += 1
        while node < self.leaves:
            node = 2 * node + (not self.open[2 * node])
        return node - self.leaves


def best_fit_plan(counts: dict[int, int], capacity: int) -> np.ndarray:
    """Rows (length, first rank, first bin, items per bin, offset), sorted: where items of a length go.

    The items of ranks from ``first rank`` on fill bins one after the other,
    ``items per bin`` in each, starting ``offset`` into the bin.
    """
    tree, runs, moves, bins = TightestBin(capacity), {}, [], 0

    def leave(room: int, first: int, n: int) -> None:
        if room and n:
            if not runs.get(room):
                runs[room] = []
                tree.mark(room, True)
            runs[room].append((first, n))

    for length in sorted(counts, reverse=True):
        rank, total = 0, counts[length]
        while rank < total:
            room = tree.at_least(length)
            if room is None:
                room, needed = capacity, -(-(total - rank) // (capacity // length))
                first, n, bins = bins, needed, bins + needed
            else:
                first, n = runs[room].pop()
                needed = -(-(total - rank) // (room // length))
                if n > needed:
                    runs[room].append((first + needed, n - needed))
                    n = needed
                if not runs[room]:
                    tree.mark(room, False)
            each = room // length
            placed = min(total - rank, n * each)
            moves.append((length, rank, first, each, capacity - room))
            rank += placed
            leave(room - each * length, first, placed // each)
            leave(room - placed % each * length, first + placed // each, int(placed % each > 0))
    return np.array(sorted(moves), dtype=np.int64).reshape(-1, 5)


def pack(items: DataFrame, capacity: int, length: str = "length") -> DataFrame:
    """``items`` with ``sequence_id`` (long) and ``offset`` (long) added; every row is placed.

    Rows of one sequence lie without gaps from offset 0 and hold at most
    ``capacity`` together. A length that is null, below 1 or above the capacity
    stops the job. Columns named like the added ones are replaced. An empty
    table stays empty.
    """
    kept = materialize(items.drop("sequence_id", "offset"))
    size = F.col(f"`{length}`").cast("long")
    checked = F.when(size.between(1, capacity), size).otherwise(
        F.raise_error(F.lit(f"a length is not within 1 and {capacity}")).cast("long"))
    rows = kept.select(F.struct("*").alias("row"), checked.alias("size"), F.spark_partition_id().alias("part"),
                       F.monotonically_increasing_id().alias("at"))
    # A length may be very common: ranks count within a partition and length, then add the earlier partitions.
    counts = materialize(rows.groupBy("part", "size").count())
    before = Window.partitionBy("size").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.select("part", "size", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("start"))
    # Numbered in the order of the checkpoint, so that a task that runs again gives every item the same place.
    within = Window.partitionBy("part", "size").orderBy("at")
    ranked = (rows.withColumn("rank", F.row_number().over(within) - 1).join(starts, ["part", "size"])
              .select("row", "size", (F.col("rank") + F.col("start")).cast("long").alias("rank")))
    totals = {r["size"]: r["n"] for r in counts.groupBy("size").agg(F.sum("count").alias("n")).collect()}
    plan = best_fit_plan(totals, capacity)
    keys = (plan[:, 0] << 48) + plan[:, 1]
    schema = T.StructType([ranked.schema["row"], T.StructField("sequence_id", T.LongType()),
                           T.StructField("offset", T.LongType())])

    def place(batches):
        for batch in batches:
            long, rank = (batch.column(i).to_numpy(zero_copy_only=False) for i in (1, 2))
            move = plan[np.searchsorted(keys, (long << 48) + rank, side="right") - 1]
            at = rank - move[:, 1]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(move[:, 2] + at // move[:, 3]), pa.array(move[:, 4] + at % move[:, 3] * long)],
                names=["row", "sequence_id", "offset"])

    return ranked.mapInArrow(place, schema).select("row.*", "sequence_id", "offset")


# Parts whose tokens do not depend on their surroundings: up to a space or line end, or a word before a sign.
# (Latin letters without İ, whose lower case ends in a mark.)
PART = re.compile(r"[A-Za-zÀ-ÖØ-öø-įı-ɏ]++(?=[.,!?;:*$%&#])|[^ \n]++")


LETTERS = re.compile(r"[a-zà-öø-įı-ɏ]+")


def byte_signs() -> list[str]:
    """The sign that stands for each byte in a byte-level vocabulary: itself if it prints in Latin-1, else one from U+0100 on."""
    prints = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = iter(range(256, 512))
    return [chr(b) if b in prints else chr(next(others)) for b in range(256)]


class WordTokenizer:
    """Ids of whole texts, from a tokenizer that drops white space, ignores case and parts letters from other signs."""

    def __init__(self, definition: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        import tokenizers

        self.library = tokenizers.Tokenizer.from_str(definition)
        self.merge = self.library.model.tokenize
        self.signs = str.maketrans(dict(enumerate(byte_signs())))
        self.known = WordCache(self.learn, limit=300_000)  # the library itself takes much memory

    def learn(self, words: list[str]) -> dict[str, bytes]:
        found, others = {}, []
        for w in words:
            # Lower-case Latin letters have nothing to normalise or to part: they go straight to the merges.
            if LETTERS.fullmatch(w.lower()):
                sound = w.lower() if w.isascii() else w.lower().encode().decode("latin-1").translate(self.signs)
                found[w] = array("I", [t.id for t in self.merge(sound)]).tobytes()
            else:
                others.append(w)
        coded = self.library.encode_batch_fast(others, add_special_tokens=False)
        found.update((w, array("I", e.ids).tobytes()) for w, e in zip(others, coded))
        return found

    def encode(self, text: str) -> bytes:
        """The ids as little-endian unsigned 32-bit integers."""
        words = PART.findall(text.encode().lower().decode())  # A-Z only; other capitals follow word by word
        return b"".join(map(self.known.of(words).__getitem__, words))


@functools.lru_cache(maxsize=1)
def tokenizer(definition: str) -> WordTokenizer:
    return WordTokenizer(definition)


def token_pieces(df: DataFrame, tokenizer_file: str, capacity: int, end_id: int = 0,
                 key: str = "doc_id", text: str = "text") -> DataFrame:
    """Each text's ids, closed by ``end_id`` and cut into pieces of ``capacity`` ids; the last may be shorter.

    Columns: key, ``piece`` (from 0), ``start`` (ids before it), ``length`` and
    ``ids`` (binary, little-endian unsigned 32-bit). Null and empty texts give
    one piece that holds the end id alone.
    """
    with open(tokenizer_file, encoding="utf-8") as f:
        definition = f.read()
    end = end_id.to_bytes(4, "little")
    tokens = text_columns(df, [key], text, {"all_ids": "binary"},
                          lambda: lambda t, of=tokenizer(definition).encode: (of(t) + end,))
    total = F.floor(F.octet_length("all_ids") / 4)
    start = F.col("piece").cast("long") * capacity
    return (tokens.select(key, "all_ids", total.alias("total"),
                          F.explode(F.sequence(F.lit(0), F.floor((total - 1) / capacity).cast("int"))).alias("piece"))
            .select(key, "piece", start.alias("start"), F.least(F.lit(capacity), F.col("total") - start).alias("length"),
                    F.substring("all_ids", (start * 4 + 1).cast("int"), F.lit(capacity * 4)).alias("ids")))


def sequences(packed: DataFrame) -> DataFrame:
    """The training sequences themselves: ``sequence_id``, its ``ids`` (binary) and the ``pieces`` that they come from.

    ``pieces`` holds the other columns of ``packed`` in order of offset, so a
    reader can tell the documents of a sequence apart.
    """
    about = [c for c in packed.columns if c not in ("sequence_id", "offset", "ids")]
    parts = packed.groupBy("sequence_id").agg(F.sort_array(F.collect_list(F.struct("offset", *about, "ids"))).alias("parts"))
    return parts.select(
        "sequence_id", F.aggregate("parts", F.lit(b""), lambda a, x: F.concat(a, x["ids"])).alias("ids"),
        F.transform("parts", lambda x: F.struct(x["offset"].alias("offset"), *[x[c].alias(c) for c in about])).alias("pieces"))


def document_pieces(docs: DataFrame, tokenizer_file: str | None, capacity: int) -> DataFrame:
    return token_pieces(docs, tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), capacity)


def pack_texts(docs: DataFrame, tokenizer_file: str | None = None, capacity: int = 2048) -> DataFrame:
    """Every piece of every document with its ids and its place in a training sequence."""
    return pack(document_pieces(docs, tokenizer_file, capacity), capacity)


def packed_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Where each piece of all documents lies in sequences of 2048 tokens, with a checksum in place of its ids."""
    pieces = document_pieces(spark.read.parquet(f"{tables}/documents.parquet"), None, 2048)
    return pack(pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32")), 2048)
