"""SentencePiece encoding and decoding for merge-type (BPE) vocabularies.

A text is cut into chunks that no vocabulary piece can span (spaces, then the
characters up to the next space). Within a chunk an agenda, ordered by score
and then by position, holds the adjacent symbol pairs that form a piece; the
best pair is merged and its new neighbours are proposed, until none is left.
Each chunk that a task has not seen before is checked against the
sentencepiece library, one call per text, and a difference stops the job.
"""

from __future__ import annotations

import functools
import heapq
import os
import re
from array import array

import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from velocast.llm.columns import WordCache, text_columns

SPACE = "▁"  # stands for a space inside pieces
BREAK = "\n"  # merges with nothing, so a chunk after it is encoded as inside a text
LETTER = r"[^\W\d_²³¹]"


def chunk_pattern(pieces: list[str]) -> re.Pattern:
    """Splits a text only where no piece can lie across: before spaces, around line
    ends, and between a letter and a sign that follows a letter in no piece."""
    whole = BREAK.join(pieces)
    signs = "".join(c for c in ".,!?;:*$%&#|" if not re.search(LETTER + re.escape(c), whole))
    stop = re.escape(signs + BREAK + SPACE)
    return re.compile(f"{SPACE}*+{LETTER}++(?=[{stop}]|$)|{SPACE}*+[^{SPACE}{BREAK}]++|{SPACE}+|{BREAK}")


class MergeVocabulary:
    """Encoder and decoder over the pieces of one model file's content."""

    def __init__(self, model: bytes):
        self.library = sentencepiece.SentencePieceProcessor(model_proto=model)
        p = self.library
        self.pieces = [p.id_to_piece(i) for i in range(p.get_piece_size())]
        self.bytes = {i: int(self.pieces[i][3:5], 16) for i in range(len(self.pieces)) if p.is_byte(i)}
        self.byte_ids = {b: i for i, b in self.bytes.items()}
        special = {i for i in range(len(self.pieces)) if p.is_byte(i) or p.is_control(i) or p.is_unknown(i)}
        self.ids = {t: i for i, t in enumerate(self.pieces) if i not in special}
        self.cost = {t: -p.get_score(i) for t, i in self.ids.items() if len(t) > 1}
        if any(SPACE in t.lstrip(SPACE) or BREAK in t for t in self.ids):
            raise ValueError("the vocabulary has pieces that span words or lines")
        if p.normalize("ﬁ  a ") != f"{SPACE}ﬁ{SPACE}{SPACE}a{SPACE}":
            raise ValueError("only models that keep the text as it is are supported")
        self.split = chunk_pattern(list(self.ids)).findall
        self.known = WordCache(self.learn)
        self.lossy: dict[str, str] = {}
        self.head = len(p.encode(BREAK))
        self.unknown = p.unk_id()

    def merge(self, chunk: str) -> list[str]:
        """The chunk's symbols after all merges."""
        symbols, last = list(chunk), len(chunk) - 1
        before, after = list(range(-1, last)), list(range(1, last + 2))
        cost = self.cost.get
        agenda = [(c, i, i + 1, pair) for i, pair in enumerate(map(str.__add__, chunk, chunk[1:]))
                  if (c := cost(pair)) is not None]
        heapq.heapify(agenda)
        while agenda:
            _, i, j, pair = heapq.heappop(agenda)
            if after[i] != j or symbols[i] + symbols[j] != pair:
                continue  # one of the two has been merged since
            symbols[i], symbols[j] = pair, ""
            after[i] = k = after[j]
            if k <= last:
                before[k] = i
                if (c := cost(longer := pair + symbols[k])) is not None:
                    heapq.heappush(agenda, (c, i, k, longer))
            if (h := before[i]) >= 0 and (c := cost(longer := symbols[h] + pair)) is not None:
                heapq.heappush(agenda, (c, h, i, longer))
        return [s for s in symbols if s]

    def encode_chunk(self, chunk: str) -> list[int]:
        out: list[int] = []
        for symbol in self.merge(chunk):
            if symbol in self.ids:
                out.append(self.ids[symbol])
            elif self.byte_ids:
                out += [self.byte_ids[b] for b in symbol.encode()]
            else:
                out.append(self.unknown)
        return out

    def decode_chunk(self, ids: list[int]) -> str:
        """Text of the ids with its leading spaces; runs of byte pieces are read as UTF-8."""
        out, run = [], bytearray()
        for i in [*ids, None]:
            if i in self.bytes:
                run.append(self.bytes[i])
                continue
            if run:
                out.append(run.decode(errors="replace"))
                run.clear()
            if i is not None:
                out.append(" ⁇ " if i == self.unknown else self.pieces[i].replace(SPACE, " "))
        return "".join(out)

    def learn(self, chunks: list[str]) -> dict[str, bytes]:
        """Ids of new chunks, each compared with what the library makes of it after a line end."""
        found = {}
        texts = [BREAK + c.replace(SPACE, " ") for c in chunks]
        for chunk, text, expected in zip(chunks, texts, self.library.encode(texts, num_threads=1)):
            ids = self.encode_chunk(chunk)
            if ids != expected[self.head:]:
                raise ValueError(f"the library encodes {text!r} as {expected}, not {ids}")
            if (back := self.decode_chunk(ids)) != text[1:]:
                self.lossy[chunk] = back
            found[chunk] = array("i", ids).tobytes()
        return found

    def encode(self, text: str) -> tuple[array, str]:
        """All ids of the text, and the text that they decode to."""
        ids = array("i")
        if not text:
            return ids, ""
        chunks = self.split(SPACE + text.replace(" ", SPACE))
        ids.frombytes(b"".join(map(self.known.of(chunks).__getitem__, chunks)))
        decoded = "".join(self.lossy.get(c, c) for c in chunks) if self.lossy else "".join(chunks)
        return ids, decoded.replace(SPACE, " ")[1:]


@functools.lru_cache(maxsize=1)
def vocabulary(model: bytes) -> MergeVocabulary:
    return MergeVocabulary(model)


def encode_decode(df: DataFrame, model_file: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Each row's key, ``ids`` (array of int, no begin or end ids) and ``decoded`` text.

    Null and empty texts give no ids and an empty decoded text. Repeated rows
    stay repeated; other columns are not carried.
    """
    with open(model_file, "rb") as f:
        model = f.read()
    return text_columns(df, [key], text, {"ids": "array<int>", "decoded": "string"},
                        lambda: vocabulary(model).encode)


def encoded_documents(spark: SparkSession, tables: str, model_file: str | None = None) -> DataFrame:
    """Per document: number of ids, digest of the ids and digest of the decoded text."""
    model_file = model_file or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    coded = encode_decode(spark.read.parquet(f"{tables}/documents.parquet"), model_file)
    return coded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
                        F.sha2("decoded", 256).alias("decoded_sha256"))
