"""Document quality scores learnt from labelled examples.

Words get vectors by random indexing: every word owns a sparse random index
vector, and a word's vector adds up the index vectors of its neighbours in all
documents. Words share a table of fixed size by their hash, so that common and
rare words alike have a vector, whatever the corpus. A document is the mean and
the spread of its word vectors with the shares of its kinds of words, and a
two-layer network turns that into a probability, whose temperature is set on
examples that the network did not train on.
"""

from __future__ import annotations

import re
import zlib
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from velocast.llm.columns import text_columns

TOKEN = re.compile(r"[^\W\d_]+|\d+|[^\w\s]+|_+|\n")
MAX_EXAMPLES = 6000  # labelled documents that a model is fitted on, at most
ROWS, SIZE, MARKS = 1 << 16, 64, 8  # rows and length of the vectors; signs in an index vector
PARTS = 128  # pieces in which the table of sums is shuffled
KINDS = 8  # other, title, upper, digits, signs, repeated; two are free


class Codes(dict):
    """Token to ``row * KINDS + kind``. Emptied when full, which changes no result."""

    def __missing__(self, token: str) -> int:
        if len(self) >= 400_000:
            self.clear()
        if token.isalpha():
            kind = 2 if token.isupper() and len(token) > 1 else int(token[0].isupper())
        else:
            kind = 3 if token.isdecimal() else 4
        code = zlib.crc32(token.encode()) % ROWS * KINDS + kind
        if len(token) <= 48:
            self[token] = code
        return code


CODES = Codes()


def encode(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Row and kind of every word, number, sign and line end; one that equals the one before becomes a mark."""
    tokens = TOKEN.findall(text)
    codes = np.fromiter(map(CODES.__getitem__, tokens), dtype=np.int64, count=len(tokens))
    rows, kinds = codes // KINDS, codes % KINDS
    again = np.flatnonzero(codes[1:] == codes[:-1]) + 1
    rows[again], kinds[again] = 0, 5
    return rows, kinds


def index_vectors() -> tuple[np.ndarray, np.ndarray]:
    """Places and signs of every row's index vector, the same in every run."""
    rng = np.random.default_rng(5)
    return rng.integers(0, SIZE, (ROWS, MARKS)), rng.choice([-1, 1], (ROWS, MARKS))


def neighbour_sums(df: DataFrame, text: str, window: int = 2) -> np.ndarray:
    """Per row of the table the sum of the index vectors of all words up to ``window`` places away, over all texts.

    A task adds up its own texts and passes on its sums in ``PARTS`` compressed parts; the tasks behind
    the shuffle add parts up as they arrive. However many texts there are, each task holds one table.
    """
    def of_texts(batches):
        places, signs = index_vectors()
        sums = np.zeros(ROWS * SIZE, dtype=np.int64)
        for batch in batches:
            for value in batch.column(0):
                words, _ = encode(value.as_py())
                for start in range(0, len(words), 50_000):
                    for step in range(1, window + 1):
                        later = words[start + step:start + step + 50_000]
                        early = words[start:start + len(later)]
                        for one, other in ((early, later), (later, early)):
                            np.add.at(sums, (one[:, None] * SIZE + places[other]).ravel(), signs[other].ravel())
        for part, own in enumerate(sums.reshape(PARTS, -1)):
            if own.any():
                most = np.abs(own).max()
                small = own.astype(next((t for t in (np.int8, np.int16, np.int32) if most <= np.iinfo(t).max), np.int64))
                yield pa.RecordBatch.from_pydict({"part": pa.array([part], pa.int32()), "width": pa.array([small.itemsize], pa.int32()),
                                                  "sums": [pa.compress(small.tobytes(), "zstd", asbytes=True)]})

    def of_parts(batches):
        total: dict[int, np.ndarray] = {}
        for batch in batches:
            for part, width, packed in zip(*(c.to_pylist() for c in batch.columns)):
                own = np.frombuffer(pa.decompress(packed, ROWS * SIZE // PARTS * width, "zstd", asbytes=True), dtype=f"i{width}")
                total[part] = total.get(part, 0) + own.astype(np.int64)
        for part, sums in total.items():
            yield pa.RecordBatch.from_pydict({"part": pa.array([part], pa.int32()), "sums": [sums.tobytes()]})

    parts = df.select(F.col(text)).where(F.col(text).isNotNull()).mapInArrow(of_texts, "part int, width int, sums binary")
    out = np.zeros((PARTS, ROWS * SIZE // PARTS), dtype=np.int64)
    for r in parts.repartition("part").mapInArrow(of_parts, "part int, sums binary").collect():
        out[r["part"]] = np.frombuffer(r["sums"], dtype=np.int64)
    return out.reshape(ROWS, SIZE)


def word_vectors(df: DataFrame, text: str = "text") -> np.ndarray:
    """One vector per row of the table: the row's own index vector plus that of its surroundings, both of length 1."""
    context = neighbour_sums(df, text).astype(np.float32)
    own = np.zeros_like(context)
    places, signs = index_vectors()
    np.add.at(own, (np.arange(ROWS)[:, None], places), signs)
    return sum(x / np.maximum(np.linalg.norm(x, axis=1, keepdims=True), 1e-6) for x in (own, context))


@dataclass
class QualityModel:
    """A fitted scorer; ``prior`` alone answers when the examples hold only one class."""

    prior: float = 0.5
    vectors: np.ndarray | None = None
    layers: tuple = ()
    temperature: float = 1.0

    def pool(self, text: str) -> np.ndarray:
        words, kinds = encode(text)
        if not len(words):
            return np.zeros(2 * SIZE + KINDS + 1, dtype=np.float32)
        # Counting first keeps the memory per text bounded by the table, however long the text.
        found, counts = (words, np.ones(len(words))) if len(words) < 5000 else np.unique(words, return_counts=True)
        rows, share = self.vectors[found], (counts / counts.sum()).astype(np.float32)
        mean = share @ rows
        spread = np.sqrt(np.maximum(share @ (rows * rows) - mean * mean, 0))
        return np.concatenate([mean, spread, np.bincount(kinds, minlength=KINDS) / len(kinds), [np.log1p(len(words)) / 10]])

    def logits(self, x: np.ndarray) -> np.ndarray:
        centre, spread, w1, b1, w2, b2 = self.layers
        return np.tanh((x - centre) / spread @ w1 + b1) @ w2 + b2

    def score(self, text: str) -> tuple[float]:
        if self.vectors is None:
            return (self.prior,)
        z = float(self.logits(self.pool(text))) / self.temperature
        return (float(1 / (1 + np.exp(-np.clip(z, -30, 30)))),)


def train_network(x: np.ndarray, y: np.ndarray, hidden: int = 24, rounds: int = 600, decay: float = 1e-3) -> tuple:
    """Two layers fitted with Adam on the mean log loss."""
    rng = np.random.default_rng(7)
    centre, spread = x.mean(0), x.std(0) + 1e-3
    z = (x - centre) / spread
    p = [rng.normal(0, x.shape[1] ** -0.5, (x.shape[1], hidden)), np.zeros(hidden), rng.normal(0, hidden ** -0.5, hidden), 0.0]
    first, second = [0.0] * 4, [0.0] * 4
    for step in range(1, rounds + 1):
        h = np.tanh(z @ p[0] + p[1])
        error = (1 / (1 + np.exp(-np.clip(h @ p[2] + p[3], -30, 30))) - y) / len(y)
        back = np.outer(error, p[2]) * (1 - h * h)
        for i, g in enumerate((z.T @ back + decay * p[0], back.sum(0), h.T @ error + decay * p[2], error.sum())):
            first[i] = 0.9 * first[i] + 0.1 * g
            second[i] = 0.999 * second[i] + 0.001 * g * g
            p[i] = p[i] - 0.01 * first[i] / (1 - 0.9 ** step) / (np.sqrt(second[i] / (1 - 0.999 ** step)) + 1e-8)
    return centre, spread, *p


def fit(docs: DataFrame, texts: list[str], labels: list[int], text: str = "text") -> QualityModel:
    """A model of the given examples, in the given order, over the word vectors of ``docs``.

    A fifth of the examples only sets the temperature.
    """
    y = np.array(labels, dtype=float)
    prior = float((y.sum() + 1) / (len(y) + 2))
    held = np.arange(len(y)) % 5 == 4
    if min((y[~held] == v).sum() for v in (0, 1)) < 2:
        return QualityModel(prior)
    model = QualityModel(prior, word_vectors(docs, text))
    x = np.stack([model.pool(t) for t in texts])
    model.layers = train_network(x[~held], y[~held])
    z = model.logits(x[held])
    loss = lambda t: np.logaddexp(0, np.where(y[held] > 0, -z, z) / t).mean()
    model.temperature = float(min(np.geomspace(0.5, 20, 60), key=loss))
    return model


def add_scores(df: DataFrame, model: QualityModel, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Each row's key and ``score``, the probability of label 1. Null texts count as empty; repeats stay."""
    return text_columns(df, [key], text, {"score": "double"}, lambda: model.score)


def keep_good(df: DataFrame, model: QualityModel, least: float, text: str = "text") -> DataFrame:
    """Rows of ``df`` whose text scores ``least`` or more, with all their columns, in one pass."""
    def run(batches):
        for batch in batches:
            at = batch.schema.get_field_index(text)
            yield batch.filter(pa.array([model.score(x.as_py() or "")[0] >= least for x in batch.column(at)], pa.bool_()))

    return df.mapInArrow(run, df.schema)


def held_out(key: str = "doc_id"):
    """True for the fifth of all documents that no model learns from."""
    return F.crc32(F.col(key).cast("string").cast("binary")) % 5 == 0


def document_model(docs: DataFrame, labels: DataFrame, most: int = MAX_EXAMPLES) -> QualityModel:
    """A model of at most ``most`` labelled documents outside the held-out fifth, the first by a hash of their id.

    Word vectors come from all of ``docs``. Labels other than 0 and 1 are left out; a null text counts as empty.
    """
    known = labels.where(~held_out() & F.col("quality").isin(0, 1)).select("doc_id", F.col("quality").cast("int").alias("y"))
    # Labels are many, examples few: choose before fetching any text.
    order = [F.xxhash64("doc_id"), "doc_id", "y"]
    chosen = known.orderBy(*order).limit(most)
    examples = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("t")).join(F.broadcast(chosen), "doc_id")
    rows = examples.orderBy(*order, "t").limit(most).select("t", "y").collect()
    return fit(docs, [r["t"] for r in rows], [r["y"] for r in rows])


def scored_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Quality score of every document, and whether it was held out from learning."""
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    scores = add_scores(docs, document_model(docs, spark.read.parquet(f"{tables}/labels.parquet")))
    return scores.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))
