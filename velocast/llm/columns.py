"""Arrow-batched columns computed from one text column."""

from __future__ import annotations

from collections.abc import Callable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

ARROW = {"boolean": pa.bool_(), "int": pa.int32(), "bigint": pa.int64(), "double": pa.float64(),
         "string": pa.string(), "binary": pa.binary(), "array<int>": pa.list_(pa.int32()),
         "array<bigint>": pa.list_(pa.int64())}

ROWS = 1000  # rows whose results are held at a time


def text_columns(df: DataFrame, keys: Sequence[str], text: str, fields: dict[str, str],
                 start: Callable[[], Callable[[str], Sequence]]) -> DataFrame:
    """``keys`` of every row, with ``fields`` (name to SQL type) computed from its whole text.

    ``start`` runs once per task and returns a function from one text to one
    value per field. A null text counts as empty. Other columns of ``df`` are
    not read.
    """
    wanted = df.select(*[F.col(f"`{k}`") for k in keys], F.col(f"`{text}`").cast("string").alias("__text"))
    added = T._parse_datatype_string(", ".join(f"`{n}` {t}" for n, t in fields.items()))
    schema = T.StructType(wanted.schema.fields[:-1] + added.fields)
    types = [ARROW[t] for t in fields.values()]

    def run(batches):
        of_text = start()
        for batch in (whole.slice(i, ROWS) for whole in batches for i in range(0, whole.num_rows, ROWS)):
            rows = [of_text(x.as_py() or "") for x in batch.column(len(keys))]
            made = [pa.array(list(c), t) for c, t in zip(zip(*rows), types)]
            yield pa.RecordBatch.from_arrays(batch.columns[:len(keys)] + made, names=[*keys, *fields])

    return wanted.mapInArrow(run, schema)


class WordCache:
    """Results by word. Emptied when full, so it saves time but never changes a result."""

    def __init__(self, learn: Callable[[list[str]], dict], limit: int = 900_000, longest: int = 48):
        self.learn, self.limit, self.longest, self.known = learn, limit, longest, {}

    def of(self, words: list[str]) -> dict:
        """A mapping that holds a result for each of ``words``; new words are learnt in one call."""
        if len(self.known) > self.limit:
            self.known = {}
        new = list(set(words).difference(self.known))
        if not new:
            return self.known
        found = self.learn(new)
        if all(len(w) <= self.longest for w in new):
            self.known.update(found)
            return self.known
        # Long words are rarely seen again: they are not kept.
        here = {w: self.known[w] for w in set(words).difference(new)} | found
        self.known.update((w, x) for w, x in found.items() if len(w) <= self.longest)
        return here
