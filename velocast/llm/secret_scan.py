"""Secrets in texts: known formats, and strings too random to be ordinary text.

Known formats are keyword assignments, access-key ids and long hexadecimal
strings. Beside them every long unbroken string gets an encoding (decimal,
hexadecimal, base32, base62 or base64) and three tests against what ordinary
text looks like: chi-squared uniformity of its alphabet, runs of character
classes, and serial correlation of neighbouring characters. Each gives the
probability that ordinary text looks as random; the three are combined, and a
Benjamini-Hochberg cut per length class controls the share of false finds over
the whole corpus. Short strings carry little evidence, so they need to share a
class with many clear finds to pass.
"""

from __future__ import annotations

import functools
import math
import re

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from velocast.llm.columns import text_columns
from velocast.session import materialize

KINDS = ("assign", "access", "hex", "random")
ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                    re.IGNORECASE | re.ASCII)
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"(?<![0-9a-f])[0-9a-f]{32,}")
CANDIDATE = re.compile(r"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_=-]{16,}")
ENCODINGS = (
    ("decimal", re.compile(r"[0-9]+"), 10),
    ("hex", re.compile(r"[0-9a-f]+|[0-9A-F]+"), 16),
    ("base32", re.compile(r"[A-Z2-7]+=*"), 32),
    ("base62", re.compile(r"[A-Za-z0-9]+"), 62),
    ("base64", re.compile(r"[A-Za-z0-9+/_=-]+"), 64),
)
JOINT, CAPITAL = re.compile(r"[-_/+=]+"), re.compile(r"[A-Z](?=[a-z]{2})")
# Ordinary strings: the share of equal pairs among their characters, and the share of neighbours that
# change class (upper case, lower case, digit).
TEXT_REPEATS, TEXT_CHANGES = 0.068, 0.12
STEPS = 40  # p-values are counted in steps of half a power of ten


def upper_tail(z: float) -> float:
    return 0.5 * math.erfc(z / math.sqrt(2))


@functools.lru_cache(maxsize=100_000)
def ordinary_probability(text: str) -> tuple[str, float]:
    """The inferred encoding, and how likely ordinary text is to look as random as ``text``."""
    name, _, size = next(e for e in ENCODINGS if e[1].fullmatch(text))
    # Ordinary text joins words by signs and starts them with capitals; neither counts as disorder.
    core = CAPITAL.sub(lambda m: m.group().lower(), JOINT.sub("", text))
    n = len(core)
    if n < 12:
        return name, 1.0
    codes = np.frombuffer(core.encode("ascii"), dtype=np.uint8).astype(float)
    counts = np.unique(codes, return_counts=True)[1]
    # Chi-squared against a uniform alphabet is size * sum(counts^2) / n - n, so it rises with the share
    # of equal pairs. Ordinary text has many; the p-value is the lower tail below its usual share.
    pairs = n * (n - 1)
    usual = max(TEXT_REPEATS, 1.6 / size)
    repeats = float((counts * (counts - 1)).sum()) / pairs
    chi = upper_tail((usual - repeats) / math.sqrt(2 * usual / pairs + 0.012 / n))
    kind = np.select([codes >= 97, codes >= 65], [0, 1], 2)
    changes = int((kind[1:] != kind[:-1]).sum())
    mean, spread = TEXT_CHANGES * (n - 1), math.sqrt(TEXT_CHANGES * (1 - TEXT_CHANGES) * (n - 1))
    runs = upper_tail((changes - 0.5 - mean) / spread)
    # Words keep to one kind of character, so neighbours correlate; independent characters do not.
    off = codes - codes.mean()
    serial = float((off[1:] * off[:-1]).sum() / max((off ** 2).sum(), 1e-9))
    correlated = upper_tail((0.5 - abs(serial)) * math.sqrt(n) / 1.5)
    # Fisher's method: chi-squared with six degrees of freedom.
    half = -sum(math.log(max(p, 1e-12)) for p in (chi, runs, correlated))
    return name, max(math.exp(-half) * (1 + half + half * half / 2), 1e-20)


def base_spans(text: str) -> list[tuple[int, int, int]]:
    """(start, kind, end) of the known formats, leftmost and non-overlapping per kind, by start and kind."""
    found = [(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if m.end(2) - m.start(2) >= 8]
    found += [(m.start(), 1, m.end()) for m in ACCESS.finditer(text) if m.end() - m.start() >= 16]
    found += [(m.start(), 2, m.end()) for m in HEX.finditer(text)]
    return sorted(found)


def scan(text: str) -> tuple[list[int], list[int], list[int], list[int]]:
    """Kind, start, end and p-value step of every span; known formats have step -1."""
    spans = [(start, kind, end, -1) for start, kind, end in base_spans(text)]
    taken = [(s, e) for s, _, e, _ in spans]
    for m in CANDIDATE.finditer(text):
        if not any(s < m.end() and m.start() < e for s, e in taken):
            p = ordinary_probability(m.group())[1]
            spans.append((m.start(), 3, m.end(), min(STEPS, int(-2 * math.log10(p)))))
    spans.sort()
    return tuple([s[i] for s in spans] for i in (1, 0, 2, 3))


def length_class(start: Column | str, end: Column | str) -> Column:
    """Doubling classes: 16-31 characters, 32-63 and so on."""
    return F.floor(F.log2((end - start).cast("double"))).cast("int")


def cuts(strings: DataFrame, share: float) -> DataFrame:
    """Per length class, the least p-value step at which Benjamini-Hochberg keeps false finds under ``share``.

    Reads counts by class and step only: a few hundred rows at any corpus size.
    """
    counts = strings.groupBy(length_class(F.col("start"), F.col("end")).alias("size"), "step").count()
    by_class = Window.partitionBy("size")
    down = by_class.orderBy(F.desc("step"))
    kept = (counts.withColumn("found", F.sum("count").over(down)).withColumn("all", F.sum("count").over(by_class))
            .where(F.pow(F.lit(10.0), -F.col("step") / 2) * F.col("all") <= share * F.col("found")))
    return kept.groupBy("size").agg(F.min("step").alias("cut"))


def find_secrets(df: DataFrame, key: str = "doc_id", text: str = "text", false_share: float = 0.001) -> DataFrame:
    """Each row's key and ``secrets``: array of (start, kind, end) by start, in code points, end exclusive.

    ``kind`` indexes :data:`KINDS`. Null and empty texts have an empty array.
    Repeated rows stay repeated; other columns are not carried.
    """
    found = materialize(text_columns(df, [key], text, {"kinds": "array<int>", "starts": "array<int>",
                                                       "ends": "array<int>", "steps": "array<int>"}, lambda: scan))
    strings = (found.select(F.explode(F.arrays_zip("starts", "ends", "steps")).alias("s"))
               .select(F.col("s.starts").alias("start"), F.col("s.ends").alias("end"), F.col("s.steps").alias("step"))
               .where("step >= 0"))
    # One cut per length class: at most 32 rows.
    cut = {r["size"]: r["cut"] for r in cuts(strings, false_share).collect()}
    least = F.create_map(*[F.lit(x) for pair in cut.items() for x in pair]) if cut else F.lit(None).cast("map<int,int>")
    spans = F.arrays_zip(F.col("starts").alias("start"), F.col("kinds").alias("kind"),
                         F.col("ends").alias("end"), F.col("steps").alias("step"))
    kept = F.filter(spans, lambda s: (s["step"] < 0) | F.coalesce(
        s["step"] >= F.try_element_at(least, length_class(s["start"], s["end"])), F.lit(False)))
    return found.select(key, F.transform(kept, lambda s: F.struct(s["start"], s["kind"], s["end"])).alias("secrets"))


def written(spans: Column) -> Column:
    """``kind:start:end`` of each span, joined by commas."""
    names = F.array(*[F.lit(k) for k in KINDS])
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", F.get(names, s["kind"]), s["start"].cast("string"), s["end"].cast("string"))), ",")


def secrets_in_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Per document: finds of each known format, their digest, and all spans as text."""
    found = find_secrets(spark.read.parquet(f"{tables}/documents.parquet"))
    count = lambda k: F.size(F.filter("secrets", lambda s: s["kind"] == k)).cast("long").alias(f"n_{KINDS[k]}")
    base = F.filter("secrets", lambda s: s["kind"] < 3)
    return found.select("doc_id", *[count(k) for k in range(4)], F.sha2(written(base), 256).alias("base_sha256"),
                        written(F.col("secrets")).alias("spans"))


def redact(df: DataFrame, text: str = "text", mark: str = "[secret]") -> DataFrame:
    """``df`` with every secret span of ``text`` replaced by ``mark``.

    Rows, columns and texts without a secret stay as they are, null texts included. Secrets are
    looked up by the text itself, so rows need no key.
    """
    same = lambda: F.struct(F.xxhash64(F.col(f"`{text}`")).alias("a"), F.xxhash64(F.lit(1), F.col(f"`{text}`")).alias("b"))
    texts = df.select(same().alias("__key"), F.col(f"`{text}`").alias("__whole"))
    found = find_secrets(texts, "__key", "__whole").where(F.size("secrets") > 0).distinct().toDF("__key", "__secrets")
    # Overlapping spans are cut out once: each removes only what lies behind the furthest end so far.
    start = F.struct(F.lit("").alias("out"), F.lit(0).alias("at"))
    whole = F.col(f"`{text}`")

    def cut(done, s):
        gap = F.substring(whole, done["at"] + 1, F.greatest(s["start"] - done["at"], F.lit(0)))
        fresh = F.when(s["start"] >= done["at"], F.concat(gap, F.lit(mark))).otherwise(F.lit(""))
        return F.struct(F.concat(done["out"], fresh).alias("out"), F.greatest(done["at"], s["end"]).alias("at"))

    clean = F.aggregate("__secrets", start, cut, lambda d: F.concat(d["out"], F.substring(whole, d["at"] + 1, F.length(whole))))
    joined = df.join(found, same() == F.col("__key"), "left")
    return joined.select(*[F.when(F.col("__secrets").isNotNull(), clean).otherwise(whole).alias(text) if c == text
                           else F.col(f"`{c}`") for c in df.columns])
