"""URL filtering against block and allow lists that change over time.

Lists arrive as dated additions and removals. They become validity intervals,
and an as-of join judges every capture by the entries that were active when it
was fetched, not by today's lists.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def url_keys(url: Column) -> Column:
    """All entries that could cover a URL: (kind, value, length), for its host, every parent domain and every path folder."""
    rest = F.regexp_replace(F.lower(F.trim(url)), r"^[a-z][a-z0-9+.-]*://(?:[^/?#@]*@)?", "")
    host = F.regexp_replace(F.regexp_extract(rest, r"^([^/?#:]*)", 1), r"\.+$", "")
    labels = F.split(host, r"\.")
    domains = F.transform(F.sequence(F.lit(1), F.size(labels)), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    folders = F.filter(F.split(F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1), "/"), lambda p: p != "")
    prefixes = F.when(F.size(folders) > 0, F.transform(
        F.sequence(F.lit(1), F.size(folders)), lambda i: F.concat_ws("/", host, F.slice(folders, F.lit(1), i)))).otherwise(F.array().cast("array<string>"))
    key = lambda kind: lambda v: F.struct(F.lit(kind).alias("kind"), v.alias("value"))
    return F.array_distinct(F.concat(F.transform(domains, key("domain")), F.transform(prefixes, key("prefix"))))


def validity_intervals(entries: DataFrame) -> DataFrame:
    """Intervals [``since``, ``until``) in which an entry is active, from dated ``add`` and ``remove`` changes.

    On one day a removal wins over an addition. Repeated changes have no further effect, and an
    entry that is never removed stays active (null ``until``). Entries without a date, kind or value are void.
    """
    rule = ["list", "kind", "value", "action"]
    dated = (entries.dropna(subset=["kind", "value", "since"])
             .select("list", "kind", F.lower(F.trim("value")).alias("value"), "action", F.col("since").cast("timestamp").alias("since"),
                     (F.col("change") == "add").alias("on"))
             .groupBy(*rule, "since").agg(F.min("on").alias("on")))
    order = Window.partitionBy(*rule).orderBy("since")
    turns = dated.withColumn("was", F.lag("on").over(order)).where("on is distinct from coalesce(was, false)")
    return turns.withColumn("until", F.lead("since").over(order)).where("on").drop("on", "was")


def filter_captures(captures: DataFrame, entries: DataFrame, key: str = "page_id", url: str = "url", fetched: str = "fetched") -> DataFrame:
    """Each capture's key with ``blocked`` and the ``list``, ``kind`` and ``value`` of the entry that decided.

    The most specific entry decides: a URL prefix before a domain, a longer value before a shorter
    one, ``allow`` before ``block``. Without an active entry, or with a null URL or fetch time, a
    capture is not blocked. ``entries`` has ``list``, ``kind`` (domain or prefix), ``value``,
    ``action`` (block or allow), ``change`` (add or remove) and ``since``. ``key`` must be unique.
    """
    seen = captures.select(F.col(key).alias("key"), F.col(fetched).cast("timestamp").alias("at"), F.explode_outer(url_keys(F.col(url))).alias("k"))
    active = validity_intervals(entries).alias("e")
    # A host may be very common. Entries are unique per rule and time, so a split of its captures
    # over several tasks (adaptive skew handling) needs only copies of a few entries.
    held = (F.col("k.kind") == F.col("e.kind")) & (F.col("k.value") == F.col("e.value")) & (F.col("at") >= F.col("since")) & (
        F.col("until").isNull() | (F.col("at") < F.col("until")))
    rank = F.struct((F.col("e.kind") == "prefix").alias("prefix"), F.length("e.value").alias("size"), (F.col("action") == "allow").alias("allow"),
                    F.col("e.list"), F.col("e.kind"), F.col("e.value"))
    best = seen.join(active, held, "left").groupBy(F.col("key").alias(key)).agg(F.max(F.when(F.col("since").isNotNull(), rank)).alias("best"))
    return best.select(key, F.coalesce(~F.col("best.allow"), F.lit(False)).alias("blocked"), "best.list", "best.kind", "best.value")
