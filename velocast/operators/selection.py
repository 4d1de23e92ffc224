"""Rows by rank without sorting the table.

Rows are counted per bucket of the leading order column (an hour, a range of
hashes). The counts say which bucket holds a wanted rank, and only that
bucket's rows are ranked.
"""

from __future__ import annotations

import functools
import operator
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def nth_rows(df: DataFrame, order: Sequence[str], bucket: Column, wanted: Sequence[tuple[int, int]], group: Column | None = None) -> list[Column]:
    """For each (group, n) the order values, as a struct literal, of the ``n``-th row (from 1) of that group by ``order``.

    ``bucket`` must rise with the first column of ``order`` and take a bounded number of values, as
    one count per group and bucket reaches the driver. Nulls come first. A rank beyond the group's
    rows gives its last row, and a rank below 1 or an empty group a null.
    """
    grouped = df.withColumns({"_group": F.lit(0) if group is None else group, "_bucket": bucket})
    counts: dict = {}
    for r in grouped.groupBy("_group", "_bucket").count().collect():
        counts.setdefault(r["_group"], []).append((r["_bucket"], r["count"]))
    places = []
    for g, n in wanted:
        left, place = n, None
        for value, count in sorted(counts.get(g, []), key=lambda b: (b[0] is not None, b[0])) if n > 0 else ():
            place = (g, value, min(left, count))
            if left <= count:
                break
            left -= count
        places.append(place)
    asked = {(g, b) for g, b, _ in filter(None, places)}
    if not asked:
        return [F.lit(None)] * len(places)
    types = {f.name: f.dataType for f in grouped.schema.fields}
    is_at = lambda g, b: (F.col("_group") == g) & F.col("_bucket").eqNullSafe(F.lit(b).cast(types["_bucket"]))
    some = grouped.where(functools.reduce(operator.or_, [is_at(*a) for a in asked]))
    ranked = some.withColumn("_rank", F.row_number().over(Window.partitionBy("_group", "_bucket").orderBy(*order)))
    found = ranked.where(functools.reduce(operator.or_, [is_at(g, b) & (F.col("_rank") == n) for g, b, n in filter(None, places)]))
    values = {(r["_group"], r["_bucket"], r["_rank"]): r for r in found.select("_group", "_bucket", "_rank", *order).collect()}
    literal = lambda r: F.struct(*[F.lit(r[c]).cast(types[c]).alias(c) for c in order])
    return [F.lit(None) if p is None else literal(values[p]) for p in places]


def up_to(order: Sequence[str], last: Column) -> Column:
    """Whether a row comes no later than ``last`` (from :func:`nth_rows`); false where that is null."""
    return F.coalesce(F.struct(*order) <= last, F.lit(False))
