"""Joins that align series of different grain.

* equi-joins on the hour (inner / left),
* a day-grain left join (each hourly row gets its calendar day's values),
* a backward as-of join without a single-task window.

Join strategy is left to Spark: small dimension sides (weather reports, daily
series, calendars) are broadcast by the planner or by adaptive execution
after it has measured them; large sides shuffle on the join keys.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


# Most rows a join side may hold to be broadcast to every task after measuring it.
BROADCAST_MAX_ROWS = 1_000_000


def broadcast_if_small(side: DataFrame, rows: int | None = None, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """``side`` marked for broadcast when it holds at most ``max_rows`` rows.

    For sides whose size grows with the data (categories, names): the row
    count (given, or measured with one aggregate) decides; above the limit the
    side is returned unmarked and the join shuffles on its keys.
    """
    n = side.count() if rows is None else rows
    return F.broadcast(side) if n <= max_rows else side


def join_on_time(
    left: DataFrame,
    right: DataFrame,
    left_time: str = "date",
    right_time: str = "date",
    how: str = "inner",
    keys: Sequence[str] = (),
) -> DataFrame:
    """Equi-join on equal timestamps (and keys). SQL semantics: null keys never match."""
    r = right.withColumnRenamed(right_time, "_rtime")
    cond = [left[left_time] == r["_rtime"]] + [left[k] == r[k] for k in keys]
    out = left.join(r, cond, how).drop("_rtime")
    for k in keys:
        out = out.drop(r[k])
    return out


def join_by_day(
    left: DataFrame,
    daily: DataFrame,
    left_time: str = "date",
    day_col: str = "day",
    how: str = "left",
) -> DataFrame:
    """Give each row the values of its calendar day; the helper key is dropped.

    ``daily`` must hold at most one row per day; it is bounded by the calendar
    and broadcast.
    """
    d = daily.withColumnRenamed(day_col, "_jday")
    return left.join(F.broadcast(d), F.to_date(left[left_time]) == d["_jday"], how).drop("_jday")


def asof_backward(
    left: DataFrame,
    right: DataFrame,
    values: Sequence[str],
    left_time: str = "date",
    right_time: str = "date",
    tie_order: str | None = None,
    keys: Sequence[str] = (),
) -> DataFrame:
    """For every left row, ``values`` of the latest right row at or before its time.

    No tolerance; all left rows are kept (null when no earlier right row).
    Among right rows tied at that time the one last in ``tie_order`` wins, and a
    null value there stays null (no fallback to earlier rows).

    Plan: reduce the right side to one row per (keys, time); give each row its
    validity interval [time, next time); explode every interval over the days
    it touches; then equi-join left rows on (keys, day) with a range check. The
    right side grows with its own row and day counts only, so it is broadcast
    when small, and the left side is never sorted or windowed.
    """
    order = F.col(tie_order) if tie_order else F.lit(0)
    r = right.select(*keys, F.col(right_time).alias("_rt"), order.alias("_ord"), *values)
    winners = r.where(F.col("_rt").isNotNull()).groupBy(*keys, "_rt").agg(
        F.max_by(F.struct(*values), F.col("_ord")).alias("_v")
    )
    w = Window.partitionBy(*keys).orderBy("_rt")
    intervals = winners.withColumn("_rt_next", F.lead("_rt").over(w))
    horizon = left.agg(F.max(F.to_date(left_time))).scalar()
    last_day = F.when(
        F.col("_rt_next").isNull(), F.greatest(F.to_date("_rt"), horizon)
    ).otherwise(F.to_date(F.col("_rt_next") - F.expr("INTERVAL 1 MICROSECOND")))
    exploded = intervals.select(
        *[F.col(k).alias(f"_k_{k}") for k in keys], "_rt", "_rt_next", "_v",
        F.explode(F.sequence(F.to_date("_rt"), last_day)).alias("_day"),
    )
    cond = [F.to_date(left[left_time]) == exploded["_day"],
            left[left_time] >= exploded["_rt"],
            exploded["_rt_next"].isNull() | (left[left_time] < exploded["_rt_next"])]
    cond += [left[k] == exploded[f"_k_{k}"] for k in keys]
    joined = left.join(exploded, cond, "left")
    return joined.select(*[left[c] for c in left.columns], *[F.col(f"_v.{v}").alias(v) for v in values])
