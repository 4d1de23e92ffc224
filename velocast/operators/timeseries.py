"""Time-series alignment: hourly grids, resampling, interpolation, rolling means.

Series are identified by ``keys`` (e.g. station, counter); windows are always
partitioned by them. Grids are generated in two levels (days, then hours) so
that no single row expands into a huge array.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from velocast.functions import calendar as cal

_UNB = Window.unboundedPreceding


def hour_grid(
    df: DataFrame,
    time_col: str,
    keys: Sequence[str] = (),
    out: str = "hour",
) -> DataFrame:
    """Every whole hour from the hour of the earliest to that of the latest time, per key."""
    bounds = df.groupBy(*keys).agg(
        F.date_trunc("hour", F.min(time_col)).alias("_lo"),
        F.date_trunc("hour", F.max(time_col)).alias("_hi"),
    ).where(F.col("_lo").isNotNull())
    days = bounds.select(
        *keys, "_lo", "_hi",
        F.explode(F.sequence(F.date_trunc("day", "_lo"), F.date_trunc("day", "_hi"),
                             F.expr("INTERVAL 1 DAY"))).alias("_day"),
    )
    hours = days.select(
        *keys, "_lo", "_hi",
        F.explode(F.sequence(F.col("_day"), F.col("_day") + F.expr("INTERVAL 23 HOURS"),
                             F.expr("INTERVAL 1 HOUR"))).alias(out),
    )
    return hours.where((F.col(out) >= F.col("_lo")) & (F.col(out) <= F.col("_hi"))).select(*keys, out)


def hourly_means(
    df: DataFrame,
    time_col: str,
    measures: Sequence[str],
    keys: Sequence[str] = (),
    out: str = "hour",
    count_col: str | None = "n_reports",
) -> DataFrame:
    """Mean of each measure's non-null values per whole hour (and key)."""
    aggs = [F.avg(m).alias(m) for m in measures]
    if count_col:
        aggs.append(F.count(F.lit(1)).alias(count_col))
    return df.groupBy(*keys, F.date_trunc("hour", time_col).alias(out)).agg(*aggs)


def resample_hourly_mean(
    df: DataFrame,
    time_col: str,
    measures: Sequence[str],
    keys: Sequence[str] = (),
    out: str = "hour",
    count_col: str | None = "n_reports",
) -> DataFrame:
    """Hourly means on a gap-free grid: empty hours have null measures and 0 reports."""
    grid = hour_grid(df, time_col, keys, out)
    means = hourly_means(df, time_col, measures, keys, out, count_col)
    res = grid.join(means, [*keys, out], "left")
    if count_col:
        res = res.withColumn(count_col, F.coalesce(F.col(count_col), F.lit(0)).cast("long"))
    return res


def interpolate_linear(
    df: DataFrame,
    time_col: str,
    columns: Sequence[str],
    keys: Sequence[str] = (),
    suffix: str = "",
) -> DataFrame:
    """Fill nulls linearly in time between the neighbouring known values.

    Values after the last known one repeat it; values before the first known
    one stay null. Previous and next known points come from running
    ``last(ignorenulls)`` frames in ascending and descending order (no frame
    ends at unbounded following, which Spark re-evaluates per row).
    """
    t = F.unix_micros(F.col(time_col).cast("timestamp")).cast("double")
    w_prev = Window.partitionBy(*keys).orderBy(F.col(time_col).asc()).rowsBetween(_UNB, 0)
    w_next = Window.partitionBy(*keys).orderBy(F.col(time_col).desc()).rowsBetween(_UNB, 0)
    out = df.withColumn("_t", t)
    tmp = {}
    for c in columns:
        known_t = F.when(F.col(c).isNotNull(), F.col("_t"))
        tmp[f"_pv_{c}"] = F.last(F.col(c), ignorenulls=True).over(w_prev)
        tmp[f"_pt_{c}"] = F.last(known_t, ignorenulls=True).over(w_prev)
        tmp[f"_nv_{c}"] = F.last(F.col(c), ignorenulls=True).over(w_next)
        tmp[f"_nt_{c}"] = F.last(known_t, ignorenulls=True).over(w_next)
    out = out.withColumns(tmp)
    filled = {}
    for c in columns:
        pv, pt, nv, nt = (F.col(f"_{p}_{c}") for p in ("pv", "pt", "nv", "nt"))
        slope = (nv - pv) / (nt - pt)
        filled[f"{c}{suffix}"] = (
            F.when(F.col(c).isNotNull(), F.col(c))
            .when(pv.isNull(), F.lit(None))
            .when(nv.isNull(), pv)
            .otherwise(slope * (F.col("_t") - pt) + pv)
        )
    return out.withColumns(filled).drop("_t", *tmp.keys())


def rolling_mean_rows(
    df: DataFrame,
    value: str,
    order: Sequence[str],
    keys: Sequence[str] = (),
    rows: int = 7,
    out: str = "rolling",
) -> DataFrame:
    """Mean of non-null ``value`` over this row and the ``rows - 1`` before it in ``order``.

    Null when all are null. Rows, not calendar time: gaps stretch the span.
    """
    w = Window.partitionBy(*keys).orderBy(*order).rowsBetween(-(rows - 1), 0)
    return df.withColumn(out, F.avg(value).over(w))


def rolling_mean_by_position(
    df: DataFrame,
    value: str,
    position: str,
    rows: int = 7,
    out: str = "rolling",
    block: int = 1 << 20,
) -> DataFrame:
    """Trailing row-count mean over one global order given by a dense position.

    A window over the whole table would run in one task. Instead positions are
    cut into blocks; each block also receives a copy of the last ``rows - 1``
    rows of the previous block, the window runs per block, and copies are
    dropped. Extra data is ``(rows - 1) / block`` of the input.
    """
    halo = rows - 1
    b = F.floor(F.col(position) / F.lit(block)).cast("long")
    own = df.withColumn("_blk", b).withColumn("_copy", F.lit(False))
    spill = (
        df.where((F.col(position) % F.lit(block)) >= F.lit(block - halo))
        .withColumn("_blk", b + 1)
        .withColumn("_copy", F.lit(True))
    )
    both = own.unionByName(spill)
    w = Window.partitionBy("_blk").orderBy(position).rowsBetween(-halo, 0)
    return both.withColumn(out, F.avg(value).over(w)).where(~F.col("_copy")).drop("_blk", "_copy")


def first_difference(
    df: DataFrame,
    value: str,
    order: Sequence[str],
    keys: Sequence[str] = (),
    out: str = "diff",
) -> DataFrame:
    """``value`` minus the previous row's; 0 on the first row or when either is null."""
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn(out, F.coalesce(F.col(value) - F.lag(value).over(w), F.lit(0)))


def week_grid(df: DataFrame, time_col: str, out: str = "week_end") -> DataFrame:
    """Every Sunday label from the week of the earliest to that of the latest time."""
    b = df.agg(F.min(cal.week_end(time_col)).alias("_lo"), F.max(cal.week_end(time_col)).alias("_hi"))
    return b.where(F.col("_lo").isNotNull()).select(
        F.explode(F.sequence("_lo", "_hi", F.expr("INTERVAL 7 DAYS"))).alias(out)
    )


def month_grid(df: DataFrame, time_col: str, out: str = "month_end") -> DataFrame:
    """Every month-end label from the first to the last month present."""
    b = df.agg(F.min(F.trunc(F.col(time_col).cast("date"), "month")).alias("_lo"),
               F.max(F.trunc(F.col(time_col).cast("date"), "month")).alias("_hi"))
    months = b.where(F.col("_lo").isNotNull()).select(
        F.explode(F.sequence("_lo", "_hi", F.expr("INTERVAL 1 MONTH"))).alias("_m"))
    return months.select(F.last_day("_m").alias(out))


def resample_weekly(
    df: DataFrame,
    time_col: str,
    aggs: dict[str, Column],
    fill: dict[str, object] | None = None,
    out: str = "week_end",
) -> DataFrame:
    """Aggregates per Monday-to-Sunday week labelled by its Sunday, every week in range.

    Empty weeks get ``fill`` values (e.g. 0 for sums) or stay null (means).
    """
    per_week = df.groupBy(cal.week_end(time_col).alias(out)).agg(*[a.alias(n) for n, a in aggs.items()])
    res = week_grid(df, time_col, out).join(per_week, out, "left")
    return res.fillna(fill) if fill else res


def resample_monthly(
    df: DataFrame,
    time_col: str,
    aggs: dict[str, Column],
    fill: dict[str, object] | None = None,
    out: str = "month_end",
) -> DataFrame:
    """Aggregates per calendar month labelled by its last day, every month in range."""
    per_month = df.groupBy(cal.month_end(time_col).alias(out)).agg(*[a.alias(n) for n, a in aggs.items()])
    res = month_grid(df, time_col, out).join(per_month, out, "left")
    return res.fillna(fill) if fill else res



def label_runs(
    df: DataFrame,
    time_col: str,
    keys: Sequence[str],
    label: str,
    value: str,
    extra: dict[str, Column] | None = None,
) -> DataFrame:
    """Maximal runs of consecutive rows of a series sharing a non-null ``label``.

    Input: at most one row per (keys, time). A run ends at the next row whose
    label differs (or is null); times with no row do not end it, so a series
    with missing readings keeps its runs whole. Output per run: keys,
    ``label``, ``start``, ``end`` (first and last time), ``rows`` and ``peak``
    (largest ``value``), plus any ``extra`` aggregates by name.

    Gaps and islands: the row number in the series minus the row number among
    rows of the same label is constant along a run. Both windows are
    partitioned by the series key, so one exchange serves both and a task
    holds one series at a time.
    """
    in_series = Window.partitionBy(*keys).orderBy(time_col)
    in_label = Window.partitionBy(*keys, label).orderBy(time_col)
    tagged = df.withColumn("_island", F.row_number().over(in_series) - F.row_number().over(in_label))
    return tagged.where(F.col(label).isNotNull()).groupBy(*keys, label, "_island").agg(
        F.min(time_col).alias("start"), F.max(time_col).alias("end"),
        F.count(F.lit(1)).alias("rows"), F.max(value).alias("peak"),
        *[agg.alias(name) for name, agg in (extra or {}).items()],
    ).drop("_island")
