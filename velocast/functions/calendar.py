"""Calendar expressions over a timestamp column (all JVM-side built-ins).

Conventions: weekday 0 is Monday and 6 is Sunday; a week runs Monday 00:00
to Sunday 23:59:59 and is labelled by its Sunday; a month is labelled by its
last day.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# English day names, Monday first (weekday 0 .. 6).
DAY_NAMES = ["Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday", "Sunday"]


def _c(col: str | Column) -> Column:
    return F.col(col) if isinstance(col, str) else col


def weekday(ts: str | Column) -> Column:
    """Day of week with Monday = 0 .. Sunday = 6 (not ``dayofweek``, where Sunday = 1)."""
    return F.weekday(_c(ts))


def day_name(ts: str | Column) -> Column:
    """Full English day name."""
    return F.date_format(_c(ts), "EEEE")


def week_start(ts: str | Column) -> Column:
    """Monday of the week holding ``ts``."""
    return F.date_sub(F.to_date(_c(ts)), weekday(ts))


def week_end(ts: str | Column) -> Column:
    """Sunday of the week holding ``ts`` (the week's label)."""
    return F.date_add(F.to_date(_c(ts)), F.lit(6) - weekday(ts))


def week_label(ts: str | Column) -> Column:
    """``YYYY-MM-DD/YYYY-MM-DD`` from Monday to Sunday."""
    return F.concat_ws(
        "/",
        F.date_format(week_start(ts), "yyyy-MM-dd"),
        F.date_format(week_end(ts), "yyyy-MM-dd"),
    )


def month_end(ts: str | Column) -> Column:
    """Last day of the month holding ``ts``."""
    return F.last_day(_c(ts))


def month_label(ts: str | Column) -> Column:
    """``YYYY-MM``."""
    return F.date_format(_c(ts), "yyyy-MM")


def shift(ts: str | Column, days: int = 0, hours: int = 0) -> Column:
    """Timestamp moved by a fixed duration (negative values move back)."""
    return _c(ts) + F.make_dt_interval(F.lit(days), F.lit(hours), F.lit(0), F.lit(0.0))


def is_weekend(ts: str | Column) -> Column:
    """1 on Saturday or Sunday, else 0 (null time gives 0)."""
    return F.when(weekday(ts) >= 5, 1).otherwise(0).cast("int")


def date_parts(ts: str | Column) -> dict[str, Column]:
    """year, month, day, weekday (Monday 0), hour and day_of_week (= weekday)."""
    return {
        "year": F.year(_c(ts)).cast("int"),
        "month": F.month(_c(ts)).cast("int"),
        "day": F.dayofmonth(_c(ts)).cast("int"),
        "weekday": weekday(ts).cast("int"),
        "hour": F.hour(_c(ts)).cast("int"),
        "day_of_week": weekday(ts).cast("int"),
    }


def add_date_parts(df: DataFrame, time_col: str = "date", drop_time: bool = False) -> DataFrame:
    """Append the :func:`date_parts` columns; optionally drop the timestamp."""
    out = df.withColumns(date_parts(time_col))
    return out.drop(time_col) if drop_time else out


def _cyc(x: Column, period: int, fn) -> Column:
    # Adding 0.0 turns a -0.0 result into 0.0.
    return fn(F.lit(2 * math.pi) * x / F.lit(float(period))) + F.lit(0.0)


def cyclical(ts: str | Column) -> dict[str, Column]:
    """Sine / cosine of hour (24), weekday (7, Monday 0) and month (12, 1-based)."""
    h, d, m = F.hour(_c(ts)), weekday(ts), F.month(_c(ts))
    return {
        "hour_sin": _cyc(h, 24, F.sin),
        "hour_cos": _cyc(h, 24, F.cos),
        "day_of_week_sin": _cyc(d, 7, F.sin),
        "day_of_week_cos": _cyc(d, 7, F.cos),
        "month_sin": _cyc(m, 12, F.sin),
        "month_cos": _cyc(m, 12, F.cos),
    }


def add_cyclical(df: DataFrame, time_col: str = "date") -> DataFrame:
    return df.withColumns(cyclical(time_col))


def hour_grid(lo: Column, hi: Column) -> Column:
    """Array of whole hours from ``lo`` to ``hi`` inclusive (both already truncated)."""
    return F.sequence(lo, hi, F.expr("INTERVAL 1 HOUR"))
