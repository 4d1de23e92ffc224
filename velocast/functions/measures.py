"""Weather, label and text-to-number expressions (all JVM-side built-ins)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Rain accumulation windows reported by the station (mm over 1, 3, 6, 12 h).
RAIN_COLUMNS = ["rr1", "rr3", "rr6", "rr12"]

# The fourteen weather measures the forecasting models use.
MODEL_MEASURES = [
    "t", "ff", "pres", "rafper", "u", "vv", "rr1", "rr3", "rr6", "rr12",
    "td", "ww", "raf10", "etat_sol",
]


def _c(col: str | Column) -> Column:
    return F.col(col) if isinstance(col, str) else col


def clamp_negative(col: str | Column) -> Column:
    """Negative values become 0; null stays null (unlike ``greatest``)."""
    c = _c(col)
    return F.when(c < 0, F.lit(0.0)).otherwise(c)


def comfort_index(t: str | Column = "t", u: str | Column = "u") -> Column:
    """``t - 0.55 * (1 - u / 100) * (t - 14)``, with t as given (no unit conversion)."""
    tc, uc = _c(t), _c(u)
    return tc - F.lit(0.55) * (F.lit(1.0) - uc / F.lit(100.0)) * (tc - F.lit(14.0))


def rain_intensity(cols: list[str] = RAIN_COLUMNS) -> Column:
    """Number of rain windows strictly above 0; missing counts as no rain."""
    total = F.lit(0)
    for c in cols:
        total = total + F.when(F.col(c) > 0, 1).otherwise(0)
    return total.cast("int")


def log_label(count: str | Column) -> Column:
    """``ln(1 + count)``."""
    return F.log1p(_c(count))


def inverse_log_label(y: str | Column) -> Column:
    """``exp(y) - 1``, back to counts."""
    return F.expm1(_c(y))


def parse_day_first(text: str | Column) -> Column:
    """Date from ``day/month/year`` text; one- or two-digit day and month; invalid gives null."""
    return F.try_to_date(_c(text), "d/M/yyyy")


# Forms of a reading time, each as (pattern, groups of year, month, day, hour, minute, second).
_TIME_FORMS = [
    (r"^(\d{4})-(\d{2})-(\d{2})[ T](\d{2}):(\d{2}):(\d{2})$", (1, 2, 3, 4, 5, 6)),
    (r"^(\d{4})/(\d{2})/(\d{2})$", (1, 2, 3)),
    (r"^(\d{1,2})/(\d{1,2})/(\d{4})$", (3, 2, 1)),
]


def parse_reading_time(text: str | Column) -> Column:
    """Time from ``2021-03-01 16:00:00``, ``2021-03-01T16:00:00``, ``2021/03/01`` or day-first ``1/3/2021``.

    Null stays null. Any other text, or a day that does not exist, stops the job with that text.
    """
    t = _c(text)
    found = F.lit(None).cast("timestamp")
    for pattern, groups in _TIME_FORMS:
        part = [F.regexp_extract(t, pattern, g).try_cast("int") for g in groups] + [F.lit(0)] * (6 - len(groups))
        found = F.when(t.rlike(pattern), F.try_make_timestamp(*part)).otherwise(found)
    unreadable = F.raise_error(F.concat(F.lit("unreadable reading time: "), t)).cast("timestamp")
    return F.when(t.isNull() | found.isNotNull(), found).otherwise(unreadable)


_DECIMAL = r"^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?$"


def numeric_or_null(text: str | Column) -> Column:
    """Double when the trimmed text is a decimal number, else null."""
    t = F.trim(_c(text))
    return F.when(t.rlike(_DECIMAL), t.try_cast("double"))


def epoch_seconds(ts: str | Column) -> Column:
    """Seconds since 1970-01-01 00:00 UTC of a timestamp or date."""
    return F.unix_seconds(_c(ts).cast("timestamp"))
