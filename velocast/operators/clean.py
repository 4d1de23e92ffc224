"""Projection, filtering, cleaning, de-duplication and seeded sampling."""

from __future__ import annotations

from collections.abc import Sequence
import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from velocast.functions.measures import clamp_negative, epoch_seconds, numeric_or_null


def _ts(value: str | dt.datetime | dt.date) -> Column:
    """Timestamp literal; a bare date means its midnight."""
    if isinstance(value, dt.datetime):
        return F.lit(value).cast("timestamp")
    if isinstance(value, dt.date):
        return F.lit(value.isoformat()).cast("timestamp")
    return F.lit(value).cast("timestamp")


def project(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Keep ``columns`` in the given order; a missing name is an error."""
    missing = [c for c in columns if c not in df.columns]
    if missing:
        raise ValueError(f"missing columns: {missing}")
    return df.select(*columns)


def select_by_type(df: DataFrame, kinds: Sequence[type] = (T.LongType, T.DoubleType)) -> DataFrame:
    """Keep the columns whose Spark type is one of ``kinds``."""
    return df.select(*[f.name for f in df.schema.fields if isinstance(f.dataType, tuple(kinds))])


def filter_equals(df: DataFrame, column: str, value) -> DataFrame:
    return df.where(F.col(column) == F.lit(value))


def filter_time_range(df: DataFrame, time_col: str, start=None, end=None) -> DataFrame:
    """Rows with ``start <= time <= end``; either bound may be None (no bound).

    A bare date as ``end`` means its midnight, so later hours of that day are out.
    Bounds are literals against the stored column, so they reach the Parquet scan.
    """
    cond = F.lit(True)
    if start is not None:
        cond = cond & (F.col(time_col) >= _ts(start))
    if end is not None:
        cond = cond & (F.col(time_col) <= _ts(end))
    return df.where(cond)


def filter_entity_window(df: DataFrame, time_col: str, start, end) -> DataFrame:
    """Rows strictly between ``start`` and ``end``."""
    return df.where((F.col(time_col) > _ts(start)) & (F.col(time_col) < _ts(end)))


def sign_status_counts(df: DataFrame, column: str) -> DataFrame:
    """Counts of rows that are invalid (< 0), valid (>= 0) and positive (> 0).

    Nulls fall in none of the three; all three rows are always present.
    """
    c = F.col(column)
    agg = df.agg(
        F.count_if(c < 0).alias("invalid"),
        F.count_if(c >= 0).alias("valid"),
        F.count_if(c > 0).alias("positive"),
    )
    return agg.unpivot([], ["invalid", "valid", "positive"], "status", "n")


def non_null_report(df: DataFrame, threshold: float = 0.8) -> DataFrame:
    """Per column: non-null count, total rows and whether it reaches ``threshold``.

    One aggregate pass regardless of the column count.
    """
    names = df.columns
    agg = df.agg(
        F.count(F.lit(1)).alias("_rows"),
        *[F.count(F.col(f"`{c}`")).alias(f"_nn_{i}") for i, c in enumerate(names)],
    )
    rows = F.array(*[
        F.struct(F.lit(c).alias("column"), F.col(f"_nn_{i}").alias("non_null"))
        for i, c in enumerate(names)
    ])
    return agg.select(F.col("_rows").alias("rows"), F.inline(rows)).select(
        "column",
        "non_null",
        "rows",
        (F.col("non_null") >= F.lit(threshold) * F.col("rows")).alias("kept"),
    )


def drop_sparse_columns(df: DataFrame, threshold: float = 0.8) -> DataFrame:
    """Keep columns with at least ``threshold`` of rows non-null (equality keeps).

    The output schema depends on the data, so the one-row count aggregate is
    evaluated here; only that bounded row reaches the driver.
    """
    kept = [r["column"] for r in non_null_report(df, threshold).where("kept").collect()]
    return df.select(*[c for c in df.columns if c in set(kept)])


def drop_null_rows(df: DataFrame, subset: Sequence[str] | None = None) -> DataFrame:
    """Drop rows with any null in ``subset`` (all columns by default)."""
    return df.na.drop(how="any", subset=list(subset) if subset else None)


def clamp_negative_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Negative values become 0 in ``columns``; nulls stay null."""
    return df.withColumns({c: clamp_negative(c) for c in columns if c in df.columns})


def coerce_numeric(df: DataFrame) -> DataFrame:
    """Every column as a number: strings parsed (bad text null), times as epoch seconds."""
    out = []
    for f in df.schema.fields:
        c = F.col(f"`{f.name}`")
        if isinstance(f.dataType, T.StringType):
            c = numeric_or_null(c)
        elif isinstance(f.dataType, (T.TimestampType, T.TimestampNTZType, T.DateType)):
            c = epoch_seconds(c)
        elif isinstance(f.dataType, T.BooleanType):
            c = c.cast("int").cast("double")
        else:
            c = c.cast("double")
        out.append(c.alias(f.name))
    return df.select(*out)


def uniform_hash(seed: int, key: str | Column) -> Column:
    """A seeded, reproducible pseudo-random number in [0, 1) per key value."""
    k = F.col(key) if isinstance(key, str) else key
    h = F.xxhash64(F.lit(int(seed)), k).bitwiseAND(F.lit((1 << 53) - 1))
    return h.cast("double") / F.lit(float(1 << 53))


def sample_fraction(df: DataFrame, fraction: float, seed: int, key: str) -> DataFrame:
    """Seeded Bernoulli sample without replacement: each row kept with probability ``fraction``.

    The draw is a hash of (seed, row key), so it does not depend on partitioning
    and needs no shuffle; ``key`` must identify rows (file position does).
    """
    return df.where(uniform_hash(seed, key) < F.lit(float(fraction)))


def sample_n(df: DataFrame, n: int, seed: int, key: str) -> DataFrame:
    """Exactly ``min(n, rows)`` rows chosen uniformly (smallest seeded hashes).

    Plans as a distributed top-n: each partition keeps n candidates.
    """
    return df.orderBy(uniform_hash(seed, key), F.col(key)).limit(n)


def first_row_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    values: Sequence[str],
) -> DataFrame:
    """For each key, ``values`` of the row that is first in ``order``.

    An aggregate (partial per task, then merged), so a hot key never gathers
    its rows in one place.
    """
    picked = F.min_by(F.struct(*values), F.struct(*order)).alias("_first")
    return df.groupBy(*keys).agg(picked).select(*keys, "_first.*")


def keep_largest_per_key(
    df: DataFrame,
    keys: Sequence[str],
    by: str,
    values: Sequence[str],
) -> DataFrame:
    """One row per key: the row with the largest ``by`` (ties broken by ``values``).

    Exact repeats collapse. Partial aggregation keeps it skew-safe.
    """
    winner = F.max(F.struct(F.col(by), *[F.col(v) for v in values if v != by])).alias("_w")
    return df.groupBy(*keys).agg(winner).select(*keys, "_w.*")
