"""Batch ingestion jobs: raw files in, validated typed tables out.

Every job reads with a declared schema, writes with ``mode("overwrite")`` to
its own output folder (a stopped run leaves no committed output; a rerun
replaces it whole), and returns the paths it wrote.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from velocast.functions.measures import log_label, parse_day_first
from velocast.operators.clean import keep_largest_per_key
from velocast.operators.ordering import fold_columns, unfold_columns
from velocast.sources import tables

CLEAN_COUNTER_COLUMNS = [
    "counter_id", "counter_name", "site_id", "site_name", "date", "bike_count",
    "log_bike_count", "counter_installation_date", "latitude", "longitude",
]

CLEAN_COUNTER_SCHEMA = """counter_id string, counter_name string, site_id bigint, site_name string, date timestamp,
bike_count double, log_bike_count double, counter_installation_date timestamp, latitude double, longitude double,
month string"""

# What a reading says of its counter; of equal counts the last in the order of these wins.
COUNTER_ATTRIBUTES = ["counter_id", "counter_name", "site_id", "site_name", "counter_installation_date", "latitude", "longitude"]

# Measures kept by the typed weather table, in output order.
WEATHER_TYPED_MEASURES = [
    "t", "td", "u", "ff", "raf10", "rafper", "pres", "pmer", "vv", "ww", "etat_sol",
    "rr1", "rr3", "rr6", "rr12",
]

EDGE_SPACE = r"(?U)^\s+|\s+$"  # all white space of Unicode, line ends and no-break spaces included


@F.pandas_udf(T.StringType())
def _nfc(s: pd.Series) -> pd.Series:
    return s.map(lambda x: None if x is None else unicodedata.normalize("NFC", x))


def normalise_nfc(df: DataFrame, column: str, names_from: DataFrame | None = None) -> DataFrame:
    """Unicode NFC form of a text column.

    Spark has no built-in normaliser, so the Arrow-batched helper runs once per
    distinct value (names are a dimension, far fewer than rows) and the mapping
    is joined back; the planner broadcasts it when small. ``names_from`` is a
    cheaper frame holding every value of ``column`` in ``df`` (e.g. the input
    of a de-duplication), so the mapping does not re-run ``df``'s plan.
    """
    source = df if names_from is None else names_from
    names = source.select(column).distinct().where(F.col(column).isNotNull())
    mapping = names.select(F.col(column).alias("_raw"), _nfc(F.col(column)).alias("_nfc"))
    out = df.join(mapping, df[column] == mapping["_raw"], "left")
    return out.withColumn(column, F.col("_nfc")).drop("_raw", "_nfc")


def split_counter_hours(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(clean, quarantined) readings.

    Quarantined: null or negative ``bike_count``, with a ``reason``. Clean: one
    row per (counter_id, date), the largest count winning and exact repeats
    collapsing; counter_name in NFC; site_name trimmed; label recomputed; gathered by ``month``.
    """
    c = F.col("bike_count")
    bad = raw.where(c.isNull() | (c < 0)).withColumn(
        "reason", F.when(c.isNull(), F.lit("null_count")).otherwise(F.lit("negative_count")))
    good = raw.where(c.isNotNull() & (c >= 0)).select("date", "bike_count", *COUNTER_ATTRIBUTES)
    short, kinds = fold_columns(good, COUNTER_ATTRIBUTES)
    best = gather_months(keep_largest_per_key(short, ["_key", "date"], "bike_count", ["bike_count", "_kind"]))
    kinds = kinds.withColumns({"counter_name": _nfc("counter_name"), "site_name": F.regexp_replace("site_name", EDGE_SPACE, "")})
    clean = unfold_columns(best, kinds).withColumn("log_bike_count", log_label("bike_count"))
    return clean.select(*CLEAN_COUNTER_COLUMNS, "month"), bad


def gather_months(readings: DataFrame) -> DataFrame:
    """``readings`` with the ``month`` of ``date`` (``yyyy-MM``), gathered by it: a written month gets a few files of even size rather than one per task."""
    return readings.withColumn("month", F.date_format("date", "yyyy-MM")).hint("rebalance", "month").sortWithinPartitions("month")


def write_counter_hours(clean: DataFrame, out_path: str) -> None:
    """Write clean readings, gathered by :func:`gather_months`, partitioned by month."""
    clean.write.mode("overwrite").partitionBy("month").parquet(out_path)


def read_clean_counter_hours(spark: SparkSession, path: str) -> DataFrame:
    """The written readings; the declared schema also reads a table without any row."""
    return spark.read.schema(CLEAN_COUNTER_SCHEMA).parquet(path).select(*CLEAN_COUNTER_COLUMNS)


def run_ingest_counter_hours(spark: SparkSession, source: str, out_path: str,
                             quarantine_path: str) -> DataFrame:
    """Validate raw readings at ``source`` and write clean and quarantined tables."""
    tables.use_utc(spark)
    raw = tables._normalise(tables.read_raw(spark, source, tables.COUNTER_HOURS),
                            [f.name for f in tables.COUNTER_HOURS.fields])
    clean, bad = split_counter_hours(raw)
    bad.write.mode("overwrite").parquet(quarantine_path)
    write_counter_hours(clean, out_path)
    return read_clean_counter_hours(spark, out_path)


def typed_weather(raw: DataFrame) -> DataFrame:
    """One row per report time: each measure the mean of its non-null values there."""
    return raw.groupBy("date").agg(
        *[F.avg(m).alias(m) for m in WEATHER_TYPED_MEASURES],
        F.count(F.lit(1)).alias("n_reports"),
    ).where(F.col("date").isNotNull())


def run_ingest_weather(spark: SparkSession, source: str, out_path: str) -> DataFrame:
    tables.use_utc(spark)
    raw = tables._normalise(tables.read_raw(spark, source, tables.WEATHER_OBS),
                            [f.name for f in tables.WEATHER_OBS.fields])
    typed_weather(raw).write.mode("overwrite").parquet(out_path)
    return spark.read.parquet(out_path)


def country_rows(cases: DataFrame, country: str = "France") -> DataFrame:
    """Rows of one country (exact, case-sensitive name)."""
    return cases.where(F.col("countriesAndTerritories") == F.lit(country))


def parse_report_days(rows: DataFrame) -> DataFrame:
    """Adds ``day`` parsed from ``dateRep`` (day/month/year); invalid text gives null."""
    return rows.withColumn("day", parse_day_first("dateRep"))


def daily_series(cases: DataFrame, country: str = "France") -> DataFrame:
    """(day, cases, deaths): exact repeats once, differing rows of a day summed.

    Rows whose ``dateRep`` is not a valid date are left out (see
    :func:`rejected_days`). The series is bounded by the calendar.
    """
    rows = parse_report_days(country_rows(cases, country).distinct())
    return rows.where(F.col("day").isNotNull()).groupBy("day").agg(
        F.sum("cases").alias("cases"), F.sum("deaths").alias("deaths"))


def rejected_days(cases: DataFrame, country: str = "France") -> DataFrame:
    rows = parse_report_days(country_rows(cases, country))
    return rows.where(F.col("day").isNull()).withColumn("reason", F.lit("invalid_dateRep"))


def run_ingest_daily_cases(spark: SparkSession, source: str, out_path: str, rejects_path: str,
                           country: str = "France") -> DataFrame:
    tables.use_utc(spark)
    raw = tables.read_raw(spark, source, tables.DAILY_CASES)
    rejected_days(raw, country).write.mode("overwrite").parquet(rejects_path)
    daily_series(raw, country).write.mode("overwrite").parquet(out_path)
    return spark.read.parquet(out_path)
