"""Streaming jobs run over the readings file of a tables folder until caught up.

Each job keeps its table and its progress in folders below the shared work
folder that depend on the source only. A call takes in what has arrived since
the last one (``availableNow``) and returns the table as a batch DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from velocast.session import table_dir
from velocast.sources import ingest, tables
from velocast.streaming import readings


def _stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    return readings.reading_stream(spark, tables.table_path(tables_dir, "counter_hours"))


def _folders(spark: SparkSession, tables_dir: str, name: str, *parts: str) -> list[str]:
    base = table_dir(spark, f"stream_{name}", tables.table_path(tables_dir, "counter_hours"))
    return [f"{base}/{p}" for p in parts]


def stream_ingest_counter_hours(spark: SparkSession, tables_dir: str) -> DataFrame:
    table, bad, progress = _folders(spark, tables_dir, "readings", "table", "quarantine", "progress")
    readings.start_ingest(_stream(spark, tables_dir), table, bad, progress).awaitTermination()
    return ingest.read_clean_counter_hours(spark, table).select("counter_id", "date", "bike_count", "log_bike_count")


def stream_daily_site_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    table, progress = _folders(spark, tables_dir, "site_days", "table", "progress")
    readings.daily_site_totals_stream(_stream(spark, tables_dir), table, progress).awaitTermination()
    return readings.read_latest(spark, table, ["site_id", "day"], ["total", "n_rows"])


def stream_weekly_counter_means(spark: SparkSession, tables_dir: str) -> DataFrame:
    table, progress = _folders(spark, tables_dir, "counter_weeks", "table", "progress")
    readings.weekly_counter_means_stream(_stream(spark, tables_dir), table, progress).awaitTermination()
    out = readings.read_latest(spark, table, ["counter_id", "week_end"], ["mean_count"])
    return out.select("counter_id", F.col("week_end").cast("date"), "mean_count")


# Reference SQL (DuckDB, tables as views under their names): a drained stream
# equals the batch computation over the whole table.
STREAM_INGEST_COUNTER_HOURS_SQL = """
SELECT counter_id, date, max(bike_count) AS bike_count, ln(1 + max(bike_count)) AS log_bike_count
FROM counter_hours WHERE bike_count >= 0 GROUP BY 1, 2
"""

STREAM_DAILY_SITE_TOTALS_SQL = """
SELECT site_id, CAST(date AS DATE) AS day, sum(bike_count) AS total, count(*) AS n_rows
FROM counter_hours GROUP BY 1, 2
"""

STREAM_WEEKLY_COUNTER_MEANS_SQL = """
SELECT counter_id, CAST(date AS DATE) + CAST(7 - isodow(date) AS INTEGER) AS week_end,
  avg(bike_count) AS mean_count
FROM counter_hours GROUP BY 1, 2
"""
