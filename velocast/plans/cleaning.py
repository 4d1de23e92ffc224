"""Filtering, cleaning, coercion and sampling jobs over the raw tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from velocast.functions.measures import MODEL_MEASURES, RAIN_COLUMNS, epoch_seconds, numeric_or_null
from velocast.operators import clean
from velocast.sources import ingest, tables

# The largest site of the network; its first counter is the default one to inspect.
DEFAULT_SITE_ID = 100047545


def first_counter_name(readings: DataFrame, site_id: int = DEFAULT_SITE_ID) -> DataFrame:
    """One-row table: counter_name of the smallest counter_id at ``site_id``, of several the first by name."""
    return readings.where(F.col("site_id") == F.lit(site_id)).agg(
        F.min_by("counter_name", F.struct("counter_id", "counter_name")).alias("counter_name"))


def filter_counter_window(spark: SparkSession, tables_dir: str, counter_name: str | None = None,
                          start: str = "2021-03-01 00:00:00", end: str = "2021-03-08 00:00:00",
                          site_id: int = DEFAULT_SITE_ID) -> DataFrame:
    """Readings of one counter strictly between ``start`` and ``end`` (exact name match)."""
    cols = ["counter_id", "counter_name", "date", "bike_count", "log_bike_count"]
    df = tables.counter_hours(spark, tables_dir, cols + ["site_id"])
    window = clean.filter_entity_window(df, "date", start, end)
    if counter_name is not None:
        return clean.filter_equals(window, "counter_name", counter_name).select(*cols)
    chosen = first_counter_name(df, site_id)
    return window.join(F.broadcast(chosen), "counter_name", "left_semi").select(*cols)


def filter_date_range(spark: SparkSession, tables_dir: str, start: str | None = "2021-01-01",
                      end: str | None = "2021-01-31") -> DataFrame:
    """Readings with start <= date <= end; a bare end date means its midnight."""
    df = tables.counter_hours(spark, tables_dir, ["counter_id", "date", "bike_count", "site_id"])
    return clean.filter_time_range(df, "date", start, end)


def invalid_case_rows(spark: SparkSession, tables_dir: str, country: str = "France") -> DataFrame:
    """Counts of invalid (< 0), valid (>= 0) and positive (> 0) case rows of one country."""
    rows = ingest.country_rows(tables.daily_cases(spark, tables_dir), country)
    return clean.sign_status_counts(rows, "cases")


def drop_sparse_columns(spark: SparkSession, tables_dir: str, threshold: float = 0.8) -> DataFrame:
    """Which weather columns are at least ``threshold`` filled (and would be kept)."""
    return clean.non_null_report(tables.weather_obs(spark, tables_dir), threshold)


def drop_null_weather_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weather reports complete in the fourteen model measures."""
    df = tables.weather_obs(spark, tables_dir, ["date", *MODEL_MEASURES])
    return clean.drop_null_rows(df, MODEL_MEASURES)


def clamp_negative_rain(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rain windows with negative (trace) values set to 0; missing stays missing."""
    df = tables.weather_obs(spark, tables_dir, ["date", *RAIN_COLUMNS])
    return clean.clamp_negative_columns(df, RAIN_COLUMNS)


def coerce_numeric(spark: SparkSession, tables_dir: str, country: str = "France") -> DataFrame:
    """Case rows of one country made numeric: report day as epoch seconds, text parsed or null."""
    rows = ingest.parse_report_days(ingest.country_rows(tables.daily_cases(spark, tables_dir), country))
    return rows.select(
        epoch_seconds(F.col("day")).alias("day"),
        F.col("cases").cast("double").alias("cases"),
        F.col("deaths").cast("double").alias("deaths"),
        F.col("popData2019").cast("double").alias("popData2019"),
        F.col("cumulative_14d_per_100k"),
        numeric_or_null("geoId").alias("geoId"),
    )


def sample_fraction(spark: SparkSession, tables_dir: str, fraction: float = 0.1, seed: int = 42) -> DataFrame:
    """Seeded Bernoulli sample of readings (keyed by file position; no shuffle)."""
    cols = ["counter_id", "date", "latitude", "longitude", "bike_count"]
    df = tables.counter_hours(spark, tables_dir, cols, position=True)
    return clean.sample_fraction(df, fraction, seed, tables.POSITION).select(*cols)


def sample_n(spark: SparkSession, tables_dir: str, n: int = 1000, seed: int = 42) -> DataFrame:
    """Exactly ``min(n, rows)`` seeded uniform readings."""
    cols = ["counter_id", "date", "bike_count"]
    df = tables.counter_hours(spark, tables_dir, cols, position=True)
    return clean.sample_n(df, n, seed, tables.POSITION).select(*cols)


def counter_locations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per counter_name with site and location of its earliest reading."""
    df = tables.counter_hours(spark, tables_dir,
                              ["counter_name", "site_name", "latitude", "longitude", "date"], position=True)
    return clean.first_row_per_key(df, ["counter_name"], ["date", tables.POSITION],
                                   ["site_name", "latitude", "longitude"])


# Reference SQL (DuckDB, tables as views under their names) for result checks.
FILTER_DATE_RANGE_SQL = """
SELECT counter_id, date, bike_count, site_id FROM counter_hours
WHERE date >= TIMESTAMP '2021-01-01 00:00:00' AND date <= TIMESTAMP '2021-01-31 00:00:00'
"""

FILTER_COUNTER_WINDOW_SQL = """
SELECT counter_id, counter_name, date, bike_count, log_bike_count FROM counter_hours
WHERE counter_name = (SELECT arg_min(counter_name, counter_id) FROM counter_hours WHERE site_id = 100047545)
  AND date > TIMESTAMP '2021-03-01 00:00:00' AND date < TIMESTAMP '2021-03-08 00:00:00'
"""

INVALID_CASE_ROWS_SQL = """
SELECT 'invalid' AS status, count(*) FILTER (WHERE cases < 0) AS n FROM daily_cases
 WHERE countriesAndTerritories = 'France'
UNION ALL SELECT 'valid', count(*) FILTER (WHERE cases >= 0) FROM daily_cases
 WHERE countriesAndTerritories = 'France'
UNION ALL SELECT 'positive', count(*) FILTER (WHERE cases > 0) FROM daily_cases
 WHERE countriesAndTerritories = 'France'
"""

DROP_NULL_WEATHER_ROWS_SQL = """
SELECT date, t, ff, pres, rafper, u, vv, rr1, rr3, rr6, rr12, td, ww, raf10, etat_sol FROM weather_obs
WHERE t IS NOT NULL AND ff IS NOT NULL AND pres IS NOT NULL AND rafper IS NOT NULL AND u IS NOT NULL
  AND vv IS NOT NULL AND rr1 IS NOT NULL AND rr3 IS NOT NULL AND rr6 IS NOT NULL AND rr12 IS NOT NULL
  AND td IS NOT NULL AND ww IS NOT NULL AND raf10 IS NOT NULL AND etat_sol IS NOT NULL
"""

CLAMP_NEGATIVE_RAIN_SQL = """
SELECT date,
  CASE WHEN rr1 < 0 THEN 0.0 ELSE rr1 END AS rr1, CASE WHEN rr3 < 0 THEN 0.0 ELSE rr3 END AS rr3,
  CASE WHEN rr6 < 0 THEN 0.0 ELSE rr6 END AS rr6, CASE WHEN rr12 < 0 THEN 0.0 ELSE rr12 END AS rr12
FROM weather_obs
"""

COERCE_NUMERIC_SQL = """
SELECT epoch(strptime(dateRep, '%d/%m/%Y'))::BIGINT AS day, cases::DOUBLE AS cases,
  deaths::DOUBLE AS deaths, popData2019::DOUBLE AS popData2019, cumulative_14d_per_100k,
  CASE WHEN regexp_full_match(trim(geoId), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?')
       THEN TRY_CAST(trim(geoId) AS DOUBLE) END AS geoId
FROM daily_cases WHERE countriesAndTerritories = 'France'
"""

COUNTER_LOCATIONS_SQL = """
SELECT counter_name, arg_min(site_name, date) AS site_name, arg_min(latitude, date) AS latitude,
  arg_min(longitude, date) AS longitude
FROM counter_hours GROUP BY counter_name
"""

DROP_SPARSE_COLUMNS_SQL = "\nUNION ALL ".join(
    f"SELECT '{c}' AS \"column\", count(\"{c}\") AS non_null, count(*) AS rows, "
    f"count(\"{c}\") >= 0.8 * count(*) AS kept FROM weather_obs"
    for c in [f.name for f in tables.WEATHER_OBS.fields])
