"""Ingestion and ordering jobs over the raw tables.

Each public function takes ``(spark, tables_dir, ...)`` and returns a
DataFrame; jobs that write tables write below the session's shared work
folder (``spark.checkpoint.dir``) and return what they wrote, read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from velocast.operators.ordering import assign_row_ids, fold_columns, unfold_columns
from velocast.session import fresh_path, new_version, table_dir
from velocast.sources import ingest, sinks, tables


def ingest_counter_hours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean readings table: one row per counter and hour (see :mod:`velocast.sources.ingest`).

    Each run adds a version to the table's folder; ``session.current_version`` names the newest complete one.
    """
    source = tables.table_path(tables_dir, "counter_hours")
    out, bad = (new_version(table_dir(spark, n, source)) for n in ("counter_hours_clean", "counter_hours_quarantine"))
    return ingest.run_ingest_counter_hours(spark, source, out, bad)


def ingest_weather_observations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed station table: one row per report time, duplicate reports averaged."""
    out = fresh_path(spark, "weather_typed")
    return ingest.run_ingest_weather(spark, tables.table_path(tables_dir, "weather_obs"), out)


def ingest_daily_cases(spark: SparkSession, tables_dir: str, country: str = "France") -> DataFrame:
    """Daily case table of one country, invalid report dates quarantined."""
    out, rej = fresh_path(spark, "daily_cases"), fresh_path(spark, "daily_cases_rejects")
    return ingest.run_ingest_daily_cases(
        spark, tables.table_path(tables_dir, "daily_cases"), out, rej, country)


def assign_reading_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dense 0-based ``row_id`` in (date, counter_id, file position) order."""
    df = tables.counter_hours(spark, tables_dir, ["counter_id", "date"], position=True)
    return assign_row_ids(df, ["date", "counter_id", tables.POSITION]).select(
        "row_id", "counter_id", "date")


def load_training_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ordered training table: features without the raw count, plus the label.

    ``row_id`` ranks rows by date, counter_name, then file position.
    """
    cols = ["counter_id", "counter_name", "site_id", "site_name", "date",
            "counter_installation_date", "latitude", "longitude", "log_bike_count"]
    df = tables.counter_hours(spark, tables_dir, cols, position=True)
    short, kinds = fold_columns(df, ["counter_name", *[c for c in cols if c not in ("counter_name", "date", "log_bike_count")]])
    return unfold_columns(assign_row_ids(short, ["date", "_key", tables.POSITION]), kinds).select("row_id", *cols)


def submission_from_predictions(spark: SparkSession, predictions: DataFrame) -> DataFrame:
    """Number predictions by (date, counter_id), write the submission CSV, read it back."""
    numbered = sinks.number_predictions(predictions, ["date", "counter_id"])
    path = fresh_path(spark, "submission")
    sinks.write_submission(numbered, path)
    return sinks.read_submission(spark, path)


# Reference SQL (DuckDB, tables as views under their names) for result checks.
# Ties on the count go to the largest remaining row, a missing installation date ranking lowest.
INGEST_COUNTER_HOURS_SQL = """
WITH best AS (
  SELECT counter_id, date,
    max(struct_pack(b := bike_count, n := counter_name, s := site_id, sn := site_name,
                    i := coalesce(counter_installation_date, TIMESTAMP '0001-01-01'), la := latitude, lo := longitude)) AS w
  FROM counter_hours WHERE bike_count >= 0 GROUP BY counter_id, date)
SELECT counter_id, nfc_normalize(w.n) AS counter_name, w.s AS site_id, trim(w.sn) AS site_name, date,
  w.b AS bike_count, ln(1 + w.b) AS log_bike_count, nullif(w.i, TIMESTAMP '0001-01-01') AS counter_installation_date,
  w.la AS latitude, w.lo AS longitude
FROM best
"""

INGEST_WEATHER_OBSERVATIONS_SQL = """
SELECT date, avg(t) AS t, avg(td) AS td, avg(u) AS u, avg(ff) AS ff, avg(raf10) AS raf10,
  avg(rafper) AS rafper, avg(pres) AS pres, avg(pmer) AS pmer, avg(vv) AS vv, avg(ww) AS ww,
  avg(etat_sol) AS etat_sol, avg(rr1) AS rr1, avg(rr3) AS rr3, avg(rr6) AS rr6, avg(rr12) AS rr12,
  count(*) AS n_reports
FROM weather_obs GROUP BY date
"""

INGEST_DAILY_CASES_SQL = """
SELECT CAST(strptime(dateRep, '%d/%m/%Y') AS DATE) AS day, sum(cases) AS cases, sum(deaths) AS deaths
FROM (SELECT DISTINCT * FROM daily_cases WHERE countriesAndTerritories = 'France') GROUP BY 1
"""

LOAD_TRAINING_TABLE_SQL = """
SELECT row_number() OVER (ORDER BY date, counter_name, pos) - 1 AS row_id, counter_id, counter_name, site_id, site_name, date,
  counter_installation_date, latitude, longitude, log_bike_count
FROM (SELECT *, row_number() OVER () AS pos FROM counter_hours)
"""
