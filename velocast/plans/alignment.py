"""Jobs that align readings, weather reports and daily case series."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from velocast.functions.measures import MODEL_MEASURES, RAIN_COLUMNS, clamp_negative
from velocast.operators import clean, joins, timeseries
from velocast.sources import ingest, tables

# Weather measures carried next to readings in the simple joins.
JOIN_MEASURES = ["t", "u", "ff", "rr1"]


def weather_means_by_date(weather: DataFrame, measures: Sequence[str]) -> DataFrame:
    """One row per distinct report time: mean of each measure's non-null values."""
    return weather.groupBy("date").agg(*[F.avg(m).alias(m) for m in measures]).where(
        F.col("date").isNotNull())


def counts_with_hourly_weather(spark: SparkSession, tables_dir: str, reading_cols: Sequence[str],
                               measures: Sequence[str] = JOIN_MEASURES,
                               position: bool = False) -> DataFrame:
    """Readings paired with the weather averaged at exactly their hour (inner join)."""
    readings = tables.counter_hours(spark, tables_dir, list(reading_cols), position=position)
    weather = weather_means_by_date(tables.weather_obs(spark, tables_dir, ["date", *measures]), measures)
    return joins.join_on_time(readings, weather, "date", "date", "inner")


def join_counts_weather_inner(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Readings with that hour's mean t, u, ff, rr1; readings without weather vanish."""
    return counts_with_hourly_weather(spark, tables_dir, ["counter_id", "date", "bike_count"]).select(
        "counter_id", "date", "bike_count", *JOIN_MEASURES)


def join_counts_weather_left_raw(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Left join of readings to raw reports on equal time; repeated reports multiply rows."""
    readings = tables.counter_hours(spark, tables_dir, ["counter_id", "date", "bike_count"])
    weather = tables.weather_obs(spark, tables_dir, ["date", "t", "ff"])
    return joins.join_on_time(readings, weather, how="left").select(
        "counter_id", "date", "bike_count", "t", "ff")


def french_daily(spark: SparkSession, tables_dir: str, country: str = "France") -> DataFrame:
    return ingest.daily_series(tables.daily_cases(spark, tables_dir), country)


def join_daily_cases(spark: SparkSession, tables_dir: str, country: str = "France") -> DataFrame:
    """Each reading with the case count of its calendar day (null when absent)."""
    readings = tables.counter_hours(spark, tables_dir, ["counter_id", "date", "bike_count"])
    daily = french_daily(spark, tables_dir, country).select("day", F.col("cases").alias("covid_cases"))
    return joins.join_by_day(readings, daily).select("counter_id", "date", "bike_count", "covid_cases")


def asof_temperature(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each reading with t of the latest report at or before its time (last in file order on ties)."""
    readings = tables.counter_hours(spark, tables_dir, ["counter_id", "date", "bike_count"])
    weather = tables.weather_obs(spark, tables_dir, ["date", "t"], position=True)
    return joins.asof_backward(readings, weather, ["t"], "date", "date", tie_order=tables.POSITION)


def weather_hourly_grid(spark: SparkSession, tables_dir: str,
                        measures: Sequence[str] = JOIN_MEASURES) -> DataFrame:
    """Hourly means over every hour from the first to the last report; empty hours null."""
    weather = tables.weather_obs(spark, tables_dir, ["date", *measures])
    return timeseries.resample_hourly_mean(weather, "date", measures).select(
        "hour", *measures, "n_reports")


def interpolate_weather(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hourly temperature with gaps filled linearly; trailing gaps repeat the last value."""
    grid = weather_hourly_grid(spark, tables_dir, ["t"])
    return timeseries.interpolate_linear(grid, "hour", ["t"], suffix="_filled").select("hour", "t_filled")


def prepare_weather(raw: DataFrame, measures: Sequence[str] = MODEL_MEASURES,
                    threshold: float = 0.8, keys: Sequence[str] = ()) -> DataFrame:
    """Raw reports to a clean, gap-free hourly series, in this order:

    drop columns under ``threshold`` filled; keep time and surviving measures;
    drop rows with any null; clamp negative rain to 0; average per hour; fill
    every hour from the first to the last report linearly in time (trailing
    hours repeat the last value).
    """
    # The fill check is per column, so only the wanted measures are profiled.
    wanted = [c for c in raw.columns if c in set(measures)]
    kept = clean.drop_sparse_columns(raw.select(*wanted), threshold).columns
    df = raw.select(*keys, "date", *kept)
    df = clean.drop_null_rows(df, ["date", *kept])
    df = df.withColumns({c: clamp_negative(c) for c in RAIN_COLUMNS if c in kept})
    hourly = timeseries.resample_hourly_mean(df, "date", kept, keys, out="date", count_col=None)
    filled = timeseries.interpolate_linear(hourly, "date", kept, keys)
    return filled.select(*keys, "date", *kept)


def prepare_weather_hourly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean hourly series of the fourteen model measures."""
    return prepare_weather(tables.weather_obs(spark, tables_dir))


def daily_cases_rolling(spark: SparkSession, tables_dir: str, country: str = "France",
                        rows: int = 7) -> DataFrame:
    """Daily series with the trailing ``rows``-row mean of non-null cases (rows, not days)."""
    daily = french_daily(spark, tables_dir, country)
    return timeseries.rolling_mean_rows(daily, "cases", ["day"], rows=rows, out="rolling_avg_7")


def rolling_mean_cases(spark: SparkSession, tables_dir: str) -> DataFrame:
    return daily_cases_rolling(spark, tables_dir).select("day", "cases", "rolling_avg_7")


def enrich_daily_cases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each reading (by file position) with its day's cases and trailing 7-row case mean."""
    readings = tables.counter_hours(spark, tables_dir, ["counter_id", "date", "bike_count"], position=True)
    daily = daily_cases_rolling(spark, tables_dir).select(
        "day", F.col("cases").alias("covid_cases"), "rolling_avg_7")
    return joins.join_by_day(readings, daily).select(
        F.col(tables.POSITION).alias("row_id"), "counter_id", "date", "bike_count",
        "covid_cases", "rolling_avg_7")


def rolling_mean_joined_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Seven-row mean of day case counts over hourly rows in file order, across counters."""
    readings = tables.counter_hours(spark, tables_dir, ["date"], position=True)
    daily = french_daily(spark, tables_dir).select("day", F.col("cases").alias("covid_cases"))
    joined = joins.join_by_day(readings, daily)
    rolled = timeseries.rolling_mean_by_position(joined, "covid_cases", tables.POSITION, 7, "rolling7")
    return rolled.select(F.col(tables.POSITION).alias("row_id"), "covid_cases", "rolling7")


def cumulative_to_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """New cases per published day from the running total; first row and gaps give 0."""
    df = tables.case_totals(spark, tables_dir)
    return timeseries.first_difference(df, "total_cas_confirmes", ["date"], out="new_cases").select(
        "date", F.col("new_cases").cast("long"))


def daily_weather(weather: DataFrame) -> DataFrame:
    """Per day: mean temperature and total clamped hourly rain (null when none)."""
    return weather.groupBy(F.to_date("date").alias("day")).agg(
        F.avg("t").alias("t_mean"), F.sum(clamp_negative("rr1")).alias("rr1_sum"))


def daily_counts_with_weather(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily totals per counter with the day's mean temperature and total rain."""
    readings = tables.counter_hours(spark, tables_dir, ["counter_id", "date", "bike_count"])
    totals = readings.groupBy("counter_id", F.to_date("date").alias("day")).agg(
        F.sum("bike_count").alias("total"))
    weather = daily_weather(tables.weather_obs(spark, tables_dir, ["date", "t", "rr1"]))
    return totals.join(F.broadcast(weather), "day", "left").select(
        "counter_id", "day", "total", "t_mean", "rr1_sum")


def counter_hour_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per counter and hour of day: mean log count and mean interpolated temperature.

    Readings meet the gap-filled hourly temperature series (inner join on the
    hour), then aggregate per (counter, hour of day).
    """
    readings = tables.counter_hours(spark, tables_dir, ["counter_name", "date", "log_bike_count"])
    temp = interpolate_weather(spark, tables_dir).withColumnRenamed("hour", "date")
    pairs = joins.join_on_time(readings, temp, how="inner")
    return pairs.groupBy("counter_name", F.hour("date").cast("int").alias("hour")).agg(
        F.avg("log_bike_count").alias("mean_log"), F.avg("t_filled").alias("mean_t"))


# Reference SQL (DuckDB, tables as views under their names) for result checks.
_HOURLY_WEATHER = """(SELECT date, avg(t) AS t, avg(u) AS u, avg(ff) AS ff, avg(rr1) AS rr1
                      FROM weather_obs GROUP BY date)"""

JOIN_COUNTS_WEATHER_INNER_SQL = f"""
SELECT c.counter_id, c.date, c.bike_count, w.t, w.u, w.ff, w.rr1
FROM counter_hours c JOIN {_HOURLY_WEATHER} w ON c.date = w.date
"""

JOIN_COUNTS_WEATHER_LEFT_RAW_SQL = """
SELECT c.counter_id, c.date, c.bike_count, w.t, w.ff
FROM counter_hours c LEFT JOIN weather_obs w ON c.date = w.date
"""

_FRENCH_DAILY = """(SELECT CAST(strptime(dateRep, '%d/%m/%Y') AS DATE) AS day, sum(cases) AS cases
                    FROM (SELECT DISTINCT * FROM daily_cases WHERE countriesAndTerritories = 'France')
                    GROUP BY 1)"""

JOIN_DAILY_CASES_SQL = f"""
SELECT c.counter_id, c.date, c.bike_count, d.cases AS covid_cases
FROM counter_hours c LEFT JOIN {_FRENCH_DAILY} d ON CAST(c.date AS DATE) = d.day
"""

ROLLING_MEAN_CASES_SQL = f"""
SELECT day, cases, avg(cases) OVER (ORDER BY day ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) AS rolling_avg_7
FROM {_FRENCH_DAILY}
"""

CUMULATIVE_TO_DAILY_SQL = """
SELECT date, coalesce(total_cas_confirmes - lag(total_cas_confirmes) OVER (ORDER BY date), 0) AS new_cases
FROM case_totals
"""

WEATHER_HOURLY_GRID_SQL = """
WITH h AS (SELECT date_trunc('hour', date) AS hour, avg(t) AS t, avg(u) AS u, avg(ff) AS ff, avg(rr1) AS rr1,
                  count(*) AS n_reports FROM weather_obs GROUP BY 1),
g AS (SELECT unnest(range(min(hour), max(hour) + INTERVAL 1 MINUTE, INTERVAL 1 HOUR)) AS hour FROM h)
SELECT g.hour, h.t, h.u, h.ff, h.rr1, coalesce(h.n_reports, 0) AS n_reports FROM g LEFT JOIN h USING (hour)
"""

DAILY_COUNTS_WITH_WEATHER_SQL = """
WITH c AS (SELECT counter_id, CAST(date AS DATE) AS day, sum(bike_count) AS total FROM counter_hours GROUP BY 1, 2),
w AS (SELECT CAST(date AS DATE) AS day, avg(t) AS t_mean,
             sum(CASE WHEN rr1 < 0 THEN 0.0 ELSE rr1 END) AS rr1_sum FROM weather_obs GROUP BY 1)
SELECT c.counter_id, c.day, c.total, w.t_mean, w.rr1_sum FROM c LEFT JOIN w USING (day)
"""

ENRICH_DAILY_CASES_SQL = f"""
SELECT c.row_id, c.counter_id, c.date, c.bike_count, d.cases AS covid_cases, d.rolling_avg_7
FROM (SELECT *, row_number() OVER () - 1 AS row_id FROM counter_hours) c LEFT JOIN ({ROLLING_MEAN_CASES_SQL}) d ON d.day = CAST(c.date AS DATE)
"""
