"""Feature derivation jobs: calendar, holiday, cyclical, weather and label terms,
and the full model input table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from velocast.functions import calendar as cal
from velocast.functions.holidays import flag_holidays
from velocast.functions.measures import comfort_index as comfort_expr
from velocast.functions.measures import inverse_log_label, log_label
from velocast.functions.measures import rain_intensity as rain_expr
from velocast.operators import clean, joins, timeseries
from velocast.plans import alignment
from velocast.session import materialize
from velocast.sources import tables


def _positioned_readings(spark, tables_dir, cols):
    return tables.counter_hours(spark, tables_dir, cols, position=True).withColumnRenamed(
        tables.POSITION, "row_id")


def date_parts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Calendar parts of each reading time (Monday = 0); row_id = file position."""
    df = _positioned_readings(spark, tables_dir, ["date"])
    return cal.add_date_parts(df, "date").select(
        "row_id", "year", "month", "day", "weekday", "hour", "day_of_week")


def weekend_flag(spark: SparkSession, tables_dir: str) -> DataFrame:
    df = _positioned_readings(spark, tables_dir, ["date"])
    return df.select("row_id", cal.is_weekend("date").alias("is_weekend"))


def cyclical_encoding(spark: SparkSession, tables_dir: str) -> DataFrame:
    df = _positioned_readings(spark, tables_dir, ["date"])
    return df.select("row_id", *[c.alias(n) for n, c in cal.cyclical("date").items()])


def comfort_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    df = tables.weather_obs(spark, tables_dir, ["date", "t", "u"])
    return df.select("date", "t", "u", comfort_expr("t", "u").alias("comfort"))


def rain_intensity(spark: SparkSession, tables_dir: str) -> DataFrame:
    df = tables.weather_obs(spark, tables_dir, ["date", "rr1", "rr3", "rr6", "rr12"])
    return df.select("date", "rr1", rain_expr().alias("rain_intensity"))


def interaction_columns(t: str = "t", time_col: str = "date") -> dict[str, Column]:
    """temp_hour = t * hour_sin, temp_hour_raw = t * hour, weekend_temp = t * is_weekend."""
    return {
        "temp_hour": F.col(t) * cal.cyclical(time_col)["hour_sin"],
        "temp_hour_raw": F.col(t) * F.hour(time_col),
        "weekend_temp": F.col(t) * cal.is_weekend(time_col),
    }


def interaction_terms(spark: SparkSession, tables_dir: str) -> DataFrame:
    pairs = alignment.counts_with_hourly_weather(spark, tables_dir, ["counter_id", "date"], ["t"])
    return pairs.select("counter_id", "date", *[c.alias(n) for n, c in interaction_columns().items()])


def log_target(spark: SparkSession, tables_dir: str) -> DataFrame:
    """ln(1 + count), its inverse, and whether the shipped label disagrees (> 1e-9)."""
    df = _positioned_readings(spark, tables_dir, ["bike_count", "log_bike_count"]).where(
        F.col("bike_count").isNotNull())
    lab = log_label("bike_count")
    mismatch = F.when(F.col("log_bike_count").isNull() | (F.abs(F.col("log_bike_count") - lab) > 1e-9), 1)
    return df.select("row_id", lab.alias("log_label"), inverse_log_label(lab).alias("back"),
                     mismatch.otherwise(0).cast("int").alias("mismatch"))


def holiday_flags(spark: SparkSession, tables_dir: str) -> DataFrame:
    df = tables.counter_hours(spark, tables_dir, ["counter_id", "date"])
    return flag_holidays(df, "date").select("counter_id", "date", "is_holiday")


def flag_above_mean_std(df: DataFrame, value: str, out: str) -> DataFrame:
    """Add ``out`` = 1 when ``value`` exceeds mean + sample std over all rows of ``df``.

    The threshold is one scalar aggregate, broadcast by the planner.
    """
    thr = df.agg(F.avg(value) + F.stddev_samp(value)).scalar()
    return df.withColumn(out, F.when(F.col(value) > thr, 1).otherwise(0).cast("int"))


def high_wind_flag(spark: SparkSession, tables_dir: str) -> DataFrame:
    df = tables.weather_obs(spark, tables_dir, ["date", "ff"])
    return flag_above_mean_std(df, "ff", "high_wind").select("date", "ff", "high_wind")


def standard_scale(spark: SparkSession, tables_dir: str, columns: Sequence[str] = ("t", "u", "ff"),
                   train_before: str = "2021-06-01") -> DataFrame:
    """Weather measures standardised with training-row (date < cut) mean and population std."""
    from velocast.models.stages import PopulationStandardScaler

    df = tables.weather_obs(spark, tables_dir, ["date", *columns])
    train = df.where(F.col("date") < F.lit(train_before).cast("timestamp"))
    model = PopulationStandardScaler(inputCols=list(columns)).fit(train)
    return model.transform(df).select("date", *columns)


def one_hot_encode(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Site indicators for test rows; categories are training sites in ascending order."""
    from velocast.models.encoding import fit_indicator_categories, indicator_array

    train = tables.counter_hours(spark, tables_dir, ["site_id"])
    test = tables.counter_hours_test(spark, tables_dir, ["counter_id", "date", "site_id"])
    cats = fit_indicator_categories(train, "site_id")
    return indicator_array(test, "site_id", cats, "indicators").select("counter_id", "date", "indicators")


# Feature lists of the full model input (names as used by the forecasting models).
CATEGORICAL_FEATURES = ["counter_name", "site_name", "is_weekend", "is_holiday"]
NUMERIC_FEATURES = [
    "year", "month", "day", "weekday", "hour", "day_of_week", "rain_intensity", "high_wind",
    "latitude", "longitude", "t", "ff", "pres", "rafper", "u", "vv", "rr1", "td", "ww", "raf10",
    "etat_sol", "temp_hour", "weekend_temp", "comfort_index", "hour_sin", "hour_cos",
    "day_of_week_sin", "day_of_week_cos", "month_sin", "month_cos", "covid_cases", "covid_rolling_7",
]


def add_features(readings: DataFrame, hourly_weather: DataFrame, daily_cases: DataFrame,
                 wind_threshold: Column | None = None) -> DataFrame:
    """Readings (counter_id, counter_name, site_name, date, latitude, longitude, ...)
    joined to hourly weather (inner, as the models train only where weather exists),
    plus calendar, holiday, cyclical, interaction, comfort, rain, wind and case features.

    ``wind_threshold`` fixes the high-wind cut (e.g. fitted on training rows);
    by default it is mean + sample std of this frame's wind.
    """
    df = joins.join_on_time(readings, hourly_weather, "date", "date", "inner")
    df = df.withColumns(cal.date_parts("date"))
    df = df.withColumn("is_weekend", cal.is_weekend("date"))
    df = flag_holidays(df, "date")
    df = df.withColumns(cal.cyclical("date"))
    inter = interaction_columns()
    df = df.withColumns({"temp_hour": inter["temp_hour"], "weekend_temp": inter["weekend_temp"],
                         "comfort_index": comfort_expr("t", "u"), "rain_intensity": rain_expr()})
    if wind_threshold is None:
        df = flag_above_mean_std(df, "ff", "high_wind")
    else:
        df = df.withColumn("high_wind", F.when(F.col("ff") > wind_threshold, 1).otherwise(0).cast("int"))
    df = joins.join_by_day(df, daily_cases)
    return df.drop("rr3", "rr6", "rr12")


def daily_case_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    return alignment.daily_cases_rolling(spark, tables_dir).select(
        "day", F.col("cases").alias("covid_cases"), F.col("rolling_avg_7").alias("covid_rolling_7"))


def wind_cut(spark: SparkSession, tables_dir: str, weather: DataFrame) -> Column:
    """Mean plus sample deviation of the wind over all training readings.

    Each hour's wind is weighted by its readings, so the readings are counted, not joined.
    """
    hours = tables.counter_hours(spark, tables_dir, ["date"]).groupBy("date").agg(F.count("*").alias("n"))
    n, ff = F.col("n"), F.col("ff")
    total, mean = F.sum(n), F.sum(n * ff) / F.sum(n)
    spread = F.sqrt(F.greatest(F.sum(n * ff * ff) - total * mean * mean, F.lit(0.0)) / (total - 1))
    return weather.select("date", "ff").join(hours, "date").agg(mean + spread).scalar()


def build_feature_table(spark: SparkSession, tables_dir: str, test: bool = False) -> DataFrame:
    """Model input: one row per reading that has weather, keys, label and 36 features.

    ``test`` builds the same features for the rows to score (no label).
    """
    base = ["counter_id", "counter_name", "site_name", "date", "latitude", "longitude"]
    if test:
        readings = tables.counter_hours_test(spark, tables_dir, base)
    else:
        readings = tables.counter_hours(spark, tables_dir, base + ["log_bike_count"])
    # Both inputs are bounded by the calendar (one station, one country), so
    # each is computed once rather than at every use in the plan.
    weather = materialize(alignment.prepare_weather_hourly(spark, tables_dir))
    # Rows to score are flagged by the same cut as the rows that the models learn from.
    feats = add_features(readings, weather, materialize(daily_case_features(spark, tables_dir)), wind_cut(spark, tables_dir, weather))
    label = [] if test else ["log_bike_count"]
    return feats.select("counter_id", "date", *CATEGORICAL_FEATURES, *NUMERIC_FEATURES, *label)


def exploration_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All-numeric table of complete rows: readings, valid daily cases and raw weather.

    Readings get their day's non-negative case count and the seven-row case
    mean; weather reports are left-joined on equal time (sparse columns
    dropped first, rain clamped); rows with any null are dropped; text is
    dropped and times become epoch seconds.
    """
    readings = tables.counter_hours(spark, tables_dir, ["site_id", "date", "bike_count", "log_bike_count",
                                                         "latitude", "longitude"])
    daily = alignment.french_daily(spark, tables_dir).where(F.col("cases") >= 0)
    daily = timeseries.rolling_mean_rows(daily, "cases", ["day"], out="covid_rolling_7").select(
        "day", F.col("cases").alias("covid_cases"), "covid_rolling_7")
    df = joins.join_by_day(readings, daily)
    raw = tables.weather_obs(spark, tables_dir)
    kept = [c for c in clean.drop_sparse_columns(raw).columns if c not in ("numer_sta",)]
    weather = clean.clamp_negative_columns(raw.select(*kept), ["rr1", "rr3", "rr6", "rr12"])
    df = joins.join_on_time(df, weather, how="left")
    df = df.withColumn("hour", F.hour("date"))
    return clean.coerce_numeric(clean.drop_null_rows(df))


# Reference SQL (DuckDB, tables as views under their names) for result checks.
COMFORT_INDEX_SQL = "SELECT date, t, u, t - 0.55 * (1 - u / 100) * (t - 14) AS comfort FROM weather_obs"

RAIN_INTENSITY_SQL = """
SELECT date, rr1, ((CASE WHEN rr1 > 0 THEN 1 ELSE 0 END) + (CASE WHEN rr3 > 0 THEN 1 ELSE 0 END)
  + (CASE WHEN rr6 > 0 THEN 1 ELSE 0 END) + (CASE WHEN rr12 > 0 THEN 1 ELSE 0 END))::INT AS rain_intensity
FROM weather_obs
"""

HIGH_WIND_FLAG_SQL = """
SELECT date, ff, (CASE WHEN ff > (SELECT avg(ff) + stddev_samp(ff) FROM weather_obs) THEN 1 ELSE 0 END)::INT
  AS high_wind FROM weather_obs
"""

INTERACTION_TERMS_SQL = """
SELECT c.counter_id, c.date, w.t * sin(2 * pi() * hour(c.date) / 24) AS temp_hour,
  w.t * hour(c.date) AS temp_hour_raw, w.t * (CASE WHEN isodow(c.date) >= 6 THEN 1 ELSE 0 END) AS weekend_temp
FROM counter_hours c JOIN (SELECT date, avg(t) AS t FROM weather_obs GROUP BY date) w ON c.date = w.date
"""

LOG_TARGET_SQL = """
SELECT row_id, ln(1 + bike_count) AS log_label, exp(ln(1 + bike_count)) - 1 AS back,
  (log_bike_count IS NULL OR abs(log_bike_count - ln(1 + bike_count)) > 1e-9)::INT AS mismatch
FROM (SELECT *, row_number() OVER () - 1 AS row_id FROM counter_hours) WHERE bike_count IS NOT NULL
"""

DATE_PARTS_SQL = """
SELECT row_number() OVER () - 1 AS row_id, year(date)::INT AS year, month(date)::INT AS month, day(date)::INT AS day,
  (isodow(date) - 1)::INT AS weekday, hour(date)::INT AS hour, (isodow(date) - 1)::INT AS day_of_week
FROM counter_hours
"""

# The movable days are written out for the years of the readings: 2020 and 2021.
PUBLIC_HOLIDAY_SQL = """(strftime(date, '%m-%d') IN ('01-01', '05-01', '05-08', '07-14', '08-15', '11-01', '11-11', '12-25')
  OR CAST(date AS DATE) IN ('2020-04-13', '2020-05-21', '2020-06-01', '2021-04-05', '2021-05-13', '2021-05-24'))"""

HOLIDAY_FLAGS_SQL = f"SELECT counter_id, date, {PUBLIC_HOLIDAY_SQL}::INT AS is_holiday FROM counter_hours"

HOLIDAY_EFFECT_SQL = f"""
SELECT site_id, h AS holiday_mean, w AS workday_mean, h / nullif(w, 0) AS ratio FROM (
  SELECT site_id, avg(bike_count) FILTER (WHERE isodow(date) < 6 AND {PUBLIC_HOLIDAY_SQL}) AS h,
    avg(bike_count) FILTER (WHERE isodow(date) < 6 AND NOT {PUBLIC_HOLIDAY_SQL}) AS w FROM counter_hours GROUP BY 1)
"""
