"""Profiling and distribution jobs over readings and weather reports."""

from __future__ import annotations

import functools
import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from velocast.functions import calendar as cal
from velocast.operators import clean, profile
from velocast.operators.ordering import top_k
from velocast.plans import alignment
from velocast.sources import tables
from velocast.sources.ingest import parse_report_days

# Weather measures compared pairwise in the correlation profile.
CORRELATION_MEASURES = ["t", "td", "u", "ff", "pres", "vv", "rr1", "niv_bar"]
# Weather measures drawn as one series each.
SERIES_MEASURES = ["t", "u", "ff", "rr1", "pmer"]


def profile_schema(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profile.profile_schema(tables.counter_hours(spark, tables_dir))


def describe_numeric(spark: SparkSession, tables_dir: str) -> DataFrame:
    df = tables.weather_obs(spark, tables_dir)
    return profile.describe_numeric(df, profile.numeric_columns(df))


def null_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profile.null_counts(tables.weather_obs(spark, tables_dir))


def null_percentages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profile.null_percentages(tables.weather_obs(spark, tables_dir))


def distinct_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profile.distinct_counts(tables.counter_hours(spark, tables_dir))


def rows_per_site(spark: SparkSession, tables_dir: str) -> DataFrame:
    df = tables.counter_hours(spark, tables_dir, ["site_name"])
    return profile.value_counts(df, "site_name")


def geo_centroid(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean location over all readings (counters weighted by their row counts)."""
    df = tables.counter_hours(spark, tables_dir, ["latitude", "longitude"])
    return df.agg(F.avg("latitude").alias("latitude"), F.avg("longitude").alias("longitude"),
                  F.count(F.lit(1)).alias("n"))


def time_extent(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Row count, first and last reading time of the training and scoring tables."""
    parts = []
    for name in ("counter_hours", "counter_hours_test"):
        df = tables.read_table(spark, tables_dir, name, ["date"])
        parts.append(df.agg(F.lit(name).alias("table"), F.count(F.lit(1)).alias("n"),
                            F.min("date").alias("first"), F.max("date").alias("last")))
    return parts[0].unionByName(parts[1])


def network_total_by_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    df = tables.counter_hours(spark, tables_dir, ["date", "bike_count"])
    return df.groupBy("date").agg(F.coalesce(F.sum("bike_count"), F.lit(0.0)).alias("total"),
                                  F.count(F.lit(1)).alias("n_rows"))


def top_counters(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The k (site_name, counter_name) pairs with the largest total count, ranked."""
    df = tables.counter_hours(spark, tables_dir, ["site_name", "counter_name", "bike_count"])
    totals = df.groupBy("site_name", "counter_name").agg(
        F.coalesce(F.sum("bike_count"), F.lit(0.0)).alias("total"))
    ranked = top_k(totals, k, [F.col("total").desc(), F.col("site_name").asc(), F.col("counter_name").asc()])
    return ranked.select("rank", "site_name", "counter_name", "total")


def histogram(spark: SparkSession, tables_dir: str, bins: int = 10) -> DataFrame:
    df = tables.counter_hours(spark, tables_dir, ["log_bike_count"])
    return profile.histogram(df, "log_bike_count", bins)


def kernel_density(spark: SparkSession, tables_dir: str) -> DataFrame:
    df = tables.counter_hours(spark, tables_dir, ["log_bike_count"])
    return profile.kernel_density(df, "log_bike_count")


def box_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    df = tables.counter_hours(spark, tables_dir, ["site_id", "bike_count"])
    return profile.box_stats(df, "bike_count", ["site_id"])


def box_stats_by_rain(spark: SparkSession, tables_dir: str) -> DataFrame:
    pairs = alignment.counts_with_hourly_weather(spark, tables_dir, ["date", "log_bike_count"], ["rr1"])
    pairs = pairs.where((F.col("rr1") > 0) & F.col("log_bike_count").isNotNull())
    return profile.box_stats(pairs, "log_bike_count", ["rr1"]).drop("outliers")


def box_plot_outliers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The rows behind the outlier points of the box plots of counts, temperature, wind and French cases.

    Weather rows count where every column that is filled in at least 80 % of the reports is filled.
    """
    reports = tables.weather_obs(spark, tables_dir)
    weather = clean.drop_null_rows(reports, clean.drop_sparse_columns(reports).columns)
    cases = tables.daily_cases(spark, tables_dir, ["countriesAndTerritories", "dateRep", "cases"]).where("countriesAndTerritories = 'France' AND cases >= 0")
    cases = parse_report_days(cases).withColumn("date", F.col("day").cast("timestamp"))
    readings = tables.counter_hours(spark, tables_dir, ["counter_id", "date", "bike_count"])
    measured = [("bike_count", readings, F.col("counter_id")), ("t", weather, F.col("numer_sta").cast("string")),
                ("ff", weather, F.col("numer_sta").cast("string")), ("cases", cases, F.lit("France"))]
    found = [profile.outlier_rows(df, m).select(F.lit(m).alias("measure"), source.alias("source"), "date", F.col(m).cast("double").alias("value"), "side")
             for m, df, source in measured]
    return functools.reduce(DataFrame.unionByName, found)


def hexbin_counts(spark: SparkSession, tables_dir: str, gridsize: int = 30) -> DataFrame:
    pairs = alignment.counts_with_hourly_weather(spark, tables_dir, ["date", "log_bike_count"], ["t"])
    return profile.hexbin_counts(pairs, "t", "log_bike_count", gridsize)


def correlation_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    df = tables.weather_obs(spark, tables_dir, CORRELATION_MEASURES)
    return profile.correlation_long(df, CORRELATION_MEASURES)


def weather_measure_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(measure, date, value): one series per measure, repeated times averaged."""
    df = tables.weather_obs(spark, tables_dir, ["date", *SERIES_MEASURES])
    long = df.unpivot(["date"], SERIES_MEASURES, "measure", "value").where(F.col("value").isNotNull())
    return long.groupBy("measure", "date").agg(F.avg("value").alias("value"))


def approx_distinct_counters_per_day(spark: SparkSession, tables_dir: str, rsd: float = 0.01) -> DataFrame:
    df = tables.counter_hours(spark, tables_dir, ["counter_id", "date"])
    return df.groupBy(F.to_date("date").alias("day")).agg(
        F.approx_count_distinct("counter_id", rsd).alias("counters"))


def approx_count_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    df = tables.counter_hours(spark, tables_dir, ["counter_id", "bike_count"])
    return profile.approx_quantiles(df, "bike_count", ["counter_id"], [0.5, 0.95], ["p50", "p95"])


def counter_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per counter: span, hours present, missing hours inside the span, zero hours, null rows.

    Two-level aggregation: first per (counter, hour), then per counter, so a
    counter's distinct hours are never gathered in one place.
    """
    df = tables.counter_hours(spark, tables_dir, ["counter_id", "date", "bike_count"])
    per_hour = df.groupBy("counter_id", "date").agg(
        F.max(F.when(F.col("bike_count") == 0, 1).otherwise(0)).alias("_zero"),
        F.count_if(F.col("bike_count").isNull()).alias("_nulls"))
    per_counter = per_hour.groupBy("counter_id").agg(
        F.min("date").alias("first"), F.max("date").alias("last"),
        F.count(F.lit(1)).alias("hours"), F.sum("_zero").alias("zero_hours"),
        F.sum("_nulls").alias("null_rows"))
    span_hours = F.floor((F.unix_seconds("last") - F.unix_seconds("first")) / 3600) + 1
    return per_counter.select("counter_id", "first", "last", "hours",
                              (span_hours - F.col("hours")).cast("long").alias("missing"),
                              F.col("zero_hours").cast("long"), F.col("null_rows").cast("long"))


def weekday_means(readings: DataFrame) -> DataFrame:
    """Mean non-null count per day name."""
    return readings.groupBy(cal.day_name("date").alias("day_name")).agg(F.avg("bike_count").alias("mean_count"))


def weekday_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Seven rows Monday..Sunday with the mean hourly count of readings on that weekday."""
    df = tables.counter_hours(spark, tables_dir, ["date", "bike_count"])
    means = df.groupBy(cal.weekday("date").alias("weekday")).agg(F.avg("bike_count").alias("mean_count"))
    grid = spark.range(7).select(F.col("id").cast("int").alias("weekday"),
                                 F.element_at(F.array(*[F.lit(d) for d in cal.DAY_NAMES]),
                                              (F.col("id") + 1).cast("int")).alias("day_name"))
    return grid.join(means, "weekday", "left").select("weekday", "day_name", "mean_count")


def hourly_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    df = tables.counter_hours(spark, tables_dir, ["date", "log_bike_count"])
    return df.groupBy(F.hour("date").cast("int").alias("hour")).agg(F.avg("log_bike_count").alias("mean_log"))


def _holiday_means(readings: DataFrame, keys: list) -> DataFrame:
    """Mean count on holiday weekdays and on other weekdays per key, null when there are none, and their ratio."""
    from velocast.functions.holidays import flag_holidays

    weekday = cal.weekday("date") < 5
    mean_of = lambda flag: F.avg(F.when(weekday & (F.col("is_holiday") == flag), F.col("bike_count")))
    res = flag_holidays(readings, "date").groupBy(*keys).agg(mean_of(1).alias("holiday_mean"), mean_of(0).alias("workday_mean"))
    return res.withColumn("ratio", F.when(F.col("workday_mean") != 0, F.col("holiday_mean") / F.col("workday_mean")))


def holiday_effect(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per site: mean hourly count on holiday weekdays vs other weekdays, and their ratio."""
    return _holiday_means(tables.counter_hours(spark, tables_dir, ["site_id", "date", "bike_count"]), ["site_id"])


def holiday_effect_by_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per site and hour of day: mean count on holiday weekdays vs other weekdays, and
    their ratio; shows whether holidays flatten the commuting peaks."""
    readings = tables.counter_hours(spark, tables_dir, ["site_id", "date", "bike_count"])
    return _holiday_means(readings, ["site_id", F.hour("date").alias("hour")])


NUMERIC_COLUMNS = ["site_id", "bike_count", "latitude", "longitude", "log_bike_count"]


def _column_bounds(df: DataFrame, columns: list[str]) -> dict[str, tuple]:
    """(count, min, max, sample std) of each column's non-null values, in one pass; columns without any are left out."""
    row = df.agg(*[F.struct(F.count(c), F.min(c), F.max(c), F.stddev_samp(c)).alias(c) for c in columns]).first()
    return {c: tuple(row[c]) for c in columns if row[c][0]}


def _bins(df: DataFrame, edges: dict[str, tuple[float, float]], bins: int) -> DataFrame:
    """Number of values per (``column``, ``bin``) of equal widths between a column's edges; empty bins stay."""
    place = lambda c, a, b: F.struct(F.lit(c).alias("column"), F.least(F.floor(bins * (F.col(c) - a) / (b - a)), F.lit(bins - 1)).cast("int").alias("bin"))
    long = df.select(F.explode(F.array(*[F.when(F.col(c).isNotNull(), place(c, a, b)) for c, (a, b) in edges.items()])).alias("v")).where("v is not null").select("v.*")
    grid = df.sparkSession.createDataFrame([(c, i) for c in edges for i in range(bins)], "column string, bin int")
    return grid.join(long.groupBy("column", "bin").agg(F.count("*").alias("n")), ["column", "bin"], "left").na.fill(0, ["n"])


def numeric_histograms(spark: SparkSession, tables_dir: str, bins: int = 20) -> DataFrame:
    """Equal-width histograms of all numeric columns of the readings; a constant column gets half a unit on each side."""
    df = tables.counter_hours(spark, tables_dir, NUMERIC_COLUMNS)
    edges = {c: (float(lo), float(hi)) if lo != hi else (lo - 0.5, hi + 0.5) for c, (_, lo, hi, _) in _column_bounds(df, NUMERIC_COLUMNS).items()}
    if not edges:
        return spark.createDataFrame([], "column string, bin int, lo double, hi double, n bigint")
    bounds = F.create_map(*[x for c, (a, b) in edges.items() for x in (F.lit(c), F.struct(F.lit(a).alias("a"), F.lit(b).alias("b")))])
    edge = lambda i: F.when(i == bins, F.col("s.b")).otherwise(F.col("s.a") + i * (F.col("s.b") - F.col("s.a")) / bins)
    return _bins(df, edges, bins).withColumn("s", bounds[F.col("column")]).select(
        "column", "bin", edge(F.col("bin")).alias("lo"), edge(F.col("bin") + 1).alias("hi"), "n")


def count_distribution(spark: SparkSession, tables_dir: str, bars: int = 50, points: int = 200) -> DataFrame:
    """Histogram bars of counts and log counts, each with a Gaussian density curve on the bars' scale."""
    measures = ["bike_count", "log_bike_count"]
    df = tables.counter_hours(spark, tables_dir, measures)
    known = {c: s for c, s in _column_bounds(df, measures).items() if s[1] != s[2]}
    out = spark.createDataFrame([], "measure string, kind string, i int, x double, y double")
    if not known:
        return out
    for c, (n, lo, hi, sd) in known.items():
        width, h = (hi - lo) / bars, sd * n ** -0.2
        bar = _bins(df, {c: (lo, hi)}, bars).select(F.col("column").alias("measure"), F.lit("bar").alias("kind"), F.col("bin").alias("i"),
                                                    (lo + F.col("bin") * width).alias("x"), F.col("n").cast("double").alias("y"))
        # Equal values are counted first, so the work is distinct values times points.
        values = df.where(F.col(c).isNotNull()).groupBy(F.col(c).alias("v")).agg(F.count("*").alias("w"))
        x = F.when(F.col("i") == points - 1, hi).otherwise(lo + F.col("i") * (hi - lo) / (points - 1))
        curve = values.select("v", "w", F.explode(F.sequence(F.lit(0), F.lit(points - 1))).alias("i")).groupBy("i").agg(
            F.sum(F.col("w") * F.exp(-F.pow((x - F.col("v")) / h, 2) / 2)).alias("k"))
        y = F.col("k") * width / (h * math.sqrt(2 * math.pi))
        out = out.union(bar).union(curve.select(F.lit(c), F.lit("curve"), "i", x, F.when(y >= 1e-9, y).otherwise(0.0)))
    return out


def describe_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Summary statistics of every numeric and time column of the readings; times as seconds since 1970, without a deviation."""
    times = ["date", "counter_installation_date"]
    df = tables.counter_hours(spark, tables_dir, [*NUMERIC_COLUMNS, *times])
    stats = profile.describe_numeric(df, [*NUMERIC_COLUMNS, *times])
    every = spark.createDataFrame([(c,) for c in [*NUMERIC_COLUMNS, *times]], "column string")  # also of an empty table
    return every.join(stats, "column", "left").na.fill(0, ["count"]).withColumn("std", F.when(~F.col("column").isin(times), F.col("std")))


# Reference SQL (DuckDB, tables as views under their names) for result checks.
ROWS_PER_SITE_SQL = "SELECT site_name, count(*) AS n FROM counter_hours WHERE site_name IS NOT NULL GROUP BY 1"

GEO_CENTROID_SQL = "SELECT avg(latitude) AS latitude, avg(longitude) AS longitude, count(*) AS n FROM counter_hours"

TIME_EXTENT_SQL = """
SELECT 'counter_hours' AS "table", count(*) AS n, min(date) AS first, max(date) AS last FROM counter_hours
UNION ALL
SELECT 'counter_hours_test', count(*), min(date), max(date) FROM counter_hours_test
"""

NETWORK_TOTAL_BY_HOUR_SQL = """
SELECT date, coalesce(sum(bike_count), 0.0) AS total, count(*) AS n_rows FROM counter_hours GROUP BY date
"""

TOP_COUNTERS_SQL = """
SELECT (row_number() OVER (ORDER BY total DESC, site_name, counter_name))::INT AS rank,
  site_name, counter_name, total
FROM (SELECT site_name, counter_name, coalesce(sum(bike_count), 0.0) AS total
      FROM counter_hours GROUP BY 1, 2)
ORDER BY total DESC, site_name, counter_name LIMIT 10
"""

HOURLY_PROFILE_SQL = """
SELECT hour(date)::INT AS hour, avg(log_bike_count) AS mean_log FROM counter_hours GROUP BY 1
"""

WEEKDAY_PROFILE_SQL = """
SELECT d.weekday, d.day_name, m.mean_count
FROM (SELECT i::INT AS weekday,
             ['Monday','Tuesday','Wednesday','Thursday','Friday','Saturday','Sunday'][i + 1] AS day_name
      FROM range(7) t(i)) d
LEFT JOIN (SELECT isodow(date) - 1 AS weekday, avg(bike_count) AS mean_count
           FROM counter_hours GROUP BY 1) m ON d.weekday = m.weekday
"""

BOX_STATS_SQL = """
WITH v AS (SELECT site_id, bike_count AS x FROM counter_hours WHERE bike_count IS NOT NULL),
q AS (SELECT site_id, count(*) AS n, quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.5) AS median,
             quantile_cont(x, 0.75) AS q3 FROM v GROUP BY 1)
SELECT q.site_id, q.n, q.q1, q.median, q.q3,
  min(x) FILTER (WHERE x >= q1 - 1.5 * (q3 - q1)) AS lo_whisker,
  max(x) FILTER (WHERE x <= q3 + 1.5 * (q3 - q1)) AS hi_whisker,
  count(*) FILTER (WHERE x < q1 - 1.5 * (q3 - q1) OR x > q3 + 1.5 * (q3 - q1)) AS outliers
FROM q JOIN v USING (site_id) GROUP BY q.site_id, q.n, q.q1, q.median, q.q3
"""

def _per_column_sql(table: str, columns: list[str], agg: str, value: str) -> str:
    """One row per column of ``table``: (column, agg over that column)."""
    parts = [f"SELECT '{c}' AS \"column\", {agg.format(c=f'\"{c}\"')} AS {value} FROM {table}"
             for c in columns]
    return "\nUNION ALL ".join(parts)


_WEATHER_COLUMNS = [f.name for f in tables.WEATHER_OBS.fields]
_COUNTER_COLUMNS = [f.name for f in tables.COUNTER_HOURS.fields]

NULL_COUNTS_SQL = (
    "SELECT * FROM (" + _per_column_sql("weather_obs", _WEATHER_COLUMNS, "count(*) - count({c})", "nulls")
    + ") WHERE nulls > 0")

NULL_PERCENTAGES_SQL = (
    "SELECT (row_number() OVER (ORDER BY pct DESC, \"column\"))::INT AS rank, \"column\", pct FROM ("
    + _per_column_sql("weather_obs", _WEATHER_COLUMNS, "100.0 * (count(*) - count({c})) / count(*)", "pct")
    + ")")

DISTINCT_COUNTS_SQL = _per_column_sql("counter_hours", _COUNTER_COLUMNS, "count(DISTINCT {c})", "distinct")

WEATHER_MEASURE_SERIES_SQL = """
SELECT measure, date, avg(value) AS value FROM (
  UNPIVOT (SELECT date, t, u, ff, rr1, pmer FROM weather_obs) ON t, u, ff, rr1, pmer
  INTO NAME measure VALUE value)
WHERE value IS NOT NULL GROUP BY measure, date
"""

COUNTER_COVERAGE_SQL = """
WITH h AS (SELECT counter_id, date, max(CASE WHEN bike_count = 0 THEN 1 ELSE 0 END) AS z,
                  count(*) FILTER (WHERE bike_count IS NULL) AS nulls
           FROM counter_hours GROUP BY 1, 2)
SELECT counter_id, min(date) AS first, max(date) AS last, count(*) AS hours,
  (date_diff('hour', min(date), max(date)) + 1 - count(*)) AS missing,
  sum(z)::BIGINT AS zero_hours, sum(nulls)::BIGINT AS null_rows
FROM h GROUP BY counter_id
"""

NUMERIC_HISTOGRAMS_SQL = "\nUNION ALL ".join(f"""SELECT '{c}' AS "column", b.i::INT AS bin, a + b.i * (z - a) / 20 AS lo, a + (b.i + 1) * (z - a) / 20 AS hi,
  (SELECT count(*) FROM counter_hours WHERE {c} IS NOT NULL AND least(floor(20 * ({c} - a) / (z - a)), 19) = b.i) AS n
FROM (SELECT CASE WHEN min({c}) = max({c}) THEN min({c}) - 0.5 ELSE min({c})::DOUBLE END AS a,
             CASE WHEN min({c}) = max({c}) THEN max({c}) + 0.5 ELSE max({c})::DOUBLE END AS z FROM counter_hours), range(20) b(i)"""
                                            for c in NUMERIC_COLUMNS)

DESCRIBE_READINGS_SQL = "\nUNION ALL ".join(f"""SELECT '{c}' AS "column", count(v) AS count, avg(v) AS mean, {'NULL' if 'date' in c else 'stddev_samp(v)'} AS std,
  min(v) AS min, quantile_cont(v, 0.25) AS q25, quantile_cont(v, 0.5) AS q50, quantile_cont(v, 0.75) AS q75, max(v) AS max
FROM (SELECT {f'epoch({c})' if 'date' in c else f'{c}::DOUBLE'} AS v FROM counter_hours)"""
                                           for c in [*NUMERIC_COLUMNS, "date", "counter_installation_date"])

COUNT_DISTRIBUTION_SQL = "\nUNION ALL ".join(f"""SELECT * FROM (
WITH s AS (SELECT min({c}) AS lo, max({c}) AS hi, (max({c}) - min({c})) / 50 AS w, stddev_samp({c}) * count({c}) ** -0.2 AS h FROM counter_hours),
v AS (SELECT {c} AS v, count(*) AS n FROM counter_hours WHERE {c} IS NOT NULL GROUP BY 1)
SELECT '{c}' AS measure, 'bar' AS kind, b.i::INT AS i, lo + b.i * w AS x,
  coalesce((SELECT sum(n) FROM v WHERE least(floor(50 * (v - lo) / (hi - lo)), 49) = b.i), 0)::DOUBLE AS y FROM s, range(50) b(i)
UNION ALL
SELECT '{c}', 'curve', i, x, CASE WHEN y < 1e-9 THEN 0 ELSE y END FROM (
  SELECT p.i::INT AS i, any_value(lo + p.i * (hi - lo) / 199) AS x,
    any_value(w / (h * sqrt(2 * pi()))) * sum(n * exp(-pow((lo + p.i * (hi - lo) / 199 - v) / h, 2) / 2)) AS y
  FROM s, v, range(200) p(i) GROUP BY p.i))""" for c in ["bike_count", "log_bike_count"])

KERNEL_DENSITY_SQL = """
WITH s AS (SELECT count(y) AS n, stddev_samp(y) * count(y) ** -0.2 AS h, min(y) AS a, max(y) AS z FROM (SELECT log_bike_count AS y FROM counter_hours)),
v AS (SELECT log_bike_count AS y, count(*) AS w FROM counter_hours WHERE log_bike_count IS NOT NULL GROUP BY 1),
p AS (SELECT i, a - 3 * h + i * (z - a + 6 * h) / 199 AS x, n, h FROM s, range(200) r(i))
SELECT i::INT AS i, any_value(x) AS x, sum(w * exp(-pow((x - y) / h, 2) / 2)) / any_value(n * h * sqrt(2 * pi())) AS density FROM p, v GROUP BY i
"""

PROFILE_SCHEMA_SQL = "\nUNION ALL ".join(
    f"""SELECT '{f.name}' AS "column", '{f.dataType.simpleString().replace("_ntz", "")}' AS type, count({f.name}) AS non_null FROM counter_hours"""
    for f in tables.COUNTER_HOURS.fields)

BOX_PLOT_OUTLIERS_SQL = """
WITH w AS (SELECT row_number() OVER () AS i, * FROM weather_obs),
cells AS (UNPIVOT (SELECT * EXCLUDE (date, numer_sta) FROM w) ON COLUMNS(* EXCLUDE i) INTO NAME c VALUE v),
kept AS (SELECT c FROM cells GROUP BY c HAVING count(*) >= 0.8 * (SELECT count(*) FROM w)),
filled AS (SELECT w.* FROM w JOIN (SELECT i FROM cells WHERE c IN (SELECT c FROM kept) GROUP BY i
  HAVING count(*) = (SELECT count(*) FROM kept)) f ON f.i = w.i),
measured AS (
  SELECT 'bike_count' AS measure, counter_id AS source, date, bike_count AS value FROM counter_hours
  UNION ALL SELECT 't', numer_sta::VARCHAR, date, t FROM filled
  UNION ALL SELECT 'ff', numer_sta::VARCHAR, date, ff FROM filled
  UNION ALL SELECT 'cases', 'France', strptime(dateRep, '%d/%m/%Y'), cases FROM daily_cases
    WHERE countriesAndTerritories = 'France' AND cases >= 0),
fences AS (SELECT measure, quantile_cont(value, 0.25) AS q1, quantile_cont(value, 0.75) AS q3 FROM measured GROUP BY measure)
SELECT measure, source, date, value, CASE WHEN value < q1 THEN 'low' ELSE 'high' END AS side
FROM measured JOIN fences USING (measure)
WHERE value < q1 - 1.5 * (q3 - q1) - 1e-6 OR value > q3 + 1.5 * (q3 - q1) + 1e-6
"""
