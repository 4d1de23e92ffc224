"""Calendar rollups: weekly and monthly totals and means, case sums, trend line."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from velocast.functions import calendar as cal
from velocast.operators import timeseries
from velocast.sources import ingest, tables


def weekly_sum(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Network total per Monday-Sunday week labelled by its Sunday; empty weeks 0."""
    df = tables.counter_hours(spark, tables_dir, ["date", "bike_count"])
    res = timeseries.resample_weekly(df, "date", {"total": F.sum("bike_count")})
    return res.select("week_end", F.coalesce(F.col("total"), F.lit(0.0)).alias("total"))


def weekly_mean(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean count and mean log count per week; empty weeks null."""
    df = tables.counter_hours(spark, tables_dir, ["date", "bike_count", "log_bike_count"])
    return timeseries.resample_weekly(
        df, "date", {"mean_count": F.avg("bike_count"), "mean_log": F.avg("log_bike_count")})


def monthly_mean(spark: SparkSession, tables_dir: str) -> DataFrame:
    df = tables.counter_hours(spark, tables_dir, ["date", "bike_count"])
    return timeseries.resample_monthly(df, "date", {"mean_count": F.avg("bike_count")})


def french_case_rows(spark: SparkSession, tables_dir: str, country: str = "France") -> DataFrame:
    """Distinct case rows of one country with their parsed report day."""
    rows = ingest.country_rows(tables.daily_cases(spark, tables_dir), country).distinct()
    return ingest.parse_report_days(rows).where(F.col("day").isNotNull())


def monthly_case_sum(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cases per observed month ('YYYY-MM'); no gap filling; 0 when all null."""
    rows = french_case_rows(spark, tables_dir)
    return rows.groupBy(cal.month_label("day").alias("month")).agg(
        F.coalesce(F.sum("cases"), F.lit(0)).cast("long").alias("cases"))


def weekly_cases_vs_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean daily cases and mean log count per observed week ('Mon/Sun' label)."""
    cases = french_case_rows(spark, tables_dir).groupBy(cal.week_label("day").alias("week")).agg(
        F.avg("cases").alias("mean_cases"))
    counts = tables.counter_hours(spark, tables_dir, ["date", "log_bike_count"]).groupBy(
        cal.week_label("date").alias("week")).agg(F.avg("log_bike_count").alias("mean_log"))
    return cases.join(counts, "week", "full").select("week", "mean_cases", "mean_log")


def lagged_line(weeks: DataFrame, lags: int = 8) -> DataFrame:
    """Line of ``mean_log`` on the ``mean_cases`` of ``lag`` calendar weeks before, for each lag from 0 to ``lags``.

    ``weeks`` has one row per Monday ``start``. ``slope`` and ``intercept`` are null without two
    different case means, ``r`` also without two different log means.
    """
    lag, nothing = F.explode(F.sequence(F.lit(0), F.lit(lags))), F.lit(None).cast("double")
    sides = F.array(F.struct(F.col("start").alias("week"), F.col("mean_log").alias("y"), nothing.alias("x")),
                    F.struct(F.date_add("start", F.col("lag") * 7).alias("week"), nothing.alias("y"), F.col("mean_cases").alias("x")))
    paired = weeks.select("*", lag.alias("lag")).select("lag", F.inline(sides)).groupBy("lag", "week").agg(F.max("x").alias("x"), F.max("y").alias("y"))
    fit = paired.groupBy("lag").agg(F.regr_count("y", "x").alias("n"), F.regr_sxx("y", "x").alias("sxx"), F.regr_syy("y", "x").alias("syy"),
                                    F.regr_sxy("y", "x").alias("sxy"), F.regr_avgx("y", "x").alias("x"), F.regr_avgy("y", "x").alias("y"))
    slope = F.when(F.col("sxx") > 0, F.col("sxy") / F.col("sxx"))
    every = weeks.sparkSession.range(lags + 1).select(F.col("id").cast("int").alias("lag")).join(fit, "lag", "left")
    return every.select("lag", F.coalesce("n", F.lit(0)).alias("n"), slope.alias("slope"), (F.col("y") - slope * F.col("x")).alias("intercept"),
                        F.when((F.col("sxx") > 0) & (F.col("syy") > 0), F.col("sxy") / F.sqrt(F.col("sxx") * F.col("syy"))).alias("r"))


def case_lag_fit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether rising case numbers lower traffic, and after how many weeks: a line per lag of 0 to 8 weeks."""
    weeks = weekly_cases_vs_counts(spark, tables_dir)
    return lagged_line(weeks.withColumn("start", F.to_date(F.substring("week", 1, 10))))


def weekly_trend_line(spark: SparkSession, tables_dir: str) -> DataFrame:
    """OLS line through weekly mean counts against week index x = 0, 1, ...

    The weekly table is bounded by the calendar, so its index window is small.
    """
    weeks = weekly_mean(spark, tables_dir).where(F.col("mean_count").isNotNull())
    weeks = weeks.withColumn("x", (F.row_number().over(Window.orderBy("week_end")) - 1).cast("long"))
    fit = weeks.agg(F.struct(F.regr_slope("mean_count", "x").alias("b"),
                             F.regr_intercept("mean_count", "x").alias("a")).alias("s")).scalar()
    weeks = weeks.withColumn("_fit", fit)
    b, a = F.col("_fit.b"), F.col("_fit.a")
    return weeks.select("week_end", "x", "mean_count", (a + b * F.col("x")).alias("fitted"),
                        b.alias("slope"), a.alias("intercept"))


# Reference SQL (DuckDB, tables as views under their names) for result checks.
_WEEK_END = "(CAST(date AS DATE) + CAST(7 - isodow(date) AS INTEGER))"

WEEKLY_SUM_SQL = f"""
WITH w AS (SELECT {_WEEK_END} AS week_end, sum(bike_count) AS total FROM counter_hours GROUP BY 1),
g AS (SELECT CAST(unnest(range(min(week_end), max(week_end) + INTERVAL 1 DAY, INTERVAL 7 DAY)) AS DATE)
      AS week_end FROM w)
SELECT g.week_end, coalesce(w.total, 0.0) AS total FROM g LEFT JOIN w USING (week_end)
"""

WEEKLY_MEAN_SQL = f"""
WITH w AS (SELECT {_WEEK_END} AS week_end, avg(bike_count) AS mean_count, avg(log_bike_count) AS mean_log
           FROM counter_hours GROUP BY 1),
g AS (SELECT CAST(unnest(range(min(week_end), max(week_end) + INTERVAL 1 DAY, INTERVAL 7 DAY)) AS DATE)
      AS week_end FROM w)
SELECT g.week_end, w.mean_count, w.mean_log FROM g LEFT JOIN w USING (week_end)
"""

MONTHLY_MEAN_SQL = """
WITH m AS (SELECT last_day(date) AS month_end, avg(bike_count) AS mean_count FROM counter_hours GROUP BY 1),
g AS (SELECT last_day(unnest(range(date_trunc('month', min(month_end)),
                                    date_trunc('month', max(month_end)) + INTERVAL 1 DAY,
                                    INTERVAL 1 MONTH))) AS month_end FROM m)
SELECT g.month_end, m.mean_count FROM g LEFT JOIN m USING (month_end)
"""

_FRENCH_ROWS = """(SELECT DISTINCT * FROM daily_cases WHERE countriesAndTerritories = 'France')"""

MONTHLY_CASE_SUM_SQL = f"""
SELECT strftime(strptime(dateRep, '%d/%m/%Y'), '%Y-%m') AS month, coalesce(sum(cases), 0)::BIGINT AS cases
FROM {_FRENCH_ROWS} GROUP BY 1
"""

WEEKLY_CASES_VS_COUNTS_SQL = f"""
WITH c AS (SELECT CAST(strptime(dateRep, '%d/%m/%Y') AS DATE) AS d, cases FROM {_FRENCH_ROWS}),
cw AS (SELECT strftime(d - CAST(isodow(d) - 1 AS INTEGER), '%Y-%m-%d') || '/'
              || strftime(d + CAST(7 - isodow(d) AS INTEGER), '%Y-%m-%d')
              AS week, avg(cases) AS mean_cases FROM c GROUP BY 1),
hw AS (SELECT strftime(CAST(date AS DATE) - CAST(isodow(date) - 1 AS INTEGER), '%Y-%m-%d') || '/'
              || strftime(CAST(date AS DATE) + CAST(7 - isodow(date) AS INTEGER), '%Y-%m-%d') AS week,
              avg(log_bike_count) AS mean_log FROM counter_hours GROUP BY 1)
SELECT week, cw.mean_cases, hw.mean_log FROM cw FULL OUTER JOIN hw USING (week)
"""

WEEKLY_TREND_LINE_SQL = f"""
WITH w AS (SELECT {_WEEK_END} AS week_end, avg(bike_count) AS mean_count FROM counter_hours GROUP BY 1
           HAVING avg(bike_count) IS NOT NULL),
x AS (SELECT week_end, (row_number() OVER (ORDER BY week_end) - 1) AS x, mean_count FROM w),
f AS (SELECT regr_slope(mean_count, x) AS b, regr_intercept(mean_count, x) AS a FROM x)
SELECT week_end, x, mean_count, a + b * x AS fitted, b AS slope, a AS intercept FROM x, f
"""

CASE_LAG_FIT_SQL = f"""
WITH w AS (SELECT CAST(week[1:10] AS DATE) AS s, mean_cases AS x, mean_log AS y FROM ({WEEKLY_CASES_VS_COUNTS_SQL})),
p AS (SELECT l.lag, a.y, b.x FROM (SELECT unnest(range(9)) AS lag) l LEFT JOIN (w a JOIN w b ON a.y IS NOT NULL AND b.x IS NOT NULL)
      ON a.s = b.s + CAST(7 * l.lag AS INTEGER))
SELECT lag, count(x) AS n, regr_slope(y, x) AS slope, regr_intercept(y, x) AS intercept, corr(y, x) AS r FROM p GROUP BY 1
"""
