"""Short-term views of traffic: seasonal forecasts, lagged hourly tables and the effect of rain."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from velocast.functions import calendar as cal
from velocast.functions.measures import log_label
from velocast.operators import timeseries as ts
from velocast.plans import alignment
from velocast.session import materialize, new_version, table_dir
from velocast.sources import tables


def best_readings(df: DataFrame, keys: list, count: str = "bike_count") -> DataFrame:
    """The largest count per key among those that are neither null nor negative; repeats change nothing."""
    return df.where(F.col(count) >= 0).groupBy(*keys).agg(F.max(count).alias(count))


def _season(date: str | Column = "date") -> list[Column]:
    return [cal.weekday(date).alias("weekday"), F.hour(date).alias("hour")]


def seasonal_means(readings: DataFrame, rows: DataFrame, latest: int = 4) -> DataFrame:
    """``rows`` with ``log_bike_count``, the mean log count of the counter's latest readings at their weekday and hour.

    A counter without such readings takes the mean of all counters' readings there. ``used`` is the
    number of readings in the mean. ``readings`` may be raw: the largest count of a counter and hour holds.
    """
    groups = ["counter_id", "weekday", "hour"]
    # All steps below need a group's readings together, so they are moved once.
    dealt = readings.select("counter_id", "date", "bike_count", *_season()).repartition(*groups)
    y = best_readings(dealt, [*groups, "date"]).withColumn("y", log_label("bike_count"))
    newest = Window.partitionBy(*groups).orderBy(F.desc("date"))
    recent = F.col("age") <= latest
    own = materialize(y.withColumn("age", F.row_number().over(newest)).groupBy(*groups).agg(
        F.avg(F.when(recent, F.col("y"))).alias("own"), F.count_if(recent).alias("n"), F.sum("y").alias("total"), F.count("*").alias("size")))
    network = own.groupBy("weekday", "hour").agg((F.sum("total") / F.sum("size")).alias("all"), F.sum("size").alias("m"))  # 168 rows
    joined = rows.select("*", *_season()).join(own.drop("total", "size"), groups, "left").join(F.broadcast(network), ["weekday", "hour"], "left")
    return joined.select(*rows.columns, F.coalesce("own", "all").alias("log_bike_count"),
                         F.coalesce("n", "m", F.lit(0)).cast("long").alias("used"))


def seasonal_rmse(readings: DataFrame, days: int = 30) -> DataFrame:
    """Error of :func:`seasonal_means` on the last days, forecast from earlier readings only: ``n`` and ``rmse``."""
    cut = readings.where("bike_count >= 0").agg(F.max("date") - F.expr(f"INTERVAL {days} DAYS")).scalar()
    marked = readings.withColumn("late", F.col("date") > cut)
    held = best_readings(marked.where("late"), ["counter_id", "date"]).select("counter_id", "date", log_label("bike_count").alias("actual"))
    scored = seasonal_means(marked.where("not late"), held)
    return scored.agg(F.count("log_bike_count").alias("n"), F.sqrt(F.avg(F.pow(F.col("actual") - F.col("log_bike_count"), 2))).alias("rmse"))


def seasonal_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every test row forecast from the same weekday and hour of recent weeks.

    The rule's own error on the last 30 days of readings is written to the ``seasonal_error`` table.
    """
    test = tables.counter_hours_test(spark, tables_dir, ["counter_id", "date"])
    readings = tables.counter_hours(spark, tables_dir, ["counter_id", "date", "bike_count"])
    error = new_version(table_dir(spark, "seasonal_error", tables.table_path(tables_dir, "counter_hours")))
    seasonal_rmse(readings).write.parquet(error)
    first = test.agg(F.min("date")).scalar()
    return seasonal_means(readings.where(F.col("date") < first), test)


def lagged_counts(readings: DataFrame) -> DataFrame:
    """One reading per counter and hour made gap-free, with the counts of a day and a week before and the mean of the week before."""
    # Windows hold one counter's hours, which the calendar bounds; all of them work on readings that are moved once.
    order = Window.partitionBy("counter_id").orderBy("date")
    until = F.coalesce(F.lead("date").over(order) - F.expr("INTERVAL 1 HOUR"), F.col("date"))
    hours = readings.select("counter_id", F.col("date").alias("read"), "bike_count", until.alias("until")).select(
        "counter_id", "read", "bike_count", F.explode(cal.hour_grid(F.col("read"), F.col("until"))).alias("date"))
    full = hours.select("counter_id", "date", F.when(F.col("date") == F.col("read"), F.col("bike_count")).alias("bike_count"))
    season = Window.partitionBy("counter_id", *_season()).orderBy("date")
    filled = full.select("counter_id", "date", F.last("bike_count", ignorenulls=True).over(season).alias("bike_count"),
                         F.col("bike_count").isNull().alias("filled"))
    # A week is the sum of seven days, so that no row adds up 168 others.
    day = order.rowsBetween(-24, -1)
    days = filled.select("*", F.sum("bike_count").over(day).alias("total"), F.count("bike_count").over(day).alias("n"))
    week = lambda c: sum((F.coalesce(F.lag(c, 24 * k).over(order), F.lit(0)) for k in range(1, 7)), F.coalesce(c, F.lit(0)))
    return days.select("counter_id", "date", "bike_count", "filled", F.lag("bike_count", 24).over(order).alias("day_before"),
                       F.lag("bike_count", 168).over(order).alias("week_before"), F.try_divide(week("total"), week("n")).alias("week_mean"))


def lagged_counter_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A row per counter and hour of its span, gaps filled from the same weekday and hour before, with lagged counts."""
    rows = tables.counter_hours(spark, tables_dir, ["counter_id", "date", "bike_count"]).withColumn("date", F.date_trunc("hour", "date"))
    return lagged_counts(best_readings(rows, ["counter_id", "date"]))


def rain_losses(readings: DataFrame) -> DataFrame:
    """Per site: wet readings with dry peers, their count and what the peers' means let expect.

    ``readings`` has ``site_id``, ``counter_id``, ``date``, ``bike_count`` and hourly rain ``rr1``. Peers
    are the counter's dry readings of the same month, hour of day and day type.
    """
    peers = ["site_id", "counter_id", F.date_trunc("month", "date").alias("month"), F.hour("date").alias("hour"), cal.is_weekend("date").alias("weekend")]
    wet = F.col("rr1") > 0
    groups = readings.where("rr1 is not null").groupBy(*peers).agg(
        F.count_if(wet).alias("wet"), F.sum(F.when(wet, F.col("bike_count"))).alias("observed"),
        F.avg(F.when(~wet, F.col("bike_count"))).alias("dry")).where("wet > 0 and dry is not null")
    return groups.groupBy("site_id").agg(F.sum("wet").alias("wet"), F.sum("observed").alias("observed"), F.sum(F.col("wet") * F.col("dry")).alias("expected"))


def rain_effect(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per site: traffic in wet hours against dry hours of the same month, day type and hour."""
    rows = tables.counter_hours(spark, tables_dir, ["site_id", "counter_id", "date", "bike_count"])
    rain = materialize(alignment.prepare_weather_hourly(spark, tables_dir).select("date", "rr1"))  # one station's hours
    losses = rain_losses(best_readings(rows, ["site_id", "counter_id", "date"]).join(rain, "date"))
    out = rows.select("site_id").distinct().join(losses, "site_id", "left").na.fill(0, ["wet", "observed", "expected"])
    return out.withColumn("ratio", F.when(F.col("expected") != 0, F.col("observed") / F.col("expected")))


def traffic_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weekly trend of the network over counters that report in both weeks, 100 in the first week.

    Every reading is grouped once at its own time and once a week later, so that pairs need one
    aggregate and no join. A week without a change keeps the index of the week before.
    """
    readings = tables.counter_hours(spark, tables_dir, ["counter_id", "date", "bike_count"]).where("bike_count >= 0")
    nothing, count = F.lit(None).cast("double"), F.col("bike_count")
    twice = F.array(F.struct(F.col("date").alias("time"), count.alias("now"), nothing.alias("before")),
                    F.struct((F.col("date") + F.expr("INTERVAL 168 HOURS")).alias("time"), nothing.alias("now"), count.alias("before")))
    pairs = (readings.select("counter_id", F.inline(twice)).groupBy("counter_id", "time").agg(F.max("now").alias("now"), F.max("before").alias("before"))
             .where("now is not null and before is not null"))
    weeks = pairs.groupBy(cal.week_end("time").alias("week_end")).agg(F.count("*").alias("pairs"), F.sum("now").alias("now"), F.sum("before").alias("before"))
    change = F.when((F.col("now") > 0) & (F.col("before") > 0), F.col("now") / F.col("before"))
    upto = F.sum(F.log(F.coalesce("change", F.lit(1.0)))).over(Window.orderBy("week_end"))  # one row per week
    every = ts.week_grid(readings, "date").join(weeks, "week_end", "left").withColumn("change", change)
    return every.select("week_end", F.coalesce("pairs", F.lit(0)).alias("pairs"), "change", (100 * F.exp(upto)).alias("index"))


# Reference SQL (DuckDB, tables as views under their names) for result checks.
_BEST_SQL = "SELECT counter_id, date, max(bike_count) AS c FROM counter_hours WHERE bike_count >= 0 GROUP BY 1, 2"

SEASONAL_FORECAST_SQL = f"""
WITH r AS (SELECT counter_id, date, ln(1 + c) AS y, isodow(date) AS d, hour(date) AS h FROM ({_BEST_SQL})
           WHERE date < (SELECT min(date) FROM counter_hours_test)),
own AS (SELECT counter_id, d, h, avg(y) AS y, count(*) AS n FROM (
          SELECT *, row_number() OVER (PARTITION BY counter_id, d, h ORDER BY date DESC) AS k FROM r) WHERE k <= 4 GROUP BY 1, 2, 3),
net AS (SELECT d, h, avg(y) AS y, count(*) AS n FROM r GROUP BY 1, 2)
SELECT t.counter_id, t.date, coalesce(own.y, net.y) AS log_bike_count, coalesce(own.n, net.n, 0) AS used
FROM counter_hours_test t LEFT JOIN own ON own.counter_id = t.counter_id AND own.d = isodow(t.date) AND own.h = hour(t.date)
LEFT JOIN net ON net.d = isodow(t.date) AND net.h = hour(t.date)
"""

LAGGED_COUNTER_TABLE_SQL = """
WITH r AS (SELECT counter_id, date_trunc('hour', date) AS date, max(bike_count) AS c FROM counter_hours WHERE bike_count >= 0 GROUP BY 1, 2),
g AS (SELECT counter_id, unnest(generate_series(min(date), max(date), INTERVAL 1 HOUR)) AS date FROM r GROUP BY 1),
f AS (SELECT g.counter_id, g.date, r.c IS NULL AS filled,
        last_value(r.c IGNORE NULLS) OVER (PARTITION BY g.counter_id, isodow(g.date), hour(g.date) ORDER BY g.date) AS c
      FROM g LEFT JOIN r ON r.counter_id = g.counter_id AND r.date = g.date)
SELECT counter_id, date, c AS bike_count, filled, lag(c, 24) OVER w AS day_before, lag(c, 168) OVER w AS week_before,
  avg(c) OVER (PARTITION BY counter_id ORDER BY date ROWS BETWEEN 168 PRECEDING AND 1 PRECEDING) AS week_mean
FROM f WINDOW w AS (PARTITION BY counter_id ORDER BY date)
"""

TRAFFIC_INDEX_SQL = f"""
WITH r AS ({_BEST_SQL}),
p AS (SELECT CAST(date_trunc('week', a.date) AS DATE) + 6 AS week_end, count(*) AS n, sum(a.c) AS now, sum(b.c) AS before
      FROM r a JOIN r b ON a.counter_id = b.counter_id AND a.date = b.date + INTERVAL 168 HOUR GROUP BY 1),
g AS (SELECT CAST(unnest(generate_series(date_trunc('week', min(date)), date_trunc('week', max(date)), INTERVAL 7 DAY)) AS DATE) + 6 AS week_end FROM r),
c AS (SELECT week_end, coalesce(n, 0) AS pairs, CASE WHEN now > 0 AND before > 0 THEN now / before END AS change FROM g LEFT JOIN p USING (week_end))
SELECT week_end, pairs, change, 100 * product(coalesce(change, 1)) OVER (ORDER BY week_end) AS index FROM c
"""
